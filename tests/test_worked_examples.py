"""Query tests on small datasets with hand-calculated expected values."""

from datetime import date, timedelta
from itertools import accumulate

import pytest

from playtrail.queries import documents, figures, habits, health
from tests.builders import entry, item, page, play, snapshot, utc, write_tables
from tests.comparison import rows

EVE = date(2023, 12, 31)
NEW_YEAR = date(2024, 1, 1)
BURST_START = utc("2024-03-01 12:00")


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    plays = [
        play(1, 1, "2023-12-31 23:40", "Intro", ["Ann"], lag=10),
        play(2, 1, "2024-01-01 00:10", "Intro", ["Ann"], "Live", lag=20.9),
        play(3, 1, "2024-01-01 00:40:00.000001", "Duet", ["Bo", "Ann", "Bo"], lag=30),
        play(5, 1, "2024-01-02 09:00", "Hush", [], lag=None),
        # Out-of-order record: ingested two days late, after a play with a later event time.
        play(6, 1, "2024-01-01 08:00", "Hush", [], lag=2 * 86_400),
        *(
            play(
                100 + n,
                2,
                BURST_START + timedelta(seconds=30 * n),
                f"Song {n}",
                lag=None,
            )
            for n in range(62)
        ),
    ]
    pages = [
        page(1, 1, [item("2024-01-02T10:00:00Z"), item("2024-01-02T09:00:00Z")]),
        page(2, 1, [item("2024-01-02T11:00:01.900Z"), item("never")]),
        page(3, 1, [item("2024-01-02T15:00:00Z")]),
    ]
    entries = [entry("01/01/2024 - 10:00:00"), entry("01/01/2024 - 11:00:00")]
    versions = [
        snapshot(entries, 2),
        "{}",
        "<cut off",
        snapshot(entries, 7),
        snapshot(None, 9),
    ]
    backups = [(n, 1, BURST_START, payload) for n, payload in enumerate(versions)]
    tables = {
        "plays": plays,
        "poll_pages": pages,
        "listeners": [(1, "UTC", None, 2)],
        "snapshot_backups": backups,
    }
    return write_tables(tmp_path_factory.mktemp("worked"), **tables)


def test_backup_without_tracks_evicts_all_plays(spark, folder):
    expected = [
        (1, 1, 0, 0, 2, None, None),
        (3, 1, 1, 2, 0, None, None),
        (4, 1, 3, 0, 2, 2, 2),
    ]
    assert rows(documents.backup_changes(spark, folder)) == expected


def test_recent_plays_are_ranked_by_event_time_and_limited_to_fifty(spark, folder):
    listener_1_rows = [
        (1, recency, play_id) for recency, play_id in enumerate([5, 6, 3, 2, 1], 1)
    ]
    listener_2_rows = [(2, recency, 162 - recency) for recency in range(1, 51)]
    assert [
        row[:3] for row in rows(figures.recent_plays(spark, folder))
    ] == listener_1_rows + listener_2_rows


def test_daily_stats_count_rows_and_distinct_names(spark, folder):
    expected = [
        (1, EVE, 1, 1, 1),
        (1, NEW_YEAR, 3, 2, 3),
        (1, date(2024, 1, 2), 1, 0, 1),
        (2, BURST_START.date(), 62, 1, 62),
    ]
    assert rows(figures.daily_stats(spark, folder)) == expected


def test_session_spans_midnight_and_ends_when_gap_exceeds_thirty_minutes(spark, folder):
    sessions = rows(habits.listening_sessions(spark, folder))
    assert sessions[0] == (
        1,
        1,
        utc("2023-12-31 23:40"),
        utc("2024-01-01 00:10"),
        2,
        1,
        1,
    )
    assert [row[4:] for row in sessions[1:]] == [
        (1, 1, 2),
        (1, 1, 0),
        (1, 1, 0),
        (62, 62, 1),
    ]


def test_repeat_runs_ignore_albums_and_time_gaps(spark, folder):
    assert rows(habits.repeat_runs(spark, folder)) == [
        (1, 1, "Intro", ["Ann"], 2, utc("2023-12-31 23:40"), utc("2024-01-01 00:10")),
        (6, 1, "Hush", [], 2, utc("2024-01-01 08:00"), utc("2024-01-02 09:00")),
    ]


def test_poll_gap_is_reported_only_for_full_page_without_overlap(spark, folder):
    expected = [(2, 1, utc("2024-01-02 10:00"), utc("2024-01-02 11:00:01.9"), 3601)]
    assert rows(health.poll_gaps(spark, folder)) == expected


def test_burst_window_excludes_plays_exactly_thirty_minutes_earlier(spark, folder):
    expected = [
        (1, 1, utc("2023-12-31 23:40"), 0),
        (2, 60, utc("2024-03-01 12:29:30"), 12),
    ]
    assert rows(health.play_bursts(spark, folder)) == expected


def test_ingest_lag_percentiles_are_rounded_down_and_not_interpolated(spark, folder):
    assert rows(health.ingest_lag(spark, folder)) == [
        (EVE, 1, 10, 10, 10, 0, 1),
        (NEW_YEAR, 2, 20, 30, 30, 0, 1),
        (date(2024, 1, 3), 1, 172_800, 172_800, 172_800, 1, 1),
    ]


def test_year_in_review_computes_favourites_discoveries_and_streak_per_year(
    spark, folder
):
    assert rows(figures.year_in_review(spark, folder))[:2] == [
        (1, 2023, 1, 1, 1, 1, "Ann", "Hits", "Intro - Ann", EVE, 1),
        (1, 2024, 4, 2, 2, 1, "Ann", "Hits", "Hush - ", NEW_YEAR, 2),
    ]


def test_listening_time_uses_lower_median_per_song_with_global_median_fallback(
    spark, tmp_path
):
    song_gaps = [
        ("C", 0),
        ("A", 200),
        ("A", 99.9999),
        ("A", 300),
        ("A", 201),
        ("B", 0),
        ("B", 1800.0009),
        ("A", 1801),
    ]
    times = accumulate(
        (timedelta(seconds=gap) for _, gap in song_gaps),
        initial=utc("2024-01-31 23:55"),
    )
    plays = [
        play(n, 1, played_at, song)
        for n, ((song, _), played_at) in enumerate(zip(song_gaps, list(times)[1:]))
    ]
    # Estimated durations are 200 s for A and 1,800 s for B. The median of all five positive gaps is 201 s.
    assert rows(habits.listening_time(spark, write_tables(tmp_path, plays=plays))) == [
        (1, date(2024, 1, 1), 3, 201_000 + 200_000 + 99_999, 1),
        (1, date(2024, 2, 1), 5, 200_000 + 200_000 + 0 + 1_800_000 + 200_000, 0),
    ]
