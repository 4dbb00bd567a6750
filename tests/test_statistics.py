"""Test charts, streaks, summaries and reports on a play history small enough to verify by hand."""

from datetime import date

import pytest

from playtrail import schemas
from playtrail.operators import charts, reports, statistics, streaks, summary
from playtrail.queries import figures
from playtrail.schemas import GLOBAL_KEY
from tests.builders import make_df, listeners_frame, play, make_plays_df
from tests.comparison import rows

HISTORY = [
    ("2024-07-01 09:00", "Intro", ["Ann"], "Hits"),
    ("2024-07-01 15:00", "Duet", ["Ann", "Bo"], "Pairs"),
    ("2024-07-02 09:10", "Duet", ["Bo", "Ann"], "Pairs"),
    ("2024-07-03 15:10", "Intro", ["Zoë"], "Hits"),
    ("2024-07-04 09:20", "Intro", ["Ann"], "Hits"),
    ("2024-07-05 15:20", "Echo", ["Bo", "Bo"], "Solo"),
    ("2024-07-08 20:00", "Blank", [], "Solo"),
    ("2024-07-09 21:00", "Intro", ["Ann"], "Hits"),
    ("2024-07-10 22:00", "Duet", ["Ann", "Bo"], "Pairs"),
    ("2024-07-10 23:00", "Outro", ["Bo"], "Solo"),
]
EXPECTED_REPORT = """\
# Listening history of listener 1

## Lifetime Stats

**12,345** songs listened to

- **3** unique artists
- **3** unique albums
- **7** unique songs
- **1.2** songs per day (average)

## Top Artists (All Time)

1. Ann (6 plays)
2. Bo (6 plays)
3. Zoë (1 plays)

## Listening Streak

- Current: **3** days
- Longest: **5** days

## Listening Patterns

- Peak hour: **09:00**"""


@pytest.fixture(scope="module")
def plays(spark):
    return make_plays_df(play(n, 1, *row) for n, row in enumerate(HISTORY))


def test_summary(plays):
    assert rows(
        summary.stats_summary(plays, as_of=date(2024, 7, 10), by=GLOBAL_KEY, n=3)
    ) == [
        (
            10,
            3,
            3,
            7,
            [("Ann", 6), ("Bo", 6), ("Zoë", 1)],
            [("Hits", 4), ("Pairs", 3), ("Solo", 3)],
            [("Intro - Ann", 3), ("Duet - Ann, Bo", 2), ("Blank - ", 1)],
            3,
            5,
            1.2,
            [(9, 3), (15, 3), (20, 1), (21, 1), (22, 1), (23, 1)],
            [
                ("Monday", 3),
                ("Tuesday", 2),
                ("Wednesday", 3),
                ("Thursday", 1),
                ("Friday", 1),
            ],
        )
    ]


def test_report_shows_play_counter_and_handles_empty_history(plays):
    counters_df = make_df(schemas.PLAY_COUNTERS_SCHEMA, [(1, 12_345)])
    summaries_df = summary.stats_summary(
        plays, counters_df, listeners_frame((2, None, None, None)), date(2024, 7, 10)
    )
    (_, active_report), (_, inactive_report) = rows(
        reports.with_report(summaries_df).select("listener_id", "report")
    )
    assert active_report == EXPECTED_REPORT
    assert all(
        text in inactive_report
        for text in (
            "**0** songs listened",
            "**0.0** songs per day",
            "No data yet",
            "**00:00**",
        )
    )


@pytest.mark.parametrize(
    "day, current", [(10, 3), (11, 3), (12, 0), (3, 3), (6, 5), (7, 0), (8, 1)]
)
def test_current_streak_is_relative_to_as_of_date(plays, day, current):
    assert rows(streaks.listening_streaks(plays, date(2024, 7, day))) == [
        (1, current, 5)
    ]


def test_peak_hour_breaks_ties_by_earliest_hour(plays):
    assert rows(statistics.peak_hour(plays)) == [(1, 9, 3)]


@pytest.mark.parametrize(
    "chart, size",
    [(charts.top_artists, 3), (charts.top_albums, 3), (charts.top_songs, 7)],
)
def test_chart_limits(plays, chart, size):
    assert rows(chart(plays, 0)) == []
    assert rows(chart(plays, None)) == rows(chart(plays, size + 1))
    assert [row[0] for row in rows(chart(plays, None))] == list(range(1, size + 1))
    with pytest.raises(ValueError, match="negative"):
        chart(plays, -1)


def test_ranked_chart_is_consistent_for_large_and_small_limits(plays):
    assert rows(charts.ranked_chart(plays, 5000)) == rows(
        charts.ranked_chart(plays, 10)
    )
    assert rows(charts.ranked_chart(plays, 0)) == []


def test_missing_tables_read_as_empty_but_missing_directory_raises(spark, tmp_path):
    assert rows(figures.stats_summary(spark, str(tmp_path))) == []
    assert rows(figures.stats_summary_overall(spark, str(tmp_path))) == [
        (0, 0, 0, 0, [], [], [], 0, 0, 0.0, [], [])
    ]
    with pytest.raises(FileNotFoundError):
        figures.stats_summary(spark, str(tmp_path / "misspelt"))
