"""Tests for syncing pages and snapshots into a store: results, idempotency, failure recovery and publishing."""

import json
from collections import Counter
from datetime import date

import pytest

from playtrail import schemas
from playtrail.operators import rolling
from playtrail.operators.pages import normalize_plays
from playtrail.operators.rolling import replay_polls
from playtrail.operators.snapshots import clean_snapshot, valid_snapshot_entries
from playtrail.plans import sync
from playtrail.plans.steps import RejectedInputError
from playtrail.queries import documents, ingest
from playtrail.queries.common import load_reference_sql, create_store_from_tables
from playtrail.sources import layout
from playtrail.sources.store import Commit
from playtrail.sources.tables import Tables
from tests.builders import (
    entry,
    make_df,
    item,
    listeners_frame,
    page,
    make_pages_df,
    play,
    snapshot,
    utc,
    wall,
    write_tables,
)
from tests.comparison import rows, fetch_sql_rows

AS_OF = date(2024, 7, 1)
TIMES = {name: f"2024-07-01T10:0{n}:00Z" for n, name in enumerate("abcde")} | {
    "z": "2024-06-01T10:00:00Z"
}


def make_poll_page(batch_id: int, songs: str, listener_id: int = 1) -> tuple:
    return page(
        batch_id, listener_id, [item(TIMES[song], song, ["Zoë"]) for song in songs]
    )


def get_published_songs(store) -> dict[int, tuple[int, str]]:
    """Return the play total and concatenated one-letter song titles from each listener's published snapshot."""
    snapshots = {
        row.listener_id: json.loads(row.payload)
        for row in store.read(layout.SNAPSHOTS).collect()
    }
    return {
        listener_id: (
            document["total_plays"],
            "".join(track["song_name"] for track in document["tracks"]),
        )
        for listener_id, document in snapshots.items()
    }


def test_overlapping_polls_are_deduplicated_and_republish_only_on_change(store):
    listeners_df = listeners_frame((1, None, 4, None))
    steps = [
        (
            [make_poll_page(1, "cba"), make_poll_page(2, "a", listener_id=2)],
            3,
            (3, "cba"),
        ),
        (
            [
                make_poll_page(3, "edc"),
                make_poll_page(4, "ed"),
                make_poll_page(5, "z"),
                make_poll_page(6, "a", listener_id=2),
            ],
            3,
            (6, "aedz"),
        ),
        ([make_poll_page(7, "c")], 0, (6, "aedz")),
    ]
    for pages, inserted_count, expected in steps:
        result_df = sync.sync_plays(
            store, make_pages_df(*pages), listeners_df, as_of=AS_OF
        )
        assert rows(result_df)[0] == (
            1,
            0,
            inserted_count,
            0,
            expected[0],
            expected[0],
            inserted_count > 0,
        )
        assert get_published_songs(store) == {1: expected, 2: (1, "a")}

    for backup_table in (layout.SNAPSHOT_BACKUPS, layout.REPORT_BACKUPS):
        assert rows(store.read(backup_table).select("listener_id", "backup_id")) == [
            (1, 1),
            (1, 2),
            (2, 1),
        ]
    ledger_df = store.read(layout.LEDGER).filter("listener_id = 1").drop("listener_id")
    assert rows(ledger_df) == [(1, 3, 3), (3, 2, 5), (4, 0, 5), (5, 1, 6), (7, 0, 6)]
    assert all("Zoë" in row.payload for row in store.read(layout.SNAPSHOTS).collect())


def test_deduplication_keeps_first_arrival_per_local_second(store):
    items = [
        item("2024-07-01T23:30:00.123Z", "Duet"),
        item("2024-07-01T23:30:00.900Z", "Outro"),
        item("2024-03-31T01:30:00Z", "Spring"),
        item("2024-10-27T01:30:00Z", "Later instant"),
        item("2024-10-27T00:30:00Z", "Earlier instant"),
    ]
    sync.append_plays(store, make_pages_df(page(1, 1, items)), listeners_frame())
    assert rows(
        store.read(layout.HISTORY).select(
            "play_id", "song_name", "played_at_local", "played_at_weekday"
        )
    ) == [
        (1, "Duet", wall("2024-07-02 00:30"), "Tuesday"),
        (2, "Spring", wall("2024-03-31 02:30"), "Sunday"),
        (3, "Later instant", wall("2024-10-27 01:30"), "Sunday"),
    ]


def test_min_and_max_timestamps_do_not_fail_the_job(store):
    pages_df = make_pages_df(
        page(1, 1, [item("9999-12-31T23:59:59Z"), item("0001-01-01T00:00:00Z")])
    )
    listeners_df = listeners_frame((1, "Asia/Tokyo", None, None))
    assert [
        sync.append_plays(store, pages_df, listeners_df).count() for _ in range(2)
    ] == [2, 0]


def test_sync_is_idempotent(spark, awkward_dir):
    tables = Tables(spark, awkward_dir)
    store = create_store_from_tables(tables)
    output_tables = (
        layout.HISTORY,
        layout.COUNTERS,
        layout.LEDGER,
        layout.REJECTED_ITEMS,
        layout.SNAPSHOT_BACKUPS,
    )
    first_run = rows(
        sync.sync_plays(
            store, tables.poll_pages, tables.listeners, tables.snapshot_files, AS_OF
        )
    )
    before = [rows(store.read(table)) for table in output_tables]
    second_run = rows(
        sync.sync_plays(
            store, tables.poll_pages, tables.listeners, tables.snapshot_files, AS_OF
        )
    )

    assert second_run == [
        (listener_id, 0, 0, *totals, False)
        for listener_id, _, _, *totals, _ in first_run
    ]
    assert [rows(store.read(table)) for table in output_tables] == before
    history = before[0]
    assert (
        len(history)
        == len({row[0] for row in history})
        == len({(row[1], row[5]) for row in history})
    )
    assert all(None not in row[:10] for row in history)


@pytest.mark.parametrize(
    "last_written", [layout.HISTORY, layout.COUNTERS, layout.REPORTS]
)
def test_retry_after_partial_write_does_not_lose_or_duplicate_plays(
    store, monkeypatch, last_written
):
    original_write = Commit._write

    def write_then_fail(commit, table, *args, **kwargs):
        result = original_write(commit, table, *args, **kwargs)
        if table == last_written:
            raise RuntimeError("stopped")
        return result

    pages_df = make_pages_df(make_poll_page(1, "cba"), make_poll_page(2, "dc"))
    with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="stopped"):
        patch.setattr(Commit, "_write", write_then_fail)
        sync.sync_plays(store, pages_df, listeners_frame(), as_of=AS_OF)
    assert rows(sync.sync_plays(store, pages_df, listeners_frame(), as_of=AS_OF)) == [
        (1, 0, 4, 0, 4, 4, True)
    ]
    assert get_published_songs(store) == {1: (4, "cbad")}


@pytest.mark.parametrize(
    "payload, settings",
    [
        ([item("yesterday")], (1, None, None, None)),
        ("<html>", (1, None, None, None)),
        ([], (1, None, -1, None)),
    ],
)
def test_strict_mode_fails_before_any_write(store, tmp_path, payload, settings):
    with pytest.raises(RejectedInputError):
        sync.sync_plays(
            store,
            make_pages_df(make_poll_page(1, "a"), page(2, 1, payload)),
            listeners_frame(settings),
            strict=True,
        )
    assert not (tmp_path / "store").exists()


def test_rejected_page_is_ingested_after_listener_timezone_is_corrected(store):
    pages_df = make_pages_df(make_poll_page(1, "ba"))
    sync.sync_plays(store, pages_df, listeners_frame((1, "Europe/Lundon", None, None)))
    assert (
        rows(store.read(layout.REJECTED_ITEMS).select("reason"))
        == [("unknown_zone",)] * 2
    )
    assert rows(store.read(layout.COUNTERS)) == [(1, 0)]
    sync.sync_plays(
        store,
        pages_df,
        listeners_frame((1, "Europe/London", None, None)),
        publish=False,
    )
    assert rows(store.read(layout.COUNTERS)) == [(1, 2)]
    assert rows(store.read(layout.REJECTED_ITEMS)) == []


def test_deferred_publish_runs_on_next_sync(store):
    sync.sync_plays(
        store, make_pages_df(make_poll_page(1, "ba")), listeners_frame(), publish=False
    )
    assert get_published_songs(store) == {}
    sync.sync_plays(store, make_pages_df(), listeners_frame())
    assert get_published_songs(store) == {1: (2, "ba")}


def test_migration_inserts_valid_entries_once_without_updating_counters(store):
    entries = [
        entry("01/07/2024 - 09:00:00"),
        entry("1/7/2024 - 9:0:0", "Outro"),
        {"played_at": "02/07/2024 - 10:00:00"},
        {"song_name": "No time"},
        entry("31/02/2024 - 10:00:00"),
        entry("03/07/2024 - 10:00:00", song=None),
        entry("31/03/2024 - 01:30:00", "Gap"),
        entry("27/10/2024 - 01:30:00", "Twice"),
    ]
    files_df = make_df(
        schemas.SNAPSHOT_FILES_SCHEMA, [(1, snapshot(entries, total=900))]
    )
    outcomes = [outcome for _, _, outcome, *_ in rows(clean_snapshot(files_df))]
    assert outcomes == [
        "kept",
        "duplicate",
        "kept",
        "no_time",
        "bad_time",
        "null_field",
        "kept",
        "kept",
    ]

    sync.migrate_snapshot(store, files_df, listeners_frame())
    assert rows(
        store.read(layout.HISTORY).select(
            "play_id", *schemas.NAME_COLUMNS, "played_at_local", "played_at_utc"
        )
    ) == [
        (
            1,
            "Intro",
            ["Ann"],
            "Hits",
            wall("2024-07-01 09:00"),
            utc("2024-07-01 08:00"),
        ),
        (2, "", [], "", wall("2024-07-02 10:00"), utc("2024-07-02 09:00")),
        (3, "Gap", ["Ann"], "Hits", wall("2024-03-31 01:30"), utc("2024-03-31 01:30")),
        (
            4,
            "Twice",
            ["Ann"],
            "Hits",
            wall("2024-10-27 01:30"),
            utc("2024-10-27 00:30"),
        ),
    ]
    assert rows(sync.migrate_snapshot(store, files_df, listeners_frame())) == []
    assert rows(store.read(layout.COUNTERS)) == []


def test_rolling_snapshot_reappends_evicted_play_and_is_saved_only_on_change(store):
    files_df = make_df(
        schemas.SNAPSHOT_FILES_SCHEMA,
        [(1, snapshot([], 10)), (2, snapshot([entry("01/07/2024 - 11:00:00", "a")]))],
    )
    pages = [
        make_poll_page(n, songs)
        for n, songs in enumerate(["cba", "edc", "ed", "z", "c"])
    ] + [make_poll_page(9, "a", listener_id=2)]
    counters_df = make_df(schemas.PLAY_COUNTERS_SCHEMA, [(1, 100), (2, 200)])
    entries_df = sync.roll_snapshot(
        store,
        files_df,
        make_pages_df(*pages),
        listeners_frame((1, None, 4, None)),
        counters_df,
    )
    assert [(row[0], row[3], *row[6:]) for row in rows(entries_df)] == [
        (1, "e", 1, 107),
        (1, "d", 1, 107),
        (1, "z", 3, 107),
        (1, "c", 4, 107),
        (2, "a", None, None),
    ]
    assert get_published_songs(store) == {1: (107, "edzc")}


def reference_rolling_snapshots(data_dir: str) -> list[tuple]:
    def select(columns: str, query_name: str, clauses: str = "") -> list[tuple]:
        return fetch_sql_rows(
            data_dir,
            f"SELECT listener_id, {columns} FROM ({load_reference_sql(query_name)}) {clauses}",
        )

    entry_columns = "played_at_local, song_name, artists, album"
    sizes = dict(select("snapshot_size", "listener_settings"))
    valid_by_listener = "WHERE played_at_local IS NOT NULL GROUP BY ALL"
    snapshots = dict(
        select(
            f"list(({entry_columns}, NULL) ORDER BY item_pos)",
            "clean_snapshot",
            valid_by_listener,
        )
    )
    totals = dict(select("total_plays", "read_snapshot"))
    counters = Counter(
        dict(
            fetch_sql_rows(data_dir, "FROM play_counters WHERE play_count IS NOT NULL")
        )
    )
    by_page = "GROUP BY listener_id, batch_id ORDER BY batch_id"
    for listener_id, items in select(
        f"list(({entry_columns}, batch_id) ORDER BY item_pos)",
        "normalize_plays",
        by_page,
    ):
        entries = list(snapshots.get(listener_id, []))
        for incoming in items:
            if all(incoming[0] != existing[0] for existing in entries):
                entries.append(incoming)
                snapshots[listener_id] = entries[-sizes[listener_id] :]
                totals[listener_id] = counters[listener_id] = counters[listener_id] + 1

    return [
        (listener_id, n, *row, totals[listener_id])
        for listener_id, retained in sorted(snapshots.items())
        for n, row in enumerate(retained)
    ]


def test_rolling_snapshot_matches_reference_implementation(spark, data_dir):
    assert rows(
        documents.roll_snapshot(spark, data_dir)
    ) == reference_rolling_snapshots(data_dir)


def test_chunked_replay_produces_same_snapshots_and_counts(spark, awkward_dir):
    tables = Tables(spark, awkward_dir)
    inputs = valid_snapshot_entries(tables.snapshot_files), normalize_plays(
        tables.poll_pages, tables.listeners
    )
    chunked_rows = rows(replay_polls(*inputs, tables.listeners, leg_pages=5))
    assert chunked_rows == rows(replay_polls(*inputs, tables.listeners))
    assert [row[:-1] for row in chunked_rows] == [
        row[:-1] for row in reference_rolling_snapshots(awkward_dir)
    ]


@pytest.mark.parametrize("size, passes", [(4, 2), (200, 1)])
def test_repeated_pages_replay_in_fixed_number_of_passes(monkeypatch, size, passes):
    calls, original_roll_legs = [], rolling._roll_legs
    monkeypatch.setattr(
        rolling,
        "_roll_legs",
        lambda *args: calls.append(1) or original_roll_legs(*args),
    )
    listeners_df = listeners_frame((1, None, size, None))
    plays_df = normalize_plays(
        make_pages_df(
            make_poll_page(0, "abcde"), *(make_poll_page(n, "de") for n in range(1, 16))
        ),
        listeners_df,
    )
    result_df = replay_polls(
        valid_snapshot_entries(make_df(schemas.SNAPSHOT_FILES_SCHEMA, [])),
        plays_df,
        listeners_df,
        leg_pages=2,
    )
    assert rows(result_df.select("song_name", "batch_id", "appended")) == [
        (song, 0, 5) for song in "abcde"[-size:]
    ]
    assert len(calls) == passes


def test_preview_matches_synced_history(spark, tmp_path):
    input_dir = write_tables(
        tmp_path,
        plays=[play(7, 1, "2024-07-01 10:00", "a", zone="Europe/London")],
        snapshot_files=[(1, snapshot([entry("01/07/2024 - 11:01:00", "backed up")]))],
        poll_pages=[make_poll_page(5, "dcba")],
    )
    preview_df = ingest.union_history(spark, input_dir)
    assert rows(
        preview_df.select(
            "play_id", "song_name", "batch_id", "item_pos", "played_at_hour", "is_new"
        )
    ) == [
        (7, "a", None, None, 11, False),
        (8, "backed up", None, 0, 11, True),
        (9, "d", 5, 0, 11, True),
        (10, "c", 5, 1, 11, True),
    ]
    assert rows(ingest.new_plays(spark, input_dir).select("song_name")) == [
        ("c",),
        ("d",),
    ]

    tables = Tables(spark, input_dir)
    store = create_store_from_tables(tables)
    sync.sync_plays(
        store, tables.poll_pages, tables.listeners, tables.snapshot_files, publish=False
    )
    assert rows(store.read(layout.HISTORY).drop("created_at")) == rows(
        preview_df.drop("created_at", "is_new")
    )


def test_local_times_are_independent_of_session_timezone(spark, awkward_dir):
    chatham_session = spark.newSession()
    chatham_session.conf.set("spark.sql.session.timeZone", "Pacific/Chatham")
    default_tables, chatham_tables = (
        Tables(session, awkward_dir) for session in (spark, chatham_session)
    )
    expected = rows(
        normalize_plays(default_tables.poll_pages, default_tables.listeners)
    )
    assert (
        rows(normalize_plays(chatham_tables.poll_pages, chatham_tables.listeners))
        == expected
    )
