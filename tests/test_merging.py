"""Tests for account merges: play reassignment, cleanup of retired IDs and idempotency."""

import json
from datetime import date

import pytest

from playtrail.plans import erasure, merging, publish, sync
from playtrail.queries.common import load_reference_sql, create_store_from_tables
from playtrail.sources import layout
from playtrail.sources.tables import Tables
from tests.builders import item, page, make_pages_df, play, utc, wall, write_tables
from tests.comparison import rows

AS_OF = date(2024, 1, 3)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    """Write input tables with overlapping accounts and return their directory.

    Listeners 2 and 3 share ten plays, and 3 and 4 share ten others. Listener 1 shares only two
    plays with listener 2, whose timezone is Asia/Tokyo.
    """
    shared_plays = [
        (listener, f"2024-01-01 10:0{n}", "Shared")
        for listener in (2, 3)
        for n in range(10)
    ]
    chained_plays = [
        (listener, f"2024-01-01 11:0{n}", "Chained")
        for listener in (4, 3)
        for n in range(10)
    ]
    edge_case_plays = [
        (3, "2024-01-01 10:00:00.5", "On an own second"),
        (3, "2024-01-01 20:00:00.2", "After midnight"),
        (4, "2024-01-01 20:00:00.1", "On a moved second"),
        (4, "2024-01-01 10:00:00.5", "On an own second"),
        *((1, f"2024-01-01 10:0{n}", "Shared") for n in range(2)),
    ]
    indexed_rows = enumerate(shared_plays + chained_plays + edge_case_plays)
    plays = [
        play(n, *row, zone="Asia/Tokyo" if row[0] == 2 else "UTC")
        for n, row in indexed_rows
    ]
    tables = {
        "listeners": [(2, "Asia/Tokyo", None, None)],
        "play_counters": [(1, 5), (2, 100), (3, 70)],
    }
    return write_tables(tmp_path_factory.mktemp("accounts"), plays=plays, **tables)


def test_merge_recovers_from_failure_is_idempotent_and_supports_chained_merges(
    spark, folder, monkeypatch
):
    tables = Tables(spark, folder)
    store = create_store_from_tables(tables)
    with store.commit() as commit:
        publish.mark_outdated(commit, tables.plays)
        publish.refresh_changed(commit, tables.listeners, AS_OF)
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(merging, "mark_outdated", lambda *_: 1 / 0)
        merging.merge_accounts(store, tables.listeners, AS_OF)
    merging.merge_accounts(store, tables.listeners, AS_OF)

    history = store.read(layout.HISTORY)
    assert rows(history.groupBy("listener_id").count()) == [(1, 2), (2, 21)]
    assert (
        tables.plays.filter("listener_id <= 2")
        .exceptAll(history.select(*tables.plays.columns))
        .isEmpty()
    )
    reassigned_df = history.filter("song_name = 'After midnight'").select(
        "played_at_local", "played_at_weekday"
    )
    assert rows(reassigned_df) == [(wall("2024-01-02 05:00"), "Tuesday")]
    assert rows(store.read(layout.COUNTERS)) == [(1, 5), (2, 111)]
    assert rows(store.read(layout.RETIRED_IDS)) == [(3, 2), (4, 2)]
    assert rows(store.read(layout.UNMERGED_PLAYS).groupBy("outcome").count()) == [
        ("collision", 2),
        ("duplicate", 21),
    ]
    snapshots = {
        row.listener_id: json.loads(row.payload)
        for row in store.read(layout.SNAPSHOTS).collect()
    }
    assert {
        listener: (s["total_plays"], len(s["tracks"]))
        for listener, s in snapshots.items()
    } == {1: (5, 2), 2: (111, 21)}
    assert rows(store.read(layout.REPORTS).select("listener_id", "unique_songs")) == [
        (1, 1),
        (2, 3),
    ]

    commit_number = store.latest().number
    assert (
        merging.merge_accounts(store, tables.listeners, AS_OF).isEmpty()
        and store.latest().number == commit_number
    )
    merging.merge_accounts(store, tables.listeners, AS_OF, min_events=2)
    assert rows(store.read(layout.RETIRED_IDS)) == [(2, 1), (3, 1), (4, 1)]
    assert rows(store.read(layout.COUNTERS)) == [(1, 24)]

    retired_id_page = page(
        1, 4, [item("2024-01-01T10:00:00Z", "Shared"), item("2024-01-03T10:00:00Z")]
    )
    assert rows(
        sync.append_plays(
            store, make_pages_df(retired_id_page), tables.listeners
        ).select("listener_id")
    ) == [(1,)]
    erasure.erase_listeners(store, utc("2024-02-01"))
    assert (
        store.read(layout.SNAPSHOT_BACKUPS).isEmpty()
        and store.read(layout.UNMERGED_PLAYS).isEmpty()
    )
