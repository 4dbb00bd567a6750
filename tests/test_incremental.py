"""Tests that incremental updates scale with the size of the change and match a full rebuild."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from playtrail.operators.groups import union_all
from playtrail.operators.pages import calendar_columns
from playtrail.plans import maintenance, publish, rollups, sync, transfer
from playtrail.queries.common import create_store_from_tables
from playtrail.sources import layout
from playtrail.sources.store import Store
from playtrail.sources.tables import Tables
from playtrail.streaming import pages, plays
from playtrail.streaming.replay import running
from tests.builders import (
    make_df,
    item,
    listeners_frame,
    page,
    make_pages_df,
    play,
    make_plays_df,
)
from tests.comparison import rows
from tests.metering import metered

AS_OF = date(2024, 10, 27)
NUM_LISTENERS = 500


def make_store(spark, store_dir, history) -> Store:
    store = Store(spark, str(store_dir))
    with store.commit() as commit:
        commit.append(
            layout.HISTORY, union_all(make_df(layout.HISTORY.schema, []), history)
        )
    return store


def one_play_per_listener():
    return make_plays_df(play(n, n, "2024-01-01 10:00") for n in range(NUM_LISTENERS))


def single_play_page(batch_id: int):
    return make_pages_df(page(batch_id, 1, [item(f"2024-10-27T1{batch_id}:00:00Z")]))


def test_single_play_sync_read_cost_is_independent_of_history_size(spark, tmp_path):
    def measure_rows_read(history_size: int) -> int:
        play_ids = F.explode(F.expr(f"sequence(1L, {history_size})"))
        history = make_plays_df([play(0, 1, "2024-01-01")]).withColumn(
            "play_id", play_ids
        )
        history = history.withColumn(
            "played_at_local", F.expr("timestampadd(MINUTE, play_id, played_at_local)")
        )
        store = make_store(
            spark, tmp_path / str(history_size), calendar_columns(history)
        )
        sync.sync_plays(store, single_play_page(1), listeners_frame(), as_of=AS_OF)
        with metered(spark) as metrics:
            result = rows(
                sync.sync_plays(
                    store, single_play_page(2), listeners_frame(), as_of=AS_OF
                )
            )
        assert result == [(1, 0, 1, 0, 2, history_size + 2, True)]
        return metrics.rows_read

    assert measure_rows_read(50_000) == pytest.approx(measure_rows_read(500), abs=20)


def test_incremental_refresh_matches_full_rebuild_for_all_change_types(
    spark, awkward_dir
):
    tables = Tables(spark, awkward_dir)
    store = create_store_from_tables(tables)
    listeners = tables.listeners
    with store.commit() as commit:
        publish.mark_outdated(commit, tables.plays)
        publish.refresh_changed(
            commit, listeners.withColumn("max_history_size", F.lit(2)), AS_OF
        )

    def run_and_collect(job) -> list[list[tuple]]:
        with store.commit() as commit:
            job(commit, listeners, AS_OF)
        written_dfs = (
            commit.read(table, after=commit.number - 1)
            for table in (layout.SNAPSHOTS, layout.REPORTS)
        )
        return [rows(df.drop("backup_id", "committed_at")) for df in written_dfs]

    def assert_refresh_equals_rebuild() -> None:
        for refreshed, rebuilt in zip(
            run_and_collect(publish.refresh_changed), run_and_collect(publish.publish)
        ):
            assert refreshed and refreshed == [
                row for row in rebuilt if row[0] in {row[0] for row in refreshed}
            ]

    sync.migrate_snapshot(store, tables.snapshot_files, listeners)
    transfer.import_tracks(store, tables.track_exports, listeners)
    sync.sync_plays(store, tables.poll_pages, listeners, publish=False)
    assert_refresh_equals_rebuild()
    maintenance.compact_logs(store)
    maintenance.convert_history_timezones(store, listeners)
    assert_refresh_equals_rebuild()


def test_artist_totals_shuffle_only_affected_keys(spark, tmp_path):
    store = make_store(spark, tmp_path / "store", one_play_per_listener())
    for batch_id in range(3):
        sync.append_plays(store, single_play_page(batch_id), listeners_frame())
        with metered(spark) as metrics:
            totals = rollups.update_artist_totals(store)
    assert 0 < metrics.rows_shuffled < 10
    assert rows(totals.groupBy("plays").count()) == [(1, NUM_LISTENERS - 1), (4, 1)]


def test_sessions_shuffle_only_affected_listener(spark, store):
    with running(
        one_play_per_listener(),
        lambda stream: plays.stream_sessions(stream, store, every="0 seconds"),
    ) as send_batch:
        send_batch(one_play_per_listener())
        send_batch(
            make_plays_df(play(day, 1, f"2024-02-{day} 10:00") for day in range(10, 15))
        )
        with metered(spark) as metrics:
            send_batch(
                make_plays_df(
                    [play(1, 1, "2024-01-01 10:10"), play(2, 1, "2024-03-01 10:00")]
                )
            )
    assert 0 < metrics.rows_shuffled < NUM_LISTENERS / 10
    assert rows(store.latest().read(plays.LIVE_SESSIONS, after=2).select("events")) == [
        (1,),
        (2,),
    ]


def test_outages_shuffle_only_affected_listener(spark, store):
    with running(
        make_pages_df(),
        lambda stream: pages.stream_poll_outages(stream, store, every="0 seconds"),
    ) as send_batch:
        for hour in (10, 11):
            send_batch(
                make_pages_df(
                    *(
                        page(n, n, [], f"2024-10-26 {hour}:00")
                        for n in range(NUM_LISTENERS)
                    )
                )
            )
        with metered(spark) as metrics:
            send_batch(make_pages_df(page(1, 1, [], "2024-10-26 12:00")))
    assert 0 < metrics.rows_shuffled < NUM_LISTENERS / 10
    alerts = (
        store.read(pages.POLL_OUTAGES)
        .groupBy(F.isnull("next_ok_at"), "silent_seconds")
        .count()
    )
    assert rows(alerts) == [
        (False, 3600, NUM_LISTENERS + 1),
        (True, 3600, NUM_LISTENERS - 1),
    ]
