"""Tests for history import, export, restore, timezone conversion and compaction, and for derived tables."""

from datetime import timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from playtrail import schemas
from playtrail.operators.exports import to_export_layout
from playtrail.operators.groups import union_all
from playtrail.operators.sketches import unique_rollup
from playtrail.plans import maintenance, publish, rollups, sync, transfer
from playtrail.queries.common import create_store_from_tables
from playtrail.session import setting
from playtrail.sources import exports, files, layout
from playtrail.sources.tables import Tables
from tests.builders import (
    make_df,
    item,
    listeners_frame,
    page,
    make_pages_df,
    play,
    make_plays_df,
    utc,
    wall,
)
from tests.comparison import rows
from tests.metering import metered

CONTENT_COLUMNS = (*schemas.PLAY_KEY, *schemas.NAME_COLUMNS, *schemas.CALENDAR_COLUMNS)


@pytest.fixture
def tables(spark, awkward_dir) -> Tables:
    return Tables(spark, awkward_dir)


def append(store, plays, by_date=False) -> None:
    with store.commit() as commit:
        commit.append(
            layout.HISTORY,
            union_all(
                make_plays_df(plays), make_df(layout.HISTORY.schema, [])
            ).coalesce(1),
            by_date,
        )


def count_files_per_day(store) -> dict[int, int]:
    file_stats_df = maintenance.collect_file_stats(store.read(layout.HISTORY))
    return dict(rows(file_stats_df.groupBy(F.day("played_at_date")).sum("files")))


def test_export_import_round_trip_preserves_plays_and_order(tables, store, tmp_path):
    exported_df = transfer.export_tracks(tables.plays, str(tmp_path / "first"))
    transfer.import_tracks(store, exported_df, tables.listeners)
    assert rows(store.read(layout.HISTORY).select(*CONTENT_COLUMNS)) == rows(
        tables.plays.select(*CONTENT_COLUMNS)
    )
    reexported_df = transfer.export_tracks(
        store.read(layout.HISTORY), str(tmp_path / "second")
    )
    assert rows(reexported_df.drop("created_at")) == rows(
        exported_df.drop("created_at")
    )


def test_external_reader_sees_only_latest_export_via_pointer_file(
    spark, tables, tmp_path
):
    export_dir = tmp_path / "export"
    with setting(spark, "spark.sql.files.maxRecordsPerFile", 100):
        previous_df = transfer.export_tracks(tables.plays, str(export_dir))
    assert len(previous_df.inputFiles()) > 1
    transfer.export_tracks(
        make_plays_df([play(5, 1, "2024-02-07 06:03:48.9", lag=None)]), str(export_dir)
    )
    expected = [
        (
            1,
            1,
            "Intro",
            '["Ann"]',
            "Hits",
            "07/02/2024 - 06:03:48",
            "2024-02-07",
            6,
            "Wednesday",
            None,
        )
    ]
    current_dir = export_dir / max(export_dir.glob("export-*.txt")).read_text().strip()
    assert [
        tuple(row.values()) for row in pq.read_table(current_dir).to_pylist()
    ] == expected
    assert (
        rows(spark.read.parquet(str(current_dir)))
        == rows(exports.read_export(spark, str(export_dir)))
        == expected
    )
    assert previous_df.count() == tables.plays.count()


@pytest.mark.parametrize("step", ["rows", "create_text", "move"])
def test_export_failure_at_any_step_preserves_previous_export(
    spark, tmp_path, monkeypatch, address, step
):
    export_dir = address(tmp_path / "export")
    old_df, new_df = (
        make_plays_df(play(n, 1, f"2024-02-07 06:0{n}") for n in range(count))
        for count in (2, 3)
    )
    before = rows(transfer.export_tracks(old_df, export_dir))
    with monkeypatch.context() as patch, pytest.raises(Exception, match="(?i)by.zero"):
        if step == "rows":
            exports.write_export(
                to_export_layout(new_df).withColumn(
                    "row_id", F.expr("1 div (row_id - 3)")
                ),
                export_dir,
            )
        patch.setattr(files, step, lambda *_: 1 / 0)
        transfer.export_tracks(new_df, export_dir)
    assert rows(exports.read_export(spark, export_dir)) == before
    assert exports.list_superseded_exports(spark, export_dir) == []

    assert (
        transfer.export_tracks(new_df, export_dir).count()
        == exports.read_export(spark, export_dir).count()
        == 3
    )
    assert len(exports.list_superseded_exports(spark, export_dir)) == 2


def test_export_rejects_directory_with_unrelated_files(tables, tmp_path):
    (tmp_path / "notes.txt").touch()
    with pytest.raises(FileExistsError, match="notes.txt"):
        transfer.export_tracks(tables.plays, str(tmp_path))


def test_import_preserves_existing_plays_quarantines_invalid_rows_and_is_idempotent(
    tables,
):
    store = create_store_from_tables(tables)
    first_run_df = transfer.import_tracks(store, tables.track_exports, tables.listeners)
    outcome_counts = dict(rows(first_run_df.groupBy("outcome").count()))
    history_df = store.read(layout.HISTORY).select(*tables.plays.columns)
    assert tables.plays.exceptAll(history_df).isEmpty()
    assert history_df.count() == tables.plays.count() + outcome_counts["inserted"]

    second_run_df = transfer.import_tracks(
        store, tables.track_exports, tables.listeners
    )
    assert second_run_df.filter("outcome IN ('inserted', 'duplicate')").isEmpty()
    assert (
        store.read(layout.REJECTED_EXPORTS).count()
        == outcome_counts["bad_time"] + outcome_counts["bad_artists"]
    )


def test_lost_history_is_restored_from_published_snapshots(tables, store):
    large_snapshot_settings_df = (
        tables.plays.select("listener_id")
        .distinct()
        .selectExpr("*", "'UTC'", "10000", "50")
    )
    with create_store_from_tables(tables).commit() as commit:
        publish.publish_snapshots(
            commit, large_snapshot_settings_df.toDF(*tables.listeners.columns)
        )
    backups_df = commit.read(layout.SNAPSHOT_BACKUPS)
    assert (
        transfer.restore_from_backups(store, backups_df, tables.listeners)
        .filter("in_history")
        .isEmpty()
    )
    assert rows(store.read(layout.HISTORY).select(*CONTENT_COLUMNS)) == rows(
        tables.plays.select(*CONTENT_COLUMNS)
    )
    assert (
        transfer.restore_from_backups(store, backups_df, tables.listeners)
        .filter("NOT in_history")
        .isEmpty()
    )


def test_timezone_conversion_updates_history_quarantines_key_collisions_and_is_idempotent(
    tables,
):
    store = create_store_from_tables(tables)
    changes = {
        row[0]: row
        for row in rows(maintenance.convert_history_timezones(store, tables.listeners))
    }
    expected, displaced = [], []
    for row in rows(tables.plays):
        _, _, _, local_time, *calendar_fields, is_retained = changes.get(
            row[0], (None, None, None, row[5], *row[7:10], True)
        )
        if is_retained:
            expected.append((*row[:5], local_time, row[6], *calendar_fields, row[10]))
        else:
            displaced.append(row)

    assert (
        displaced
        and rows(store.read(layout.DISPLACED_PLAYS).select(*tables.plays.columns))
        == displaced
    )
    assert rows(store.read(layout.HISTORY).select(*tables.plays.columns)) == expected
    assert rows(maintenance.convert_history_timezones(store, tables.listeners)) == []


def test_timezone_conversion_does_not_rewrite_unaffected_partitions(store):
    append(
        store,
        [play(1, 1, "2024-01-01 23:00"), play(2, 2, "2024-01-02 12:00")],
        by_date=True,
    )
    _, unaffected_partition = store.latest().paths(layout.HISTORY)
    maintenance.convert_history_timezones(
        store, listeners_frame((1, "Asia/Tokyo", None, None))
    )
    assert unaffected_partition in store.latest().paths(layout.HISTORY)
    assert rows(store.read(layout.STALE_LISTENERS)) == [(1,)]
    local_times_df = store.read(layout.HISTORY).select("play_id", "played_at_local")
    assert rows(local_times_df) == [
        (1, wall("2024-01-02 08:00")),
        (2, wall("2024-01-02 12:00")),
    ]


def test_date_filter_still_prunes_partitions_after_timezone_conversion(spark, store):
    append(
        store,
        [
            play(10 * day + n, n, f"2024-01-0{day} 20:00")
            for day in range(1, 6)
            for n in (1, 2)
        ],
        by_date=True,
    )
    maintenance.convert_history_timezones(
        store, listeners_frame((1, "Asia/Tokyo", None, None))
    )
    assert [path[-10:] for path in store.latest().paths(layout.HISTORY)] == [
        f"2024-01-0{day}" for day in range(1, 7)
    ]
    with metered(spark) as metrics:
        actual = rows(
            store.read(layout.HISTORY)
            .filter("played_at_date = '2024-01-03'")
            .select("play_id")
        )
    assert (actual, metrics.rows_read) == ([(21,), (32,)], 2)


def test_compaction_merges_fragmented_partitions_and_recovers_from_failure(
    store, monkeypatch
):
    append(
        store,
        [play(1, 1, "2024-01-01 10:00"), play(2, 1, "2024-01-02 10:00")],
        by_date=True,
    )
    append(
        store,
        [play(3, 1, "2024-01-02 11:00"), play(4, 1, "2024-01-03 11:00")],
        by_date=True,
    )
    append(store, [play(5, 1, "2024-01-03 12:00"), play(6, 1, "2024-01-04 12:00")])
    before = rows(store.read(layout.HISTORY))
    compact_partition = store.latest().paths(layout.HISTORY)[0]

    def fail_commit(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="stopped"):
        patch.setattr(files, "create_text", fail_commit)
        maintenance.compact_history(store)
    assert (rows(store.read(layout.HISTORY)), count_files_per_day(store)) == (
        before,
        {1: 1, 2: 2, 3: 2, 4: 1},
    )

    maintenance.compact_history(store)
    assert (rows(store.read(layout.HISTORY)), count_files_per_day(store)) == (
        before,
        {1: 1, 2: 1, 3: 1, 4: 1},
    )
    assert compact_partition in store.latest().paths(layout.HISTORY)
    assert maintenance.compact_history(store).filter("rewritten").isEmpty()

    # Superseded: one partition of the first append, the other two appends, and the failed compaction's output.
    superseded = tuple(store.superseded_paths())
    assert len(superseded) == 4
    assert not any(
        path.startswith(superseded) for path in store.latest().paths(layout.HISTORY)
    )


def test_compaction_splits_large_partition_into_multiple_files(store):
    for batch in range(6):
        play_ids = range(500 * batch, 500 * batch + 500)
        append(
            store,
            [
                play(n, 1, utc("2024-01-01") + timedelta(seconds=n), f"Song {n}")
                for n in play_ids
            ],
        )
    size_bytes = maintenance.collect_file_stats(store.read(layout.HISTORY)).first()[
        "bytes"
    ]
    maintenance.compact_history(store, target_bytes=size_bytes // 4 + 1)
    assert 1 < count_files_per_day(store)[1] <= 4
    assert rows(store.read(layout.HISTORY).select("play_id")) == [
        (n,) for n in range(3000)
    ]


def test_compaction_does_not_rewrite_full_partition_for_late_play(store):
    append(
        store,
        [play(n, n, "2024-01-01 10:00", f"Song {n}") for n in range(2000)],
        by_date=True,
    )
    [full_partition] = store.latest().paths(layout.HISTORY)
    size_bytes = maintenance.collect_file_stats(store.read(layout.HISTORY)).first()[
        "bytes"
    ]
    append(store, [play(2000, 1, "2024-01-01 11:00")])
    maintenance.compact_history(store, target_bytes=size_bytes)
    assert full_partition in store.latest().paths(layout.HISTORY)
    assert (store.read(layout.HISTORY).count(), count_files_per_day(store)) == (
        2001,
        {1: 2},
    )


def test_rollups_count_each_play_once_and_rebuild_after_timezone_conversion(store):
    def ingest_page(batch_id, *items):
        sync.append_plays(
            store, make_pages_df(page(batch_id, 1, list(items))), listeners_frame()
        )

    ingest_page(1, item("2024-01-31T23:00:00Z", artists=["Ann", "Ann", "Bo"]))
    rollups.update_artist_totals(store)
    rollups.update_daily_sketches(store)
    ingest_page(2, item("2024-01-31T10:00:00Z", artists=["Ann", "Cy"]))
    late_play_time = wall("2024-01-31 10:00")
    latest_time = wall("2024-01-31 23:00")
    assert rows(rollups.update_artist_totals(store)) == [
        (1, "Ann", 3, 1, latest_time, "updated"),
        (1, "Bo", 1, 0, latest_time, "unchanged"),
        (1, "Cy", 1, 1, late_play_time, "inserted"),
    ]
    assert rows(rollups.update_artist_totals(store).select("plays", "added")) == [
        (1, 0),
        (1, 0),
        (3, 0),
    ]
    assert rows(unique_rollup(rollups.update_daily_sketches(store)))[-1] == (
        "all",
        2,
        1,
        3,
        1,
        2,
    )

    maintenance.convert_history_timezones(
        store, listeners_frame((1, "Asia/Tokyo", None, None))
    )
    assert rows(rollups.update_artist_totals(store))[0][:5] == (
        1,
        "Ann",
        3,
        3,
        wall("2024-02-01 08:00"),
    )
    periods_df = unique_rollup(rollups.update_daily_sketches(store)).select(
        "period_name", "plays"
    )
    assert rows(periods_df) == [("2024", 2), ("2024-01", 1), ("2024-02", 1), ("all", 2)]


def test_history_bootstrapped_from_date_partitioned_table_supports_append_and_compaction(
    store, tmp_path
):
    existing_df = make_plays_df(
        [play(7, 1, "2024-01-01 10:00"), play(8, 1, "2024-01-02 10:00")]
    )
    existing_df.write.parquet(str(tmp_path / "plays"), partitionBy="played_at_date")
    transfer.bootstrap_history(store, str(tmp_path / "plays"))
    pages_df = make_pages_df(
        page(1, 1, [item("2024-01-02T11:00:00Z"), item("2024-01-02T10:00:00Z")])
    )
    sync.append_plays(store, pages_df, listeners_frame())
    maintenance.compact_history(store)
    assert rows(
        store.read(layout.HISTORY).select("play_id", F.day("played_at_date"))
    ) == [(7, 1), (8, 2), (9, 2)]
    assert count_files_per_day(store) == {1: 1, 2: 1}


def test_bootstrap_requires_empty_store(tables):
    with pytest.raises(ValueError, match="not empty"):
        transfer.bootstrap_history(
            create_store_from_tables(tables), tables.path("plays")
        )
