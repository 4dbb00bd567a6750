"""Test that jobs prune reads to the buckets, date partitions and row groups of the affected listeners."""

import json
import re
import shutil
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playtrail.operators import joins, selection
from playtrail.operators.pages import calendar_columns
from playtrail.operators.selection import hash_bucket
from playtrail.plans import digests, maintenance, publish, sync
from playtrail.sources import layout
from playtrail.sources.partitions import BUCKET_COLUMN, ROWS_PER_BUCKET_CONF
from playtrail.sources.store import Store, Table
from playtrail.streaming.plays import LIVE_SESSIONS
from playtrail.streaming.spans import upsert_spans
from tests.builders import make_df, item, listeners_frame, page, make_pages_df, utc
from tests.comparison import rows
from tests.metering import metered

AS_OF = date(2024, 10, 27)
LISTENERS, DAYS, DAILY_PLAYS = 400, 25, 10
NUM_PLAYS = LISTENERS * DAYS * DAILY_PLAYS
NOTES = Table(
    "notes",
    "listener_id BIGINT, topic BIGINT, version INT",
    key=("listener_id", "topic"),
)


@pytest.fixture
def bucket_rows(spark):
    """Yield a function that sets the rows per bucket for the rest of the test."""
    yield lambda count: spark.conf.set(ROWS_PER_BUCKET_CONF, count)
    spark.conf.unset(ROWS_PER_BUCKET_CONF)


def history(ids_df: DataFrame, listener_expr: str, minute_expr: str) -> DataFrame:
    """Generate one play per ID, each with a unique song."""
    return calendar_columns(
        ids_df.selectExpr(
            "id AS play_id",
            f"{listener_expr} AS listener_id",
            "concat('Song ', id) AS song_name",
            "array(concat('Artist ', id % 997)) AS artists",
            "concat('Album ', id) AS album",
            f"TIMESTAMP_NTZ '2024-01-01' + make_interval(0, 0, 0, 0, 0, int({minute_expr})) AS played_at_local",
            *(
                f"timestamp_seconds(1704067200 + 60 * ({minute_expr})) AS {name}"
                for name in ("played_at_utc", "created_at")
            ),
            "bigint(NULL) AS batch_id",
            "int(NULL) AS item_pos",
        )
    )


@pytest.fixture(scope="module")
def digested(spark, tmp_path_factory) -> Path:
    """Build a compacted store with a snapshot size of 20. Each listener's play at index 215 arrives 21 days late."""
    root = tmp_path_factory.mktemp("digested")
    store = Store(spark, str(root))
    index_expr = f"id div {LISTENERS}"
    minute_expr = f"if({index_expr} = 215, 700, {index_expr} div {DAILY_PLAYS} * 1440 + {index_expr} % {DAILY_PLAYS})"
    with store.commit() as commit:
        commit.append(
            layout.HISTORY,
            history(spark.range(NUM_PLAYS), f"id % {LISTENERS}", minute_expr),
        )
    maintenance.compact_history(store)
    spark.conf.set(ROWS_PER_BUCKET_CONF, 4000)
    with store.commit() as commit:
        publish.mark_outdated(commit, make_df("listener_id BIGINT", [(7,)]))
        publish.refresh_changed(commit, sizes(), AS_OF)
    spark.conf.unset(ROWS_PER_BUCKET_CONF)
    return root


@pytest.fixture
def crowd(spark, digested, tmp_path) -> Store:
    return Store(spark, str(shutil.copytree(digested, tmp_path / "crowd")))


def sizes(listener_7_size: int = 20) -> DataFrame:
    return listeners_frame(
        *((n, "UTC", listener_7_size if n == 7 else 20, None) for n in range(LISTENERS))
    )


def get_published_play_indices(store: Store) -> list[int]:
    [(payload,)] = rows(store.read(layout.SNAPSHOTS).select("payload"))
    return [
        int(track["song_name"].removeprefix("Song ")) // LISTENERS
        for track in json.loads(payload)["tracks"]
    ]


def test_syncing_full_page_of_new_songs_reads_small_fraction_of_store(spark, crowd):
    items = [
        item(f"2024-10-27T10:{n:02}:00Z", f"New {n}", [f"Newcomer {n}"], f"Debut {n}")
        for n in range(50)
    ]
    totals_count = crowd.read(layout.SUBJECT_TOTALS).count()
    with metered(spark) as metrics:
        result = rows(
            sync.sync_plays(
                crowd, make_pages_df(page(1, 7, items)), sizes(), as_of=AS_OF
            )
        )
    assert result == [(7, 0, 50, 0, 50, DAYS * DAILY_PLAYS + 50, True)]
    assert (
        totals_count == 3 * NUM_PLAYS
        and metrics.rows_read < totals_count / 30
        and metrics.rows_shuffled < 2000
    )
    assert rows(crowd.read(layout.REPORTS).select("unique_songs")) == [
        (DAYS * DAILY_PLAYS + 50,)
    ]


@pytest.mark.parametrize("listed_ids", [selection.FILTER_IDS, 0])
def test_listener_lookup_scans_only_matching_buckets(
    spark, crowd, monkeypatch, listed_ids
):
    monkeypatch.setattr(selection, "FILTER_IDS", listed_ids)
    [table_dir] = crowd.latest().paths(layout.SUBJECT_TOTALS)
    assert table_dir.endswith("_in64")
    ids_df = (
        spark.range(4 * LISTENERS)
        .toDF("listener_id")
        .filter(hash_bucket("listener_id", 64) < 10)
    )
    keys_df = make_df("listener_id BIGINT", rows(ids_df)[:200])
    bucket_files = [
        path
        for n in range(10)
        for path in Path(table_dir.removeprefix("file:")).glob(
            f"{BUCKET_COLUMN}={n}/*.parquet"
        )
    ]

    pruned_df = crowd.latest().read(layout.SUBJECT_TOTALS, keys_df)
    with metered(spark) as metrics:
        row_count = pruned_df.toArrow().num_rows
    assert (
        row_count
        == metrics.rows_read
        == sum(pq.read_metadata(path).num_rows for path in bucket_files)
        < NUM_PLAYS
    )
    assert re.search(
        rf"PartitionFilters: \[{BUCKET_COLUMN}",
        pruned_df._jdf.queryExecution().executedPlan().toString(),
    )


def test_listener_lookup_reads_stay_bounded_as_table_grows(spark, tmp_path):
    def measure_rows_read(num_listeners: int) -> int:
        notes_df = spark.range(num_listeners * 10).selectExpr(
            "id div 10 AS listener_id", "id AS topic", "0 AS version"
        )
        with Store(spark, str(tmp_path / str(num_listeners))).commit() as commit:
            commit.upsert(NOTES, notes_df, size=num_listeners * 10)
        pruned_df = commit.read(
            NOTES,
            spark.range(0, num_listeners, num_listeners // 200).toDF("listener_id"),
        )
        with metered(spark) as metrics:
            assert pruned_df.toArrow().num_rows == 200 * 10
        return metrics.rows_read

    assert max(measure_rows_read(20_000), measure_rows_read(200_000)) <= 200 * 500


def test_shuffle_is_proportional_to_matches_when_keys_exceed_broadcast_limit(
    spark, crowd, monkeypatch
):
    keys_df = (
        crowd.read(layout.SUBJECT_TOTALS)
        .filter("hash(subject) % 100 = 0")
        .drop("plays")
        .checkpoint()
    )
    monkeypatch.setattr(joins, "BROADCAST_ROWS", 0)
    monkeypatch.setattr(selection, "FILTER_IDS", 0)
    pruned_df = crowd.latest().read(layout.SUBJECT_TOTALS, keys_df.hint("merge"))
    with metered(spark) as metrics:
        matches = rows(pruned_df.drop("plays"))
    assert matches == rows(keys_df) and 2 * len(
        matches
    ) < metrics.rows_shuffled < 4 * len(matches)


def test_small_batch_does_not_shuffle_settings_too_large_to_broadcast(
    spark, crowd, monkeypatch
):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", 100)
    with metered(spark) as metrics:
        sync.sync_plays(
            crowd,
            make_pages_df(page(1, 7, [item("2024-10-27T10:00:00Z")])),
            sizes().hint("merge"),
        )
    assert metrics.rows_shuffled < LISTENERS / 2


def test_upserts_supersede_rows_across_different_bucket_counts(
    spark, store, bucket_rows
):
    bucket_rows(100)
    for version, count in enumerate([1600, 400, 30]):
        with store.commit() as commit:
            notes_df = spark.range(count).selectExpr(
                "id div 2 AS listener_id", "id % 2 AS topic", f"{version} AS version"
            )
            commit.upsert(
                NOTES,
                notes_df.filter("listener_id != 3 OR version = 0"),
                removed=notes_df.filter("listener_id = 3"),
            )
    assert [
        path.partition("write=")[2].partition("_in")[2] for path in commit.paths(NOTES)
    ] == ["16", "4", ""]
    keys_df = make_df(
        "listener_id BIGINT, topic BIGINT",
        [(3, 0), (4, 1), (150, 0), (700, 1), (9999, 0)],
    )
    assert rows(commit.read(NOTES, keys_df)) == [(4, 1, 2), (150, 0, 1), (700, 1, 0)]
    maintenance.compact_logs(store, [NOTES])
    assert rows(store.latest().read(NOTES, keys_df)) == rows(
        commit.read(NOTES, keys_df)
    )
    assert store.read(NOTES).count() == 1598


@pytest.mark.parametrize("size, dates", [(5, 0), (45, 4), (10_000, DAYS - 2)])
def test_snapshot_resize_reads_only_required_date_partitions(
    spark, crowd, monkeypatch, size, dates
):
    dates_read = []
    original_on_dates = digests.on_dates
    monkeypatch.setattr(
        digests,
        "on_dates",
        lambda days: dates_read.extend(days) or original_on_dates(days),
    )
    assert publish.resize_snapshots(crowd, sizes(size)).count() == 1
    assert get_published_play_indices(crowd) == list(range(DAYS * DAILY_PLAYS))[-size:]
    assert len(dates_read) == dates
    assert publish.resize_snapshots(crowd, sizes(size)).isEmpty()


def test_sync_after_snapshot_size_increase_avoids_full_history_scan(spark, crowd):
    new_page = page(1, 7, [item("2024-10-27T10:00:00Z", f"Song {NUM_PLAYS}")])
    with metered(spark) as metrics:
        sync.sync_plays(crowd, make_pages_df(new_page), sizes(30), as_of=AS_OF)
    assert (
        get_published_play_indices(crowd) == list(range(DAYS * DAILY_PLAYS + 1))[-30:]
    )
    assert metrics.rows_read < NUM_PLAYS / 5


def test_bloom_filters_skip_row_groups_without_matching_listener(
    spark, store, tmp_path
):
    # Each file spans nearly the full ID range and has too many distinct IDs for dictionary encoding.
    plays_df = history(
        spark.range(0, 40_000, numPartitions=8), "id % 5000 * 8 + id div 5000", "0"
    )
    with store.commit() as commit:
        commit.append(layout.HISTORY, plays_df)
    plays_df.write.parquet(baseline_path := str(tmp_path / "plain"))
    for stored_df, expected_rows_read in [
        (spark.read.parquet(baseline_path), 40_000),
        (store.read(layout.HISTORY), 5000),
    ]:
        with metered(spark) as metrics:
            assert len(rows(stored_df.filter("listener_id = 20001"))) == 1
        assert metrics.rows_read == expected_rows_read


def test_session_upsert_reads_old_sessions_only_for_listeners_with_late_events(
    spark, store, bucket_rows
):
    bucket_rows(2000)
    start_ts = utc("2024-01-01").timestamp()

    def upsert_events(first_day: int, num_days: int, *late_events: tuple) -> None:
        events_df = spark.range(LISTENERS * num_days).select(
            (F.col("id") % LISTENERS).alias("listener_id"),
            F.timestamp_seconds(
                start_ts + 86_400 * (first_day + F.expr(f"id div {LISTENERS}"))
            ).alias("at"),
        )
        with store.commit() as commit:
            upsert_spans(
                commit,
                LIVE_SESSIONS,
                events_df.union(make_df("id BIGINT, at TIMESTAMP_LTZ", late_events)),
                "at",
                1800,
            )

    upsert_events(0, 200)
    with metered(spark) as metrics:
        upsert_events(200, 1, (7, utc("2024-01-05 00:20")))
    assert metrics.rows_read < LISTENERS * 200 / 5
    assert rows(store.read(LIVE_SESSIONS).groupBy("events").count()) == [
        (1, LISTENERS * 201 - 1),
        (2, 1),
    ]
