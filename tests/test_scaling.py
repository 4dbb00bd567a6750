"""Test that query plans run in the JVM, avoid unnecessary reads, and spread skewed listener keys across tasks."""

import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from playtrail import session
from playtrail.operators import history, joins, sequences
from playtrail.operators.groups import union_all
from playtrail.operators.ranking import assign_row_numbers
from playtrail.operators.summary import stats_summary
from playtrail.queries import documents, figures, habits, health, ingest, rankings
from playtrail.queries.common import load_reference_sql
from playtrail.schemas import LISTENER_KEY
from playtrail.sources.layout import HISTORY
from playtrail.sources.tables import Tables
from tests.builders import make_df, item, page, play, make_plays_df, write_tables
from tests.comparison import assert_matches_sql, rows
from tests.metering import metered


def get_executed_plan(df) -> str:
    return re.sub(r"#\d+L?", "", df._jdf.queryExecution().executedPlan().toString())


@pytest.fixture
def eager_to_split(spark):
    """Return a session with automatic broadcast joins disabled and low AQE skew thresholds."""
    skew_session = spark.newSession()
    skew_session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    skew_session.conf.set("spark.sql.adaptive.forceOptimizeSkewedJoin", "false")
    skew_session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "8k")
    skew_session.conf.set(
        "spark.sql.adaptive.coalescePartitions.minPartitionSize", "1k"
    )
    skew_session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "8k"
    )
    skew_session.conf.set("spark.sql.adaptive.skewJoin.skewedPartitionFactor", "1.5")
    return skew_session


@pytest.mark.parametrize(
    "query",
    [
        ingest.normalize_plays,
        documents.clean_snapshot,
        figures.stats_summary,
        figures.stats_summary_overall,
        habits.listening_sessions,
        habits.taste_diversity,
        habits.rolling_audience,
        health.play_bursts,
    ],
)
def test_plans_have_no_python_udfs_or_cross_joins(spark, sample_dir, query):
    assert not re.search(
        "Python|Pandas|Cartesian|NestedLoop",
        get_executed_plan(query(spark, sample_dir)),
    )


def test_chart_prunes_columns_and_avoids_global_sort(spark, sample_dir):
    plan = get_executed_plan(rankings.top_artists(spark, sample_dir))
    assert "ReadSchema: struct<artists:array<string>>" in plan
    assert "TakeOrderedAndProject" in plan


@pytest.mark.parametrize(
    "query", [rankings.ranked_chart, figures.recent_plays, habits.forgotten_favourites]
)
def test_top_n_applies_partial_limit_before_shuffle(spark, sample_dir, query):
    assert re.search(
        "WindowGroupLimit .*Partial", get_executed_plan(query(spark, sample_dir))
    )


@pytest.mark.parametrize(
    "query", [figures.stats_summary, habits.song_transitions, habits.fan_standing]
)
def test_plan_branches_reuse_shuffle_exchange(spark, sample_dir, query):
    result_df = query(spark, sample_dir)
    result_df.collect()
    assert "ReusedExchange" in get_executed_plan(result_df)


@pytest.mark.parametrize("by", [LISTENER_KEY, ()])
def test_summary_scans_plays_twice(spark, sample_dir, by):
    plays_df = Tables(spark, sample_dir).plays
    summary_df = stats_summary(plays_df, by=by)
    with metered(spark) as metrics:
        summary_df.collect()
    assert (
        get_executed_plan(summary_df)
        .partition("== Initial Plan ==")[0]
        .count("FileScan")
        == 2
    )
    assert metrics.rows_read == 2 * plays_df.count()


def test_history_key_lookup_scans_only_incoming_date_partitions(store):
    stored_df = make_plays_df(
        play(day, 1, f"2024-01-0{day} 10:00") for day in range(1, 6)
    )
    with store.commit() as commit:
        commit.append(
            HISTORY, union_all(stored_df, make_df(HISTORY.schema, [])), by_date=True
        )
    keys_df = history.candidate_history_keys(
        store.read(HISTORY), make_plays_df([play(9, 1, "2024-01-03 10:00")])
    )
    assert re.search(
        r"PartitionFilters: \[[^]]*played_at_date = 2024-01-03",
        get_executed_plan(keys_df),
    )
    assert history.count_by_date(keys_df) == {"2024-01-03": 1}


def test_skew_join_splits_hot_key_between_aggregations_on_join_key(eager_to_split):
    events_df = eager_to_split.range(0, 90_000, numPartitions=8).selectExpr(
        "id", "if(id % 3 = 0, 0, id % 1000) AS key"
    )
    joined_df = (
        joins.skew_join(events_df, events_df.groupBy("key").count(), "key")
        .groupBy("key", "id")
        .agg(F.max("count"))
    )
    assert len(joined_df.collect()) == 90_000
    assert "skew=true" in get_executed_plan(joined_df)


def test_repeated_join_spreads_hot_key_across_partitions(spark, monkeypatch):
    monkeypatch.setattr(joins, "LANE_ROWS", 100)
    events_df = spark.range(9000).selectExpr(
        "id", "if(id % 3 = 0, 0, id % 1000 + 1) AS key"
    )
    with joins.repeated_join(events_df, "key", "id") as join:
        joined_df = join(spark.range(1001).toDF("key"))
        joined_rows = rows(joined_df.select("id", "key", F.spark_partition_id()))
    assert [row[:2] for row in joined_rows] == rows(events_df)
    assert (
        max(
            Counter(
                partition_id for _, key, partition_id in joined_rows if key == 0
            ).values()
        )
        < 1000
    )


def test_poll_gaps_splits_skewed_pages_when_joining_history(eager_to_split, tmp_path):
    pages = [
        page(n, n % 1000 * (n % 2), [item(f"2024-10-26T10:00:00.{n:06}Z")])
        for n in range(12_000)
    ]
    listeners = [(n, None, None, 1) for n in range(1000)]
    input_dir = write_tables(
        tmp_path,
        plays=[play(1, 0, "2024-01-01")],
        poll_pages=pages,
        listeners=listeners,
    )
    gaps_df = health.poll_gaps(eager_to_split, input_dir)
    assert gaps_df.collect()
    assert re.search(r"\w+Join.*", get_executed_plan(gaps_df))[0].startswith(
        "SortMergeJoin(skew=true) [listener_id, _hash]"
    )


def test_results_are_unchanged_when_tables_exceed_broadcast_limit(
    eager_to_split, awkward_dir, monkeypatch
):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", 0)
    assert "Broadcast" not in get_executed_plan(
        ingest.normalize_plays(eager_to_split, awkward_dir)
    )
    refreshed_df = documents.refresh_changed(eager_to_split, awkward_dir)
    assert_matches_sql(refreshed_df, awkward_dir, load_reference_sql("refresh_changed"))


def test_history_key_lookup_handles_small_and_large_date_partitions(
    spark, awkward_dir, monkeypatch
):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", 10)
    assert_matches_sql(
        ingest.migrate_snapshot(spark, awkward_dir),
        awkward_dir,
        load_reference_sql("migrate_snapshot"),
    )


def test_quantile_slices_are_balanced_for_skewed_play_ids(spark):
    ids_df = spark.range(8000).selectExpr(
        "0L AS listener_id", "id", "if(id < 7990, id, id * 1000000000000) AS play_id"
    )
    sliced_df = sequences.slice_by_quantile(ids_df, "play_id")
    assert (
        max(
            count
            for _, count in rows(sliced_df.groupBy(sequences.SLICE_COLUMN).count())
        )
        <= 1250
    )
    running_sum_df = sequences.with_running_sum(
        sliced_df, LISTENER_KEY, ["play_id"], F.lit(1), "place"
    )
    assert rows(running_sum_df.select("id", "place")) == [
        (n, n + 1) for n in range(8000)
    ]


def test_row_numbers_are_contiguous_across_partitions(eager_to_split):
    numbered_df, count = assign_row_numbers(
        eager_to_split.range(20_000), [F.desc("id")], "place", start=5
    )
    assert numbered_df.rdd.getNumPartitions() > 1
    assert (count, rows(numbered_df)) == (
        20_000,
        [(n, 20_004 - n) for n in range(20_000)],
    )


def test_scratch_paths_use_shared_directory(spark):
    shared_dir = session.get_shared_dir(spark)
    assert shared_dir == spark.conf.get(session.CHECKPOINT_DIR_CONF, shared_dir)
    assert session.new_scratch_path(spark, "store").startswith(f"{shared_dir}/store-")
