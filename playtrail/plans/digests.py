"""Per-listener summary tables (digests) used to rebuild documents without scanning the history.

They hold the plays in the snapshot, play totals per artist, album and song, one metrics row whose size is
bounded by the date range, and the play dates of the listener's arrival runs. They are built from the full history
once, and again after a time zone change. Later updates are incremental: they read only the plays added since the
previous update, however those were ingested, and only the buckets of the affected listeners.
"""

from dataclasses import replace
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playtrail.defaults import SUMMARY_TOP_N
from playtrail.functions.numbers import average_per_day, coalesce_zero
from playtrail.operators import joins
from playtrail.operators.charts import (
    CHARTS,
    SUBJECT_KEY,
    in_chart,
    rank_artists,
    count_subject_plays,
)
from playtrail.operators.groups import union_all
from playtrail.operators.history import (
    sort_for_compression,
    count_by_date,
    on_dates,
    plays_before,
    retain_last,
    drop_evicted_plays,
)
from playtrail.operators.joins import lookup_join
from playtrail.operators.selection import Selection
from playtrail.operators.settings import with_settings
from playtrail.operators.snapshots import ENTRY_COLUMNS
from playtrail.operators.streaks import activity_stats
from playtrail.plans.rollups import consume_unprocessed_plays, read_unprocessed_plays
from playtrail.schemas import LISTENER_KEY, NAME_COLUMNS, SONG_KEY
from playtrail.session import run_concurrently, materialize
from playtrail.sources.layout import (
    ARRIVAL_RUNS,
    SUMMARY_TABLES,
    HISTORY,
    LISTENER_METRICS,
    SNAPSHOT_TAILS,
    SUBJECT_TOTALS,
)
from playtrail.sources.partitions import (
    BUCKET_COLUMN,
    get_bucket_count,
    repartition_by_bucket,
    assign_buckets,
)
from playtrail.sources.store import Commit, Version

_UNIQUE_COUNT_COLUMNS = {chart: f"unique_{chart}s" for chart in CHARTS}
# Write totals with the extra columns the listener metrics need, so they can be read back without a separate checkpoint.
_ENRICHED_SUBJECT_TOTALS = replace(
    SUBJECT_TOTALS,
    schema=f"{SUBJECT_TOTALS.schema}, chart STRING, artist STRING, is_new BOOLEAN",
)


def update_digests(commit: Commit, listeners: DataFrame) -> None:
    """Merge unprocessed plays into the summary tables."""
    # If any summary table is missing, rebuild all of them from the full history.
    if not all(map(commit.paths, SUMMARY_TABLES)):
        commit.marks.pop(LISTENER_METRICS.name, None)
    plays = consume_unprocessed_plays(commit, LISTENER_METRICS)
    if plays is None:
        return
    changed_listeners = None
    if commit.paths(LISTENER_METRICS):
        plays = materialize(plays)
        changed_listeners = Selection.of(
            materialize(plays.select("listener_id").distinct())
        )
    else:
        for table in SUMMARY_TABLES:
            commit.clear(table)
    run_concurrently(
        commit.spark,
        lambda: _update_listener_metrics(commit, plays, changed_listeners),
        lambda: update_recent_plays(commit, changed_listeners, listeners, plays),
    )


def update_recent_plays(
    commit: Commit,
    changed_listeners: Selection | None,
    listeners: DataFrame,
    *added: DataFrame,
) -> None:
    """Merge ``added`` with the stored recent plays of any ``changed_listeners``, and trim to the current snapshot sizes."""
    candidates = list(added)
    if changed_listeners is not None:
        listeners = changed_listeners.narrow(listeners)
        stored_plays = materialize(commit.read(SNAPSHOT_TAILS, changed_listeners))
        candidates.append(stored_plays)
        # Backfill older plays only for listeners whose snapshot was full and whose snapshot size has increased.
        oldest_plays = stored_plays.filter("recency = snapshot_size").select(
            "listener_id", "play_id", "recency"
        )
        to_backfill = materialize(
            with_settings(oldest_plays, listeners, "snapshot_size").filter(
                "snapshot_size > recency"
            )
        )
        if not to_backfill.isEmpty():
            candidates.append(materialize(_read_earlier_plays(commit, to_backfill)))
    plays = union_all(*(df.select(*ENTRY_COLUMNS) for df in candidates))
    size = plays.count()
    commit.upsert(SNAPSHOT_TAILS, _trim_recent_plays(plays, listeners, size), size=size)


def count_history_plays(version: Version, only: Selection | None = None) -> DataFrame:
    """Return ``history_plays`` for all listeners, or those in ``only``, by adding unprocessed plays to the stored counts."""
    plays = read_unprocessed_plays(version, LISTENER_METRICS, only).withColumn(
        "plays", F.lit(1)
    )
    if LISTENER_METRICS.name in version.marks:
        plays = union_all(plays, version.read(LISTENER_METRICS, only))
    return plays.groupBy("listener_id").agg(F.sum("plays").alias("history_plays"))


def build_report_summaries(
    metrics: DataFrame, counters: DataFrame, as_of: date
) -> DataFrame:
    """Add the summary columns used in reports to ``LISTENER_METRICS`` rows."""
    active_dates = metrics.select(
        "listener_id", F.explode("days").alias("played_at_date")
    )
    streaks = activity_stats(active_dates, as_of).select(
        "listener_id", "current_streak", "longest_streak"
    )
    return (
        metrics.join(streaks, "listener_id")
        .join(counters, "listener_id", "left")
        .withColumn("total_plays", coalesce_zero("play_count"))
        .withColumn("daily_average", average_per_day(F.col("plays"), F.size("days")))
        .withColumn(
            "plays_by_hour",
            F.expr(
                "transform(hours, (plays, hour) -> struct(hour AS hour, plays AS plays))"
            ),
        )
    )


def _trim_recent_plays(plays: DataFrame, listeners: DataFrame, size: int) -> DataFrame:
    """Return the same rows as ``retain_last``. With multiple buckets, shuffle only those rows, directly by bucket."""
    if get_bucket_count(plays.sparkSession, size) == 1:
        return retain_last(plays, listeners)
    recent_plays = with_settings(
        drop_evicted_plays(plays, listeners), listeners, "snapshot_size"
    )
    recency = F.row_number().over(
        Window.partitionBy("listener_id", BUCKET_COLUMN).orderBy(F.desc("play_id"))
    )
    ranked = repartition_by_bucket(sort_for_compression(recent_plays), size).withColumn(
        "recency", recency
    )
    return assign_buckets(ranked.filter("recency <= snapshot_size"), size)


def _build_arrival_runs(plays: DataFrame) -> tuple[DataFrame, int, int]:
    """Return materialized ``ARRIVAL_RUNS`` rows with hourly play counts, the row count and the approximate listener count."""
    id_bounds = F.min("play_id").alias("first_id"), F.max("play_id").alias("last_id")
    count_aggs = F.count("*").alias("plays"), _hourly_array(
        "count_if(played_at_hour = {hour})"
    )
    runs = materialize(
        plays.groupBy("listener_id", "played_at_date").agg(*id_bounds, *count_aggs)
    )
    return (
        runs,
        *runs.agg(F.count("*"), F.approx_count_distinct("listener_id", 0.2)).first(),
    )


def _hourly_array(expr_template: str) -> Column:
    return F.expr(
        f"array({', '.join(expr_template.format(hour=hour) for hour in range(24))}) AS hours"
    )


def _read_earlier_plays(version: Version, to_backfill: DataFrame) -> DataFrame:
    """Read enough plays before each listener's ``play_id`` to fill a snapshot of the new ``snapshot_size``.

    Arrival runs are accumulated from newest to oldest until one fills the snapshot. Only the dates of runs
    that end at or after the start of that run are read, so a late-arriving play adds just one more date.
    """
    runs = lookup_join(
        version.read(ARRIVAL_RUNS, to_backfill.select("listener_id")),
        to_backfill,
        "listener_id",
    )
    listener_window = Window.partitionBy("listener_id")
    flagged_runs = runs.withColumn(
        "is_full",
        F.sum("plays").over(listener_window.orderBy(F.desc("first_id")))
        >= F.col("snapshot_size"),
    )
    flagged_runs = flagged_runs.withColumn(
        "stop_id",
        F.max(F.when(F.col("is_full"), F.col("first_id"))).over(listener_window),
    )
    required_runs = flagged_runs.filter(
        "first_id < play_id AND (stop_id IS NULL OR last_id >= stop_id)"
    )
    listener_dates = materialize(
        required_runs.select("listener_id", "played_at_date").distinct()
    )
    date_counts = count_by_date(listener_dates, "played_at_date")
    return plays_before(
        version.on_days(date_counts).read(
            HISTORY, listener_dates, where=on_dates(date_counts)
        ),
        to_backfill,
    )


def _update_listener_metrics(
    commit: Commit, plays: DataFrame, changed_listeners: Selection | None
) -> None:
    totals, (runs, run_count, listener_count) = run_concurrently(
        commit.spark,
        lambda: _upsert_subject_totals(commit, plays),
        lambda: _build_arrival_runs(plays),
    )
    existing_metrics = commit.read(LISTENER_METRICS, changed_listeners)
    run_concurrently(
        commit.spark,
        lambda: commit.upsert(
            LISTENER_METRICS,
            _merge_listener_metrics(existing_metrics, runs, totals),
            size=listener_count,
        ),
        lambda: commit.upsert(ARRIVAL_RUNS, runs, size=run_count),
    )


def _merge_listener_metrics(
    existing_metrics: DataFrame, runs: DataFrame, totals: DataFrame
) -> DataFrame:
    """Merge new runs and totals into the metrics. Totals only increase, so only previous top and just-played artists are ranked."""
    previous_top_artists = existing_metrics.select(
        "listener_id", F.inline("top_artists").alias("artist", "plays")
    )
    candidates = union_all(
        totals.filter("chart = 'artist'"), previous_top_artists
    ).groupBy("listener_id", "artist")
    top_artists = rank_artists(
        candidates.agg(F.max("plays").alias("plays")), LISTENER_KEY, SUMMARY_TOP_N
    )
    daily_counts = runs.select(
        "listener_id", "plays", F.array("played_at_date").alias("days"), "hours"
    )
    new_subject_counts = (
        totals.filter("is_new")
        .groupBy("listener_id")
        .agg(
            *(
                F.count(in_chart(chart)).alias(name)
                for chart, name in _UNIQUE_COUNT_COLUMNS.items()
            )
        )
    )
    ranked_entries = top_artists.selectExpr(
        "listener_id",
        "struct(chart_rank, struct(artist AS name, plays) AS entry) AS place",
    )
    return (
        union_all(
            existing_metrics.drop("top_artists"),
            daily_counts,
            new_subject_counts,
            ranked_entries,
        )
        .groupBy("listener_id")
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("plays", *_UNIQUE_COUNT_COLUMNS.values())
            ),
            F.sort_array(F.collect_list("place"))["entry"].alias("top_artists"),
            F.array_distinct(F.flatten(F.collect_list("days"))).alias("days"),
            _hourly_array("sum(hours[{hour}])"),
        )
    )


def _upsert_subject_totals(commit: Commit, plays: DataFrame) -> DataFrame:
    """Upsert and return the totals of the subjects in ``plays``. ``is_new`` flags subjects that are new to the listener."""
    size = 0 if commit.paths(SUBJECT_TOTALS) else _approx_subject_count(plays)
    if get_bucket_count(commit.spark, size) > 1:
        totals = _compute_initial_totals(
            plays.select("listener_id", *NAME_COLUMNS), size
        )
    else:
        join_key = list(SUBJECT_TOTALS.key)
        deltas = materialize(
            _to_subject_deltas(count_subject_plays(plays, LISTENER_KEY))
        )
        changed_keys = Selection.of(deltas.select(*join_key))
        totals = deltas.join(
            commit.read(SUBJECT_TOTALS, changed_keys), join_key, "left"
        )
        size = changed_keys.count
        totals = totals.withColumns(
            {
                "is_new": F.col("plays").isNull(),
                "plays": coalesce_zero("plays") + F.col("gain"),
            }
        )
    commit.upsert(_ENRICHED_SUBJECT_TOTALS, totals, size=size)
    return commit.last_written(_ENRICHED_SUBJECT_TOTALS)


def _approx_subject_count(plays: DataFrame) -> int:
    subject_hashes = (
        F.xxhash64("listener_id", *key_columns)
        for key_columns in (SONG_KEY, ["album"], ["artists"])
    )
    return sum(
        plays.agg(
            *(
                F.approx_count_distinct(subject_hash, 0.07)
                for subject_hash in subject_hashes
            )
        ).first()
    )


def _compute_initial_totals(plays: DataFrame, size: int) -> DataFrame:
    """Aggregate totals in the tasks that write them. Only hot listeners' plays are spread across all tasks, to avoid skew."""
    hot_listeners = materialize(
        plays.groupBy("listener_id").count().filter(F.col("count") > joins.LANE_ROWS)
    )
    non_hot_plays = repartition_by_bucket(
        sort_for_compression(
            lookup_join(plays, hot_listeners, "listener_id", "left_anti")
        ),
        size,
    )
    subject_counts = count_subject_plays(non_hot_plays, [BUCKET_COLUMN, *LISTENER_KEY])
    if not hot_listeners.isEmpty():
        hot_subject_counts = count_subject_plays(
            lookup_join(plays, hot_listeners, "listener_id", "left_semi"), LISTENER_KEY
        )
        subject_counts = union_all(
            subject_counts, hot_subject_counts.hint("rebalance", "listener_id")
        )
    return assign_buckets(
        _to_subject_deltas(subject_counts).withColumns(
            {"is_new": F.lit(True), "plays": F.col("gain")}
        ),
        size,
    )


def _to_subject_deltas(subject_counts: DataFrame) -> DataFrame:
    return subject_counts.select(
        "listener_id",
        F.unhex(F.md5(F.to_json(F.struct(*SUBJECT_KEY)))).alias("subject"),
        "chart",
        in_chart("artist", "name").alias("artist"),
        F.col("plays").alias("gain"),
    )
