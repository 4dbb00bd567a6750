"""Play history operators: deduplication, incremental merges, retention and time zone changes."""

from bisect import bisect_right
from collections.abc import Iterable, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playtrail import defaults
from playtrail.functions.times import local_to_instant, to_local_ntz
from playtrail.functions.zones import resolve_zone_name
from playtrail.operators import joins
from playtrail.operators.groups import union_all
from playtrail.operators.pages import calendar_columns
from playtrail.operators.ranking import window_group_limit_threshold, top_k
from playtrail.operators.selection import Selection
from playtrail.operators.settings import get_defaults, resolve_settings, with_settings
from playtrail.schemas import (
    ARRIVAL_ORDER,
    CALENDAR_COLUMNS,
    LISTENER_KEY,
    NAME_COLUMNS,
    PLAY_KEY,
    TIME_ORDER,
)
from playtrail.session import materialize


def dedup_by_arrival(
    plays: DataFrame, arrival_order: Sequence[str] = ARRIVAL_ORDER, *aggregates: Column
) -> DataFrame:
    """Return the first row by ``arrival_order`` for each play key, plus any per-key ``aggregates``.

    Uses an aggregation so that heavily duplicated plays are combined map-side, before the shuffle.
    """
    value_cols = [name for name in plays.columns if name not in PLAY_KEY]
    deduped = plays.groupBy(*PLAY_KEY).agg(
        F.min_by(F.struct(*value_cols), F.struct(*arrival_order)).alias("_first"),
        *aggregates,
    )
    return deduped.select(
        *("_first.*" if name == "_first" else name for name in deduped.columns)
    )


def dedup_plays(plays: DataFrame) -> DataFrame:
    """Deduplicate polled plays, keeping each key's first arrival and its row count in ``copies``."""
    polled = plays.select(*PLAY_KEY, "played_at_utc", *NAME_COLUMNS, *ARRIVAL_ORDER)
    return dedup_by_arrival(polled, ARRIVAL_ORDER, F.count("*").alias("copies"))


def count_by_date(
    plays: DataFrame, local_time_col: str = "played_at_local"
) -> dict[str, int]:
    """Count rows per ISO date of a local time column. Only one row per date is collected to the driver."""
    daily_counts = (
        plays.groupBy(F.col(local_time_col).cast("date").alias("day")).count().dropna()
    )
    return dict(daily_counts.select(F.col("day").cast("string"), "count").collect())


def on_dates(days: Iterable[str], day: str = "played_at_date") -> Column:
    """Build a filter on ISO dates that is pushed down to the scan to prune partitions and row groups."""
    literals = ", ".join(f"DATE '{iso_date}'" for iso_date in days)
    return F.expr(f"{day} IN ({literals})") if literals else F.lit(False)


def prune_history(
    history: DataFrame, incoming: DataFrame, date_counts: dict[str, int] | None = None
) -> DataFrame:
    """Return a subset of the history that includes every stored play whose key is in ``incoming``.

    Only the incoming dates are read. Most of those have just a few late-arriving plays; their keys are
    broadcast, up to a fixed row limit, so only the stored plays of high-volume dates are shuffled.
    If ``date_counts`` is omitted, it is computed with ``count_by_date``, which evaluates ``incoming``.
    """
    date_counts = count_by_date(incoming) if date_counts is None else date_counts
    days = sorted(date_counts, key=date_counts.get)
    cutoff = bisect_right(
        list(accumulate(map(date_counts.get, days))), joins.BROADCAST_ROWS
    )
    broadcast_keys = incoming.filter(
        on_dates(days[:cutoff], "date(played_at_local)")
    ).select(*PLAY_KEY)
    matches = history.filter(on_dates(days[:cutoff])).join(
        F.broadcast(broadcast_keys), list(PLAY_KEY), "left_semi"
    )
    return matches.unionByName(history.filter(on_dates(days[cutoff:])))


def candidate_history_keys(history: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return the play keys from ``prune_history``, for joining with the incoming plays."""
    return prune_history(history, incoming).select(*PLAY_KEY)


def new_plays(
    incoming: DataFrame,
    history: DataFrame,
    arrival_order: Sequence[str] = ARRIVAL_ORDER,
    date_counts: dict[str, int] | None = None,
) -> DataFrame:
    """Return the first arrival of each key not in the history, however old. Stored plays take precedence.

    Overlapping polls mostly repeat stored plays, so a large batch is anti-joined on its keys alone.
    This filters out those plays before their name columns are sorted and shuffled.
    """
    date_counts = count_by_date(incoming) if date_counts is None else date_counts
    candidates = prune_history(history, incoming, date_counts)
    incoming_count = sum(date_counts.values())
    if incoming_count <= joins.LANE_ROWS:
        return dedup_by_arrival(incoming, arrival_order).join(
            candidates, list(PLAY_KEY), "left_anti"
        )
    new_keys = materialize(
        incoming.select(*PLAY_KEY)
        .distinct()
        .join(candidates, list(PLAY_KEY), "left_anti")
    )
    key = F.struct(*PLAY_KEY).alias("_play_key")
    key_hash = F.xxhash64(*PLAY_KEY).alias("_play_hash")
    new_hashes = Selection.of(new_keys.select(key_hash))
    if 2 * new_hashes.count < incoming_count:
        incoming = new_hashes.narrow(incoming.select("*", key_hash)).drop("_play_hash")
    deduped = dedup_by_arrival(incoming, arrival_order).select("*", key)
    return deduped.join(new_keys.select(key), "_play_key", "left_semi").drop(
        "_play_key"
    )


def union_history(history: DataFrame, added: DataFrame) -> DataFrame:
    """Union stored and added plays, flagged by ``is_new``. Columns missing on one side are filled with nulls."""
    return union_all(
        history.withColumn("is_new", F.lit(False)),
        added.withColumn("is_new", F.lit(True)),
    )


def with_utc_timestamps(plays: DataFrame, listeners: DataFrame) -> DataFrame:
    """Add ``played_at_utc`` to plays that only have a local time, such as snapshots and exports.

    The local time is interpreted in the listener's time zone, or in the default zone if that is unknown.
    """
    default_zone = resolve_zone_name(get_defaults(listeners).zone_name)
    instant = local_to_instant(
        F.col("played_at_local"), F.coalesce("zone", F.lit(default_zone))
    )
    return (
        with_settings(plays, listeners, "zone")
        .withColumn("played_at_utc", instant)
        .drop("zone")
    )


def recent_plays(plays: DataFrame, n: int = defaults.PAGE_SIZE) -> DataFrame:
    """Return each listener's latest ``n`` plays by play time, ranked by ``recency`` (1 is the latest)."""
    latest = top_k(
        plays, LISTENER_KEY, [F.desc(name) for name in TIME_ORDER], n, rank="recency"
    )
    return latest.select(
        "listener_id", "recency", "play_id", "played_at_utc", *NAME_COLUMNS
    )


def retain_last(plays: DataFrame, listeners: DataFrame) -> DataFrame:
    """Keep each listener's last ``snapshot_size`` plays by arrival, adding that column and ``recency`` (1 is last).

    A single pass with a map-side group limit covers typical snapshot sizes. Earlier plays are ranked with
    a range sort only for listeners who reach that limit and have a larger ``snapshot_size``.
    """
    max_configured_size = (
        resolve_settings(listeners).agg(F.max("snapshot_size")).first()[0] or 0
    )
    max_size = max(max_configured_size, get_defaults(listeners).snapshot_size)
    group_limit = min(max_size, window_group_limit_threshold(plays.sparkSession))

    def take_latest(df: DataFrame, limit: int | None, rank_offset: int) -> DataFrame:
        ranked = top_k(df, LISTENER_KEY, [F.desc("play_id")], limit, rank="recency")
        ranked = ranked.withColumn("recency", F.col("recency") + rank_offset)
        return with_settings(ranked, listeners, "snapshot_size").filter(
            "recency <= snapshot_size"
        )

    if max_size == group_limit:
        return take_latest(plays, group_limit, 0)
    retained = materialize(take_latest(plays, group_limit, 0))
    cutoff_plays = retained.filter(
        (F.col("recency") == group_limit) & (F.col("snapshot_size") > group_limit)
    )
    return (
        retained
        if cutoff_plays.isEmpty()
        else retained.unionByName(
            take_latest(plays_before(plays, cutoff_plays), None, group_limit)
        )
    )


def drop_evicted_plays(plays: DataFrame, listeners: DataFrame) -> DataFrame:
    """Drop plays that no longer fit in the listener's snapshot. Only ids are ranked, to avoid shuffling names."""
    oldest_retained = retain_last(
        plays.select("listener_id", "play_id"), listeners
    ).filter("recency = snapshot_size")
    bounds = materialize(
        oldest_retained.select("listener_id", F.col("play_id").alias("_bound"))
    )
    with_bounds = joins.lookup_join(plays, bounds, "listener_id", "left")
    return with_bounds.filter("_bound IS NULL OR play_id >= _bound").select(
        *plays.columns
    )


def sort_for_compression(plays: DataFrame) -> DataFrame:
    """Cluster plays by album within each partition so that repeated names compress well in a shuffle."""
    return plays.sortWithinPartitions(F.hash("album"))


def repartition_by_listener(plays: DataFrame) -> DataFrame:
    """Repartition plays by listener. Expects plays that are already limited to the snapshot size."""
    return sort_for_compression(plays).repartition("listener_id")


def plays_before(plays: DataFrame, cutoff_plays: DataFrame) -> DataFrame:
    """Return the plays that arrived before each listener's single row in the materialized ``cutoff_plays``."""
    bounds = cutoff_plays.select("listener_id", F.col("play_id").alias("_bound"))
    return (
        joins.lookup_join(plays, bounds, "listener_id")
        .filter("play_id < _bound")
        .select(*plays.columns)
    )


def zone_changes(plays: DataFrame, listeners: DataFrame) -> DataFrame:
    """Return the plays to update or drop when local times are recomputed in the listeners' current zones.

    On a key collision, the first arrival is flagged as ``kept``. Plays with an unknown zone are unchanged.
    """
    play_times = plays.select(
        "play_id",
        "listener_id",
        F.col("played_at_local").alias("old_local"),
        "played_at_utc",
    )
    shifted = materialize(
        with_settings(play_times, listeners, "zone")
        .withColumn("new_local", to_local_ntz(F.col("played_at_utc"), F.col("zone")))
        .filter(F.col("new_local") != F.col("old_local"))
        .drop("played_at_utc", "zone")
    )
    # Stored keys are unique, so an unchanged play can only collide with the new key of a shifted play.
    existing = prune_history(
        plays, shifted.withColumnRenamed("new_local", "played_at_local")
    )
    unchanged = existing.join(shifted, "play_id", "left_anti").selectExpr(
        "play_id",
        "listener_id",
        "played_at_local AS old_local",
        "played_at_local AS new_local",
    )
    candidates = shifted.unionByName(unchanged)

    key = ["listener_id", "new_local"]
    changes = (
        joins.skew_join(
            candidates,
            candidates.groupBy(*key).agg(F.min("play_id").alias("first_id")),
            key,
        )
        .withColumn("kept", F.col("play_id") == F.col("first_id"))
        .filter("new_local != old_local OR NOT kept")
    )
    return calendar_columns(changes, "new_local").select(
        *shifted.columns, *CALENDAR_COLUMNS, "kept"
    )


def apply_zone_changes(plays: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply the updates and deletions from ``zone_changes``, leaving all other plays unchanged."""
    column_mapping = {
        "played_at_local": "new_local",
        **{name: name for name in CALENDAR_COLUMNS},
    }
    changes_by_play = changes.select(
        "play_id", F.struct("kept", *column_mapping.values()).alias("_change")
    )
    return (
        joins.lookup_join(plays, changes_by_play, "play_id", "left")
        .filter(F.col("_change").isNull() | F.col("_change.kept"))
        .withColumns(
            {
                name: F.coalesce(f"_change.{source}", name)
                for name, source in column_mapping.items()
            }
        )
        .select(*plays.columns)
    )
