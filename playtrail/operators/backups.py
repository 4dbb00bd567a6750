"""Extract plays and version-to-version changes from snapshot backups."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playtrail.functions.times import parse_local_timestamp
from playtrail.operators.history import dedup_by_arrival, candidate_history_keys
from playtrail.operators.sequences import slice_by_quantile, with_previous
from playtrail.operators.snapshots import (
    has_null_name,
    parse_snapshots,
    valid_snapshot_entries,
)
from playtrail.schemas import LISTENER_KEY, NAME_COLUMNS, PLAY_KEY
from playtrail.session import materialize


def extract_backup_plays(backups: DataFrame, history: DataFrame) -> DataFrame:
    """Return the first backed-up record of each play across all parseable versions, with an ``in_history`` flag."""
    entries = valid_snapshot_entries(backups).select(
        *PLAY_KEY,
        *NAME_COLUMNS,
        F.col("backup_id").alias("first_backup_id"),
        "item_pos"
    )
    version_count = F.count_distinct("first_backup_id").alias("versions")
    plays = materialize(
        dedup_by_arrival(entries, ["first_backup_id", "item_pos"], version_count)
    )
    existing_keys = candidate_history_keys(history, plays).withColumn(
        "in_history", F.lit(True)
    )
    return plays.join(existing_keys, list(PLAY_KEY), "left").fillna(
        {"in_history": False}
    )


def backup_changes(backups: DataFrame) -> DataFrame:
    """Count the plays each parseable version added and evicted, and the counter change that additions do not explain.

    A version's timestamps come from a single document, so they are compared as arrays without exploding. Null or
    missing ``tracks`` are treated as empty. A version stored across multiple rows is merged before comparison.
    """
    timestamps = F.transform(
        "document.tracks",
        lambda entry: F.when(
            ~has_null_name(entry), parse_local_timestamp(entry["played_at"])
        ),
    )
    timestamps = F.coalesce(F.array_compact(timestamps), F.array())
    version_struct = F.struct(
        "backup_id", "document.total_plays", timestamps.alias("times")
    )
    parsed = parse_snapshots(backups).select(
        "backup_id",
        "listener_id",
        F.when(F.col("document").isNotNull(), version_struct).alias("this"),
    )
    valid_versions = materialize(parsed).filter(F.col("this").isNotNull())
    if "first_pos" in backups.columns:
        merged_version = F.any_value("this").withField(
            "times", F.flatten(F.collect_list("this.times"))
        )
        valid_versions = valid_versions.groupBy("backup_id", "listener_id").agg(
            merged_version.alias("this")
        )
    version_pairs = with_previous(
        slice_by_quantile(valid_versions, "backup_id"),
        LISTENER_KEY,
        ["backup_id"],
        "this",
        "previous",
    )
    return (
        version_pairs.filter(F.col("previous").isNotNull())
        .select(
            "backup_id",
            "listener_id",
            F.col("previous.backup_id").alias("previous_backup_id"),
            F.size(F.array_except("this.times", "previous.times"))
            .cast("long")
            .alias("added"),
            F.size(F.array_except("previous.times", "this.times"))
            .cast("long")
            .alias("evicted"),
            (F.col("this.total_plays") - F.col("previous.total_plays")).alias(
                "counter_step"
            ),
        )
        .withColumn("unexplained", F.col("counter_step") - F.col("added"))
    )
