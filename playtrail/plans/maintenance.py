"""Maintenance jobs that rewrite part of a store, leaving unaffected folders untouched."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playtrail.operators.history import (
    apply_zone_changes,
    count_by_date,
    on_dates,
    zone_changes,
)
from playtrail.operators.joins import lookup_join
from playtrail.operators.thinning import VERSION_KEY, classify_backup_versions
from playtrail.plans.publish import mark_outdated
from playtrail.plans.rollups import invalidate_rollups
from playtrail.session import materialize, get_shuffle_partitions
from playtrail.sources.layout import (
    DISPLACED_PLAYS,
    HISTORY,
    KEYED_TABLES,
    LOG_TABLES,
    SNAPSHOT_BACKUPS,
    UNREADABLE_BACKUPS,
)
from playtrail.sources.partitions import DATE_PARTITION_PREFIX
from playtrail.sources.store import Store, Table

TARGET_FILE_BYTES = 256 * 1024 * 1024


def convert_history_timezones(store: Store, listeners: DataFrame) -> DataFrame:
    """Convert the history to the listeners' current time zones and return the affected plays.

    On a key collision the earlier arrival is kept, and the other plays move unchanged to ``DISPLACED_PLAYS``.
    Rewritten plays are partitioned by their new date, so partition pruning keeps working.
    """

    def convert_plays(plays: DataFrame) -> DataFrame:
        return apply_zone_changes(plays, changes).hint("rebalance", "played_at_date")

    with store.commit() as commit:
        history = commit.read(HISTORY)
        changes = materialize(zone_changes(history, listeners))
        date_counts = count_by_date(changes, "old_local")
        if date_counts:
            dropped_ids = changes.filter(~F.col("kept")).select("play_id")
            commit.append(
                DISPLACED_PLAYS,
                lookup_join(
                    history.filter(on_dates(date_counts)),
                    dropped_ids,
                    "play_id",
                    "left_semi",
                ),
            )
            commit.rewrite_dates(HISTORY, date_counts, convert_plays, by_date=True)
            invalidate_rollups(commit)
            mark_outdated(commit, changes)
    return changes


def collect_file_stats(history: DataFrame) -> DataFrame:
    """Return the file count (``files``) and size (``bytes``) of a stored history per date and partition ``folder``.

    ``folder`` is null for mixed-date files, whose bytes are allocated to each date in proportion to its row count.
    """
    split_cols = ["path", "split_start", "split_bytes"]
    row_fraction = F.col("count") / F.sum("count").over(Window.partitionBy(*split_cols))
    folder = F.regexp_substr(
        "path", F.lit(f"{HISTORY.name}/write=[^/]+{DATE_PARTITION_PREFIX}[^/]+")
    )
    return (
        history.select(
            "played_at_date",
            F.input_file_name().alias("path"),
            F.input_file_block_start().alias("split_start"),
            F.input_file_block_length().alias("split_bytes"),
        )
        .groupBy("played_at_date", *split_cols)
        .count()
        .withColumn("bytes", row_fraction * F.col("split_bytes"))
        .groupBy("played_at_date", folder.alias("folder"))
        .agg(
            F.count_distinct("path").alias("files"),
            F.ceil(F.sum("bytes")).alias("bytes"),
        )
    )


def compact_history(store: Store, target_bytes: int = TARGET_FILE_BYTES) -> DataFrame:
    """Compact each date's small files into one folder with files of about ``target_bytes``.

    Folders whose files are already large enough are skipped, so a few late-arriving plays do not trigger a rewrite
    of the whole date. Returns each date's file count before compaction (``files``) and whether it was ``rewritten``.
    """
    with store.commit() as commit:
        file_stats = materialize(collect_file_stats(commit.read(HISTORY)))
        is_compacted = F.col("folder").isNotNull() & (
            F.col("bytes") / F.col("files") >= target_bytes / 2
        )
        compaction_plan = (
            file_stats.filter(~is_compacted)
            .groupBy("played_at_date")
            .agg(
                F.sum("files").alias("files"),
                F.ceil(F.sum("bytes") / target_bytes).alias("parts"),
                F.bool_or(F.col("folder").isNull()).alias("is_mixed"),
            )
            .filter("is_mixed OR files > parts")
            .select("played_at_date", "parts")
        )
        # Safe to collect and broadcast: with one row per date or folder, the size is bounded by the date range.
        parts_by_date = dict(
            compaction_plan.select(
                F.col("played_at_date").cast("string"), "parts"
            ).collect()
        )
        compacted_folders = {
            folder
            for (folder,) in file_stats.filter(is_compacted).select("folder").collect()
        }

        def repartition_plays(plays: DataFrame) -> DataFrame:
            bucket = F.pmod(F.xxhash64("play_id"), F.col("parts"))
            num_partitions = max(
                get_shuffle_partitions(store.spark),
                sum(count for count in parts_by_date.values() if count > 1),
            )
            return (
                plays.join(F.broadcast(compaction_plan), "played_at_date", "left")
                .repartition(num_partitions, "played_at_date", bucket)
                .sortWithinPartitions(
                    "played_at_date", "listener_id", "played_at_local"
                )
            )

        if parts_by_date:
            commit.rewrite_dates(
                HISTORY,
                parts_by_date,
                repartition_plays,
                by_date=True,
                spare=compacted_folders,
            )
    return (
        file_stats.groupBy("played_at_date")
        .agg(F.sum("files").alias("files"))
        .withColumn("rewritten", on_dates(parts_by_date))
    )


def compact_logs(store: Store, keyed_tables: Sequence[Table] = KEYED_TABLES) -> None:
    """Compact the per-run folders of the log and keyed tables. Previously compacted log folders are not rewritten."""
    with store.commit() as commit:
        for table in LOG_TABLES:
            commit.merge_recent(table)
        for table in keyed_tables:
            commit.merge_updates(table)


def prune_backups(store: Store, table: Table = SNAPSHOT_BACKUPS) -> DataFrame:
    """Prune a table of snapshot versions to those needed to cover every play, and return each version's outcome.

    Retained versions are unchanged, and unreadable ones move to ``UNREADABLE_BACKUPS``. Both writes share one commit,
    so an interrupted run loses no data. The job is idempotent: a second run writes nothing.
    """
    with store.commit() as commit:
        backups = commit.read(table)
        outcomes = materialize(classify_backup_versions(backups))

        def filter_by_outcome(outcome: str) -> DataFrame:
            version_keys = outcomes.filter(F.col("outcome") == outcome).select(
                *VERSION_KEY
            )
            return lookup_join(backups, version_keys, list(VERSION_KEY), "left_semi")

        if not outcomes.filter("outcome != 'kept'").isEmpty():
            commit.append(UNREADABLE_BACKUPS, filter_by_outcome("unreadable"))
            commit.replace(table, filter_by_outcome("kept"))
    return outcomes
