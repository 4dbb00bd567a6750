"""Queries that read, update and publish snapshots and reports."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playtrail.operators import backups, history, snapshots
from playtrail.operators.reports import TEXT_COLUMNS
from playtrail.plans import publish, sync
from playtrail.queries.common import AS_OF, create_empty_store, create_store_from_tables
from playtrail.schemas import NAME_COLUMNS
from playtrail.sources.layout import LEDGER, REPORTS, SNAPSHOTS
from playtrail.sources.tables import Tables


def read_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the state of each listener's snapshot file, treating missing or corrupt files as empty."""
    tables = Tables(spark, data_dir)
    return snapshots.read_snapshot(tables.snapshot_files, tables.listeners)


def clean_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each snapshot entry's cleaned values and whether it is valid for migration."""
    return snapshots.clean_snapshot(Tables(spark, data_dir).snapshot_files)


def roll_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the polls onto each snapshot file without using the history, and return the final entries."""
    tables = Tables(spark, data_dir)
    inputs = (
        tables.snapshot_files,
        tables.poll_pages,
        tables.listeners,
        tables.play_counters,
    )
    return sync.roll_snapshot(create_empty_store(spark), *inputs)


def backup_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report what each snapshot backup added and evicted, and the counted plays missing from every backup."""
    return backups.backup_changes(Tables(spark, data_dir).snapshot_backups)


def retain_last(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the plays retained in each listener's snapshot: the latest by arrival order."""
    tables = Tables(spark, data_dir)
    retained = history.retain_last(
        tables.plays.select(*snapshots.ENTRY_COLUMNS), tables.listeners
    )
    return retained.select("listener_id", "play_id", "played_at_local", *NAME_COLUMNS)


def write_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each listener's JSON snapshot, and read back the entries of the written documents."""
    tables = Tables(spark, data_dir)
    with create_store_from_tables(tables).commit() as commit:
        publish.publish_snapshots(commit, tables.listeners)
    entries = snapshots.explode_snapshot_entries(commit.read(SNAPSHOTS))
    return entries.select(
        "listener_id", "item_pos", "total_plays", *NAME_COLUMNS, "played_at"
    )


def resize_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the listeners' settings to a store published with the defaults, and read back the resized snapshots.

    Only snapshots whose length under the listener's configured size differs from the default are returned.
    """
    tables = Tables(spark, data_dir)
    store = create_store_from_tables(tables)
    with store.commit() as commit:
        publish.mark_outdated(commit, tables.plays)
        publish.refresh_changed(commit, tables.listeners.limit(0), AS_OF)
    entries = snapshots.explode_snapshot_entries(
        publish.resize_snapshots(store, tables.listeners)
    )
    return entries.select(
        "listener_id", "item_pos", "total_plays", *NAME_COLUMNS, "played_at"
    )


def listener_reports(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Publish each listener's Markdown report, and read it back with its sections."""
    tables = Tables(spark, data_dir)
    with create_store_from_tables(tables).commit() as commit:
        publish.publish_reports(commit, tables.listeners, as_of)
    return commit.read(REPORTS).select("listener_id", *TEXT_COLUMNS)


def refresh_changed(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Publish for all listeners, ingest the polls, and summarize the documents rebuilt as a result."""
    tables = Tables(spark, data_dir)
    store = create_store_from_tables(tables)
    with store.commit() as commit:
        publish.publish(commit, tables.listeners, as_of)
    with store.commit() as commit:
        sync.ingest(commit, tables.poll_pages, tables.listeners, digest=True)
        publish.refresh_changed(commit, tables.listeners, as_of)

    is_rebuilt = F.col("backup_id") == commit.number
    new_play_counts = (
        commit.read(LEDGER)
        .groupBy("listener_id")
        .agg(F.sum("new_plays").alias("new_plays"))
    )
    snapshot_summaries = snapshots.summarize_rendered_snapshots(
        commit.read(SNAPSHOTS, where=is_rebuilt)
    )
    reports = commit.read(REPORTS, where=is_rebuilt).select(
        "listener_id", "top_artist", "unique_songs"
    )
    return new_play_counts.join(snapshot_summaries, "listener_id").join(
        reports, "listener_id"
    )
