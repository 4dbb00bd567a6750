"""Ingestion of polled pages into the stored history, as individual stages and end to end."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playtrail.operators import history, pages, settings
from playtrail.plans import rollups, sync
from playtrail.queries.common import AS_OF, create_empty_store, create_store_from_tables
from playtrail.schemas import ARRIVAL_ORDER, CALENDAR_COLUMNS, NAME_COLUMNS, PLAY_KEY
from playtrail.sources.layout import HISTORY, LEDGER
from playtrail.sources.tables import Tables


def resolve_settings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the effective settings of every configured or polled listener, and whether they are valid."""
    tables = Tables(spark, data_dir)
    return settings.resolve_settings(tables.listeners, tables.poll_pages)


def read_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per item of each distinct readable page, before any validation."""
    return pages.read_pages(Tables(spark, data_dir).poll_pages)


def flatten_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten deduplicated pages into each item's name columns; a page with no items gets a row at position -1."""
    items = pages.flatten_items(pages.dedup_pages(Tables(spark, data_dir).poll_pages))
    return items.select(*ARRIVAL_ORDER, "listener_id", "is_readable", *NAME_COLUMNS)


def parse_play_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each item's raw and parsed timestamp; the parsed value is null if the raw one is malformed."""
    return pages.parse_play_times(read_pages(spark, data_dir)).select(
        *ARRIVAL_ORDER, "played_at", "played_at_utc"
    )


def localize_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stored play's local time in its listener's current time zone, or null if the zone is unknown."""
    tables = Tables(spark, data_dir)
    localized = pages.localize_plays(
        settings.with_settings(tables.plays, tables.listeners, "zone")
    )
    return localized.select(
        "play_id", "listener_id", "played_at_utc", "played_at_local"
    )


def calendar_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute each stored play's date, hour and weekday from its local time."""
    return pages.calendar_columns(
        Tables(spark, data_dir).plays.select("play_id", "played_at_local")
    )


def normalize_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid polled items as typed plays with local time and calendar columns."""
    tables = Tables(spark, data_dir)
    return pages.normalize_plays(tables.poll_pages, tables.listeners)


def reject_items(spark: SparkSession, data_dir: str, strict: bool = False) -> DataFrame:
    """Quarantine every invalid page and item with its rejection reason; ``strict`` raises on the first instead."""
    tables = Tables(spark, data_dir)
    return sync.reject_items(
        create_empty_store(spark), tables.poll_pages, tables.listeners, strict
    ).drop("page_file")


def dedup_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate plays from overlapping polls, keeping the first arrival for each listener and local second."""
    return history.dedup_plays(normalize_plays(spark, data_dir))


def new_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the polled plays that a sync would insert after backfilling from snapshots, without writing anything."""
    polled = _preview_sync(Tables(spark, data_dir)).filter(
        F.col("batch_id").isNotNull()
    )
    return polled.select(*PLAY_KEY, "played_at_utc", *NAME_COLUMNS, *ARRIVAL_ORDER)


def union_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the history as it would be after a sync, with ``play_id`` in arrival order, without writing anything."""
    tables = Tables(spark, data_dir)
    return history.union_history(tables.plays, _preview_sync(tables)).select(
        *HISTORY.columns, "is_new"
    )


def _preview_sync(tables: Tables) -> DataFrame:
    return sync.preview_sync(
        tables.plays, tables.poll_pages, tables.listeners, tables.snapshot_files
    )


def read_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the stored history with its declared schema; the result is empty before the first write."""
    return Tables(spark, data_dir).plays


def append_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert the polled plays whose key is not yet in the history, and read back the full merged history."""
    tables = Tables(spark, data_dir)
    store = create_store_from_tables(tables)
    sync.append_plays(store, tables.poll_pages, tables.listeners)
    is_new = F.col("batch_id").isNotNull().alias("is_new")
    return store.read(HISTORY).select(
        *PLAY_KEY, "played_at_utc", "played_at_date", *NAME_COLUMNS, is_new
    )


def total_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Increment the lifetime counters, and read back each poll's new play count and running total."""
    tables = Tables(spark, data_dir)
    with create_store_from_tables(tables).commit() as commit:
        sync.ingest(commit, tables.poll_pages, tables.listeners)
    return commit.read(LEDGER)


def migrate_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the history from the snapshot files, and return the inserted plays."""
    tables = Tables(spark, data_dir)
    inserted = sync.migrate_snapshot(
        create_store_from_tables(tables), tables.snapshot_files, tables.listeners
    )
    return inserted.select(*PLAY_KEY, "item_pos", *NAME_COLUMNS, *CALENDAR_COLUMNS)


def sync_plays(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF, strict: bool = False
) -> DataFrame:
    """Run an end-to-end sync, and return each listener's inserted and rejected counts."""
    tables = Tables(spark, data_dir)
    inputs = (tables.poll_pages, tables.listeners, tables.snapshot_files)
    return sync.sync_plays(
        create_store_from_tables(tables), *inputs, as_of, strict, everyone=True
    )


def upsert_artist_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each listener's artist totals, then update them incrementally with the newly polled plays."""
    tables = Tables(spark, data_dir)
    store = create_store_from_tables(tables)
    rollups.update_artist_totals(store)
    sync.append_plays(store, tables.poll_pages, tables.listeners)
    return rollups.update_artist_totals(store)
