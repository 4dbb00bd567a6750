"""Data quality checks for polling, counters and history freshness."""

from pyspark.sql import DataFrame, SparkSession

from playtrail.operators import counters, monitoring
from playtrail.operators.pages import normalize_plays
from playtrail.sources.tables import Tables


def poll_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly polling metrics: volume, duplicate deliveries, failures and empty responses."""
    return monitoring.poll_health(Tables(spark, data_dir).poll_pages)


def poll_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps where plays may have been missed because a full page did not overlap known plays."""
    tables = Tables(spark, data_dir)
    return monitoring.poll_gaps(tables.poll_pages, tables.listeners, tables.plays)


def key_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find key collisions, where polled plays are dropped because distinct instants map to the same local second."""
    tables = Tables(spark, data_dir)
    return monitoring.key_collisions(
        normalize_plays(tables.poll_pages, tables.listeners)
    )


def play_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each listener's busiest 30-minute window, and the plays in excess of what one poll can fetch."""
    return monitoring.play_bursts(Tables(spark, data_dir).plays)


def ingest_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the ingestion lag of plays for each day."""
    return monitoring.ingest_lag(Tables(spark, data_dir).plays)


def counter_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each listener's lifetime counter against the history and the snapshot total."""
    tables = Tables(spark, data_dir)
    return counters.counter_reconciliation(
        tables.play_counters, tables.plays, tables.snapshot_files
    )
