"""Typed readers for a directory of input tables stored as ``<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from playtrail import schemas
from playtrail.session import create_empty_df
from playtrail.sources import files


class Tables:
    """The input tables in a directory. A table that has not been written yet is read as an empty DataFrame."""

    def __init__(self, spark: SparkSession, folder: str):
        if not files.exists(spark, folder):
            raise FileNotFoundError(folder)
        self.spark = spark
        self.folder = folder.rstrip("/")

    def path(self, name: str) -> str | None:
        """Return the path of the named table, or None if it does not exist."""
        path = f"{self.folder}/{name}.parquet"
        return path if files.exists(self.spark, path) else None

    @property
    def plays(self) -> DataFrame:
        """The stored play history, one row per play."""
        return self._read("plays", schemas.PLAYS_SCHEMA)

    @property
    def listeners(self) -> DataFrame:
        """Each listener's settings."""
        return self._read("listeners", schemas.LISTENERS_SCHEMA)

    @property
    def play_counters(self) -> DataFrame:
        """Each listener's lifetime play count, which may differ from their row count in the history."""
        return self._read("play_counters", schemas.PLAY_COUNTERS_SCHEMA)

    @property
    def poll_pages(self) -> DataFrame:
        """The raw responses from polling for recent plays."""
        return self._spread(
            self._read("poll_pages", schemas.POLL_PAGES_SCHEMA), "batch_id"
        )

    @property
    def snapshot_files(self) -> DataFrame:
        """Each listener's JSON snapshot."""
        return self._spread(
            self._read("snapshot_files", schemas.SNAPSHOT_FILES_SCHEMA), "listener_id"
        )

    @property
    def snapshot_backups(self) -> DataFrame:
        """Earlier versions of the snapshots."""
        return self._spread(
            self._read("snapshot_backups", schemas.SNAPSHOT_BACKUPS_SCHEMA), "backup_id"
        )

    @property
    def track_exports(self) -> DataFrame:
        """History tables exported from single-listener databases."""
        return self._spread(
            self._read("track_exports", schemas.TRACK_EXPORTS_SCHEMA),
            "listener_id",
            "row_id",
        )

    def _read(self, name: str, schema: str) -> DataFrame:
        path = self.path(name)
        return (
            self.spark.read.schema(schema).parquet(path)
            if path
            else create_empty_df(self.spark, schema)
        )

    def _spread(self, df: DataFrame, *partition_cols: str) -> DataFrame:
        """Repartition text data that compresses into fewer input splits than there are cores to parse it."""
        parallelism = self.spark.sparkContext.defaultParallelism
        return (
            df.repartition(parallelism, *partition_cols)
            if df.rdd.getNumPartitions() < parallelism
            else df
        )
