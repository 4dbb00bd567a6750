"""SparkSession configuration and helpers, including the shared directory for intermediate results."""

import sys
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"
SHUFFLE_PARTITIONS_CONF = "spark.sql.shuffle.partitions"

SESSION_CONFIG = {
    "spark.ui.enabled": "false",
    # Split join partitions skewed by a hot listener key, even if that adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Let Spark clean up checkpoints from completed micro-batches and iterations.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Unlike the default INT96, this type has the statistics needed for data skipping on timestamps.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # One sync generates more than the default 100 cached classes, so a stream would recompile in every batch.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Capturing the Python call site of every column expression takes longer than planning most jobs.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Streams keep state for every key they have seen, which would not fit on the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

_CONFIG_LOCK = threading.RLock()


def session_builder(app_name: str = "playtrail") -> SparkSession.Builder:
    """Return a session builder with the recommended configuration. Query results do not depend on it."""
    return SparkSession.builder.appName(app_name).config(map=SESSION_CONFIG)


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors, as configured by ``spark.checkpoint.dir``.

    The setting is optional only in local mode, which falls back to a temporary directory.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get(CHECKPOINT_DIR_CONF, None) or sc.getCheckpointDir()
    if not shared_dir:
        if not sc.master.startswith("local"):
            raise ValueError(
                f"set {CHECKPOINT_DIR_CONF} to a folder that all executors share"
            )
        shared_dir = tempfile.mkdtemp(prefix="playtrail-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique, unused path in the shared directory."""
    return f"{get_shared_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` as a reliable checkpoint, which survives executor loss."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


@contextmanager
def cached_by(rows: DataFrame, *key: str) -> Iterator[DataFrame]:
    """Temporarily cache ``rows`` partitioned and sorted by ``key``, so repeated joins do not reshuffle them."""
    cached_df = (
        rows.repartition(get_shuffle_partitions(rows.sparkSession), *key)
        .sortWithinPartitions(*key)
        .persist()
    )
    try:
        cached_df.count()
        yield cached_df
    finally:
        cached_df.unpersist()


@contextmanager
def setting(spark: SparkSession, name: str, value: object) -> Iterator[None]:
    """Temporarily override a session config value, restoring it on exit."""
    with _CONFIG_LOCK:
        previous_value = spark.conf.get(name)
        spark.conf.set(name, str(value))
        try:
            yield
        finally:
            spark.conf.set(name, previous_value)


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list:
    """Run independent steps concurrently, so their Spark jobs can use otherwise idle executors.

    Returns the results in input order. Exceptions are raised only after all steps have finished.
    """
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get(SHUFFLE_PARTITIONS_CONF))


def create_empty_df(spark: SparkSession, schema: str) -> DataFrame:
    """Create a DataFrame with the given schema that the optimizer recognizes as empty."""
    return spark.createDataFrame([], schema).limit(0)


def register_pickle_by_value(module_name: str) -> None:
    """Pickle a module's functions by value, so executors do not need the package installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
