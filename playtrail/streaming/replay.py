"""Replay a stored table through a streaming job, for example to backfill a new stream."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from playtrail.operators.sequences import SLICE_COLUMN, slice_by_quantile
from playtrail.session import (
    SHUFFLE_PARTITIONS_CONF,
    new_scratch_path,
    setting,
    get_shuffle_partitions,
)
from playtrail.sources import files

_ROWS_PER_STATE_PARTITION = 100_000


def replay_as_stream(
    table: DataFrame,
    order_col: str,
    start: Callable[[DataFrame], StreamingQuery],
    num_batches: int = 3,
) -> None:
    """Write all rows to a landing directory in batches of ascending ``order_col``, running the stream after each.

    ``start`` receives the streaming DataFrame. Its query stops once it has processed all available data, so
    each later batch is handled by a query that resumes from the checkpoint.
    """
    spark = table.sparkSession
    staging_dir = new_scratch_path(spark, "staging")
    landing_dir = new_scratch_path(spark, "landing")
    staged = slice_by_quantile(table, order_col, num_batches).withColumnRenamed(
        SLICE_COLUMN, "delivery"
    )
    staged.write.parquet(staging_dir, partitionBy="delivery")
    # Spark never coalesces state partitions, so avoid over-partitioning the state for a small table.
    target_partitions = max(
        spark.sparkContext.defaultParallelism,
        table.count() // _ROWS_PER_STATE_PARTITION,
    )
    state_partitions = min(get_shuffle_partitions(spark), target_partitions)
    for name in sorted(
        files.list_names(spark, staging_dir),
        key=lambda name: int(name.partition("=")[2]),
    ):
        files.move(spark, f"{staging_dir}/{name}", f"{landing_dir}/{name}")
        with setting(spark, SHUFFLE_PARTITIONS_CONF, state_partitions):
            query = start(
                spark.readStream.schema(table.schema).parquet(
                    landing_dir, recursiveFileLookup=True
                )
            )
        query.awaitTermination()


@contextmanager
def running(
    table: DataFrame, start: Callable[[DataFrame], StreamingQuery]
) -> Iterator[Callable[[DataFrame], None]]:
    """Run a query within a ``with`` block, yielding a function that feeds it rows of ``table`` and awaits processing."""
    spark = table.sparkSession
    landing_dir = new_scratch_path(spark, "landing")
    files.make_dir(spark, landing_dir)
    query = start(
        spark.readStream.schema(table.schema).parquet(
            landing_dir, recursiveFileLookup=True
        )
    )

    def feed_batch(batch_df: DataFrame) -> None:
        staging_dir = new_scratch_path(spark, "delivery")
        batch_df.write.parquet(staging_dir)
        files.move(
            spark, staging_dir, f"{landing_dir}/{staging_dir.rpartition('/')[2]}"
        )
        # Wait twice: the first call may return based on a directory listing that started before the move.
        query.processAllAvailable()
        query.processAllAvailable()

    try:
        yield feed_batch
    finally:
        query.stop()
