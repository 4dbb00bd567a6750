"""Parquet partitioning and indexing for partition pruning and data skipping.

The play history is partitioned by date and has Bloom filters on ``listener_id``. Tables keyed by listener
are bucketed by a hash of that column. The bucket count scales with the size of each write and is appended to
the directory name, so a small update stays a single file and a batch reads only the buckets it touches in a
large table. Within a bucket, rows are sorted by the hash and stored in small pages, so looking up a few
listeners reads little more than their own rows, even once a table has outgrown the maximum bucket count.
"""

import re
from collections import defaultdict
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession

from playtrail.operators.selection import (
    MAX_BUCKETS,
    Selection,
    hash_bucket,
    non_negative_hash,
)
from playtrail.session import (
    create_empty_df,
    materialize,
    setting,
    get_shuffle_partitions,
)
from playtrail.sources import files

DATE_PARTITION_PREFIX = "/played_at_date="
BUCKET_COLUMN = "listener_bucket"
HASH_COLUMN = "listener_hash"
BUCKETING_COLUMNS = (BUCKET_COLUMN, HASH_COLUMN)

# Target number of rows per bucket. The bucket count is capped at ``MAX_BUCKETS``.
ROWS_PER_BUCKET_CONF = "spark.playtrail.bucketRows"
DEFAULT_ROWS_PER_BUCKET = 25_000

# Parquet omits the Bloom filter for a row group whose dictionary holds every ID, since the dictionary works as well.
_BLOOM_FILTER_OPTIONS = {
    "parquet.bloom.filter.enabled#listener_id": "true",
    "parquet.bloom.filter.adaptive.enabled": "true",
}
_SMALL_PAGE_OPTIONS = {"parquet.page.row.count.limit": "500"}
# Spark pushes an IN list of up to ten IDs down to Parquet's page filter, but only the min and max of a longer one.
# Up to ``_MOST_LISTED_IDS`` IDs are therefore split into several short IN lists.
_IDS_PER_LIST, _MOST_LISTED_IDS = 10, 250
_LISTING_PARALLELISM_CONF = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
_BUCKET_FRACTION_THRESHOLD = 1 / 8
_ROWS_PER_TASK = 1_000_000
_BUCKET_COUNT_PATTERN = re.compile(r"_in(\d+)\Z")


def write_unbucketed(df: DataFrame, path: str, by_date: bool = False) -> list[str]:
    """Write rows in their existing order. Return the output path, or each date partition's path with ``by_date``."""
    df.write.options(**_BLOOM_FILTER_OPTIONS).parquet(
        path, partitionBy="played_at_date" if by_date else None
    )
    return (
        [f"{path}/{name}" for name in files.list_names(df.sparkSession, path)]
        if by_date
        else [path]
    )


def get_bucket_count(spark: SparkSession, num_rows: int) -> int:
    """Return the bucket count for a write of about ``num_rows`` rows."""
    target_buckets = num_rows // int(
        spark.conf.get(ROWS_PER_BUCKET_CONF, str(DEFAULT_ROWS_PER_BUCKET))
    )
    return min(1 << (target_buckets // 2).bit_length(), MAX_BUCKETS)


def assign_buckets(df: DataFrame, num_rows: int) -> DataFrame:
    """Add the ``BUCKETING_COLUMNS`` for a write of about ``num_rows`` rows."""
    bucket = hash_bucket("listener_id", get_bucket_count(df.sparkSession, num_rows))
    return df.withColumns(
        {HASH_COLUMN: non_negative_hash("listener_id"), BUCKET_COLUMN: bucket}
    )


def repartition_by_bucket(df: DataFrame, num_rows: int) -> DataFrame:
    """Repartition by ``BUCKET_COLUMN`` for a write of about ``num_rows`` rows. Data must not be heavily skewed by listener.

    Later aggregations that also group by the bucket need no further shuffle, and neither does the write.
    """
    num_buckets = get_bucket_count(df.sparkSession, num_rows)
    num_partitions = min(
        num_buckets,
        max(get_shuffle_partitions(df.sparkSession), num_rows // _ROWS_PER_TASK),
    )
    return df.withColumn(
        BUCKET_COLUMN, hash_bucket("listener_id", num_buckets)
    ).repartition(num_partitions, BUCKET_COLUMN)


def write_bucketed(
    df: DataFrame, path: str, sort_cols: Sequence[str], num_rows: int | None = None
) -> str:
    """Write about ``num_rows`` rows with their ``HASH_COLUMN`` into buckets sorted by ``sort_cols``. Return the final path.

    Rows that went through ``assign_buckets`` for that size are assumed to be co-located by bucket and are not shuffled.
    """
    if num_rows is None:
        df = materialize(df)
        num_rows = df.count()
    num_buckets = get_bucket_count(df.sparkSession, num_rows)
    if num_buckets == 1:
        assign_buckets(df, num_rows).drop(BUCKET_COLUMN).sortWithinPartitions(
            *sort_cols
        ).write.parquet(path)
        return path
    # Unlike a repartition, a rebalance splits the skewed bucket of a hot listener across several tasks.
    bucketed_df = (
        df
        if BUCKET_COLUMN in df.columns
        else assign_buckets(df, num_rows).hint("rebalance", BUCKET_COLUMN)
    )
    writer = bucketed_df.sortWithinPartitions(BUCKET_COLUMN, *sort_cols).write.options(
        **_SMALL_PAGE_OPTIONS
    )
    writer.parquet(f"{path}_in{num_buckets}", partitionBy=BUCKET_COLUMN)
    return f"{path}_in{num_buckets}"


def build_pruned_scans(
    spark: SparkSession,
    paths: Iterable[str],
    schema: str,
    selection: Selection | None = None,
) -> list[DataFrame]:
    """Build one scan per partition layout, pruned to the buckets that can contain the listeners in ``selection``."""
    paths_by_layout = defaultdict(list)
    for path in paths:
        num_buckets = (
            int(match[1]) if (match := _BUCKET_COUNT_PATTERN.search(path)) else 0
        )
        table_path, _, write_suffix = path.rpartition("/write=")
        paths_by_layout[
            (
                table_path
                if num_buckets or DATE_PARTITION_PREFIX in write_suffix
                else None
            ),
            num_buckets,
        ].append(path)

    selected_buckets = (
        selection.buckets
        if selection and selection.keys.columns[0] == "listener_id"
        else None
    )

    def read_partitioned(table_path: str, folders: list[str]) -> DataFrame:
        # Cap the listing parallelism, or Spark would launch one task per partition just to list it.
        with setting(
            spark, _LISTING_PARALLELISM_CONF, spark.sparkContext.defaultParallelism
        ):
            return (
                spark.read.schema(f"{schema}, {HASH_COLUMN} INT")
                .option("basePath", table_path)
                .parquet(*folders)
            )

    def build_scan(
        table_path: str | None, num_buckets: int, folders: list[str]
    ) -> DataFrame:
        if table_path is None:
            return spark.read.schema(schema).parquet(*folders)
        if not num_buckets or not selected_buckets:
            return read_partitioned(table_path, folders)
        bucket_ids = {
            bucket * num_buckets // MAX_BUCKETS for bucket in selected_buckets
        }
        bucket_list = ",".join(map(str, sorted(bucket_ids)))
        # Spark lists every partition before pruning, so pass explicit paths when only a few buckets are needed.
        if len(bucket_ids) <= num_buckets * _BUCKET_FRACTION_THRESHOLD:
            folders = [
                path
                for folder in folders
                for path in files.glob_paths(
                    spark, f"{folder}/{BUCKET_COLUMN}={{{bucket_list}}}"
                )
            ]
        if not folders:
            return create_empty_df(spark, schema)
        return read_partitioned(table_path, folders).filter(
            f"{BUCKET_COLUMN} IN ({bucket_list}) AND ({_build_page_filter(selection.ids)})"
        )

    return [build_scan(*layout, folders) for layout, folders in paths_by_layout.items()]


def _build_page_filter(hash_by_id: dict[int, int] | None) -> str:
    if not hash_by_id or len(hash_by_id) > _MOST_LISTED_IDS:
        return "true"
    hashes = list(map(str, hash_by_id.values()))
    in_lists = (
        ",".join(hashes[start : start + _IDS_PER_LIST])
        for start in range(0, len(hashes), _IDS_PER_LIST)
    )
    return " OR ".join(f"{HASH_COLUMN} IN ({in_list})" for in_list in in_lists)
