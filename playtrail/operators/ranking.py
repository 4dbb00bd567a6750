"""Ranking that avoids sorting a whole table or a skewed group in a single task."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from playtrail.operators.joins import skew_join
from playtrail.session import materialize

SortOrder = Sequence[Column | str]


def window_group_limit_threshold(spark: SparkSession) -> int:
    """Return the largest per-group row limit that Spark applies map-side, before the shuffle."""
    return max(1, int(spark.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")))


def top_k(
    df: DataFrame,
    group_cols: Sequence[str],
    order: SortOrder,
    k: int | None,
    rank: str = "chart_rank",
) -> DataFrame:
    """Return the first ``k`` rows of each group under a total ``order``, numbered from 1 in the ``rank`` column.

    ``k`` may be 0 for no rows or None for all. For a small ``k``, Spark limits each group map-side,
    before the shuffle. Above ``window_group_limit_threshold``, a range sort is used instead.
    """
    if k is not None and k < 0:
        raise ValueError(f"the number of rows to keep must not be negative, got {k}")
    if k is None or k > window_group_limit_threshold(df.sparkSession):
        ranked = _rank_all(df, group_cols, order, rank)
    else:
        candidates = df if group_cols else df.orderBy(*order).limit(k)
        ranked = candidates.withColumn(
            rank, F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order))
        )
    return ranked if k is None else ranked.filter(F.col(rank) <= k)


def assign_row_numbers(
    df: DataFrame, order: SortOrder, output_col: str, start: int = 0
) -> tuple[DataFrame, int]:
    """Number all rows consecutively from ``start`` under a total ``order``; also return the row count.

    The rows are range-sorted and checkpointed. Only one count per partition is collected to the driver.
    """
    return assign_row_numbers_presorted(df.orderBy(*order), output_col, start)


def assign_row_numbers_presorted(
    df: DataFrame, output_col: str, start: int = 0
) -> tuple[DataFrame, int]:
    """Like ``assign_row_numbers``, for rows that are already sorted within and across partitions."""
    indexed = materialize(
        df.withColumns(
            {"_part": F.spark_partition_id(), "_slot": F.monotonically_increasing_id()}
        )
    )
    partition_stats = sorted(
        indexed.groupBy("_part").agg(F.min("_slot"), F.count("*")).collect()
    )
    partition_starts = list(
        accumulate((size for _, _, size in partition_stats), initial=start)
    )
    offsets = {
        partition_id: first_number - min_id
        for (partition_id, min_id, _), first_number in zip(
            partition_stats, partition_starts
        )
    }
    literals = ", ".join(
        f"{offsets.get(partition_id, 0)}L"
        for partition_id in range(max(offsets, default=0) + 1)
    )
    numbered = indexed.withColumn(
        output_col, F.expr(f"_slot + array({literals})[_part]")
    )
    return numbered.drop("_part", "_slot"), partition_starts[-1] - start


def _rank_all(
    df: DataFrame, group_cols: Sequence[str], order: SortOrder, rank: str
) -> DataFrame:
    numbered, _ = assign_row_numbers(df, [*group_cols, *order], rank, start=1)
    if group_cols:
        grouped = numbered.withColumn("_group", F.struct(*group_cols))
        group_offsets = grouped.groupBy("_group").agg(
            (F.min(rank) - 1).alias("_earlier")
        )
        numbered = skew_join(grouped, group_offsets, "_group").withColumn(
            rank, F.col(rank) - F.col("_earlier")
        )
    return numbered.select(*df.columns, F.col(rank).cast("int"))
