"""Skew-resistant window computations over groups that are too large for one task.

A window partitioned only by listener would send all rows of a shared account to a single task. Instead,
each group is range-partitioned into *slices* by its sort order and windows run within each slice. A second
window over just one or two rows per slice then propagates results across slice boundaries.

Call ``slice_by_time`` or ``slice_by_quantile`` first; the other functions read the slice column.
"""

import math
from collections.abc import Callable, Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from playtrail.functions.numbers import coalesce_zero
from playtrail.functions.times import WEEK_SECONDS, period_index
from playtrail.session import get_shuffle_partitions

SLICE_COLUMN = "_slice"

_SAMPLE_PER_RANGE = 200


def slice_by_time(df: DataFrame, timestamp_column: str = "played_at_utc") -> DataFrame:
    """Assign rows to weekly slices. At most one play per listener per second keeps the slice size bounded."""
    return df.withColumn(
        SLICE_COLUMN, period_index(F.col(timestamp_column), WEEK_SECONDS)
    )


def slice_with_lookback(plays: DataFrame, seconds: int) -> DataFrame:
    """Assign plays to weekly slices, each with copies of the preceding ``seconds`` flagged ``is_lookback``."""
    if not 0 <= seconds <= WEEK_SECONDS:
        raise ValueError(
            f"the look-back must lie between 0 and {WEEK_SECONDS} seconds, got {seconds}"
        )
    play_week = period_index(F.col("played_at_utc"), WEEK_SECONDS)
    end_week = F.floor((F.unix_seconds("played_at_utc") + seconds) / WEEK_SECONDS)
    return plays.withColumn(
        SLICE_COLUMN, F.explode(F.sequence(play_week, end_week))
    ).withColumn("is_lookback", F.col(SLICE_COLUMN) != play_week)


def slice_by_quantile(
    df: DataFrame, column: str, num_slices: int | None = None
) -> DataFrame:
    """Split on an id or time column of unknown distribution into up to ``num_slices`` similarly sized ranges.

    ``num_slices`` defaults to the number of shuffle partitions. As in Spark's range partitioning, every
    row is assigned a range, and only the boundaries are estimated from a sample of bounded size.
    """
    num_slices = num_slices or get_shuffle_partitions(df.sparkSession)
    with_position = df.withColumn("_position", F.col(column).cast("double"))
    sample_size = num_slices * _SAMPLE_PER_RANGE
    sample = with_position.select("_position").sample(
        sample_size / max(df.count(), sample_size), seed=0
    )
    positions = sorted(position for (position,) in sample.collect()) or [0.0]
    boundaries = {
        positions[len(positions) * i // num_slices] for i in range(1, num_slices)
    } or {positions[0]}
    bucketizer = Bucketizer(
        splits=[-math.inf, *sorted(boundaries), math.inf],
        inputCol="_position",
        outputCol=SLICE_COLUMN,
    )
    return (
        bucketizer.transform(with_position)
        .withColumn(SLICE_COLUMN, F.col(SLICE_COLUMN).cast("int"))
        .drop("_position")
    )


def slice_window(
    partition_by: Sequence[str], order_by: Sequence[Column | str]
) -> WindowSpec:
    """Return an ordered window partitioned by group and slice."""
    return Window.partitionBy(*partition_by, SLICE_COLUMN).orderBy(*order_by)


def with_previous(
    df: DataFrame,
    partition_by: Sequence[str],
    order_by: Sequence[str],
    value: str,
    name: str,
) -> DataFrame:
    """Add column ``name`` with the previous row's ``value``, or null for the first row of a group."""
    window = slice_window(partition_by, order_by)
    flagged = df.withColumns(
        {
            name: F.lag(value).over(window),
            "_opens": F.lag(SLICE_COLUMN).over(window).isNull(),
            "_closes": F.lead(SLICE_COLUMN).over(window).isNull(),
        }
    )
    slice_starts = (
        flagged.filter("_opens OR _closes")
        .withColumn(
            name,
            F.lag(value).over(Window.partitionBy(*partition_by).orderBy(*order_by)),
        )
        .filter("_opens")
    )
    return (
        flagged.filter("NOT _opens")
        .unionByName(slice_starts)
        .drop("_opens", "_closes", SLICE_COLUMN)
    )


def with_running_sum(
    df: DataFrame,
    partition_by: Sequence[str],
    order_by: Sequence[str],
    value: Column,
    name: str,
) -> DataFrame:
    """Add column ``name`` with the running sum of ``value`` per group, including the current row."""
    running_window = slice_window(partition_by, order_by).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    running_sum = coalesce_zero("_carry") + F.sum(value).over(running_window)
    return (
        _with_carry(df, partition_by, value, F.sum)
        .withColumn(name, running_sum)
        .drop("_carry", SLICE_COLUMN)
    )


def with_preceding_max(
    df: DataFrame,
    partition_by: Sequence[str],
    order_by: Sequence[str],
    value: Column,
    name: str,
) -> DataFrame:
    """Add column ``name`` with the running maximum of ``value`` per group, excluding the current row."""
    preceding_max = F.greatest(
        "_carry",
        F.max(value).over(_preceding_rows_window(slice_window(partition_by, order_by))),
    )
    return (
        _with_carry(df, partition_by, value, F.max)
        .withColumn(name, preceding_max)
        .drop("_carry", SLICE_COLUMN)
    )


def _preceding_rows_window(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _with_carry(
    df: DataFrame,
    partition_by: Sequence[str],
    value: Column,
    agg_func: Callable[[Column], Column],
) -> DataFrame:
    """Add ``_carry``, the aggregate of ``value`` over the group's preceding slices."""
    preceding_slices = _preceding_rows_window(
        Window.partitionBy(*partition_by).orderBy(SLICE_COLUMN)
    )
    prefix_aggregates = (
        df.groupBy(*partition_by, SLICE_COLUMN)
        .agg(agg_func(value).alias("_carry"))
        .withColumn("_carry", agg_func(F.col("_carry")).over(preceding_slices))
    )
    return df.join(prefix_aggregates, [*partition_by, SLICE_COLUMN], "left")
