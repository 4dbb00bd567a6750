"""Helpers for combining per-group metrics."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def union_all(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def full_outer_join_all(by: Sequence[str], *dfs: DataFrame) -> DataFrame:
    """Full outer join any number of DataFrames on ``by`` using a single aggregation.

    Each input must have at most one row per key. If ``by`` is empty, the result has
    exactly one row.
    """
    unioned = union_all(*dfs)
    agg_exprs = [
        F.any_value(col_name, True).alias(col_name)
        for col_name in unioned.columns
        if col_name not in by
    ]
    return unioned.groupBy(*by).agg(*agg_exprs)


def distinct_listener_ids(*dfs: DataFrame) -> DataFrame:
    """Return the distinct ``listener_id`` values across all DataFrames."""
    return union_all(*(df.select("listener_id") for df in dfs)).distinct()


def fill_missing_listeners(metrics: DataFrame, listeners: DataFrame) -> DataFrame:
    """Add a zero-filled row for each listener missing from the numeric per-listener ``metrics``."""
    return metrics.join(listeners.select("listener_id"), "listener_id", "full").fillna(
        0
    )


def explode_pairs(
    df: DataFrame, array_col: str, first_col: str, second_col: str
) -> DataFrame:
    """Pair each element of a small array column, such as a song's credits, with every subsequent element."""
    subsequent_elements = F.slice(array_col, F.col("_place") + 2, F.size(array_col))
    return (
        df.select("*", F.posexplode(array_col).alias("_place", first_col))
        .withColumn(second_col, F.explode(subsequent_elements))
        .drop(array_col, "_place")
    )
