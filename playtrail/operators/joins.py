"""Many-to-one joins that tolerate heavily skewed join keys."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playtrail.session import cached_by, materialize

# At this row count, a table of ids, numbers, timestamps and zone names takes tens of megabytes.
BROADCAST_ROWS = 1_000_000
LANE_ROWS = 100_000

JoinFn = Callable[[DataFrame], DataFrame]


def skew_join(
    rows: DataFrame, lookup: DataFrame, key: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join so that adaptive query execution (AQE) can always split hot keys across tasks.

    Spark skips skew handling if one side is already partitioned by the join key, as it is after a
    ``groupBy``, or if the next operator could reuse that partitioning. Each hot key is then processed
    by a single task. Adding the key's hash to the join condition prevents both cases.
    """
    key = [key] if isinstance(key, str) else list(key)
    left, right = (df.withColumn("_hash", F.xxhash64(*key)) for df in (rows, lookup))
    return left.join(right, [*key, "_hash"], how).drop("_hash")


def is_broadcastable(df: DataFrame) -> bool:
    """Return whether a narrow, materialized DataFrame has few enough rows to broadcast."""
    return df.count() <= BROADCAST_ROWS


def lookup_join(
    rows: DataFrame, lookup: DataFrame, key: str | list[str], how: str = "inner"
) -> DataFrame:
    """Join with a narrow, materialized lookup table, using a broadcast if it is small and ``skew_join`` otherwise."""
    return (
        rows.join(F.broadcast(lookup), key, how)
        if is_broadcastable(lookup)
        else skew_join(rows, lookup, key, how)
    )


def assign_salt(num_salts: Column, member: str) -> Column:
    """Assign each row a salt in ``[0, num_salts)`` by hashing its ``member`` column."""
    return F.pmod(F.xxhash64(member), num_salts)


def explode_salts(num_salts: Column) -> Column:
    """Replicate a row for every salt of its key, so it matches each row on the salted side exactly once."""
    return F.explode(F.sequence(F.lit(0).cast("long"), num_salts - 1))


@contextmanager
def repeated_join(rows: DataFrame, key: str, member: str) -> Iterator[JoinFn]:
    """Cache ``rows`` for the duration of the context and yield a function that joins them to a lookup on ``key``.

    AQE cannot split a cached partition, so keys with more than ``LANE_ROWS`` rows are salted by the
    ``member`` column. Only the lookup rows for those keys are replicated.
    """
    rows = materialize(rows)
    hot_keys = materialize(
        rows.groupBy(key)
        .agg(F.ceil(F.count("*") / LANE_ROWS).alias("_lanes"))
        .filter("_lanes > 1")
    )
    if hot_keys.isEmpty():
        with cached_by(rows, key) as cached:
            yield lambda lookup: cached.join(lookup.hint("merge"), key)
        return

    def with_salt(df: DataFrame, salt: Column) -> DataFrame:
        return (
            lookup_join(df, hot_keys, key, "left")
            .withColumn("_lane", salt)
            .drop("_lanes")
        )

    num_salts = F.coalesce("_lanes", F.lit(1))
    with cached_by(
        with_salt(rows, assign_salt(num_salts, member)), key, "_lane"
    ) as cached:
        yield lambda lookup: cached.join(
            with_salt(lookup, explode_salts(num_salts)).hint("merge"), [key, "_lane"]
        ).drop("_lane")
