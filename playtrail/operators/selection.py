"""Prune the scan of a large table to the keys of a batch, so that the full table is never shuffled."""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StringType

from playtrail.operators import joins

# Up to this many ids are pushed down as a predicate that Parquet checks against its statistics and Bloom filters.
FILTER_IDS = 1000
# A bucket is a range of hashed ids. Smaller bucket counts are also powers of two, so their ranges nest.
MAX_BUCKETS = 4096
_HASH_BITS = 31

# Key sets too large to broadcast are approximated by a Bloom filter: a table of at most this many 64-bit words,
# where each key sets three bits in one word. For up to 40 million keys, it rejects over 90% of non-matching rows.
_MAX_FILTER_WORDS = 1 << 22
_FILTER_BIT_SHIFTS = (58, 52, 46)


def non_negative_hash(column: str) -> Column:
    """Return a non-negative hash of an id column."""
    return F.shiftrightunsigned(
        F.xxhash64(F.col(column).cast("long")), 64 - _HASH_BITS
    ).cast("int")


def hash_bucket(column: str, num_buckets: int = MAX_BUCKETS) -> Column:
    """Assign each id to one of ``num_buckets`` hash buckets."""
    return F.shiftright(
        non_negative_hash(column), _HASH_BITS + 1 - num_buckets.bit_length()
    )


@dataclass(frozen=True)
class Selection:
    """A materialized table of ``keys`` with statistics that are computed once and reused to prune scans.

    If the first column holds integer ids, ``buckets`` contains their hash buckets. If there are at most
    ``FILTER_IDS`` distinct ids, ``ids`` maps each one to its hash.
    """

    keys: DataFrame
    count: int
    ids: dict[int, int] | None = None
    buckets: set[int] | None = None

    @classmethod
    def of(cls, keys: "DataFrame | Selection") -> "Selection":
        """Compute key statistics. Data collected to the driver is bounded by ``FILTER_IDS`` and ``MAX_BUCKETS``."""
        if isinstance(keys, Selection):
            return keys
        id_column = keys.columns[0]
        if not isinstance(keys.schema[id_column].dataType, IntegralType):
            return cls(keys, keys.count())
        id_counts = (
            keys.dropna(subset=id_column)
            .groupBy(id_column, non_negative_hash(id_column))
            .count()
            .take(FILTER_IDS + 1)
        )
        if len(id_counts) <= FILTER_IDS:
            ids = {value: id_hash for value, id_hash, _ in id_counts}
            buckets = {id_hash * MAX_BUCKETS >> _HASH_BITS for id_hash in ids.values()}
            return cls(keys, sum(count for _, _, count in id_counts), ids, buckets)
        count, buckets = keys.agg(
            F.count("*"), F.collect_set(hash_bucket(id_column))
        ).first()
        return cls(keys, count, None, set(buckets))

    @property
    def condition(self) -> Column:
        """A pushdown predicate that every selected row satisfies."""
        if not self.ids:
            return F.lit(self.count > 0)
        return F.expr(f"{self.keys.columns[0]} IN ({', '.join(map(str, self.ids))})")

    def narrow(self, df: DataFrame) -> DataFrame:
        """Return the rows of ``df`` that match a key on all key columns."""
        df = df.filter(self.condition)
        key_columns = self.keys.columns
        if self.ids is not None and len(key_columns) == 1:
            return df
        if self.count > joins.BROADCAST_ROWS:
            return joins.skew_join(
                self._bloom_filtered(df), self.keys, key_columns, "left_semi"
            )
        if not any(
            isinstance(field.dataType, StringType) for field in self.keys.schema
        ):
            return df.join(F.broadcast(self.keys), key_columns, "left_semi")
        # The row count does not bound the size of string keys, so broadcast a 128-bit digest of each instead.
        digest_columns = {
            f"_digest{seed}": F.xxhash64(F.lit(seed), *key_columns) for seed in range(2)
        }
        key_digests = F.broadcast(
            self.keys.withColumns(digest_columns).select(*digest_columns)
        )
        return (
            df.withColumns(digest_columns)
            .join(key_digests, list(digest_columns), "left_semi")
            .select(*df.columns)
        )

    def _bloom_filtered(self, df: DataFrame) -> DataFrame:
        num_words = min(1 << self.count.bit_length(), _MAX_FILTER_WORDS)
        bit_mask = reduce(
            Column.bitwiseOR,
            (
                F.expr(f"1L << int(_key >> {shift} & 63)")
                for shift in _FILTER_BIT_SHIFTS
            ),
        )

        def with_hash_slot(input_df: DataFrame) -> DataFrame:
            hashed = input_df.withColumn("_key", F.xxhash64(*self.keys.columns))
            return hashed.withColumn("_slot", F.col("_key").bitwiseAND(num_words - 1))

        bloom_filter = (
            with_hash_slot(self.keys)
            .groupBy("_slot")
            .agg(F.bit_or(bit_mask).alias("_word"))
        )
        probed = with_hash_slot(df).join(F.broadcast(bloom_filter), "_slot")
        return probed.filter(F.col("_word").bitwiseAND(bit_mask) == bit_mask).select(
            *df.columns
        )
