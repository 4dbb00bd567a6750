"""Size-bounded sharding by extendible hashing, using only the DataFrame API.

The method is from Fagin et al., "Extendible Hashing" (1979). A shard holds the documents whose hash
starts with the shard's bit prefix. A bucket over the byte limit is split on its next bit without
affecting other buckets, so most shards stay stable as the corpus grows. Only the id is hashed, so
duplicate texts and documents from the same source are distributed evenly.

The directory maps hash prefixes to shards. It has multiple levels, and only oversized entries
continue to the next level, so a few deep buckets do not double the size of the whole directory.
"""

import math
import uuid
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playtrail.llm.corpus import stored, text_bytes
from playtrail.operators.joins import is_broadcastable, lookup_join

SHARD_BYTES = 16 << 20

# The most hash bits that fit in a positive long together with a leading 1 bit.
_HASH_BITS = 62
# Splits are never perfectly even, so each level uses this many more bits than even splits would need.
_SPARE_BITS = 2
_SHARD_COLUMNS = ("shard_id", "shard_depth", "shard_bytes", "shard_docs")


def assign_shards(docs: DataFrame, max_bytes: int = SHARD_BYTES) -> DataFrame:
    """Add each document's UTF-8 text size (``n_bytes``) and shard assignment.

    In binary, ``shard_id`` is a 1 followed by the shard's ``shard_depth`` hash bits. ``shard_bytes`` and
    ``shard_docs`` are per-shard totals. Null text counts as zero bytes, and rows with a null id are hashed by
    text. Rows with the same id are colocated if they fit in one shard, and are salted across shards otherwise.
    A single text larger than ``max_bytes`` gets its own shard, the only case in which a shard exceeds the limit.
    Empty input produces no shards.
    """
    if max_bytes < 1:
        raise ValueError(f"max_bytes must be positive, got {max_bytes}")
    hash_col = f"hash_{uuid.uuid4().hex}"
    sized_docs = docs.drop(*_SHARD_COLUMNS).withColumn(
        "n_bytes", F.octet_length(text_bytes()).cast("long")
    )
    sized_docs, sizes = _salt_skewed_keys(
        sized_docs.withColumn(hash_col, shard_hash()), hash_col, max_bytes
    )

    joined_docs = sized_docs.alias("_docs")
    level_aliases = []
    for depth, entries in _iter_directory_levels(sizes, max_bytes):
        level_alias = f"_level_{depth}"
        directory = _broadcast_if_small(entries).alias(level_alias)
        joined_docs = joined_docs.join(
            directory,
            _bucket_id(F.col(hash_col), depth) == F.col(f"{level_alias}.entry"),
            "left",
        )
        level_aliases.append(level_alias)
    shard_cols = [
        F.coalesce(*(f"{level_alias}.{name}" for level_alias in level_aliases)).alias(
            name
        )
        for name in _SHARD_COLUMNS
    ]
    return joined_docs.select("_docs.*", *shard_cols).drop(hash_col)


def write_shards(docs: DataFrame, path: str, max_bytes: int = SHARD_BYTES) -> DataFrame:
    """Write each shard as one Parquet file under ``path/shard_id=<id>``, and read the rows back.

    ``path`` must not already exist.
    """
    sharded_docs = assign_shards(docs, max_bytes)
    sharded_docs.repartition("shard_id").write.partitionBy("shard_id").parquet(path)
    return docs.sparkSession.read.schema(sharded_docs.schema).parquet(path)


def shard_hash() -> Column:
    """Return the 62-bit hash that determines a document's shard."""
    full_hash = F.when(F.col("doc_id").isNull(), F.xxhash64("text")).otherwise(
        F.xxhash64(F.col("doc_id").cast("long"))
    )
    return F.shiftrightunsigned(full_hash, 64 - _HASH_BITS)


def _salt_skewed_keys(
    sized_docs: DataFrame, hash_col: str, max_bytes: int
) -> tuple[DataFrame, DataFrame]:
    """Salt duplicate hashes whose rows would overflow a shard. Return all rows and a materialized table of sizes."""

    def materialize_sizes(df: DataFrame) -> DataFrame:
        return stored(
            df.select(F.col(hash_col).alias("hash"), "n_bytes"), "document-sizes"
        )

    sizes = materialize_sizes(sized_docs)
    key_totals = sizes.groupBy(F.col("hash").alias(hash_col)).agg(
        F.count("*").alias("n_docs"), F.sum("n_bytes").alias("total")
    )
    skewed_keys = stored(
        key_totals.filter((F.col("n_docs") > 1) & (F.col("total") > max_bytes)).select(
            hash_col
        ),
        "crowded-hashes",
    )
    if skewed_keys.isEmpty():
        return sized_docs, sizes
    skewed_docs, other_docs = (
        sized_docs.join(_broadcast_if_small(skewed_keys), hash_col, how)
        for how in ("left_semi", "left_anti")
    )
    salted_hash = F.shiftrightunsigned(
        F.xxhash64(hash_col, F.monotonically_increasing_id()), 64 - _HASH_BITS
    )
    # A retried task could generate different salts, so materialize them before anything depends on them.
    salted_docs = other_docs.union(
        stored(skewed_docs.withColumn(hash_col, salted_hash), "scattered-documents")
    )
    return salted_docs, materialize_sizes(salted_docs)


def _broadcast_if_small(df: DataFrame) -> DataFrame:
    return F.broadcast(df) if is_broadcastable(df) else df


def _bucket_id(hash_value: Column, depth: Column | int) -> Column:
    """Return the id of the bucket that contains a hash at the given depth."""
    return F.call_function(
        "shiftright", hash_value.bitwiseOR(1 << _HASH_BITS), F.lit(_HASH_BITS) - depth
    )


def _iter_directory_levels(
    sizes: DataFrame, max_bytes: int
) -> Iterator[tuple[int, DataFrame]]:
    """Yield each directory level's depth in hash bits, along with its entries that resolve to a shard."""
    depth = 0
    largest_bytes = sizes.agg(F.sum("n_bytes")).first()[0] or 0
    while True:
        extra_bits = (
            math.ceil(math.log2(largest_bytes / max_bytes)) + _SPARE_BITS
            if largest_bytes > max_bytes
            else 0
        )
        start_depth = depth
        depth = min(depth + extra_bits, _HASH_BITS)
        entries = stored(
            _split_buckets(sizes, start_depth, depth, max_bytes), "shard-directory"
        )
        yield depth, entries.filter("shard_id IS NOT NULL").select(
            "entry", *_SHARD_COLUMNS
        )

        oversized_entries = entries.filter("shard_id IS NULL")
        largest_bytes = oversized_entries.agg(F.max("n_bytes")).first()[0]
        if largest_bytes is None:
            return
        sizes = lookup_join(
            sizes.withColumn("entry", _bucket_id(F.col("hash"), depth)),
            oversized_entries.select("entry"),
            "entry",
        )


def _split_buckets(
    sizes: DataFrame, start_depth: int, end_depth: int, max_bytes: int
) -> DataFrame:
    """Map each entry to the shallowest bucket on its path, from ``start_depth`` to ``end_depth``, that needs no split."""
    entries = sizes.groupBy(_bucket_id(F.col("hash"), end_depth).alias("entry")).agg(
        F.sum("n_bytes").alias("n_bytes"),
        F.count("*").alias("n_docs"),
        F.min("hash").alias("lowest"),
        F.max("hash").alias("highest"),
    )
    paths = entries.withColumn(
        "shard_depth", F.explode(F.sequence(F.lit(start_depth), F.lit(end_depth)))
    )
    paths = paths.withColumn(
        "shard_id", _bucket_id(F.col("lowest"), F.col("shard_depth"))
    )
    buckets = paths.groupBy("shard_id").agg(
        F.sum("n_bytes").alias("shard_bytes"),
        F.sum("n_docs").alias("shard_docs"),
        (F.min("lowest") == F.max("highest")).alias("indivisible"),
    )
    candidate_buckets = buckets.filter(
        (F.col("shard_bytes") <= max_bytes) | F.col("indivisible")
    )
    shallowest_bucket = F.min(
        F.when(F.col("shard_bytes").isNotNull(), F.struct(*_SHARD_COLUMNS))
    )
    assignments = (
        paths.join(candidate_buckets, "shard_id", "left")
        .groupBy("entry", "n_bytes")
        .agg(shallowest_bucket.alias("shard"))
    )
    return assignments.select("entry", "n_bytes", "shard.*")
