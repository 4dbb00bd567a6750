"""Find listeners with similar artist sets using MinHash and locality-sensitive hashing (LSH).

Only listeners whose signatures match in at least one full band are compared. Each candidate pair must then
pass a set-size filter and a 1-bit MinHash fingerprint filter before its exact similarity is computed.
All reported values are exact. Recall is about 98% for pairs right at the threshold and close to 100%
for more similar pairs.
"""

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playtrail.operators.joins import explode_salts, assign_salt, skew_join
from playtrail.operators.related import distinct_listener_artists
from playtrail.session import (
    materialize,
    register_pickle_by_value,
    get_shuffle_partitions,
)

MAX_HASHES = 1024
MAX_FALSE_NEGATIVE_RATE = 0.015
FINGERPRINT_WORDS = 8
# The fingerprint filter accepts a Hamming distance up to this many standard deviations above the expected value.
FINGERPRINT_MARGIN = 2.7

_FINGERPRINT_BITS = 64 * FINGERPRINT_WORDS
_SIGNATURE_SCHEMA = (
    "listener_id BIGINT, size BIGINT, bands ARRAY<BIGINT>, fingerprint ARRAY<BIGINT>"
)


def similar_listeners(
    plays: DataFrame, threshold: float = 0.4, bucket_limit: int = 2000
) -> DataFrame:
    """Return pairs of listeners whose artist sets have a Jaccard similarity of at least ``threshold``.

    LSH buckets with more than ``bucket_limit`` members are salted across several tasks, never dropped.
    """
    if not 0 < threshold < 1:
        raise ValueError(f"the threshold must lie between 0 and 1, got {threshold}")
    listener_artists = materialize(distinct_listener_artists(plays))
    lsh_params = _choose_lsh_bands(threshold)
    register_pickle_by_value(__name__)
    signatures = materialize(
        listener_artists.select("listener_id", F.xxhash64("artist").alias("token"))
        .repartition(get_shuffle_partitions(plays.sparkSession), "listener_id")
        .sortWithinPartitions("listener_id")
        .mapInPandas(
            lambda batches: _compute_minhash_signatures(batches, *lsh_params),
            _SIGNATURE_SCHEMA,
        )
        .withColumn("taste", F.xxhash64("size", "bands"))
    )
    artists_a, artists_b = (
        listener_artists.withColumnRenamed("listener_id", name)
        for name in ("listener_a", "listener_b")
    )
    return (
        _candidates(signatures, threshold, bucket_limit)
        .join(artists_a, "listener_a")
        .join(artists_b, ["listener_b", "artist"], "left_semi")
        .groupBy("listener_a", "listener_b", "sizes")
        .agg(F.count("*").alias("shared_artists"))
        .withColumn("similarity", F.expr("shared_artists / (sizes - shared_artists)"))
        .where(F.col("similarity") >= threshold)
        .drop("sizes")
    )


def _choose_lsh_bands(threshold: float) -> tuple[int, int]:
    """Return the count and width of the widest bands that meet ``MAX_FALSE_NEGATIVE_RATE`` within ``MAX_HASHES``."""
    for band_width in range(16, 0, -1):
        num_bands = math.ceil(
            math.log(MAX_FALSE_NEGATIVE_RATE) / math.log1p(-(threshold**band_width))
        )
        if num_bands * band_width <= MAX_HASHES:
            break
    return num_bands, band_width


def _candidates(
    signatures: DataFrame, threshold: float, bucket_limit: int
) -> DataFrame:
    """Generate candidate pairs. Identical signatures are deduplicated by their hash (``taste``) before bucketing."""
    distinct_signatures = materialize(
        signatures.groupBy("taste").agg(
            F.count("*").alias("listeners"),
            F.any_value("bands").alias("bands"),
            F.any_value(F.struct("taste", "size", "fingerprint")).alias("member"),
        )
    )
    bucket_entries = distinct_signatures.select(
        "taste", F.explode("bands").alias("bucket")
    )
    shared_buckets = bucket_entries.groupBy("bucket").count().where(F.col("count") > 1)
    bucket_members = materialize(
        skew_join(bucket_entries, shared_buckets, "bucket")
        .join(distinct_signatures, "taste")
        .select(
            "bucket", "member", F.ceil(F.col("count") / bucket_limit).alias("parts")
        )
    )

    def build_join_side(alias: str, salt: Column) -> DataFrame:
        salted = bucket_members.select(
            "bucket", salt.alias("part"), F.col("member").alias(alias)
        )
        return salted.repartition(
            get_shuffle_partitions(signatures.sparkSession), "bucket", "part"
        )

    salted_side = build_join_side("a", assign_salt(F.col("parts"), "member.taste"))
    replicated_side = build_join_side("b", explode_salts(F.col("parts")))
    bucket_pairs = salted_side.join(replicated_side, ["bucket", "part"]).where(
        _is_candidate_pair(threshold)
    )
    shared_signatures = distinct_signatures.where(F.col("listeners") > 1)
    signature_pairs = (
        bucket_pairs.selectExpr("a.taste AS taste_a", "b.taste AS taste_b")
        .unionByName(
            shared_signatures.selectExpr("taste AS taste_a", "taste AS taste_b")
        )
        .distinct()
    )
    return (
        signature_pairs.join(
            signatures.selectExpr(
                "taste AS taste_a", "listener_id AS a", "size AS size_a"
            ),
            "taste_a",
        )
        .join(
            signatures.selectExpr(
                "taste AS taste_b", "listener_id AS b", "size AS size_b"
            ),
            "taste_b",
        )
        .where("taste_a != taste_b OR a < b")
        .selectExpr(
            "least(a, b) AS listener_a",
            "greatest(a, b) AS listener_b",
            "size_a + size_b AS sizes",
        )
    )


def _is_candidate_pair(threshold: float) -> Column:
    mismatch_rate = (1 - threshold) / 2
    stddev = math.sqrt(_FINGERPRINT_BITS * mismatch_rate * (1 - mismatch_rate))
    hamming_distance_sql = " + ".join(
        f"bit_count(a.fingerprint[{i}] ^ b.fingerprint[{i}])"
        for i in range(FINGERPRINT_WORDS)
    )
    return (
        (F.col("a.taste") < F.col("b.taste"))
        & (F.least("a.size", "b.size") / F.greatest("a.size", "b.size") >= threshold)
        & (
            F.expr(hamming_distance_sql)
            <= _FINGERPRINT_BITS * mismatch_rate + FINGERPRINT_MARGIN * stddev
        )
    )


def _compute_minhash_signatures(
    batches: Iterator[pd.DataFrame], num_bands: int, band_width: int
) -> Iterator[pd.DataFrame]:
    """Compute signatures from rows sorted by listener, carrying each batch's last listener over to the next batch."""
    num_hashes = max(num_bands * band_width, _FINGERPRINT_BITS)
    multipliers = np.random.default_rng(0).integers(
        2**64, size=(num_hashes, 1), dtype=np.uint64
    ) | np.uint64(1)
    pending = None
    for batch in batches:
        ids, offsets, sizes = np.unique(
            batch["listener_id"].to_numpy(), return_index=True, return_counts=True
        )
        minhashes = np.minimum.reduceat(
            multipliers * batch["token"].to_numpy().view(np.uint64), offsets, axis=1
        ).T
        if pending is not None:
            (last_id,), (last_size,), (last_minhashes,) = pending
            if last_id == ids[0]:
                sizes[0] += last_size
                minhashes[0] = np.minimum(minhashes[0], last_minhashes)
            else:
                yield _build_signature_rows(*pending, num_bands, band_width)
        if len(ids) > 1:
            yield _build_signature_rows(
                ids[:-1], sizes[:-1], minhashes[:-1], num_bands, band_width
            )
        pending = ids[-1:], sizes[-1:], minhashes[-1:]
    if pending is not None:
        yield _build_signature_rows(*pending, num_bands, band_width)


def _build_signature_rows(
    ids: np.ndarray,
    sizes: np.ndarray,
    minhashes: np.ndarray,
    num_bands: int,
    band_width: int,
) -> pd.DataFrame:
    buckets = (
        minhashes[:, : num_bands * band_width]
        .reshape(len(ids), num_bands, band_width)
        .sum(axis=2)
        .astype(np.int64)
    )
    middle_bits = (minhashes[:, :_FINGERPRINT_BITS] >> np.uint64(32)) & np.uint64(1)
    fingerprints = np.ascontiguousarray(
        np.packbits(middle_bits.astype(np.uint8), axis=1)
    ).view(np.int64)
    return pd.DataFrame(
        {
            "listener_id": ids,
            "size": sizes,
            "bands": list(buckets),
            "fingerprint": list(fingerprints),
        }
    )
