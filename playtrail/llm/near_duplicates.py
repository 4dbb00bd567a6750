"""Near-duplicate document detection: SetSketch LSH banding, a likelihood filter, then exact Jaccard verification.

Only the connected components are needed, so the pairs in a bucket are never materialised:

1. Documents with identical shingle sets are linked to the one with the smallest id, which represents them.
2. Every bucket member is compared with the bucket's leader (smallest id). This connects most duplicate clusters.
3. If a bucket still spans several components, members outside its largest component are compared
   with all other members, so no edge between two components is missed.
4. Pages that share a template form large buckets without being near duplicates. Before such a group is compared,
   counts of the shingles unique to each page are used to prune pairs that cannot match, with no false negatives.

Comparisons run in tiles of bounded size, and each tile emits only edges that merge components.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playtrail.llm import setsketch
from playtrail.llm.corpus import (
    DOCUMENT_KEY,
    add_computed_columns,
    join_on_document_key,
    document_key_columns,
    stored,
    text_bytes,
)
from playtrail.llm.hashing import ngram_hashes
from playtrail.llm.tiles import TILE_KEY, deal_into_tiles
from playtrail.operators.components import connected_components
from playtrail.operators.joins import lookup_join, skew_join

_PAIR_BATCH_SIZE = 20_000
# Typically a few documents probe a large group of duplicates, which is then split into blocks with this fill ratio.
_MIN_FILL_RATIO = 1 / 16


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and search parameters for near-duplicate detection.

    Documents are linked if the Jaccard similarity of their ``shingle_words``-word shingles is at least ``percent``.
    The default bands have a false-negative rate of about two in a million at exactly 75 percent, and far lower
    above it. Each side of a tile holds up to about ``block_docs`` documents or ``block_shingles`` shingles.
    Groups with more than ``crowd_docs`` probes are pruned first, which does not affect the result.
    """

    shingle_words: int = 5
    percent: int = 75
    bands: int = 48
    band_registers: int = 5
    block_docs: int = 512
    block_shingles: int = 250_000
    crowd_docs: int = 64


def cluster_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Cluster near duplicates, returning ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each row.

    Text is split on ASCII whitespace, with A to Z lower-cased. A text with fewer words than a shingle
    forms a single shingle; a null or blank text has none and matches nothing. ``component_id`` is the
    smallest id in the connected component, and that document is kept. Rows with the same id belong to the
    same component. A row with a null id has no component and is kept. Other columns are ignored, and empty
    input returns an empty DataFrame.
    """
    return _cluster_documents(docs, config).drop("text_hash")


def drop_near_duplicates(
    docs: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
    originals: DataFrame | None = None,
) -> DataFrame:
    """Return the rows that ``cluster_near_duplicates`` keeps, with all their columns.

    An upstream step that edits the texts may remove exactly the content that duplicates shared, so documents
    are also matched on their texts in ``originals``, if given. Originals whose id is not in ``docs`` are ignored.
    """
    versions = docs.select("doc_id", "text")
    if originals is not None:
        current_keys = stored(
            versions.select(*document_key_columns()), "present-documents"
        )
        modified = (
            originals.select(*document_key_columns())
            .subtract(current_keys)
            .join(current_keys, "doc_id", "left_semi")
        )
        modified_ids = stored(modified.select("doc_id"), "cut-documents")
        versions = versions.union(
            lookup_join(
                originals.select("doc_id", "text"), modified_ids, "doc_id", "left_semi"
            )
        )
    return join_on_document_key(
        docs,
        _cluster_documents(versions, config).filter("NOT kept").select(*DOCUMENT_KEY),
        "left_anti",
    )


def _cluster_documents(docs: DataFrame, config: SimilarityConfig) -> DataFrame:
    texts = docs.select(*document_key_columns(), text_bytes().alias("text"))
    sketches = stored(_sketch_documents(texts, config), "set-sketches")
    valid_sketches = sketches.filter("doc_id IS NOT NULL AND n_shingles > 0")
    representatives = valid_sketches.groupBy("fingerprint").agg(
        F.min("doc_id").alias("first")
    )
    with_representative = skew_join(valid_sketches, representatives, "fingerprint")
    members = stored(
        _find_shared_buckets(with_representative.filter("doc_id = first")),
        "band-buckets",
    )
    # Both comparison passes need these texts, and this join is the only shuffle of the full corpus.
    candidates = stored(
        skew_join(texts, members.select("doc_id").distinct(), "doc_id").distinct(),
        "candidate-texts",
    )

    leader_edges = _find_verified_edges(
        _build_leader_groups(members), candidates, config
    )
    components = connected_components(
        with_representative.select("doc_id", "first").union(leader_edges)
    )
    unresolved = stored(
        _build_cross_component_groups(members, components), "open-buckets"
    )
    if not unresolved.isEmpty():
        unresolved = _prune_large_groups(unresolved, candidates, config)
        components = connected_components(
            components.union(_find_verified_edges(unresolved, candidates, config))
        )

    labelled = _add_component_id(sketches, components)
    is_kept = F.col("doc_id").eqNullSafe(F.col("component_id"))
    return labelled.select(
        *DOCUMENT_KEY, "n_shingles", "component_id", is_kept.alias("kept")
    )


def _sketch_documents(texts: DataFrame, config: SimilarityConfig) -> DataFrame:
    def sketch_batch(batch: list[bytes]) -> tuple:
        shingle_sets, sketches = _compute_sketches(batch, config)
        fingerprints = [
            xxhash.xxh3_128_digest(shingles.tobytes()) for shingles in shingle_sets
        ]
        return (
            list(map(len, shingle_sets)),
            fingerprints,
            list(setsketch.compute_band_keys(sketches, config.bands)),
        )

    schema = "n_shingles long, fingerprint binary, buckets array<long>"
    return add_computed_columns(texts, sketch_batch, schema, F.col("text")).drop("text")


def _find_shared_buckets(sketches: DataFrame) -> DataFrame:
    """Return the members of buckets with more than one document, with the bucket's smallest id as ``first``."""
    members = sketches.select(
        "doc_id", "n_shingles", F.explode("buckets").alias("bucket")
    )
    buckets = members.groupBy("bucket").agg(
        F.min("doc_id").alias("first"), F.max("doc_id").alias("last")
    )
    return skew_join(members, buckets.filter("first < last").drop("last"), "bucket")


def _build_leader_groups(members: DataFrame) -> DataFrame:
    """Build comparison groups in which each leader probes the other members of the buckets it leads."""
    groups = members.select(
        F.col("first").alias("group_id"), "doc_id", "n_shingles"
    ).distinct()
    return groups.selectExpr(
        "*",
        "doc_id AS component_id",
        "doc_id = group_id AS is_probe",
        "false AS on_both_sides",
    )


def _build_cross_component_groups(
    members: DataFrame, components: DataFrame
) -> DataFrame:
    """Build comparison groups in which documents outside a bucket's largest component probe all bucket members.

    Buckets with the same largest component form one group, so its texts are shuffled once rather than per band.
    """
    labelled = _add_component_id(members.filter("doc_id != first"), components)
    component_sizes = labelled.groupBy("bucket", "component_id").count()
    largest = F.min_by("component_id", F.struct(-F.col("count"), "component_id"))
    bucket_stats = component_sizes.groupBy("bucket").agg(
        largest.alias("group_id"), F.count("*").alias("components")
    )
    groups = skew_join(labelled, bucket_stats.filter("components > 1"), "bucket")
    groups = groups.select(
        "group_id", "doc_id", "n_shingles", "component_id"
    ).distinct()
    with_roles = groups.withColumn("is_probe", F.explode(F.lit([False, True])))
    return with_roles.withColumn(
        "on_both_sides", F.expr("component_id != group_id")
    ).filter("NOT is_probe OR on_both_sides")


def _prune_large_groups(
    groups: DataFrame, texts: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Prune pairs from large groups when neither document passes a Jaccard upper-bound check.

    A shingle unique to one component is in the union of any cross-component pair but never in its intersection.
    In a matching pair, the document with fewer unique shingles therefore passes the check (``is_close``): it would
    still meet the threshold if the other document had equally few unique shingles and shared all the rest.

    Probes that pass are still compared with all of the group's targets. The other probes move to a separate group,
    where they are compared with the members of the largest component that pass.
    """
    probe_counts = groups.filter("is_probe").groupBy("group_id").count()
    large_ids = stored(
        probe_counts.filter(F.col("count") > config.crowd_docs).select("group_id"),
        "crowded-groups",
    )
    if large_ids.isEmpty():
        return groups
    large_groups = lookup_join(groups, large_ids, "group_id", "left_semi")
    members = skew_join(
        texts, large_groups.select("doc_id", "component_id").distinct(), "doc_id"
    )
    is_close = 100 * F.col("shared") >= config.percent * (
        2 * F.col("n_shingles") - F.col("shared")
    )
    flagged = lookup_join(
        large_groups, _count_shared_shingles(members, config), "component_id"
    ).withColumn("is_close", is_close)
    retained = flagged.filter("is_close OR NOT is_probe").withColumn(
        "on_both_sides", F.expr("on_both_sides AND is_close")
    )
    regrouped = flagged.filter(
        "if(is_probe, NOT is_close, is_close AND NOT on_both_sides)"
    )
    regrouped = regrouped.withColumns(
        {"group_id": F.bitwise_not("group_id"), "on_both_sides": F.lit(False)}
    )
    pruned = retained.union(regrouped).select(*groups.columns)
    return stored(
        pruned.unionByName(lookup_join(groups, large_ids, "group_id", "left_anti")),
        "thinned-groups",
    )


def _count_shared_shingles(members: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Count each component's shingles that occur in another component, an upper bound for any of its documents."""

    def hash_shingles(batch: list[bytes]) -> list:
        return [
            [
                _shingle_hashes(text, config.shingle_words).view(np.int64)
                for text in batch
            ]
        ]

    hashed = add_computed_columns(
        members, hash_shingles, "shingles array<long>", F.col("text")
    )
    shingles = stored(
        hashed.selectExpr("component_id", "explode(shingles) AS shingle").distinct(),
        "crowd-shingles",
    )
    frequencies = shingles.groupBy("shingle").agg(
        F.count("*").alias("holders"), F.min("component_id").alias("component_id")
    )
    unique = frequencies.filter("holders = 1").selectExpr("component_id", "-1 AS share")
    counts = (
        unique.union(shingles.selectExpr("component_id", "1"))
        .groupBy("component_id")
        .agg(F.sum("share").alias("shared"))
    )
    return stored(counts, "shared-shingles")


def _add_component_id(df: DataFrame, components: DataFrame) -> DataFrame:
    labelled = skew_join(
        df, components.toDF("doc_id", "component_id"), "doc_id", "left"
    )
    return labelled.withColumn("component_id", F.coalesce("component_id", "doc_id"))


def _find_verified_edges(
    groups: DataFrame, texts: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return verified edges between the components of each group's probes and targets."""
    load = F.greatest(
        F.col("n_shingles") / config.block_shingles, F.lit(1 / config.block_docs)
    )
    tiles = deal_into_tiles(groups.withColumn("load", load), "doc_id", _MIN_FILL_RATIO)
    tiles = skew_join(tiles, texts.select("doc_id", "text"), "doc_id")
    edges = tiles.groupBy(*TILE_KEY).applyInArrow(
        lambda tile: _find_tile_edges(tile, config), "one long, other long"
    )
    return stored(edges, "confirmed-links")


def _find_tile_edges(tile: pa.Table, config: SimilarityConfig) -> pa.Table:
    """Return a spanning forest of the verified edges in a tile."""
    texts = tile["text"].to_pylist()
    components = tile["component_id"].to_numpy()
    get_shingles = cache(lambda row: _shingles(texts[row], config.shingle_words))
    labels = components.copy()
    for probe, target in _iter_candidate_pairs(tile, texts, config):
        if labels[probe] != labels[target]:
            overlap = len(get_shingles(probe) & get_shingles(target))
            if 100 * overlap >= config.percent * (
                len(get_shingles(probe)) + len(get_shingles(target)) - overlap
            ):
                labels[labels == labels[target]] = labels[probe]
    is_relabelled = labels != components
    return pa.table({"one": components[is_relabelled], "other": labels[is_relabelled]})


def _iter_candidate_pairs(
    tile: pa.Table, texts: list[bytes], config: SimilarityConfig
) -> Iterator[tuple[int, int]]:
    """Yield row index pairs from different components that share a band and pass the likelihood test."""
    shingle_sets, sketches = _compute_sketches(texts, config)
    sizes = np.array(list(map(len, shingle_sets)))
    is_probe = tile["is_probe"].to_numpy()
    components = tile["component_id"].to_numpy()
    probes = np.flatnonzero(is_probe)
    targets = np.flatnonzero(~is_probe)

    candidates = np.zeros((len(probes), len(targets)), bool)
    for band_keys in setsketch.compute_band_keys(sketches, config.bands).T:
        candidates |= band_keys[probes, None] == band_keys[targets]
    # When a target is also a probe, the pair only needs comparing in one direction.
    is_target_only = ~tile["on_both_sides"].to_numpy()[targets]
    probe_components = components[probes, None]
    target_components = components[targets]
    candidates &= (probe_components < target_components) | (
        is_target_only & (probe_components > target_components)
    )

    rows, columns = np.nonzero(candidates)
    for start in range(0, len(rows), _PAIR_BATCH_SIZE):
        left = probes[rows[start : start + _PAIR_BATCH_SIZE]]
        right = targets[columns[start : start + _PAIR_BATCH_SIZE]]
        likelihood = setsketch.JointLikelihood(
            sketches[left], sketches[right], sizes[left], sizes[right]
        )
        may_match = likelihood.may_reach(config.percent / 100)
        yield from zip(left[may_match].tolist(), right[may_match].tolist())


def _compute_sketches(
    texts: list[bytes], config: SimilarityConfig
) -> tuple[list[np.ndarray], np.ndarray]:
    """Return the sorted distinct shingle hashes of each text, and their sketches."""
    shingle_sets = [_shingle_hashes(text, config.shingle_words) for text in texts]
    return shingle_sets, setsketch.sketch(
        shingle_sets, config.bands * config.band_registers
    )


def _shingle_hashes(text: bytes, width: int) -> np.ndarray:
    words = text.lower().split()
    hashes = np.sort(ngram_hashes(words, min(width, len(words))))
    return np.concatenate([hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]]])


def _shingles(text: bytes, width: int) -> set[bytes]:
    words = text.lower().split()
    return set(
        map(
            b" ".join,
            zip(*(words[offset:] for offset in range(min(width, len(words))))),
        )
    )
