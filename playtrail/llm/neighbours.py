"""Approximate nearest-neighbour search by inner product, using an inverted index with balanced posting lists.

Only the centroids are held in memory. Vectors are assigned to the posting lists of their nearest centroids, and
queries are shuffled to the lists they probe. Scoring runs in tiles of bounded size, so skew from a list full of
duplicates, or from a list that every query probes, is spread across tasks.

A bounded sample limits the number of centroids. For tables that need more, each oversized list is recursively
split by its own sub-index, fitted and applied on the executors. This keeps lists short at any table size.
"""

import pickle
from collections.abc import Callable, Iterable, Iterator
from dataclasses import replace

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playtrail.llm.centroid_index import CentroidIndex, IndexSettings
from playtrail.llm.corpus import arrow_schema, share, stored
from playtrail.llm.tiles import TILE_KEY, deal_into_tiles
from playtrail.operators.joins import explode_salts, assign_salt, skew_join
from playtrail.session import create_empty_df

NEIGHBOURS_SCHEMA = "query_id long, rank int, vec_id long, score double"

_ROW_BATCH_SIZE = 1024
# Replication compounds at each index level, so sub-indexes use fewer replicas.
_SUBLIST_REPLICAS = 2


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 20,
    settings: IndexSettings = IndexSettings(),
) -> DataFrame:
    """Return each query's approximate ``k`` nearest neighbours as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both inputs need ``vec_id`` and ``embedding``; other columns are ignored. ``score`` is the double-precision
    inner product, ties are broken by the smaller id, and a query never matches its own id. Rows are dropped
    if the id is null or the vector is null, zero, or has a null or non-finite component. Duplicate ids are
    resolved by keeping the greatest vector in array order. Shorter vectors are zero-padded.
    If either input is empty, the result is empty.
    """
    if k < 1:
        raise ValueError(f"k must be positive, got {k}")
    vectors = stored(_clean_vectors(vectors), "vectors")
    queries = stored(_clean_vectors(queries), "query-vectors")
    total = vectors.count()
    width = _get_max_dimension(vectors, queries)
    if not total:
        return create_empty_df(vectors.sparkSession, NEIGHBOURS_SCHEMA)
    index = share(
        vectors,
        CentroidIndex(
            _sample_vectors(vectors, total, width, settings.sample_size),
            total,
            k,
            settings,
        ),
    )
    postings = _assign_posting_lists(
        vectors, width, lambda block: index.value.assign(block)
    )
    probes = _assign_posting_lists(
        queries, width, lambda block: map(index.value.select, block)
    )
    members = _build_list_members(
        stored(postings, "posting-lists"), stored(probes, "selected-lists")
    )
    capacity = settings.list_size * settings.most_lists
    while capacity < total:
        members = _split_oversized_lists(members, k, width, settings)
        capacity = capacity * max(settings.most_lists, 2)
    return _search(members, k, width, settings)


def exact_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 20,
    settings: IndexSettings = IndexSettings(),
) -> DataFrame:
    """Compute the exact result that ``nearest_neighbours`` approximates, by blockwise brute-force search."""
    vectors, queries = (
        stored(_clean_vectors(df).withColumn("lists", F.lit([0])), "vectors")
        for df in (vectors, queries)
    )
    return _search(
        _build_list_members(vectors, queries),
        k,
        _get_max_dimension(vectors, queries),
        settings,
    )


def compute_recall(approximate: DataFrame, exact: DataFrame) -> float:
    """Return the fraction of exact neighbours present in ``approximate``, or 1 if ``exact`` is empty."""
    hits = approximate.select("query_id", "vec_id", F.lit(1).alias("hit"))
    n_expected, n_found = (
        exact.join(hits, ["query_id", "vec_id"], "left")
        .agg(F.count("*"), F.count("hit"))
        .first()
    )
    return n_found / n_expected if n_expected else 1.0


def _clean_vectors(vectors: DataFrame) -> DataFrame:
    is_finite = F.forall("embedding", lambda value: F.abs(value) < float("inf"))
    valid = vectors.filter(
        F.col("vec_id").isNotNull()
        & is_finite
        & F.exists("embedding", lambda value: value != 0)
    )
    return valid.groupBy(F.col("vec_id").cast("long").alias("vec_id")).agg(
        F.max("embedding").alias("embedding")
    )


def _get_max_dimension(vectors: DataFrame, queries: DataFrame) -> int:
    return vectors.union(queries).agg(F.max(F.size("embedding"))).first()[0] or 1


def _sample_vectors(
    vectors: DataFrame, total: int, width: int, size: int
) -> np.ndarray:
    """Sample at most ``size`` vectors in pseudo-random order, independent of partitioning."""
    sample = vectors.select(_uniform_hash("vec_id").alias("draw"), "embedding").filter(
        F.col("draw") < size / total
    )
    return _take_sample_matrix(sample.toArrow(), size, width)


def _uniform_hash(*columns: str) -> Column:
    return F.shiftrightunsigned(F.xxhash64(*columns), 11) / 2.0**53


def _take_sample_matrix(sample: pa.Table, size: int, width: int) -> np.ndarray:
    return _to_matrix(
        sample.sort_by("draw")["embedding"][:size].combine_chunks(), width
    )


def _assign_posting_lists(
    vectors: DataFrame,
    width: int,
    assign_fn: Callable[[np.ndarray], Iterable[np.ndarray]],
) -> DataFrame:
    @F.arrow_udf("array<long>")
    def assign_lists(embeddings: pa.Array) -> pa.Array:
        starts = range(0, len(embeddings), _ROW_BATCH_SIZE)
        blocks = (
            _to_matrix(embeddings[start : start + _ROW_BATCH_SIZE], width)
            for start in starts
        )
        return pa.array(
            [list_ids for block in blocks for list_ids in assign_fn(block)],
            pa.list_(pa.int64()),
        )

    return vectors.withColumn("lists", F.array_distinct(assign_lists("embedding")))


def _build_list_members(postings: DataFrame, probes: DataFrame) -> DataFrame:
    """Explode vectors and queries to one row per posting list (``group_id``), flagging queries with ``is_probe``."""
    combined = postings.withColumn("is_probe", F.lit(False)).union(
        probes.withColumn("is_probe", F.lit(True))
    )
    return combined.select(
        "vec_id", "embedding", "is_probe", F.explode("lists").alias("group_id")
    )


def _split_oversized_lists(
    members: DataFrame, k: int, width: int, settings: IndexSettings
) -> DataFrame:
    """Split each posting list over twice its target size, reassigning its vectors and queries to sublists."""
    sub_settings = replace(settings, replicas=min(settings.replicas, _SUBLIST_REPLICAS))
    sizes = members.groupBy("group_id").agg(
        F.count_if(~F.col("is_probe")).alias("size"),
        F.ceil(F.count("*") / settings.block_vectors).alias("lanes"),
    )
    oversized = stored(
        sizes.filter(F.col("size") > 2 * settings.replicas * settings.list_size),
        "oversized-lists",
    )
    oversized_members = skew_join(members, oversized, "group_id")

    def fit_subindex(sample: pa.Table) -> pa.Table:
        index = CentroidIndex(
            _take_sample_matrix(sample, sub_settings.sample_size, width),
            sample["size"][0].as_py(),
            k,
            sub_settings,
        )
        return sample.select(["group_id", "lanes"])[:1].append_column(
            "index", pa.array([cloudpickle.dumps(index)])
        )

    def assign_sublists(rows: pa.Table, index_table: pa.Table) -> pa.Table:
        index = pickle.loads(index_table["index"][0].as_py())
        matrix = _to_matrix(rows["embedding"].combine_chunks(), width)
        assignments = zip(rows["is_probe"].to_pylist(), matrix, index.assign(matrix))
        lists = [
            index.select(vector) if is_probe else list_ids
            for is_probe, vector, list_ids in assignments
        ]
        return rows.append_column("lists", pa.array(lists, pa.list_(pa.int64())))

    sampled = oversized_members.filter("NOT is_probe").withColumn(
        "draw", _uniform_hash("group_id", "vec_id")
    )
    sampled = sampled.filter(F.col("draw") < sub_settings.sample_size / F.col("size"))
    indexes = sampled.groupBy("group_id").applyInArrow(
        fit_subindex, "group_id long, lanes long, index binary"
    )
    indexes = stored(indexes, "inner-indexes").withColumn(
        "lane", explode_salts(F.col("lanes"))
    )
    salted = oversized_members.select(
        *members.columns, assign_salt(F.col("lanes"), "vec_id").alias("lane")
    )
    cogrouped = salted.groupBy("group_id", "lane").cogroup(
        indexes.groupBy("group_id", "lane")
    )
    assigned = cogrouped.applyInArrow(
        assign_sublists, f"{salted.schema.toDDL()}, lists array<long>"
    )
    sublist_members = assigned.withColumn("list", F.explode(F.array_distinct("lists")))
    sublist_members = sublist_members.withColumn(
        "group_id", F.xxhash64("group_id", "list")
    ).select(*members.columns)
    return stored(
        sublist_members.unionByName(
            skew_join(members, oversized, "group_id", "left_anti")
        ),
        "inner-lists",
    )


def _search(
    members: DataFrame, k: int, width: int, settings: IndexSettings
) -> DataFrame:
    block_size = F.when(F.col("is_probe"), settings.block_queries).otherwise(
        settings.block_vectors
    )
    weighted = members.withColumn("load", 1 / block_size)
    schema = "query_id long, vec_ids array<long>, scores array<double>"
    hits = (
        deal_into_tiles(weighted, "vec_id")
        .groupBy(*TILE_KEY)
        .applyInArrow(lambda tile: _scan(tile, k, width), schema)
    )
    hits_by_query = hits.repartition("query_id").sortWithinPartitions("query_id")
    output_schema = arrow_schema(NEIGHBOURS_SCHEMA)
    return hits_by_query.mapInArrow(
        lambda batches: _merge_top_k(batches, k, output_schema), NEIGHBOURS_SCHEMA
    )


def _scan(tile: pa.Table, k: int, width: int) -> pa.Table:
    """Return the top ``k`` vectors in a tile for each of its queries."""
    ids = tile["vec_id"].to_numpy()
    is_probe = tile["is_probe"].to_numpy()
    matrix = _to_matrix(tile["embedding"].combine_chunks(), width)
    query_ids = ids[is_probe]
    queries = matrix[is_probe]
    vec_ids = ids[~is_probe]
    vectors = matrix[~is_probe]

    # Matrix product rounding varies between tiles, so it only selects candidates, which are then rescored.
    is_not_self = query_ids[:, None] != vec_ids
    approx_scores = np.where(is_not_self, queries @ vectors.T, -np.inf)
    kth = max(len(vec_ids) - k, 0)
    tolerance = (
        4
        * width
        * np.finfo(float).eps
        * np.linalg.norm(queries, axis=1)
        * np.linalg.norm(vectors, axis=1).max()
    )
    rows, columns = np.nonzero(
        is_not_self
        & (
            approx_scores
            >= (np.partition(approx_scores, kth, axis=1)[:, kth] - tolerance)[:, None]
        )
    )
    scores = np.zeros(len(rows))
    for query_values, vector_values in zip(queries.T.copy(), vectors.T.copy()):
        scores += query_values[rows] * vector_values[columns]

    hit_query_ids, ranks, hit_vec_ids, scores = _best(
        query_ids[rows], vec_ids[columns], scores, k
    )
    offsets = np.append(np.flatnonzero(ranks == 1), len(ranks)).astype(np.int32)
    list_arrays = [
        pa.ListArray.from_arrays(offsets, values) for values in (hit_vec_ids, scores)
    ]
    return pa.table(
        [hit_query_ids[ranks == 1], *list_arrays],
        names=["query_id", "vec_ids", "scores"],
    )


def _merge_top_k(
    batches: Iterator[pa.RecordBatch], k: int, schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Merge hits sorted by query into a top ``k`` per query. Only the last query's is buffered between batches."""
    pending = (
        np.empty(0, np.int64),
        np.empty(0, np.int32),
        np.empty(0, np.int64),
        np.empty(0),
    )
    for batch in batches:
        query_ids = np.repeat(
            batch["query_id"].to_numpy(), batch["vec_ids"].value_lengths().to_numpy()
        )
        vec_ids = batch["vec_ids"].flatten().to_numpy()
        scores = batch["scores"].flatten().to_numpy()
        ranked = _best(
            np.append(pending[0], query_ids),
            np.append(pending[2], vec_ids),
            np.append(pending[3], scores),
            k,
        )
        is_last_query = ranked[0] == ranked[0][-1]
        yield pa.record_batch(
            [column[~is_last_query] for column in ranked], schema=schema
        )
        pending = [column[is_last_query] for column in ranked]
    yield pa.record_batch(list(pending), schema=schema)


def _best(
    query_ids: np.ndarray, vec_ids: np.ndarray, scores: np.ndarray, k: int
) -> tuple[np.ndarray, ...]:
    """Return the query id, rank, vector id and score of each query's top ``k`` distinct hits, by query and rank."""
    order = np.lexsort((vec_ids, -scores, query_ids))
    is_duplicate = (query_ids[order[1:]] == query_ids[order[:-1]]) & (
        vec_ids[order[1:]] == vec_ids[order[:-1]]
    )
    order = np.append(order[:1], order[1:][~is_duplicate])
    ranks = (
        np.arange(len(order)) - np.searchsorted(query_ids[order], query_ids[order]) + 1
    ).astype(np.int32)
    order = order[ranks <= k]
    return query_ids[order], ranks[ranks <= k], vec_ids[order], scores[order]


def _to_matrix(embeddings: pa.ListArray, width: int) -> np.ndarray:
    """Convert embeddings to a zero-padded float64 matrix with one row per vector."""
    matrix = np.zeros((len(embeddings), width))
    matrix[np.arange(width) < embeddings.value_lengths().to_numpy()[:, None]] = (
        embeddings.flatten().to_numpy()
    )
    return matrix
