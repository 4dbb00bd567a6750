"""Test nearest neighbour search against brute-force inner products."""

import numpy as np
import pytest

from playtrail.llm import neighbours, queries
from playtrail.llm.centroid_index import OUTLIER_LIST_ID, CentroidIndex, IndexSettings
from tests.llm.samples import sort_rows, make_partitioned_df, values

COLUMNS = ("query_id", "rank", "vec_id", "score")
SCHEMA = "vec_id long, embedding array<double>, score string, lists string"


def vectors(spark, rows):
    return make_partitioned_df(spark, [(*row, "x", "x") for row in rows], SCHEMA)


def brute_force(
    vectors_by_id: dict[int, list[float]], query_ids, k: int
) -> list[tuple]:
    def dot_product(left, right):
        return float(np.cumsum([a * b for a, b in zip(left, right)])[-1]) + 0.0

    results = []
    for query_id in query_ids:
        scores = {
            vec_id: dot_product(vectors_by_id[query_id], vector)
            for vec_id, vector in vectors_by_id.items()
            if vec_id != query_id
        }
        top_k_ids = sorted(scores, key=lambda vec_id: (-scores[vec_id], vec_id))[:k]
        results += [
            (query_id, rank, vec_id, scores[vec_id])
            for rank, vec_id in enumerate(top_k_ids, 1)
        ]
    return sort_rows(results)


def make_clustered_vectors(count: int, seed: int = 0) -> np.ndarray:
    rng = np.random.default_rng(seed)
    points = rng.normal(size=(60, 16))[
        rng.integers(60, size=count)
    ] + 0.25 * rng.normal(size=(count, 16))
    return points / np.linalg.norm(points, axis=1, keepdims=True)


def test_ignores_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(spark):
    valid_vectors = {
        1: [1.0, 2.0],
        2: [1.0, 2.0],
        3: [1.0, 2.0],
        4: [-3.0, 0.5],
        5: [2.0],
        6: [0.0, 1e-3, 7.0],
    }
    invalid_rows = [
        (7, None),
        (8, []),
        (9, [0.0, 0.0]),
        (10, [1.0, None]),
        (11, [np.nan, 1.0]),
        (12, [1.0, -np.inf]),
    ]
    vectors_df = vectors(
        spark,
        [
            *valid_vectors.items(),
            (1, valid_vectors[1]),
            (5, [1.0]),
            (None, [9.0, 9.0]),
            *invalid_rows,
        ],
    )
    assert values(
        neighbours.nearest_neighbours(vectors_df, vectors_df), *COLUMNS
    ) == brute_force(valid_vectors, valid_vectors, 20)


@pytest.mark.parametrize("rows", [[], [(20, [1.0])]])
def test_returns_no_neighbours_for_fewer_than_two_vectors(spark, rows):
    assert neighbours.nearest_neighbours(
        vectors(spark, rows), vectors(spark, rows)
    ).isEmpty()


def test_finds_duplicate_and_large_norm_vectors_with_small_tiles_and_sample(spark):
    points = make_clustered_vectors(1500) * np.random.default_rng(1).uniform(
        0.8, 1.2, (1500, 1)
    )
    points[::3] = points[0]
    points[1::250] *= np.arange(2, 8)[:, None]
    vectors_by_id = dict(enumerate(points.tolist()))
    vectors_df = vectors(spark, list(vectors_by_id.items()))
    queries_df = vectors_df.filter("vec_id % 20 = 0")
    expected = brute_force(vectors_by_id, range(0, 1500, 20), 10)
    settings = IndexSettings(
        sample_size=400, list_size=40, block_queries=16, block_vectors=100
    )

    exact_df = neighbours.exact_neighbours(
        vectors_df, queries_df, 10, settings
    ).checkpoint()
    assert values(exact_df, *COLUMNS) == expected
    approx_df = neighbours.nearest_neighbours(
        vectors_df, queries_df, 10, settings
    ).checkpoint()
    assert approx_df.count() == len(expected)
    assert neighbours.compute_recall(approx_df, exact_df) >= 0.9


def test_posting_lists_are_balanced_replicated_at_boundaries_and_pruned():
    points = make_clustered_vectors(8000)
    index = CentroidIndex(points, len(points), 10, IndexSettings(list_size=32))
    assert np.quantile(index.sizes, 0.95) < 3 * 32
    assert 1.2 < np.mean([len(set(list_ids)) for list_ids in index.assign(points)]) < 4

    query_vectors = points[-100:]
    probed_lists = [index.select(query) for query in query_vectors]
    assert np.mean(list(map(len, probed_lists))) < len(index.centroids) / 10
    assert all(list_ids[-1] == OUTLIER_LIST_ID for list_ids in probed_lists)
    assert (
        np.mean(
            [list_ids[0] for list_ids in probed_lists]
            == index.assign(query_vectors)[:, 0]
        )
        >= 0.95
    )


def test_large_norm_outlier_has_little_effect_on_scan_fraction():
    def compute_scan_fraction(outlier_scale: float) -> float:
        points = make_clustered_vectors(8000)
        points[500] *= outlier_scale
        index = CentroidIndex(points, len(points), 10, IndexSettings(list_size=32))
        return np.mean(
            [index.sizes[index.select(query)[:-1]].sum() for query in points[-100:]]
        ) / len(points)

    assert compute_scan_fraction(10_000) < 1.5 * compute_scan_fraction(1) < 0.1


def test_posting_lists_stay_small_when_table_far_exceeds_sample_size(
    spark, monkeypatch
):
    search_inputs, search = [], neighbours._search
    monkeypatch.setattr(
        neighbours,
        "_search",
        lambda *args: search_inputs.append(args[0]) or search(*args),
    )
    vectors_df = vectors(
        spark, list(enumerate(make_clustered_vectors(20_000).tolist()))
    )
    queries_df = vectors_df.filter("vec_id % 100 = 0")
    settings = IndexSettings(sample_size=512, list_size=16)
    approx_df = neighbours.nearest_neighbours(vectors_df, queries_df, 10, settings)
    list_sizes = [
        size
        for (size,) in values(
            search_inputs[0].filter("NOT is_probe").groupBy("group_id").count(), "count"
        )
    ]
    assert (
        len(list_sizes) > 10 * settings.most_lists
        and np.quantile(list_sizes, 0.99) < 20_000 / settings.most_lists / 2
    )
    assert (
        neighbours.compute_recall(
            approx_df, neighbours.exact_neighbours(vectors_df, queries_df, 10)
        )
        >= 0.9
    )


def test_recall_on_sample_embeddings(spark, large_dir):
    vectors_df = queries.read_table(spark, large_dir, "embeddings")
    exact_df = neighbours.exact_neighbours(
        vectors_df, vectors_df.filter("vec_id % 20 = 0")
    )
    assert (
        neighbours.compute_recall(
            queries.nearest_neighbours(spark, large_dir), exact_df
        )
        >= 0.93
    )
