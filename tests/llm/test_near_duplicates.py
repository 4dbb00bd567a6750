"""Test SetSketch properties, and near-duplicate components against a brute-force pairwise comparison."""

from itertools import combinations

import numpy as np
import pytest

from playtrail.llm import near_duplicates, queries, setsketch
from playtrail.llm.near_duplicates import SimilarityConfig
from tests.comparison import assert_matches_sql
from tests.llm.samples import (
    documents,
    edge_case_rows,
    sort_rows,
    random_text,
    values,
    words,
)

COLUMNS = ("doc_id", "n_shingles", "component_id", "kept")


def random_hashes(seed: int, count: int) -> np.ndarray:
    return np.random.default_rng(seed).integers(0, 2**64, count, np.uint64)


def brute_force(rows: list[tuple]) -> list[tuple]:
    def build_shingles(text):
        tokens = (text or "").encode().lower().split()
        return (
            {tuple(tokens[i : i + 5]) for i in range(max(len(tokens) - 4, 1))}
            if tokens
            else set()
        )

    shingle_sets = [(doc_id, build_shingles(text)) for doc_id, text in rows]
    component_ids = {doc_id: doc_id for doc_id, _ in rows}
    for (left_id, left), (right_id, right) in combinations(
        [row for row in shingle_sets if row[0] is not None and row[1]], 2
    ):
        if 100 * len(left & right) >= 75 * len(left | right):
            min_id, max_id = sorted((component_ids[left_id], component_ids[right_id]))
            component_ids = {
                doc_id: min_id if label == max_id else label
                for doc_id, label in component_ids.items()
            }
    return sort_rows(
        (doc_id, len(shingles), component_ids[doc_id], doc_id == component_ids[doc_id])
        for doc_id, shingles in shingle_sets
    )


def test_merged_sketches_equal_sketch_of_union():
    left = random_hashes(1, 3)
    right = random_hashes(2, 5000)
    sketches = setsketch.sketch(
        [left, right, np.concatenate([right, left, left]), left[:0]], 240
    )
    assert (setsketch.merge(sketches[0], sketches[1]) == sketches[2]).all()
    assert sketches[0].all() and not sketches[3].any()


@pytest.mark.parametrize(
    "shared, left_only, right_only",
    [(300, 50, 50), (3, 1, 0), (300, 100, 0), (100, 200, 100)],
)
def test_jaccard_estimate_is_accurate_and_prunes_only_dissimilar_sets(
    shared, left_only, right_only
):
    unions = [
        random_hashes(seed, left_only + shared + right_only) for seed in range(200)
    ]
    left = setsketch.sketch([hashes[: left_only + shared] for hashes in unions], 240)
    right = setsketch.sketch([hashes[left_only:] for hashes in unions], 240)
    sizes = np.full(200, shared + left_only), np.full(200, shared + right_only)
    likelihood = setsketch.JointLikelihood(left, right, *sizes)
    true_jaccard = shared / len(unions[0])

    assert likelihood.estimate().mean() == pytest.approx(true_jaccard, abs=0.01)
    assert likelihood.estimate().std() < 0.035
    grid = [
        likelihood.log_likelihood(jaccard)
        for jaccard in np.linspace(0, min(sizes[1] / sizes[0]), 50)
    ]
    assert (
        likelihood.log_likelihood(likelihood.estimate()) >= np.max(grid, axis=0) - 1e-3
    ).all()
    assert (likelihood.may_reach(0.75) == (true_jaccard >= 0.75)).all()
    if true_jaccard >= 0.75:
        assert (
            (
                setsketch.compute_band_keys(left, 48)
                == setsketch.compute_band_keys(right, 48)
            )
            .any(axis=1)
            .all()
        )


@pytest.mark.parametrize("crowd_docs", [SimilarityConfig.crowd_docs, 0])
def test_components_match_brute_force_with_small_tiles(spark, crowd_docs):
    base = words(1, 104)
    window_source = words(2, 400)
    template = words(3, 60)
    texts = [
        " ".join(base[:79]),
        " ".join(base).upper(),
        random_text(4, 104),
        random_text(4, 78),
        random_text(5, 60_000),
    ]
    texts += [
        random_text(5, 59_000),
        *(" ".join(window_source[i : i + 100]) for i in range(0, 300, 12)),
    ]
    texts += [" ".join(template + words(100 + n, 9 + n % 2 * 12)) for n in range(30)]
    # These documents are similar only within their pairs, in buckets whose first member matches neither one.
    texts += [
        " ".join(template + words(200 + n // 2, 22) + words(300 + n, 13))
        for n in range(10)
    ]
    texts += ["copy of a copy of a copy"] * 40 + ["É é", "é É"]
    rows = [((n * 37) % 211, text) for n, text in enumerate(texts)] + edge_case_rows(
        500
    )
    config = SimilarityConfig(block_docs=8, crowd_docs=crowd_docs)
    components_df = near_duplicates.cluster_near_duplicates(
        documents(spark, rows), config
    )
    expected = brute_force(rows)
    assert values(components_df, *COLUMNS) == expected
    assert {(37, 100, 0, False), (111, 74, 111, True)} <= set(expected)


def test_finds_edges_that_do_not_involve_first_bucket_member(spark):
    # With one register per band, document 0 is the first member of nearly every bucket that the pairs share.
    template = words(6, 200)
    rows = [(0, " ".join(template + words(7, 90)))] + [
        (n, " ".join(template + words(n + 7, 20))) for n in range(1, 9)
    ]
    components_df = near_duplicates.cluster_near_duplicates(
        documents(spark, rows), SimilarityConfig(bands=6, band_registers=1)
    )
    assert values(components_df, *COLUMNS) == brute_force(rows)


def test_tile_rows_scale_linearly_for_documents_sharing_a_template(spark, monkeypatch):
    tile_row_counts = []
    assign_tiles = near_duplicates.deal_into_tiles

    def assign_tiles_spy(*args):
        tiles_df = assign_tiles(*args)
        tile_row_counts.append(tiles_df.count())
        return tiles_df

    monkeypatch.setattr(near_duplicates, "deal_into_tiles", assign_tiles_spy)
    for n_docs in (1000, 4000):
        rows = [
            (n, f"{random_text(-5, 160)} {random_text(n, 40)}") for n in range(n_docs)
        ]
        docs_df = documents(spark, [*rows, (n_docs, f"{rows[-1][1]} and more")])
        duplicates_df = near_duplicates.cluster_near_duplicates(docs_df).filter(
            "NOT kept"
        )
        assert values(duplicates_df, "doc_id", "component_id") == [(n_docs, n_docs - 1)]
        first_pass_count, cross_component_count = tile_row_counts[-2:]
        assert first_pass_count < 12 * n_docs and cross_component_count < 12 * n_docs


def test_drop_near_duplicates_keeps_one_document_per_component_and_preserves_columns(
    spark,
):
    docs_df = documents(
        spark,
        [
            (3, random_text(1, 50)),
            (2, random_text(1, 49)),
            (4, None),
            (5, None),
            (None, random_text(1, 50)),
        ],
    )
    deduped_df = near_duplicates.drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert values(deduped_df, "doc_id", "kept") == [
        (2, "x"),
        (4, "x"),
        (5, "x"),
        (None, "x"),
    ]


def test_empty_input_has_no_components(spark):
    assert near_duplicates.cluster_near_duplicates(documents(spark, [])).isEmpty()


def test_sample_documents_match_reference_sql(spark, sample_dir):
    sql = queries.get_reference_sql("near_duplicate_components")
    assert_matches_sql(queries.near_dedup(spark, sample_dir), sample_dir, sql)
