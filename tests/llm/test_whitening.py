"""Tests for whitening against a singular value decomposition (SVD) of the full centred matrix."""

import math

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from playtrail.llm import queries, whitening
from tests.llm.samples import make_partitioned_df


def vectors(spark, rows):
    df = make_partitioned_df(
        spark, list(enumerate(rows)), "vec_id long, embedding array<double>"
    )
    return df.select(
        "*",
        *(
            F.lit("x").alias(name)
            for name in ("whitened", "length", "count", "cell", "a.b")
        ),
    )


def whitened_rows(df, model, n_components=None) -> list:
    result = (
        whitening.whiten(df, model, n_components)
        .select("vec_id", "whitened")
        .toArrow()
        .sort_by("vec_id")
    )
    return result["whitened"].to_pylist()


def assert_equals_svd(model, matrix: np.ndarray, tolerance: float) -> None:
    _, singular_values, components = np.linalg.svd(
        matrix - matrix.mean(axis=0), full_matrices=False
    )
    assert model.rows == len(matrix)
    np.testing.assert_allclose(
        model.variances, singular_values**2 / len(matrix), rtol=tolerance
    )
    np.testing.assert_allclose(
        np.abs(model.components @ components.T),
        np.eye(len(singular_values)),
        atol=tolerance,
    )


def test_sample_embedding_components_match_svd(spark, sample_dir):
    embeddings_df = queries.read_table(spark, sample_dir, "embeddings")
    matrix = np.array(
        pq.read_table(f"{sample_dir}/embeddings.parquet")
        .sort_by("vec_id")["embedding"]
        .to_pylist()
    )
    model = whitening.fit_whitening(embeddings_df)
    assert_equals_svd(model, matrix, 1e-9)
    assert model.passes == 2 and model.explained.sum() == pytest.approx(1)
    expected = (
        (matrix - matrix.mean(axis=0))
        @ model.components[:8].T
        / np.sqrt(model.variances[:8])
    )
    np.testing.assert_allclose(
        whitened_rows(embeddings_df, model, 8), expected, atol=1e-10
    )
    assert whitening.compute_whitening_error(embeddings_df, model) < 1e-12
    query_result = np.array(
        queries.whitened_embeddings(spark, sample_dir).toArrow()["whitened"].to_pylist()
    )
    np.testing.assert_allclose(
        np.cov(query_result.T, bias=True), np.eye(matrix.shape[1]), atol=1e-10
    )


def test_whitens_ill_conditioned_data_where_covariance_loses_precision(spark):
    rng = np.random.default_rng(0)
    rotation = np.linalg.qr(rng.normal(size=(12, 12)))[0]
    matrix = rng.normal(size=(3000, 12)) * np.logspace(0, -10, 12) @ rotation + 3
    df = vectors(spark, matrix.tolist())
    model = whitening.fit_whitening(df)
    assert_equals_svd(model, matrix, 1e-4)
    assert model.passes > 2 and whitening.compute_whitening_error(df, model) < 1e-4
    assert np.linalg.eigvalsh(np.cov(matrix.T, bias=True))[0] != pytest.approx(
        model.variances[-1], rel=0.5, abs=0
    )


def test_ignores_invalid_vectors_and_counts_duplicates(spark):
    valid_vectors = [
        [1.0, 2.0, 0.5],
        [0.0, 1.0, 4.0],
        [3.0, 1.0, 1.0],
        [2.0, 7.0, 1.0],
        *[[5.0, 5.0, 5.0]] * 3,
    ]
    invalid_vectors = [
        None,
        [],
        [1.0, None, 2.0],
        [1.0, math.nan, 2.0],
        [-math.inf, 0.0, 0.0],
        [1.0, 2.0],
        [1.0] * 5000,
    ]
    df = vectors(spark, valid_vectors + invalid_vectors)
    model = whitening.fit_whitening(df)
    assert_equals_svd(model, np.array(valid_vectors), 1e-10)
    rows = whitened_rows(df, model)
    assert rows[len(valid_vectors) :] == [None] * len(invalid_vectors)
    np.testing.assert_allclose(
        np.cov(np.array(rows[: len(valid_vectors)]).T, bias=True), np.eye(3), atol=1e-10
    )
    assert whitening.whiten(df, model).columns == df.columns


@pytest.mark.parametrize(
    "rows, variances",
    [
        ([[1.0, 0.0], [-1.0, 0.0], [0.0, 1.0], [0.0, -1.0]], [0.5, 0.5]),
        ([[n, 2.0 * n, 0.1] for n in (0.0, 1.0, 2.0)], [10 / 3, 0, 0]),
        ([[0.1, 0.7]] * 7, [0, 0]),
        ([[4.0]], [0]),
    ],
    ids=["tied", "on a line", "all equal", "one row"],
)
def test_tied_components_are_orthonormal_and_zero_variance_maps_to_zero(
    spark, rows, variances
):
    df = vectors(spark, rows)
    model = whitening.fit_whitening(df)
    np.testing.assert_allclose(model.variances, variances, rtol=1e-10)
    whitened = np.array(whitened_rows(df, model))
    np.testing.assert_allclose(
        whitened.T @ whitened / len(rows), np.diag(np.sign(variances)), atol=1e-10
    )
    assert whitening.compute_whitening_error(df, model) < 1e-10


def test_whitening_error_detects_drift_in_new_vectors(spark):
    baseline = np.array([[1.0, 0.0], [-1.0, 0.0], [0.0, 2.0], [0.0, -2.0]])
    model = whitening.fit_whitening(vectors(spark, baseline.tolist()))
    assert whitening.compute_whitening_error(
        vectors(spark, (baseline * [3, 1] + 5).tolist()), model
    ) == pytest.approx(8)
    assert whitening.compute_whitening_error(vectors(spark, []), model) == 0


def test_empty_or_null_input_returns_empty_model(spark):
    for rows in ([], [None]):
        df = vectors(spark, rows)
        model = whitening.fit_whitening(df)
        assert (
            model.rows,
            model.rank,
            whitening.compute_whitening_error(df, model),
        ) == (0, 0, 0)
        assert whitened_rows(df, model) == rows


def test_rejects_vectors_exceeding_max_dimensions(spark):
    with pytest.raises(ValueError, match="dimensions"):
        whitening.fit_whitening(
            vectors(spark, [[1.0] * (whitening.MAX_DIMENSIONS + 1)])
        )


def test_merging_saved_and_incremental_models_matches_full_fit(spark, tmp_path):
    rng = np.random.default_rng(7)
    matrix = (
        rng.normal(size=(300, 5))
        * np.logspace(0, -7, 5)
        @ np.linalg.qr(rng.normal(size=(5, 5)))[0]
    )
    matrix[297:] += 3
    # The last three rows are offset from the rest and are rank-deficient, so they cannot be whitened on their own.
    base_model, incremental_model = (
        whitening.fit_whitening(vectors(spark, batch.tolist()))
        for batch in (matrix[:297], matrix[297:])
    )
    whitening.save_whitening(spark, base_model, str(tmp_path / "model"))
    loaded_model = whitening.load_whitening(spark, str(tmp_path / "model"))
    np.testing.assert_equal(vars(loaded_model), vars(base_model))

    merged_model = whitening.merge_whitening_models(loaded_model, incremental_model)
    assert_equals_svd(merged_model, matrix, 1e-6)
    np.testing.assert_allclose(merged_model.mean, matrix.mean(axis=0))


def test_merge_accepts_saved_empty_model_and_rejects_dimension_mismatch(
    spark, tmp_path
):
    whitening.save_whitening(
        spark, whitening.fit_whitening(vectors(spark, [])), str(tmp_path / "model")
    )
    empty_model = whitening.load_whitening(spark, str(tmp_path / "model"))
    model_2d, model_3d = (
        whitening.WhiteningModel(9, np.zeros(dim), np.eye(dim), np.ones(dim), 2)
        for dim in (2, 3)
    )
    assert (
        whitening.merge_whitening_models(empty_model, model_2d)
        is whitening.merge_whitening_models(model_2d, empty_model)
        is model_2d
    )
    with pytest.raises(ValueError, match="2 and 3 dimensions"):
        whitening.merge_whitening_models(model_2d, model_3d)
