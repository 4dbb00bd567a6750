"""PCA whitening of embeddings using shifted CholeskyQR.

The method is from Fukaya et al., "Shifted Cholesky QR for Computing the QR Factorization of
Ill-Conditioned Matrices" (2020). Each pass over the table computes the Gram matrix of the centred data,
and its Cholesky factor brings the columns closer to orthonormal for the next pass. A small diagonal shift
keeps the factorisation from failing while the data is ill-conditioned. The product of the factors is the
R of a QR decomposition, whose singular vectors are the principal components.

The components are not computed directly from the covariance matrix, since forming it squares the condition
number and loses the low-variance components, which whitening amplifies most. The orthogonalised rows are
not stored: each pass repeats the triangular solves on the input and shuffles only one matrix per task.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playtrail.llm.corpus import arrow_schema, to_record_batch, share

# Limits the size of the square matrices that are collected or broadcast to 128 MB each.
MAX_DIMENSIONS = 4096
# Each shifted pass cuts the condition number by several orders of magnitude, so this is enough for float64.
MAX_PASSES = 5

_EPSILON = np.finfo(float).eps
_MAX_BLOCK_ENTRIES = 1 << 20
# A saved model has one row per index (``place``) into its mean, variances and components.
_MODEL_SCHEMA = "place int, mean double, variance double, component array<double>, rows long, passes int"


@dataclass(frozen=True)
class WhiteningModel:
    """A PCA whitening model with the ``mean``, ``components`` and ``variances`` of ``rows`` input vectors.

    ``components`` holds one unit vector per row, sorted by descending variance, each with its largest-magnitude
    entry positive. ``variances`` are population variances (divided by ``rows``), set to 0 when within
    rounding error. ``passes`` is the number of Gram matrix passes used in the fit.
    """

    rows: int
    mean: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    passes: int

    @property
    def rank(self) -> int:
        """The number of components with non-zero variance."""
        return int(np.count_nonzero(self.variances))

    @property
    def explained(self) -> np.ndarray:
        """The explained variance ratio of each component, or 0 if the total variance is 0."""
        return self.variances / (self.variances.sum() or 1)

    def projection(self, n_components: int | None = None) -> np.ndarray:
        """Return the matrix that projects centred rows onto the first ``n_components`` whitened coordinates."""
        stddevs = np.sqrt(self.variances[:n_components])
        return self.components[:n_components].T / np.where(stddevs > 0, stddevs, np.inf)


def fit_whitening(df: DataFrame, column: str = "embedding") -> WhiteningModel:
    """Fit a whitening model to the vectors in an array column.

    A vector is skipped if it is null or empty, contains a null or non-finite entry, or does not have the most
    common length (ties go to the longer). Rows are not deduplicated. Components of equal variance form an
    arbitrary orthonormal basis of their subspace. Input with no valid vectors gives a zero-dimensional model.
    """
    length_counts = (
        df.filter(_is_finite(column)).groupBy(F.size(column).alias("length")).count()
    )
    dimensions, count = length_counts.orderBy(
        F.desc("count"), F.desc("length")
    ).first() or (0, 0)
    if not count:
        return WhiteningModel(0, np.empty(0), np.empty((0, 0)), np.empty(0), 0)
    if dimensions > MAX_DIMENSIONS:
        raise ValueError(
            f"the vectors have {dimensions} dimensions, and at most {MAX_DIMENSIONS} are supported"
        )

    valid_df = _select_valid_vectors(df, column, dimensions)
    mean = _sum_over_blocks(valid_df, lambda block: block.sum(axis=0)) / count
    factors = _orthogonalise(valid_df, mean, count)
    return _model_from_factor(
        reduce(lambda product, factor: factor @ product, factors),
        mean,
        count,
        len(factors),
    )


def merge_whitening_models(
    first: WhiteningModel, second: WhiteningModel
) -> WhiteningModel:
    """Merge two models into a model of their combined rows, so that a table can be fitted incrementally.

    The R factors are stacked with a row for the difference in means, which avoids forming a covariance
    matrix. If one model is empty, the other is returned. Mismatched dimensions raise ``ValueError``.
    """
    if not first.rows or not second.rows:
        return first if first.rows else second
    if len(first.mean) != len(second.mean):
        raise ValueError(
            f"cannot merge models of {len(first.mean)} and {len(second.mean)} dimensions"
        )
    count = first.rows + second.rows
    delta = second.mean - first.mean
    factors = (
        np.sqrt(model.rows * model.variances)[:, None] * model.components
        for model in (first, second)
    )
    stacked = np.vstack([*factors, np.sqrt(first.rows * second.rows / count) * delta])
    return _model_from_factor(
        stacked,
        first.mean + delta * (second.rows / count),
        count,
        max(first.passes, second.passes),
    )


def save_whitening(spark: SparkSession, model: WhiteningModel, path: str) -> None:
    """Save a model as Parquet for reuse on new vectors. The path must not already exist."""
    entries = enumerate(zip(model.mean, model.variances, model.components))
    batch = to_record_batch(
        [(i, *values, model.rows, model.passes) for i, values in entries],
        arrow_schema(_MODEL_SCHEMA),
    )
    spark.createDataFrame(pa.Table.from_batches([batch])).write.parquet(path)


def load_whitening(spark: SparkSession, path: str) -> WhiteningModel:
    """Load a model written by ``save_whitening``. The round trip is bit-exact."""
    table = spark.read.schema(_MODEL_SCHEMA).parquet(path).toArrow().sort_by("place")
    rows, passes = (
        max(table[name].to_pylist(), default=0) for name in ("rows", "passes")
    )
    components = (
        table["component"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(len(table), len(table))
    )
    return WhiteningModel(
        rows, table["mean"].to_numpy(), components, table["variance"].to_numpy(), passes
    )


def whiten(
    df: DataFrame,
    model: WhiteningModel,
    n_components: int | None = None,
    column: str = "embedding",
) -> DataFrame:
    """Add a ``whitened`` column with each vector centred, projected and scaled to unit variance.

    Uses the first ``n_components`` components, or all by default. The result is null for vectors the fit would
    skip, and 0 along zero-variance components. All rows and columns are kept, except that an existing
    ``whitened`` column is replaced.
    """
    broadcast_model = share(df, (model.mean, model.projection(n_components)))

    @F.arrow_udf("array<double>")
    def project(rows: pa.Array) -> pa.Array:
        mean, projection = broadcast_model.value
        values = [
            ((block - mean) @ projection).ravel() for block in _blocks(rows.drop_null())
        ]
        ends = (
            np.cumsum(rows.is_valid().to_numpy(zero_copy_only=False))
            * projection.shape[1]
        )
        offsets = pa.array(np.append(0, ends), pa.int32())
        return pa.ListArray.from_arrays(
            offsets, np.concatenate([np.empty(0), *values]), mask=rows.is_null()
        )

    return df.withColumn(
        "whitened", project(_valid_vector_or_null(column, len(model.mean)))
    )


def compute_whitening_error(
    df: DataFrame,
    model: WhiteningModel,
    n_components: int | None = None,
    column: str = "embedding",
) -> float:
    """Return the maximum absolute difference between the whitened covariance matrix and the identity.

    The covariance is computed over all valid rows. On the training data this measures fit error, and on new
    data it measures drift. Zero-variance components are excluded. Returns 0 if no rows or components remain.
    """
    rank = len(model.variances[: model.rank][:n_components])
    if not rank:
        return 0.0
    broadcast_model = share(df, (model.mean, model.projection(rank)))

    def compute_moments(block: np.ndarray) -> np.ndarray:
        mean, projection = broadcast_model.value
        augmented = np.column_stack([np.ones(len(block)), (block - mean) @ projection])
        return augmented.T @ augmented

    sums = _sum_over_blocks(
        _select_valid_vectors(df, column, len(model.mean)), compute_moments
    )
    if not len(sums):
        return 0.0
    means = sums.reshape(rank + 1, rank + 1) / sums[0]
    return float(
        np.abs(
            means[1:, 1:] - np.outer(means[0, 1:], means[0, 1:]) - np.eye(rank)
        ).max()
    )


def _model_from_factor(
    factor: np.ndarray, mean: np.ndarray, count: int, passes: int
) -> WhiteningModel:
    """Build a model from the SVD of ``factor``, which has the same Gram matrix as the centred data."""
    dimensions = len(mean)
    _, singular_values, components = np.linalg.svd(factor, full_matrices=False)
    tolerance = (
        _EPSILON
        * dimensions
        * max(singular_values[0], np.sqrt(count) * np.linalg.norm(mean))
    )
    signs = np.sign(
        components[np.arange(dimensions), np.abs(components).argmax(axis=1)]
    )
    variances = np.where(singular_values > tolerance, singular_values**2 / count, 0)
    return WhiteningModel(count, mean, components * signs[:, None], variances, passes)


def _orthogonalise(df: DataFrame, mean: np.ndarray, count: int) -> list[np.ndarray]:
    """Return the CholeskyQR factors whose inverses, applied in order, orthonormalise the centred columns."""
    factors = []
    while True:
        gram = _compute_gram_matrix(df, mean, factors)
        eigenvalues, eigenvectors = np.linalg.eigh(gram)
        if factors and eigenvalues[0] > eigenvalues[-1] / 2:
            return [*factors, np.linalg.cholesky(gram).T]
        if eigenvalues[-1] <= 0 or len(factors) == MAX_PASSES - 1:
            # The data is rank-deficient, so a shift would add spurious variance in the null space.
            return [
                *factors,
                np.sqrt(eigenvalues.clip(min=0))[:, None] * eigenvectors.T,
            ]
        factors.append(_shifted_cholesky(gram, eigenvalues, count))


def _shifted_cholesky(
    gram: np.ndarray, eigenvalues: np.ndarray, count: int
) -> np.ndarray:
    """Return the upper Cholesky factor of ``gram`` after a small diagonal shift.

    The paper's shift is linear in the row count. This one uses its square root, as rounding errors mostly cancel.
    """
    dimensions = len(gram)
    shift = 11 * dimensions * (
        np.sqrt(count) + dimensions + 1
    ) * _EPSILON * eigenvalues[-1] - 2 * min(eigenvalues[0], 0)
    return np.linalg.cholesky(gram + shift * np.eye(dimensions)).T


def _compute_gram_matrix(
    df: DataFrame, mean: np.ndarray, factors: list[np.ndarray]
) -> np.ndarray:
    """Compute the Gram matrix of the centred rows after a triangular solve against each of ``factors``."""
    broadcast_factors = share(df, factors)

    def compute_block_gram(block: np.ndarray) -> np.ndarray:
        rows = reduce(_solve_triangular, broadcast_factors.value, block - mean)
        return rows.T @ rows

    gram = _sum_over_blocks(df, compute_block_gram).reshape(len(mean), len(mean))
    broadcast_factors.unpersist()
    return gram


def _solve_triangular(rows: np.ndarray, factor: np.ndarray) -> np.ndarray:
    """Solve ``result @ factor = rows`` for an upper triangular factor by recursive block substitution."""
    if len(factor) == 1:
        return rows / factor
    half = len(factor) // 2
    left = _solve_triangular(rows[:, :half], factor[:half, :half])
    return np.hstack(
        [
            left,
            _solve_triangular(
                rows[:, half:] - left @ factor[:half, half:], factor[half:, half:]
            ),
        ]
    )


def _sum_over_blocks(
    df: DataFrame, block_fn: Callable[[np.ndarray], np.ndarray]
) -> np.ndarray:
    """Sum ``block_fn`` over all row blocks, per partition and then element-wise in Spark, into a flat array."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(block_fn(block) for batch in batches for block in _blocks(batch[0]))
        if np.ndim(total):
            yield pa.record_batch(
                {"cell": np.arange(total.size), "value": total.ravel()}
            )

    cell_sums = (
        df.mapInArrow(sum_partition, "cell long, value double")
        .groupBy("cell")
        .agg(F.sum("value").alias("value"))
    )
    return cell_sums.toArrow().sort_by("cell")["value"].to_numpy()


def _blocks(rows: pa.Array) -> Iterator[np.ndarray]:
    """Yield equal-length vectors as matrices of bounded size."""
    if len(rows):
        matrix = rows.flatten().to_numpy().reshape(len(rows), -1)
        yield from np.array_split(matrix, -(-matrix.size // _MAX_BLOCK_ENTRIES))


def _select_valid_vectors(df: DataFrame, column: str, dimensions: int) -> DataFrame:
    return df.filter(_is_finite(column) & (F.size(column) == dimensions)).select(
        _to_double_array(column)
    )


def _valid_vector_or_null(column: str, dimensions: int) -> Column:
    return F.when(
        _is_finite(column) & (F.size(column) == dimensions), _to_double_array(column)
    )


def _is_finite(column: str) -> Column:
    """Check that an array is non-empty and all its entries are finite.

    A null entry gives null rather than true. NaN fails the check because Spark orders it above infinity.
    """
    return (F.size(column) > 0) & F.forall(
        _to_double_array(column), lambda x: F.abs(x) < np.inf
    )


def _to_double_array(column: str) -> Column:
    return F.col(column).cast("array<double>")
