"""Shared utilities for document operators.

A document table has an integer ``doc_id`` and a ``text`` column. Operators return one row per input row,
including duplicates. Operators that add columns preserve the existing ones, except that a result column
replaces an input column of the same name.
"""

import pickle
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import TypeVar

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from playtrail.session import new_scratch_path, setting

# Composite join key, so that results match the right text even when a doc_id is duplicated.
DOCUMENT_KEY = ("doc_id", "text_hash")

# Limits on how much text Python processes at a time, regardless of Spark's batch size.
CHUNK_BYTES = 1 << 20
CHUNK_ROWS = 512

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

T = TypeVar("T")


def text_bytes(column: str = "text") -> Column:
    """Return a text column as UTF-8 bytes, treating null as empty."""
    return F.coalesce(F.col(column).cast("string"), F.lit("")).cast("binary")


def document_key_columns() -> list[Column]:
    """Return the expressions that compute the ``DOCUMENT_KEY`` columns from a document table."""
    return [
        F.col("doc_id").cast("long").alias("doc_id"),
        F.xxhash64("text").alias("text_hash"),
    ]


def join_on_document_key(
    docs: DataFrame, results_df: DataFrame, how: str = "left"
) -> DataFrame:
    """Join the documents with ``results_df``, which must have one row per ``DOCUMENT_KEY``."""
    result_columns = [name for name in results_df.columns if name not in DOCUMENT_KEY]
    same_id = F.col("_docs.doc_id").eqNullSafe(F.col("_findings.doc_id"))
    same_text = F.xxhash64("_docs.text") == F.col("_findings.text_hash")
    joined_df = (
        docs.drop(*result_columns)
        .alias("_docs")
        .join(results_df.alias("_findings"), same_id & same_text, how)
    )
    return joined_df.select(
        "_docs.*", *(f"_findings.{name}" for name in result_columns)
    )


def add_computed_columns(
    docs: DataFrame, compute: Callable[..., Iterable], schema: str, *inputs: Column
) -> DataFrame:
    """Add the columns of ``schema``, computed in Python from ``inputs``. The first input must be UTF-8 text.

    ``compute`` takes a list of values for each input and returns a sequence for each new column.
    The other columns never leave the JVM.
    """
    output_schema = arrow_schema(schema)

    @F.arrow_udf(schema)
    def compute_udf(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        for batch in batches:
            columns = batch if isinstance(batch, tuple) else (batch,)
            for chunk_slice in iter_chunk_slices(columns[0]):
                values = compute(
                    *(column[chunk_slice].to_pylist() for column in columns)
                )
                yield pa.record_batch(
                    list(values), schema=output_schema
                ).to_struct_array()

    aliases = {f"{name}_{uuid.uuid4().hex}": name for name in output_schema.names}
    # Use a generator: unlike a projection, it is not re-evaluated by a filter on its output.
    annotated_df = docs.select(
        "*", F.inline(F.array(compute_udf(*inputs))).alias(*aliases)
    )
    return annotated_df.drop(*output_schema.names).withColumnsRenamed(aliases)


def iter_chunk_slices(texts: pa.Array) -> Iterator[slice]:
    """Split a batch into row slices of bounded size. Texts are never split, so a long one may exceed the limit."""
    start = chunk_bytes = 0
    for end, size in enumerate(pc.binary_length(texts).to_pylist(), 1):
        chunk_bytes += size
        if chunk_bytes >= CHUNK_BYTES or end - start == CHUNK_ROWS or end == len(texts):
            yield slice(start, end)
            start, chunk_bytes = end, 0


def iter_row_chunks(
    batches: Iterable[pa.RecordBatch], text_column: str = "text"
) -> Iterator[list[tuple]]:
    """Yield a task's rows as tuples, in chunks of bounded size."""
    for batch in batches:
        for chunk_slice in iter_chunk_slices(batch[text_column]):
            yield list(
                zip(*(column[chunk_slice].to_pylist() for column in batch.columns))
            )


def arrow_schema(schema: str) -> pa.Schema:
    """Convert a Spark DDL schema string to an Arrow schema."""
    return to_arrow_schema(StructType.fromDDL(schema))


def to_record_batch(rows: Sequence[tuple], schema: pa.Schema) -> pa.RecordBatch:
    """Convert a possibly empty sequence of rows to an Arrow record batch."""
    return pa.record_batch(list(zip(*rows)) or [[]] * len(schema), schema=schema)


def share(df: DataFrame, model: T) -> Broadcast[T]:
    """Broadcast a model of bounded size along with its class, so executors do not need the class installed."""
    return df.sparkSession.sparkContext.broadcast(_PickleByValue(model))


class _PickleByValue:
    """Wrapper that serialises an object with cloudpickle and unpickles as the object itself."""

    def __init__(self, model: object):
        self.model = model

    def __reduce__(self):
        return pickle.loads, (cloudpickle.dumps(self.model),)


def stored(df: DataFrame, label: str) -> DataFrame:
    """Materialise ``df`` as Parquet in the shared scratch directory, so it survives executor loss.

    The upstream shuffle files are not needed afterwards, so shuffle cleanup is enabled for the write.
    """
    spark = df.sparkSession
    path = new_scratch_path(spark, label)
    with setting(spark, _SHUFFLE_CLEANUP_CONF, "true"):
        df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
