"""Small tables of synthetic documents for testing the corpus operators."""

import random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playtrail.llm.corpus import arrow_schema, to_record_batch

# Names that the operators use for output or intermediate columns.
CLASHING_NAMES = (
    *(
        "score",
        "text_hash",
        "n_removed",
        "kept_text",
        "removed_lines",
        "removed_spans",
        "spans",
        "token_ids",
    ),
    *(
        "component_id",
        "kept",
        "n_bytes",
        "shard_id",
        "entry",
        "line",
        "position",
        "first",
        "hits",
        "_hash",
        "a.b",
    ),
)


def make_partitioned_df(
    spark: SparkSession, rows: list[tuple], schema: str
) -> DataFrame:
    """Create a DataFrame with the rows spread across several partitions."""
    return spark.createDataFrame(
        pa.Table.from_batches([to_record_batch(rows, arrow_schema(schema))])
    ).repartition(3)


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Create a DataFrame of ``doc_id`` and ``text``, plus columns that collide with the operators' column names."""
    return make_partitioned_df(spark, rows, "doc_id long, text string").select(
        "*", *(F.lit("x").alias(n) for n in CLASHING_NAMES)
    )


def words(seed: int, count: int, vocabulary: int = 100_000) -> list[str]:
    """Generate random words, deterministically for a given seed."""
    rng = random.Random(str(seed))
    return [f"w{rng.randrange(vocabulary)}" for _ in range(count)]


def random_text(seed: int, count: int) -> str:
    """Generate a line of random words."""
    return " ".join(words(seed, count))


def edge_case_rows(first_id: int) -> list[tuple]:
    """Return rows covering null, empty, blank and unusual text, a duplicate row, a duplicate ID and null IDs."""
    texts = [
        None,
        "",
        " \t\r\n",
        "one",
        "ONE",
        "a b \x00 😀 İß c",
        random_text(-1, 60),
        random_text(-2, 60),
    ]
    rows = list(enumerate(texts, first_id))
    return [
        *rows,
        rows[-1],
        (rows[-1][0], random_text(-3, 70)),
        (None, random_text(-1, 60)),
        (None, None),
    ]


def values(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns as tuples in a deterministic order."""
    return sort_rows(
        zip(*(column.to_pylist() for column in df.select(*columns).toArrow().columns))
    )


def sort_rows(rows) -> list[tuple]:
    """Sort rows deterministically, even if they contain nulls."""
    return sorted(rows, key=repr)
