"""Five-stage pipeline that turns raw documents into a tokenized training set.

Each stage takes the session, the previous stage's output and the input table directory. All stages
except the last preserve the input columns. Every stage handles null, empty and very long texts, null
ids and labels, duplicate rows, extra columns with arbitrary names, and empty input.
"""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playtrail.llm import bpe, decontamination, language, lines, near_duplicates
from playtrail.llm.corpus import stored, text_bytes
from playtrail.llm.queries import read_table

# Texts scoring below this threshold have almost no similarity to any known language.
MIN_LANGUAGE_SCORE = 0.15


def keep_known_languages(
    spark: SparkSession,
    docs: DataFrame,
    sf_dir: str,
    wanted: Collection[str] | None = None,
) -> DataFrame:
    """Keep documents whose predicted language is in ``wanted`` (default: all languages in the labelled data).

    Documents with no letters or a score below ``MIN_LANGUAGE_SCORE`` are dropped. A null ``lang`` is
    filled with the prediction. If no document is labelled, only documents with no letters are dropped.
    """
    profiles = language.fit_language_profiles(docs)
    if not profiles:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    predictions_df = language.identify_language(_pack_metadata(docs), profiles)
    is_wanted = F.col("lang_pred").isin(list(profiles if wanted is None else wanted))
    accepted_df = predictions_df.filter(
        is_wanted & (F.col("score") >= MIN_LANGUAGE_SCORE)
    )
    metadata_with_lang = F.col("others").withField(
        "lang", F.coalesce("others.lang", "lang_pred")
    )
    return _unpack_metadata(accepted_df.withColumn("others", metadata_with_lang), docs)


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove near-duplicates of earlier lines and drop documents that become blank as a result."""
    deduped_df = lines.dedup_lines(_pack_metadata(docs))
    filtered_df = deduped_df.filter(
        (F.col("n_removed") == 0) | F.col("kept_text").rlike(r"\S")
    )
    result_df = _unpack_metadata(
        filtered_df.withColumn("text", F.col("kept_text")), docs
    )
    return (
        result_df.withColumn("n_chars", F.length("text").cast("long"))
        if "n_chars" in docs.columns
        else result_df
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each cluster of near-duplicates.

    Line deduplication strips the content that near-duplicates share, so the original texts in
    ``sf_dir`` are also used for matching.
    """
    return near_duplicates.drop_near_duplicates(
        docs, originals=read_table(spark, sf_dir, "documents")
    )


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that overlap with an item in the benchmark table."""
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's token ids and whether they decode back to its text. Null text yields no tokens."""
    return bpe.round_trip(docs.select("doc_id", "text"), bpe.Vocabulary.load()).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        "token_ids",
        (F.col("decoded") == text_bytes()).alias("is_lossless"),
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", remove_repeated_lines),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output to shared storage."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs


def _pack_metadata(docs: DataFrame) -> DataFrame:
    """Pack all columns except ``text`` into a struct so that operator output columns cannot overwrite them."""
    return docs.select(
        "doc_id", "text", F.struct("*").dropFields("text").alias("others")
    )


def _unpack_metadata(packed_df: DataFrame, docs: DataFrame) -> DataFrame:
    columns = (
        F.col("text") if name == "text" else F.col("others")[name].alias(name)
        for name in docs.columns
    )
    return packed_df.select(*columns)
