"""Ready-to-run queries for each corpus operator, taking a SparkSession and a directory of ``<name>.parquet`` tables.

Texts and token lists are reported as SHA-256 digests to keep results small and easy to compare.
"""

from importlib import resources

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playtrail.llm import (
    bpe,
    capture_index,
    decontamination,
    language,
    lines,
    near_duplicates,
    neighbours,
    pii,
    pii_examples,
    quality,
    sharding,
    spelling,
    substrings,
    warc,
    whitening,
)
from playtrail.session import new_scratch_path


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from ``data_dir``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def get_reference_sql(name: str) -> str:
    """Return a query's brute-force reference implementation, as DuckDB SQL over views of the input tables."""
    return (
        resources.files(__package__)
        .joinpath("sql", f"{name}.sql")
        .read_text(encoding="utf-8")
    )


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, using profiles fitted without the ``held_out`` third of the documents."""
    held_out = F.coalesce(
        F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False)
    )
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", "text", "lang", held_out.alias("held_out")
    )
    profiles = language.fit_language_profiles(docs.filter("NOT held_out"))
    return language.identify_language(docs, profiles).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 neighbours by inner product for every twentieth embedding."""
    vectors = read_table(spark, data_dir, "embeddings")
    return neighbours.nearest_neighbours(
        vectors, vectors.filter("vec_id % 20 = 0"), k=20
    )


def hash_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the documents to size-bounded shards and return each document's shard assignment."""
    docs = read_table(spark, data_dir, "documents")
    sharded_docs = sharding.write_shards(docs, new_scratch_path(spark, "shards"))
    return sharded_docs.select(
        "doc_id", "n_bytes", "shard_id", "shard_depth", "shard_bytes", "shard_docs"
    )


def near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and whether it is the cluster's retained document."""
    return near_duplicates.cluster_near_duplicates(
        read_table(spark, data_dir, "documents")
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-word passages that occur in an earlier document, and summarize the remaining text."""
    deduped_docs = substrings.remove_repeated_passages(
        read_table(spark, data_dir, "documents")
    )
    return deduped_docs.select(
        "doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256")
    )


def warc_captures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pages to WARC archives and return each record as read back, with its capture index position."""
    archives = warc.write_archives(
        read_table(spark, data_dir, "pages"), new_scratch_path(spark, "warc")
    )
    return capture_index.build_capture_index(archives).select(
        *("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"),
        *("url_key", "capture_number", "n_captures", "index_position"),
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document, returning its token count and digests of the token ids and decoded bytes."""
    tokenized_docs = bpe.round_trip(
        read_table(spark, data_dir, "documents"), bpe.Vocabulary.load()
    )
    return tokenized_docs.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines within edit distance 1 of an earlier line, and summarize each document's remaining text."""
    deduped_docs = lines.dedup_lines(read_table(spark, data_dir, "documents"))
    return deduped_docs.select(
        "doc_id",
        "n_lines",
        "n_removed",
        "removed_lines",
        F.sha2("kept_text", 256).alias("kept_sha256"),
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a 13-gram from a benchmark item with at most two words changed."""
    docs = read_table(spark, data_dir, "documents")
    benchmark = read_table(spark, data_dir, "benchmark")
    return decontamination.flag_contaminated(docs, benchmark)


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect PII in each document, returning pattern match counts by kind and all detected spans."""
    tagger = pii.train_tagger(pii_examples.generate_synthetic_examples(spark))
    detections = pii.detect_pii(read_table(spark, data_dir, "documents"), tagger)
    pattern_spans = F.filter("spans", lambda span: span["by_pattern"])

    def count_matches(kind: str) -> Column:
        return (
            F.size(F.filter(pattern_spans, lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    def format_spans(spans: Column | str) -> Column:
        return F.array_join(
            F.transform(
                spans,
                lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
            ),
            ",",
        )

    digest = F.sha2(format_spans(pattern_spans), 256).alias("base_sha256")
    return detections.select(
        "doc_id",
        *map(count_matches, pii.PATTERNS),
        digest,
        format_spans("spans").alias("spans"),
    )


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project each embedding onto all principal components, scaled to unit variance."""
    vectors = read_table(spark, data_dir, "embeddings")
    return whitening.whiten(vectors, whitening.fit_whitening(vectors)).select(
        "vec_id", "whitened"
    )


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's main quality metrics, whether it fails the base policy, and the web policy's result."""
    metrics = quality.write_quality_metrics(
        read_table(spark, data_dir, "documents"),
        new_scratch_path(spark, "quality-ledger"),
    )
    return quality.apply_policy(metrics, quality.WEB_POLICY).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        (~quality.BASE_POLICY.keeps(F.col("failed_bits"))).alias("base_failed"),
        *("kept", "policy_version", "failed_bits", "failed_rules", "decisive_rules"),
    )


def spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each recurring word in the documents to a more frequent spelling at edit distance 1."""
    return spelling.group_variants(
        spelling.count_words(
            spelling.extract_words(read_table(spark, data_dir, "documents"))
        )
    )
