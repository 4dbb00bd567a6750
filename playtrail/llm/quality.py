"""Rule-based quality filtering backed by a metrics table with failure bitmasks, using only the DataFrame API.

Computing text metrics is the expensive part of filtering, while the filtering criteria are what changes. A
single shuffle-free pass therefore computes each document's metrics and evaluates every rule, and the metrics
table stores the results with one bit per failed rule. A policy is then a pair of bitmasks, so applying a
policy, comparing two policies or running rule ablations never has to read the text.

The rules apply to any language with space-separated words. Most thresholds follow Rae et al.,
"Scaling Language Models" (2021), and Penedo et al., "The FineWeb Datasets" (2024).
"""

from collections.abc import Callable, Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playtrail.llm.corpus import (
    DOCUMENT_KEY,
    join_on_document_key,
    document_key_columns,
    stored,
)
from playtrail.session import create_empty_df
from playtrail.sources import files

WINDOW_WORDS = 5

# Failure condition for each rule. A rule's position is its bit in stored metrics, so add new rules at the end.
RULES = {
    "too_short": "n_words < 10",
    "repeated_passages": "100 * n_repeat_words > 20 * n_words",
    "repeated_lines": "100 * n_dup_lines > 30 * n_lines",
    "symbols": "100 * n_symbols > 10 * n_words",
    "shouting": "100 * n_capitals > 50 * word_chars",
    "garbled": "100 * n_garbled > word_chars",
    "few_letters": "100 * n_letterless_words > 20 * n_words",
    "odd_word_length": "word_chars < 3 * n_words OR word_chars > 10 * n_words",
    "bullets": "100 * n_bullet_lines > 90 * n_lines",
    "ellipses": "100 * n_ellipsis_lines > 30 * n_lines",
    "unpunctuated": "100 * n_sentence_lines < 12 * n_lines",
    "too_long": "n_words > 100000",
}
RULE_BITS = {name: 1 << position for position, name in enumerate(RULES)}

# ASCII whitespace, as literal characters and as the body of a regex character class.
_WHITESPACE_CHARS = " \t\n\v\f\r"
_WHITESPACE_CLASS = r"\x20\x09-\x0D"
# Metrics computed by counting regex matches in the text.
_METRIC_PATTERNS = {
    "n_symbols": "[#*$%&|<>]",
    "n_capitals": r"\p{Lu}",
    "n_garbled": r"[\x00-\x08\x0E-\x1F\x7F\x{FFFD}]",
    "n_letterless_words": rf"(?:\A|[{_WHITESPACE_CLASS}])[^\p{{L}}{_WHITESPACE_CLASS}]++(?!\p{{L}})",
}
# Characters that start a bullet point or end a sentence.
_BULLETS = "-*•‣◦▪"
_SENTENCE_TERMINATORS = ".!?\"'”»。！？"


def rules_to_bitmask(rules: Iterable[str]) -> int:
    """Return the bitmask for the given rule names."""
    names = set(rules)
    if unknown := names.difference(RULES):
        raise ValueError(f"there are no rules named {sorted(unknown)}")
    return sum(RULE_BITS[name] for name in names)


@dataclass(frozen=True)
class QualityPolicy:
    """Keeps the documents that fail no ``hard`` rule and at most ``tolerated`` of the ``soft`` ones."""

    version: int
    hard: tuple[str, ...]
    soft: tuple[str, ...] = ()
    tolerated: int = 0

    def keeps(self, failed_bits: Column) -> Column:
        """Return whether a failure bitmask passes, or null if the row predates one of the policy's rules."""
        hard_mask = rules_to_bitmask(self.hard)
        soft_mask = rules_to_bitmask(self.soft)
        passes = (failed_bits.bitwiseAND(hard_mask) == 0) & (
            F.bit_count(failed_bits.bitwiseAND(soft_mask)) <= self.tolerated
        )
        return F.when(
            F.col("evaluated_bits").bitwiseAND(hard_mask | soft_mask)
            == hard_mask | soft_mask,
            passes,
        )


# Never modify a published policy version, so that the corpus it selected stays reproducible.
BASE_POLICY = QualityPolicy(1, hard=("too_short", "repeated_passages"))
WEB_POLICY = QualityPolicy(
    2,
    hard=(*BASE_POLICY.hard, "repeated_lines", "symbols", "shouting", "garbled"),
    soft=(
        "few_letters",
        "odd_word_length",
        "bullets",
        "ellipses",
        "unpunctuated",
        "too_long",
    ),
    tolerated=1,
)
STRICT_POLICY = QualityPolicy(3, hard=(*WEB_POLICY.hard, *WEB_POLICY.soft))


def compute_quality_metrics(docs: DataFrame) -> DataFrame:
    """Return the ``DOCUMENT_KEY``, quality metrics, ``failed_bits`` and ``evaluated_bits`` for each row.

    Words are split on ASCII whitespace, and characters are code points. Lines are split on line feeds, and
    blank lines are ignored. ``n_dup_lines`` counts lines that duplicate an earlier one. ``n_repeat_words``
    counts words covered by a 5-gram that occurs more than once in the text, including its first occurrence.

    Null, empty or blank text scores 0 on every metric and fails only ``too_short``. Long text is not
    truncated. Duplicate rows and rows with a null id each produce an output row, other columns are ignored,
    and empty input gives an empty result.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    words = F.regexp_extract_all(text, F.lit(f"[^{_WHITESPACE_CLASS}]+"), 0)
    lines = F.filter(F.split(text, "\n"), lambda line: _trim_whitespace(line) != "")
    pattern_counts = (
        F.regexp_count(text, F.lit(pattern)).cast("long").alias(name)
        for name, pattern in _METRIC_PATTERNS.items()
    )
    keyed_docs = docs.select(*document_key_columns(), "text")
    metrics = keyed_docs.select(
        *DOCUMENT_KEY,
        _metric_columns(words, _word_metrics),
        _metric_columns(lines, _line_metrics),
        *pattern_counts,
    )
    failed_bits = sum(
        F.expr(RULES[name]).cast("long") * bit for name, bit in RULE_BITS.items()
    )
    return metrics.withColumns(
        {
            "failed_bits": failed_bits,
            "evaluated_bits": F.lit(rules_to_bitmask(RULES)).cast("long"),
        }
    )


def write_quality_metrics(docs: DataFrame, path: str) -> DataFrame:
    """Write the documents' metrics as Parquet and read them back. ``path`` must not already exist."""
    metrics = compute_quality_metrics(docs)
    metrics.write.parquet(path)
    return docs.sparkSession.read.schema(metrics.schema).parquet(path)


def read_quality_metrics(spark: SparkSession, path: str) -> DataFrame:
    """Read a metrics table, evaluating any rules added since a row was written from its stored metrics.

    No text is read, and stored bits never change. A rule stays unevaluated for rows missing a metric it needs.
    """
    schema = compute_quality_metrics(
        create_empty_df(spark, "doc_id long, text string")
    ).schema
    failed_bits = F.col("failed_bits")
    evaluated_bits = F.col("evaluated_bits")
    new_rule_results = {
        bit: F.when(evaluated_bits.bitwiseAND(bit) == 0, F.expr(RULES[name]))
        for name, bit in RULE_BITS.items()
    }
    updated_bitmasks = {
        "failed_bits": sum(
            (
                F.when(fails, bit).otherwise(0)
                for bit, fails in new_rule_results.items()
            ),
            failed_bits,
        ),
        "evaluated_bits": sum(
            (
                F.when(fails.isNotNull(), bit).otherwise(0)
                for bit, fails in new_rule_results.items()
            ),
            evaluated_bits,
        ),
    }
    return spark.read.schema(schema).parquet(path).withColumns(updated_bitmasks)


def append_quality_metrics(docs: DataFrame, path: str) -> DataFrame:
    """Append metrics for documents not yet in the table at ``path``, and return the full table.

    A document whose text has changed counts as new, and its old row is retained. A missing table is treated as
    empty. Reruns are idempotent, even after an interrupted run. Concurrent writers are not supported.
    """
    spark = docs.sparkSession
    if files.exists(spark, path):
        new_keys = docs.select(*document_key_columns()).subtract(
            read_quality_metrics(spark, path).select(*DOCUMENT_KEY)
        )
        docs = join_on_document_key(docs, stored(new_keys, "unmeasured"), "left_semi")
    compute_quality_metrics(docs).write.parquet(path, mode="append")
    return read_quality_metrics(spark, path)


def apply_policy(metrics: DataFrame, policy: QualityPolicy = WEB_POLICY) -> DataFrame:
    """Add the ``kept``, ``policy_version``, ``failed_rules`` and ``decisive_rules`` columns.

    A failed rule is decisive for a rejected document if the policy would keep the document without that rule.
    """
    failed_bits = F.col("failed_bits")

    def filter_rule_names(predicate: Callable[[int], Column]) -> Column:
        return F.array_compact(
            F.array(*(F.when(predicate(bit), name) for name, bit in RULE_BITS.items()))
        )

    return metrics.withColumns(
        {
            "kept": policy.keeps(failed_bits),
            "policy_version": F.lit(policy.version),
            "failed_rules": filter_rule_names(
                lambda bit: failed_bits.bitwiseAND(bit) != 0
            ),
            "decisive_rules": filter_rule_names(
                lambda bit: _is_decisive(policy, F.lit(bit))
            ),
        }
    )


def drop_low_quality(
    docs: DataFrame, metrics: DataFrame, policy: QualityPolicy = WEB_POLICY
) -> DataFrame:
    """Drop the documents that the policy rejects based on ``metrics``, preserving all columns."""
    return join_on_document_key(
        docs,
        metrics.filter(~policy.keeps(F.col("failed_bits")))
        .select(*DOCUMENT_KEY)
        .distinct(),
        "left_anti",
    )


def compute_rule_ablations(
    metrics: DataFrame, policy: QualityPolicy = WEB_POLICY
) -> DataFrame:
    """For each ``rule``, count the documents and words that fail it, and those regained by removing it.

    ``always_with`` is the bitmask of other rules that every failing document also fails, any one of which
    makes this rule redundant. Empty input gives an empty result.
    """
    rules = F.array(
        *(
            _named_struct(rule=F.lit(name), bit=F.lit(bit))
            for name, bit in RULE_BITS.items()
        )
    )
    failed_bits = F.col("failed_bits")
    bit = F.col("bit")
    fails = failed_bits.bitwiseAND(bit) != 0
    is_decisive = _is_decisive(policy, bit)

    def sum_if(col_name: str, condition: Column) -> Column:
        return F.sum(F.when(condition, F.col(col_name)).otherwise(0))

    return (
        _aggregate_by_failed_bits(metrics)
        .select("*", F.inline(rules))
        .groupBy("rule")
        .agg(
            sum_if("docs", fails).alias("failed_docs"),
            sum_if("words", fails).alias("failed_words"),
            sum_if("docs", is_decisive).alias("regained_docs"),
            sum_if("words", is_decisive).alias("regained_words"),
            F.coalesce(
                F.bit_and(F.when(fails, failed_bits.bitwiseXOR(bit))), F.lit(0)
            ).alias("always_with"),
        )
    )


def compare_policies(
    metrics: DataFrame, old_policy: QualityPolicy, new_policy: QualityPolicy
) -> DataFrame:
    """Count ``docs`` and ``words`` per pair of old and new outcomes, with the bitwise OR of their ``failed_bits``."""
    failed_bits = F.col("failed_bits")
    return (
        _aggregate_by_failed_bits(metrics)
        .groupBy(
            old_policy.keeps(failed_bits).alias("kept_before"),
            new_policy.keeps(failed_bits).alias("kept_after"),
        )
        .agg(
            F.sum("docs").alias("docs"),
            F.sum("words").alias("words"),
            F.bit_or(failed_bits).alias("failed_bits"),
        )
    )


def _aggregate_by_failed_bits(metrics: DataFrame) -> DataFrame:
    """Count documents and words per combination of failures. The result is small regardless of input size."""
    grouped = metrics.groupBy("failed_bits", "evaluated_bits")
    return grouped.agg(F.count("*").alias("docs"), F.sum("n_words").alias("words"))


def _is_decisive(policy: QualityPolicy, bit: Column) -> Column:
    failed_bits = F.col("failed_bits")
    return ~policy.keeps(failed_bits) & policy.keeps(
        failed_bits.bitwiseAND(F.bitwise_not(bit))
    )


def _metric_columns(
    value: Column, metrics_fn: Callable[[Column], dict[str, Column]]
) -> Column:
    """Expand the metrics from ``metrics_fn`` into one column each, evaluating ``value`` only once."""

    def to_struct(bound_value: Column) -> Column:
        return _named_struct(
            **{
                name: metric.cast("long")
                for name, metric in metrics_fn(bound_value).items()
            }
        )

    return F.inline(F.transform(F.array(value), to_struct))


def _named_struct(**fields: Column) -> Column:
    """Build a struct with explicit field names, which unlike aliases are preserved inside nested functions."""
    return F.named_struct(
        *(arg for name, value in fields.items() for arg in (F.lit(name), value))
    )


def _bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``func``, so array operations there do not recompute it per element."""
    return F.transform(F.array(value), func)[0]


def _word_metrics(words: Column) -> dict[str, Column]:
    return {
        "n_words": F.size(words),
        "word_chars": F.length(F.array_join(words, "")),
        "n_repeat_words": F.when(
            F.size(words) > WINDOW_WORDS, _count_repeated_words(words)
        ).otherwise(0),
    }


def _count_repeated_words(words: Column) -> Column:
    """Count words in repeated n-grams. Most texts have no duplicate n-gram hashes and skip the exact, sorted pass."""
    starts = F.sequence(F.lit(0), F.size(words) - WINDOW_WORDS)

    def ngram_at(start: Column) -> list[Column]:
        return [words[start + offset] for offset in range(WINDOW_WORDS)]

    def to_ngram_struct(start: Column) -> Column:
        return _named_struct(text=F.concat_ws(" ", *ngram_at(start)), start=start)

    def find_duplicate_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, i: Column) -> Column:
            return ngram["text"].isin(
                F.get(sorted_ngrams, i - 1)["text"], F.get(sorted_ngrams, i + 1)["text"]
            )

        return F.sort_array(F.filter(sorted_ngrams, is_duplicate)["start"])

    def count_covered_words(duplicate_starts: Column) -> Column:
        increments = F.transform(
            duplicate_starts,
            lambda start, i: F.least(
                start - F.get(duplicate_starts, i - 1), F.lit(WINDOW_WORDS)
            ),
        )
        return F.aggregate(increments, F.lit(0), lambda acc, x: acc + x)

    distinct_hashes = F.array_distinct(
        F.transform(starts, lambda start: F.xxhash64(*ngram_at(start)))
    )
    exact_count = _bind_once(
        _bind_once(
            F.sort_array(F.transform(starts, to_ngram_struct)), find_duplicate_starts
        ),
        count_covered_words,
    )
    return F.when(F.size(distinct_hashes) > F.size(words) - WINDOW_WORDS, 0).otherwise(
        exact_count
    )


def _line_metrics(lines: Column) -> dict[str, Column]:
    def count_lines(predicate: Callable[[Column], Column]) -> Column:
        return F.size(F.filter(lines, lambda line: predicate(_trim_whitespace(line))))

    return {
        "n_lines": F.size(lines),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        "n_bullet_lines": count_lines(
            lambda line: F.left(line, F.lit(1)).isin(*_BULLETS)
        ),
        "n_ellipsis_lines": count_lines(
            lambda line: line.endswith("...") | line.endswith("…")
        ),
        "n_sentence_lines": count_lines(
            lambda line: F.substring(line, -1, 1).isin(*_SENTENCE_TERMINATORS)
        ),
    }


def _trim_whitespace(line: Column) -> Column:
    return F.btrim(line, F.lit(_WHITESPACE_CHARS))
