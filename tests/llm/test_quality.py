"""Test quality metrics against a Python reference, and policies against per-document re-evaluation."""

from collections import Counter
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from playtrail.llm import quality, queries
from playtrail.llm.quality import (
    BASE_POLICY,
    RULE_BITS,
    RULES,
    STRICT_POLICY,
    WEB_POLICY,
)
from tests.comparison import assert_matches_sql
from tests.llm.samples import (
    documents,
    edge_case_rows,
    sort_rows,
    random_text,
    values,
    words,
)

# Synthetic texts, each of which fails only the rule named by its key.
SENTENCE = f"{random_text(1, 30)}."
FAILING_TEXT_BY_RULE = {
    "too_short": "Only these five words here.",
    "repeated_passages": f"{random_text(2, 6)} {random_text(3, 10)} {random_text(2, 6)} ends.",
    "repeated_lines": f"{SENTENCE}\nRead more.\nRead more.",
    "symbols": "## ".join(words(4, 20)) + ".",
    "shouting": "NOBODY WANTS TO READ ANYTHING THAT IS WRITTEN LIKE THIS ONE.",
    "garbled": f"caf{chr(0xFFFD) * 3} {SENTENCE}",
    "few_letters": " ".join(map(str, range(1000, 1010))) + f" {SENTENCE}",
    "odd_word_length": "a b c d e f g h i j k.",
    "bullets": "\n".join(f"• {random_text(n, 8)}." for n in range(5)),
    "ellipses": f"{SENTENCE}\n{random_text(5, 8)}…",
    "unpunctuated": random_text(6, 30),
    "too_long": f"{random_text(7, 100_001)}.",
}
MIXED_TEXTS = [
    SENTENCE,
    "a b c d e f g h i j k",
    "## SPAM ##",
    *FAILING_TEXT_BY_RULE.values(),
    FAILING_TEXT_BY_RULE["symbols"],
    None,
]


def brute_force(text: str | None) -> tuple[int, ...]:
    tokens = [word.decode() for word in (text or "").encode().split()]
    lines = [line for line in (text or "").split("\n") if line.encode().split()]
    ngrams = [tuple(tokens[i : i + 5]) for i in range(len(tokens) - 4)]
    counts = Counter(ngrams)
    repeated_positions = {
        i + offset
        for i, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for offset in range(5)
    }
    n_letterless_words = sum(not any(map(str.isalpha, word)) for word in tokens)
    n_symbols = sum((text or "").count(symbol) for symbol in "#*$%&|<>")
    return (
        len(tokens),
        sum(map(len, tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
        n_letterless_words,
    )


@pytest.fixture(scope="module")
def ledger(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("quality") / "ledger"
    return quality.write_quality_metrics(
        documents(spark, list(enumerate(MIXED_TEXTS))), str(path)
    )


def test_metrics_match_reference_on_repetitive_edge_case_and_long_texts(spark):
    texts = [" ".join(words(n, 3 * n, vocabulary=2)) for n in range(25)]
    texts += [
        "a b c d e a b c d e",
        "a a a a a",
        "a a a a a a",
        "x\n x\nx\n\n \n \nx\r\n\xa0\n\xa0",
        "😀 1😀 <é> 😀a 7",
    ]
    texts += [
        "ab c d e f a bc d e f",
        "la " * 200_000,
        f"{random_text(1, 50_000)}\n{random_text(1, 7)}",
        "x" * 1_000_000,
    ]
    rows = [*enumerate(texts), *edge_case_rows(100)]
    docs_df = documents(spark, rows).withColumns(
        {name: F.lit("x") for name in ("n_words", "failed_bits")}
    )
    metric_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "n_letterless_words",
    )
    expected = sort_rows((doc_id, *brute_force(text)) for doc_id, text in rows)
    assert (
        values(quality.compute_quality_metrics(docs_df), "doc_id", *metric_columns)
        == expected
    )


def test_each_rule_sets_its_own_bit_and_null_text_fails_only_too_short(ledger):
    failed_bits_by_id = dict(values(ledger, "doc_id", "failed_bits"))
    assert {
        rule: failed_bits_by_id[MIXED_TEXTS.index(text)]
        for rule, text in FAILING_TEXT_BY_RULE.items()
    } == RULE_BITS
    assert (
        failed_bits_by_id[MIXED_TEXTS.index(SENTENCE)],
        failed_bits_by_id[MIXED_TEXTS.index(None)],
    ) == (0, RULE_BITS["too_short"])


@pytest.mark.parametrize(
    "policy",
    [BASE_POLICY, WEB_POLICY, STRICT_POLICY],
    ids=lambda policy: f"v{policy.version}",
)
def test_policy_decisions_and_ablations_match_leave_one_out_evaluation(ledger, policy):
    def passes_policy(failed_rules: set[str]) -> bool:
        return (
            not failed_rules & set(policy.hard)
            and len(failed_rules & set(policy.soft)) <= policy.tolerated
        )

    decisions = values(
        quality.apply_policy(ledger, policy),
        "failed_rules",
        "n_words",
        "kept",
        "decisive_rules",
    )
    for failed, _, is_kept, decisive_rules in decisions:
        assert is_kept == passes_policy(set(failed))
        assert decisive_rules == [
            rule
            for rule in failed
            if not is_kept and passes_policy(set(failed) - {rule})
        ]

    expected = []
    for rule in RULES:
        failing_docs = [
            (set(failed), n_words)
            for failed, n_words, _, _ in decisions
            if rule in failed
        ]
        recovered_word_counts = [
            n_words
            for failed, n_words in failing_docs
            if not passes_policy(failed) and passes_policy(failed - {rule})
        ]
        co_failure_bits = quality.rules_to_bitmask(
            set.intersection(*(failed for failed, _ in failing_docs)) - {rule}
        )
        expected.append(
            (
                rule,
                len(failing_docs),
                sum(n for _, n in failing_docs),
                len(recovered_word_counts),
                sum(recovered_word_counts),
                co_failure_bits,
            )
        )
    ablations_df = quality.compute_rule_ablations(ledger, policy)
    assert values(ablations_df, *ablations_df.columns) == sort_rows(expected)


def test_compare_policies_reports_newly_dropped_documents_and_failed_rules(ledger):
    changes_df = quality.compare_policies(ledger, WEB_POLICY, STRICT_POLICY).filter(
        "kept_before"
    )
    assert values(changes_df, "kept_after", "docs", "failed_bits") == [
        (False, len(WEB_POLICY.soft), quality.rules_to_bitmask(WEB_POLICY.soft)),
        (True, 1, 0),
    ]


def test_apply_policy_returns_null_for_unevaluated_rules_and_rejects_unknown_rules(
    ledger,
):
    stale_metrics_df = ledger.withColumn(
        "evaluated_bits", F.lit(quality.rules_to_bitmask(BASE_POLICY.hard))
    )
    assert (
        quality.apply_policy(stale_metrics_df, BASE_POLICY)
        .filter("kept IS NULL")
        .isEmpty()
    )
    assert (
        quality.apply_policy(stale_metrics_df, WEB_POLICY)
        .filter("kept IS NOT NULL")
        .isEmpty()
    )
    with pytest.raises(ValueError, match="rhymes"):
        quality.apply_policy(ledger, replace(BASE_POLICY, soft=("rhymes",)))


def test_drop_low_quality_preserves_columns_and_distinguishes_texts_with_same_id(spark):
    docs_df = documents(
        spark,
        [(1, SENTENCE), (1, SENTENCE), (1, "short"), (None, SENTENCE), (None, None)],
    )
    filtered_df = quality.drop_low_quality(
        docs_df, quality.compute_quality_metrics(docs_df)
    )
    assert filtered_df.columns == docs_df.columns
    assert values(filtered_df, "doc_id", "text") == [
        (1, SENTENCE),
        (1, SENTENCE),
        (None, SENTENCE),
    ]


def test_empty_input_produces_no_metrics_or_ablations(spark, tmp_path):
    metrics_df = quality.write_quality_metrics(
        documents(spark, []), str(tmp_path / "ledger")
    )
    assert (
        quality.apply_policy(metrics_df).isEmpty()
        and quality.compute_rule_ablations(metrics_df).isEmpty()
    )


def test_metrics_plan_has_one_scan_and_no_shuffle_or_python_udf(spark, sample_dir):
    metrics_df = quality.compute_quality_metrics(
        queries.read_table(spark, sample_dir, "documents")
    )
    plan = metrics_df._jdf.queryExecution().executedPlan().toString()
    assert (
        plan.count("FileScan") == 1 and "Exchange" not in plan and "Python" not in plan
    )


def test_sample_documents_match_reference_sql_and_quality_labels(spark, sample_dir):
    decisions_df = queries.quality_rules(spark, sample_dir)
    assert_matches_sql(
        decisions_df.select(*decisions_df.columns[:8]),
        sample_dir,
        queries.get_reference_sql("text_quality"),
    )
    labelled_df = decisions_df.filter("NOT base_failed").join(
        queries.read_table(spark, sample_dir, "labels"), "doc_id"
    )
    pass_rate_by_label = dict(
        labelled_df.groupBy("quality").agg(F.avg(F.col("kept").cast("int"))).collect()
    )
    assert pass_rate_by_label[1] > 0.97 and pass_rate_by_label[0] < 0.2


def test_incremental_append_matches_full_recompute(spark, tmp_path):
    initial_rows = [*edge_case_rows(10), (1, SENTENCE)]
    docs_df = documents(
        spark,
        [
            *initial_rows,
            (1, FAILING_TEXT_BY_RULE["symbols"]),
            (2, SENTENCE),
            (2, SENTENCE),
            (None, SENTENCE),
        ],
    )
    for batch_df in (
        docs_df.limit(0),
        documents(spark, initial_rows),
        docs_df,
        docs_df,
    ):
        metrics_df = quality.append_quality_metrics(batch_df, str(tmp_path / "ledger"))
    assert values(metrics_df, *metrics_df.columns) == values(
        quality.compute_quality_metrics(docs_df), *metrics_df.columns
    )


def test_read_backfills_new_rules_when_their_metrics_are_available(
    spark, ledger, tmp_path
):
    def clear_rule_bits(*rules: str) -> dict:
        return {
            name: F.col(name).bitwiseAND(~quality.rules_to_bitmask(rules))
            for name in ("failed_bits", "evaluated_bits")
        }

    ledger.withColumns(clear_rule_bits("symbols", "shouting")).drop(
        "n_capitals"
    ).write.parquet(str(tmp_path / "old"))
    backfilled_df = quality.read_quality_metrics(spark, str(tmp_path / "old"))
    columns = ("doc_id", "failed_bits", "evaluated_bits")
    assert values(backfilled_df, *columns) == values(
        ledger.withColumns(clear_rule_bits("shouting")), *columns
    )
