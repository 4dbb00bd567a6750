"""Tests for substring deduplication against a brute-force index of all sliding windows."""

import pytest

from playtrail.llm import queries, substrings
from tests.comparison import assert_matches_sql
from tests.llm.samples import (
    documents,
    edge_case_rows,
    sort_rows,
    random_text,
    values,
    words,
)

COLUMNS = ("doc_id", "n_words", "n_removed", "kept_text")


def brute_force(rows: list[tuple], window: int) -> list[tuple]:
    doc_tokens = [(doc_id, (text or "").encode().split()) for doc_id, text in rows]
    first_doc_ids = {}
    for doc_id, tokens in sorted(row for row in doc_tokens if row[0] is not None):
        for i in range(len(tokens) - window + 1):
            first_doc_ids.setdefault(tuple(tokens[i : i + window]), doc_id)
    results = []
    for doc_id, tokens in doc_tokens:
        starts = range(len(tokens) - window + 1) if doc_id is not None else []
        removed_indices = {
            i + n
            for i in starts
            if first_doc_ids[tuple(tokens[i : i + window])] < doc_id
            for n in range(window)
        }
        retained_tokens = [
            token for i, token in enumerate(tokens) if i not in removed_indices
        ]
        results.append(
            (
                doc_id,
                len(tokens),
                len(removed_indices),
                b" ".join(retained_tokens).decode(),
            )
        )
    return sort_rows(results)


@pytest.mark.parametrize("bucket_words", [substrings.BUCKET_WORDS, 1500])
def test_dedup_matches_brute_force_with_and_without_minimiser_skew(spark, bucket_words):
    passage = random_text(1, 120)
    footer = random_text(2, 30)
    texts = [
        f"{random_text(10 + n, n)}\n{passage}\t{random_text(50 + n, 7)} {footer} {random_text(90 + n, 40)}"
        for n in range(30)
    ]
    texts += [
        random_text(3, 49),
        random_text(3, 49),
        random_text(4, 50),
        f"x {random_text(4, 50)} y",
        random_text(4, 50).upper(),
    ]
    texts += [
        f"{random_text(5, 60)} {random_text(5, 60)}",
        "la " * 400,
        "la " * 90,
        random_text(6, 40_000),
        random_text(6, 70),
    ]
    rows = (
        [((n * 17) % 101, text) for n, text in enumerate(texts)]
        + edge_case_rows(500)
        + [(600, random_text(-3, 80))]
    )
    result_df = substrings.remove_repeated_passages(
        documents(spark, rows), bucket_words=bucket_words
    )
    assert values(result_df, *COLUMNS) == brute_force(rows, 50)


@pytest.mark.parametrize("window", [3, 11])
def test_dedup_matches_brute_force_for_two_word_vocabulary(spark, window):
    rows = [(n, " ".join(words(n, 5 * n, vocabulary=2))) for n in range(30)]
    result_df = substrings.remove_repeated_passages(
        documents(spark, rows), window, bucket_words=200
    )
    assert values(result_df, *COLUMNS) == brute_force(rows, window)


def test_removed_spans_contain_word_offsets(spark):
    rows = [(1, "a b c . d e f"), (2, "x a b c d e f y a b c")]
    result_df = substrings.remove_repeated_passages(
        documents(spark, rows), window=3
    ).filter("doc_id = 2")
    assert values(result_df, "kept_text", "removed_spans") == [
        ("x y", [{"start": 1, "end": 7}, {"start": 8, "end": 11}])
    ]


def test_empty_input_returns_no_rows(spark):
    assert substrings.remove_repeated_passages(documents(spark, [])).isEmpty()


def test_sample_documents_match_reference_sql(spark, sample_dir):
    sql = queries.get_reference_sql("words_outside_repeats")
    assert_matches_sql(queries.substring_dedup(spark, sample_dir), sample_dir, sql)
