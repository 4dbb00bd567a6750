"""Tests for spelling variant grouping against a brute-force pairwise comparison."""

import random
from itertools import product

import pytest
from pyspark.sql import functions as F

from playtrail.llm import queries, spelling
from playtrail.session import setting
from tests.comparison import assert_matches_sql
from tests.llm.samples import (
    documents,
    edge_case_rows,
    sort_rows,
    make_partitioned_df,
    values,
)

COLUMNS = ("word", "form", "root", "n", "n_near", "form_n")


def is_near(left: str, right: str) -> bool:
    if len(left) == len(right):
        return sum(a != b for a, b in zip(left, right)) == 1
    shorter, longer = sorted((left, right), key=len)
    mismatch_index = next(
        (i for i, (a, b) in enumerate(zip(shorter, longer)) if a != b), len(shorter)
    )
    return longer[:mismatch_index] + longer[mismatch_index + 1 :] == shorter


def brute_force(counts: dict[str, int]) -> list[tuple]:
    neighbours = {
        word: [other for other in counts if is_near(word, other)] for word in counts
    }
    candidates = {
        word: min(others, key=lambda other: (-counts[other], other))
        for word, others in neighbours.items()
        if others
    }
    forms = {
        word: candidate
        for word, candidate in candidates.items()
        if counts[candidate] >= 2 * counts[word]
    }

    def find_root(word: str) -> str:
        return find_root(forms[word]) if word in forms else word

    return sort_rows(
        (w, forms.get(w), find_root(w), n, len(neighbours[w]), counts.get(forms.get(w)))
        for w, n in counts.items()
    )


def vocabulary(spark, rows):
    conflicting_columns = (
        F.lit("x").alias(name) for name in ("form", "root", "start", "count", "a.b")
    )
    return make_partitioned_df(spark, list(rows), "word string, n long").select(
        "*", *conflicting_columns
    )


@pytest.mark.parametrize("block_words", [spelling.BLOCK_WORDS, 4])
def test_groups_match_brute_force_regardless_of_block_and_batch_size(
    spark, block_words
):
    rng = random.Random(0)
    synthetic_words = {
        "".join(rng.choices("ab", k=rng.randint(1, 9))) for _ in range(500)
    }
    synthetic_words |= {
        "".join(rng.choices("aÿ\0😀Ｚ", k=rng.randint(2, 4))) for _ in range(200)
    }
    synthetic_words |= {"x" * 300 + suffix for suffix in ("", "x", "y", "yy")}
    counts = {word: 2 ** rng.randrange(12) for word in sorted(synthetic_words)}
    with setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", 37):
        result_df = spelling.group_variants(
            vocabulary(spark, counts.items()), block_words=block_words
        )
    assert values(result_df, *COLUMNS) == brute_force(counts)


def test_preferred_form_requires_double_frequency_and_breaks_ties_lexicographically(
    spark,
):
    rows = [
        ("colour", 3),
        ("color", 4),
        ("color", 2),
        ("colous", 6),
        ("dolor", 11),
        (None, 9),
        ("", 9),
        ("colo", None),
    ]
    assert values(spelling.group_variants(vocabulary(spark, rows)), *COLUMNS) == [
        ("color", None, "color", 6, 2, None),
        ("colour", "color", "color", 3, 2, 6),
        ("colous", None, "colous", 6, 1, None),
        ("dolor", None, "dolor", 11, 1, None),
    ]


def test_long_variant_chain_resolves_to_root(spark):
    result_df = spelling.group_variants(
        vocabulary(spark, [("a" * length, 2**length) for length in range(1, 21)])
    )
    assert values(result_df.groupBy("root").count(), "root", "count") == [
        ("a" * 20, 20)
    ]


def test_groups_with_common_prefix_are_split_to_fit_block_size(spark):
    rows = [
        ("unmistakable" + "".join(suffix), 1)
        for suffix in product("abcdefgh", repeat=4)
    ]
    group_sizes_df = (
        spelling._build_candidate_groups(
            make_partitioned_df(spark, rows, "word string, n long"), 64
        )
        .groupBy(*spelling._GROUP_KEY)
        .count()
    )
    max_group_size, total_members = group_sizes_df.agg(
        F.max("count"), F.sum("count")
    ).first()
    assert max_group_size <= 64 and total_members < 10 * len(rows)


def test_extracts_letter_sequences_and_lowercases_only_ascii(spark):
    long_word = "z" * 100_000
    rows = [
        (1, "ÉCOLE École école, four 4five5 ab×cd"),
        (2, f"l'ÉCOLE naïve-NAïVE_Naïve {long_word}"),
        *edge_case_rows(10),
    ]
    words_df = spelling.extract_words(
        documents(spark, [*rows, rows[0], rows[0], (None, f"{long_word} {long_word}")])
    )
    expected = [("École", 7), ("école", 3), ("ab×cd", 3), ("naïve", 3), (long_word, 3)]
    assert values(
        spelling.group_variants(spelling.count_words(words_df)), *COLUMNS
    ) == brute_force(dict(expected))


def test_empty_input_returns_no_rows_and_dominance_allowing_cycles_is_rejected(spark):
    empty_df = spelling.count_words(spelling.extract_words(documents(spark, [])))
    assert spelling.group_variants(empty_df).isEmpty()
    with pytest.raises(ValueError, match="dominance"):
        spelling.group_variants(empty_df, dominance=1)


def test_sample_documents_match_reference_sql(spark, sample_dir):
    sql = queries.get_reference_sql("spelling_variants")
    assert_matches_sql(queries.spelling_variants(spark, sample_dir), sample_dir, sql)
