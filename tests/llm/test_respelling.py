"""Tests that spelling correction replaces only whole-word matches of rare variants."""

from playtrail.llm import respelling, spelling
from tests.llm.samples import (
    documents,
    edge_case_rows,
    sort_rows,
    make_partitioned_df,
    values,
)


def test_corrects_rare_variants_and_preserves_frequent_ones(spark):
    # The typos are synthetic.
    docs_df = documents(
        spark,
        [(1, "garden " * 150 + "warden " * 20), (2, "Gardn, GARDN;\r\ngardn2 gardns")],
    )
    typos_df = respelling.find_likely_typos(
        spelling.group_variants(spelling.count_words(spelling.extract_words(docs_df)))
    )
    changed_df = respelling.correct_spelling(docs_df, typos_df).filter(
        "respelled != text"
    )
    assert values(changed_df, "doc_id", "respelled", "n_respelled") == [
        (2, "Garden, GARDEN;\r\ngarden2 gardns", 3)
    ]


def test_handles_edge_cases_long_texts_conflicting_corrections_and_empty_input(spark):
    # Synthetic corrections: a conflicting pair, a chained correction, and null or no-op entries.
    pairs = [
        ("cafés", "cafes"),
        ("cafés", "caffs"),
        ("cafes", "cakes"),
        ("thing", None),
        (None, "x"),
        ("equal",) * 2,
    ]
    corrections_df = make_partitioned_df(spark, pairs, "word string, correction string")
    rows = [
        *edge_case_rows(10),
        (1, "cafés 😀 " * 200_000),
        (2, "cafés"),
        (2, "cafés"),
        (2, "equal thing"),
        (None, "cafés"),
    ]
    docs_df = documents(spark, rows)
    result_df = respelling.correct_spelling(
        docs_df.selectExpr("*", "1 AS respelled"), corrections_df
    )

    expected = (
        (doc_id, text and text.replace("cafés", "cafes"), (text or "").count("cafés"))
        for doc_id, text in rows
    )
    assert values(result_df, "doc_id", "respelled", "n_respelled") == sort_rows(
        expected
    )
    assert result_df.columns == [*docs_df.columns, "respelled", "n_respelled"]
    assert respelling.correct_spelling(
        docs_df.limit(0), corrections_df.limit(0)
    ).isEmpty()
