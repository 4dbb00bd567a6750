"""Test that every corpus pipeline stage takes effect and that clean documents pass through unchanged."""

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from playtrail.llm import bpe
from playtrail.llm.corpus import stored
from tests.llm.samples import CLASHING_NAMES, sort_rows, make_partitioned_df, values

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="module")
def lines(sample_dir) -> list[str]:
    """Return long, mutually dissimilar lines from the English sample documents."""
    english_docs = pq.read_table(
        f"{sample_dir}/documents.parquet", filters=[("lang", "=", "en")]
    )
    all_lines = (
        line for text in english_docs["text"].to_pylist() for line in text.split("\n")
    )
    lines_by_prefix = {
        line[:9]: line
        for line in all_lines
        if line.count(" ") > 90 and line[1:].split()[1].islower()
    }
    return list(lines_by_prefix.values())[::9]


def write_tables(spark, data_dir, rows: list[tuple], items: list[tuple]) -> str:
    docs_df = make_partitioned_df(
        spark, [(doc_id, text, lang, None, 0) for doc_id, text, lang in rows], SCHEMA
    )
    docs_df.select(
        "*", *(F.lit("x").alias(name) for name in CLASHING_NAMES)
    ).write.parquet(f"{data_dir}/documents.parquet")
    make_partitioned_df(spark, items, "item_id long, text string").write.parquet(
        f"{data_dir}/benchmark.parquet"
    )
    return str(data_dir)


def test_each_stage_drops_expected_documents(spark, tmp_path, lines):
    texts = {
        1: f"{lines[0]}\n{lines[1]}",
        2: "12345 !!!",
        3: "Ελληνικό κείμενο",
        4: None,
        5: f"{lines[1]}!\n{lines[2]}",
        6: f"{lines[0]}\n{lines[1]}",
        7: lines[3],
        8: f"{lines[3]} and the end",
        9: lines[4],
        None: lines[5],
        10: f"{lines[0]}\n{lines[1]}\n{lines[6][:90]}",
        11: "",
        12: " ".join([lines[7]] * 500),
    }
    rows = [
        (doc_id, text, None if doc_id in (3, 7) else "en")
        for doc_id, text in texts.items()
    ]
    rows += [rows[0], rows[7]]
    data_dir = write_tables(
        spark, tmp_path, rows, [(1, " ".join(lines[4].split()[20:45])), (2, None)]
    )

    docs_df = input_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    remaining_ids = set(texts)
    for (name, stage), dropped_ids in zip(
        corpus_pipeline.STAGES, [{2, 3, 4, 11}, {6}, {8, 10}, {9}]
    ):
        docs_df = stored(stage(spark, docs_df, data_dir), name)
        remaining_ids -= dropped_ids
        assert docs_df.dtypes == input_df.dtypes
        assert set(values(docs_df, "doc_id", "score", "kept_text")) == {
            (doc_id, "x", "x") for doc_id in remaining_ids
        }
    assert values(docs_df.filter("doc_id = 5"), "text", "n_chars") == [
        (lines[2], len(lines[2]))
    ]
    assert values(docs_df.filter("doc_id IN (1, 7)"), "doc_id", "lang") == [
        (1, "en"),
        (1, "en"),
        (7, "en"),
    ]

    token_rows = values(
        corpus_pipeline.tokenize(spark, docs_df, data_dir),
        "doc_id",
        "token_ids",
        "is_lossless",
    )
    decoded = {
        doc_id: bpe.Vocabulary.load().decode(ids).decode()
        for doc_id, ids, is_lossless in token_rows
        if is_lossless
    }
    assert decoded == {
        1: texts[1],
        5: lines[2],
        7: lines[3],
        None: lines[5],
        12: texts[12],
    }


def test_later_stages_preserve_null_empty_and_duplicate_rows(spark, tmp_path):
    rows = [
        (1, None, None),
        (2, "", "en"),
        (3, "alone", None),
        (3, "alone", None),
        (None, None, None),
    ]
    data_dir = write_tables(spark, tmp_path, rows, [(None, None), (1, "")])
    docs_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[1:-1]:
        assert values(
            stage(spark, docs_df, data_dir), "doc_id", "text", "lang"
        ) == sort_rows(rows)
    assert values(
        corpus_pipeline.tokenize(spark, docs_df, data_dir), "is_lossless"
    ) == [(True,)] * len(rows)


def test_language_filter_keeps_only_predicted_target_languages(spark, sample_dir):
    docs_df = spark.read.parquet(f"{sample_dir}/documents.parquet")
    counts_by_lang = dict(
        corpus_pipeline.keep_known_languages(spark, docs_df, "", wanted={"fr"})
        .groupBy("lang")
        .count()
        .collect()
    )
    assert counts_by_lang["fr"] >= 0.97 * max(
        sum(counts_by_lang.values()), docs_df.filter("lang = 'fr'").count()
    )


def test_language_filter_without_labels_drops_only_texts_with_no_letters(spark):
    docs_df = make_partitioned_df(
        spark, [(1, "word", None, None, 4), (2, "42", None, None, 2)], SCHEMA
    )
    assert values(
        corpus_pipeline.keep_known_languages(spark, docs_df, ""), "doc_id"
    ) == [(1,)]


def test_empty_tables_pass_through_all_stages(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_tables(spark, tmp_path, [], [])).isEmpty()
