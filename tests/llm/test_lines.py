"""Test line deduplication against brute-force pairwise edit distances."""

import random

import duckdb
import pyarrow as pa
import pytest

from playtrail.llm import lines, queries
from tests.llm.samples import documents, edge_case_rows, sort_rows, random_text, values

COLUMNS = ("doc_id", "n_lines", "removed_lines", "kept_text")


def brute_force(
    rows: list[tuple], max_edits: int, min_fuzzy_length: int
) -> list[tuple]:
    split_docs = [(doc_id, text.split("\n")) for doc_id, text in sorted(rows)]
    line_rows = [
        (doc_id, n, line)
        for doc_id, doc_lines in split_docs
        for n, line in enumerate(doc_lines)
        if line.strip(" \t\v\f\r")
    ]
    # DuckDB computes edit distance on bytes, so map each character to a unique single-byte code.
    char_codes = {
        ord(character): code
        for code, character in enumerate({*"".join(row[2] for row in line_rows)}, 1)
    }
    assert len(char_codes) < 128
    with duckdb.connect() as connection:
        encoded_lines = {
            "place": range(len(line_rows)),
            "line": [row[2].translate(char_codes) for row in line_rows],
        }
        connection.register("lines", pa.table(encoded_lines))
        duplicate_rows = connection.sql(f"""
            SELECT DISTINCT later.place FROM lines AS later JOIN lines AS earlier ON earlier.place < later.place
            WHERE if(least(len(later.line), len(earlier.line)) >= {min_fuzzy_length}
                    AND abs(len(later.line) - len(earlier.line)) <= {max_edits},
                levenshtein(later.line, earlier.line) <= {max_edits}, later.line = earlier.line)
            """).fetchall()
    duplicate_keys = {line_rows[index][:2] for (index,) in duplicate_rows}
    results = []
    for doc_id, doc_lines in split_docs:
        removed = [n for n in range(len(doc_lines)) if (doc_id, n) in duplicate_keys]
        results.append(
            (
                doc_id,
                len(doc_lines),
                removed,
                "\n".join(line for n, line in enumerate(doc_lines) if n not in removed),
            )
        )
    return sort_rows(results)


def apply_random_edits(line: str, rng: random.Random, n_edits: int) -> str:
    for _ in range(n_edits):
        pos = rng.randint(0, len(line))
        line = (
            line[:pos]
            + rng.choice(["", "a", "é", "😀"])
            + line[pos + rng.randint(0, 1) :]
        )
    return line


@pytest.mark.parametrize("edits, min_near", [(0, 0), (1, 0), (2, 0), (1, 6)])
def test_removed_lines_match_brute_force(spark, edits, min_near):
    rng = random.Random(edits)
    base_lines = [
        "",
        " \r",
        "aaaaaaaaaa",
        *("".join(rng.choices("abé😀 ", k=1 + n % 27)) for n in range(120)),
    ]
    split_docs = (
        [
            apply_random_edits(rng.choice(base_lines), rng, rng.randint(0, 3))
            for _ in range(12)
        ]
        for _ in range(50)
    )
    rows = [
        (n * 7 % 53, "\n".join(doc_lines)) for n, doc_lines in enumerate(split_docs)
    ]
    deduped_df = lines.dedup_lines(documents(spark, rows), edits, min_near)
    assert values(deduped_df, *COLUMNS) == brute_force(rows, edits, min_near)


def test_deduplicates_long_lines_and_many_lines_sharing_one_variant(spark):
    long_line = random_text(1, 40_000)
    rows = [
        (1, long_line),
        (2, f"{long_line[:200_000]}é{long_line[200_000:]}\nnew"),
        (3, f"é{long_line}é"),
    ]
    rows += [
        (10 + n, f"Welcome, dear visitor {chr(0x4E00 + n)}, to this site")
        for n in range(500)
    ]
    removed_counts = dict(
        values(lines.dedup_lines(documents(spark, rows)), "doc_id", "n_removed")
    )
    assert {
        doc_id for doc_id, n_removed in removed_counts.items() if not n_removed
    } == {1, 3, 10}


def test_preserves_text_of_edge_case_rows(spark):
    rows = edge_case_rows(1)
    deduped_df = lines.dedup_lines(
        documents(spark, [*rows, (99, f"{random_text(-3, 70)}!\n\none\nOne\nTwo")])
    )
    assert values(deduped_df, "doc_id", "kept_text") == sort_rows(
        [*rows, (99, "\nTwo")]
    )
    assert values(deduped_df.filter("text IS NULL"), "n_lines", "n_removed") == [
        (0, 0),
        (0, 0),
    ]


def test_empty_input_returns_no_rows(spark):
    assert lines.dedup_lines(documents(spark, [])).isEmpty()


def test_smallest_sample_matches_brute_force(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    expected = brute_force(
        values(queries.read_table(spark, data_dir, "documents"), "doc_id", "text"), 1, 0
    )
    assert values(queries.line_dedup(spark, data_dir), *COLUMNS[:3]) == sort_rows(
        row[:3] for row in expected
    )
