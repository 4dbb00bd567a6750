"""Test benchmark overlap detection against a brute-force sliding window comparison."""

import random

import numpy as np
import pytest
import regex
from numpy.lib.stride_tricks import sliding_window_view

from playtrail.llm import decontamination, queries
from tests.llm.samples import (
    documents,
    edge_case_rows,
    sort_rows,
    random_text,
    make_partitioned_df,
    values,
    words,
)


def benchmark(spark, items):
    return make_partitioned_df(
        spark,
        [(*item, "x", "x") for item in items],
        "item_id long, text string, words string, seed string",
    )


def tokens(text: str | None) -> np.ndarray:
    return np.array(
        [
            hash(token)
            for token in regex.findall(r"[\p{L}\p{M}\p{N}]+", (text or "").lower())
        ]
    )


def overlaps(doc: np.ndarray, item: np.ndarray) -> bool:
    window_size = min(len(item), 13)
    if not window_size or len(doc) < window_size:
        return False
    mismatches = (
        sliding_window_view(doc, window_size)[:, None]
        != sliding_window_view(item, window_size)
    ).sum(axis=2)
    return mismatches.min() <= window_size * 2 // 13


def brute_force(rows: list[tuple], items: list[tuple]) -> list[tuple]:
    tokenized_items = [(item_id, tokens(text)) for item_id, text in items]
    matches = [
        (
            doc_id,
            sorted(item_id for item_id, item in tokenized_items if overlaps(doc, item)),
        )
        for doc_id, text in rows
        for doc in [tokens(text)]
    ]
    return sort_rows((doc_id, bool(item_ids), item_ids) for doc_id, item_ids in matches)


@pytest.mark.parametrize("crowded_contexts", [decontamination.CROWDED_CONTEXTS, 0])
def test_contamination_flags_match_brute_force(spark, monkeypatch, crowded_contexts):
    monkeypatch.setattr(decontamination, "CROWDED_CONTEXTS", crowded_contexts)
    rng = random.Random(1)
    items = [
        (item_id, random_text(item_id, length))
        for item_id, length in enumerate([7, 8, 12, 13, 14, 20, 40])
    ]
    items += [
        (30 + length, random_text(30 + length, length))
        for length in (1, 2, 4, 5, 6, 10)
    ]
    items += [(20, None), (21, ""), (22, random_text(-1, 30)), (23, "ha " * 30)]
    rows = [
        (1000, f"{random_text(50, 30_000)} {items[6][1].upper().replace(' ', ', ')}"),
        (1001, "ha " * 500),
    ]
    for doc_id in range(500):
        passage = rng.choice(items[:13])[1].split()[rng.choice([0, 0, 1, 5]) :][
            : rng.randint(10, 18)
        ]
        for _ in range(rng.randint(0, 3) if passage else 0):
            passage[rng.randrange(len(passage))] = "changed"
        rows.append(
            (
                doc_id,
                " ".join(
                    words(doc_id + 99, doc_id % 3)
                    + passage
                    + words(doc_id + 999, doc_id % 4)
                ),
            )
        )
    rows += edge_case_rows(500)

    flagged_df = decontamination.flag_contaminated(
        documents(spark, rows), benchmark(spark, items)
    )
    expected = brute_force(rows, items)
    assert values(flagged_df, "doc_id", "contaminated", "item_ids") == expected
    assert 60 < sum(row[1] for row in expected) < 240


def test_shared_prompt_aligns_only_true_overlaps(spark, monkeypatch):
    short_prompt = random_text(1000, 9)
    long_prompt = random_text(1001, 14)
    items = [
        (n, f"{short_prompt if n < 50 else long_prompt} {random_text(n, 10)}")
        for n in range(100)
    ] + [(100, f"{short_prompt} the end")]
    clean_rows = [
        (n, f"{random_text(n + 200, 5)} {short_prompt} {random_text(n + 300, 10)}")
        for n in range(40)
    ]
    rows = [
        *clean_rows,
        (40, f"{short_prompt} changed {' '.join(words(7, 4)[1:])}"),
        (41, long_prompt),
        (42, f"{short_prompt} the end"),
    ]
    docs_df = documents(spark, rows)
    benchmark_df = benchmark(spark, items)

    alignment_stats = []
    verify = decontamination._verify

    def verify_spy(aligned, tolerance):
        aligned = aligned.checkpoint()
        max_group_size = max(
            count
            for (count,) in values(aligned.groupBy("seed", "context").count(), "count")
        )
        alignment_stats.append(
            (max_group_size, aligned.count() - verify(aligned, tolerance).count())
        )
        return verify(aligned, tolerance)

    monkeypatch.setattr(decontamination, "_verify", verify_spy)
    flagged_df = decontamination.flag_contaminated(docs_df, benchmark_df)
    assert values(flagged_df, "doc_id", "contaminated", "item_ids") == brute_force(
        rows, items
    )
    assert values(
        decontamination.drop_contaminated(docs_df, benchmark_df), "doc_id", "text"
    ) == sort_rows(clean_rows)
    # Only the short item, whose mask has no hot keys, yields false candidates: two per text with the short prompt.
    assert alignment_stats == [(50, 2 * 41), (1, 2 * 41)]


def test_detects_short_question_unless_below_min_tokens(spark):
    # A synthetic benchmark question.
    benchmark_df = benchmark(spark, [(1, "What is the capital of Burkina Faso?")])
    rows = [
        (1, "Quiz: what is the capital of Burkina Faso"),
        (2, "What was the capital of Burkina Faso?"),
    ]
    docs_df = documents(spark, [*rows, (3, "What is the capital of Sierra Leone?")])
    flagged_df = decontamination.flag_contaminated(docs_df, benchmark_df)
    assert values(flagged_df, "doc_id", "longest_overlap") == [(1, 7), (2, 7), (3, 0)]
    assert (
        decontamination.drop_contaminated(
            docs_df, benchmark_df, decontamination.OverlapConfig(min_tokens=8)
        ).count()
        == 3
    )


def test_repeated_token_in_document_and_item_needs_few_comparisons(spark, monkeypatch):
    candidate_counts = []
    verify = decontamination._verify
    monkeypatch.setattr(
        decontamination,
        "_verify",
        lambda *args: candidate_counts.append(args[0].count()) or verify(*args),
    )
    overlaps_df = decontamination.find_overlaps(
        documents(spark, [(1, "0 " * 200_000)]), benchmark(spark, [(7, "0 " * 200)])
    )
    assert values(
        overlaps_df, "item_id", "first_token", "end_token", "n_substituted"
    ) == [(7, 0, 200_000, 0)]
    assert candidate_counts[0] < 500


def test_reports_overlap_span_and_deduplicates_items(spark):
    passage = words(1, 20)
    edited_passage = [
        word if i not in (4, 9, 14) else "other" for i, word in enumerate(passage)
    ]
    benchmark_df = benchmark(
        spark,
        [
            (8, random_text(1, 20)),
            (7, random_text(1, 20).upper()),
            (7, random_text(1, 20)),
        ],
    )
    overlaps_df = decontamination.find_overlaps(
        documents(spark, [(1, " ".join(words(2, 5) + edited_passage))]), benchmark_df
    )
    assert values(
        overlaps_df, "doc_id", "item_id", "first_token", "end_token", "n_substituted"
    ) == [(1, 7, 5, 25, 3)]


def test_drop_contaminated_keeps_clean_documents_and_preserves_columns(spark):
    docs_df = documents(
        spark,
        [
            (1, random_text(1, 30)),
            (1, random_text(2, 30)),
            (None, random_text(1, 13)),
            (3, None),
        ],
    )
    clean_df = decontamination.drop_contaminated(
        docs_df, benchmark(spark, [(None, random_text(1, 15))])
    )
    assert clean_df.columns == docs_df.columns
    assert values(clean_df, "doc_id", "text") == [(1, random_text(2, 30)), (3, None)]


def test_empty_inputs_produce_no_contamination(spark):
    flagged_df = decontamination.flag_contaminated(
        documents(spark, [(1, random_text(1, 30))]), benchmark(spark, [])
    )
    assert values(flagged_df, *flagged_df.columns) == [(1, False, [], 0)]
    assert decontamination.flag_contaminated(
        documents(spark, []), benchmark(spark, [(1, random_text(1, 30))])
    ).isEmpty()


def test_rejects_masks_that_could_miss_an_overlap():
    with pytest.raises(ValueError, match="miss"):
        decontamination.OverlapConfig(masks=("11110111", "1110110011"))


def test_smallest_sample_matches_brute_force(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    rows = values(queries.read_table(spark, data_dir, "documents"), "doc_id", "text")
    expected = brute_force(
        rows,
        values(queries.read_table(spark, data_dir, "benchmark"), "item_id", "text"),
    )
    assert (
        values(
            queries.benchmark_overlap(spark, data_dir),
            "doc_id",
            "contaminated",
            "item_ids",
        )
        == expected
    )
    assert any(row[1] for row in expected)
