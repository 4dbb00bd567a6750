"""Test PII patterns against reference regexes, Viterbi against brute force, and the tagger on held-out lines.

All names, addresses, numbers and credentials here are made up for the tests.
"""

import hashlib
import re
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from playtrail.llm import pii, pii_examples, queries
from playtrail.llm.crf import CONTEXT_OFFSETS, PackedSequences, Crf
from tests.llm.samples import documents, sort_rows, make_partitioned_df, values

REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def find_reference_spans(text: str) -> list[tuple]:
    def is_valid(kind: str, match: str) -> bool:
        digits = [int(digit) for digit in re.findall("[0-9]", match)]
        luhn_sum = sum(
            sum(divmod(digit * (1 + i % 2), 10))
            for i, digit in enumerate(reversed(digits))
        )
        if kind == "ip":
            return max(map(int, match.split("."))) <= 255
        if kind == "card":
            return 14 <= len(digits) <= 19 and luhn_sum % 10 == 0
        return kind == "email" or 10 <= len(digits) <= 15

    matches = [
        (kind, match)
        for kind, pattern in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text)
    ]
    return sorted(
        ((kind, *match.span()) for kind, match in matches if is_valid(kind, match[0])),
        key=lambda s: s[1],
    )


@pytest.fixture(scope="module")
def tagger(spark) -> pii.Tagger:
    return pii.train_tagger(pii_examples.generate_synthetic_examples(spark))


@settings(max_examples=400, deadline=None)
@given(
    st.lists(
        st.sampled_from(
            [
                *"a_@.. -+(é\n٣",
                "x@y.z",
                "1.",
                "0255",
                "256",
                "0000000",
                "4111 1111",
                "1111 1111",
            ]
        )
    )
)
def test_pattern_spans_match_reference(fragments):
    assert pii.find_pattern_spans("".join(fragments)) == find_reference_spans(
        "".join(fragments)
    )


def test_long_non_matching_runs_are_scanned_once():
    assert (
        pii.find_pattern_spans(
            "a" * 10**6 + " @ " + "7" * 10**6 + ".1.1.1 " + "8" * 10**6
        )
        == []
    )


def test_viterbi_finds_highest_scoring_path():
    rng = np.random.default_rng(0)
    type_features = [["a"], ["b"], ["a", "b"], ["unknown"]]
    lengths = np.array([3, 1, 6, 4, 6])
    model = Crf(
        {"a": 0, "b": 1, "edge": 2},
        rng.normal(size=(len(CONTEXT_OFFSETS), 3, 3)),
        rng.normal(size=(3, 3)),
    )
    type_ids = rng.integers(4, size=lengths.sum())

    def score_path(sequence: np.ndarray, path: tuple) -> float:
        total = sum(
            model.transitions[transition] for transition in zip((0, *path), path)
        )
        for (pos, tag), (weights, offset) in product(
            enumerate(path), zip(model.weights, CONTEXT_OFFSETS)
        ):
            feature_names = (
                type_features[sequence[pos + offset]]
                if 0 <= pos + offset < len(sequence)
                else ["edge"]
            )
            total += sum(
                weights[model.features[name], tag]
                for name in feature_names
                if name in model.features
            )
        return total

    sequences = np.split(type_ids, lengths.cumsum()[:-1])
    best_paths = [
        max(product(range(3), repeat=len(seq)), key=lambda path: score_path(seq, path))
        for seq in sequences
    ]
    assert model.decode(type_features, PackedSequences(type_ids, lengths)).tolist() == [
        tag for path in best_paths for tag in path
    ]


def test_tagger_finds_spans_in_held_out_lines(spark, tagger):
    held_out_rows = pii_examples.generate_synthetic_examples(
        spark, lines=600, seed=1
    ).collect()
    expected = {(n, *span) for n, row in enumerate(held_out_rows) for span in row.spans}
    predicted = {
        (n, *span)
        for n, row in enumerate(held_out_rows)
        for span in tagger.spans(row.text)
    }
    assert len(predicted & expected) >= 0.92 * max(len(predicted), len(expected))


def test_tagger_finds_spans_in_handwritten_sentences(tagger):
    with_cues = [
        "Please ask Mrs. {Odile Farrow} about the invoice.",
        "Dear {Tomas}, the parcel went to {48 Larkspur Road} yesterday.",
        "Hello, my name is {Priya Venn} and I moved in 2019.",
        "You can call {555-0188} after six, or fax {020 7946 0991}.",
        "Her SSN is {000-45-6789}, according to Prof. {Ibarra}.",
        "The old password: {sunrise42} no longer works.",
        "Write to {kim [at] example [dot] com} for a copy.",
    ]
    without_cues = [
        "Contact {John Smith} for details.",
        "Send it to {221B Baker St}, London",
        "{Mara Oyelaran} agreed.",
    ]
    without_pii = [
        "The New York office sold 1,200 units in March.",
        "Chapter 12 covers the Second World War.",
    ]

    def evaluate(sentences: list[str]) -> tuple[int, int, int]:
        expected = {
            value for sentence in sentences for value in re.findall("{(.*?)}", sentence)
        }
        text = re.sub("[{}]", "", "\n".join(sentences))
        predicted = {text[start:end] for _, start, end in tagger.spans(text)}
        return len(predicted & expected), len(expected), len(predicted - expected)

    true_positives, n_expected, _ = evaluate(with_cues)
    assert true_positives >= 0.8 * n_expected
    # Word shape alone cannot distinguish names from other capitalised words, so the baseline tagger needs a context cue.
    true_positives, n_expected, false_positives = evaluate(
        with_cues + without_cues + without_pii
    )
    assert true_positives >= 0.6 * n_expected and false_positives <= 1


@pytest.mark.parametrize(
    "lead, value",
    [("Dr.", "Alice Quill"), ("password:", "hunter22"), ("call", "555-0142")],
)
def test_tagger_finds_spans_across_chunk_boundaries(tagger, monkeypatch, lead, value):
    monkeypatch.setattr(pii, "_STRETCH_CHARACTERS", 5120)
    for n_filler_words in range(1015, 1035):
        text = f"{'word ' * n_filler_words}{lead} {value} today\n" * 2
        assert [text[start:end] for _, start, end in tagger.spans(text)] == [value] * 2


def test_patterns_and_tagger_redact_edge_case_and_long_texts(spark, tagger):
    filler = "nothing of note was said here " * 50_000
    expected_by_text = {
        "😀 Write to jo.doe@example.org, or call 030-555-0142 today.": "😀 Write to [email], or call [phone] today.",
        "Dr. Zoë Quill lived at 12 Sample Street in 1998.": "Dr. [name] lived at [address] in 1998.",
        "Set password=9f3ab2c47d10e6f8a1 on 10.0.0.255\n": "Set password=[secret] on [ip]\n",
        "Pay +4 111 1111 1111 14 now": "Pay [phone] now",
        f"{filler}ssn 000-12-3456 and 4111 1111 1111 1111": f"{filler}ssn [id] and [card]",
        "Version 3.2 came out on 2021-04-05 at The Old Mill.": "Version 3.2 came out on 2021-04-05 at The Old Mill.",
        "": "",
        " \n": " \n",
        None: None,
    }
    rows = [
        *enumerate(expected_by_text),
        (None, next(iter(expected_by_text))),
        (0, next(iter(expected_by_text))),
    ]
    redacted_df = pii.detect_pii(documents(spark, rows), tagger).withColumn(
        "clean", pii.redacted_text()
    )
    assert values(redacted_df, "doc_id", "clean") == sort_rows(
        (doc_id, expected_by_text[text]) for doc_id, text in rows
    )
    assert pii.detect_pii(documents(spark, []), tagger).isEmpty()


def test_rejects_training_examples_without_text(spark):
    with pytest.raises(ValueError, match="no text"):
        pii.train_tagger(
            make_partitioned_df(
                spark, [(None, None), (" ", None)], pii_examples.EXAMPLES_SCHEMA
            )
        )


def test_sample_documents_include_base_spans_and_plain_prose_has_none(
    spark, sample_dir
):
    pii_df = queries.personal_data(spark, sample_dir).join(
        queries.read_table(spark, sample_dir, "documents"), "doc_id"
    )
    rows = pii_df.collect()
    for row in rows:
        base_spans = find_reference_spans(row.text)
        span_strings = [":".join(map(str, span)) for span in base_spans]
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(span_strings).encode()).hexdigest()
        )
        assert all(
            row[f"n_{kind}"] == sum(span[0] == kind for span in base_spans)
            for kind in REFERENCE_PATTERNS
        )
        assert set(span_strings) <= set(row.spans.split(","))
        assert not row.spans or re.search(r"[0-9]{2}", row.text)
    assert any("secret" in row.spans for row in rows)
