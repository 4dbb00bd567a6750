"""Test BPE encoding against tiktoken on unchunked text, and decoding back to bytes."""

import hashlib

import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from playtrail.llm import bpe, queries
from tests.llm.samples import (
    documents,
    edge_case_rows,
    sort_rows,
    random_text,
    make_partitioned_df,
    values,
)


@pytest.fixture(scope="module")
def vocabulary() -> bpe.Vocabulary:
    return bpe.Vocabulary.load()


@pytest.fixture(scope="module")
def uncut(vocabulary):
    encoding = tiktoken.Encoding(
        "uncut",
        pat_str=bpe.SPLIT_PATTERN,
        mergeable_ranks=vocabulary.ranks,
        special_tokens={},
    )
    return lambda text: encoding.encode_ordinary(text or "")


@pytest.fixture(scope="module", params=[1, 4])
def finely_cut(request, vocabulary) -> bpe.Vocabulary:
    return bpe.Vocabulary(vocabulary.ranks, chunk_characters=request.param)


@settings(max_examples=300, deadline=None)
@given(st.text("  \n\n\t\r\x1c\x85\xa0　''stlerv12,..é中。😀", max_size=30))
def test_chunking_does_not_change_tokens(finely_cut, uncut, text):
    assert finely_cut.encode(text).tolist() == uncut(text)


@pytest.mark.parametrize(
    "text", ["a" + " " * 1_200_000 + "b", "ab" * 300_000, "\n" * 1_200_000], ids=len
)
def test_round_trip_preserves_very_long_runs(vocabulary, text):
    assert vocabulary.decode(vocabulary.encode(text).tolist()) == text.encode()


def test_encodes_and_decodes_edge_case_documents(spark, vocabulary, uncut):
    rows = [
        (1, "It's <|endoftext|> here"),
        (2, random_text(1, 200_000)),
        *edge_case_rows(10),
    ]
    decoded_df = bpe.decode(bpe.encode(documents(spark, rows), vocabulary), vocabulary)
    expected = sort_rows(
        (doc_id, uncut(text), (text or "").encode()) for doc_id, text in rows
    )
    assert values(decoded_df, "doc_id", "token_ids", "decoded") == expected
    assert bpe.round_trip(documents(spark, []), vocabulary).isEmpty()


def test_decode_returns_raw_bytes_and_null_for_invalid_ids(spark, vocabulary, uncut):
    rows = [
        (1, uncut("😀")[:1]),
        (2, None),
        (3, [1, None]),
        (4, [10**6]),
        (5, [-1]),
        (6, []),
    ]
    decoded_df = bpe.decode(
        make_partitioned_df(spark, rows, "doc_id long, token_ids array<int>"),
        vocabulary,
    )
    assert [row[1] for row in values(decoded_df, "doc_id", "decoded")] == [
        b"\xf0\x9f\x98",
        None,
        None,
        None,
        None,
        b"",
    ]


def test_rejects_vocabulary_with_missing_byte_tokens():
    with pytest.raises(ValueError):
        bpe.Vocabulary({b"a": 0})


def test_sample_document_digests_match_reference(spark, sample_dir, uncut):
    def compute_sha256(text: str) -> str:
        return hashlib.sha256(text.encode()).hexdigest()

    rows = values(queries.read_table(spark, sample_dir, "documents"), "doc_id", "text")
    expected = [
        (
            doc_id,
            len(uncut(text)),
            compute_sha256(" ".join(map(str, uncut(text)))),
            compute_sha256(text),
        )
        for doc_id, text in rows
    ]
    result_df = queries.bpe_round_trip(spark, sample_dir)
    assert values(result_df, *result_df.columns) == sort_rows(expected)
