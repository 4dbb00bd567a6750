"""Byte-level BPE encoding and decoding with tiktoken, using a local rank file.

The ranks are read once and broadcast, so executors need neither the file nor network access. Long texts
are chunked at pre-tokenization boundaries, which bounds the work per call without changing the tokens.
"""

import base64
import os
import re
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playtrail.llm.corpus import add_computed_columns, share, text_bytes

RANK_FILE = "byte_bpe_50k.tiktoken"

# Pre-tokenization pattern used to train the byte-level vocabularies. Each match is encoded independently.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

CHUNK_CHARS = 1 << 15

# Python's \s matches four control characters that tiktoken's does not.
_WHITESPACE_PATTERN = r"[^\S\x1c-\x1f]"
# A SPLIT_PATTERN match never crosses from non-whitespace to whitespace, or from a letter to a digit or punctuation.
_SAFE_SPLIT_RE = re.compile(
    rf"(?<=[\S\x1c-\x1f]){_WHITESPACE_PATTERN}|(?<=[A-Za-z\u4e00-\u9fa5])[0-9,.、。，]"
)
# A whitespace run is a single match, excluding its last character if more text follows.
_WHITESPACE_RUN_RE = re.compile(rf"{_WHITESPACE_PATTERN}+(?={_WHITESPACE_PATTERN}|\Z)")


class Vocabulary:
    """BPE vocabulary backed by the ranks of a ``.tiktoken`` file. Special tokens are encoded as ordinary text."""

    def __init__(self, ranks: dict[bytes, int], chunk_characters: int = CHUNK_CHARS):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a rank for every single byte"
            )
        self.ranks = ranks
        self.chunk_characters = chunk_characters

    @classmethod
    def load(cls, path: str | Path | None = None) -> "Vocabulary":
        """Load a rank file, defaulting to ``RANK_FILE`` in ``$TOKENIZER_DIR``."""
        lines = (
            Path(path or Path(os.environ["TOKENIZER_DIR"], RANK_FILE))
            .read_bytes()
            .splitlines()
        )
        return cls(
            {
                base64.b64decode(token): int(rank)
                for token, rank in map(bytes.split, filter(None, lines))
            }
        )

    def encode(self, text: str) -> np.ndarray:
        """Encode text into token ids."""
        encoded_chunks = [np.empty(0, np.uint32)]
        start = 0
        while start < len(text):
            # tiktoken's regex engine overflows its stack on very long whitespace runs.
            if whitespace_match := _WHITESPACE_RUN_RE.match(text, start):
                encoding = self._unsplit_encoding
                end = whitespace_match.end()
            else:
                encoding = self._encoding
                end = self._chunk_end(text, start)
            encoded_chunks.append(
                encoding.encode_to_numpy(text[start:end], disallowed_special=())
            )
            start = end
        return np.concatenate(encoded_chunks).view(np.int32)

    def decode(self, token_ids: list[int]) -> bytes:
        """Decode token ids into bytes, which are valid UTF-8 only if no character is truncated."""
        return self._encoding.decode_bytes(token_ids)

    def _chunk_end(self, text: str, start: int) -> int:
        """Return the first safe split point past the chunk size, or the start of a whitespace run spanning it."""
        if len(text) - start <= self.chunk_characters:
            return len(text)
        stripped_length = len(text[start : start + self.chunk_characters].rstrip())
        split_match = _SAFE_SPLIT_RE.search(text, start + max(stripped_length, 1))
        return split_match.start() if split_match else len(text)

    @cached_property
    def _encoding(self) -> tiktoken.Encoding:
        return tiktoken.Encoding(
            "split",
            pat_str=SPLIT_PATTERN,
            mergeable_ranks=self.ranks,
            special_tokens={},
        )

    @cached_property
    def _unsplit_encoding(self) -> tiktoken.Encoding:
        return tiktoken.Encoding(
            "unsplit", pat_str="(?s).+", mergeable_ranks=self.ranks, special_tokens={}
        )

    def __reduce__(self):
        return Vocabulary, (self.ranks, self.chunk_characters)


def encode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add ``token_ids`` for each full text. Null or empty text yields no tokens, and empty input stays empty."""
    broadcast_vocab = share(docs, vocabulary)

    def encode_batch(texts: list[bytes]) -> list:
        return [
            [
                broadcast_vocab.value.encode(text.decode(errors="replace"))
                for text in texts
            ]
        ]

    return add_computed_columns(
        docs, encode_batch, "token_ids array<int>", text_bytes()
    )


def decode(encoded_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode ``token_ids`` into raw bytes as ``decoded``: null if the array is null or has a null or unknown id."""
    broadcast_vocab = share(encoded_df, vocabulary)

    def decode_row(token_ids: pa.ListScalar) -> bytes | None:
        if not token_ids.is_valid or token_ids.values.null_count:
            return None
        try:
            return broadcast_vocab.value.decode(token_ids.values.to_numpy().tolist())
        except (KeyError, OverflowError):
            return None

    @F.arrow_udf("binary")
    def decode_udf(token_id_arrays: pa.Array) -> pa.Array:
        return pa.array(map(decode_row, token_id_arrays), pa.binary())

    return encoded_df.withColumn("decoded", decode_udf("token_ids"))


def round_trip(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Apply ``encode`` and then ``decode`` in a single pass, to verify that tokenization is lossless."""
    broadcast_vocab = share(docs, vocabulary)

    def round_trip_batch(texts: list[bytes]) -> tuple:
        token_id_arrays = [
            broadcast_vocab.value.encode(text.decode(errors="replace"))
            for text in texts
        ]
        return token_id_arrays, [
            broadcast_vocab.value.decode(token_ids.tolist())
            for token_ids in token_id_arrays
        ]

    return add_computed_columns(
        docs, round_trip_batch, "token_ids array<int>, decoded binary", text_bytes()
    )
