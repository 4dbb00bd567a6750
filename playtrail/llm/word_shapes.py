"""Tokenization and word shape features for tagging PII in text of any language.

A token's shape uses ``X`` for an uppercase letter, ``x`` for any other letter and ``9`` for a digit. Only
a small set of cue words is matched lexically. Tokens with the same shape and cue word share a token type.
"""

import re
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Context words that precede or appear within PII, grouped by role.
CUE_WORDS_BY_ROLE = {
    "title": (
        "mr",
        "mrs",
        "ms",
        "dr",
        "prof",
        "herr",
        "frau",
        "mme",
        "mlle",
        "sr",
        "sra",
    ),
    "naming": ("name", "dear", "signed", "regards"),
    "calling": ("phone", "tel", "call", "mobile", "fax", "telefon"),
    "identity": ("ssn", "passport", "iban", "account"),
    "credential": ("password", "passwd", "token", "secret", "key", "apikey", "bearer"),
    "street": ("street", "road", "avenue", "lane", "boulevard", "drive"),
    "at": ("at",),
    "dot": ("dot",),
}

# Token delimiters in addition to whitespace, since these often separate a key from its value.
SEPARATORS = '="<>|'

_SPACE_CODE_POINT = ord(" ")
_CUE_WORDS = [word for words in CUE_WORDS_BY_ROLE.values() for word in words]
_CUE_ROLES = [None, *(role for role, words in CUE_WORDS_BY_ROLE.items() for _ in words)]
_TOKEN_CORE_RE = re.compile(r"[+(]?[Xx9](.*[Xx9])?")


class Tokens(NamedTuple):
    """Token offsets and type ids, token counts per non-empty line (``lengths``) and features per type (``described``)."""

    starts: np.ndarray
    ends: np.ndarray
    types: np.ndarray
    lengths: np.ndarray
    described: list[list[str]]


def tokenize(text: str) -> Tokens:
    """Split text into tokens. Offsets are in code points and exclude surrounding punctuation."""
    code_points = np.frombuffer(f"{text} ".encode("utf-32-le"), "<u4")
    shapes = _character_shapes(code_points)
    in_token = shapes != _SPACE_CODE_POINT
    boundaries = np.flatnonzero(np.diff(in_token, prepend=False))
    starts, ends = boundaries[::2], boundaries[1::2]

    encoded_shapes = _to_binary_array(
        shapes[in_token], ends - starts
    ).dictionary_encode()
    is_letter = (shapes | 0x20) == ord("x")
    letters = np.minimum(code_points[is_letter], 0xFF).astype(np.uint8) | 0x20
    words = _to_binary_array(
        letters, np.add.reduceat(is_letter, starts, dtype=np.int32)
    )
    cue_ids = (
        pc.index_in(words, pa.array(_CUE_WORDS, pa.binary())).fill_null(-1).to_numpy()
        + 1
    )
    encoded_types = pa.array(
        encoded_shapes.indices.to_numpy().astype(np.int64) * len(_CUE_ROLES) + cue_ids
    ).dictionary_encode()

    shape_vocab = [shape.decode() for shape in encoded_shapes.dictionary.to_pylist()]
    type_vocab = [
        divmod(code, len(_CUE_ROLES)) for code in encoded_types.dictionary.to_pylist()
    ]
    spans = np.array(
        [_find_core_span(shape_vocab[shape_id]) for shape_id, _ in type_vocab], np.int64
    ).reshape(-1, 2)
    features = [
        _extract_features(shape_vocab[shape_id], _CUE_ROLES[cue_id])
        for shape_id, cue_id in type_vocab
    ]
    types = encoded_types.indices.to_numpy()
    return Tokens(
        starts + spans[types, 0],
        starts + spans[types, 1],
        types,
        _count_tokens_per_line(code_points, starts),
        features,
    )


def _character_shapes(code_points: np.ndarray) -> np.ndarray:
    """Map each code point to its shape byte, using a lookup table to classify each distinct character once."""
    lookup = np.zeros(code_points.max() + 1, np.uint8)
    lookup[code_points] = 1
    distinct = np.flatnonzero(lookup)
    lookup[distinct] = [
        ord(_character_shape(chr(code_point))) for code_point in distinct
    ]
    return lookup[code_points]


def _character_shape(character: str) -> str:
    if character.isalpha():
        return "X" if character.isupper() else "x"
    if character.isdigit():
        return "9"
    if character.isspace() or character in SEPARATORS:
        return " "
    return character if character.isascii() else "~"


def _to_binary_array(characters: np.ndarray, lengths: np.ndarray) -> pa.Array:
    offsets = np.concatenate([[0], lengths.cumsum()]).astype(np.int32)
    return pa.Array.from_buffers(
        pa.binary(),
        len(lengths),
        [None, pa.py_buffer(offsets), pa.py_buffer(characters)],
    )


def _count_tokens_per_line(code_points: np.ndarray, starts: np.ndarray) -> np.ndarray:
    line_ends = np.searchsorted(starts, np.flatnonzero(code_points == ord("\n")))
    token_counts = np.diff(line_ends, prepend=0, append=len(starts))
    return token_counts[token_counts > 0]


def _find_core_span(shape: str) -> tuple[int, int]:
    match = _TOKEN_CORE_RE.search(shape)
    return match.span() if match else (0, len(shape))


def _extract_features(shape: str, role: str | None) -> list[str]:
    start, end = _find_core_span(shape)
    core = shape[start:end]
    short_shape = re.sub(r"(.)\1+", r"\1", core)
    num_transitions = len(re.findall("[Xx]9|9[Xx]", short_shape))
    features = [
        "bias",
        f"outline={short_shape if len(short_shape) <= 9 else 'ragged'}",
        f"classes={''.join(sorted(set(core)))}",
        f"before={shape[:start][-1:]}",
        f"after={shape[end:][:1]}",
    ]
    if "9" in core:
        features += [
            f"digits={min(core.count('9'), 20)}",
            f"mixture={min(num_transitions, 4)},{min(len(core) // 4, 5)}",
        ]
        if len(core) <= 20 and not num_transitions:
            features.append(f"layout={core}")
    if "@" in core:
        features.append("at-sign")
    if role:
        features += [f"cue={role}", f"cue={role},{shape[:start][-1:]}"]
    return features
