"""PII detection and redaction, using regex patterns plus a conditional random field (CRF) for what they miss.

The patterns find e-mail addresses, IP addresses, card numbers and international phone numbers. The CRF
tagger uses word shapes and a few cue words as features, and adds names, street addresses, identity numbers,
credentials, local phone numbers and spelled-out e-mail addresses. Pattern matches always take precedence.
"""

import re
from bisect import bisect_left
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playtrail.llm.corpus import add_computed_columns, share, text_bytes
from playtrail.llm.crf import PackedSequences, Crf
from playtrail.llm.word_shapes import tokenize

MAX_EXAMPLES = 5_000

# Base regex patterns by PII kind. The first two avoid rescanning long non-matching runs: the e-mail
# pattern makes the domain optional, and the IP pattern only matches at the start of a run of digits.
PATTERNS = {
    "email": re.compile(r"[A-Za-z0-9._%+-]++(?:@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+)+)?"),
    "ip": re.compile(r"[0-9](?<![0-9]{2})[0-9]*+\.[0-9]++\.[0-9]++\.[0-9]+"),
    "card": re.compile(r"[0-9](?:[ -]?[0-9])++"),
    "phone": re.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
}

_SPANS_SCHEMA = (
    "spans array<struct<kind: string, start: int, end: int, by_pattern: boolean>>"
)
_STRETCH_CHARACTERS = 1 << 20
_DOUBLED_DIGIT_SUMS = str.maketrans("0123456789", "0246813579")

Span = tuple[str, int, int]


@dataclass
class Tagger:
    """A CRF tagger with BIO encoding: tag 0 is outside, and tags 2i + 1 and 2i + 2 are begin and inside for kind i."""

    kinds: list[str]
    crf: Crf

    def spans(self, text: str) -> Iterator[Span]:
        """Yield the tagged spans of a text, decoding it in chunks that never split a line."""
        start = 0
        while start < len(text):
            end = text.find("\n", start + _STRETCH_CHARACTERS) + 1 or len(text)
            for kind, span_start, span_end in self._decode(text[start:end]):
                yield kind, start + span_start, start + span_end
            start = end

    def _decode(self, text: str) -> Iterator[Span]:
        tokens = tokenize(text)
        if len(tokens.types):
            tags = self.crf.decode(
                tokens.described, PackedSequences(tokens.types, tokens.lengths)
            )
            is_inside = np.append((tags > 0) & (tags % 2 == 0), False)
            for first, last in zip(
                np.flatnonzero(tags % 2), np.flatnonzero((tags > 0) & ~is_inside[1:])
            ):
                yield self.kinds[tags[first] // 2], int(tokens.starts[first]), int(
                    tokens.ends[last]
                )


def train_tagger(examples: DataFrame, max_examples: int = MAX_EXAMPLES) -> Tagger:
    """Train a tagger on short labelled passages with ``text`` and ``spans`` (``kind``, ``start``, ``end``) columns.

    At most ``max_examples`` distinct rows are used, sampled by hash. Null spans mean that a text has no
    PII. Raises ``ValueError`` if the examples contain no tokens.
    """
    distinct_examples = (
        examples.select("text", "spans").filter("text IS NOT NULL").distinct()
    )
    rows = distinct_examples.orderBy(F.xxhash64("text", "spans")).take(max_examples)
    tokens = tokenize("\n".join(row.text for row in rows))
    if not len(tokens.types):
        raise ValueError("the examples hold no text to learn from")

    offsets = accumulate((len(row.text) + 1 for row in rows), initial=0)
    spans = [
        (span.kind, offset + span.start, offset + min(span.end, len(row.text)))
        for row, offset in zip(rows, offsets)
        for span in row.spans or []
        if span and None not in (span.kind, span.start, span.end)
    ]
    kinds = sorted({kind for kind, _, _ in spans})
    tags = np.zeros(len(tokens.types), np.int64)
    for kind, start, end in spans:
        span_tags = tags[
            np.searchsorted(tokens.ends, start, "right") : np.searchsorted(
                tokens.starts, end
            )
        ]
        span_tags[:] = 2 * kinds.index(kind) + 2
        span_tags[:1] -= 1

    prev_tag, next_tag = np.indices((2 * len(kinds) + 1,) * 2)
    allowed_transitions = (
        (next_tag == 0)
        | (next_tag % 2 == 1)
        | (prev_tag == next_tag)
        | (prev_tag == next_tag - 1)
    )
    return Tagger(
        kinds,
        Crf.fit(
            tokens.described,
            PackedSequences(tokens.types, tokens.lengths),
            tags,
            allowed_transitions,
        ),
    )


def detect_pii(docs: DataFrame, tagger: Tagger) -> DataFrame:
    """Add a ``spans`` column of the PII found in each full text: ``kind``, ``start``, ``end`` and ``by_pattern``.

    Offsets are zero-based code points, end-exclusive. Spans are sorted by start and then in ``PATTERNS`` order.
    Spans from different patterns may overlap. A tagger span is dropped if it overlaps a pattern span, or if
    it is a card number or IP address that fails validation. A null or empty text has no spans, and empty input
    returns an empty DataFrame. Each line is tagged as one sequence, using about 200 bytes of memory per word.
    """
    broadcast_tagger = share(docs, tagger)

    def detect_batch(batch: list[bytes]) -> list:
        texts = [text.decode(errors="replace") for text in batch]
        offsets = list(accumulate((len(text) + 1 for text in texts), initial=0))
        tagger_spans: list[list[Span]] = [[] for _ in texts]
        for kind, start, end in broadcast_tagger.value.spans("\n".join(texts)):
            row = bisect_left(offsets, start + 1) - 1
            tagger_spans[row].append((kind, start - offsets[row], end - offsets[row]))
        return [
            [
                _merge_with_pattern_spans(text, spans)
                for text, spans in zip(texts, tagger_spans)
            ]
        ]

    return add_computed_columns(docs, detect_batch, _SPANS_SCHEMA, text_bytes())


def redacted_text() -> Column:
    """Return ``text`` with each of its ``spans`` replaced by a ``[kind]`` placeholder. Overlapping spans are merged."""

    @F.arrow_udf("string")
    def redact(texts: pa.Array, spans: pa.Array) -> pa.Array:
        return pa.array(
            (
                _redact_spans(text.as_py(), row_spans.as_py())
                for text, row_spans in zip(texts, spans)
            ),
            pa.string(),
        )

    return redact("text", "spans")


def _redact_spans(text: str | None, spans: list[dict] | None) -> str | None:
    if not text or not spans:
        return text
    parts, cursor = [], 0
    for span in spans:
        if span["start"] >= cursor:
            parts += [text[cursor : span["start"]], f"[{span['kind']}]"]
        cursor = max(cursor, span["end"])
    return "".join([*parts, text[cursor:]])


def find_pattern_spans(text: str) -> list[Span]:
    """Return each pattern's leftmost non-overlapping matches that pass validation, sorted by start offset."""
    has_digits = any(digit in text for digit in "0123456789")
    spans = [
        (kind, *match.span())
        for kind, pattern in PATTERNS.items()
        if ("@" in text if kind == "email" else has_digits)
        for match in pattern.finditer(text)
        if _is_valid_match(kind, match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def _is_valid_match(kind: str, match: str) -> bool:
    if kind == "email":
        return "@" in match
    if kind == "ip":
        return all(int(octet.lstrip("0")[:4] or 0) <= 255 for octet in match.split("."))
    digits = re.sub("[^0-9]", "", match)
    if kind == "phone":
        return 10 <= len(digits) <= 15
    luhn_terms = digits[::-2] + digits[-2::-2].translate(_DOUBLED_DIGIT_SUMS)
    return 14 <= len(digits) <= 19 and sum(map(int, luhn_terms)) % 10 == 0


def _merge_with_pattern_spans(text: str, tagger_spans: list[Span]) -> list[tuple]:
    pattern_spans = find_pattern_spans(text)
    starts = [start for _, start, _ in pattern_spans]
    running_max_ends = list(
        accumulate((end for _, _, end in pattern_spans), max, initial=0)
    )
    spans = [(*span, True) for span in pattern_spans]
    for kind, start, end in tagger_spans:
        value = text[start:end]
        is_valid = kind not in ("card", "ip") or (
            PATTERNS[kind].fullmatch(value) and _is_valid_match(kind, value)
        )
        if is_valid and running_max_ends[bisect_left(starts, end)] <= start:
            spans.append((kind, start, end, False))
    return sorted(spans, key=lambda span: span[1])
