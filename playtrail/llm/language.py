"""Language identification using rank-order n-gram profiles.

The method is from Cavnar and Trenkle, "N-Gram-Based Text Categorization" (1994). A profile lists the
most frequent character n-grams of length one to three in lower-cased words, with a space marking a word
boundary. A text is assigned the language whose profile has the smallest out-of-place distance to its own.
"""

from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playtrail.llm.corpus import (
    add_computed_columns,
    arrow_schema,
    share,
    text_bytes,
    iter_row_chunks,
)
from playtrail.operators.ranking import top_k

UNDETERMINED = "und"
PROFILE_SIZE = 400
MAX_LANGUAGES = 1000

# An n-gram is packed into one integer as three 21-bit code points, high bits first, to preserve its sort order.
_CODE_POINT_SHIFTS = (42, 21, 0)
_CODE_POINT_MASK = (1 << 21) - 1
_BOUNDARY_CODE_POINT = ord(" ")
_CHUNK_CHARS = 1 << 18

NgramCounts = tuple[np.ndarray, np.ndarray]
_EMPTY_COUNTS = (np.empty(0, np.int64), np.empty(0, np.int64))


def fit_language_profiles(
    labelled_df: DataFrame, size: int = PROFILE_SIZE
) -> dict[str, list[str]]:
    """Return the ``size`` most frequent n-grams for each ``lang``, counted over the full ``text`` of every row.

    Ties are broken by code point order. Rows with a null label or no letters are ignored, and duplicate
    rows are counted each time. Raises ``ValueError`` if there are more than ``MAX_LANGUAGES`` labels.
    """
    schema = "lang string, gram long, occurrences long"
    output_schema = arrow_schema(schema)

    def count_ngrams_by_language(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts_by_lang = defaultdict(lambda: _EMPTY_COUNTS)
            for rows in iter_row_chunks([batch]):
                for lang in {lang for lang, _ in rows}:
                    combined_text = b" ".join(
                        text for label, text in rows if label == lang
                    )
                    counts_by_lang[lang] = _add(
                        counts_by_lang[lang], _count_ngrams(combined_text)
                    )
            for lang, (ngrams, counts) in counts_by_lang.items():
                yield pa.record_batch(
                    [[lang] * len(ngrams), ngrams, counts], schema=output_schema
                )

    texts_df = labelled_df.select(
        F.col("lang").cast("string"), text_bytes().alias("text")
    ).filter("lang IS NOT NULL")
    counts_df = (
        texts_df.mapInArrow(count_ngrams_by_language, schema)
        .groupBy("lang", "gram")
        .agg(F.sum("occurrences").alias("occurrences"))
    )
    ranked_df = top_k(
        counts_df, ["lang"], [F.desc("occurrences"), "gram"], size, "rank"
    )
    profiles_df = ranked_df.groupBy("lang").agg(
        F.sort_array(F.collect_list(F.struct("rank", "gram")))["gram"]
    )
    profiles = profiles_df.orderBy("lang").take(MAX_LANGUAGES + 1)
    if len(profiles) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
    return {
        lang: [_decode_ngram(ngram) for ngram in ngrams] for lang, ngrams in profiles
    }


def identify_language(
    docs: DataFrame, profiles: Mapping[str, Sequence[str]], size: int = PROFILE_SIZE
) -> DataFrame:
    """Add ``lang_pred`` and ``score``, predicted from the ``size`` most frequent n-grams of the full ``text``.

    An n-gram's penalty is its rank difference between the two profiles, or ``size`` if the language lacks it.
    ``score`` is 1 for identical profiles and 0 for disjoint ones. Ties go to the language name that sorts
    first. Null texts and texts without letters get ``und`` with score 0, as do all texts if ``profiles`` is
    empty. An empty table produces an empty result here, and no profiles when fitting.
    """
    broadcast_table = share(docs, _RankTable(profiles, size))

    def predict(texts: list[bytes]) -> Iterator[tuple]:
        return zip(*map(broadcast_table.value.nearest, texts))

    return add_computed_columns(
        docs, predict, "lang_pred string, score double", text_bytes()
    )


class _RankTable:
    """Lookup table of each n-gram's rank in each language profile."""

    def __init__(self, profiles: Mapping[str, Sequence[str]], size: int):
        self.size = size
        self.languages = sorted(profiles)
        entries = sorted(
            (_encode_ngram(ngram), lang_index, rank)
            for lang_index, lang in enumerate(self.languages)
            for rank, ngram in enumerate(profiles[lang][:size])
        )
        self.grams, self.owners, self.ranks = (
            np.array(entries, np.int64).reshape(-1, 3).T.copy()
        )

    def nearest(self, text: bytes) -> tuple[str, float]:
        ngrams, counts = _count_ngrams(text)
        if not len(ngrams) or not self.languages:
            return UNDETERMINED, 0.0
        profile = ngrams[np.argsort(-counts, kind="stable")[: self.size]]
        starts = np.searchsorted(self.grams, profile)
        ends = np.searchsorted(self.grams, profile, "right")
        text_ranks = np.repeat(np.arange(len(profile)), ends - starts)
        entry_indices = (
            np.arange(len(text_ranks)) + (ends - np.cumsum(ends - starts))[text_ranks]
        )
        # Similarity is the maximum distance (every n-gram missing) minus the actual distance.
        ngram_similarities = self.size - np.abs(self.ranks[entry_indices] - text_ranks)
        lang_similarities = np.bincount(
            self.owners[entry_indices], ngram_similarities, len(self.languages)
        )
        return self.languages[lang_similarities.argmax()], float(
            lang_similarities.max()
        ) / (self.size * len(profile))


def _count_ngrams(text: bytes) -> NgramCounts:
    """Return the distinct n-grams of a text in ascending order, with their counts."""
    code_points = np.frombuffer(
        f" {text.decode(errors='replace').lower()} ".encode("utf-32-le"), "<u4"
    )
    code_points = np.append(
        np.where(
            np.char.isalpha(code_points.view("<U1")), code_points, _BOUNDARY_CODE_POINT
        ),
        np.uint32(_BOUNDARY_CODE_POINT),
    )
    starts = range(0, len(code_points) - 2, _CHUNK_CHARS)
    return reduce(
        _add,
        (
            _count_chunk_ngrams(code_points[start : start + _CHUNK_CHARS + 2])
            for start in starts
        ),
    )


def _count_chunk_ngrams(code_points: np.ndarray) -> NgramCounts:
    code_points = code_points.astype(np.int64)
    first = code_points[:-2]
    second = code_points[1:-1]
    third = code_points[2:]
    unigrams = first << _CODE_POINT_SHIFTS[0]
    bigrams = unigrams | second << _CODE_POINT_SHIFTS[1]
    first_is_letter = first != _BOUNDARY_CODE_POINT
    second_is_letter = second != _BOUNDARY_CODE_POINT
    ngrams = np.concatenate(
        [
            unigrams[first_is_letter],
            bigrams[first_is_letter | second_is_letter],
            (bigrams | third)[second_is_letter],
        ]
    )
    return np.unique(ngrams, return_counts=True)


def _add(left: NgramCounts, right: NgramCounts) -> NgramCounts:
    all_ngrams = np.union1d(left[0], right[0])
    totals = np.zeros(len(all_ngrams), np.int64)
    for ngrams, counts in (left, right):
        totals[np.searchsorted(all_ngrams, ngrams)] += counts
    return all_ngrams, totals


def _encode_ngram(ngram: str) -> int:
    return sum(
        ord(character) << shift for character, shift in zip(ngram, _CODE_POINT_SHIFTS)
    )


def _decode_ngram(encoded: int) -> str:
    return "".join(
        chr(encoded >> shift & _CODE_POINT_MASK) for shift in _CODE_POINT_SHIFTS
    ).rstrip("\0")
