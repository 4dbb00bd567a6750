"""Group the spelling variants in a corpus using tiled, vectorised prefix and suffix comparison.

Two distinct words are at edit distance 1 if and only if the lengths of their common prefix and common suffix
sum to at least the longer word's length minus one. Tasks store blocks of words as padded code point matrices
and compute both lengths for all pairs across two blocks at once, one character position at a time.

Only blocks that can contain such pairs are compared. If the first mismatch between two neighbours falls in a
window of positions, they match before and after that window. Words are therefore grouped once with their
first half masked and once with their second half masked. A group larger than a block has its window halved
until it fits, so the cost is roughly linear in the number of words, however many share a stem.
Each neighbour pair is found in exactly one group and aggregated within its task, so pairs are never shuffled.
"""

from collections.abc import Iterator
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playtrail.llm.corpus import arrow_schema, stored
from playtrail.operators.groups import union_all
from playtrail.operators.joins import lookup_join, skew_join
from playtrail.session import get_shuffle_partitions

MIN_LENGTH = 5
MIN_COUNT = 3
DOMINANCE_RATIO = 2
BLOCK_WORDS = 256

# Word characters: ASCII letters and the upper range of Latin-1.
LETTER_PATTERN = r"[A-Za-zÀ-ÿ]"
_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

# Candidate group key: the longer word's length, the window [start, end), and a hash of the text outside it.
_GROUP_KEY = ("longer", "start", "end", "outside")
_PADDING = np.iinfo(np.uint32).max


def extract_words(docs: DataFrame, min_length: int = MIN_LENGTH) -> DataFrame:
    """Return ``doc_id`` and ``word`` for each sequence of at least ``min_length`` letters, lower-casing only A-Z.

    Null and empty texts produce no rows, and long texts are not truncated. Duplicate rows and rows with
    a null id are all processed. Other columns are ignored.
    """
    tokens = F.regexp_extract_all(
        F.col("text").cast("string"), F.lit(f"{LETTER_PATTERN}{{{min_length},}}"), 0
    )
    token = F.col("run")
    is_ascii = F.octet_length(token) == F.length(token)
    lowered = F.when(is_ascii, F.lower(token)).otherwise(
        F.translate(token, _ASCII_UPPERCASE, _ASCII_UPPERCASE.lower())
    )
    return docs.select("doc_id", F.explode(tokens).alias("run")).select(
        "doc_id", lowered.alias("word")
    )


def count_words(
    tokens: DataFrame, min_length: int = MIN_LENGTH, min_count: int = MIN_COUNT
) -> DataFrame:
    """Return each ``word`` and its count ``n``, requiring ``min_length`` code points and ``min_count`` occurrences."""
    counts = tokens.groupBy("word").agg(F.count("*").alias("n"))
    # A single predicate prevents pushdown, so the length is checked per distinct word rather than per occurrence.
    return counts.filter(
        F.least(F.length("word") - min_length, F.col("n") - min_count) >= 0
    ).dropna()


def group_variants(
    vocabulary: DataFrame,
    dominance: int = DOMINANCE_RATIO,
    block_words: int = BLOCK_WORDS,
) -> DataFrame:
    """Return ``form``, ``root``, ``n``, ``n_near`` and ``form_n`` for each ``word`` in a table of word counts.

    Words are neighbours if they differ by one inserted, deleted or substituted code point. A word's ``form``
    is the most frequent of its ``n_near`` neighbours, with ties broken by lowest code point order, provided it
    occurs at least ``dominance`` times as often. Otherwise ``form`` and its count ``form_n`` are null. ``root``
    is the last word in the chain of forms; a word with no form is its own root.

    Counts for duplicate words are summed. Rows with a null or empty word or without a positive count are
    ignored, as are other columns. Empty input returns no rows.
    """
    if dominance <= 1:
        raise ValueError(
            f"dominance must be above 1, or forms could lead in a circle; got {dominance}"
        )
    word_counts = (
        vocabulary.filter("word != '' AND n > 0")
        .groupBy("word")
        .agg(F.sum("n").cast("long").alias("n"))
    )
    words = stored(word_counts, "vocabulary")

    neighbour_stats = _compare_within_groups(
        _build_candidate_groups(words, block_words), block_words
    )
    candidate = F.when(
        F.col("n_near") > 0, F.struct(-F.col("rival_n"), "rival", "rival_n")
    )
    totals = (
        union_all(words, neighbour_stats)
        .groupBy("word")
        .agg(
            F.max("n").alias("n"),
            F.coalesce(F.sum("n_near"), F.lit(0)).alias("n_near"),
            F.min(candidate).alias("best"),
        )
    )
    form = F.when(F.col("best.rival_n") >= dominance * F.col("n"), F.col("best"))
    word_forms = totals.select(
        "word",
        form["rival"].alias("form"),
        "n",
        "n_near",
        form["rival_n"].alias("form_n"),
    )
    word_forms = stored(word_forms, "word-forms")

    with_roots = word_forms.join(_resolve_roots(word_forms), "word", "left")
    return with_roots.select(
        "word",
        "form",
        F.coalesce("root", "word").alias("root"),
        "n",
        "n_near",
        "form_n",
    )


def _build_candidate_groups(words: DataFrame, block_words: int) -> DataFrame:
    """Assign each word to ``_GROUP_KEY`` groups, both for its own length and for its length plus one.

    Only a group with a single-position window can exceed a block, and its size is bounded by the alphabet.
    """
    lengths = F.explode(F.array(F.length("word"), F.length("word") + 1))
    members = words.withColumn("longer", lengths).withColumns(
        {"start": F.lit(0), "end": F.col("longer")}
    )
    final_groups = []
    while True:
        members = _split_windows(members)
        group_sizes = members.filter("end - start > 1").groupBy(*_GROUP_KEY).count()
        oversized_groups = stored(
            group_sizes.filter(F.col("count") > block_words).drop("count"),
            "crowded-stems",
        )
        if oversized_groups.isEmpty():
            return union_all(members, *final_groups)
        final_groups.append(
            lookup_join(members, oversized_groups, list(_GROUP_KEY), "left_anti")
        )
        members = stored(
            lookup_join(members, oversized_groups, list(_GROUP_KEY), "left_semi"),
            "crowded-words",
        )


def _split_windows(members: DataFrame) -> DataFrame:
    """Split each word's window in two and return one row per non-empty half."""
    start, end = F.col("start"), F.col("end")
    middle = F.shiftright(start + end, 1)
    halves = F.array(
        *(
            F.struct(low.alias("start"), high.alias("end"))
            for low, high in pairwise([start, middle, end])
        )
    )
    exploded = members.select("word", "n", "longer", F.inline(halves)).filter(
        start < end
    )
    return exploded.withColumn(
        "outside",
        F.xxhash64(F.left("word", start), F.right("word", F.col("longer") - end)),
    )


def _compare_within_groups(members: DataFrame, block_words: int) -> DataFrame:
    """Return each word's neighbour count and most frequent neighbour (``rival``) per group in which it has any."""
    schema = "word string, n_near long, rival string, rival_n long"
    output_schema = arrow_schema(schema)

    def compare_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in _rebatch_by_group(batches):
            sort_order = pc.sort_indices(
                batch, [("n", "descending"), ("word", "ascending")]
            ).to_numpy()
            ranks = np.argsort(sort_order)
            counts = np.zeros(len(batch), np.int64)
            best_ranks = np.full(len(batch), len(batch))
            for pairs in _iter_near_pairs(batch, block_words):
                for word_idx, neighbour_idx in (pairs, pairs[::-1]):
                    np.add.at(counts, word_idx, 1)
                    np.minimum.at(best_ranks, word_idx, ranks[neighbour_idx])
            matched = np.flatnonzero(counts)
            best = batch.take(sort_order[best_ranks[matched]])
            yield pa.record_batch(
                [batch["word"].take(matched), counts[matched], best["word"], best["n"]],
                schema=output_schema,
            )

    partitioned = members.repartition(
        get_shuffle_partitions(members.sparkSession), *_GROUP_KEY
    )
    return partitioned.sortWithinPartitions(*_GROUP_KEY).mapInArrow(
        compare_partition, schema
    )


def _rebatch_by_group(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch sorted rows so that no group spans two batches."""
    pending = []
    for batch in batches:
        combined = pa.concat_batches([*pending, batch])
        last_group_start = np.flatnonzero(_opens(combined, *_GROUP_KEY))[-1]
        if last_group_start:
            yield combined[:last_group_start]
        pending = [combined[last_group_start:]]
    yield from pending


def _opens(batch: pa.RecordBatch, *columns: str) -> np.ndarray:
    """Return a mask of group starts: the first row and each row that differs from the previous one in ``columns``."""
    values = np.stack([batch[name].to_numpy() for name in columns])
    return np.append(True, (values[:, 1:] != values[:, :-1]).any(axis=0))


def _iter_near_pairs(
    batch: pa.RecordBatch, block_words: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield, per tile, the row indices of neighbour pairs whose first mismatch falls in their group's window."""
    group_ids = np.cumsum(_opens(batch, *_GROUP_KEY))
    words, max_lengths, ends = (
        batch[name].to_numpy(zero_copy_only=False) for name in ("word", "longer", "end")
    )
    is_short = pc.utf8_length(batch["word"]).to_numpy() < max_lengths
    for indices in _pack_groups(group_ids, max_lengths, block_words):
        forward, backward = _to_code_point_matrices(
            words[indices], is_short[indices], max_lengths[indices[0]]
        )
        blocks = np.array_split(
            np.arange(len(indices)), -(-len(indices) // block_words)
        )
        for left, right in product(blocks, blocks):
            left = left[~is_short[indices[left]]]
            prefix_lengths = _common_prefix_lengths(forward[:, left], forward[:, right])
            suffix_lengths = _common_prefix_lengths(
                backward[:, left], backward[:, right]
            )
            matches = np.nonzero(prefix_lengths + suffix_lengths >= len(forward) - 1)
            i = indices[left[matches[0]]]
            j = indices[right[matches[1]]]
            # Equal-length pairs appear in both orders, so keep only one.
            is_valid = (
                (group_ids[i] == group_ids[j])
                & (prefix_lengths[matches] < ends[i])
                & (is_short[j] | (i < j))
            )
            yield i[is_valid], j[is_valid]


def _pack_groups(
    group_ids: np.ndarray, max_lengths: np.ndarray, block_words: int
) -> list[np.ndarray]:
    """Return the row indices of multi-word groups, packing small groups of the same word length to fill a tile."""
    indices = np.flatnonzero(np.bincount(group_ids)[group_ids] > 1)
    bins = 2 * np.searchsorted(group_ids[indices], group_ids[indices]) // block_words
    return (
        np.split(
            indices, np.flatnonzero(np.diff(bins) | np.diff(max_lengths[indices])) + 1
        )
        if len(indices)
        else []
    )


def _to_code_point_matrices(
    words: np.ndarray, is_short: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return forward and reversed code point matrices with one column per word, padded to ``width``."""
    forward = (
        words.astype(f"U{width}").view(np.uint32).reshape(len(words), width).T.copy()
    )
    forward[-1, is_short] = _PADDING
    return forward, np.where(is_short, np.roll(forward, 1, axis=0), forward)[::-1]


def _common_prefix_lengths(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the common prefix length of every column of ``left`` with every column of ``right``."""
    is_match = np.ones((left.shape[1], right.shape[1]), bool)
    lengths = np.zeros(is_match.shape, np.min_scalar_type(2 * len(left)))
    for left_chars, right_chars in zip(left, np.ascontiguousarray(right)):
        is_match &= left_chars[:, None] == right_chars
        lengths += is_match.view(np.uint8)
    return lengths


def _resolve_roots(word_forms: DataFrame) -> DataFrame:
    """Find the ``root`` of each word with a form by pointer jumping, doubling the distance on each iteration."""
    roots = word_forms.filter("form IS NOT NULL").select(
        "word", F.col("form").alias("root"), F.lit(True).alias("moved")
    )
    while not roots.filter("moved").isEmpty():
        next_hops = roots.select(
            F.col("word").alias("root"), F.col("root").alias("further")
        )
        updated = skew_join(roots.filter("moved"), next_hops, "root", "left").select(
            "word",
            F.coalesce("further", "root").alias("root"),
            F.col("further").isNotNull().alias("moved"),
        )
        roots = stored(updated.unionByName(roots.filter("NOT moved")), "word-roots")
    return roots.drop("moved")
