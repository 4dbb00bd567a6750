"""Deduplicate passages across documents using super-k-mer partitioning, keeping the earliest document's copy.

The method comes from k-mer counting (Deorowicz et al., "KMC 2", 2015), with words in place of bases. A window's
minimiser is the smallest hash of its word n-grams, so identical windows have the same minimiser.
Consecutive windows usually share a minimiser and are shuffled to its bucket as one packed string. Each bucket
sorts its windows by content: hashes are used only for partitioning, so collisions cannot cause false matches.

A first pass counts the minimisers. Strings whose minimiser occurs in only one document are not shuffled.
Each task deduplicates its strings before the shuffle. To handle skew, the windows of a minimiser that is
too frequent for one bucket are partitioned individually.
"""

import math
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playtrail.llm.corpus import (
    DOCUMENT_KEY,
    add_computed_columns,
    arrow_schema,
    join_on_document_key,
    document_key_columns,
    to_record_batch,
    stored,
    text_bytes,
    iter_row_chunks,
)
from playtrail.llm.hashing import ngram_hashes
from playtrail.operators.joins import skew_join

WINDOW_WORDS = 50
MINIMISER_WORDS = 8
BUCKET_WORDS = 500_000

# Size limit for each task's cache of emitted strings. Eviction is safe: the string is just emitted again.
_MAX_CACHED_STRINGS = 50_000


def remove_repeated_passages(
    docs: DataFrame, window: int = WINDOW_WORDS, bucket_words: int = BUCKET_WORDS
) -> DataFrame:
    """Remove duplicate passages, adding ``n_words``, ``n_removed``, ``kept_text`` and ``removed_spans``.

    Text is split on ASCII whitespace. A word is removed if it is part of ``window`` consecutive words that
    also occur in the original text of a document with a smaller id. Duplicates within a document, or across
    rows with the same id, are kept. ``kept_text`` joins the remaining words with single spaces, and spans
    are zero-based, end-exclusive word offsets. A null text has no words, and rows with a null id are
    excluded from matching. ``bucket_words`` sets the bucket size and does not affect the result.
    Empty input returns no rows.
    """
    if window < 1:
        raise ValueError(f"a window needs at least one word, got {window}")
    texts = docs.select("doc_id", "text").filter("doc_id IS NOT NULL")
    runs = stored(
        _find_shared_runs(_compute_minimiser_runs(texts, window), window, bucket_words),
        "shared-runs",
    )
    run_words = F.when(
        F.col("is_hot"), F.col("windows").cast("long") * window
    ).otherwise(F.col("windows") + window - 1)
    num_buckets = max(
        1, math.ceil((runs.agg(F.sum(run_words)).first()[0] or 0) / bucket_words)
    )

    duplicates = _find_duplicate_spans(
        _build_packed_strings(texts, runs, window), window, num_buckets
    )
    spans = duplicates.groupBy(*DOCUMENT_KEY).agg(
        F.collect_set(F.array("start", "end")).alias("removed_spans")
    )
    with_spans = join_on_document_key(docs, stored(spans, "repeated-passages"))
    schema = "n_words long, n_removed long, kept_text binary, removed_spans array<struct<start: int, end: int>>"
    deduplicated = add_computed_columns(
        with_spans, _remove_spans_batch, schema, text_bytes(), F.col("removed_spans")
    )
    return deduplicated.withColumn("kept_text", F.col("kept_text").cast("string"))


def _compute_minimiser_runs(texts: DataFrame, window: int) -> DataFrame:
    """Return one row per run of consecutive ``windows`` that share a ``minimiser``, with its ``start`` word offset."""

    def find_runs(text: bytes) -> tuple:
        words = text.split()
        if len(words) < window:
            return [], [], []
        ngram_size = min(MINIMISER_WORDS, window)
        minima = ngram_hashes(words, ngram_size).view(np.int64)
        for step in _doubling_steps(window - ngram_size):
            minima = np.minimum(minima[:-step], minima[step:])
        bounds = np.concatenate(
            [[0], np.flatnonzero(minima[1:] != minima[:-1]) + 1, [len(minima)]]
        ).astype(np.int32)
        return minima[bounds[:-1]], bounds[:-1], bounds[1:] - bounds[:-1]

    schema = "minimiser array<long>, start array<int>, windows array<int>"
    keyed = texts.select(*document_key_columns(), "text")
    runs = add_computed_columns(
        keyed, lambda chunk: zip(*map(find_runs, chunk)), schema, text_bytes()
    ).drop("text")
    return stored(runs, "minimisers").select(
        *DOCUMENT_KEY, F.inline(F.arrays_zip("minimiser", "start", "windows"))
    )


def _doubling_steps(extra_width: int) -> Iterator[int]:
    """Yield the shifts whose pairwise minima widen a sliding minimum by ``extra_width`` elements."""
    width = 1
    while width <= extra_width:
        step = min(width, extra_width + 1 - width)
        yield step
        width += step


def _find_shared_runs(runs: DataFrame, window: int, bucket_words: int) -> DataFrame:
    """Return runs whose minimiser occurs in multiple documents. ``is_hot`` flags minimisers that overflow a bucket."""
    minimisers = runs.groupBy("minimiser").agg(
        (F.min("doc_id") < F.max("doc_id")).alias("is_shared"),
        (F.sum(F.col("windows") + window - 1) > bucket_words).alias("is_hot"),
    )
    return skew_join(
        runs, minimisers.filter("is_shared").drop("is_shared"), "minimiser"
    )


def _build_packed_strings(texts: DataFrame, runs: DataFrame, window: int) -> DataFrame:
    """Return each run as a ``packed`` string with its length (``words``), offsets (``starts``) and key (``route``).

    ``packed`` is null if the task has seen the string in an earlier document, since it is then a known duplicate.
    """
    schema = "doc_id long, text_hash long, route long, starts array<int>, words int, packed binary"
    output_schema = arrow_schema(schema)

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = _RunPacker(window)
        for chunk in iter_row_chunks(batches):
            for doc_id, text_hash, text, doc_runs in chunk:
                packer.add(doc_id, text_hash, text.split(), doc_runs)
            yield to_record_batch(packer.take_rows(), output_schema)

    run = F.array("minimiser", "start", "windows", F.col("is_hot").cast("long"))
    with_runs = join_on_document_key(
        texts,
        runs.groupBy(*DOCUMENT_KEY).agg(F.collect_set(run).alias("runs")),
        "inner",
    )
    ordered = with_runs.select(
        *document_key_columns(), text_bytes().alias("text"), "runs"
    ).sortWithinPartitions("doc_id")
    return ordered.mapInArrow(pack_partition, schema)


class _RunPacker:
    """Converts the minimiser runs of one task's documents into rows of packed strings."""

    def __init__(self, window: int):
        self.window = window
        self.first_documents: dict[bytes, int] = {}
        self.starts: dict[tuple, list[int]] = defaultdict(list)

    def add(
        self, doc_id: int, text_hash: int, words: list[bytes], runs: list[list[int]]
    ) -> None:
        while runs:
            partition_key, start, num_windows, is_hot = runs.pop()
            length = num_windows + self.window - 1
            packed = b" ".join(words[start : start + length])
            if self.first_documents.setdefault(packed, doc_id) < doc_id:
                self.starts[doc_id, text_hash, doc_id, length, None].append(start)
            elif is_hot and num_windows > 1:
                runs.extend(
                    [partition_key, start + offset, 1, is_hot]
                    for offset in range(num_windows)
                )
            else:
                partition_key = (
                    xxhash.xxh3_64_intdigest(packed) >> 1 if is_hot else partition_key
                )
                self.starts[doc_id, text_hash, partition_key, length, packed].append(
                    start
                )

    def take_rows(self) -> list[tuple]:
        rows = [
            (*key, starts, length, packed)
            for (*key, length, packed), starts in self.starts.items()
        ]
        self.starts.clear()
        if len(self.first_documents) > _MAX_CACHED_STRINGS:
            self.first_documents.clear()
        return rows


def _find_duplicate_spans(
    packed_strings: DataFrame, window: int, num_buckets: int
) -> DataFrame:
    """Return the ``start`` and ``end`` word offsets of the spans that duplicate windows cover in each document."""

    def search_bucket(bucket: pa.Table) -> pa.Table:
        is_known_duplicate = bucket["packed"].is_null().to_numpy()
        known_idx = np.flatnonzero(is_known_duplicate)
        candidate_idx = np.flatnonzero(~is_known_duplicate)
        row_idx, starts, ends = _find_duplicate_windows(
            bucket.take(candidate_idx), window
        )
        duplicates = bucket.select([*DOCUMENT_KEY, "starts"]).take(
            np.concatenate([candidate_idx[row_idx], known_idx])
        )
        duplicates = duplicates.append_column(
            "first", [np.concatenate([starts, np.zeros_like(known_idx)])]
        )
        return duplicates.append_column(
            "end", [np.concatenate([ends, bucket["words"].to_numpy()[known_idx]])]
        )

    schema = "doc_id long, text_hash long, starts array<int>, first long, end long"
    bucketed = packed_strings.withColumn(
        "route", F.pmod(F.xxhash64("route"), F.lit(num_buckets))
    )
    duplicates = (
        bucketed.groupBy("route")
        .applyInArrow(search_bucket, schema)
        .withColumn("at", F.explode("starts"))
    )
    return duplicates.selectExpr(
        *DOCUMENT_KEY, "int(`at` + first) AS start", "int(`at` + `end`) AS `end`"
    )


def _find_duplicate_windows(
    strings: pa.Table, window: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row index and start and end offsets of each span of windows also found in an earlier document."""
    if not len(strings):
        return (np.empty(0, np.int64),) * 3
    word_ids = (
        pc.split_pattern(strings["packed"].combine_chunks(), " ")
        .flatten()
        .dictionary_encode()
        .indices.to_numpy()
    )
    window_counts = strings["words"].to_numpy() - (window - 1)
    row_idx = np.repeat(np.arange(len(strings)), window_counts)
    offsets = (
        np.arange(len(row_idx)) - (np.cumsum(window_counts) - window_counts)[row_idx]
    )
    windows = sliding_window_view(word_ids, window)[
        np.arange(len(row_idx)) + row_idx * (window - 1)
    ]

    keys = pa.Array.from_buffers(
        pa.binary(windows[0].nbytes), len(windows), [None, pa.py_buffer(windows)]
    )
    ranks = pc.rank(keys, tiebreaker="dense").to_numpy().astype(np.int64)
    doc_ids = strings["doc_id"].to_numpy()[row_idx]
    min_doc_ids = np.full(ranks.max() + 1, doc_ids.max())
    np.minimum.at(min_doc_ids, ranks, doc_ids)

    is_duplicate = min_doc_ids[ranks] < doc_ids
    is_continuation = is_duplicate & np.roll(is_duplicate, 1) & (offsets > 0)
    is_span_start = is_duplicate & ~is_continuation
    is_span_end = is_duplicate & ~np.roll(is_continuation, -1)
    return row_idx[is_span_start], offsets[is_span_start], offsets[is_span_end] + window


def _remove_spans_batch(
    texts: list[bytes], spans: list[list[list[int]] | None]
) -> Iterator[tuple]:
    return zip(*map(_remove_spans, texts, spans))


def _remove_spans(text: bytes, spans: list[list[int]] | None) -> tuple:
    merged: list[tuple[int, int]] = []
    for start, end in sorted(spans or []):
        if merged and start <= merged[-1][1]:
            merged[-1] = merged[-1][0], max(merged[-1][1], end)
        else:
            merged.append((start, end))
    words, kept_words, position = text.split(), [], 0
    for start, end in [*merged, (len(words), len(words))]:
        kept_words += words[position:start]
        position = end
    return len(words), len(words) - len(kept_words), b" ".join(kept_words), merged
