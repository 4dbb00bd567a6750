"""Fuzzy line deduplication by edit distance, using a deletion-neighbourhood join.

The method is from Bocek et al., "Fast Similarity Search in Large Dictionaries" (2007). Two lines within
k edits become equal when at most k characters are deleted from each. Each line is therefore expanded into
hashes of its deletion variants, which are self-joined, and candidate pairs are verified by edit distance.

Three optimisations keep the join small without losing any matches:

- Exact duplicates are detected by digest, and only the first occurrence generates variants.
- Up to k edits leave at least one of a line's segments unchanged. A line that shares no segment with a
  different line has no near duplicate, so it generates no variants.
- Lines that produce a variant by deleting the same positions are the same distance, via that variant, from
  any other line. The earliest represents them all, so a frequent variant does not cause a pair explosion.
"""

from collections.abc import Iterator
from itertools import chain, combinations, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playtrail.llm.corpus import (
    DOCUMENT_KEY,
    add_computed_columns,
    arrow_schema,
    join_on_document_key,
    document_key_columns,
    stored,
    text_bytes,
    iter_row_chunks,
)
from playtrail.llm.hashing import GOLDEN_GAMMA, mix
from playtrail.operators.joins import skew_join
from playtrail.operators.ranking import assign_row_numbers

MAX_EDITS = 1

# Identifies a line. Also the sort key that decides which of two lines is earlier, so column order matters.
_LINE_KEY = (*DOCUMENT_KEY, "line_no")
_DIGEST_COLUMNS = ("digest_high", "digest_low")
_VARIANT_BATCH_SIZE = 1 << 17


def dedup_lines(
    docs: DataFrame, max_edits: int = MAX_EDITS, min_fuzzy_length: int = 0
) -> DataFrame:
    """Deduplicate lines, adding ``n_lines``, ``n_removed``, ``removed_lines`` (zero-based) and ``kept_text``.

    Text is split on line feeds. A line of any length is removed if an earlier line, ordered by ``doc_id``
    and position, is within ``max_edits`` character insertions, deletions or substitutions. Blank lines are
    always kept. Lines shorter than ``min_fuzzy_length`` only match exactly, which is useful for headings.
    Each line generates roughly ``length ** max_edits`` variants.

    A null text has no lines and stays null. Identical rows with the same id count as one document. Rows with
    a null id are excluded from matching and keep all their lines. Empty input returns an empty DataFrame.
    """
    if max_edits < 0:
        raise ValueError(f"max_edits must not be negative, got {max_edits}")
    texts = docs.select("doc_id", "text").filter("doc_id IS NOT NULL")
    lines = stored(
        _fingerprint_lines(texts, max_edits, min_fuzzy_length), "line-digests"
    )
    digest_stats = lines.groupBy(*_DIGEST_COLUMNS).agg(
        F.min(F.struct(*_LINE_KEY)).alias("first"), F.count("*").alias("copies")
    )
    flagged = skew_join(
        lines, digest_stats.filter("copies > 1"), _DIGEST_COLUMNS, "left"
    )
    is_duplicate = F.coalesce(F.struct(*_LINE_KEY) > F.col("first"), F.lit(False))
    flagged = stored(
        flagged.select(*_LINE_KEY, "segments", is_duplicate.alias("is_copy")),
        "line-copies",
    )

    candidates = _find_candidate_lines(flagged.filter("NOT is_copy"), texts)
    removed = (
        flagged.filter("is_copy")
        .select(*_LINE_KEY)
        .union(_find_near_duplicate_lines(candidates, max_edits))
    )
    removed_by_doc = removed.groupBy(*DOCUMENT_KEY).agg(
        F.sort_array(F.collect_set("line_no")).alias("removed_lines")
    )
    return _drop_marked_lines(
        join_on_document_key(docs, stored(removed_by_doc, "removed-lines"))
    )


def _fingerprint_lines(
    texts: DataFrame, max_edits: int, min_fuzzy_length: int
) -> DataFrame:
    """Return the line key, a 128-bit digest and the segment hashes of every non-blank line."""
    lines = texts.select(*document_key_columns(), "text")
    lines = lines.select(
        *DOCUMENT_KEY, F.posexplode(F.split("text", "\n")).alias("line_no", "line")
    )
    lines = lines.filter(F.btrim("line", F.lit(" \t\v\f\r")) != "").withColumn(
        "length", F.length("line")
    )
    return lines.select(
        *_LINE_KEY,
        *(
            F.xxhash64(F.lit(seed), "line").alias(name)
            for seed, name in enumerate(_DIGEST_COLUMNS)
        ),
        F.when(F.col("length") >= min_fuzzy_length, _segment_hashes(max_edits)).alias(
            "segments"
        ),
    )


def _segment_hashes(max_edits: int) -> Column:
    """Build blocking keys such that any two lines within ``max_edits`` share at least one.

    The shorter line is split into ``max_edits + 1`` segments. By the pigeonhole principle, either some segment i
    is unchanged and follows at most i edits, which shift it by at most i, or the last segment has no edits.
    """
    hashes = []
    for shorter_length in (
        F.col("length") - length_diff for length_diff in range(max_edits + 1)
    ):
        size = (shorter_length / (max_edits + 1)).cast("int")
        starts = [
            (i, i * size + shift + 1)
            for i in range(max_edits)
            for shift in range(-i, i + 1)
        ]
        for segment, start in [*starts, (max_edits, F.col("length") - size + 1)]:
            hashes.append(
                F.xxhash64(
                    shorter_length, F.lit(segment), F.substring("line", start, size)
                )
            )
    return F.array_distinct(F.array(*hashes))


def _find_candidate_lines(lines: DataFrame, texts: DataFrame) -> DataFrame:
    """Return the distinct lines that share a segment with another line, with a ``line_id`` in line key order."""
    segments = lines.select(*_LINE_KEY, F.explode("segments").alias("segment"))
    shared = stored(
        segments.groupBy("segment").count().filter("count > 1").select("segment"),
        "shared-segments",
    )
    line_numbers = (
        skew_join(segments, shared, "segment")
        .groupBy(*DOCUMENT_KEY)
        .agg(F.collect_set("line_no").alias("wanted"))
    )
    doc_lines = join_on_document_key(
        texts, stored(line_numbers, "suspect-places"), "inner"
    )
    doc_lines = doc_lines.select(
        *document_key_columns(), F.split("text", "\n").alias("lines"), "wanted"
    )
    candidates = doc_lines.selectExpr(
        *DOCUMENT_KEY,
        "inline(transform(wanted, n -> struct(n AS line_no, lines[n] AS line)))",
    )
    return assign_row_numbers(
        stored(candidates.distinct(), "suspect-lines"), _LINE_KEY, "line_id"
    )[0]


def _find_near_duplicate_lines(candidates: DataFrame, max_edits: int) -> DataFrame:
    """Return the line keys of candidates that are within ``max_edits`` of an earlier candidate."""
    variants = stored(
        _generate_deletion_variants(candidates, max_edits), "line-variants"
    )
    variant_flags = variants.groupBy("variant").agg(
        (F.min("line_id") < F.max("line_id")).alias("is_shared")
    )
    shared = stored(
        skew_join(
            variants, variant_flags.filter("is_shared").select("variant"), "variant"
        ),
        "shared-variants",
    )
    representatives = shared.groupBy("variant", "deleted").agg(
        F.min("line_id").alias("earlier_id")
    )
    pairs = skew_join(
        shared.drop("deleted"), representatives.drop("deleted").distinct(), "variant"
    )
    pairs = (
        pairs.filter("earlier_id < line_id").select("line_id", "earlier_id").distinct()
    )

    earlier_lines = candidates.select(
        F.col("line_id").alias("earlier_id"), F.col("line").alias("earlier_line")
    )
    line_pairs = skew_join(
        pairs.join(candidates, "line_id"), earlier_lines, "earlier_id"
    )

    def verify_pairs(*columns: list[bytes]) -> list:
        return [
            [
                _is_within_edit_distance(
                    _to_code_points(left), _to_code_points(right), max_edits
                )
                for left, right in zip(*columns)
            ]
        ]

    verified = add_computed_columns(
        line_pairs,
        verify_pairs,
        "is_near boolean",
        text_bytes("line"),
        text_bytes("earlier_line"),
    )
    return verified.filter("is_near").select(*_LINE_KEY)


def _is_within_edit_distance(
    left: np.ndarray, right: np.ndarray, max_edits: int
) -> bool:
    """Check that the edit distance is at most ``max_edits``. Unlike Spark's ``levenshtein``, this is linear in length."""
    min_length, max_length = sorted((len(left), len(right)))
    mismatches = np.flatnonzero(left[:min_length] != right[:min_length])
    if not len(mismatches) or max_length - min_length > max_edits:
        return max_length - min_length <= max_edits
    pos = mismatches[0]
    skips = ((1, 1), (1, 0), (0, 1)) if max_edits else ()
    return any(
        _is_within_edit_distance(left[pos + i :], right[pos + j :], max_edits - 1)
        for i, j in skips
    )


def _to_code_points(line: bytes) -> np.ndarray:
    return np.frombuffer(line.decode(errors="replace").encode("utf-32-le"), "<u4")


def _generate_deletion_variants(lines: DataFrame, max_edits: int) -> DataFrame:
    """Return a row per deletion variant of each line, with its ``variant`` hash and encoded ``deleted`` positions."""
    schema = "line_id long, variant long, deleted long"
    output_schema = arrow_schema(schema)

    def generate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, row_count = [], 0
        for line_id, line in chain.from_iterable(iter_row_chunks(batches, "line")):
            for variants, deleted in _iter_deletion_neighbourhood(
                _to_code_points(line), max_edits
            ):
                buffer.append(
                    np.stack([np.full(len(variants), line_id), variants, deleted])
                )
                row_count += len(variants)
                if row_count >= _VARIANT_BATCH_SIZE:
                    yield pa.record_batch(list(np.hstack(buffer)), schema=output_schema)
                    buffer, row_count = [], 0
        if buffer:
            yield pa.record_batch(list(np.hstack(buffer)), schema=output_schema)

    return lines.select("line_id", F.col("line").cast("binary")).mapInArrow(
        generate_batches, schema
    )


def _iter_deletion_neighbourhood(
    code_points: np.ndarray, max_edits: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield a line's variant hashes and encoded deletion positions, in chunks.

    A variant's hash is the sum of the hashes of its (character, position) pairs. With prefix sums for
    every possible shift, it is computed in constant time without materialising the variant.
    """
    positions = (
        np.arange(len(code_points), dtype=np.uint64)
        - np.arange(max_edits + 1, dtype=np.uint64)[:, None]
    )
    prefix_sums = np.zeros((max_edits + 1, len(code_points) + 1), np.uint64)
    np.cumsum(
        mix(code_points + (positions + np.uint64(1)) * GOLDEN_GAMMA),
        axis=1,
        out=prefix_sums[:, 1:],
    )
    for n_deletions in range(max_edits + 1):
        index_combinations = combinations(range(len(code_points)), n_deletions)
        while chunk := list(islice(index_combinations, _VARIANT_BATCH_SIZE)):
            deletions = np.fromiter(chain.from_iterable(chunk), np.int64).reshape(
                len(chunk), n_deletions
            )
            variants = np.full(len(deletions), prefix_sums[n_deletions, -1])
            deleted = np.zeros(len(deletions), np.int64)
            for shift, indices in enumerate(deletions.T):
                variants += (
                    prefix_sums[shift, indices] - prefix_sums[shift + 1, indices + 1]
                )
                deleted = deleted * (2**31 - 1) + indices + 1
            yield variants.view(np.int64), deleted


def _drop_marked_lines(docs: DataFrame) -> DataFrame:
    docs = docs.withColumn(
        "removed_lines", F.coalesce("removed_lines", F.array().cast("array<int>"))
    )
    removed = F.col("removed_lines")
    lines = F.split("text", "\n")

    def slice_kept_lines(all_lines: Column) -> Column:
        lower_bounds = F.concat(F.array(F.lit(-1)), removed)
        upper_bounds = F.concat(removed, F.array(F.size(all_lines)))
        return F.flatten(
            F.zip_with(
                lower_bounds,
                upper_bounds,
                lambda low, high: F.slice(all_lines, low + 2, high - low - 1),
            )
        )

    # Bind the lines to a lambda variable so the text is split once, rather than once per removed line.
    kept_text = F.array_join(F.transform(F.array(lines), slice_kept_lines)[0], "\n")
    return docs.withColumns(
        {
            "n_lines": F.coalesce(F.array_size(lines), F.lit(0)).cast("long"),
            "n_removed": F.size(removed).cast("long"),
            "kept_text": F.when(F.size(removed) > 0, kept_text).otherwise(
                F.col("text")
            ),
        }
    )
