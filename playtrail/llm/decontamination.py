"""Detect benchmark passages in training documents with spaced seeds, using only DataFrame operations.

Spaced seeds come from sequence alignment (Ma et al., "PatternHunter", 2002). A mask hashes some tokens
of a span and ignores the others, so a substituted word invalidates fewer hashes than it would with
plain n-grams. A hash match between a document and a benchmark item aligns the two, and the tokens around
the hit are then compared. The masks are chosen so that at least one detects any overlap within the tolerance.

A Bloom filter of the benchmark hashes discards nearly all corpus hashes before the shuffle. Its size is
capped, so the benchmark itself can be arbitrarily large.

A hit carries only its *context*, the few tokens that a window around it can cover, and contexts are
deduplicated before verification. Repetitive text and duplicate documents therefore add no comparisons.

A phrase shared by many items, such as a prompt template, is a hot key: every document containing it would
join with all of those items. Such hot seeds fall back to full-window masks. These match only real overlaps,
so the number of alignments scales with the result size rather than with documents times items.
"""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playtrail.llm.corpus import (
    DOCUMENT_KEY,
    join_on_document_key,
    document_key_columns,
    stored,
)
from playtrail.operators.joins import skew_join

# The Bloom filter is a table of 64-bit words with at most this many rows. Each hash sets three bits of one word.
_MAX_BLOOM_WORDS = 1 << 22
_BLOOM_BIT_SHIFTS = (58, 52, 46)

# A seed in more benchmark contexts than this is hot: trying every full-window mask is cheaper than every context.
CROWDED_CONTEXTS = 32

_HIT_COLUMNS = ("seed", "context")


def _mask_offsets(mask: str) -> list[int]:
    return [offset for offset, bit in enumerate(mask) if bit == "1"]


@dataclass(frozen=True)
class OverlapConfig:
    """Defines an overlap as ``window`` aligned tokens, of which at most ``substitutions`` differ.

    An item shorter than a window must match over its full length, with the same fraction of substitutions
    allowed, rounded down. Raise ``min_tokens`` to stop very short items from flagging every document that
    contains their words.

    In a mask, 0 marks an ignored position. ``masks`` must detect every full-window overlap. A shorter item uses
    the first of the ``short_masks`` that detects all of its overlaps, falling back to full-length masks.
    """

    window: int = 13
    substitutions: int = 2
    masks: tuple[str, ...] = ("11110111", "1110110011", "11010010111")
    short_masks: tuple[str, ...] = ("11110111", "11011011", "11011")
    min_tokens: int = 1

    def __post_init__(self):
        if (missed_positions := self._missed(self.masks, self.window)) is not None:
            raise ValueError(
                f"the masks miss a window with substitutions at {missed_positions}"
            )

    def masks_for(self, width: int) -> Sequence[str]:
        """Return masks that together detect every overlap of ``width`` tokens."""
        mask_sets = (
            [self.masks]
            if width == self.window
            else [(mask,) for mask in self.short_masks]
        )
        return next(
            (masks for masks in mask_sets if self._missed(masks, width) is None),
            self.whole_masks(width),
        )

    def whole_masks(self, width: int) -> list[str]:
        """Return one full-length mask for each combination of substituted positions in ``width`` tokens."""
        return [
            "".join("0" if i in substituted else "1" for i in range(width))
            for substituted in self._changes(width)
        ]

    def _changes(self, width: int) -> Iterable[tuple[int, ...]]:
        return combinations(range(width), width * self.substitutions // self.window)

    def _missed(self, masks: Sequence[str], width: int) -> tuple[int, ...] | None:
        placements = [
            {start + offset for offset in _mask_offsets(mask)}
            for mask in masks
            for start in range(width - len(mask) + 1)
        ]
        return next(
            (
                substituted
                for substituted in self._changes(width)
                if all(placement & set(substituted) for placement in placements)
            ),
            None,
        )


def find_overlaps(
    docs: DataFrame, benchmark: DataFrame, tolerance: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Return one row for each document span that overlaps a benchmark item (``item_id``, ``text``).

    Tokens are lower-cased runs of letters, marks and digits. ``first_token`` (zero-based, inclusive) and
    ``end_token`` (exclusive) delimit a run of overlapping windows in the document, and ``n_substituted`` counts
    the tokens in it that differ from the item. Items with identical tokens are deduplicated to the smallest id.
    """
    hits_df, verified_df = _search(docs, benchmark, tolerance, every_item=True)
    # A hit can align with a repetitive item in several ways. Keep the longest, then the fewest substitutions.
    best_alignment = F.min(
        F.struct(
            F.col("first") - F.col("end"), F.size("changed"), "first", "end", "changed"
        )
    )
    best_df = verified_df.groupBy(*_HIT_COLUMNS, "passage", "item_id").agg(
        best_alignment.alias("best")
    )
    pair_key = (*DOCUMENT_KEY, "passage", "item_id")
    spans_df = skew_join(hits_df, best_df, _HIT_COLUMNS).selectExpr(
        *pair_key,
        "origin + best.first AS first_token",
        "origin + best.end AS end_token",
        "transform(best.changed, at -> origin + at) AS changed",
    )
    window_spec = Window.partitionBy(*pair_key).orderBy("first_token")
    prev_max_end = F.max("end_token").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    numbered_df = spans_df.distinct().withColumn(
        "stretch", F.count_if(F.col("first_token") >= prev_max_end).over(window_spec)
    )
    merged_spans_df = numbered_df.groupBy(*pair_key, "stretch").agg(
        F.min("first_token").alias("first_token"),
        F.max("end_token").alias("end_token"),
        F.size(F.array_distinct(F.flatten(F.collect_set("changed")))).alias(
            "n_substituted"
        ),
    )
    return merged_spans_df.drop("passage", "stretch")


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, tolerance: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Return ``doc_id``, ``contaminated``, ``item_ids`` and ``longest_overlap`` for each input row.

    Overlaps come from ``find_overlaps`` and are measured in tokens. Null or empty texts on either side never
    match, nor does an empty table. Rows with a null id are checked like any other, items with a null id are
    omitted from ``item_ids``, and other columns are ignored.
    """
    overlaps = find_overlaps(docs, benchmark, tolerance).groupBy(
        F.struct(*DOCUMENT_KEY).alias("key")
    )
    overlaps = overlaps.agg(
        F.sort_array(F.collect_set("item_id")).alias("item_ids"),
        F.max(F.col("end_token") - F.col("first_token")).alias("longest_overlap"),
    )
    return skew_join(
        docs.select(F.struct(*document_key_columns()).alias("key")),
        overlaps,
        "key",
        "left",
    ).select(
        "key.doc_id",
        F.col("longest_overlap").isNotNull().alias("contaminated"),
        F.coalesce("item_ids", F.array()).alias("item_ids"),
        F.coalesce("longest_overlap", F.lit(0)).alias("longest_overlap"),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, tolerance: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Drop the rows that ``flag_contaminated`` would flag, preserving all columns."""
    hits_df, verified_df = _search(docs, benchmark, tolerance, every_item=False)
    contaminated_df = (
        skew_join(hits_df, verified_df.select(*_HIT_COLUMNS).distinct(), _HIT_COLUMNS)
        .select(*DOCUMENT_KEY)
        .distinct()
    )
    return join_on_document_key(
        docs, stored(contaminated_df, "contaminated-documents"), "left_anti"
    )


def _search(
    docs: DataFrame, benchmark: DataFrame, tolerance: OverlapConfig, every_item: bool
) -> tuple[DataFrame, DataFrame]:
    """Return the documents' seed hits and the verified alignments of their distinct contexts with the items.

    If ``every_item`` is false, items that share a window around a hot seed are reduced to one representative.
    """
    passages_df = benchmark.groupBy(_tokenize().alias("tokens")).agg(
        F.min("item_id").alias("item_id")
    )
    passages_df = passages_df.filter(F.size("tokens") >= max(tolerance.min_tokens, 1))
    width = F.least(F.size("tokens"), F.lit(tolerance.window))
    passages_df = stored(
        passages_df.withColumns(
            {"passage": F.monotonically_increasing_id(), "width": width}
        ),
        "passages",
    )
    widths = {
        tolerance.window,
        *(width for (width,) in passages_df.select("width").distinct().collect()),
    }
    masks_by_width = {width: tolerance.masks_for(width) for width in widths}
    masks = sorted({mask for mask_set in masks_by_width.values() for mask in mask_set})
    # The context extends back to the earliest start of a window that still contains the shortest mask.
    context_offsets = range(min(map(len, masks)) - tolerance.window, tolerance.window)

    mask_predicates = (
        f"(width = {width} AND mask = {masks.index(mask)})"
        for width, mask_set in masks_by_width.items()
        for mask in mask_set
    )
    item_seeds_df = _extract_context(
        _add_seeds(passages_df, masks).filter(" OR ".join(mask_predicates)),
        context_offsets,
    )
    item_seeds_df = stored(
        item_seeds_df.drop("origin")
        .withColumnRenamed("context", "expected")
        .distinct(),
        "benchmark-seeds",
    )
    doc_seeds_df = _add_seeds(
        docs.select(*document_key_columns(), _tokenize().alias("tokens")), masks
    )
    hits_df = stored(
        _extract_context(
            _apply_bloom_filter(doc_seeds_df, item_seeds_df), context_offsets
        ),
        "seed-hits",
    )

    full_masks = [mask for width in widths for mask in tolerance.whole_masks(width)]
    aligned = _join_candidate_contexts(
        hits_df.select(*_HIT_COLUMNS).distinct(),
        item_seeds_df,
        full_masks,
        -context_offsets.start,
        every_item,
    )
    return hits_df, _verify(aligned, tolerance)


def _tokenize() -> Column:
    return F.regexp_extract_all(F.lower("text"), F.lit(r"[\p{L}\p{M}\p{N}]+"), 0)


def _add_seeds(df: DataFrame, masks: Sequence[str]) -> DataFrame:
    """Explode to one ``seed`` hash per ``mask`` index and ``position`` in ``tokens`` where that mask fits."""
    hashed_df = df.withColumn(
        "hashes", F.transform("tokens", lambda token: F.xxhash64(token))
    )
    last_position = F.size("hashes") - min(map(len, masks))
    position = F.col("position")
    positions_df = hashed_df.withColumn(
        "position",
        F.explode(F.when(last_position >= 0, F.sequence(F.lit(0), last_position))),
    )
    seed_exprs = [
        F.when(
            position + len(mask) <= F.size("hashes"),
            F.xxhash64(
                F.lit(mask_index),
                *(F.col("hashes")[position + offset] for offset in _mask_offsets(mask)),
            ),
        )
        for mask_index, mask in enumerate(masks)
    ]
    seeds_df = positions_df.select(
        *df.columns,
        "position",
        F.posexplode(F.array(*seed_exprs)).alias("mask", "seed"),
    )
    return seeds_df.filter("seed IS NOT NULL")


def _extract_context(seeds_df: DataFrame, offsets: range) -> DataFrame:
    """Replace ``tokens`` with the space-joined ``context`` starting at ``origin``, padded with empty tokens."""
    context_tokens = (
        F.coalesce(F.get("tokens", F.col("position") + offset), F.lit(""))
        for offset in offsets
    )
    context_df = seeds_df.withColumns(
        {
            "context": F.concat_ws(" ", *context_tokens),
            "origin": F.col("position") + offsets.start,
        }
    )
    return context_df.drop("tokens", "position", "mask")


def _apply_bloom_filter(doc_seeds_df: DataFrame, item_seeds_df: DataFrame) -> DataFrame:
    """Keep the document seeds that pass a Bloom filter built from the benchmark item seeds."""
    num_words = min(1 << item_seeds_df.count().bit_length(), _MAX_BLOOM_WORDS)
    slot = F.col("seed").bitwiseAND(num_words - 1).alias("slot")
    bits = reduce(
        Column.bitwiseOR,
        (F.expr(f"1L << int(seed >> {shift} & 63)") for shift in _BLOOM_BIT_SHIFTS),
    )
    bloom_df = item_seeds_df.groupBy(slot).agg(F.bit_or(bits).alias("word"))
    probed_df = doc_seeds_df.select("*", slot).join(F.broadcast(bloom_df), "slot")
    return probed_df.filter(F.col("word").bitwiseAND(bits) == bits).drop("slot", "word")


def _join_candidate_contexts(
    probes_df: DataFrame,
    item_seeds_df: DataFrame,
    full_masks: list[str],
    lead: int,
    every_item: bool,
) -> DataFrame:
    """Join document contexts to the items' ``expected`` contexts on the seed, or on window hashes for hot seeds."""
    seed_counts_df = item_seeds_df.groupBy("seed").count()
    hot_seeds_df = stored(
        seed_counts_df.filter(F.col("count") > CROWDED_CONTEXTS).select("seed"),
        "crowded-seeds",
    )
    if hot_seeds_df.isEmpty():
        return skew_join(probes_df, item_seeds_df, "seed")

    item_windows_df = _add_window_hashes(
        skew_join(item_seeds_df, hot_seeds_df, "seed"), "expected", full_masks, lead
    )
    item_windows_df = stored(
        item_windows_df.filter("length(mask) = width").drop("mask"), "benchmark-windows"
    )
    doc_windows_df = _add_window_hashes(
        skew_join(probes_df, hot_seeds_df, "seed"), "context", full_masks, lead
    ).drop("mask")

    # An exact match hits under every mask. Deduplicate windows that occur in the same item contexts to align once.
    signatures_df = item_windows_df.groupBy("window").agg(
        F.bit_xor(F.xxhash64("passage", "expected")).alias("places")
    )
    doc_matches_df, items_df = (
        skew_join(df, signatures_df, "window").drop("window")
        for df in (doc_windows_df, item_windows_df)
    )
    items_df = (
        items_df.distinct()
        if every_item
        else items_df.dropDuplicates(["seed", "places"])
    )
    window_matches_df = (
        skew_join(doc_matches_df.distinct(), items_df, ["seed", "places"])
        .drop("places")
        .distinct()
    )
    return skew_join(
        probes_df, skew_join(item_seeds_df, hot_seeds_df, "seed", "left_anti"), "seed"
    ).unionByName(window_matches_df)


def _add_window_hashes(
    df: DataFrame, context: str, masks: list[str], lead: int
) -> DataFrame:
    """Explode to one ``window`` hash per full-length ``mask`` and start offset, up to the seed's offset ``lead``."""
    tokens = F.slice(F.split(context, " "), F.col("start") + 1, max(map(len, masks)))
    windows_df = df.withColumn(
        "start", F.explode(F.sequence(F.lit(0), F.lit(lead)))
    ).withColumn("tokens", tokens)
    masked_df = windows_df.withColumn("mask", F.explode(F.lit(masks)))
    in_bounds_df = masked_df.filter(
        ~F.array_contains(F.slice("tokens", 1, F.length("mask")), "")
    )
    selected_tokens = (
        F.when(F.substring("mask", i + 1, 1) == "1", F.col("tokens")[i])
        for i in range(max(map(len, masks)))
    )
    return in_bounds_df.select(
        *df.columns,
        "mask",
        F.xxhash64("seed", "start", "mask", *selected_tokens).alias("window"),
    )


def _verify(aligned: DataFrame, tolerance: OverlapConfig) -> DataFrame:
    """Keep alignments with a window within the tolerance, with their span in the context and ``changed`` positions."""
    width = F.col("width")

    def token_cost(actual: Column, expected: Column) -> Column:
        """Return the mismatch cost of a token pair. Padding on either side costs more than any window allows."""
        return F.when(
            (actual == "") | (expected == ""), tolerance.window + 1
        ).otherwise((actual != expected).cast("int"))

    def is_within_tolerance(start: Column) -> Column:
        cost = F.aggregate(
            F.slice("costs", start + 1, width), F.lit(0), lambda acc, x: acc + x
        )
        return cost * tolerance.window <= width * tolerance.substitutions

    costs_df = aligned.withColumn(
        "costs",
        F.zip_with(F.split("context", " "), F.split("expected", " "), token_cost),
    )
    starts = F.filter(
        F.sequence(F.lit(0), F.size("costs") - width), is_within_tolerance
    )
    # Use a generator: unlike a projection, it is not re-evaluated by the filter on its output.
    matched_df = costs_df.withColumn("starts", F.explode(F.array(starts))).filter(
        F.size("starts") > 0
    )
    spans_df = matched_df.withColumns(
        {"first": F.array_min("starts"), "end": F.array_max("starts") + width}
    )
    changed_positions = F.filter(
        F.sequence("first", F.col("end") - 1), lambda i: F.col("costs")[i] > 0
    )
    return spans_df.select(
        *_HIT_COLUMNS,
        "passage",
        "item_id",
        "first",
        "end",
        changed_positions.alias("changed"),
    )
