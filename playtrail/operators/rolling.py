"""Replay polled pages against snapshots, deduplicating only against the plays still in the snapshot.

A snapshot that never exceeds its size limit holds the first arrival for each second, which is an
aggregation. For the others, whether an item is appended depends on what earlier pages evicted, so pages
must be processed sequentially. That step is kept minimal: it receives one short integer array per page,
while parsing and joining the name columns back are regular DataFrame operations.

A listener with many pages is split into *chunks* (the ``leg`` column) that are replayed in parallel,
initially from an empty state. A chunk is replayed again whenever its start state differs from the previous
chunk's end state, so the result is exact. Two heuristics speed up convergence: a chunk that overflows is
mostly independent of its start state, and one that does not is assumed to contain only duplicates and to
pass its state through unchanged. When both hold, two passes are enough.
"""

from collections import Counter, deque
from collections.abc import Iterable, Iterator
from itertools import count, groupby, islice

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playtrail.functions.times import ntz_to_seconds
from playtrail.operators.groups import union_all
from playtrail.operators.history import dedup_by_arrival
from playtrail.operators.joins import lookup_join
from playtrail.operators.ranking import top_k
from playtrail.operators.sequences import slice_by_quantile, with_running_sum
from playtrail.operators.settings import with_settings
from playtrail.schemas import ARRIVAL_ORDER, LISTENER_KEY, NAME_COLUMNS, PLAY_KEY
from playtrail.session import materialize, register_pickle_by_value

_CHUNK_KEY = ["listener_id", "leg"]
_REPLAY_SCHEMA = "listener_id LONG, leg LONG, start ARRAY<LONG>, appended LONG, seconds ARRAY<LONG>, ids ARRAY<LONG>"
_CHUNKS_PER_BATCH = 1000


def replay_polls(
    entries: DataFrame,
    polled_plays: DataFrame,
    listeners: DataFrame,
    leg_pages: int = 20_000,
) -> DataFrame:
    """Return each listener's snapshot entries after applying ``polled_plays`` to the initial ``entries``.

    ``batch_id`` identifies the page that appended an entry and is null for entries from the snapshot file.
    ``appended`` counts all entries appended by the listener's pages, including those later evicted.
    """
    polled_plays = materialize(
        polled_plays.select(*PLAY_KEY, *NAME_COLUMNS, *ARRIVAL_ORDER)
    )
    entries = materialize(entries.select(*PLAY_KEY, *NAME_COLUMNS, "item_pos"))
    untruncated = materialize(
        union_all(
            dedup_by_arrival(polled_plays).join(entries, list(PLAY_KEY), "left_anti"),
            entries,
        )
    )
    lengths = untruncated.groupBy("listener_id").agg(
        F.count("*").alias("length"), F.count("batch_id").alias("appended")
    )
    no_eviction = with_settings(lengths, listeners, "snapshot_size").where(
        "length <= snapshot_size OR appended = 0"
    )
    no_eviction = materialize(no_eviction.select("listener_id", "appended"))

    ranked = top_k(
        lookup_join(untruncated, no_eviction, "listener_id"),
        LISTENER_KEY,
        ARRIVAL_ORDER,
        None,
        rank="place",
    )
    overflowing = lookup_join(
        union_all(polled_plays, entries), no_eviction, "listener_id", "left_anti"
    )
    replayed = _replay_overflowing(overflowing, listeners, leg_pages)
    return replayed.unionByName(
        ranked.withColumn("item_pos", F.col("place") - 1).select(*replayed.columns)
    )


def _replay_overflowing(
    plays: DataFrame, listeners: DataFrame, leg_pages: int
) -> DataFrame:
    plays = materialize(plays.withColumn("id", F.monotonically_increasing_id()))
    item = F.struct(
        "item_pos", ntz_to_seconds(F.col("played_at_local")).alias("second"), "id"
    )
    item_arrays = materialize(
        plays.groupBy("listener_id", "batch_id")
        .agg(F.sort_array(F.collect_list(item)).alias("items"))
        .selectExpr(
            "listener_id",
            "batch_id",
            "0L AS leg",
            "items.second AS seconds",
            "items.id AS ids",
        )
    )
    retained = (
        _replay_listeners(
            item_arrays.where("batch_id IS NULL"),
            item_arrays.where("batch_id IS NOT NULL"),
            listeners,
            leg_pages,
        )
        .groupBy("listener_id")
        .agg(F.sum("appended").alias("appended"), F.max_by("ids", "leg").alias("ids"))
        .select("appended", F.posexplode("ids").alias("item_pos", "id"))
    )
    return retained.join(plays.drop("item_pos"), "id").select(
        "listener_id",
        "item_pos",
        "played_at_local",
        *NAME_COLUMNS,
        "batch_id",
        "appended",
    )


def _replay_listeners(
    files: DataFrame, pages: DataFrame, listeners: DataFrame, leg_pages: int
) -> DataFrame:
    """Replay all chunks, iterating until each one starts from the previous chunk's end state."""
    if pages.groupBy("listener_id").count().where(F.col("count") > leg_pages).isEmpty():
        return _roll_legs(files, pages, listeners)

    numbered = with_running_sum(
        slice_by_quantile(pages, "batch_id"),
        LISTENER_KEY,
        ["batch_id"],
        F.lit(1),
        "page_no",
    )
    pages = materialize(
        numbered.withColumn("leg", F.floor((F.col("page_no") - 1) / leg_pages))
    )
    replayed = materialize(_roll_legs(files, pages, listeners))
    propagates_state = (F.col("leg") == 0) | (F.col("appended") > F.size("ids"))
    for iteration in count():
        starts = materialize(
            _corrected_chunk_starts(
                replayed, F.lit(True) if iteration else propagates_state
            )
        )
        if not starts.isEmpty():
            recomputed = _roll_legs(
                starts, pages.join(starts, _CHUNK_KEY, "left_semi"), listeners
            )
            replayed = materialize(
                replayed.join(starts, _CHUNK_KEY, "left_anti").unionByName(recomputed)
            )
        elif iteration:
            return replayed


def _corrected_chunk_starts(replayed: DataFrame, propagates_state: Column) -> DataFrame:
    """Return the expected start state of each chunk that was replayed from a different one.

    The expected state is the end state of the closest preceding chunk that satisfies ``propagates_state``.
    """
    preceding_chunks = (
        Window.partitionBy("listener_id")
        .orderBy("leg")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    expected_start = F.last(
        F.when(propagates_state, F.struct("seconds", "ids")), ignorenulls=True
    ).over(preceding_chunks)
    corrected = replayed.select(
        *_CHUNK_KEY, "start", expected_start.alias("list")
    ).where("list.ids != start")
    return corrected.select(*_CHUNK_KEY, "list.*")


def _roll_legs(starts: DataFrame, pages: DataFrame, listeners: DataFrame) -> DataFrame:
    register_pickle_by_value(__name__)
    return (
        with_settings(union_all(pages, starts), listeners, "snapshot_size")
        .repartition(*_CHUNK_KEY)
        .sortWithinPartitions(*_CHUNK_KEY, F.asc_nulls_first("batch_id"))
        .select(
            *_CHUNK_KEY,
            "snapshot_size",
            F.col("batch_id").isNull().alias("is_start"),
            "seconds",
            "ids",
        )
        .mapInPandas(_replay_partition, _REPLAY_SCHEMA)
    )


def _replay_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    pages = (page for batch in batches for page in batch.itertuples(index=False))
    results = (
        (*key, *_replay_chunk(group))
        for key, group in groupby(pages, lambda page: (page.listener_id, page.leg))
    )
    while output_rows := list(islice(results, _CHUNKS_PER_BATCH)):
        yield pd.DataFrame(output_rows)


def _replay_chunk(pages: Iterable) -> tuple[list[int], int, list[int], list[int]]:
    """Replay one chunk and return its start ids, number of appended items, final seconds and final ids."""
    start_ids = []
    appended_count = 0
    buffer = deque()
    counts_by_second = Counter()
    for page in pages:
        length_before = len(buffer)
        for second, entry_id in zip(page.seconds.tolist(), page.ids.tolist()):
            if page.is_start or second not in counts_by_second:
                buffer.append((second, entry_id))
                counts_by_second[second] += 1
        if page.is_start:
            start_ids = page.ids.tolist()
        elif len(buffer) > length_before:
            appended_count += len(buffer) - length_before
            while len(buffer) > page.snapshot_size:
                second, _ = buffer.popleft()
                counts_by_second[second] -= 1
                if not counts_by_second[second]:
                    del counts_by_second[second]
    return (
        start_ids,
        appended_count,
        [second for second, _ in buffer],
        [entry_id for _, entry_id in buffer],
    )
