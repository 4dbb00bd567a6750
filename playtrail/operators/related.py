"""Exact nearest-neighbour search over artists by audience overlap.

A self-join of the history would emit a row for every pair of artists of every listener, so a single
listener with many artists would make it prohibitively expensive. The co-occurrence matrix is computed
as a blocked matrix product instead. Artists are split into blocks by popularity, and a *tile* is a pair
of blocks. Each task accumulates a tile's counts by streaming the listeners with artists in both blocks.
A listener with many artists is spread across tiles, and a tile with very many listeners is split into
shards, whose counts are merged as arrays. Rows are emitted only for each artist's top neighbours in a tile.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playtrail.defaults import TOP_N
from playtrail.operators.ranking import assign_row_numbers, top_k
from playtrail.session import (
    materialize,
    register_pickle_by_value,
    get_shuffle_partitions,
)

_TILE_KEY = ("block", "other_block")
_SHARD_KEY = (*_TILE_KEY, "shard", "shards")
_AXIS_COLUMNS = ("rows", "row_sizes", "columns", "column_sizes")
_ARRAY_COLUMNS = (*_AXIS_COLUMNS, "cells", "counts")
_TILE_COUNTS_SCHEMA = ", ".join(
    [
        *(f"{name} BIGINT" for name in _TILE_KEY),
        *(f"{name} ARRAY<BIGINT>" for name in _ARRAY_COLUMNS),
    ]
)
_OVERLAPS_SCHEMA = "artist_id BIGINT, related_id BIGINT, shared_listeners BIGINT"
_RUNS_PER_STEP = 2048
# Number of a listener's blocks that one task pairs with that listener's other blocks.
_BLOCKS_PER_SALT = 8


def distinct_listener_artists(plays: DataFrame) -> DataFrame:
    """Return the distinct pairs of ``listener_id`` and credited ``artist``."""
    return plays.select("listener_id", F.explode("artists").alias("artist")).distinct()


def related_artists(
    plays: DataFrame,
    n: int = TOP_N,
    block_size: int = 2048,
    shard_size: int = 5_000_000,
) -> DataFrame:
    """For each artist, return the ``n`` artists whose audience has the highest Jaccard similarity.

    ``block_size`` is the side length of a task's matrix. ``shard_size`` is how much of a block's audience,
    summed over its artists, one task processes. Neither affects the result.
    """
    listener_artists = materialize(distinct_listener_artists(plays))
    artists = assign_artist_blocks(listener_artists, block_size, shard_size)
    overlaps = compute_tile_overlaps(
        build_block_pairs(listener_artists.join(artists, "artist")), block_size, n
    )
    related = artists.selectExpr(
        "artist_id AS related_id",
        "artist AS related_artist",
        "audience AS related_audience",
    )
    scored = (
        overlaps.join(related, "related_id")
        .join(artists, "artist_id")
        .withColumn(
            "similarity",
            F.expr(
                "shared_listeners / (audience + related_audience - shared_listeners)"
            ),
        )
    )
    ranked = top_k(
        scored,
        ["artist_id"],
        [F.desc("similarity"), "related_artist"],
        n,
        rank="related_rank",
    )
    return ranked.select(
        "artist", "related_rank", "related_artist", "shared_listeners", "similarity"
    )


def build_block_pairs(listener_artists: DataFrame) -> DataFrame:
    """Return a row per listener and block pair, with the listener's artists in each block as ``rows`` and ``columns``.

    The self-join is salted so that a listener with many blocks is spread across tasks.
    """
    listener_window = Window.partitionBy("listener_id").orderBy("block")
    listener_blocks = (
        listener_artists.groupBy("listener_id", "block", "shards")
        .agg(F.collect_list(F.struct("offset", "audience")).alias("members"))
        .withColumn(
            "lane",
            F.floor((F.row_number().over(listener_window) - 1) / _BLOCKS_PER_SALT),
        )
    )
    rows = listener_blocks.selectExpr(
        "listener_id",
        "lane",
        "block",
        "members.offset AS rows",
        "members.audience AS row_sizes",
    )
    columns = listener_blocks.selectExpr(
        *(
            "listener_id",
            "explode(sequence(0, lane)) AS lane",
            "block AS other_block",
            "shards",
        ),
        *("members.offset AS columns", "members.audience AS column_sizes"),
    )
    return rows.join(columns, ["listener_id", "lane"]).filter("block <= other_block")


def compute_tile_overlaps(block_pairs: DataFrame, block_size: int, n: int) -> DataFrame:
    """Count the ``shared_listeners`` between each artist and its top ``n`` neighbours in each tile."""

    def count_shard(
        key: tuple, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        block, other_block, _, num_shards = (scalar.as_py() for scalar in key)
        tile = _CooccurrenceTile(block, other_block, block_size)
        for batch in batches:
            tile.add_listeners(batch)
        # With several shards, each has only partial counts and cannot prune to the top n yet.
        yield tile.as_arrays(n if num_shards == 1 else None)

    def merge_shards(
        key: tuple, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        tile = _CooccurrenceTile(*(scalar.as_py() for scalar in key), block_size)
        for batch in batches:
            tile.add_shards(batch)
        yield from tile.best_partners(n)

    register_pickle_by_value(__name__)
    sharded = block_pairs.withColumn(
        "shard", F.pmod(F.xxhash64("listener_id"), "shards")
    )
    grouped = sharded.repartition(
        get_shuffle_partitions(block_pairs.sparkSession), *_SHARD_KEY
    ).groupBy(*_SHARD_KEY)
    return (
        grouped.applyInArrow(count_shard, _TILE_COUNTS_SCHEMA)
        .groupBy(*_TILE_KEY)
        .applyInArrow(merge_shards, _OVERLAPS_SCHEMA)
    )


def assign_artist_blocks(
    listener_artists: DataFrame, block_size: int, shard_size: int
) -> DataFrame:
    """Assign each artist a block by popularity, and an offset in name order so that tiles can break ties."""
    audiences = listener_artists.groupBy("artist").agg(F.count("*").alias("audience"))
    ranked, _ = assign_row_numbers(
        audiences, [F.desc("audience"), "artist"], "popularity"
    )
    block_window = Window.partitionBy("block")
    return materialize(
        ranked.withColumn("block", F.floor(F.col("popularity") / block_size))
        .withColumn("offset", F.row_number().over(block_window.orderBy("artist")) - 1)
        .withColumn("shards", F.ceil(F.sum("audience").over(block_window) / shard_size))
        .withColumn("artist_id", F.col("block") * block_size + F.col("offset"))
    )


class _CooccurrenceTile:
    """Shared listener counts for two blocks of artists. Storage starts sparse and switches to a dense matrix."""

    def __init__(self, block: int, other_block: int, block_size: int):
        self.block = block
        self.other_block = other_block
        self.side = block_size
        self.row_sizes, self.column_sizes = np.zeros((2, block_size), np.int64)
        self.listed = [np.empty((2, 0), np.int64)]
        self.room = block_size**2 // 32
        self.matrix: np.ndarray | None = None

    def add_listeners(self, batch: pa.RecordBatch) -> None:
        """For each listener, increment the cells in the Cartesian product of their rows and columns."""
        rows, columns = self._note_sizes(batch)
        heights = batch["rows"].value_lengths().to_numpy()
        widths = batch["columns"].value_lengths().to_numpy()
        # One run per listener and row: the row's flat matrix offset, and the start and length of its ``columns`` slice.
        runs = np.stack(
            [
                rows * self.side,
                np.repeat(widths.cumsum() - widths, heights),
                np.repeat(widths, heights),
            ]
        )
        for start in range(0, runs.shape[1], _RUNS_PER_STEP):
            row_starts, column_starts, lengths = runs[:, start : start + _RUNS_PER_STEP]
            indices = np.arange(lengths.sum()) + np.repeat(
                column_starts - (lengths.cumsum() - lengths), lengths
            )
            self._add(np.repeat(row_starts, lengths) + columns[indices], 1)

    def add_shards(self, batch: pa.RecordBatch) -> None:
        """Merge in the partial counts that ``as_arrays`` produced for each shard."""
        self._note_sizes(batch)
        self._add(
            batch["cells"].flatten().to_numpy(), batch["counts"].flatten().to_numpy()
        )

    def as_arrays(self, n: int | None) -> pa.RecordBatch:
        """Serialize the tile to one row, keeping each artist's top ``n`` cells, or all cells if ``n`` is None."""
        cells, counts = self._counted()
        if n is not None:
            top_indices = np.union1d(*self._best(cells, counts, n))
            cells, counts = cells[top_indices], counts[top_indices]
        rows = np.flatnonzero(self.row_sizes)
        columns = np.flatnonzero(self.column_sizes)
        values = (
            self.block,
            self.other_block,
            rows,
            self.row_sizes[rows],
            columns,
            self.column_sizes[columns],
        )
        return pa.record_batch(
            [[value] for value in (*values, cells, counts)],
            names=[*_TILE_KEY, *_ARRAY_COLUMNS],
        )

    def best_partners(self, n: int) -> Iterator[pa.RecordBatch]:
        """Yield the top ``n`` neighbours of each artist in either block."""
        cells, counts = self._counted()
        ids = (
            self.block * self.side + cells // self.side,
            self.other_block * self.side + cells % self.side,
        )
        directions = list(zip(self._best(cells, counts, n), (ids, ids[::-1])))
        for top_indices, (artist_ids, related_ids) in directions[
            : 1 if self.block == self.other_block else 2
        ]:
            yield pa.record_batch(
                {
                    "artist_id": artist_ids[top_indices],
                    "related_id": related_ids[top_indices],
                    "shared_listeners": counts[top_indices],
                }
            )

    def _note_sizes(self, batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        rows, row_sizes, columns, column_sizes = (
            batch[name].flatten().to_numpy() for name in _AXIS_COLUMNS
        )
        self.row_sizes[rows], self.column_sizes[columns] = row_sizes, column_sizes
        return rows, columns

    def _add(self, cells: np.ndarray, counts: np.ndarray | int) -> None:
        self.room -= len(cells)
        if self.room >= 0:
            self.listed.append(np.stack(np.broadcast_arrays(cells, counts)))
            return
        if self.matrix is None:
            self.matrix = np.zeros(self.side**2, np.int64)
            np.add.at(self.matrix, *np.hstack(self.listed))
        np.add.at(self.matrix, cells, counts)

    def _counted(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted flat indices of the nonzero cells and their counts, excluding self-pairs."""
        if self.matrix is None:
            sparse_cells, sparse_counts = np.hstack(self.listed)
            cells, inverse = np.unique(sparse_cells, return_inverse=True)
            counts = np.bincount(inverse, sparse_counts).astype(np.int64)
        else:
            cells = np.flatnonzero(self.matrix)
            counts = self.matrix[cells]
        is_distinct_pair = (cells % (self.side + 1) > 0) | (
            self.block != self.other_block
        )
        return cells[is_distinct_pair], counts[is_distinct_pair]

    def _best(
        self, cells: np.ndarray, counts: np.ndarray, n: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return indices into ``cells`` for the top ``n`` by Jaccard similarity per row and per column."""
        rows, columns = np.divmod(cells, self.side)
        similarity = counts / (
            self.row_sizes[rows] + self.column_sizes[columns] - counts
        )
        return self._leaders(rows, columns, similarity, n), self._leaders(
            columns, rows, similarity, n
        )

    def _leaders(
        self,
        artists: np.ndarray,
        neighbours: np.ndarray,
        similarity: np.ndarray,
        n: int,
    ) -> np.ndarray:
        # With neighbours split into n buckets, the smallest bucket maximum is a lower bound for the top n, so most need no sorting.
        bucket_maxima = np.zeros((self.side, max(n, 1)))
        np.maximum.at(
            bucket_maxima.reshape(-1),
            artists * bucket_maxima.shape[1] + neighbours % bucket_maxima.shape[1],
            similarity,
        )
        indices = np.flatnonzero(similarity >= bucket_maxima.min(axis=1)[artists])
        indices = indices[
            np.lexsort((neighbours[indices], -similarity[indices], artists[indices]))
        ]
        return indices[
            np.arange(len(indices))
            - np.searchsorted(artists[indices], artists[indices])
            < n
        ]
