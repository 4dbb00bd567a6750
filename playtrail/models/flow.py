"""Graph algorithms on the transitions between lead artists in listening histories.

All take the output of ``count_artist_transitions``. The graph stays distributed: each iteration joins the
edges with the current node values and aggregates, and only a few sums are collected to the driver.
The edges of high-degree nodes are spread over several tasks to handle skew.
"""

import logging
from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playtrail.functions.numbers import coalesce_zero
from playtrail.operators.groups import union_all
from playtrail.operators.joins import JoinFn, repeated_join, skew_join
from playtrail.session import materialize

log = logging.getLogger(__name__)

_CONVERGENCE_CHECK_INTERVAL = 5
# Update only some nodes per iteration; with fully synchronous updates, neighbours would swap labels forever.
_ACTIVE_NODE_PERCENT = 70
# Weight of an artist's own embedding relative to the mean of its neighbours' embeddings.
_INERTIA = 0.3


def compute_artist_pagerank(
    moves: DataFrame, damping: float = 0.85, tolerance: float = 0.001
) -> DataFrame:
    """Compute each artist's transition counts and PageRank ``score``, to a relative error of ``tolerance``.

    The iteration solves ``mass = 1 + damping * inflow``. Dangling nodes (artists with no outgoing edges)
    distribute their score uniformly, which only rescales the solution, so the scores are the masses normalised
    to sum to 1. The largest absolute change in an iteration bounds the relative error of every mass.
    """
    moves = materialize(moves)
    endpoints = moves.selectExpr(
        "stack(2, target, moves, 0L, source, 0L, moves) AS (artist, moves_in, moves_out)"
    )
    artists = materialize(
        endpoints.groupBy("artist").agg(
            *(F.sum(name).alias(name) for name in ("moves_in", "moves_out"))
        )
    )
    num_artists, total_weight = artists.agg(F.count("*"), F.sum("moves_in")).first()
    if not num_artists:
        return artists.withColumn("score", F.lit(0.0))

    # Zero-weight self-loops retain artists with no incoming edges and carry each artist's previous mass.
    edges = (
        skew_join(moves, artists.withColumnRenamed("artist", "source"), "source")
        .selectExpr(
            "source AS artist",
            "target",
            "moves / moves_out AS share",
            "false AS is_dead_end",
        )
        .unionByName(
            artists.selectExpr(
                "artist",
                "artist AS target",
                "0D AS share",
                "moves_out = 0 AS is_dead_end",
            )
        )
    )
    ranks = artists.withColumn(
        "mass",
        1 + F.col("moves_in") * (num_artists / total_weight * damping / (1 - damping)),
    )
    with repeated_join(edges, "artist", "target") as join_edges:
        while True:
            for _ in range(_CONVERGENCE_CHECK_INTERVAL):
                ranks = _pagerank_step(join_edges, ranks, damping)
            ranks = materialize(ranks)
            total_mass, dangling_mass, max_delta = ranks.selectExpr(
                "sum(mass)",
                "sum(if(is_dead_end, mass, 0))",
                "max(abs(mass - previous))",
            ).first()
            if max_delta <= tolerance / 2:
                return artists.join(
                    ranks.select("artist", (F.col("mass") / total_mass).alias("score")),
                    "artist",
                )
            # Rescale to the total mass of the fixed point, which removes the slowest-decaying error term.
            ranks = ranks.withColumn(
                "mass",
                F.col("mass")
                * (
                    num_artists / ((1 - damping) * total_mass + damping * dangling_mass)
                ),
            )


def detect_artist_communities(
    moves: DataFrame, min_gain: float = 0.003, max_passes: int = 40
) -> DataFrame:
    """Group artists into communities by modularity, each identified by its minimum artist in ``scene``.

    Every artist starts in its own community. In each iteration, most artists move to the neighbouring community
    with the highest modularity gain, until an iteration gains less than ``min_gain``. Returns the best
    assignment found, and logs a warning if modularity is still improving after ``max_passes`` iterations.
    """
    with _undirected_graph(moves) as (join_edges, artists, total_degree):
        labels = best_labels = artists.withColumn("label", F.col("artist"))
        best_modularity = float("-inf")
        for iteration in range(max_passes if total_degree else 0):
            candidates = materialize(
                _best_community_candidates(join_edges, labels, total_degree)
            )
            modularity = candidates.agg(F.sum("surplus")).first()[0] / total_degree
            gain = modularity - best_modularity
            if gain > 0:
                best_labels, best_modularity = candidates, modularity
            # The first iterations only pair up artists, so a small gain there does not imply convergence.
            if gain < min_gain and iteration > 3:
                break
            is_active = (
                F.pmod(F.xxhash64("artist", F.lit(str(iteration))), F.lit(100))
                < _ACTIVE_NODE_PERCENT
            )
            labels = candidates.withColumn(
                "label", F.when(is_active, F.col("choice")).otherwise(F.col("label"))
            )
            if iteration == max_passes - 1:
                log.warning(
                    "the scenes were still improving after %d passes", max_passes
                )
    communities = best_labels.groupBy("label").agg(
        F.min("artist").alias("scene"), F.count("*").alias("scene_size")
    )
    return skew_join(best_labels, communities, "label").select(
        "artist", "moves", "scene", "scene_size"
    )


def build_artist_embeddings(
    moves: DataFrame, dimensions: int = 32, passes: int = 4
) -> DataFrame:
    """Build a unit-length embedding per artist, so that artists linked by transitions are close together.

    Embeddings are initialised randomly. Each pass takes a weighted average over neighbours and subtracts the
    global mean, a power iteration that preserves the differences between graph regions and damps the rest.
    ``passes`` sets how many hops similarity propagates and is not a convergence limit: at the fixed point
    all embeddings would be collinear.
    """

    def build_array_expr(template: str) -> Column:
        return F.expr(
            f"array({', '.join(template.format(axis=axis) for axis in range(dimensions))})"
        )

    with _undirected_graph(moves) as (join_edges, artists, total_degree):
        embeddings = _normalize_vectors(
            artists.withColumn(
                "raw", build_array_expr("xxhash64(artist, {axis}) / 1e19")
            )
        )
        for _ in range(passes if total_degree else 0):
            mean = embeddings.select(
                build_array_expr("sum(moves * embedding[{axis}]) / sum(moves)")
            ).first()[0]
            # Subtract slightly less than the full mean so that vectors equal to it do not become zero.
            centred = F.zip_with(
                "raw", F.lit(0.999 * np.array(mean)), lambda value, shift: value - shift
            )
            neighbours = embeddings.selectExpr("artist AS neighbour", "embedding")
            averaged = (
                union_all(
                    join_edges(neighbours),
                    embeddings.withColumn("weight", F.col("moves") * _INERTIA),
                )
                .groupBy("artist", "moves")
                .agg(
                    build_array_expr(
                        "sum(weight * embedding[{axis}]) / sum(weight)"
                    ).alias("raw")
                )
            )
            embeddings = materialize(
                _normalize_vectors(averaged.withColumn("raw", centred))
            )
    return embeddings


def _pagerank_step(join_edges: JoinFn, ranks: DataFrame, damping: float) -> DataFrame:
    """Run one PageRank iteration."""
    return (
        join_edges(ranks.select("artist", "mass"))
        .groupBy("target")
        .agg(
            F.expr(f"1 + {damping}D * sum(share * mass) AS mass"),
            F.expr("max(if(artist = target, mass, NULL)) AS previous"),
            F.expr("bool_or(is_dead_end) AS is_dead_end"),
        )
        .withColumnRenamed("target", "artist")
    )


@contextmanager
def _undirected_graph(moves: DataFrame) -> Iterator[tuple[JoinFn, DataFrame, int]]:
    """Yield a join function for the undirected edges, each artist's weighted degree (``moves``) and the total degree.

    The degree is denormalised onto the edges, which saves one join per iteration.
    """
    endpoints_expr = "stack(2, source, target, target, source) AS (artist, neighbour)"
    symmetric_edges = materialize(moves).selectExpr(endpoints_expr, "moves AS weight")
    artists = materialize(
        symmetric_edges.groupBy("artist").agg(F.sum("weight").alias("moves"))
    )
    edges = symmetric_edges.groupBy("artist", "neighbour").agg(
        F.sum("weight").alias("weight")
    )
    with repeated_join(
        skew_join(edges, artists, "artist"), "neighbour", "artist"
    ) as join_edges:
        yield join_edges, artists, artists.agg(F.sum("moves")).first()[0] or 0


def _best_community_candidates(
    join_edges: JoinFn, labels: DataFrame, total_degree: int
) -> DataFrame:
    """Find each artist's best community (``choice``) and its current modularity contribution (``surplus``).

    ``surplus`` is the artist's edge weight within its current community minus the weight expected by chance.
    """
    community_degrees = labels.groupBy("label").agg(F.sum("moves").alias("scene_moves"))
    members = skew_join(labels, community_degrees, "label").select(
        "artist", "moves", "label", "scene_moves"
    )
    neighbours = members.selectExpr("artist AS neighbour", "label", "scene_moves")
    community_weights = (
        union_all(join_edges(neighbours), members.withColumn("is_own", F.lit(True)))
        .groupBy(*members.columns)
        .agg(
            coalesce_zero(F.sum("weight")).alias("weight"),
            (F.count("is_own") > 0).alias("is_own"),
        )
    )
    is_own = F.col("is_own")
    degree_fraction = F.col("moves") / total_degree
    other_members_degree = F.col("scene_moves") - F.when(
        is_own, F.col("moves")
    ).otherwise(0)
    return community_weights.groupBy("artist", "moves").agg(
        F.max(F.when(is_own, F.col("label"))).alias("label"),
        F.max(
            F.struct(
                F.col("weight") - degree_fraction * other_members_degree,
                is_own,
                "label",
            )
        )["label"].alias("choice"),
        F.max(
            F.when(is_own, F.col("weight") - degree_fraction * F.col("scene_moves"))
        ).alias("surplus"),
    )


def _normalize_vectors(vectors: DataFrame) -> DataFrame:
    with_norm = vectors.withColumn(
        "length", F.expr("sqrt(aggregate(raw, 0D, (total, x) -> total + x * x))")
    )
    unit_vector_expr = "zip_with(raw, array_repeat(length, size(raw)), (x, divisor) -> x / divisor) AS embedding"
    return with_norm.selectExpr("artist", "moves", unit_vector_expr)
