"""Tests that compare graph and similarity operators with brute-force reference implementations."""

import random
from collections import Counter, defaultdict
from datetime import timedelta
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from playtrail.models import flow
from playtrail.operators import accounts, joins, related
from playtrail.operators.accounts import linked_listeners
from playtrail.operators.components import connected_components
from playtrail.operators.similar import similar_listeners
from playtrail.queries import networks
from playtrail.queries.common import load_reference_sql
from playtrail.session import setting
from playtrail.sources.tables import Tables
from tests.builders import make_df, play, utc, write_tables
from tests.comparison import assert_matches_sql, rows, fetch_sql_rows

TRANSITIONS_SCHEMA = "source STRING, target STRING, moves BIGINT"
TRANSITIONS_SQL = """
    SELECT source, target, count(*) FROM (
        SELECT artists[1] AS target,
            lag(artists[1]) OVER (PARTITION BY listener_id ORDER BY played_at_utc, play_id) AS source
        FROM plays
    ) WHERE source != target GROUP BY ALL
"""


def build_transition_matrix(transitions: list[tuple]) -> tuple[list[str], np.ndarray]:
    artists = sorted(
        {artist for source, target, _ in transitions for artist in (source, target)}
    )
    artist_to_index = {artist: index for index, artist in enumerate(artists)}
    matrix = np.zeros((len(artists), len(artists)))
    for source, target, count in transitions:
        matrix[artist_to_index[source], artist_to_index[target]] = count
    return artists, matrix


def assert_is_pagerank(result: list[tuple], transitions: list[tuple]) -> None:
    artists, matrix = build_transition_matrix(transitions)
    assert [row[:3] for row in result] == list(
        zip(artists, matrix.sum(axis=0), matrix.sum(axis=1))
    )
    if artists:
        matrix[matrix.sum(axis=1) == 0] = 1
        damped_matrix = 0.85 * (matrix / matrix.sum(axis=1, keepdims=True)).T
        expected_ranks = np.linalg.solve(
            np.eye(len(artists)) - damped_matrix,
            np.full(len(artists), 0.15 / len(artists)),
        )
        assert [row[3] for row in result] == pytest.approx(expected_ranks, rel=0.001)


def expected_similar_pairs(data_dir) -> set[tuple]:
    artist_sets = defaultdict(set)
    for listener, artist in fetch_sql_rows(
        data_dir, "SELECT DISTINCT listener_id, unnest(artists) FROM plays"
    ):
        artist_sets[listener].add(artist)
    overlaps = (
        (a, b, len(artist_sets[a] & artist_sets[b]))
        for a, b in combinations(sorted(artist_sets), 2)
    )
    jaccard_pairs = (
        (a, b, shared, shared / (len(artist_sets[a]) + len(artist_sets[b]) - shared))
        for a, b, shared in overlaps
    )
    return {pair for pair in jaccard_pairs if pair[3] >= 0.4}


def test_connected_components_handles_long_chains_and_hubs():
    chain = random.Random(1).sample(range(300), 300)
    edges = [
        *zip(chain, chain[1:]),
        *((2000, leaf) for leaf in range(1000, 1200)),
        (7000, 7000),
        (5, 5),
    ]
    expected = [(node, 0) for node in range(300)] + [
        (node, 1000) for node in [*range(1000, 1200), 2000]
    ]
    assert rows(connected_components(make_df("a INT, b INT", edges))) == expected


def test_artist_influence_matches_exact_pagerank(spark, data_dir):
    assert_is_pagerank(
        rows(networks.artist_influence(spark, data_dir)),
        fetch_sql_rows(data_dir, TRANSITIONS_SQL),
    )


def test_pagerank_handles_dangling_nodes_cycles_and_disconnected_components():
    transitions = [
        ("a", "b", 90),
        ("b", "a", 1),
        ("c", "a", 1),
        ("c", "d", 5),
        ("e", "f", 1),
        ("f", "d", 2),
        ("x", "y", 1),
    ]
    assert_is_pagerank(
        rows(flow.compute_artist_pagerank(make_df(TRANSITIONS_SCHEMA, transitions))),
        transitions,
    )


def test_graph_models_are_unchanged_when_hub_edges_are_salted(monkeypatch):
    spokes = [f"artist {n}" for n in range(12)]
    transitions = [("hub", spoke, n + 1) for n, spoke in enumerate(spokes)] + [
        (spoke, "hub", 2) for spoke in spokes[::2]
    ]
    graph = make_df(TRANSITIONS_SCHEMA, transitions)
    communities = rows(flow.detect_artist_communities(graph, max_passes=2))
    embeddings = rows(flow.build_artist_embeddings(graph, 4, passes=1))

    monkeypatch.setattr(joins, "LANE_ROWS", 3)
    assert_is_pagerank(rows(flow.compute_artist_pagerank(graph)), transitions)
    assert rows(flow.detect_artist_communities(graph, max_passes=2)) == communities
    salted_embeddings = rows(flow.build_artist_embeddings(graph, 4, passes=1))
    assert np.array([row[2] for row in salted_embeddings]) == pytest.approx(
        np.array([row[2] for row in embeddings])
    )


def test_communities_partition_artists_and_meet_modularity_threshold(
    spark, data_dir, sample_dir
):
    artists, matrix = build_transition_matrix(fetch_sql_rows(data_dir, TRANSITIONS_SQL))
    degrees = matrix.sum(axis=0) + matrix.sum(axis=1)
    result = rows(networks.artist_scenes(spark, data_dir))
    labels = [row[2] for row in result]
    expected_communities = [
        (artists[labels.index(label)], labels.count(label)) for label in labels
    ]
    assert result == [
        (artist, degree, *community)
        for artist, degree, community in zip(
            artists, degrees, expected_communities, strict=True
        )
    ]
    if data_dir == sample_dir:
        same_community = np.equal.outer(labels, labels)
        null_model = np.outer(degrees, degrees) / degrees.sum() ** 2
        assert (matrix / matrix.sum() - null_model)[same_community].sum() >= 0.3


def test_embeddings_have_unit_norm_and_are_similar_for_adjacent_artists(
    spark, data_dir, sample_dir
):
    artists, matrix = build_transition_matrix(fetch_sql_rows(data_dir, TRANSITIONS_SQL))
    result = rows(networks.artist_vectors(spark, data_dir))
    assert [row[:2] for row in result] == list(
        zip(artists, matrix.sum(axis=0) + matrix.sum(axis=1))
    )
    embeddings = np.array([row[2] for row in result]).reshape(len(artists), 32)
    assert np.linalg.norm(embeddings, axis=1) == pytest.approx(np.ones(len(artists)))
    if data_dir == sample_dir:
        weights = matrix / matrix.sum()
        baseline_similarity = (weights.sum(axis=1) @ embeddings) @ (
            weights.sum(axis=0) @ embeddings
        )
        assert (
            weights * (embeddings @ embeddings.T)
        ).sum() - baseline_similarity >= 0.3


@pytest.mark.parametrize("block_size, shard_size", [(3, 1000), (12, 1000), (7, 10)])
def test_related_artists_are_independent_of_block_and_shard_size(
    spark, awkward_dir, block_size, shard_size
):
    related_df = related.related_artists(
        Tables(spark, awkward_dir).plays, block_size=block_size, shard_size=shard_size
    )
    assert_matches_sql(related_df, awkward_dir, load_reference_sql("related_artists"))


def test_sharded_tiles_emit_only_top_k_and_skewed_listeners_are_salted(spark):
    listener_artists = spark.range(3 * 320).selectExpr(
        "id % 3 AS listener_id", "string(id DIV 3) AS artist"
    )
    pairs = related.build_block_pairs(
        listener_artists.join(
            related.assign_artist_blocks(
                listener_artists, block_size=16, shard_size=10
            ),
            "artist",
        )
    )
    assert rows(pairs.filter("listener_id = 0").groupBy("lane").count()) == [
        (0, 132),
        (1, 68),
        (2, 10),
    ]
    grouped_overlaps = related.compute_tile_overlaps(pairs, 16, 10).groupBy(
        "artist_id", F.expr("related_id DIV 16")
    )
    tile_stats = grouped_overlaps.agg(
        F.count("*").alias("partners"), F.min("shared_listeners").alias("shared")
    )
    assert rows(tile_stats.groupBy("partners", "shared").count()) == [(10, 3, 320 * 20)]


def test_links_are_found_when_each_shared_event_has_a_different_min_listener_id(
    spark, tmp_path
):
    def make_events(listeners, events):
        return [
            (listener, utc("2024-01-01") + timedelta(minutes=event))
            for listener in listeners
            for event in events
        ]

    pair_with_decoys = make_events([100, 101], range(10)) + [
        row for event in range(10) for row in make_events([event], [event])
    ]
    below_threshold = (
        make_events([102], range(1, 10))
        + make_events([103], range(20, 29))
        + make_events([104], range(20, 40))
    )
    duplicate_accounts = make_events(range(200, 260), range(50, 62)) + make_events(
        [259, 300], range(70, 80)
    )
    popular_event = make_events([*range(400, 500), 100, 200, 104], [99])
    all_events = pair_with_decoys + below_threshold + duplicate_accounts + popular_event
    data_dir = write_tables(
        tmp_path, plays=[play(n, *row) for n, row in enumerate(all_events)]
    )

    linked_df = linked_listeners(Tables(spark, data_dir).plays)
    assert Counter(row[1] for row in rows(linked_df)) == {100: 2, 200: 61}
    assert_matches_sql(linked_df, data_dir, load_reference_sql("linked_listeners"))


def test_candidate_search_deduplicates_listeners_and_salting_preserves_links(
    spark, tmp_path, monkeypatch
):
    decoys = [(event, event) for event in range(20)]
    duplicate_accounts = [
        (listener, event) for listener in range(100, 160) for event in range(12)
    ]
    chained_accounts = [
        (200 + start, event)
        for start in range(2, 10)
        for event in range(start, start + 11)
    ]
    all_events = [
        (listener, utc("2024-01-01") + timedelta(minutes=event))
        for listener, event in decoys + duplicate_accounts + chained_accounts
    ]
    data_dir = write_tables(
        tmp_path, plays=[play(n, *row) for n, row in enumerate(all_events)]
    )
    searched_ids = set()
    original_candidates = accounts._candidates

    def spy_candidates(unresolved_df, min_events):
        searched_ids.update(
            listener for (listener,) in rows(unresolved_df.select("listener_id"))
        )
        return original_candidates(unresolved_df, min_events)

    monkeypatch.setattr(accounts, "_candidates", spy_candidates)
    monkeypatch.setattr(accounts, "LANE_LISTENERS", 2)
    linked_df = linked_listeners(Tables(spark, data_dir).plays)
    assert searched_ids == {100, *range(202, 210)}
    assert Counter(row[1] for row in rows(linked_df)) == {100: 68}
    assert_matches_sql(linked_df, data_dir, load_reference_sql("linked_listeners"))


def test_similar_listeners_have_exact_scores_and_high_recall(spark, data_dir):
    actual = rows(networks.approx_similar_listeners(spark, data_dir))
    expected = expected_similar_pairs(data_dir)
    assert len(actual) == len(set(actual)) >= 0.9 * len(expected)
    assert set(actual) <= expected


def test_similar_listeners_handles_identical_sets_oversized_buckets_and_small_arrow_batches(
    spark, tmp_path
):
    rng = random.Random(3)
    artist_lists = [["Ann"]] * 15 + [
        [f"Artist {n}" for n in rng.sample(range(24), rng.randint(4, 14))]
        for _ in range(80)
    ]
    data_dir = write_tables(
        tmp_path,
        plays=[
            play(n, n, "2024-01-01", artists=artists)
            for n, artists in enumerate(artist_lists)
        ],
    )
    with setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", 5):
        actual = rows(similar_listeners(Tables(spark, data_dir).plays, bucket_limit=2))
    assert actual == rows(similar_listeners(Tables(spark, data_dir).plays))
    assert (
        len(actual) == len(set(actual)) >= 0.95 * len(expected_similar_pairs(data_dir))
    )
    assert set(actual) <= expected_similar_pairs(data_dir)
