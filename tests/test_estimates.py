"""Tests that approximate aggregates stay within their documented error bounds."""

import math
from itertools import combinations

import pytest

from playtrail.queries import estimates
from playtrail.queries.common import load_reference_sql
from tests.comparison import rows, fetch_sql_rows


@pytest.fixture(params=["awkward", "large", "empty"])
def data_dir(request) -> str:
    """Use the large dataset instead of the sample so that the sketches exceed their capacity."""
    return request.getfixturevalue(f"{request.param}_dir")


def test_distinct_counts_are_within_five_percent(spark, data_dir):
    exact_rows = fetch_sql_rows(
        data_dir,
        """
        SELECT period, count(*), count(DISTINCT listener_id), list_unique(flatten(list(artists))),
            count(DISTINCT album), count(DISTINCT (song_name, artists))
        FROM plays, unnest([strftime(played_at_date, '%Y-%m'), strftime(played_at_date, '%Y'), 'all']) AS t(period)
        GROUP BY period ORDER BY period
        """,
    )
    for estimate, expected in zip(
        rows(estimates.approx_unique_rollup(spark, data_dir)), exact_rows, strict=True
    ):
        assert estimate[:2] == expected[:2]
        assert estimate[2:] == pytest.approx(expected[2:], rel=0.05)


def test_heavy_hitters_include_all_frequent_songs_and_exclude_rare_ones(
    spark, data_dir
):
    songs = fetch_sql_rows(
        data_dir, "SELECT song_name, artists, count(*) FROM plays GROUP BY ALL"
    )
    exact_counts = {
        (title, *artists): play_count for title, artists, play_count in songs
    }
    total_plays = sum(exact_counts.values())
    result = rows(estimates.approx_heavy_songs(spark, data_dir))
    approx_counts = {
        (title, *artists): play_count for title, artists, play_count, _ in result
    }

    assert [row[3] for row in result] == [total_plays] * len(approx_counts)
    assert {
        song
        for song, play_count in exact_counts.items()
        if play_count >= total_plays / 1000
    } <= set(approx_counts)
    for song, play_count in approx_counts.items():
        assert exact_counts[song] >= total_plays / 2000
        assert abs(play_count - exact_counts[song]) <= math.ceil(total_plays / 2000)


def test_daily_quantiles_are_within_rank_error_bound(spark, data_dir):
    exact_rows = fetch_sql_rows(
        data_dir,
        f"""
        SELECT date_trunc('month', played_at_date)::DATE, list(plays ORDER BY plays)
        FROM ({load_reference_sql("active_days")}) GROUP BY ALL ORDER BY ALL
        """,
    )
    for estimate, (month, counts) in zip(
        rows(estimates.approx_daily_quantiles(spark, data_dir)), exact_rows, strict=True
    ):
        assert (*estimate[:2], estimate[5]) == (month, len(counts), counts[-1])
        for quantile, value in zip((0.5, 0.9, 0.99), estimate[2:5]):
            rank_errors = [
                abs(rank - quantile * len(counts))
                for rank, count in enumerate(counts, 1)
                if count == value
            ]
            assert min(rank_errors) <= 0.005 * len(counts) + 1


def test_audience_overlap_error_is_within_five_percent_of_union_size(spark, data_dir):
    audiences = fetch_sql_rows(
        data_dir,
        f"""
        SELECT artist, list(listener_id) FROM ({load_reference_sql("listener_artists")})
        SEMI JOIN ({load_reference_sql("top_artists")}) USING (artist) GROUP BY ALL ORDER BY ALL
        """,
    )
    result = rows(estimates.approx_audience_overlap(spark, data_dir))
    for estimate, ((artist_a, listeners_a), (artist_b, listeners_b)) in zip(
        result, combinations(audiences, 2), strict=True
    ):
        union_size = len({*listeners_a, *listeners_b})
        intersection_size = len(set(listeners_a) & set(listeners_b))
        assert estimate[:2] == (artist_a, artist_b)
        assert estimate[2:] == pytest.approx(
            (union_size, intersection_size), abs=0.05 * union_size
        )
