"""Test that models return complete results on any input, beat simple baselines, and do not leak held-out plays."""

from collections import defaultdict
from datetime import timedelta

import numpy as np
import pytest

from playtrail.models import outlook
from playtrail.models.segments import segment_listeners
from playtrail.queries import predictions
from playtrail.queries.common import CUTOFF, load_reference_sql
from tests.builders import play, make_plays_df, utc
from tests.comparison import (
    assert_matches_sql,
    assert_same_rows,
    connect_duckdb,
    rows,
    fetch_sql_rows,
)

HEARD_ARTISTS_SQL = f"SELECT DISTINCT listener_id, unnest(artists) AS artist FROM plays WHERE played_at_date <= '{CUTOFF}'"
PLAYS_WITH_AGE_SQL = f"SELECT *, DATE '{CUTOFF}' - played_at_date AS age FROM plays"
RECENCY_RANK_SQL = """
    SELECT *, row_number() OVER (PARTITION BY listener_id ORDER BY played_at_utc DESC, play_id DESC) AS from_last
    FROM plays
"""
TRAINING_SONGS_SQL = (
    f"SELECT song_name, artists FROM ({RECENCY_RANK_SQL}) WHERE from_last > 1"
)


def write_modified_plays(data_dir: str, output_dir, sql: str) -> str:
    """Run `sql` over the input tables, write the result as the plays table, and return the output directory."""
    with connect_duckdb(data_dir) as connection:
        connection.sql(sql).write_parquet(str(output_dir / "plays.parquet"))
    return str(output_dir)


def group_by_listener(result: list[tuple]) -> dict[int, list[tuple]]:
    grouped = defaultdict(list)
    for listener, *rest in result:
        grouped[listener].append(tuple(rest))
    return grouped


def get_heard_artists(data_dir: str) -> dict[int, set[str]]:
    artist_lists = fetch_sql_rows(
        data_dir,
        f"SELECT listener_id, list(artist) FROM ({HEARD_ARTISTS_SQL}) GROUP BY listener_id",
    )
    return {listener: set(artists) for listener, artists in artist_lists}


def test_recommends_up_to_ten_unheard_artists_per_listener(spark, data_dir):
    heard = get_heard_artists(data_dir)
    all_artists = set().union(*heard.values())
    recs = group_by_listener(rows(predictions.recommend_artists(spark, data_dir)))
    assert set(recs) == {
        listener for listener in heard if heard[listener] != all_artists
    }
    for listener, listener_recs in recs.items():
        ranks, artists, scores = zip(*listener_recs)
        unheard = all_artists - heard[listener]
        assert ranks == tuple(range(1, min(10, len(unheard)) + 1))
        assert len(unheard.intersection(artists)) == len(artists)
        assert list(scores) == sorted(scores, reverse=True)


def test_artist_recommendations_beat_popularity_baseline(spark, large_dir):
    held_out = set(fetch_sql_rows(large_dir, HEARD_ARTISTS_SQL.replace("<=", ">")))
    popular = fetch_sql_rows(
        large_dir,
        f"SELECT artist FROM ({HEARD_ARTISTS_SQL}) GROUP BY artist ORDER BY count(*) DESC, artist",
    )
    baseline = {
        (listener, rec)
        for listener, heard in get_heard_artists(large_dir).items()
        for rec in [artist for (artist,) in popular if artist not in heard][:10]
    }
    recs = rows(
        predictions.recommend_artists(spark, large_dir).select("listener_id", "artist")
    )
    assert len(held_out.intersection(recs)) >= 1.3 * len(held_out & baseline)


def test_predicts_ten_known_songs_per_listener_with_history(spark, data_dir):
    training_songs = {
        str(song) for song in fetch_sql_rows(data_dir, TRAINING_SONGS_SQL)
    }
    held_out = group_by_listener(
        fetch_sql_rows(
            data_dir,
            f"""SELECT listener_id, song_name, artists FROM ({RECENCY_RANK_SQL})
            QUALIFY from_last = 1 AND count(*) OVER (PARTITION BY listener_id) > 1""",
        )
    )
    preds = group_by_listener(rows(predictions.predict_next_song(spark, data_dir)))
    assert set(preds) == set(held_out)
    for listener, listener_preds in preds.items():
        assert [pred[0] for pred in listener_preds] == list(range(1, 11))
        assert (
            len(training_songs.intersection(str(pred[1:3]) for pred in listener_preds))
            == 10
        )
        assert all(
            pred[3] == (pred[1:3] in held_out[listener]) for pred in listener_preds
        )


def test_next_song_predictions_beat_popularity_baseline(spark, large_dir):
    [(baseline_hits,)] = fetch_sql_rows(
        large_dir,
        f"""
        SELECT count(*) FROM ({RECENCY_RANK_SQL})
        SEMI JOIN ({TRAINING_SONGS_SQL} GROUP BY ALL ORDER BY count(*) DESC LIMIT 10) USING (song_name, artists)
        WHERE from_last = 1
        """,
    )
    assert (
        predictions.predict_next_song(spark, large_dir).filter("is_hit").count()
        >= 5 * baseline_hits
    )


def test_held_out_songs_do_not_leak_into_predictions(spark, sample_dir, tmp_path):
    mask_sql = "if(from_last = 1, 'Other', song_name) AS song_name, if(from_last = 1, ['Nobody'], artists) AS artists"
    masked_dir = write_modified_plays(
        sample_dir, tmp_path, f"SELECT * REPLACE ({mask_sql}) FROM ({RECENCY_RANK_SQL})"
    )
    expected = rows(predictions.predict_next_song(spark, sample_dir).drop("is_hit"))
    assert (
        rows(predictions.predict_next_song(spark, masked_dir).drop("is_hit"))
        == expected
    )


@pytest.mark.parametrize(
    "query",
    [
        predictions.recommend_artists,
        predictions.predict_lapse,
        predictions.forecast_artist_plays,
    ],
)
def test_plays_after_cutoff_affect_only_labels(spark, sample_dir, tmp_path, query):
    truncated_dir = write_modified_plays(
        sample_dir, tmp_path, f"FROM plays WHERE played_at_date <= '{CUTOFF}'"
    )
    full_df, truncated_df = (
        query(spark, input_dir).drop("lapsed", "actual_plays")
        for input_dir in (sample_dir, truncated_dir)
    )
    assert_same_rows(rows(full_df), rows(truncated_df))


def test_predicts_churn_risk_for_every_recent_listener(spark, data_dir):
    result_df = predictions.predict_lapse(spark, data_dir)
    expected_sql = f"""
        SELECT listener_id, count(DISTINCT age) FILTER (age BETWEEN 0 AND 27) AS active_days,
            min(age) FILTER (age >= 0) AS idle_days, NOT bool_or(age BETWEEN -28 AND -1) AS lapsed
        FROM ({PLAYS_WITH_AGE_SQL}) GROUP BY listener_id HAVING active_days > 0
    """
    assert_matches_sql(
        result_df.filter("lapse_risk BETWEEN 0 AND 1").drop("lapse_risk"),
        data_dir,
        expected_sql,
    )


def test_churn_risk_meets_minimum_auc(spark, large_dir):
    *_, risks, churned = map(
        np.array, zip(*rows(predictions.predict_lapse(spark, large_dir)))
    )
    assert (
        np.sign(np.subtract.outer(risks[churned], risks[~churned])).mean() + 1
    ) / 2 >= 0.7


def test_forecasts_plays_for_every_known_artist(spark, data_dir):
    result_df = predictions.forecast_artist_plays(spark, data_dir)
    expected_sql = f"""
        SELECT artist, count(*) FILTER (age BETWEEN 0 AND 27) AS recent_plays,
            count(*) FILTER (age BETWEEN -28 AND -1) AS actual_plays
        FROM (SELECT age, unnest(artists) AS artist FROM ({PLAYS_WITH_AGE_SQL})) GROUP BY artist HAVING max(age) >= 0
    """
    assert_matches_sql(
        result_df.filter("forecast BETWEEN 0 AND 1e18").drop("forecast"),
        data_dir,
        expected_sql,
    )


def test_forecast_trains_on_earliest_months_with_few_artists():
    # Each training artist has 40 plays in one week, long before the cutoff, and none in the following months.
    bursts = [
        (artist, utc("2023-06-01") + timedelta(days=7 * (artist % 4)))
        for artist in range(11)
    ]
    bursts.append((11, utc("2024-09-26")))
    plays = [
        (artist, start + timedelta(minutes=n))
        for artist, start in bursts
        for n in range(40)
    ]
    history_df = make_plays_df(
        play(n, artist, played_at, artists=[str(artist)])
        for n, (artist, played_at) in enumerate(plays)
    )
    forecast_row = (
        outlook.forecast_artist_plays(history_df, CUTOFF)
        .filter("artist = '11'")
        .first()
    )
    assert forecast_row.recent_plays == 40 and forecast_row.forecast < 2


def test_forecast_beats_naive_four_week_baseline(spark, large_dir):
    errors_df = predictions.forecast_artist_plays(spark, large_dir).selectExpr(
        "sum(abs(forecast - actual_plays))", "sum(abs(recent_plays - actual_plays))"
    )
    model_error, baseline_error = errors_df.first()
    assert model_error < baseline_error


def test_segments_are_consistent_and_reduce_within_cluster_variance(spark, data_dir):
    result = rows(predictions.listener_segments(spark, data_dir))
    hourly_plays = group_by_listener(
        sorted(fetch_sql_rows(data_dir, load_reference_sql("plays_by_hour")))
    )
    counts = np.array(
        [
            [dict(pairs).get(hour, 0) for hour in range(24)]
            for pairs in hourly_plays.values()
        ]
    ).reshape(-1, 24)
    assert [row[:3] for row in result] == list(
        zip(hourly_plays, counts.sum(axis=1), counts.argmax(axis=1))
    )
    if result:
        shares = counts / counts.sum(axis=1, keepdims=True)
        segments = np.array([row[3] for row in result])
        centroids = np.array(
            [shares[segments == segment].mean(axis=0) for segment in segments]
        )
        assert len(set(segments)) <= 5
        assert all(
            result[list(segments).index(segment)][0] == segment for segment in segments
        )
        assert [row[4] for row in result] == pytest.approx(
            ((shares - centroids) ** 2).sum(axis=1)
        )
        assert ((shares - centroids) ** 2).sum() <= 0.75 * (
            (shares - shares.mean(axis=0)) ** 2
        ).sum()


def test_listeners_with_equal_profiles_form_one_segment():
    plays_df = make_plays_df(play(n, n, "2024-01-01 10:00") for n in (1, 2))
    assert rows(segment_listeners(plays_df)) == [(1, 1, 10, 1, 0.0), (2, 1, 10, 1, 0.0)]
