"""Sequence analysis of plays: sessionization, repeat runs, and song and artist transitions."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playtrail.defaults import SESSION_GAP_SECONDS
from playtrail.functions.names import lead_artist
from playtrail.functions.times import gap_exceeds, period_index
from playtrail.operators.charts import SUBJECT_KEY, in_chart, explode_subjects
from playtrail.operators.ranking import top_k
from playtrail.operators.sequences import (
    SLICE_COLUMN,
    slice_by_time,
    slice_with_lookback,
    with_previous,
    slice_window,
)
from playtrail.operators.statistics import count_unique
from playtrail.schemas import LISTENER_KEY, SONG_KEY, TIME_ORDER

NEXT_SONG_KEY = ("next_song_name", "next_artists")


def listening_sessions(plays: DataFrame, gap: int = SESSION_GAP_SECONDS) -> DataFrame:
    """Return each listener's sessions, numbered chronologically. More than ``gap`` seconds of inactivity ends one.

    A shared account may never be inactive, so a session is not assumed to fit in one task.
    """
    session_key = ["listener_id", "session_no"]
    bucketed = plays.withColumn("cell", period_index(F.col("played_at_utc"), gap))
    bucket_sessions = _assign_session_numbers(
        _spans_per_time_bucket(bucketed, "played_at_utc"), gap
    ).select("listener_id", "cell", "session_no")
    return (
        explode_subjects(
            bucketed.join(bucket_sessions, ["listener_id", "cell"]),
            [*session_key, "played_at_utc"],
            albums=False,
        )
        .groupBy(*session_key, *SUBJECT_KEY)
        .agg(
            F.min("played_at_utc").alias("first"),
            F.max("played_at_utc").alias("last"),
            F.count("*").alias("plays"),
        )
        .groupBy(*session_key)
        .agg(
            F.min("first").alias("started_at"),
            F.max("last").alias("ended_at"),
            F.sum(in_chart("song")).alias("plays"),
            count_unique("song"),
            count_unique("artist"),
        )
    )


def session_spans(
    events: DataFrame,
    timestamp_column: str,
    gap: int,
    existing_spans: DataFrame | None = None,
) -> DataFrame:
    """Sessionize each listener's events with a ``gap``-second timeout and merge them with ``existing_spans``."""
    spans = _spans_per_time_bucket(
        events.withColumn("cell", period_index(F.col(timestamp_column), gap)),
        timestamp_column,
    ).drop("cell")
    return (
        _assign_session_numbers(
            spans if existing_spans is None else spans.unionByName(existing_spans), gap
        )
        .groupBy("listener_id", "session_no")
        .agg(
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            F.sum("events").alias("events"),
        )
        .drop("session_no")
    )


def repeat_runs(plays: DataFrame) -> DataFrame:
    """Return every run of two or more consecutive plays of the same song, regardless of time gaps.

    Runs are detected per week. Only those at a week boundary share a per-listener window, where they are merged.
    """
    window = Window.partitionBy("listener_id", "inner_week").orderBy(
        "started_at", "first_play_id"
    )
    continues_run = F.col("opens_week") & F.col("song").eqNullSafe(
        F.lag("song").over(window)
    )
    return (
        _weekly_runs(plays)
        .withColumn("run_no", F.count_if(~continues_run).over(window))
        .groupBy("listener_id", "inner_week", "run_no", "song")
        .agg(
            F.min(F.struct("started_at", "first_play_id")).alias("first"),
            F.sum("plays").alias("plays"),
            F.max("ended_at").alias("ended_at"),
        )
        .filter(F.col("plays") > 1)
        .select(
            "first.first_play_id",
            "listener_id",
            "song.*",
            "plays",
            "first.started_at",
            "ended_at",
        )
    )


def count_song_transitions(
    plays: DataFrame, gap: int = SESSION_GAP_SECONDS
) -> DataFrame:
    """Count the transitions from each song to each different song within ``gap`` seconds, as ``moves``."""
    window = slice_window(LISTENER_KEY, TIME_ORDER)
    transitions = slice_with_lookback(plays, gap).select(
        "is_lookback",
        gap_exceeds(
            F.lag("played_at_utc").over(window), F.col("played_at_utc"), gap
        ).alias("after_pause"),
        *(F.lag(name).over(window).alias(name) for name in SONG_KEY),
        *(
            F.col(name).alias(next_name)
            for name, next_name in zip(SONG_KEY, NEXT_SONG_KEY)
        ),
    )
    return (
        transitions.filter(
            "NOT is_lookback AND NOT after_pause AND (song_name != next_song_name OR artists != next_artists)"
        )
        .groupBy(*SONG_KEY, *NEXT_SONG_KEY)
        .agg(F.count("*").alias("moves"))
    )


def song_transitions(
    plays: DataFrame, n: int = 5, gap: int = SESSION_GAP_SECONDS
) -> DataFrame:
    """Return each song's top ``n`` next songs within a session, with their share of its outgoing transitions."""
    transition_counts = count_song_transitions(plays, gap)
    totals = transition_counts.groupBy(*SONG_KEY).agg(F.sum("moves").alias("all_moves"))
    return (
        top_k(
            transition_counts,
            SONG_KEY,
            [F.desc("moves"), *NEXT_SONG_KEY],
            n,
            rank="next_rank",
        )
        .join(totals, list(SONG_KEY))
        .select(
            *SONG_KEY,
            "next_rank",
            *NEXT_SONG_KEY,
            "moves",
            (F.col("moves") / F.col("all_moves")).alias("move_share"),
        )
    )


def count_artist_transitions(plays: DataFrame) -> DataFrame:
    """Count the transitions from lead artist ``source`` to a different lead artist ``target`` in consecutive plays."""
    lead_artists = plays.select(
        "listener_id", *TIME_ORDER, lead_artist(F.col("artists")).alias("target")
    )
    transitions = with_previous(
        slice_by_time(lead_artists), LISTENER_KEY, TIME_ORDER, "target", "source"
    )
    return (
        transitions.filter("source != target")
        .groupBy("source", "target")
        .agg(F.count("*").alias("moves"))
    )


def _spans_per_time_bucket(bucketed: DataFrame, timestamp_column: str) -> DataFrame:
    """Aggregate events into one span per time bucket. A bucket is as wide as the gap, so it cannot span two sessions.

    The output size per listener is bounded by the time range, regardless of event volume.
    """
    return bucketed.groupBy("listener_id", "cell").agg(
        F.min(timestamp_column).alias("started_at"),
        F.max(timestamp_column).alias("ended_at"),
        F.count("*").alias("events"),
    )


def _assign_session_numbers(spans: DataFrame, gap: int) -> DataFrame:
    window = Window.partitionBy("listener_id").orderBy("started_at")
    previous_end = F.max("ended_at").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_session = gap_exceeds(previous_end, F.col("started_at"), gap)
    return spans.withColumn("session_no", F.count_if(is_new_session).over(window) + 1)


def _weekly_runs(plays: DataFrame) -> DataFrame:
    """Return the repeat runs per listener and week, plus each week's first and last run even if it is a single play."""
    week_window = slice_window(LISTENER_KEY, TIME_ORDER)
    song = F.col("song")
    run_boundaries = (
        slice_by_time(
            plays.select("listener_id", *TIME_ORDER, F.struct(*SONG_KEY).alias("song"))
        )
        .withColumns(
            {
                "place": F.row_number().over(week_window),
                "starts": ~song.eqNullSafe(F.lag(song).over(week_window)),
                "ends": ~song.eqNullSafe(F.lead(song).over(week_window)),
                "closes_week": F.lead("play_id").over(week_window).isNull(),
            }
        )
        .filter("starts != ends OR place = 1 OR closes_week")
    )
    current_play = F.struct("place", *TIME_ORDER)
    is_first_run = F.col("first.place") == 1
    return (
        run_boundaries.withColumn(
            "first",
            F.when(F.col("starts"), current_play).otherwise(
                F.lag(current_play).over(week_window)
            ),
        )
        .filter("ends")
        .select(
            "listener_id",
            "song",
            is_first_run.alias("opens_week"),
            F.when(~is_first_run & ~F.col("closes_week"), F.col(SLICE_COLUMN)).alias(
                "inner_week"
            ),
            F.col("first.play_id").alias("first_play_id"),
            F.col("first.played_at_utc").alias("started_at"),
            F.col("played_at_utc").alias("ended_at"),
            (F.col("place") - F.col("first.place") + 1).alias("plays"),
        )
    )
