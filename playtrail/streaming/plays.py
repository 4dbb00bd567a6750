"""Streaming jobs over plays. Each takes a streaming DataFrame with the ``plays`` schema.

None of them sets a watermark, so a play that arrives months late still updates its day, chart or session.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from playtrail.defaults import TOP_N, SESSION_GAP_SECONDS, SUMMARY_TOP_N
from playtrail.operators.charts import (
    count_artist_plays,
    explode_subjects,
    rank_artists,
)
from playtrail.operators.groups import union_all
from playtrail.operators.statistics import count_unique
from playtrail.operators.streaks import activity_stats
from playtrail.schemas import LISTENER_KEY
from playtrail.session import materialize
from playtrail.sources.store import Commit, Store, Table
from playtrail.streaming.runner import start_stream
from playtrail.streaming.spans import upsert_spans, define_span_table

LIVE_DAILY_STATS = Table(
    "live_daily_stats",
    "played_at_date DATE, play_count BIGINT, listeners BIGINT, unique_artists BIGINT, unique_songs BIGINT",
    key=("played_at_date",),
)
LIVE_TOP_ARTISTS = Table(
    "live_top_artists",
    "listener_id BIGINT, chart_rank INT, artist STRING, plays BIGINT",
    key=("listener_id", "chart_rank"),
)
LIVE_ARTIST_WINDOWS = Table(
    "live_artist_windows",
    "window_start TIMESTAMP_LTZ, chart_rank INT, artist STRING, plays BIGINT",
    key=("window_start", "chart_rank"),
)
LIVE_STREAKS = Table(
    "live_streaks",
    "listener_id BIGINT, active_days BIGINT, last_active DATE, current_streak BIGINT, longest_streak BIGINT",
    key=LISTENER_KEY,
)
LIVE_SESSIONS = define_span_table("live_sessions")
KEYED_TABLES = (
    LIVE_DAILY_STATS,
    LIVE_TOP_ARTISTS,
    LIVE_ARTIST_WINDOWS,
    LIVE_STREAKS,
    LIVE_SESSIONS,
)


def stream_daily_stats(
    plays: DataFrame, store: Store, every: str | None = None
) -> StreamingQuery:
    """Maintain ``LIVE_DAILY_STATS``: daily play counts and exact distinct counts of listeners, artists and songs.

    The state holds a count per date and entity instead of a set per date, so a hot date is distributed across
    all tasks and a popular entity is partially aggregated before the shuffle. Each batch adds its newly seen
    entities to the stored distinct counts.
    """
    day = "played_at_date"
    # Rows with a null chart and a null listener provide the date's total play count.
    entities = union_all(
        explode_subjects(plays, [day], albums=False),
        plays.select(day, "listener_id"),
        plays.select(day),
    )
    updates = (
        entities.withColumn("batch_time", F.current_timestamp())
        .groupBy(*entities.columns)
        .agg(
            F.count("*").alias("plays"),
            (F.min("batch_time") == F.max("batch_time")).alias("is_new"),
        )
        .selectExpr(
            day,
            "chart",
            "listener_id",
            "plays",
            "is_new",
            "chart IS NULL AND listener_id IS NULL AS is_day",
        )
        .filter("is_new OR is_day")
    )

    def upsert_batch(commit: Commit, batch_df: DataFrame) -> None:
        batch_stats = materialize(
            batch_df.groupBy(day).agg(
                F.max(F.when(F.col("is_day"), F.col("plays"))).alias("play_count"),
                F.count("listener_id").alias("listeners"),
                count_unique("artist"),
                count_unique("song"),
            )
        )
        combined = commit.read(LIVE_DAILY_STATS, batch_stats.select(day)).unionByName(
            batch_stats
        )
        sum_exprs = (
            F.sum(name).alias(name)
            for name in ("listeners", "unique_artists", "unique_songs")
        )
        commit.upsert(
            LIVE_DAILY_STATS,
            combined.groupBy(day).agg(
                F.max("play_count").alias("play_count"), *sum_exprs
            ),
        )

    return start_stream(
        updates, store, LIVE_DAILY_STATS.name, upsert_batch, every, "update"
    )


def stream_top_artists(
    plays: DataFrame, store: Store, n: int = SUMMARY_TOP_N, every: str | None = None
) -> StreamingQuery:
    """Maintain ``LIVE_TOP_ARTISTS``: the top ``n`` artists by play count for each listener."""
    return _stream_chart(plays, store, LIVE_TOP_ARTISTS, "listener_id", n, every)


def stream_artist_windows(
    plays: DataFrame,
    store: Store,
    n: int = TOP_N,
    length: str = "24 hours",
    slide: str = "6 hours",
    every: str | None = None,
) -> StreamingQuery:
    """Maintain ``LIVE_ARTIST_WINDOWS``: the top ``n`` artists by play count in each sliding window."""
    windowed = plays.select(
        F.window("played_at_utc", length, slide)["start"].alias("window_start"),
        "artists",
    )
    return _stream_chart(windowed, store, LIVE_ARTIST_WINDOWS, "window_start", n, every)


def stream_streaks(
    plays: DataFrame, store: Store, as_of: date | None = None, every: str | None = None
) -> StreamingQuery:
    """Maintain ``LIVE_STREAKS``. Each listener's state is a set of active dates, so at most one entry per day.

    Without ``as_of``, a row shows the current streak as of the day it was last updated.
    """

    def upsert_batch(commit: Commit, batch_df: DataFrame) -> None:
        active_dates = batch_df.select(
            "listener_id", F.explode("days").alias("played_at_date")
        )
        commit.upsert(LIVE_STREAKS, activity_stats(active_dates, as_of))

    dates_by_listener = plays.groupBy("listener_id").agg(
        F.collect_set("played_at_date").alias("days")
    )
    return start_stream(
        dates_by_listener, store, LIVE_STREAKS.name, upsert_batch, every, "update"
    )


def stream_sessions(
    plays: DataFrame,
    store: Store,
    gap: int = SESSION_GAP_SECONDS,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain ``LIVE_SESSIONS``: each listener's sessions, including open ones, with the play count in ``events``."""

    def upsert_batch(commit: Commit, batch_df: DataFrame) -> None:
        upsert_spans(commit, LIVE_SESSIONS, batch_df, "played_at_utc", gap)

    return start_stream(
        plays.select("listener_id", "played_at_utc"),
        store,
        LIVE_SESSIONS.name,
        upsert_batch,
        every,
    )


def _stream_chart(
    plays: DataFrame,
    store: Store,
    table: Table,
    group_col: str,
    n: int,
    every: str | None,
) -> StreamingQuery:
    """Count plays per artist in streaming state, and rerank the groups whose counts changed in each batch.

    Counts only increase, so a group's new top ``n`` can be computed from its previous top ``n`` and its updated counts.
    """

    def upsert_batch(commit: Commit, batch_df: DataFrame) -> None:
        batch_top = materialize(rank_artists(batch_df, [group_col], n))
        stored_top = commit.read(
            table, batch_top.filter("chart_rank = 1").select(group_col)
        )
        candidates = (
            stored_top.unionByName(batch_top)
            .groupBy(group_col, "artist")
            .agg(F.max("plays").alias("plays"))
        )
        commit.upsert(table, rank_artists(candidates, [group_col], n))

    return start_stream(
        count_artist_plays(plays, [group_col]),
        store,
        table.name,
        upsert_batch,
        every,
        "update",
    )
