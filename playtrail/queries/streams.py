"""Queries that run each streaming job over a full input table.

Each query replays the table in several batches, stopping and restarting the stream between them, and
returns the stream's output table.
"""

from collections.abc import Callable, Sequence
from datetime import date, datetime, timezone
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from playtrail.operators.settings import DefaultSettings, with_defaults
from playtrail.operators.snapshots import explode_snapshot_entries
from playtrail.plans.steps import validate_settings
from playtrail.queries.common import AS_OF, create_empty_store, create_store_from_tables
from playtrail.schemas import (
    ARRIVAL_ORDER,
    LISTENERS_SCHEMA,
    NAME_COLUMNS,
    PLAY_KEY,
    SONG_KEY,
)
from playtrail.session import new_scratch_path
from playtrail.sources.layout import HISTORY, PAGE_SETTINGS, SNAPSHOTS
from playtrail.sources.store import Store
from playtrail.sources.tables import Tables
from playtrail.streaming import pages, plays
from playtrail.streaming.replay import replay_as_stream, running


def stream_ingest(spark: SparkSession, data_dir: str, as_of: date = AS_OF) -> DataFrame:
    """Ingest pages into the history table as they arrive and return the newly inserted plays."""
    tables = Tables(spark, data_dir)
    store = create_store_from_tables(tables)
    replay_as_stream(
        tables.poll_pages,
        "batch_id",
        lambda stream_df: pages.stream_ingest(
            stream_df, store, tables.listeners, as_of
        ),
    )
    new_plays_df = store.read(HISTORY).filter(F.col("batch_id").isNotNull())
    return new_plays_df.select(
        *PLAY_KEY, "played_at_utc", *NAME_COLUMNS, *ARRIVAL_ORDER
    )


def stream_live_settings(
    spark: SparkSession,
    data_dir: str,
    fallback: DefaultSettings = DefaultSettings(
        "America/New_York", snapshot_size=40, page_size=20
    ),
    configured_at: datetime = datetime(2024, 10, 27, 12, tzinfo=timezone.utc),
) -> DataFrame:
    """Ingest all pages in a single streaming query, applying the listener settings mid-run.

    Pages fetched before ``configured_at`` use only the ``fallback`` settings. Returns each stored play with
    the settings applied to it and a flag for whether it appears in the listener's published snapshot.
    """
    tables = Tables(spark, data_dir)
    store = create_empty_store(spark)
    settings_path = new_scratch_path(spark, "settings")
    tables.listeners.limit(0).write.parquet(settings_path)

    def load_settings() -> DataFrame:
        return with_defaults(
            spark.read.schema(LISTENERS_SCHEMA).parquet(settings_path), fallback
        )

    validate_settings(load_settings())
    pages_df = tables.poll_pages
    is_before_config = F.col("fetched_at") < configured_at
    with running(
        pages_df,
        lambda stream_df: pages.stream_ingest(
            stream_df, store, load_settings, AS_OF, "0 seconds"
        ),
    ) as send_batch:
        send_batch(pages_df.filter(is_before_config))
        tables.listeners.write.mode("append").parquet(settings_path)
        send_batch(pages_df.filter(~is_before_config))

    snapshot_keys_df = explode_snapshot_entries(store.read(SNAPSHOTS)).select(
        *PLAY_KEY, F.lit(True).alias("in_snapshot")
    )
    history_df = store.read(HISTORY).join(
        store.read(PAGE_SETTINGS), ["batch_id", "listener_id"]
    )
    return (
        history_df.join(snapshot_keys_df, list(PLAY_KEY), "left")
        .fillna({"in_snapshot": False})
        .select(
            *PLAY_KEY,
            *ARRIVAL_ORDER,
            "played_at_utc",
            *NAME_COLUMNS,
            "zone_name",
            "snapshot_size",
            "page_size",
            "in_snapshot"
        )
    )


def stream_dedup(
    spark: SparkSession, data_dir: str, horizon: str | None = None
) -> DataFrame:
    """Deduplicate plays across polls. Without a ``horizon``, plays are accepted however late they arrive."""
    tables = Tables(spark, data_dir)
    store = create_empty_store(spark)
    replay_as_stream(
        tables.poll_pages,
        "batch_id",
        lambda stream_df: pages.stream_dedup(
            stream_df, store, tables.listeners, horizon
        ),
    )
    return store.read(pages.DISTINCT_PLAYS)


def stream_dedup_bounded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate polled plays with bounded state, at the cost of dropping plays that arrive two days late."""
    return stream_dedup(spark, data_dir, horizon="48 hours")


def stream_total_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lifetime play count of each listener with new plays in the incoming polls."""
    tables = Tables(spark, data_dir)
    store = create_empty_store(spark)
    static_dfs = (tables.listeners, tables.plays, tables.play_counters)
    replay_as_stream(
        tables.poll_pages,
        "batch_id",
        lambda stream_df: pages.stream_total_plays(stream_df, store, *static_dfs),
    )
    return store.read(pages.LIVE_TOTALS)


def stream_poll_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alerts for missed polls, closing each alert once polling resumes."""
    store = create_empty_store(spark)
    replay_as_stream(
        Tables(spark, data_dir).poll_pages,
        "fetched_at",
        lambda stream_df: pages.stream_poll_outages(stream_df, store),
    )
    return store.read(pages.POLL_OUTAGES)


def stream_daily_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily metrics across all listeners, updating past days for late-arriving plays."""
    columns = ("listener_id", "played_at_date", *SONG_KEY)
    return _replay_plays_to_store(
        spark, data_dir, columns, plays.stream_daily_stats
    ).read(plays.LIVE_DAILY_STATS)


def stream_top_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each listener's top five artists, updated incrementally as plays arrive."""
    columns = ("listener_id", "artists")
    return _replay_plays_to_store(
        spark, data_dir, columns, plays.stream_top_artists
    ).read(plays.LIVE_TOP_ARTISTS)


def stream_artist_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten artists per 24-hour sliding window, with a six-hour slide."""
    columns = ("played_at_utc", "artists")
    return _replay_plays_to_store(
        spark, data_dir, columns, plays.stream_artist_windows
    ).read(plays.LIVE_ARTIST_WINDOWS)


def stream_streaks(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return each listener's streaks, merging adjacent streaks when a late play fills the gap between them."""
    columns = ("listener_id", "played_at_date")
    return _replay_plays_to_store(
        spark, data_dir, columns, partial(plays.stream_streaks, as_of=as_of)
    ).read(plays.LIVE_STREAKS)


def stream_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each listener's sessions, extended and merged as late plays arrive."""
    store = _replay_plays_to_store(
        spark, data_dir, ("listener_id", "played_at_utc"), plays.stream_sessions
    )
    return store.read(plays.LIVE_SESSIONS).withColumnRenamed("events", "plays")


def _replay_plays_to_store(
    spark: SparkSession,
    data_dir: str,
    columns: Sequence[str],
    job: Callable[[DataFrame, Store], StreamingQuery],
) -> Store:
    """Run a streaming job over all plays in arrival order, replaying only the ``columns`` it reads."""
    store = create_empty_store(spark)
    replay_as_stream(
        Tables(spark, data_dir).plays.select("play_id", *columns),
        "play_id",
        lambda stream_df: job(stream_df, store),
    )
    return store
