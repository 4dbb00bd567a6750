"""Streaming jobs over poll pages. Each takes a streaming DataFrame with the ``poll_pages`` schema."""

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from playtrail.defaults import POLL_DELAY_SECONDS, POLL_INTERVAL_SECONDS
from playtrail.functions.numbers import coalesce_zero
from playtrail.functions.times import gap_exceeds, seconds_between
from playtrail.operators.counters import with_total_plays
from playtrail.operators.groups import union_all
from playtrail.operators.history import candidate_history_keys
from playtrail.operators.joins import lookup_join
from playtrail.operators.pages import normalize_plays, parse_pages
from playtrail.operators.settings import with_settings
from playtrail.plans.folders import ingest_page_files, write_documents
from playtrail.plans.publish import refresh_changed
from playtrail.plans.sync import ingest
from playtrail.schemas import LISTENER_KEY, NAME_COLUMNS, PLAY_KEY
from playtrail.session import run_concurrently, materialize
from playtrail.sources import files
from playtrail.sources.landing import read_file_stream
from playtrail.sources.layout import PAGE_SETTINGS
from playtrail.sources.listing import list_in_tasks, listing_from_scan
from playtrail.sources.store import Commit, Store, Table
from playtrail.sources.task_files import can_open
from playtrail.streaming.runner import get_batch_files, start_polling, start_stream
from playtrail.streaming.spans import upsert_spans, define_span_table

DISTINCT_PLAYS = Table(
    "distinct_plays",
    """
    listener_id BIGINT, played_at_local TIMESTAMP_NTZ, played_at_utc TIMESTAMP_LTZ,
    song_name STRING, artists ARRAY<STRING>, album STRING
    """,
)
LIVE_TOTALS = Table(
    "live_totals",
    "listener_id BIGINT, new_plays BIGINT, total_plays BIGINT",
    key=LISTENER_KEY,
)
HEALTHY_POLLING = define_span_table("healthy_polling")
POLL_OUTAGES = Table(
    "poll_outages",
    "listener_id BIGINT, last_ok_at TIMESTAMP_LTZ, next_ok_at TIMESTAMP_LTZ, silent_seconds BIGINT",
    key=("listener_id", "last_ok_at"),
)
LAST_SUCCESSES = Table("last_successes", "listener_id BIGINT, last_ok_at TIMESTAMP_LTZ")
KEYED_TABLES = (LIVE_TOTALS, HEALTHY_POLLING, POLL_OUTAGES)
TABLES = (DISTINCT_PLAYS, LAST_SUCCESSES, *KEYED_TABLES)
_LATEST_POLL_KEY = "latest_poll_micros"


def stream_ingest(
    pages: DataFrame,
    store: Store,
    listeners: DataFrame | Callable[[], DataFrame],
    as_of: date | None = None,
    every: str | None = None,
) -> StreamingQuery:
    """Sync each micro-batch of pages into the store. The history is the only state, so late plays are never dropped.

    If ``listeners`` is a callable, it is called in each batch to reload the settings. A batch stores and
    publishes its plays in the same commit, so a stopped stream leaves nothing unpublished.
    """

    def sync_batch(commit: Commit, batch_df: DataFrame) -> None:
        _sync_batch(
            commit, batch_df, listeners() if callable(listeners) else listeners, as_of
        )

    return start_stream(pages, store, "ingest", sync_batch, every)


def stream_folders(
    store: Store,
    landing_dir: str,
    output_dir: str | None,
    listeners: Callable[[], DataFrame],
    as_of: date | None = None,
    every: str | None = None,
) -> StreamingQuery:
    """Like ``stream_ingest``, but read page files from ``landing_dir`` and write documents to ``output_dir``.

    Each batch lists the whole directory once, so late pages are never missed. Empty files are quarantined,
    unexpected files are reported, and already ingested files are skipped. A poller must write to a hidden
    file name until the file is complete.

    Listing files and comparing them with those already ingested is distributed across tasks. Spark's file source
    collects every file name on the driver, so it is only a fallback for directories that tasks cannot open.
    """
    spark = store.spark
    qualified_dir = files.qualify_path(store.spark, landing_dir)

    def sync_new_files(commit: Commit) -> None:
        pages = ingest_page_files(commit, list_in_tasks(spark, qualified_dir))
        if not pages.isEmpty():
            _sync_batch(commit, pages, listeners(), as_of)

    def sync_batch(commit: Commit, batch_df: DataFrame) -> None:
        listing = listing_from_scan(
            materialize(batch_df), get_batch_files(store, "landing")
        )
        _sync_batch(commit, ingest_page_files(commit, listing), listeners(), as_of)

    def write_output() -> None:
        if output_dir:
            write_documents(store, output_dir)

    if can_open(spark, qualified_dir) and files.exists(spark, qualified_dir):
        return start_polling(
            store, "landing_polls", sync_new_files, every, then=write_output
        )
    return start_stream(
        read_file_stream(spark, landing_dir),
        store,
        "landing",
        sync_batch,
        every,
        then=write_output,
    )


def _sync_batch(
    commit: Commit, pages: DataFrame, listeners: DataFrame, as_of: date | None
) -> None:
    # All steps of a batch must see the same settings, even if the table is replaced mid-batch.
    listeners = materialize(listeners)
    _, new_pages = ingest(commit, pages, listeners, digest=True)
    polls = new_pages.select("batch_id", "listener_id").distinct()
    page_settings = with_settings(
        polls, listeners, "zone_name", "snapshot_size", "page_size"
    )
    run_concurrently(
        commit.spark,
        lambda: commit.append(PAGE_SETTINGS, page_settings),
        lambda: refresh_changed(commit, listeners, as_of),
    )


def distinct_plays(
    pages: DataFrame, listeners: DataFrame, horizon: str | None = None
) -> DataFrame:
    """Return a deduplicated stream of valid plays, emitting each key in the first batch that contains it.

    By default every key stays in state. A ``horizon`` such as ``"48 hours"`` sets a watermark that bounds
    the state: keys are evicted, and late plays dropped, once they are that far behind the latest play.
    """
    plays = normalize_plays(pages, listeners).select(
        *PLAY_KEY, "played_at_utc", *NAME_COLUMNS
    )
    if horizon is None:
        return plays.dropDuplicates(list(PLAY_KEY))
    return plays.withWatermark("played_at_utc", horizon).dropDuplicatesWithinWatermark(
        list(PLAY_KEY)
    )


def stream_dedup(
    pages: DataFrame,
    store: Store,
    listeners: DataFrame,
    horizon: str | None = None,
    every: str | None = None,
) -> StreamingQuery:
    """Append the output of ``distinct_plays`` to ``DISTINCT_PLAYS``."""
    plays = distinct_plays(pages, listeners, horizon)
    return start_stream(
        plays,
        store,
        "dedup",
        lambda commit, batch_df: commit.append(DISTINCT_PLAYS, batch_df),
        every,
    )


def stream_total_plays(
    pages: DataFrame,
    store: Store,
    listeners: DataFrame,
    history: DataFrame,
    counters: DataFrame,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain ``LIVE_TOTALS``: the initial ``counters`` plus the polled plays not already in ``history``."""

    def upsert_totals(commit: Commit, batch_df: DataFrame) -> None:
        keys = materialize(batch_df)
        new_keys = keys.join(
            candidate_history_keys(history, keys), list(PLAY_KEY), "left_anti"
        )
        deltas = materialize(new_keys.groupBy("listener_id").count())
        counts = deltas.join(
            commit.read(LIVE_TOTALS, deltas.select("listener_id")),
            "listener_id",
            "left",
        ).select(
            "listener_id",
            (coalesce_zero("new_plays") + F.col("count")).alias("new_plays"),
        )
        commit.upsert(LIVE_TOTALS, with_total_plays(counts, counters))

    return start_stream(
        distinct_plays(pages, listeners).select(*PLAY_KEY),
        store,
        "total_plays",
        upsert_totals,
        every,
    )


def stream_poll_outages(
    pages: DataFrame,
    store: Store,
    max_gap: int = POLL_INTERVAL_SECONDS + POLL_DELAY_SECONDS,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain ``POLL_OUTAGES``: one alert per gap of more than ``max_gap`` seconds after a successful poll.

    The current time is the latest ``fetched_at`` across all pages, so an alert can open for a listener with no
    new pages. The next successful poll closes it, and a late-arriving page shortens or retracts it.
    """

    def upsert_outages(commit: Commit, batch_df: DataFrame) -> None:
        polls = materialize(batch_df)
        earliest, latest = polls.agg(
            F.unix_micros(F.min("fetched_at")), F.unix_micros(F.max("fetched_at"))
        ).first()
        if latest is None:
            return
        commit.marks[_LATEST_POLL_KEY] = max(
            latest, commit.marks.get(_LATEST_POLL_KEY, latest)
        )
        affected_ids = upsert_spans(
            commit, HEALTHY_POLLING, polls.filter("succeeded"), "fetched_at", max_gap
        )
        # Recompute gaps only for listeners in this batch. For the others, the open gap just gets longer.
        open_gaps = lookup_join(
            commit.read(LAST_SUCCESSES), affected_ids, "listener_id", "left_anti"
        )
        gaps = materialize(
            union_all(
                _compute_poll_gaps(commit.read(HEALTHY_POLLING, affected_ids)),
                open_gaps,
            )
        )
        commit.replace(LAST_SUCCESSES, gaps.filter(F.col("next_ok_at").isNull()))
        may_change = F.col("next_ok_at").isNull() | (
            F.unix_micros("next_ok_at") >= earliest
        )
        outages = _detect_outages(
            gaps.filter(may_change), commit.marks[_LATEST_POLL_KEY], max_gap
        )
        commit.upsert(
            POLL_OUTAGES,
            outages,
            removed=commit.read(POLL_OUTAGES, affected_ids).filter(may_change),
        )

    poll_results = parse_pages(pages).selectExpr(
        "listener_id", "fetched_at", "page.items IS NOT NULL AS succeeded"
    )
    return start_stream(poll_results, store, "outages", upsert_outages, every)


def _compute_poll_gaps(healthy_spans: DataFrame) -> DataFrame:
    """Return the gap after each span of healthy polling. ``next_ok_at`` is null after a listener's last span."""
    next_start = F.lead("started_at").over(
        Window.partitionBy("listener_id").orderBy("started_at")
    )
    return healthy_spans.select(
        "listener_id",
        F.col("ended_at").alias("last_ok_at"),
        next_start.alias("next_ok_at"),
    )


def _detect_outages(gaps: DataFrame, now_micros: int, max_gap: int) -> DataFrame:
    """Return the gaps longer than ``max_gap`` seconds. Open gaps are measured up to ``now_micros``."""
    start = F.col("last_ok_at")
    end = F.coalesce("next_ok_at", F.timestamp_micros(F.lit(now_micros)))
    return gaps.filter(gap_exceeds(start, end, max_gap)).withColumn(
        "silent_seconds", seconds_between(start, end)
    )
