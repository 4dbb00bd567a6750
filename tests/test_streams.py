"""Streaming results match batch results regardless of arrival order, batch boundaries, restarts and replays."""

from functools import partial
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from playtrail import schemas
from playtrail.operators.pages import normalize_plays
from playtrail.operators.snapshots import explode_snapshot_entries
from playtrail.queries import streams
from playtrail.queries.common import AS_OF, load_reference_sql
from playtrail.sources import files, layout
from playtrail.sources.tables import Tables
from playtrail.streaming import pages, plays
from playtrail.streaming.replay import replay_as_stream, running
from tests.builders import (
    make_df,
    item,
    listeners_frame,
    page,
    make_pages_df,
    play,
    utc,
)
from tests.comparison import assert_matches_sql, rows, fetch_sql_rows


class StreamHarness:
    """Writes batches to a landing directory and restarts the streaming query for each one."""

    def __init__(self, spark, base_dir: Path, schema: str, start):
        self.spark = spark
        self.folder = str(base_dir / "landing")
        self.schema = schema
        self.start = start

    def deliver(self, *records):
        make_df(self.schema, records).coalesce(1).write.mode("append").parquet(
            self.folder
        )
        return self.resume()

    def resume(self):
        query = self.start(
            self.spark.readStream.schema(self.schema).parquet(self.folder)
        )
        query.awaitTermination()
        return query


def add_random_order(df, key: str):
    return df.withColumn("turn", F.xxhash64(key))


@pytest.mark.parametrize(
    "job, table, options",
    [
        (plays.stream_daily_stats, plays.LIVE_DAILY_STATS, {}),
        (plays.stream_top_artists, plays.LIVE_TOP_ARTISTS, {}),
        (plays.stream_streaks, plays.LIVE_STREAKS, {"as_of": AS_OF}),
        (plays.stream_sessions, plays.LIVE_SESSIONS, {}),
    ],
)
def test_results_are_independent_of_arrival_order_and_batch_boundaries(
    spark, store, awkward_dir, job, table, options
):
    replay_as_stream(
        add_random_order(Tables(spark, awkward_dir).plays, "play_id"),
        "turn",
        lambda s: job(s, store, **options),
        4,
    )
    assert store.latest().number == 4
    result_df = store.read(table).withColumnRenamed("events", "plays")
    assert_matches_sql(result_df, awkward_dir, load_reference_sql(job.__name__))


def test_out_of_order_pages_correct_outage_alerts(spark, store, awkward_dir):
    pages_df = add_random_order(Tables(spark, awkward_dir).poll_pages, "batch_id")
    replay_as_stream(
        pages_df, "turn", lambda stream: pages.stream_poll_outages(stream, store), 4
    )
    assert_matches_sql(
        store.read(pages.POLL_OUTAGES), awkward_dir, load_reference_sql("poll_outages")
    )


def test_alert_opens_during_outage_and_closes_when_polling_resumes(
    spark, store, tmp_path
):
    harness = StreamHarness(
        spark,
        tmp_path,
        schemas.POLL_PAGES_SCHEMA,
        lambda stream: pages.stream_poll_outages(stream, store),
    )
    harness.deliver(
        page(1, 1, [], "2024-10-26 10:00"), page(2, 2, [], "2024-10-26 10:32")
    )
    assert rows(store.read(pages.POLL_OUTAGES)) == []
    harness.deliver(page(3, 2, [], "2024-10-26 11:00"))
    assert rows(store.read(pages.POLL_OUTAGES)) == [
        (1, utc("2024-10-26 10:00"), None, 3600)
    ]
    harness.deliver(page(4, 1, [], "2024-10-26 11:30"))
    assert rows(store.read(pages.POLL_OUTAGES)) == [
        (1, utc("2024-10-26 10:00"), utc("2024-10-26 11:30"), 5400)
    ]


def test_late_play_merges_two_sessions(spark, store, tmp_path):
    harness = StreamHarness(
        spark,
        tmp_path,
        schemas.PLAYS_SCHEMA,
        lambda stream: plays.stream_sessions(stream, store),
    )
    harness.deliver(play(1, 1, "2024-01-01 10:00"), play(2, 1, "2024-01-01 11:00"))
    assert store.read(plays.LIVE_SESSIONS).count() == 2
    harness.deliver(play(3, 1, "2024-01-01 10:30"))
    assert rows(store.read(plays.LIVE_SESSIONS)) == [
        (1, utc("2024-01-01 10:00"), utc("2024-01-01 11:00"), 3)
    ]


@pytest.mark.parametrize(
    "job, table",
    [(pages.stream_dedup, pages.DISTINCT_PLAYS), (pages.stream_ingest, layout.HISTORY)],
)
@pytest.mark.parametrize("committed", [False, True])
def test_batch_replayed_after_crash_is_written_exactly_once(
    spark, store, tmp_path, monkeypatch, job, table, committed
):
    create_text = files.create_text

    def crash(*args):
        if committed:
            create_text(*args)
        raise RuntimeError("crashed")

    harness = StreamHarness(
        spark,
        tmp_path,
        schemas.POLL_PAGES_SCHEMA,
        lambda stream: job(stream, store, listeners_frame()),
    )
    first = item("2024-01-01T10:00:00Z", "a")
    second = item("2024-01-01T11:00:00Z", "b")
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="crashed"
    ):
        patch.setattr(files, "create_text", crash)
        harness.deliver(page(1, 1, [first]))
    harness.resume()
    harness.deliver(page(2, 1, [second, first]))

    assert rows(store.read(table).select("song_name")) == [("a",), ("b",)]
    if job is pages.stream_ingest:
        assert rows(store.read(layout.COUNTERS)) == [(1, 2)]
        assert store.read(layout.REPORT_BACKUPS).count() == 2


def test_running_stream_applies_timezone_change_to_next_batch_and_publishes_before_shutdown(
    store,
):
    settings = [listeners_frame((1, "UTC", None, None))]
    start = partial(
        pages.stream_ingest,
        store=store,
        listeners=lambda: settings[-1],
        every="0 seconds",
    )
    with running(make_pages_df(), start) as process_batch:
        process_batch(make_pages_df(page(1, 1, [item("2024-01-01T10:00:00Z")])))
        settings.append(listeners_frame((1, "Asia/Tokyo", 7, None)))
        process_batch(make_pages_df(page(2, 1, [item("2024-01-01T11:00:00Z")])))
    assert rows(store.read(layout.PAGE_SETTINGS)) == [
        (1, 1, "UTC", 200, 50),
        (2, 1, "Asia/Tokyo", 7, 50),
    ]
    published_df = explode_snapshot_entries(store.read(layout.SNAPSHOTS)).select(
        "played_at"
    )
    assert rows(published_df) == [
        ("01/01/2024 - 10:00:00",),
        ("01/01/2024 - 20:00:00",),
    ]


def test_bounded_deduplication_evicts_expired_keys_from_state(spark, store, tmp_path):
    start = partial(
        pages.stream_dedup, store=store, listeners=listeners_frame(), horizon="48 hours"
    )
    harness = StreamHarness(spark, tmp_path, schemas.POLL_PAGES_SCHEMA, start)
    old_items = [item(f"2024-01-01T10:0{minute}:00Z") for minute in range(5)]
    harness.deliver(page(1, 1, old_items))
    harness.deliver(page(2, 1, [item("2024-01-09T10:00:00Z"), *old_items]))
    query = harness.deliver(page(3, 1, old_items))
    assert query.lastProgress["stateOperators"][0]["numRowsTotal"] == 1
    assert store.read(pages.DISTINCT_PLAYS).count() == 6


@pytest.mark.parametrize(
    "query, horizon",
    [(streams.stream_dedup, "1000 years"), (streams.stream_dedup_bounded, "48 hours")],
)
def test_deduplication_emits_one_valid_record_per_key(spark, data_dir, query, horizon):
    tables = Tables(spark, data_dir)
    emitted_df = query(spark, data_dir)
    keys = rows(emitted_df.select(*schemas.PLAY_KEY))
    on_time_keys = fetch_sql_rows(
        data_dir,
        f"""
        SELECT listener_id, played_at_local FROM ({load_reference_sql("normalize_plays")})
        QUALIFY coalesce(played_at_utc + INTERVAL '{horizon}'
            > max(played_at_utc) OVER (ORDER BY batch_id RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), true)
        """,
    )
    assert len(keys) == len(set(keys))
    assert set(on_time_keys) <= set(keys)
    assert emitted_df.subtract(
        normalize_plays(tables.poll_pages, tables.listeners).select(*emitted_df.columns)
    ).isEmpty()
