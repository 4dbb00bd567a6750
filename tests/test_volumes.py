"""Full-table jobs minimize shuffle volume, especially for the song, artist and album name columns."""

from datetime import date, timedelta
from hashlib import sha512

import pytest
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from playtrail.operators import accounts, history, joins, selection
from playtrail.plans import digests, publish, sync
from playtrail.queries.common import create_store_from_tables
from playtrail.sources import landing, layout
from playtrail.sources.partitions import ROWS_PER_BUCKET_CONF
from playtrail.sources.store import Store, Table
from playtrail.sources.tables import Tables
from tests.builders import (
    make_df,
    item,
    write_page_file,
    listeners_frame,
    page,
    make_pages_df,
    play,
    make_plays_df,
    utc,
    write_tables,
)
from tests.comparison import rows
from tests.metering import metered

AS_OF = date(2024, 10, 27)
LISTENERS, PLAYS, SONGS = 40, 8000, 199
NAME_BYTES = 512
TOTAL_NAME_BYTES = 3 * NAME_BYTES * PLAYS


def name(*seed) -> str:
    """Generate a long synthetic name that compresses poorly."""
    return "".join(
        sha512(repr((seed, part)).encode()).hexdigest()
        for part in range(NAME_BYTES // 128)
    )


def names(song_id: int) -> tuple:
    return name("song", song_id), [name("artist", song_id)], name("album", song_id)


@pytest.fixture
def session(spark) -> SparkSession:
    """Return a session configured to split even small tables into multiple buckets."""
    new_session = spark.newSession()
    new_session.conf.set(ROWS_PER_BUCKET_CONF, 1000)
    return new_session


@pytest.fixture
def tables(session, tmp_path) -> Tables:
    """Build input tables where all listeners have a snapshot size of 20 and play the same songs at different times."""
    start = utc("2024-01-01")
    plays = [
        play(n, n % LISTENERS, start + timedelta(minutes=n), *names(n % SONGS))
        for n in range(PLAYS)
    ]
    listeners = [(n, "UTC", 20, None) for n in range(LISTENERS)]
    return Tables(
        session, write_tables(tmp_path / "tables", plays=plays, listeners=listeners)
    )


def test_purge_rewrites_buckets_without_shuffling_them(session, tmp_path):
    notes = Table(
        "notes", "listener_id BIGINT, topic BIGINT", key=("listener_id", "topic")
    )
    notes_df = session.range(PLAYS).selectExpr(
        f"id % {LISTENERS} AS listener_id", "id AS topic"
    )
    with Store(session, str(tmp_path)).commit() as commit:
        commit.upsert(notes, notes_df)
        with metered(session) as metrics:
            commit.purge(notes, make_df("listener_id BIGINT", [(7,)]))
    assert rows(commit.read(notes)) == rows(notes_df.filter("listener_id != 7"))
    assert rows(
        commit.read(notes, make_df("listener_id BIGINT", [(7,), (8,)]))
    ) == rows(notes_df.filter("listener_id = 8"))
    assert metrics.rows_shuffled < PLAYS / 20


def test_publish_and_digest_update_stay_within_shuffle_budget(tables):
    with create_store_from_tables(tables).commit() as commit, metered(
        tables.spark
    ) as metrics:
        publish.publish(commit, tables.listeners, AS_OF)
        digests.update_digests(commit, tables.listeners)
    assert metrics.bytes_shuffled < 1.75 * TOTAL_NAME_BYTES


def test_digests_are_independent_of_bucket_size(session, tmp_path, monkeypatch):
    monkeypatch.setattr(joins, "LANE_ROWS", 100)
    artist_lists = [[], ["Ann"], ["Ann", "Ann"], ["Bo", "Ann"], ["Ann", None]]
    start = utc("2024-01-01")
    plays = [
        play(
            n,
            n % 2 * (n % 14),
            start + timedelta(hours=n),
            f"Song {n % 11}",
            artist_lists[n % 5],
            f"Album {n % 3}",
        )
        for n in range(600)
    ]
    listeners = [
        (1, None, 1, None),
        (3, None, 43, None),
        (5, None, 42, None),
        (7, None, 5000, None),
    ]
    tables = Tables(session, write_tables(tmp_path, plays=plays, listeners=listeners))

    def compute_digests(rows_per_bucket: int) -> list[list[tuple]]:
        session.conf.set(ROWS_PER_BUCKET_CONF, rows_per_bucket)
        with create_store_from_tables(tables).commit() as commit:
            digests.update_digests(commit, tables.listeners)
        metrics_df = commit.read(layout.LISTENER_METRICS).withColumn(
            "days", F.sort_array("days")
        )
        tails_df = commit.read(
            layout.SNAPSHOT_TAILS, tables.plays.select("listener_id")
        )
        return [
            rows(df)
            for df in (metrics_df, tails_df, commit.read(layout.SUBJECT_TOTALS))
        ]

    assert compute_digests(50) == compute_digests(10_000)


def test_pages_in_single_file_directories_are_not_shuffled(spark, tmp_path):
    for batch_id in range(40):
        write_page_file(
            tmp_path,
            1,
            batch_id,
            *(
                item("2024-01-01T10:00:00Z", *names(20 * batch_id + n))
                for n in range(20)
            ),
        )
    with metered(spark) as metrics:
        assert landing.read_page_files(spark, str(tmp_path)).count() == 40
    assert metrics.bytes_shuffled < 800 * NAME_BYTES / 4


def test_large_batch_filters_out_existing_plays_before_shuffling_name_columns(
    spark, monkeypatch
):
    monkeypatch.setattr(joins, "LANE_ROWS", 100)
    start = utc("2024-01-01")
    plays = [
        play(n, n % 7, start + timedelta(minutes=n), *names(n)) for n in range(800)
    ]
    duplicates = [play(800, 0, start), play(801, None, start), play(802, None, start)]
    with metered(spark) as metrics:
        new_plays = history.new_plays(
            make_plays_df(plays + duplicates), make_plays_df(plays[10:]), ["play_id"]
        ).toArrow()
    assert sorted(new_plays["play_id"].to_pylist()) == [*range(10), 801]
    assert metrics.bytes_shuffled < 800 * NAME_BYTES / 2


def test_superseded_snapshot_plays_are_dropped_without_a_shuffle(tables, monkeypatch):
    monkeypatch.setattr(selection, "FILTER_IDS", 0)
    store = create_store_from_tables(tables)
    removed_ids_df = make_df("listener_id BIGINT", [(0,), (1,)])
    for size, listener_filter in [(1, "true"), (2, "listener_id % 2 = 0")]:
        tails_df = tables.plays.filter(listener_filter).withColumns(
            {"recency": F.lit(1), "snapshot_size": F.lit(size)}
        )
        with store.commit() as commit:
            commit.upsert(
                layout.SNAPSHOT_TAILS, tails_df, removed=removed_ids_df, size=PLAYS
            )
    columns = ("listener_id", "play_id", "snapshot_size")
    listener_ids_df = tables.listeners.select("listener_id")
    with metered(tables.spark) as metrics:
        actual = rows(
            commit.read(layout.SNAPSHOT_TAILS, listener_ids_df).select(*columns)
        )
    expected_df = tables.plays.filter("listener_id != 1").withColumn(
        "snapshot_size", F.expr("2 - listener_id % 2")
    )
    assert (
        actual == rows(expected_df.select(*columns))
        and metrics.rows_shuffled < PLAYS / 20
    )


def test_rendering_snapshots_shuffles_their_plays_once(tables):
    empty_listeners_df = tables.listeners.limit(0)
    with create_store_from_tables(tables).commit() as commit:
        digests.update_digests(commit, empty_listeners_df)
        publish.mark_outdated(commit, tables.plays)
        with metered(tables.spark) as metrics:
            publish.refresh_changed(commit, empty_listeners_df, AS_OF)
    assert (
        commit.read(layout.SNAPSHOTS).count() == LISTENERS
        and metrics.bytes_shuffled < 1.2 * TOTAL_NAME_BYTES
    )


def test_only_duplicate_pages_are_shuffled(spark, store):
    pages = [
        page(batch_id, 1, [item("never", *names(20 * batch_id + n)) for n in range(20)])
        for batch_id in range(40)
    ]
    with metered(spark) as metrics:
        quarantined_df = sync.reject_items(
            store, make_pages_df(*pages, pages[3], pages[3]), listeners_frame()
        )
    assert (
        quarantined_df.count() == 800 and metrics.bytes_shuffled < 800 * NAME_BYTES / 2
    )


def test_history_is_not_shuffled_when_shared_events_exceed_broadcast_threshold(
    tables, monkeypatch
):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", 10)
    monkeypatch.setattr(selection, "FILTER_IDS", 10)
    tables.spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    duplicate_account_df = tables.plays.filter("listener_id = 3").withColumn(
        "listener_id", F.lit(99)
    )
    with metered(tables.spark) as metrics:
        assert rows(
            accounts.find_linked_accounts(tables.plays.union(duplicate_account_df))
        ) == [(3, 3), (99, 3)]
    assert metrics.bytes_shuffled < TOTAL_NAME_BYTES / 2
