"""Tests for landing file discovery: each file is ingested exactly once, and old pages add no cost to a run."""

import gzip
import json
import os

import pytest
from pyspark.sql import functions as F

from playtrail.plans import folders
from playtrail.sources import files, landing, layout, listing
from playtrail.sources.store import Store
from playtrail.streaming.pages import stream_folders
from tests.builders import item, write_landing_file, write_page_file, listeners_frame
from tests.comparison import rows
from tests.metering import metered


def at(minute: int) -> dict:
    return item(f"2024-01-02T10:{minute:02}:00Z", f"Song {minute}")


def list_new_files(store, folder: str) -> list[str]:
    """List files and advance the watermarks as a sync does, returning the last three segments of each path."""
    folder = files.qualify_path(store.spark, folder)
    with store.commit() as commit:
        file_listing = folders.list_files_after_watermarks(commit, folder)
        folders.advance_watermarks(commit, folder, file_listing)
    return [
        path
        for (path,) in rows(
            file_listing.files.select(F.substring_index("path", "/", -3))
        )
    ]


def by_sync(store, folder: str) -> None:
    folders.sync_folders(store, folder, None, listeners_frame(), publish=False)


def by_stream(store, folder: str) -> None:
    stream_folders(store, folder, None, listeners_frame).awaitTermination()


@pytest.mark.parametrize("take_in", [by_sync, by_stream])
def test_valid_pages_are_ingested_despite_invalid_and_duplicate_files(
    store, tmp_path, address, take_in, caplog, monkeypatch
):
    monkeypatch.setattr(landing, "MAX_PAGE_BYTES", 5000)
    pages_dir = tmp_path / "a+b pages"
    for n in range(12):
        write_page_file(pages_dir, n % 2, n // 2, at(n))
        write_landing_file(
            pages_dir / f"listener_id={n % 2}/batch_id={n // 2}",
            "Polled by hand.",
            "README.txt",
        )
    for name in ("a.json", "copy.json"):
        write_page_file(pages_dir, 2, 0, at(20), item("never"), name=name)
    write_page_file(pages_dir, 2, 0, at(21), name="b.json")
    compressed = gzip.compress(json.dumps({"items": [at(22)]}).encode())
    write_landing_file(pages_dir / "listener_id=2/batch_id=1", compressed, "page.gz")
    # Synthetic bad inputs: a truncated gzip file, an empty file and a file over the page size limit.
    write_landing_file(
        pages_dir / "listener_id=2/batch_id=2", compressed[:-12], "page.gz"
    )
    write_landing_file(pages_dir / "listener_id=2/batch_id=3", "", "empty page")
    write_landing_file(pages_dir / "listener_id=2/batch_id=4", " " * 6000, "core")
    take_in(store, address(pages_dir))

    stored_minutes = store.read(layout.HISTORY).select(F.minute("played_at_local"))
    assert rows(stored_minutes) == [(minute,) for minute in (*range(12), 20, 21, 22)]
    non_page_files = store.read(layout.LANDED_FILES).filter(
        "fault = 'unreadable beside a page'"
    )
    assert (
        rows(non_page_files.select(F.substring_index("path", "/", -1)))
        == [("README.txt",)] * 12
    )
    assert "README.txt" in caplog.text
    quarantined = rows(
        store.read(layout.REJECTED_ITEMS).select("batch_id", "page_file", "reason")
    )
    unreadable = [
        (2, "page.gz", "unreadable_page"),
        (3, "empty page", "unreadable_page"),
    ]
    assert quarantined[:3] == [(0, "a.json", "bad_time"), *unreadable]
    assert (
        len(quarantined)
        - 3
        + store.read(layout.LANDED_FILES).filter("fault LIKE 'too large%'").count()
        == 1
    )


def test_listing_and_read_cost_is_independent_of_old_page_count(spark, tmp_path):
    def measure_rows_processed(num_old_batches: int) -> int:
        pages_dir = tmp_path / f"pages-{num_old_batches}"
        store = Store(spark, str(tmp_path / f"store-{num_old_batches}"))

        def ingest_new_pages() -> list[tuple]:
            with store.commit() as commit:
                file_listing = folders.list_files_after_watermarks(
                    commit, f"file:{pages_dir}"
                )
                folders.advance_watermarks(commit, f"file:{pages_dir}", file_listing)
                return rows(
                    folders.ingest_page_files(commit, file_listing).select(
                        "listener_id", "batch_id"
                    )
                )

        for batch_id in range(num_old_batches):
            write_page_file(pages_dir, batch_id % 5, batch_id)
        write_landing_file(pages_dir, "Pages land here.", "README.txt")
        assert len(ingest_new_pages()) == num_old_batches
        write_page_file(pages_dir, 3, 5000)
        with metered(spark) as metrics:
            assert ingest_new_pages() == [(3, 5000)]
        return metrics.rows_read + metrics.rows_shuffled

    assert measure_rows_processed(2000) == pytest.approx(
        measure_rows_processed(10), abs=10
    )


def test_listing_finds_late_and_modified_files_behind_watermark(store, tmp_path):
    pages_dir = tmp_path / "pages"
    for batch_id in range(0, 201, 2):
        write_page_file(pages_dir, 1, batch_id)
    assert len(list_new_files(store, str(pages_dir))) == 101
    assert list_new_files(store, str(pages_dir)) == []

    write_page_file(pages_dir, 1, 197)
    assert list_new_files(store, str(pages_dir)) == [
        f"listener_id=1/batch_id={n}/document.json" for n in (197, 198)
    ]
    write_page_file(pages_dir, 1, 200, at(1))
    assert list_new_files(store, str(pages_dir)) == [
        "listener_id=1/batch_id=200/document.json"
    ]
    write_page_file(pages_dir, 1, 190, name="second.json")
    listed_paths = list_new_files(store, str(pages_dir))
    assert (
        "listener_id=1/batch_id=190/second.json" in listed_paths
        and len(listed_paths) == 5
    )


def test_partially_written_late_page_is_relisted_once_complete(store, tmp_path):
    pages_dir = tmp_path / "pages"
    write_page_file(pages_dir, 1, 0, at(0))
    write_landing_file(pages_dir / "listener_id=1/batch_id=6", '{"items": [')
    write_page_file(pages_dir, 1, 9, at(9))
    by_sync(store, str(pages_dir))
    write_page_file(pages_dir, 1, 6, at(6))
    assert [list_new_files(store, str(pages_dir)) for _ in range(2)] == [
        ["listener_id=1/batch_id=6/document.json"],
        [],
    ]


def test_old_date_partitions_are_scanned_only_in_sweep_mode(store, tmp_path, address):
    pages_dir = tmp_path / "pages"
    for batch_id, day in enumerate(
        ["2024-01-01", "2024-01-02", "2024-01-03", "2999-01-01"]
    ):
        write_page_file(
            pages_dir / f"landed_on={day}/shard=1", 1, batch_id, at(batch_id)
        )
    by_sync(store, address(pages_dir))

    write_landing_file(pages_dir, "Pages land here.", "notes [old].txt")
    write_page_file(pages_dir / "landed_on=2024-01-01", 2, 10, at(10))
    write_page_file(pages_dir / "landed_on=2024-01-02", 2, 11, at(11))
    files_df = folders.list_files_after_watermarks(
        store.latest(), files.qualify_path(store.spark, address(pages_dir))
    ).files
    assert (
        files_df.filter("path LIKE '%2024-01-01%'").isEmpty()
        and files_df.filter("path LIKE '%batch_id=11%'").count() == 1
    )
    folders.sync_folders(
        store, address(pages_dir), None, listeners_frame(), publish=False, sweep=True
    )
    assert (
        store.read(layout.HISTORY).count(),
        store.read(layout.LANDED_FILES).count(),
    ) == (6, 7)


def test_stream_avoids_relisting_and_skips_files_ingested_by_sync(
    spark, store, tmp_path, monkeypatch
):
    pages_dir = tmp_path / "pages"
    write_page_file(pages_dir, 1, 1, at(1), item("never"))
    by_sync(store, str(pages_dir))
    monkeypatch.setattr(
        listing,
        "can_open",
        lambda *_: pytest.fail("the folder was listed a second time"),
    )

    # This setting compacts the first two batches into one file in the checkpoint's source log.
    session = spark.newSession()
    session.conf.set("spark.sql.streaming.fileSource.log.compactInterval", 2)
    stream_store = Store(session, store.root)
    write_page_file(pages_dir, 1, 1, at(2), name="retry.json")
    by_stream(stream_store, str(pages_dir))
    write_page_file(pages_dir, 1, 0, at(0))
    os.utime(pages_dir / "listener_id=1/batch_id=0/document.json", (1e9, 1e9))
    by_stream(stream_store, str(pages_dir))

    assert (
        store.read(layout.HISTORY).count()
        == store.read(layout.LANDED_FILES).count()
        == 3
    )
    assert rows(store.read(layout.REJECTED_ITEMS).select("page_file", "item_pos")) == [
        ("document.json", 1)
    ]


def test_decompression_is_capped_at_max_page_size(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(landing, "MAX_PAGE_BYTES", 5000)
    # Synthetic pages padded to exactly the limit and to one byte over it.
    for size in (5000, 5001):
        write_landing_file(
            tmp_path / f"listener_id=1/batch_id={size}",
            gzip.compress(b'{"items": []}'.ljust(size)),
            "page.gz",
        )
    pages_df = landing.read_page_files(spark, str(tmp_path))
    assert rows(
        pages_df.select("batch_id", F.col("payload").startswith('{"items"'))
    ) == [(5000, True), (5001, False)]


def test_file_deleted_after_listing_is_skipped_and_not_recorded(
    store, tmp_path, address
):
    pages_dir = tmp_path / "pages"
    for batch_id in (1, 2):
        write_page_file(pages_dir, 1, batch_id, at(batch_id))
    file_listing = listing.list_files(store.spark, address(pages_dir))
    (pages_dir / "listener_id=1/batch_id=1/document.json").unlink()
    with store.commit() as commit:
        assert rows(
            folders.ingest_page_files(commit, file_listing).select("batch_id")
        ) == [(2,)]
    assert rows(store.read(layout.LANDED_FILES).select("batch_id")) == [(2,)]


def test_stream_does_not_launch_one_task_per_file(spark, store, tmp_path):
    for listener_id in range(600):
        write_landing_file(
            tmp_path / f"pages/listener_id={listener_id}",
            "Polled by hand.",
            "README.txt",
        )
    with metered(spark) as metrics:
        by_stream(store, str(tmp_path / "pages"))
    assert store.read(layout.LANDED_FILES).count() == 600 and metrics.tasks < 300


def test_stream_lists_once_per_batch_scans_old_partitions_and_skips_idle_commits(
    spark, tmp_path, address, monkeypatch
):
    listing_calls = []
    monkeypatch.setattr(
        listing,
        "can_open",
        lambda *_: pytest.fail("the folder was listed a second time"),
    )
    monkeypatch.setattr(
        "playtrail.streaming.pages.list_in_tasks",
        lambda *args: listing_calls.append(args) or listing.list_in_tasks(*args),
    )
    session = spark.newSession()
    pages_dir = tmp_path / "pages"
    session.conf.set("spark.sql.streaming.fileSource.log.compactInterval", 2)
    store = Store(session, str(tmp_path / "store"))

    def run_stream() -> int:
        stream_folders(
            store, address(pages_dir), str(tmp_path / "out"), listeners_frame
        ).awaitTermination()
        return store.latest().number

    write_page_file(pages_dir / "landed_on=2024-01-09", 1, 9)
    run_stream()
    write_page_file(pages_dir / "landed_on=2024-01-01", 1, 1)
    assert run_stream() == run_stream()
    assert rows(store.read(layout.LEDGER).select("batch_id")) == [(1,), (9,)]
    assert len(listing_calls) == (3 if address is str else 0)
