"""Tests for listener erasure: eligibility, residual data and preservation of other listeners' data."""

import shutil
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from playtrail.plans import erasure, folders, maintenance, rollups, sync
from playtrail.sources.layout import DAILY_SKETCHES, HISTORY, TABLES
from playtrail.sources.store import Commit, Store, Table
from tests.builders import (
    make_df,
    item,
    listeners_frame,
    page,
    make_pages_df,
    play,
    utc,
    wall,
)
from tests.comparison import rows

CUTOFF = utc("2023-10-26 00:00")
ERASED_LISTENER_ID = 1


@pytest.fixture(scope="module")
def synced(spark, tmp_path_factory) -> Path:
    """Build a store in which listener 1 has the highest play ID and was last active before the cutoff."""
    root = tmp_path_factory.mktemp("synced")
    store = Store(spark, str(root))
    first_page = page(
        1,
        ERASED_LISTENER_ID,
        [item("2023-07-01T10:00:00Z"), item("never")],
        "2023-07-01 11:00",
    )
    active_listener_page = page(
        2,
        2,
        [item("2023-07-01T10:00:00Z"), item("2024-03-01T10:00:00Z")],
        "2024-03-01 11:00",
    )
    sync.sync_plays(
        store, make_pages_df(first_page, active_listener_page), listeners_frame()
    )
    maintenance.compact_history(store)
    last_page = page(
        3, ERASED_LISTENER_ID, [item("2023-07-02T10:00:00Z")], "2023-07-02 11:00"
    )
    sync.sync_plays(store, make_pages_df(last_page), listeners_frame())
    rollups.update_daily_sketches(store)
    return root


@pytest.fixture
def root(synced, tmp_path) -> Path:
    return shutil.copytree(synced, tmp_path / "store")


def listeners_by_file(root: Path) -> dict[str, set[int]]:
    listener_files = [
        path
        for path in root.rglob("*.parquet")
        if "listener_id" in pq.read_schema(path).names
    ]
    return {
        f"file:{path}": set(pq.ParquetFile(path).read()["listener_id"].to_pylist())
        for path in listener_files
    }


def collect_other_listeners_rows(store: Store) -> dict[str, list[tuple]]:
    version = store.latest()
    listener_tables = [
        table
        for table in TABLES
        if version.paths(table) and "listener_id" in table.columns
    ]
    return {
        table.name: rows(
            version.read(table).filter(f"listener_id != {ERASED_LISTENER_ID}")
        )
        for table in listener_tables
    }


def test_retry_after_failure_erases_from_all_tables_and_preserves_other_listeners(
    root, store, monkeypatch
):
    rows_before = collect_other_listeners_rows(store)
    files_before = listeners_by_file(root)
    unaffected_paths = [
        path for path in store.latest().paths(HISTORY) if path.endswith("2024-03-01")
    ]
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(Commit, "purge", lambda *_: 1 / 0)
        erasure.erase_listeners(store, CUTOFF)
    assert store.read(HISTORY).count() == 4

    report = rows(erasure.erase_listeners(store, CUTOFF))
    assert [row[2:6] for row in report] == [(True, 3, 0, 0), (False, 0, 3, 2)]
    assert collect_other_listeners_rows(store) == rows_before
    assert unaffected_paths and set(unaffected_paths) < set(
        store.latest().paths(HISTORY)
    )
    assert store.read(DAILY_SKETCHES).isEmpty()

    # All files from earlier runs still exist. Those containing the erased listener's rows are listed for deletion.
    files_after = listeners_by_file(root)
    assert set(files_before) <= set(files_after)
    superseded_paths = tuple(store.superseded_paths())
    assert all(
        path.startswith(superseded_paths)
        for path, listeners in files_after.items()
        if ERASED_LISTENER_ID in listeners
    )
    residual_dirs = sorted(
        {
            path.rpartition("/")[0]
            for path, listeners in files_after.items()
            if ERASED_LISTENER_ID in listeners
        }
    )
    assert [row[6] for row in report] == [residual_dirs, []]

    version_number = store.latest().number
    assert rows(erasure.erase_listeners(store, CUTOFF)) == [
        (ERASED_LISTENER_ID, None, True, 0, 0, 0, residual_dirs),
        report[1],
    ]
    assert store.latest().number == version_number
    appended_df = sync.append_plays(
        store,
        make_pages_df(page(4, 2, [item("2024-04-01T10:00:00Z")])),
        listeners_frame(),
    )
    assert rows(appended_df.select("play_id")) == [(5,)]


def test_published_files_are_reported_until_physically_deleted(spark, root, tmp_path):
    folders.write_documents(Store(spark, str(root)), str(tmp_path / "out"))
    erased_row, retained_row = rows(
        erasure.erase_listeners(Store(spark, str(root)), CUTOFF)
    )
    published_paths = {
        f"file:{path}"
        for path in tmp_path.glob(f"out/listener_id={ERASED_LISTENER_ID}/*")
    }
    assert erased_row[5] == len(published_paths) == 2 and published_paths < set(
        erased_row[6]
    )

    # Simulate retention cleanup by copying the store without the paths listed for deletion.
    def ignore_residual_paths(directory: str, names: list[str]) -> list[str]:
        return [name for name in names if f"file:{directory}/{name}" in erased_row[6]]

    cleaned_root = shutil.copytree(
        root, tmp_path / "cleared", ignore=ignore_residual_paths
    )
    for path in published_paths:
        Path(path.removeprefix("file:")).unlink()
    assert set().union(*listeners_by_file(cleaned_root).values()) == {2}
    assert rows(erasure.erase_listeners(Store(spark, str(cleaned_root)), CUTOFF)) == [
        retained_row
    ]


def test_deletes_superseded_directories_from_same_run(tmp_path, store):
    old_page, recent_page = (
        page(n, n, [item(f"{year}-07-01T10:00:00Z")], f"{year}-07-02")
        for n, year in ((1, 2023), (2, 2024))
    )
    sync.append_plays(store, make_pages_df(old_page, recent_page), listeners_frame())
    erasure.erase_listeners(store, CUTOFF)
    assert set().union(*listeners_by_file(tmp_path).values()) == {2}
    assert store.superseded_paths() == []


def test_rejects_undeclared_table_and_timezone_naive_cutoff(store):
    with store.commit() as commit:
        commit.append(
            Table("notes", "listener_id BIGINT"), make_df("listener_id BIGINT", [(1,)])
        )
    with pytest.raises(ValueError, match="notes"):
        erasure.erase_listeners(store, CUTOFF)
    with pytest.raises(ValueError, match="time zone"):
        erasure.erase_listeners(store, wall("2023-10-26"))
