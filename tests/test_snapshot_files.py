"""A folder of snapshot files gives each listener one snapshot, and a backfill opens only those that have changed."""

import os

import pytest

from playtrail.plans import erasure, folders
from playtrail.sources import files, landing, layout
from tests.builders import entry, write_landing_file, listeners_frame, snapshot, utc
from tests.comparison import rows


def make_snapshot_at_minutes(*minutes: int) -> str:
    return snapshot([entry(f"02/01/2024 - 10:{minute:02}:00") for minute in minutes])


def save(
    folder,
    listener_id: int,
    content: str,
    name: str = "snapshot.json",
    written: float = 1.7e9,
) -> None:
    write_landing_file(folder / f"listener_id={listener_id}", content, name)
    os.utime(folder / f"listener_id={listener_id}" / name, (written, written))


def test_the_latest_readable_file_is_the_snapshot(spark, tmp_path, address, caplog):
    save(tmp_path, 1, make_snapshot_at_minutes(1), "a.json.bak", written=1.6e9)
    save(tmp_path, 1, make_snapshot_at_minutes(2))
    save(tmp_path, 1, "# A report", "report.md", written=1.75e9)
    save(tmp_path, 2, "")
    write_landing_file(tmp_path, make_snapshot_at_minutes(3), "nobody's.json")
    assert rows(landing.read_snapshot_files(spark, address(tmp_path))) == [
        (1, make_snapshot_at_minutes(2)),
        (2, ""),
    ]
    assert "3 stray files" in caplog.text


def test_only_changed_folders_are_taken(store, tmp_path, address):
    folder = tmp_path / "snapshots"

    def take(reread: bool = False) -> list[int]:
        with store.commit() as commit:
            return [
                listener_id
                for listener_id, _ in rows(
                    folders.ingest_snapshot_files(commit, address(folder), reread)
                )
            ]

    assert take() == []
    for listener_id in (1, 2):
        save(folder, listener_id, make_snapshot_at_minutes(1))
    assert take() == [1, 2]
    save(folder, 2, make_snapshot_at_minutes(2), written=1.71e9)
    save(folder, 3, make_snapshot_at_minutes(3))
    assert [take(), take(), take(reread=True)] == [[2, 3], [], [1, 2, 3]]
    assert store.latest().number == 2


def test_a_stopped_backfill_is_made_up_for_and_an_erased_listener_stays_erased(
    store, tmp_path, monkeypatch
):
    folder = tmp_path / "snapshots"
    pages = tmp_path / "pages"
    save(folder, 1, make_snapshot_at_minutes(1, 2))
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(files, "create_text", lambda *_: 1 / 0)
        folders.migrate_folder(store, str(folder), listeners_frame())
    assert folders.migrate_folder(store, str(folder), listeners_frame()).count() == 2

    erasure.erase_listeners(store, utc("2025-01-01"))
    save(folder, 2, make_snapshot_at_minutes(3))
    pages.mkdir()
    folders.sync_folders(
        store, str(pages), None, listeners_frame(), str(folder), publish=False
    )
    assert rows(store.read(layout.HISTORY).select("listener_id")) == [(2,)]
