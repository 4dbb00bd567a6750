"""Tests for the folder sync: file ingestion, quarantine and document overwrites."""

import json

import pytest

from playtrail.operators import snapshots
from playtrail.operators.settings import DefaultSettings, with_defaults
from playtrail.plans import folders, publish
from playtrail.queries.common import create_store_from_tables
from playtrail.sources import documents, layout
from playtrail.sources.tables import Tables
from tests.builders import (
    entry,
    make_df,
    item,
    write_landing_file,
    write_page_file,
    listeners_frame,
    play,
    write_tables,
)
from tests.comparison import rows


def test_sync_ingests_each_file_once_and_rewrites_only_changed_documents(
    store, tmp_path, monkeypatch, caplog
):
    pages_dir = tmp_path / "landed pages"
    output_dir = tmp_path / "out"
    listeners = with_defaults(
        listeners_frame(), DefaultSettings("Asia/Tokyo", snapshot_size=1)
    )

    def run_sync() -> list[tuple]:
        result_df = folders.sync_folders(
            store, str(pages_dir), str(output_dir), listeners, everyone=True
        )
        return rows(result_df.select("listener_id", "new_plays", "rejected_items"))

    def fail_write(*_):
        raise RuntimeError("stopped")

    write_page_file(pages_dir, 1, 1, item("2024-01-02T10:00:00Z"), item("never"))
    write_page_file(pages_dir, 2, 2, item("2024-01-02T10:00:00Z"))
    write_landing_file(pages_dir / "listener_id=3/batch_id=3", "")
    write_landing_file(pages_dir / "listener_id=3/batch_id=4/_unfinished", "{")
    (pages_dir / "README.txt").write_text("Pages land here.")
    assert run_sync() == [(1, 1, 1), (2, 1, 0), (3, 0, 0)]
    assert "README.txt" in caplog.text
    quarantined = store.read(layout.REJECTED_ITEMS).select("batch_id", "reason")
    assert rows(quarantined) == [(1, "bad_time"), (3, "unreadable_page")]
    assert rows(store.read(layout.LEDGER).filter("listener_id = 3")) == [(3, 3, 0, 0)]

    original_mtimes = {
        path: path.stat().st_mtime_ns
        for path in (output_dir / "listener_id=2").iterdir()
    }
    write_page_file(pages_dir, 1, 5, item("2024-01-02T11:00:00Z", "Zoë"))
    with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="stopped"):
        patch.setattr(documents, "write_document_files", fail_write)
        run_sync()
    assert run_sync() == [(1, 0, 0), (2, 0, 0), (3, 0, 0)]

    snapshot = (output_dir / "listener_id=1/snapshot.json").read_text(encoding="utf-8")
    assert json.loads(snapshot) == {
        "total_plays": 2,
        "tracks": [entry("02/01/2024 - 20:00:00", "Zoë")],
    }
    assert "Zoë" in snapshot and "**2** songs" in (
        output_dir / "listener_id=1/report.md"
    ).read_text(encoding="utf-8")
    assert len(list(output_dir.glob("*/*"))) == 4 and original_mtimes == {
        path: path.stat().st_mtime_ns for path in original_mtimes
    }


def test_reread_recovers_plays_skipped_for_invalid_timezone(store, tmp_path):
    write_page_file(tmp_path / "pages", 1, 1, item("2024-01-02T10:00:00Z"))
    for zone, reread, expected_plays in [
        ("Europe/Lundon", False, 0),
        ("Europe/London", True, 1),
    ]:
        listeners = listeners_frame((1, zone, None, None))
        folders.sync_folders(
            store,
            str(tmp_path / "pages"),
            None,
            listeners,
            publish=False,
            reread=reread,
        )
        assert (
            store.read(layout.HISTORY).count(),
            store.read(layout.LANDED_FILES).count(),
        ) == (expected_plays, 1)


def test_large_snapshot_is_stored_in_parts_and_written_as_one_document(
    spark, tmp_path, monkeypatch, address
):
    monkeypatch.setattr(snapshots, "PART_ENTRIES", 3)
    # Cap the window group limit at two rows per listener so that larger snapshots use the range sort.
    session = spark.newSession()
    session.conf.set("spark.sql.optimizer.windowGroupLimitThreshold", 2)
    plays = [play(n, 1, f"2024-01-01 10:{n:02}", f"[{n}]}}") for n in range(10)]
    tables = Tables(
        session, write_tables(tmp_path, plays=plays, listeners=[(1, None, 8, None)])
    )
    store = create_store_from_tables(tables)
    with store.commit() as commit:
        publish.publish_snapshots(commit, tables.listeners)
    folders.write_documents(store, address(tmp_path / "out"))

    snapshots_df = store.read(layout.SNAPSHOTS)
    assert rows(snapshots_df.select("first_pos")) == [(0,), (2,), (5,)]
    positions = snapshots.explode_snapshot_entries(snapshots_df).select(
        "item_pos", "song_name"
    )
    assert rows(positions) == [(n - 2, f"[{n}]}}") for n in range(2, 10)]
    assert json.loads(
        (tmp_path / "out/listener_id=1/snapshot.json").read_text(encoding="utf-8")
    ) == {
        "total_plays": 0,
        "tracks": [
            entry(f"01/01/2024 - 10:{n:02}:00", f"[{n}]}}") for n in range(2, 10)
        ],
    }


def test_documents_preserve_paths_and_are_overwritten_individually(tmp_path, address):
    def write_and_read(*parts) -> dict[str, str]:
        output_dir = tmp_path / "out put"
        schema = "listener_id BIGINT, name STRING, position INT, text STRING"
        documents.write_document_files(make_df(schema, parts), address(output_dir))
        output_files = (path for path in output_dir.rglob("[!.]*") if path.is_file())
        return {
            str(path.relative_to(output_dir)): path.read_text(encoding="utf-8")
            for path in output_files
        }

    initial_contents = write_and_read(
        (1, "a.md", 1, "two"),
        (1, "a.md", 0, "one"),
        (1, "b 1+1.json", 0, "{}"),
        (-2, "a.md", 0, "Zoë\n"),
    )
    assert initial_contents == {
        "listener_id=1/a.md": "one\ntwo\n",
        "listener_id=1/b 1+1.json": "{}\n",
        "listener_id=-2/a.md": "Zoë\n\n",
    }
    assert (
        write_and_read((1, "a.md", 0, "new"))
        == initial_contents | {"listener_id=1/a.md": "new\n"}
        == write_and_read()
    )
