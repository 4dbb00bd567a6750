"""End-to-end CLI tests, from JSON landing files to printed output."""

import json
import os

import pytest

from playtrail.cli import main
from playtrail.sources.layout import REJECTED_ITEMS
from tests.builders import (
    entry,
    item,
    write_landing_file,
    write_page_file,
    snapshot,
    utc,
)
from tests.comparison import rows


@pytest.fixture
def run(tmp_path, capsys):
    """Return a helper that runs a command against the test store, asserts success and parses the printed rows."""

    def run_command(command: str, *options) -> list[dict]:
        assert main([command, str(tmp_path / "store"), *map(str, options)]) == 0
        return [json.loads(line) for line in capsys.readouterr().out.splitlines()]

    return run_command


def test_sync_from_files_then_report(run, tmp_path):
    pages_dir = tmp_path / "pages"
    snapshots_dir = tmp_path / "snapshots"
    write_page_file(
        pages_dir,
        1,
        1,
        item("2024-01-02T10:00:00Z", "Duet", ["Zoë", "Ann"]),
        item("never"),
    )
    write_page_file(
        pages_dir, 2, 2, item("2024-01-02T10:00:00Z", "Outro", ["Bo"], "Solo")
    )
    write_landing_file(
        snapshots_dir / "listener_id=1", snapshot([entry("01/01/2024 - 09:00:00")])
    )
    # Simulate a file truncated by an interrupted write.
    write_landing_file(snapshots_dir / "listener_id=2", '{"tracks": [')

    assert run("migrate", "--snapshots", snapshots_dir) == [{"migrated_plays": 1}]
    assert run("sync", "--pages", pages_dir, "--snapshots", snapshots_dir) == [
        {
            "migrated_plays": 0,
            "new_plays": 2,
            "rejected_items": 1,
            "total_plays": 2,
            "history_plays": 3,
            "refreshed": 2,
        }
    ]
    assert run("top-artists", "-n", 1) == [
        {"chart_rank": 1, "artist": "Ann", "plays": 2}
    ]
    assert run("top-albums", "--listener", 2) == [
        {"chart_rank": 1, "album": "Solo", "plays": 1}
    ]
    assert [row["song"] for row in run("top-songs", "--listener", 1)] == [
        "Duet - Zoë, Ann",
        "Intro - Ann",
    ]
    assert run("streak", "--listener", 1, "--as-of", "2024-01-03") == [
        {"current_streak": 2, "longest_streak": 2}
    ]

    assert run("publish", "--files", tmp_path / "out") == [{"reports": 2}]
    assert json.loads(
        (tmp_path / "out/listener_id=1/snapshot.json").read_text(encoding="utf-8")
    ) == {
        "total_plays": 1,
        "tracks": [
            entry("01/01/2024 - 09:00:00"),
            entry("02/01/2024 - 10:00:00", "Duet", ["Zoë", "Ann"]),
        ],
    }
    assert run("repair", "--to", tmp_path / "out") == [{"state": "intact", "count": 4}]
    assert [
        (row["state"], row["files"]) for row in run("audit", "--pages", pages_dir)
    ] == [("spent", 2)]
    assert run("compact") == [{"rewritten_dates": 2}]
    assert sum("/history/" in row["path"] for row in run("superseded")) == 2
    assert run("resize", "--snapshot-size", 1) == [{"resized_snapshots": 1}]
    assert run("thin") == [
        {"outcome": "dropped", "count": 2},
        {"outcome": "kept", "count": 3},
    ]
    assert run("restore") == [{"restored_plays": 0}]
    assert run("warehouse", "--to", tmp_path / "warehouse") == [{"loaded_plays": 3}]
    assert (
        run("warehouse", "--to", tmp_path / "warehouse", "--reconcile")[0][
            "retracted_plays"
        ]
        == 0
    )
    assert run("merge-accounts") == []


def test_stream_processes_new_files_after_restart(run, store, tmp_path):
    (tmp_path / "pages").mkdir()
    assert run("stream", "--pages", tmp_path / "pages") == [{"history_plays": 0}]
    write_page_file(tmp_path / "pages", 1, 1, item("2024-01-02T10:00:00Z"))
    assert run("stream", "--pages", tmp_path / "pages") == [{"history_plays": 1}]
    write_page_file(
        tmp_path / "pages",
        1,
        2,
        item("2024-01-02T11:00:00Z"),
        item("2024-01-02T10:00:00Z"),
    )
    assert run("stream", "--pages", tmp_path / "pages") == [{"history_plays": 2}]
    write_landing_file(tmp_path / "pages/listener_id=1/batch_id=3", "")
    assert run(
        "stream", "--pages", tmp_path / "pages", "--files", tmp_path / "out"
    ) == [{"history_plays": 2}]
    assert rows(store.read(REJECTED_ITEMS)) == [
        (3, -1, 1, "unreadable_page", None, "document.json")
    ]
    assert "**2** songs" in (tmp_path / "out/listener_id=1/report.md").read_text(
        encoding="utf-8"
    )


def test_adopt_export_import_and_rezone(run, tmp_path, awkward_dir):
    [adopt_result] = run("adopt", "--plays", f"{awkward_dir}/plays.parquet")
    [export_result] = run("export", "--to", tmp_path / "export")
    assert run("import", "--exports", export_result["path"]) == [
        {"outcome": "stored", "count": adopt_result["history_plays"]}
    ]
    [rezone_result] = run("rezone", "--listeners", f"{awkward_dir}/listeners.parquet")
    assert rezone_result["moved_plays"] > rezone_result["dropped_plays"] > 0


def test_missing_store_returns_empty_stats(run):
    [stats] = run("stats")
    assert (stats["total_plays"], stats["top_artists"], stats["daily_average"]) == (
        0,
        [],
        0.0,
    )


def test_failures_are_logged_and_return_exit_code_one(tmp_path, caplog):
    store_path = str(tmp_path / "store")
    write_page_file(tmp_path / "pages", 1, 1, item("never"))
    assert (
        main(["sync", store_path, "--pages", str(tmp_path / "pages"), "--strict"]) == 1
    )
    assert main(["top-artists", store_path, "-n", "-1"]) == 1
    assert main(["sync", store_path, "--pages", str(tmp_path / "nowhere")]) == 1
    write_landing_file(tmp_path / "pages/stray", "{}")
    assert (
        main(["sync", store_path, "--pages", str(tmp_path / "pages"), "--strict"]) == 1
    )
    for invalid_option in (
        ["--zone", "Mars/Olympus"],
        ["--snapshot-size", "0"],
        ["--page-size", "51"],
    ):
        assert (
            main(
                [
                    "stream",
                    store_path,
                    "--pages",
                    str(tmp_path / "pages"),
                    *invalid_option,
                ]
            )
            == 1
        )
    expected_errors = (
        "bad_time",
        "negative",
        "nowhere",
        "stray",
        "Mars/Olympus",
        "snapshot size",
        "page size",
    )
    assert all(text in caplog.text for text in expected_errors)


def test_erase_skips_recently_polled_listeners_and_lists_superseded_files(
    run, tmp_path
):
    pages_dir = tmp_path / "pages"
    output_dir = tmp_path / "out"
    for listener_id in (1, 2):
        write_page_file(
            pages_dir, listener_id, listener_id, item("2020-01-02T10:00:00Z")
        )
    os.utime(
        pages_dir / "listener_id=1/batch_id=1/document.json",
        (utc("2020-01-03").timestamp(),) * 2,
    )
    run("sync", "--pages", pages_dir, "--files", output_dir)

    [erase_result] = run("erase", "--before", "2021-01-01", "--pages", pages_dir)
    assert (
        erase_result["listener_id"],
        erase_result["rows_removed"],
        erase_result["documents_left"],
    ) == (1, 2, 2)
    superseded_paths = [
        row["path"].partition("/out/")[2]
        for row in run("superseded", "--files", output_dir)
    ]
    assert sorted(filter(None, superseded_paths)) == [
        "listener_id=1/report.md",
        "listener_id=1/snapshot.json",
    ]
    assert (
        run("sync", "--pages", pages_dir, "--sweep", "--everyone")[0]["history_plays"]
        == 1
    )
