"""Test that repair restores missing or modified published files and skips intact ones."""

from playtrail.operators import snapshots
from playtrail.plans import publish, repair
from playtrail.queries.common import create_store_from_tables
from playtrail.sources import files
from playtrail.sources.tables import Tables
from tests.builders import write_landing_file, play, write_tables
from tests.comparison import rows


def test_rewrites_only_missing_and_modified_files(
    spark, tmp_path, monkeypatch, address
):
    monkeypatch.setattr(snapshots, "PART_ENTRIES", 2)
    plays = [
        play(n, n % 3, f"2024-01-01 10:{n:02}", artists=["Zoë"]) for n in range(15)
    ]
    tables = Tables(spark, write_tables(tmp_path, plays=plays))
    output_dir = tmp_path / "out"
    store = create_store_from_tables(tables)
    with store.commit() as commit:
        publish.publish(commit, tables.listeners)
    assert (
        rows(repair.repair_documents(store, address(output_dir)).select("state"))
        == [("missing",)] * 6
    )
    originals = {
        path: (path.read_bytes(), path.stat().st_mtime_ns)
        for path in output_dir.glob("listener_id=*/[!.]*")
    }

    # Simulate corruption: a missing file, a truncated file, a modified last play, and an orphaned file.
    (output_dir / "listener_id=0/report.md").unlink()
    write_landing_file(output_dir / "listener_id=1", '{"total', "snapshot.json")
    modified_path = output_dir / "listener_id=2/snapshot.json"
    modified_path.write_bytes(modified_path.read_bytes().replace(b"10:14", b"10:41"))
    write_landing_file(output_dir / "listener_id=7", "# A report", "report.md")

    states = [
        state
        for _, _, state in rows(repair.repair_documents(store, address(output_dir)))
    ]
    assert states == [
        "missing",
        "intact",
        "intact",
        "differs",
        "intact",
        "differs",
        "withdrawn",
    ]
    assert all(path.read_bytes() == content for path, (content, _) in originals.items())
    assert (
        sum(path.stat().st_mtime_ns == mtime for path, (_, mtime) in originals.items())
        == 3
    )


def test_replaces_file_when_file_system_lacks_rename_with_overwrite(spark, tmp_path):
    for name in ("old", "new"):
        write_landing_file(tmp_path, name, name)
    hadoop_conf = spark._jsc.hadoopConfiguration()
    conf_key = "fs.AbstractFileSystem.file.impl"
    original_impl = hadoop_conf.get(conf_key)
    hadoop_conf.unset(conf_key)
    try:
        files.replace(spark, f"file:{tmp_path}/new", f"file:{tmp_path}/old")
    finally:
        hadoop_conf.set(conf_key, original_impl)
    assert (tmp_path / "old").read_text() == (tmp_path / "new").read_text() == "new"
