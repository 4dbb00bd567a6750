"""Test that store commits are atomic."""

import shutil

import pytest

from playtrail.sources.store import Store, Table
from tests.builders import make_df
from tests.comparison import rows

LOG = Table("log", "id INT, text STRING")
KEYED = Table("keyed", LOG.schema, key=("id",))
VERSIONS = Table("versions", LOG.schema)


def lines(*records):
    return make_df(LOG.schema, records)


def test_missing_store_reads_as_empty_tables_with_schema(store):
    for table in (LOG, KEYED):
        assert store.read(table).dtypes == [("id", "int"), ("text", "string")]
        assert rows(store.read(table)) == []


def test_uncommitted_writes_are_visible_only_within_transaction(store):
    with store.commit() as commit:
        commit.append(LOG, lines((1, "a")))
        assert rows(commit.read(LOG)) == [(1, "a")]
        assert rows(store.read(LOG)) == []
    assert rows(store.read(LOG)) == [(1, "a")]


def test_failed_transaction_rolls_back_all_tables(store):
    with pytest.raises(RuntimeError), store.commit() as commit:
        commit.append(LOG, lines((1, "a")))
        commit.upsert(KEYED, lines((1, "a")))
        raise RuntimeError("stopped")
    assert store.latest().number == 0
    assert rows(store.read(LOG)) == rows(store.read(KEYED)) == []


def test_conflicting_concurrent_commit_fails(store):
    with pytest.raises(FileExistsError), store.commit() as slow_commit:
        slow_commit.append(LOG, lines((1, "slow")))
        with store.commit() as fast_commit:
            fast_commit.append(LOG, lines((1, "fast")))
    assert rows(store.read(LOG)) == [(1, "fast")]


def test_previous_version_is_readable_after_table_overwrite(store):
    with store.commit() as first_commit:
        first_commit.append(LOG, lines((1, "old")))
    with store.commit() as second_commit:
        second_commit.replace(LOG, lines((2, "new")))
    assert (rows(first_commit.read(LOG)), rows(store.read(LOG))) == (
        [(1, "old")],
        [(2, "new")],
    )


def test_upsert_updates_inserts_and_deletes_rows(store):
    with store.commit() as commit:
        commit.upsert(KEYED, lines((1, "a"), (2, "b"), (3, "c")))
    with store.commit() as commit:
        commit.upsert(
            KEYED, lines((2, "B"), (4, "D")), removed=lines((2, None), (3, None))
        )
    assert rows(store.read(KEYED)) == [(1, "a"), (2, "B"), (4, "D")]


def test_upsert_replaces_all_rows_for_key_and_reads_support_filters(store):
    with store.commit() as commit:
        commit.upsert(KEYED, lines((1, "a"), (1, "b"), (1, "c"), (2, "d"), (3, "e")))
    with store.commit() as commit:
        commit.upsert(KEYED, lines((1, "A"), (1, "B")))
    assert rows(commit.read(KEYED, only=make_df("id INT", [(1,), (3,)]))) == [
        (1, "A"),
        (1, "B"),
        (3, "e"),
    ]
    with store.commit() as commit:
        commit.merge_updates(KEYED)
    assert rows(commit.read(KEYED, after=1)) == [(1, "A"), (1, "B")]


def test_upserts_are_compacted_while_backup_retains_every_version(store):
    for version in range(4):
        with store.commit() as commit:
            commit.upsert(KEYED, lines((version % 3, f"v{version}")), backup=VERSIONS)
    with store.commit() as commit:
        commit.merge_updates(KEYED)
    assert len(store.latest().paths(KEYED)) == 1
    assert rows(store.read(KEYED)) == [(0, "v3"), (1, "v1"), (2, "v2")]
    assert rows(store.read(VERSIONS)) == [(0, "v0"), (0, "v3"), (1, "v1"), (2, "v2")]


def test_incremental_compaction_rewrites_only_new_appends(store):
    compacted_paths = []
    for first_id in (0, 2):
        with store.commit() as commit:
            commit.append(LOG, lines((first_id, "a")))
            commit.append(LOG, lines((first_id + 1, "b")))
            commit.merge_recent(LOG)
        compacted_paths.append(commit.paths(LOG)[-1])
    assert store.latest().paths(LOG) == compacted_paths
    assert rows(store.read(LOG)) == [(0, "a"), (1, "b"), (2, "a"), (3, "b")]


def test_finds_latest_commit_and_skips_empty_commits(store):
    for version in range(1, 19):
        with store.commit() as commit:
            commit.marks["step"] = version
        with store.commit():
            pass
        assert (store.latest().number, store.latest().marks) == (
            version,
            {"step": version},
        )


def test_store_can_be_copied_to_new_location(spark, store, tmp_path):
    with store.commit() as commit:
        commit.append(LOG, lines((1, "a")))
    copied_store = Store(
        spark, str(shutil.copytree(tmp_path / "store", tmp_path / "a copy"))
    )
    assert all("a copy" in path for path in copied_store.latest().paths(LOG))
    assert rows(copied_store.read(LOG)) == [(1, "a")]
