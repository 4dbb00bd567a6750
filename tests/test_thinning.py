"""Backup pruning preserves every play, leaves retained versions unchanged, and is idempotent."""

import random

import pytest
from pyspark.sql import functions as F

from playtrail.operators.backups import backup_changes
from playtrail.operators.thinning import classify_backup_versions
from playtrail.plans import maintenance
from playtrail.sources import files
from playtrail.sources.layout import SNAPSHOT_BACKUPS, UNREADABLE_BACKUPS
from tests.builders import entry, make_df, snapshot, utc
from tests.comparison import rows


def version(backup_id: int, listener_id: int, minutes, first_pos: int = 0) -> tuple:
    payload = (
        minutes
        if isinstance(minutes, str)
        else snapshot([entry(f"1/1/2024 - 10:{n}:0") for n in minutes], 0)
    )
    return (backup_id, listener_id, utc("2024-01-02"), payload, first_pos)


def reference_thinning(versions: list[set[int]]) -> list[tuple]:
    retained = {}
    for index, plays in enumerate(versions):
        if index == len(versions) - 1 or plays.difference(
            *retained.values(), *versions[index + 1 :]
        ):
            retained[index] = plays
    exclusive_plays = {
        index: plays.difference(
            *(retained[other] for other in retained if other != index)
        )
        for index, plays in retained.items()
    }
    return [
        (
            "kept" if n in retained else "dropped",
            len(plays),
            len(exclusive_plays.get(n, ())),
        )
        for n, plays in enumerate(versions)
    ]


def test_classification_matches_reference_when_evicted_plays_reappear():
    rng = random.Random(0)
    histories = [
        [set(rng.sample(range(25), rng.randrange(7))) for _ in range(n)]
        for n in range(1, 25)
    ]
    backups = [
        version(3 * n, listener_id, plays)
        for listener_id, versions in enumerate(histories)
        for n, plays in enumerate(versions)
    ]
    expected = [
        (3 * n, listener_id, *row)
        for listener_id, versions in enumerate(histories)
        for n, row in enumerate(reference_thinning(versions))
    ]
    assert rows(
        classify_backup_versions(make_df(SNAPSHOT_BACKUPS.schema, backups))
    ) == sorted(expected)


def test_pruning_leaves_only_retained_versions_after_failure_and_retry(
    store, monkeypatch
):
    # Backup 4 simulates a truncated file, and backup 5 is stored in two parts.
    backups = [
        version(1, 1, [0, 1]),
        version(2, 1, [1, 2]),
        version(3, 1, [2, 3]),
        version(4, 1, '{"tracks": ['),
    ]
    backups += [
        version(5, 1, [2]),
        version(5, 1, [3, 4], first_pos=1),
        version(6, 1, []),
    ]
    with store.commit() as commit:
        commit.append(SNAPSHOT_BACKUPS, make_df(SNAPSHOT_BACKUPS.schema, backups))
    changes_df = backup_changes(store.read(SNAPSHOT_BACKUPS)).filter(
        F.col("backup_id") >= 5
    )
    assert rows(changes_df.select("backup_id", "added", "evicted")) == [
        (5, 1, 0),
        (6, 0, 3),
    ]

    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(files, "create_text", lambda *_: 1 / 0)
        maintenance.prune_backups(store)
    assert rows(store.read(SNAPSHOT_BACKUPS)) == backups

    maintenance.prune_backups(store)
    assert rows(store.read(SNAPSHOT_BACKUPS)) == [backups[0], *backups[4:]]
    assert rows(store.read(UNREADABLE_BACKUPS)) == [backups[3][:-1]]
    commit_number = store.latest().number
    assert rows(maintenance.prune_backups(store)) == [
        (1, 1, "kept", 2, 2),
        (5, 1, "kept", 3, 3),
        (6, 1, "kept", 0, 0),
    ]
    assert store.latest().number == commit_number
