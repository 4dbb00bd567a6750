"""Merge listener ids that track the same account, so that its plays are counted once.

The lowest id is kept and the others are retired. The merge is a single atomic commit, so an interrupted run leaves
the store unchanged. It is also idempotent, because no linked ids remain after a successful run.
"""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playtrail.operators.accounts import (
    MIN_SHARED_EVENTS,
    find_linked_accounts,
    classify_merged_plays,
)
from playtrail.operators.counters import with_total_plays
from playtrail.operators.joins import lookup_join
from playtrail.operators.pages import calendar_columns
from playtrail.operators.selection import Selection
from playtrail.plans.publish import mark_outdated, refresh_changed
from playtrail.plans.rollups import invalidate_sketches
from playtrail.plans.steps import append_new_plays, remove_plays
from playtrail.session import run_concurrently, materialize
from playtrail.sources.layout import (
    ARTIST_TOTALS,
    COUNTERS,
    SUMMARY_TABLES,
    HISTORY,
    REPORTS,
    RETIRED_IDS,
    SNAPSHOTS,
    UNMERGED_PLAYS,
)
from playtrail.sources.store import Commit, Store, Table


def merge_accounts(
    store: Store,
    listeners: DataFrame,
    as_of: date | None = None,
    min_events: int = MIN_SHARED_EVENTS,
) -> DataFrame:
    """Merge ids that share ``min_events`` plays, and return ``classify_merged_plays`` for the retired ids' plays.

    Moved plays are appended to the account's history like imported plays, but also increment its counter, and its
    documents are republished. The remaining plays go to ``UNMERGED_PLAYS``. The counters, digests and documents
    of retired ids are deleted, and ``RETIRED_IDS`` maps each retired id to its account. Pages polled under a
    retired id after the merge are attributed to that account.
    """
    with store.commit() as commit:
        accounts = materialize(find_linked_accounts(commit.read(HISTORY), min_events))
        classified_plays = materialize(
            classify_merged_plays(commit.read(HISTORY), accounts, listeners)
        )
        if not accounts.isEmpty():
            _apply_account_merges(
                commit, accounts.filter("listener_id != account_id"), classified_plays
            )
            refresh_changed(commit, listeners, as_of)
    return classified_plays


def _apply_account_merges(
    commit: Commit, id_mapping: DataFrame, classified_plays: DataFrame
) -> None:
    retired = Selection.of(id_mapping.select("listener_id"))
    remapped = classified_plays.withColumns(
        {"retired_id": F.col("listener_id"), "listener_id": F.col("account_id")}
    )
    remove_plays(commit, retired.keys)
    plays_to_move = remapped.filter("outcome = 'moved'").withColumnRenamed(
        "play_id", "former_id"
    )
    moved_plays = append_new_plays(commit, plays_to_move, arrival=["former_id"])
    run_concurrently(
        commit.spark,
        lambda: commit.append(
            UNMERGED_PLAYS, calendar_columns(remapped.filter("outcome != 'moved'"))
        ),
        lambda: _transfer_counters(commit, moved_plays, retired),
        lambda: _update_successors(commit, id_mapping),
        lambda: mark_outdated(commit, moved_plays),
        *(
            partial(_delete_retired_rows, commit, table, retired)
            for table in (SNAPSHOTS, REPORTS, ARTIST_TOTALS, *SUMMARY_TABLES)
        ),
    )
    invalidate_sketches(commit)


def _transfer_counters(
    commit: Commit, moved_plays: DataFrame, retired: Selection
) -> None:
    increments = materialize(
        moved_plays.groupBy("listener_id").agg(F.count("*").alias("new_plays"))
    )
    totals = with_total_plays(
        increments, commit.read(COUNTERS, increments.select("listener_id"))
    )
    commit.upsert(
        COUNTERS,
        totals.withColumnRenamed("total_plays", "play_count"),
        removed=retired.keys,
    )


def _update_successors(commit: Commit, id_mapping: DataFrame) -> None:
    """Map newly retired ids to their accounts, and repoint any ids that were previously merged into them."""
    previously_merged = lookup_join(commit.read(RETIRED_IDS), id_mapping, "listener_id")
    updates = id_mapping.withColumn("retired_id", F.col("listener_id")).unionByName(
        previously_merged
    )
    commit.upsert(RETIRED_IDS, updates.withColumn("listener_id", F.col("account_id")))


def _delete_retired_rows(commit: Commit, table: Table, retired: Selection) -> None:
    if commit.paths(table):
        retired_rows = commit.read(table, retired)
        commit.upsert(table, retired_rows.limit(0), removed=retired_rows)
