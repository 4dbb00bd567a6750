"""Rollup tables, maintained incrementally from the plays added to the history since their last update.

Each table's watermark is the last ``play_id`` it has processed. The watermark is saved in the same commit as the
rows, so a repeated or interrupted update never double-counts a play.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playtrail.functions.numbers import coalesce_zero
from playtrail.operators.charts import explode_artist_credits
from playtrail.operators.selection import Selection
from playtrail.operators.sketches import daily_sketches, merge_sketches
from playtrail.plans.steps import LAST_PLAY_ID, last_play_id
from playtrail.session import materialize
from playtrail.sources.layout import (
    ARTIST_TOTALS,
    DAILY_SKETCHES,
    HISTORY,
    LISTENER_METRICS,
)
from playtrail.sources.store import Commit, Store, Table, Version

ROLLUPS = (ARTIST_TOTALS, DAILY_SKETCHES, LISTENER_METRICS)


def update_artist_totals(store: Store) -> DataFrame:
    """Merge new plays into each listener's artist totals.

    Returns the full table, with the number of credits ``added`` by this update and each row's ``merge_action``.
    """
    with store.commit() as commit:
        plays = consume_unprocessed_plays(commit, ARTIST_TOTALS)
        if plays is not None:
            increments = materialize(
                explode_artist_credits(plays)
                .groupBy(*ARTIST_TOTALS.key)
                .agg(
                    F.count("*").alias("gain"), F.max("played_at_local").alias("latest")
                )
            )
            existing = commit.read(ARTIST_TOTALS, increments.select(*ARTIST_TOTALS.key))
            merged = increments.join(
                existing, list(ARTIST_TOTALS.key), "left"
            ).withColumns(
                {
                    "plays": coalesce_zero("plays") + F.col("gain"),
                    "last_played_at": F.greatest("last_played_at", "latest"),
                    "added": F.col("gain"),
                    "merged_in": F.lit(commit.number).cast("long"),
                }
            )
            commit.upsert(ARTIST_TOTALS, merged)

    added = F.when(F.col("merged_in") == commit.number, F.col("added")).otherwise(0)
    action = (
        F.when(added == 0, "unchanged")
        .when(added == F.col("plays"), "inserted")
        .otherwise("updated")
    )
    return commit.read(ARTIST_TOTALS).select(
        *ARTIST_TOTALS.key,
        "plays",
        added.alias("added"),
        "last_played_at",
        action.alias("merge_action"),
    )


def update_daily_sketches(store: Store) -> DataFrame:
    """Merge new plays, including late-arriving ones, into the sketches for their dates, and return all sketches."""
    with store.commit() as commit:
        plays = consume_unprocessed_plays(commit, DAILY_SKETCHES)
        if plays is not None:
            sketches = daily_sketches(plays)
            if commit.paths(DAILY_SKETCHES):
                new_sketches = materialize(sketches)
                existing = commit.read(
                    DAILY_SKETCHES, new_sketches.select("played_at_date")
                )
                sketches = merge_sketches(
                    new_sketches.unionByName(existing), "played_at_date"
                )
            commit.upsert(DAILY_SKETCHES, sketches)
    return commit.read(DAILY_SKETCHES)


def invalidate_rollups(commit: Commit) -> None:
    """Reset the rollup watermarks to force a full rebuild after stored plays have changed."""
    for table in ROLLUPS:
        commit.marks.pop(table.name, None)


def invalidate_sketches(commit: Commit) -> None:
    """Clear the sketches to force a full rebuild, because a listener cannot be removed from a sketch."""
    commit.clear(DAILY_SKETCHES)
    commit.marks.pop(DAILY_SKETCHES.name, None)


def read_unprocessed_plays(
    version: Version, table: Table, selection: Selection | None = None
) -> DataFrame:
    """Read the plays past the table's watermark, skipping folders written before its last update."""
    watermark = version.marks.get(table.name)
    if watermark is None:
        return version.read(HISTORY, selection)
    return version.read(
        HISTORY,
        selection,
        version.marks.get(_commit_watermark_key(table), 0),
        F.col("play_id") > watermark,
    )


def consume_unprocessed_plays(commit: Commit, table: Table) -> DataFrame | None:
    """Return ``read_unprocessed_plays`` and advance the table's watermark, or return ``None`` if it is up to date."""
    watermark = commit.marks.get(table.name)
    last_id = last_play_id(commit)
    if watermark == last_id:
        return None
    if watermark is None:
        commit.clear(table)
    plays = read_unprocessed_plays(commit, table)
    # This commit may still add plays, so only the previous commit counts as fully processed.
    commit.marks |= {
        table.name: last_id,
        _commit_watermark_key(table): commit.number - 1,
        LAST_PLAY_ID: last_id,
    }
    return plays


def _commit_watermark_key(table: Table) -> str:
    return f"{table.name}/covered_commit"
