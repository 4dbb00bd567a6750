"""Write steps shared by the ingest jobs. Each runs within a single commit."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playtrail.operators.counters import build_ledger_entries
from playtrail.operators.groups import union_all
from playtrail.operators.history import count_by_date, new_plays
from playtrail.operators.joins import is_broadcastable, lookup_join
from playtrail.operators.pages import calendar_columns, faults
from playtrail.operators.ranking import assign_row_numbers
from playtrail.operators.selection import Selection
from playtrail.operators.settings import resolve_settings
from playtrail.schemas import ARRIVAL_ORDER, PAGE_KEY
from playtrail.session import run_concurrently, create_empty_df, materialize
from playtrail.sources.layout import (
    COUNTERS,
    HISTORY,
    LEDGER,
    REJECTED_ITEMS,
    RETIRED_IDS,
)
from playtrail.sources.partitions import DATE_PARTITION_PREFIX
from playtrail.sources.store import Commit, Version

log = logging.getLogger(__name__)

LAST_PLAY_ID = "last_play_id"


class RejectedInputError(ValueError):
    """Raised in strict mode, before anything is written, for input that would otherwise be quarantined."""


def validate_settings(listeners: DataFrame, strict: bool = False) -> None:
    """Log a warning for unknown time zones and out-of-range sizes, or raise if ``strict`` is set."""
    invalid = resolve_settings(listeners).filter(~F.col("is_valid"))
    count, example = invalid.agg(F.count("*"), F.min("listener_id")).first()
    message = f"the settings of {count} listeners are invalid, for example those of listener {example}"
    if count and strict:
        raise RejectedInputError(message)
    if count:
        log.warning(message)


def prune_settings(df: DataFrame, listeners: DataFrame) -> DataFrame:
    """Return the settings, filtered to the listeners in ``df`` if they are too large for a broadcast join."""
    return (
        listeners
        if is_broadcastable(listeners)
        else materialize(Selection.of(df.select("listener_id")).narrow(listeners))
    )


def remap_retired_ids(version: Version, df: DataFrame) -> DataFrame:
    """Replace each retired ``listener_id`` with the id of the account it was merged into."""
    if not version.paths(RETIRED_IDS):
        return df
    id_mapping = version.read(RETIRED_IDS).toDF("listener_id", "_account_id")
    joined = lookup_join(df, id_mapping, "listener_id", "left")
    return joined.withColumn(
        "listener_id", F.coalesce("_account_id", "listener_id")
    ).select(*df.columns)


def raise_on_faults(validated_items: DataFrame) -> None:
    """Raise ``RejectedInputError`` if any item or page in ``validated_items`` has a fault."""
    if example := faults(validated_items).first():
        raise RejectedInputError(
            f"the pages hold faults, for example {example.asDict()}"
        )


def quarantine_faults(commit: Commit, validated_items: DataFrame) -> None:
    """Upsert the faults in the materialized ``validated_items`` into ``REJECTED_ITEMS``, with their reasons.

    Revalidating a page clears any faults that no longer apply, e.g. after a time zone correction.
    """
    previous_faults = commit.read(
        REJECTED_ITEMS, validated_items.filter("item_pos <= 0").select(*PAGE_KEY)
    )
    if size_hint := faults(validated_items).count() or previous_faults.count():
        commit.upsert(
            REJECTED_ITEMS,
            faults(validated_items).hint("rebalance"),
            removed=previous_faults,
            size=size_hint,
        )


def last_play_id(version: Version) -> int:
    """Return the highest ``play_id`` assigned so far. Only an externally created history requires a scan."""
    if LAST_PLAY_ID in version.marks:
        return version.marks[LAST_PLAY_ID]
    return version.read(HISTORY).agg(F.max("play_id")).first()[0] or 0


def add_plays(
    commit: Commit, incoming: DataFrame, arrival: Sequence[str] = ARRIVAL_ORDER
) -> DataFrame:
    """Deduplicate the materialized ``incoming`` plays against the history, then append and return the new rows."""
    date_counts, incoming_listeners, last_id = run_concurrently(
        commit.spark,
        lambda: count_by_date(incoming),
        lambda: Selection.of(incoming.select("listener_id")),
        lambda: last_play_id(commit),
    )
    deduplicated = new_plays(
        incoming,
        commit.on_days(date_counts).read(HISTORY, where=incoming_listeners.condition),
        arrival,
        date_counts,
    )
    return append_new_plays(commit, deduplicated, arrival, last_id)


def to_history_rows(
    plays: DataFrame, arrival: Sequence[str], last_id: int
) -> tuple[DataFrame, int]:
    """Return new plays as history rows, and their count. Ids start after ``last_id``, ordered by listener and ``arrival``."""
    numbered, count = assign_row_numbers(
        plays, ["listener_id", *arrival], "play_id", start=last_id + 1
    )
    rows = union_all(
        create_empty_df(plays.sparkSession, HISTORY.schema), calendar_columns(numbered)
    )
    return rows.select(*HISTORY.columns), count


def append_new_plays(
    commit: Commit, plays: DataFrame, arrival: Sequence[str], last_id: int | None = None
) -> DataFrame:
    """Append plays whose keys are known to be unique and new to the history, and return the appended rows.

    All rows are written to one folder, sorted by date, because partitioning by date would create a small file
    for every date with a late-arriving play. Compaction moves them into date partitions later.
    """
    last_id = last_play_id(commit) if last_id is None else last_id
    added_plays, count = to_history_rows(plays, arrival, last_id)
    added_plays = added_plays.withColumn("created_at", F.lit(commit.started_at))
    if count:
        commit.append(
            HISTORY, added_plays.sortWithinPartitions("played_at_date", "play_id")
        )
        commit.marks[LAST_PLAY_ID] = last_id + count
    return added_plays


def remove_plays(commit: Commit, listeners: DataFrame) -> None:
    """Delete all plays of the materialized ``listeners`` from the history. Their play ids are never reused.

    Date partitions are rewritten only if they contain a play by one of these listeners.
    """
    commit.marks[LAST_PLAY_ID] = last_play_id(commit)
    is_partitioned = any(
        DATE_PARTITION_PREFIX in path for path in commit.paths(HISTORY)
    )

    def exclude_listeners(plays: DataFrame) -> DataFrame:
        remaining = lookup_join(plays, listeners, "listener_id", "left_anti")
        if not is_partitioned:
            return remaining
        return remaining.hint("rebalance", "played_at_date").sortWithinPartitions(
            "played_at_date", "listener_id"
        )

    if date_counts := count_by_date(commit.read(HISTORY, listeners)):
        commit.rewrite_dates(HISTORY, date_counts, exclude_listeners, is_partitioned)


def increment_counters(
    commit: Commit, validated_items: DataFrame, added_plays: DataFrame
) -> None:
    """Record each polled page in the ledger, and increment its listener's counter by the number of plays it added.

    A page already in the ledger is recorded again only if it added plays this time, e.g. after its
    listener's time zone was corrected.
    """
    poll_key = ["batch_id", "listener_id"]
    polls = materialize(
        union_all(
            validated_items.select(*poll_key), added_plays.select(*poll_key, "play_id")
        )
        .groupBy(*poll_key)
        .agg(F.count("play_id").alias("new_plays"))
    )
    min_batch, max_batch = polls.agg(F.min("batch_id"), F.max("batch_id")).first()
    if min_batch is None:
        return
    empty_polls = polls.filter("new_plays = 0").select(*poll_key)
    polled_listeners = Selection.of(polls.select("listener_id"))
    existing_entries = commit.read(
        LEDGER, empty_polls, where=F.col("batch_id").between(min_batch, max_batch)
    )
    entries = materialize(
        build_ledger_entries(
            polls.join(existing_entries, poll_key, "left_anti"),
            commit.read(COUNTERS, polled_listeners),
        )
    )
    commit.append(LEDGER, entries)
    totals = entries.groupBy("listener_id").agg(
        F.max("total_plays").alias("play_count")
    )
    commit.upsert(COUNTERS, totals, size=polled_listeners.count)
