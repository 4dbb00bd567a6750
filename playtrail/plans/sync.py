"""Jobs that ingest polled pages and snapshot files into a store.

Each job runs as one atomic commit: a failure leaves the store unchanged, so the job is safe to
retry. Rerunning a job after it has succeeded inserts no new plays.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playtrail.functions.numbers import coalesce_zero
from playtrail.operators.groups import (
    distinct_listener_ids,
    full_outer_join_all,
    union_all,
)
from playtrail.operators.history import new_plays, with_utc_timestamps
from playtrail.operators.joins import lookup_join, skew_join
from playtrail.operators.pages import (
    PAGE_LEVEL_POS,
    validate_items,
    normalize_plays,
    find_duplicate_pages,
    valid_plays,
)
from playtrail.operators.rolling import replay_polls
from playtrail.operators.selection import Selection
from playtrail.operators.snapshots import (
    render_snapshots,
    classify_snapshots,
    valid_snapshot_entries,
)
from playtrail.plans.digests import count_history_plays, update_digests
from playtrail.plans.publish import mark_outdated, refresh_changed, save_snapshots
from playtrail.plans.steps import (
    add_plays,
    increment_counters,
    to_history_rows,
    validate_settings,
    quarantine_faults,
    remap_retired_ids,
    raise_on_faults,
    prune_settings,
)
from playtrail.schemas import ARRIVAL_ORDER, CALENDAR_COLUMNS, LISTENER_KEY
from playtrail.session import run_concurrently, materialize
from playtrail.sources.layout import COUNTERS, REJECTED_ITEMS, RETIRED_IDS
from playtrail.sources.store import Commit, Store

_PAGE_ORDER = ("batch_id", "page_file", "item_pos")


def sync_plays(
    store: Store,
    pages: DataFrame,
    listeners: DataFrame,
    snapshots: DataFrame | None = None,
    as_of: date | None = None,
    strict: bool = False,
    publish: bool = True,
    everyone: bool = False,
) -> DataFrame:
    """Backfill from ``snapshots``, merge ``pages``, update the counters and republish changed documents.

    Returns inserted and rejected counts and the updated totals for each listener with a page or a
    snapshot. With ``everyone``, all other listeners are included too, which requires full table scans.
    With ``strict``, invalid settings or any invalid page or item raise ``RejectedInputError`` instead.
    If ``publish`` is false, publishing is deferred to the next run that enables it.
    """
    with store.commit() as commit:
        return sync_in_commit(
            commit, pages, listeners, snapshots, as_of, strict, publish, everyone
        )


def sync_in_commit(
    commit: Commit,
    pages: DataFrame,
    listeners: DataFrame,
    snapshots: DataFrame | None = None,
    as_of: date | None = None,
    strict: bool = False,
    publish: bool = True,
    everyone: bool = False,
) -> DataFrame:
    """Run ``sync_plays`` within an existing commit."""
    validated, inserted = ingest(
        commit, pages, listeners, snapshots, strict, digest=publish
    )
    if publish:
        refresh_changed(commit, listeners, as_of)

    is_rejected_item = F.col("reason").isNotNull() & (
        F.col("item_pos") != PAGE_LEVEL_POS
    )
    id_dfs = [
        df.select("listener_id")
        for df in (snapshots, listeners if everyone else None)
        if df is not None
    ]
    selection = (
        None
        if everyone
        else Selection.of(materialize(distinct_listener_ids(validated, *id_dfs)))
    )
    metrics = full_outer_join_all(
        LISTENER_KEY,
        inserted.groupBy("listener_id").agg(
            F.count_if(F.col("batch_id").isNull()).alias("migrated_plays"),
            F.count("batch_id").alias("new_plays"),
        ),
        validated.groupBy("listener_id").agg(
            F.count_if(is_rejected_item).alias("rejected_items")
        ),
        commit.read(COUNTERS, selection).withColumnRenamed("play_count", "total_plays"),
        count_history_plays(commit, selection),
        *id_dfs,
    )
    return metrics.fillna(0).withColumn(
        "refreshed", F.lit(publish) & (F.col("new_plays") > 0)
    )


def ingest(
    commit: Commit,
    pages: DataFrame,
    listeners: DataFrame,
    snapshots: DataFrame | None = None,
    strict: bool = False,
    digest: bool = False,
) -> tuple[DataFrame, DataFrame]:
    """Run a sync within an existing commit, without publishing. Returns the validated items and inserted plays.

    With ``digest``, the digests needed by a subsequent refresh are updated concurrently with the counters.
    """
    validated, migrated, _ = run_concurrently(
        commit.spark,
        lambda: _validate_pages(commit, pages, listeners, strict),
        lambda: (
            []
            if snapshots is None
            else [
                _snapshot_plays(
                    _exclude_retired_snapshots(commit, snapshots), listeners
                )
            ]
        ),
        lambda: validate_settings(listeners, strict),
    )
    inserted = add_plays(
        commit, _union_incoming_plays(validated, *migrated), _PAGE_ORDER
    )
    polled = inserted.filter(F.col("batch_id").isNotNull())
    run_concurrently(
        commit.spark,
        lambda: increment_counters(commit, validated, polled),
        lambda: quarantine_faults(commit, validated),
        lambda: mark_outdated(commit, polled),
        lambda: update_digests(commit, listeners) if digest else None,
    )
    return validated, inserted


def preview_sync(
    history: DataFrame, pages: DataFrame, listeners: DataFrame, snapshots: DataFrame
) -> DataFrame:
    """Dry-run a sync and return the plays it would insert, as they would be stored except for ``created_at``."""
    incoming = _union_incoming_plays(
        materialize(validate_items(pages, listeners)),
        _snapshot_plays(snapshots, listeners),
    )
    return to_history_rows(
        new_plays(incoming, history),
        ARRIVAL_ORDER,
        history.agg(F.max("play_id")).first()[0] or 0,
    )[0]


def reject_items(
    store: Store, pages: DataFrame, listeners: DataFrame, strict: bool = False
) -> DataFrame:
    """Validate pages and quarantine invalid records without ingesting plays. Returns the full quarantine table."""
    with store.commit() as commit:
        quarantine_faults(commit, _validate_pages(commit, pages, listeners, strict))
    return commit.read(REJECTED_ITEMS)


def append_plays(
    store: Store, pages: DataFrame, listeners: DataFrame, strict: bool = False
) -> DataFrame:
    """Backfill the history from pages without updating counters or documents. Returns the inserted plays."""
    with store.commit() as commit:
        validated = _validate_pages(commit, pages, listeners, strict)
        quarantine_faults(commit, validated)
        inserted = add_plays(commit, _union_incoming_plays(validated), _PAGE_ORDER)
    return inserted


def migrate_snapshot(
    store: Store, snapshots: DataFrame, listeners: DataFrame
) -> DataFrame:
    """Backfill the history from snapshots without updating the counters. Returns the inserted plays."""
    with store.commit() as commit:
        return migrate_in_commit(commit, snapshots, listeners)


def migrate_in_commit(
    commit: Commit, snapshots: DataFrame, listeners: DataFrame
) -> DataFrame:
    """Run ``migrate_snapshot`` within an existing commit."""
    return add_plays(
        commit,
        _snapshot_plays(_exclude_retired_snapshots(commit, snapshots), listeners),
        arrival=["item_pos"],
    )


def roll_snapshot(
    store: Store,
    snapshots: DataFrame,
    pages: DataFrame,
    listeners: DataFrame,
    counters: DataFrame,
) -> DataFrame:
    """Apply polled pages to snapshots without using the history, and save the snapshots with new entries.

    Returns the resulting entries of all snapshots, with ``total_plays``. For a changed snapshot this is the
    listener's counter plus all appended items, including any later evicted; the others keep their previous total.
    """
    entries = materialize(
        replay_polls(
            valid_snapshot_entries(snapshots),
            normalize_plays(pages, listeners),
            listeners,
        )
    )
    counts = entries.groupBy("listener_id").agg(
        F.count("*").alias("length"), F.max("appended").alias("gain")
    )
    total = F.when(
        F.col("gain") > 0, coalesce_zero("play_count") + F.col("gain")
    ).otherwise(F.col("total_plays"))
    totals = full_outer_join_all(
        LISTENER_KEY,
        counts,
        counters,
        classify_snapshots(snapshots).select("listener_id", "total_plays"),
    )
    totals = materialize(
        totals.select("listener_id", "length", total.alias("total_plays"))
    )
    entries_with_totals = skew_join(entries, totals, "listener_id")
    with store.commit() as commit:
        if not entries.filter("appended > 0").isEmpty():
            changed = entries_with_totals.filter("appended > 0").withColumn(
                "recency", F.expr("int(length - item_pos)")
            )
            updated_counters = totals.selectExpr(
                "listener_id", "total_plays AS play_count"
            )
            save_snapshots(commit, render_snapshots(changed, updated_counters))
    return entries_with_totals.drop("appended", "length")


def _union_incoming_plays(validated: DataFrame, *migrated: DataFrame) -> DataFrame:
    """Union polled and migrated plays. Snapshot entries have a null ``batch_id``, so they sort before polled items."""
    return union_all(valid_plays(validated).drop(*CALENDAR_COLUMNS), *migrated)


def _validate_pages(
    commit: Commit, pages: DataFrame, listeners: DataFrame, strict: bool
) -> DataFrame:
    pages = remap_retired_ids(commit, pages)
    duplicate_pages = (
        None
        if "page_file" in pages.columns
        else materialize(find_duplicate_pages(pages))
    )
    validated = materialize(
        validate_items(pages, prune_settings(pages, listeners), duplicate_pages)
    )
    if strict:
        raise_on_faults(validated)
    return (
        validated
        if "page_file" in validated.columns
        else validated.withColumn("page_file", F.lit(""))
    )


def _exclude_retired_snapshots(commit: Commit, snapshots: DataFrame) -> DataFrame:
    """Drop the snapshots of listener ids retired by a merge.

    They would reinsert plays under the retired id, in a time zone that may differ from the account's.
    """
    if not commit.paths(RETIRED_IDS):
        return snapshots
    return lookup_join(
        snapshots,
        commit.read(RETIRED_IDS).selectExpr("retired_id AS listener_id"),
        "listener_id",
        "anti",
    )


def _snapshot_plays(snapshots: DataFrame, listeners: DataFrame) -> DataFrame:
    return materialize(
        with_utc_timestamps(
            valid_snapshot_entries(snapshots.select("listener_id", "payload")),
            listeners,
        )
    )
