"""Publish each listener's snapshot and report.

Each document is a row keyed by listener, so publishing for a subset of listeners writes only their rows.
Every published version is retained as a backup, with its commit number as ``backup_id``.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playtrail.functions.zones import today
from playtrail.operators.history import sort_for_compression, repartition_by_listener
from playtrail.operators.reports import with_report
from playtrail.operators.selection import Selection
from playtrail.operators.settings import get_defaults, with_settings
from playtrail.operators.snapshots import (
    build_snapshots,
    render_snapshots,
    classify_snapshots,
)
from playtrail.operators.summary import stats_summary
from playtrail.plans.digests import (
    build_report_summaries,
    update_digests,
    update_recent_plays,
)
from playtrail.session import run_concurrently, materialize
from playtrail.sources.layout import (
    COUNTERS,
    HISTORY,
    LISTENER_METRICS,
    STALE_LISTENERS,
    REPORT_BACKUPS,
    REPORTS,
    SNAPSHOT_BACKUPS,
    SNAPSHOT_TAILS,
    SNAPSHOTS,
)
from playtrail.sources.store import Commit, Store


def save_snapshots(
    commit: Commit, snapshots: DataFrame, size_hint: int | None = None
) -> None:
    """Upsert ``snapshots`` by listener. ``size_hint`` is the approximate number of listeners."""
    commit.upsert(
        SNAPSHOTS,
        _with_commit_metadata(commit, snapshots),
        backup=SNAPSHOT_BACKUPS,
        size=size_hint,
    )


def publish_snapshots(commit: Commit, listeners: DataFrame) -> None:
    """Rebuild every listener's snapshot from the history."""
    counters = commit.read(COUNTERS)
    save_snapshots(
        commit,
        build_snapshots(commit.read(HISTORY), listeners, counters),
        counters.count() or None,
    )


def publish_reports(
    commit: Commit, listeners: DataFrame, as_of: date | None = None
) -> None:
    """Rebuild every listener's report from the history."""
    as_of = as_of or today(get_defaults(listeners).zone_name)
    counters = commit.read(COUNTERS)
    summaries = stats_summary(
        sort_for_compression(commit.read(HISTORY)),
        counters,
        listeners,
        as_of,
        charts=["artist"],
    )
    _save_reports(commit, summaries, counters.count() or None)


def publish(commit: Commit, listeners: DataFrame, as_of: date | None = None) -> None:
    """Rebuild every listener's snapshot and report from the history."""
    run_concurrently(
        commit.spark,
        lambda: publish_snapshots(commit, listeners),
        lambda: publish_reports(commit, listeners, as_of),
    )


def mark_outdated(commit: Commit, changed_plays: DataFrame) -> None:
    """Mark the listeners in ``changed_plays`` as stale for the next ``refresh_changed``."""
    if not changed_plays.isEmpty():
        commit.append(STALE_LISTENERS, changed_plays.select("listener_id").distinct())


def refresh_changed(
    commit: Commit, listeners: DataFrame, as_of: date | None = None
) -> None:
    """Republish documents only for listeners whose history has changed since the last refresh.

    The documents are identical to those from ``publish``, but are built from the listeners' digests.
    """
    if not commit.paths(STALE_LISTENERS):
        return
    stale = Selection.of(commit.read(STALE_LISTENERS))
    as_of = as_of or today(get_defaults(listeners).zone_name)
    update_digests(commit, listeners)
    counters, recent_plays, metrics = (
        commit.read(table, stale)
        for table in (COUNTERS, SNAPSHOT_TAILS, LISTENER_METRICS)
    )
    run_concurrently(
        commit.spark,
        lambda: save_snapshots(
            commit,
            render_snapshots(repartition_by_listener(recent_plays), counters),
            stale.count,
        ),
        lambda: _save_reports(
            commit, build_report_summaries(metrics, counters, as_of), stale.count
        ),
    )
    commit.clear(STALE_LISTENERS)


def resize_snapshots(store: Store, listeners: DataFrame) -> DataFrame:
    """Republish and return the snapshots affected by a ``snapshot_size`` change, without waiting for new plays.

    To extend a snapshot, the history is scanned backwards, reading only the dates needed to fill it.
    """
    with store.commit() as commit:
        update_digests(commit, listeners)
    with store.commit() as commit:
        current_sizes = (
            classify_snapshots(commit.read(SNAPSHOTS))
            .groupBy("listener_id")
            .agg(F.sum("entries").alias("entries"))
        )
        target_sizes = with_settings(
            commit.read(LISTENER_METRICS).select("listener_id", "plays"),
            listeners,
            "snapshot_size",
        )
        mismatched = target_sizes.join(current_sizes, "listener_id").filter(
            "least(plays, snapshot_size) != entries"
        )
        to_resize = Selection.of(materialize(mismatched.select("listener_id")))
        if to_resize.count:
            update_recent_plays(commit, to_resize, listeners)
            recent_plays = repartition_by_listener(
                commit.read(SNAPSHOT_TAILS, to_resize)
            )
            save_snapshots(
                commit,
                render_snapshots(recent_plays, commit.read(COUNTERS, to_resize)),
                to_resize.count,
            )
    return commit.read(SNAPSHOTS, to_resize)


def _save_reports(commit: Commit, summaries: DataFrame, size_hint: int | None) -> None:
    reports = with_report(summaries).withColumn(
        "top_artist", F.get("top_artists", 0)["name"]
    )
    commit.upsert(
        REPORTS,
        _with_commit_metadata(commit, reports),
        backup=REPORT_BACKUPS,
        size=size_hint,
    )


def _with_commit_metadata(commit: Commit, documents: DataFrame) -> DataFrame:
    metadata_cols = {
        "backup_id": F.lit(commit.number).cast("long"),
        "committed_at": F.lit(commit.started_at),
    }
    return documents.withColumns(metadata_cols)
