"""Erase long-inactive listeners from every table in a store.

Erasure is a single atomic commit, so an interrupted run deletes no rows and the next run redoes it in full.
Afterwards, no live folder contains any row of an erased listener, including rows superseded by later ones.
Superseded folders are deleted if this run wrote them. The library must not delete published files or folders from
earlier runs, so the result lists those per listener on every run until they have been removed.
"""

import logging
from collections.abc import Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playtrail.functions.numbers import coalesce_zero
from playtrail.operators.groups import full_outer_join_all, union_all
from playtrail.operators.joins import lookup_join
from playtrail.plans.folders import list_document_files, list_output_folders
from playtrail.plans.rollups import invalidate_sketches
from playtrail.plans.steps import remap_retired_ids, remove_plays
from playtrail.schemas import LISTENER_KEY
from playtrail.session import run_concurrently, create_empty_df, materialize
from playtrail.sources import layout
from playtrail.sources.layout import (
    COUNTERS,
    HISTORY,
    INPUT_TABLES,
    POLL_PAGES,
    REPORTS,
    RETIRED_IDS,
    SNAPSHOTS,
)
from playtrail.sources.listing import uri_to_path
from playtrail.sources.store import Commit, Store, Table, Version
from playtrail.sources.tables import Tables

log = logging.getLogger(__name__)

# Deduplication key, together with listener_id, for tables where a row may have been ingested twice.
_ROW_ID_COLUMNS = {POLL_PAGES: "batch_id", layout.TRACK_EXPORTS: "row_id"}


def register_inputs(store: Store, inputs: Tables) -> None:
    """Register the input tables (settings, pages, snapshot files, backups and exports) that are not yet in the store."""
    with store.commit() as commit:
        for name, table in INPUT_TABLES.items():
            if not commit.paths(table) and (path := inputs.path(name)):
                commit.adopt(table, path)


def erase_listeners(
    store: Store,
    cutoff: datetime,
    polls: DataFrame | None = None,
    tables: Sequence[Table] = layout.TABLES,
) -> DataFrame:
    """Erase listeners whose last play and last poll are before ``cutoff``, and return an audit row for every listener.

    ``polls`` (``listener_id``, ``fetched_at``) count as activity in addition to the stored poll pages. Listeners
    with no plays and no polls are retained. ``rows_removed`` and ``rows_left`` count the distinct live rows
    in the history, the counters and the registered input tables. ``documents_left`` counts the files in the
    store's output folders, or the stored documents if there is no output folder.

    ``awaiting_deletion`` lists the superseded folders and document files that still contain data for a listener
    who is no longer in the store, including one erased by an earlier run. Erasure is complete when it is empty.
    Raises ``ValueError`` if the store has a table that is not in ``tables``, so that no table is missed.

    The names of ingested files are retained, otherwise a sync would ingest those pages again. Streaming
    checkpoints and the source files of adopted tables are also left in place.
    """
    if cutoff.tzinfo is None:
        raise ValueError(f"the cutoff {cutoff} needs a time zone")
    with store.commit() as commit:
        if undeclared_tables := set(commit.folders).difference(
            table.name for table in tables
        ):
            raise ValueError(
                f"cannot erase from the undeclared tables {sorted(undeclared_tables)}"
            )
        listener_status = full_outer_join_all(
            LISTENER_KEY,
            _last_activity(commit, polls),
            _row_counts(commit, "rows_before"),
        )
        listener_status = materialize(
            listener_status.withColumn(
                "erased", F.coalesce(F.col("last_active_at") < cutoff, F.lit(False))
            )
        )
        inactive_listeners = listener_status.filter("erased").select("listener_id")
        if not inactive_listeners.isEmpty():
            _delete_listener_rows(commit, inactive_listeners, tables)
    superseded_folders = store.discard_superseded()

    document_files = list_document_files(commit, *list_output_folders(commit))
    stored_documents = union_all(
        *(
            commit.read(table).select("listener_id").distinct()
            for table in (SNAPSHOTS, REPORTS)
        )
    )
    document_counts = (
        (document_files if list_output_folders(commit) else stored_documents)
        .groupBy("listener_id")
        .count()
    )
    orphaned_paths = _find_orphaned_paths(
        commit,
        tables,
        union_all(document_files, _find_listener_folders(commit, superseded_folders)),
    )
    if pending_count := orphaned_paths.count():
        log.warning(
            "%d erased listeners still have data in files that await deletion",
            pending_count,
        )
    return full_outer_join_all(
        LISTENER_KEY,
        listener_status,
        _row_counts(commit, "rows_left"),
        document_counts,
        orphaned_paths,
    ).select(
        "listener_id",
        "last_active_at",
        F.coalesce("erased", F.col("paths").isNotNull()).alias("erased"),
        (coalesce_zero("rows_before") - coalesce_zero("rows_left")).alias(
            "rows_removed"
        ),
        coalesce_zero("rows_left").alias("rows_left"),
        coalesce_zero("count").alias("documents_left"),
        F.coalesce("paths", F.array()).alias("awaiting_deletion"),
    )


def _find_listener_folders(version: Version, folders: Sequence[str]) -> DataFrame:
    """Search ``folders`` recursively and return each listener with the ``path`` of every Parquet folder containing their rows."""
    if not folders:
        return create_empty_df(version.spark, "listener_id BIGINT, path STRING")
    df = version.spark.read.schema("listener_id BIGINT").parquet(
        *folders, recursiveFileLookup=True
    )
    listener_files = df.select("listener_id", "_metadata.file_path").dropna().distinct()
    return listener_files.select(
        "listener_id",
        F.regexp_replace(uri_to_path(F.col("file_path")), r"/[^/]+\z", "").alias(
            "path"
        ),
    )


def _find_orphaned_paths(
    version: Version, tables: Sequence[Table], listener_paths: DataFrame
) -> DataFrame:
    """Collect the ``paths`` of each listener in ``listener_paths`` who is not in any live table."""
    if listener_paths.isEmpty():
        return create_empty_df(version.spark, "listener_id BIGINT, paths ARRAY<STRING>")
    listener_id_dfs = (
        version.read(table).select("listener_id")
        for table in tables
        if "listener_id" in table.columns
    )
    known_ids = union_all(
        *listener_id_dfs,
        version.read(RETIRED_IDS).selectExpr("retired_id AS listener_id"),
    )
    orphaned_ids = (
        listener_paths.select("listener_id")
        .distinct()
        .join(known_ids.distinct(), "listener_id", "left_anti")
    )
    orphaned_paths = lookup_join(
        listener_paths, materialize(orphaned_ids), "listener_id", "left_semi"
    )
    return materialize(
        orphaned_paths.groupBy("listener_id").agg(
            F.sort_array(F.collect_set("path")).alias("paths")
        )
    )


def _last_activity(version: Version, polls: DataFrame | None) -> DataFrame:
    sources = [
        (version.read(HISTORY), "played_at_utc"),
        (version.read(POLL_PAGES), "fetched_at"),
    ]
    if polls is not None:
        sources.append((polls, "fetched_at"))
    events = union_all(
        *(
            df.select("listener_id", F.col(timestamp_col).alias("active_at"))
            for df, timestamp_col in sources
        )
    )
    latest_activity = (
        remap_retired_ids(version, events)
        .groupBy("listener_id")
        .agg(F.max("active_at").alias("last_active_at"))
    )
    # A retired id inherits its account's last activity, so its backups and pages are erased with that account.
    retired_activity = (
        version.read(RETIRED_IDS)
        .join(latest_activity, "listener_id")
        .select("retired_id", "last_active_at")
    )
    return latest_activity.union(retired_activity)


def _row_counts(version: Version, output_col: str) -> DataFrame:
    def read_listener_ids(table: Table) -> DataFrame:
        df = version.read(table)
        if table in _ROW_ID_COLUMNS:
            df = df.select("listener_id", _ROW_ID_COLUMNS[table]).distinct()
        return df.select("listener_id")

    all_rows = union_all(
        *map(read_listener_ids, (HISTORY, COUNTERS, *INPUT_TABLES.values()))
    )
    return all_rows.groupBy("listener_id").agg(F.count("*").alias(output_col))


def _delete_listener_rows(
    commit: Commit, listener_ids: DataFrame, tables: Sequence[Table]
) -> None:
    listener_tables = {
        table
        for table in tables
        if commit.paths(table) and "listener_id" in table.columns
    }
    purge_tasks = (
        partial(commit.purge, table, listener_ids)
        for table in listener_tables - {HISTORY}
    )
    run_concurrently(
        commit.spark, partial(remove_plays, commit, listener_ids), *purge_tasks
    )
    invalidate_sketches(commit)
