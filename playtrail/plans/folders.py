"""Scheduled file-to-file sync: ingest landed pages and write each listener's snapshot and report.

Ingested files and landing folder watermarks are recorded in the same commit as their plays. The store also
tracks the last commit whose documents were exported, so if a run fails before the export, the next run
completes it.
"""

import logging
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playtrail import schemas
from playtrail.operators.groups import union_all
from playtrail.operators.pages import PAGE_LEVEL_POS
from playtrail.operators.snapshots import to_document_fragments
from playtrail.plans.steps import RejectedInputError
from playtrail.plans.sync import migrate_in_commit, sync_in_commit
from playtrail.session import create_empty_df, materialize
from playtrail.sources import documents, files, landing
from playtrail.sources.layout import (
    LANDED_FILES,
    LANDING_WATERMARKS,
    REJECTED_ITEMS,
    REPORTS,
    SNAPSHOT_CHECKSUMS,
    SNAPSHOTS,
)
from playtrail.sources.listing import (
    DAY_DIR_PATTERN,
    FileListing,
    list_files,
    reopen_batches,
)
from playtrail.sources.store import Commit, Store, Version

log = logging.getLogger(__name__)

SNAPSHOT_FILE = "snapshot.json"
REPORT_FILE = "report.md"

_OUTPUT_WATERMARK_PREFIX = "documents/"


def sync_folders(
    store: Store,
    pages_folder: str,
    output_folder: str | None,
    listeners: DataFrame,
    snapshots: DataFrame | str | None = None,
    as_of: date | None = None,
    strict: bool = False,
    publish: bool = True,
    everyone: bool = False,
    sweep: bool = False,
    reread: bool = False,
) -> DataFrame:
    """Sync newly landed page files and overwrite the documents in ``output_folder`` for listeners with new plays.

    By default, only files past the previous run's watermarks and detectable changes before them are listed.
    ``sweep`` does a full listing, which also finds files added to a past day or rewritten in an old batch.
    ``reread`` also reprocesses every file, recovering items rejected for a time zone that has since been fixed.
    If ``snapshots`` is a folder path, the history is backfilled from it as in ``migrate_folder``.
    See ``sync_plays`` for the other arguments and the return value.
    """
    folder = files.qualify_path(store.spark, pages_folder)
    with store.commit() as commit:
        listing = (
            list_files(store.spark, folder)
            if sweep or reread
            else list_files_after_watermarks(commit, folder)
        )
        pages = ingest_page_files(commit, listing, strict, reread)
        if isinstance(snapshots, str):
            snapshots = ingest_snapshot_files(commit, snapshots, reread)
        result = sync_in_commit(
            commit, pages, listeners, snapshots, as_of, strict, publish, everyone
        )
        advance_watermarks(commit, folder, listing)
    if output_folder:
        write_documents(store, output_folder)
    return result


def migrate_folder(
    store: Store, snapshots_folder: str, listeners: DataFrame, reread: bool = False
) -> DataFrame:
    """Backfill the history from new or changed snapshot files and return the added plays.

    Unchanged files are skipped unless ``reread`` is set. This avoids looking up their plays in the history
    again and restoring the plays of an erased listener. A missing folder is treated as empty.
    """
    with store.commit() as commit:
        return migrate_in_commit(
            commit, ingest_snapshot_files(commit, snapshots_folder, reread), listeners
        )


def ingest_snapshot_files(
    commit: Commit, folder: str, reread: bool = False
) -> DataFrame:
    """Record checksums of listener folders where a file's name, size or mtime changed, and return their snapshots."""
    if not files.exists(commit.spark, folder):
        return create_empty_df(commit.spark, schemas.SNAPSHOT_FILES_SCHEMA)
    listing = list_files(commit.spark, folder)
    root = files.qualify_path(commit.spark, folder)
    listener_folder = F.concat_ws(
        "/listener_id=", F.lit(root), F.col("listener_id").cast("string")
    )
    listed = landing.add_ids_from_path(listing.files, "listener_id").withColumn(
        "folder", listener_folder
    )
    checksums = listed.groupBy("folder").agg(
        F.bit_xor(F.xxhash64("path", "bytes", "written_at")).alias("checksum")
    )
    changed = materialize(
        checksums.join(
            commit.read(SNAPSHOT_CHECKSUMS), SNAPSHOT_CHECKSUMS.columns, "left_anti"
        )
    )
    if not changed.isEmpty():
        commit.upsert(SNAPSHOT_CHECKSUMS, changed.hint("rebalance"))
    return landing.load_snapshot_files(
        listing, listed if reread else listed.join(changed, "folder", "left_semi")
    )


def list_files_after_watermarks(version: Version, folder: str) -> FileListing:
    """List files that may be new, looking back one day before the latest to catch polls that ran over midnight."""
    latest_day = version.marks.get(f"landing/{folder}", 0)
    return list_files(
        version.spark,
        folder,
        version.read(LANDING_WATERMARKS),
        date.fromordinal(max(latest_day - 1, 1)),
    )


def advance_watermarks(commit: Commit, folder: str, listing: FileListing) -> None:
    """Advance the landing watermarks past the listed files. Future dates do not advance the day watermark.

    A page that was unreadable in this commit may have been partially written, so the next run checks it again.
    """
    day = F.regexp_extract("path", f"/{DAY_DIR_PATTERN.pattern}/", 1).try_cast("date")
    file_count, latest_day = listing.files.agg(
        F.count("*"), F.max(F.when(day <= commit.started_at.date(), day))
    ).first()
    if latest_day:
        commit.marks[f"landing/{folder}"] = max(
            latest_day.toordinal(), commit.marks.get(f"landing/{folder}", 0)
        )
    if file_count and listing.marks is not None:
        other_watermarks = commit.read(LANDING_WATERMARKS).filter(
            ~F.col("path").startswith(f"{folder}/")
        )
        unreadable = commit.read(REJECTED_ITEMS, after=commit.number - 1).filter(
            F.col("item_pos") == PAGE_LEVEL_POS
        )
        commit.replace(
            LANDING_WATERMARKS,
            union_all(other_watermarks, reopen_batches(listing.marks, unreadable)).hint(
                "rebalance"
            ),
        )


def ingest_page_files(
    commit: Commit, listing: FileListing, strict: bool = False, reread: bool = False
) -> DataFrame:
    """Record the listed files not yet ingested at their current size, and return their pages.

    Invalid files are recorded with their fault and logged, or raise ``RejectedInputError`` if ``strict`` is set.
    """
    listed = landing.add_ids_from_path(listing.files, *landing.PAGE_ID_COLUMNS)
    file_key = ["path", "bytes"]
    batch_id = F.col("batch_id")
    min_batch, max_batch, has_null_batch = listed.agg(
        F.min(batch_id), F.max(batch_id), F.bool_or(batch_id.isNull())
    ).first()
    batch_filter = batch_id.between(min_batch, max_batch) | (
        batch_id.isNull() & F.lit(bool(has_null_batch))
    )
    ingested = commit.read(
        LANDED_FILES, listed.select(*file_key), where=batch_filter
    ).select(*file_key, F.lit(True).alias("seen"))
    listed = listed.join(ingested, file_key, "left")
    loaded = landing.load_page_files(
        listing, listed if reread else listed.filter("seen IS NULL")
    )
    new_files = loaded.filter("seen IS NULL")
    if error_message := landing.describe_invalid_files(new_files):
        if strict:
            raise RejectedInputError(error_message)
        log.warning(error_message)
    if not new_files.isEmpty():
        commit.append(
            LANDED_FILES,
            new_files.select(*LANDED_FILES.columns)
            .hint("rebalance")
            .sortWithinPartitions(batch_id),
        )
    return landing.select_pages(loaded)


def write_documents(
    store: Store, output_folder: str, only: DataFrame | None = None
) -> None:
    """Bring ``output/listener_id=<id>/`` up to date with the documents published since it was last written.

    A caller who knows better which files are out of date names them in ``only`` (``listener_id``, ``name``).
    """
    watermark_key = _OUTPUT_WATERMARK_PREFIX + files.qualify_path(
        store.spark, output_folder
    )
    with store.commit() as commit:
        last_exported = (
            commit.marks.get(watermark_key, 0)
            if files.exists(store.spark, output_folder)
            else 0
        )
        if only is None:
            needs_full_export = not last_exported and any(
                map(commit.paths, (SNAPSHOTS, REPORTS))
            )
            if (
                commit.marks.get(watermark_key) == commit.number - 1
                and not needs_full_export
            ):
                return
            fragments = read_published_fragments(commit, after=last_exported)
        else:
            fragments = read_published_fragments(commit).join(
                only, only.columns, "left_semi"
            )
        documents.write_document_files(fragments, output_folder)
        commit.marks[watermark_key] = commit.number


def read_published_fragments(version: Version, after: int = 0) -> DataFrame:
    """Read documents published after a commit as ``text`` fragments keyed by ``listener_id``, ``name`` and ``position``."""
    snapshots = to_document_fragments(version.read(SNAPSHOTS, after=after))
    reports = version.read(REPORTS, after=after).selectExpr(
        "listener_id", "0L AS position", "report AS text"
    )
    return union_all(
        snapshots.withColumn("name", F.lit(SNAPSHOT_FILE)),
        reports.withColumn("name", F.lit(REPORT_FILE)),
    )


def list_output_folders(version: Version) -> list[str]:
    """List the folders that documents have been exported to."""
    return [
        key.removeprefix(_OUTPUT_WATERMARK_PREFIX)
        for key in version.marks
        if key.startswith(_OUTPUT_WATERMARK_PREFIX)
    ]


def list_document_files(version: Version, *output_folders: str) -> DataFrame:
    """Return the ``listener_id`` and ``path`` of each snapshot and report file in the given folders."""
    spark = version.spark
    file_dfs = (
        list_files(spark, folder).files
        for folder in output_folders
        if files.exists(spark, folder)
    )
    listed = landing.add_ids_from_path(
        union_all(create_empty_df(spark, "path STRING"), *file_dfs), "listener_id"
    )
    is_document = F.substring_index("path", "/", -1).isin(SNAPSHOT_FILE, REPORT_FILE)
    return listed.filter(F.col("fault").isNull() & is_document).select(
        "listener_id", "path"
    )


def find_orphaned_documents(store: Store, output_folder: str) -> DataFrame:
    """Return the ``path`` of each exported snapshot and report that is no longer in the store, e.g. after an erasure."""
    version = store.latest()
    listed = list_document_files(version, output_folder)
    orphaned_dfs = (
        listed.filter(F.col("path").endswith(f"/{name}")).join(
            version.read(table), "listener_id", "left_anti"
        )
        for name, table in ((SNAPSHOT_FILE, SNAPSHOTS), (REPORT_FILE, REPORTS))
    )
    return union_all(*orphaned_dfs).select("path")
