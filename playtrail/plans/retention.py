"""Audit the files in a landing folder, so that it can be cleaned up without losing plays.

A sync only lists files past its watermarks, while Spark's file source lists the entire folder. This module finds
files that arrived behind the watermarks and pages that are fully processed. It does not delete anything.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playtrail.functions.numbers import coalesce_zero
from playtrail.operators.joins import skew_join
from playtrail.plans.folders import list_files_after_watermarks
from playtrail.plans.steps import remap_retired_ids
from playtrail.schemas import PAGE_KEY
from playtrail.session import run_concurrently, materialize
from playtrail.sources import files, landing
from playtrail.sources.layout import LANDED_FILES, REJECTED_ITEMS
from playtrail.sources.listing import list_files
from playtrail.sources.store import Store, Version

# A page with one of these faults may still yield plays once the file is repaired or the time zone is corrected.
RECOVERABLE_FAULTS = ("unreadable_page", "unknown_zone")


def audit_landing(store: Store, pages_folder: str) -> DataFrame:
    """Return the ``state`` and quarantined ``faults`` count of each file in, or ingested from, a landing folder.

    - ``pending``: not ingested at its current size; the next sync will pick it up.
    - ``overlooked``: not ingested at its current size; only a full listing (``sweep``) will pick it up.
    - ``stray``: rejected because it is not a page file.
    - ``held``: ingested, but has a recoverable fault.
    - ``spent``: ingested, and reprocessing it would add nothing.
    - ``gone``: ingested, and no longer in the folder.

    Lists the entire folder, but does not open any files or modify the store.
    """
    version = store.latest()
    folder = files.qualify_path(store.spark, pages_folder)
    all_files, incremental_files = run_concurrently(
        store.spark,
        lambda: list_files(store.spark, folder).files,
        lambda: list_files_after_watermarks(version, folder).files,
    )
    # A file that grew between runs has one record for each size it was ingested at.
    ingested = version.read(LANDED_FILES, where=F.col("path").startswith(f"{folder}/"))
    records_by_path = ingested.groupBy("path").agg(
        F.collect_list(F.struct("bytes", "fault")).alias("notes")
    )
    joined = all_files.join(records_by_path, "path", "full").join(
        incremental_files.selectExpr("path", "true AS is_due"), "path", "left"
    )
    files_with_ids = landing.add_ids_from_path(
        joined, *landing.PAGE_ID_COLUMNS
    ).withColumns(
        {
            "page_file": landing.page_file("path"),
            "polled_id": F.col("listener_id"),
            "note": F.get(
                F.filter("notes", lambda record: record["bytes"] == F.col("bytes")), 0
            ),
        }
    )
    state = (
        F.when(F.col("bytes").isNull(), "gone")
        .when(
            F.col("note").isNull(),
            F.when(F.col("is_due"), "pending").otherwise("overlooked"),
        )
        .when(F.col("note.fault").isNotNull(), "stray")
        .when(F.col("is_mendable"), "held")
        .otherwise("spent")
    )
    return (
        remap_retired_ids(version, files_with_ids)
        .join(_faults_by_page(version), list(PAGE_KEY), "left")
        .select(
            "path",
            F.col("polled_id").alias("listener_id"),
            *("batch_id", "page_file", "bytes", "written_at"),
            state.alias("state"),
            coalesce_zero("faults").alias("faults"),
        )
    )


def find_deletable_pages(store: Store, pages_folder: str) -> DataFrame:
    """Return the ``path`` of each landed page that a retention policy may delete.

    Each listener's latest batch is retained, because erasure uses it to determine when the listener was last polled.
    """
    audited = materialize(
        audit_landing(store, pages_folder).filter("state IN ('spent', 'held')")
    )
    latest_batches = audited.groupBy("listener_id").agg(
        F.max("batch_id").alias("last_batch")
    )
    processed = skew_join(
        audited.filter("state = 'spent'"), latest_batches, "listener_id"
    )
    return processed.filter("batch_id < last_batch").select("path")


def _faults_by_page(version: Version) -> DataFrame:
    """Aggregate faults per page by account id, since pages ingested before a merge are stored under the retired id."""
    return (
        remap_retired_ids(version, version.read(REJECTED_ITEMS))
        .groupBy(*PAGE_KEY)
        .agg(
            F.count("*").alias("faults"),
            F.bool_or(F.col("reason").isin(*RECOVERABLE_FAULTS)).alias("is_mendable"),
        )
    )
