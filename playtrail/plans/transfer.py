"""Jobs that bulk import, export and restore play histories. The next sync republishes the affected documents."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playtrail.operators.backups import extract_backup_plays
from playtrail.operators.exports import (
    INVALID_OUTCOMES,
    ROW_KEY,
    classify_import_rows,
    to_export_layout,
)
from playtrail.operators.history import with_utc_timestamps
from playtrail.plans.publish import mark_outdated
from playtrail.plans.steps import append_new_plays
from playtrail.session import materialize
from playtrail.sources.exports import read_export, write_export
from playtrail.sources.layout import COUNTERS, HISTORY, REJECTED_EXPORTS, RESTORED_PLAYS
from playtrail.sources.store import Store


def bootstrap_history(
    store: Store, plays_path: str | None, counters_path: str | None = None
) -> None:
    """Initialize an empty store from existing Parquet tables, which are referenced in place and must not change."""
    with store.commit() as commit:
        if commit.folders:
            raise ValueError(
                f"only an empty store can adopt tables, and {store.root} is not empty"
            )
        for table, path in ((HISTORY, plays_path), (COUNTERS, counters_path)):
            if path is not None:
                commit.adopt(table, path)


def import_tracks(store: Store, exports: DataFrame, listeners: DataFrame) -> DataFrame:
    """Merge exported tables into the history and return every row's outcome.

    Invalid rows are quarantined with their original text, so they can be fixed and reimported.
    """
    with store.commit() as commit:
        classified = materialize(classify_import_rows(exports, commit.read(HISTORY)))
        invalid = classified.filter(F.col("outcome").isin(*INVALID_OUTCOMES)).select(
            *ROW_KEY, "outcome"
        )
        commit.upsert(REJECTED_EXPORTS, exports.join(invalid, list(ROW_KEY)).distinct())
        inserted = classified.filter(F.col("outcome") == "inserted")
        mark_outdated(
            commit,
            append_new_plays(
                commit, with_utc_timestamps(inserted, listeners), arrival=["row_id"]
            ),
        )
    return classified


def export_tracks(plays: DataFrame, folder: str) -> DataFrame:
    """Write plays in the export layout as the folder's current export, and return the written rows.

    The previous export is replaced atomically, so readers still see it if the job fails. A folder that
    contains anything other than exports is rejected.
    """
    return read_export(
        plays.sparkSession, write_export(to_export_layout(plays), folder)
    )


def restore_from_backups(
    store: Store, backups: DataFrame, listeners: DataFrame
) -> DataFrame:
    """Save and return every play found in the backups, and reinsert those missing from the history."""
    with store.commit() as commit:
        restored = materialize(extract_backup_plays(backups, commit.read(HISTORY)))
        commit.replace(RESTORED_PLAYS, restored)
        missing = with_utc_timestamps(restored.filter(~F.col("in_history")), listeners)
        mark_outdated(
            commit,
            append_new_plays(commit, missing, arrival=["first_backup_id", "item_pos"]),
        )
    return commit.read(RESTORED_PLAYS)
