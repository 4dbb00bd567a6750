"""Definitions of the store tables maintained by the batch jobs."""

from playtrail import schemas
from playtrail.sources.store import Table

# ``batch_id`` identifies the poll a play was ingested from, and is null for plays from any other source.
HISTORY = Table("history", f"{schemas.PLAYS_SCHEMA}, batch_id BIGINT, item_pos INT")
COUNTERS = Table("counters", schemas.PLAY_COUNTERS_SCHEMA, key=schemas.LISTENER_KEY)
LEDGER = Table(
    "ledger",
    "batch_id BIGINT, listener_id BIGINT, new_plays BIGINT, total_plays BIGINT",
)

# Snapshots and their backups use the input table schema, so the same operators can read them.
# A large snapshot is split across several rows, each holding the entries starting at ``first_pos``.
SNAPSHOTS = Table(
    "snapshots",
    f"{schemas.SNAPSHOT_BACKUPS_SCHEMA}, first_pos INT",
    key=schemas.LISTENER_KEY,
)
SNAPSHOT_BACKUPS = Table("snapshot_backups", SNAPSHOTS.schema)
REPORTS = Table(
    "reports",
    """
    backup_id BIGINT, listener_id BIGINT, committed_at TIMESTAMP_LTZ, top_artist STRING, unique_songs BIGINT,
    totals_text STRING, artists_text STRING, streak_text STRING, peak_text STRING, report STRING
    """,
    key=schemas.LISTENER_KEY,
)
REPORT_BACKUPS = Table("report_backups", REPORTS.schema)
# Listeners whose documents must be rebuilt in the next refresh.
STALE_LISTENERS = Table("outdated_listeners", "listener_id BIGINT")

# Summary tables that let a refresh avoid scanning the history. ``subject`` is a hash of an artist, album or song.
SNAPSHOT_TAILS = Table(
    "snapshot_tails",
    """
    listener_id BIGINT, play_id BIGINT, played_at_local TIMESTAMP_NTZ, song_name STRING, artists ARRAY<STRING>,
    album STRING, recency INT, snapshot_size INT
    """,
    key=schemas.LISTENER_KEY,
    grouped=True,
)
SUBJECT_TOTALS = Table(
    "subject_totals",
    "listener_id BIGINT, subject BINARY, plays BIGINT",
    key=("listener_id", "subject"),
)
LISTENER_METRICS = Table(
    "listener_figures",
    """
    listener_id BIGINT, plays BIGINT, unique_artists BIGINT, unique_albums BIGINT, unique_songs BIGINT,
    top_artists ARRAY<STRUCT<name: STRING, plays: BIGINT>>, days ARRAY<DATE>, hours ARRAY<BIGINT>
    """,
    key=schemas.LISTENER_KEY,
)
# Index of a listener's previously ingested plays, with one row per date to which an update added plays.
ARRIVAL_RUNS = Table(
    "arrival_runs",
    "listener_id BIGINT, first_id BIGINT, last_id BIGINT, played_at_date DATE, plays BIGINT",
    key=("listener_id", "first_id"),
)
SUMMARY_TABLES = (SNAPSHOT_TAILS, SUBJECT_TOTALS, LISTENER_METRICS, ARRIVAL_RUNS)

# Every landing file seen by a run, with the rejection reason, if any, in ``fault``.
LANDED_FILES = Table(
    "landed_files", "path STRING, bytes BIGINT, fault STRING, batch_id BIGINT"
)
# High-water mark of the file listing for each listener's landing directory.
LANDING_WATERMARKS = Table("landing_marks", schemas.LANDING_WATERMARKS_SCHEMA)
# Checksum of the files in each listener's snapshot directory as of the last backfill.
SNAPSHOT_CHECKSUMS = Table(
    "snapshot_marks", "folder STRING, checksum BIGINT", key=("folder",)
)
# The settings in effect when a stream ingested each page's plays.
PAGE_SETTINGS = Table(
    "page_settings",
    "batch_id BIGINT, listener_id BIGINT, zone_name STRING, snapshot_size INT, page_size INT",
)

# ``page_file`` is the file name within the batch directory, and is empty for pages read from a table.
REJECTED_ITEMS = Table(
    "rejected_items",
    "batch_id BIGINT, item_pos INT, listener_id BIGINT, reason STRING, played_at STRING, page_file STRING",
    key=(*schemas.PAGE_KEY, "item_pos"),
)
REJECTED_EXPORTS = Table(
    "rejected_exports",
    f"{schemas.TRACK_EXPORTS_SCHEMA}, outcome STRING",
    key=("listener_id", "row_id"),
)
DISPLACED_PLAYS = Table("displaced_plays", HISTORY.schema)
UNREADABLE_BACKUPS = Table("unreadable_backups", schemas.SNAPSHOT_BACKUPS_SCHEMA)

# Account merge outputs. Rows are stored under the account's ``listener_id``, so they are deleted with the account.
RETIRED_IDS = Table(
    "retired_ids", "retired_id BIGINT, listener_id BIGINT", key=("retired_id",)
)
UNMERGED_PLAYS = Table(
    "unmerged_plays", f"{HISTORY.schema}, retired_id BIGINT, outcome STRING"
)

RESTORED_PLAYS = Table(
    "restored_plays",
    """
    listener_id BIGINT, played_at_local TIMESTAMP_NTZ, song_name STRING, artists ARRAY<STRING>, album STRING,
    first_backup_id BIGINT, versions BIGINT, in_history BOOLEAN
    """,
)

ARTIST_TOTALS = Table(
    "artist_totals",
    "listener_id BIGINT, artist STRING, plays BIGINT, last_played_at TIMESTAMP_NTZ, added BIGINT, merged_in BIGINT",
    key=("listener_id", "artist"),
)
DAILY_SKETCHES = Table(
    "daily_sketches",
    """
    played_at_date DATE, plays BIGINT,
    listeners BINARY, unique_artists BINARY, unique_albums BINARY, unique_songs BINARY
    """,
    key=("played_at_date",),
)

# Input tables that a store may also hold, keyed by their names in the input directory.
POLL_PAGES = Table("poll_pages", schemas.POLL_PAGES_SCHEMA)
TRACK_EXPORTS = Table("track_exports", schemas.TRACK_EXPORTS_SCHEMA)
RECEIVED_BACKUPS = Table("received_backups", schemas.SNAPSHOT_BACKUPS_SCHEMA)
INPUT_TABLES = {
    "listeners": Table("listeners", schemas.LISTENERS_SCHEMA),
    "poll_pages": POLL_PAGES,
    "snapshot_files": Table("snapshot_files", schemas.SNAPSHOT_FILES_SCHEMA),
    "snapshot_backups": RECEIVED_BACKUPS,
    "track_exports": TRACK_EXPORTS,
}

# Tables that gain a directory on every run: append-only tables and tables upserted by key.
LOG_TABLES = (LEDGER, SNAPSHOT_BACKUPS, REPORT_BACKUPS, LANDED_FILES, PAGE_SETTINGS)
KEYED_TABLES = (
    *(COUNTERS, SNAPSHOTS, REPORTS, *SUMMARY_TABLES),
    *(
        REJECTED_ITEMS,
        REJECTED_EXPORTS,
        ARTIST_TOTALS,
        DAILY_SKETCHES,
        RETIRED_IDS,
        SNAPSHOT_CHECKSUMS,
    ),
)
TABLES = (
    *(HISTORY, STALE_LISTENERS, LANDING_WATERMARKS),
    *(DISPLACED_PLAYS, UNMERGED_PLAYS, RESTORED_PLAYS, UNREADABLE_BACKUPS),
    *(*LOG_TABLES, *KEYED_TABLES, *INPUT_TABLES.values()),
)
