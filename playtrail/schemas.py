"""Input table schemas and the column groups shared across operators."""

LISTENER_KEY = ("listener_id",)
GLOBAL_KEY = ()

# A listener has at most one play per second of local time; on duplicate keys, the first row is kept.
PLAY_KEY = ("listener_id", "played_at_local")
SONG_KEY = ("song_name", "artists")
NAME_COLUMNS = ("song_name", "artists", "album")
CALENDAR_COLUMNS = ("played_at_date", "played_at_hour", "played_at_weekday")
ARRIVAL_ORDER = ("batch_id", "item_pos")
# A batch directory may contain several files, each of which is a separate page.
PAGE_KEY = ("listener_id", "batch_id", "page_file")
TIME_ORDER = ("played_at_utc", "play_id")

PLAYS_SCHEMA = """
    play_id BIGINT, listener_id BIGINT, song_name STRING, artists ARRAY<STRING>, album STRING,
    played_at_local TIMESTAMP_NTZ, played_at_utc TIMESTAMP_LTZ, played_at_date DATE,
    played_at_hour INT, played_at_weekday STRING, created_at TIMESTAMP_LTZ
"""
LISTENERS_SCHEMA = (
    "listener_id BIGINT, zone_name STRING, max_history_size INT, fetch_limit INT"
)
PLAY_COUNTERS_SCHEMA = "listener_id BIGINT, play_count BIGINT"
POLL_PAGES_SCHEMA = (
    "batch_id BIGINT, listener_id BIGINT, fetched_at TIMESTAMP_LTZ, payload STRING"
)
SNAPSHOT_FILES_SCHEMA = "listener_id BIGINT, payload STRING"
SNAPSHOT_BACKUPS_SCHEMA = (
    "backup_id BIGINT, listener_id BIGINT, committed_at TIMESTAMP_LTZ, payload STRING"
)
TRACK_EXPORTS_SCHEMA = """
    listener_id BIGINT, row_id BIGINT, song_name STRING, artists STRING, album STRING,
    played_at STRING, played_at_date STRING, played_at_hour INT, played_at_weekday STRING,
    created_at STRING
"""
LANDING_WATERMARKS_SCHEMA = "path STRING, last_batch BIGINT, checksums ARRAY<BIGINT>"
