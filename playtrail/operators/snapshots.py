"""Parse and render snapshots: JSON documents with a lifetime play count and the most recent plays."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playtrail.functions.numbers import coalesce_zero
from playtrail.functions.payloads import parse_object
from playtrail.functions.times import parse_local_timestamp, format_local_timestamp
from playtrail.operators.history import (
    repartition_by_listener,
    retain_last,
    drop_evicted_plays,
)
from playtrail.schemas import NAME_COLUMNS, PLAY_KEY

# Song name and album are VARIANT, the only type that distinguishes an explicit null from a missing field.
SNAPSHOT_FIELDS = """
    total_plays: BIGINT,
    tracks: ARRAY<STRUCT<song_name: VARIANT, artists: ARRAY<STRING>, album: VARIANT, played_at: STRING>>
"""
_SUMMARY_FIELDS = "total_plays: BIGINT, tracks: ARRAY<STRUCT<played_at: STRING>>"

# The play columns a snapshot requires, and the maximum number of plays per row of a stored snapshot.
ENTRY_COLUMNS = ("play_id", *PLAY_KEY, *NAME_COLUMNS)
PART_ENTRIES = 10_000


def parse_snapshots(snapshots: DataFrame) -> DataFrame:
    """Replace ``payload`` with the parsed struct ``document``, which is null if parsing fails."""
    return snapshots.withColumn(
        "document", parse_object(F.col("payload"), SNAPSHOT_FIELDS)
    ).drop("payload")


def has_null_name(entry: Column) -> Column:
    """Check whether an entry's song name or album is an explicit null, which makes the entry invalid."""
    return F.is_variant_null(entry["song_name"]) | F.is_variant_null(entry["album"])


def explode_snapshot_entries(snapshots: DataFrame) -> DataFrame:
    """Return one row per entry of each parseable snapshot, with defaults applied and any error code in ``fault``."""
    parsed = parse_snapshots(snapshots)
    file_columns = [name for name in parsed.columns if name != "document"]
    entries = parsed.select(
        *file_columns, "document.total_plays", "document.tracks"
    ).select(
        *file_columns,
        "total_plays",
        F.posexplode_outer("tracks").alias("item_pos", "entry"),
    )
    if "first_pos" in file_columns:
        entries = entries.withColumn(
            "item_pos", F.col("item_pos") + coalesce_zero("first_pos")
        )
    entry = F.col("entry")
    error_code = (
        F.when(entry["played_at"].isNull() | (entry["played_at"] == ""), "no_time")
        .when(F.col("played_at_local").isNull(), "bad_time")
        .when(has_null_name(entry), "null_field")
    )
    return (
        entries.filter(F.col("item_pos").isNotNull())
        .withColumn("played_at_local", parse_local_timestamp(entry["played_at"]))
        .select(
            *file_columns,
            "total_plays",
            "item_pos",
            F.coalesce(entry["song_name"].cast("string"), F.lit("")).alias("song_name"),
            F.coalesce(F.array_compact(entry["artists"]), F.array()).alias("artists"),
            F.coalesce(entry["album"].cast("string"), F.lit("")).alias("album"),
            entry["played_at"].alias("played_at"),
            "played_at_local",
            error_code.alias("fault"),
        )
    )


def valid_snapshot_entries(snapshots: DataFrame) -> DataFrame:
    """Return the entries that are valid as plays. Local timestamps are kept as written, even in a DST gap."""
    return (
        explode_snapshot_entries(snapshots)
        .filter(F.col("fault").isNull())
        .drop("total_plays", "played_at", "fault")
    )


def clean_snapshot(snapshots: DataFrame) -> DataFrame:
    """Return every entry with its migration ``outcome``. Value columns are null for invalid entries."""
    is_valid = F.col("fault").isNull()
    first_valid_pos = F.min(F.when(is_valid, F.col("item_pos"))).over(
        Window.partitionBy(*PLAY_KEY)
    )
    outcome = F.coalesce(
        "fault",
        F.when(F.col("item_pos") == first_valid_pos, "kept").otherwise("duplicate"),
    )
    value_columns = [
        F.when(is_valid, F.col(name)).alias(name)
        for name in ("played_at_local", *NAME_COLUMNS)
    ]
    return explode_snapshot_entries(snapshots).select(
        "listener_id", "item_pos", outcome.alias("outcome"), *value_columns
    )


def classify_snapshots(snapshots: DataFrame) -> DataFrame:
    """Classify each snapshot as ``ok``, ``missing`` or ``corrupt``, and summarize its content."""
    parsed = snapshots.select(
        "listener_id",
        F.col("payload").isNull().alias("is_missing"),
        parse_object(F.col("payload"), _SUMMARY_FIELDS).alias("document"),
    )
    timestamps = F.col("document.tracks.played_at")
    status = (
        F.when(F.col("is_missing"), "missing")
        .when(F.col("document").isNull(), "corrupt")
        .otherwise("ok")
    )
    return parsed.select(
        "listener_id",
        status.alias("status"),
        "document.total_plays",
        coalesce_zero(F.array_size(timestamps)).cast("long").alias("entries"),
        coalesce_zero(F.array_size(F.array_distinct(F.array_compact(timestamps))))
        .cast("long")
        .alias("distinct_times"),
        F.try_element_at(timestamps, F.lit(-1)).alias("last_played_at"),
    )


def summarize_rendered_snapshots(snapshots: DataFrame) -> DataFrame:
    """Return the total plays, entry count, and first and last timestamp of each rendered snapshot."""
    return (
        explode_snapshot_entries(snapshots)
        .groupBy("listener_id")
        .agg(
            F.max("total_plays").alias("total_plays"),
            F.count("*").alias("entries"),
            F.min_by("played_at", "item_pos").alias("first_played_at"),
            F.max_by("played_at", "item_pos").alias("last_played_at"),
        )
    )


def read_snapshot(snapshots: DataFrame, listeners: DataFrame) -> DataFrame:
    """Return every listener's snapshot status and summary. Listeners without a file are reported as ``missing``."""
    statuses = classify_snapshots(snapshots)
    all_listeners = statuses.join(
        listeners.select("listener_id"), "listener_id", "full"
    )
    return all_listeners.fillna(
        {"status": "missing", "entries": 0, "distinct_times": 0}
    )


def render_snapshots(entries: DataFrame, counters: DataFrame) -> DataFrame:
    """Render each listener's JSON ``payload`` from already truncated plays, where ``recency`` 1 is the latest.

    A snapshot with more than ``PART_ENTRIES`` entries is split across several rows. Each is a standalone
    document whose entries start at position ``first_pos``; use ``to_document_fragments`` to reassemble them.
    """
    track = F.struct(
        *NAME_COLUMNS,
        format_local_timestamp(F.col("played_at_local")).alias("played_at"),
    )
    tracks = F.sort_array(
        F.collect_list(F.struct("recency", track.alias("track"))), asc=False
    )["track"]
    parts = entries.groupBy("listener_id", F.ceil(F.col("recency") / PART_ENTRIES)).agg(
        tracks.alias("tracks"), F.max("recency").alias("reach")
    )
    first_pos = F.max("reach").over(Window.partitionBy("listener_id")) - F.col("reach")
    document = F.struct(coalesce_zero("play_count").alias("total_plays"), "tracks")
    return parts.join(counters, "listener_id", "left").select(
        "listener_id",
        first_pos.alias("first_pos"),
        F.to_json(document).alias("payload"),
    )


def to_document_fragments(snapshots: DataFrame) -> DataFrame:
    """Convert rendered snapshots to ``text`` fragments that concatenate by ``position`` into one document per listener."""
    position = coalesce_zero("first_pos")
    without_suffix = F.left("payload", F.length("payload") - len("]}"))
    text = F.when(position == 0, without_suffix).otherwise(
        F.regexp_replace(without_suffix, r"\A[^\[]*\[", ",")
    )
    fragment = F.struct(position.cast("long").alias("position"), text.alias("text"))
    closing_fragment = F.when(
        position == 0,
        F.struct(F.lit(2**31).alias("position"), F.lit("]}").alias("text")),
    )
    return snapshots.select(
        "listener_id", F.inline(F.array_compact(F.array(fragment, closing_fragment)))
    )


def build_snapshots(
    plays: DataFrame, listeners: DataFrame, counters: DataFrame
) -> DataFrame:
    """Build a snapshot for each listener in ``plays``: the lifetime play count and the latest plays by arrival order."""
    latest_plays = repartition_by_listener(
        drop_evicted_plays(plays.select(*ENTRY_COLUMNS), listeners)
    )
    return render_snapshots(retain_last(latest_plays, listeners), counters)
