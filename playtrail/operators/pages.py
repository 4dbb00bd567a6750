"""Parse raw poll pages into validated plays in local time. Every step also supports streaming DataFrames."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playtrail.functions.payloads import parse_object
from playtrail.functions.times import to_local_ntz, parse_utc_timestamp, weekday_name
from playtrail.operators.joins import is_broadcastable
from playtrail.operators.settings import with_settings
from playtrail.schemas import ARRIVAL_ORDER, NAME_COLUMNS

# Schema of the page fields in use; the service sends many more.
PAGE_FIELDS = """
    error: STRING,
    items: ARRAY<STRUCT<
        played_at: STRING,
        track: STRUCT<name: STRING, artists: ARRAY<STRUCT<name: STRING>>, album: STRUCT<name: STRING>>
    >>
"""
# Sentinel ``item_pos`` for the placeholder row of a page with no items.
PAGE_LEVEL_POS = -1

_PAGE_KEY = ["batch_id", "listener_id"]


def parse_pages(pages: DataFrame) -> DataFrame:
    """Replace ``payload`` with the struct ``page``, which is null if the payload cannot be parsed."""
    return pages.withColumn("page", parse_object(F.col("payload"), PAGE_FIELDS)).drop(
        "payload"
    )


def find_duplicate_pages(pages: DataFrame) -> DataFrame:
    """Return the key hash of each page that occurs more than once."""
    return pages.groupBy(_page_hash()).count().filter("count > 1").drop("count")


def dedup_pages(
    pages: DataFrame, duplicate_hashes: DataFrame | None = None
) -> DataFrame:
    """Parse pages and deduplicate them by page key.

    Parsing comes first so that only the fields in use are shuffled. Streams are not deduplicated:
    that would require state for every page ever seen, and plays are deduplicated downstream anyway.
    Pages with a ``page_file`` column are already distinct. If ``duplicate_hashes``, the materialized
    result of ``find_duplicate_pages``, is given and can be broadcast, only those pages are shuffled.
    """
    parsed = parse_pages(pages)
    if pages.isStreaming or _page_file_columns(pages):
        return parsed
    if duplicate_hashes is None or not is_broadcastable(duplicate_hashes):
        return parsed.dropDuplicates(_PAGE_KEY)
    hashed = pages.select("*", _page_hash())
    unique_pages, duplicate_pages = (
        hashed.join(F.broadcast(duplicate_hashes), "_page", how).drop("_page")
        for how in ("anti", "semi")
    )
    return parse_pages(unique_pages).unionByName(dedup_pages(duplicate_pages))


def flatten_items(parsed: DataFrame) -> DataFrame:
    """Explode parsed pages into one flat row per item. A page with no items gets one row at ``PAGE_LEVEL_POS``."""
    page_columns = [name for name in parsed.columns if name != "page"]
    items = parsed.select(
        *page_columns,
        F.col("page").isNotNull().alias("is_readable"),
        F.col("page.items").alias("items"),
    ).select(
        *page_columns,
        "is_readable",
        F.posexplode_outer("items").alias("item_pos", "item"),
    )
    return items.select(
        *page_columns,
        "is_readable",
        F.coalesce("item_pos", F.lit(PAGE_LEVEL_POS)).alias("item_pos"),
        "item.played_at",
        F.col("item.track.name").alias("song_name"),
        F.col("item.track.artists.name").alias("artists"),
        F.col("item.track.album.name").alias("album"),
    )


def read_pages(pages: DataFrame) -> DataFrame:
    """Return one row per item of each distinct readable page, without validation."""
    items = flatten_items(dedup_pages(pages)).filter(
        F.col("item_pos") != PAGE_LEVEL_POS
    )
    return items.select(
        *ARRIVAL_ORDER,
        "listener_id",
        "played_at",
        *NAME_COLUMNS,
        *_page_file_columns(pages),
    )


def parse_play_times(items: DataFrame) -> DataFrame:
    """Add ``played_at_utc``, which is null where the ``played_at`` string is malformed."""
    return items.withColumn("played_at_utc", parse_utc_timestamp(F.col("played_at")))


def localize_plays(plays: DataFrame) -> DataFrame:
    """Set ``played_at_local`` to ``played_at_utc`` in the row's ``zone``, truncated to the second."""
    return plays.withColumn(
        "played_at_local", to_local_ntz(F.col("played_at_utc"), F.col("zone"))
    )


def calendar_columns(
    plays: DataFrame, local_time_col: str = "played_at_local"
) -> DataFrame:
    """Derive the date, hour and weekday columns from a local time column."""
    day = F.col(local_time_col).cast("date")
    return plays.withColumns(
        {
            "played_at_date": day,
            "played_at_hour": F.hour(local_time_col),
            "played_at_weekday": weekday_name(day),
        }
    )


def validate_items(
    pages: DataFrame, listeners: DataFrame, duplicate_hashes: DataFrame | None = None
) -> DataFrame:
    """Return every item with its timestamps and a rejection ``reason``, which is null for valid items.

    Pages with no items keep a row at ``PAGE_LEVEL_POS``, so a single parse can feed ``valid_plays``,
    ``faults`` and the poll ledger. See ``dedup_pages`` for ``duplicate_hashes``.
    """
    items = flatten_items(
        with_settings(dedup_pages(pages, duplicate_hashes), listeners, "zone")
    )
    is_complete = (
        F.col("song_name").isNotNull()
        & F.col("album").isNotNull()
        & F.col("artists").isNotNull()
        & F.forall("artists", F.isnotnull)
    )
    reason = (
        F.when(~F.col("is_readable"), "unreadable_page")
        .when(F.col("item_pos") == PAGE_LEVEL_POS, None)
        .when(F.col("played_at_utc").isNull(), "bad_time")
        .when(~is_complete, "missing_field")
        .when(F.col("zone").isNull(), "unknown_zone")
    )
    time_cols = ("played_at", "played_at_utc", "played_at_local")
    return localize_plays(parse_play_times(items)).select(
        *ARRIVAL_ORDER,
        "listener_id",
        *NAME_COLUMNS,
        *time_cols,
        reason.alias("reason"),
        *_page_file_columns(pages),
    )


def valid_plays(validated: DataFrame) -> DataFrame:
    """Return the accepted items from ``validate_items`` as plays with calendar columns."""
    accepted = validated.filter(
        F.col("reason").isNull() & (F.col("item_pos") != PAGE_LEVEL_POS)
    )
    return calendar_columns(accepted.drop("played_at", "reason"))


def faults(validated: DataFrame) -> DataFrame:
    """Return the rejected items and unreadable pages from ``validate_items``."""
    rejected = validated.filter(F.col("reason").isNotNull())
    return rejected.select(
        *ARRIVAL_ORDER,
        "listener_id",
        "reason",
        "played_at",
        *_page_file_columns(validated),
    )


def normalize_plays(pages: DataFrame, listeners: DataFrame) -> DataFrame:
    """Return one typed play per valid item. Plays that appear in several pages are not deduplicated."""
    return valid_plays(validate_items(pages, listeners))


def _page_hash() -> Column:
    return F.xxhash64(*_PAGE_KEY).alias("_page")


def _page_file_columns(df: DataFrame) -> list[str]:
    """Return ``["page_file"]`` if the column exists, else an empty list. Only pages read from files have it."""
    return [name for name in df.columns if name == "page_file"]
