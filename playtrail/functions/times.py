"""Conversions between strings, instants (TIMESTAMP_LTZ) and local timestamps (TIMESTAMP_NTZ).

Spark's built-in formatting and truncation use the session time zone, which would shift local timestamps
that fall in that zone's DST gap. These functions are independent of the session time zone.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
HOUR_SECONDS = 3600
DAY_SECONDS = 24 * HOUR_SECONDS
WEEK_SECONDS = 7 * DAY_SECONDS

WEEKDAYS = (
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
)

# The service uses the format 2024-02-07T06:03:48.120Z; snapshots and exports use 07/02/2024 - 06:03:48.
# Leading zeros are optional in every field except the year.
UTC_TIMESTAMP_PATTERN = r"\A(?!0000)\d{4}-\d\d?-\d\d?T\d\d?:\d\d?:\d\d?(\.\d{1,6})?Z\z"
LOCAL_TIMESTAMP_PATTERN = r"\A(\d\d?)/(\d\d?)/(?!0000)(\d{4}) - (\d\d?:\d\d?:\d\d?)\z"


def parse_utc_timestamp(text: Column) -> Column:
    """Parse a UTC string into an instant, returning null for other formats and invalid dates."""
    return F.when(text.rlike(UTC_TIMESTAMP_PATTERN), text.try_cast("timestamp_ltz"))


def parse_local_timestamp(text: Column) -> Column:
    """Parse a day-first string into a local timestamp, returning null for other formats and invalid dates."""
    year_first = F.regexp_replace(text, LOCAL_TIMESTAMP_PATTERN, "$3-$2-$1 $4")
    return F.when(
        text.rlike(LOCAL_TIMESTAMP_PATTERN), year_first.try_cast("timestamp_ntz")
    )


def format_local_timestamp(local_ts: Column) -> Column:
    """Format a local timestamp as a zero-padded, day-first string. The input must have no fractional seconds."""
    iso = local_ts.cast("string")
    year = F.substring_index(iso, "-", 1)
    month = iso.substr(-14, 2)
    day = iso.substr(-11, 2)
    time_of_day = iso.substr(-8, 8)
    return F.concat_ws(" - ", F.concat_ws("/", day, month, year), time_of_day)


def ntz_to_seconds(local_ts: Column) -> Column:
    """Convert a local timestamp to seconds since 1970-01-01 00:00:00, for compact comparisons."""
    # timestamp_diff would use the session time zone and shift timestamps that fall in its DST gap.
    hours = F.unix_date(local_ts.cast("date")).cast("long") * 24 + F.hour(local_ts)
    return (hours * 60 + F.minute(local_ts)) * 60 + F.second(local_ts)


def to_utc_ntz(instant: Column) -> Column:
    """Convert an instant to a TIMESTAMP_NTZ in UTC, truncated to the second."""
    return F.timestamp_add("SECOND", F.unix_seconds(instant), _ntz_epoch())


def to_local_ntz(instant: Column, zone: Column) -> Column:
    """Convert an instant to a TIMESTAMP_NTZ in ``zone``, truncated to the second."""
    return to_utc_ntz(F.from_utc_timestamp(instant, zone))


def local_to_instant(local_ts: Column, zone: Column) -> Column:
    """Convert a local timestamp in ``zone`` to an instant.

    Ambiguous times resolve to the earlier instant, and times in a DST gap are shifted forward.
    """
    return F.to_utc_timestamp(F.timestamp_seconds(ntz_to_seconds(local_ts)), zone)


def period_index(instant: Column, seconds: int) -> Column:
    """Return the index of the fixed-length period containing an instant, counted from the Unix epoch."""
    return F.floor(F.unix_seconds(instant) / seconds)


def seconds_between(start: Column, end: Column) -> Column:
    """Return the elapsed time between two instants, rounded down to whole seconds."""
    return F.unix_seconds(F.timestamp_micros(F.unix_micros(end) - F.unix_micros(start)))


def gap_exceeds(start: Column, end: Column, seconds: int) -> Column:
    """Check whether the gap between two instants exceeds ``seconds``, at microsecond precision."""
    return F.unix_micros(end) - F.unix_micros(start) > seconds * MICROS_PER_SECOND


def weekday_name(day: Column) -> Column:
    """Return the full English name of a date's weekday."""
    return F.get(F.lit(list(WEEKDAYS)), F.weekday(day))


def week_start(day: Column) -> Column:
    """Return the Monday on or before a date."""
    return F.date_sub(day, F.weekday(day))


def _ntz_epoch() -> Column:
    return F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
