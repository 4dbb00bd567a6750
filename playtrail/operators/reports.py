"""Render the Markdown report that is published for each listener."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playtrail.functions.numbers import format_one_decimal, coalesce_zero

# Report templates. SECTIONS maps each heading to the column that holds its text.
TITLE_TEMPLATE = "# Listening history of listener %d"
SECTIONS = {
    "Lifetime Stats": "totals_text",
    "Top Artists (All Time)": "artists_text",
    "Listening Streak": "streak_text",
    "Listening Patterns": "peak_text",
}
TOTALS_TEMPLATE = """\
**%,d** songs listened to

- **%d** unique artists
- **%d** unique albums
- **%d** unique songs
- **%s** songs per day (average)"""
ARTIST_LINE_TEMPLATE = "%d. %s (%d plays)"
NO_ARTISTS_TEXT = "No data yet"
STREAKS_TEMPLATE = """\
- Current: **%d** days
- Longest: **%d** days"""
PEAK_HOUR_TEMPLATE = "- Peak hour: **%02d:00**"

TEXT_COLUMNS = (*SECTIONS.values(), "report")


def with_report(summary: DataFrame) -> DataFrame:
    """Add a text column for each section, and the full ``report``, to per-listener summaries."""
    daily_average = format_one_decimal(F.col("daily_average"))
    with_sections = summary.withColumns(
        {
            "totals_text": F.format_string(
                TOTALS_TEMPLATE,
                "total_plays",
                "unique_artists",
                "unique_albums",
                "unique_songs",
                daily_average,
            ),
            "artists_text": _format_artist_lines(F.col("top_artists")),
            "streak_text": F.format_string(
                STREAKS_TEMPLATE, "current_streak", "longest_streak"
            ),
            "peak_text": F.format_string(
                PEAK_HOUR_TEMPLATE, _peak_hour(F.col("plays_by_hour"))
            ),
        }
    )
    report_template = "\n\n".join(
        [TITLE_TEMPLATE, *(f"## {heading}\n\n%s" for heading in SECTIONS)]
    )
    return with_sections.withColumn(
        "report", F.format_string(report_template, "listener_id", *SECTIONS.values())
    )


def _format_artist_lines(artists: Column) -> Column:
    lines = F.transform(
        artists,
        lambda artist, i: F.format_string(
            ARTIST_LINE_TEMPLATE, i + 1, artist["name"], artist["plays"]
        ),
    )
    return F.when(F.size(artists) > 0, F.array_join(lines, "\n")).otherwise(
        NO_ARTISTS_TEXT
    )


def _peak_hour(histogram: Column) -> Column:
    """Return the earliest hour with the most plays in a histogram sorted by hour, or 0 if it is empty."""
    position = F.array_position(histogram["plays"], F.array_max(histogram["plays"]))
    return coalesce_zero(F.get(histogram["hour"], position.cast("int") - 1))
