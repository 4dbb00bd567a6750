"""Display labels and normalization for artist and song names."""

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

# Keywords that mark a title suffix as a version of the same song rather than a different song.
VERSION_KEYWORDS = (
    "acoustic",
    "bonus track",
    "demo",
    "edit",
    "extended",
    "instrumental",
    "live",
    "mix",
    "mono",
    "remaster",
    "remastered",
    "remix",
    "stereo",
    "unplugged",
    "version",
)
# Version keywords that may follow arbitrary text, such as a remixer's name or "radio".
VERSION_NOUNS = ("edit", "mix", "remaster", "remix", "version")
# Keywords that start a suffix that only credits featured artists.
FEATURING_KEYWORDS = ("feat", "featuring", "ft")


def song_label(song_name: Column, artists: Column) -> Column:
    """Build a song's display label, ``Title - A, B``. Labels are not unique across songs."""
    return F.concat(song_name, F.lit(" - "), F.array_join(artists, ", "))


def lead_artist(artists: Column) -> Column:
    """Return the first credited artist, or null if the array is empty."""
    return F.get(artists, 0)


def normalize_name(name: Column) -> Column:
    """Normalize a name's Unicode form, case and whitespace.

    Spark has no Unicode normalization, so this uses a pandas UDF. Apply it to distinct names, not to every play.
    """

    @F.pandas_udf("string")
    def normalized_lower(names: pd.Series) -> pd.Series:
        return names.str.normalize("NFKC").str.lower()

    return F.trim(F.regexp_replace(normalized_lower(name), r"[ \t\v]+", " "))


def strip_version_suffix(
    normalized_title: Column, normalized_artists: Column | None = None
) -> Column:
    """Strip suffixes such as ``(2011 remaster)``, ``[demo]`` or ``- radio edit`` from a normalized title.

    The entire suffix must describe a version or featured artists. A suffix starting with "with" is
    stripped only if it names an artist in ``normalized_artists``.
    """
    keyword_pattern = f"(?:{'|'.join(VERSION_KEYWORDS)})"

    def build_suffix_pattern(text_pattern: str) -> str:
        alternatives = (
            rf"(?:\d{{4}} )?{keyword_pattern}(?:[ ,/]+(?:{keyword_pattern}|\d{{4}}))*",
            rf"live (?:at|from|in|on) {text_pattern}",
            rf"{text_pattern} (?:{'|'.join(VERSION_NOUNS)})",
            rf"(?:{'|'.join(FEATURING_KEYWORDS)})\b{text_pattern}",
        )
        return f"(?:{'|'.join(alternatives)})"

    def strip_featured_artist(title: Column, artist: Column) -> Column:
        for opening, closing in ((" (with ", ")"), (" [with ", "]")):
            title = F.replace(title, F.concat(F.lit(opening), artist, F.lit(closing)))
        suffix = F.concat(F.lit(" - with "), artist)
        return F.when(
            title.endswith(suffix), F.left(title, F.length(title) - F.length(suffix))
        ).otherwise(title)

    bracket_pattern = r" ?[(\[]" + build_suffix_pattern(r"[^()\[\]]+") + r"[)\]]"
    dash_pattern = " - " + build_suffix_pattern(".+?") + "$"
    parts = F.split(F.regexp_replace(normalized_title, bracket_pattern, ""), "(?= - )")
    base_title = F.array_join(
        F.filter(parts, lambda part: ~part.rlike(f"^{dash_pattern}")), ""
    )
    if normalized_artists is not None:
        base_title = F.aggregate(normalized_artists, base_title, strip_featured_artist)
    return F.coalesce(F.nullif(F.trim(base_title), F.lit("")), normalized_title)
