"""Charts of the most played artists, albums and songs.

Names are matched exactly. Each entry in ``artists`` counts as one full play for that artist. Albums are
keyed by name only, and songs by title and ordered artist list. Ties are broken by name, ascending.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playtrail.defaults import TOP_N
from playtrail.functions.names import song_label
from playtrail.functions.numbers import coalesce_zero
from playtrail.functions.times import week_start
from playtrail.operators.ranking import top_k
from playtrail.schemas import LISTENER_KEY, GLOBAL_KEY, SONG_KEY

CHARTS = ("artist", "album", "song")
# Composite key of a chart subject (artist, album or song); ``artists`` is null except for songs.
SUBJECT_KEY = ("chart", "name", "artists")


def explode_artist_credits(plays: DataFrame) -> DataFrame:
    """Explode ``artists`` into ``credit_pos`` and ``artist``, keeping all other columns."""
    return plays.select(
        "*", F.posexplode("artists").alias("credit_pos", "artist")
    ).drop("artists")


def count_artist_plays(plays: DataFrame, by: Sequence[str] = LISTENER_KEY) -> DataFrame:
    """Count the credits of each ``artist`` per group, as ``plays``."""
    # Joins on artist infer this filter. Applying it up front lets all consumers reuse the same shuffle.
    credits = explode_artist_credits(plays).filter(F.col("artist").isNotNull())
    return credits.groupBy(*by, "artist").agg(F.count("*").alias("plays"))


def explode_subjects(
    plays: DataFrame, keep_cols: Sequence[str], albums: bool = True
) -> DataFrame:
    """Explode each play into song, album and artist rows so that all charts can be computed in one pass."""
    scalar_cols = (
        {"song": "song_name", "album": "album"} if albums else {"song": "song_name"}
    )
    names = F.concat(F.array(*scalar_cols.values()), "artists")
    return plays.select(
        *keep_cols, "artists", F.posexplode(names).alias("_place", "name")
    ).select(
        *keep_cols,
        F.coalesce(F.get(F.lit(list(scalar_cols)), "_place"), F.lit("artist")).alias(
            "chart"
        ),
        "name",
        F.when(F.col("_place") == 0, F.col("artists")).alias("artists"),
    )


def count_subject_plays(
    plays: DataFrame, by: Sequence[str], albums: bool = True
) -> DataFrame:
    """Count the ``plays`` of each artist, album and song per group."""
    return (
        explode_subjects(plays, by, albums)
        .groupBy(*by, *SUBJECT_KEY)
        .agg(F.count("*").alias("plays"))
    )


def in_chart(chart: str, value: Column | str = "plays") -> Column:
    """Return ``value`` for rows of the given chart and null otherwise, for conditional aggregation."""
    return F.when(
        F.col("chart") == chart, F.col(value) if isinstance(value, str) else value
    )


def rank_subjects(
    subject_counts: DataFrame, by: Sequence[str], n: int | None
) -> DataFrame:
    """Return the top ``n`` per group and chart from the output of ``count_subject_plays``, with songs labelled."""
    ranked = top_k(
        subject_counts, [*by, "chart"], [F.desc("plays"), "name", "artists"], n
    )
    display_name = F.coalesce(song_label(F.col("name"), F.col("artists")), "name")
    return ranked.select(
        *by, "chart", "chart_rank", display_name.alias("name"), "plays"
    )


def ranked_chart(
    plays: DataFrame, n: int | None = TOP_N, by: Sequence[str] = LISTENER_KEY
) -> DataFrame:
    """Return the top ``n`` artists, albums and songs per group, distinguished by the ``chart`` column."""
    return rank_subjects(count_subject_plays(plays, by), by, n)


def rank_artists(
    artist_counts: DataFrame, by: Sequence[str], n: int | None
) -> DataFrame:
    """Return the top ``n`` artists per group from the output of ``count_artist_plays``."""
    return top_k(artist_counts, by, [F.desc("plays"), "artist"], n).select(
        *by, "chart_rank", "artist", "plays"
    )


def top_artists(
    plays: DataFrame, n: int | None = TOP_N, by: Sequence[str] = GLOBAL_KEY
) -> DataFrame:
    """Return the ``n`` most credited artists; 0 returns no rows and None returns all."""
    return rank_artists(count_artist_plays(plays, by), by, n)


def top_albums(
    plays: DataFrame, n: int | None = TOP_N, by: Sequence[str] = GLOBAL_KEY
) -> DataFrame:
    """Return the ``n`` most played album names; 0 returns no rows and None returns all."""
    counts = plays.groupBy(*by, "album").agg(F.count("*").alias("plays"))
    return top_k(counts, by, [F.desc("plays"), "album"], n).select(
        *by, "chart_rank", "album", "plays"
    )


def top_songs(
    plays: DataFrame, n: int | None = TOP_N, by: Sequence[str] = GLOBAL_KEY
) -> DataFrame:
    """Return the ``n`` most played songs, labelled after ranking so that songs with the same label are not merged."""
    counts = plays.groupBy(*by, *SONG_KEY).agg(F.count("*").alias("plays"))
    label = song_label(F.col("song_name"), F.col("artists"))
    return top_k(counts, by, [F.desc("plays"), *SONG_KEY], n).select(
        *by, "chart_rank", label.alias("song"), "plays"
    )


def weekly_artist_chart(plays: DataFrame, n: int = TOP_N) -> DataFrame:
    """Return each week's top artists with their previous week's rank, weeks on the chart and best rank to date."""
    chart = top_artists(_with_week(plays), n, by=["week_start"])
    artist_window = Window.partitionBy("artist").orderBy("week_start")
    return chart.withColumns(
        {
            "previous_rank": _previous_week_value("chart_rank", ["artist"]),
            "weeks_on_chart": F.count("*").over(artist_window),
            "best_rank": F.min("chart_rank").over(artist_window),
        }
    )


def trending_songs(plays: DataFrame, n: int = TOP_N) -> DataFrame:
    """Return each week's top ``n`` songs by week-over-week gain in distinct listeners."""
    growing_songs = (
        _with_week(plays)
        .groupBy("week_start", *SONG_KEY)
        .agg(F.count_distinct("listener_id").alias("listeners"))
        .withColumn(
            "previous_listeners",
            coalesce_zero(_previous_week_value("listeners", SONG_KEY)),
        )
        .withColumn("gain", F.col("listeners") - F.col("previous_listeners"))
        .filter(F.col("gain") > 0)
    )
    ranked = top_k(growing_songs, ["week_start"], [F.desc("gain"), *SONG_KEY], n)
    return ranked.select(
        "week_start", "chart_rank", *SONG_KEY, "listeners", "previous_listeners", "gain"
    )


def _with_week(plays: DataFrame) -> DataFrame:
    return plays.withColumn("week_start", week_start(F.col("played_at_date")))


def _previous_week_value(value: str, partition_cols: Sequence[str]) -> Column:
    """Return the previous week's ``value`` within the partition, or null if that week has no row."""
    window = Window.partitionBy(*partition_cols).orderBy("week_start")
    return F.when(
        F.datediff("week_start", F.lag("week_start").over(window)) == 7,
        F.lag(value).over(window),
    )
