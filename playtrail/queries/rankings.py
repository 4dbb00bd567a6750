"""Top-N chart queries. An ``n`` of 0 returns no rows, None returns all rows, and a negative value is rejected."""

from pyspark.sql import DataFrame, SparkSession

from playtrail.defaults import TOP_N
from playtrail.operators import charts
from playtrail.sources.tables import Tables


def artist_credits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the history into one row per artist credit, the basis for all artist statistics."""
    credits = charts.explode_artist_credits(Tables(spark, data_dir).plays)
    return credits.select(
        "play_id", "credit_pos", "listener_id", "played_at_date", "artist"
    )


def top_artists(spark: SparkSession, data_dir: str, n: int | None = TOP_N) -> DataFrame:
    """Return the most played artists across all listeners."""
    return charts.top_artists(Tables(spark, data_dir).plays, n)


def top_albums(spark: SparkSession, data_dir: str, n: int | None = TOP_N) -> DataFrame:
    """Return the most played albums across all listeners."""
    return charts.top_albums(Tables(spark, data_dir).plays, n)


def top_songs(spark: SparkSession, data_dir: str, n: int | None = TOP_N) -> DataFrame:
    """Return the most played songs across all listeners."""
    return charts.top_songs(Tables(spark, data_dir).plays, n)


def ranked_chart(
    spark: SparkSession, data_dir: str, n: int | None = TOP_N
) -> DataFrame:
    """Return the top artists, albums and songs for each listener."""
    return charts.ranked_chart(Tables(spark, data_dir).plays, n)


def weekly_artist_chart(
    spark: SparkSession, data_dir: str, n: int | None = TOP_N
) -> DataFrame:
    """Return the weekly top artists across all listeners, with rank change and weeks on the chart."""
    return charts.weekly_artist_chart(Tables(spark, data_dir).plays, n)


def trending_songs(
    spark: SparkSession, data_dir: str, n: int | None = TOP_N
) -> DataFrame:
    """Return the songs with the highest audience growth in each week."""
    return charts.trending_songs(Tables(spark, data_dir).plays, n)
