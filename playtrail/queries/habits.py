"""Listening behaviour queries: sessions, taste and retention."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from playtrail.operators import audience, durations, sessions, taste
from playtrail.queries.common import AS_OF
from playtrail.sources.tables import Tables


def listening_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each listener's history, starting a new session after a gap of more than 30 minutes."""
    return sessions.listening_sessions(Tables(spark, data_dir).plays)


def listening_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each listener's monthly listening time and skipped plays from the intervals between plays."""
    return durations.listening_time(Tables(spark, data_dir).plays)


def repeat_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs in which a listener played the same song on repeat."""
    return sessions.repeat_runs(Tables(spark, data_dir).plays)


def song_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each song, return the five songs that most often follow it in a session."""
    return sessions.song_transitions(Tables(spark, data_dir).plays)


def artist_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the artists each listener discovers per month, and how many of them are retained."""
    return taste.artist_discovery(Tables(spark, data_dir).plays)


def forgotten_favourites(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return each listener's most played songs among those not played for 90 days."""
    return taste.forgotten_favourites(Tables(spark, data_dir).plays, as_of)


def taste_diversity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how diverse and how mainstream each listener's artists are."""
    return taste.taste_diversity(Tables(spark, data_dir).plays)


def fan_standing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each listener within the audience of each of their top five artists."""
    return taste.fan_standing(Tables(spark, data_dir).plays)


def rolling_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily, rolling 7-day and rolling 28-day active listeners for every calendar day."""
    return audience.rolling_audience(Tables(spark, data_dir).plays)


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the listeners in each monthly cohort who are still active in later months."""
    return audience.cohort_retention(Tables(spark, data_dir).plays)
