"""Listening statistics, as individual metrics and combined summaries."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from playtrail.defaults import PAGE_SIZE
from playtrail.operators import history, statistics, streaks, summary
from playtrail.operators.groups import fill_missing_listeners
from playtrail.queries.common import AS_OF
from playtrail.schemas import GLOBAL_KEY
from playtrail.sources.tables import Tables


def stats_summary(spark: SparkSession, data_dir: str, as_of: date = AS_OF) -> DataFrame:
    """Return each listener's totals, distinct counts, top lists, streaks, daily average and histograms."""
    tables = Tables(spark, data_dir)
    return summary.stats_summary(
        tables.plays, tables.play_counters, tables.listeners, as_of
    )


def stats_summary_overall(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return the ``stats_summary`` metrics aggregated over all listeners, as a single row."""
    tables = Tables(spark, data_dir)
    return summary.stats_summary(
        tables.plays, tables.play_counters, as_of=as_of, by=GLOBAL_KEY
    )


def year_in_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each listener's calendar years: volume, favourites, discoveries, busiest day and longest streak."""
    return summary.year_in_review(Tables(spark, data_dir).plays)


def stats_over_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each listener's cumulative statistics as of the end of every active day."""
    return statistics.stats_over_time(Tables(spark, data_dir).plays)


def daily_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count plays, distinct artists and distinct songs per listener and active day."""
    return statistics.daily_stats(Tables(spark, data_dir).plays)


def recent_plays(spark: SparkSession, data_dir: str, n: int = PAGE_SIZE) -> DataFrame:
    """Return each listener's latest ``n`` plays by play time."""
    return history.recent_plays(Tables(spark, data_dir).plays, n)


def plays_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each listener's plays per local hour of the day."""
    return statistics.plays_by_hour(Tables(spark, data_dir).plays)


def plays_by_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each listener's plays per local day of the week."""
    return statistics.plays_by_weekday(Tables(spark, data_dir).plays)


def peak_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the local hour with the most plays for each listener."""
    tables = Tables(spark, data_dir)
    return fill_missing_listeners(statistics.peak_hour(tables.plays), tables.listeners)


def daily_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each listener's average plays per active day."""
    tables = Tables(spark, data_dir)
    return fill_missing_listeners(
        statistics.daily_average(tables.plays), tables.listeners
    )


def unique_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each listener's distinct artists, albums and songs."""
    tables = Tables(spark, data_dir)
    return fill_missing_listeners(
        statistics.unique_counts(tables.plays), tables.listeners
    )


def unique_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each listener's distinct artists."""
    tables = Tables(spark, data_dir)
    return fill_missing_listeners(
        statistics.unique_artists(tables.plays), tables.listeners
    )


def unique_albums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each listener's distinct album names."""
    tables = Tables(spark, data_dir)
    return fill_missing_listeners(
        statistics.unique_albums(tables.plays), tables.listeners
    )


def unique_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each listener's distinct songs."""
    tables = Tables(spark, data_dir)
    return fill_missing_listeners(
        statistics.unique_songs(tables.plays), tables.listeners
    )


def active_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the local dates on which each listener has at least one play."""
    return streaks.active_days(Tables(spark, data_dir).plays)


def streak_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every streak of consecutive listening days, with the gap before it."""
    return streaks.streak_runs(Tables(spark, data_dir).plays)


def listening_streaks(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return each listener's current and longest streak of consecutive listening days."""
    tables = Tables(spark, data_dir)
    return fill_missing_listeners(
        streaks.listening_streaks(tables.plays, as_of), tables.listeners
    )


def current_streak(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Count each listener's consecutive listening days up to ``as_of`` or the day before."""
    return listening_streaks(spark, data_dir, as_of).drop("longest_streak")


def longest_streak(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each listener's longest streak of consecutive listening days."""
    return listening_streaks(spark, data_dir).drop("current_streak")
