"""Play counts, averages and histograms, grouped by listener or by the columns given in ``by``."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playtrail.functions.numbers import average_per_day, coalesce_zero
from playtrail.operators.charts import (
    CHARTS,
    SUBJECT_KEY,
    in_chart,
    explode_subjects,
    count_subject_plays,
)
from playtrail.operators.groups import union_all
from playtrail.operators.streaks import active_days, with_run_id
from playtrail.schemas import LISTENER_KEY, SONG_KEY


def plays_by_hour(plays: DataFrame, by: Sequence[str] = LISTENER_KEY) -> DataFrame:
    """Count plays per group and local hour of the day. Hours with no plays are omitted."""
    return plays.groupBy(*by, "played_at_hour").agg(F.count("*").alias("plays"))


def plays_by_weekday(plays: DataFrame, by: Sequence[str] = LISTENER_KEY) -> DataFrame:
    """Count plays per group and local weekday. Weekdays with no plays are omitted."""
    return plays.groupBy(*by, "played_at_weekday").agg(F.count("*").alias("plays"))


def peak_bucket(bucket_col: str) -> Column:
    """Return an aggregate for the ``bucket_col`` value with the most ``plays``. Ties go to the lowest value."""
    return F.min_by(bucket_col, F.struct(-F.col("plays"), bucket_col))


def peak_hour(plays: DataFrame, by: Sequence[str] = LISTENER_KEY) -> DataFrame:
    """Return each group's busiest local hour and its play count. Ties go to the earliest hour."""
    return (
        plays_by_hour(plays, by)
        .groupBy(*by)
        .agg(
            coalesce_zero(peak_bucket("played_at_hour")).alias("peak_hour"),
            coalesce_zero(F.max("plays")).alias("plays"),
        )
    )


def count_unique(chart: str) -> Column:
    """Return an aggregate that counts the subjects in ``chart`` as ``unique_<chart>s``. Expects deduplicated subjects."""
    return F.count_if(F.col("chart") == chart).alias(f"unique_{chart}s")


def unique_counts(plays: DataFrame, by: Sequence[str] = LISTENER_KEY) -> DataFrame:
    """Return exact distinct counts of artists, albums and songs per group."""
    return count_subject_plays(plays, by).groupBy(*by).agg(*map(count_unique, CHARTS))


def unique_artists(plays: DataFrame, by: Sequence[str] = LISTENER_KEY) -> DataFrame:
    """Count distinct artists per group, reading only ``artists`` and the grouping columns."""
    artist_credits = plays.select(*by, F.explode_outer("artists").alias("artist"))
    return artist_credits.groupBy(*by).agg(
        F.count_distinct("artist").alias("unique_artists")
    )


def unique_albums(plays: DataFrame, by: Sequence[str] = LISTENER_KEY) -> DataFrame:
    """Count distinct album names per group, reading only ``album`` and the grouping columns."""
    return plays.groupBy(*by).agg(F.count_distinct("album").alias("unique_albums"))


def unique_songs(plays: DataFrame, by: Sequence[str] = LISTENER_KEY) -> DataFrame:
    """Count distinct songs per group. A song is identified by its title and ordered list of artists."""
    return plays.groupBy(*by).agg(F.count_distinct(*SONG_KEY).alias("unique_songs"))


def daily_average(plays: DataFrame, by: Sequence[str] = LISTENER_KEY) -> DataFrame:
    """Return each group's play count, number of active days and average plays per active day."""
    return (
        active_days(plays, by)
        .groupBy(*by)
        .agg(
            coalesce_zero(F.sum("plays")).alias("plays"),
            F.count("*").alias("active_days"),
        )
        .withColumn(
            "daily_average", average_per_day(F.col("plays"), F.col("active_days"))
        )
    )


def daily_stats(plays: DataFrame, by: Sequence[str] = LISTENER_KEY) -> DataFrame:
    """Count plays, distinct artists and distinct songs per group and active day."""
    day_key = [*by, "played_at_date"]
    return (
        count_subject_plays(plays, day_key, albums=False)
        .groupBy(*day_key)
        .agg(
            F.sum(in_chart("song")).alias("play_count"),
            count_unique("artist"),
            count_unique("song"),
        )
    )


def stats_over_time(plays: DataFrame, by: Sequence[str] = LISTENER_KEY) -> DataFrame:
    """Return each group's cumulative metrics as of the end of each active day.

    Each artist, album or song is counted on the day it is first played, so running distinct
    counts can be computed as running sums over one row per day.
    """
    day_key = [*by, "played_at_date"]
    first_plays = (
        explode_subjects(plays, day_key)
        .groupBy(*by, *SUBJECT_KEY)
        .agg(F.min("played_at_date").alias("played_at_date"))
    )
    daily_counts = (
        union_all(plays.select(*day_key), first_plays.select(*day_key, "chart"))
        .groupBy(*day_key)
        .agg(
            F.count_if(F.col("chart").isNull()).alias("plays"),
            *map(count_unique, CHARTS),
        )
    )
    cumulative_window = Window.partitionBy(*by).orderBy("played_at_date")
    streak_window = Window.partitionBy(*by, "run_id").orderBy("played_at_date")
    running_totals = [
        F.sum(name).over(cumulative_window).alias(name)
        for name in daily_counts.columns
        if name not in day_key
    ]
    return (
        with_run_id(daily_counts, by)
        .select(
            *day_key,
            *running_totals,
            F.count("*").over(streak_window).alias("current_streak"),
        )
        .withColumn("longest_streak", F.max("current_streak").over(cumulative_window))
    )
