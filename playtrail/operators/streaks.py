"""Listening streaks: runs of consecutive days with at least one play.

Plays are first aggregated by group and date, so window partition sizes are bounded by the date range.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playtrail.functions.numbers import coalesce_zero
from playtrail.functions.zones import today
from playtrail.schemas import LISTENER_KEY


def active_days(plays: DataFrame, by: Sequence[str] = LISTENER_KEY) -> DataFrame:
    """Count ``plays`` per group and local date. Dates with no plays are omitted."""
    return plays.groupBy(*by, "played_at_date").agg(F.count("*").alias("plays"))


def with_run_id(daily_counts: DataFrame, by: Sequence[str]) -> DataFrame:
    """Add a ``run_id`` that identifies each run of consecutive dates within a group (gaps and islands)."""
    row_number = F.row_number().over(Window.partitionBy(*by).orderBy("played_at_date"))
    return daily_counts.withColumn("run_id", F.unix_date("played_at_date") - row_number)


def consecutive_day_runs(daily_counts: DataFrame, by: Sequence[str]) -> DataFrame:
    """Aggregate the output of ``active_days`` to one row per maximal run of consecutive dates."""
    return (
        with_run_id(daily_counts, by)
        .groupBy(*by, "run_id")
        .agg(
            F.min("played_at_date").alias("start_date"),
            F.max("played_at_date").alias("end_date"),
            F.count("*").alias("run_days"),
            F.sum("plays").alias("plays"),
        )
        .drop("run_id")
    )


def streak_runs(plays: DataFrame, by: Sequence[str] = LISTENER_KEY) -> DataFrame:
    """Return each run of consecutive active days, with the number of inactive days before it as ``break_days``."""
    previous_end = F.lag("end_date").over(Window.partitionBy(*by).orderBy("start_date"))
    break_days = F.datediff("start_date", previous_end).cast("long") - 1
    return consecutive_day_runs(active_days(plays, by), by).withColumn(
        "break_days", break_days
    )


def activity_stats(
    plays: DataFrame, as_of: date | None = None, by: Sequence[str] = LISTENER_KEY
) -> DataFrame:
    """Return each group's ``plays``, ``active_days``, ``last_active`` date, and current and longest streaks.

    The current streak is counted back from ``as_of`` (today by default) and may end on that day or the
    day before. Dates after ``as_of`` count towards the longest streak but not the current one.
    """
    return activity_stats_from_counts(active_days(plays, by), as_of, by)


def activity_stats_from_counts(
    play_counts: DataFrame, as_of: date | None, by: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Compute ``activity_stats`` and any ``extra_aggs`` from ``plays`` pre-aggregated at a daily or finer grain."""
    play_date = F.col("played_at_date")
    as_of_date = F.lit(as_of or today())
    date_window = Window.partitionBy(*by).orderBy(play_date)
    with_gaps = play_counts.withColumn(
        "step", F.datediff(play_date, F.lag(play_date).over(date_window))
    )
    run_start = F.max(
        F.when(F.coalesce(F.col("step") > 1, F.lit(True)), play_date)
    ).over(date_window)
    streak = F.col("streak")
    return (
        with_gaps.withColumn(
            "streak", F.datediff(play_date, run_start).cast("long") + 1
        )
        .groupBy(*by)
        .agg(
            coalesce_zero(F.sum("plays")).alias("plays"),
            F.count_if(~F.col("step").eqNullSafe(0)).alias("active_days"),
            F.max(play_date).alias("last_active"),
            coalesce_zero(
                F.max(
                    F.when(
                        play_date.between(F.date_sub(as_of_date, 1), as_of_date), streak
                    )
                )
            ).alias("current_streak"),
            coalesce_zero(F.max(streak)).alias("longest_streak"),
            *extra_aggs,
        )
    )


def listening_streaks(
    plays: DataFrame, as_of: date | None = None, by: Sequence[str] = LISTENER_KEY
) -> DataFrame:
    """Return each group's ``current_streak`` and ``longest_streak``, as defined by ``activity_stats``."""
    return activity_stats(plays, as_of, by).select(
        *by, "current_streak", "longest_streak"
    )
