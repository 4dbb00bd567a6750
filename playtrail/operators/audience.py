"""Active listener counts and cohort retention."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playtrail.functions.numbers import coalesce_zero
from playtrail.operators.streaks import active_days


def rolling_audience(
    plays: DataFrame, window_sizes: Sequence[int] = (1, 7, 28)
) -> DataFrame:
    """Return daily play counts and exact distinct listener counts over trailing ``window_sizes`` days.

    Each active day starts an interval that ends when the window expires or on the listener's next
    active day. A listener's intervals never overlap, so counting intervals counts distinct listeners,
    and they can be pre-aggregated by start date and length before being exploded into calendar days.
    """
    next_active_date = F.lead("played_at_date").over(
        Window.partitionBy("listener_id").orderBy("played_at_date")
    )
    intervals = (
        active_days(plays)
        .withColumn(
            "stay",
            F.least(
                F.datediff(next_active_date, "played_at_date"), F.lit(max(window_sizes))
            ),
        )
        .groupBy("played_at_date", "stay")
        .agg(F.count("*").alias("listeners"), F.sum("plays").alias("plays"))
    )
    # An unpartitioned window is safe here: there is only one row per date and interval length.
    date_window = Window.orderBy("played_at_date")
    max_date = F.max("played_at_date").over(
        date_window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    days_to_next_row = F.datediff(
        F.lead("played_at_date").over(date_window), "played_at_date"
    )
    max_day_offset = F.least(
        F.greatest("stay", days_to_next_row) - 1, F.datediff(max_date, "played_at_date")
    )

    def sum_within_days(col_name: str, days: Column) -> Column:
        return coalesce_zero(F.sum(F.when(F.col("age") < days, F.col(col_name))))

    return (
        intervals.withColumn("reach", max_day_offset)
        .withColumn("age", F.explode(F.sequence(F.lit(0), "reach")))
        .groupBy(F.date_add("played_at_date", "age").alias("calendar_date"))
        .agg(
            sum_within_days("plays", F.lit(1)).alias("plays"),
            *(
                sum_within_days("listeners", F.least("stay", F.lit(size))).alias(
                    f"listeners_{size}d"
                )
                for size in window_sizes
            ),
        )
    )


def cohort_retention(plays: DataFrame) -> DataFrame:
    """Compute monthly retention, assigning listeners to cohorts by the month of their first play."""
    active_months = plays.select(
        "listener_id", F.trunc("played_at_date", "month").alias("month")
    ).distinct()
    months_since = (
        12 * (F.year("month") - F.year("cohort_month"))
        + F.month("month")
        - F.month("cohort_month")
    )
    cohort_size = F.max("active_listeners").over(Window.partitionBy("cohort_month"))
    return (
        active_months.withColumn(
            "cohort_month", F.min("month").over(Window.partitionBy("listener_id"))
        )
        .groupBy("cohort_month", months_since.alias("months_since"))
        .agg(F.count("*").alias("active_listeners"))
        .select(
            "cohort_month",
            "months_since",
            cohort_size.alias("cohort_size"),
            "active_listeners",
        )
        .withColumn("retention", F.col("active_listeners") / F.col("cohort_size"))
    )
