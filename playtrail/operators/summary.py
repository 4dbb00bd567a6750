"""Summary statistics of a listening history, with one row per group."""

from collections.abc import Iterable, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playtrail.defaults import SUMMARY_TOP_N
from playtrail.functions.numbers import average_per_day, coalesce_zero
from playtrail.functions.times import WEEKDAYS
from playtrail.operators.charts import (
    CHARTS,
    in_chart,
    rank_subjects,
    count_subject_plays,
)
from playtrail.operators.groups import full_outer_join_all
from playtrail.operators.statistics import peak_bucket
from playtrail.operators.streaks import (
    active_days,
    activity_stats_from_counts,
    with_run_id,
)
from playtrail.schemas import CALENDAR_COLUMNS, LISTENER_KEY


def stats_summary(
    plays: DataFrame,
    counters: DataFrame | None = None,
    listeners: DataFrame | None = None,
    as_of: date | None = None,
    by: Sequence[str] = LISTENER_KEY,
    n: int = SUMMARY_TOP_N,
    charts: Sequence[str] = CHARTS,
) -> DataFrame:
    """Compute totals, distinct counts, top lists, streaks, daily average and histograms per group.

    ``total_plays`` is the lifetime count from ``counters``, or the number of plays if ``counters`` is
    not given. Groups that appear only in ``counters`` or ``listeners`` get zeros and empty lists.
    The result has a top-``n`` list for each of ``charts``.

    ``plays`` is scanned twice: the name columns for the charts, and the calendar columns for everything else.
    """
    hourly_counts = plays.groupBy(*by, *CALENDAR_COLUMNS).agg(
        F.count("*").alias("plays")
    )
    calendar_metrics = activity_stats_from_counts(
        hourly_counts,
        as_of,
        by,
        _histogram("hour", range(24)),
        _histogram("weekday", WEEKDAYS),
    )
    metric_dfs = [*_chart_metrics(plays, by, n, charts), calendar_metrics]
    if counters is not None:
        metric_dfs.append(
            counters.groupBy(*by).agg(F.sum("play_count").alias("play_count"))
        )
    if listeners is not None:
        metric_dfs.append(listeners.select(*by))

    return full_outer_join_all(by, *metric_dfs).select(
        *by,
        coalesce_zero("plays" if counters is None else "play_count").alias(
            "total_plays"
        ),
        *(
            coalesce_zero(f"unique_{chart}s").alias(f"unique_{chart}s")
            for chart in CHARTS
        ),
        *(_coalesce_to_empty_array(f"top_{chart}s") for chart in charts),
        coalesce_zero("current_streak").alias("current_streak"),
        coalesce_zero("longest_streak").alias("longest_streak"),
        average_per_day(F.col("plays"), F.col("active_days")).alias("daily_average"),
        _coalesce_to_empty_array("plays_by_hour"),
        _coalesce_to_empty_array("plays_by_weekday"),
    )


def year_in_review(plays: DataFrame) -> DataFrame:
    """Return play counts, top chart entries, new artists, busiest day and longest streak per listener and year."""
    by = ["listener_id", "play_year"]
    plays = plays.withColumn("play_year", F.year("played_at_date"))
    new_artist_counts = (
        plays.select(*by, F.explode("artists").alias("artist"))
        .groupBy("listener_id", "artist")
        .agg(F.min("play_year").alias("play_year"))
        .groupBy(*by)
        .agg(F.count("*").alias("new_artists"))
    )
    metric_dfs = [
        *_chart_metrics(plays, by, 1, CHARTS),
        _calendar_metrics(plays, by),
        new_artist_counts,
    ]
    return full_outer_join_all(by, *metric_dfs).select(
        *by,
        "plays",
        "active_days",
        "unique_artists",
        coalesce_zero("new_artists").alias("new_artists"),
        *(F.get(f"top_{chart}s", 0)["name"].alias(f"top_{chart}") for chart in CHARTS),
        "busiest_date",
        "longest_streak",
    )


def _chart_metrics(
    plays: DataFrame, by: Sequence[str], n: int, charts: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Return the distinct counts and the top-``n`` lists per group.

    The distinct counts and the chart filter both reference the aggregated ``plays`` column. This prevents column
    pruning and predicate pushdown from specializing either branch, so both reuse one scan and one shuffle.
    """
    subject_counts = count_subject_plays(plays, by)
    distinct_counts = subject_counts.groupBy(*by).agg(
        *(F.count(in_chart(chart)).alias(f"unique_{chart}s") for chart in CHARTS)
    )
    ranked_entry = F.struct("chart_rank", F.struct("name", "plays").alias("entry"))
    top_lists = (
        rank_subjects(
            subject_counts.filter(F.coalesce(*map(in_chart, charts), F.lit(0)) > 0),
            by,
            n,
        )
        .groupBy(*by)
        .agg(
            *(
                _collect_sorted_entries(in_chart(chart, ranked_entry)).alias(
                    f"top_{chart}s"
                )
                for chart in charts
            )
        )
    )
    return distinct_counts, top_lists


def _calendar_metrics(plays: DataFrame, by: Sequence[str]) -> DataFrame:
    runs = (
        with_run_id(active_days(plays, by), by)
        .groupBy(*by, "run_id")
        .agg(
            F.count("*").alias("run_days"),
            F.sum("plays").alias("run_plays"),
            peak_bucket("played_at_date").alias("played_at_date"),
            F.max("plays").alias("plays"),
        )
    )
    return runs.groupBy(*by).agg(
        F.sum("run_plays").alias("plays"),
        F.sum("run_days").alias("active_days"),
        peak_bucket("played_at_date").alias("busiest_date"),
        F.max("run_days").alias("longest_streak"),
    )


def _histogram(unit: str, buckets: Iterable) -> Column:
    """Return an aggregate that sums ``plays`` into a histogram by hour or weekday, omitting empty buckets."""
    bucket_exprs = (
        f"named_struct('{unit}', {bucket!r}, 'plays', sum(if(played_at_{unit} = {bucket!r}, plays, 0)))"
        for bucket in buckets
    )
    return F.expr(
        f"filter(array({', '.join(bucket_exprs)}), entry -> entry.plays > 0)"
    ).alias(f"plays_by_{unit}")


def _collect_sorted_entries(ranked_entry: Column) -> Column:
    return F.sort_array(F.collect_list(ranked_entry))["entry"]


def _coalesce_to_empty_array(col_name: str) -> Column:
    return F.coalesce(col_name, F.array()).alias(col_name)
