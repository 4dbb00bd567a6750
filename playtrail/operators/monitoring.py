"""Data quality metrics for polling health, completeness and ingestion lag."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playtrail.defaults import PAGE_SIZE, POLL_INTERVAL_SECONDS
from playtrail.functions.numbers import coalesce_zero
from playtrail.functions.times import (
    DAY_SECONDS,
    HOUR_SECONDS,
    MICROS_PER_SECOND,
    period_index,
    seconds_between,
    to_utc_ntz,
)
from playtrail.operators.joins import skew_join
from playtrail.operators.pages import PAGE_LEVEL_POS, validate_items, parse_pages
from playtrail.operators.sequences import (
    SLICE_COLUMN,
    slice_by_quantile,
    slice_with_lookback,
    with_preceding_max,
    with_running_sum,
    slice_window,
)
from playtrail.operators.settings import with_settings
from playtrail.schemas import ARRIVAL_ORDER, LISTENER_KEY, PLAY_KEY, SONG_KEY
from playtrail.session import materialize

PAGE_CLASSES = ("unreadable", "error", "empty", "filled")


def poll_health(pages: DataFrame) -> DataFrame:
    """Count landed rows, distinct pages (in total and by class), listeners and items per UTC hour."""
    item_count = coalesce_zero(F.array_size("page.items"))
    page_class = (
        F.when(F.col("page").isNull(), "unreadable")
        .when(F.col("page.error").isNotNull(), "error")
        .when(item_count == 0, "empty")
        .otherwise("filled")
    )
    hour_start = F.timestamp_seconds(
        period_index(F.col("fetched_at"), HOUR_SECONDS) * HOUR_SECONDS
    )
    classified = parse_pages(pages).select(
        hour_start.alias("hour_start"),
        "batch_id",
        "listener_id",
        page_class.alias("class"),
        item_count.alias("items"),
    )
    return (
        classified.groupBy(*classified.columns)
        .count()
        .groupBy("hour_start")
        .agg(
            F.sum("count").alias("landed_rows"),
            F.count("*").alias("pages"),
            F.count_distinct("listener_id").alias("listeners"),
            *(
                F.count_if(F.col("class") == name).alias(f"{name}_pages")
                for name in PAGE_CLASSES
            ),
            F.sum(
                F.when(F.col("class") == "filled", F.col("items")).otherwise(0)
            ).alias("item_count"),
        )
    )


def poll_gaps(pages: DataFrame, listeners: DataFrame, history: DataFrame) -> DataFrame:
    """Find full pages whose oldest play is later than all known plays, meaning plays may have been missed."""
    valid_played_at = F.when(F.col("reason").isNull(), F.col("played_at_utc"))
    page_ranges = materialize(
        validate_items(pages, listeners)
        .groupBy("batch_id", "listener_id")
        .agg(
            F.count_if(F.col("item_pos") != PAGE_LEVEL_POS).alias("items"),
            F.min(valid_played_at).alias("resumes_at"),
            F.max(valid_played_at).alias("ends_at"),
        )
    )
    with_polled_until = with_preceding_max(
        slice_by_quantile(page_ranges, "batch_id"),
        LISTENER_KEY,
        ["batch_id"],
        F.col("ends_at"),
        "polled_until",
    )
    latest_stored = history.groupBy("listener_id").agg(
        F.max("played_at_utc").alias("stored_until")
    )
    full_pages = with_settings(with_polled_until, listeners, "page_size").filter(
        F.col("items") >= F.col("page_size")
    )
    return (
        skew_join(full_pages, latest_stored, "listener_id", "left")
        .withColumn("known_until", F.greatest("stored_until", "polled_until"))
        .select("batch_id", "listener_id", "known_until", "resumes_at")
        .filter(F.col("resumes_at") > F.col("known_until"))
        .withColumn(
            "gap_seconds", seconds_between(F.col("known_until"), F.col("resumes_at"))
        )
    )


def key_collisions(polled: DataFrame) -> DataFrame:
    """Find keys shared by polled plays with different UTC timestamps, of which deduplication keeps only one."""
    variants = polled.groupBy(*PLAY_KEY, "played_at_utc", *SONG_KEY).agg(
        F.min(F.struct(*ARRIVAL_ORDER)).alias("arrival")
    )
    is_same_second = F.unix_seconds(F.min("played_at_utc")) == F.unix_seconds(
        F.max("played_at_utc")
    )
    return (
        variants.groupBy(*PLAY_KEY)
        .agg(
            F.count_distinct("played_at_utc").alias("instants"),
            F.count_distinct(*SONG_KEY).alias("songs"),
            F.when(is_same_second, "same_second")
            .otherwise("repeated_hour")
            .alias("kind"),
            F.min_by("played_at_utc", "arrival").alias("kept_at_utc"),
        )
        .filter(F.col("instants") > 1)
    )


def ingest_lag(plays: DataFrame) -> DataFrame:
    """Compute exact percentiles of the lag in seconds from play to ingestion, per UTC ingestion date.

    The percentiles come from a histogram of lags, so no task holds a whole day's values. The
    broadcast side has only one row per day.
    """
    lags = plays.filter(F.col("created_at").isNotNull()).select(
        to_utc_ntz(F.col("created_at")).cast("date").alias("stored_date"),
        seconds_between(F.col("played_at_utc"), F.col("created_at")).alias("lag"),
        "played_at_date",
    )
    daily_stats = lags.groupBy("stored_date").agg(
        F.count("*").alias("plays"),
        F.max("lag").alias("max_lag"),
        F.count_if(F.col("lag") > DAY_SECONDS).alias("late_plays"),
        F.count_distinct("played_at_date").alias("dates_touched"),
    )
    histogram = (
        lags.groupBy("stored_date", "lag")
        .count()
        .withColumn(SLICE_COLUMN, F.floor(F.col("lag") / DAY_SECONDS))
    )
    cumulative = with_running_sum(
        histogram, ["stored_date"], ["lag"], F.col("count"), "covered"
    )

    def percentile(percent: int) -> Column:
        return F.min(
            F.when(F.col("covered") * 100 >= F.col("plays") * percent, F.col("lag"))
        )

    return (
        cumulative.join(F.broadcast(daily_stats), "stored_date")
        .groupBy(*daily_stats.columns)
        .agg(percentile(50).alias("median_lag"), percentile(95).alias("p95_lag"))
        .select(
            "stored_date",
            "plays",
            "median_lag",
            "p95_lag",
            "max_lag",
            "late_plays",
            "dates_touched",
        )
    )


def play_bursts(
    plays: DataFrame,
    window_seconds: int = POLL_INTERVAL_SECONDS,
    page_size: int = PAGE_SIZE,
) -> DataFrame:
    """Find each listener's busiest poll interval and count the plays whose trailing window exceeds a page.

    The sliding window count is the difference of two running counts, so the cost stays linear
    regardless of play density.
    """
    sliced = slice_with_lookback(
        plays.select("listener_id", "played_at_utc"), window_seconds
    )
    time_window = slice_window(LISTENER_KEY, ["micros"])

    def running_count(offset: int) -> Column:
        return F.count("*").over(
            time_window.rangeBetween(Window.unboundedPreceding, offset)
        )

    density = running_count(0) - running_count(-window_seconds * MICROS_PER_SECOND)
    density_histogram = (
        sliced.withColumn("micros", F.unix_micros("played_at_utc"))
        .withColumn("density", density)
        .filter(~F.col("is_lookback"))
        .groupBy("listener_id", "density")
        .agg(F.min("played_at_utc").alias("first_at"), F.count("*").alias("plays"))
    )
    return density_histogram.groupBy("listener_id").agg(
        F.max("density").alias("peak_plays"),
        F.max_by("first_at", "density").alias("peak_at"),
        F.sum(F.when(F.col("density") > page_size, F.col("plays")).otherwise(0)).alias(
            "overflow_plays"
        ),
    )
