"""Approximate metrics computed from bounded-size sketches."""

from pyspark.sql import DataFrame, SparkSession

from playtrail.operators import sketches
from playtrail.plans.rollups import update_daily_sketches
from playtrail.queries.common import create_store_from_tables
from playtrail.sources.tables import Tables


def approx_unique_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store daily sketches and roll them up into monthly, yearly and all-time distinct count estimates."""
    return sketches.unique_rollup(
        update_daily_sketches(create_store_from_tables(Tables(spark, data_dir)))
    )


def approx_heavy_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the heavy hitters: songs that account for at least 0.1% of all plays."""
    return sketches.heavy_hitter_songs(Tables(spark, data_dir).plays)


def approx_daily_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of plays per listening day for each month."""
    return sketches.daily_quantiles(Tables(spark, data_dir).plays)


def approx_audience_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the audience overlap between the top ten artists."""
    return sketches.audience_overlap(Tables(spark, data_dir).plays)
