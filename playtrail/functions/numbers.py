"""Null handling and rounding for published metrics."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def coalesce_zero(number: Column | str) -> Column:
    """Replace null with 0."""
    return F.coalesce(number, F.lit(0))


def format_one_decimal(number: Column) -> Column:
    """Format a double to one decimal place, rounding its exact binary value half to even.

    Spark's numeric rounding uses the shortest decimal representation, so it rounds 23/20 to 1.2
    even though that double is slightly below 1.15.
    """
    return F.replace(F.format_number(number, 1), F.lit(","))


def average_per_day(play_count: Column, day_count: Column) -> Column:
    """Return plays per day rounded to one decimal place, or 0.0 if there are no days."""
    return coalesce_zero(
        format_one_decimal(F.try_divide(play_count, day_count)).cast("double")
    )
