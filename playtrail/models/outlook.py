"""Listener churn prediction and artist play forecasts for the four weeks after a cutoff date.

Both models train on rolling forecast origins, set a whole number of horizons before the cutoff so that their
outcomes are known by then. Origin 0 is the cutoff itself and is used only for scoring, never for training.
"""

import logging
from datetime import date

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playtrail.operators.charts import count_artist_plays
from playtrail.operators.streaks import active_days
from playtrail.session import materialize

log = logging.getLogger(__name__)

HORIZON_DAYS = 28
# Lag windows for the artist forecast features, as [start, stop) days before an origin.
_FORECAST_LAGS = ((0, 7), (7, 14), (14, 28), (28, 56), (56, 112))
_RIDGE_PENALTY = 1.0


def predict_churn(plays: DataFrame, cutoff: date, num_origins: int = 8) -> DataFrame:
    """Predict the churn risk of listeners active in the four weeks up to ``cutoff``.

    Churn means no plays in the following four weeks. The model is a logistic regression on recency,
    frequency and tenure features. ``lapsed`` is the observed label, taken from the later plays.

    ``num_origins`` limits the training examples per listener to that many recent horizons; their features
    still cover the full history. If the training set is empty or has a single class, no model can be
    fitted: a warning is logged and every listener gets the Laplace-smoothed churn rate.
    """
    age = F.col("age")
    examples = materialize(
        _expand_by_origin(
            active_days(plays), cutoff, F.sequence(F.lit(0), F.lit(num_origins))
        )
        .groupBy("listener_id", "origin")
        .agg(
            F.count_if(_age_in_range(0, HORIZON_DAYS)).alias("active_days"),
            F.count_if(_age_in_range(0, 7)).alias("days_last_week"),
            F.count_if(_age_in_range(HORIZON_DAYS, 3 * HORIZON_DAYS)).alias(
                "days_before"
            ),
            F.count_if(age >= 0).alias("days_ever"),
            _sum_plays_in_age_range(0, HORIZON_DAYS).alias("recent_plays"),
            F.min(F.when(age >= 0, age)).cast("long").alias("idle_days"),
            F.max(age).alias("tenure"),
            (~F.bool_or(age < 0)).alias("lapsed"),
        )
        .filter(F.col("active_days") > 0)
    )
    feature_cols = (
        "active_days",
        "days_last_week",
        "days_before",
        "days_ever",
        "recent_plays",
        "idle_days",
        "tenure",
    )
    examples = examples.withColumns(
        {
            "features": array_to_vector(F.array(*map(F.log1p, feature_cols))),
            "label": F.col("lapsed").cast("double"),
        }
    )
    train_df = examples.filter("origin > 0")
    scoring_df = examples.filter("origin = 0")

    num_examples, num_churned = train_df.agg(F.count("*"), F.count_if("lapsed")).first()
    if 0 < num_churned < num_examples:
        scored = (
            LogisticRegression(regParam=0.01, tol=1e-4)
            .fit(train_df)
            .transform(scoring_df)
        )
        risk = vector_to_array(F.col("probability"))[1]
    else:
        log.warning(
            "%d of %d examples lapsed, so every listener gets the same risk",
            num_churned,
            num_examples,
        )
        scored = scoring_df
        risk = F.lit((num_churned + 1) / (num_examples + 2))
    return scored.select(
        "listener_id", "active_days", "idle_days", risk.alias("lapse_risk"), "lapsed"
    )


def forecast_artist_plays(plays: DataFrame, cutoff: date) -> DataFrame:
    """Forecast the next four weeks of plays for each artist credited on a play up to ``cutoff``.

    A single linear model on lagged play counts is fitted across all artists and all historical origins.
    High-volume examples are down-weighted, since larger counts have higher variance and would otherwise
    dominate the fit. A ridge penalty shrinks the coefficients towards a naive forecast that repeats the
    last four weeks, so a solution exists however few examples there are.
    """
    # Assign each day to the cutoff and to every earlier origin whose lag windows or horizon include it.
    max_origin = (
        F.floor(F.datediff(F.lit(cutoff), "played_at_date") / HORIZON_DAYS).cast("int")
        + 1
    )
    origin_range = F.sequence(
        max_origin - _FORECAST_LAGS[-1][1] // HORIZON_DAYS, max_origin
    )
    origins = F.array_prepend(F.filter(origin_range, lambda origin: origin > 0), 0)
    examples = materialize(
        _expand_by_origin(
            count_artist_plays(plays, ["played_at_date"]), cutoff, origins
        )
        .groupBy("artist", "origin")
        .agg(
            F.array(*(_sum_plays_in_age_range(*lag) for lag in _FORECAST_LAGS)).alias(
                "lags"
            ),
            _sum_plays_in_age_range(0, HORIZON_DAYS).alias("recent_plays"),
            _sum_plays_in_age_range(0, 4 * HORIZON_DAYS).alias("level"),
            _sum_plays_in_age_range(-HORIZON_DAYS, 0).alias("actual_plays"),
            F.max("age").alias("tenure"),
        )
        .filter(F.col("tenure") >= 0)
    )
    lags = [F.col("lags")[i] for i in range(len(_FORECAST_LAGS))]
    weight = F.pow(F.col("level") / 4 + 1, -1.3)
    sums = (
        F.sum(weight * lag * other)
        for lag in lags
        for other in [*lags, F.col("actual_plays")]
    )
    moments = np.nan_to_num(
        np.array(examples.filter("origin > 0").agg(*sums).first(), float)
    ).reshape(len(lags), -1)
    naive_coefs = np.array([stop <= HORIZON_DAYS for _, stop in _FORECAST_LAGS])
    coefs = np.linalg.solve(
        moments[:, :-1] + _RIDGE_PENALTY * np.eye(len(lags)),
        moments[:, -1] + _RIDGE_PENALTY * naive_coefs,
    )

    forecast = F.greatest(
        sum(lag * coef for lag, coef in zip(lags, coefs.tolist())), F.lit(0.0)
    )
    return examples.filter("origin = 0").select(
        "artist", "recent_plays", forecast.alias("forecast"), "actual_plays"
    )


def _expand_by_origin(daily_df: DataFrame, cutoff: date, origins: Column) -> DataFrame:
    """Explode daily rows by origin and add ``age``, the days before the origin (negative within the horizon)."""
    age = F.datediff(F.lit(cutoff), "played_at_date") - F.col("origin") * HORIZON_DAYS
    return (
        daily_df.withColumn("origin", F.explode(origins))
        .withColumn("age", age)
        .filter(F.col("age") >= -HORIZON_DAYS)
    )


def _age_in_range(start: int, stop: int) -> Column:
    return F.col("age").between(start, stop - 1)


def _sum_plays_in_age_range(start: int, stop: int) -> Column:
    return F.sum(F.when(_age_in_range(start, stop), F.col("plays")).otherwise(0))
