"""Models trained on the play history. Those that take a ``cutoff`` exclude later plays from training."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from playtrail.models import next_song, outlook, recommend, segments
from playtrail.queries.common import CUTOFF
from playtrail.sources.tables import Tables


def recommend_artists(
    spark: SparkSession, data_dir: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Recommend ten artists to each listener, excluding those the listener has already played."""
    return recommend.recommend_artists(Tables(spark, data_dir).plays, cutoff)


def predict_next_song(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten predictions for each listener's held-out last play."""
    return next_song.predict_next_song(Tables(spark, data_dir).plays)


def predict_lapse(
    spark: SparkSession, data_dir: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Predict each active listener's churn risk, where churn means no plays in the next four weeks."""
    return outlook.predict_churn(Tables(spark, data_dir).plays, cutoff)


def forecast_artist_plays(
    spark: SparkSession, data_dir: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Forecast each artist's credited plays over the next four weeks."""
    return outlook.forecast_artist_plays(Tables(spark, data_dir).plays, cutoff)


def listener_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster listeners into five segments by their hour-of-day listening profile."""
    return segments.segment_listeners(Tables(spark, data_dir).plays)
