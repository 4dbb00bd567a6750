"""Listener segmentation by hour-of-day listening profile."""

import logging
from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playtrail.session import run_concurrently, materialize

log = logging.getLogger(__name__)

_HOURS = range(24)


def segment_listeners(
    plays: DataFrame, k: int = 5, n_init: int = 4, max_passes: int = 20
) -> DataFrame:
    """Cluster listeners into at most ``k`` segments using k-means on their fraction of plays per hour.

    Each segment is identified by its lowest listener id, and ``distance`` is the squared distance from a
    listener's profile to the segment centroid. The best of ``n_init`` random initialisations is kept, since
    distance-based initialisation would waste segments on outliers (listeners with only one or two plays).
    Logs a warning if the best run uses all ``max_passes`` iterations, as it may not have converged.
    """
    hourly_counts = F.expr(
        f"array({', '.join(f'count_if(played_at_hour = {hour})' for hour in _HOURS)})"
    )
    profiles = materialize(
        plays.groupBy("listener_id")
        .agg(F.count("*").alias("plays"), hourly_counts.alias("counts"))
        .select(
            "listener_id",
            "plays",
            (F.array_position("counts", F.array_max("counts")) - 1)
            .cast("int")
            .alias("peak_hour"),
            F.transform("counts", lambda count: count / F.col("plays")).alias("shares"),
        )
    )
    if k == 1 or profiles.isEmpty():
        clustered = profiles.withColumn("cluster", F.lit(0))
    else:
        features_df = profiles.withColumn("features", array_to_vector(F.col("shares")))
        kmeans = KMeans(
            predictionCol="cluster",
            k=k,
            initMode="random",
            solver="row",
            tol=2e-3,
            maxIter=max_passes,
        )
        fit_tasks = (
            partial(kmeans.fit, features_df, {kmeans.seed: seed})
            for seed in range(n_init)
        )
        best_model = min(
            run_concurrently(plays.sparkSession, *fit_tasks),
            key=lambda model: model.summary.trainingCost,
        )
        if best_model.summary.numIter == max_passes:
            log.warning(
                "the segments had not settled before the last of %d passes", max_passes
            )
        clustered = best_model.transform(features_df)

    centroid = F.expr(f"array({', '.join(f'avg(shares[{hour}])' for hour in _HOURS)})")
    segments = clustered.groupBy("cluster").agg(
        F.min("listener_id").alias("segment"), centroid.alias("mean")
    )
    distance = F.expr(
        " + ".join(f"pow(shares[{hour}] - mean[{hour}], 2)" for hour in _HOURS)
    )
    return clustered.join(F.broadcast(segments), "cluster").select(
        "listener_id", "plays", "peak_hour", "segment", distance.alias("distance")
    )
