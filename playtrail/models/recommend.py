"""Artist recommendations using cluster-based collaborative filtering.

Listeners are clustered by taste, and each cluster ranks all artists by how many of its members play them.
A listener's recommendations are the top-ranked artists they have not played. For a listener who has played
``m`` artists, the top ``n`` of these fall within the first ``m + n`` ranks, so finding them exactly takes
work proportional to the listening history and avoids scoring every listener-artist pair.
"""

import logging
from datetime import date

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import HashingTF
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playtrail.defaults import TOP_N
from playtrail.functions.numbers import coalesce_zero
from playtrail.operators.charts import count_artist_plays
from playtrail.operators.joins import lookup_join, skew_join
from playtrail.operators.ranking import top_k
from playtrail.schemas import LISTENER_KEY
from playtrail.session import cached_by, create_empty_df, materialize

log = logging.getLogger(__name__)

_TASTE_FEATURES = 4096
# Pseudo-count of average listeners added to each cluster to smooth its scores towards global popularity.
_PRIOR_LISTENERS = 10


def recommend_artists(
    plays: DataFrame, cutoff: date, n: int = TOP_N, num_clusters: int = 16
) -> DataFrame:
    """Recommend ``n`` unplayed artists to each listener, based on the plays up to ``cutoff``.

    ``score`` estimates the fraction of the listener's taste cluster that plays the artist.
    """
    artist_plays = materialize(
        count_artist_plays(plays.filter(F.col("played_at_date") <= cutoff))
    )
    if artist_plays.isEmpty():
        return create_empty_df(
            plays.sparkSession,
            "listener_id BIGINT, pick_rank INT, artist STRING, score DOUBLE",
        )
    assignments = cluster_by_taste(artist_plays, num_clusters)
    artist_plays = lookup_join(artist_plays, assignments, "listener_id")
    rankings = materialize(
        _rank_artists_per_cluster(
            artist_plays, dict(assignments.groupBy("taste").count().collect())
        )
    )

    candidate_ranks = F.explode(
        F.sequence(F.lit(1), F.col("artists_heard").cast("int") + n)
    ).alias("place")
    played_ranks = skew_join(artist_plays, rankings, ["taste", "artist"])
    unplayed = assignments.select("listener_id", "taste", candidate_ranks).join(
        played_ranks, ["listener_id", "place"], "left_anti"
    )
    recommendations = skew_join(
        top_k(unplayed, LISTENER_KEY, ["place"], n, rank="pick_rank"),
        rankings,
        ["taste", "place"],
    )
    return recommendations.select("listener_id", "pick_rank", "artist", "score")


def cluster_by_taste(
    artist_plays: DataFrame, num_clusters: int, seed: int = 1, max_passes: int = 10
) -> DataFrame:
    """Return each listener's ``taste`` cluster and ``artists_heard`` count from ``count_artist_plays`` output.

    Runs spherical k-means on the square roots of the play counts. Artists are first hashed into a fixed
    number of buckets, which bounds the list collected per listener however many artists they play.
    Logs a warning if k-means uses all ``max_passes`` iterations, as it may not have converged.
    """
    token_bags = (
        artist_plays.groupBy(
            "listener_id",
            F.pmod(F.xxhash64("artist"), F.lit(8 * _TASTE_FEATURES)).alias("token"),
        )
        .agg(
            F.count("*").alias("artists"),
            F.ceil(F.sqrt(F.sum("plays"))).cast("int").alias("weight"),
        )
        .groupBy("listener_id")
        .agg(
            F.sum("artists").alias("artists_heard"),
            F.flatten(F.collect_list(F.array_repeat("token", "weight"))).alias(
                "tokens"
            ),
        )
    )
    features_df = HashingTF(
        inputCol="tokens", outputCol="features", numFeatures=_TASTE_FEATURES
    ).transform(token_bags)
    kmeans = KMeans(
        k=num_clusters,
        predictionCol="taste",
        distanceMeasure="cosine",
        solver="row",
        seed=seed,
    )
    # Cache the rows in a fixed order so that the seeded initialisation, and hence the clusters, are deterministic.
    with cached_by(features_df.drop("tokens"), "listener_id") as cached_df:
        model = kmeans.setMaxIter(max_passes).fit(cached_df)
        if model.summary.numIter == max_passes:
            log.warning(
                "the taste groups had not settled before the last of %d passes",
                max_passes,
            )
        return materialize(model.transform(cached_df).drop("features"))


def _rank_artists_per_cluster(
    artist_plays: DataFrame, cluster_sizes: dict[int, int]
) -> DataFrame:
    """Compute every artist's ``score`` and rank (``place``) in each cluster. Assumes a small number of clusters."""
    listener_counts = (
        artist_plays.groupBy("artist", "taste")
        .count()
        .groupBy("artist")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("taste", "count"))).alias(
                "by_taste"
            ),
            (F.sum("count") / sum(cluster_sizes.values())).alias("reach"),
        )
    )
    clusters = [
        F.struct(F.lit(taste).alias("taste"), F.lit(size).alias("size"))
        for taste, size in cluster_sizes.items()
    ]
    smoothed_count = coalesce_zero(
        F.try_element_at("by_taste", "taste")
    ) + _PRIOR_LISTENERS * F.col("reach")
    score = smoothed_count / (F.col("size") + _PRIOR_LISTENERS)
    scored = listener_counts.select("*", F.inline(F.array(*clusters))).select(
        "taste", "artist", score.alias("score")
    )
    return top_k(scored, ["taste"], [F.desc("score"), "artist"], None, rank="place")
