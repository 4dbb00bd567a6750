"""Listener taste metrics derived from the artists and songs played."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playtrail.defaults import TOP_N, SUMMARY_TOP_N
from playtrail.functions.zones import today
from playtrail.operators.charts import count_artist_plays, rank_artists
from playtrail.operators.joins import skew_join
from playtrail.operators.ranking import top_k
from playtrail.schemas import LISTENER_KEY, SONG_KEY


def artist_discovery(plays: DataFrame) -> DataFrame:
    """Count the artists played, the new artists, and the new artists replayed in a later month, per listener and month."""
    month_key = ["listener_id", "month_start"]
    listener_artist_window = Window.partitionBy("listener_id", "artist")
    return (
        count_artist_plays(
            plays.withColumn("month_start", F.trunc("played_at_date", "month")),
            month_key,
        )
        .withColumns(
            {
                "is_new": F.col("month_start")
                == F.min("month_start").over(listener_artist_window),
                "returns": F.col("month_start")
                < F.max("month_start").over(listener_artist_window),
            }
        )
        .groupBy(*month_key)
        .agg(
            F.count("*").alias("artists_heard"),
            F.count_if("is_new").alias("new_artists"),
            F.count_if(F.col("is_new") & F.col("returns")).alias("kept_artists"),
            (
                F.sum(F.when(F.col("is_new"), F.col("plays")).otherwise(0))
                / F.sum("plays")
            ).alias("new_share"),
        )
    )


def forgotten_favourites(
    plays: DataFrame,
    as_of: date | None = None,
    min_inactive_days: int = 90,
    n: int = TOP_N,
) -> DataFrame:
    """Return each listener's ``n`` most played songs among those not played for at least ``min_inactive_days``."""
    inactive_songs = (
        plays.groupBy("listener_id", *SONG_KEY)
        .agg(F.count("*").alias("plays"), F.max("played_at_date").alias("last_played"))
        .filter(
            F.col("last_played")
            <= (as_of or today()) - timedelta(days=min_inactive_days)
        )
    )
    ranked = top_k(inactive_songs, LISTENER_KEY, [F.desc("plays"), *SONG_KEY], n)
    return ranked.select("listener_id", "chart_rank", *SONG_KEY, "plays", "last_played")


def taste_diversity(plays: DataFrame) -> DataFrame:
    """Measure the concentration, diversity and popularity of each listener's artist credits.

    ``effective_artists`` is the number of equally played artists that would give the same Shannon entropy.
    ``mainstream`` is the share of all listeners who play an artist, averaged over the listener's credits.
    """
    artist_counts = count_artist_plays(plays)
    audience_sizes = artist_counts.groupBy("artist").agg(
        F.count_if(F.col("plays") > 0).cast("double").alias("audience")
    )
    total_listeners = (
        artist_counts.filter(F.col("plays") > 0)
        .agg(F.count_distinct("listener_id"))
        .scalar()
    )
    listener_totals = (
        skew_join(artist_counts, audience_sizes, "artist")
        .groupBy("listener_id")
        .agg(
            F.sum("plays").alias("credits"),
            F.max("plays").alias("top_credits"),
            F.sum(F.col("plays") * F.log("plays")).alias("log_sum"),
            F.sum(F.col("plays") * F.col("audience")).alias("audience_sum"),
        )
    )
    credits = F.col("credits")
    entropy = F.when(F.col("top_credits") == credits, 0.0).otherwise(
        F.log(credits) - F.col("log_sum") / credits
    )
    return listener_totals.select(
        "listener_id",
        "credits",
        (F.col("top_credits") / credits).alias("top_share"),
        F.exp(entropy).alias("effective_artists"),
        (F.col("audience_sum") / credits / total_listeners).alias("mainstream"),
    )


def fan_standing(plays: DataFrame, n: int = SUMMARY_TOP_N) -> DataFrame:
    """For each of a listener's top ``n`` artists, rank the listener among all listeners of that artist.

    Ranks are computed from a histogram of play counts per artist, which stays small even for
    very popular artists. This avoids sorting all of an artist's listeners.
    """
    artist_counts = count_artist_plays(plays)
    artist_window = Window.partitionBy("artist")
    listeners_at_or_above = F.sum("count").over(artist_window.orderBy(F.desc("plays")))
    ranks_by_play_count = (
        artist_counts.groupBy("artist", "plays")
        .count()
        .withColumns(
            {
                "audience": F.sum("count").over(artist_window),
                "fan_rank": listeners_at_or_above - F.col("count") + 1,
            }
        )
    )
    return (
        rank_artists(artist_counts, LISTENER_KEY, n)
        .join(ranks_by_play_count, ["artist", "plays"])
        .select("listener_id", "artist", "plays", "audience", "fan_rank")
        .withColumn("top_fraction", F.col("fan_rank") / F.col("audience"))
    )
