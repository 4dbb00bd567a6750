"""Approximate metrics computed from sketches whose size is independent of the history length."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playtrail.defaults import TOP_N
from playtrail.operators.charts import top_artists
from playtrail.operators.groups import explode_pairs
from playtrail.operators.streaks import active_days
from playtrail.schemas import SONG_KEY

# Sketches hold 2 ** 14 entries, for a standard error of about 0.8 percent.
SKETCH_LG_K = 14
SKETCH_COLUMNS = ("listeners", "unique_artists", "unique_albums", "unique_songs")
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

_MERGE_BUCKETS = 512


def daily_sketches(plays: DataFrame) -> DataFrame:
    """Return the exact play count and HyperLogLog sketches of listeners, artists, albums and songs per date.

    Names are hashed first because the sketch ignores empty strings.
    """
    artist_credits = plays.select(
        "played_at_date",
        "listener_id",
        F.xxhash64("album").alias("album"),
        F.xxhash64(*SONG_KEY).alias("song"),
        F.posexplode_outer("artists").alias("credit_pos", "artist"),
    ).withColumn("artist", F.when(F.col("artist").isNotNull(), F.xxhash64("artist")))
    source_columns = dict(
        zip(SKETCH_COLUMNS, ("listener_id", "artist", "album", "song"))
    )
    return artist_credits.groupBy("played_at_date").agg(
        F.count_if(F.col("credit_pos").isNull() | (F.col("credit_pos") == 0)).alias(
            "plays"
        ),
        *(
            F.hll_sketch_agg(column, SKETCH_LG_K).alias(name)
            for name, column in source_columns.items()
        ),
    )


def merge_sketches(sketches: DataFrame, group_by: str) -> DataFrame:
    """Merge the sketches into one row per value of ``group_by``."""
    return sketches.groupBy(group_by).agg(
        F.sum("plays").alias("plays"),
        *(F.hll_union_agg(name).alias(name) for name in SKETCH_COLUMNS),
    )


def unique_rollup(sketches: DataFrame) -> DataFrame:
    """Roll up daily sketches into approximate distinct counts per month, per year and for ``all`` time."""
    day = F.col("played_at_date").cast("string")
    periods = F.array(
        F.substring_index(day, "-", 2), F.substring_index(day, "-", 1), F.lit("all")
    )
    merged = merge_sketches(
        sketches.withColumn("period_name", F.explode(periods)), "period_name"
    )
    return merged.withColumns(
        {name: F.hll_sketch_estimate(name) for name in SKETCH_COLUMNS}
    )


def heavy_hitter_songs(plays: DataFrame, share: float = 0.001) -> DataFrame:
    """Return every song with at least ``share`` of all plays, and none with less than half that share.

    Each task keeps one frequent-items sketch, which overestimates counts by at most 0.35 times
    ``share`` of all plays.
    """
    max_items_tracked = math.ceil(10 / share)
    songs = plays.select(
        _merge_bucket_key(), F.to_json(F.struct(*SONG_KEY)).alias("song")
    )
    merged = (
        songs.groupBy("branch")
        .agg(
            F.expr(f"approx_top_k_accumulate(song, {max_items_tracked})").alias(
                "sketch"
            ),
            F.count("*").alias("plays"),
        )
        # Group by a constant: without a grouping key, an empty partition would fail on its empty sketch.
        .groupBy(F.lit("all"))
        .agg(
            F.expr(f"approx_top_k_combine(sketch, {max_items_tracked})").alias(
                "sketch"
            ),
            F.sum("plays").alias("total_plays"),
        )
    )
    return (
        merged.select(
            "total_plays",
            F.inline(F.expr(f"approx_top_k_estimate(sketch, {max_items_tracked})")),
        )
        .filter(F.col("count") >= 0.9 * share * F.col("total_plays"))
        .withColumn(
            "song", F.from_json("item", "song_name STRING, artists ARRAY<STRING>")
        )
        .select("song.*", F.col("count").alias("estimated_plays"), "total_plays")
    )


def daily_quantiles(plays: DataFrame, accuracy: int = 2000) -> DataFrame:
    """Return monthly quantiles of plays per listener per active day, with a rank error of 1/``accuracy``."""
    return (
        active_days(plays)
        .groupBy(F.trunc("played_at_date", "month").alias("month_start"))
        .agg(
            F.count("*").alias("listening_days"),
            F.percentile_approx("plays", list(QUANTILES.values()), accuracy).alias(
                "quantiles"
            ),
            F.max("plays").alias("max_plays"),
        )
        .select(
            "month_start",
            "listening_days",
            *(
                F.col("quantiles")[index].alias(name)
                for index, name in enumerate(QUANTILES)
            ),
            "max_plays",
        )
    )


def audience_overlap(plays: DataFrame, n: int = TOP_N) -> DataFrame:
    """Estimate the union and intersection sizes of the audiences of each pair of the top ``n`` artists.

    Audiences are aggregated into ``n`` Theta sketches first, so only the sketches are paired.
    """
    top_n_artists = top_artists(plays, n).select("artist")
    audiences = (
        plays.select(
            _merge_bucket_key(), "listener_id", F.explode("artists").alias("artist")
        )
        .join(F.broadcast(top_n_artists), "artist", "left_semi")
        .groupBy("artist", "branch")
        .agg(F.theta_sketch_agg("listener_id", SKETCH_LG_K).alias("sketch"))
        .groupBy("artist")
        .agg(F.theta_union_agg("sketch", SKETCH_LG_K).alias("sketch"))
        .agg(
            F.sort_array(F.collect_list(F.struct("artist", "sketch"))).alias(
                "audiences"
            )
        )
    )

    def estimate_cardinality(sketch: Column) -> Column:
        return F.theta_sketch_estimate(sketch).cast("long")

    union_size = estimate_cardinality(
        F.theta_union("a.sketch", "b.sketch", SKETCH_LG_K)
    )
    intersection_size = estimate_cardinality(
        F.theta_intersection("a.sketch", "b.sketch")
    )
    return explode_pairs(audiences, "audiences", "a", "b").select(
        F.col("a.artist").alias("artist_a"),
        F.col("b.artist").alias("artist_b"),
        union_size.alias("either_listeners"),
        F.least(intersection_size, union_size).alias("both_listeners"),
    )


def _merge_bucket_key() -> Column:
    """Return a grouping key for two-stage aggregation, so that no single task merges every partition's sketch."""
    return (F.spark_partition_id() % _MERGE_BUCKETS).alias("branch")
