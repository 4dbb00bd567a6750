"""Estimate listening time from the gaps between plays, since the history has no durations.

A play's timestamp marks its end, so the *gap* since the previous play approximates the song's length if it was played
in full. The gap is shorter after a skip and longer after a pause; the median across all listeners is robust to both.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playtrail.defaults import SESSION_GAP_SECONDS
from playtrail.operators.joins import skew_join
from playtrail.operators.sequences import slice_with_lookback, slice_window
from playtrail.schemas import LISTENER_KEY, SONG_KEY, TIME_ORDER
from playtrail.session import materialize

_MILLIS_PER_SECOND = 1000


def play_gaps(
    plays: DataFrame, max_gap_seconds: int = SESSION_GAP_SECONDS
) -> DataFrame:
    """Add ``gap_ms``, the whole milliseconds since the listener's previous play; null above ``max_gap_seconds``."""
    micros = F.unix_micros("played_at_utc")
    sliced = slice_with_lookback(plays, max_gap_seconds + 1)
    with_delta = sliced.withColumn(
        "step", micros - F.lag(micros).over(slice_window(LISTENER_KEY, TIME_ORDER))
    )
    gap_ms = F.expr("step div 1000")
    valid_gap_ms = F.when(gap_ms <= max_gap_seconds * _MILLIS_PER_SECOND, gap_ms)
    return with_delta.filter("NOT is_lookback").select(
        *plays.columns, valid_gap_ms.alias("gap_ms")
    )


def median_gaps(gaps: DataFrame, group_key: Column) -> DataFrame:
    """Compute the exact lower median of positive ``gap_ms`` values per ``group_key``, as ``length_ms``.

    A per-second histogram locates the bucket containing the median, and a per-millisecond histogram of that bucket
    gives the exact value. No task holds more than a few thousand rows per song, regardless of its play count.
    """
    positive_gaps = gaps.filter("gap_ms > 0").select(
        group_key.alias("group"), "gap_ms", F.expr("gap_ms div 1000 AS second")
    )
    group_window = Window.partitionBy("group")

    def find_bucket_at_rank(histogram: DataFrame, bucket_col: str) -> DataFrame:
        ranked = histogram.withColumn(
            "rank",
            F.col("rank")
            - F.sum("count").over(group_window.orderBy(bucket_col))
            + F.col("count"),
        )
        return ranked.filter("rank BETWEEN 1 AND count").drop("count")

    counts_per_second = (
        positive_gaps.groupBy("group", "second")
        .count()
        .withColumn("rank", F.ceil(F.sum("count").over(group_window) / 2))
    )
    median_bucket_gaps = skew_join(
        positive_gaps,
        find_bucket_at_rank(counts_per_second, "second"),
        ["group", "second"],
    )
    medians = find_bucket_at_rank(
        median_bucket_gaps.groupBy("group", "rank", "gap_ms").count(), "gap_ms"
    )
    return medians.select("group", F.col("gap_ms").alias("length_ms"))


def listening_time(
    plays: DataFrame, max_gap_seconds: int = SESSION_GAP_SECONDS
) -> DataFrame:
    """Aggregate ``plays``, ``listened_ms`` and ``skipped_plays`` by listener and ``play_month``.

    A song's length is the median of its positive gaps, falling back to the global median and then to 0. A play's
    duration is that length, capped at its gap. It counts as skipped if its gap is positive and under half the length.
    """
    month = F.trunc("played_at_date", "month").alias("play_month")
    song_plays = plays.select(
        "listener_id", *TIME_ORDER, month, F.struct(*SONG_KEY).alias("group")
    )
    gaps = materialize(play_gaps(song_plays, max_gap_seconds).drop(*TIME_ORDER))
    global_median = median_gaps(gaps, F.lit(True)).first()

    gap_ms = F.col("gap_ms")
    length_ms = F.coalesce(
        "length_ms", F.lit(global_median.length_ms if global_median else 0)
    )
    return (
        skew_join(gaps, median_gaps(gaps, F.col("group")), "group", "left")
        .groupBy("listener_id", "play_month")
        .agg(
            F.count("*").alias("plays"),
            F.sum(F.least(gap_ms, length_ms)).alias("listened_ms"),
            F.count_if((gap_ms > 0) & (2 * gap_ms < length_ms)).alias("skipped_plays"),
        )
    )
