"""The lifetime play counter. It is incremented as polled plays are inserted and is not a row count."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playtrail.functions.numbers import coalesce_zero
from playtrail.functions.payloads import parse_object
from playtrail.operators.groups import full_outer_join_all
from playtrail.operators.joins import skew_join
from playtrail.operators.sequences import slice_by_quantile, with_running_sum
from playtrail.schemas import LISTENER_KEY


def with_total_plays(
    increments: DataFrame, counters: DataFrame, increment_col: str = "new_plays"
) -> DataFrame:
    """Add ``total_plays``: the listener's counter (0 if missing) plus ``increment_col``."""
    total = coalesce_zero("play_count") + F.col(increment_col)
    return skew_join(increments, counters, "listener_id", "left").select(
        *increments.columns, total.alias("total_plays")
    )


def build_ledger_entries(polls: DataFrame, counters: DataFrame) -> DataFrame:
    """Return each poll's ``new_plays`` and the listener's running ``total_plays`` after that poll."""
    sliced = slice_by_quantile(polls, "batch_id")
    running_totals = with_running_sum(
        sliced, LISTENER_KEY, ["batch_id"], F.col("new_plays"), "gained"
    )
    return with_total_plays(running_totals, counters, "gained").select(
        "batch_id", "listener_id", "new_plays", "total_plays"
    )


def counter_reconciliation(
    counters: DataFrame, plays: DataFrame, snapshots: DataFrame
) -> DataFrame:
    """Reconcile each listener's counter against the history row count and the snapshot total."""
    snapshot_total = parse_object(F.col("payload"), "total_plays: BIGINT")[
        "total_plays"
    ]
    totals = full_outer_join_all(
        LISTENER_KEY,
        counters.select("listener_id", F.col("play_count").alias("counter")),
        plays.groupBy("listener_id").agg(F.count("*").alias("history_plays")),
        snapshots.select("listener_id", snapshot_total.alias("snapshot_total")),
    ).fillna(0, ["counter", "history_plays"])
    drift = F.col("counter") - F.col("history_plays")
    return totals.select(
        "listener_id",
        "counter",
        "history_plays",
        drift.alias("drift"),
        F.when(drift > 0, "counter_ahead")
        .when(drift < 0, "history_ahead")
        .otherwise("equal")
        .alias("status"),
        "snapshot_total",
        F.coalesce(F.col("snapshot_total") > F.col("counter"), F.lit(False)).alias(
            "counter_lost"
        ),
    )
