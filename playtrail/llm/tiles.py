"""Partition each group's probe-target comparisons into tiles of bounded size, regardless of group size."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playtrail.operators.joins import skew_join

TILE_KEY = ("group_id", "probe_block", "target_block")


def deal_into_tiles(
    members: DataFrame, member_id: str, least_fill: float = 1.0
) -> DataFrame:
    """Add the ``TILE_KEY`` columns so that each probe-target pair in a group appears in exactly one tile.

    ``members`` must have ``group_id``, ``is_probe`` and ``load``, the row's size as a fraction of a block.
    Each side of a group is hash-partitioned into as many blocks as its load requires, and each row is
    replicated once per block of the other side. Groups with only one side are dropped.

    A small side is cheap to replicate, so the opposite side is split into blocks of only twice the small side's
    load, with a minimum of ``least_fill``. The extra replication adds at most half of the split side's load.
    """

    def count_blocks(side_load: Column, other_load: Column) -> Column:
        return F.ceil(
            side_load
            / F.least(F.greatest(2 * other_load, F.lit(least_fill)), F.lit(1.0))
        )

    probe_load, target_load = (
        F.sum(F.when(is_side, F.col("load")))
        for is_side in (F.col("is_probe"), ~F.col("is_probe"))
    )
    block_counts = members.groupBy("group_id").agg(
        count_blocks(probe_load, target_load).alias("probe_blocks"),
        count_blocks(target_load, probe_load).alias("target_blocks"),
    )
    tiled = skew_join(
        members,
        block_counts.filter("probe_blocks > 0 AND target_blocks > 0"),
        "group_id",
    )
    for side, is_side in (("probe", F.col("is_probe")), ("target", ~F.col("is_probe"))):
        num_blocks = F.col(f"{side}_blocks")
        hashed_block = F.array(F.pmod(F.xxhash64(member_id), num_blocks))
        all_blocks = F.sequence(F.lit(0), num_blocks - 1)
        tiled = tiled.withColumn(
            f"{side}_block",
            F.explode(F.when(is_side, hashed_block).otherwise(all_blocks)),
        )
    return tiled.drop("load", "probe_blocks", "target_blocks")
