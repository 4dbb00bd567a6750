"""Tests that tiles cover each probe-target pair exactly once, regardless of the load on each side."""

from collections import defaultdict
from itertools import product

from playtrail.llm.tiles import TILE_KEY, deal_into_tiles
from tests.llm.samples import make_partitioned_df, values

SIDE_SIZES = {1: (1, 400), 2: (150, 130), 3: (90, 2), 4: (5, 0)}


def test_tiles_cover_each_pair_once_and_split_larger_side_of_skewed_groups(spark):
    rows = [
        (group, member, is_probe, 1 / 64)
        for group, sizes in SIDE_SIZES.items()
        for is_probe, size in zip((True, False), sizes)
        for member in range(size)
    ]
    members_df = make_partitioned_df(
        spark, rows, "group_id long, member long, is_probe boolean, load double"
    )
    tiles = defaultdict(lambda: {True: [], False: []})
    for *tile, member, is_probe in values(
        deal_into_tiles(members_df, "member", 1 / 8), *TILE_KEY, "member", "is_probe"
    ):
        tiles[tuple(tile)][is_probe].append(member)

    pairs = sorted(
        (tile[0], *pair)
        for tile, sides in tiles.items()
        for pair in product(sides[True], sides[False])
    )
    assert pairs == [
        (group, *pair)
        for group, sizes in SIDE_SIZES.items()
        for pair in product(*map(range, sizes))
    ]
    assert [sum(tile[0] == group for tile in tiles) for group in (1, 2, 4)] == [
        50,
        9,
        0,
    ]
