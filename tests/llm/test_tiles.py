"""Tests that tiles pair every outsider with every member of its bucket and stay bounded in size."""

from collections import defaultdict

import pytest

from tallyfold.llm.tiles import assign_tiles
from tests.builders import make_df
from tests.compare import collect_sorted_rows

MEMBER_SCHEMA = "crowd BIGINT, text_id BIGINT, outsider BOOLEAN, weight DOUBLE"


def get_tile_members(spark, size, outsiders, weight):
    """Return the member IDs in each tile of one bucket whose first members are the outsiders."""
    members = make_df(
        spark, MEMBER_SCHEMA, [(7, i, i < outsiders, weight) for i in range(size)]
    )
    assignments = assign_tiles(members, spark.range(size).toDF("text_id"))
    tiles = defaultdict(list)
    for tile, member in collect_sorted_rows(assignments, "tile", "text_id"):
        tiles[tile].append(member)
    return list(tiles.values())


@pytest.mark.parametrize(
    ("size", "outsiders", "weight"),
    [(2, 1, 0.001), (5, 2, 3.0), (97, 1, 0.1), (120, 119, 0.1)],
)
def test_each_outsider_shares_a_tile_with_every_member(spark, size, outsiders, weight):
    tiles = get_tile_members(spark, size, outsiders, weight)
    pairs = {
        (left, right)
        for tile in tiles
        for left in tile
        if left < outsiders
        for right in tile
    }
    assert pairs == {
        (left, right) for left in range(outsiders) for right in range(size)
    }
    assert all(len(set(tile)) == len(tile) for tile in tiles)


def test_large_bucket_with_few_outsiders_is_split_into_small_tiles(spark):
    sizes = list(
        map(len, get_tile_members(spark, size=4000, outsiders=3, weight=0.001))
    )
    assert max(sizes) < 70
    assert sum(sizes) < 2 * 4000


def test_bucket_that_fits_one_tile_is_still_split_for_parallelism(spark, configure):
    configure("spark.sql.shuffle.partitions", 32)
    sizes = list(
        map(len, get_tile_members(spark, size=800, outsiders=400, weight=0.001))
    )
    assert 32 <= len(sizes) < 64
    assert max(sizes) < 800 / 3


def test_bucket_without_outsiders_produces_no_tiles(spark):
    assert get_tile_members(spark, size=50, outsiders=0, weight=0.1) == []
