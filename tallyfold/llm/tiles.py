"""Partition the cross join of a group's `outsider` rows with all its members into bounded tasks.

Each group (`crowd`), however large, is laid out as a grid of *tiles*. Every member is replicated
down one column, and every outsider also across one row, so each pair is co-located in the tile
where they intersect (Okcan and Riedewald, 2011). Tiles are roughly square to minimize replication
for their area. Smaller tiles are used when a group has few outsiders or when full-size tiles would
leave tasks idle. Tile size does not affect which pairs are compared.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    count_if,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    sqrt,
    when,
    xxhash64,
)

from tallyfold.operators.joins import lookup_join
from tallyfold.runtime.scratch import checkpoint_to_files

# Below this fraction of a full side, a tile's setup overhead exceeds the cost of its comparisons.
_MIN_TILE_SIDE = 1 / 32


def assign_tiles(members: DataFrame, texts: DataFrame) -> DataFrame:
    """Return one row per member and assigned `tile`, joined with `texts` on `text_id`.

    `members` requires `crowd`, `text_id`, an `outsider` flag and `weight`. A full tile side
    corresponds to a total weight of 1. Groups without outsiders get no tiles.
    """
    assigned_row, assigned_column = (
        pmod(xxhash64("text_id"), dimension) for dimension in ("height", "width")
    )
    # Weight sums can round differently on recomputation, so checkpoint one grid for all replicas.
    members_with_grid = lookup_join(
        members, checkpoint_to_files(_compute_grid_sizes(members)), ["crowd"]
    ).join(texts, "text_id")
    member_replicas = members_with_grid.withColumn(
        "row", explode(sequence(lit(0), col("height") - 1))
    )
    outsider_replicas = _replicate_across_columns(
        members_with_grid.filter("outsider")
    ).filter(col("column") != assigned_column)
    return (
        member_replicas.withColumn("column", assigned_column)
        .unionByName(outsider_replicas.withColumn("row", assigned_row))
        .withColumn("tile", xxhash64("crowd", "row", "column"))
    )


def _compute_grid_sizes(members: DataFrame) -> DataFrame:
    """Return the grid `height` and `width`, in tiles, for each group that has outsiders."""
    group_stats = members.groupBy("crowd").agg(
        count_if("outsider").alias("outsiders"),
        count("*").alias("members"),
        F.sum(when(col("outsider"), col("weight"))).alias("outer_weight"),
        F.sum("weight").alias("weight"),
    )
    total_area = group_stats.select(F.sum(col("outer_weight") * col("weight"))).scalar()
    max_side = least(
        "outer_weight", sqrt(total_area / _get_shuffle_partitions(members)), lit(1.0)
    )
    tile_side = greatest(max_side, lit(_MIN_TILE_SIDE))
    return group_stats.filter("outsiders > 0").select(
        "crowd",
        least(ceil(col("outer_weight") / tile_side), "outsiders").alias("height"),
        least(ceil(col("weight") / tile_side), "members").alias("width"),
    )


def _replicate_across_columns(df: DataFrame) -> DataFrame:
    """Replicate each row once per grid `column` in `[0, width)`.

    Rows are exploded in two stages of sqrt(width) with a shuffle in between, so that a single task
    does not produce every replica when a very large group has only one outsider.
    """
    stride = ceil(sqrt("width"))
    return (
        df.withColumn("column", explode(sequence(lit(0), stride - 1)))
        .repartition(_get_shuffle_partitions(df), "text_id", "column")
        .withColumn("column", explode(sequence("column", col("width") - 1, stride)))
    )


def _get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
