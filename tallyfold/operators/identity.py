"""Identity resolution: assign durable keys to IDs linked by shared labels, such as names.

The groups are connected components, found by alternating large-star and small-star operations
(Kiveris et al., "Connected Components in MapReduce and Beyond", 2014). The iteration count grows
with the logarithm of the longest path, and the edge count never increases. A node's neighbours
are only aggregated to their minimum, never collected or expanded into pairs.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count, lit, when

from tallyfold.operators.joins import lookup_join
from tallyfold.runtime.scratch import Interim, checkpoint_to_files


def resolve_identity_groups(df: DataFrame, key: str, label: str) -> DataFrame:
    """Return one row per non-null `key`, with the ID and size of its identity group.

    Keys that share a non-null `label` are grouped transitively. The output includes `group_id`
    (the group's smallest key), `id_count` and `label_count`.
    """
    pairs = checkpoint_to_files(
        df.filter(col(key).isNotNull()).select(key, label).distinct()
    )
    labelled_df = pairs.filter(col(label).isNotNull())
    min_keys = labelled_df.groupBy(label).agg(F.min(key).alias("low"))
    edges = lookup_join(labelled_df, min_keys, [label]).select(
        col(key).alias("high"), "low"
    )
    components = find_connected_components(edges).toDF(key, "group_id")

    # Attribute each label to its smallest key so that it is counted only once.
    members = (
        pairs.select(key, lit(0).alias("labels"))
        .union(min_keys.select("low", lit(1)))
        .groupBy(key)
        .agg(F.sum("labels").alias("labels"))
        .join(components, key, "left")
        .withColumn("group_id", coalesce("group_id", key))
    )
    group_sizes = members.groupBy("group_id").agg(
        count("*").alias("id_count"), F.sum("labels").alias("label_count")
    )
    return lookup_join(members, group_sizes, ["group_id"]).select(
        key, *group_sizes.columns
    )


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Rewrite `high` -> `low` edges until each points to the smallest node in its component."""
    interim = Interim(edges.sparkSession)
    edges = interim.hold(edges.filter(col("high") > col("low")).distinct())
    while not _is_star_forest(edges):
        edges = interim.hold(_small_star(_large_star(edges)))
    return edges


def _find_min_neighbours(edges: DataFrame, node_col: str) -> DataFrame:
    return edges.groupBy(col("high").alias(node_col)).agg(F.min("low").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Redirect each edge to the minimum neighbour of its `low` node, if that is smaller."""
    return lookup_join(
        edges, _find_min_neighbours(edges, "low"), ["low"], "left"
    ).select("high", coalesce("lowest", "low").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    source = when(col("low") == col("lowest"), col("high")).otherwise(col("low"))
    return (
        lookup_join(edges, _find_min_neighbours(edges, "high"), ["high"])
        .select(source.alias("high"), col("lowest").alias("low"))
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with an edge to a smaller node has degree 1."""
    endpoints = edges.unpivot([], ["high", "low"], "end", "node")
    return (
        endpoints.groupBy("node")
        .agg(
            bool_or(col("end") == "high").alias("points_down"),
            count("*").alias("degree"),
        )
        .filter(col("points_down") & (col("degree") > 1))
        .isEmpty()
    )
