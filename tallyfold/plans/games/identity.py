"""Resolve one durable key per player, so facts keyed by id can join a dimension keyed by name."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, nullif

from tallyfold.operators.identity import resolve_identity_groups
from tallyfold.sources.raw import GAME_DETAILS


def player_identity_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Group player ids that are transitively linked by shared names, ignoring empty names."""
    player_names = GAME_DETAILS.read(spark, source_dir).select(
        "player_id", nullif("player_name", lit("")).alias("player_name")
    )
    groups = resolve_identity_groups(player_names, "player_id", "player_name")
    return groups.withColumnRenamed("label_count", "name_count")
