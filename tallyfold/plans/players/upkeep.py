"""Maintenance jobs for player tables: loads, partition overwrites, upserts and compaction."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, lit, size

from tallyfold.functions.dates import is_in_range
from tallyfold.operators.facts import dedup_first
from tallyfold.operators.merge import upsert
from tallyfold.operators.selection import filter_by_period
from tallyfold.plans.players.dimension import player_dimension_backfill
from tallyfold.plans.players.model import (
    LAST_SEASON,
    INCREMENTAL_DIMENSION,
    INCREMENTAL_PLAYERS,
    PLAYER_KEY,
)
from tallyfold.sources.maintenance import compact, reset_table
from tallyfold.sources.raw import PLAYER_SEASONS
from tallyfold.sources.spec import TableSpec
from tallyfold.sources.warehouse import Warehouse

SEASON_SCORING = TableSpec(
    "season_scoring",
    "player_name STRING, season INT, gp INT, pts FLOAT, reported_on DATE",
    key=("player_name", "season"),
    partition_by=("season",),
)

PLAYER_PROFILES = TableSpec(
    "player_profiles",
    "player_name STRING, height STRING, college STRING, country STRING, season INT, pts FLOAT",
    key=PLAYER_KEY,
)


def season_scoring_load(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    first_season: int | None = None,
) -> DataFrame:
    """Load scoring for source seasons from `first_season` onward, preserving other partitions."""
    table = Warehouse(spark, warehouse_dir).table(SEASON_SCORING)
    season_filter = is_in_range(col("season"), first_season, None)
    table.write_snapshot(_read_season_scoring(spark, source_dir).filter(season_filter))
    return table.read()


def season_scoring_reload(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Drop, recreate and reload `season_scoring`, for example after a schema change."""
    warehouse = Warehouse(spark, warehouse_dir)
    reset_table(warehouse.table(SEASON_SCORING), recreate=True)
    return season_scoring_load(spark, source_dir, warehouse.path)


def snapshot_period_overwrite(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    refresh: Sequence[int] = (2021, 2022),
    clear: Sequence[int] = (1995,),
    first_load_before: date = date(2022, 7, 1),
) -> DataFrame:
    """Overwrite the season partitions in `refresh` from the source and truncate those in `clear`.

    Other partitions are unchanged. A missing table is first seeded with the reports delivered
    before `first_load_before`.
    """
    table = Warehouse(spark, warehouse_dir).table(SEASON_SCORING)
    scoring = _read_season_scoring(spark, source_dir)
    if not table.exists():
        table.replace(scoring.filter(col("reported_on") < lit(first_load_before)))
    table.write_snapshot(
        scoring.filter(col("season").isin(list(refresh))), [*refresh, *clear]
    )
    return table.read()


def player_profile_upsert(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    season: int = LAST_SEASON,
) -> DataFrame:
    """Upsert one season into the player profiles; return them with each row's `action`.

    For matched players, height, season and points are updated; college and country are preserved.
    A batch with a null or duplicate name is rejected. A missing table is first seeded with each
    player's latest report before `season`.
    """
    table = Warehouse(spark, warehouse_dir).table(PLAYER_PROFILES)
    reports = PLAYER_PROFILES.conform(PLAYER_SEASONS.read(spark, source_dir))
    if not table.exists():
        prior_reports = filter_by_period(reports, "season", season - 1, up_to=True)
        table.replace(dedup_first(prior_reports, PLAYER_KEY, [desc("season")]))
    batch = filter_by_period(reports, "season", season).distinct()
    profiles = upsert(table.read(), batch, PLAYER_KEY, ["height", "season", "pts"])
    table.replace(profiles)
    return profiles


def compact_player_snapshots(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Compact `players_as_loaded`, sorted by player name, and return a summary per season."""
    warehouse = Warehouse(spark, warehouse_dir)
    table = warehouse.table(INCREMENTAL_PLAYERS)
    if not table.exists():
        player_dimension_backfill(
            spark, source_dir, warehouse.path, last_season=LAST_SEASON
        )
    compact(table)
    return (
        table.read()
        .groupBy("current_season")
        .agg(
            count("*").alias("row_count"),
            F.sum(size(col(INCREMENTAL_DIMENSION.history)["season"])).alias(
                "history_entries"
            ),
            F.min("player_name").alias("first_player"),
            F.max("player_name").alias("last_player"),
        )
    )


def _read_season_scoring(spark: SparkSession, source_dir: str) -> DataFrame:
    return SEASON_SCORING.conform(PLAYER_SEASONS.read(spark, source_dir)).distinct()
