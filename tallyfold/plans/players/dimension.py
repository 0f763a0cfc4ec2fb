"""Jobs that build per-season snapshots of the cumulative player dimension."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallyfold.operators.dimensions import (
    dimension_backfill,
    dimension_snapshots,
    update_dimension,
)
from tallyfold.plans.players.model import (
    FIRST_SEASON,
    LAST_SEASON,
    LOAD_SEASON,
    INCREMENTAL_DIMENSION,
    INCREMENTAL_PLAYERS,
    REBUILT_DIMENSION,
    REBUILT_PLAYERS,
)
from tallyfold.sources.coverage import Coverage
from tallyfold.sources.raw import PLAYER_SEASONS
from tallyfold.sources.warehouse import Warehouse


def player_dimension_backfill(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    first_season: int = FIRST_SEASON,
    last_season: int = LOAD_SEASON,
) -> DataFrame:
    """Backfill stored snapshots for a range of seasons, matching sequential incremental loads.

    Each snapshot contains every player to date, with their history, latest attributes and class.
    """
    table = Warehouse(spark, warehouse_dir).table(INCREMENTAL_PLAYERS)
    reports = PLAYER_SEASONS.read(spark, source_dir)
    seasons = range(first_season, last_season + 1)
    snapshots = dimension_backfill(
        reports, INCREMENTAL_DIMENSION, first_season, last_season
    )
    table.write_snapshot(snapshots, seasons, clustered=True)
    return table.read(seasons)


def player_dimension_season_load(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    season: int = LOAD_SEASON,
) -> DataFrame:
    """Run the yearly load: merge `season`'s reports into the previous snapshot and store it."""
    warehouse = Warehouse(spark, warehouse_dir)
    reports = PLAYER_SEASONS.read(spark, source_dir)
    previous_snapshot = get_or_build_incremental_snapshot(
        warehouse, reports, season - 1
    )
    table = warehouse.table(INCREMENTAL_PLAYERS)
    table.write_snapshot(
        update_dimension(previous_snapshot, reports, INCREMENTAL_DIMENSION, season),
        [season],
    )
    return table.snapshot(season)


def player_snapshots_rebuild(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    first_season: int = FIRST_SEASON,
    last_season: int = LAST_SEASON,
) -> DataFrame:
    """Overwrite `players` with a full rebuild, including all-time attributes and `is_active`."""
    table = Warehouse(spark, warehouse_dir).table(REBUILT_PLAYERS)
    reports = PLAYER_SEASONS.read(spark, source_dir)
    snapshots = dimension_snapshots(
        reports, REBUILT_DIMENSION, first_season, last_season
    )
    table.replace(snapshots, Coverage(first_season, last_season), clustered=True)
    return table.read()


def get_or_build_incremental_snapshot(
    warehouse: Warehouse, reports: DataFrame, season: int
) -> DataFrame:
    """Return the incremental snapshot for `season`, building and storing it if missing."""
    table = warehouse.table(INCREMENTAL_PLAYERS)
    if not table.holds(season):
        snapshot = dimension_backfill(
            reports, INCREMENTAL_DIMENSION, FIRST_SEASON, season, final_only=True
        )
        table.write_snapshot(snapshot, [season], clustered=True)
    return table.snapshot(season)


def get_or_rebuild_snapshots(
    warehouse: Warehouse, reports: DataFrame, seasons: range
) -> DataFrame:
    """Return the `players` snapshots for `seasons`, building and storing any that are missing."""
    table = warehouse.table(REBUILT_PLAYERS)
    if missing_seasons := find_missing_seasons(warehouse, seasons):
        season_bounds = get_first_season(warehouse), missing_seasons[-1]
        snapshots = dimension_snapshots(
            reports,
            REBUILT_DIMENSION,
            *season_bounds,
            final_only=len(missing_seasons) == 1,
        )
        missing_snapshots = snapshots.filter(
            col("current_season").isin(missing_seasons)
        )
        table.write_snapshot(missing_snapshots, missing_seasons, clustered=True)
    return table.read(seasons)


def get_first_season(warehouse: Warehouse) -> int:
    """Return the first season covered by the `players` table, defaulting to `FIRST_SEASON`."""
    return warehouse.table(REBUILT_PLAYERS).coverage().first or FIRST_SEASON


def find_missing_seasons(warehouse: Warehouse, seasons: range) -> list[int]:
    """Return the `seasons` that are neither stored in `players` nor known to be empty."""
    table = warehouse.table(REBUILT_PLAYERS)
    coverage = table.coverage()
    covered_seasons = (
        range(0) if coverage.last is None else range(coverage.first, coverage.last + 1)
    )
    return [
        season for season in table.missing(seasons) if season not in covered_seasons
    ]
