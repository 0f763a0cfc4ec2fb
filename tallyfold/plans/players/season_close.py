"""Season close: the only job that a persistent warehouse needs to run after each season."""

from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tallyfold.operators.dimensions import dimension_snapshots, add_activity_status
from tallyfold.operators.joins import broadcast_if_small
from tallyfold.operators.merge import diff_rows
from tallyfold.operators.scd import scd2_from_changes, scd2_lookup
from tallyfold.plans.players.dimension import get_first_season
from tallyfold.plans.players.model import (
    LAST_SEASON,
    PLAYER_KEY,
    PLAYERS_SCD,
    REBUILT_DIMENSION,
    REBUILT_PLAYERS,
    SCORING_SCD_SPEC,
)
from tallyfold.runtime.scratch import checkpoint_to_files
from tallyfold.runtime.sizing import repartition_for_row_count
from tallyfold.sources.coverage import Coverage, CoverageGapError
from tallyfold.sources.raw import PLAYER_SEASONS
from tallyfold.sources.warehouse import Table, Warehouse

_SEASON = SCORING_SCD_SPEC.period


def warehouse_season_close(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    season: int = LAST_SEASON,
) -> DataFrame:
    """Update `players` and `players_scd` to `season`, including missed seasons and late reports.

    Returns every snapshot row with its SCD validity range and whether it was inserted, updated
    or kept.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    changes = close_season(warehouse, PLAYER_SEASONS.read(spark, source_dir), season)
    snapshots = warehouse.table(REBUILT_PLAYERS).read()
    join_keys = list(REBUILT_PLAYERS.key)
    projected_snapshots = snapshots.select(
        *join_keys, "seasons", *SCORING_SCD_SPEC.tracked
    )
    scd = warehouse.table(PLAYERS_SCD).read()
    bounds_spec = replace(SCORING_SCD_SPEC, tracked=())
    # Pass only the keys to the lookup so that the history arrays are shuffled only once.
    bounds = scd2_lookup(
        snapshots.select(*join_keys), scd, bounds_spec, PLAYER_KEY, _SEASON
    )
    return (
        repartition_for_row_count(projected_snapshots, join_keys, snapshots.count())
        .join(bounds.hint("merge"), join_keys, "left")
        .join(changes.hint("merge"), join_keys, "left")
        .fillna({"action": "kept"})
    )


def close_season(warehouse: Warehouse, reports: DataFrame, season: int) -> DataFrame:
    """Update both tables to match a rebuild from `reports`; return changed keys with `action`.

    Each table stores its season and delivery coverage together with its data. Only players with
    a report beyond that coverage are restated; all others are carried forward. The job is
    therefore idempotent, even after a failure between the two table writes.
    """
    players_table = warehouse.table(REBUILT_PLAYERS)
    scd_table = warehouse.table(PLAYERS_SCD)
    loaded_seasons = [
        *players_table.partitions(),
        players_table.coverage().last,
        scd_table.coverage().last,
    ]
    if any(
        loaded_season > season
        for loaded_season in loaded_seasons
        if loaded_season is not None
    ):
        raise CoverageGapError(
            f"the warehouse already reaches beyond the season {season}"
        )
    for table in (players_table, scd_table):
        if not table.exists():
            table.create()

    delivery_watermark = reports.agg(F.max("reported_on")).first()[0]
    target_coverage = Coverage(get_first_season(warehouse), season, delivery_watermark)
    changes = _restate_snapshots(players_table, reports, target_coverage)
    _close_history(scd_table, players_table.read(), reports, target_coverage)
    return changes


def _find_players_to_restate(table: Table, reports: DataFrame) -> DataFrame:
    """Return players with reports that may not be loaded, including those on the watermark date.

    If the table has no delivery watermark, all players are returned and are never broadcast.
    """
    coverage = table.coverage()
    if coverage.delivered is None:
        return checkpoint_to_files(reports.select(*PLAYER_KEY).distinct()).hint("merge")
    is_recent = col("reported_on") >= lit(coverage.delivered)
    pending_reports = reports.filter(is_recent | (col("season") > coverage.last))
    return broadcast_if_small(
        checkpoint_to_files(pending_reports.select(*PLAYER_KEY).distinct())
    )


def _restate_snapshots(
    table: Table, reports: DataFrame, target_coverage: Coverage
) -> DataFrame:
    existing_df = table.read()
    affected_players = _find_players_to_restate(table, reports)
    if table.coverage().delivered is not None:
        reports = reports.distinct().join(
            affected_players, list(PLAYER_KEY), "left_semi"
        )
    restated_df = dimension_snapshots(
        reports, REBUILT_DIMENSION, target_coverage.first, target_coverage.last
    )

    latest_season = max(table.partitions(), default=target_coverage.last)
    unaffected_df = existing_df.join(affected_players, list(PLAYER_KEY), "left_anti")
    latest_snapshot = unaffected_df.filter(col(_SEASON) == latest_season)
    # Each new season runs in separate tasks so that no task sorts more rows than it reads.
    new_snapshots = (
        latest_snapshot.withColumn(_SEASON, lit(season))
        for season in range(latest_season + 1, target_coverage.last + 1)
    )
    carried_forward_df = reduce(DataFrame.union, new_snapshots, unaffected_df)
    table.replace(
        restated_df.unionByName(
            add_activity_status(carried_forward_df, REBUILT_DIMENSION)
        ),
        target_coverage,
    )

    def select_diff_candidates(df: DataFrame) -> DataFrame:
        historical_df = df.filter(col(_SEASON) <= latest_season).join(
            affected_players, list(PLAYER_KEY), "left_semi"
        )
        return historical_df.unionByName(df.filter(col(_SEASON) > latest_season))

    changes = diff_rows(
        select_diff_candidates(existing_df),
        select_diff_candidates(table.read()),
        table.spec.key,
    )
    return changes.select(*table.spec.key, "action")


def _close_history(
    table: Table, snapshots: DataFrame, reports: DataFrame, target_coverage: Coverage
) -> None:
    affected_players = _find_players_to_restate(table, reports)
    state_cols = [*PLAYER_KEY, *SCORING_SCD_SPEC.tracked]
    unaffected_scd = table.read().join(affected_players, list(PLAYER_KEY), "left_anti")
    is_covered = col(_SEASON) <= (table.coverage().last or target_coverage.first - 1)
    states = (
        unaffected_scd.select(*state_cols, col(SCORING_SCD_SPEC.start).alias(_SEASON))
        .union(
            snapshots.filter(is_covered)
            .join(affected_players, list(PLAYER_KEY))
            .select(*state_cols, _SEASON)
        )
        .union(snapshots.filter(~is_covered).select(*state_cols, _SEASON))
    )
    table.replace(
        scd2_from_changes(states, SCORING_SCD_SPEC, target_coverage.last),
        target_coverage,
    )
