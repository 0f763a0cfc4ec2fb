"""The player dimension and its SCD2 history, classified by games played instead of points.

Tracks how regularly each player appeared. Each pipeline stage is exposed as a separate job so that
an unexpected SCD2 record can be traced back to its source report.
"""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from tallyfold.functions.tiers import TierThresholds
from tallyfold.operators import dimensions, scd
from tallyfold.operators.selection import (
    lookup_entity,
    sort_snapshots,
    filter_by_period,
)
from tallyfold.plans.players.careers import find_top_player
from tallyfold.plans.players.model import (
    FIRST_SEASON,
    LAST_SEASON,
    PLAYER_KEY,
    PROFILE_SCHEMA,
    REBUILT_DIMENSION,
    SCORING_SCD_SPEC,
)
from tallyfold.sources.raw import PLAYER_SEASONS
from tallyfold.sources.spec import TableSpec
from tallyfold.sources.warehouse import Warehouse

# Exclusive lower bound on games played per season for each class.
AVAILABILITY_CLASSES = TierThresholds(
    {"ever_present": 70, "regular": 50, "occasional": 25}, default="fringe"
)

AVAILABILITY_DIMENSION = replace(
    REBUILT_DIMENSION,
    measures=("gp",),
    tiers=AVAILABILITY_CLASSES,
    tier_on="gp",
    tier="availability",
)
AVAILABILITY_SCD_SPEC = replace(SCORING_SCD_SPEC, tracked=("availability", "is_active"))

PLAYER_AVAILABILITY = TableSpec(
    "player_availability",
    f"""{PROFILE_SCHEMA}, seasons ARRAY<STRUCT<season: INT, gp: INT>>, availability STRING,
    years_since_last_active INT, is_active BOOLEAN, current_season INT""",
    key=("player_name", "current_season"),
    partition_by=("current_season",),
    labels={"availability": AVAILABILITY_CLASSES.labels},
)


def career_spine(
    spark: SparkSession, source_dir: str, season: int = LAST_SEASON
) -> DataFrame:
    """Return one row per player and season, starting from the player's first season."""
    reports = PLAYER_SEASONS.read(spark, source_dir)
    return dimensions.build_period_spine(
        reports, AVAILABILITY_DIMENSION, FIRST_SEASON, season
    )


def career_games(
    spark: SparkSession, source_dir: str, season: int = LAST_SEASON
) -> DataFrame:
    """Add each player's cumulative history of games played per season to the spine."""
    spine = career_spine(spark, source_dir, season)
    reports = PLAYER_SEASONS.read(spark, source_dir)
    return dimensions.add_cumulative_history(
        spine, reports, AVAILABILITY_DIMENSION, FIRST_SEASON
    )


def career_classes(
    spark: SparkSession, source_dir: str, season: int = LAST_SEASON
) -> DataFrame:
    """Add the availability class to the spine, based on the player's latest game count."""
    games_history = career_games(spark, source_dir, season)
    return dimensions.classify_tier(games_history, AVAILABILITY_DIMENSION).drop(
        AVAILABILITY_DIMENSION.history
    )


def career_breaks(
    spark: SparkSession, source_dir: str, season: int = LAST_SEASON
) -> DataFrame:
    """Add activity status and the number of seasons since last active to the spine."""
    games_history = career_games(spark, source_dir, season)
    return dimensions.add_activity_status(games_history, AVAILABILITY_DIMENSION).drop(
        AVAILABILITY_DIMENSION.history
    )


def all_time_attributes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the static attributes shared by all rebuilt snapshots of each player."""
    return dimensions.aggregate_static_attributes(
        PLAYER_SEASONS.read(spark, source_dir), AVAILABILITY_DIMENSION
    )


def availability_snapshots(
    spark: SparkSession, source_dir: str, season: int = LAST_SEASON
) -> DataFrame:
    """Build all snapshots through `season` with all-time attributes."""
    reports = PLAYER_SEASONS.read(spark, source_dir)
    return dimensions.dimension_snapshots(
        reports, AVAILABILITY_DIMENSION, FIRST_SEASON, season
    )


def availability_as_known(
    spark: SparkSession, source_dir: str, season: int = LAST_SEASON
) -> DataFrame:
    """Build all snapshots through `season` with point-in-time attributes."""
    reports = PLAYER_SEASONS.read(spark, source_dir)
    return dimensions.dimension_backfill(
        reports, AVAILABILITY_DIMENSION, FIRST_SEASON, season
    )


def availability_step(
    spark: SparkSession, source_dir: str, season: int = LAST_SEASON
) -> DataFrame:
    """Build the snapshot for `season` by merging its reports into the previous snapshot."""
    reports = PLAYER_SEASONS.read(spark, source_dir)
    previous_snapshot = dimensions.dimension_backfill(
        reports, AVAILABILITY_DIMENSION, FIRST_SEASON, season - 1, final_only=True
    )
    return dimensions.update_dimension(
        previous_snapshot, reports, AVAILABILITY_DIMENSION, season
    )


def availability_in_season(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    season: int = LAST_SEASON,
) -> DataFrame:
    """Read the snapshot for `season` from a single partition of the stored table."""
    snapshots = _ensure_snapshots(spark, source_dir, warehouse_dir, season)
    return filter_by_period(snapshots, AVAILABILITY_DIMENSION.snapshot, season)


def availability_lookup(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    name: str | None = None,
    season: int = LAST_SEASON,
) -> DataFrame:
    """Look up a player's stored row for `season`, defaulting to its leader in games played."""
    if name is None:
        name = find_top_player(PLAYER_SEASONS.read(spark, source_dir), season, "gp")
    snapshots = _ensure_snapshots(spark, source_dir, warehouse_dir, season)
    return lookup_entity(
        snapshots, {"player_name": name}, AVAILABILITY_DIMENSION.snapshot, season
    )


def games_by_season(
    spark: SparkSession, source_dir: str, season: int = LAST_SEASON
) -> DataFrame:
    """Return games played per player and season, numbered from the player's first season."""
    return dimensions.unnest_history(
        _build_snapshot(spark, source_dir, season), AVAILABILITY_DIMENSION
    )


def games_trend(
    spark: SparkSession, source_dir: str, season: int = LAST_SEASON
) -> DataFrame:
    """Compare games played in each player's first and latest seasons."""
    snapshot = _build_snapshot(spark, source_dir, season)
    return dimensions.compare_first_and_latest(snapshot, AVAILABILITY_DIMENSION, "gp")


def availability_changes(
    spark: SparkSession, source_dir: str, season: int = LAST_SEASON
) -> DataFrame:
    """Return current and previous tracked values per player and season, with a change flag."""
    snapshots = availability_snapshots(spark, source_dir, season)
    return scd.change_indicator(
        snapshots.select(
            *PLAYER_KEY, AVAILABILITY_SCD_SPEC.period, *AVAILABILITY_SCD_SPEC.tracked
        ),
        AVAILABILITY_SCD_SPEC,
    )


def availability_streaks(
    spark: SparkSession, source_dir: str, season: int = LAST_SEASON
) -> DataFrame:
    """Assign a streak ID to each run of seasons in which a player's state is unchanged."""
    return scd.assign_streak_ids(
        availability_changes(spark, source_dir, season), AVAILABILITY_SCD_SPEC
    )


def availability_ranges(
    spark: SparkSession, source_dir: str, season: int = LAST_SEASON
) -> DataFrame:
    """Backfill the SCD2 history as of `season` from all snapshots."""
    return scd.scd2_backfill(
        availability_snapshots(spark, source_dir, season), AVAILABILITY_SCD_SPEC, season
    )


def availability_timeline(
    spark: SparkSession, source_dir: str, season: int = LAST_SEASON
) -> DataFrame:
    """Return the SCD2 records sorted by start season and player."""
    scd_history = availability_ranges(spark, source_dir, season)
    return sort_snapshots(scd_history, [AVAILABILITY_SCD_SPEC.start, *PLAYER_KEY])


def ranges_before_season(
    spark: SparkSession, source_dir: str, season: int = LAST_SEASON
) -> DataFrame:
    """Return the SCD2 history before `season`, flagging the open records that it can affect."""
    return scd.scd2_flag_open(
        availability_ranges(spark, source_dir, season - 1),
        AVAILABILITY_SCD_SPEC,
        season - 1,
    )


def ranges_extended(
    spark: SparkSession, source_dir: str, season: int = LAST_SEASON
) -> DataFrame:
    """Return the unchanged open SCD2 records, extended through `season`."""
    return scd.scd2_unchanged(
        *_get_open_ranges_and_snapshot(spark, source_dir, season), AVAILABILITY_SCD_SPEC
    )


def ranges_superseded(
    spark: SparkSession, source_dir: str, season: int = LAST_SEASON
) -> DataFrame:
    """Return the SCD2 records closed by a change in `season`, along with their new versions."""
    return scd.scd2_changed(
        *_get_open_ranges_and_snapshot(spark, source_dir, season), AVAILABILITY_SCD_SPEC
    )


def ranges_of_newcomers(
    spark: SparkSession, source_dir: str, season: int = LAST_SEASON
) -> DataFrame:
    """Return the initial SCD2 record for each player who is new in `season`."""
    return scd.scd2_new(
        *_get_open_ranges_and_snapshot(spark, source_dir, season), AVAILABILITY_SCD_SPEC
    )


def ranges_after_season(
    spark: SparkSession, source_dir: str, season: int = LAST_SEASON
) -> DataFrame:
    """Build the SCD2 history as of `season` by merging its snapshot into the previous history."""
    previous_history = availability_ranges(spark, source_dir, season - 1)
    snapshot = _build_snapshot(spark, source_dir, season)
    return scd.scd2_increment(previous_history, snapshot, AVAILABILITY_SCD_SPEC, season)


def _build_snapshot(spark: SparkSession, source_dir: str, season: int) -> DataFrame:
    reports = PLAYER_SEASONS.read(spark, source_dir)
    return dimensions.dimension_snapshots(
        reports, AVAILABILITY_DIMENSION, FIRST_SEASON, season, final_only=True
    )


def _ensure_snapshots(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None, season: int
) -> DataFrame:
    """Write the snapshot for `season` if it is missing, then return the full stored table."""
    table = Warehouse(spark, warehouse_dir).table(PLAYER_AVAILABILITY)
    if not table.holds(season):
        table.write_snapshot(
            _build_snapshot(spark, source_dir, season), [season], clustered=True
        )
    return table.read()


def _get_open_ranges_and_snapshot(
    spark: SparkSession, source_dir: str, season: int
) -> tuple[DataFrame, DataFrame]:
    open_ranges = ranges_before_season(spark, source_dir, season).filter("is_open")
    return open_ranges, _build_snapshot(spark, source_dir, season)
