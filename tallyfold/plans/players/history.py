"""Jobs that build and maintain the SCD Type 2 player tables."""

from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tallyfold.operators.dimensions import (
    dimension_snapshots,
    build_change_point_snapshots,
)
from tallyfold.operators.merge import apply_changes, diff_rows
from tallyfold.operators.scd import (
    scd2_backfill,
    scd2_compare,
    scd2_from_changes,
    scd2_increment,
    scd2_as_of,
    scd2_flag_open,
)
from tallyfold.operators.selection import add_global_row_number
from tallyfold.plans.players.dimension import (
    get_first_season,
    find_missing_seasons,
    get_or_rebuild_snapshots,
)
from tallyfold.plans.players.model import (
    FIRST_SEASON,
    LAST_SEASON,
    PLAYER_KEY,
    PLAYERS_SCD,
    REBUILT_DIMENSION,
    REBUILT_PLAYERS,
    SCORING_SCD_SPEC,
)
from tallyfold.runtime.scratch import checkpoint_to_files, new_scratch_path
from tallyfold.sources.coverage import Coverage, CoverageGapError
from tallyfold.sources.raw import PLAYER_SEASONS
from tallyfold.sources.spec import TableSpec
from tallyfold.sources.warehouse import Table, Warehouse

_SCORING_DIMENSION = replace(REBUILT_DIMENSION, attributes=(), measures=("pts",))

# Spark pads part file numbers to five digits, so more files would not sort correctly by name.
MAX_EXPORT_FILES = 100_000

ATTRIBUTE_SCD_SPEC = replace(
    SCORING_SCD_SPEC, tracked=("height", "college", "country"), gapless=False
)

PLAYER_ATTRIBUTES_SCD = TableSpec(
    "player_attributes_scd",
    """player_name STRING, height STRING, college STRING, country STRING, start_season INT,
    end_season INT, current_season INT""",
    key=("player_name", "start_season"),
    ranges=ATTRIBUTE_SCD_SPEC,
)


class SeasonMismatchError(ValueError):
    """Raised when an SCD table is not current as of the season that a job requires."""


def player_scd_backfill(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    as_of: int = LAST_SEASON - 1,
) -> DataFrame:
    """Overwrite `players_scd` with scoring class and activity ranges from the stored snapshots.

    Seasons through `as_of` that are missing from `players` are first built from the reports.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    seasons = range(get_first_season(warehouse), as_of + 1)
    get_or_rebuild_snapshots(warehouse, PLAYER_SEASONS.read(spark, source_dir), seasons)
    return collapse_snapshots(warehouse, as_of)


def player_scd_increment(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    season: int = LAST_SEASON,
) -> DataFrame:
    """Yearly job: merge the `season` snapshot into `players_scd` without reading older ones."""
    warehouse = Warehouse(spark, warehouse_dir)
    reports = PLAYER_SEASONS.read(spark, source_dir)
    table = warehouse.table(PLAYERS_SCD)
    if not table.exists():
        table.replace(build_scoring_scd(reports, season - 1), Coverage(last=season - 1))
    existing_scd = _read_validated_scd(table, season - 1, season)
    snapshot = get_or_rebuild_snapshots(warehouse, reports, range(season, season + 1))
    table.replace(
        scd2_increment(existing_scd, snapshot, SCORING_SCD_SPEC, season),
        Coverage(last=season),
    )
    return table.read()


def player_scd_change_feed(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    season: int = LAST_SEASON,
) -> DataFrame:
    """Classify players in `season` as new, changed or unchanged against their open SCD records."""
    reports = PLAYER_SEASONS.read(spark, source_dir)
    previous_scd = get_scd_as_of(
        spark, source_dir, Warehouse(spark, warehouse_dir).path, season - 1
    )
    open_ranges = scd2_flag_open(previous_scd, SCORING_SCD_SPEC, season - 1).filter(
        "is_open"
    )
    snapshot = build_scoring_snapshots(reports, season, final_only=True)
    return (
        scd2_compare(open_ranges, snapshot, SCORING_SCD_SPEC)
        .filter(col("change_type") != "missing")
        .select(
            *PLAYER_KEY,
            "change_type",
            col("old.scoring_class").alias("old_scoring_class"),
            col("old.is_active").alias("old_is_active"),
            col("old.start_season").alias("old_start_season"),
            "new.scoring_class",
            "new.is_active",
        )
    )


def player_scd_late_restatement(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    as_of: int = LAST_SEASON - 1,
    since: date = date(2022, 8, 1),
) -> DataFrame:
    """Restate `players_scd` for reports delivered on or after `since` and return the changes.

    A late-arriving report can split, merge or shift existing ranges, so the full history is
    rebuilt for affected players only. A missing table is first built from earlier reports.
    """
    table = Warehouse(spark, warehouse_dir).table(PLAYERS_SCD)
    reports = PLAYER_SEASONS.read(spark, source_dir)
    is_late = col("reported_on") >= lit(since)
    if not table.exists():
        table.replace(
            build_scoring_scd(reports.filter(~is_late), as_of), Coverage(last=as_of)
        )

    existing_scd = _read_validated_scd(table, as_of, as_of)
    affected_players = (
        reports.filter(is_late & (col("season") <= as_of))
        .select(*PLAYER_KEY)
        .distinct()
    )
    scoring = reports.select(*PLAYER_KEY, "season", "pts").distinct()
    restated_scd = build_scoring_scd(
        scoring.join(affected_players, list(PLAYER_KEY)), as_of
    )
    stale_scd = existing_scd.join(affected_players, list(PLAYER_KEY))
    changes = checkpoint_to_files(diff_rows(stale_scd, restated_scd, PLAYERS_SCD.key))
    table.replace(apply_changes(existing_scd, changes, PLAYERS_SCD.key))
    return changes.select(
        *PLAYERS_SCD.key, "end_season", *SCORING_SCD_SPEC.tracked, "action"
    )


def player_attribute_scd(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    season: int = LAST_SEASON,
) -> DataFrame:
    """Yearly job: merge the reports for `season` into the height, college and country SCD table.

    Only reported seasons are covered, so a gap closes a range even if the values are unchanged.
    """
    scd_spec = ATTRIBUTE_SCD_SPEC
    states = (
        PLAYER_SEASONS.read(spark, source_dir)
        .select(*PLAYER_KEY, *scd_spec.tracked, col("season").alias(scd_spec.period))
        .distinct()
    )
    table = Warehouse(spark, warehouse_dir).table(PLAYER_ATTRIBUTES_SCD)
    if not table.exists():
        table.replace(scd2_backfill(states, scd_spec, season - 1))
    table.replace(
        scd2_increment(
            _read_validated_scd(table, season - 1, season), states, scd_spec, season
        )
    )
    return scd2_flag_open(table.read(), scd_spec, season)


def player_scd_ordered_export(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    export_dir: str | None = None,
    as_of: int = LAST_SEASON - 1,
) -> DataFrame:
    """Export SCD rows, numbered by player and start season, to files whose names sort in row order.

    `export_dir` must not already exist. It defaults to a scratch directory.
    """
    export_dir = export_dir or new_scratch_path(spark, "export")
    scd = get_scd_as_of(spark, source_dir, warehouse_dir, as_of).drop("current_season")
    numbered_scd = add_global_row_number(
        scd, PLAYERS_SCD.key, "row_position", MAX_EXPORT_FILES
    )
    export_df = numbered_scd.select("row_position", *scd.columns)
    export_df.write.option("maxRecordsPerFile", 0).parquet(export_dir)
    return spark.read.schema(export_df.schema).parquet(export_dir)


def build_scoring_snapshots(
    reports: DataFrame, as_of: int, final_only: bool = False
) -> DataFrame:
    """Return each player's scoring class and activity per season, from debut through `as_of`."""
    snapshots = dimension_snapshots(
        reports, _SCORING_DIMENSION, FIRST_SEASON, as_of, final_only
    )
    return snapshots.select(*PLAYER_KEY, "current_season", *SCORING_SCD_SPEC.tracked)


def build_scoring_scd(reports: DataFrame, as_of: int) -> DataFrame:
    """Build the `players_scd` rows directly from season reports with a single shuffle."""
    states = build_change_point_snapshots(
        reports, _SCORING_DIMENSION, FIRST_SEASON, as_of
    )
    return scd2_from_changes(states, SCORING_SCD_SPEC, as_of)


def collapse_snapshots(warehouse: Warehouse, as_of: int) -> DataFrame:
    """Rebuild `players_scd` using only the `players` table, which must contain every season."""
    seasons = range(get_first_season(warehouse), as_of + 1)
    if missing_seasons := find_missing_seasons(warehouse, seasons):
        raise CoverageGapError(
            f"{REBUILT_PLAYERS.name} lacks the seasons {missing_seasons}"
        )
    snapshots = warehouse.table(REBUILT_PLAYERS).read(seasons)
    table = warehouse.table(PLAYERS_SCD)
    table.replace(
        scd2_backfill(snapshots, SCORING_SCD_SPEC, as_of), Coverage(last=as_of)
    )
    return table.read()


def get_scd_as_of(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None, as_of: int
) -> DataFrame:
    """Return the SCD as of a season from the warehouse (built if missing), or else from source."""
    computed_scd = build_scoring_scd(PLAYER_SEASONS.read(spark, source_dir), as_of)
    if warehouse_dir is None:
        return computed_scd
    table = Warehouse(spark, warehouse_dir).table(PLAYERS_SCD)
    if not table.exists():
        table.replace(computed_scd, Coverage(last=as_of))
    return scd2_as_of(_read_validated_scd(table, as_of), SCORING_SCD_SPEC, as_of)


def _read_validated_scd(
    table: Table, min_season: int, max_season: int | None = None
) -> DataFrame:
    """Read an SCD table, raising if its current season would make a job skip or lose seasons."""
    scd = table.read()
    last_covered_season = table.coverage().last
    for (current_season,) in (
        scd.select("current_season").take(1)
        if last_covered_season is None
        else [(last_covered_season,)]
    ):
        if current_season < min_season or (
            max_season is not None and current_season > max_season
        ):
            raise SeasonMismatchError(
                f"{table.spec.name} is current for {current_season}, not for {min_season}"
            )
    return scd
