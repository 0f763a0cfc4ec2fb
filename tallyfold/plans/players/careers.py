"""Career reports built on the player snapshots and their SCD2 history."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    avg,
    col,
    count,
    count_if,
    desc,
    exists,
    lag,
    lit,
    size,
    try_divide,
    when,
)

from tallyfold.functions.arrays import total
from tallyfold.operators.dimensions import compare_first_and_latest, unnest_history
from tallyfold.operators.scd import change_indicator, scd2_expand, assign_streak_ids
from tallyfold.operators.selection import lookup_entity, filter_by_period
from tallyfold.plans.players.dimension import (
    get_or_build_incremental_snapshot,
    player_dimension_backfill,
)
from tallyfold.plans.players.history import get_scd_as_of, build_scoring_snapshots
from tallyfold.plans.players.model import (
    FIRST_SEASON,
    LAST_SEASON,
    INCREMENTAL_DIMENSION,
    INCREMENTAL_PLAYERS,
    PLAYER_KEY,
    REPORT_SEASON,
    SCORING_CLASSES,
    SCORING_SCD_SPEC,
)
from tallyfold.sources.raw import PLAYER_SEASONS
from tallyfold.sources.warehouse import Warehouse


def player_lookup(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    name: str | None = None,
    season: int = REPORT_SEASON,
) -> DataFrame:
    """Look up a player in a stored snapshot, defaulting to the first season's top scorer."""
    warehouse = Warehouse(spark, warehouse_dir)
    table = warehouse.table(INCREMENTAL_PLAYERS)
    if not table.holds(season):
        player_dimension_backfill(spark, source_dir, warehouse.path, last_season=season)
    if name is None:
        name = find_top_player(
            PLAYER_SEASONS.read(spark, source_dir), FIRST_SEASON, "pts"
        )
    return lookup_entity(table.read(), {"player_name": name}, "current_season", season)


def player_improvement_report(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    season: int = REPORT_SEASON,
) -> DataFrame:
    """Return each player's latest-to-first season points per game ratio; above 1 means improved."""
    snapshot = _get_snapshot(spark, source_dir, warehouse_dir, season)
    comparison = compare_first_and_latest(snapshot, INCREMENTAL_DIMENSION, "pts")
    return comparison.withColumnRenamed("ratio", "improve_pct")


def player_history_unnest(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    season: int = REPORT_SEASON,
) -> DataFrame:
    """Explode the history arrays of a stored snapshot into one row per player and season."""
    return unnest_history(
        _get_snapshot(spark, source_dir, warehouse_dir, season), INCREMENTAL_DIMENSION
    )


def player_history_lookup(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    name: str | None = None,
    season: int = REPORT_SEASON,
) -> DataFrame:
    """Explode a player's stored history into one row per season, defaulting to the longest."""
    snapshot = _get_snapshot(spark, source_dir, warehouse_dir, season)
    if name is None:
        season_count = size(col(INCREMENTAL_DIMENSION.history)["season"])
        career_lengths = snapshot.withColumns(
            {"season": col("current_season"), "entries": season_count}
        )
        name = find_top_player(career_lengths, season, "entries")
    player = lookup_entity(snapshot, {"player_name": name}, "current_season", season)
    return unnest_history(player, INCREMENTAL_DIMENSION)


def draft_class_careers(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    season: int = LAST_SEASON,
) -> DataFrame:
    """Aggregate career length and scoring by draft year and round from a stored snapshot."""
    history = col(INCREMENTAL_DIMENSION.history)
    valid_seasons = F.filter(
        history, lambda entry: entry.pts.isNotNull() & entry.gp.isNotNull()
    )
    career_points = aggregate(
        valid_seasons,
        lit(0.0),
        lambda acc, entry: acc + entry.pts.cast("double") * entry.gp,
    )
    was_star = exists(history, lambda entry: SCORING_CLASSES.label(entry.pts) == "star")
    return (
        _get_snapshot(spark, source_dir, warehouse_dir, season)
        .groupBy("draft_year", "draft_round")
        .agg(
            count("*").alias("player_count"),
            count_if(col(INCREMENTAL_DIMENSION.idle) == 0).alias("active_players"),
            count_if(was_star).alias("star_players"),
            avg(size(history)).alias("mean_seasons"),
            try_divide(F.sum(career_points), F.sum(total(valid_seasons["gp"]))).alias(
                "points_per_game"
            ),
        )
    )


def player_comebacks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find each comeback after one or more missed seasons, with scoring before and after."""
    career_window = Window.partitionBy(*PLAYER_KEY).orderBy("season")
    return (
        PLAYER_SEASONS.read(spark, source_dir)
        .select(*PLAYER_KEY, "season", "pts")
        .distinct()
        .select(
            *PLAYER_KEY,
            col("season").alias("return_season"),
            lag("season").over(career_window).alias("last_season"),
            (col("season") - lag("season").over(career_window) - 1).alias(
                "seasons_missed"
            ),
            lag("pts").over(career_window).alias("pts_before"),
            col("pts").alias("pts_after"),
        )
        .filter(col("seasons_missed") > 0)
        .withColumn("class_before", SCORING_CLASSES.label(col("pts_before")))
        .withColumn("class_after", SCORING_CLASSES.label(col("pts_after")))
    )


def player_change_streaks(
    spark: SparkSession, source_dir: str, as_of: int = LAST_SEASON - 1
) -> DataFrame:
    """Flag seasons in which a player's class or activity status changed and assign streak IDs."""
    snapshots = build_scoring_snapshots(PLAYER_SEASONS.read(spark, source_dir), as_of)
    return assign_streak_ids(
        change_indicator(snapshots, SCORING_SCD_SPEC), SCORING_SCD_SPEC
    )


def scoring_class_transitions(
    spark: SparkSession, source_dir: str, as_of: int = LAST_SEASON
) -> DataFrame:
    """Count season-over-season player transitions between scoring classes, including inactive."""

    def build_state_label(prefix: str) -> Column:
        is_active = col(f"{prefix}is_active")
        return when(is_active, col(f"{prefix}scoring_class")).otherwise("inactive")

    snapshots = build_scoring_snapshots(PLAYER_SEASONS.read(spark, source_dir), as_of)
    from_label_total = F.sum("player_count").over(
        Window.partitionBy("season", "from_label")
    )
    return (
        change_indicator(snapshots, SCORING_SCD_SPEC)
        .filter(col("previous_scoring_class").isNotNull())
        .groupBy(
            col("current_season").alias("season"),
            build_state_label("previous_").alias("from_label"),
            build_state_label("").alias("to_label"),
        )
        .agg(count("*").alias("player_count"))
        .withColumn("player_share", col("player_count") / from_label_total)
    )


def player_scd_season_census(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    as_of: int = LAST_SEASON,
) -> DataFrame:
    """Return player counts and mean tenure per season and state from the stored SCD2 history."""
    scd_history = get_scd_as_of(
        spark, source_dir, Warehouse(spark, warehouse_dir).path, as_of
    )
    tenure = col("current_season") - col("start_season") + 1
    return (
        scd2_expand(scd_history, SCORING_SCD_SPEC)
        .groupBy(col("current_season").alias("season"), *SCORING_SCD_SPEC.tracked)
        .agg(
            count("*").alias("player_count"),
            count_if(tenure == 1).alias("entered_count"),
            avg(tenure).alias("mean_tenure"),
        )
    )


def find_top_player(reports: DataFrame, season: int, measure: str) -> str | None:
    """Return the name of the player with the highest `measure` in `season`.

    Ties are broken by name, ascending. Returns None if the season has no non-null values.
    """
    top_row = (
        filter_by_period(reports, "season", season)
        .filter(col(measure).isNotNull())
        .select("player_name", measure)
        .orderBy(desc(measure), "player_name")
        .first()
    )
    return None if top_row is None else top_row.player_name


def _get_snapshot(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None, season: int
) -> DataFrame:
    reports = PLAYER_SEASONS.read(spark, source_dir)
    return get_or_build_incremental_snapshot(
        Warehouse(spark, warehouse_dir), reports, season
    )
