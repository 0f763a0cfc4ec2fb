"""Reports on the game fact table. They read the stored facts when a warehouse is provided."""

import operator
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    grouping,
    lit,
    try_divide,
    when,
)

from tallyfold.functions.keys import all_not_null
from tallyfold.operators.facts import compute_flag_rate
from tallyfold.operators.metric_arrays import backfill_metric_arrays
from tallyfold.operators.runs import assign_run_ids
from tallyfold.operators.scd import scd2_lookup
from tallyfold.operators.selection import collect_periods
from tallyfold.plans.games.facts import get_current_facts
from tallyfold.plans.games.model import ABSENCE_CODES, FACT_KEY
from tallyfold.plans.players.history import get_scd_as_of
from tallyfold.plans.players.model import LAST_SEASON, SCORING_SCD_SPEC
from tallyfold.runtime.scratch import checkpoint_to_files
from tallyfold.sources.raw import PLAYER_SEASONS
from tallyfold.sources.spec import TableSpec
from tallyfold.sources.warehouse import Warehouse

PLAYER_ARRAY_METRICS = TableSpec(
    "player_array_metrics",
    "dim_player_id BIGINT, month_start DATE, metric_name STRING, metrics_array ARRAY<INT>",
    key=("dim_player_id", "month_start", "metric_name"),
    partition_by=("metric_name",),
)


def player_absence_report(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return the not-with-team rate per player name from the stored facts, highest first."""
    facts = get_current_facts(spark, source_dir, Warehouse(spark, warehouse_dir).path)
    return compute_flag_rate(
        facts, ["dim_player_name"], "dim_not_with_team"
    ).withColumnsRenamed(
        {
            "row_count": "num_games",
            "flagged_count": "bailed_num",
            "flagged_rate": "bailed_pct",
        }
    )


def fact_rollup(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Aggregate facts by player/team, player/season, team/season and overall in a single pass."""
    player_col = "dim_player_id"
    team_col = "dim_team_id"
    season_col = "dim_season"
    grain = (
        when(grouping(player_col) + grouping(team_col) == 0, "player_team")
        .when(grouping(player_col) == 0, "player_season")
        .when(grouping(team_col) == 0, "team_season")
        .otherwise("all")
    )
    fg_cols = ["m_fgm", "m_fga"]
    fg_made, fg_attempted = (
        F.sum(when(all_not_null(fg_cols), col(name))) for name in fg_cols
    )
    totals = (
        get_current_facts(spark, source_dir, warehouse_dir)
        .groupingSets(
            [
                [player_col, team_col],
                [player_col, season_col],
                [team_col, season_col],
                [],
            ],
            player_col,
            team_col,
            season_col,
        )
        .agg(
            grain.alias("grain"),
            count("*").alias("fact_count"),
            count_if(col("m_minutes") > 0).alias("played_count"),
            count_if("dim_is_playing_at_home").alias("home_count"),
            *(
                F.sum(f"m_{m}").alias(f"total_{m}")
                for m in ("minutes", "pts", "reb", "ast")
            ),
            try_divide(fg_made, fg_attempted).alias("fg_pct"),
        )
    )
    return totals.select("grain", *totals.drop("grain").columns)


def player_absence_spells(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return runs of consecutive missed games per player and season, with dates and reasons."""
    keys = ["dim_player_id", "dim_season"]
    absence_cols = [f"dim_{name}" for name in ABSENCE_CODES]
    facts = checkpoint_to_files(
        get_current_facts(spark, source_dir, warehouse_dir).select(
            *FACT_KEY, "dim_season", *absence_cols
        )
    ).withColumn("absent", reduce(operator.or_, map(col, absence_cols)))
    return (
        assign_run_ids(
            facts, keys, "dim_game_date", "dim_team_id", "absent", "spell_number"
        )
        .groupBy(*keys, "spell_number")
        .agg(
            F.min("dim_game_date").alias("start_date"),
            F.max("dim_game_date").alias("end_date"),
            count("*").alias("games_missed"),
            count_if("dim_did_not_dress").alias("not_dressed"),
            count_if("dim_not_with_team").alias("not_with_team"),
        )
    )


def player_metric_arrays(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Build and store monthly arrays of each player's daily points, rebounds and assists."""
    metrics = ["pts", "reb", "ast"]
    daily_facts = get_current_facts(
        spark, source_dir, warehouse_dir
    ).withColumnsRenamed(
        {"dim_game_date": "activity_date", **{f"m_{name}": name for name in metrics}}
    )
    table = Warehouse(spark, warehouse_dir).table(PLAYER_ARRAY_METRICS)
    table.replace(backfill_metric_arrays(daily_facts, ["dim_player_id"], metrics))
    return table.read()


def fact_class_point_in_time(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    as_of: int = LAST_SEASON,
) -> DataFrame:
    """Join each fact to the player's scoring class and activity status as of the fact's season."""
    facts = get_current_facts(spark, source_dir, warehouse_dir).select(
        *FACT_KEY, "dim_season", "dim_player_name", "m_pts"
    )
    scd_history = get_scd_as_of(spark, source_dir, warehouse_dir, as_of)
    return scd2_lookup(
        facts, scd_history, SCORING_SCD_SPEC, ["dim_player_name"], "dim_season"
    )


def fact_season_reconciliation(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Reconcile games and points per player name and season between facts and season reports.

    Only seasons that have facts are compared.
    """
    keys = ["player_name", "season"]
    fact_stats = checkpoint_to_files(
        get_current_facts(spark, source_dir, warehouse_dir)
        .filter(col("dim_player_name").isNotNull())
        .groupBy(*(col(f"dim_{key}").alias(key) for key in keys))
        .agg(count("m_pts").alias("fact_games"), avg("m_pts").alias("fact_pts"))
    )
    reported_stats = (
        PLAYER_SEASONS.read(spark, source_dir)
        .filter(col("season").isin(collect_periods(fact_stats, "season")))
        .select(*keys, "gp", "pts", lit(True).alias("is_reported"))
        .distinct()
    )
    found_in = (
        when(col("fact_games").isNull(), "report_only")
        .when(col("is_reported"), "both")
        .otherwise("facts_only")
    )
    fact_games = coalesce("fact_games", lit(0))
    return fact_stats.join(reported_stats, keys, "full").select(
        *keys,
        found_in.alias("found_in"),
        fact_games.alias("fact_games"),
        "fact_pts",
        col("gp").alias("reported_gp"),
        col("pts").alias("reported_pts"),
        (col("gp") - fact_games).alias("games_gap"),
    )
