"""Data quality audits of the game sources and their impact on the fact table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    explode,
    lit,
    sort_array,
    when,
)

from tallyfold.functions.text import clock_form
from tallyfold.operators.facts import clock_to_minutes, enrich_details, token_flags
from tallyfold.operators.quality import find_domain_violations, find_key_violations
from tallyfold.plans.games.facts import deduplicate_game_headers
from tallyfold.plans.games.model import (
    ABSENCE_CODES,
    FACT_KEY,
    GAME_KEY,
    GAME_DETAIL_KEY,
    START_POSITIONS,
)
from tallyfold.sources.raw import GAME_DETAILS, GAMES


def fact_key_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find fact key violations that remain after deduplication, such as two games on one day."""
    lines = GAME_DETAILS.read(spark, source_dir).select(*GAME_DETAIL_KEY).distinct()
    headers = deduplicate_game_headers(
        GAMES.read(spark, source_dir).select(*GAME_KEY, "game_date_est")
    )
    fact_keys = enrich_details(
        lines, headers, GAME_KEY, ["game_date_est"]
    ).withColumnsRenamed(
        {
            "game_date_est": "dim_game_date",
            "team_id": "dim_team_id",
            "player_id": "dim_player_id",
        }
    )
    return find_key_violations(
        fact_keys, FACT_KEY, sort_array(collect_list("game_id")).alias("game_ids")
    )


def start_position_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find starting positions other than G, F or C, with their row and game counts."""
    game_count = count_distinct("game_id").alias("game_count")
    lines = GAME_DETAILS.read(spark, source_dir)
    return find_domain_violations(lines, "start_position", START_POSITIONS, game_count)


def game_detail_parse_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count raw box-score lines by playing time format and parsed absence flags."""
    return (
        GAME_DETAILS.read(spark, source_dir)
        .transform(token_flags, "comment_text", ABSENCE_CODES)
        .transform(clock_to_minutes, "min_played", "minutes")
        .groupBy(clock_form(col("min_played")).alias("minutes_form"), *ABSENCE_CODES)
        .agg(count("*").alias("row_count"), F.sum("minutes").alias("total_minutes"))
    )


def game_coverage_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reconcile each game's headers with its box-score lines and report the first failed check.

    `unplaced_rows` counts lines whose team matches none of their game's headers. Lines are
    aggregated per game and team before the join.
    """
    games = GAMES.read(spark, source_dir)
    header_counts = games.groupBy(*GAME_KEY).agg(
        count("*").alias("header_rows"),
        count_distinct("game_date_est").alias("date_count"),
    )
    header_teams = games.select(
        "game_id",
        explode(array("home_team_id", "visitor_team_id")).alias("team_id"),
        lit(False).alias("is_line"),
    )
    is_matched = col("team_id").isNotNull() & bool_or(~col("is_line"))
    line_counts = (
        GAME_DETAILS.read(spark, source_dir)
        .select("game_id", "team_id", lit(True).alias("is_line"))
        .unionByName(header_teams)
        .groupBy("game_id", "team_id")
        .agg(count_if("is_line").alias("rows"), is_matched.alias("is_placed"))
        .groupBy(*GAME_KEY)
        .agg(
            F.sum("rows").alias("detail_rows"),
            F.sum(when(~col("is_placed"), col("rows"))).alias("unplaced_rows"),
        )
    )
    status = (
        when(col("header_rows") == 0, "no_header")
        .when(col("detail_rows") == 0, "no_details")
        .when(col("date_count") > 1, "conflicting_dates")
        .when(col("unplaced_rows") > 0, "unplaced_lines")
        .otherwise("ok")
    )
    count_cols = ["header_rows", "detail_rows", "date_count", "unplaced_rows"]
    return (
        header_counts.join(line_counts, "game_id", "full")
        .fillna(0, count_cols)
        .select("game_id", *count_cols, status.alias("status"))
    )
