"""Build `fct_game_details`: one typed row per game date, team and player."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallyfold.operators.facts import (
    build_fact,
    clock_to_minutes,
    dedup_first,
    match_flag,
    project_fact,
    token_flags,
)
from tallyfold.operators.quality import filter_unique_key_rows
from tallyfold.plans.games.model import (
    ABSENCE_CODES,
    FACT_KEY,
    FCT_GAME_DETAILS,
    GAME_KEY,
    GAME_DETAIL_KEY,
    REJECTED_GAME_DETAILS,
)
from tallyfold.sources.raw import GAME_DETAILS, GAMES
from tallyfold.sources.warehouse import Warehouse

_HEADER_ORDER = ("game_date_est",)
_DIMS = (
    "game_date",
    "season",
    "team_id",
    "player_id",
    "player_name",
    "start_position",
    "is_playing_at_home",
    *ABSENCE_CODES,
    "game_id",
)
_MEASURES = (
    "minutes",
    "fgm",
    "fga",
    "fg3m",
    "fg3a",
    "ftm",
    "fta",
    "oreb",
    "dreb",
    "reb",
    "ast",
    "stl",
    "blk",
    "turnovers",
    "pf",
    "pts",
    "plus_minus",
)


def game_fact_load(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Deduplicate box-score lines and load them into the fact table.

    Lines without a header are dropped. Rows whose key (date, team, player) contains a null or is
    duplicated across games are written to `rejected_game_details` with the reason in `problem`.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    candidates = game_fact_candidates(spark, source_dir)
    warehouse.replace_with_rejects(candidates, FCT_GAME_DETAILS, REJECTED_GAME_DETAILS)
    return warehouse.table(FCT_GAME_DETAILS).read()


def game_fact_candidates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build one fact row per game, team and player, before the fact table's key is enforced.

    Deduplication keeps each game's earliest header and the version of each line that sorts first.
    """
    lines = GAME_DETAILS.read(spark, source_dir)
    games = GAMES.read(spark, source_dir)
    return build_fact(
        lines,
        games,
        GAME_KEY,
        GAME_DETAIL_KEY,
        _HEADER_ORDER,
        _DIMS,
        _MEASURES,
        _add_derived_columns,
    )


def deduplicate_game_headers(games: DataFrame) -> DataFrame:
    """Keep the header with the earliest date for each game."""
    return dedup_first(games, GAME_KEY, _HEADER_ORDER)


def to_fact_rows(lines: DataFrame) -> DataFrame:
    """Project lines already joined to their header onto the fact schema, plus `dim_game_id`."""
    return project_fact(_add_derived_columns(lines), _DIMS, _MEASURES)


def get_current_facts(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None
) -> DataFrame:
    """Read the fact table, loading it if missing. Without a warehouse, compute it from source."""
    if warehouse_dir is None:
        return filter_unique_key_rows(
            game_fact_candidates(spark, source_dir).drop("dim_game_id"), FACT_KEY
        )
    table = Warehouse(spark, warehouse_dir).table(FCT_GAME_DETAILS)
    return (
        table.read()
        if table.exists()
        else game_fact_load(spark, source_dir, warehouse_dir)
    )


def _add_derived_columns(lines: DataFrame) -> DataFrame:
    return (
        lines.withColumnRenamed("game_date_est", "game_date")
        .transform(match_flag, "team_id", "home_team_id", "is_playing_at_home")
        .transform(token_flags, "comment_text", ABSENCE_CODES)
        .transform(clock_to_minutes, "min_played", "minutes")
        .withColumn("minutes", col("minutes").cast("float"))
    )
