"""Game results, team standings and strength ratings derived from box scores."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, count_if, desc, inline, lit, struct

from tallyfold.functions.keys import all_not_null
from tallyfold.operators.facts import dedup_first
from tallyfold.operators.ratings import compute_strength_ratings
from tallyfold.plans.games.facts import deduplicate_game_headers
from tallyfold.plans.games.model import GAME_DETAIL_KEY
from tallyfold.sources.raw import GAME_DETAILS, GAMES


def team_standings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each team's wins, losses, draws and points per season."""
    margin = col("margin")
    return (
        _build_team_results(spark, source_dir)
        .groupBy("season", "team_id")
        .agg(
            count("*").alias("game_count"),
            count_if(margin > 0).alias("wins"),
            count_if(margin < 0).alias("losses"),
            count_if(margin == 0).alias("draws"),
            count_if((margin > 0) & col("at_home")).alias("home_wins"),
            F.sum("score").alias("points_for"),
            F.sum(col("score") - margin).alias("points_against"),
        )
    )


def team_strength_ratings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rate teams per season by score margin, adjusted for their opponents. The average is 100."""
    return compute_strength_ratings(_build_team_results(spark, source_dir), ["season"])


def _build_team_results(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return one row per team for each game between two distinct teams that both have a score."""
    scores = (
        GAME_DETAILS.read(spark, source_dir)
        .filter(all_not_null([*GAME_DETAIL_KEY, "pts"]))
        .select(*GAME_DETAIL_KEY, "loaded_at", "pts")
        .transform(dedup_first, GAME_DETAIL_KEY, [desc("loaded_at"), desc("pts")])
        .groupBy("game_id", "team_id")
        .agg(F.sum("pts").alias("score"))
    )
    games = deduplicate_game_headers(GAMES.read(spark, source_dir))
    for side in ("home", "visitor"):
        side_scores = scores.toDF("game_id", f"{side}_team_id", f"{side}_score")
        games = games.join(side_scores, ["game_id", f"{side}_team_id"])

    def build_result_struct(side: str, opponent_side: str) -> Column:
        return struct(
            col(f"{side}_team_id").alias("team_id"),
            col(f"{opponent_side}_team_id").alias("opponent_id"),
            lit(side == "home").alias("at_home"),
            col(f"{side}_score").alias("score"),
            (col(f"{side}_score") - col(f"{opponent_side}_score")).alias("margin"),
        )

    return games.filter(col("home_team_id") != col("visitor_team_id")).select(
        "season",
        inline(
            array(
                build_result_struct("home", "visitor"),
                build_result_struct("visitor", "home"),
            )
        ),
    )
