"""Box-score lines after each step of the fact load, for tracing a fact row's lineage."""

from pyspark.sql import DataFrame, SparkSession

from tallyfold.operators.facts import (
    clock_to_minutes,
    dedup_first,
    enrich_details,
    compute_flag_rate,
    match_flag,
    token_flags,
)
from tallyfold.plans.games.facts import deduplicate_game_headers
from tallyfold.plans.games.model import ABSENCE_CODES, GAME_KEY, GAME_DETAIL_KEY
from tallyfold.sources.raw import GAME_DETAILS, GAMES


def raw_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Read all raw box-score lines."""
    return GAME_DETAILS.read(spark, source_dir)


def surviving_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Deduplicate lines, keeping the same version as the fact load."""
    return dedup_first(raw_lines(spark, source_dir), GAME_DETAIL_KEY)


def dated_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Enrich raw lines with their game's date, season and teams, dropping any without a header."""
    lines = raw_lines(spark, source_dir)
    headers = deduplicate_game_headers(GAMES.read(spark, source_dir))
    return enrich_details(
        lines, headers, GAME_KEY, headers.drop(*GAME_KEY).columns, salted=True
    )


def line_venues(spark: SparkSession, source_dir: str) -> DataFrame:
    """Flag whether each enriched line belongs to the home team; null if either team id is null."""
    lines = dated_lines(spark, source_dir).select(*GAME_DETAIL_KEY, "home_team_id")
    return match_flag(lines, "team_id", "home_team_id", "is_playing_at_home")


def line_absences(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each raw line's comment and the absence flags parsed from it."""
    lines = raw_lines(spark, source_dir).select(*GAME_DETAIL_KEY, "comment_text")
    return token_flags(lines, "comment_text", ABSENCE_CODES)


def line_minutes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each raw line's playing time and the minutes parsed from it."""
    lines = raw_lines(spark, source_dir).select(*GAME_DETAIL_KEY, "min_played")
    return clock_to_minutes(lines, "min_played", "minutes")


def team_benching_rates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute the fraction of each team's raw lines flagged "did not play", highest first."""
    return compute_flag_rate(
        line_absences(spark, source_dir), ["team_id"], "did_not_play"
    )
