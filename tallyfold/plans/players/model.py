"""Specs for the tables built from season reports, and the default seasons for the player jobs.

Player snapshots can be stored in two tables. `players_as_loaded` is loaded incrementally by season
and holds point-in-time attributes. `players` is rebuilt in full, holds all-time attributes, adds
`is_active`, and is the source of the SCD Type 2 table.
"""

from dataclasses import replace

from tallyfold.functions.tiers import TierThresholds
from tallyfold.operators.dimensions import DimensionSpec
from tallyfold.operators.scd import SCD2Spec
from tallyfold.sources.spec import TableSpec

PLAYER_KEY = ("player_name",)

FIRST_SEASON = 1996
REPORT_SEASON = 2001
LOAD_SEASON = 2002
LAST_SEASON = 2022

# Exclusive lower bound on points per game for each scoring class.
SCORING_CLASSES = TierThresholds({"star": 20, "good": 15, "average": 10}, default="bad")

INCREMENTAL_DIMENSION = DimensionSpec(
    keys=PLAYER_KEY,
    period="season",
    attributes=(
        "height",
        "college",
        "country",
        "draft_year",
        "draft_round",
        "draft_number",
    ),
    measures=("gp", "pts", "reb", "ast"),
    tiers=SCORING_CLASSES,
    tier_on="pts",
    history="seasons_stats",
    tier="scoring_class",
    idle="years_since_last_season",
    snapshot="current_season",
)

REBUILT_DIMENSION = replace(
    INCREMENTAL_DIMENSION, history="seasons", idle="years_since_last_active"
)

SCORING_SCD_SPEC = SCD2Spec(
    keys=PLAYER_KEY,
    tracked=("scoring_class", "is_active"),
    period="current_season",
    start="start_season",
    end="end_season",
    gapless=True,
)

PROFILE_SCHEMA = """player_name STRING, height STRING, college STRING, country STRING,
    draft_year STRING, draft_round STRING, draft_number STRING"""
_SEASONS_TYPE = (
    "ARRAY<STRUCT<season: INT, gp: INT, pts: FLOAT, reb: FLOAT, ast: FLOAT>>"
)

INCREMENTAL_PLAYERS = TableSpec(
    "players_as_loaded",
    f"""{PROFILE_SCHEMA}, seasons_stats {_SEASONS_TYPE}, scoring_class STRING,
    years_since_last_season INT, current_season INT""",
    key=("player_name", "current_season"),
    partition_by=("current_season",),
    labels={"scoring_class": SCORING_CLASSES.labels},
)

REBUILT_PLAYERS = replace(
    INCREMENTAL_PLAYERS,
    name="players",
    schema=f"""{PROFILE_SCHEMA}, seasons {_SEASONS_TYPE}, scoring_class STRING,
    years_since_last_active INT, is_active BOOLEAN, current_season INT""",
)

PLAYERS_SCD = TableSpec(
    "players_scd",
    """player_name STRING, scoring_class STRING, is_active BOOLEAN, start_season INT,
    end_season INT, current_season INT""",
    key=("player_name", "start_season"),
    ranges=SCORING_SCD_SPEC,
)
