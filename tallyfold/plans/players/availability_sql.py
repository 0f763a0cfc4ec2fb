"""DuckDB SQL equivalents of the availability pipeline stages."""

from tallyfold.plans.players.model_sql import (
    MAX_ATTRIBUTE_EXPRS,
    DISTINCT_REPORTS,
    incremental_snapshots_sql,
    ranges,
    rebuilt_snapshots_sql,
)


def _availability_case_sql(games: str) -> str:
    return f"""CASE WHEN {games} > 70 THEN 'ever_present' WHEN {games} > 50 THEN 'regular'
        WHEN {games} > 25 THEN 'occasional' ELSE 'fringe' END"""


_AVAILABILITY_SNAPSHOT_ARGS = ("struct_pack(season, gp)", "gp", _availability_case_sql)
_TRACKED_COLUMNS = "availability, is_active"

AVAILABILITY_SNAPSHOTS = f"""
SELECT * RENAME (scoring_class AS availability) FROM ({rebuilt_snapshots_sql(2022, *_AVAILABILITY_SNAPSHOT_ARGS)})
"""

CAREER_SPINE = f"SELECT player_name, current_season FROM ({AVAILABILITY_SNAPSHOTS})"

CAREER_GAMES = (
    f"SELECT player_name, current_season, seasons FROM ({AVAILABILITY_SNAPSHOTS})"
)

CAREER_CLASSES = (
    f"SELECT player_name, current_season, availability FROM ({AVAILABILITY_SNAPSHOTS})"
)

CAREER_BREAKS = f"""
SELECT player_name, current_season, years_since_last_active, is_active
FROM ({AVAILABILITY_SNAPSHOTS})
"""

ALL_TIME_ATTRIBUTES = (
    f"SELECT player_name, {MAX_ATTRIBUTE_EXPRS} FROM player_seasons GROUP BY ALL"
)

AVAILABILITY_AS_KNOWN = f"""
SELECT * EXCLUDE (current_season) RENAME (
        seasons_stats AS seasons, scoring_class AS availability,
        years_since_last_season AS years_since_last_active
    ),
    years_since_last_season = 0 AS is_active, current_season
FROM ({incremental_snapshots_sql(2022, *_AVAILABILITY_SNAPSHOT_ARGS)})
"""

AVAILABILITY_STEP = (
    f"SELECT * FROM ({AVAILABILITY_AS_KNOWN}) WHERE current_season = 2022"
)

AVAILABILITY_IN_SEASON = (
    f"SELECT * FROM ({AVAILABILITY_SNAPSHOTS}) WHERE current_season = 2022"
)

AVAILABILITY_LOOKUP = f"""
{AVAILABILITY_IN_SEASON} AND player_name = (
    SELECT first(player_name ORDER BY gp DESC, player_name)
    FROM player_seasons WHERE season = 2022 AND gp IS NOT NULL
)
"""

GAMES_BY_SEASON = f"""
SELECT player_name, season,
    (row_number() OVER (PARTITION BY player_name ORDER BY season))::INT AS entry_number, gp
FROM {DISTINCT_REPORTS} WHERE season BETWEEN 1996 AND 2022
"""

GAMES_TREND = """
SELECT player_name, arg_min_null(gp, season) FILTER (season >= 1996) AS first_gp,
    arg_max_null(gp, season) FILTER (season >= 1996) AS latest_gp,
    latest_gp / if(first_gp = 0, 1, first_gp) AS ratio
FROM player_seasons WHERE season <= 2022
GROUP BY player_name
"""

AVAILABILITY_RANGES = ranges(AVAILABILITY_SNAPSHOTS, 2022, _TRACKED_COLUMNS)

AVAILABILITY_TIMELINE = (
    f"SELECT * FROM ({AVAILABILITY_RANGES}) ORDER BY start_season, player_name"
)

AVAILABILITY_STREAKS = f"""
WITH states AS ({AVAILABILITY_SNAPSHOTS}),
runs AS (
    SELECT *, row_number() OVER (PARTITION BY player_name ORDER BY start_season) - 1 AS run
    FROM ({AVAILABILITY_RANGES})
)
SELECT s.player_name, s.current_season, s.availability, s.is_active,
    p.availability AS previous_availability, p.is_active AS previous_is_active,
    (run > 0 AND start_season = s.current_season)::INT AS change_indicator,
    run AS streak_identifier
FROM states s
JOIN runs r
    ON r.player_name = s.player_name AND s.current_season BETWEEN start_season AND end_season
LEFT JOIN states p ON p.player_name = s.player_name AND p.current_season = s.current_season - 1
"""

AVAILABILITY_CHANGES = (
    f"SELECT * EXCLUDE (streak_identifier) FROM ({AVAILABILITY_STREAKS})"
)

RANGES_BEFORE_SEASON = f"""
SELECT *, end_season = 2021 AS is_open FROM ({ranges(AVAILABILITY_SNAPSHOTS, 2021, _TRACKED_COLUMNS)})
"""

_RANGES_WITHOUT_CURRENT_SEASON = (
    f"SELECT * EXCLUDE (current_season) FROM ({AVAILABILITY_RANGES})"
)

RANGES_EXTENDED = (
    f"{_RANGES_WITHOUT_CURRENT_SEASON} WHERE start_season < 2022 AND end_season = 2022"
)

RANGES_SUPERSEDED = f"""
{_RANGES_WITHOUT_CURRENT_SEASON} WHERE end_season >= 2021 QUALIFY count(*) OVER (PARTITION BY player_name) = 2
"""

RANGES_OF_NEWCOMERS = f"""
{_RANGES_WITHOUT_CURRENT_SEASON} QUALIFY min(start_season) OVER (PARTITION BY player_name) = 2022
"""

RANGES_AFTER_SEASON = AVAILABILITY_RANGES
