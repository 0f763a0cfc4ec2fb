"""DuckDB reference queries for the game audits."""

from tallyfold.plans.games.facts_sql import GAME_FACT_CANDIDATES
from tallyfold.plans.games.lines_sql import (
    ABSENCE_FLAGS,
    TRIMMED_MIN_PLAYED,
    MINUTES,
    NUMBER_PATTERN,
)

FACT_KEY_VIOLATIONS = f"""
SELECT dim_game_date, dim_team_id, dim_player_id, count(*) AS row_count,
    list(dim_game_id ORDER BY dim_game_id) AS game_ids,
    if(dim_team_id IS NULL OR dim_player_id IS NULL, 'null_key', 'duplicate_key') AS problem
FROM ({GAME_FACT_CANDIDATES})
GROUP BY dim_game_date, dim_team_id, dim_player_id
HAVING row_count > 1 OR problem = 'null_key'
"""

START_POSITION_VIOLATIONS = """
SELECT start_position, count(*) AS row_count, count(DISTINCT game_id) AS game_count
FROM game_details WHERE start_position NOT IN ('G', 'F', 'C')
GROUP BY start_position
"""

GAME_DETAIL_PARSE_AUDIT = f"""
SELECT CASE WHEN coalesce({TRIMMED_MIN_PLAYED}, '') = '' THEN 'missing'
        WHEN regexp_full_match({TRIMMED_MIN_PLAYED}, '{NUMBER_PATTERN}:{NUMBER_PATTERN}') THEN 'clock'
        WHEN regexp_full_match({TRIMMED_MIN_PLAYED}, '{NUMBER_PATTERN}:?') THEN 'minutes_only'
        ELSE 'malformed' END AS minutes_form,
    {ABSENCE_FLAGS}, count(*) AS row_count, sum({MINUTES}) AS total_minutes
FROM game_details
GROUP BY ALL
"""

_COVERAGE_COUNTS = """
SELECT game_id,
    (SELECT count(*) FROM games g WHERE g.game_id = ids.game_id) AS header_rows,
    (SELECT count(*) FROM game_details d WHERE d.game_id = ids.game_id) AS detail_rows,
    (SELECT count(DISTINCT game_date_est) FROM games g WHERE g.game_id = ids.game_id) AS date_count,
    (SELECT count(*) FROM game_details d WHERE d.game_id = ids.game_id AND NOT EXISTS (
        FROM games g
        WHERE g.game_id = d.game_id AND d.team_id IN (g.home_team_id, g.visitor_team_id)
    )) AS unplaced_rows
FROM (SELECT game_id FROM games UNION SELECT game_id FROM game_details) ids
"""

GAME_COVERAGE_AUDIT = f"""
SELECT *, CASE WHEN header_rows = 0 THEN 'no_header' WHEN detail_rows = 0 THEN 'no_details'
    WHEN date_count > 1 THEN 'conflicting_dates' WHEN unplaced_rows > 0 THEN 'unplaced_lines'
    ELSE 'ok' END AS status
FROM ({_COVERAGE_COUNTS})
"""
