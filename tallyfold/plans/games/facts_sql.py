"""DuckDB reference queries for the fact table."""

from tallyfold.plans.games.lines_sql import ABSENCE_FLAGS, MINUTES

GAME_FACT_CANDIDATES = f"""
WITH survivors AS (
    SELECT DISTINCT ON (game_id, team_id, player_id) *
    FROM games JOIN game_details USING (game_id)
    ORDER BY ALL NULLS LAST
),
described AS (SELECT *, {ABSENCE_FLAGS} FROM survivors)
SELECT game_date_est AS dim_game_date, season AS dim_season, team_id AS dim_team_id,
    player_id AS dim_player_id, player_name AS dim_player_name,
    start_position AS dim_start_position, home_team_id = team_id AS dim_is_playing_at_home,
    did_not_play AS dim_did_not_play, did_not_dress AS dim_did_not_dress,
    not_with_team AS dim_not_with_team, game_id AS dim_game_id, ({MINUTES})::FLOAT AS m_minutes,
    fgm AS m_fgm, fga AS m_fga, fg3m AS m_fg3m, fg3a AS m_fg3a, ftm AS m_ftm, fta AS m_fta,
    oreb AS m_oreb, dreb AS m_dreb, reb AS m_reb, ast AS m_ast, stl AS m_stl, blk AS m_blk,
    turnovers AS m_turnovers, pf AS m_pf, pts AS m_pts, plus_minus AS m_plus_minus
FROM described
"""

GAME_FACT_LOAD = f"""
SELECT * EXCLUDE (dim_game_id) FROM ({GAME_FACT_CANDIDATES})
WHERE dim_team_id IS NOT NULL AND dim_player_id IS NOT NULL
QUALIFY count(*) OVER (PARTITION BY dim_game_date, dim_team_id, dim_player_id) = 1
"""
