"""DuckDB reference queries for the correction jobs."""

from tallyfold.plans.games.lines_sql import DEDUPLICATED_HEADERS

GAME_DETAIL_CORRECTION_MERGE = """
WITH versions AS (
    SELECT game_id, team_id, player_id, loaded_at, min_played, reb, ast, pts,
        row(player_name, start_position, comment_text, min_played, fgm, fga, fg3m, fg3a, ftm, fta,
            oreb, dreb, reb, ast, stl, blk, turnovers, pf, pts, plus_minus) AS content
    FROM game_details WHERE team_id IS NOT NULL AND player_id IS NOT NULL
),
winners AS (
    SELECT DISTINCT ON (game_id, team_id, player_id) * FROM versions
    ORDER BY loaded_at DESC, content
),
earlier AS (
    SELECT DISTINCT ON (game_id, team_id, player_id) * FROM versions
    WHERE loaded_at < TIMESTAMP '2022-01-01'
    ORDER BY loaded_at DESC, content
)
SELECT game_id, team_id, player_id, w.min_played, w.reb, w.ast, w.pts, w.loaded_at,
    CASE WHEN e.loaded_at IS NULL THEN 'inserted'
        WHEN e.content IS DISTINCT FROM w.content THEN 'corrected'
        ELSE 'unchanged' END AS action
FROM winners w LEFT JOIN earlier e USING (game_id, team_id, player_id)
"""

GAME_SCHEDULE_UPSERT = f"""
SELECT * REPLACE (
    (SELECT max(g.game_date_est) FROM games g WHERE g.game_id = h.game_id) AS game_date_est
)
FROM ({DEDUPLICATED_HEADERS}) h
"""
