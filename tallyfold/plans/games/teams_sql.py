"""DuckDB SQL equivalents of the game results and team standings."""

from tallyfold.plans.games.lines_sql import DEDUPLICATED_HEADERS

TEAM_RESULTS = f"""
WITH latest AS (
    SELECT DISTINCT ON (game_id, team_id, player_id) game_id, team_id, pts
    FROM game_details WHERE player_id IS NOT NULL AND pts IS NOT NULL
    ORDER BY loaded_at DESC, pts DESC
),
scores AS (SELECT game_id, team_id, sum(pts)::BIGINT AS score FROM latest GROUP BY ALL)
SELECT season, own.team_id, other.team_id AS opponent_id, own.team_id = home_team_id AS at_home,
    own.score AS scored, other.score AS conceded
FROM ({DEDUPLICATED_HEADERS}) JOIN scores own USING (game_id) JOIN scores other USING (game_id)
WHERE own.team_id <> other.team_id AND own.team_id IN (home_team_id, visitor_team_id)
    AND other.team_id IN (home_team_id, visitor_team_id)
"""

TEAM_STANDINGS = f"""
SELECT season, team_id, count(*) AS game_count, count(*) FILTER (scored > conceded) AS wins,
    count(*) FILTER (scored < conceded) AS losses, count(*) FILTER (scored = conceded) AS draws,
    count(*) FILTER (at_home AND scored > conceded) AS home_wins,
    sum(scored)::BIGINT AS points_for, sum(conceded)::BIGINT AS points_against
FROM ({TEAM_RESULTS})
GROUP BY ALL
"""
