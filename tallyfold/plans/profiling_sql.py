"""DuckDB SQL for the source profiling jobs."""

SOURCE_TIME_RANGES = """
SELECT *
FROM (SELECT min(event_time) AS first_event_time, max(event_time) AS last_event_time
        FROM site_events),
    (SELECT min(game_date_est) AS first_game_date, max(game_date_est) AS last_game_date FROM games),
    (SELECT min(season) AS first_season, max(season) AS last_season FROM player_seasons)
"""

SOURCE_DELIVERY_RANGES = """
SELECT 'site_events' AS table_name, min(received_at)::DATE AS first_delivery,
    max(received_at)::DATE AS last_delivery
FROM site_events
UNION ALL SELECT 'game_details', min(loaded_at)::DATE, max(loaded_at)::DATE FROM game_details
UNION ALL SELECT 'player_seasons', min(reported_on), max(reported_on) FROM player_seasons
"""

USER_FIRST_LAST_SEEN = """
SELECT user_id, min(event_time) AS first_seen, max(event_time) AS last_seen
FROM site_events
GROUP BY ALL
"""

SOURCE_KEY_VIOLATIONS = """
WITH keyed AS (
    SELECT 'games' AS table_name, [game_id::TEXT] AS key, to_json(g) AS version FROM games g
    UNION ALL
    SELECT 'game_details', [game_id::TEXT, team_id::TEXT, player_id::TEXT], to_json(d)
    FROM (SELECT * EXCLUDE (loaded_at) FROM game_details) d
    UNION ALL
    SELECT 'player_seasons', [player_name, season::TEXT], to_json(p) FROM player_seasons p
)
SELECT table_name, array_to_string([coalesce(part, 'null') FOR part IN key], '|') AS key_text,
    count(*) AS row_count, count(DISTINCT version) AS version_count,
    CASE WHEN list_count(key) < len(key) THEN 'null_key' WHEN version_count > 1 THEN 'conflict'
        ELSE 'copies' END AS problem
FROM keyed
GROUP BY table_name, key
HAVING row_count > 1 OR problem = 'null_key'
"""

AMBIGUOUS_HITS = """
SELECT user_id, event_time, count(*) AS row_count,
    if(user_id IS NULL OR event_time IS NULL, 'null_key', 'duplicate_key') AS problem
FROM site_events
GROUP BY user_id, event_time
HAVING row_count > 1 OR problem = 'null_key'
"""

UNUSUAL_HEIGHTS = """
SELECT height, count(*) AS row_count
FROM player_seasons WHERE NOT regexp_full_match(height, '6-([0-9]|10|11)|7-[0-3]')
GROUP BY height
"""
