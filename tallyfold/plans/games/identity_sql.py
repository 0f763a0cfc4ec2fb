"""DuckDB reference query for the player identity groups, using the full transitive closure."""

PLAYER_IDENTITY_GROUPS = """
WITH RECURSIVE named AS (
    SELECT DISTINCT player_id, nullif(player_name, '') AS name
    FROM game_details WHERE player_id IS NOT NULL
),
reach(player_id, other_id) AS (
    SELECT DISTINCT player_id, player_id FROM named
    UNION
    SELECT reach.player_id, namesake.player_id
    FROM reach
    JOIN named ON named.player_id = reach.other_id
    JOIN named namesake ON namesake.name = named.name
)
SELECT reach.player_id, min(other_id) AS group_id, count(DISTINCT other_id) AS id_count,
    count(DISTINCT name) AS name_count
FROM reach JOIN named ON named.player_id = reach.other_id
GROUP BY reach.player_id
"""
