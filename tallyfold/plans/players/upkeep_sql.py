"""DuckDB SQL for the player table maintenance jobs."""

from tallyfold.plans.players.model_sql import (
    DISTINCT_REPORTS,
    incremental_snapshots_sql,
)

SEASON_SCORING_LOAD = (
    f"SELECT player_name, season, gp, pts, reported_on FROM {DISTINCT_REPORTS}"
)

SEASON_SCORING_RELOAD = SEASON_SCORING_LOAD

SNAPSHOT_PERIOD_OVERWRITE = f"""
{SEASON_SCORING_LOAD}
WHERE season IN (2021, 2022) OR (season <> 1995 AND reported_on < DATE '2022-07-01')
"""

PLAYER_PROFILE_UPSERT = f"""
WITH involved AS (
    SELECT * FROM {DISTINCT_REPORTS} WHERE season <= 2022
    QUALIFY season = max(season) OVER (PARTITION BY player_name, season = 2022)
)
SELECT player_name, arg_max_null(height, season) AS height,
    arg_min_null(college, season) AS college, arg_min_null(country, season) AS country,
    max(season) AS season, arg_max_null(pts, season) AS pts,
    CASE WHEN min(season) = 2022 THEN 'inserted' WHEN max(season) = 2022 THEN 'updated'
        ELSE 'kept' END AS action
FROM involved
GROUP BY player_name
"""

COMPACT_PLAYER_SNAPSHOTS = f"""
SELECT current_season, count(*) AS row_count, sum(len(seasons_stats))::BIGINT AS history_entries,
    min(player_name) AS first_player, max(player_name) AS last_player
FROM ({incremental_snapshots_sql(2022)})
GROUP BY current_season
"""
