"""DuckDB SQL for the warehouse-level jobs."""

from tallyfold.plans.games.facts_sql import GAME_FACT_LOAD
from tallyfold.plans.players.dimension_sql import PLAYER_SNAPSHOTS_REBUILD
from tallyfold.plans.players.history_sql import PLAYER_SCD_BACKFILL
from tallyfold.plans.site.datelists_sql import USER_DATELIST_BACKFILL
from tallyfold.plans.site.metrics_sql import HIT_ARRAY_BACKFILL, USER_DAILY_HITS

WAREHOUSE_REFRESH = f"""
SELECT 'fct_game_details' AS table_name, count(*) AS row_count,
    count(DISTINCT dim_player_id) AS entity_count
FROM ({GAME_FACT_LOAD})
UNION ALL
SELECT 'users_cumulated', count(*), count(DISTINCT user_id) FROM ({USER_DATELIST_BACKFILL})
UNION ALL
SELECT 'array_metrics', count(*), count(DISTINCT user_id) FROM ({HIT_ARRAY_BACKFILL})
UNION ALL
SELECT 'players', count(*), count(DISTINCT player_name) FROM ({PLAYER_SNAPSHOTS_REBUILD})
UNION ALL
SELECT 'players_scd', count(*), count(DISTINCT player_name) FROM ({PLAYER_SCD_BACKFILL})
"""

TABLE_RESET_RELOAD = f"""
SELECT step_number, step_name,
    if(step_name LIKE '%loaded', (SELECT count(DISTINCT user_id) FROM ({USER_DAILY_HITS})), 0)
        AS row_count,
    'dates_active,snapshot_date,user_id' AS column_names
FROM (VALUES (1, 'created'), (2, 'loaded'), (3, 'emptied'), (4, 'reloaded'), (5, 'recreated'))
    steps(step_number, step_name)
"""
