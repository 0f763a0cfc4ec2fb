"""DuckDB SQL that reproduces the result of the season close job with a full rebuild."""

from tallyfold.plans.players.dimension_sql import PLAYER_SNAPSHOTS_REBUILD
from tallyfold.plans.players.history_sql import PLAYER_SCD_INCREMENT

# Assumes an empty warehouse, so every row is an insert.
WAREHOUSE_SEASON_CLOSE = f"""
SELECT p.player_name, p.current_season, p.seasons, p.scoring_class, p.is_active, start_season,
    end_season, 'inserted' AS action
FROM ({PLAYER_SNAPSHOTS_REBUILD}) p JOIN ({PLAYER_SCD_INCREMENT}) r
    ON r.player_name = p.player_name AND p.current_season BETWEEN start_season AND end_season
"""
