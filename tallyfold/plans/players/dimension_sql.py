"""DuckDB SQL equivalents of the player snapshot jobs."""

from tallyfold.plans.players.model_sql import (
    incremental_snapshots_sql,
    rebuilt_snapshots_sql,
)

PLAYER_DIMENSION_BACKFILL = incremental_snapshots_sql(2002)

PLAYER_DIMENSION_SEASON_LOAD = f"""
SELECT * FROM ({PLAYER_DIMENSION_BACKFILL}) WHERE current_season = 2002
"""

PLAYER_SNAPSHOTS_REBUILD = rebuilt_snapshots_sql(2022)
