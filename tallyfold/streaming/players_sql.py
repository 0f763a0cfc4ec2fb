"""DuckDB reference SQL for the streaming player history after all input is processed."""

from tallyfold.plans.players.history_sql import PLAYER_SCD_INCREMENT

STREAM_PLAYER_SCD = PLAYER_SCD_INCREMENT
