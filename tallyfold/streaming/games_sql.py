"""DuckDB reference SQL for the streaming fact table after all input is processed."""

from tallyfold.plans.games.facts_sql import GAME_FACT_LOAD

STREAM_GAME_FACT = GAME_FACT_LOAD
