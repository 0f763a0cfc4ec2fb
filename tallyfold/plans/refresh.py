"""Warehouse-level jobs: full refresh of all modelled tables, and table reset and reload."""

import hashlib
import logging
from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_distinct, lit

from tallyfold.plans.games.facts import game_fact_load
from tallyfold.plans.games.model import FCT_GAME_DETAILS
from tallyfold.plans.players.dimension import player_snapshots_rebuild
from tallyfold.plans.players.history import collapse_snapshots
from tallyfold.plans.players.model import (
    FIRST_SEASON,
    LAST_SEASON,
    PLAYERS_SCD,
    REBUILT_PLAYERS,
)
from tallyfold.plans.site.datelists import get_current_datelists, user_datelist_backfill
from tallyfold.plans.site.metrics import hit_array_backfill
from tallyfold.plans.site.model import (
    ARRAY_METRICS,
    FIRST_DAY,
    LAST_DAY,
    USERS_CUMULATED,
)
from tallyfold.runtime.files import Folder
from tallyfold.sources.maintenance import reset_table
from tallyfold.sources.raw import GAME_DETAILS, GAMES, PLAYER_SEASONS, SITE_EVENTS
from tallyfold.sources.spec import TableSpec
from tallyfold.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

USERS_RELOAD = TableSpec("users_reload", USERS_CUMULATED.schema, key=("user_id",))


def warehouse_refresh(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    first_day: date = FIRST_DAY,
    last_day: date = LAST_DAY,
    first_season: int = FIRST_SEASON,
    last_season: int = LAST_SEASON,
    history_season: int = LAST_SEASON - 1,
    run_name: str = "initial",
    stop_after: str | None = None,
) -> DataFrame:
    """Build the five modelled tables in dependency order and return their row and entity counts.

    Sources are validated before anything is written. Each table gets a completion marker in the
    warehouse, so a rerun with the same arguments skips completed tables and resumes after a
    failure, or after the table named in `stop_after`. A new `run_name` rebuilds all tables.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    common_args = (spark, source_dir, warehouse.path)
    day_bounds = (first_day, last_day)
    season_bounds = (first_season, last_season)
    steps = [
        (FCT_GAME_DETAILS, "dim_player_id", partial(game_fact_load, *common_args)),
        (
            USERS_CUMULATED,
            "user_id",
            partial(user_datelist_backfill, *common_args, *day_bounds),
        ),
        (
            ARRAY_METRICS,
            "user_id",
            partial(hit_array_backfill, *common_args, *day_bounds),
        ),
        (
            REBUILT_PLAYERS,
            "player_name",
            partial(player_snapshots_rebuild, *common_args, *season_bounds),
        ),
        (
            PLAYERS_SCD,
            "player_name",
            partial(collapse_snapshots, warehouse, history_season),
        ),
    ]
    if stop_after not in (None, *(spec.name for spec, _, _ in steps)):
        raise ValueError(f"{stop_after} is not one of the refreshed tables")
    if history_season > last_season:
        raise ValueError(
            f"a history as of {history_season} needs the snapshots through then"
        )
    for source in (SITE_EVENTS, GAMES, GAME_DETAILS, PLAYER_SEASONS):
        source.check(spark, source_dir)

    run_args = " ".join(
        map(str, (run_name, source_dir, *day_bounds, *season_bounds, history_season))
    )
    run_id = hashlib.sha256(run_args.encode()).hexdigest()[:16]
    marker_dir = Folder(spark, f"{warehouse.path}/_refreshes/{run_id}")
    count_dfs = []
    for spec, entity_col, build_table in steps:
        if marker_dir.exists(spec.name):
            log.info("%s is already complete", spec.name)
        else:
            build_table()
            marker_dir.create_text(spec.name, run_args)
        df = warehouse.table(spec).read()
        count_dfs.append(
            df.agg(
                lit(spec.name).alias("table_name"),
                count("*").alias("row_count"),
                count_distinct(entity_col).alias("entity_count"),
            )
        )
        if spec.name == stop_after:
            break
    return reduce(DataFrame.unionByName, count_dfs)


def table_reset_reload(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Run a trial full reload on `users_reload`; report row count and columns after each step."""
    table = Warehouse(spark, warehouse_dir).table(USERS_RELOAD)
    load_table = partial(
        table.replace, get_current_datelists(spark, source_dir, warehouse_dir=None)
    )
    steps = {
        "created": table.create,
        "loaded": load_table,
        "emptied": partial(reset_table, table),
        "reloaded": load_table,
        "recreated": partial(reset_table, table, recreate=True),
    }
    summary_dfs = []
    for step_number, (step_name, run_step) in enumerate(steps.items(), start=1):
        run_step()
        df = table.read()
        summary_dfs.append(
            df.agg(
                lit(step_number).alias("step_number"),
                lit(step_name).alias("step_name"),
                count("*").alias("row_count"),
                lit(",".join(sorted(df.columns))).alias("column_names"),
            )
        )
    return reduce(DataFrame.unionByName, summary_dfs)
