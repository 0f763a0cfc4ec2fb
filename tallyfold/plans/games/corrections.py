"""Upserts that keep the latest version of each box-score line and the latest date of each game."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, desc, lit, struct, to_date, when

from tallyfold.functions.keys import all_not_null
from tallyfold.operators.facts import dedup_first
from tallyfold.operators.merge import join_old_and_new, upsert
from tallyfold.plans.games.facts import deduplicate_game_headers
from tallyfold.plans.games.model import GAME_KEY, GAME_DETAIL_KEY
from tallyfold.runtime.scratch import checkpoint_to_files
from tallyfold.sources.raw import GAME_DETAILS, GAMES
from tallyfold.sources.spec import TableSpec
from tallyfold.sources.warehouse import Warehouse

LATEST_GAME_DETAILS = TableSpec(
    "latest_game_details", GAME_DETAILS.schema, key=GAME_DETAIL_KEY
)
GAME_SCHEDULE = TableSpec("game_schedule", GAMES.schema, key=GAME_KEY)


def game_detail_correction_merge(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    since: date = date(2022, 1, 1),
) -> DataFrame:
    """Upsert the lines loaded on or after `since`, keeping the latest version of each.

    Returns the full table with each line's merge action: inserted, corrected or unchanged. Stored
    and incoming versions follow the same precedence rules, so replaying old loads is a no-op.
    If the table does not exist, it is first initialized from the earlier loads.
    """
    table = Warehouse(spark, warehouse_dir).table(LATEST_GAME_DETAILS)
    lines = GAME_DETAILS.read(spark, source_dir).filter(all_not_null(GAME_DETAIL_KEY))
    is_recent = to_date("loaded_at") >= lit(since)
    if not table.exists():
        table.replace(_get_latest_versions(lines.filter(~is_recent)), clustered=True)
    merged = checkpoint_to_files(
        merge_corrections(table.read(), lines.filter(is_recent))
    )
    table.replace(merged)
    return merged.select(
        *GAME_DETAIL_KEY, "min_played", "reb", "ast", "pts", "loaded_at", "action"
    )


def merge_corrections(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return each line's latest version and `action`, using one join to the deduplicated batch."""
    old, new = col("old"), col("new")
    value_cols = existing.drop(*GAME_DETAIL_KEY, "loaded_at").columns

    def build_sort_key(version: Column, other: Column) -> Column:
        """Build a key that sorts by `loaded_at` descending, then by values with nulls last."""
        values = [other["loaded_at"]]
        values += [
            part
            for name in value_cols
            for part in (version[name].isNull(), version[name])
        ]
        return struct(*(value.alias(f"_{i}") for i, value in enumerate(values)))

    use_new = old.isNull() | (
        new.isNotNull() & (build_sort_key(new, old) < build_sort_key(old, new))
    )
    action = (
        when(old.isNull(), "inserted")
        .when(
            old.dropFields("loaded_at") != col("winner").dropFields("loaded_at"),
            "corrected",
        )
        .otherwise("unchanged")
    )
    return (
        join_old_and_new(existing, _get_latest_versions(incoming), GAME_DETAIL_KEY)
        .withColumn("winner", when(use_new, new).otherwise(old))
        .select(*GAME_DETAIL_KEY, "winner.*", action.alias("action"))
    )


def game_schedule_upsert(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Update existing games to their latest scheduled date and insert new games.

    Existing games keep their season and teams. If the table does not exist, it is initialized
    from each game's earliest header.
    """
    table = Warehouse(spark, warehouse_dir).table(GAME_SCHEDULE)
    games = GAMES.read(spark, source_dir)
    if not table.exists():
        table.replace(deduplicate_game_headers(games))
    latest_headers = dedup_first(games, GAME_KEY, [desc("game_date_est")])
    table.replace(upsert(table.read(), latest_headers, GAME_KEY, ["game_date_est"]))
    return table.read()


def _get_latest_versions(lines: DataFrame) -> DataFrame:
    return dedup_first(lines, GAME_DETAIL_KEY, [desc("loaded_at")])
