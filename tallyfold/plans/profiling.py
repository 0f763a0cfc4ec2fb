"""Jobs that profile the raw sources before loading."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat_ws, lit, to_date

from tallyfold.operators.profiling import first_last_seen, time_range
from tallyfold.operators.quality import (
    find_domain_violations,
    find_key_conflicts,
    find_key_violations,
)
from tallyfold.plans.games.model import GAME_KEY, GAME_DETAIL_KEY
from tallyfold.plans.site.model import EVENT_TIME, USER_KEY
from tallyfold.sources.raw import GAME_DETAILS, GAMES, PLAYER_SEASONS, SITE_EVENTS

EXPECTED_KEYS = {
    GAMES: GAME_KEY,
    GAME_DETAILS: GAME_DETAIL_KEY,
    PLAYER_SEASONS: ("player_name", "season"),
}


def source_time_ranges(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return a single row with each source's time range, for planning a backfill."""
    range_dfs = [
        time_range(SITE_EVENTS.read(spark, source_dir), EVENT_TIME, "event_time"),
        time_range(GAMES.read(spark, source_dir), "game_date_est", "game_date"),
        time_range(PLAYER_SEASONS.read(spark, source_dir), "season", "season"),
    ]
    combined_df = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), range_dfs
    )
    return combined_df.agg(*(F.max(name).alias(name) for name in combined_df.columns))


def source_delivery_ranges(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each source's first and last delivery date, for detecting stale feeds."""
    range_dfs = [
        time_range(source.read(spark, source_dir), source.arrival, "delivery").select(
            lit(source.name).alias("table_name"),
            to_date("first_delivery").alias("first_delivery"),
            to_date("last_delivery").alias("last_delivery"),
        )
        for source in (SITE_EVENTS, GAME_DETAILS, PLAYER_SEASONS)
    ]
    return reduce(DataFrame.unionByName, range_dfs)


def user_first_last_seen(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each user's first and last event time. Anonymous hits form one additional group."""
    return first_last_seen(SITE_EVENTS.read(spark, source_dir), USER_KEY, EVENT_TIME)


def source_key_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find null and duplicate source keys, distinguishing exact duplicates from conflicts.

    A redelivered row that differs only in `loaded_at` counts as an exact duplicate.
    """
    violation_dfs = []
    for source, key_cols in EXPECTED_KEYS.items():
        key_values = (
            coalesce(col(name).cast("string"), lit("null")) for name in key_cols
        )
        conflicts = find_key_conflicts(
            source.read(spark, source_dir).drop("loaded_at"), key_cols
        )
        violation_dfs.append(
            conflicts.select(
                lit(source.name).alias("table_name"),
                concat_ws("|", *key_values).alias("key_text"),
                "row_count",
                "version_count",
                "problem",
            )
        )
    return reduce(DataFrame.unionByName, violation_dfs)


def ambiguous_hits(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find null or duplicate (user, event time) keys, which cannot uniquely identify a hit."""
    return find_key_violations(
        SITE_EVENTS.read(spark, source_dir), [*USER_KEY, EVENT_TIME]
    )


def unusual_heights(
    spark: SparkSession, source_dir: str, min_inches: int = 72, max_inches: int = 87
) -> DataFrame:
    """Return heights that are not valid feet-inches values in the expected range, for review."""
    valid_heights = [
        f"{inches // 12}-{inches % 12}" for inches in range(min_inches, max_inches + 1)
    ]
    return find_domain_violations(
        PLAYER_SEASONS.read(spark, source_dir), "height", valid_heights
    )
