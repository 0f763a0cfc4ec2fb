"""Shared DuckDB SQL fragments for the player jobs."""

from collections.abc import Callable

ATTRIBUTES = (
    "height",
    "college",
    "country",
    "draft_year",
    "draft_round",
    "draft_number",
)

DISTINCT_REPORTS = "(SELECT DISTINCT * FROM player_seasons)"
SEASON_STATS_STRUCT = "struct_pack(season, gp, pts, reb, ast)"
MAX_ATTRIBUTE_EXPRS = ", ".join(f"max({name}) AS {name}" for name in ATTRIBUTES)


def tier(value: str) -> str:
    """Return a CASE expression that maps `value` to a scoring class."""
    return f"""CASE WHEN {value} > 20 THEN 'star' WHEN {value} > 15 THEN 'good'
        WHEN {value} > 10 THEN 'average' ELSE 'bad' END"""


def incremental_snapshots_sql(
    last_season: int,
    entry_expr: str = SEASON_STATS_STRUCT,
    tier_on: str = "pts",
    classify: Callable[[str], str] = tier,
) -> str:
    """Return SQL for the incremental snapshots from 1996 through `last_season`."""
    latest_attribute_exprs = ", ".join(
        f"arg_max({name}, season) AS {name}" for name in ATTRIBUTES
    )
    return f"""
    SELECT player_name, {latest_attribute_exprs}, list({entry_expr} ORDER BY season) AS seasons_stats,
        {classify(f"arg_max_null({tier_on}, season)")} AS scoring_class,
        (year - max(season))::INT AS years_since_last_season, year::INT AS current_season
    FROM {DISTINCT_REPORTS} JOIN range(1996, {last_season + 1}) r(year) ON season BETWEEN 1996 AND year
    GROUP BY player_name, year
    """


def rebuilt_snapshots_sql(
    last_season: int,
    entry_expr: str = SEASON_STATS_STRUCT,
    tier_on: str = "pts",
    classify: Callable[[str], str] = tier,
    reports: str = DISTINCT_REPORTS,
) -> str:
    """Return SQL for the snapshots with all-time attributes from 1996 through `last_season`."""
    cumulative_filter = "FILTER (season BETWEEN 1996 AND year)"
    return f"""
    SELECT player_name, {MAX_ATTRIBUTE_EXPRS},
        coalesce(list({entry_expr} ORDER BY season) {cumulative_filter}, []) AS seasons,
        {classify(f"arg_max_null({tier_on}, season) {cumulative_filter}")} AS scoring_class,
        (year - max(season) {cumulative_filter})::INT AS years_since_last_active,
        years_since_last_active = 0 AS is_active, year::INT AS current_season
    FROM {reports}, range(1996, {last_season + 1}) r(year)
    GROUP BY player_name, year
    HAVING min(season) <= year
    """


def ranges(
    snapshots_sql: str, as_of: int, tracked_cols: str = "scoring_class, is_active"
) -> str:
    """Return gaps-and-islands SQL that collapses snapshots into ranges of equal `tracked_cols`."""
    return f"""
    SELECT player_name, {tracked_cols}, min(year) AS start_season, max(year) AS end_season,
        {as_of} AS current_season
    FROM (
        SELECT player_name, {tracked_cols}, current_season AS year, current_season
            - row_number() OVER (PARTITION BY player_name, {tracked_cols} ORDER BY current_season) AS run
        FROM ({snapshots_sql}) WHERE current_season <= {as_of}
    )
    GROUP BY player_name, {tracked_cols}, run
    """
