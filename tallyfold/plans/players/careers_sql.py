"""DuckDB SQL equivalents of the player career reports."""

from tallyfold.plans.players.history_sql import (
    PLAYER_SCD_BACKFILL,
    PLAYER_SCD_INCREMENT,
)
from tallyfold.plans.players.model_sql import (
    DISTINCT_REPORTS,
    incremental_snapshots_sql,
    rebuilt_snapshots_sql,
    tier,
)

PLAYER_LOOKUP = f"""
SELECT * FROM ({incremental_snapshots_sql(2001)})
WHERE current_season = 2001 AND player_name = (
    SELECT first(player_name ORDER BY pts DESC, player_name)
    FROM player_seasons WHERE season = 1996 AND pts IS NOT NULL
)
"""

PLAYER_IMPROVEMENT_REPORT = """
SELECT player_name, arg_min_null(pts, season) AS first_pts, arg_max_null(pts, season) AS latest_pts,
    latest_pts::DOUBLE / if(first_pts = 0, 1, first_pts::DOUBLE) AS improve_pct
FROM player_seasons WHERE season BETWEEN 1996 AND 2001
GROUP BY player_name
"""

PLAYER_HISTORY_UNNEST = f"""
SELECT player_name, season,
    (row_number() OVER (PARTITION BY player_name ORDER BY season))::INT AS entry_number,
    gp, pts, reb, ast
FROM {DISTINCT_REPORTS} WHERE season BETWEEN 1996 AND 2001
"""

PLAYER_HISTORY_LOOKUP = f"""
SELECT * FROM ({PLAYER_HISTORY_UNNEST})
QUALIFY player_name = first(player_name) OVER (ORDER BY entry_number DESC, player_name)
"""

DRAFT_CLASS_CAREERS = f"""
WITH careers AS (
    SELECT arg_max(draft_year, season) AS draft_year, arg_max(draft_round, season) AS draft_round,
        max(season) AS last_season, max(pts) AS best, count(*) AS seasons,
        sum(pts::DOUBLE * gp) AS points, sum(gp) FILTER (pts IS NOT NULL) AS games
    FROM {DISTINCT_REPORTS} WHERE season BETWEEN 1996 AND 2022
    GROUP BY player_name
)
SELECT draft_year, draft_round, count(*) AS player_count,
    count(*) FILTER (last_season = 2022) AS active_players,
    count(*) FILTER (best > 20) AS star_players, avg(seasons) AS mean_seasons,
    sum(points) / nullif(sum(games), 0) AS points_per_game
FROM careers
GROUP BY ALL
"""

PLAYER_COMEBACKS = f"""
SELECT back.player_name, back.season AS return_season, gone.season AS last_season,
    back.season - gone.season - 1 AS seasons_missed, gone.pts AS pts_before, back.pts AS pts_after,
    {tier("gone.pts")} AS class_before, {tier("back.pts")} AS class_after
FROM {DISTINCT_REPORTS} back
ASOF JOIN {DISTINCT_REPORTS} gone ON gone.player_name = back.player_name AND gone.season < back.season
WHERE seasons_missed > 0
"""

PLAYER_CHANGE_STREAKS = f"""
WITH states AS ({rebuilt_snapshots_sql(2021)}),
runs AS (
    SELECT *, row_number() OVER (PARTITION BY player_name ORDER BY start_season) - 1 AS run
    FROM ({PLAYER_SCD_BACKFILL})
)
SELECT s.player_name, s.current_season, s.scoring_class, s.is_active,
    p.scoring_class AS previous_scoring_class, p.is_active AS previous_is_active,
    (run > 0 AND start_season = s.current_season)::INT AS change_indicator,
    run AS streak_identifier
FROM states s
JOIN runs r
    ON r.player_name = s.player_name AND s.current_season BETWEEN start_season AND end_season
LEFT JOIN states p ON p.player_name = s.player_name AND p.current_season = s.current_season - 1
"""

SCORING_CLASS_TRANSITIONS = f"""
WITH labels AS (
    SELECT player_name, current_season AS season, if(is_active, scoring_class, 'inactive') AS label
    FROM ({rebuilt_snapshots_sql(2022)})
)
SELECT b.season, a.label AS from_label, b.label AS to_label, count(*) AS player_count,
    count(*) / sum(count(*)) OVER (PARTITION BY b.season, a.label) AS player_share
FROM labels a JOIN labels b ON b.player_name = a.player_name AND b.season = a.season + 1
GROUP BY b.season, a.label, b.label
"""

PLAYER_SCD_SEASON_CENSUS = f"""
SELECT season::INT AS season, scoring_class, is_active, count(*) AS player_count,
    count(*) FILTER (season = start_season) AS entered_count,
    avg(season - start_season + 1) AS mean_tenure
FROM ({PLAYER_SCD_INCREMENT})
JOIN range(1996, 2023) r(season) ON season BETWEEN start_season AND end_season
GROUP BY ALL
"""
