"""DuckDB SQL equivalents of the fact reports."""

from tallyfold.plans.games.facts_sql import GAME_FACT_LOAD
from tallyfold.plans.players.history_sql import PLAYER_SCD_INCREMENT

_FACTS_CTE = f"facts AS ({GAME_FACT_LOAD})"

PLAYER_ABSENCE_REPORT = f"""
WITH {_FACTS_CTE}
SELECT dim_player_name, count(*) AS num_games, count(*) FILTER (dim_not_with_team) AS bailed_num,
    avg(dim_not_with_team::INT) AS bailed_pct
FROM facts
GROUP BY ALL
"""

FACT_ROLLUP = f"""
WITH {_FACTS_CTE}
SELECT CASE grouping(dim_player_id, dim_team_id, dim_season) WHEN 1 THEN 'player_team'
        WHEN 2 THEN 'player_season' WHEN 4 THEN 'team_season' ELSE 'all' END AS grain,
    dim_player_id, dim_team_id, dim_season, count(*) AS fact_count,
    count(*) FILTER (m_minutes > 0) AS played_count,
    count(*) FILTER (dim_is_playing_at_home) AS home_count, sum(m_minutes) AS total_minutes,
    sum(m_pts)::BIGINT AS total_pts, sum(m_reb)::BIGINT AS total_reb,
    sum(m_ast)::BIGINT AS total_ast,
    sum(m_fgm) FILTER (m_fga IS NOT NULL) / nullif(sum(m_fga) FILTER (m_fgm IS NOT NULL), 0)
        AS fg_pct
FROM facts
GROUP BY GROUPING SETS (
    (dim_player_id, dim_team_id), (dim_player_id, dim_season), (dim_team_id, dim_season), ()
)
HAVING count(*) > 0
"""

PLAYER_ABSENCE_SPELLS = f"""
WITH {_FACTS_CTE},
marked AS (
    SELECT *, dim_did_not_play OR dim_did_not_dress OR dim_not_with_team AS absent,
        count(*) FILTER (NOT absent) OVER (
            PARTITION BY dim_player_id, dim_season ORDER BY dim_game_date, dim_team_id
        ) AS appearances
    FROM facts
)
SELECT dim_player_id, dim_season,
    (row_number() OVER (PARTITION BY dim_player_id, dim_season ORDER BY appearances))::INT
        AS spell_number,
    min(dim_game_date) AS start_date, max(dim_game_date) AS end_date, count(*) AS games_missed,
    count(*) FILTER (dim_did_not_dress) AS not_dressed,
    count(*) FILTER (dim_not_with_team) AS not_with_team
FROM marked WHERE absent
GROUP BY dim_player_id, dim_season, appearances
"""

PLAYER_METRIC_ARRAYS = f"""
WITH {_FACTS_CTE},
months AS (
    SELECT DISTINCT dim_player_id, date_trunc('month', dim_game_date)::DATE AS month_start
    FROM facts
),
grid AS (
    SELECT *, month_start + unnest(range(dayofmonth(last_day(month_start))))::INT AS dim_game_date
    FROM months
),
daily AS (
    SELECT dim_player_id, month_start, dim_game_date, coalesce(sum(m_pts), 0) AS pts,
        coalesce(sum(m_reb), 0) AS reb, coalesce(sum(m_ast), 0) AS ast
    FROM grid LEFT JOIN facts USING (dim_player_id, dim_game_date)
    GROUP BY ALL
)
SELECT dim_player_id, month_start, metric_name,
    list(amount::INT ORDER BY dim_game_date) AS metrics_array
FROM daily UNPIVOT (amount FOR metric_name IN (pts, reb, ast))
GROUP BY ALL
"""

FACT_CLASS_POINT_IN_TIME = f"""
WITH {_FACTS_CTE}
SELECT dim_game_date, dim_team_id, dim_player_id, dim_season, dim_player_name, m_pts,
    scoring_class, is_active, start_season, end_season
FROM facts LEFT JOIN ({PLAYER_SCD_INCREMENT})
    ON player_name = dim_player_name AND dim_season BETWEEN start_season AND end_season
"""

FACT_SEASON_RECONCILIATION = f"""
WITH {_FACTS_CTE},
derived AS (
    SELECT dim_player_name AS player_name, dim_season AS season, count(m_pts) AS games,
        avg(m_pts) AS fact_pts
    FROM facts WHERE dim_player_name IS NOT NULL
    GROUP BY ALL
),
reported AS (SELECT DISTINCT * FROM player_seasons WHERE season IN (SELECT season FROM derived))
SELECT player_name, season,
    CASE WHEN games IS NULL THEN 'report_only' WHEN reported_on IS NULL THEN 'facts_only'
        ELSE 'both' END AS found_in,
    coalesce(games, 0) AS fact_games, fact_pts, gp AS reported_gp, pts AS reported_pts,
    gp - fact_games AS games_gap
FROM derived FULL JOIN reported USING (player_name, season)
"""
