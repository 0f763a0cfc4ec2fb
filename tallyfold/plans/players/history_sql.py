"""DuckDB SQL for the SCD Type 2 player jobs, always computed as a full rebuild."""

from tallyfold.plans.players.model_sql import (
    DISTINCT_REPORTS,
    ranges,
    rebuilt_snapshots_sql,
)

PLAYER_SCD_BACKFILL = ranges(rebuilt_snapshots_sql(2021), 2021)

PLAYER_SCD_INCREMENT = ranges(rebuilt_snapshots_sql(2022), 2022)

PLAYER_SCD_CHANGE_FEED = f"""
SELECT player_name,
    CASE WHEN o.start_season IS NULL THEN 'new'
        WHEN o.scoring_class = n.scoring_class AND o.is_active IS NOT DISTINCT FROM n.is_active
        THEN 'unchanged' ELSE 'changed' END AS change_type,
    o.scoring_class AS old_scoring_class, o.is_active AS old_is_active,
    o.start_season AS old_start_season, n.scoring_class, n.is_active
FROM (FROM ({rebuilt_snapshots_sql(2022)}) WHERE current_season = 2022) n
LEFT JOIN (FROM ({PLAYER_SCD_BACKFILL}) WHERE end_season = 2021) o USING (player_name)
"""

_EARLY_REPORTS = f"(FROM {DISTINCT_REPORTS} WHERE reported_on < DATE '2022-08-01')"

PLAYER_SCD_LATE_RESTATEMENT = f"""
WITH early AS ({ranges(rebuilt_snapshots_sql(2021, reports=_EARLY_REPORTS), 2021)}),
restated AS ({PLAYER_SCD_BACKFILL}),
changes AS (
    SELECT *, 'inserted' AS action FROM restated ANTI JOIN early USING (player_name, start_season)
    UNION ALL
    SELECT *, 'deleted' FROM early ANTI JOIN restated USING (player_name, start_season)
    UNION ALL
    SELECT *, 'updated'
    FROM (FROM restated EXCEPT FROM early) SEMI JOIN early USING (player_name, start_season)
)
SELECT player_name, start_season, end_season, scoring_class, is_active, action FROM changes
"""

_REPORTED_SNAPSHOTS = f"SELECT *, season AS current_season FROM {DISTINCT_REPORTS}"

PLAYER_ATTRIBUTE_SCD = f"""
SELECT *, end_season = 2022 AS is_open FROM ({ranges(_REPORTED_SNAPSHOTS, 2022, "height, college, country")})
"""

PLAYER_SCD_ORDERED_EXPORT = f"""
SELECT row_number() OVER (ORDER BY player_name, start_season) AS row_position,
    * EXCLUDE (current_season)
FROM ({PLAYER_SCD_BACKFILL})
"""
