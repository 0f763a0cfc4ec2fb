"""Expected results of user erasure on newly built tables, as DuckDB SQL."""

from tallyfold.plans.site.bitmaps_sql import LONG_HISTORY_BITMAPS
from tallyfold.plans.site.datelists_sql import USER_DATELIST_BACKFILL
from tallyfold.plans.site.metrics_sql import USER_DAILY_HITS

USER_ERASURE = f"""
WITH stored(table_name, period_date, user_id, days) AS (
    SELECT 'users_cumulated', snapshot_date, user_id, len(dates_active)
    FROM ({USER_DATELIST_BACKFILL})
    UNION ALL
    SELECT 'activity_bitmaps', snapshot_date, user_id, active_days FROM ({LONG_HISTORY_BITMAPS})
    UNION ALL
    SELECT 'array_metrics', date_trunc('month', activity_date)::DATE, user_id, count(*)
    FROM ({USER_DAILY_HITS}) GROUP BY ALL
),
erased AS (
    SELECT DISTINCT user_id, true AS goes FROM erasure_requests
    WHERE requested_on <= DATE '2023-02-28'
)
SELECT table_name, period_date, count(DISTINCT user_id) FILTER (goes) AS removed_users,
    count(goes) AS removed_rows, count(*) - count(goes) AS kept_rows,
    sum(if(goes, days, 0))::BIGINT AS removed_days, sum(if(goes, 0, days))::BIGINT AS kept_days
FROM stored LEFT JOIN erased USING (user_id)
GROUP BY table_name, period_date
"""
