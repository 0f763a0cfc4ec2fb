"""Expected results of the date list jobs as DuckDB SQL."""

from tallyfold.plans.site.model_sql import ACTIVITY_CTE, JANUARY_DAYS, LOWER_HOST
from tallyfold.plans.site.text_events_sql import TEXT_EVENT_LOAD

USER_DATELIST_BACKFILL = f"""
WITH {ACTIVITY_CTE}
SELECT user_id, list(day ORDER BY day DESC) AS dates_active, snapshot_date
FROM user_days JOIN {JANUARY_DAYS} ON day BETWEEN DATE '2023-01-02' AND snapshot_date
GROUP BY user_id, snapshot_date
"""

USER_DATELIST_DAILY_LOAD = f"""
SELECT * FROM ({USER_DATELIST_BACKFILL}) WHERE snapshot_date = DATE '2023-01-31'
"""

USER_DATELIST_BUCKETED_LOAD = USER_DATELIST_DAILY_LOAD

USER_DATELIST_CATCH_UP = f"""
SELECT snapshot_date, count(*) AS user_count,
    count(*) FILTER (list_contains(dates_active, snapshot_date)) AS active_count,
    sum(len(dates_active))::BIGINT AS listed_days
FROM ({USER_DATELIST_BACKFILL})
GROUP BY snapshot_date
"""

USER_DATELIST_REWIND = f"""
WITH {ACTIVITY_CTE}
SELECT user_id, list(day ORDER BY day DESC) AS dates_active, DATE '2023-01-20' AS snapshot_date
FROM user_days WHERE day <= DATE '2023-01-20'
GROUP BY user_id
"""

USER_HOST_DATELIST = f"""
WITH visits AS (
    SELECT DISTINCT user_id, {LOWER_HOST} AS host, event_time::DATE AS day
    FROM site_events
    WHERE user_id IS NOT NULL AND host IS NOT NULL AND event_time IS NOT NULL
)
SELECT user_id, host, list(day ORDER BY day DESC) AS dates_active,
    (SELECT max(day) FROM visits) AS snapshot_date
FROM visits
GROUP BY user_id, host
"""

USER_DATELIST_TWO_SOURCES = f"""
WITH {ACTIVITY_CTE},
visits AS (
    SELECT user_id::DECIMAL(38, 0) AS user_id, day, 'site' AS origin FROM user_days
    UNION
    SELECT user_id, event_time::DATE, 'text' FROM ({TEXT_EVENT_LOAD})
    WHERE status = 'loaded' AND user_id IS NOT NULL
)
SELECT user_id, list(DISTINCT day ORDER BY day DESC) AS dates_active,
    (count(*) - count(DISTINCT day))::INT AS shared_days,
    CASE WHEN count(DISTINCT origin) = 2 THEN 'both' ELSE min(origin) END AS seen_in
FROM visits
GROUP BY user_id
"""
