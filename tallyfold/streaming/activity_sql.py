"""DuckDB SQL for the expected contents of the streaming hit tables after all input is processed."""

from tallyfold.plans.site.model_sql import ACTIVITY_CTE, LOWER_HOST, MONTH_SLOTS_CTE

STREAM_USER_DATELIST = f"""
WITH {ACTIVITY_CTE}
SELECT user_id, list(day ORDER BY day DESC) AS dates_active, max(day) AS last_active_date
FROM user_days
GROUP BY user_id
"""

STREAM_ACTIVITY_BITMAP = f"""
WITH {ACTIVITY_CTE},
ages AS (SELECT *, max(day) OVER (PARTITION BY user_id) - day AS age FROM user_days)
SELECT user_id, max(day) AS last_active_date, sum(2 ** (31 - age))::BIGINT AS activity_bits,
    count(*)::INT AS active_days_32, count(*) FILTER (age < 7)::INT AS active_days_7
FROM ages WHERE age < 32
GROUP BY user_id
"""

STREAM_USER_LAPSES = f"""
WITH {ACTIVITY_CTE}
SELECT user_id, day AS last_active_date, day + 7 AS lapsed_on,
    lead(day) OVER (PARTITION BY user_id ORDER BY day) AS returned_on
FROM user_days, span
QUALIFY lapsed_on <= last_day AND (returned_on IS NULL OR returned_on > lapsed_on)
"""

STREAM_METRIC_ARRAYS = f"""
WITH {MONTH_SLOTS_CTE}
SELECT user_id, month_start, 'site_hits' AS metric_name,
    list(hits::INT ORDER BY day) AS metrics_array
FROM slots
GROUP BY user_id, month_start
"""

STREAM_DAILY_HOST_COUNTS = f"""
SELECT event_time::DATE AS activity_date, {LOWER_HOST} AS host, count(*) AS hit_count,
    count(DISTINCT (user_id, event_time, url, referrer)) AS unique_hits,
    count(DISTINCT user_id) AS active_users
FROM site_events WHERE event_time IS NOT NULL
GROUP BY 1, 2
"""
