"""Expected results of the late-arriving event jobs as DuckDB SQL."""

from tallyfold.plans.site.model_sql import JANUARY_DAYS, MONTH_SLOTS_CTE

_DELAYS_CTE = """
delays AS (
    SELECT user_id, event_time::DATE AS day,
        greatest(received_at::DATE - event_time::DATE, 0)::INT AS days_late
    FROM site_events WHERE user_id IS NOT NULL AND event_time IS NOT NULL
),
arrivals AS (
    SELECT user_id, day, min(days_late) AS soonest, count(*) FILTER (days_late > 0) AS late_hits
    FROM delays
    GROUP BY ALL
)
"""

LATE_ARRIVAL_PROFILE = f"""
WITH {_DELAYS_CTE}
SELECT day AS activity_date, days_late, count(*) AS hit_count,
    count(DISTINCT user_id) FILTER (days_late = soonest) AS first_seen_users
FROM delays JOIN arrivals USING (user_id, day)
GROUP BY ALL
"""

LATE_EVENT_DATELIST_REPAIR = f"""
WITH {_DELAYS_CTE}
SELECT user_id, snapshot_date, list(day ORDER BY day DESC) AS dates_active,
    list(day ORDER BY day DESC) FILTER (soonest > 0) AS added_dates,
    if(min(soonest) > 0, 'inserted', 'updated') AS action
FROM arrivals JOIN {JANUARY_DAYS} ON day BETWEEN DATE '2023-01-02' AND snapshot_date
GROUP BY user_id, snapshot_date
HAVING max(soonest) > 0
"""

LATE_EVENT_METRIC_REPAIR = f"""
WITH {MONTH_SLOTS_CTE}, {_DELAYS_CTE}
SELECT user_id, month_start, list(hits::INT ORDER BY day) AS metrics_array,
    sum(late_hits)::BIGINT AS added_hits, if(min(soonest) > 0, 'inserted', 'updated') AS action
FROM slots LEFT JOIN arrivals USING (user_id, day)
GROUP BY user_id, month_start
HAVING added_hits > 0
"""
