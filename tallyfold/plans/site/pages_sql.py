"""DuckDB reference queries for the page jobs."""

from tallyfold.plans.site.bitmaps_sql import (
    BITMAP_EXPR,
    ACTIVITY_FLAG_EXPRS,
    RECENT_PATTERNS,
)
from tallyfold.plans.site.model_sql import JANUARY_DAYS, LOWER_HOST

PAGE_FIRST_LAST_SEEN = f"""
SELECT {LOWER_HOST} AS host, url, min(event_time) AS first_seen, max(event_time) AS last_seen
FROM site_events
GROUP BY 1, 2
"""

PAGE_DAILY_HITS = f"""
SELECT {LOWER_HOST} AS host, url, event_time::DATE AS activity_date, count(*) AS page_hits
FROM site_events WHERE host IS NOT NULL AND url IS NOT NULL AND event_time IS NOT NULL
GROUP BY 1, 2, 3
"""

_PAGE_ACTIVITY_AGES = f"""(
SELECT *, DATE '2023-01-20' AS snapshot_date, DATE '2023-01-20' - activity_date AS age
FROM ({PAGE_DAILY_HITS}) WHERE activity_date <= DATE '2023-01-20'
)"""

PAGE_ACTIVE_DAYS = f"SELECT host, url, activity_date FROM ({PAGE_DAILY_HITS})"

PAGE_DATELIST_BACKFILL = f"""
SELECT host, url, list(activity_date ORDER BY activity_date DESC) AS dates_active, snapshot_date
FROM ({PAGE_DAILY_HITS}) JOIN {JANUARY_DAYS}
    ON activity_date BETWEEN DATE '2023-01-02' AND snapshot_date
GROUP BY ALL
"""

PAGE_DATELIST_STEP = f"""
SELECT host, url, list(activity_date ORDER BY age) AS dates_active, snapshot_date
FROM {_PAGE_ACTIVITY_AGES}
GROUP BY ALL
"""

PAGE_BITMAPS = f"""
SELECT host, url, snapshot_date, {BITMAP_EXPR} AS total_active_bit FROM {_PAGE_ACTIVITY_AGES} GROUP BY ALL
"""

PAGE_ACTIVITY_FLAGS = f"""
SELECT host, url, snapshot_date, {BITMAP_EXPR} AS total_active_bit, {ACTIVITY_FLAG_EXPRS} FROM {_PAGE_ACTIVITY_AGES} GROUP BY ALL
"""

PAGE_MONTH_TOTALS = f"""
SELECT host, url, snapshot_date, count(*) FILTER (age < 20)::INT AS active_days,
    sum(if(age < 20, age, 0))::BIGINT AS age_sum
FROM {_PAGE_ACTIVITY_AGES}
GROUP BY ALL
"""

PAGE_RECENT_PATTERNS = f"""
WITH lists AS (
    SELECT list(activity_date ORDER BY age) AS dates_active
    FROM {_PAGE_ACTIVITY_AGES} WHERE age < 14
    GROUP BY host, url
)
{RECENT_PATTERNS}
"""

PAGE_ACTIVITY_HISTOGRAM = f"""
SELECT host, array_length, count(*) AS row_count
FROM (SELECT host, url, count(*)::INT AS array_length FROM ({PAGE_DAILY_HITS}) GROUP BY ALL)
GROUP BY ALL
"""

_PAGE_MONTH_SLOTS = f"""
daily AS ({PAGE_DAILY_HITS}),
months AS (SELECT DISTINCT host, url, date_trunc('month', activity_date)::DATE AS month_start
    FROM daily),
grid AS (
    SELECT *, month_start + unnest(range(dayofmonth(last_day(month_start))))::INT AS activity_date
    FROM months
),
slots AS (
    SELECT grid.*, coalesce(page_hits, 0) AS hits
    FROM grid LEFT JOIN daily USING (host, url, activity_date)
)
"""

PAGE_ARRAY_STEP = f"""
WITH {_PAGE_MONTH_SLOTS}
SELECT host, url, month_start, 'page_hits' AS metric_name,
    list(hits::INT ORDER BY activity_date) AS metrics_array
FROM slots WHERE activity_date <= DATE '2023-01-20'
GROUP BY host, url, month_start
HAVING sum(hits) > 0
"""

HOST_HIT_ARRAYS = f"""
WITH {_PAGE_MONTH_SLOTS}
SELECT host, month_start, list(hits ORDER BY activity_date) AS summed_array
FROM (SELECT host, month_start, activity_date, sum(hits)::BIGINT AS hits FROM slots GROUP BY ALL)
GROUP BY ALL
"""
