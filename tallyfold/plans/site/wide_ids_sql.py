"""DuckDB reference query that computes user activity from both collectors in one full load."""

from tallyfold.plans.site.bitmaps_sql import BITMAP_EXPR
from tallyfold.plans.site.text_events_sql import TEXT_EVENT_LOAD

WIDE_ID_ACTIVITY_LOAD = f"""
WITH hits AS (
    SELECT user_id::DECIMAL(38, 0) AS user_id, event_time FROM site_events
    UNION ALL
    SELECT user_id, event_time FROM ({TEXT_EVENT_LOAD}) WHERE status = 'loaded'
),
user_days AS (
    SELECT user_id, event_time::DATE AS day, DATE '2023-01-31' - day AS age, count(*) AS hits
    FROM hits
    WHERE user_id IS NOT NULL AND day BETWEEN DATE '2023-01-02' AND DATE '2023-01-31'
    GROUP BY user_id, day
),
users AS (
    SELECT user_id, list(day ORDER BY day DESC) AS dates_active, {BITMAP_EXPR} AS total_active_bit,
        map(list(dayofmonth(day)), list(hits)) AS slots
    FROM user_days
    GROUP BY user_id
)
SELECT user_id, user_id::VARCHAR AS user_text, DATE '2023-01-31' AS snapshot_date, dates_active,
    total_active_bit, [coalesce(slots[n], 0)::INT FOR n IN range(1, 32)] AS metrics_array
FROM users
"""
