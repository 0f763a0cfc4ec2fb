"""DuckDB SQL fragments shared by the reference queries for the site jobs."""

# user_days: hits per user and day. span: first and last active day. days: date spine over span.
ACTIVITY_CTE = """
user_days AS (
    SELECT user_id, event_time::DATE AS day, count(*) AS hits
    FROM site_events
    WHERE user_id IS NOT NULL AND event_time IS NOT NULL
    GROUP BY ALL
),
span AS (SELECT min(day) AS first_day, max(day) AS last_day FROM user_days),
days AS (SELECT first_day + unnest(range(last_day - first_day + 1))::INT AS day FROM span)
"""

# Zero-filled daily hit counts for every month in which a user has a hit.
MONTH_SLOTS_CTE = f"""
{ACTIVITY_CTE},
slots AS (
    SELECT m.user_id, m.month_start, m.month_start + n::INT AS day, coalesce(u.hits, 0) AS hits
    FROM (SELECT DISTINCT user_id, date_trunc('month', day)::DATE AS month_start FROM user_days) m
    JOIN range(31) r(n) ON m.month_start + n::INT <= last_day(m.month_start)
    LEFT JOIN user_days u ON u.user_id = m.user_id AND u.day = m.month_start + n::INT
)
"""

LOWER_HOST = (
    "translate(host, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
)

JANUARY_DAYS = (
    "(SELECT DATE '2023-01-02' + n::INT AS snapshot_date FROM range(30) r(n))"
)
