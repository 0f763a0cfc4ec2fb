"""DuckDB reference queries for the metric array jobs."""

from tallyfold.plans.site.model_sql import ACTIVITY_CTE, MONTH_SLOTS_CTE

USER_DAILY_HITS = f"""
WITH {ACTIVITY_CTE} SELECT user_id, day AS activity_date, hits AS hit_count FROM user_days
"""

HIT_ARRAY_BACKFILL = f"""
WITH {MONTH_SLOTS_CTE}
SELECT user_id, month_start, 'site_hits' AS metric_name,
    list(if(day = month_start, 0, hits)::INT ORDER BY day) AS metrics_array
FROM slots WHERE month_start = DATE '2023-01-01'
GROUP BY user_id, month_start
HAVING list_sum(metrics_array) > 0
"""

HIT_ARRAY_DAILY_UPSERT = f"""
WITH {MONTH_SLOTS_CTE}
SELECT user_id, month_start, 'site_hits' AS metric_name,
    list(hits::INT ORDER BY day) AS metrics_array
FROM slots WHERE day <= DATE '2023-02-01'
GROUP BY user_id, month_start
HAVING sum(hits) > 0
"""

MULTI_METRIC_ARRAYS = f"""
WITH {MONTH_SLOTS_CTE},
daily AS (
    SELECT s.user_id, month_start, day, count(e.user_id) AS site_hits,
        count(DISTINCT url) AS distinct_urls, count(nullif(referrer, '')) AS referred_hits
    FROM slots s LEFT JOIN site_events e ON e.user_id = s.user_id AND e.event_time::DATE = s.day
    GROUP BY ALL
)
SELECT user_id, month_start, metric_name, list(amount::INT ORDER BY day) AS metrics_array
FROM daily UNPIVOT (amount FOR metric_name IN (site_hits, distinct_urls, referred_hits))
GROUP BY ALL
"""

HIT_ARRAY_DAYS = f"""
WITH {MONTH_SLOTS_CTE}
SELECT user_id, month_start, 'site_hits' AS metric_name, dayofmonth(day)::INT AS day_index,
    day AS adjusted_date, hits::INT AS metric_value
FROM slots WHERE day <= (SELECT last_day FROM span)
"""

METRIC_DAILY_TOTALS = f"""
SELECT metric_name, month_start, day_index, adjusted_date, sum(metric_value)::BIGINT AS total_hits
FROM ({HIT_ARRAY_DAYS})
GROUP BY ALL
"""

METRIC_ARRAY_LENGTH_HISTOGRAM = f"""
SELECT month_start, max(day_index) AS array_length, count(DISTINCT user_id) AS row_count
FROM ({HIT_ARRAY_DAYS})
GROUP BY month_start
"""

METRIC_ARRAY_SLOT_SUMS = f"""
SELECT metric_name, month_start, list_resize(list(total_hits ORDER BY day_index), 3) AS summed_array
FROM ({METRIC_DAILY_TOTALS})
GROUP BY ALL
"""

METRIC_ROLLING_WEEK = f"""
WITH {MONTH_SLOTS_CTE},
series AS (
    SELECT *,
        sum(hits) OVER (PARTITION BY user_id ORDER BY day RANGE INTERVAL 6 DAYS PRECEDING) AS week,
        sum(hits) OVER (PARTITION BY user_id, month_start ORDER BY day) AS so_far
    FROM slots
)
SELECT user_id, month_start, list(week::BIGINT ORDER BY day) AS rolling_7,
    list(so_far::BIGINT ORDER BY day) AS month_to_date
FROM series
GROUP BY ALL
"""

HEAVIEST_USERS_BY_MONTH = f"""
WITH {ACTIVITY_CTE},
months AS (
    SELECT user_id, date_trunc('month', day)::DATE AS month_start, sum(hits)::BIGINT AS total_hits,
        first(day ORDER BY hits DESC, day) AS peak_date
    FROM user_days
    GROUP BY ALL
)
SELECT m.month_start,
    (row_number() OVER (PARTITION BY m.month_start ORDER BY m.total_hits DESC, m.user_id))::INT
        AS user_rank,
    m.user_id, m.total_hits,
    m.total_hits / sum(m.total_hits) OVER (PARTITION BY m.month_start) AS hit_share,
    m.peak_date, coalesce(p.total_hits, 0) AS previous_hits
FROM months m
LEFT JOIN months p ON p.user_id = m.user_id AND p.month_start = m.month_start - INTERVAL 1 MONTH
QUALIFY user_rank <= 100
"""
