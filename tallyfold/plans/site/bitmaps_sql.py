"""Expected results of the bitmap jobs as DuckDB SQL."""

from tallyfold.plans.site.model_sql import ACTIVITY_CTE

_REPORT_AGES_CTE = f"""
{ACTIVITY_CTE},
ages AS (
    SELECT user_id, day, (DATE '2023-01-20' - day)::INT AS age
    FROM user_days WHERE day BETWEEN DATE '2023-01-02' AND DATE '2023-01-20'
)
"""

# Aggregate expressions over an `age` column, for a bitmap covering ages 1 to 32.
BITMAP_EXPR = "sum(if(age BETWEEN 1 AND 32, 2 ** (32 - age), 0))::BIGINT"
ACTIVITY_FLAG_EXPRS = """
bool_or(age BETWEEN 1 AND 32) AS dim_active_monthly,
bool_or(age BETWEEN 1 AND 7) AS dim_active_weekly,
bool_or(age = 1) AS dim_active_daily
"""

# Requires a `lists` relation containing the date lists as of 2023-01-20.
RECENT_PATTERNS = """
SELECT DISTINCT DATE '2023-01-20' AS snapshot_date, dates_active, age::INT AS age,
    rpad(if(age = 0, '', repeat('0', age - 1) || '1'), 32, '0') AS bit_text
FROM lists JOIN range(10) r(age)
    ON age = 0 OR list_contains(dates_active, DATE '2023-01-20' - age::INT)
"""

USER_ACTIVITY_REPORT = f"""
WITH {_REPORT_AGES_CTE}
SELECT user_id, count(*)::INT AS active_days, sum(age)::BIGINT AS age_sum,
    {BITMAP_EXPR} AS total_active_bit, lpad(bin({BITMAP_EXPR}), 32, '0') AS bit_text, {ACTIVITY_FLAG_EXPRS}
FROM ages
GROUP BY user_id
"""

# Days outside the window get age 0, which sets no bits or flags.
USER_ACTIVITY_WINDOW_REPORT = f"""
WITH {ACTIVITY_CTE},
ages AS (
    SELECT user_id, day >= DATE '2023-01-01' AS counts,
        if(counts, DATE '2023-01-20' - day, 0) AS age
    FROM user_days WHERE day <= DATE '2023-01-20'
)
SELECT user_id, count(*) FILTER (counts)::INT AS active_days, sum(age)::BIGINT AS age_sum,
    {BITMAP_EXPR} AS total_active_bit, lpad(bin({BITMAP_EXPR}), 32, '0') AS bit_text, {ACTIVITY_FLAG_EXPRS}
FROM ages
GROUP BY user_id
"""

USER_ACTIVITY_CALENDAR = f"""
WITH {_REPORT_AGES_CTE},
grid AS (
    SELECT user_id, DATE '2023-01-01' + unnest(range(31))::INT AS day
    FROM (SELECT DISTINCT user_id FROM ages)
)
SELECT user_id, day AS series_date, ages.age IS NOT NULL AS is_active,
    coalesce(ages.age, 0) AS age, coalesce(1::BIGINT << (32 - ages.age), 0) AS weight,
    lpad(bin(weight % 4294967296), 32, '0') AS bit_text
FROM grid LEFT JOIN ages USING (user_id, day)
"""

RECENT_ACTIVITY_PATTERNS = f"""
WITH {_REPORT_AGES_CTE},
lists AS (SELECT list(day ORDER BY day DESC) AS dates_active FROM ages GROUP BY user_id)
{RECENT_PATTERNS}
"""

ACTIVITY_BITMAP_WITH_TODAY = f"""
WITH {ACTIVITY_CTE},
ages AS (SELECT user_id, last_day, last_day - day + 1 AS age FROM user_days, span)
SELECT user_id, last_day AS snapshot_date, {BITMAP_EXPR} AS total_active_bit,
    count(*) FILTER (age <= 32)::INT AS active_days_32,
    count(*) FILTER (age <= 7)::INT AS active_days_7, {ACTIVITY_FLAG_EXPRS}
FROM ages
GROUP BY user_id, last_day
"""

LONG_HISTORY_BITMAPS = f"""
WITH {ACTIVITY_CTE},
ages AS (
    SELECT user_id, last_day + 1 AS snapshot_date, snapshot_date - day AS age,
        ((age - 1) // 32)::INT AS block_number
    FROM user_days, span
)
SELECT user_id, block_number, snapshot_date,
    sum(2 ** (32 * block_number + 32 - age))::BIGINT AS block_bits, count(*)::INT AS active_days
FROM ages
GROUP BY ALL
"""

BITMAP_BLOCK_CHURN = f"""
WITH blocks AS (
    SELECT *, list(block_number) OVER (PARTITION BY user_id) AS seen FROM ({LONG_HISTORY_BITMAPS})
)
SELECT block_number, snapshot_date - 32 * block_number - 1 AS block_end, count(*) AS user_count,
    count(*) FILTER (NOT list_contains(seen, block_number - 1)) AS churned_users,
    count(*) FILTER (list_min(seen) = block_number) AS lost_users,
    churned_users / user_count AS churn_rate
FROM blocks WHERE block_number > 0
GROUP BY block_number, snapshot_date
"""

BITMAP_DAILY_ROLL = f"""
WITH {ACTIVITY_CTE},
ages AS (SELECT user_id, DATE '2023-01-23' - day AS age FROM user_days)
SELECT user_id, DATE '2023-01-23' AS snapshot_date, {BITMAP_EXPR} AS total_active_bit, {ACTIVITY_FLAG_EXPRS}
FROM ages WHERE age >= 1
GROUP BY user_id
"""
