"""Expected results of the engagement reports as DuckDB SQL, computed per user and day."""

from tallyfold.plans.site.model_sql import ACTIVITY_CTE

# One row per user and day from their first active day, with the days since their last activity.
_USER_STATES_CTE = f"""
{ACTIVITY_CTE},
states AS (
    SELECT user_id, d.day, d.day - max(u.day) AS away, d.day = min(u.day) AS is_new,
        bool_or(u.day = d.day - 1) AS came_yesterday
    FROM days d JOIN user_days u ON u.day <= d.day
    GROUP BY user_id, d.day
)
"""

ACTIVE_USER_COUNTS = f"""
WITH {_USER_STATES_CTE}
SELECT day AS activity_date, count(*) FILTER (away < 1) AS daily_users,
    count(*) FILTER (away < 7) AS weekly_users, count(*) FILTER (away < 32) AS monthly_users,
    count(*) AS known_users, daily_users / nullif(monthly_users, 0) AS stickiness
FROM states
GROUP BY day
"""

USER_GROWTH_ACCOUNTING = f"""
WITH {_USER_STATES_CTE}
SELECT day AS activity_date, count(*) FILTER (is_new) AS new_users,
    count(*) FILTER (away = 0 AND came_yesterday) AS retained_users,
    count(*) FILTER (away = 0 AND NOT came_yesterday AND NOT is_new) AS resurrected_users,
    count(*) FILTER (away = 1) AS churned_users, count(*) FILTER (away > 1) AS stale_users
FROM states
GROUP BY day
"""

MONTHLY_CHURN = f"""
WITH {ACTIVITY_CTE},
months AS (
    SELECT user_id, date_trunc('month', day)::DATE AS month_start, count(*)::INT AS active_days
    FROM user_days
    GROUP BY ALL
)
SELECT m.month_start, m.active_days, count(*) AS user_count,
    count(*) - count(n.user_id) AS churned_users, churned_users / user_count AS churn_rate
FROM months m
LEFT JOIN months n ON n.user_id = m.user_id AND n.month_start = m.month_start + INTERVAL 1 MONTH
WHERE m.month_start < (SELECT max(month_start) FROM months)
GROUP BY m.month_start, m.active_days
"""

COHORT_RETENTION = f"""
WITH {ACTIVITY_CTE},
weeks AS (SELECT DISTINCT user_id, date_trunc('week', day)::DATE AS week FROM user_days),
cohorts AS (SELECT user_id, min(week) AS cohort_week FROM weeks GROUP BY user_id),
grid AS (
    SELECT user_id, cohort_week,
        unnest(range((last_day - cohort_week) // 7 + 1))::INT AS week_number
    FROM cohorts, span
)
SELECT cohort_week, week_number, count(*) AS cohort_size, count(w.user_id) AS active_users,
    active_users / cohort_size AS retention
FROM grid g LEFT JOIN weeks w ON w.user_id = g.user_id AND w.week = cohort_week + 7 * week_number
GROUP BY cohort_week, week_number
"""

USER_ACTIVITY_STREAKS = f"""
WITH {ACTIVITY_CTE},
marked AS (
    SELECT user_id, day, day - (row_number() OVER visits)::INT AS streak,
        day - lag(day) OVER visits - 1 AS pause
    FROM user_days
    WINDOW visits AS (PARTITION BY user_id ORDER BY day)
),
streaks AS (
    SELECT user_id, min(day) AS starts, max(day) AS ends, count(*)::INT AS length,
        max(pause) AS pause
    FROM marked
    GROUP BY user_id, streak
)
SELECT user_id, count(*)::INT AS streak_count, max(length) AS longest_streak,
    first(starts ORDER BY length DESC, starts) AS longest_start,
    max(if(ends = last_day, length, 0)) AS current_streak,
    coalesce(max(pause), 0)::INT AS longest_pause
FROM streaks, span
GROUP BY user_id
"""

USER_ACTIVITY_SCD = f"""
WITH {_USER_STATES_CTE},
marked AS (
    SELECT user_id, day, away < 7 AS is_weekly_active, away < 32 AS is_monthly_active,
        day - (row_number() OVER (PARTITION BY user_id, away < 7, away < 32 ORDER BY day))::INT
            AS run
    FROM states
)
SELECT user_id, min(day) AS start_date, max(day) AS end_date, is_weekly_active, is_monthly_active,
    max(day) = (SELECT last_day FROM span) AS is_current
FROM marked
GROUP BY user_id, is_weekly_active, is_monthly_active, run
"""
