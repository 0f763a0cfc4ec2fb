"""Expected results of the drift audit on newly built tables, as DuckDB SQL."""

from tallyfold.plans.site.model_sql import ACTIVITY_CTE

ACTIVITY_DRIFT_AUDIT = f"""
WITH {ACTIVITY_CTE}
SELECT day AS activity_date, count(*) AS logged_users, count(*) AS listed_users,
    count(*) AS slotted_users, 0::BIGINT AS wrong_lists, 0::BIGINT AS wrong_slots
FROM user_days WHERE day BETWEEN DATE '2023-01-02' AND DATE '2023-01-31'
GROUP BY day
"""
