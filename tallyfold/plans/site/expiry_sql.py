"""Expected results of date list expiry as DuckDB SQL, applying expiry once per snapshot."""

from tallyfold.plans.site.model_sql import ACTIVITY_CTE

USER_DATELIST_EXPIRY = f"""
WITH {ACTIVITY_CTE}
SELECT user_id, snapshot_date,
    coalesce(list(day ORDER BY day DESC) FILTER (snapshot_date - day <= 32), []) AS dates_active,
    max(day) AS last_active_date
FROM user_days JOIN (SELECT DATE '2023-02-26' + n::INT AS snapshot_date FROM range(3) r(n))
    ON snapshot_date - day BETWEEN 0 AND 60
GROUP BY user_id, snapshot_date
"""
