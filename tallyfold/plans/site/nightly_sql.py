"""DuckDB reference query that reproduces the nightly run's output with a full rebuild."""

WAREHOUSE_NIGHTLY_RUN = """
WITH seen AS (
    SELECT user_id, event_time::DATE AS day, count(*) AS hits
    FROM site_events
    WHERE user_id IS NOT NULL AND received_at::DATE <= DATE '2023-02-02'
        AND day BETWEEN DATE '2023-01-02' AND DATE '2023-02-02'
    GROUP BY ALL
),
snapshots AS (SELECT DATE '2023-01-02' + n::INT AS snapshot_date FROM range(32) r(n))
SELECT user_id, snapshot_date,
    list(day ORDER BY day DESC) FILTER (day <= snapshot_date) AS dates_active,
    sum(if(day = snapshot_date, hits, 0)) FILTER (month(day) = month(snapshot_date))::INT
        AS hit_count
FROM seen, snapshots
GROUP BY user_id, snapshot_date
HAVING min(day) <= snapshot_date
"""
