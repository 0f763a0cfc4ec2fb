"""Expected daily row counts of the hit log as DuckDB SQL."""

EVENT_LOG_BY_DAY = """
SELECT event_time::DATE AS activity_date, count(*) AS row_count FROM site_events GROUP BY ALL
"""
