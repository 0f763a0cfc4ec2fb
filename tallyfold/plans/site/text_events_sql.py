"""DuckDB reference query for the text event load."""

TEXT_EVENT_LOAD = r"""
WITH trimmed AS (
    SELECT line_id, trim(user_id, ' ') AS id, trim(event_time, ' ') AS moment, host, url
    FROM text_events
),
typed AS (
    SELECT *,
        CASE WHEN regexp_full_match(id, '-?[0-9]{1,38}')
            THEN TRY_CAST(id AS DECIMAL(38, 0)) END AS user_id,
        CASE WHEN regexp_full_match(moment, '\d{4}-\d\d-\d\d([ T]\d\d:\d\d:\d\d(\.\d{1,6})?)?')
            AND moment[1:4] > '0000' AND moment[12:13] < '24'
            AND moment[15:16] < '60' AND moment[18:19] < '60'
            THEN TRY_CAST(moment AS TIMESTAMP) END AS event_time
    FROM trimmed
)
SELECT line_id, user_id, event_time, host, url,
    CASE WHEN event_time IS NULL THEN 'bad_time'
        WHEN user_id IS NULL AND id <> '' THEN 'bad_user'
        ELSE 'loaded' END AS status
FROM typed
"""
