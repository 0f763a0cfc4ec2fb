"""Table specs for the web hit data model, and the default load dates for the site jobs."""

from datetime import date

from tallyfold.sources.spec import TableSpec

USER_KEY = ("user_id",)
EVENT_TIME = "event_time"
SITE_HITS = "site_hits"

FIRST_DAY = date(2023, 1, 2)
LAST_DAY = date(2023, 1, 31)
REPORT_DAY = date(2023, 1, 20)

USERS_CUMULATED = TableSpec(
    "users_cumulated",
    "user_id BIGINT, dates_active ARRAY<DATE>, snapshot_date DATE",
    key=("user_id", "snapshot_date"),
    partition_by=("snapshot_date",),
)

ARRAY_METRICS = TableSpec(
    "array_metrics",
    "user_id BIGINT, month_start DATE, metric_name STRING, metrics_array ARRAY<INT>",
    key=("user_id", "month_start", "metric_name"),
    partition_by=("metric_name", "month_start"),
)
