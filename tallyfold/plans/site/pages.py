"""Activity jobs keyed by page instead of user, to track which content still gets traffic.

A page is identified by its lowercased host and its URL. Anonymous hits are included.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from tallyfold.functions.dates import ONE_DAY
from tallyfold.functions.text import ascii_lower
from tallyfold.operators.bitmap import (
    active_day_totals,
    activity_bitmap,
    build_activity_calendar,
    activity_flags,
    recent_activity,
)
from tallyfold.operators.datelist import (
    daily_active,
    backfill_datelist,
    build_datelist_snapshot,
    update_datelist,
)
from tallyfold.operators.metric_arrays import (
    aggregate_daily_metrics,
    backfill_metric_arrays,
    update_metric_arrays,
    sum_metric_arrays,
)
from tallyfold.operators.profiling import array_length_histogram, first_last_seen
from tallyfold.plans.site.model import EVENT_TIME, FIRST_DAY, LAST_DAY, REPORT_DAY
from tallyfold.runtime.scratch import checkpoint_to_files
from tallyfold.sources.hits import EVENT_DAY, read_hits

PAGE_KEY = ("host", "url")
PAGE_HITS = "page_hits"


def page_first_last_seen(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each page's first and last request time. Null hosts and URLs also form groups."""
    return first_last_seen(_read_page_events(spark, source_dir), PAGE_KEY, EVENT_TIME)


def page_active_days(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return one row per page and active day."""
    return daily_active(_read_page_events(spark, source_dir), PAGE_KEY, EVENT_DAY)


def page_datelist_backfill(
    spark: SparkSession,
    source_dir: str,
    first_day: date = FIRST_DAY,
    last_day: date = LAST_DAY,
) -> DataFrame:
    """Build each page's date list snapshot for every day in a date range."""
    return backfill_datelist(
        _read_page_events(spark, source_dir), PAGE_KEY, EVENT_DAY, first_day, last_day
    )


def page_datelist_step(
    spark: SparkSession, source_dir: str, day: date = REPORT_DAY
) -> DataFrame:
    """Build each page's date list for `day` incrementally from the previous day's snapshot."""
    events = _read_page_events(spark, source_dir)
    previous_snapshot = build_datelist_snapshot(
        events, PAGE_KEY, EVENT_DAY, end=day - ONE_DAY
    )
    return update_datelist(previous_snapshot, events, PAGE_KEY, EVENT_DAY, day)


def page_bitmaps(
    spark: SparkSession, source_dir: str, day: date = REPORT_DAY
) -> DataFrame:
    """Build each known page's activity bitmap for the 32 days before `day`."""
    return activity_bitmap(_build_page_snapshot(spark, source_dir, day)).drop(
        "dates_active"
    )


def page_activity_flags(
    spark: SparkSession, source_dir: str, day: date = REPORT_DAY
) -> DataFrame:
    """Flag whether each page was requested in the day, week and month before `day`."""
    return activity_flags(page_bitmaps(spark, source_dir, day))


def page_month_totals(
    spark: SparkSession, source_dir: str, day: date = REPORT_DAY
) -> DataFrame:
    """Count each known page's month-to-date active days and sum their ages in days."""
    month_to_date = (day.replace(day=1), day)
    totals = active_day_totals(
        _build_page_snapshot(spark, source_dir, day), month_to_date
    )
    return totals.drop("dates_active")


def page_recent_patterns(
    spark: SparkSession, source_dir: str, day: date = REPORT_DAY
) -> DataFrame:
    """Return the distinct page activity patterns over the last two weeks, oldest bit first."""
    date_range = (day - 13 * ONE_DAY, day)
    snapshot = build_datelist_snapshot(
        _read_page_events(spark, source_dir), PAGE_KEY, EVENT_DAY, *date_range
    )
    return recent_activity(
        build_activity_calendar(snapshot.drop(*PAGE_KEY).distinct(), date_range)
    )


def page_activity_histogram(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count pages by host and number of active days."""
    return array_length_histogram(
        _build_page_snapshot(spark, source_dir, None), "dates_active", ["host"]
    )


def page_daily_hits(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count hits per page and day."""
    events = _read_page_events(spark, source_dir)
    return aggregate_daily_metrics(
        events, PAGE_KEY, EVENT_DAY, metrics={PAGE_HITS: count("*")}
    )


def page_array_step(
    spark: SparkSession, source_dir: str, day: date = REPORT_DAY
) -> DataFrame:
    """Build each page's monthly hit arrays by upserting `day` into the previous day's arrays."""
    daily_hits = page_daily_hits(spark, source_dir)
    previous_arrays = backfill_metric_arrays(
        daily_hits, PAGE_KEY, [PAGE_HITS], end=day - ONE_DAY
    )
    return update_metric_arrays(
        checkpoint_to_files(previous_arrays), daily_hits, PAGE_KEY, PAGE_HITS, day
    )


def host_hit_arrays(spark: SparkSession, source_dir: str) -> DataFrame:
    """Roll up page-level arrays into one array of daily hits per host and month."""
    arrays = backfill_metric_arrays(
        page_daily_hits(spark, source_dir), PAGE_KEY, [PAGE_HITS]
    )
    return sum_metric_arrays(arrays, ["host", "month_start"])


def _read_page_events(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_hits(spark, source_dir).withColumn("host", ascii_lower(col("host")))


def _build_page_snapshot(
    spark: SparkSession, source_dir: str, day: date | None
) -> DataFrame:
    return build_datelist_snapshot(
        _read_page_events(spark, source_dir), PAGE_KEY, EVENT_DAY, end=day
    )
