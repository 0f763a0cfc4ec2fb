"""Approximate user counts from stored sketches, for when exact date lists are too expensive."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import trunc

from tallyfold.operators.datelist import filter_events_by_date
from tallyfold.operators.sketches import (
    compute_count_quantiles,
    build_daily_sketches,
    estimate_active_counts,
    estimate_month_overlap,
    find_heavy_hitters,
    build_monthly_sketches,
)
from tallyfold.plans.site.metrics import user_daily_hits
from tallyfold.plans.site.model import USER_KEY
from tallyfold.sources.hits import EVENT_DAY, read_hits
from tallyfold.sources.spec import TableSpec
from tallyfold.sources.warehouse import Warehouse

DAILY_USER_SKETCHES = TableSpec(
    "daily_user_sketches", "activity_date DATE, sketch BINARY", key=("activity_date",)
)

MONTHLY_USER_SKETCHES = TableSpec(
    "monthly_user_sketches", "month_start DATE, sketch BINARY", key=("month_start",)
)


def approx_active_user_counts(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    since: date | None = None,
) -> DataFrame:
    """Upsert daily user sketches and use them to estimate DAU, WAU and MAU.

    If `since` is set, sketches for earlier days are left unchanged.
    """
    table = Warehouse(spark, warehouse_dir).table(DAILY_USER_SKETCHES)
    events = filter_events_by_date(
        read_hits(spark, source_dir), USER_KEY, EVENT_DAY, since
    )
    table.merge(build_daily_sketches(events, "user_id"))
    return estimate_active_counts(table.read())


def approx_month_overlap(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    since: date | None = None,
) -> DataFrame:
    """Upsert monthly user sketches and estimate the user overlap between each pair of months.

    If `since` is set, sketches for earlier months are left unchanged.
    """
    table = Warehouse(spark, warehouse_dir).table(MONTHLY_USER_SKETCHES)
    first_day = None if since is None else since.replace(day=1)
    events = filter_events_by_date(
        read_hits(spark, source_dir), USER_KEY, EVENT_DAY, first_day
    )
    table.merge(build_monthly_sketches(events, "user_id"))
    return estimate_month_overlap(table.read())


def approx_daily_hit_quantiles(
    spark: SparkSession, source_dir: str, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Return monthly quantiles of the hit count per active user-day."""
    month_start = trunc("activity_date", "month")
    user_days = user_daily_hits(spark, source_dir).withColumn(
        "month_start", month_start
    )
    quantiles = compute_count_quantiles(
        user_days, ["month_start"], "hit_count", percentiles
    )
    return quantiles.withColumnRenamed("value_count", "user_days")


def approx_heavy_users(
    spark: SparkSession, source_dir: str, min_share: float = 0.01
) -> DataFrame:
    """Find heavy hitters, such as monitors and crawlers, with at least `min_share` of the hits."""
    return find_heavy_hitters(read_hits(spark, source_dir), "user_id", min_share)
