"""User growth, retention and churn reports. Given a warehouse, only its latest snapshot is read."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import try_divide

from tallyfold.operators.engagement import (
    count_active_users,
    activity_ranges,
    activity_streaks,
    churn_by_activity,
    growth_accounting,
    weekly_retention,
)
from tallyfold.plans.site.datelists import get_current_datelists
from tallyfold.plans.site.model import USER_KEY


def active_user_counts(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return exact DAU, WAU, MAU, cumulative users and stickiness (DAU/MAU) for each day."""
    counts = count_active_users(get_current_datelists(spark, source_dir, warehouse_dir))
    return counts.withColumn("stickiness", try_divide("daily_users", "monthly_users"))


def user_growth_accounting(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Count new, retained, resurrected, churned and stale users for each day."""
    return growth_accounting(get_current_datelists(spark, source_dir, warehouse_dir))


def monthly_churn(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return the month-over-month churn rate, grouped by month and number of active days."""
    return churn_by_activity(get_current_datelists(spark, source_dir, warehouse_dir))


def cohort_retention(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return weekly retention rates for cohorts defined by each user's first active week."""
    return weekly_retention(get_current_datelists(spark, source_dir, warehouse_dir))


def user_activity_streaks(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return each user's longest and current activity streaks and longest gap between streaks."""
    return activity_streaks(
        get_current_datelists(spark, source_dir, warehouse_dir), USER_KEY
    )


def user_activity_scd(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return each user's weekly and monthly active status as SCD Type 2 date ranges."""
    return activity_ranges(
        get_current_datelists(spark, source_dir, warehouse_dir), USER_KEY
    )
