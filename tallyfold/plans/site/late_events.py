"""Profile late-arriving hits and repair the tables that were loaded without them."""

import logging
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    col,
    count,
    count_if,
    datediff,
    greatest,
    lit,
    to_date,
    when,
)

from tallyfold.functions.dates import filter_dates_as_of, day_range
from tallyfold.operators.datelist import (
    daily_active,
    filter_events_by_date,
    reconstruct_datelist_history,
    repair_datelist,
)
from tallyfold.operators.joins import lookup_join
from tallyfold.operators.metric_arrays import (
    aggregate_daily_metrics,
    repair_metric_arrays,
)
from tallyfold.operators.selection import collect_periods
from tallyfold.plans.site.datelists import load_snapshots
from tallyfold.plans.site.metrics import build_hit_arrays, get_hit_array_coverage
from tallyfold.plans.site.model import (
    ARRAY_METRICS,
    FIRST_DAY,
    LAST_DAY,
    SITE_HITS,
    USER_KEY,
    USERS_CUMULATED,
)
from tallyfold.runtime.scratch import checkpoint_to_files
from tallyfold.sources.coverage import Coverage
from tallyfold.sources.hits import EVENT_DAY, read_hits
from tallyfold.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def late_arrival_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count hits and first-seen active users by activity date and arrival delay.

    Shows what a daily load misses, and therefore the lookback window a repair needs.
    """
    user_day_window = Window.partitionBy("user_id", "activity_date")
    return (
        filter_events_by_date(read_hits(spark, source_dir), USER_KEY, EVENT_DAY)
        .groupBy("user_id", "activity_date", days_late().alias("days_late"))
        .count()
        .withColumn(
            "is_first", col("days_late") == F.min("days_late").over(user_day_window)
        )
        .groupBy("activity_date", "days_late")
        .agg(
            F.sum("count").alias("hit_count"),
            count_if("is_first").alias("first_seen_users"),
        )
    )


def late_event_datelist_repair(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    first_day: date = FIRST_DAY,
    last_day: date = LAST_DAY,
) -> DataFrame:
    """Merge late hits into the stored daily snapshots and return the inserted or updated rows.

    Earlier snapshots can be derived from the latest, so only the latest is read and joined.
    Snapshots from the earliest added date onward are then rebuilt from it. A missing table is first
    built from on-time hits, matching what the nightly loads would have produced.
    """
    table = Warehouse(spark, warehouse_dir).table(USERS_CUMULATED)
    events = read_hits(spark, source_dir)
    if any(day > last_day for day in table.partitions()):
        raise ValueError(f"the snapshots after {last_day} would stay unrepaired")
    if not table.exists():
        load_snapshots(table, events.filter(days_late() == 0), first_day, last_day)

    first_day = max(first_day, table.coverage().first or first_day)
    late_events = events.filter(days_late() > 0)
    repaired_snapshot = checkpoint_to_files(
        repair_datelist(
            table.snapshot(last_day),
            late_events,
            USER_KEY,
            EVENT_DAY,
            first_day,
            last_day,
        )
    )
    first_added_date = array_min("added_dates")
    repair_start = repaired_snapshot.agg(F.min(first_added_date)).first()[0]
    if repair_start is not None:
        table.write_snapshot(
            reconstruct_datelist_history(repaired_snapshot, repair_start),
            day_range(repair_start, last_day),
        )

    added_dates = filter_dates_as_of(col("added_dates"), col("snapshot_date"))
    action = when(col("added_dates") == col("dates_active"), "inserted").otherwise(
        "updated"
    )
    return (
        reconstruct_datelist_history(
            repaired_snapshot.filter(first_added_date.isNotNull()), first_added_date
        )
        .select(
            "user_id", "snapshot_date", "dates_active", added_dates.alias("added_dates")
        )
        .withColumn("action", action)
    )


def late_event_metric_repair(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    first_day: date | None = None,
) -> DataFrame:
    """Correct the stored hit arrays for late hits and return the inserted or updated arrays.

    Each user-day with a late hit, from `first_day` onward, is recounted. Its array element is
    overwritten rather than incremented, so the repair is idempotent even after an interruption.
    Days not yet loaded are left to the regular load; an array with only such days is returned as
    deferred. A missing table is first built from on-time hits.
    """
    table = Warehouse(spark, warehouse_dir).table(ARRAY_METRICS)
    events = read_hits(spark, source_dir)
    coverage = get_hit_array_coverage(table)
    if coverage is None:
        last_day = (
            filter_events_by_date(events, USER_KEY, EVENT_DAY)
            .agg(F.max(EVENT_DAY))
            .first()[0]
        )
        coverage = Coverage(last=last_day)
        on_time_arrays = build_hit_arrays(events.filter(days_late() == 0))
        table.write_snapshot(on_time_arrays, covers=coverage, clustered=True)

    recounted_hits = checkpoint_to_files(recount_late_days(events, first_day))
    affected_partitions = {
        (SITE_HITS, day.replace(day=1))
        for day in collect_periods(recounted_hits, EVENT_DAY)
    }
    stored_arrays = table.read(affected_partitions)
    loaded_range = (coverage.first, coverage.last)
    repairs = checkpoint_to_files(
        repair_metric_arrays(
            stored_arrays, recounted_hits, USER_KEY, SITE_HITS, *loaded_range
        )
    )
    table.merge(repairs.filter(col("action") != "deferred"), Coverage(*loaded_range))
    if deferred_hit_count := repairs.agg(F.sum("deferred")).first()[0]:
        log.warning(
            "%d hits belong to days that %s has not loaded",
            deferred_hit_count,
            table.spec.name,
        )
    return repairs.withColumnRenamed("added", "added_hits").drop(
        "metric_name", "deferred"
    )


def recount_late_days(events: DataFrame, first_day: date | None = None) -> DataFrame:
    """Recount all hits for each user-day with a late hit. Other user-days are not aggregated."""
    late_user_days = checkpoint_to_files(
        daily_active(events.filter(days_late() > 0), USER_KEY, EVENT_DAY, first_day)
    )
    candidate_events = events.filter(
        col(EVENT_DAY).isin(collect_periods(late_user_days, EVENT_DAY))
    )
    affected_events = lookup_join(
        candidate_events, late_user_days, [*USER_KEY, EVENT_DAY], "left_semi"
    )
    return aggregate_daily_metrics(
        affected_events, USER_KEY, EVENT_DAY, metrics={SITE_HITS: count("*")}
    )


def days_late() -> Column:
    """Return a hit's arrival delay in calendar days, or 0 if it arrived early."""
    return greatest(datediff(to_date("received_at"), EVENT_DAY), lit(0))
