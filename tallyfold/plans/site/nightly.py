"""Nightly incremental load that keeps a persistent warehouse up to date."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    col,
    count,
    dayofmonth,
    get,
    lit,
    to_date,
    trunc,
)

from tallyfold.functions.dates import ONE_DAY, day_range, month_range
from tallyfold.operators.datelist import (
    filter_events_by_date,
    reconstruct_datelist_history,
    repair_datelist,
)
from tallyfold.operators.metric_arrays import (
    aggregate_daily_metrics,
    backfill_metric_arrays,
    explode_metric_arrays,
)
from tallyfold.operators.selection import collect_periods
from tallyfold.plans.site.metrics import get_hit_array_coverage
from tallyfold.plans.site.model import (
    ARRAY_METRICS,
    FIRST_DAY,
    SITE_HITS,
    USER_KEY,
    USERS_CUMULATED,
)
from tallyfold.runtime.scratch import Interim
from tallyfold.sources.coverage import Coverage, CoverageGapError
from tallyfold.sources.hits import EVENT_DAY, read_hits
from tallyfold.sources.warehouse import Table, Warehouse

NIGHT = date(2023, 2, 2)


def warehouse_nightly_run(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    night: date = NIGHT,
    first_day: date = FIRST_DAY,
) -> DataFrame:
    """Update date lists and hit arrays through `night`, handling missed runs and late arrivals.

    Both tables then match a full rebuild from the hits received by `night`. Each table commits its
    event-date and delivery-date watermarks with its rows and only processes hits beyond them, so
    reruns are idempotent, even after a failure between the two writes. New tables start on
    `first_day`. Returns every snapshot row with its `hit_count` (null if the month has no array).
    """
    warehouse = Warehouse(spark, warehouse_dir)
    datelist_table = warehouse.table(USERS_CUMULATED)
    array_table = warehouse.table(ARRAY_METRICS)
    empty_coverage = Coverage(first_day, first_day - ONE_DAY, first_day - ONE_DAY)
    steps = (
        (
            datelist_table,
            _get_datelist_coverage(datelist_table) or empty_coverage,
            _update_datelists,
        ),
        (
            array_table,
            get_hit_array_coverage(array_table) or empty_coverage,
            _advance_arrays,
        ),
    )
    for table, covers, _ in steps:
        if night < covers.last:
            raise CoverageGapError(
                f"{table.spec.name} already reaches {covers.last}, beyond {night}"
            )

    received_hits = read_hits(spark, source_dir).filter(
        to_date("received_at") <= lit(night)
    )
    for table, covers, update_table in steps:
        if not table.exists():
            table.create()
        if (covers.last, covers.delivered) != (night, night):
            hits_in_range = filter_events_by_date(
                received_hits, USER_KEY, EVENT_DAY, covers.first, night
            )
            update_table(
                table, hits_in_range.filter(_may_be_unprocessed(covers)), covers, night
            )

    hit_arrays = array_table.read().filter(col("metric_name") == SITE_HITS)
    hit_count = get("metrics_array", dayofmonth("snapshot_date") - 1)
    return (
        datelist_table.read()
        .withColumn("month_start", trunc("snapshot_date", "month"))
        .join(hit_arrays, [*USER_KEY, "month_start"], "left")
        .select(
            *USER_KEY, "snapshot_date", "dates_active", hit_count.alias("hit_count")
        )
    )


def _get_datelist_coverage(table: Table) -> Coverage | None:
    snapshot_dates = table.partitions()
    covers = table.coverage()
    return (
        Coverage(covers.first, snapshot_dates[-1], covers.delivered)
        if snapshot_dates
        else None
    )


def _may_be_unprocessed(covers: Coverage) -> Column:
    """Return a filter for possibly unprocessed hits. Without a delivery watermark, all match."""
    if covers.delivered is None:
        return lit(True)
    is_new_arrival = to_date("received_at") > lit(covers.delivered)
    return is_new_arrival | (col(EVENT_DAY) > lit(covers.last))


def _update_datelists(
    table: Table, hits: DataFrame, covers: Coverage, night: date
) -> None:
    """Merge hits into the latest snapshot, then derive all new or changed snapshots from it."""
    with Interim(table.spark) as interim:
        previous_snapshot = table.read([covers.last])
        latest_snapshot = interim.hold(
            repair_datelist(
                previous_snapshot, hits, USER_KEY, EVENT_DAY, covers.first, night
            )
        )
        earliest_added_date = latest_snapshot.agg(
            F.min(array_min("added_dates"))
        ).first()[0]
        rebuild_start = min(earliest_added_date or date.max, covers.last + ONE_DAY)
        table.write_snapshot(
            reconstruct_datelist_history(
                latest_snapshot.repartition(*USER_KEY), rebuild_start
            ),
            day_range(rebuild_start, night),
            Coverage(covers.first, delivered=night),
            clustered=True,
        )


def _advance_arrays(
    table: Table, hits: DataFrame, covers: Coverage, night: date
) -> None:
    """Overwrite the month partitions that have new hits or new days."""
    with Interim(table.spark) as interim:
        daily_hits = interim.hold(
            aggregate_daily_metrics(
                hits, USER_KEY, EVENT_DAY, metrics={SITE_HITS: count("*")}
            )
        )
        affected_months = {
            day.replace(day=1) for day in collect_periods(daily_hits, EVENT_DAY)
        }
        affected_months.update(month_range(covers.last + ONE_DAY, night))
        partitions = [(SITE_HITS, month) for month in affected_months]
        stored_hits = explode_metric_arrays(table.read(partitions)).filter(
            "metric_value != 0"
        )
        daily_hits = daily_hits.union(
            stored_hits.select(*USER_KEY, "adjusted_date", "metric_value")
        )
        if covers.delivered is None:
            # Without a delivery watermark, all days still in the log are recounted, so take the
            # max rather than the sum to avoid double-counting.
            daily_hits = daily_hits.groupBy(*USER_KEY, EVENT_DAY).agg(
                F.max(SITE_HITS).alias(SITE_HITS)
            )
        arrays = backfill_metric_arrays(daily_hits, USER_KEY, [SITE_HITS], end=night)
        new_coverage = Coverage(covers.first, night, delivered=night)
        table.write_snapshot(arrays, partitions, new_coverage, clustered=True)
