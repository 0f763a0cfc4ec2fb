"""Apply user erasure requests to the stored activity tables."""

import logging
from datetime import date, timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    bit_count,
    col,
    count,
    count_distinct,
    lit,
    size,
)

from tallyfold.operators.bitmap import pack_bitmap_blocks
from tallyfold.operators.datelist import build_datelist_snapshot
from tallyfold.operators.metric_arrays import trim_metric_arrays
from tallyfold.plans.site.bitmaps import USER_BITMAP_BLOCKS, USER_BITMAPS
from tallyfold.plans.site.datelists import load_snapshots
from tallyfold.plans.site.expiry import USERS_RECENT
from tallyfold.plans.site.metrics import build_hit_arrays
from tallyfold.plans.site.model import (
    ARRAY_METRICS,
    FIRST_DAY,
    LAST_DAY,
    USER_KEY,
    USERS_CUMULATED,
)
from tallyfold.plans.site.wide_ids import (
    WIDE_ARRAY_METRICS,
    WIDE_USER_BITMAPS,
    WIDE_USERS_CUMULATED,
)
from tallyfold.runtime.scratch import Interim, checkpoint_to_files
from tallyfold.sources.buckets import BucketedTable
from tallyfold.sources.hits import EVENT_DAY, read_hits
from tallyfold.sources.raw import ERASURE_REQUESTS
from tallyfold.sources.warehouse import Table, Warehouse

log = logging.getLogger(__name__)

_ADDITIONAL_TABLES = (
    USER_BITMAPS,
    USERS_RECENT,
    WIDE_USERS_CUMULATED,
    WIDE_USER_BITMAPS,
    WIDE_ARRAY_METRICS,
)


def user_erasure(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    requested_by: date = date(2023, 2, 28),
) -> DataFrame:
    """Apply erasure requests dated up to `requested_by` to the date lists, bitmaps and arrays.

    Returns removed and retained counts per table and period. Each table is updated atomically, so
    an interrupted run loses no other users' rows and a rerun completes the erasure. The three main
    tables are built first if missing. Source data, `typed_events` and streaming tables are not
    modified, so a rebuild or a new hit reintroduces a user until the job runs again.

    Superseded files written by this run are deleted. Those from earlier runs still contain the
    erased users: the job logs their directories, which you must delete to complete the erasure.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    tables = _prepare_main_tables(warehouse, read_hits(spark, source_dir))
    additional_tables = filter(Table.exists, map(warehouse.table, _ADDITIONAL_TABLES))
    for table in (
        *additional_tables,
        *BucketedTable.stored(warehouse, USERS_CUMULATED, USER_KEY),
    ):
        tables[table.folder.path.rpartition("/")[2]] = table

    requests = ERASURE_REQUESTS.read(spark, source_dir)
    due_requests = requests.filter(col("requested_on") <= lit(requested_by))
    with Interim(spark) as interim:
        users = interim.hold(due_requests.select(*USER_KEY).dropna().distinct())
        reports = [
            _erase_users(table, users).select(lit(name).alias("table_name"), "*")
            for name, table in tables.items()
        ]
    return reduce(DataFrame.union, reports)


def _prepare_main_tables(warehouse: Warehouse, events: DataFrame) -> dict[str, Table]:
    specs = USERS_CUMULATED, USER_BITMAP_BLOCKS, ARRAY_METRICS
    datelist_table, bitmap_table, metrics_table = map(warehouse.table, specs)
    if not datelist_table.exists():
        load_snapshots(datelist_table, events, FIRST_DAY, LAST_DAY)
    if not bitmap_table.exists():
        datelists = build_datelist_snapshot(events, USER_KEY, EVENT_DAY)
        bitmap_table.replace(pack_bitmap_blocks(datelists, USER_KEY), clustered=True)
    if not metrics_table.exists():
        metrics_table.replace(
            trim_metric_arrays(build_hit_arrays(events)), clustered=True
        )
    return {
        "users_cumulated": datelist_table,
        "activity_bitmaps": bitmap_table,
        "array_metrics": metrics_table,
    }


def _erase_users(table: Table, users: DataFrame) -> DataFrame:
    """Rewrite affected partitions without `users`; count removed and retained data per period."""
    users = users.select(col("user_id").cast(table.spec.struct["user_id"].dataType))
    period, active_days = _get_period_and_active_days(table)
    rows_to_delete = table.read().join(users, list(USER_KEY), "left_semi")
    removed_counts = checkpoint_to_files(
        rows_to_delete.groupBy(period).agg(
            count_distinct(*USER_KEY).alias("removed_users"),
            count("*").alias("removed_rows"),
            F.sum(active_days).alias("removed_days"),
        )
    )
    affected_partitions = [
        tuple(row)
        for row in rows_to_delete.select(*table.spec.partition_by).distinct().collect()
    ]
    if affected_partitions:
        retained_rows = table.read(affected_partitions).join(
            users, list(USER_KEY), "left_anti"
        )
        is_bucketed = isinstance(table, BucketedTable)
        table.write_snapshot(
            table.align(retained_rows) if is_bucketed else retained_rows,
            affected_partitions,
        )
    table.discard_own_leftovers()
    for folder in table.unreferenced(min_age=timedelta(0)):
        log.warning("delete %s, which may still hold erased users", folder)

    retained_counts = (
        table.read()
        .groupBy(period)
        .agg(count("*").alias("kept_rows"), F.sum(active_days).alias("kept_days"))
    )
    count_columns = (
        "removed_users",
        "removed_rows",
        "kept_rows",
        "removed_days",
        "kept_days",
    )
    return (
        removed_counts.join(retained_counts, "period_date", "full")
        .select("period_date", *count_columns)
        .fillna(0)
    )


def _get_period_and_active_days(table: Table) -> tuple[Column, Column]:
    """Return column expressions for a row's period and its number of active days."""
    columns = table.spec.struct.names
    active_days_by_column = {
        "dates_active": size("dates_active"),
        "block_bits": bit_count("block_bits"),
        "total_active_bit": bit_count("total_active_bit"),
        "metrics_array": size(array_remove("metrics_array", 0)),
    }
    (active_days,) = (
        expr for name, expr in active_days_by_column.items() if name in columns
    )
    period_column = "month_start" if "month_start" in columns else "snapshot_date"
    return col(period_column).alias("period_date"), active_days
