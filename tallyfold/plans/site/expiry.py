"""Date lists with a retention window, for when only recent activity matters."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, get

from tallyfold.functions.bits import BITMAP_WIDTH
from tallyfold.functions.dates import ONE_DAY, day_range, union_dates
from tallyfold.operators.datelist import (
    expire_datelist,
    build_datelist_snapshot,
    update_datelist,
)
from tallyfold.plans.site.model import USER_KEY
from tallyfold.sources.hits import EVENT_DAY, read_hits
from tallyfold.sources.spec import TableSpec
from tallyfold.sources.warehouse import Warehouse

USERS_RECENT = TableSpec(
    "users_recent",
    "user_id BIGINT, snapshot_date DATE, dates_active ARRAY<DATE>, last_active_date DATE",
    key=("user_id", "snapshot_date"),
    partition_by=("snapshot_date",),
)


def user_datelist_expiry(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    from_day: date = date(2023, 2, 26),
    to_day: date = date(2023, 2, 28),
    max_day_age: int = BITMAP_WIDTH,
    max_idle_days: int = 60,
) -> DataFrame:
    """Nightly job: load date lists, expiring old dates and inactive users to bound their size.

    Applies expiry to the stored `from_day` snapshot, then builds each day through `to_day` from
    the previous snapshot and that day's events. An expired user who returns starts a new list. The
    default `max_day_age` covers the full bitmap window. A new table is seeded from the full log.
    """
    table = Warehouse(spark, warehouse_dir).table(USERS_RECENT)
    events = read_hits(spark, source_dir)
    if not table.exists():
        datelists = build_datelist_snapshot(events, USER_KEY, EVENT_DAY, end=from_day)
        initial_snapshot = datelists.withColumn(
            "last_active_date", get("dates_active", 0)
        )
        table.write_snapshot(initial_snapshot, [from_day], clustered=True)

    def read_snapshot(day: date) -> DataFrame:
        """Read a snapshot, restoring `last_active_date` to any date list it has expired from."""
        dates = union_dates(col("dates_active"), array("last_active_date"))
        return table.snapshot(day).withColumn("dates_active", dates)

    retention_limits = max_day_age, max_idle_days
    table.write_snapshot(
        expire_datelist(read_snapshot(from_day), *retention_limits), [from_day]
    )
    for day in day_range(from_day + ONE_DAY, to_day):
        snapshot = update_datelist(
            read_snapshot(day - ONE_DAY), events, USER_KEY, EVENT_DAY, day
        )
        table.write_snapshot(expire_datelist(snapshot, *retention_limits), [day])
    return table.read(day_range(from_day, to_day))
