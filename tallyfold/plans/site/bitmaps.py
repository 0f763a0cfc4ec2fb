"""Jobs that encode user activity as 32-day bitmaps with daily, weekly and monthly active flags."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, count, count_if, date_sub, lag, lit

from tallyfold.functions.bits import BITMAP_WIDTH, bit_text
from tallyfold.functions.dates import ONE_DAY, day_range, month_end
from tallyfold.operators.bitmap import (
    DateWindow,
    add_active_day_counts,
    active_day_totals,
    activity_bitmap,
    build_activity_calendar,
    activity_flags,
    pack_bitmap_blocks,
    update_bitmap,
    recent_activity,
)
from tallyfold.operators.datelist import filter_events_by_date, build_datelist_snapshot
from tallyfold.plans.site.datelists import get_current_datelists, get_or_seed_snapshot
from tallyfold.plans.site.model import FIRST_DAY, REPORT_DAY, USER_KEY, USERS_CUMULATED
from tallyfold.sources.coverage import CoverageGapError
from tallyfold.sources.hits import EVENT_DAY, read_hits
from tallyfold.sources.spec import TableSpec
from tallyfold.sources.warehouse import Warehouse

USER_BITMAPS = TableSpec(
    "user_bitmaps",
    "user_id BIGINT, snapshot_date DATE, total_active_bit BIGINT",
    key=("user_id", "snapshot_date"),
    partition_by=("snapshot_date",),
)

USER_BITMAP_BLOCKS = TableSpec(
    "user_bitmap_blocks",
    "user_id BIGINT, block_number INT, snapshot_date DATE, block_bits BIGINT, active_days INT",
    key=("user_id", "block_number"),
)


def user_activity_report(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    day: date = REPORT_DAY,
    first_day: date = FIRST_DAY,
) -> DataFrame:
    """Report daily, weekly and monthly active users from the stored snapshot for `day`.

    The bitmap covers completed days only, so daily active means active on the day before `day`.
    """
    table = Warehouse(spark, warehouse_dir).table(USERS_CUMULATED)
    return _build_activity_report(
        get_or_seed_snapshot(table, read_hits(spark, source_dir), first_day, day)
    )


def user_activity_window_report(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    day: date = REPORT_DAY,
    window_start: date = date(2023, 1, 1),
    window_end: date = date(2023, 1, 31),
) -> DataFrame:
    """Build the activity report for `day`, counting only active days within a date window.

    Users with no activity in the window get zeros. A new table is seeded from the full event log.
    Raises `CoverageGapError` if the stored date lists start after `window_start`.
    """
    table = Warehouse(spark, warehouse_dir).table(USERS_CUMULATED)
    snapshot = get_or_seed_snapshot(table, read_hits(spark, source_dir), None, day)
    coverage = table.coverage()
    if not coverage.reaches_back_to(window_start):
        raise CoverageGapError(
            f"the date lists start on {coverage.first}, after {window_start}"
        )
    return _build_activity_report(snapshot, (window_start, window_end))


def user_activity_calendar(
    spark: SparkSession,
    source_dir: str,
    day: date = REPORT_DAY,
    first_day: date = FIRST_DAY,
) -> DataFrame:
    """Expand each user's date list over the month of `day`, with each day's age and bit weight."""
    events = read_hits(spark, source_dir)
    snapshot = build_datelist_snapshot(events, USER_KEY, EVENT_DAY, first_day, day)
    month_window = day.replace(day=1), month_end(day)
    return build_activity_calendar(snapshot, month_window).drop(
        "dates_active", "snapshot_date"
    )


def recent_activity_patterns(
    spark: SparkSession,
    source_dir: str,
    day: date = REPORT_DAY,
    first_day: date = FIRST_DAY,
    max_age: int = 10,
) -> DataFrame:
    """Return the distinct activity histories with the bit set by each recent day, oldest first."""
    events = read_hits(spark, source_dir)
    distinct_datelists = (
        build_datelist_snapshot(events, USER_KEY, EVENT_DAY, first_day, day)
        .drop(*USER_KEY)
        .distinct()
    )
    lookback_window = day - (max_age - 1) * ONE_DAY, day
    return recent_activity(
        build_activity_calendar(distinct_datelists, lookback_window), max_age
    )


def activity_bitmap_with_today(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return each user's bitmap, day counts and flags for the 32 days ending on the latest day."""
    datelists = get_current_datelists(spark, source_dir, warehouse_dir)
    bitmaps = activity_bitmap(datelists, offset=0).drop("dates_active")
    return activity_flags(add_active_day_counts(bitmaps, "total_active_bit"))


def long_history_bitmaps(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Store each user's full history as 32-day bitmap blocks, numbered back from the latest day."""
    table = Warehouse(spark, warehouse_dir).table(USER_BITMAP_BLOCKS)
    table.replace(
        pack_bitmap_blocks(
            get_current_datelists(spark, source_dir, warehouse_dir), USER_KEY
        )
    )
    return table.read()


def bitmap_block_churn(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Compute churn between all consecutive 32-day blocks using only the stored bitmaps.

    Of a block's users, `churned_users` are inactive in the next one and `lost_users` never return.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    table = warehouse.table(USER_BITMAP_BLOCKS)
    if not table.exists():
        long_history_bitmaps(spark, source_dir, warehouse.path)
    block = col("block_number")
    next_active_block = col("next_seen")
    return (
        table.read()
        .withColumn(
            "next_seen", lag(block).over(Window.partitionBy(*USER_KEY).orderBy(block))
        )
        .filter(block > 0)
        .groupBy(
            block,
            date_sub("snapshot_date", block * BITMAP_WIDTH + 1).alias("block_end"),
        )
        .agg(
            count("*").alias("user_count"),
            count_if(~next_active_block.eqNullSafe(block - 1)).alias("churned_users"),
            count_if(next_active_block.isNull()).alias("lost_users"),
        )
        .withColumn("churn_rate", col("churned_users") / col("user_count"))
    )


def bitmap_daily_roll(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    from_day: date = REPORT_DAY,
    to_day: date = date(2023, 1, 23),
) -> DataFrame:
    """Update the stored bitmaps incrementally, processing one day of events at a time.

    Each daily partition is derived from the previous one, so a rerun never shifts a bitmap twice.
    A new table is first seeded as of `from_day` from the full event log.
    """
    table = Warehouse(spark, warehouse_dir).table(USER_BITMAPS)
    events = read_hits(spark, source_dir)
    if not table.exists():
        seed_datelists = build_datelist_snapshot(
            events, USER_KEY, EVENT_DAY, end=from_day - ONE_DAY
        )
        bitmaps = activity_bitmap(
            seed_datelists.withColumn("snapshot_date", lit(from_day))
        )
        table.write_snapshot(bitmaps, [from_day])
    for day in day_range(from_day + ONE_DAY, to_day):
        previous_day = day - ONE_DAY
        daily_events = filter_events_by_date(
            events, USER_KEY, EVENT_DAY, previous_day, previous_day
        )
        bitmaps = update_bitmap(table.snapshot(previous_day), daily_events, USER_KEY)
        table.write_snapshot(bitmaps.withColumn("snapshot_date", lit(day)), [day])
    return activity_flags(table.snapshot(to_day))


def _build_activity_report(
    snapshot: DataFrame, window: DateWindow | None = None
) -> DataFrame:
    return (
        snapshot.transform(active_day_totals, window)
        .transform(activity_bitmap, window)
        .withColumn("bit_text", bit_text(col("total_active_bit")))
        .transform(activity_flags)
        .drop("dates_active", "snapshot_date")
    )
