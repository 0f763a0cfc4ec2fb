"""Jobs that build and report on `array_metrics`, the monthly arrays of daily hits per user."""

from collections.abc import Sequence
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array_max,
    array_position,
    col,
    count,
    count_distinct,
    count_if,
    date_add,
    desc,
    lag,
    lit,
    when,
)

from tallyfold.functions.arrays import total
from tallyfold.functions.dates import ONE_DAY, day_range, month_end, month_range
from tallyfold.operators.datelist import filter_events_by_date
from tallyfold.operators.joins import lookup_period_aggregate
from tallyfold.operators.metric_arrays import (
    aggregate_daily_metrics,
    get_latest_nonzero_day,
    backfill_metric_arrays,
    update_metric_arrays,
    explode_metric_arrays,
    trim_metric_arrays,
    rolling_metric_arrays,
    sum_metric_arrays,
)
from tallyfold.operators.profiling import array_length_histogram
from tallyfold.operators.selection import top_n_per_group
from tallyfold.plans.site.model import (
    ARRAY_METRICS,
    FIRST_DAY,
    LAST_DAY,
    SITE_HITS,
    USER_KEY,
)
from tallyfold.sources.coverage import Coverage, CoverageGapError
from tallyfold.sources.hits import EVENT_DAY, read_hits
from tallyfold.sources.warehouse import Table, Warehouse


def user_daily_hits(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count hits per user and active day."""
    return aggregate_daily_metrics(read_hits(spark, source_dir), USER_KEY, EVENT_DAY)


def hit_array_backfill(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    first_day: date = FIRST_DAY,
    last_day: date = LAST_DAY,
) -> DataFrame:
    """Backfill one array of daily hits per user and month from the events in a date range.

    Each month partition in the range is fully overwritten, so its days before `first_day` become 0.
    Raises `CoverageGapError` if this would erase loaded days or leave a gap in coverage.
    """
    table = Warehouse(spark, warehouse_dir).table(ARRAY_METRICS)
    coverage = _get_coverage_after_rebuild(
        get_hit_array_coverage(table), first_day, last_day
    )
    partitions = [(SITE_HITS, month) for month in month_range(first_day, last_day)]
    arrays = build_hit_arrays(read_hits(spark, source_dir), first_day, last_day)
    table.write_snapshot(arrays, partitions, coverage, clustered=True)
    return table.read(partitions)


def hit_array_daily_upsert(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    days: Sequence[date] = (LAST_DAY, LAST_DAY, LAST_DAY + ONE_DAY),
) -> DataFrame:
    """Nightly job: upsert the hits for each of `days` into the stored arrays and return the table.

    Each upsert reads only that day's events and month partition. Upserts are idempotent, so
    retrying a day does not shift or double-count a slot. Missed days are loaded first, and a new
    table is first backfilled with all earlier days.
    """
    table = Warehouse(spark, warehouse_dir).table(ARRAY_METRICS)
    events = read_hits(spark, source_dir)
    seed_hit_arrays(table, events, None, min(days) - ONE_DAY)
    for day in days:
        upsert_hits(table, events, day)
    return table.read()


def multi_metric_arrays(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    metrics: Sequence[str] = (SITE_HITS, "distinct_urls", "referred_hits"),
) -> DataFrame:
    """Write full-month arrays for several metrics in one pass, leaving other metrics unchanged."""
    metric_exprs = {
        SITE_HITS: count("*"),
        "distinct_urls": count_distinct("url"),
        "referred_hits": count_if(col("referrer") != ""),
    }
    selected_metrics = {name: metric_exprs[name] for name in metrics}
    daily_metrics = aggregate_daily_metrics(
        read_hits(spark, source_dir), USER_KEY, EVENT_DAY, metrics=selected_metrics
    )
    table = Warehouse(spark, warehouse_dir).table(ARRAY_METRICS)
    arrays = backfill_metric_arrays(daily_metrics, USER_KEY, list(selected_metrics))
    table.write_snapshot(
        arrays,
        covers=Coverage() if SITE_HITS in selected_metrics else None,
        clustered=True,
    )
    return table.read()


def metric_daily_totals(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Compute site-wide daily hits by summing the stored arrays element-wise and exploding them."""
    arrays = get_or_load_hit_arrays(spark, source_dir, warehouse_dir)
    summed_arrays = sum_metric_arrays(arrays, ["metric_name", "month_start"])
    daily_totals = explode_metric_arrays(summed_arrays, "summed_array")
    return daily_totals.withColumnRenamed("metric_value", "total_hits")


def metric_array_length_histogram(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Count the stored arrays by month and length. A month of equal-length arrays has one row."""
    arrays = get_or_load_hit_arrays(spark, source_dir, warehouse_dir)
    return array_length_histogram(arrays, "metrics_array", ["month_start"])


def metric_array_slot_sums(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    slots: Sequence[int] = (1, 2, 3),
) -> DataFrame:
    """Sum the given array slots across all users, to compare the first days of each month."""
    arrays = get_or_load_hit_arrays(spark, source_dir, warehouse_dir)
    return sum_metric_arrays(arrays, ["metric_name", "month_start"], slots)


def hit_array_days(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Explode the stored arrays into one row per user and day, including days with zero hits."""
    return explode_metric_arrays(
        get_or_load_hit_arrays(spark, source_dir, warehouse_dir)
    )


def metric_rolling_week(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Compute each user's rolling seven-day and month-to-date hits from the monthly arrays."""
    arrays = _get_current_hit_arrays(spark, source_dir, warehouse_dir)
    return rolling_metric_arrays(arrays, USER_KEY, span=7).drop(
        "metric_name", "metrics_array"
    )


def heaviest_users_by_month(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    top: int = 100,
) -> DataFrame:
    """Return each month's `top` users by hits, with hit share, peak day and prior-month hits."""
    hits = col("metrics_array")
    peak_offset = (array_position(hits, array_max(hits)) - 1).cast("int")
    user_window = Window.partitionBy("user_id").orderBy("month_start")
    has_previous_month = lag("month_start").over(user_window) == add_months(
        "month_start", -1
    )

    user_months = _get_current_hit_arrays(spark, source_dir, warehouse_dir).select(
        "user_id",
        "month_start",
        total(hits).alias("total_hits"),
        date_add("month_start", peak_offset).alias("peak_date"),
    )
    monthly_total = lookup_period_aggregate(
        user_months, "month_start", F.sum("total_hits")
    )
    previous_hits = when(
        has_previous_month, lag("total_hits").over(user_window)
    ).otherwise(0)
    with_previous_hits = user_months.withColumn("previous_hits", previous_hits)
    rank_order = [desc("total_hits"), "user_id"]
    return top_n_per_group(
        with_previous_hits, ["month_start"], rank_order, top, "user_rank"
    ).select(
        "month_start",
        "user_rank",
        "user_id",
        "total_hits",
        (col("total_hits") / monthly_total).alias("hit_share"),
        "peak_date",
        "previous_hits",
    )


def build_hit_arrays(
    events: DataFrame, start: date | None = None, end: date | None = None
) -> DataFrame:
    """Build monthly hit arrays from a batch or stream of dated events, without deduplicating."""
    hits = filter_events_by_date(events, USER_KEY, EVENT_DAY).withColumn(
        SITE_HITS, lit(1)
    )
    return backfill_metric_arrays(hits, USER_KEY, [SITE_HITS], start, end)


def get_hit_array_coverage(table: Table) -> Coverage | None:
    """Return the date range covered by the table's hit arrays, or None if there are none.

    For a table built from the full event log, coverage ends on the latest day with a hit.
    """
    coverage = table.coverage()
    if coverage.last is None and table.exists():
        arrays = table.read().filter(col("metric_name") == SITE_HITS)
        coverage = replace(coverage, last=get_latest_nonzero_day(arrays).first()[0])
    return None if coverage.last is None else coverage


def seed_hit_arrays(
    table: Table, events: DataFrame, first_day: date | None, last_day: date
) -> None:
    """Backfill `first_day` through `last_day` if the table has no hit arrays yet."""
    if get_hit_array_coverage(table) is None:
        arrays = build_hit_arrays(events, first_day, last_day)
        table.write_snapshot(
            arrays, covers=Coverage(first_day, last_day), clustered=True
        )


def upsert_hits(table: Table, events: DataFrame, day: date) -> None:
    """Upsert the hits for `day` into a seeded table, first backfilling any gap in coverage."""
    coverage = get_hit_array_coverage(table)
    later_days = day_range(coverage.last + ONE_DAY, day)
    earlier_days = (
        [] if coverage.first is None else day_range(day, coverage.first - ONE_DAY)[::-1]
    )
    for load_day in later_days or earlier_days or [day]:
        partitions = [(SITE_HITS, load_day.replace(day=1))]
        hits = aggregate_daily_metrics(
            events, USER_KEY, EVENT_DAY, load_day, load_day, {SITE_HITS: count("*")}
        )
        arrays = update_metric_arrays(
            table.read(partitions), hits, USER_KEY, SITE_HITS, load_day
        )
        new_coverage = Coverage(
            coverage.first and min(coverage.first, load_day),
            max(coverage.last, load_day),
        )
        table.write_snapshot(arrays, partitions, new_coverage)


def get_or_load_hit_arrays(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None
) -> DataFrame:
    """Return the stored hit arrays, backfilling through the latest day with a hit if missing."""
    table = Warehouse(spark, warehouse_dir).table(ARRAY_METRICS)
    if table.coverage().last is None and SITE_HITS not in dict(table.partitions()):
        arrays = trim_metric_arrays(build_hit_arrays(read_hits(spark, source_dir)))
        table.write_snapshot(arrays, clustered=True)
    return table.read().filter(col("metric_name") == SITE_HITS)


def _get_current_hit_arrays(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None
) -> DataFrame:
    """Read hit arrays from the warehouse if one is given, otherwise compute full-month arrays."""
    if warehouse_dir is None:
        return build_hit_arrays(read_hits(spark, source_dir))
    return get_or_load_hit_arrays(spark, source_dir, warehouse_dir)


def _get_coverage_after_rebuild(
    coverage: Coverage | None, first_day: date, last_day: date
) -> Coverage:
    """Return the coverage after rebuilding a date range's months from only the days in range."""
    if coverage is None:
        return Coverage(first_day, last_day)
    coverage_start = coverage.first or date.min
    overwritten_days = day_range(
        max(coverage_start, first_day.replace(day=1)),
        min(coverage.last, month_end(last_day)),
    )
    would_lose_data = any(not first_day <= day <= last_day for day in overwritten_days)
    if (
        would_lose_data
        or first_day > coverage.last + ONE_DAY
        or last_day + ONE_DAY < coverage_start
    ):
        raise CoverageGapError(
            f"rebuilding {first_day} to {last_day} would erase or skip days; "
            f"the arrays cover {coverage.first or 'everything'} to {coverage.last}"
        )
    return Coverage(
        coverage.first and min(coverage.first, first_day), max(coverage.last, last_day)
    )
