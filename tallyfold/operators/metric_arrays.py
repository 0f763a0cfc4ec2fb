"""Reduced fact tables: one row per entity, month and metric, with an array of daily values.

The columns are the entity keys, `month_start`, `metric_name` and `metrics_array`. Slot n (1-based)
holds the value for day n, or 0. All arrays for a month end on the last loaded day.
"""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    array_append,
    array_compact,
    array_max,
    array_repeat,
    array_size,
    coalesce,
    col,
    collect_list,
    count,
    date_add,
    datediff,
    dayofmonth,
    get,
    greatest,
    inline,
    lag,
    least,
    lit,
    map_from_entries,
    posexplode,
    posexplode_outer,
    size,
    sort_array,
    struct,
    transform,
    trunc,
    try_element_at,
    when,
)

from tallyfold.functions.arrays import (
    MAX_SLOTS,
    coalesce_slots,
    running_totals,
    sum_by_slot,
    total,
    rolling_totals,
)
from tallyfold.functions.dates import days_in_month, is_in_range
from tallyfold.operators.datelist import filter_events_by_date
from tallyfold.operators.joins import lookup_period_aggregate


def aggregate_daily_metrics(
    events: DataFrame,
    keys: Sequence[str],
    timestamp_col: str,
    start: date | None = None,
    end: date | None = None,
    metrics: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Aggregate events per entity and `activity_date`. The default metric is `hit_count`."""
    metrics = metrics or {"hit_count": count("*")}
    return (
        filter_events_by_date(events, keys, timestamp_col, start, end)
        .groupBy(*keys, "activity_date")
        .agg(*(agg_expr.alias(name) for name, agg_expr in metrics.items()))
    )


def backfill_metric_arrays(
    daily_df: DataFrame,
    keys: Sequence[str],
    metrics: Sequence[str],
    start: date | None = None,
    end: date | None = None,
) -> DataFrame:
    """Backfill `start` to `end` in one pass, with the same result as daily incremental loads.

    `daily_df` needs `activity_date` and a column per metric. Rows for the same day are summed, so
    events need no pre-aggregation. If `end` is omitted, arrays cover the full month.
    """
    length = days_in_month(col("month_start"))
    if end is not None:
        length = least(length, datediff(lit(end), "month_start") + 1)
    in_range_df = daily_df.filter(is_in_range(col("activity_date"), start, end))
    return _aggregate_slots_batch(in_range_df, keys, metrics).withColumn(
        "metrics_array", coalesce_slots(length, col("metrics_array"))
    )


def get_latest_nonzero_day(df: DataFrame) -> DataFrame:
    """Return one row with the latest date that has a nonzero value in any array, or null."""
    month = col("month_start")
    days = transform(
        "metrics_array", lambda value, n: when(value != 0, date_add(month, n))
    )
    return df.select(F.max(array_max(days)))


def trim_metric_arrays(df: DataFrame) -> DataFrame:
    """Truncate all arrays after the date returned by `get_latest_nonzero_day`."""
    length = greatest(
        datediff(get_latest_nonzero_day(df).scalar(), "month_start") + 1, lit(0)
    )
    return df.withColumn("metrics_array", F.slice("metrics_array", 1, length))


def update_metric_arrays(
    current: DataFrame, daily_df: DataFrame, keys: Sequence[str], metric: str, day: date
) -> DataFrame:
    """Write `metric` values to the slot for `day`, leaving other months and metrics unchanged.

    The slot is overwritten rather than appended, so reruns and out-of-order loads are safe. An
    entity that is new to the month gets zeros for the other loaded days.
    """
    month = day.replace(day=1)
    in_scope = (col("metric_name") == metric) & (col("month_start") == lit(month))
    stored_df = current.filter(in_scope).select(*keys, "metrics_array")
    day_totals = (
        daily_df.filter(col("activity_date") == lit(day))
        .groupBy(*keys)
        .agg(F.sum(metric).alias("_value"))
    )
    days_loaded = stored_df.select(F.max(array_size("metrics_array"))).scalar()
    null_padding = array_repeat(lit(None).cast("bigint"), day.day - 1)
    update_array = array_append(null_padding, coalesce("_value", lit(0)))
    length = greatest("_days_loaded", lit(day.day))
    updated_df = (
        stored_df.join(day_totals, list(keys), "full")
        .withColumn("_days_loaded", days_loaded)
        .select(
            *keys,
            lit(month).alias("month_start"),
            lit(metric).alias("metric_name"),
            coalesce_slots(length, update_array, col("metrics_array")).alias(
                "metrics_array"
            ),
        )
    )
    return current.filter(~in_scope).unionByName(updated_df)


def repair_metric_arrays(
    current: DataFrame,
    daily_df: DataFrame,
    keys: Sequence[str],
    metric: str,
    start: date | None = None,
    end: date | None = None,
) -> DataFrame:
    """Overwrite slots with the corrected totals in `daily_df` and return only the affected arrays.

    `daily_df` holds full daily totals rather than deltas, so the repair is idempotent. Arrays keep
    their month's stored length; a new month gets full-length arrays. Totals beyond that length, or
    outside the loaded range `start` to `end`, are not written.

    Adds `added` (the net change across all slots), `deferred` (the sum of unwritten totals) and
    `action` (inserted, updated, or deferred if the array is unchanged).
    """
    month_keys = [*keys, "month_start"]
    stored_df = current.filter(col("metric_name") == metric).select(
        *month_keys, col("metrics_array").alias("_stored")
    )
    stored_size = lookup_period_aggregate(
        stored_df, "month_start", F.max(array_size("_stored"))
    )
    length = coalesce("_length", days_in_month(col("month_start")))

    def is_loaded(offset: Column) -> Column:
        return (offset < length) & is_in_range(
            date_add("month_start", offset), start, end
        )

    updates = transform(
        "metrics_array", lambda value, offset: when(is_loaded(offset), value)
    )
    deferred = array_compact(
        F.filter("metrics_array", lambda _, offset: ~is_loaded(offset))
    )
    before = coalesce_slots(length, col("_stored"))
    after = coalesce_slots(length, updates, col("_stored"))
    action = when(after == before, "deferred").when(col("_stored").isNull(), "inserted")
    return (
        _aggregate_slots_batch(daily_df, keys, [metric])
        .join(stored_df, month_keys, "left")
        .withColumn("_length", stored_size)
        .filter((after != before) | (size(deferred) > 0))
        .select(
            *month_keys,
            lit(metric).alias("metric_name"),
            after.alias("metrics_array"),
            (total(after) - total(before)).alias("added"),
            total(deferred).alias("deferred"),
            action.otherwise("updated").alias("action"),
        )
    )


def sum_metric_arrays(
    df: DataFrame, group_by: Sequence[str], slots: Sequence[int] | None = None
) -> DataFrame:
    """Sum arrays element-wise into `summed_array`. Slots beyond the longest array are null.

    `slots` selects 1-based positions; by default the result is as long as the longest array.
    """
    if slots is not None:
        if any(slot < 1 for slot in slots):
            raise ValueError(f"slots are counted from 1: {slots}")
        sums = array(*(F.sum(get("metrics_array", slot - 1)) for slot in slots))
        return df.groupBy(*group_by).agg(sums.alias("summed_array"))

    entry = when(col("_offset").isNotNull(), struct("_offset", "_sum"))
    return (
        df.select(
            *group_by, posexplode_outer("metrics_array").alias("_offset", "_value")
        )
        .groupBy(*group_by, "_offset")
        .agg(F.sum("_value").alias("_sum"))
        .groupBy(*group_by)
        .agg(sort_array(collect_list(entry))["_sum"].alias("summed_array"))
    )


def explode_metric_arrays(df: DataFrame, column: str = "metrics_array") -> DataFrame:
    """Explode arrays to one row per slot, with `day_index`, `adjusted_date` and `metric_value`."""
    other_cols = [name for name in df.columns if name != column]
    return df.select(
        *other_cols, posexplode(column).alias("_offset", "metric_value")
    ).select(
        *other_cols,
        (col("_offset") + 1).alias("day_index"),
        date_add("month_start", "_offset").alias("adjusted_date"),
        "metric_value",
    )


def rolling_metric_arrays(df: DataFrame, keys: Sequence[str], span: int) -> DataFrame:
    """Add `rolling_<span>` and `month_to_date` array columns. Expects completed months.

    The rolling sum only looks back as far as the previous month, so `span` is limited to 29 days.
    """
    if not 1 <= span <= 29:
        raise ValueError(f"a trailing span covers 1 to 29 days, not {span}")
    window = Window.partitionBy(*keys, "metric_name").orderBy("month_start")
    has_previous_month = lag("month_start").over(window) == add_months(
        "month_start", -1
    )
    month_to_date = col("month_to_date")
    return (
        df.withColumn("month_to_date", running_totals(col("metrics_array")))
        .withColumn(
            "_earlier", when(has_previous_month, lag(month_to_date).over(window))
        )
        .withColumn(
            f"rolling_{span}", rolling_totals(month_to_date, col("_earlier"), span)
        )
        .select(*df.columns, f"rolling_{span}", "month_to_date")
    )


def _aggregate_slots_batch(
    df: DataFrame, keys: Sequence[str], metrics: Sequence[str]
) -> DataFrame:
    """Aggregate daily values into 31-slot monthly arrays, with null for days without data.

    Rows are summed per day, then collected into a sparse map of at most 31 entries per month. The
    dense arrays are built last to avoid buffering or shuffling empty slots.
    """
    if df.isStreaming:
        return _aggregate_slots_streaming(df, keys, metrics)
    day = col("activity_date")
    entry = when(day.isNotNull(), struct(dayofmonth(day), "_sums"))

    def build_metric_struct(metric: str) -> Column:
        day_numbers = lit(list(range(1, MAX_SLOTS + 1)))
        slots = transform(day_numbers, lambda n: try_element_at("_days", n)[metric])
        return struct(lit(metric).alias("metric_name"), slots.alias("metrics_array"))

    return (
        df.groupBy(*keys, day)
        .agg(struct(*(F.sum(m).alias(m) for m in metrics)).alias("_sums"))
        .groupBy(*keys, trunc(day, "month").alias("month_start"))
        .agg(map_from_entries(collect_list(entry)).alias("_days"))
        .select(*keys, "month_start", inline(array(*map(build_metric_struct, metrics))))
    )


def _aggregate_slots_streaming(
    df: DataFrame, keys: Sequence[str], metrics: Sequence[str]
) -> DataFrame:
    """Build the same arrays as the batch path in one aggregation, as update mode requires."""
    day = col("activity_date")
    entries = [
        struct(lit(m).alias("metric_name"), col(m).alias("_value")) for m in metrics
    ]
    return (
        df.withColumns({"month_start": trunc(day, "month"), "_slot": dayofmonth(day)})
        .select(*keys, "month_start", "_slot", inline(array(*entries)))
        .groupBy(*keys, "month_start", "metric_name")
        .agg(sum_by_slot(col("_slot"), col("_value")).alias("metrics_array"))
    )
