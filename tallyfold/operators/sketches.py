"""Aggregations based on mergeable sketches that stay small regardless of the number of users."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    date_add,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    make_ym_interval,
    sequence,
    spark_partition_id,
    theta_difference,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union,
    theta_union_agg,
    trunc,
    when,
)

from tallyfold.functions.bits import ACTIVITY_WINDOWS

# 2**15 registers: at most 32 KiB per sketch, with a standard error of about 0.6%.
HLL_PRECISION = 15
# 2**15 retained hashes: at most 512 KiB per sketch, with a standard error of about 0.6%.
THETA_PRECISION = 15
# Every task emits a partial sketch, so they are merged in this many groups before the final merge.
_MERGE_GROUPS = 256


def build_daily_sketches(activity: DataFrame, key: str) -> DataFrame:
    """Build one HyperLogLog `sketch` of the `key` values per `activity_date`."""
    sketch = hll_sketch_agg(key, HLL_PRECISION).alias("sketch")
    return _pre_aggregate(activity, "activity_date", sketch).agg(
        hll_union_agg("sketch").alias("sketch")
    )


def estimate_active_counts(
    sketches: DataFrame, windows: Mapping[str, int] = ACTIVITY_WINDOWS
) -> DataFrame:
    """Estimate `<name>_users` per trailing window for every date in the sketches' date range.

    Expects the output of `build_daily_sketches`.
    """
    age = col("age")
    estimates = (
        sketches.withColumn(
            "age", explode(sequence(lit(0), lit(max(windows.values()) - 1)))
        )
        .groupBy(date_add("activity_date", age).alias("activity_date"))
        .agg(
            *(
                hll_sketch_estimate(
                    hll_union_agg(when(age < days, col("sketch")))
                ).alias(f"{name}_users")
                for name, days in windows.items()
            )
        )
    )
    dates = sequence(F.min("activity_date"), F.max("activity_date"))
    calendar = sketches.agg(dates.alias("days")).select(
        explode("days").alias("activity_date")
    )
    return calendar.join(estimates, "activity_date", "left").fillna(0)


def build_monthly_sketches(activity: DataFrame, key: str) -> DataFrame:
    """Build one theta `sketch` per `month_start`. Unlike HyperLogLog, these can be intersected."""
    with_month = activity.withColumn("month_start", trunc("activity_date", "month"))
    sketch = theta_sketch_agg(key, THETA_PRECISION).alias("sketch")
    merged = theta_union_agg("sketch", THETA_PRECISION).alias("sketch")
    return _pre_aggregate(with_month, "month_start", sketch).agg(merged)


def estimate_month_overlap(sketches: DataFrame) -> DataFrame:
    """Estimate combined, retained and lost users per month pair from `build_monthly_sketches`.

    Each month is exploded into the later calendar months and equi-joined to their sketches, so
    the work is bounded by the number of month pairs.
    """
    last_month = sketches.select(F.max("month_start")).scalar()
    month_range = sequence(
        "earlier_month", "last_month", make_ym_interval(months=lit(1))
    )
    earlier = (
        sketches.select(
            col("month_start").alias("earlier_month"),
            col("sketch").alias("earlier"),
            last_month.alias("last_month"),
        )
        .withColumn("later_month", explode(month_range))
        .filter(col("later_month") > col("earlier_month"))
    )
    later = sketches.withColumnsRenamed(
        {"month_start": "later_month", "sketch": "later"}
    )
    set_operations = {
        "either_users": theta_union("earlier", "later", THETA_PRECISION),
        "retained_users": theta_intersection("earlier", "later"),
        "lost_users": theta_difference("earlier", "later"),
    }
    return earlier.join(later, "later_month").select(
        "earlier_month",
        "later_month",
        *(
            theta_sketch_estimate(sketch).alias(name)
            for name, sketch in set_operations.items()
        ),
    )


def find_heavy_hitters(df: DataFrame, key: str, min_share: float) -> DataFrame:
    """Find the `key` values that account for at least `min_share` of the rows, in one pass.

    Only sketches are shuffled. There are no false negatives, no value below 3/4 of `min_share` is
    reported, and the error in `estimated_rows` is less than `min_share / 8` of the rows.
    """
    # A frequent-items sketch that tracks n values has an error below 3.5 / n of the rows.
    max_items_tracked = lit(int(32 / min_share))
    sketch = call_function("approx_top_k_accumulate", col(key), max_items_tracked)
    merged = call_function("approx_top_k_combine", col("summary"), max_items_tracked)
    top_k = call_function("approx_top_k_estimate", merged, lit(int(2 / min_share)))
    # Group by a constant so that empty input, which has no sketch to merge, produces no rows.
    non_null = df.filter(col(key).isNotNull()).withColumn("whole", lit(True))
    return (
        _pre_aggregate(
            non_null, "whole", sketch.alias("summary"), count("*").alias("rows")
        )
        .agg(top_k.alias("top"), F.sum("rows").alias("total_rows"))
        .select(inline("top").alias(key, "estimated_rows"), "total_rows")
        .filter(col("estimated_rows") >= col("total_rows") * (min_share * 7 / 8))
    )


def compute_count_quantiles(
    df: DataFrame, group_by: Sequence[str], column: str, percentiles: Sequence[int]
) -> DataFrame:
    """Compute the percentile of `column` per group and `percent_level`, with its `value_count`.

    Uses a histogram. Counts that sum to n have fewer than sqrt(2n) distinct values, so the
    histogram is about as small as a quantile sketch while giving exact results.
    """
    group_window = Window.partitionBy(*group_by)
    return (
        df.groupBy(*group_by, column)
        .agg(count("*").alias("_times"))
        .withColumn("_rank", F.sum("_times").over(group_window.orderBy(column)))
        .withColumn("value_count", F.sum("_times").over(group_window))
        .withColumn("percent_level", explode(lit(list(percentiles))))
        .filter(col("_rank") * 100 >= col("value_count") * col("percent_level"))
        .groupBy(*group_by, "percent_level", "value_count")
        .agg(F.min(column).alias(column))
    )


def _pre_aggregate(df: DataFrame, group_col: str, *aggregations: Column) -> GroupedData:
    """Reduce each group to a bounded number of partial aggregates, grouped for the final merge."""
    salted = df.withColumn("_merge_group", spark_partition_id() % _MERGE_GROUPS)
    return (
        salted.groupBy(group_col, "_merge_group").agg(*aggregations).groupBy(group_col)
    )
