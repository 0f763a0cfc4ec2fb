"""Engagement metrics computed from a single date-list snapshot, without rescanning raw events.

Each metric is computed within an entity's row. Reports then sum counts grouped by calendar
period, so no report shuffles entity-level rows or needs a distinct count.
Every report ends on the snapshot date.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    array_contains,
    array_distinct,
    array_max,
    array_min,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    date_add,
    date_sub,
    datediff,
    explode,
    floor,
    get,
    inline,
    least,
    lit,
    map_from_entries,
    posexplode,
    sequence,
    size,
    struct,
    transform,
    trunc,
    when,
)

from tallyfold.functions.bits import ACTIVITY_WINDOWS
from tallyfold.functions.dates import split_date_runs


def count_active_users(
    snapshot: DataFrame, windows: Mapping[str, int] = ACTIVITY_WINDOWS
) -> DataFrame:
    """Return `known_users` and the active `<name>_users` in each trailing window, per day.

    A visit only counts until the user's next visit, which avoids double counting.
    """
    days_as_latest = least(
        datediff("next_date", "activity_date"),
        datediff("snapshot_date", "activity_date") + 1,
        lit(max(windows.values())),
    )
    counts = (
        _explode_visits(snapshot)
        .groupBy("activity_date", days_as_latest.alias("days"))
        .count()
        .withColumn("age", explode(sequence(lit(0), col("days") - 1)))
        .groupBy(date_add("activity_date", "age").alias("activity_date"))
        .agg(
            *(
                F.sum(when(col("age") < span, col("count"))).alias(f"{name}_users")
                for name, span in windows.items()
            )
        )
    )
    return _fill_missing_dates(counts, snapshot)


def growth_accounting(snapshot: DataFrame) -> DataFrame:
    """Return daily counts of new, retained, resurrected, churned and stale users."""
    day = col("activity_date")
    next_day = date_add(day, 1)
    active_status = (
        when(col("previous_date").isNull(), "new_users")
        .when(datediff(day, "previous_date") == 1, "retained_users")
        .otherwise("resurrected_users")
    )
    churn_status = when(~next_day.eqNullSafe(col("next_date")), "churned_users")
    transitions = array(
        struct(day.alias("activity_date"), active_status.alias("move")),
        struct(next_day.alias("activity_date"), churn_status.alias("move")),
    )
    statuses = ["new_users", "retained_users", "resurrected_users", "churned_users"]
    counts = (
        _explode_visits(snapshot)
        .select(inline(transitions))
        .groupBy("activity_date")
        .agg(*(count_if(col("move") == status).alias(status) for status in statuses))
    )
    stale_users = (col("known_users") - sum(map(col, statuses))).alias("stale_users")
    return _fill_missing_dates(counts, snapshot).select(
        "activity_date", *statuses, stale_users
    )


def churn_by_activity(snapshot: DataFrame) -> DataFrame:
    """Compute next-month churn, grouped by completed month and number of active days."""
    month = col("month_start")
    return (
        snapshot.withColumn(
            "months", transform("dates_active", lambda d: trunc(d, "month"))
        )
        .withColumn("month_start", explode(array_distinct("months")))
        .filter(month < trunc("snapshot_date", "month"))
        .select(
            month,
            size(F.filter("months", lambda m: m == month)).alias("active_days"),
            (~array_contains("months", add_months(month, 1))).alias("churned"),
        )
        .groupBy("month_start", "active_days")
        .agg(count("*").alias("user_count"), count_if("churned").alias("churned_users"))
        .withColumn("churn_rate", col("churned_users") / col("user_count"))
    )


def weekly_retention(snapshot: DataFrame) -> DataFrame:
    """Compute weekly retention, with cohorts by first active week. Weeks start on Monday."""

    def week_number(day: Column) -> Column:
        return floor(datediff(day, "cohort_week") / 7).cast("int")

    weeks = array_distinct(transform("dates_active", week_number))
    users_by_week = map_from_entries(collect_list(struct("week_number", "count")))
    users = col("users")
    return (
        snapshot.withColumn("cohort_week", trunc(array_min("dates_active"), "week"))
        .select("cohort_week", "snapshot_date", explode(weeks).alias("week_number"))
        .groupBy("cohort_week", "snapshot_date", "week_number")
        .count()
        .groupBy("cohort_week", "snapshot_date")
        .agg(users_by_week.alias("users"))
        .withColumn(
            "week_number", explode(sequence(lit(0), week_number(col("snapshot_date"))))
        )
        .select(
            "cohort_week",
            "week_number",
            users[0].alias("cohort_size"),
            coalesce(users[col("week_number")], lit(0)).alias("active_users"),
        )
        .withColumn("retention", col("active_users") / col("cohort_size"))
    )


def activity_streaks(snapshot: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Summarize each entity's streaks of consecutive active days: count, longest and current.

    Ties for longest go to the earliest streak. `longest_pause` is the longest gap between streaks.
    """

    def run_length(run: Column) -> Column:
        return datediff(run.last_day, run.first_day) + 1

    def sort_key(run: Column) -> Column:
        return struct((-run_length(run)).alias("rank"), run.alias("run"))

    latest_run = get("runs", 0)
    gaps = transform("runs", lambda run: datediff(run.next_day, run.last_day) - 1)
    is_current = latest_run.last_day == col("snapshot_date")
    return (
        snapshot.withColumn("runs", split_date_runs(col("dates_active"), max_gap=1))
        .withColumn("longest", array_min(transform("runs", sort_key)).run)
        .select(
            *keys,
            size("runs").alias("streak_count"),
            run_length(col("longest")).alias("longest_streak"),
            col("longest.first_day").alias("longest_start"),
            when(is_current, run_length(latest_run))
            .otherwise(0)
            .alias("current_streak"),
            coalesce(array_max(gaps), lit(0)).alias("longest_pause"),
        )
    )


def activity_ranges(snapshot: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each entity's weekly and monthly active status as SCD Type 2 date ranges.

    The status only changes on a visit, or a week or a month after one, so the ranges are derived
    from runs of visits without generating a row per entity and day.
    """

    def build_range(start: Column, stop: Column, weekly: bool, monthly: bool) -> Column:
        return struct(
            start.alias("start_date"),
            date_sub(least(stop, run_stop), 1).alias("end_date"),
            lit(weekly).alias("is_weekly_active"),
            lit(monthly).alias("is_monthly_active"),
        )

    run_stop = coalesce("next_day", date_add("snapshot_date", 1))
    weekly_expiry = date_add("last_day", ACTIVITY_WINDOWS["weekly"])
    monthly_expiry = date_add("last_day", ACTIVITY_WINDOWS["monthly"])
    status_ranges = array(
        build_range(col("first_day"), weekly_expiry, weekly=True, monthly=True),
        build_range(weekly_expiry, monthly_expiry, weekly=False, monthly=True),
        build_range(monthly_expiry, run_stop, weekly=False, monthly=False),
    )
    runs = split_date_runs(col("dates_active"), max_gap=ACTIVITY_WINDOWS["weekly"])
    return (
        snapshot.select(*keys, "snapshot_date", inline(runs))
        .select(*keys, "snapshot_date", inline(status_ranges))
        .filter(col("start_date") <= col("end_date"))
        .withColumn("is_current", col("end_date") == col("snapshot_date"))
        .drop("snapshot_date")
    )


def activity_lapses(
    df: DataFrame, keys: Sequence[str], inactive_days: int
) -> DataFrame:
    """Return the active dates that are followed by `inactive_days` with no recorded visit.

    `lapsed_on` is the last of those inactive days and `returned_on` is the next visit. Each
    entity's latest active date is always included, so its `lapsed_on` may be in the future.
    """
    return df.select(
        *keys, inline(split_date_runs(col("dates_active"), inactive_days))
    ).select(
        *keys,
        col("last_day").alias("last_active_date"),
        date_add("last_day", inactive_days).alias("lapsed_on"),
        col("next_day").alias("returned_on"),
    )


def _explode_visits(snapshot: DataFrame) -> DataFrame:
    """Explode to one row per active date, with the entity's previous and next active dates."""
    index = col("index")
    visits = snapshot.select(
        "*", posexplode("dates_active").alias("index", "activity_date")
    )
    return visits.select(
        "snapshot_date",
        "activity_date",
        get("dates_active", index + 1).alias("previous_date"),
        get("dates_active", index - 1).alias("next_date"),
    )


def _fill_missing_dates(counts: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Zero-fill daily counts for missing dates since the first visit and add `known_users`."""
    date_spine = (
        snapshot.groupBy(array_min("dates_active").alias("first_day"), "snapshot_date")
        .count()
        .withColumn("activity_date", explode(sequence("first_day", "snapshot_date")))
        .groupBy("activity_date")
        .agg(F.sum("count").alias("known_users"))
    )
    filled_df = date_spine.join(counts, "activity_date", "left").fillna(0)
    return filled_df.select(*counts.columns, "known_users")
