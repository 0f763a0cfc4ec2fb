"""Cumulative date lists: every date on which an entity was active, as of each snapshot date.

A snapshot contains the entity keys, `dates_active` (distinct, newest first, never empty) and
`snapshot_date`. List size is bounded by the number of days regardless of event volume, and lists
are partially aggregated before the shuffle. Events with a null key or timestamp are ignored.
"""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_intersect,
    array_min,
    coalesce,
    col,
    collect_set,
    datediff,
    explode,
    get,
    greatest,
    lit,
    sequence,
    size,
    to_date,
    when,
)

from tallyfold.functions.dates import (
    filter_dates_as_of,
    sort_dates_desc,
    empty_date_array,
    union_dates,
    is_in_range,
)
from tallyfold.functions.keys import all_not_null


def filter_events_by_date(
    events: DataFrame,
    keys: Sequence[str],
    ts_col: str,
    start: date | None = None,
    end: date | None = None,
) -> DataFrame:
    """Return events with non-null keys from `start` through `end`, adding `activity_date`.

    `ts_col` is a timestamp or date column. For a log partitioned by day, pass the partition column
    to enable partition pruning; Parquet predicate pushdown does not support TIMESTAMP_NTZ.
    """
    dated_events = events.withColumn("activity_date", to_date(ts_col))
    return dated_events.filter(
        all_not_null(keys) & is_in_range(col("activity_date"), start, end)
    )


def daily_active(
    events: DataFrame,
    keys: Sequence[str],
    ts_col: str,
    start: date | None = None,
    end: date | None = None,
) -> DataFrame:
    """Deduplicate events to one row per entity and `activity_date`."""
    return (
        filter_events_by_date(events, keys, ts_col, start, end)
        .select(*keys, "activity_date")
        .distinct()
    )


def active_dates(
    events: DataFrame,
    keys: Sequence[str],
    ts_col: str,
    start: date | None = None,
    end: date | None = None,
) -> DataFrame:
    """Aggregate events into one `dates_active` list per entity. Also supports streaming input."""
    return (
        filter_events_by_date(events, keys, ts_col, start, end)
        .groupBy(*keys)
        .agg(sort_dates_desc(collect_set("activity_date")).alias("dates_active"))
    )


def build_datelist_snapshot(
    events: DataFrame,
    keys: Sequence[str],
    ts_col: str,
    start: date | None = None,
    end: date | None = None,
) -> DataFrame:
    """Build the snapshot as of `end`, which defaults to the latest active date of any entity."""
    datelists = active_dates(events, keys, ts_col, start, end)
    if end is None:
        latest_date = datelists.select(F.max(get("dates_active", 0))).scalar()
        return datelists.withColumn("snapshot_date", latest_date)
    return datelists.withColumn("snapshot_date", lit(end))


def update_datelist(
    previous: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    ts_col: str,
    snapshot_date: date,
    start: date | None = None,
) -> DataFrame:
    """Merge the events of `snapshot_date` into the previous snapshot. No entities are expired.

    To process several days at once, set `start` to the first day missing from `previous`.
    """
    incoming = build_datelist_snapshot(
        events, keys, ts_col, start or snapshot_date, snapshot_date
    )
    return _align_datelists({"_before": previous, "_recent": incoming}, keys).select(
        *keys,
        union_dates(col("_recent"), col("_before")).alias("dates_active"),
        lit(snapshot_date).alias("snapshot_date"),
    )


def backfill_datelist(
    events: DataFrame,
    keys: Sequence[str],
    ts_col: str,
    start: date,
    end: date,
    final_only: bool = False,
) -> DataFrame:
    """Backfill snapshots from `start` through `end` in a single shuffle.

    Equivalent to applying daily incremental updates to an empty table.
    """
    final_snapshot = build_datelist_snapshot(events, keys, ts_col, start, end)
    return (
        final_snapshot
        if final_only
        else reconstruct_datelist_history(final_snapshot, start)
    )


def reconstruct_datelist_history(
    snapshot: DataFrame, start: Column | date
) -> DataFrame:
    """Reconstruct daily snapshots from `start` through the date of `snapshot`. Does not shuffle."""
    first_date = greatest(array_min("dates_active"), lit(start))
    last_date = col("snapshot_date")
    snapshot_dates = when(first_date <= last_date, sequence(first_date, last_date))
    return snapshot.withColumn("snapshot_date", explode(snapshot_dates)).withColumn(
        "dates_active", filter_dates_as_of(col("dates_active"), col("snapshot_date"))
    )


def get_datelist_as_of(snapshot: DataFrame, as_of: date) -> DataFrame:
    """Reconstruct the snapshot for the earlier date `as_of`. Does not shuffle."""
    return snapshot.filter(array_min("dates_active") <= lit(as_of)).withColumns(
        {
            "dates_active": filter_dates_as_of(col("dates_active"), as_of),
            "snapshot_date": lit(as_of),
        }
    )


def expire_datelist(
    snapshot: DataFrame, retention_days: int, max_idle_days: int
) -> DataFrame:
    """Drop dates older than `retention_days` and entities inactive for over `max_idle_days`.

    A list can become empty, so its latest date is kept in `last_active_date`. Does not shuffle.
    """

    def age_in_days(day: Column) -> Column:
        return datediff("snapshot_date", day)

    retained_dates = F.filter(
        "dates_active", lambda day: age_in_days(day) <= retention_days
    )
    return snapshot.withColumns(
        {"dates_active": retained_dates, "last_active_date": get("dates_active", 0)}
    ).filter(age_in_days(col("last_active_date")) <= max_idle_days)


def repair_datelist(
    snapshot: DataFrame,
    late_events: DataFrame,
    keys: Sequence[str],
    ts_col: str,
    start: date | None,
    end: date,
) -> DataFrame:
    """Merge late-arriving events from `start` through `end` into the snapshot for `end`.

    Returns all rows, with any newly added dates in `added_dates`.
    """
    late_snapshot = build_datelist_snapshot(late_events, keys, ts_col, start, end)
    return _align_datelists({"_stored": snapshot, "_late": late_snapshot}, keys).select(
        *keys,
        union_dates(col("_stored"), col("_late")).alias("dates_active"),
        array_except("_late", "_stored").alias("added_dates"),
        lit(end).alias("snapshot_date"),
    )


def merge_datelists(
    snapshots: Mapping[str, DataFrame], keys: Sequence[str]
) -> DataFrame:
    """Merge the date lists of two named sources.

    `shared_days` counts the dates present in both sources. `seen_in` is a source name or `both`.
    """
    left, right = snapshots
    seen_in = (
        when(size(left) == 0, right).when(size(right) == 0, left).otherwise("both")
    )
    return _align_datelists(snapshots, keys).select(
        *keys,
        union_dates(col(left), col(right)).alias("dates_active"),
        size(array_intersect(left, right)).alias("shared_days"),
        seen_in.alias("seen_in"),
    )


def _align_datelists(
    snapshots: Mapping[str, DataFrame], keys: Sequence[str]
) -> DataFrame:
    """Full outer join two named snapshots, filling missing date lists with empty arrays."""
    left, right = (
        df.select(*keys, col("dates_active").alias(name))
        for name, df in snapshots.items()
    )
    return left.join(right, list(keys), "full").withColumns(
        {name: coalesce(name, empty_date_array()) for name in snapshots}
    )
