"""Build and maintain `users_cumulated`, the daily snapshots of each user's active dates."""

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, get, size

from tallyfold.functions.dates import ONE_DAY, day_range, find_contiguous_ranges
from tallyfold.functions.text import ascii_lower
from tallyfold.operators.datelist import (
    daily_active,
    reconstruct_datelist_history,
    get_datelist_as_of,
    build_datelist_snapshot,
    update_datelist,
    merge_datelists,
)
from tallyfold.plans.site.model import (
    EVENT_TIME,
    FIRST_DAY,
    LAST_DAY,
    REPORT_DAY,
    USER_KEY,
    USERS_CUMULATED,
)
from tallyfold.plans.site.text_events import parse_text_events
from tallyfold.sources.buckets import BucketedTable, estimate_bucket_count
from tallyfold.sources.coverage import Coverage
from tallyfold.sources.hits import EVENT_DAY, read_hits
from tallyfold.sources.raw import TEXT_EVENTS
from tallyfold.sources.warehouse import MissingTableError, Table, Warehouse

log = logging.getLogger(__name__)


def user_datelist_backfill(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    first_day: date = FIRST_DAY,
    last_day: date = LAST_DAY,
) -> DataFrame:
    """Backfill daily snapshots of each user's cumulative active dates over a date range.

    Users appear from their first active day onward. Reruns overwrite the same partitions. Existing
    history before `first_day` is preserved.
    """
    table = Warehouse(spark, warehouse_dir).table(USERS_CUMULATED)
    load_snapshots(table, read_hits(spark, source_dir), first_day, last_day)
    return table.read(day_range(first_day, last_day))


def user_datelist_daily_load(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    day: date = LAST_DAY,
    first_day: date = FIRST_DAY,
) -> DataFrame:
    """Nightly job: write the snapshot for `day` from its events and the previous day's snapshot."""
    table = Warehouse(spark, warehouse_dir).table(USERS_CUMULATED)
    return load_daily_snapshot(table, read_hits(spark, source_dir), first_day, day)


def user_datelist_bucketed_load(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    day: date = LAST_DAY,
    first_day: date = FIRST_DAY,
    buckets: int | None = None,
) -> DataFrame:
    """Run the nightly load on a table bucketed by user, shuffling only the day's active users.

    Use this when most known users are inactive. `buckets` defaults to an estimate based on the
    previous snapshot's size. If that snapshot is unbucketed or has a different bucket count, it is
    rebucketed first.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    events = read_hits(spark, source_dir)
    previous_day = day - ONE_DAY
    unbucketed_table = warehouse.table(USERS_CUMULATED)
    bucketed_tables = BucketedTable.stored(warehouse, USERS_CUMULATED, USER_KEY)
    if not bucketed_tables:
        get_or_seed_snapshot(unbucketed_table, events, first_day, previous_day)
    candidates = [
        table
        for table in (*bucketed_tables, unbucketed_table)
        if table.holds(previous_day)
    ]
    if not candidates:
        raise MissingTableError(
            f"{USERS_CUMULATED.name} lacks snapshot_date={previous_day}"
        )
    source_table = max(
        candidates, key=lambda candidate: candidate.footprint(previous_day).modified
    )

    estimated_buckets = estimate_bucket_count(
        source_table.footprint(previous_day).size, spark.sparkContext.defaultParallelism
    )
    table = BucketedTable(
        warehouse, USERS_CUMULATED, USER_KEY, buckets or estimated_buckets
    )
    if table.folder.path != source_table.folder.path:
        table.write_snapshot(
            table.align(source_table.snapshot(previous_day)),
            [previous_day],
            source_table.coverage(),
        )
    active_users = table.align(daily_active(events, USER_KEY, EVENT_DAY, day, day))
    snapshot = update_datelist(
        table.snapshot(previous_day), active_users, USER_KEY, "activity_date", day
    )
    table.write_snapshot(snapshot, [day])
    return table.snapshot(day)


def user_datelist_catch_up(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    first_day: date = FIRST_DAY,
    last_day: date = LAST_DAY,
) -> DataFrame:
    """Backfill snapshots missed by interrupted or skipped runs, and return a summary per day.

    The table tracks which days are complete. Each contiguous range of missing days is built in one
    pass from the latest preceding snapshot. Complete days are not rewritten, and partial output
    from an interrupted write is ignored because it is never committed.
    """
    table = Warehouse(spark, warehouse_dir).table(USERS_CUMULATED)
    events = read_hits(spark, source_dir)
    days = day_range(first_day, last_day)
    for gap_start, gap_end in find_contiguous_ranges(table.missing(days)):
        log.info("catching up from %s through %s", gap_start, gap_end)
        load_snapshots(table, events, gap_start, gap_end)
    return (
        table.read(days)
        .groupBy("snapshot_date")
        .agg(
            count("*").alias("user_count"),
            count_if(get("dates_active", 0) == col("snapshot_date")).alias(
                "active_count"
            ),
            F.sum(size("dates_active")).alias("listed_days"),
        )
    )


def user_datelist_rewind(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    day: date = REPORT_DAY,
) -> DataFrame:
    """Reconstruct the snapshot for `day` from the latest one, so old snapshots can be dropped."""
    latest_snapshot = get_current_datelists(
        spark, source_dir, Warehouse(spark, warehouse_dir).path
    )
    return get_datelist_as_of(latest_snapshot, day)


def user_host_datelist(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the latest date list per user and lowercased host."""
    events = read_hits(spark, source_dir).withColumn("host", ascii_lower(col("host")))
    return build_datelist_snapshot(events, ["user_id", "host"], EVENT_DAY)


def user_datelist_two_sources(spark: SparkSession, source_dir: str) -> DataFrame:
    """Merge both event sources into one date list per user, matching IDs as exact integers."""
    site_events = read_hits(spark, source_dir)
    events_by_source = {
        "site": site_events.withColumn("user_id", col("user_id").cast("decimal(38,0)")),
        # Malformed IDs and timestamps parse to null, so they are filtered out like missing ones.
        "text": parse_text_events(TEXT_EVENTS.read(spark, source_dir)),
    }
    datelists = {
        name: build_datelist_snapshot(df, USER_KEY, EVENT_TIME)
        for name, df in events_by_source.items()
    }
    return merge_datelists(datelists, USER_KEY)


def get_current_datelists(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None
) -> DataFrame:
    """Return the latest stored snapshot, or compute the date lists if no warehouse is given.

    Computed date lists cover the full event log and use the latest activity date as their snapshot
    date. They are also used to seed an empty warehouse.
    """
    computed_snapshot = build_datelist_snapshot(
        read_hits(spark, source_dir), USER_KEY, EVENT_DAY
    )
    if warehouse_dir is None:
        return computed_snapshot
    table = Warehouse(spark, warehouse_dir).table(USERS_CUMULATED)
    if not table.exists():
        table.replace(computed_snapshot, clustered=True)
    return table.newest()


def get_datelists_for_range(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None,
    first_day: date,
    last_day: date,
) -> DataFrame:
    """Return the stored date lists if they cover the date range, otherwise recompute them."""
    if warehouse_dir is not None:
        table = Warehouse(spark, warehouse_dir).table(USERS_CUMULATED)
        covers_last_day = any(day >= last_day for day in table.partitions())
        if covers_last_day and table.coverage().reaches_back_to(first_day):
            return table.newest()
        log.info(
            "the stored date lists do not cover %s to %s; reading the log",
            first_day,
            last_day,
        )
    return get_current_datelists(spark, source_dir, warehouse_dir=None)


def get_or_seed_snapshot(
    table: Table, events: DataFrame, first_day: date | None, day: date
) -> DataFrame:
    """Return the stored snapshot for `day`, seeding a new table from the events since `first_day`.

    Raises if an existing table has no snapshot for `day`; run `user_datelist_catch_up` to backfill
    it. Reseeding would silently drop any history that is no longer in the event log.
    """
    if not table.exists():
        initial_snapshot = build_datelist_snapshot(
            events, USER_KEY, EVENT_DAY, first_day, day
        )
        table.write_snapshot(
            initial_snapshot, [day], Coverage(first_day), clustered=True
        )
    return table.snapshot(day)


def load_daily_snapshot(
    table: Table, events: DataFrame, first_day: date, day: date
) -> DataFrame:
    """Write and return the snapshot for `day`, using `get_or_seed_snapshot` for the prior day."""
    previous_snapshot = get_or_seed_snapshot(table, events, first_day, day - ONE_DAY)
    table.write_snapshot(
        update_datelist(previous_snapshot, events, USER_KEY, EVENT_DAY, day), [day]
    )
    return table.snapshot(day)


def load_snapshots(
    table: Table, events: DataFrame, first_day: date, last_day: date
) -> None:
    """Write the snapshots from `first_day` through `last_day` in one pass, preserving history.

    Builds on the latest earlier snapshot and also fills any gap after it. If there is none, builds
    from the event log, going back to the start of the table's existing coverage.
    """
    stored_days = table.partitions()
    coverage = table.coverage()
    if earlier_days := [day for day in stored_days if day < first_day]:
        first_day = earlier_days[-1] + ONE_DAY
        latest_snapshot = update_datelist(
            table.snapshot(earlier_days[-1]),
            events,
            USER_KEY,
            EVENT_DAY,
            last_day,
            first_day,
        )
        latest_snapshot = latest_snapshot.repartition(*USER_KEY)
    else:
        history_start = (
            coverage.first
            if stored_days and coverage.reaches_back_to(first_day)
            else first_day
        )
        latest_snapshot = build_datelist_snapshot(
            events, USER_KEY, EVENT_DAY, history_start, last_day
        )
        if all(day <= last_day for day in stored_days):
            coverage = Coverage(history_start)
    snapshots = reconstruct_datelist_history(latest_snapshot, first_day)
    table.write_snapshot(
        snapshots, day_range(first_day, last_day), coverage, clustered=True
    )
