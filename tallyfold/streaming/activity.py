"""Streaming tables built from web hits."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    get,
    inline,
    lit,
    pmod,
    sha2,
    struct,
    to_json,
    trunc,
    unhex,
    unix_date,
    when,
)

from tallyfold.functions.bits import ACTIVITY_WINDOWS, BITMAP_WIDTH, pack_dates
from tallyfold.functions.text import ascii_lower
from tallyfold.operators.bitmap import add_active_day_counts
from tallyfold.operators.datelist import active_dates, filter_events_by_date
from tallyfold.operators.engagement import activity_lapses
from tallyfold.operators.selection import collect_periods
from tallyfold.plans.site.metrics import build_hit_arrays
from tallyfold.plans.site.model import ARRAY_METRICS, EVENT_TIME, USER_KEY
from tallyfold.runtime.scratch import Interim
from tallyfold.sources.hits import EVENT_DAY, with_event_day
from tallyfold.sources.raw import SITE_EVENTS
from tallyfold.sources.spec import TableSpec
from tallyfold.sources.warehouse import Warehouse
from tallyfold.streaming.live import StreamingEntityTable, StreamingTable
from tallyfold.streaming.replay import replay

# Each micro-batch's contribution to the daily host counts. `digest` is the deduplication key for
# hits and users.
HOST_PARTIAL_COUNTS = TableSpec(
    "daily_host_tallies",
    """host STRING, kind STRING, digest BINARY, amount BIGINT, batch BIGINT, activity_date DATE,
    slot INT""",
    key=(),
    partition_by=("activity_date", "slot"),
)
# Micro-batches are assigned to slots round-robin, which limits both the number of partitions per
# day and the amount of data that one batch rewrites.
_PARTIAL_COUNT_SLOTS = 32


class StreamingDatelists(StreamingEntityTable):
    """Cumulative date list per user. Late-arriving dates are inserted in date order."""

    source = SITE_EVENTS
    spec = TableSpec(
        "live_datelists",
        "user_id BIGINT, dates_active ARRAY<DATE>, last_active_date DATE",
        USER_KEY,
    )
    entity = USER_KEY

    def changes(self, stream_df: DataFrame) -> DataFrame:
        datelists_df = active_dates(stream_df, USER_KEY, EVENT_TIME)
        return datelists_df.withColumn("last_active_date", get("dates_active", 0))


class StreamingBitmaps(StreamingEntityTable):
    """Activity bitmap per user for the 32 days ending on that user's last active date.

    The state is a ring buffer of 32 slots, each holding the latest active date that maps to it.
    Its size is fixed, and taking the maximum makes it independent of arrival order.
    """

    source = SITE_EVENTS
    spec = TableSpec(
        "live_bitmaps",
        """user_id BIGINT, last_active_date DATE, activity_bits BIGINT, active_days_32 INT,
        active_days_7 INT""",
        key=USER_KEY,
    )
    entity = USER_KEY

    def changes(self, stream_df: DataFrame) -> DataFrame:
        day = col("activity_date")
        ring = array(
            *(F.max(when(col("place") == i, day)) for i in range(BITMAP_WIDTH))
        )
        return (
            filter_events_by_date(stream_df, USER_KEY, EVENT_TIME)
            .withColumn("place", pmod(unix_date(day), lit(BITMAP_WIDTH)))
            .groupBy(*USER_KEY)
            .agg(ring.alias("ring"), F.max(day).alias("last_active_date"))
        )

    def rows(self, batch_df: DataFrame) -> DataFrame:
        bitmap = pack_dates(col("ring"), col("last_active_date"))
        return add_active_day_counts(
            batch_df.withColumn("activity_bits", bitmap), "activity_bits"
        )


class StreamingLapses(StreamingEntityTable):
    """The dates on which users stopped being weekly active, and when they returned.

    Each visit recomputes that user's lapses, retracting any invalidated by a late-arriving hit. It
    also stores a pending lapse that applies if the user does not return. That lapse takes effect
    once any user's activity reaches its date, so a micro-batch never has to scan inactive users.
    """

    source = SITE_EVENTS
    spec = TableSpec(
        "live_lapses",
        "user_id BIGINT, last_active_date DATE, lapsed_on DATE, returned_on DATE",
        key=("user_id", "last_active_date"),
    )
    entity = USER_KEY

    def changes(self, stream_df: DataFrame) -> DataFrame:
        return active_dates(stream_df, USER_KEY, EVENT_TIME)

    def rows(self, batch_df: DataFrame) -> DataFrame:
        return activity_lapses(batch_df, USER_KEY, ACTIVITY_WINDOWS["weekly"])

    def read(self) -> DataFrame:
        """Return the lapses dated on or before the latest activity date across all users."""
        latest_date = self.table.read().select(F.max("last_active_date")).scalar()
        return super().read().filter(col("lapsed_on") <= latest_date)


class StreamingHitArrays(StreamingEntityTable):
    """Monthly hit arrays. A late hit increments its event date's count, even in a past month."""

    source = SITE_EVENTS
    spec = ARRAY_METRICS
    entity = ARRAY_METRICS.key

    def changes(self, stream_df: DataFrame) -> DataFrame:
        return build_hit_arrays(with_event_day(stream_df))


class StreamingHostCounts(StreamingTable):
    """Total hits, deduplicated hits and active users per day and host.

    Hits can arrive arbitrarily late, so deduplication state can never expire. It is therefore kept
    as digests in `HOST_PARTIAL_COUNTS` instead of the state store, and each micro-batch reads only
    the dates it contains.
    """

    source = SITE_EVENTS
    spec = TableSpec(
        "daily_host_counts",
        """activity_date DATE, host STRING, hit_count BIGINT, unique_hits BIGINT,
        active_users BIGINT, month_start DATE""",
        key=("activity_date", "host"),
        nullable_key=True,
        partition_by=("month_start",),
    )

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse)
        self.tallies = warehouse.table(HOST_PARTIAL_COUNTS)

    def changes(self, stream_df: DataFrame) -> DataFrame:
        hits_df = with_event_day(stream_df).dropna(subset=EVENT_DAY)
        return hits_df.withColumn("host", ascii_lower(col("host")))

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Idempotently write a batch's new partial counts and recompute totals for its dates."""
        if not self.tallies.exists():
            self.tallies.create()
        with Interim(self.warehouse.spark) as interim:
            counts_df = interim.hold(_compute_partial_counts(batch_df))
            days = collect_periods(counts_df, EVENT_DAY)
            slot = batch_id % _PARTIAL_COUNT_SLOTS
            affected_partitions = [
                (day, i) for day in days for i in range(_PARTIAL_COUNT_SLOTS)
            ]
            previous_df = self.tallies.read(affected_partitions).filter(
                col("batch") < batch_id
            )
            new_df = counts_df.join(previous_df, "digest", "left_anti").withColumns(
                {"batch": lit(batch_id), "slot": lit(slot)}
            )
            slot_df = previous_df.filter(col("slot") == slot).unionByName(new_df)
            self.tallies.write_snapshot(slot_df, [(day, slot) for day in days])
        totals_df = (
            self.tallies.read(affected_partitions)
            .groupBy(EVENT_DAY, "host")
            .pivot("kind", ["hit_count", "unique_hits", "active_users"])
            .sum("amount")
        )
        self.table.merge(
            totals_df.fillna(0).withColumn("month_start", trunc(EVENT_DAY, "month"))
        )

    def read(self) -> DataFrame:
        """Return the counts per day and host."""
        return super().read().drop("month_start")


def stream_user_datelist(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Stream the hit log and maintain a date list per user."""
    return replay(StreamingDatelists(Warehouse(spark, warehouse_dir)), source_dir)


def stream_activity_bitmap(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Stream the hit log and maintain a fixed-size activity bitmap per user."""
    return replay(StreamingBitmaps(Warehouse(spark, warehouse_dir)), source_dir)


def stream_user_lapses(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Stream the hit log and track when users lapse and return."""
    return replay(StreamingLapses(Warehouse(spark, warehouse_dir)), source_dir)


def stream_metric_arrays(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Stream the hit log and maintain the monthly hit arrays."""
    return replay(StreamingHitArrays(Warehouse(spark, warehouse_dir)), source_dir)


def stream_daily_host_counts(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Stream the hit log and maintain daily counts per host."""
    return replay(StreamingHostCounts(Warehouse(spark, warehouse_dir)), source_dir)


def _compute_partial_counts(hits_df: DataFrame) -> DataFrame:
    """Return the hit count, plus a row for each distinct hit and each user, per day and host."""

    def build_digest_entry(metric: str, *key_cols: Column | str) -> Column:
        fields = struct(lit(metric).alias("kind"), EVENT_DAY, "host", *key_cols)
        digest = unhex(sha2(to_json(fields), 256))
        return struct(lit(metric).alias("kind"), digest.alias("digest"))

    event_time_str = col(EVENT_TIME).cast("string").alias("moment")
    entries = array(
        struct(
            lit("hit_count").alias("kind"), lit(None).cast("binary").alias("digest")
        ),
        build_digest_entry("unique_hits", "user_id", event_time_str, "url", "referrer"),
        when(col("user_id").isNotNull(), build_digest_entry("active_users", "user_id")),
    )
    return (
        hits_df.select(EVENT_DAY, "host", inline(array_compact(entries)))
        .groupBy(EVENT_DAY, "host", "kind", "digest")
        .agg(when(col("digest").isNull(), count("*")).otherwise(1).alias("amount"))
    )
