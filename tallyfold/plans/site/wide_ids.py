"""Activity tables for users from both collectors, whose IDs may overflow a 64-bit integer."""

from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallyfold.functions.dates import ONE_DAY
from tallyfold.operators.bitmap import activity_bitmap
from tallyfold.plans.site.bitmaps import USER_BITMAPS
from tallyfold.plans.site.datelists import load_daily_snapshot
from tallyfold.plans.site.metrics import seed_hit_arrays, upsert_hits
from tallyfold.plans.site.model import (
    ARRAY_METRICS,
    FIRST_DAY,
    LAST_DAY,
    SITE_HITS,
    USERS_CUMULATED,
)
from tallyfold.plans.site.text_events import TYPED_EVENTS, text_event_load
from tallyfold.sources.hits import EVENT_DAY, read_hits, with_event_day
from tallyfold.sources.spec import TableSpec
from tallyfold.sources.warehouse import Warehouse

_DECIMAL_ID_TYPE = "DECIMAL(38,0)"


def _widen_id_spec(spec: TableSpec, id_type: str) -> TableSpec:
    schema = spec.schema.replace("user_id BIGINT", f"user_id {id_type}")
    return replace(spec, name=f"wide_{spec.name}", schema=schema)


WIDE_USERS_CUMULATED = _widen_id_spec(USERS_CUMULATED, "STRING")
WIDE_USER_BITMAPS = _widen_id_spec(USER_BITMAPS, "STRING")
WIDE_ARRAY_METRICS = _widen_id_spec(ARRAY_METRICS, _DECIMAL_ID_TYPE)


def wide_id_activity_load(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    day: date = LAST_DAY,
    first_day: date = FIRST_DAY,
) -> DataFrame:
    """Nightly job: load date lists, bitmaps and arrays for both collectors at full ID precision.

    The text collector's hits come from `typed_events`, so run `text_event_load` first. Date lists
    and bitmaps are keyed by string ID, and arrays by decimal ID. New tables are first backfilled
    from `first_day`. Returns the three tables joined into one row per user for `day`.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    typed_table = warehouse.table(TYPED_EVENTS)
    if not typed_table.exists():
        text_event_load(spark, source_dir, warehouse.path)
    columns = col("user_id").cast(_DECIMAL_ID_TYPE), EVENT_DAY
    site_hits = read_hits(spark, source_dir)
    text_hits = with_event_day(typed_table.read())
    hits = site_hits.select(*columns).union(text_hits.select(*columns))

    string_id_hits = hits.withColumn("user_id", col("user_id").cast("string"))
    datelists = load_daily_snapshot(
        warehouse.table(WIDE_USERS_CUMULATED), string_id_hits, first_day, day
    )
    bitmap_table = warehouse.table(WIDE_USER_BITMAPS)
    array_table = warehouse.table(WIDE_ARRAY_METRICS)
    bitmap_table.write_snapshot(activity_bitmap(datelists), [day])
    seed_hit_arrays(array_table, hits, first_day, day - ONE_DAY)
    upsert_hits(array_table, hits, day)

    return (
        datelists.join(bitmap_table.snapshot(day), ["user_id", "snapshot_date"])
        .withColumnRenamed("user_id", "user_text")
        .withColumn("user_id", col("user_text").cast(_DECIMAL_ID_TYPE))
        .join(array_table.snapshot((SITE_HITS, day.replace(day=1))), "user_id", "left")
        .drop("month_start", "metric_name")
    )
