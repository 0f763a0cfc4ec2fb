"""Compare the storage footprint of the activity data models."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, try_divide

from tallyfold.operators.bitmap import pack_bitmap_blocks
from tallyfold.operators.datelist import filter_events_by_date, build_datelist_snapshot
from tallyfold.operators.metric_arrays import (
    aggregate_daily_metrics,
    backfill_metric_arrays,
)
from tallyfold.plans.site.model import EVENT_TIME, USER_KEY
from tallyfold.runtime.files import Folder
from tallyfold.runtime.literals import create_literal_df
from tallyfold.runtime.scratch import new_scratch_path
from tallyfold.sources.raw import SITE_EVENTS


def storage_footprint_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the same activity in five data models and compare their storage sizes.

    All models cover the same hits, contain only user and activity time data, and are written as
    Parquet sorted by user within each file. `keeps` describes the granularity a model preserves.
    Each is derived from a stored, finer-grained model, so the event log is read only once.
    """
    folder = Folder(spark, new_scratch_path(spark, "footprint"))
    stats_by_model = {}

    def write_and_measure(model: str, granularity: str, df: DataFrame) -> DataFrame:
        path = f"{folder.path}/{model}"
        df.sortWithinPartitions(*df.columns[:2]).write.parquet(path)
        stored_df = spark.read.schema(df.schema).parquet(path)
        stats_by_model[model] = (granularity, stored_df.count(), folder.size(model))
        return stored_df

    hits = filter_events_by_date(
        SITE_EVENTS.read(spark, source_dir), USER_KEY, EVENT_TIME
    )
    events = write_and_measure(
        "raw_events", "every hit's time", hits.select("user_id", EVENT_TIME)
    )
    daily_metrics = write_and_measure(
        "daily_rows",
        "hits per day",
        aggregate_daily_metrics(events, USER_KEY, EVENT_TIME),
    )
    write_and_measure(
        "monthly_arrays",
        "hits per day",
        backfill_metric_arrays(daily_metrics, USER_KEY, ["hit_count"]),
    )
    datelists = write_and_measure(
        "date_lists",
        "active days",
        build_datelist_snapshot(daily_metrics, USER_KEY, "activity_date"),
    )
    write_and_measure("bitmaps", "active days", pack_bitmap_blocks(datelists, USER_KEY))

    _, user_day_count, _ = stats_by_model["daily_rows"]
    _, _, raw_bytes = stats_by_model["raw_events"]
    report = create_literal_df(
        spark,
        [(model, *stats) for model, stats in stats_by_model.items()],
        "form STRING, keeps STRING, row_count BIGINT, stored_bytes BIGINT",
    )
    return report.withColumns(
        {
            "bytes_per_user_day": try_divide("stored_bytes", lit(user_day_count)),
            "share_of_raw": try_divide("stored_bytes", lit(raw_bytes)),
        }
    )
