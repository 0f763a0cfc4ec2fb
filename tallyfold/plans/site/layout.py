"""Partition the hit log by date so that nightly jobs scan only one day."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, to_date

from tallyfold.plans.site.model import EVENT_TIME
from tallyfold.runtime.scratch import new_scratch_path
from tallyfold.sources.raw import SITE_EVENTS


def event_log_by_day(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Write a copy of the hit log partitioned by activity date and return its row count per day.

    Site jobs that use `target_dir` as their source scan only the partitions they load. Hits with no
    timestamp go to the null partition. The target must not already contain a hit log.
    """
    path = (
        f"{target_dir or new_scratch_path(spark, 'sources')}/{SITE_EVENTS.name}.parquet"
    )
    events = SITE_EVENTS.read(spark, source_dir).withColumn(
        "activity_date", to_date(EVENT_TIME)
    )
    # Rebalance to avoid small files while still splitting skewed days across multiple tasks.
    events.hint("rebalance", "activity_date").write.partitionBy(
        "activity_date"
    ).parquet(path)
    partitioned_events = spark.read.schema(events.schema).parquet(path)
    return partitioned_events.groupBy("activity_date").agg(
        count("*").alias("row_count")
    )
