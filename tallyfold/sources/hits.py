"""Read the hit log with an event date column, whether or not it is partitioned by date."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import to_date

from tallyfold.sources.raw import SITE_EVENTS

EVENT_DAY = "activity_date"


def read_hits(spark: SparkSession, source_dir: str) -> DataFrame:
    """Read the hit log, deriving `EVENT_DAY` unless it is already a partition column."""
    events_df = SITE_EVENTS.read(spark, source_dir)
    return events_df if EVENT_DAY in events_df.columns else with_event_day(events_df)


def with_event_day(events_df: DataFrame) -> DataFrame:
    """Add the `EVENT_DAY` column, derived from `event_time`."""
    return events_df.withColumn(EVENT_DAY, to_date("event_time"))
