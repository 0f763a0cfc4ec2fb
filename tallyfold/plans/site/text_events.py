"""Parse and load hits from the text-only collector."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from tallyfold.functions.text import is_blank, iso_timestamp, whole_number
from tallyfold.sources.raw import TEXT_EVENTS
from tallyfold.sources.spec import TableSpec
from tallyfold.sources.warehouse import Warehouse

LOADED = "loaded"
BAD_TIME = "bad_time"
BAD_USER = "bad_user"

TYPED_EVENTS = TableSpec(
    "typed_events",
    "line_id BIGINT, user_id DECIMAL(38,0), event_time TIMESTAMP_NTZ, host STRING, url STRING",
    key=("line_id",),
)

QUARANTINED_EVENTS = TableSpec(
    "quarantined_events",
    f"{TYPED_EVENTS.schema}, status STRING, raw_user_id STRING, raw_event_time STRING",
    key=("line_id",),
    labels={"status": (BAD_TIME, BAD_USER)},
)


def text_event_load(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write valid records as typed events and quarantine malformed ones with their raw values.

    Returns the union of both tables, with each record's `status`.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    typed_table = warehouse.table(TYPED_EVENTS)
    quarantine_table = warehouse.table(QUARANTINED_EVENTS)
    parsed_events = parse_text_events(TEXT_EVENTS.read(spark, source_dir))
    quarantine_table.replace(parsed_events.filter(col("status") != LOADED))
    typed_table.replace(parsed_events.filter(col("status") == LOADED))
    valid_events = typed_table.read().withColumn("status", lit(LOADED))
    return valid_events.unionByName(
        quarantine_table.read().select(*valid_events.columns)
    )


def parse_text_events(raw_events: DataFrame) -> DataFrame:
    """Parse `user_id` and `event_time`, keep the original strings as `raw_*`, and add a `status`.

    A blank ID means an anonymous visitor, but a timestamp is required. Invalid values become null.
    """
    raw_user_id = col("raw_user_id")
    status = (
        when(col("event_time").isNull(), BAD_TIME)
        .when(col("user_id").isNull() & ~is_blank(raw_user_id), BAD_USER)
        .otherwise(LOADED)
    )
    return (
        raw_events.withColumnsRenamed(
            {"user_id": "raw_user_id", "event_time": "raw_event_time"}
        )
        .withColumn("user_id", whole_number(raw_user_id))
        .withColumn("event_time", iso_timestamp(col("raw_event_time")))
        .withColumn("status", status)
    )
