"""Run a streaming table as a scheduled job: backfill the source history, then ingest new data."""

from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, lpad, unix_seconds, width_bucket

from tallyfold.runtime.files import Folder
from tallyfold.streaming.live import StreamingTable

DEFAULT_NUM_BATCHES = 3


def replay(
    target: StreamingTable, source_dir: str, num_batches: int = DEFAULT_NUM_BATCHES
) -> DataFrame:
    """Bring a streaming table up to date with its `inbox` directory and return the table.

    A directory source is streamed in place, initially in about `num_batches` micro-batches. A
    single file cannot span micro-batches, so the first call splits it into `num_batches` equal
    arrival-time intervals. These are moved to the inbox one at a time, and each is processed by a
    separate run that resumes from the previous checkpoint. Later calls finish any remaining
    backlog and ingest Parquet files added to the inbox or source directory since the last run.
    """
    spark = target.warehouse.spark
    source = target.source
    folder = target.table.folder
    source_folder = Folder(spark, source_dir)
    name = f"{source.name}.parquet"
    if source_folder.is_folder(name) and not folder.exists("backlog"):
        folder.make("inbox")
        batch_bytes = source_folder.size(name) // num_batches + 1
        history = source.stream(spark, f"{source_folder.path}/{name}", batch_bytes)
        target.start(
            history.union(source.stream(spark, f"{folder.path}/inbox"))
        ).awaitTermination()
        return target.read()

    if not folder.exists("backlog"):
        history = _with_delivery_batch(
            source.read(spark, source_dir), source.arrival, num_batches
        )
        staging_dir = f"backlog-{uuid4().hex}"
        history.write.partitionBy("delivery").parquet(f"{folder.path}/{staging_dir}")
        folder.make("inbox")
        folder.move(staging_dir, "backlog")

    inbox_stream = source.stream(spark, f"{folder.path}/inbox")
    backlog = folder.glob("backlog/delivery=*")
    for partition_dir in backlog:
        folder.move(partition_dir, partition_dir.replace("backlog/", "inbox/"))
        target.start(inbox_stream).awaitTermination()
    if not backlog:
        target.start(inbox_stream).awaitTermination()
    return target.read()


def _with_delivery_batch(
    history: DataFrame, arrival_col: str, num_batches: int
) -> DataFrame:
    """Add `delivery`, the arrival-time bucket, zero-padded so partitions sort chronologically."""
    epoch_seconds = unix_seconds(col(arrival_col).cast("timestamp"))
    start, end = (
        history.agg(F.min(epoch_seconds), F.max(epoch_seconds)).fillna(0).first()
    )
    bucket = coalesce(
        width_bucket(epoch_seconds, lit(start), lit(end + 1), num_batches), lit(1)
    )
    return history.withColumn(
        "delivery", lpad(bucket.cast("string"), len(str(num_batches)), "0")
    )
