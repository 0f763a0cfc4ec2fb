"""Base classes for streaming tables: query startup and exactly-once writes."""

from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from tallyfold.session import default_settings, is_local_mode
from tallyfold.sources.raw import Source
from tallyfold.sources.spec import TableSpec
from tallyfold.sources.warehouse import Warehouse

# Per-user state is too large for the default state store, which uses the JVM heap.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"


class StreamingTable(ABC):
    """A warehouse table updated incrementally from a stream of `source` rows.

    Spark replays a micro-batch after a failure, so writes must be idempotent. `changes` therefore
    emits the full new value of every affected key, never a delta.
    """

    source: Source
    spec: TableSpec

    def __init__(self, warehouse: Warehouse):
        self.warehouse = warehouse
        self.table = warehouse.table(self.spec)

    @abstractmethod
    def changes(self, source_stream: DataFrame) -> DataFrame:
        """Transform the source stream into the change stream passed to `store`."""

    def store(self, batch: DataFrame, batch_id: int) -> None:
        """Upsert a micro-batch of changes, rewriting only the affected partitions."""
        self.table.merge(batch)

    def read(self) -> DataFrame:
        """Return the table as of the last written batch."""
        return self.table.read()

    def start(
        self, source_stream: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start the streaming query, resuming from its checkpoint.

        With a trigger `interval` such as '5 minutes', the query keeps running. Without one, it
        processes all available data and stops.
        """
        if not self.table.exists():
            self.table.create()
        trigger = (
            {"availableNow": True} if interval is None else {"processingTime": interval}
        )
        with default_settings(
            source_stream.sparkSession, _get_state_settings(source_stream.sparkSession)
        ):
            return (
                self.changes(source_stream)
                .writeStream.outputMode("update")
                .foreachBatch(self.store)
                .option("checkpointLocation", f"{self.table.folder.path}/stream")
                .trigger(**trigger)
                .start()
            )


class BatchLog:
    """A merge-on-read table whose write cost scales with batch size rather than table size.

    Each batch is written as a partition containing all rows of the changed entities, and reads
    select the latest batch per entity. The partitions are compacted into one after `fold_after`
    batches to limit read amplification.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        spec: TableSpec,
        entity_key: Sequence[str],
        fold_after: int,
    ):
        self.entity = entity_key
        self.fold_after = fold_after
        self.table = warehouse.table(
            replace(
                spec, schema=f"{spec.schema}, batch BIGINT", partition_by=("batch",)
            )
        )

    def put(self, df: DataFrame, batch_id: int) -> None:
        """Write the changed entities' rows, overwriting any previous attempt at this batch."""
        if len(self.table.partitions()) >= self.fold_after:
            self.table.replace(self.read().withColumn("batch", lit(batch_id - 1)))
        self.table.write_snapshot(df.withColumn("batch", lit(batch_id)), [batch_id])

    def read(self) -> DataFrame:
        """Return each entity's rows from the latest batch that changed it."""
        latest_batch = F.max("batch").over(Window.partitionBy(*self.entity))
        df = self.table.read().withColumn("newest", latest_batch)
        return df.filter(col("batch") == col("newest")).drop("batch", "newest")


class StreamingEntityTable(StreamingTable):
    """A streaming table backed by a `BatchLog` because its updates span the whole table."""

    entity: Sequence[str]

    def __init__(self, warehouse: Warehouse, fold_after: int = 16):
        super().__init__(warehouse)
        self.log = BatchLog(warehouse, self.spec, self.entity, fold_after)
        self.table = self.log.table

    def rows(self, batch: DataFrame) -> DataFrame:
        """Build the output rows for the entities in a micro-batch of changes."""
        return batch

    def store(self, batch: DataFrame, batch_id: int) -> None:
        """Upsert a micro-batch of changes, writing only the affected entities."""
        self.log.put(self.rows(batch), batch_id)

    def read(self) -> DataFrame:
        """Return each entity's rows from the latest batch that changed it."""
        return self.log.read()


def _get_state_settings(spark: SparkSession) -> dict[str, str]:
    """Return the default streaming query settings, used unless the session overrides them.

    Each shuffle partition has its own state store, and Spark never coalesces them. Use one per
    core, but on a cluster use at least Spark's default, since the cluster may scale out later.
    """
    cores = spark.sparkContext.defaultParallelism
    partitions = (
        cores
        if is_local_mode(spark)
        else max(cores, int(spark.conf.get(_SHUFFLE_PARTITIONS_KEY)))
    )
    return {**STATE_SETTINGS, _SHUFFLE_PARTITIONS_KEY: str(partitions)}
