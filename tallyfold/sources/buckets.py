"""Bucketed snapshot tables that let nightly loads avoid shuffling the previous snapshot."""

from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from tallyfold.runtime.files import Folder
from tallyfold.sources.spec import TableSpec
from tallyfold.sources.warehouse import Table, Warehouse


def estimate_bucket_count(
    size_bytes: int, num_cores: int, bucket_bytes: int = 2**27
) -> int:
    """Return a bucket count large enough to hold `size_bytes` and use every core.

    The count is rounded up to a power of two so that it rarely changes.
    """
    return 2 ** max(size_bytes // bucket_bytes, num_cores - 1).bit_length()


class BucketedTable(Table):
    """A table whose partitions are each split into `buckets` files by a hash of `bucket_by`.

    Joining a single partition or validating its key then needs no shuffle. Spark reads bucketing
    metadata only from the catalog, so each read and write briefly registers an external table.
    The bucket count is part of the table's directory name because files must be read with the
    count they were written with.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        spec: TableSpec,
        bucket_by: Sequence[str],
        buckets: int,
    ):
        super().__init__(
            warehouse.spark, f"{warehouse.path}/{spec.name}_{buckets}_buckets", spec
        )
        self.bucket_by = list(bucket_by)
        self.buckets = buckets

    @classmethod
    def stored(
        cls, warehouse: Warehouse, spec: TableSpec, bucket_by: Sequence[str]
    ) -> list["BucketedTable"]:
        """Return the existing tables for `spec`, one per bucket count."""
        names = Folder(warehouse.spark, warehouse.path).glob(
            f"{spec.name}_[0-9]*_buckets"
        )
        tables = (
            cls(warehouse, spec, bucket_by, int(name.split("_")[-2])) for name in names
        )
        return [table for table in tables if table.exists()]

    def align(self, df: DataFrame) -> DataFrame:
        """Repartition `df` to match the table's bucketing before a join or write."""
        return df.repartition(self.buckets, *self.bucket_by)

    def _save(self, writer: DataFrameWriter, path: str) -> None:
        with self._external_table() as table_name:
            bucketed_writer = writer.bucketBy(self.buckets, self.bucket_by).sortBy(
                self.bucket_by
            )
            bucketed_writer.saveAsTable(table_name, format="parquet", path=path)

    def _scan(self, folders: Iterable[str | None]) -> DataFrame:
        folders = [folder for folder in folders if folder]
        if len(folders) != 1:
            return super()._scan(folders)
        partition = dict(
            unquote(segment).split("=", 1) for segment in folders[0].split("/")[2:]
        )
        data_schema = StructType(
            [col for col in self.spec.struct if col.name not in partition]
        )
        location = f"{self.folder.path}/{folders[0]}".replace("'", r"\'")
        with self._external_table() as table_name:
            self.spark.sql(
                f"""CREATE TABLE {table_name} ({data_schema.toDDL()}) USING parquet
                CLUSTERED BY ({", ".join(self.bucket_by)}) INTO {self.buckets} BUCKETS
                LOCATION '{location}'"""
            )
            df = self.spark.table(table_name)
        for column, value in partition.items():
            df = df.withColumn(
                column, lit(value).cast(self.spec.struct[column].dataType)
            )
        return df.select(*self.spec.struct.names)

    @contextmanager
    def _external_table(self) -> Iterator[str]:
        """Yield a unique name for an external table, and drop it on exit. Its files are kept."""
        table_name = f"{self.spec.name}_{uuid4().hex}"
        try:
            yield table_name
        finally:
            self.spark.sql(f"DROP TABLE IF EXISTS {table_name}")
