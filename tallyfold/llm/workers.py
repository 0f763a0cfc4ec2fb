"""Helpers for running NumPy code on the Arrow batches of a DataFrame."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from importlib.resources import files
from importlib.resources.abc import Traversable
from io import BytesIO
from weakref import WeakSet
from zipfile import ZipFile

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyfold.runtime.files import resolve_hadoop_path
from tallyfold.runtime.scratch import new_scratch_path

# A columnar batch of output rows: one Arrow array, NumPy array or list per column.
Columns = Sequence[pa.Array | np.ndarray | list]

_MAX_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_contexts_with_package = WeakSet()


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Stream each partition's Arrow batches through `func` and return the rows it yields."""
    _configure_session(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (_to_record_batch(columns, arrow_schema) for columns in func(batches))

    return df.mapInArrow(process_partition, schema)


def map_batches(
    df: DataFrame, func: Callable[..., Iterable[Columns]], schema: str
) -> DataFrame:
    """Call `func` with the columns of each Arrow batch and return the rows it yields."""
    return map_partitions(
        df,
        lambda batches: (out for batch in batches for out in func(*batch.columns)),
        schema,
    )


def map_cogroups(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.Table, pa.Table], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Cogroup both DataFrames by `keys` and apply `func`. Each cogroup must fit in memory."""
    _configure_session(left.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_cogroup(left_table: pa.Table, right_table: pa.Table) -> pa.Table:
        batches = [
            _to_record_batch(columns, arrow_schema)
            for columns in func(left_table, right_table)
        ]
        return pa.Table.from_batches(batches, arrow_schema)

    return (
        left.groupBy(*keys)
        .cogroup(right.groupBy(*keys))
        .applyInArrow(process_cogroup, schema)
    )


def map_to_struct(
    func: Callable[..., Iterable[Columns]], schema: str, *input_cols: Column
) -> Column:
    """Build a struct column from `func`, which must yield one row per input row, in order."""
    _configure_session(SparkSession.active())
    struct_type = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(struct_type)

    def process_batch(*columns: pa.Array) -> pa.Array:
        batches = [_to_record_batch(out, arrow_schema) for out in func(*columns)]
        return (
            pa.Table.from_batches(batches, arrow_schema)
            .to_struct_array()
            .combine_chunks()
        )

    # Mark the UDF nondeterministic so Spark does not re-evaluate it for each filter on its result.
    return arrow_udf(process_batch, struct_type).asNondeterministic()(*input_cols)


def build_list_array(values: pa.Array | np.ndarray, sizes: np.ndarray) -> pa.ListArray:
    """Split `values` into a list array in which row `i` holds the next `sizes[i]` elements."""
    return pa.ListArray.from_arrays(
        np.append(0, np.cumsum(sizes)).astype(np.int32), values
    )


def _to_record_batch(columns: Columns, arrow_schema: pa.Schema) -> pa.RecordBatch:
    arrays = []
    for values, field in zip(columns, arrow_schema, strict=True):
        if isinstance(values, np.ndarray) and values.dtype == np.uint64:
            values = values.view(np.int64)
        is_arrow = isinstance(values, pa.Array)
        arrays.append(
            values.cast(field.type) if is_arrow else pa.array(values, field.type)
        )
    return pa.RecordBatch.from_arrays(arrays, schema=arrow_schema)


def _configure_session(spark: SparkSession) -> None:
    """Set a default Arrow batch size and distribute this package once per SparkContext.

    A text batch is copied several times, across the JVM, the Python worker and off-heap memory.
    Batches are therefore kept small, unless the session already sets a size.
    """
    if spark.conf.get(_MAX_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_MAX_BATCH_BYTES_KEY, "8m")
    if spark.sparkContext not in _contexts_with_package:
        _distribute_package(spark)
        _contexts_with_package.add(spark.sparkContext)


def _distribute_package(spark: SparkSession) -> None:
    """Make this library importable on every executor, including those added later."""
    zip_buffer = BytesIO()
    with ZipFile(zip_buffer, "w") as archive:
        _add_sources(archive, files("tallyfold"), "tallyfold")
    fs, path = resolve_hadoop_path(spark, f"{new_scratch_path(spark, 'code')}.zip")
    stream = fs.create(path, False)
    try:
        stream.write(zip_buffer.getvalue())
    finally:
        stream.close()
    spark.sparkContext.addPyFile(path.toString())


def _add_sources(archive: ZipFile, source_dir: Traversable, archive_path: str) -> None:
    for entry in source_dir.iterdir():
        if entry.is_dir():
            _add_sources(archive, entry, f"{archive_path}/{entry.name}")
        elif entry.name.endswith(".py"):
            archive.writestr(f"{archive_path}/{entry.name}", entry.read_bytes())
