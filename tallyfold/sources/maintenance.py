"""Table maintenance: reset and compaction."""

from functools import reduce
from math import ceil

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, col, concat_ws, count, lit, xxhash64

from tallyfold.operators.quality import ConstraintViolation
from tallyfold.runtime.sizing import estimate_task_count
from tallyfold.sources.warehouse import Partition, Table


def reset_table(table: Table, recreate: bool = False) -> None:
    """Truncate the table, or create it empty if it does not exist.

    An existing table keeps its stored schema unless `recreate` is set, which drops it first.
    """
    if recreate:
        table.drop()
    if table.exists():
        table.truncate()
    else:
        table.create()


def compact(table: Table, file_bytes: int = 2**27) -> None:
    """Compact a table into fewer files, each covering a contiguous key range.

    Shuffles scatter similar rows, which hurts compression and makes lookups scan every file. Each
    partition gets one file per `file_bytes` of its current size, or more if a task could not sort
    that many rows, but always fewer than it has now (minimum one). Each file is written by its own
    task. The new files are published only after their checksum matches the original data.
    """
    spec, original_df = table.spec, table.read()
    sort_cols = spec.key or original_df.columns
    small_partitions = []
    dfs = []
    partition_key = concat_ws(
        "/", *(col(name).cast("string") for name in spec.partition_by)
    )
    row_counts = dict(original_df.groupBy(partition_key).count().collect())
    for partition in table.partitions():
        size_bytes, num_files, _ = table.footprint(partition)
        num_tasks = estimate_task_count(row_counts.get(_format_partition(partition), 0))
        target_files = min(max(ceil(size_bytes / file_bytes), num_tasks), num_files - 1)
        if target_files > 1:
            dfs.append(
                table.read([partition]).repartitionByRange(target_files, *sort_cols)
            )
        else:
            small_partitions.append(partition)
    # Assign one task per small partition. Hash partitioning would send several partitions to the
    # same task and leave other tasks empty.
    small_keys = lit([_format_partition(p) for p in small_partitions]).cast(
        "array<string>"
    )
    task_id = (array_position(small_keys, partition_key) - 1).cast("int")
    dfs.append(
        table.read(small_partitions).repartitionById(
            max(len(small_partitions), 1), task_id
        )
    )
    staged = table.stage(reduce(DataFrame.union, dfs))
    if _compute_checksum(staged.rows) != _compute_checksum(original_df):
        raise ConstraintViolation(f"compacting {table.spec.name} would change its rows")
    table.publish(staged)


def _format_partition(partition: Partition) -> str:
    return "/".join(
        map(str, partition if isinstance(partition, tuple) else (partition,))
    )


def _compute_checksum(df: DataFrame) -> Row:
    """Return an order-independent checksum: the row count and the exact sum of row hashes."""
    return df.agg(
        count("*"), F.sum(xxhash64(*df.columns).cast("decimal(38,0)"))
    ).first()
