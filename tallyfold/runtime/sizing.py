"""Task sizing based on row count rather than compressed data size."""

from collections.abc import Sequence
from math import ceil

from pyspark.sql import DataFrame

# Sorting this many rows, each with its accumulated history, takes a few hundred MB.
ROWS_PER_TASK = 500_000


def estimate_task_count(row_count: int) -> int:
    """Return the number of tasks needed for each to sort its partition in memory."""
    return ceil(row_count / ROWS_PER_TASK)


def repartition_for_row_count(
    rows: DataFrame, keys: Sequence[str], row_count: int
) -> DataFrame:
    """Repartition `rows` by `keys`, sized for a downstream step that holds `row_count` rows.

    AQE coalesces shuffle partitions by compressed size, down to one per core, without accounting
    for downstream row expansion. If one partition per core is enough, `rows` is returned as is.
    """
    spark = rows.sparkSession
    num_tasks = estimate_task_count(row_count)
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    if num_tasks <= min(spark.sparkContext.defaultParallelism, shuffle_partitions):
        return rows
    # Avoid the default partition count: Spark would drop the shuffle as redundant with its own
    # and coalesce the partitions anyway.
    return rows.repartition(
        num_tasks + 1 if num_tasks == shuffle_partitions else num_tasks, *keys
    )
