"""Filtering, sorting and ranking operators for snapshot tables."""

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    get,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    shiftright,
    xxhash64,
)

from tallyfold.runtime.scratch import checkpoint_preserving_partitions

# monotonically_increasing_id() stores the row index within a partition in its low 33 bits.
_ROW_BITS = 33
_SHUFFLE_PARTITIONS_CONF = "spark.sql.shuffle.partitions"


def filter_by_period(
    df: DataFrame, period: str, value: object, up_to: bool = False
) -> DataFrame:
    """Filter to one period or, with `up_to`, to all periods up to and including it."""
    return df.filter(col(period) <= lit(value) if up_to else col(period) == lit(value))


def collect_periods(df: DataFrame, period: str) -> set:
    """Collect a table's distinct periods. The set is small, and its literals prune other scans."""
    return {value for (value,) in df.select(period).distinct().collect()}


def lookup_entity(
    df: DataFrame, key_values: Mapping[str, object], period: str, value: object
) -> DataFrame:
    """Return one entity's row in one snapshot. Literal predicates are pushed down to the scan."""
    filtered = filter_by_period(df, period, value)
    for key, key_value in key_values.items():
        filtered = filtered.filter(col(key) == lit(key_value))
    return filtered


def sort_snapshots(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Sort all rows in ascending order, nulls last."""
    return df.orderBy(*map(asc_nulls_last, order_by))


def top_n_per_group(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the first `n` rows of each group, with their 1-based rank in `rank_col`.

    Each group is first ranked within as many hash buckets as there are shuffle partitions, so its
    final task sees only the top rows of each bucket, however large `n` is.
    """
    num_buckets = int(df.sparkSession.conf.get(_SHUFFLE_PARTITIONS_CONF))
    for partition_cols in (
        [*group_by, pmod(xxhash64(*df.columns), num_buckets)],
        group_by,
    ):
        rank = row_number().over(Window.partitionBy(*partition_cols).orderBy(*order_by))
        df = df.withColumn(rank_col, rank).filter(col(rank_col) <= n)
    return df


def add_global_row_number(
    df: DataFrame,
    order_by: Sequence[str],
    output_col: str,
    max_ranges: int | None = None,
) -> DataFrame:
    """Sort all rows into at most `max_ranges` range partitions and number them from 1.

    Rows are numbered within each partition, and only partition sizes are collected. Partitions
    are checkpointed first, so executor loss cannot change their bounds between the two passes.
    """
    order = [asc_nulls_last(column) for column in order_by]
    exceeds_max = (
        max_ranges is not None
        and int(df.sparkSession.conf.get(_SHUFFLE_PARTITIONS_CONF)) > max_ranges
    )
    partitioned = (
        df.repartitionByRange(max_ranges, *order)
        if exceeds_max
        else df.repartitionByRange(*order)
    )
    checkpointed = checkpoint_preserving_partitions(
        partitioned.sortWithinPartitions(*order).withColumn(
            output_col, monotonically_increasing_id()
        )
    )
    partition_id = shiftright(output_col, _ROW_BITS).cast("int")
    sizes = dict(checkpointed.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (sizes.get(i, 0) for i in range(max(sizes, default=0))), initial=1
    )
    offset = get(lit(list(offsets)).cast("array<bigint>"), partition_id)
    return checkpointed.withColumn(
        output_col, offset + col(output_col).bitwiseAND(2**_ROW_BITS - 1)
    )
