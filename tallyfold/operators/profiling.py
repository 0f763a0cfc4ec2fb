"""Data profiling helpers for inspecting a table before a backfill or after a load."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, count


def time_range(df: DataFrame, column: str, suffix: str = "seen") -> DataFrame:
    """Return one row with the min and max of `column` as `first_<suffix>` and `last_<suffix>`."""
    return first_last_seen(df, [], column, suffix)


def first_last_seen(
    df: DataFrame, keys: Sequence[str], column: str, suffix: str = "seen"
) -> DataFrame:
    """Return the `time_range` per key. Null keys form a group; null timestamps are ignored."""
    return df.groupBy(*keys).agg(
        F.min(column).alias(f"first_{suffix}"), F.max(column).alias(f"last_{suffix}")
    )


def array_length_histogram(
    df: DataFrame, column: str, group_by: Sequence[str] = ()
) -> DataFrame:
    """Return `row_count` per `array_length`. A group with equal-length arrays yields one row."""
    length = array_size(column).alias("array_length")
    return df.groupBy(*group_by, length).agg(count("*").alias("row_count"))
