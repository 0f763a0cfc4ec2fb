"""Join helpers for skewed data."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    floor,
    lit,
    map_from_entries,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from tallyfold.functions.keys import all_null_safe_equal

# Maximum number of keys to broadcast, which limits the hash table built on the driver.
BROADCAST_KEYS = 2_000_000


def lookup_join(
    rows: DataFrame, lookup: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join potentially skewed `rows` to a `lookup` table with one row per join key.

    Spark broadcasts the lookup if it is small enough at runtime, and otherwise splits skewed
    partitions across tasks. Splitting requires both sides to come directly from a shuffle, which
    is not true of a lookup just grouped by the join key. The rebalance hint adds that shuffle.
    """
    return rows.join(lookup.hint("rebalance"), list(on), how)


def salted_lookup_join(
    rows: DataFrame, lookup: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Inner join like `lookup_join`, salting hot keys regardless of the session's skew settings.

    This needs an extra pass to count rows per key. A key gets one salt per shuffle partition it
    would fill. There are fewer hot keys than partitions, which bounds their broadcast size.
    """
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    counts = rows.groupBy(*on).agg(count("*").alias("_rows"))
    salt_factor = floor(
        col("_rows") * num_partitions / counts.select(F.sum("_rows")).scalar()
    )
    hot_keys = broadcast(
        counts.select(*on, salt_factor.alias("_salts")).filter("_salts > 1")
    )

    num_salts = coalesce("_salts", lit(1))
    salt = pmod(xxhash64(*rows.columns), num_salts)
    salts = sequence(lit(0), num_salts - 1)
    salted_df = rows.join(hot_keys, list(on), "left").select(
        *rows.columns, salt.alias("_salt")
    )
    replicated_df = lookup.join(hot_keys, list(on), "left").withColumn(
        "_salt", explode(salts)
    )
    return salted_df.join(replicated_df, [*on, "_salt"]).drop("_salt", "_salts")


def broadcast_if_small(keys: DataFrame) -> DataFrame:
    """Hint a broadcast join if the materialized `keys` table is small, else a sort-merge join.

    Uses the row count, since file size is a poor estimate of in-memory size.
    """
    return broadcast(keys) if keys.count() <= BROADCAST_KEYS else keys.hint("merge")


def lookup_period_aggregate(df: DataFrame, period: str, agg_expr: Column) -> Column:
    """Aggregate `df` by `period` and return a column that looks up the value for a row's period.

    A join or window on the period would send all its rows to one task. Instead, a scalar subquery
    gives every task a small map with one entry per calendar period.
    """
    aggregated_df = df.groupBy(period).agg(agg_expr.alias("value"))
    period_map = aggregated_df.select(
        map_from_entries(collect_list(struct(period, "value")))
    )
    return period_map.scalar()[col(period)]


def null_safe_join(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str
) -> DataFrame:
    """Perform an inner, left, semi or anti join that treats null keys as equal."""
    aliases = {name: f"_right_{name}" for name in on}
    condition = all_null_safe_equal(on, list(aliases.values()))
    return left.join(right.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )
