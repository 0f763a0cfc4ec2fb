"""Data quality checks for primary keys and allowed values, since Parquet enforces neither.

Every audit counts with a grouped aggregate, so a key with millions of duplicates is reduced to one
row per task before the shuffle.
"""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, count, first, lit, struct, to_json, when

from tallyfold.functions.keys import all_not_null

_MAX_ERROR_EXAMPLES = 5


class ConstraintViolation(ValueError):
    """Raised when rows violate a data quality constraint."""


def find_key_violations(
    df: DataFrame, keys: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Return null or duplicate keys, with their `row_count` and `problem`.

    `extra_aggs` are additional aggregates to report for each violating key.
    """
    return (
        df.groupBy(*keys)
        .agg(count("*").alias("row_count"), *extra_aggs)
        .filter(~all_not_null(keys) | (col("row_count") > 1))
        .withColumn(
            "problem", when(all_not_null(keys), "duplicate_key").otherwise("null_key")
        )
    )


def find_key_conflicts(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Like `find_key_violations`, but label duplicates `copies` if identical, else `conflict`."""
    violation_type = (
        when(~all_not_null(keys), "null_key")
        .when(col("version_count") > 1, "conflict")
        .when(col("row_count") > 1, "copies")
    )
    return (
        df.groupBy(*df.columns)
        .agg(count("*").alias("_copies"))
        .groupBy(*keys)
        .agg(F.sum("_copies").alias("row_count"), count("*").alias("version_count"))
        .withColumn("problem", violation_type)
        .filter(col("problem").isNotNull())
    )


def tag_key_problems(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add a `problem` column, null for rows with a unique, non-null key. Requires one shuffle.

    All rows with a duplicate key are tagged, since the correct one cannot be determined. They are
    shuffled to the same task, so drop exact duplicates first. Rows with a null key column need no
    count and are salted across tasks to avoid skew.
    """
    salt = when(all_not_null(keys), 0).otherwise(F.hash(*df.columns))
    is_duplicate = count("*").over(Window.partitionBy(*keys, salt)) > 1
    violation_type = when(~all_not_null(keys), "null_key").when(
        is_duplicate, "duplicate_key"
    )
    return df.withColumn("problem", violation_type)


def filter_unique_key_rows(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows whose key is non-null and occurs exactly once."""
    value_aggs = (first(name).alias(name) for name in df.columns if name not in keys)
    return (
        df.filter(all_not_null(keys))
        .groupBy(*keys)
        .agg(count("*").alias("_rows"), *value_aggs)
        .filter(col("_rows") == 1)
        .select(*df.columns)
    )


def find_domain_violations(
    df: DataFrame, column: str, allowed_values: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Return non-null values not in `allowed_values`, with `row_count` and any `extra_aggs`."""
    invalid_df = df.filter(
        col(column).isNotNull() & ~col(column).isin(list(allowed_values))
    )
    return invalid_df.groupBy(column).agg(count("*").alias("row_count"), *extra_aggs)


def assert_no_violations(
    dataset_name: str, violations: Mapping[str, DataFrame]
) -> None:
    """Run the named checks as one query and raise `ConstraintViolation` if any returns rows."""
    message_dfs = [
        df.select(concat(lit(f"{rule}: "), to_json(struct("*"))).alias("finding"))
        for rule, df in violations.items()
    ]
    rows = (
        reduce(DataFrame.union, message_dfs)
        .orderBy("finding")
        .take(_MAX_ERROR_EXAMPLES)
    )
    if rows:
        raise ConstraintViolation(
            f"{dataset_name} refused; " + "; ".join(r.finding for r in rows)
        )
