"""Build typed, deduplicated transaction fact tables from detail and header records."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, count, count_if, desc, row_number

from tallyfold.functions.text import clock_minutes, has_token
from tallyfold.operators.joins import lookup_join, salted_lookup_join


def enrich_details(
    details: DataFrame,
    headers: DataFrame,
    on: Sequence[str],
    header_cols: Sequence[str],
    salted: bool = False,
) -> DataFrame:
    """Add `header_cols` to each detail row and drop details that have no header.

    Duplicate headers fan out the join; deduplicate them with `dedup_first` to avoid that. Use
    `salted` when the details may be skewed on the join key and are cheap to read twice.
    """
    join_fn = salted_lookup_join if salted else lookup_join
    return join_fn(details, headers.select(*on, *header_cols), on)


def dedup_first(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str] = ()
) -> DataFrame:
    """Deduplicate by keeping the first row per key, treating null keys as equal.

    Column names in `order_by` sort ascending with nulls last. The remaining columns break ties the
    same way, in schema order, so the result is independent of input order. Spark keeps only the
    first row per key in each task before the shuffle, so heavy duplication does not cause skew.
    """
    used_cols = {*keys, *(col for col in order_by if isinstance(col, str))}
    sort_cols = [*order_by, *(name for name in df.columns if name not in used_cols)]
    window = Window.partitionBy(*keys).orderBy(
        *(asc_nulls_last(col) if isinstance(col, str) else col for col in sort_cols)
    )
    return (
        df.withColumn("_place", row_number().over(window))
        .filter("_place = 1")
        .drop("_place")
    )


def match_flag(df: DataFrame, left: str, right: str, name: str) -> DataFrame:
    """Add a flag for whether two columns are equal, or null if either is null."""
    return df.withColumn(name, F.col(left) == F.col(right))


def token_flags(df: DataFrame, column: str, tokens: Mapping[str, str]) -> DataFrame:
    """Add a boolean column for each name in `tokens`, true if `column` contains its token."""
    text = F.col(column)
    return df.withColumns(
        {name: has_token(text, token) for name, token in tokens.items()}
    )


def clock_to_minutes(df: DataFrame, column: str, name: str) -> DataFrame:
    """Add a column of minutes parsed from 'MM:SS'. Missing or malformed values become null."""
    return df.withColumn(name, clock_minutes(F.col(column)))


def project_fact(
    df: DataFrame, dims: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    """Select the dimension columns as `dim_<name>` and the measure columns as `m_<name>`."""
    return df.select(
        *(F.col(name).alias(f"dim_{name}") for name in dims),
        *(F.col(name).alias(f"m_{name}") for name in measures),
    )


def build_fact(
    details: DataFrame,
    headers: DataFrame,
    on: Sequence[str],
    grain: Sequence[str],
    order_by: Sequence[str],
    dims: Sequence[str],
    measures: Sequence[str],
    derive: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """Build one fact row per `grain` from its first detail and the first header by `order_by`.

    `derive` adds the computed columns that `dims` and `measures` refer to. Both sides are
    deduplicated before the join to prevent fan-out.
    """
    header_cols = [name for name in headers.columns if name not in on]
    enriched_df = enrich_details(
        dedup_first(details, grain), dedup_first(headers, on, order_by), on, header_cols
    )
    return project_fact(derive(enriched_df), dims, measures)


def compute_flag_rate(df: DataFrame, keys: Sequence[str], flag_col: str) -> DataFrame:
    """Return `row_count`, `flagged_count` and `flagged_rate` per key, highest rate first."""
    return (
        df.groupBy(*keys)
        .agg(count("*").alias("row_count"), count_if(flag_col).alias("flagged_count"))
        .withColumn("flagged_rate", F.col("flagged_count") / F.col("row_count"))
        .orderBy(desc("flagged_rate"), *map(asc_nulls_last, keys))
    )
