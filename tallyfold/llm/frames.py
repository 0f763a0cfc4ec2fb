"""Shared DataFrame helpers for the operators that avoid collisions with input column names."""

from collections.abc import Callable, Iterator, Mapping
from contextlib import ExitStack, contextmanager
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    explode,
    floor,
    lit,
    sequence,
    shiftrightunsigned,
    spark_partition_id,
    struct,
    xxhash64,
    zeroifnull,
)

from tallyfold.runtime.scratch import Interim, checkpoint_to_files

ROW_KEY = ("doc_key", "variant")
ROW_KEY_SCHEMA = "doc_key BIGINT, variant INT"

# A hash table with this many keys takes about 100 MB.
MAX_BROADCAST_KEYS = 2_000_000


def row_key(*content_cols: str) -> dict[str, Column]:
    """Build key columns that distinguish rows by content when `doc_id` is null or duplicated."""
    doc_key = coalesce(col("doc_id").cast("bigint"), xxhash64(*content_cols))
    return dict(zip(ROW_KEY, (doc_key, F.hash(*content_cols)), strict=True))


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    """Alias each column to its key in the mapping."""
    return [column.alias(name) for name, column in columns.items()]


def temp_column_name() -> str:
    """Generate a unique temporary column name that will not collide with input columns."""
    return f"_{uuid4().hex}"


def add_struct_fields(rows: DataFrame, struct_col: Column) -> DataFrame:
    """Add the fields of `struct_col` as top-level columns, replacing any of the same name."""
    temp_col = temp_column_name()
    rows = rows.withColumn(temp_col, struct_col)
    field_names = rows.schema[temp_col].dataType.names
    return rows.withColumns({name: col(temp_col)[name] for name in field_names}).drop(
        temp_col
    )


def enrich_from_lookup(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Mapping[str, Column],
    build_result: Callable[[Column], Column],
    how: str = "left",
) -> DataFrame:
    """Join `rows` to `lookup` and add the fields of the struct returned by `build_result`.

    `keys` maps each join key column of `lookup` to an expression over `rows`. `build_result`
    receives the matching lookup row as a struct, or null if there is no match. As in
    `add_struct_fields`, existing columns of the same name are replaced.
    """
    match_col = temp_column_name()
    key_cols = {name: temp_column_name() for name in keys}
    keyed = rows.withColumns({key_cols[name]: value for name, value in keys.items()})
    join_conditions = [col(key_cols[name]) == col(match_col)[name] for name in keys]
    joined = keyed.join(
        lookup.select(struct(*lookup.columns).alias(match_col)), join_conditions, how
    )
    return add_struct_fields(joined, build_result(col(match_col))).drop(
        match_col, *key_cols.values()
    )


def enrich_from_lookup_salted(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Mapping[str, Column],
    build_result: Callable[[Column], Column],
    counts: DataFrame,
    how: str = "left",
) -> DataFrame:
    """Apply `enrich_from_lookup` with salting for skewed keys. `counts` has each key's `count`.

    A hot key gets one salt per shuffle partition it would fill. There are fewer hot keys than
    partitions, which bounds the size of their broadcast. The salt is derived from the input
    partition ID, so it also distributes identical rows and is stable across task retries.
    """
    n_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_salts = floor(
        col("count") / counts.select(F.sum("count")).scalar() * n_partitions
    )
    hot_keys = broadcast(
        checkpoint_to_files(
            counts.select(*keys, n_salts.alias("salts")).filter("salts > 1")
        )
    )
    salt_col = temp_column_name()

    def assign_salt(match: Column) -> Column:
        return struct(zeroifnull(spark_partition_id() % match["salts"]).alias(salt_col))

    all_salts = explode(sequence(lit(0), zeroifnull(col("salts") - 1)))
    salted_lookup = lookup.join(hot_keys, list(keys), "left").select(
        *lookup.columns, all_salts.alias("salt")
    )
    salted_rows = enrich_from_lookup(rows, hot_keys, keys, assign_salt)
    salted_keys = {**keys, "salt": col(salt_col)}
    return enrich_from_lookup(
        salted_rows, checkpoint_to_files(salted_lookup), salted_keys, build_result, how
    ).drop(salt_col)


def filter_by_key(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Mapping[str, Column],
    how: str = "left_semi",
) -> DataFrame:
    """Semi or anti join on integer `keys`, broadcasting small key sets to avoid shuffling `rows`.

    The distinct keys of `lookup` are counted first. Above `MAX_BROADCAST_KEYS`, both sides are
    shuffled.
    """
    distinct_keys = checkpoint_to_files(lookup.select(*keys).distinct()).toDF(
        *(temp_column_name() for _ in keys)
    )
    join_conditions = [
        key == col(name)
        for key, name in zip(keys.values(), distinct_keys.columns, strict=True)
    ]
    can_broadcast = distinct_keys.count() <= MAX_BROADCAST_KEYS
    return rows.join(
        broadcast(distinct_keys) if can_broadcast else distinct_keys,
        join_conditions,
        how,
    )


def deterministic_uniform(*cols: Column | str) -> Column:
    """Hash `cols` to a pseudo-random number in [0, 1) that is stable across retries."""
    return shiftrightunsigned(xxhash64(*cols), 11) / 2.0**53


@contextmanager
def working_tables(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function like `checkpoint_to_files` whose files are deleted when the context exits."""
    with ExitStack() as stack:
        yield lambda rows: stack.enter_context(Interim(spark)).hold(rows)
