"""The specification of a modelled table: its schema, partitioning and constraints."""

import re
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field
from functools import cached_property

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    lit,
    raise_error,
    to_json,
    when,
)
from pyspark.sql.types import StructType

from tallyfold.functions.keys import all_not_null
from tallyfold.operators.quality import (
    ConstraintViolation,
    find_domain_violations,
    find_key_violations,
    assert_no_violations,
)
from tallyfold.operators.scd import (
    SCD2Spec,
    find_invalid_ranges,
    classify_range_violation,
)


@dataclass(frozen=True)
class TableSpec:
    """The schema, partitioning and constraints of a stored table.

    Attributes:
        name: The table's directory name within a warehouse.
        schema: The schema as a DDL string.
        key: The primary key columns, if any: non-null and unique in combination.
        nullable_key: Whether to allow nulls in the key, treating them as regular values.
        partition_by: The partition columns. Partitions can be overwritten individually.
        labels: The allowed values of each categorical column.
        ranges: The SCD Type 2 spec, if any. The key is then the entity plus the range start.
        rules: Custom checks by name. Each takes a DataFrame and returns the violating rows.
    """

    name: str
    schema: str
    key: Sequence[str]
    nullable_key: bool = False
    partition_by: Sequence[str] = ()
    labels: Mapping[str, Sequence[str]] = field(default_factory=dict)
    ranges: SCD2Spec | None = None
    rules: Mapping[str, Callable[[DataFrame], DataFrame]] = field(default_factory=dict)

    @cached_property
    def struct(self) -> StructType:
        """The parsed schema."""
        return StructType.fromDDL(self.schema)

    @property
    def sort_order(self) -> list[str]:
        """The columns that each file is sorted by."""
        return list(dict.fromkeys([*self.partition_by, *self.key]))

    def empty(self, spark: SparkSession) -> DataFrame:
        """Return an empty DataFrame with the table's schema."""
        null_cols = [
            lit(None).cast(column.dataType).alias(column.name) for column in self.struct
        ]
        return spark.range(0).select(*null_cols).limit(0)

    def conform(self, df: DataFrame) -> DataFrame:
        """Conform `df` to the schema, matching columns and nested fields by name."""
        df = df.select(*self.struct.names)
        # `to` rebuilds every array element by element, even when the types already match.
        schema_matches = df.schema.simpleString() == self.struct.simpleString()
        return df if schema_matches else df.to(self.struct)

    def check(self, df: DataFrame, guarded: bool = False) -> None:
        """Raise `ConstraintViolation` if `df` violates a key, domain, range or custom constraint.

        If `guarded` is set, `guard` validated the rows on write, so only the custom rules run.
        """
        violations = {} if guarded else self._findings(df)
        violations |= {name: rule(df) for name, rule in self.rules.items()}
        if violations:
            assert_no_violations(self.name, violations)

    @contextmanager
    def guard(self, df: DataFrame) -> Iterator[DataFrame]:
        """Yield `df` with inline key, domain and range checks that run as the block evaluates it.

        This adds no shuffle if `df` is already partitioned by a subset of the key.
        """
        prefix = f"{self.name} refused; "
        row_json = to_json(F.struct(*self.key, *self.labels))
        error_expr = raise_error(concat(lit(prefix), "_problem", lit(": "), row_json))
        assertion = when(col("_problem").isNotNull(), error_expr).otherwise(True)
        try:
            yield df.withColumn("_problem", self._problem()).filter(assertion).drop(
                "_problem"
            )
        except (PySparkException, Py4JJavaError) as error:
            if match := re.search(rf"{re.escape(prefix)}.*}}", str(error)):
                raise ConstraintViolation(match[0]) from None
            raise

    def _findings(self, df: DataFrame) -> dict[str, DataFrame]:
        violations = {}
        if self.ranges:
            violations["ranges"] = find_invalid_ranges(df, self.ranges)
        elif self.key:
            bad_keys = find_key_violations(df, self.key)
            violations["key"] = (
                bad_keys.filter("row_count > 1") if self.nullable_key else bad_keys
            )
        for column, allowed_values in self.labels.items():
            violations[f"labels of {column}"] = find_domain_violations(
                df, column, allowed_values
            )
        return violations

    def _problem(self) -> Column:
        checks = [lit(None).cast("string")]
        if self.ranges:
            checks.append(classify_range_violation(self.ranges))
        elif self.key:
            # Follow the file sort order so that the check and the write share one sort.
            key_window = Window.partitionBy(
                *(name for name in self.sort_order if name in self.key)
            )
            checks.append(when(count("*").over(key_window) > 1, "duplicate_key"))
            if not self.nullable_key:
                checks.append(when(~all_not_null(self.key), "null_key"))
        for column, allowed_values in self.labels.items():
            checks.append(
                when(~col(column).isin(list(allowed_values)), f"labels of {column}")
            )
        return coalesce(*checks)
