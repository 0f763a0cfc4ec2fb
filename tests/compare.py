"""Helpers for comparing Spark results with DuckDB and inspecting query plans."""

import importlib.util
import math
from collections.abc import Callable
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema


def get_reference_sql(job: Callable) -> str | None:
    """Return a job's reference SQL, or None if it has no exact SQL equivalent."""
    module = f"{job.__module__}_sql"
    if importlib.util.find_spec(module) is None:
        return None
    return getattr(importlib.import_module(module), job.__name__.upper(), None)


def run_sql(sql: str, source_dir: str) -> pa.Table:
    """Run DuckDB SQL against the raw tables in `source_dir`."""
    with duckdb.connect() as conn:
        for table_path in Path(source_dir).glob("*.parquet"):
            conn.read_parquet(str(table_path)).create_view(table_path.stem)
        return conn.sql(sql).to_arrow_table()


def assert_matches_sql(result: DataFrame, sql: str, source_dir: str) -> None:
    """Assert that schema and rows match the SQL result, ignoring row order and float rounding."""
    expected = run_sql(sql, source_dir)
    expected_schema = from_arrow_schema(expected.schema, prefer_timestamp_ntz=True)
    assert result.schema.simpleString() == expected_schema.simpleString()
    actual_rows = _to_sorted_rows(result.toArrow())
    expected_rows = _to_sorted_rows(expected)
    assert len(actual_rows) == len(expected_rows)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert all(
            map(_same, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect `columns` (default: all) of a small DataFrame as tuples, ascending, nulls last."""
    rows = [tuple(row) for row in df.select(*(columns or df.columns)).collect()]
    return sorted(rows, key=_order)


def get_executed_plan(df: DataFrame) -> str:
    """Execute the query and return its final physical plan, omitting AQE's initial plans."""
    df.collect()
    plan_lines, initial_plan_depth = [], None
    for line in df._jdf.queryExecution().executedPlan().toString().splitlines():
        depth = len(line) - len(line.lstrip(" :"))
        if initial_plan_depth is not None and depth > initial_plan_depth:
            continue
        initial_plan_depth = depth if "== Initial Plan ==" in line else None
        plan_lines.append(line)
    return "\n".join(plan_lines)


def _to_sorted_rows(table: pa.Table) -> list[tuple]:
    return sorted(zip(*(column.to_pylist() for column in table.columns)), key=_order)


def _order(value: object) -> tuple:
    if isinstance(value, dict):
        value = list(value.values())
    if isinstance(value, (list, tuple)):
        return (False, tuple(map(_order, value)))
    return (value is None, value)


def _same(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-12)
    return actual == expected
