import os
from dataclasses import replace
from datetime import date, timedelta
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, raise_error, when

from tallyfold.operators.quality import ConstraintViolation
from tallyfold.plans.players.model import PLAYERS_SCD
from tallyfold.runtime import sizing
from tallyfold.sources.coverage import Coverage
from tallyfold.sources.maintenance import compact, reset_table
from tallyfold.sources.raw import SchemaMismatchError
from tallyfold.sources.spec import TableSpec
from tallyfold.sources.warehouse import MissingTableError, Table, Warehouse
from tests.builders import make_df
from tests.compare import collect_sorted_rows

SPEC = TableSpec(
    "scores",
    "name STRING, year INT, grade STRING",
    key=("name", "year"),
    partition_by=("year",),
    labels={"grade": ("A", "B")},
)
STORED_ROWS = [("Ana", 1, "A"), ("Ana", 2, "A"), ("Bo", 2, "B"), ("Bo", 3, None)]


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, tmp_path / "a warehouse")


@pytest.fixture
def table(spark, warehouse):
    table = warehouse.table(SPEC)
    table.replace(make_df(spark, SPEC.schema, STORED_ROWS))
    return table


def test_write_snapshot_overwrites_only_target_partitions_and_clears_empty_ones(
    spark, table
):
    untouched_files = table.snapshot(1).inputFiles()
    table.write_snapshot(make_df(spark, SPEC.schema, [("Cy", 2, "A")]), [2, 3])
    assert collect_sorted_rows(table.read()) == [("Ana", 1, "A"), ("Cy", 2, "A")]
    assert table.snapshot(1).inputFiles() == untouched_files
    assert table.missing([1, 2, 3, 4]) == [4]


def test_write_snapshot_rejects_rows_outside_target_partitions(spark, table):
    with pytest.raises(ValueError, match="year=1"):
        table.write_snapshot(make_df(spark, SPEC.schema, [("Cy", 1, "A")]), [2])
    assert collect_sorted_rows(table.read()) == STORED_ROWS


@pytest.mark.parametrize(
    ("rows", "finding"),
    [
        ([("Cy", 1, "A"), ("Cy", 1, "B")], "duplicate_key"),
        ([("Cy", None, "A")], "null_key"),
        ([("Cy", 1, "a")], "labels of grade"),
    ],
)
def test_rows_violating_constraints_are_not_committed(spark, table, rows, finding):
    with pytest.raises(ConstraintViolation, match=finding):
        table.replace(make_df(spark, SPEC.schema, rows), clustered=True)
    with pytest.raises(ConstraintViolation, match=finding):
        table.replace(make_df(spark, SPEC.schema, rows))
    assert collect_sorted_rows(table.read()) == STORED_ROWS
    assert len(table.unreferenced(timedelta(0))) == 1


def test_failed_write_preserves_existing_data(table):
    grade = when(col("year") < 3, "B").otherwise(raise_error("lost"))
    with pytest.raises(PySparkException):
        table.replace(table.read().withColumn("grade", grade))
    assert collect_sorted_rows(table.read()) == STORED_ROWS


def test_merge_rewrites_only_affected_partitions_with_snapshot_isolation(spark, table):
    pre_merge_df = table.read()
    untouched_files = table.read([1, 3]).inputFiles()
    table.merge(make_df(spark, SPEC.schema, [("Ana", 2, "B"), ("Cy", 4, "A")]))
    assert collect_sorted_rows(table.read([2, 4])) == [
        ("Ana", 2, "B"),
        ("Bo", 2, "B"),
        ("Cy", 4, "A"),
    ]
    assert table.read([1, 3]).inputFiles() == untouched_files
    assert collect_sorted_rows(pre_merge_df) == STORED_ROWS


def test_concurrent_write_fails_without_overwriting_first_commit(
    spark, warehouse, table
):
    def commit_concurrent_write(df):
        table.write_snapshot(make_df(spark, SPEC.schema, [("Di", 5, "A")]))
        return df.limit(0)

    slow_writer = warehouse.table(
        replace(SPEC, rules={"slow": commit_concurrent_write})
    )
    with pytest.raises(FileExistsError):
        slow_writer.write_snapshot(make_df(spark, SPEC.schema, [("Cy", 4, "A")]))
    assert table.missing([4, 5]) == [4]


def test_write_resolves_columns_by_name_and_escapes_partition_values(spark, warehouse):
    schema = "kind STRING, pair ARRAY<STRUCT<a: INT, b: BIGINT>>"
    table = warehouse.table(
        TableSpec("pairs", schema, key=("kind",), partition_by=("kind",))
    )
    reordered_schema = "extra INT, pair ARRAY<STRUCT<b: INT, a: INT>>, kind STRING"
    table.write_snapshot(
        make_df(spark, reordered_schema, [(0, [(2, 1)], "a/b=c 100%*")]),
        ["a/b=c 100%*"],
    )
    assert collect_sorted_rows(table.snapshot("a/b=c 100%*")) == [
        ("a/b=c 100%*", [(1, 2)])
    ]


def test_schema_change_requires_recreating_table(warehouse, table):
    evolved_table = warehouse.table(replace(SPEC, schema=f"{SPEC.schema}, note STRING"))
    reset_table(evolved_table)
    assert table.read().isEmpty()
    with pytest.raises(SchemaMismatchError):
        evolved_table.read()
    reset_table(evolved_table, recreate=True)
    assert evolved_table.read().columns == ["name", "year", "grade", "note"]


def test_reading_missing_partition_or_table_raises(table):
    with pytest.raises(MissingTableError):
        table.snapshot(9)
    table.drop()
    with pytest.raises(MissingTableError):
        table.read()


def test_compaction_rewrites_same_rows_into_fewer_sorted_files(spark, warehouse):
    rows = [(f"name {n * 37 % 200:03d}", n % 2, "A") for n in range(200)]
    warehouse.table(replace(SPEC, key=())).replace(
        make_df(spark, SPEC.schema, rows).repartition(6)
    )
    table = warehouse.table(SPEC)
    assert len(table.read().inputFiles()) == 12
    compact(table)
    assert len(table.read().inputFiles()) == 2
    for year in (0, 1):
        assert table.snapshot(year).collect() == sorted(
            row for row in rows if row[1] == year
        )


def test_compaction_aborts_on_row_loss_and_preserves_data(table, monkeypatch):
    monkeypatch.setattr(
        table, "stage", lambda df: Table.stage(table, df.filter("year > 1"))
    )
    with pytest.raises(ConstraintViolation):
        compact(table)
    assert collect_sorted_rows(table.read()) == STORED_ROWS


def test_compaction_sizes_files_by_bytes_regardless_of_shuffle_config(
    spark, warehouse, configure
):
    rows = [(f"name {n * 37 % 200:03d}", n % 2, "A") for n in range(200)]
    warehouse.table(replace(SPEC, key=())).replace(
        make_df(spark, SPEC.schema, rows).repartition(4)
    )
    configure("spark.sql.shuffle.partitions", 200)
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    table = warehouse.table(SPEC)
    compact(table, file_bytes=1)
    assert [table.footprint(year).files for year in table.partitions()] == [3, 3]
    assert collect_sorted_rows(table.read()) == sorted(rows)


@pytest.mark.parametrize(
    ("second", "finding"), [((1, 2), "overlap"), ((4, 4), "gap"), ((3, 2), "backward")]
)
def test_invalid_scd_ranges_are_rejected(spark, warehouse, second, finding):
    rows = [("Ana", "bad", True, *bounds, 4) for bounds in ((1, 2), second)]
    with pytest.raises(ConstraintViolation, match=finding):
        warehouse.table(PLAYERS_SCD).replace(make_df(spark, PLAYERS_SCD.schema, rows))


def test_retention_keeps_in_progress_writes_and_recently_replaced_files(
    spark, warehouse, table
):
    def backdate_all_files():
        for path in Path(warehouse.path).rglob("*"):
            os.utime(path, (0, 0))

    backdate_all_files()
    table.write_snapshot(make_df(spark, SPEC.schema, [("Cy", 1, "A")]))
    table.stage(make_df(spark, SPEC.schema, [("Cy", 7, "A")]))
    assert table.unreferenced() == []
    backdate_all_files()
    assert sorted(Path(orphan_dir).name for orphan_dir in table.unreferenced()) == [
        "year=1",
        "year=7",
    ]


def test_coverage_is_preserved_by_compaction_and_reset_by_truncate(table):
    coverage = Coverage(1, 3, date(2023, 1, 1))
    table.write_snapshot(table.snapshot(1), covers=coverage)
    compact(table)
    assert table.coverage() == coverage
    for _ in range(7):
        table.truncate()
        assert (table.coverage(), table.partitions()) == (Coverage(), [])


def test_compaction_uses_separate_task_per_partition(spark, warehouse):
    table = warehouse.table(SPEC)
    table.replace(
        make_df(spark, SPEC.schema, [("Ana", year, "A") for year in range(12)])
    )
    compact(table)
    task_ids = {Path(path).name.split("-")[1] for path in table.read().inputFiles()}
    assert len(task_ids) == 12


def test_compaction_splits_small_partition_with_high_row_count(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr(sizing, "ROWS_PER_TASK", 60)
    rows = [(f"name {n:03d}", int(n < 150), "A") for n in range(200)]
    warehouse.table(replace(SPEC, key=())).replace(
        make_df(spark, SPEC.schema, rows).repartition(6)
    )
    table = warehouse.table(SPEC)
    compact(table)
    assert [table.footprint(year).files for year in table.partitions()] == [1, 3]
    assert collect_sorted_rows(table.read()) == rows


@pytest.mark.parametrize("partition_by", [(), ("year", "grade")])
def test_compaction_supports_zero_or_multiple_partition_columns(
    spark, warehouse, partition_by
):
    table = warehouse.table(replace(SPEC, partition_by=partition_by))
    table.replace(make_df(spark, SPEC.schema, STORED_ROWS).repartition(3))
    compact(table)
    assert len(table.read().inputFiles()) == len(table.partitions())
    assert collect_sorted_rows(table.read()) == STORED_ROWS
