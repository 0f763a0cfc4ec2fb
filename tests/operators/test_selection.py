from pyspark.sql.functions import col, spark_partition_id

from tallyfold.operators.selection import (
    lookup_entity,
    add_global_row_number,
    sort_snapshots,
    filter_by_period,
    top_n_per_group,
)
from tests.builders import make_df
from tests.compare import collect_sorted_rows


def test_period_filter_entity_lookup_and_snapshot_sort(spark):
    rows = [("b", None), ("a", 3), ("b", 2), ("a", 2), ("a", 1)]
    df = make_df(spark, "name STRING, year INT", rows)
    assert collect_sorted_rows(filter_by_period(df, "year", 2)) == [("a", 2), ("b", 2)]
    assert collect_sorted_rows(filter_by_period(df, "year", 2, up_to=True)) == [
        ("a", 1),
        ("a", 2),
        ("b", 2),
    ]
    assert collect_sorted_rows(lookup_entity(df, {"name": "b"}, "year", 2)) == [
        ("b", 2)
    ]
    assert [row.year for row in sort_snapshots(df, ["year"]).collect()] == [
        1,
        2,
        2,
        3,
        None,
    ]


def test_global_row_numbers_are_contiguous_across_partitions(spark, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    unsorted_df = spark.range(1000).select((col("id") * 7919 % 1000).alias("value"))
    numbered_df = add_global_row_number(unsorted_df, ["value"], "position")
    assert numbered_df.select(spark_partition_id()).distinct().count() > 1
    assert numbered_df.collect() == [(value, value + 1) for value in range(1000)]


def test_global_row_number_respects_max_ranges(spark, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    numbered_df = add_global_row_number(
        spark.range(99, -1, -1), ["id"], "place", max_ranges=3
    )
    assert numbered_df.rdd.getNumPartitions() == 3
    assert numbered_df.collect() == [(value, value + 1) for value in range(100)]


def test_top_n_per_group_is_exact_for_large_n(spark):
    df = spark.range(6000).selectExpr("id % 2 AS side", "id")
    assert collect_sorted_rows(
        top_n_per_group(df, ["side"], ["id"], 1500, "place")
    ) == [
        (group_key, 2 * index + group_key, index + 1)
        for group_key in (0, 1)
        for index in range(1500)
    ]
