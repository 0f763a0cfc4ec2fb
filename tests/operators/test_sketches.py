"""Test sketch accuracy at cardinalities too high for the sketches to count exactly."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length, lit, when

from tallyfold.operators.sketches import (
    build_daily_sketches,
    estimate_active_counts,
    estimate_month_overlap,
    find_heavy_hitters,
    build_monthly_sketches,
)
from tests.builders import jan
from tests.compare import collect_sorted_rows


@pytest.fixture
def visits(spark):
    """Return visits by 300,000 users on 31 January and 200,000 on 2 February; 100,000 overlap."""
    january_df = spark.range(0, 300_000).withColumn("activity_date", lit(jan(31)))
    february_df = spark.range(200_000, 400_000).withColumn(
        "activity_date", lit(jan(31)) + 2
    )
    return january_df.union(february_df)


def test_daily_sketches_have_bounded_size_and_error(visits):
    sketches_df = build_daily_sketches(visits, "id")
    assert sketches_df.agg(F.max(length("sketch"))).first()[0] < 40_000
    counts = collect_sorted_rows(estimate_active_counts(sketches_df))
    assert [row[1] for row in counts] == pytest.approx([300_000, 0, 200_000], rel=0.03)
    assert [row[2] for row in counts] == pytest.approx(
        [300_000, 300_000, 400_000], rel=0.03
    )


def test_month_overlap_estimate_is_within_tolerance(visits):
    (overlap,) = collect_sorted_rows(
        estimate_month_overlap(build_monthly_sketches(visits, "id"))
    )
    assert overlap[2:] == pytest.approx((400_000, 100_000, 200_000), abs=12_000)


def test_finds_heavy_hitters_among_many_rare_values(spark):
    row_id = col("id")
    user_col = (
        when(row_id % 3 == 0, -1)
        .when(row_id % 300 == 1, -2)
        .when(row_id % 300 >= 296, -3)
    )
    events_df = spark.range(300_000, numPartitions=12).select(
        user_col.otherwise(row_id).alias("user")
    )
    heavy_hitters = collect_sorted_rows(
        find_heavy_hitters(events_df, "user", min_share=0.01)
    )
    assert [(user, total) for user, _, total in heavy_hitters] == [
        (-3, 300_000),
        (-1, 300_000),
    ]
    assert [estimate for _, estimate, _ in heavy_hitters] == pytest.approx(
        [3_000, 100_000], abs=375
    )
