from dataclasses import replace

import pytest
from pyspark.sql.functions import spark_partition_id

from tallyfold.functions.tiers import TierThresholds
from tallyfold.operators.dimensions import (
    DimensionSpec,
    classify_tier,
    dimension_backfill,
    dimension_snapshots,
    update_dimension,
    compare_first_and_latest,
    add_activity_status,
    build_period_spine,
    add_cumulative_history,
    aggregate_static_attributes,
    unnest_history,
)
from tallyfold.runtime import sizing
from tallyfold.runtime.scratch import checkpoint_to_files
from tests.builders import make_df
from tests.compare import collect_sorted_rows

DIM = DimensionSpec(
    keys=["name"],
    period="year",
    attributes=["height"],
    measures=["gp", "pts"],
    tiers=TierThresholds({"star": 20, "good": 15, "average": 10}, default="bad"),
    tier_on="pts",
)


@pytest.fixture
def observed(spark):
    rows = [
        ("Ana", 1996, 80, 22.0, "6-9"),
        ("Ana", 1997, 12, 21.0, "6-10"),
        ("Ana", 1997, 12, 21.0, "6-10"),
        ("Ana", 1999, 70, 11.0, None),
        ("Bo", 1997, 5, 0.0, "6-1"),
        ("Bo", 1998, 60, None, "6-1"),
        ("Bo", 1999, 60, 8.0, "6-1"),
        ("Cy", 1999, 18, 20.0, "6-5"),
        ("Di", 2000, 1, 1.0, None),
    ]
    return make_df(
        spark, "name STRING, year INT, gp INT, pts DOUBLE, height STRING", rows
    )


def test_inactive_entity_carries_forward_tier_and_attributes(observed):
    ana_df = dimension_backfill(observed, DIM, 1996, 1999).filter("name = 'Ana'")
    assert collect_sorted_rows(
        ana_df, "current_period", "tier", "periods_idle", "is_active", "height"
    ) == [
        (1996, "star", 0, True, "6-9"),
        (1997, "star", 0, True, "6-10"),
        (1998, "star", 1, False, "6-10"),
        (1999, "average", 0, True, "6-10"),
    ]


def test_incremental_updates_match_backfill(observed):
    backfill_df = dimension_backfill(observed, DIM, 1996, 1999)
    incremental_df = snapshot_df = backfill_df.limit(0)
    for year in range(1996, 2000):
        snapshot_df = checkpoint_to_files(
            update_dimension(snapshot_df, observed, DIM, year)
        )
        incremental_df = incremental_df.unionByName(snapshot_df)
    assert collect_sorted_rows(incremental_df) == collect_sorted_rows(backfill_df)
    assert collect_sorted_rows(snapshot_df) == collect_sorted_rows(
        dimension_backfill(observed, DIM, 1996, 1999, True)
    )


def test_fused_rebuild_matches_composed_operators(observed):
    history_df = add_cumulative_history(
        build_period_spine(observed, DIM, 1998, 1999), observed, DIM, 1998
    )
    composed_df = add_activity_status(classify_tier(history_df, DIM), DIM)
    composed_df = composed_df.join(aggregate_static_attributes(observed, DIM), "name")
    fused_df = dimension_snapshots(observed, DIM, 1998, 1999)
    assert collect_sorted_rows(fused_df) == collect_sorted_rows(
        composed_df, *fused_df.columns
    )


def test_rebuild_includes_entity_observed_before_period_range(observed):
    ana_df = dimension_snapshots(observed, DIM, 1998, 1998).filter("name = 'Ana'")
    assert collect_sorted_rows(ana_df) == [("Ana", "6-9", [], "bad", None, None, 1998)]


def test_tier_measure_is_configurable(observed):
    games_tier_df = dimension_snapshots(
        observed, replace(DIM, tier_on="gp"), 1996, 1997, True
    )
    assert collect_sorted_rows(games_tier_df, "name", "tier") == [
        ("Ana", "average"),
        ("Bo", "bad"),
    ]


def test_unnesting_final_snapshot_recovers_observations(observed):
    final_df = dimension_backfill(observed, DIM, 1996, 2000, final_only=True)
    unnested_df = unnest_history(final_df, DIM).drop("entry_number")
    assert collect_sorted_rows(unnested_df) == collect_sorted_rows(
        observed.drop("height").distinct()
    )


def test_ratio_divides_by_one_when_first_value_is_zero(observed):
    final_df = dimension_backfill(observed, DIM, 1996, 1999, final_only=True)
    ratios = collect_sorted_rows(
        compare_first_and_latest(final_df, DIM, "pts"), "name", "ratio"
    )
    assert ratios == [("Ana", 0.5), ("Bo", 8.0), ("Cy", 1.0)]


@pytest.mark.parametrize("build", [dimension_snapshots, dimension_backfill])
@pytest.mark.parametrize("partitions", [2, 10])
def test_partition_count_scales_with_snapshot_count(
    spark, configure, monkeypatch, build, partitions
):
    configure("spark.sql.shuffle.partitions", partitions)
    observed_df = spark.range(500).selectExpr(
        "string(id) AS name",
        "2001 AS year",
        "1 AS gp",
        "id / 10 AS pts",
        "'6-1' AS height",
    )
    expected = collect_sorted_rows(build(observed_df, DIM, 2001, 2010))
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 2)
    monkeypatch.setattr(sizing, "ROWS_PER_TASK", 500)
    snapshots_df = build(observed_df, DIM, 2001, 2010)
    assert collect_sorted_rows(snapshots_df) == expected
    partition_sizes = snapshots_df.groupBy(spark_partition_id()).count().collect()
    assert max(size for _, size in partition_sizes) < 1000
