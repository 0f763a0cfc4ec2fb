"""Tests for the physical plan properties that jobs rely on at scale."""

import re

import pytest
from pyspark.sql.functions import col, spark_partition_id, when

from tallyfold.operators.datelist import (
    daily_active,
    backfill_datelist,
    update_datelist,
)
from tallyfold.operators.facts import dedup_first, enrich_details
from tallyfold.operators.metric_arrays import trim_metric_arrays
from tallyfold.operators.quality import find_key_violations, tag_key_problems
from tallyfold.plans.games.corrections import merge_corrections
from tallyfold.plans.games.facts import game_fact_candidates
from tallyfold.plans.games.lines import surviving_lines
from tallyfold.plans.games.model import FACT_KEY
from tallyfold.plans.players import availability
from tallyfold.plans.players.careers import player_lookup
from tallyfold.plans.players.history import build_scoring_scd
from tallyfold.plans.players.model import PLAYERS_SCD
from tallyfold.plans.site import bitmaps, datelists, engagement, layout, metrics
from tallyfold.plans.site.late_events import recount_late_days
from tallyfold.plans.site.model import EVENT_TIME, USER_KEY, USERS_CUMULATED
from tallyfold.sources.buckets import BucketedTable
from tallyfold.sources.hits import EVENT_DAY, read_hits
from tallyfold.sources.raw import GAME_DETAILS, PLAYER_SEASONS, SITE_EVENTS
from tallyfold.sources.warehouse import Warehouse
from tests.builders import jan
from tests.compare import get_executed_plan, collect_sorted_rows


@pytest.fixture(autouse=True)
def full_plan_text(configure):
    configure("spark.sql.maxMetadataStringLength", 1000)
    configure("spark.sql.debug.maxToStringFields", 1000)


def count_shuffles(plan: str) -> int:
    return len(re.findall(r"- Exchange ", plan))


def count_scans(plan: str) -> int:
    """Count distinct file scans, since the plan repeats a subquery wherever it is used."""
    return len(set(re.findall(r"FileScan .*", plan)))


@pytest.mark.parametrize(
    ("job", "expected"),
    [
        (bitmaps.user_activity_report, 0),
        (bitmaps.user_activity_calendar, 1),
        (metrics.user_daily_hits, 1),
        (availability.availability_as_known, 1),
        (availability.availability_snapshots, 1),
        (availability.availability_ranges, 1),
    ],
)
def test_shuffle_count(spark, awkward_dir, job, expected):
    assert count_shuffles(get_executed_plan(job(spark, awkward_dir))) == expected


def test_backfill_prunes_columns_pushes_down_dates_and_shuffles_once(
    spark, awkward_dir
):
    events = SITE_EVENTS.read(spark, awkward_dir)
    plan = get_executed_plan(
        backfill_datelist(events, USER_KEY, EVENT_TIME, jan(2), jan(9))
    )
    assert "ReadSchema: struct<user_id:bigint,event_time:timestamp_ntz>" in plan
    assert "GreaterThanOrEqual(event_time,2023-01-02T00:00)" in plan
    assert "LessThan(event_time,2023-01-10T00:00)" in plan
    assert "partial_collect_set" in plan
    assert count_shuffles(plan) == 1


def test_date_partitioned_event_log_is_pruned_to_load_date(
    spark, awkward_dir, tmp_path
):
    layout.event_log_by_day(spark, awkward_dir, str(tmp_path))
    unpartitioned, partitioned = (
        daily_active(
            read_hits(spark, source_dir), USER_KEY, EVENT_DAY, jan(20), jan(20)
        )
        for source_dir in (awkward_dir, str(tmp_path))
    )
    assert re.search(
        r"PartitionFilters: \[[^]]*>= 2023-01-20", get_executed_plan(partitioned)
    )
    assert collect_sorted_rows(partitioned) == collect_sorted_rows(unpartitioned)

    unpartitioned, partitioned = (
        daily_active(SITE_EVENTS.read(spark, source_dir), USER_KEY, "received_at")
        for source_dir in (awkward_dir, str(tmp_path))
    )
    assert collect_sorted_rows(partitioned) == collect_sorted_rows(unpartitioned)


@pytest.mark.parametrize("job", [player_lookup, availability.availability_lookup])
def test_lookup_prunes_partitions_and_pushes_down_name_filter(spark, awkward_dir, job):
    plan = get_executed_plan(job(spark, awkward_dir, name="Bo", season=2001))
    assert re.search(r"PartitionFilters: \[[^]]*= 2001", plan)
    assert "EqualTo(player_name,Bo)" in plan


@pytest.mark.parametrize(
    "job",
    [
        engagement.active_user_counts,
        engagement.user_growth_accounting,
        engagement.user_activity_scd,
        metrics.heaviest_users_by_month,
    ],
)
def test_multi_branch_reports_scan_event_log_once(spark, awkward_dir, job):
    assert count_scans(get_executed_plan(job(spark, awkward_dir))) == 1


def test_trim_metric_arrays_avoids_second_scan(spark, awkward_dir):
    arrays = metrics.build_hit_arrays(read_hits(spark, awkward_dir))
    assert count_scans(get_executed_plan(trim_metric_arrays(arrays))) == 1


@pytest.mark.parametrize("job", [surviving_lines, metrics.heaviest_users_by_month])
def test_window_group_limit_is_applied_before_shuffle(spark, awkward_dir, job):
    assert re.search(
        r"WindowGroupLimit .*, Partial", get_executed_plan(job(spark, awkward_dir))
    )


def test_aqe_splits_skewed_key_in_lookup_join(spark, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.adaptive.forceOptimizeSkewedJoin", False)
    configure("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k")
    configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    skewed_key = when(col("id") % 4 > 0, 0).otherwise(col("id") % 997).alias("game")
    details = spark.range(100_000, numPartitions=8).select("id", skewed_key)
    headers = spark.range(2000).select(
        (col("id") % 1000).alias("game"), col("id").alias("day")
    )
    joined = enrich_details(details, dedup_first(headers, ["game"]), ["game"], ["day"])
    assert "skew=true" in get_executed_plan(joined)


def test_salted_lookup_join_distributes_skewed_key_without_aqe(spark, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.adaptive.enabled", False)
    configure("spark.sql.shuffle.partitions", 32)
    details = spark.range(30_000).selectExpr(
        "id", "if(id % 3 = 0, 0, id % 1000) AS game"
    )
    headers = spark.range(1000).selectExpr("id AS game", "id * 2 AS day")
    joined = enrich_details(details, headers, ["game"], ["day"], salted=True)
    assert collect_sorted_rows(joined) == collect_sorted_rows(
        details.join(headers, "game")
    )
    assert (
        max(size for _, size in joined.groupBy(spark_partition_id()).count().collect())
        < 5000
    )


def test_bucketed_snapshot_is_updated_and_validated_without_shuffle(
    spark, awkward_dir, warehouse_dir
):
    datelists.user_datelist_bucketed_load(
        spark, awkward_dir, warehouse_dir, jan(20), buckets=4
    )
    table = BucketedTable(Warehouse(spark, warehouse_dir), USERS_CUMULATED, USER_KEY, 4)
    snapshot = table.snapshot(jan(20))
    assert len(snapshot.inputFiles()) == 4
    assert (
        count_shuffles(
            get_executed_plan(find_key_violations(snapshot, USERS_CUMULATED.key))
        )
        == 0
    )

    visits = daily_active(
        SITE_EVENTS.read(spark, awkward_dir), USER_KEY, EVENT_TIME, jan(21), jan(21)
    )
    updated = update_datelist(
        snapshot, table.align(visits), USER_KEY, "activity_date", jan(21)
    )
    assert count_shuffles(get_executed_plan(updated)) == count_shuffles(
        get_executed_plan(table.align(visits))
    )
    assert spark.catalog.listTables() == []


def test_backfill_validation_adds_no_shuffle(spark, awkward_dir):
    events = read_hits(spark, awkward_dir)
    reports = PLAYER_SEASONS.read(spark, awkward_dir)
    for spec, df in (
        (
            USERS_CUMULATED,
            backfill_datelist(events, USER_KEY, EVENT_DAY, jan(2), jan(9)),
        ),
        (
            availability.PLAYER_AVAILABILITY,
            availability.availability_snapshots(spark, awkward_dir),
        ),
        (PLAYERS_SCD, build_scoring_scd(reports, 2022)),
    ):
        with spec.guard(spec.conform(df)) as validated:
            assert count_shuffles(get_executed_plan(validated)) == 1


def test_facts_are_shuffled_three_times_and_headers_twice(
    spark, awkward_dir, configure
):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    tagged = tag_key_problems(game_fact_candidates(spark, awkward_dir), FACT_KEY)
    assert len(re.findall(r"- Exchange hash", get_executed_plan(tagged))) == 5


def test_merge_corrections_uses_single_join(spark, awkward_dir):
    details = GAME_DETAILS.read(spark, awkward_dir)
    plan = get_executed_plan(merge_corrections(details, details))
    assert (len(re.findall(r"Join\b", plan)), count_shuffles(plan)) == (1, 2)


def test_only_user_days_with_late_hits_are_recounted(spark, awkward_dir):
    plan = get_executed_plan(recount_late_days(read_hits(spark, awkward_dir)))
    assert plan.index("partial_count") < plan.index("LeftSemi")
