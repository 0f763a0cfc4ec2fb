"""Run every batch job that accepts a warehouse against a copy of a refreshed warehouse."""

import inspect
import shutil

import pytest

from tallyfold.cli import discover_jobs
from tallyfold.plans.players.history import player_scd_increment
from tallyfold.plans.refresh import warehouse_refresh
from tests.awkward import EDGE_CASE_ROWS
from tests.builders import make_hit, jan, write_sources
from tests.compare import assert_matches_sql, collect_sorted_rows, get_reference_sql

JOBS = {
    name: job
    for name, job in discover_jobs().items()
    if "warehouse_dir" in inspect.signature(job).parameters
    and not name.startswith("stream_")
}
# The refresh has already loaded the late-arriving rows.
NO_OP_REPAIR_JOBS = {
    "late_event_datelist_repair",
    "late_event_metric_repair",
    "player_scd_late_restatement",
}
# The refresh leaves the SCD table one season behind, so the yearly incremental load must run first.
INCREMENT_DEPENDENT_JOBS = {"fact_class_point_in_time", "player_scd_season_census"}


@pytest.fixture(scope="module")
def source_dir(spark, tmp_path_factory):
    """Write sources with all hits in the refresh window, so stored and recomputed results match."""
    hits = [
        make_hit(user_id, jan(day))
        for user_id in range(1, 7)
        for day in range(2, 32, user_id)
    ]
    rows = EDGE_CASE_ROWS | {
        "site_events": [*hits, make_hit(7, jan(9), received="2023-01-12")]
    }
    return write_sources(tmp_path_factory.mktemp("january"), rows)


@pytest.fixture(scope="module")
def refreshed_dir(spark, source_dir, tmp_path_factory):
    warehouse_dir = str(tmp_path_factory.mktemp("refreshed"))
    warehouse_refresh(spark, source_dir, warehouse_dir)
    return warehouse_dir


@pytest.mark.parametrize("name", JOBS)
def test_job_output_after_refresh(
    spark, source_dir, refreshed_dir, warehouse_dir, name
):
    shutil.copytree(refreshed_dir, warehouse_dir)
    if name in INCREMENT_DEPENDENT_JOBS:
        player_scd_increment(spark, source_dir, warehouse_dir)
    job = JOBS[name]
    options = {"window_start": jan(2)} if name == "user_activity_window_report" else {}
    result = job(spark, source_dir, warehouse_dir, **options)
    if name in NO_OP_REPAIR_JOBS:
        assert result.isEmpty()
    elif name == "warehouse_season_close":
        expected_sql = (
            f"SELECT * REPLACE ('kept' AS action) FROM ({get_reference_sql(job)})"
        )
        assert_matches_sql(result, expected_sql, source_dir)
    elif get_reference_sql(job):
        assert_matches_sql(result, get_reference_sql(job), source_dir)
    else:
        assert collect_sorted_rows(result) == collect_sorted_rows(
            job(spark, source_dir)
        )
