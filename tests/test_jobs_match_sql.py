"""Check every job with an exact result against its independently written reference SQL."""

import pytest

from tallyfold.cli import discover_jobs
from tests.compare import assert_matches_sql, get_reference_sql

JOBS = discover_jobs()

# Approximations, ML models and file sizes have no exact expected result and are tested separately.
INEXACT_JOBS = {
    "approx_active_user_counts",
    "approx_daily_hit_quantiles",
    "approx_heavy_users",
    "approx_month_overlap",
    "churn_prediction",
    "next_season_points_forecast",
    "storage_footprint_report",
    "team_strength_ratings",
    "user_activity_segments",
}


def test_only_inexact_jobs_lack_reference_sql():
    assert {
        name for name, job in JOBS.items() if get_reference_sql(job) is None
    } == INEXACT_JOBS


@pytest.mark.parametrize("name", sorted(JOBS.keys() - INEXACT_JOBS))
def test_job_matches_reference_sql(spark, awkward_dir, name):
    job = JOBS[name]
    assert_matches_sql(job(spark, awkward_dir), get_reference_sql(job), awkward_dir)
