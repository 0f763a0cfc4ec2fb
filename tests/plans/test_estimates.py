"""Validate approximate jobs against exact counts and brute-force solutions."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest

from tallyfold.plans.games.teams import team_strength_ratings
from tallyfold.plans.games.teams_sql import TEAM_RESULTS
from tallyfold.plans.site import estimates
from tallyfold.plans.site.engagement_sql import ACTIVE_USER_COUNTS
from tallyfold.plans.site.footprint import storage_footprint_report
from tallyfold.plans.site.metrics_sql import USER_DAILY_HITS
from tests.builders import game, make_game_detail
from tests.compare import run_sql


@pytest.fixture
def user_days(awkward_dir):
    return run_sql(USER_DAILY_HITS, awkward_dir).to_pylist()


def test_active_user_estimates(spark, awkward_dir):
    counts = run_sql(ACTIVE_USER_COUNTS, awkward_dir).to_pylist()
    exact_by_date = {row["activity_date"]: row for row in counts}
    rows = estimates.approx_active_user_counts(spark, awkward_dir).collect()
    assert sorted(row.activity_date for row in rows) == sorted(exact_by_date)
    for row in rows:
        for column in ("daily_users", "weekly_users", "monthly_users"):
            assert row[column] == pytest.approx(
                exact_by_date[row.activity_date][column], rel=0.03
            )


def test_month_overlap_estimates(spark, awkward_dir, user_days):
    users_by_month = defaultdict(set)
    for row in user_days:
        users_by_month[row["activity_date"].replace(day=1)].add(row["user_id"])
    rows = sorted(estimates.approx_month_overlap(spark, awkward_dir).collect())
    assert [row[:2] for row in rows] == list(combinations(sorted(users_by_month), 2))
    for row in rows:
        earlier = users_by_month[row.earlier_month]
        later = users_by_month[row.later_month]
        exact_counts = (
            len(earlier | later),
            len(earlier & later),
            len(earlier - later),
        )
        assert row[2:] == pytest.approx(exact_counts, abs=0.03 * exact_counts[0])


def test_quantile_estimates(spark, awkward_dir, user_days):
    hits_by_month = defaultdict(list)
    for row in user_days:
        hits_by_month[row["activity_date"].replace(day=1)].append(row["hit_count"])
    rows = estimates.approx_daily_hit_quantiles(spark, awkward_dir).collect()
    assert len(rows) == 3 * len(hits_by_month)
    for month, percentile, count, estimate in rows:
        values = sorted(hits_by_month[month])
        assert count == len(values)
        assert bisect_left(values, estimate) <= count * (percentile + 0.1) / 100
        assert bisect_right(values, estimate) >= count * (percentile - 0.1) / 100


def test_heavy_user_estimates(spark, awkward_dir):
    events = run_sql(
        "SELECT user_id FROM site_events WHERE user_id IS NOT NULL", awkward_dir
    )
    exact_counts = Counter(events["user_id"].to_pylist())
    total = events.num_rows
    rows = estimates.approx_heavy_users(spark, awkward_dir).collect()
    assert {row.user_id for row in rows} >= {
        user for user in exact_counts if exact_counts[user] >= total / 100
    }
    for user, estimate, total_rows in rows:
        assert total_rows == total
        assert exact_counts[user] >= total * 0.0075
        assert estimate == pytest.approx(exact_counts[user], abs=total / 800)


def test_storage_footprint(spark, awkward_dir, user_days):
    footprints = {
        row.form: row for row in storage_footprint_report(spark, awkward_dir).collect()
    }
    assert len(footprints) == 5
    assert footprints["raw_events"].row_count == sum(
        row["hit_count"] for row in user_days
    )
    assert footprints["daily_rows"].row_count == len(user_days)
    assert footprints["date_lists"].row_count == len(
        {row["user_id"] for row in user_days}
    )
    assert all(
        0 < row.share_of_raw < 1
        for name, row in footprints.items()
        if name != "raw_events"
    )


def assert_ratings_match_linear_solution(spark, source_dir):
    results = run_sql(TEAM_RESULTS, source_dir).to_pylist()
    team_keys = sorted({(row["season"], row["team_id"]) for row in results})
    matrix = 5.0 * np.eye(len(team_keys))
    rhs = np.full(len(team_keys), 500.0)
    for row in results:
        team_idx, opponent_idx = (
            team_keys.index((row["season"], row[column]))
            for column in ("team_id", "opponent_id")
        )
        matrix[team_idx, team_idx] += 1
        matrix[team_idx, opponent_idx] -= 1
        rhs[team_idx] += row["scored"] - row["conceded"]

    rows = sorted(team_strength_ratings(spark, source_dir).collect())
    assert [row[:2] for row in rows] == team_keys
    assert [row.game_count + 5 for row in rows] == list(matrix.diagonal())
    assert [row.rating for row in rows] == pytest.approx(
        np.linalg.solve(matrix, rhs), rel=5e-5
    )


def test_ratings_match_direct_solution(spark, awkward_dir):
    assert_ratings_match_linear_solution(spark, awkward_dir)


def test_ratings_converge_on_team_chain_with_skewed_matchups(spark, sources):
    matchups = [(team, team + 1) for team in range(30)] * 2 + [(0, 1)] * 300
    games = [
        game(game_id, "2022-01-01", *teams) for game_id, teams in enumerate(matchups)
    ]
    details = [
        make_game_detail(game_id, team, 1, pts=(game_id + 3) * team % 97)
        for game_id, teams in enumerate(matchups)
        for team in teams
    ]
    assert_ratings_match_linear_solution(
        spark, sources(games=games, game_details=details)
    )
