"""Test that successive jobs in one warehouse return complete results or fail without data loss."""

from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tallyfold.operators import joins
from tallyfold.plans.players import season_close
from tallyfold.plans.players.careers import player_history_lookup
from tallyfold.plans.players.dimension_sql import PLAYER_SNAPSHOTS_REBUILD
from tallyfold.plans.players.history import (
    collapse_snapshots,
    player_scd_backfill,
    player_scd_increment,
)
from tallyfold.plans.players.history_sql import PLAYER_SCD_INCREMENT
from tallyfold.plans.players.model import PLAYERS_SCD, REBUILT_PLAYERS
from tallyfold.plans.site import nightly
from tallyfold.plans.site.bitmaps import (
    recent_activity_patterns,
    user_activity_window_report,
)
from tallyfold.plans.site.datelists import (
    user_datelist_backfill,
    user_datelist_bucketed_load,
    user_datelist_catch_up,
)
from tallyfold.plans.site.erasure import user_erasure
from tallyfold.plans.site.expiry import user_datelist_expiry
from tallyfold.plans.site.late_events import late_event_metric_repair
from tallyfold.plans.site.metrics import hit_array_backfill, hit_array_daily_upsert
from tallyfold.plans.site.model import ARRAY_METRICS, USERS_CUMULATED
from tallyfold.plans.site.nightly_sql import WAREHOUSE_NIGHTLY_RUN
from tallyfold.plans.site.predictions import churn_prediction
from tallyfold.plans.site.wide_ids import wide_id_activity_load
from tallyfold.sources.coverage import CoverageGapError
from tallyfold.sources.raw import PLAYER_SEASONS
from tallyfold.sources.warehouse import Warehouse
from tests.builders import erasure_requests, make_hit, jan, report
from tests.compare import assert_matches_sql, get_executed_plan, collect_sorted_rows

FEBRUARY = date(2023, 2, 1)


@pytest.fixture
def warehouse(spark, warehouse_dir):
    return Warehouse(spark, warehouse_dir)


def stop(*_):
    raise RuntimeError("stopped")


def test_scd_backfill_after_incremental_load_preserves_all_seasons(
    spark, awkward_dir, warehouse
):
    player_scd_increment(spark, awkward_dir, warehouse.path)
    with pytest.raises(CoverageGapError, match="1996"):
        collapse_snapshots(warehouse, 2022)
    ranges_df = player_scd_backfill(spark, awkward_dir, warehouse.path, as_of=2022)
    assert_matches_sql(ranges_df, PLAYER_SCD_INCREMENT, awkward_dir)


def test_daily_upsert_loads_skipped_days_across_month_boundary(
    spark, sources, warehouse_dir
):
    days = [jan(29), jan(30), jan(31), FEBRUARY, date(2023, 2, 2)]
    input_dir = sources(site_events=[make_hit(1, day) for day in days])
    arrays_df = hit_array_daily_upsert(
        spark, input_dir, warehouse_dir, [days[0], days[-1]]
    )
    assert collect_sorted_rows(arrays_df, "metrics_array") == [
        ([0] * 28 + [1, 1, 1],),
        ([1, 1],),
    ]


def test_array_backfill_rejects_ranges_that_drop_or_skip_days(
    spark, sources, warehouse_dir
):
    input_dir = sources(site_events=[make_hit(1, jan(5))])
    hit_array_backfill(spark, input_dir, warehouse_dir, jan(2), jan(20))
    for date_range in ((jan(10), jan(25)), (jan(2), jan(19)), (FEBRUARY, FEBRUARY)):
        with pytest.raises(CoverageGapError):
            hit_array_backfill(spark, input_dir, warehouse_dir, *date_range)
    assert (
        hit_array_backfill(spark, input_dir, warehouse_dir, jan(1), FEBRUARY).count()
        == 1
    )


def test_late_event_repair_defers_unloaded_days(spark, sources, warehouse):
    hit_array_backfill(
        spark,
        sources(site_events=[make_hit(1, jan(2))]),
        warehouse.path,
        jan(2),
        jan(3),
    )
    late_events = [(1, jan(3)), (2, jan(1)), (3, jan(4)), (4, FEBRUARY)]
    input_dir = sources(
        site_events=[make_hit(user, day, "2023-03-01") for user, day in late_events]
    )
    repairs_df = late_event_metric_repair(spark, input_dir, warehouse.path)
    assert [row[-1] for row in collect_sorted_rows(repairs_df)] == [
        "updated",
        *["deferred"] * 3,
    ]
    assert collect_sorted_rows(
        warehouse.table(ARRAY_METRICS).read(), "metrics_array"
    ) == [([0, 1, 1],)]


@pytest.mark.parametrize("job", [user_datelist_catch_up, user_datelist_backfill])
def test_later_start_date_resumes_from_stored_history(spark, sources, warehouse, job):
    initial_dir = sources(site_events=[make_hit(1, jan(2))])
    user_datelist_backfill(spark, initial_dir, warehouse.path, jan(2), jan(3))
    job(
        spark,
        sources(site_events=[make_hit(2, jan(4))]),
        warehouse.path,
        jan(5),
        jan(5),
    )
    assert collect_sorted_rows(
        warehouse.table(USERS_CUMULATED).snapshot(jan(5)), "user_id"
    ) == [(1,), (2,)]


def test_rebucketing_preserves_history_missing_from_source(
    spark, sources, warehouse_dir
):
    for day, num_buckets in ((3, 2), (4, 3), (5, None)):
        input_dir = sources(site_events=[make_hit(1, jan(day))])
        datelists_df = user_datelist_bucketed_load(
            spark, input_dir, warehouse_dir, jan(day), buckets=num_buckets
        )
    assert collect_sorted_rows(datelists_df, "dates_active") == [
        ([jan(5), jan(4), jan(3)],)
    ]


def test_jobs_do_not_treat_one_month_of_datelists_as_full_history(
    spark, sources, warehouse_dir
):
    input_dir = sources(
        site_events=[make_hit(1, jan(20)), make_hit(1, FEBRUARY), make_hit(2, jan(20))]
    )
    user_datelist_backfill(spark, input_dir, warehouse_dir)
    predictions_df = churn_prediction(spark, input_dir, warehouse_dir)
    assert collect_sorted_rows(predictions_df, "user_id", "churned") == [
        (1, False),
        (2, True),
    ]
    with pytest.raises(CoverageGapError):
        user_activity_window_report(spark, input_dir, warehouse_dir)


def test_recent_activity_patterns_include_previous_month(spark, sources):
    input_dir = sources(site_events=[make_hit(1, jan(25)), make_hit(1, FEBRUARY)])
    patterns_df = recent_activity_patterns(spark, input_dir, date(2023, 2, 3))
    assert [row.age for row in patterns_df.collect()] == [9, 2, 0]


def test_nightly_run_handles_gaps_failures_and_reruns(
    spark, awkward_dir, warehouse, monkeypatch
):
    def run_nightly(run_date):
        return nightly.warehouse_nightly_run(
            spark, awkward_dir, warehouse.path, run_date
        )

    run_nightly(jan(9))
    with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="stopped"):
        patch.setattr(nightly, "_advance_arrays", stop)
        run_nightly(jan(29))
    for _ in range(2):
        assert_matches_sql(
            run_nightly(date(2023, 2, 2)), WAREHOUSE_NIGHTLY_RUN, awkward_dir
        )
    with pytest.raises(CoverageGapError):
        run_nightly(jan(29))


def test_nightly_run_after_backfill_does_not_double_count_hits(
    spark, sources, warehouse_dir
):
    backfill_dir = sources(site_events=[make_hit(1, jan(2)), make_hit(1, jan(3))])
    for backfill in (user_datelist_backfill, hit_array_backfill):
        backfill(spark, backfill_dir, warehouse_dir, jan(2), jan(3))
    nightly_dir = sources(
        site_events=[make_hit(1, jan(3)), make_hit(1, jan(3), "2023-01-04")]
    )
    state_df = nightly.warehouse_nightly_run(spark, nightly_dir, warehouse_dir, jan(4))
    assert collect_sorted_rows(state_df, "snapshot_date", "hit_count") == [
        (jan(2), 1),
        (jan(3), 2),
        (jan(4), 0),
    ]


def test_season_close_handles_gaps_failures_and_reruns(
    spark, awkward_dir, warehouse, monkeypatch
):
    reports_df = PLAYER_SEASONS.read(spark, awkward_dir)
    season_close.close_season(
        warehouse, reports_df.filter("reported_on < DATE '2020-08-01'"), 2019
    )
    with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="stopped"):
        patch.setattr(season_close, "_close_history", stop)
        season_close.close_season(warehouse, reports_df, 2022)
    assert season_close.close_season(warehouse, reports_df, 2022).isEmpty()
    players_table = warehouse.table(REBUILT_PLAYERS)
    history_table = warehouse.table(PLAYERS_SCD)
    assert_matches_sql(players_table.read(), PLAYER_SNAPSHOTS_REBUILD, awkward_dir)
    assert_matches_sql(history_table.read(), PLAYER_SCD_INCREMENT, awkward_dir)
    with pytest.raises(CoverageGapError):
        season_close.close_season(warehouse, reports_df, 2021)


def test_twenty_digit_id_is_preserved_on_rerun(spark, sources, warehouse_dir):
    wide_id = "98765432109876543211"
    events = [
        {"line_id": n, "user_id": f"0{wide_id}", "event_time": f"2023-01-0{n}"}
        for n in (2, 3)
    ]
    for _ in range(2):
        users_df = wide_id_activity_load(
            spark, sources(text_events=events), warehouse_dir, jan(3)
        )
        assert collect_sorted_rows(users_df) == [
            (int(wide_id), wide_id, jan(3), [jan(3), jan(2)], 2**31, [0, 1, 1])
        ]


def test_expiry_is_idempotent_and_allows_user_reactivation(
    spark, sources, warehouse_dir
):
    input_dir = sources(
        site_events=[make_hit(1, jan(1)), make_hit(2, jan(3)), make_hit(1, jan(6))]
    )
    for _ in range(2):
        datelists_df = user_datelist_expiry(
            spark, input_dir, warehouse_dir, jan(5), jan(6), 1, 3
        )
        assert collect_sorted_rows(datelists_df) == [
            (1, jan(6), [jan(6)], jan(6)),
            (2, jan(5), [], jan(3)),
            (2, jan(6), [], jan(3)),
        ]


def test_erasure_deletes_own_files_and_logs_preexisting_files(
    spark, sources, warehouse_dir, caplog
):
    def read_users_on_disk():
        files = Path(warehouse_dir).rglob("*.parquet")
        return {
            user
            for file in files
            for user in pq.ParquetFile(file).read()[0].to_pylist()
        }

    def erase_users(*users):
        requests = erasure_requests(*((user, jan(1)) for user in users))
        hits = [make_hit(user, jan(31)) for user in (1, 2, 3)]
        input_dir = sources(site_events=hits, erasure_requests=requests)
        return collect_sorted_rows(
            user_erasure(spark, input_dir, warehouse_dir), "removed_rows", "kept_rows"
        )

    assert erase_users(1) == [(1, 2)] * 3
    assert erase_users(1) == [(0, 2)] * 3
    assert read_users_on_disk() == {2, 3} and "erased users" not in caplog.text
    assert erase_users(1, 2) == [(1, 1)] * 3
    assert read_users_on_disk() == {2, 3} and caplog.text.count("erased users") == 3


def test_history_lookup_is_empty_for_unknown_player(spark, awkward_dir):
    assert player_history_lookup(spark, awkward_dir, name="Nobody").isEmpty()


def test_season_close_avoids_broadcast_when_restating_many_players(
    spark, sources, warehouse, monkeypatch
):
    monkeypatch.setattr(joins, "BROADCAST_KEYS", 1)
    prior_reports = [report("Ana", 2021, 21.0), report("Cy", 2021, 11.0, "2022-05-01")]
    input_dir = sources(player_seasons=[*prior_reports, report("Bo", 2022, 5.0)])
    reports_df = PLAYER_SEASONS.read(spark, input_dir)
    season_close.close_season(warehouse, reports_df.filter("season = 2021"), 2021)
    result_df = season_close.warehouse_season_close(
        spark, input_dir, warehouse.path, 2022
    )
    assert "Broadcast" not in get_executed_plan(result_df)
    assert collect_sorted_rows(
        result_df, "player_name", "current_season", "start_season", "action"
    ) == [
        ("Ana", 2021, 2021, "kept"),
        ("Ana", 2022, 2022, "inserted"),
        ("Bo", 2022, 2022, "inserted"),
        ("Cy", 2021, 2021, "kept"),
        ("Cy", 2022, 2022, "inserted"),
    ]
