"""Tests for incremental loads, failure recovery and idempotency on a persistent warehouse."""

from datetime import date, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tallyfold.operators.quality import ConstraintViolation
from tallyfold.plans import refresh
from tallyfold.plans.games.corrections import game_detail_correction_merge
from tallyfold.plans.games.facts import game_fact_load
from tallyfold.plans.games.model import FCT_GAME_DETAILS, REJECTED_GAME_DETAILS
from tallyfold.plans.games.reports import player_absence_report
from tallyfold.plans.players.dimension import player_dimension_season_load
from tallyfold.plans.players.history import (
    SeasonMismatchError,
    player_scd_increment,
    player_scd_late_restatement,
    player_scd_ordered_export,
)
from tallyfold.plans.players.history_sql import PLAYER_SCD_BACKFILL
from tallyfold.plans.players.model import PLAYERS_SCD, REBUILT_PLAYERS
from tallyfold.plans.players.upkeep import PLAYER_PROFILES, player_profile_upsert
from tallyfold.plans.refresh_sql import WAREHOUSE_REFRESH
from tallyfold.plans.site.bitmaps import bitmap_daily_roll
from tallyfold.plans.site.datelists import (
    user_datelist_backfill,
    user_datelist_catch_up,
    user_datelist_daily_load,
)
from tallyfold.plans.site.datelists_sql import USER_DATELIST_BACKFILL
from tallyfold.plans.site.drift import activity_drift_audit
from tallyfold.plans.site.engagement import active_user_counts
from tallyfold.plans.site.estimates import approx_active_user_counts
from tallyfold.plans.site.late_events import (
    late_event_datelist_repair,
    late_event_metric_repair,
)
from tallyfold.plans.site.metrics import hit_array_daily_upsert, multi_metric_arrays
from tallyfold.plans.site.model import ARRAY_METRICS, USERS_CUMULATED
from tallyfold.plans.site.text_events import QUARANTINED_EVENTS, text_event_load
from tallyfold.sources.raw import SchemaMismatchError
from tallyfold.sources.warehouse import MissingTableError, Warehouse
from tallyfold.streaming.activity_sql import STREAM_METRIC_ARRAYS
from tests.builders import make_df, game, make_hit, jan, make_game_detail, report
from tests.compare import assert_matches_sql, collect_sorted_rows


@pytest.fixture
def warehouse(spark, warehouse_dir):
    return Warehouse(spark, warehouse_dir)


def test_daily_load_requires_only_previous_snapshot_and_new_events(
    spark, sources, warehouse
):
    history_dir = sources(site_events=[make_hit(1, jan(2)), make_hit(2, jan(3))])
    user_datelist_backfill(spark, history_dir, warehouse.path, jan(2), jan(3))
    table = warehouse.table(USERS_CUMULATED)
    files = set(table.read().inputFiles())

    today_dir = sources(site_events=[make_hit(1, jan(4)), make_hit(3, jan(4))])
    for _ in range(2):
        assert collect_sorted_rows(
            user_datelist_daily_load(spark, today_dir, warehouse.path, jan(4))
        ) == [
            (1, [jan(4), jan(2)], jan(4)),
            (2, [jan(3)], jan(4)),
            (3, [jan(4)], jan(4)),
        ]
    assert set(table.read([jan(2), jan(3)]).inputFiles()) == files
    with pytest.raises(MissingTableError, match="2023-01-05"):
        user_datelist_daily_load(spark, today_dir, warehouse.path, jan(6))


def test_reports_read_latest_snapshot_instead_of_event_log(
    spark, sources, warehouse_dir
):
    source_dir = sources(site_events=[make_hit(1, jan(2)), make_hit(2, jan(3))])
    user_datelist_backfill(spark, source_dir, warehouse_dir, jan(2), jan(4))
    counts = active_user_counts(spark, sources(), warehouse_dir)
    assert collect_sorted_rows(
        counts, "activity_date", "daily_users", "weekly_users"
    ) == [
        (jan(2), 1, 1),
        (jan(3), 1, 2),
        (jan(4), 0, 2),
    ]
    with pytest.raises(ValueError, match="unrepaired"):
        late_event_datelist_repair(spark, source_dir, warehouse_dir, jan(2), jan(3))


def test_catch_up_ignores_uncommitted_partition(spark, awkward_dir, warehouse):
    user_datelist_backfill(spark, awkward_dir, warehouse.path, last_day=jan(27))
    table = warehouse.table(USERS_CUMULATED)
    committed_files = set(table.read().inputFiles())
    table.stage(make_df(spark, USERS_CUMULATED.schema, [(404, [jan(28)], jan(28))]))

    user_datelist_catch_up(spark, awkward_dir, warehouse.path)
    assert_matches_sql(table.read(), USER_DATELIST_BACKFILL, awkward_dir)
    assert committed_files < set(table.read().inputFiles())
    (orphan_dir,) = table.unreferenced(timedelta(0))
    assert Path(orphan_dir).name == "snapshot_date=2023-01-28"


def test_catch_up_fills_each_gap_from_preceding_snapshot(spark, sources, warehouse):
    history_dir = sources(site_events=[make_hit(1, jan(4))])
    user_datelist_backfill(spark, history_dir, warehouse.path, jan(4), jan(4))
    recent_dir = sources(site_events=[make_hit(2, jan(6))])
    daily_counts = user_datelist_catch_up(
        spark, recent_dir, warehouse.path, jan(2), jan(6)
    )
    assert collect_sorted_rows(daily_counts, "snapshot_date", "user_count") == [
        (jan(4), 1),
        (jan(5), 1),
        (jan(6), 2),
    ]


def test_incremental_load_preserves_earlier_sketches(spark, sources, warehouse_dir):
    approx_active_user_counts(
        spark, sources(site_events=[make_hit(1, jan(2))]), warehouse_dir
    )
    today_dir = sources(site_events=[make_hit(9, jan(1)), make_hit(2, jan(3))])
    counts = approx_active_user_counts(spark, today_dir, warehouse_dir, since=jan(3))
    assert collect_sorted_rows(counts) == [(jan(2), 1, 1, 1), (jan(3), 1, 2, 2)]


def test_bitmap_daily_roll_is_idempotent(spark, sources, warehouse_dir):
    source_dir = sources(site_events=[make_hit(1, jan(19)), make_hit(2, jan(20))])
    for _ in range(2):
        bitmaps = bitmap_daily_roll(spark, source_dir, warehouse_dir, jan(20), jan(21))
        assert collect_sorted_rows(bitmaps, "user_id", "total_active_bit") == [
            (1, 2**30),
            (2, 2**31),
        ]


def test_loading_one_metric_or_day_preserves_other_partitions(
    spark, sources, warehouse
):
    february = date(2023, 2, 1)
    source_dir = sources(site_events=[make_hit(1, jan(5)), make_hit(1, february)])
    multi_metric_arrays(spark, source_dir, warehouse.path, ["distinct_urls"])
    files = set(
        multi_metric_arrays(
            spark, source_dir, warehouse.path, ["site_hits"]
        ).inputFiles()
    )
    assert len(files) == 4

    upserted = hit_array_daily_upsert(spark, source_dir, warehouse.path, [february])
    (rewritten_file,) = files - set(upserted.inputFiles())
    assert "metric_name=site_hits/month_start=2023-02-01" in rewritten_file


@pytest.mark.parametrize(
    ("repair", "spec", "rebuilt"),
    [
        (late_event_datelist_repair, USERS_CUMULATED, USER_DATELIST_BACKFILL),
        (late_event_metric_repair, ARRAY_METRICS, STREAM_METRIC_ARRAYS),
        (player_scd_late_restatement, PLAYERS_SCD, PLAYER_SCD_BACKFILL),
    ],
    ids=["date lists", "arrays", "history"],
)
def test_repair_matches_full_rebuild_and_is_idempotent(
    spark, awkward_dir, warehouse, repair, spec, rebuilt
):
    assert not repair(spark, awkward_dir, warehouse.path).isEmpty()
    assert repair(spark, awkward_dir, warehouse.path).isEmpty()
    assert_matches_sql(warehouse.table(spec).read(), rebuilt, awkward_dir)


def test_drift_audit_detects_hits_missing_from_tables(spark, sources, warehouse_dir):
    activity_drift_audit(
        spark, sources(site_events=[make_hit(1, jan(5))]), warehouse_dir
    )
    updated_dir = sources(
        site_events=[make_hit(1, jan(5)), make_hit(1, jan(5)), make_hit(2, jan(5))]
    )
    assert collect_sorted_rows(
        activity_drift_audit(spark, updated_dir, warehouse_dir)
    ) == [(jan(5), 2, 1, 1, 1, 2)]


def test_season_load_requires_only_previous_snapshot(spark, sources, warehouse_dir):
    first_season_dir = sources(
        player_seasons=[report("Ana", 2001, 21.0, college="North")]
    )
    player_dimension_season_load(spark, first_season_dir, warehouse_dir, 2001)
    second_season_dir = sources(player_seasons=[report("Bo", 2002, 11.0)])
    for _ in range(2):
        players = player_dimension_season_load(
            spark, second_season_dir, warehouse_dir, 2002
        )
        assert collect_sorted_rows(
            players, "player_name", "college", "years_since_last_season"
        ) == [
            ("Ana", "North", 1),
            ("Bo", None, 0),
        ]


def test_scd_increment_is_idempotent_and_rejects_out_of_order_seasons(
    spark, sources, warehouse_dir
):
    source_dir = sources(
        player_seasons=[report("Ana", 2020, 21.0), report("Ana", 2021, 22.0)]
    )
    for _ in range(2):
        assert collect_sorted_rows(
            player_scd_increment(spark, source_dir, warehouse_dir, 2022)
        ) == [
            ("Ana", "star", False, 2022, 2022, 2022),
            ("Ana", "star", True, 2020, 2021, 2022),
        ]
    for season in (2021, 2024):
        with pytest.raises(SeasonMismatchError):
            player_scd_increment(spark, source_dir, warehouse_dir, season)


def test_replaying_old_batch_does_not_revert_correction(spark, sources, warehouse_dir):
    original = make_game_detail(1, 10, 1, "2021-05-01", pts=1)
    corrected = make_game_detail(1, 10, 1, "2022-05-01", pts=2)
    merged = game_detail_correction_merge(
        spark, sources(game_details=[original, corrected]), warehouse_dir
    )
    assert collect_sorted_rows(merged, "pts", "action") == [(2, "corrected")]
    replayed = game_detail_correction_merge(
        spark, sources(game_details=[original]), warehouse_dir, since=date(2000, 1, 1)
    )
    assert collect_sorted_rows(replayed, "pts", "action") == [(2, "unchanged")]


def test_profile_upsert_is_idempotent_and_rejects_duplicate_keys(
    spark, sources, warehouse
):
    reports = [
        report("Ana", 2021, 1.0, college="North"),
        report("Ana", 2022, 2.0, college="South"),
    ]
    for _ in range(2):
        player_profile_upsert(spark, sources(player_seasons=reports), warehouse.path)
    conflicting_dir = sources(
        player_seasons=[report("Ana", 2022, 3.0), report("Ana", 2022, 4.0)]
    )
    with pytest.raises(ConstraintViolation, match="duplicate_key"):
        player_profile_upsert(spark, conflicting_dir, warehouse.path)
    assert collect_sorted_rows(
        warehouse.table(PLAYER_PROFILES).read(), "college", "pts"
    ) == [("North", 2.0)]


def test_fact_load_stores_rejected_rows_and_feeds_absence_report(
    spark, sources, warehouse
):
    source_dir = sources(
        games=[game(1, "2022-01-01"), game(2, "2022-01-01")],
        game_details=[
            make_game_detail(1, 10, 1),
            make_game_detail(2, 10, 1),
            make_game_detail(1, None, 2),
            make_game_detail(1, 10, 3, player_name="Ana"),
            make_game_detail(1, 10, 4, player_name="Bo", comment_text="NWT"),
        ],
    )
    game_fact_load(spark, source_dir, warehouse.path)
    assert collect_sorted_rows(
        warehouse.table(REJECTED_GAME_DETAILS).read(), "problem", "dim_game_id"
    ) == [
        ("duplicate_key", 1),
        ("duplicate_key", 2),
        ("null_key", 1),
    ]
    absences = player_absence_report(spark, sources(), warehouse.path)
    assert absences.collect() == [("Bo", 1, 1, 1.0), ("Ana", 1, 0, 0.0)]


def test_quarantined_records_keep_raw_text_and_are_not_duplicated(
    spark, sources, warehouse
):
    # Synthetic record with an unparseable user ID.
    source_dir = sources(
        text_events=[{"line_id": 1, "user_id": " 1e3", "event_time": "2023-01-05 "}]
    )
    for _ in range(2):
        text_event_load(spark, source_dir, warehouse.path)
    quarantine = warehouse.table(QUARANTINED_EVENTS).read()
    assert collect_sorted_rows(
        quarantine, "raw_user_id", "raw_event_time", "status"
    ) == [(" 1e3", "2023-01-05 ", "bad_user")]


def test_refresh_resumes_after_failure(spark, awkward_dir, warehouse, monkeypatch):
    def fail(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="stopped"):
        patch.setattr(refresh, "collapse_snapshots", fail)
        refresh.warehouse_refresh(spark, awkward_dir, warehouse.path)
    completed_specs = [
        FCT_GAME_DETAILS,
        USERS_CUMULATED,
        ARRAY_METRICS,
        REBUILT_PLAYERS,
    ]
    files = [set(warehouse.table(spec).read().inputFiles()) for spec in completed_specs]
    assert not warehouse.table(PLAYERS_SCD).exists()

    counts = refresh.warehouse_refresh(spark, awkward_dir, warehouse.path)
    assert_matches_sql(counts, WAREHOUSE_REFRESH, awkward_dir)
    assert [
        set(warehouse.table(spec).read().inputFiles()) for spec in completed_specs
    ] == files


def test_refresh_writes_nothing_if_source_column_is_missing(
    spark, sources, warehouse_dir
):
    source_dir = sources()
    path = Path(source_dir, "player_seasons.parquet")
    pq.write_table(pq.read_table(path).drop_columns("pts"), path)
    with pytest.raises(SchemaMismatchError, match="pts should be float but is missing"):
        refresh.warehouse_refresh(spark, source_dir, warehouse_dir)
    assert not Path(warehouse_dir).exists()


def test_export_is_globally_sorted_in_file_name_order(
    spark, awkward_dir, configure, tmp_path
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    player_scd_ordered_export(spark, awkward_dir, export_dir=str(tmp_path / "export"))
    files = sorted((tmp_path / "export").glob("*.parquet"))
    positions = [
        n for file in files for n in pq.read_table(file)["row_position"].to_pylist()
    ]
    assert len(files) > 1
    assert positions == list(range(1, len(positions) + 1))
