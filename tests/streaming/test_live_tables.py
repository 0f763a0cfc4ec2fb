"""Streaming table tests: late data, failures between write and checkpoint, and batch compaction."""

import os
import shutil
import time
from datetime import date
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from tallyfold.sources.raw import GAMES, SITE_EVENTS
from tallyfold.sources.warehouse import Warehouse
from tallyfold.streaming import games as live_games
from tallyfold.streaming.activity import (
    StreamingBitmaps,
    StreamingDatelists,
    StreamingHitArrays,
    StreamingHostCounts,
    StreamingLapses,
    stream_user_datelist,
)
from tallyfold.streaming.games import StreamingGameFacts
from tallyfold.streaming.live import STATE_SETTINGS
from tallyfold.streaming.players import StreamingPlayerHistory
from tests.builders import make_df, game, make_hit, jan, make_game_detail, report
from tests.compare import collect_sorted_rows


@pytest.fixture
def warehouse(spark, warehouse_dir, configure):
    configure("spark.sql.shuffle.partitions", 2)
    return Warehouse(spark, warehouse_dir)


@pytest.fixture
def deliver(spark, sources, tmp_path):
    """Return a helper that appends input rows, runs the stream on them, and reads the table."""
    input_dir = str(tmp_path / "inbox")

    def run_stream(stream, *rows):
        source_dir = sources(**{stream.source.name: rows})
        stream.source.read(spark, source_dir).write.mode("append").parquet(input_dir)
        stream.start(stream.source.stream(spark, input_dir)).awaitTermination()
        return stream.read()

    return run_stream


def test_batch_replayed_after_write_is_counted_once(warehouse, deliver):
    class FailAfterWriteStream(StreamingHitArrays):
        def store(self, batch, batch_id):
            super().store(batch, batch_id)
            raise RuntimeError("stopped before the checkpoint")

    deliver(StreamingHitArrays(warehouse), make_hit(1, jan(2)))
    with pytest.raises(StreamingQueryException):
        deliver(
            FailAfterWriteStream(warehouse), make_hit(1, jan(2)), make_hit(1, jan(1))
        )
    arrays = deliver(StreamingHitArrays(warehouse), make_hit(1, jan(3)))
    assert collect_sorted_rows(arrays, "metrics_array") == [([1, 2, 1] + [0] * 28,)]


def test_state_is_stored_off_heap_without_changing_session_config(
    spark, warehouse, deliver
):
    deliver(StreamingDatelists(warehouse), make_hit(1, jan(2)))
    assert list(
        Path(warehouse.path).glob("live_datelists/stream/state/0/*/1.changelog")
    )
    assert all(spark.conf.get(name, None) is None for name in STATE_SETTINGS)


def test_running_stream_deduplicates_redelivered_hit(
    spark, sources, warehouse, tmp_path
):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    stream = StreamingHostCounts(warehouse)
    query = stream.start(
        stream.source.stream(spark, str(input_dir)), interval="1 second"
    )
    try:
        for index, host in enumerate(["shop.example", "SHOP.example"]):
            source_dir = sources(site_events=[make_hit(1, jan(2), host=host)])
            Path(source_dir, "site_events.parquet").rename(
                input_dir / f"{index}.parquet"
            )
            query.processAllAvailable()
    finally:
        query.stop()
    assert collect_sorted_rows(stream.read()) == [(jan(2), "shop.example", 2, 1, 1)]


def test_inactive_user_lapse_is_retracted_by_late_hit(warehouse, deliver):
    stream = StreamingLapses(warehouse)
    assert (
        collect_sorted_rows(deliver(stream, make_hit(1, jan(1)), make_hit(2, jan(7))))
        == []
    )
    assert collect_sorted_rows(deliver(stream, make_hit(2, jan(8)))) == [
        (1, jan(1), jan(8), None)
    ]
    assert collect_sorted_rows(deliver(stream, make_hit(1, jan(5)))) == []


def test_bitmap_ignores_late_hits_outside_window(warehouse, deliver):
    stream = StreamingBitmaps(warehouse)
    deliver(stream, make_hit(1, date(2023, 2, 3)))
    bitmaps = deliver(
        stream, make_hit(1, jan(1)), make_hit(1, jan(2)), make_hit(1, jan(3))
    )
    assert collect_sorted_rows(bitmaps) == [(1, date(2023, 2, 3), 0x80000001, 2, 1)]


def test_late_report_merges_player_scd_ranges(warehouse, deliver):
    stream = StreamingPlayerHistory(warehouse)
    assert (
        deliver(stream, report("Ana", 2022, 21.0), report("Ana", 2020, 22.0)).count()
        == 3
    )
    assert collect_sorted_rows(deliver(stream, report("Ana", 2021, 23.0))) == [
        ("Ana", "star", True, 2020, 2022, 2022)
    ]


def test_later_game_details_update_and_delete_facts(spark, sources, warehouse, deliver):
    games_dir = sources(
        games=[game(1, "2022-01-01"), game(2, "2022-01-01", season=2020)]
    )
    stream = StreamingGameFacts(warehouse, GAMES.read(spark, games_dir))
    assert (
        deliver(
            stream, make_game_detail(1, 10, 1, pts=9), make_game_detail(1, 10, 2, pts=5)
        ).count()
        == 2
    )
    facts = deliver(
        stream,
        make_game_detail(1, 10, 1, pts=3),
        make_game_detail(2, 10, 2, pts=6),
        make_game_detail(7, 10, 3),
    )
    assert collect_sorted_rows(facts, "dim_player_id", "m_pts") == [(1, 3)]
    assert collect_sorted_rows(stream.rejects.read(), "dim_game_id", "problem") == [
        (1, "duplicate_key"),
        (2, "duplicate_key"),
    ]


def test_compaction_preserves_all_users_when_batches_are_replayed(spark, warehouse):
    stream = StreamingDatelists(warehouse, fold_after=2)
    for batch_id, user_id in [(0, 1), (1, 2), (1, 2), (2, 1), (2, 1)]:
        day = jan(batch_id + 1)
        stream.store(
            make_df(spark, stream.spec.schema, [(user_id, [day], day)]), batch_id
        )
    assert collect_sorted_rows(stream.read(), "user_id", "last_active_date") == [
        (1, jan(3)),
        (2, jan(2)),
    ]
    assert len(stream.table.partitions()) == 2


def test_restart_ingests_only_new_files_regardless_of_modification_time(
    spark, sources, warehouse
):
    history_dir = sources(site_events=[make_hit(1, jan(5))])
    stream_user_datelist(spark, history_dir, warehouse.path)
    new_file = Path(sources(site_events=[make_hit(1, jan(2))]), "site_events.parquet")
    a_year_ago = time.time() - 365 * 86_400
    os.utime(
        shutil.copy(new_file, f"{warehouse.path}/live_datelists/inbox"),
        (a_year_ago, a_year_ago),
    )
    datelists = stream_user_datelist(
        spark, sources(site_events=[make_hit(9, jan(9))]), warehouse.path
    )
    assert collect_sorted_rows(datelists) == [(1, [jan(5), jan(2)], jan(5))]


def test_batch_writes_only_affected_arrays_and_facts(spark, sources, warehouse):
    array_stream = StreamingHitArrays(warehouse)
    fact_stream = StreamingGameFacts(
        warehouse, GAMES.read(spark, sources(games=[game(1, "2022-01-01")]))
    )
    for batch_id, ids in enumerate([range(5), [3]]):
        hits = [make_hit(n, jan(2)) for n in ids]
        details = [make_game_detail(1, 10, n) for n in ids]
        source_dir = sources(site_events=hits, game_details=details)
        for stream in (array_stream, fact_stream):
            stream.store(
                stream.changes(stream.source.read(spark, source_dir)), batch_id
            )
    for log in (array_stream.log, fact_stream.log, fact_stream.lines):
        assert (log.table.snapshot(1).count(), log.read().count()) == (1, 5)


def test_host_counts_are_stateless_and_idempotent_on_replay(
    spark, sources, warehouse, deliver
):
    stream = StreamingHostCounts(warehouse)
    deliver(stream, make_hit(1, jan(2)), make_hit(None, jan(3), host=None))
    assert not list(Path(warehouse.path).glob("*/stream/state"))
    replay_dir = sources(
        site_events=[make_hit(1, jan(2)), make_hit(1, "2023-01-02 00:00:00.000001")]
    )
    for batch_id in (32, 32, 33):
        stream.store(stream.changes(SITE_EVENTS.read(spark, replay_dir)), batch_id)
    assert collect_sorted_rows(stream.read()) == [
        (jan(2), "shop.example", 5, 2, 1),
        (jan(3), None, 1, 1, 0),
    ]


def test_source_directory_is_streamed_without_copying(
    spark, sources, warehouse, tmp_path
):
    for day in (5, 2):
        hits = SITE_EVENTS.read(spark, sources(site_events=[make_hit(1, jan(day))]))
        hits.write.mode("append").parquet(str(tmp_path / "raw" / "site_events.parquet"))
        datelists = stream_user_datelist(spark, str(tmp_path / "raw"), warehouse.path)
    assert collect_sorted_rows(datelists) == [(1, [jan(5), jan(2)], jan(5))]
    assert not list(Path(warehouse.path).glob("*/inbox/**/*.parquet"))


def test_only_rows_with_conflicting_keys_are_reshuffled(
    spark, sources, warehouse, monkeypatch
):
    games_dir = sources(games=[game(1, "2022-01-01"), game(2, "2022-01-01")])
    stream = StreamingGameFacts(warehouse, GAMES.read(spark, games_dir))
    first_batch = [
        make_game_detail(1, 10, player_id, pts=9) for player_id in [None, *range(20)]
    ]
    second_batch = [
        make_game_detail(1, 10, player_id, pts=3)
        for player_id in [None, *range(19, 40)]
    ] + [make_game_detail(2, 10, 0)]
    stream.store(stream.source.read(spark, sources(game_details=first_batch)), 0)

    shuffled_row_counts = []

    def track_row_counts(operator):
        def wrapper(df, keys):
            shuffled_row_counts.append(df.count())
            return operator(df, keys)

        return wrapper

    for name in ("dedup_first", "tag_key_problems"):
        monkeypatch.setattr(
            live_games, name, track_row_counts(getattr(live_games, name))
        )
    stream.store(stream.source.read(spark, sources(game_details=second_batch)), 1)
    assert shuffled_row_counts == [len(second_batch), 6, 3]
    assert collect_sorted_rows(stream.read(), "dim_player_id", "m_pts") == [
        (player_id, 9 if player_id < 19 else 3) for player_id in range(1, 40)
    ]
    assert collect_sorted_rows(
        stream.rejects.read(), "dim_player_id", "m_pts", "problem"
    ) == [
        (0, 9, "duplicate_key"),
        (0, None, "duplicate_key"),
        (None, 3, "null_key"),
    ]
