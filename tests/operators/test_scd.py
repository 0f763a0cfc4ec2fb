from itertools import groupby, product

import pytest
from pyspark.errors import PySparkException

from tallyfold.operators.scd import (
    SCD2Spec,
    find_invalid_ranges,
    scd2_backfill,
    scd2_changed,
    scd2_expand,
    scd2_from_changes,
    scd2_increment,
    scd2_lookup,
    scd2_new,
    scd2_as_of,
    scd2_unchanged,
)
from tests.builders import make_df
from tests.compare import get_executed_plan, collect_sorted_rows

HISTORY = SCD2Spec(
    keys=["id"], tracked=["state"], period="period", start="start", end="end"
)
SNAPSHOTS_SCHEMA = "id INT, state STRING, period INT"
RANGES_SCHEMA = "id INT, state STRING, start INT, end INT, period INT"
ABSENT = "absent"

# All possible sequences over periods 1 to 4, where each period is A, B, null or absent (no row).
STATE_SEQUENCES = list(product(["A", "B", None, ABSENT], repeat=4))


@pytest.fixture
def snapshots(spark):
    rows = [
        (entity_id, state, period)
        for entity_id, states in enumerate(STATE_SEQUENCES)
        for period, state in enumerate(states, start=1)
        if state != ABSENT
    ]
    return make_df(spark, SNAPSHOTS_SCHEMA, rows)


def expected_ranges(as_of: int) -> set[tuple]:
    ranges = set()
    for entity_id, states in enumerate(STATE_SEQUENCES):
        for state, run in groupby(
            range(1, as_of + 1), key=lambda period: states[period - 1]
        ):
            periods = list(run)
            if state != ABSENT:
                ranges.add((entity_id, state, periods[0], periods[-1], as_of))
    return ranges


def assert_ranges(df, as_of: int) -> None:
    rows = collect_sorted_rows(df)
    assert len(rows) == len(set(rows))
    assert set(rows) == expected_ranges(as_of)


def test_backfill_builds_one_range_per_state_run(snapshots):
    assert_ranges(scd2_backfill(snapshots, HISTORY, 3), as_of=3)


@pytest.mark.parametrize("as_of", [1, 4])
def test_incremental_update_matches_backfill(snapshots, as_of):
    previous_df = scd2_backfill(snapshots, HISTORY, as_of - 1)
    assert_ranges(scd2_increment(previous_df, snapshots, HISTORY, as_of), as_of)


def test_incremental_update_is_idempotent(snapshots):
    assert_ranges(
        scd2_increment(scd2_backfill(snapshots, HISTORY, 4), snapshots, HISTORY, 4), 4
    )


def test_incremental_update_uses_single_as_of_period_and_rejects_gaps(snapshots):
    stale_df, current_df = (
        scd2_backfill(snapshots, HISTORY, as_of) for as_of in (2, 3)
    )
    assert_ranges(scd2_increment(stale_df.union(current_df), snapshots, HISTORY, 4), 4)
    with pytest.raises(PySparkException, match="no ranges are current for 3"):
        scd2_increment(stale_df, snapshots, HISTORY, 4).collect()


def test_change_log_state_is_valid_until_next_change(spark):
    change_log_df = make_df(
        spark, SNAPSHOTS_SCHEMA, [(1, None, 1), (1, None, 3), (1, "A", 5), (1, "B", 12)]
    )
    assert collect_sorted_rows(scd2_from_changes(change_log_df, HISTORY, 9)) == [
        (1, "A", 5, 9, 9),
        (1, None, 1, 4, 9),
    ]


def test_as_of_reconstructs_earlier_table(snapshots):
    assert_ranges(scd2_as_of(scd2_backfill(snapshots, HISTORY, 4), HISTORY, 2), as_of=2)


def test_expand_recovers_snapshots(snapshots):
    expanded_df = scd2_expand(scd2_backfill(snapshots, HISTORY, 4), HISTORY)
    assert collect_sorted_rows(expanded_df, *snapshots.columns) == collect_sorted_rows(
        snapshots
    )


def test_unchanged_changed_and_new_entities_are_disjoint(spark):
    open_ranges_df = make_df(
        spark, RANGES_SCHEMA, [(1, None, 1, 2, 2), (2, "A", 2, 2, 2), (3, "A", 1, 2, 2)]
    )
    snapshot_df = make_df(
        spark, SNAPSHOTS_SCHEMA, [(1, None, 3), (2, None, 3), (4, "B", 3)]
    )
    args = (open_ranges_df, snapshot_df, HISTORY)
    assert collect_sorted_rows(scd2_unchanged(*args)) == [(1, None, 1, 3)]
    assert collect_sorted_rows(scd2_changed(*args)) == [(2, "A", 2, 2), (2, None, 3, 3)]
    assert collect_sorted_rows(scd2_new(*args)) == [(4, "B", 3, 3)]


def test_lookup_preserves_unmatched_facts(spark):
    ranges_df = make_df(spark, RANGES_SCHEMA, [(1, "A", 1, 2, 5), (1, "B", 4, 5, 5)])
    facts_df = make_df(spark, "who INT, at INT", [(1, 2), (1, 3), (1, 4), (None, 2)])
    joined_df = scd2_lookup(facts_df, ranges_df, HISTORY, ["who"], "at")
    assert collect_sorted_rows(joined_df, "who", "at", "state") == [
        (1, 2, "A"),
        (1, 3, None),
        (1, 4, "B"),
        (None, 2, None),
    ]


def test_nested_inverted_and_unbounded_ranges_are_invalid(spark):
    bounds = [(1, 1, 9), (1, 2, 3), (1, 5, 6), (1, 10, 10), (2, 5, 4), (3, 1, None)]
    invalid_df = find_invalid_ranges(
        make_df(spark, "id INT, start INT, end INT", bounds), HISTORY
    )
    assert collect_sorted_rows(invalid_df, "id", "start") == [
        (1, 2),
        (1, 5),
        (2, 5),
        (3, 1),
    ]


def test_lookup_does_not_broadcast_ranges_that_expand_to_many_rows(spark):
    ranges_df = make_df(spark, RANGES_SCHEMA, [(1, "A", 1, 50_000, 50_000)])
    facts_df = make_df(spark, "who INT, at INT", [(1, 7)])
    joined_df = scd2_lookup(facts_df, ranges_df, HISTORY, ["who"], "at")
    assert "Broadcast" not in get_executed_plan(joined_df)
    assert collect_sorted_rows(joined_df) == [(1, 7, "A", 1, 50_000)]
