import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyfold.operators.datelist import (
    backfill_datelist,
    get_datelist_as_of,
    build_datelist_snapshot,
    update_datelist,
)
from tallyfold.runtime.scratch import checkpoint_to_files
from tests.builders import make_df, jan
from tests.compare import collect_sorted_rows


@pytest.fixture
def events(spark):
    visits = [(1, 1), (1, 2), (1, 2), (1, 4), (2, 3), (3, 4), (None, 3)]
    return make_df(
        spark,
        "user INT, at STRING",
        [(user, f"{jan(day)} 09:00:00") for user, day in visits],
    )


def test_backfill_carries_dates_forward_and_ignores_events_outside_range(events):
    assert collect_sorted_rows(
        backfill_datelist(events, ["user"], "at", jan(2), jan(4))
    ) == [
        (1, [jan(2)], jan(2)),
        (1, [jan(2)], jan(3)),
        (1, [jan(4), jan(2)], jan(4)),
        (2, [jan(3)], jan(3)),
        (2, [jan(3)], jan(4)),
        (3, [jan(4)], jan(4)),
    ]


def test_backfill_is_empty_when_end_precedes_start(events):
    assert backfill_datelist(events, ["user"], "at", jan(4), jan(2)).isEmpty()


def test_as_of_query_matches_earlier_snapshot(events):
    latest = build_datelist_snapshot(events, ["user"], "at")
    earlier = backfill_datelist(events, ["user"], "at", jan(1), jan(3), final_only=True)
    assert collect_sorted_rows(
        get_datelist_as_of(latest, jan(3))
    ) == collect_sorted_rows(earlier)


@settings(max_examples=4, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.tuples(
            st.sampled_from([None, 1, 2]),
            st.sampled_from("ab"),
            st.dates(jan(1), jan(5)),
        ),
        min_size=8,
    )
)
def test_incremental_updates_match_backfill(spark, visits):
    keys = ["user", "host"]
    events = make_df(spark, "user INT, host STRING, at DATE", visits)
    snapshot = build_datelist_snapshot(events.limit(0), keys, "at", end=jan(1))
    all_snapshots = snapshot
    for day in (jan(2), jan(3), jan(4)):
        snapshot = checkpoint_to_files(
            update_datelist(snapshot, events, keys, "at", day)
        )
        all_snapshots = all_snapshots.unionByName(snapshot)
    assert collect_sorted_rows(all_snapshots) == collect_sorted_rows(
        backfill_datelist(events, keys, "at", jan(2), jan(4))
    )
