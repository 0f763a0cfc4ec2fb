from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import array_contains, lit

from tallyfold.operators.bitmap import (
    active_day_totals,
    activity_bitmap,
    build_activity_calendar,
    activity_flags,
    pack_bitmap_blocks,
    update_bitmap,
    recent_activity,
)
from tests.builders import make_df
from tests.compare import collect_sorted_rows

TODAY = date(2023, 3, 1)
AGES = {0: [0], 1: [1], 7: [7], 8: [8], 32: [32], 33: [33], 99: [0, 2, 31, 64, 400]}


def days_ago(days: int) -> date:
    return TODAY - timedelta(days)


@pytest.fixture
def snapshot(spark):
    rows = [
        (user, [days_ago(age) for age in ages], TODAY) for user, ages in AGES.items()
    ]
    return make_df(
        spark, "user INT, dates_active ARRAY<DATE>, snapshot_date DATE", rows
    )


def test_bitmap_starts_yesterday_by_default(snapshot):
    flagged = activity_flags(activity_bitmap(snapshot)).drop(
        "dates_active", "snapshot_date"
    )
    assert collect_sorted_rows(flagged) == [
        (0, 0, False, False, False),
        (1, 0x80000000, True, True, True),
        (7, 0x02000000, True, True, False),
        (8, 0x01000000, True, False, False),
        (32, 1, True, False, False),
        (33, 0, False, False, False),
        (99, 0x40000002, True, True, False),
    ]


def test_bitmap_starts_today_with_zero_offset(snapshot):
    bitmaps = dict(
        collect_sorted_rows(
            activity_bitmap(snapshot, offset=0), "user", "total_active_bit"
        )
    )
    assert (bitmaps[0], bitmaps[32], bitmaps[99]) == (0x80000000, 0, 0xA0000001)


def test_ignores_days_outside_window(snapshot):
    window = (days_ago(10), TODAY)
    totals = active_day_totals(
        activity_bitmap(snapshot.filter("user = 99"), window), window
    )
    assert collect_sorted_rows(
        totals, "total_active_bit", "active_days", "age_sum"
    ) == [(0x40000000, 2, 2)]


def test_calendar_weights_sum_to_bitmap(snapshot):
    calendar = build_activity_calendar(snapshot, (days_ago(70), days_ago(-5)))
    summed = calendar.groupBy("user").agg(F.sum("weight") % 2**32)
    assert collect_sorted_rows(summed) == collect_sorted_rows(
        activity_bitmap(snapshot), "user", "total_active_bit"
    )


def test_recent_activity_is_sorted_oldest_first(snapshot):
    patterns = recent_activity(build_activity_calendar(snapshot, (days_ago(40), TODAY)))
    assert [row.age for row in patterns.collect()] == [8, 7, 2, 1] + [0] * len(AGES)


def test_incremental_update_matches_full_rebuild(snapshot):
    active = snapshot.filter(array_contains("dates_active", lit(TODAY)))
    updated = update_bitmap(activity_bitmap(snapshot), active.union(active), ["user"])
    rebuilt = activity_bitmap(snapshot, offset=0)
    assert collect_sorted_rows(updated) == collect_sorted_rows(
        rebuilt, "user", "total_active_bit"
    )


def test_bitmap_blocks_round_trip_all_active_days(snapshot):
    days = [
        (block.user, days_ago(32 * block.block_number + position))
        for block in pack_bitmap_blocks(snapshot, ["user"]).collect()
        for position, bit in enumerate(f"{block.block_bits:032b}")
        if bit == "1" and block.snapshot_date == days_ago(-1)
    ]
    assert sorted(days) == sorted(
        (user, days_ago(age)) for user, ages in AGES.items() for age in ages
    )


def test_rejects_spans_wider_than_bitmap(snapshot):
    with pytest.raises(ValueError, match="33"):
        activity_flags(activity_bitmap(snapshot), spans={"long": 33})
