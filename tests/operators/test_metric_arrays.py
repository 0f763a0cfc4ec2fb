from datetime import date

import pytest
from pyspark.errors import PySparkException

from tallyfold.functions.dates import day_range
from tallyfold.operators.metric_arrays import (
    backfill_metric_arrays,
    repair_metric_arrays,
    update_metric_arrays,
    explode_metric_arrays,
    rolling_metric_arrays,
    sum_metric_arrays,
)
from tallyfold.runtime.scratch import checkpoint_to_files
from tests.builders import make_df, jan
from tests.compare import get_executed_plan, collect_sorted_rows

ARRAYS_SCHEMA = (
    "user INT, month_start DATE, metric_name STRING, metrics_array ARRAY<INT>"
)
DAILY_SCHEMA = "user INT, activity_date DATE, hits BIGINT"
USER_KEY = ["user"]


@pytest.fixture
def daily(spark):
    rows = [
        (1, jan(1), 1),
        (1, jan(2), 2),
        (1, jan(4), 1),
        (2, jan(3), 1),
        (3, jan(4), 1),
    ]
    return make_df(spark, DAILY_SCHEMA, rows)


@pytest.fixture
def arrays(daily):
    return checkpoint_to_files(
        backfill_metric_arrays(daily, USER_KEY, ["hits"], jan(2), jan(4))
    )


def test_arrays_span_month_start_to_last_loaded_day(arrays):
    assert collect_sorted_rows(arrays, "user", "metrics_array") == [
        (1, [0, 2, 0, 1]),
        (2, [0, 0, 1, 0]),
        (3, [0, 0, 0, 1]),
    ]


def test_explode_recovers_daily_rows(daily, arrays):
    exploded_df = explode_metric_arrays(arrays).filter("metric_value > 0")
    assert (
        collect_sorted_rows(exploded_df, "user", "adjusted_date", "metric_value")
        == collect_sorted_rows(daily)[1:]
    )


def test_integer_overflow_raises_with_ansi_disabled(spark, configure):
    configure("spark.sql.ansi.enabled", False)
    with pytest.raises(PySparkException, match="does not fit"):
        backfill_metric_arrays(
            make_df(spark, DAILY_SCHEMA, [(1, jan(1), 2**31)]), USER_KEY, ["hits"]
        ).collect()


def test_sums_arrays_elementwise(arrays):
    assert collect_sorted_rows(sum_metric_arrays(arrays, [])) == [([0, 2, 1, 2],)]
    assert collect_sorted_rows(sum_metric_arrays(arrays, [], [4, 1, 5])) == [
        ([2, 0, None],)
    ]


def test_incremental_updates_match_backfill_across_leap_day(spark):
    days = day_range(date(2024, 2, 28), date(2024, 3, 1))
    daily_df = make_df(
        spark, DAILY_SCHEMA, [(1, days[0], 5), (2, days[1], 6), (1, days[2], 7)]
    )
    arrays_df = make_df(spark, ARRAYS_SCHEMA, [])
    for day in (days[0], days[1], days[1], days[2]):
        arrays_df = checkpoint_to_files(
            update_metric_arrays(arrays_df, daily_df, USER_KEY, "hits", day)
        )
    assert collect_sorted_rows(arrays_df) == collect_sorted_rows(
        backfill_metric_arrays(daily_df, USER_KEY, ["hits"], end=days[2])
    )


def test_reloading_earlier_day_preserves_later_days_and_other_metrics(spark):
    arrays_df = make_df(
        spark,
        ARRAYS_SCHEMA,
        [(1, jan(1), "hits", [1, 2, 3]), (1, jan(1), "other", [9])],
    )
    reloaded_df = update_metric_arrays(
        arrays_df,
        make_df(spark, DAILY_SCHEMA, [(2, jan(2), 8)]),
        USER_KEY,
        "hits",
        jan(2),
    )
    assert collect_sorted_rows(reloaded_df, "user", "metric_name", "metrics_array") == [
        (1, "hits", [1, 0, 3]),
        (1, "other", [9]),
        (2, "hits", [0, 8, 0]),
    ]


def test_repair_keeps_array_lengths_equal_within_month(spark, arrays):
    totals_df = make_df(
        spark,
        DAILY_SCHEMA,
        [(1, jan(2), 5), (2, jan(3), 1), (4, jan(1), 2), (5, jan(9), 1)],
    )
    repairs_df = repair_metric_arrays(arrays, totals_df, USER_KEY, "hits")
    assert collect_sorted_rows(
        repairs_df, "user", "metrics_array", "added", "deferred", "action"
    ) == [
        (1, [0, 5, 0, 1], 3, 0, "updated"),
        (4, [2, 0, 0, 0], 2, 0, "inserted"),
        (5, [0, 0, 0, 0], 0, 1, "deferred"),
    ]


def test_sum_does_not_truncate_arrays_longer_than_a_month(spark):
    rows = [
        (1, jan(1), "a", [1] * 40),
        (2, jan(1), "a", [2, None]),
        (3, jan(1), "b", []),
    ]
    sums_df = sum_metric_arrays(make_df(spark, ARRAYS_SCHEMA, rows), ["metric_name"])
    assert collect_sorted_rows(sums_df) == [("a", [3] + [1] * 39), ("b", [])]


def test_rolling_sum_looks_back_only_to_previous_calendar_month(spark):
    values_by_month = {
        jan(1): [1] * 31,
        date(2023, 2, 1): [0] * 27 + [5],
        date(2023, 4, 1): [2] * 30,
    }
    arrays_df = make_df(
        spark,
        ARRAYS_SCHEMA,
        [(1, month, "hits", values) for month, values in values_by_month.items()],
    )
    rolling_sums = collect_sorted_rows(
        rolling_metric_arrays(arrays_df, USER_KEY, 3), "month_start", "rolling_3"
    )
    assert [values[:3] for _, values in rolling_sums] == [
        [1, 2, 3],
        [2, 1, 0],
        [2, 4, 6],
    ]


def test_backfill_plans_one_sum_per_metric_and_zero_fills_missing_days(
    spark, configure
):
    configure("spark.sql.debug.maxToStringFields", 1000)
    rows = [(1, jan(1), 2, None), (1, jan(1), 3, None), (1, jan(31), None, 4)]
    daily_df = make_df(spark, f"{DAILY_SCHEMA}, sales INT", rows)
    arrays_df = backfill_metric_arrays(daily_df, USER_KEY, ["hits", "sales"])
    assert get_executed_plan(arrays_df).count("partial_sum(") == 2
    assert collect_sorted_rows(arrays_df, "metric_name", "metrics_array") == [
        ("hits", [5] + [0] * 30),
        ("sales", [0] * 30 + [4]),
    ]
