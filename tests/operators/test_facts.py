from datetime import date

from pyspark.sql.functions import desc

from tallyfold.operators.facts import (
    build_fact,
    clock_to_minutes,
    dedup_first,
    compute_flag_rate,
    match_flag,
    token_flags,
)
from tests.builders import make_df
from tests.compare import collect_sorted_rows


def test_build_fact_drops_duplicates_and_orphan_details(spark):
    first_date = date(2022, 1, 1)
    second_date = date(2022, 1, 3)
    headers_df = make_df(
        spark,
        "game INT, home INT, day DATE",
        [(1, 10, first_date), (1, 5, second_date), (2, None, second_date)],
    )
    details_df = make_df(
        spark,
        "game INT, team INT, player STRING, note STRING, clock STRING",
        [
            (1, 10, "Ana", None, "30:30"),
            (1, 10, "Ana", None, "30:30"),
            (1, 20, "Bo", "DNP - Rest", None),
            (2, 10, "Ana", "NWT, DNP", None),
            (3, 10, "Ana", None, "10:00"),
        ],
    )

    def derive_columns(df):
        df = token_flags(df, "note", {"benched": "DNP", "away": "NWT"})
        return clock_to_minutes(
            match_flag(df, "team", "home", "at_home"), "clock", "minutes"
        )

    dims = ["day", "player", "at_home", "benched", "away"]
    grain = ["game", "team", "player"]
    facts_df = build_fact(
        details_df,
        headers_df,
        ["game"],
        grain,
        ["day"],
        dims,
        ["minutes"],
        derive_columns,
    )
    assert facts_df.columns == [*(f"dim_{name}" for name in dims), "m_minutes"]
    assert collect_sorted_rows(facts_df) == [
        (first_date, "Ana", True, False, False, 30.5),
        (first_date, "Bo", False, True, False, None),
        (second_date, "Ana", None, True, True, None),
    ]


def test_deduplication_is_independent_of_input_order(spark):
    rows = [
        (None, 1, None),
        (None, 1, "b"),
        (None, 1, "a"),
        (None, 2, "c"),
        (1, None, "z"),
    ]
    for input_rows in (rows, rows[::-1]):
        versions_df = make_df(spark, "key INT, version INT, text STRING", input_rows)
        assert collect_sorted_rows(dedup_first(versions_df, ["key"])) == [
            (1, None, "z"),
            (None, 1, "a"),
        ]
    latest_df = dedup_first(versions_df, ["key"], [desc("version")])
    assert collect_sorted_rows(latest_df) == [(1, None, "z"), (None, 2, "c")]


def test_flag_rates_are_sorted_descending(spark):
    rows = [("Bo", False), ("Ana", True), ("Ana", None), (None, True)]
    rates_df = compute_flag_rate(
        make_df(spark, "name STRING, away BOOLEAN", rows), ["name"], "away"
    )
    assert rates_df.collect() == [
        (None, 1, 1, 1.0),
        ("Ana", 2, 1, 0.5),
        ("Bo", 1, 0, 0.0),
    ]
