from datetime import datetime
from decimal import Decimal

from pyspark.sql.functions import col

from tallyfold.functions.text import (
    ascii_lower,
    clock_form,
    clock_minutes,
    has_token,
    iso_timestamp,
    whole_number,
)
from tests.builders import make_df

# The malformed values in this file are synthetic inputs that exercise the parsers.


def assert_parses(spark, parser, expected):
    df = make_df(spark, "text STRING", [(text,) for text in expected])
    assert dict(df.select("text", parser(col("text"))).collect()) == expected


def test_clock_minutes(spark):
    valid = {"30:30": 30.5, " 12 ": 12.0, "12:": 12.0, "12.000:60": 13.0, "-3:30": -2.5}
    invalid = [
        None,
        "",
        "x:y",
        ":30",
        "1:2:3",
        "12m5s",
        "1e1",
        "NaN",
        "12:30\n",
        "１２",
    ]
    assert_parses(spark, clock_minutes, valid | dict.fromkeys(invalid))


def test_clock_form(spark):
    formats = {"1:02": "clock", "1:": "minutes_only", ":": "malformed"}
    assert_parses(spark, clock_form, formats | dict.fromkeys([None, " "], "missing"))


def test_whole_number_preserves_precision(spark):
    valid = {" 007 ": Decimal(7), "-1": Decimal(-1), "9" * 38: Decimal("9" * 38)}
    invalid = ["9" * 39, "1.0", "1e3", "+1", "", "\t1", "１"]
    assert_parses(spark, whole_number, valid | dict.fromkeys(invalid))


def test_iso_timestamp_rejects_incomplete_and_invalid_values(spark):
    valid = {
        "2024-02-29": datetime(2024, 2, 29),
        " 2023-01-10T01:02:03.4 ": datetime(2023, 1, 10, 1, 2, 3, 400_000),
    }
    invalid = [
        "2023-02-29",
        "2023-01",
        "0000-01-01",
        "2023-01-10 24:00:00",
        "2023-01-10 01:02",
    ]
    assert_parses(spark, iso_timestamp, valid | dict.fromkeys(invalid))


def test_has_token_is_case_sensitive_and_never_null(spark):
    expected = {"DNP - Rest": True, "xDNPx": True, "dnp": False, None: False}
    assert_parses(spark, lambda text: has_token(text, "DNP"), expected)


def test_ascii_lower_only_lowercases_ascii_letters(spark):
    assert_parses(
        spark, ascii_lower, {"WWW.Éİ.Example ": "www.Éİ.example ", None: None}
    )
