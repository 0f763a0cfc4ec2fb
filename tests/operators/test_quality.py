import pytest

from tallyfold.operators.quality import (
    find_domain_violations,
    find_key_conflicts,
    find_key_violations,
    filter_unique_key_rows,
    tag_key_problems,
)
from tests.builders import make_df
from tests.compare import collect_sorted_rows

KEY = ["a", "b"]


@pytest.fixture
def rows(spark):
    values = [
        (1, 1, None),
        (1, 2, "x"),
        (1, 2, "x"),
        (2, 1, "x"),
        (2, 1, "y"),
        (None, 1, "Y"),
    ]
    return make_df(spark, "a INT, b INT, label STRING", values)


def test_finds_duplicate_and_null_keys(rows):
    assert collect_sorted_rows(find_key_violations(rows, KEY)) == [
        (1, 2, 2, "duplicate_key"),
        (2, 1, 2, "duplicate_key"),
        (None, 1, 1, "null_key"),
    ]


def test_distinguishes_exact_duplicates_from_conflicts(rows):
    assert collect_sorted_rows(
        find_key_conflicts(rows, KEY), "problem", "version_count"
    ) == [
        ("conflict", 2),
        ("copies", 1),
        ("null_key", 1),
    ]


def test_every_row_is_either_accepted_or_rejected(rows):
    tagged_df = tag_key_problems(rows, KEY)
    valid_df = tagged_df.filter("problem IS NULL").drop("problem")
    assert (
        collect_sorted_rows(valid_df)
        == collect_sorted_rows(filter_unique_key_rows(rows, KEY))
        == [(1, 1, None)]
    )
    assert collect_sorted_rows(tagged_df.drop("problem")) == collect_sorted_rows(rows)
    assert [row[-1] for row in collect_sorted_rows(tagged_df)] == [
        None,
        *["duplicate_key"] * 4,
        "null_key",
    ]


def test_null_is_not_a_domain_violation(rows):
    assert collect_sorted_rows(find_domain_violations(rows, "label", ["x", "y"])) == [
        ("Y", 1)
    ]
