import pytest

from tallyfold.operators.merge import apply_changes, diff_rows, replace_rows, upsert
from tallyfold.operators.quality import ConstraintViolation
from tests.builders import make_df
from tests.compare import collect_sorted_rows

SCHEMA = "key INT, fixed STRING, moving INT"


@pytest.fixture
def current(spark):
    return make_df(spark, SCHEMA, [(1, "a", 1), (2, None, 2), (3, None, None)])


def test_upsert_updates_only_selected_columns_even_with_null(spark, current):
    incoming_df = make_df(spark, SCHEMA, [(2, "x", None), (4, "y", 4)])
    assert collect_sorted_rows(upsert(current, incoming_df, ["key"], ["moving"])) == [
        (1, "a", 1, "kept"),
        (2, None, None, "updated"),
        (3, None, None, "kept"),
        (4, "y", 4, "inserted"),
    ]


@pytest.mark.parametrize("batch", [[(None, "x", 1)], [(2, "x", 1), (2, "x", 1)]])
def test_upsert_rejects_null_or_duplicate_keys(spark, current, batch):
    with pytest.raises(ConstraintViolation):
        upsert(current, make_df(spark, SCHEMA, batch), ["key"], ["moving"])


def test_upsert_rejects_unknown_update_column(current):
    with pytest.raises(ValueError, match="missing"):
        upsert(current, current, ["key"], ["missing"])


def test_applying_diff_reproduces_new_table(spark, current):
    new_df = make_df(spark, SCHEMA, [(2, "b", 2), (3, None, None), (4, None, None)])
    changes_df = diff_rows(current, new_df, ["key"])
    assert collect_sorted_rows(changes_df, "key", "action") == [
        (1, "deleted"),
        (2, "updated"),
        (4, "inserted"),
    ]
    assert collect_sorted_rows(
        apply_changes(current, changes_df, ["key"])
    ) == collect_sorted_rows(new_df)


def test_replace_rows_uses_null_safe_key_matching(spark):
    old_df = make_df(spark, SCHEMA, [(None, "a", 1)])
    new_df = make_df(spark, SCHEMA, [(None, "b", 2)])
    assert collect_sorted_rows(replace_rows(old_df, new_df, ["key"])) == [
        (None, "b", 2)
    ]
