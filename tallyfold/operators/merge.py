"""Upsert, replace and diff operations for keyed tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, struct, when

from tallyfold.operators.joins import null_safe_join
from tallyfold.operators.quality import find_key_violations, assert_no_violations


def join_old_and_new(
    old: DataFrame, new: DataFrame, keys: Sequence[str], how: str = "full"
) -> DataFrame:
    """Join two tables on `keys`, packing their non-key columns into `old` and `new` structs.

    A struct is null only when the key is missing from that side, not when all its fields are null.
    """

    def pack_values(df: DataFrame, name: str) -> DataFrame:
        value_cols = [column for column in df.columns if column not in keys]
        return df.select(*keys, struct(*value_cols).alias(name))

    return pack_values(old, "old").join(pack_values(new, "new"), list(keys), how)


def upsert(
    current: DataFrame,
    incoming: DataFrame,
    keys: Sequence[str],
    update_cols: Sequence[str],
) -> DataFrame:
    """Insert new keys and overwrite only `update_cols` for existing keys, even with nulls.

    Adds an `action` column: inserted, updated or kept. Validates `incoming` eagerly and raises
    `ConstraintViolation` if it has null or duplicate keys.
    """
    invalid_cols = set(update_cols) - (set(current.columns) - set(keys))
    if invalid_cols:
        raise ValueError(
            f"cannot update {sorted(invalid_cols)}: not value columns of the table"
        )
    assert_no_violations("batch", {"key": find_key_violations(incoming, keys)})

    old, new = col("old"), col("new")
    merged_cols = []
    for name in current.columns:
        use_new = new.isNotNull() if name in update_cols else old.isNull()
        value = (
            col(name) if name in keys else when(use_new, new[name]).otherwise(old[name])
        )
        merged_cols.append(value.alias(name))
    action = (
        when(old.isNull(), "inserted").when(new.isNull(), "kept").otherwise("updated")
    )
    return join_old_and_new(current, incoming, keys).select(
        *merged_cols, action.alias("action")
    )


def replace_rows(
    current: DataFrame,
    incoming: DataFrame,
    keys: Sequence[str],
    scope: DataFrame | None = None,
) -> DataFrame:
    """Delete the rows whose keys are in `scope`, then insert `incoming`.

    `scope` defaults to `incoming`. A key in `scope` but not in `incoming` is simply deleted. If
    the key set is small enough to broadcast, `current` is not shuffled.
    """
    delete_keys = (incoming if scope is None else scope).select(*keys)
    unchanged_df = null_safe_join(current, delete_keys, keys, "left_anti")
    return unchanged_df.unionByName(incoming.select(*current.columns))


def diff_rows(old: DataFrame, new: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the changes from `old` to `new`, with `action` set to inserted, updated or deleted.

    Deleted rows contain the old values; inserted and updated rows contain the new values.
    """
    before, after = col("old"), col("new")
    action = (
        when(before.isNull(), "inserted")
        .when(after.isNull(), "deleted")
        .otherwise("updated")
    )
    return (
        join_old_and_new(old, new.select(*old.columns), keys)
        .filter(~before.eqNullSafe(after))
        .select(*keys, coalesce(after, before).alias("row"), action.alias("action"))
        .select(*keys, "row.*", "action")
    )


def apply_changes(
    current: DataFrame, changes: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Apply the output of `diff_rows`."""
    return replace_rows(
        current, changes.filter(col("action") != "deleted"), keys, scope=changes
    )
