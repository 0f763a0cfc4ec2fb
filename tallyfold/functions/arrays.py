"""Column expressions for monthly metric arrays. Slot n (1-based) holds day n of the month."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_repeat,
    coalesce,
    get,
    lit,
    raise_error,
    transform,
    try_element_at,
    when,
)

MAX_SLOTS = 31


def sum_by_slot(slot: Column, value: Column) -> Column:
    """Sum `value` by `slot` into a 31-element array. Slots with no rows are null.

    Using one sum per slot keeps the aggregation in codegen with a fixed-size buffer,
    so rows are partially aggregated before the shuffle, even for heavily skewed keys.
    """
    return F.array(*(F.sum(when(slot == n, value)) for n in range(1, MAX_SLOTS + 1)))


def coalesce_slots(length: Column, *arrays: Column) -> Column:
    """Coalesce `arrays` element-wise into an int array of `length` slots, defaulting to 0.

    Input arrays may be null, contain nulls or have any length. Integer overflow raises an
    error even when ANSI mode is disabled.
    """
    overflow_error = raise_error(lit("a daily value does not fit an int slot"))

    def coalesce_slot(default: Column, index: Column) -> Column:
        value = coalesce(*(get(array, index) for array in arrays), default)
        return coalesce(value.try_cast("int"), overflow_error)

    return transform(array_repeat(lit(0), length), coalesce_slot)


def total(values: Column) -> Column:
    """Return the sum of an array's elements as a bigint."""
    return aggregate(values, lit(0).cast("bigint"), lambda acc, value: acc + value)


def running_totals(values: Column) -> Column:
    """Return the inclusive cumulative sum at each slot."""
    return aggregate(
        values,
        F.array().cast("array<bigint>"),
        lambda acc, value: array_append(acc, _element_from_end(acc, lit(-1)) + value),
    )


def rolling_totals(cumsum: Column, prev_cumsum: Column, window_days: int) -> Column:
    """Compute the trailing `window_days` sum at each slot from the output of `running_totals`.

    Windows at the start of the month extend into the previous month, which contributes 0 if null.
    """

    def sum_window(current: Column, index: Column) -> Column:
        lag_index = index - window_days
        carryover = _element_from_end(prev_cumsum, lit(-1)) - _element_from_end(
            prev_cumsum, lag_index
        )
        return when(lag_index >= 0, current - get(cumsum, lag_index)).otherwise(
            current + carryover
        )

    return transform(cumsum, sum_window)


def _element_from_end(values: Column, index: Column) -> Column:
    """Return the element at a negative `index`, or 0 if it is missing."""
    return coalesce(try_element_at(values, index), lit(0))
