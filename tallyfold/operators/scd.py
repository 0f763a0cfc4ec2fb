"""Type 2 slowly changing dimensions (SCD2): one row per entity and streak of unchanged state.

Periods are consecutive integers and validity ranges are inclusive. Every row carries the table's
as-of period, and a range is *open* when it ends in that period. Tracked columns are compared with
null-safe equality, and a missing period ends a streak. Snapshots have one row per entity and
period, so every window is bounded by the number of periods.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    explode,
    inline,
    lag,
    lead,
    least,
    lit,
    raise_error,
    sequence,
    struct,
    when,
)

from tallyfold.functions.keys import all_not_null, all_null_safe_equal
from tallyfold.operators.joins import lookup_join
from tallyfold.operators.merge import join_old_and_new
from tallyfold.operators.selection import filter_by_period


@dataclass(frozen=True, kw_only=True)
class SCD2Spec:
    """Configuration of an SCD2 table.

    Attributes:
        keys: Columns that identify an entity.
        tracked: Columns whose change starts a new range.
        period: Column holding the period in snapshots and the as-of period in the SCD2 table.
        start, end: Columns holding a range's first and last period.
        gapless: Whether an entity must have a range for every period between its first and last.
    """

    keys: Sequence[str]
    tracked: Sequence[str]
    period: str = "current_period"
    start: str = "start_period"
    end: str = "end_period"
    gapless: bool = False


def change_indicator(snapshots: DataFrame, spec: SCD2Spec) -> DataFrame:
    """Add `previous_<column>` for each tracked column, and `change_indicator`.

    The indicator is 1 after a state change or period gap, and 0 otherwise, including in first rows.
    """
    window = Window.partitionBy(*spec.keys).orderBy(spec.period)
    previous = {f"previous_{name}": lag(name).over(window) for name in spec.tracked}
    step = col("_step")
    same_streak = step.isNull() | (
        (step == 1) & all_null_safe_equal(spec.tracked, list(previous))
    )
    return (
        snapshots.withColumns(
            {**previous, "_step": col(spec.period) - lag(spec.period).over(window)}
        )
        .withColumn("change_indicator", (~same_streak).cast("int"))
        .drop("_step")
    )


def assign_streak_ids(changes: DataFrame, spec: SCD2Spec) -> DataFrame:
    """Add `streak_identifier`, which numbers each entity's streaks of unchanged state from 0."""
    running_window = (
        Window.partitionBy(*spec.keys)
        .orderBy(spec.period)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return changes.withColumn(
        "streak_identifier", F.sum("change_indicator").over(running_window)
    )


def scd2_backfill(snapshots: DataFrame, spec: SCD2Spec, as_of: int) -> DataFrame:
    """Build validity ranges from all snapshots through `as_of`, with a single shuffle."""
    states = filter_by_period(snapshots, spec.period, as_of, up_to=True)
    return (
        assign_streak_ids(change_indicator(states, spec), spec)
        .groupBy(*spec.keys, "streak_identifier", *spec.tracked)
        .agg(F.min(spec.period).alias(spec.start), F.max(spec.period).alias(spec.end))
        .withColumn(spec.period, lit(as_of))
        .drop("streak_identifier")
    )


def scd2_from_changes(change_log: DataFrame, spec: SCD2Spec, as_of: int) -> DataFrame:
    """Build ranges from a sparse change log, where each row is valid until the entity's next."""
    window = Window.partitionBy(*spec.keys).orderBy(spec.period)
    state = struct(*spec.tracked)
    return (
        filter_by_period(change_log, spec.period, as_of, up_to=True)
        .withColumn("_changed", ~state.eqNullSafe(lag(state).over(window)))
        .filter("_changed")
        .select(
            *spec.keys,
            *spec.tracked,
            col(spec.period).alias(spec.start),
            (lead(spec.period, default=as_of + 1).over(window) - 1).alias(spec.end),
        )
        .withColumn(spec.period, lit(as_of))
    )


def scd2_flag_open(scd: DataFrame, spec: SCD2Spec, as_of: int) -> DataFrame:
    """Return the table version for `as_of`, with `is_open` flagging the ranges that end there."""
    current = filter_by_period(scd, spec.period, as_of)
    return current.withColumn("is_open", col(spec.end) == as_of)


def scd2_compare(
    open_rows: DataFrame, snapshot: DataFrame, spec: SCD2Spec
) -> DataFrame:
    """Join open ranges to the next snapshot and classify each entity's change.

    Returns the keys, `change_type` (new, changed, unchanged or missing), the open range as the
    struct `old`, and the snapshot's state as a one-period range in the struct `new`.
    """
    columns = [*spec.keys, *spec.tracked, spec.start, spec.end]
    period = col(spec.period)
    incoming = snapshot.withColumns({spec.start: period, spec.end: period})
    same_state = all_null_safe_equal(
        [f"old.{name}" for name in spec.tracked],
        [f"new.{name}" for name in spec.tracked],
    )
    change_type = (
        when(col("old").isNull(), "new")
        .when(col("new").isNull(), "missing")
        .when(same_state, "unchanged")
        .otherwise("changed")
    )
    pairs = join_old_and_new(
        open_rows.select(*columns), incoming.select(*columns), spec.keys
    )
    return pairs.withColumn("change_type", change_type)


def scd2_unchanged(
    open_rows: DataFrame, snapshot: DataFrame, spec: SCD2Spec
) -> DataFrame:
    """Return the open ranges of unchanged entities, extended to the snapshot's period."""
    return _build_ranges_for_change_type("unchanged", open_rows, snapshot, spec)


def scd2_changed(
    open_rows: DataFrame, snapshot: DataFrame, spec: SCD2Spec
) -> DataFrame:
    """Return two ranges per changed entity: the existing one, unmodified, and a new one."""
    return _build_ranges_for_change_type("changed", open_rows, snapshot, spec)


def scd2_new(open_rows: DataFrame, snapshot: DataFrame, spec: SCD2Spec) -> DataFrame:
    """Return a one-period range for each entity in the snapshot that has no open range."""
    return _build_ranges_for_change_type("new", open_rows, snapshot, spec)


def scd2_increment(
    scd: DataFrame, snapshot: DataFrame, spec: SCD2Spec, as_of: int
) -> DataFrame:
    """Incrementally merge the `as_of` snapshot into an SCD2 table covering the earlier periods.

    Matches `scd2_backfill` without reading older snapshots, and shuffles only open ranges.
    Uses the earliest table version in `scd` that covers those periods, and raises an error if
    there is none. Existing state from `as_of` onward is discarded, so the merge is idempotent.
    """
    version = col(spec.period)
    base_version = scd.select(F.min(when(version >= as_of - 1, version))).scalar()
    stale_error = raise_error(f"no ranges are current for {as_of - 1}")
    base = scd2_as_of(
        scd.filter(coalesce(version == base_version, stale_error)), spec, as_of - 1
    )
    previous = scd2_flag_open(base, spec, as_of - 1)
    incoming = filter_by_period(snapshot, spec.period, as_of)
    updated = _build_next_ranges(
        scd2_compare(previous.filter("is_open"), incoming, spec), spec
    )
    closed = previous.filter(~col("is_open")).select(*updated.columns)
    return closed.unionByName(updated).withColumn(spec.period, lit(as_of))


def scd2_as_of(scd: DataFrame, spec: SCD2Spec, as_of: int) -> DataFrame:
    """Return a point-in-time view at `as_of`, which must not be after the table's as-of period."""
    return scd.filter(col(spec.start) <= as_of).withColumns(
        {spec.end: least(spec.end, lit(as_of)), spec.period: lit(as_of)}
    )


def scd2_expand(scd: DataFrame, spec: SCD2Spec) -> DataFrame:
    """Explode each range into one row per period, overwriting the as-of period column."""
    return scd.withColumn(spec.period, explode(sequence(spec.start, spec.end)))


def scd2_lookup(
    facts: DataFrame,
    scd: DataFrame,
    spec: SCD2Spec,
    keys: Sequence[str],
    period_col: str,
) -> DataFrame:
    """Left join each fact to the range that was valid for its `keys` in its `period_col`.

    Ranges are exploded to make this an equi-join with at most one match per fact, rather than a
    range join that would test every fact against all ranges of its entity. Facts with a null key
    bypass the join to avoid skewing one task. The exploded ranges are never broadcast: Spark
    would estimate their size from the stored table, which is hundreds of times smaller.
    """
    join_key_pairs = zip([*spec.keys, spec.period], [*keys, period_col], strict=True)
    expanded = scd2_expand(scd, spec).select(
        *(col(dim_col).alias(fact_col) for dim_col, fact_col in join_key_pairs),
        *spec.tracked,
        spec.start,
        spec.end,
    )
    has_join_key = all_not_null([*keys, period_col])
    return (
        lookup_join(
            facts.filter(has_join_key),
            expanded.hint("merge"),
            [*keys, period_col],
            "left",
        )
        .unionByName(facts.filter(~has_join_key), allowMissingColumns=True)
        .select(*facts.columns, *spec.tracked, spec.start, spec.end)
    )


def classify_range_violation(spec: SCD2Spec) -> Column:
    """Return a range's violation type, or null if valid. Duplicate ranges count as overlapping."""
    preceding_window = (
        Window.partitionBy(*spec.keys)
        .orderBy(spec.start, spec.end)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    start = col(spec.start)
    max_previous_end = F.max(spec.end).over(preceding_window)
    return (
        when(~all_not_null([*spec.keys, spec.start, spec.end]), "null key or bound")
        .when(start > col(spec.end), "backward range")
        .when(start <= max_previous_end, "overlapping ranges")
        .when((start > max_previous_end + 1) & spec.gapless, "gap between ranges")
    )


def find_invalid_ranges(scd: DataFrame, spec: SCD2Spec) -> DataFrame:
    """Return the ranges flagged by `classify_range_violation`, such as overlapping ones."""
    violation = classify_range_violation(spec).alias("problem")
    return scd.select(*spec.keys, spec.start, spec.end, violation).dropna(
        subset="problem"
    )


def _build_ranges_for_change_type(
    change_type: str, open_rows: DataFrame, snapshot: DataFrame, spec: SCD2Spec
) -> DataFrame:
    pairs = scd2_compare(open_rows, snapshot, spec)
    return _build_next_ranges(pairs.filter(col("change_type") == change_type), spec)


def _build_next_ranges(pairs: DataFrame, spec: SCD2Spec) -> DataFrame:
    """Merge each unchanged old/new pair into one range; otherwise emit its non-null ranges."""
    old, new = col("old"), col("new")
    extended = old.withField(spec.end, new[spec.end])
    ranges = when(col("change_type") == "unchanged", array(extended)).otherwise(
        array_compact(array(old, new))
    )
    return pairs.select(*spec.keys, inline(ranges))
