"""Cumulative dimensions: one row per entity and period, holding the entity's history to date.

Periods are consecutive integers. The input must have at most one distinct observation per entity
and period. Partial aggregation removes duplicates before the shuffle, so an entity's group size
is bounded by the number of periods regardless of how many duplicates it has.

Multi-period snapshots are much larger than their input. The operators that build them eagerly
count the output rows and, for large results, repartition by entity to increase parallelism.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_union,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    explode,
    get,
    greatest,
    inline,
    last,
    lead,
    lit,
    posexplode,
    sequence,
    sort_array,
    struct,
    transform,
    try_element_at,
    when,
)

from tallyfold.functions.dates import is_in_range
from tallyfold.functions.keys import all_not_null
from tallyfold.functions.tiers import TierThresholds
from tallyfold.operators.merge import join_old_and_new
from tallyfold.runtime.sizing import repartition_for_row_count


@dataclass(frozen=True, kw_only=True)
class DimensionSpec:
    """Configuration for building dimension snapshots from observations.

    Attributes:
        keys: Columns that identify an entity.
        period: Column holding the observation's period.
        attributes: Descriptive columns, stored once per snapshot row.
        measures: Columns stored for every observation, along with its period.
        tiers: Thresholds that define the tiers an entity can be assigned to.
        tier_on: Measure whose latest value determines the tier.
        history, tier, idle, active, snapshot: Output column names for the cumulative history,
            the tier, the number of periods since the latest observation, the active flag (true
            when that number is 0), and the snapshot period.
    """

    keys: Sequence[str]
    period: str
    attributes: Sequence[str]
    measures: Sequence[str]
    tiers: TierThresholds
    tier_on: str
    history: str = "history"
    tier: str = "tier"
    idle: str = "periods_idle"
    active: str = "is_active"
    snapshot: str = "current_period"


def update_dimension(
    previous: DataFrame, observed: DataFrame, dim: DimensionSpec, period: int
) -> DataFrame:
    """Build the snapshot for `period` by merging its observations into the previous snapshot.

    For observed entities, the observation is appended to the history and non-null attributes
    overwrite existing values. Other entities keep their history, attributes and tier.
    """
    existing = previous.select(*dim.keys, *dim.attributes, dim.history)
    incoming = _select_distinct_observations(observed, dim, period, period).select(
        *dim.keys, *dim.attributes, array(_entry(dim)).alias(dim.history)
    )
    old, new = col("old"), col("new")
    old_history = old[dim.history]
    new_history = new[dim.history]
    merged = join_old_and_new(existing, incoming, dim.keys).select(
        *dim.keys,
        *(coalesce(new[name], old[name]).alias(name) for name in dim.attributes),
        coalesce(concat(old_history, new_history), old_history, new_history).alias(
            dim.history
        ),
        lit(period).alias(dim.snapshot),
    )
    return _finalize_snapshots(merged, dim)


def dimension_backfill(
    observed: DataFrame,
    dim: DimensionSpec,
    start: int,
    end: int,
    final_only: bool = False,
) -> DataFrame:
    """Backfill snapshots from `start` through `end` in a single batch.

    Equivalent to applying incremental updates to an empty table. The state after each observation
    is computed once and forward-filled until the next observation.
    """
    entity_window = Window.partitionBy(*dim.keys).orderBy(dim.period)
    running_window = entity_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    observations = _select_distinct_observations(observed, dim, start, end)
    if not final_only:
        in_range = observed.filter(col(dim.period).between(start, end))
        row_count = build_period_spine(in_range, dim, start, end).count()
        observations = repartition_for_row_count(observations, dim.keys, row_count)
    states = observations.select(
        *dim.keys,
        *(
            last(name, ignorenulls=True).over(running_window).alias(name)
            for name in dim.attributes
        ),
        collect_list(_entry(dim)).over(running_window).alias(dim.history),
        col(dim.period).alias("_from"),
        (lead(dim.period, default=end + 1).over(entity_window) - 1).alias("_through"),
    )
    if final_only:
        snapshots = states.filter(col("_through") == end).withColumn(
            dim.snapshot, lit(end)
        )
    else:
        snapshots = states.withColumn(
            dim.snapshot, explode(sequence("_from", "_through"))
        )
    return _finalize_snapshots(snapshots, dim)


def dimension_snapshots(
    observed: DataFrame,
    dim: DimensionSpec,
    start: int,
    end: int,
    final_only: bool = False,
) -> DataFrame:
    """Build snapshots from `start` through `end`, with attributes aggregated over all periods.

    Combines `build_period_spine`, `add_cumulative_history` and `aggregate_static_attributes` in
    one aggregation. Unlike in `dimension_backfill`, an entity observed before `start` is included
    from `start` onward, with an empty history until it is observed again.
    """
    histories = _aggregate_entity_history(observed, dim, start)
    if not final_only:
        histories = repartition_for_row_count(
            histories, dim.keys, build_period_spine(observed, dim, start, end).count()
        )
    snapshots = _explode_periods(histories, dim, end if final_only else start, end)
    return _finalize_snapshots(_truncate_history(snapshots, dim), dim)


def build_change_point_snapshots(
    observed: DataFrame, dim: DimensionSpec, start: int, end: int
) -> DataFrame:
    """Build only the rows of `dimension_snapshots` where the tier or active flag may change.

    These are an entity's first period, each observed period and the period after it. The row
    count scales with the number of observations rather than the length of the range.
    """
    observed_periods = col(dim.history)[dim.period]
    first_period = greatest("_first", lit(start))
    periods = array_union(
        array_append(observed_periods, first_period),
        transform(observed_periods, lambda p: p + 1),
    )
    change_points = _aggregate_entity_history(observed, dim, start).withColumn(
        dim.snapshot, explode(periods)
    )
    return _finalize_snapshots(
        _truncate_history(change_points.filter(col(dim.snapshot) <= end), dim), dim
    )


def build_period_spine(
    observed: DataFrame, dim: DimensionSpec, start: int, end: int
) -> DataFrame:
    """Build one row per entity and period, from max(first observed period, `start`) to `end`."""
    return _explode_periods(
        _group_by_entity(observed, dim).agg(_first_period(dim)), dim, start, end
    )


def add_cumulative_history(
    spine: DataFrame, observed: DataFrame, dim: DimensionSpec, start: int | None = None
) -> DataFrame:
    """Add the entity's observations from `start` through each spine row's period, oldest first."""
    histories = _group_by_entity(observed, dim).agg(_collect_history(dim, start))
    return _truncate_history(spine.join(histories, list(dim.keys), "left"), dim)


def aggregate_static_attributes(observed: DataFrame, dim: DimensionSpec) -> DataFrame:
    """Return the all-time maximum of each attribute per entity. Strings compare by code point."""
    return _group_by_entity(observed, dim).agg(*_max_attributes(dim))


def classify_tier(snapshots: DataFrame, dim: DimensionSpec) -> DataFrame:
    """Add the tier based on the latest observation, so inactive entities keep their last tier."""
    return snapshots.withColumn(dim.tier, dim.tiers.label(_latest(dim)[dim.tier_on]))


def add_activity_status(snapshots: DataFrame, dim: DimensionSpec) -> DataFrame:
    """Add the number of periods since the latest observation and an active flag (true if 0).

    Both columns are null when the history is empty.
    """
    idle_periods = col(dim.snapshot) - _latest(dim)[dim.period]
    return snapshots.withColumns(
        {dim.idle: idle_periods, dim.active: idle_periods == 0}
    )


def unnest_history(snapshot: DataFrame, dim: DimensionSpec) -> DataFrame:
    """Explode a snapshot's history into one row per observation, with a 1-based `entry_number`."""
    return snapshot.select(
        *dim.keys, posexplode(dim.history).alias("_offset", "_entry")
    ).select(
        *dim.keys,
        f"_entry.{dim.period}",
        (col("_offset") + 1).alias("entry_number"),
        *(f"_entry.{name}" for name in dim.measures),
    )


def compare_first_and_latest(
    snapshot: DataFrame, dim: DimensionSpec, measure: str
) -> DataFrame:
    """Return `first_<measure>`, `latest_<measure>` and their `ratio` (latest / first).

    If the first value is 0, the denominator is 1.
    """
    first = get(dim.history, 0)[measure]
    latest = _latest(dim)[measure]
    return snapshot.select(
        *dim.keys,
        first.alias(f"first_{measure}"),
        latest.alias(f"latest_{measure}"),
        (latest / when(first == 0, 1).otherwise(first)).alias("ratio"),
    )


def _group_by_entity(observed: DataFrame, dim: DimensionSpec) -> GroupedData:
    return observed.filter(all_not_null([*dim.keys, dim.period])).groupBy(*dim.keys)


def _aggregate_entity_history(
    observed: DataFrame, dim: DimensionSpec, start: int
) -> DataFrame:
    return _group_by_entity(observed, dim).agg(
        _first_period(dim), _collect_history(dim, start), *_max_attributes(dim)
    )


def _select_distinct_observations(
    observed: DataFrame, dim: DimensionSpec, start: int, end: int
) -> DataFrame:
    """Deduplicate observations in a range, keeping them partitioned by entity for later steps."""
    distinct_rows = collect_set(struct(dim.period, *dim.attributes, *dim.measures))
    return (
        _group_by_entity(observed.filter(col(dim.period).between(start, end)), dim)
        .agg(distinct_rows.alias("_rows"))
        .select(*dim.keys, inline("_rows"))
    )


def _entry(dim: DimensionSpec) -> Column:
    return struct(dim.period, *dim.measures)


def _latest(dim: DimensionSpec) -> Column:
    return try_element_at(dim.history, lit(-1))


def _first_period(dim: DimensionSpec) -> Column:
    return F.min(dim.period).alias("_first")


def _collect_history(dim: DimensionSpec, start: int | None) -> Column:
    entries = collect_set(when(is_in_range(col(dim.period), start, None), _entry(dim)))
    return sort_array(entries).alias(dim.history)


def _max_attributes(dim: DimensionSpec) -> list[Column]:
    return [F.max(name).alias(name) for name in dim.attributes]


def _explode_periods(
    entities: DataFrame, dim: DimensionSpec, start: int, end: int
) -> DataFrame:
    first_period = greatest("_first", lit(start))
    periods = when(first_period <= end, sequence(first_period, lit(end)))
    return entities.withColumn(dim.snapshot, explode(periods)).drop("_first")


def _truncate_history(snapshots: DataFrame, dim: DimensionSpec) -> DataFrame:
    history_to_date = F.filter(
        dim.history, lambda entry: entry[dim.period] <= col(dim.snapshot)
    )
    return snapshots.withColumn(dim.history, history_to_date)


def _finalize_snapshots(snapshots: DataFrame, dim: DimensionSpec) -> DataFrame:
    return add_activity_status(classify_tier(snapshots, dim), dim).select(
        *dim.keys,
        *dim.attributes,
        dim.history,
        dim.tier,
        dim.idle,
        dim.active,
        dim.snapshot,
    )
