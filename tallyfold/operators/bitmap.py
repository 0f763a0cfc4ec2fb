"""Activity bitmaps: 32 days of a date list encoded as one integer.

A day's *age* is the snapshot date minus that day. By default the most significant bit represents
age 1, the last complete day; with `offset=0` it represents the snapshot date. If a date `window`
is given, active days outside it are ignored. Operators on a snapshot work row by row and do not
shuffle.
"""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_contains,
    array_distinct,
    bit_count,
    bit_or,
    col,
    date_add,
    date_sub,
    datediff,
    desc,
    explode,
    floor,
    lit,
    sequence,
    shiftright,
    size,
    transform,
    when,
)

from tallyfold.functions.bits import (
    ACTIVITY_WINDOWS,
    BITMAP_WIDTH,
    bit_text,
    day_bit,
    pack_dates,
    power_of_two,
    count_recent_active_days,
)
from tallyfold.functions.dates import is_in_range

DateWindow = tuple[date, date]


def build_activity_calendar(snapshot: DataFrame, window: DateWindow) -> DataFrame:
    """Explode each row into one row per day in `window`, showing how its bitmap is derived.

    Adds `series_date`, `is_active`, `age`, `weight` (2 ** (32 - age)) and the weight's
    `bit_text`. Age and weight are 0 on inactive days.
    """
    start, end = window
    if end < start:
        raise ValueError(f"the calendar ends on {end}, before it starts on {start}")
    is_active = array_contains("dates_active", col("series_date"))
    age = datediff("snapshot_date", "series_date")
    weight = when(is_active, power_of_two(BITMAP_WIDTH - age)).otherwise(0)
    calendar = snapshot.withColumn(
        "series_date", explode(sequence(lit(start), lit(end)))
    )
    return calendar.withColumns(
        {
            "is_active": is_active,
            "age": when(is_active, age).otherwise(0),
            "weight": weight,
            "bit_text": bit_text(weight),
        }
    )


def activity_bitmap(
    snapshot: DataFrame, window: DateWindow | None = None, offset: int = 1
) -> DataFrame:
    """Add the `total_active_bit` bitmap, covering ages `offset` through `offset + 31`."""
    bits = pack_dates(_active_dates_in_window(window), col("snapshot_date"), offset)
    return snapshot.withColumn("total_active_bit", bits)


def activity_flags(
    df: DataFrame,
    bitmap: str = "total_active_bit",
    spans: Mapping[str, int] = ACTIVITY_WINDOWS,
) -> DataFrame:
    """Add a `dim_active_<name>` flag for activity in each lookback span, longest span first."""
    bits = col(bitmap)
    sorted_names = sorted(spans, key=spans.get, reverse=True)
    return df.withColumns(
        {
            f"dim_active_{name}": count_recent_active_days(bits, spans[name]) > 0
            for name in sorted_names
        }
    )


def add_active_day_counts(
    df: DataFrame, bitmap: str, spans: Sequence[int] = (BITMAP_WIDTH, 7)
) -> DataFrame:
    """Add `active_days_<span>`, the number of active days in each lookback span."""
    return df.withColumns(
        {f"active_days_{n}": count_recent_active_days(col(bitmap), n) for n in spans}
    )


def active_day_totals(
    snapshot: DataFrame, window: DateWindow | None = None
) -> DataFrame:
    """Add `active_days`, the number of active dates, and `age_sum`, the sum of their ages."""
    dates = _active_dates_in_window(window)
    age_sum = aggregate(
        dates,
        lit(0).cast("bigint"),
        lambda acc, day: acc + datediff("snapshot_date", day),
    )
    return snapshot.withColumns({"active_days": size(dates), "age_sum": age_sum})


def recent_activity(calendar: DataFrame, max_age: int = 10) -> DataFrame:
    """Return distinct date lists and bits from `build_activity_calendar` for ages below `max_age`.

    Rows are sorted oldest first. Age 0 represents both the snapshot date and all inactive days.
    """
    return (
        calendar.filter(col("age") < max_age)
        .select("snapshot_date", "dates_active", "age", "bit_text")
        .distinct()
        # The cardinality of age alone is too low to distribute the sort across many partitions.
        .orderBy(desc("age"), "dates_active")
    )


def update_bitmap(
    previous: DataFrame, active: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Shift every `total_active_bit` by one day and set the top bit for entities in `active`.

    `active` may contain duplicate keys. An entity whose days have all aged out is retained with
    a bitmap of 0.
    """
    shifted = previous.select(*keys, shiftright("total_active_bit", 1).alias("bits"))
    incoming = active.select(*keys, day_bit(lit(0)).alias("bits"))
    return (
        shifted.unionByName(incoming)
        .groupBy(*keys)
        .agg(bit_or("bits").alias("total_active_bit"))
    )


def pack_bitmap_blocks(snapshot: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Pack full date lists into one bitmap per entity and block, as of the day after the snapshot.

    Block b covers ages 32b + 1 through 32b + 32. Blocks without activity are omitted.
    """

    def get_block_number(day: Column) -> Column:
        return floor(datediff("snapshot_date", day) / BITMAP_WIDTH).cast("int")

    block_end = date_sub("snapshot_date", col("block_number") * BITMAP_WIDTH)
    block_numbers = array_distinct(transform("dates_active", get_block_number))
    return (
        snapshot.withColumn("block_number", explode(block_numbers))
        .withColumn("block_bits", pack_dates(col("dates_active"), block_end))
        .withColumn("snapshot_date", date_add("snapshot_date", 1))
        .select(*keys, "block_number", "snapshot_date", "block_bits")
        .withColumn("active_days", bit_count("block_bits"))
    )


def _active_dates_in_window(window: DateWindow | None) -> Column:
    dates = col("dates_active")
    return (
        dates
        if window is None
        else F.filter(dates, lambda day: is_in_range(day, *window))
    )
