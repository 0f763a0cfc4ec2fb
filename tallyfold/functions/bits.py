"""Column expressions for 32-day activity bitmaps.

A bitmap occupies the low 32 bits of a bigint, so it is never negative. Position 0 is the
most significant of those bits and represents the most recent day.
"""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    call_function,
    datediff,
    lit,
    lpad,
    shiftright,
    when,
)

BITMAP_WIDTH = 32

# Lookback windows, in days, for daily, weekly and monthly active users.
ACTIVITY_WINDOWS = {"daily": 1, "weekly": 7, "monthly": BITMAP_WIDTH}


def power_of_two(exponent: Column) -> Column:
    """Return 2 ** exponent as a bigint, or 0 for a negative exponent or on overflow."""
    shifted = call_function("shiftleft", lit(1).cast("bigint"), exponent)
    return when(exponent.between(0, 62), shifted).otherwise(0)


def day_bit(position: Column) -> Column:
    """Return a bitmap with only `position` set, or 0 if the position is out of range."""
    return when(position >= 0, power_of_two(BITMAP_WIDTH - 1 - position)).otherwise(0)


def pack_dates(dates: Column, as_of: Column | date, offset: int = 0) -> Column:
    """Pack an array of dates into a bitmap whose position 0 is `offset` days before `as_of`."""
    return aggregate(
        dates,
        lit(0).cast("bigint"),
        lambda acc, day: acc.bitwiseOR(day_bit(datediff(lit(as_of), day) - offset)),
    )


def count_recent_active_days(bitmap: Column, window_days: int) -> Column:
    """Count the active days among the most recent `window_days` days."""
    if not 1 <= window_days <= BITMAP_WIDTH:
        raise ValueError(f"a span covers 1 to {BITMAP_WIDTH} days, not {window_days}")
    return bit_count(shiftright(bitmap, BITMAP_WIDTH - window_days))


def bit_text(bitmap: Column) -> Column:
    """Format the low 32 bits as a binary string, starting with position 0."""
    return lpad(F.bin(bitmap.bitwiseAND(2**BITMAP_WIDTH - 1)), BITMAP_WIDTH, "0")
