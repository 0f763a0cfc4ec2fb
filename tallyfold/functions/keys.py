"""Predicates for composite keys."""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import col


def all_not_null(columns: Sequence[str]) -> Column:
    """Check that all `columns` are non-null."""
    return reduce(operator.and_, (col(name).isNotNull() for name in columns))


def all_null_safe_equal(left_cols: Sequence[str], right_cols: Sequence[str]) -> Column:
    """Check that two lists of columns match pairwise, using null-safe equality."""
    pairs = zip(left_cols, right_cols, strict=True)
    return reduce(
        operator.and_, (col(left).eqNullSafe(col(right)) for left, right in pairs)
    )
