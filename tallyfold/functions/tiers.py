"""Threshold-based bucketing of a metric into labelled tiers."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, when


@dataclass(frozen=True)
class TierThresholds:
    """Tier labels with their exclusive lower bounds, plus a default label for all other values."""

    above: Mapping[str, float]
    default: str

    @property
    def labels(self) -> tuple[str, ...]:
        """All tier labels, including the default."""
        return (*self.above, self.default)

    def label(self, value: Column) -> Column:
        """Return the label of the highest threshold `value` exceeds. Null maps to the default."""
        labels_desc = sorted(self.above, key=self.above.get, reverse=True)
        matches = (when(value > self.above[name], name) for name in labels_desc)
        return coalesce(*matches, lit(self.default))
