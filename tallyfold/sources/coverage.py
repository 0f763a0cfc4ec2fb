"""Metadata that tracks the range of source data loaded into a table.

The data alone cannot distinguish a day with no traffic from a day that was never loaded. A table's
version file therefore records its coverage, which downstream jobs check before using the table.
"""

from dataclasses import asdict, dataclass
from datetime import date

# A day or a season.
Period = date | int


class CoverageGapError(ValueError):
    """Raised when a table is missing required periods or a write would drop loaded ones."""


@dataclass(frozen=True)
class Coverage:
    """The range of periods and arrival dates loaded into a table.

    Attributes:
        first: The first period loaded, or None if loaded from the start of the source.
        last: The last period loaded, or None if loaded through the end of the source.
        delivered: The last arrival date loaded, or None if loads were not based on arrival date.
    """

    first: Period | None = None
    last: Period | None = None
    delivered: date | None = None

    def reaches_back_to(self, period: Period) -> bool:
        """Return whether coverage starts at or before `period`."""
        return self.first is None or self.first <= period

    def encode(self) -> dict[str, str | int | None]:
        """Serialize the fields to a JSON-compatible dict."""
        return {
            name: str(v) if isinstance(v, date) else v
            for name, v in asdict(self).items()
        }

    @classmethod
    def decode(cls, fields: dict[str, str | int | None]) -> "Coverage":
        """Deserialize a dict produced by `encode`."""
        dates = {
            name: date.fromisoformat(v)
            for name, v in fields.items()
            if isinstance(v, str)
        }
        return cls(**fields | dates)
