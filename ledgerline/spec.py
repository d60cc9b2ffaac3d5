"""Column roles of a monthly series table."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame


@dataclass(frozen=True)
class SeriesSpec:
    """Which columns identify a series, carry its month and carry its amount.

    ``keys`` may be empty, in which case the whole table is one series.
    """

    keys: tuple[str, ...] = ("Category", "MarketSector")
    time: str = "SpendMonth"
    value: str = "EvidencedSpend"

    def with_keys(self, *keys: str) -> "SeriesSpec":
        return SeriesSpec(tuple(keys), self.time, self.value)

    def check(self, df: DataFrame, need_value: bool = True) -> None:
        """Fail early, at plan time, when a role column is missing."""
        names = set(df.columns)
        wanted = list(self.keys) + [self.time] + ([self.value] if need_value else [])
        missing = [c for c in wanted if c not in names]
        if missing:
            raise ValueError(f"missing columns {missing}; table has {df.columns}")


DEFAULT_SPEC = SeriesSpec()

# Market sector given to spend whose customer is unknown or has no sector.
UNASSIGNED = "Unassigned"

# Framework statuses whose spend counts as active.
ACTIVE_STATUSES = ("Live", "Expired - Data Still Received")

# Default run date of the exploration and production jobs.
DEFAULT_AS_OF = "2026-12-15"
