"""Business settings: thresholds, labels and reporting periods."""

from __future__ import annotations

from calendar import monthrange
from dataclasses import dataclass
from datetime import date
from typing import Literal

# Room type values in the source feeds, and their categories in the room type lookup table.
ENTIRE_HOME = "Entire home/apt"
PRIVATE_ROOM = "Private room"
ROOM_TYPES = (ENTIRE_HOME, PRIVATE_ROOM, "Shared room", "Hotel room")
ROOM_CATEGORIES = ("Ganze Unterkunft", "Zimmer")

LoadMode = Literal["changed", "upsert", "missing", "high_water"]


@dataclass(frozen=True)
class Settings:
    """Configuration for a warehouse build.

    Attributes:
        price_cap: Nightly price outlier threshold. Outliers are counted but excluded from price
            statistics.
        drift_limit: Relative change in a city's row count above which a snapshot is flagged.
        load_mode: Incremental load strategy for the fact and history tables; see `plans.intake`.
    """

    price_cap: float = 1000.0
    drift_limit: float = 0.30
    load_mode: LoadMode = "changed"


DEFAULTS = Settings()


@dataclass(frozen=True)
class Period:
    """An inclusive date range."""

    first: date
    last: date

    @classmethod
    def month(cls, year: int, month: int) -> Period:
        """Return the period covering a calendar month."""
        return cls(date(year, month, 1), date(year, month, monthrange(year, month)[1]))
