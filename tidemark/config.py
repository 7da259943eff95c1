"""Warehouse settings: the observation window, its time zone and thresholds."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, replace
from zoneinfo import ZoneInfo

# Behaviour codes of the raw log, in funnel order: view, add to cart, favourite, purchase.
BEHAVIOR_CODES = ("pv", "cart", "fav", "buy")


@dataclass(frozen=True)
class WarehouseConfig:
    """Immutable settings shared by every operator.

    ``start_date`` and ``end_date`` bound the window, both days included, as
    local calendar days in ``tz``. Raw epochs outside it are rejected.
    """

    start_date: dt.date = dt.date(2017, 11, 25)
    end_date: dt.date = dt.date(2017, 12, 3)
    tz: str = "+08:00"
    retention_days: tuple[int, ...] = (1, 3)
    recent_days: int = 1
    existing_cutoff: dt.date | None = None
    top_k: int = 10

    def with_(self, **changes) -> WarehouseConfig:
        return replace(self, **changes)

    @property
    def as_of(self) -> dt.date:
        return self.end_date

    @property
    def cutoff(self) -> dt.date:
        """Last first-active day that still counts a user as existing."""
        if self.existing_cutoff is not None:
            return self.existing_cutoff
        return self.start_date + dt.timedelta(days=2)

    def _zone(self) -> dt.tzinfo:
        if self.tz[:1] in "+-":
            sign = -1 if self.tz[0] == "-" else 1
            hours, minutes = (int(p) for p in self.tz[1:].split(":"))
            return dt.timezone(sign * dt.timedelta(hours=hours, minutes=minutes))
        return ZoneInfo(self.tz)

    def _epoch(self, day: dt.date) -> int:
        local = dt.datetime.combine(day, dt.time(), tzinfo=self._zone())
        return int(local.timestamp())

    @property
    def epoch_lo(self) -> int:
        """First Unix second of the window (included)."""
        return self._epoch(self.start_date)

    @property
    def epoch_hi(self) -> int:
        """Last Unix second of the window (included)."""
        return self._epoch(self.end_date + dt.timedelta(days=1)) - 1


DEFAULT_CONFIG = WarehouseConfig()
