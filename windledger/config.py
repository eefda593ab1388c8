"""Run parameters shared by every job.

A run is described by one frozen :class:`RunConfig`. ``as_of`` plays the part
of "now": it decides which generators are still running, which allow-listed
units have started, and the label of the snapshot a run publishes. It is fixed
once per run so that every stage sees the same instant.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field, replace


def _now_utc() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None, microsecond=0)


@dataclass(frozen=True)
class RunConfig:
    """Parameters of one history run.

    as_of: the run time (UTC, naive). Generators whose end_date is NULL or
        strictly later are active; allow-listed units must start on or before it.
    history_start: first instant kept from observations, meter readings and
        acceptances.
    speed_factor: knots to metres per second, applied to station observations
        only (forecasts are already in m/s).
    max_lead_hours: forecasts are usable when 0 < lead < max_lead_hours.
    period_shift_minutes: settlement periods are named by their start, meter
        readings by the end of their half-hour; this shift maps one to the other.
    fuel: fuel code of wind units, compared exactly.
    deny_units: wind units whose network constraints are never removed.
    allow_units: non-wind units whose constraints are removed once started.
    constraints_require_acceptance: remove constrained periods only for units
        that have at least one accepted bid.
    """

    as_of: dt.datetime = field(default_factory=_now_utc)
    history_start: dt.datetime = dt.datetime(2011, 1, 1)
    speed_factor: float = 0.514444
    max_lead_hours: int = 6
    period_shift_minutes: int = 30
    fuel: str = "WIND"
    deny_units: tuple[str, ...] = ()
    allow_units: tuple[str, ...] = ()
    constraints_require_acceptance: bool = True

    def with_(self, **changes) -> "RunConfig":
        return replace(self, **changes)

    @property
    def snapshot_date(self) -> str:
        """yyyyMMdd label of the snapshot this run publishes."""
        return self.as_of.strftime("%Y%m%d")

    @property
    def history_start_packed(self) -> int:
        """history_start as the packed yyyymmdd integer used by observations."""
        d = self.history_start
        return d.year * 10000 + d.month * 100 + d.day
