"""Thresholds used to derive service metrics from GPS pings."""

import math
from dataclasses import dataclass, fields

from stopwise.functions.grid import MIN_CELL_SIZE_M
from stopwise.functions.times import UTC, validate_time_zone


@dataclass(frozen=True)
class Rules:
    """Settings shared by all jobs. Numeric values must be positive.

    Attributes:
        cell_size_m: Edge length of a grid cell. A bus is at a stop while it is in the stop's cell.
        delay_factor: A run is late if it takes longer than this multiple of its link's fastest run.
        session_gap_s: Maximum gap between pings in a tracker's session. A longer gap ends the session.
        min_session_pings: Sessions with fewer pings are treated as noise.
        max_hop_s: Times for missed stops are estimated only if a hop would take less than this.
        min_stop_events: Minimum number of stop events required to report headways for a stop.
        time_zone: Time zone name or offset used for tracker timestamps and for output hours and dates.
        keep_open: Whether to also match a session's incomplete last trip.
    """

    cell_size_m: float = 100
    delay_factor: float = 1.5
    session_gap_s: int = 3600
    min_session_pings: int = 4
    max_hop_s: int = 600
    min_stop_events: int = 3
    time_zone: str = UTC
    keep_open: bool = False

    def __post_init__(self) -> None:
        validate_time_zone(self.time_zone)
        for name in (
            field.name for field in fields(self) if field.type in (int, float)
        ):
            value = getattr(self, name)
            if not isinstance(value, (int, float)) or not 0 < value < math.inf:
                raise ValueError(f"{name} must be a positive number, not {value!r}")
        if self.cell_size_m < MIN_CELL_SIZE_M:
            raise ValueError(f"cell_size_m must be at least {MIN_CELL_SIZE_M}")

    @property
    def session_gap_ms(self) -> int:
        """The maximum gap between pings in a session, in milliseconds."""
        return math.ceil(self.session_gap_s * 1000)


DEFAULT_RULES = Rules()
