"""The pipeline from pings to trips, arrivals, runs, headways and delays."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame

from stopwise.operators import (
    delays,
    driving,
    headways,
    matching,
    sessions,
    snapping,
    trips,
    visits,
)
from stopwise.operators.lineage import materialize
from stopwise.operators.ordered import OrderedGroups
from stopwise.plans.network import Network
from stopwise.rules import DEFAULT_RULES, Rules
from stopwise.sources.gps import PING_COLUMNS, filter_on_grid


class TripPlan:
    """The stages of trip matching for one set of pings.

    Accessing a stage eagerly detects skewed trackers with too many rows for one task; everything else is
    evaluated lazily. Call :meth:`keep` before reading a stage more than once.

    Args:
        pings: Rows with ``monitor_id``, ``lon``, ``lat`` and ``t_ms``.
        within_date: Whether to split sessions at midnight UTC, so that each date is processed independently.
        tracker_sizes: The record ``count`` per ``monitor_id``, if it is cheap to compute. Providing it avoids
            materializing the timelines of non-skewed trackers just to count their rows.
    """

    def __init__(
        self,
        pings: DataFrame,
        network: Network,
        rules: Rules = DEFAULT_RULES,
        within_date: bool = False,
        tracker_sizes: DataFrame | None = None,
    ):
        if network.cell_size_m != rules.cell_size_m:
            raise ValueError("the network and the rules must use the same cell size")
        self.pings = pings.select(*PING_COLUMNS)
        self.network = network
        self.rules = rules
        self.within_date = within_date
        self.tracker_sizes = tracker_sizes
        self._kept: set[str] = set()

    def keep(self, *stages: str) -> TripPlan:
        """Materialize the named stages. List upstream stages first, so that downstream stages reuse them."""
        for stage in stages:
            if stage not in self._kept:
                setattr(self, stage, materialize(getattr(self, stage)))
                self._kept.add(stage)
        return self

    @cached_property
    def session_pings(self) -> DataFrame:
        """All pings from sessions that meet the minimum length, with their ``session_ms``."""
        return sessions.sessionize_pings(
            self.keep("pings").pings, self.rules, self.within_date
        )

    @cached_property
    def snapped(self) -> DataFrame:
        """The deduplicated on-grid pings, each projected onto its tracker's line."""
        return snapping.snap_to_line(
            self.network.with_line(filter_on_grid(self.pings)).distinct(),
            self.network.lines,
        )

    @cached_property
    def visits(self) -> OrderedGroups:
        """Each session's stays in its line's stop cells, grouped into visits."""
        assigned_pings = self.network.place(self.pings)
        timeline = visits.build_timeline(
            assigned_pings, self.network.stop_cells, self.rules, self.within_date
        )
        stays = visits.find_stays(
            visits.order_timeline(timeline, self.tracker_sizes),
            self.rules,
            self.within_date,
        )
        return visits.find_visits(stays, self.rules)

    @cached_property
    def pieces(self) -> DataFrame:
        """The sessions, each split into a lead-in segment, completed trips and an open trip."""
        return trips.split_sessions(self.visits, self.network.lines)

    @cached_property
    def trips(self) -> DataFrame:
        """One row per completed trip, plus open trips if ``rules.keep_open`` is set."""
        return trips.closed_trips(self.pieces, self.rules.keep_open)

    @cached_property
    def drives(self) -> DataFrame:
        """One row per trip as actually driven, with its array of ``calls``."""
        return driving.find_drives(
            self.visits, self.network.lines, self.rules.max_hop_s
        )

    @cached_property
    def calls(self) -> DataFrame:
        """The arrival and departure times of each driven trip at every stop it passed."""
        return driving.explode_stop_calls(self.drives)

    @cached_property
    def points(self) -> DataFrame:
        """All pings that belong to a completed trip."""
        return trips.trip_points(self.keep("pings").pings, self.trips)

    @cached_property
    def matches(self) -> DataFrame:
        """One row per completed trip with its matching stop list, if any."""
        return matching.match_trips(self.trips, self.network.lines)

    @cached_property
    def hits(self) -> DataFrame:
        """The stops at which matched trips were observed."""
        return matching.stop_hits(self.matches)

    @cached_property
    def timed_trips(self) -> DataFrame:
        """One row per completed trip with its array of ``arrivals``, which is null for unmatched trips."""
        return matching.with_arrivals(self.matches, self.rules.max_hop_s).drop("hits")

    @cached_property
    def arrivals(self) -> DataFrame:
        """The observed or estimated arrival time at each stop of a matched trip."""
        return matching.stop_arrivals(self.timed_trips)

    @cached_property
    def runs(self) -> DataFrame:
        """One row per trip and pair of adjacent stops."""
        return matching.link_runs(self.timed_trips)

    @cached_property
    def observed_runs(self) -> DataFrame:
        """The runs whose start and end times were both observed."""
        return self.runs.where("observed")

    @cached_property
    def events(self) -> DataFrame:
        """One event for each time a trip passes a stop."""
        return matching.stop_events(self.timed_trips)

    @cached_property
    def headways(self) -> DataFrame:
        """The time between consecutive buses at each stop."""
        trip_counts = (
            self.timed_trips.groupBy("line_no").count()
            if "timed_trips" in self._kept
            else None
        )
        return headways.stop_headways(
            self.events, self.rules.min_stop_events, trip_counts
        )

    @cached_property
    def delays(self) -> DataFrame:
        """Each link's hourly delay rates."""
        return delays.link_delays(
            self.runs, self.rules.delay_factor, time_zone=self.rules.time_zone
        )
