"""The network that pings are matched against."""

from __future__ import annotations

from collections.abc import Callable
from copy import copy
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from stopwise.functions.grid import cell_id, cell_key, cell_id_to_key
from stopwise.operators import network, visits
from stopwise.operators.joins import LookupTable, lookup_join
from stopwise.rules import DEFAULT_RULES


class Network:
    """Stop and tracker assignment lookups that are cleaned, materialized and sized once, then reused across runs."""

    def __init__(
        self,
        bus_stops: DataFrame,
        bus_fleet: DataFrame,
        cell_size_m: float = DEFAULT_RULES.cell_size_m,
    ):
        self.bus_stops = bus_stops
        self.bus_fleet = bus_fleet
        self.cell_size_m = cell_size_m
        self._assign: Callable[[DataFrame], DataFrame] | None = None

    @cached_property
    def listed_stops(self) -> DataFrame:
        """One row per line, direction and stop number, with its cell."""
        return network.listed_stops(self.bus_stops, self.cell_size_m)

    @cached_property
    def lines(self) -> LookupTable:
        """One row per line with its stop lists, terminal and cells."""
        return LookupTable.of(network.lines(self.listed_stops))

    @cached_property
    def trackers(self) -> LookupTable:
        """A lookup from ``monitor_id`` to ``line_no``."""
        return LookupTable.of(
            network.vehicle_lines(self.bus_fleet).select("monitor_id", "line_no")
        )

    @cached_property
    def cells(self) -> LookupTable:
        """One row per ``line_no`` and ``cell`` that counts as a stop on that line."""
        return self.lines.reshaped(network.cells_of)

    @cached_property
    def stop_cells(self) -> LookupTable:
        """One compact row per line with the cell keys of its stops."""
        return visits.stop_cells(self.lines.rows)

    @cached_property
    def stops(self) -> DataFrame:
        """The listed stops, each with its position in the stop list and the next stop."""
        return network.explode_stops(self.lines.rows)

    def resized(self, cell_size_m: float) -> Network:
        """Return this network on a grid with the given cell size, reusing the tracker lookup."""
        if cell_size_m == self.cell_size_m:
            return self
        other = Network(self.bus_stops, self.bus_fleet, cell_size_m)
        other.trackers, other._assign = self.trackers, self._assign
        return other

    def reassigned(self, assign_lines: Callable[[DataFrame], DataFrame]) -> Network:
        """Return a copy of this network with custom line assignment, for buses that move between lines.

        ``assign_lines`` adds the ``line_no`` to match each ping against, or null if it is unassigned. A bus gets
        separate sessions on each of its lines.
        """
        other = copy(self)
        other._assign = assign_lines
        return other

    def with_cell(self, df: DataFrame) -> DataFrame:
        """Add a ``cell`` column derived from ``lon`` and ``lat``."""
        return df.withColumn("cell", cell_id("lon", "lat", self.cell_size_m))

    def with_cell_key(self, df: DataFrame) -> DataFrame:
        """Add a ``cell_key`` column derived from ``lon`` and ``lat``."""
        return df.withColumn("cell_key", cell_key("lon", "lat", self.cell_size_m))

    def with_line(self, df: DataFrame, how: str = "inner") -> DataFrame:
        """Add ``line_no`` by joining on ``monitor_id``. An inner join drops unregistered trackers."""
        return lookup_join(df, self.trackers, ["monitor_id"], how)

    def with_at_stop(self, df: DataFrame) -> DataFrame:
        """Add ``cell`` and ``at_stop`` to positions that have a ``line_no``."""
        lookup_columns = [
            "line_no",
            cell_id_to_key("cell").alias("cell_key"),
            lit(True).alias("at_stop"),
        ]
        stop_lookup = self.cells.reshaped(lambda cells: cells.select(*lookup_columns))
        joined = lookup_join(
            self.with_cell_key(df), stop_lookup, ["line_no", "cell_key"], "left"
        )
        return self.with_cell(joined.drop("cell_key").fillna({"at_stop": False}))

    def place(self, pings: DataFrame) -> DataFrame:
        """Add the ``line_no`` and ``cell_key`` used for matching, dropping pings without a line."""
        assigned = (
            self._assign(pings).where("line_no IS NOT NULL")
            if self._assign
            else self.with_line(pings)
        )
        return self.with_cell_key(assigned)
