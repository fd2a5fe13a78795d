"""Graph analytics on the stop network: walking transfers, connected components and shortest paths from hubs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, struct

from stopwise.functions.times import DAY_MS, HOUR_MS, floor_ms, utc_date
from stopwise.operators.driving import DRIVE_ID_COLUMNS
from stopwise.operators.graphs import (
    cheapest_journeys,
    connected_components,
    earliest_arrivals,
)
from stopwise.operators.joins import LookupTable, lookup_join
from stopwise.operators.lineage import materialize
from stopwise.operators.network import STOP_LIST_WINDOW, STOP_LIST_KEY
from stopwise.operators.proximity import find_nearby_sites
from stopwise.operators.quantiles import percentiles


def _line_counts_by_stop(stops: DataFrame) -> LookupTable:
    stop_lines = stops.select("stop_name", "line_no").distinct()
    return LookupTable.of(
        stop_lines.groupBy("stop_name").agg(
            count("*").alias("line_count"), F.min("line_no").alias("first_line")
        )
    )


def walking_transfers(stops: DataFrame, radius_m: float = 400) -> DataFrame:
    """Find pairs of stop names whose closest positions are within ``radius_m`` of each other.

    The shared-line check only expands the lines of the stop that has fewer of them. This avoids
    join fan-out (neighbours times lines) at busy interchanges.
    """
    sites = lookup_join(
        stops.select("stop_name", "lng", "lat").distinct(),
        _line_counts_by_stop(stops),
        ["stop_name"],
    )
    sites = materialize(
        sites.selectExpr("struct(line_count, stop_name) AS site", "lng AS lon", "lat")
    )
    pairs = materialize(
        find_nearby_sites(sites, radius_m).selectExpr(
            "a.stop_name AS quiet", "b.stop_name AS busy", "metres"
        )
    )
    shared_line_pairs = (
        pairs.join(
            stops.selectExpr("stop_name AS quiet", "line_no").distinct(), "quiet"
        )
        .join(
            stops.selectExpr("stop_name AS busy", "line_no"),
            ["busy", "line_no"],
            "left_semi",
        )
        .selectExpr("quiet", "busy", "true AS shared")
        .distinct()
    )
    return pairs.join(shared_line_pairs, ["quiet", "busy"], "left").selectExpr(
        "least(quiet, busy) AS stop_a",
        "greatest(quiet, busy) AS stop_b",
        "metres",
        "shared IS NOT NULL AS share_line",
    )


def find_stop_components(stops: DataFrame) -> DataFrame:
    """Return each stop name with its connected component's size and hub (the stop with the most lines).

    Components are computed over lines, as there are far fewer lines than stops. Linking each line to the
    lowest ``line_no`` at each of its stops gives the same components as linking all pairs.
    """
    line_counts = _line_counts_by_stop(stops)
    roots = connected_components(
        lookup_join(stops, line_counts, ["stop_name"]).selectExpr(
            "line_no AS a", "first_line AS b"
        )
    )
    stop_components = materialize(
        line_counts.rows.join(
            roots.withColumnRenamed("node", "first_line"), "first_line", "left"
        ).selectExpr("stop_name", "line_count", "coalesce(root, first_line) AS root")
    )
    hubs = stop_components.groupBy("root").agg(
        expr("min(struct(-line_count, stop_name)).stop_name AS hub"),
        count("*").alias("component_stops"),
    )
    component_line_counts = roots.groupBy("root").agg(
        count("*").alias("component_lines")
    )
    component_stats = hubs.join(component_line_counts, "root", "left").fillna(
        {"component_lines": 1}
    )
    return lookup_join(stop_components, component_stats, ["root"]).drop("root")


def _shortest_paths_from_hubs(
    stops: DataFrame, calls: DataFrame, boarding_cost: int
) -> DataFrame:
    """Compute shortest paths from all hubs in one multi-source search, since paths never cross components."""
    stop_hubs = find_stop_components(stops).select("stop_name", "hub")
    journeys = cheapest_journeys(
        calls,
        stop_hubs.where("stop_name = hub").selectExpr("hub AS node"),
        boarding_cost,
    )
    return stop_hubs.join(
        journeys.withColumnRenamed("node", "stop_name"), "stop_name", "left"
    )


def compute_min_rides(stops: DataFrame) -> DataFrame:
    """Compute the minimum number of rides to each stop from its hub, or null if the stop is unreachable."""
    calls = stops.selectExpr(
        "struct(line_no, direction) AS route",
        "stop_seq AS place",
        "stop_name AS node",
        "0L AS cost",
        "0L AS hops",
    )
    return _shortest_paths_from_hubs(stops, calls, boarding_cost=1).selectExpr(
        "stop_name", "hub", "int(cost) AS rides"
    )


def compute_travel_times(runs: DataFrame, stops: DataFrame) -> DataFrame:
    """Compute the minimum in-vehicle time to each stop from its hub, weighting links by median run time.

    Every measured link connects consecutive stops of a stop list, so stop lists can be used as routes. A list is
    split wherever a link has no runs.
    """
    edge_key = ["from_stop", "to_stop"]
    edge_costs = percentiles(runs, edge_key, "duration_ms", {"median_ms": 50})
    edges = stops.selectExpr(
        *STOP_LIST_KEY,
        "stop_seq",
        f"lag(stop_name) OVER ({STOP_LIST_WINDOW}) AS from_stop",
        "stop_name AS to_stop",
    )
    calls = lookup_join(edges, edge_costs, edge_key, "left").selectExpr(
        f"struct(line_no, direction, count_if(median_ms IS NULL) OVER ({STOP_LIST_WINDOW}) AS stretch) AS route",
        "stop_seq AS place",
        "to_stop AS node",
        f"coalesce(sum(median_ms) OVER ({STOP_LIST_WINDOW}), 0) AS cost",
        f"count(median_ms) OVER ({STOP_LIST_WINDOW}) AS hops",
    )
    journeys = _shortest_paths_from_hubs(stops, calls, boarding_cost=0)
    return journeys.selectExpr(
        "stop_name", "hub", "cost AS travel_ms", "int(hops) AS hops"
    )


def compute_journey_times(
    driven_calls: DataFrame, stops: DataFrame, start_hour: int
) -> DataFrame:
    """Compute each date's journey time to each stop, including waits, starting at the hub at ``start_hour`` UTC.

    Only trips that actually ran are used, up to the last stop they reached. Unreachable stops are omitted.
    """
    calls = driven_calls.select(
        floor_ms("arrive_ms", DAY_MS).alias("day"),
        col("line_no").alias("route"),
        struct(*DRIVE_ID_COLUMNS).alias("trip"),
        col("stop_seq").alias("place"),
        col("stop_name").alias("node"),
        col("arrive_ms").alias("t_ms"),
        "depart_ms",
    )
    calls = materialize(calls)
    hubs = LookupTable.of(
        find_stop_components(stops).selectExpr("stop_name AS node", "hub")
    )
    start_ms = col("day") + start_hour * HOUR_MS
    served_stops = calls.select("day", "node").distinct()
    origins = (
        lookup_join(served_stops, hubs, ["node"])
        .where("node = hub")
        .select("day", "node", start_ms.alias("t_ms"))
    )
    return lookup_join(earliest_arrivals(calls, origins), hubs, ["node"]).select(
        utc_date("day").alias("service_date"),
        col("node").alias("stop_name"),
        "hub",
        (col("t_ms") - start_ms).alias("journey_ms"),
        "rides",
    )
