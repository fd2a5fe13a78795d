"""Connected components and shortest paths, computed with iterative joins that run until convergence."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, struct

from stopwise.operators.joins import lookup_join
from stopwise.operators.lineage import materialize, materialize_with_count


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Given undirected edges ``a`` - ``b``, map each ``node`` to its ``root``, the smallest node in its component.

    Nodes without an edge to another node are excluded. This implements the alternating star contraction of
    Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of iterations grows
    with the logarithm of a component's size, not with its diameter, and a node's neighbours are only
    ever aggregated to their minimum, never collected.
    """
    edges_df = materialize(
        edges_df.where("a != b")
        .selectExpr("greatest(a, b) AS node", "least(a, b) AS root")
        .distinct()
    )
    while True:
        # The graph has converged to stars once no node has two smaller neighbours, or both a smaller and a larger one.
        endpoints_df = edges_df.selectExpr(
            "inline(array(struct(node, root, 1 AS down), struct(root AS node, root, 0 AS down)))"
        )
        min_neighbour_df, unsettled_count = materialize_with_count(
            endpoints_df.groupBy("node").agg(
                F.min("root").alias("least"),
                expr("sum(down) > 0 AND count(*) > 1 AS unsettled"),
            ),
            "unsettled",
        )
        if not unsettled_count:
            return min_neighbour_df.selectExpr("node", "least AS root")
        # Large-star: connect each node's larger neighbours to the minimum of its neighbourhood.
        edges_df = edges_df.join(
            min_neighbour_df.selectExpr("node AS root", "least"), "root"
        ).selectExpr("node", "least AS root")
        # Small-star: connect each node and its smaller neighbours to the smallest of them.
        edges_with_min_df = lookup_join(
            edges_df,
            edges_df.groupBy("node").agg(F.min("root").alias("least")),
            ["node"],
        )
        edges_df = materialize(
            edges_with_min_df.selectExpr(
                "IF(root = least, node, root) AS node", "least AS root"
            ).distinct()
        )


def find_chain_heads(edges_df: DataFrame) -> DataFrame:
    """Given edges ``a`` -> ``b`` forming chains without branches or cycles, map each non-head ``node`` to its ``head``.

    Uses pointer jumping: each iteration replaces a node's pointer with that of its target, doubling the distance
    covered. This takes one join per iteration, whereas ``connected_components`` needs several joins and aggregations.
    """
    nodes_df, unsettled_count = materialize_with_count(
        edges_df.selectExpr("b AS node", "a AS head", "false AS is_settled")
    )
    while unsettled_count:
        pointers_df = nodes_df.selectExpr(
            "node AS head", "head AS next_head", "is_settled AS next_is_settled"
        )
        updated_df = (
            nodes_df.where("NOT is_settled")
            .join(pointers_df, "head", "left")
            .selectExpr(
                "node",
                "coalesce(next_head, head) AS head",
                "coalesce(next_is_settled, true) AS is_settled",
            )
        )
        nodes_df, unsettled_count = materialize_with_count(
            nodes_df.where("is_settled").unionByName(updated_df), "NOT is_settled"
        )
    return nodes_df.drop("is_settled")


def cheapest_journeys(
    calls_df: DataFrame, origins_df: DataFrame, boarding_cost: int = 0
) -> DataFrame:
    """Find the minimum ``cost`` from any origin to each reachable ``node``, and the fewest ``hops`` at that cost.

    Args:
        calls_df: The nodes along one-way routes: ``route``, ``place`` (position on the route), ``node``, and the
            cumulative ``cost`` and ``hops`` from the route's start. Costs must be non-negative.
        origins_df: The starting ``node`` values.
        boarding_cost: Cost added each time a route is boarded.

    Each iteration scans whole routes from the nodes improved in the previous iteration, using a running
    minimum along the route instead of an edge for every pair of its nodes. The number of iterations
    therefore depends on the number of transfers, not the number of hops.
    """
    calls_df = materialize(calls_df)
    preceding_window = "PARTITION BY route ORDER BY place ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    best_df, improved_count = materialize_with_count(
        origins_df.selectExpr(
            "node", "struct(0L AS cost, 0L AS hops) AS best", "true AS improved"
        )
    )
    while improved_count:
        candidates_df = (
            calls_df.join(
                best_df.where("improved").select("node", "best"), "node", "left"
            )
            .selectExpr(
                "*",
                f"min(IF(best IS NULL, NULL, struct(best.cost - cost AS cost, best.hops - hops AS hops)))"
                f" OVER ({preceding_window}) AS boarded",
            )
            .where("boarded IS NOT NULL")
            .selectExpr(
                "node",
                f"struct(boarded.cost + cost + {boarding_cost} AS cost, boarded.hops + hops AS hops) AS best",
                "true AS improved",
            )
        )
        # Ties keep the existing journey, because false sorts before true.
        best_df, improved_count = materialize_with_count(
            best_df.withColumn("improved", lit(False))
            .unionByName(candidates_df)
            .groupBy("node")
            .agg(expr("min(struct(best, improved)) AS winner"))
            .select("node", "winner.*"),
            "improved",
        )
    return best_df.select("node", "best.*")


def earliest_arrivals(calls_df: DataFrame, origins_df: DataFrame) -> DataFrame:
    """Find the earliest ``t_ms`` per ``day`` and reachable ``node``, and the fewest ``rides`` that achieve it.

    Args:
        calls_df: Stop times for each trip: ``day``, ``route``, ``trip``, ``place`` (position in the trip), ``node``,
            the arrival ``t_ms`` and ``depart_ms``. Each trip follows one route, whose nodes must fit in one row.
        origins_df: The ``day``, ``node`` and ``t_ms`` at which riders start their journeys.

    Each round adds one ride, boarding every trip at the first call reachable by a rider from the previous round, as
    in Delling et al., "Round-Based Public Transit Routing" (2012). Each trip is stored as one row. Riders are grouped
    by route and joined to the trips, so each round moves the rider data instead of the calls.
    """
    calls_agg = expr("collect_list(struct(place, node, t_ms, depart_ms)) AS calls")
    trips_df = materialize(
        calls_df.groupBy("day", "route", "trip").agg(calls_agg).drop("trip")
    )
    route_nodes_df = materialize(
        trips_df.selectExpr("day", "route", "explode(calls.node) AS node").distinct()
    )
    boardable_calls_sql = (
        "filter(calls, call -> call.depart_ms >= try_element_at(ready_ms, call.node))"
    )
    best_df, improved_count = materialize_with_count(
        origins_df.selectExpr("day", "node", "t_ms", "0 AS rides")
    )
    ride_count = 0
    while improved_count:
        frontier_df = best_df.where(col("rides") == ride_count).selectExpr(
            "day", "node", "t_ms AS ready_ms"
        )
        ride_count += 1
        ready_times_df = (
            route_nodes_df.join(frontier_df, ["day", "node"])
            .groupBy("day", "route")
            .agg(
                expr(
                    "map_from_entries(collect_list(struct(node, ready_ms))) AS ready_ms"
                )
            )
        )
        candidates_df = (
            lookup_join(trips_df, ready_times_df, ["day", "route"])
            .selectExpr(
                "day", "calls", f"array_min({boardable_calls_sql}.place) AS boarded_at"
            )
            .selectExpr(
                "day",
                "inline(filter(calls, call -> call.place > boarded_at))",
                f"{ride_count} AS rides",
            )
        )
        best_df, improved_count = materialize_with_count(
            best_df.unionByName(candidates_df.select(*best_df.columns))
            .groupBy("day", "node")
            .agg(F.min(struct("t_ms", "rides")).alias("best"))
            .select("day", "node", "best.*"),
            f"rides = {ride_count}",
        )
    return best_df
