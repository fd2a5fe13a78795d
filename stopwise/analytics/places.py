"""Spatial reports: GPS coverage, speeds, dwell times, stop drift, stationary zones and dead zones."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_distinct, count_if, expr, when

from stopwise.functions.geodesy import distance_m
from stopwise.functions.grid import cell_centre, cell_id, cell_key, mesh_bounds, mesh_id
from stopwise.functions.times import HOUR_MS, MINUTE_MS, utc_hour
from stopwise.operators.graphs import connected_components
from stopwise.operators.joins import lookup_join
from stopwise.operators.lineage import materialize
from stopwise.operators.network import STOP_LIST_KEY
from stopwise.operators.ordered import OrderedGroups, after, before, running_sum
from stopwise.operators.proximity import join_within_distance
from stopwise.operators.quantiles import medians
from stopwise.operators.visits import SESSION_KEY
from stopwise.plans.network import Network
from stopwise.sources.gps import PING_COLUMNS, PING_ORDER, filter_on_grid, speed_reports


def compute_mesh_coverage(pings: DataFrame, cell_size_m: float) -> DataFrame:
    """Return the bounds, grid dimensions and ping, tracker and observed cell counts of each mesh that has pings."""
    return (
        filter_on_grid(pings)
        .groupBy(
            mesh_id("lon", "lat").alias("mesh"),
            cell_key("lon", "lat", cell_size_m).alias("cell"),
            "monitor_id",
        )
        .count()
        .groupBy("mesh")
        .agg(
            F.sum("count").alias("pings"),
            count_distinct("monitor_id").alias("trackers"),
            count_distinct("cell").alias("cells_seen"),
        )
        .withColumn("box", mesh_bounds("mesh", cell_size_m))
        .select("mesh", "box.*", "pings", "trackers", "cells_seen")
    )


def compute_speed_map(
    records: DataFrame, cell_size_m: float, max_kmh: float = 120
) -> DataFrame:
    """Aggregate reported speeds by cell and hour of day, using only records with a valid GPS fix."""
    return (
        speed_reports(records.where("validate_flag = 'A'"), 0, max_kmh)
        .groupBy(
            cell_id("lon", "lat", cell_size_m).alias("cell"),
            utc_hour("t_ms").alias("hour"),
        )
        .agg(
            count("*").alias("pings"),
            count_distinct("monitor_id").alias("trackers"),
            avg("kmh").alias("mean_kmh"),
            expr("count_if(kmh = 0) / count(*) AS standing_share"),
        )
    )


def compute_dwell_times(session_pings: DataFrame, network: Network) -> DataFrame:
    """Compute dwell time statistics per line and stop cell. Any ping outside the cell ends a dwell."""
    ping_cells = network.with_at_stop(network.with_line(session_pings)).selectExpr(
        *SESSION_KEY, *PING_ORDER, "IF(at_stop, cell, '') AS cell"
    )
    dwells = (
        OrderedGroups.of(ping_cells, SESSION_KEY, PING_ORDER)
        .window(previous_cell=before("cell"))
        .where("cell != ''")
        .window(stay_no=running_sum("int(cell IS DISTINCT FROM previous_cell)"))
        .rows.groupBy(*SESSION_KEY, "stay_no", "cell")
        .agg(expr("max(t_ms) - min(t_ms) AS dwell_ms"))
    )
    endpoint_cells = network.stops.where("place IN (0, stop_count - 1)").selectExpr(
        "line_no", "cell", "true AS is_end"
    )
    return (
        dwells.groupBy("line_no", "cell")
        .agg(
            count("*").alias("stays"),
            avg("dwell_ms").alias("mean_ms"),
            F.max("dwell_ms").alias("max_ms"),
        )
        .join(endpoint_cells.distinct(), ["line_no", "cell"], "left")
        .fillna({"is_end": False})
    )


def compute_stop_drift(
    stopped_pings: DataFrame,
    network: Network,
    radius_m: float = 150,
    min_pings: int = 5,
) -> DataFrame:
    """Compute the median position of a line's stationary pings near each stop, and its distance from the stop."""
    stop_key = [*STOP_LIST_KEY, "stop_seq"]
    stops = network.stops.selectExpr(*stop_key, "lng AS place_lon", "lat AS place_lat")
    nearby = join_within_distance(
        network.with_line(stopped_pings).select("line_no", "lon", "lat"),
        stops,
        radius_m,
        ["line_no"],
    )
    return (
        medians(nearby, stop_key, ["lon", "lat"], "pings")
        .where(f"pings >= {min_pings}")
        .withColumnsRenamed({"lon": "halt_lon", "lat": "halt_lat"})
        .join(stops, stop_key)
        .withColumn(
            "drift_m", distance_m("place_lon", "place_lat", "halt_lon", "halt_lat")
        )
        .drop("place_lon", "place_lat")
    )


def standing_zones(
    stopped_pings: DataFrame,
    network: Network,
    min_pings: int = 10,
    radius_m: float = 160,
) -> DataFrame:
    """Find connected components of cells where buses are often stationary but no line has a stop.

    The default radius connects 100 m cells that share an edge or a corner.
    """
    cells = materialize(
        network.with_cell(stopped_pings)
        .groupBy("cell")
        .agg(count("*").alias("pings"))
        .where(f"pings >= {min_pings}")
        .join(network.cells.rows, "cell", "left_anti")
        .withColumn("centre", cell_centre("cell", network.cell_size_m))
    )
    neighbours = join_within_distance(
        cells.selectExpr("cell AS a", "centre.*"),
        cells.selectExpr(
            "cell AS b", "centre.lon AS place_lon", "centre.lat AS place_lat"
        ),
        radius_m,
    )
    roots = connected_components(neighbours).withColumnRenamed("node", "cell")
    cell_zones = cells.join(roots, "cell", "left").selectExpr(
        "cell", "pings", "coalesce(root, cell) AS zone"
    )
    totals = cell_zones.groupBy("zone").agg(
        count("*").alias("zone_cells"), F.sum("pings").alias("zone_pings")
    )
    return lookup_join(cell_zones, totals, ["zone"]).select(
        "cell", "pings", "zone", "zone_cells", "zone_pings"
    )


def find_dead_zones(
    pings: DataFrame,
    cell_size_m: float,
    min_gap_ms: int = 5 * MINUTE_MS,
    max_gap_ms: int = HOUR_MS,
) -> DataFrame:
    """Find cells where moving buses lose signal, such as tunnel entrances.

    An outage is a reporting gap between ``min_gap_ms`` and ``max_gap_ms`` after which the bus is in a different cell.
    This excludes buses that are switched off and restarted in the same place.
    """
    fixes = (
        filter_on_grid(pings)
        .select(*PING_COLUMNS)
        .distinct()
        .withColumn("cell", cell_id("lon", "lat", cell_size_m))
    )
    steps = (
        OrderedGroups.of(fixes, ["monitor_id"], PING_ORDER)
        .window(next=after("struct(t_ms, cell)"))
        .rows
    )
    gap_ms = col("next.t_ms") - col("t_ms")
    is_outage = gap_ms.between(min_gap_ms, max_gap_ms) & (
        col("next.cell") != col("cell")
    )
    return (
        steps.groupBy("cell")
        .agg(
            count("*").alias("pings"),
            count_if(is_outage).alias("outages"),
            count_distinct(when(is_outage, col("monitor_id"))).alias("trackers"),
            F.sum(when(is_outage, gap_ms)).alias("lost_ms"),
        )
        .where("outages > 0")
    )
