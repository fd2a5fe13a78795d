"""Infer the route geometry that a line actually follows between its stops.

The pings of each run are projected along and across the straight segment between its two stops. The segment is
split into short bins, each trip contributes one position per bin, and the median across trips becomes a vertex.
The median is robust to GPS jumps and to detours by individual trips.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from stopwise.functions.geodesy import METRES_PER_LAT_DEGREE, METRES_PER_LON_DEGREE
from stopwise.operators.joins import LookupTable, lookup_join
from stopwise.operators.network import STOP_LIST_KEY, segments
from stopwise.operators.ordered import OrderedGroups, before
from stopwise.operators.quantiles import percentiles
from stopwise.sources.gps import PING_COLUMNS, filter_on_grid

_HOP_KEY = [*STOP_LIST_KEY, "from_seq"]


def _join_pings_to_runs(pings: DataFrame, runs: DataFrame) -> DataFrame:
    """As-of join each geolocated ping to its tracker's most recently started run, if that run is still in progress."""
    run_sql = f"struct({', '.join(_HOP_KEY)}, to_ms, session_ms, trip_no)"
    timeline = runs.selectExpr(
        "monitor_id", "from_ms AS t_ms", f"{run_sql} AS started"
    ).unionByName(filter_on_grid(pings).select(*PING_COLUMNS), allowMissingColumns=True)
    return (
        OrderedGroups.of(timeline, ["monitor_id"], ["t_ms", "started"])
        .window(run=before("started"))
        .rows.where("started IS NULL AND t_ms <= run.to_ms")
        .select("monitor_id", "run.*", "lon", "lat")
    )


def _build_hop_frames(stops: DataFrame) -> DataFrame:
    """Build each segment's local coordinate frame in metres: origin, scale and unit vector towards the next stop."""
    return (
        segments(stops)
        .selectExpr("*", f"{METRES_PER_LON_DEGREE} * cos(radians(lat)) AS lon_m")
        .selectExpr(
            "*",
            "(next.lng - lng) * lon_m AS east",
            f"(next.lat - lat) * {METRES_PER_LAT_DEGREE} AS north",
        )
        .selectExpr("*", "hypot(east, north) AS length_m")
        .where("length_m > 0")
        .selectExpr(
            *STOP_LIST_KEY,
            "stop_seq AS from_seq",
            "lng AS origin_lon",
            "lat AS origin_lat",
            "lon_m",
            "length_m",
            "east / length_m AS east",
            "north / length_m AS north",
        )
    )


def infer_route_shapes(
    pings: DataFrame,
    runs: DataFrame,
    stops: DataFrame,
    bin_m: float = 60,
    min_trips: int = 3,
) -> DataFrame:
    """Return the vertices of each stop list's polyline in travel order, including the stops themselves.

    ``trips`` is the number of trips contributing to an inferred vertex, and ``spread_m`` is the interquartile range
    of their cross-track offsets. A segment without enough trips remains a straight line.
    """
    frames = LookupTable.of(_build_hop_frames(stops))
    x = "(lon - origin_lon) * lon_m"
    y = f"(lat - origin_lat) * {METRES_PER_LAT_DEGREE}"
    trip_offsets = (
        lookup_join(_join_pings_to_runs(pings, runs), frames, _HOP_KEY)
        .selectExpr(
            "*",
            f"{x} * east + {y} * north AS along",
            f"{y} * east - {x} * north AS across",
        )
        .where("along > 0 AND along < length_m")
        .groupBy(
            *_HOP_KEY,
            expr(f"int(along / {bin_m}) AS bin"),
            "monitor_id",
            "session_ms",
            "trip_no",
        )
        .agg(expr("rint(avg(along)) AS along"), expr("rint(avg(across)) AS across"))
        .unpivot([*_HOP_KEY, "bin"], ["along", "across"], "axis", "metres")
    )
    vertices = (
        percentiles(
            trip_offsets,
            [*_HOP_KEY, "bin", "axis"],
            "metres",
            {"low": 25, "middle": 50, "high": 75},
            "trips",
        )
        .where(f"trips >= {min_trips}")
        .groupBy(*_HOP_KEY, "bin", "trips")
        .agg(
            expr("max(IF(axis = 'along', middle, NULL)) AS along"),
            expr("max(IF(axis = 'across', middle, NULL)) AS across"),
            expr("max(IF(axis = 'across', high - low, NULL)) AS spread_m"),
        )
        .join(frames.rows, _HOP_KEY)
        .selectExpr(
            *_HOP_KEY,
            "bin",
            "origin_lon + (along * east - across * north) / lon_m AS lon",
            f"origin_lat + (along * north + across * east) / {METRES_PER_LAT_DEGREE} AS lat",
            "trips",
            "spread_m",
        )
    )
    stop_vertices = stops.selectExpr(
        *STOP_LIST_KEY, "stop_seq AS from_seq", "stop_name", "lng AS lon", "lat"
    )
    return stop_vertices.unionByName(vertices, allowMissingColumns=True).selectExpr(
        *STOP_LIST_KEY,
        "row_number() OVER (PARTITION BY line_no, direction ORDER BY from_seq, bin NULLS FIRST) AS point_no",
        "from_seq",
        "stop_name",
        "lon",
        "lat",
        "trips",
        "spread_m",
    )
