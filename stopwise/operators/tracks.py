"""Operators on a tracker's consecutive pings."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from stopwise.functions.geodesy import distance_m
from stopwise.functions.times import HOUR_MS
from stopwise.operators.ordered import OrderedGroups, after, before, row_number
from stopwise.sources.gps import PING_COLUMNS, PING_ORDER, filter_on_grid

_FIX = "struct(t_ms, lon, lat)"


def ping_steps(
    pings: DataFrame,
    max_gap_ms: int = HOUR_MS,
    max_kmh: float = 120,
    tracker_sizes: DataFrame | None = None,
) -> DataFrame:
    """Compute the distance and speed between each distinct on-grid ping and the previous one.

    A step is flagged as a jump if it is implausible for a bus: it exceeds ``max_kmh`` or has zero elapsed time. Given
    ``tracker_sizes``, the report ``count`` per ``monitor_id``, only the largest trackers' pings are materialized.
    """
    tracks = OrderedGroups.of(
        filter_on_grid(pings).select(*PING_COLUMNS),
        ["monitor_id"],
        PING_ORDER,
        sizes=tracker_sizes,
    )
    return (
        tracks.window(previous=before(_FIX))
        .rows.where(f"previous != {_FIX} AND t_ms - previous.t_ms <= {max_gap_ms}")
        .select(
            "monitor_id",
            *PING_ORDER,
            expr("t_ms - previous.t_ms AS elapsed_ms"),
            distance_m("previous.lon", "previous.lat", "lon", "lat").alias("metres"),
        )
        .selectExpr("*", "try_divide(3600 * metres, elapsed_ms) AS kmh")
        .selectExpr("*", f"coalesce(kmh > {max_kmh}, true) AS is_jump")
    )


def resample(session_pings: DataFrame, interval_s: int = 5) -> DataFrame:
    """Linearly interpolate points about ``interval_s`` seconds apart between each session's consecutive pings.

    Each pair yields its first ping (``fill_no`` 0) followed by the interpolated points, at whole-second offsets.
    """
    session_keys = ["monitor_id", "session_ms"]
    return (
        OrderedGroups.of(
            session_pings.select(*session_keys, *PING_ORDER), session_keys, PING_ORDER
        )
        .window(pair_no=row_number(), next=after(_FIX))
        .rows.where("next IS NOT NULL")
        .selectExpr("*", "(next.t_ms - t_ms) DIV 1000 AS seconds")
        .selectExpr("*", f"int(seconds DIV {interval_s}) + 1 AS parts")
        .selectExpr("*", "explode(sequence(0, parts - 1)) AS fill_no")
        .selectExpr(
            *session_keys,
            "pair_no",
            "fill_no",
            "t_ms + fill_no * (seconds DIV parts) * 1000 AS t_ms",
            *(
                f"IF(fill_no = 0, {axis}, {axis} + fill_no / parts * (next.{axis} - {axis})) AS {axis}"
                for axis in ("lon", "lat")
            ),
        )
    )
