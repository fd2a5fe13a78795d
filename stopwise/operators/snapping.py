"""Projection of pings onto the stop-to-stop segments of their line.

Buses on a line pass the same locations repeatedly, so the line's segments are searched once per small
map tile that contains pings. Each ping is then compared only with the few candidate segments that can be
nearest to some point in its tile.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_min

from stopwise.functions.evaluation import computed_once
from stopwise.operators.joins import LookupTable, lookup_join
from stopwise.operators.lineage import materialize

TIE_TOLERANCE_DEGREES = 1e-12

_TILE_KEY = ["line_no", "tile_lon", "tile_lat"]
_TILE_DEGREES = 0.001


def _build_line_segments(lines: DataFrame) -> DataFrame:
    """Build each line's ``segments``, ordered by direction and stop number. Lines without segments are dropped.

    A segment holds its start ``x``, ``y``, the ``cos`` and ``sin`` of its angle and ``half`` of its length. These
    are precomputed to minimize the work per ping.
    """
    dx, dy = "b.lng - a.lng", "b.lat - a.lat"
    segment_sql = f"""struct(
        a.direction, a.stop_seq, a.lng AS x, a.lat AS y,
        cos(atan2({dy}, {dx})) AS cos, sin(atan2({dy}, {dx})) AS sin, hypot({dx}, {dy}) / 2 AS half)"""
    list_segments_sql = f"zip_with(slice(stops, 1, size(stops) - 1), slice(stops, 2, size(stops)), (a, b) -> {segment_sql})"
    line_segments_sql = f"flatten(transform(lists, stops -> {list_segments_sql}))"
    return lines.where("size(cells) > 0").selectExpr(
        "line_no", f"{line_segments_sql} AS segments"
    )


def _projection_sql(lon: str, lat: str) -> str:
    """Return SQL for the scalar projection of a position onto segment ``s``, measured from its start."""
    return f"(({lon} - s.x) * s.cos + ({lat} - s.y) * s.sin)"


def _segment_distance_sql(lon: str, lat: str) -> str:
    """Return SQL for the distance from a position to segment ``s``."""
    overshoot_sql = f"greatest(abs({_projection_sql(lon, lat)} - s.half) - s.half, 0D)"
    return f"hypot({overshoot_sql}, ({lat} - s.y) * s.cos - ({lon} - s.x) * s.sin)"


def _filter_nearest_segments(
    df: DataFrame, lon: str, lat: str, tolerance: float
) -> DataFrame:
    """Filter each row's ``segments`` to those within ``tolerance`` of the minimum distance."""
    return (
        df.selectExpr(
            "*",
            f"transform(segments, s -> {_segment_distance_sql(lon, lat)}) AS distances",
        )
        .transform(computed_once, reach=array_min("distances") + tolerance)
        .selectExpr(
            *df.drop("segments").columns,
            "filter(segments, (s, i) -> distances[i] <= reach) AS segments",
        )
    )


def snap_to_line(pings: DataFrame, lines: LookupTable) -> DataFrame:
    """Add the nearest point on any segment of each ping's ``line_no``, with no distance limit.

    Degrees are treated as planar coordinates. Ties are broken by lowest direction, then lowest
    stop number. Pings on lines without segments are dropped.
    """
    tile_centre_exprs = (
        f"rint({axis} / {_TILE_DEGREES}D) * {_TILE_DEGREES}D AS tile_{axis}"
        for axis in ("lon", "lat")
    )
    tiled_pings = materialize(pings).selectExpr("*", *tile_centre_exprs)
    tile_segments = lookup_join(
        tiled_pings.select(*_TILE_KEY).distinct(),
        lines.reshaped(_build_line_segments),
        ["line_no"],
    )
    # Allow a full diagonal: from the tile centre to a ping, one distance can grow and another shrink by half of it.
    candidates = _filter_nearest_segments(
        tile_segments,
        "tile_lon",
        "tile_lat",
        math.sqrt(2) * _TILE_DEGREES + 2 * TIE_TOLERANCE_DEGREES,
    )
    clamped_projection_sql = (
        f"least(greatest({_projection_sql('lon', 'lat')}, 0D), 2 * s.half)"
    )
    return (
        _filter_nearest_segments(
            lookup_join(tiled_pings, candidates, _TILE_KEY),
            "lon",
            "lat",
            TIE_TOLERANCE_DEGREES,
        )
        .selectExpr(*pings.columns, "segments[0] AS s")
        .selectExpr(
            *pings.columns,
            "s.direction",
            "s.stop_seq AS from_seq",
            f"s.x + {clamped_projection_sql} * s.cos AS snap_lon",
            f"s.y + {clamped_projection_sql} * s.sin AS snap_lat",
        )
    )
