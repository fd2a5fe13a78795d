"""Spatial joins between positions within a given distance of each other.

The map is tiled so that no tile is narrower than twice the radius at any latitude. One side is replicated to the four
tiles that a circle around each position can intersect, and an equi-join on the tile finds the candidates. Positions
must lie on the map grid.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    cos,
    explode,
    expr,
    floor,
    least,
    lit,
    radians,
)

from stopwise.functions.evaluation import computed_once
from stopwise.functions.geodesy import (
    METRES_PER_LAT_DEGREE,
    METRES_PER_LON_DEGREE,
    distance_m,
)
from stopwise.operators.joins import lookup_join
from stopwise.operators.lineage import materialize

_TILE_KEY = ["tile_row", "tile_column"]

# Upper bound on the length of a degree. Boxes are about 50 m wide at the first level and under a micrometre at the last.
_MAX_METRES_PER_DEGREE = 111_700
_FIRST_BOX_LEVEL = 11
_BOX_LEVEL_STEP = 2
_LAST_BOX_LEVEL = 39
_POSITION_COUNT_THRESHOLD = 32


def join_within_distance(
    points: DataFrame, places: DataFrame, radius_m: float, on: Sequence[str] = ()
) -> DataFrame:
    """Join ``points`` (``lon``, ``lat``) to ``places`` (``place_lon``, ``place_lat``) within ``radius_m``.

    The distance is added as ``metres``. The ``on`` columns are additional join keys.
    """
    candidates = _with_tile(points, radius_m).join(
        _explode_to_nearest_tiles(places, radius_m), [*on, *_TILE_KEY]
    )
    return _filter_within_radius(candidates, radius_m)


def find_nearby_sites(positions: DataFrame, radius_m: float) -> DataFrame:
    """Return the site pairs ``a`` < ``b`` whose minimum distance, ``metres``, is within the radius.

    ``positions`` has ``site``, ``lon`` and ``lat`` columns. It is read several times, so it should be materialized.
    Each site's positions are grouped into small boxes, which are joined first. A box pair is pruned if its bounds show
    that it can't contain the two sites' closest positions. Dense pairs are iteratively subdivided into smaller boxes,
    which avoids a cross join of all positions of two large sites.
    """
    level = _FIRST_BOX_LEVEL
    boxes = materialize(_build_site_boxes(positions, level))
    diagonal_m = math.sqrt(2) * _MAX_METRES_PER_DEGREE / 2**level
    pairs = join_within_distance(
        boxes.selectExpr("site AS a", "box AS box_a", "box.lon", "box.lat"),
        boxes.selectExpr(
            "site AS b", "box AS box_b", "box.lon AS place_lon", "box.lat AS place_lat"
        ),
        radius_m + 2 * diagonal_m,
    ).where("a < b")
    while True:
        pairs = materialize(pairs.select("a", "b", "box_a", "box_b", "metres"))
        min_distances = pairs.groupBy("a", "b").agg(
            least(F.min("metres"), lit(radius_m)).alias("closest_m")
        )
        pairs = lookup_join(pairs, min_distances, ["a", "b"]).where(
            "metres - box_a.reach_m - box_b.reach_m <= closest_m"
        )
        dense_pairs = pairs.where(
            f"least(box_a.positions, box_b.positions) > {_POSITION_COUNT_THRESHOLD}"
        )
        is_last_level = level >= _LAST_BOX_LEVEL or dense_pairs.isEmpty()
        if is_last_level:
            child_boxes = positions.selectExpr("site", "struct(lon, lat) AS box")
        else:
            child_boxes = materialize(
                _build_site_boxes(positions, level + _BOX_LEVEL_STEP)
            )
        pairs = _expand_box_pairs(
            _expand_box_pairs(pairs, child_boxes, "a", level), child_boxes, "b", level
        )
        pairs = computed_once(
            pairs, metres=distance_m("box_a.lon", "box_a.lat", "box_b.lon", "box_b.lat")
        )
        if is_last_level:
            return (
                pairs.where(col("metres") <= radius_m)
                .groupBy("a", "b")
                .agg(F.min("metres").alias("metres"))
            )
        level += _BOX_LEVEL_STEP


def _grid_square(lon: str, lat: str, level: int) -> Column:
    """Return the index of the grid square, ``2 ** -level`` degrees wide, that contains a position."""
    return array(floor(col(lon) * 2.0**level), floor(col(lat) * 2.0**level))


def _build_site_boxes(positions: DataFrame, level: int) -> DataFrame:
    """Build a ``box`` per ``site`` and grid square: a representative position, bounding radius and position count."""
    bounding_radius_sql = (
        f"hypot(max(lon) - min(lon), max(lat) - min(lat)) * {_MAX_METRES_PER_DEGREE}"
    )
    representative_sql = "min(lon) AS lon, min(struct(lon, lat)).lat AS lat"
    return (
        positions.groupBy("site", _grid_square("lon", "lat", level))
        .agg(
            expr(
                f"struct({representative_sql}, {bounding_radius_sql} AS reach_m, count(*) AS positions) AS box"
            )
        )
        .select("site", "box")
    )


def _expand_box_pairs(
    pairs: DataFrame, child_boxes: DataFrame, side: str, level: int
) -> DataFrame:
    """Expand each pair by replacing the box on the given side with each of its child boxes."""
    box_column = f"box_{side}"
    keyed_children = child_boxes.select(
        col("site").alias(side),
        _grid_square("box.lon", "box.lat", level).alias("square"),
        "box",
    )
    keyed_pairs = pairs.withColumn(
        "square", _grid_square(f"{box_column}.lon", f"{box_column}.lat", level)
    ).drop(box_column)
    return (
        keyed_pairs.join(keyed_children, [side, "square"])
        .drop("square")
        .withColumnRenamed("box", box_column)
    )


def _tile_y(lat: str, radius_m: float) -> Column:
    return col(lat) / (2 * radius_m / METRES_PER_LAT_DEGREE)


def _tile_x(lon: str, radius_m: float) -> Column:
    # Scale at one radius north of the tile row, where a degree of longitude is shortest.
    northern_edge = least(
        (col("tile_row") + 1.5) * (2 * radius_m / METRES_PER_LAT_DEGREE), lit(90.0)
    )
    return (
        col(lon)
        * cos(radians(northern_edge))
        * (METRES_PER_LON_DEGREE / (2 * radius_m))
    )


def _with_tile(points: DataFrame, radius_m: float) -> DataFrame:
    with_tile_row = points.withColumn("tile_row", floor(_tile_y("lat", radius_m)))
    return with_tile_row.withColumn("tile_column", floor(_tile_x("lon", radius_m)))


def _explode_to_nearest_tiles(places: DataFrame, radius_m: float) -> DataFrame:
    def explode_nearest_indices(coordinate: Column) -> Column:
        lower_index = floor(coordinate - 0.5)
        return explode(array(lower_index, lower_index + 1))

    with_tile_row = places.withColumn(
        "tile_row", explode_nearest_indices(_tile_y("place_lat", radius_m))
    )
    return with_tile_row.withColumn(
        "tile_column", explode_nearest_indices(_tile_x("place_lon", radius_m))
    )


def _filter_within_radius(candidates: DataFrame, radius_m: float) -> DataFrame:
    with_distance = computed_once(
        candidates.drop(*_TILE_KEY),
        metres=distance_m("lon", "lat", "place_lon", "place_lat"),
    )
    return with_distance.where(col("metres") <= radius_m)
