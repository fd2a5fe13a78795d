"""Spatial grid indexing.

The area from 60 to 160 degrees east, north of the equator, is tiled with meshes 1/8 degree wide and
1/12 degree high. Each mesh is divided evenly into as many whole cells of the requested size as fit. A cell
ID has the form ``mesh_column_row``, indexed from the mesh's south-west corner. A cell key packs the same three
numbers into one integer, which is much cheaper to compute and to join on.
"""

import math

from pyspark.sql import Column
from pyspark.sql.functions import expr

from stopwise.functions.geodesy import ECCENTRICITY_SQUARED, EQUATORIAL_RADIUS_M

WEST_EDGE, EAST_EDGE = 60, 160
STRIPS_PER_DEGREE = 8
BANDS_PER_DEGREE = 12

# At this cell size, column and row indices still fit into their fields of the packed key.
MIN_CELL_SIZE_M = 0.01
_KEY_BASE = 2**21

# A cell size in metres, or the name of a column that holds one.
CellSize = float | str


def is_on_grid(lon: str, lat: str) -> Column:
    """Return whether a position is within the grid bounds."""
    return expr(_on_grid_sql(lon, lat))


def mesh_id(lon: str, lat: str) -> Column:
    """Return the position's mesh ID, or null if it is outside the grid."""
    strip = f"floor({_lon_to_strips(lon)})"
    band = f"floor({_lat_to_bands(lat)})"
    return expr(f"IF({_on_grid_sql(lon, lat)}, {_mesh_number(strip, band)}, NULL)")


def cell_id(lon: str, lat: str, size_m: CellSize = 100) -> Column:
    """Return the position's cell ID, or null if it is outside the grid."""
    parts = ", ".join(
        f"string({part})" for part in _position_to_parts(lon, lat, size_m)
    )
    return expr(f"IF({_on_grid_sql(lon, lat)}, concat_ws('_', {parts}), NULL)")


def cell_key(lon: str, lat: str, size_m: CellSize = 100) -> Column:
    """Return the position's packed cell key, or null if it is outside the grid."""
    return expr(
        f"IF({_on_grid_sql(lon, lat)}, {_pack_key(*_position_to_parts(lon, lat, size_m))}, NULL)"
    )


def cell_id_to_key(cell: str) -> Column:
    """Convert a cell ID to its packed key."""
    return expr(_pack_key(*_split_cell_id(cell)))


def cell_ids_to_keys(cells: str) -> Column:
    """Convert an array of cell IDs to packed keys."""
    return expr(f"transform({cells}, cell -> {_pack_key(*_split_cell_id('cell'))})")


def cell_key_to_id(key: str) -> Column:
    """Convert a packed key to its cell ID."""
    parts = (
        f"{key} DIV {_KEY_BASE**2}L",
        f"{key} DIV {_KEY_BASE}L % {_KEY_BASE}L",
        f"{key} % {_KEY_BASE}L",
    )
    return expr(" || '_' || ".join(f"string({part})" for part in parts))


def mesh_bounds(mesh: str, size_m: CellSize = 100) -> Column:
    """Return a struct with a mesh's bounding box in degrees and its column and row counts."""
    strip = _mesh_to_strip(mesh)
    band = _mesh_to_band(mesh)
    return expr(
        f"""struct(
            {strip} / {STRIPS_PER_DEGREE}D AS min_lon, ({strip} + 1) / {STRIPS_PER_DEGREE}D AS max_lon,
            {band} / {BANDS_PER_DEGREE}D AS min_lat, ({band} + 1) / {BANDS_PER_DEGREE}D AS max_lat,
            int({_column_count(band, size_m)}) AS grid_columns, int({_row_count(band, size_m)}) AS grid_rows)"""
    )


def cell_centre(cell: str, size_m: CellSize = 100) -> Column:
    """Return a cell's centre as a struct of ``lon`` and ``lat``."""
    mesh, column, row = _split_cell_id(cell)
    strip = _mesh_to_strip(mesh)
    band = _mesh_to_band(mesh)
    return expr(
        f"""struct(
            ({strip} + ({column} + 0.5D) / {_column_count(band, size_m)}) / {STRIPS_PER_DEGREE} AS lon,
            ({band} + ({row} + 0.5D) / {_row_count(band, size_m)}) / {BANDS_PER_DEGREE} AS lat)"""
    )


def _position_to_parts(lon: str, lat: str, size_m: CellSize) -> list[str]:
    strip = f"floor({_lon_to_strips(lon)})"
    band = f"floor({_lat_to_bands(lat)})"
    column = f"floor(({_lon_to_strips(lon)} - {strip}) * {_column_count(band, size_m)})"
    row = f"floor(({_lat_to_bands(lat)} - {band}) * {_row_count(band, size_m)})"
    return [_mesh_number(strip, band), column, row]


def _split_cell_id(cell: str) -> list[str]:
    return [f"int(split_part({cell}, '_', {part}))" for part in (1, 2, 3)]


def _pack_key(mesh: str, column: str, row: str) -> str:
    return f"({mesh} * {_KEY_BASE}L + {column}) * {_KEY_BASE}L + {row}"


def _on_grid_sql(lon: str, lat: str) -> str:
    return f"({lon} >= {WEST_EDGE}D AND {lon} < {EAST_EDGE}D AND {lat} >= 0D AND {lat} < 90D)"


def _lon_to_strips(lon: str) -> str:
    return f"({lon} * {STRIPS_PER_DEGREE}D)"


def _lat_to_bands(lat: str) -> str:
    return f"({lat} * {BANDS_PER_DEGREE}D)"


def _mesh_number(strip: str, band: str) -> str:
    """Return SQL for a mesh ID. Meshes form 8x8 blocks; the digits encode block row, block column, row and column."""
    return f"int({band} DIV 8 * 10000 + ({strip} DIV 8 - {WEST_EDGE}) * 100 + {band} % 8 * 10 + {strip} % 8)"


def _mesh_to_strip(mesh: str) -> str:
    return f"(({mesh} DIV 100 % 100 + {WEST_EDGE}) * 8 + {mesh} % 10)"


def _mesh_to_band(mesh: str) -> str:
    return f"({mesh} DIV 10000 * 8 + {mesh} DIV 10 % 10)"


def _column_count(band: str, size_m: CellSize) -> str:
    """Return SQL for the cell count along the south edge, using the geodesic, which is shorter than the parallel."""
    span = math.radians(1 / STRIPS_PER_DEGREE)
    lat = f"radians({band} / {BANDS_PER_DEGREE}D)"
    parallel = f"{EQUATORIAL_RADIUS_M * span}D * cos({lat}) / sqrt(1D - {ECCENTRICITY_SQUARED}D * pow(sin({lat}), 2D))"
    return _cell_count(
        f"{parallel} * (1D - pow({span}D * sin({lat}), 2D) / 24D)", size_m
    )


def _row_count(band: str, size_m: CellSize) -> str:
    """Return SQL for the cell count along the west edge, using the meridional curvature at the band's midpoint."""
    span = math.radians(1 / BANDS_PER_DEGREE)
    lat_factor = f"(1D - {ECCENTRICITY_SQUARED}D * pow(sin(radians(({band} + 0.5D) / {BANDS_PER_DEGREE}D)), 2D))"
    meridian = f"{EQUATORIAL_RADIUS_M * (1 - ECCENTRICITY_SQUARED) * span}D / ({lat_factor} * sqrt({lat_factor}))"
    return _cell_count(meridian, size_m)


def _cell_count(length_m: str, size_m: CellSize) -> str:
    return f"greatest(floor({length_m} / double({size_m})), 1L)"
