"""Distances on the WGS84 ellipsoid, in closed form so that they stay inside generated code."""

from pyspark.sql import Column
from pyspark.sql.functions import expr

# The defining constants of WGS84.
EQUATORIAL_RADIUS_M = 6378137.0
FLATTENING = 1 / 298.257223563

ECCENTRICITY_SQUARED = FLATTENING * (2 - FLATTENING)

# The shortest degree of latitude, and a degree of longitude at the equator, both rounded down.
METRES_PER_LAT_DEGREE = 110_574
METRES_PER_LON_DEGREE = 111_319


def distance_m(lon1: str, lat1: str, lon2: str, lat2: str) -> Column:
    """The length in metres of the shortest path between two positions given in degrees.

    The ellipsoid is a sphere flattened along its axis. The great-circle arc between the reduced
    latitudes is therefore shortened by its mean squared slope along that axis, whose two terms
    are those of Lambert's formula. The error is below a millimetre up to 200 km and below two
    parts in a million across a hemisphere.
    """
    beta1, beta2 = (
        f"atan({1 - FLATTENING}D * tan(radians({lat})))" for lat in (lat1, lat2)
    )
    haversine = (
        f"(pow(sin(({beta2} - {beta1}) / 2D), 2D)"
        f" + cos({beta1}) * cos({beta2}) * pow(sin(radians(({lon2}) - ({lon1})) / 2D), 2D))"
    )
    arc = f"(2D * asin(sqrt({haversine})))"
    sinc = f"(sin({arc}) / greatest({arc}, 1e-300D))"
    mean_square_slope = (
        f"((1D - {sinc}) * pow(sin({beta1}) + sin({beta2}), 2D) / greatest(1D - {haversine}, 1e-300D)"
        f" + (1D + {sinc}) * pow(sin({beta1}) - sin({beta2}), 2D) / greatest({haversine}, 1e-300D)) / 8D"
    )
    return expr(
        f"{EQUATORIAL_RADIUS_M}D * {arc} * sqrt(1D - {ECCENTRICITY_SQUARED}D * {mean_square_slope})"
    )
