"""Douglas-Peucker simplification of trip paths.

A span is the section of a path between two retained points. Spans that fit in one task are simplified
locally with NumPy. Oversized spans, such as the trips of a tracker id shared by many buses, are split
in Spark at their farthest point until they fit.
"""

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    collect_list,
    count,
    expr,
    inline_outer,
    sort_array,
    struct,
)

from stopwise.functions.plane import segment_distance
from stopwise.operators.joins import LookupTable, lookup_join
from stopwise.operators.lineage import materialize_with_count
from stopwise.operators.ordered import max_group_rows
from stopwise.operators.snapping import TIE_TOLERANCE_DEGREES
from stopwise.operators.trips import TRIP_ID_COLUMNS
from stopwise.session import ship_to_executors

_SPAN_KEY = [*TRIP_ID_COLUMNS, "span_no"]
_POINT_COLUMNS = ["point_no", "lon", "lat", "t_ms"]


def douglas_peucker_mask(
    x: np.ndarray,
    y: np.ndarray,
    offsets: np.ndarray,
    tolerance: float,
    tie_tolerance: float,
) -> np.ndarray:
    """Return a mask of the points to keep in concatenated paths. Each iteration splits all pending spans at once."""
    keep_mask = np.zeros(len(x), dtype=bool)
    first, last = offsets[:-1], offsets[1:] - 1
    keep_mask[first] = keep_mask[last] = True
    while (has_interior := last - first > 1).any():
        first = first[has_interior]
        last = last[has_interior]
        sizes = last - first - 1
        starts = np.cumsum(sizes) - sizes
        span_ids = np.repeat(np.arange(len(sizes)), sizes)
        a, b = first[span_ids], last[span_ids]
        interior_idx = a + 1 + np.arange(len(span_ids)) - starts[span_ids]
        dx = x[b] - x[a]
        dy = y[b] - y[a]
        px = x[interior_idx] - x[a]
        py = y[interior_idx] - y[a]
        fraction = np.clip(
            (px * dx + py * dy) / np.maximum(dx * dx + dy * dy, 1e-300), 0, 1
        )
        distances = np.hypot(px - fraction * dx, py - fraction * dy)
        is_farthest = (
            distances
            >= np.maximum.reduceat(distances, starts)[span_ids] - tie_tolerance
        )
        farthest_idx = np.minimum.reduceat(
            np.where(is_farthest, np.arange(len(span_ids)), len(span_ids)), starts
        )
        needs_split = distances[farthest_idx] > tolerance
        split_idx = interior_idx[farthest_idx[needs_split]]
        keep_mask[split_idx] = True
        first = np.concatenate([first[needs_split], split_idx])
        last = np.concatenate([split_idx, last[needs_split]])
    return keep_mask


def simplify_paths(points: DataFrame, tolerance_degrees: float = 0.00025) -> DataFrame:
    """Simplify each trip's path, treating degrees as planar coordinates.

    Every dropped point lies within the tolerance of the segment between its retained neighbours.
    """
    limit = max_group_rows(points)
    spans, point_count = materialize_with_count(
        _deduplicate_points(points).selectExpr(
            *TRIP_ID_COLUMNS, "0 AS span_no", *_POINT_COLUMNS
        )
    )
    small_span_dfs = []
    while point_count > limit:
        oversized_chords, oversized_count = materialize_with_count(
            _compute_chords(spans).where(f"size > {limit}").drop("size")
        )
        if not oversized_count:
            break
        chord_lookup = LookupTable.of(oversized_chords)
        small_span_dfs.append(lookup_join(spans, chord_lookup, _SPAN_KEY, "left_anti"))
        spans, point_count = materialize_with_count(
            _split(lookup_join(spans, chord_lookup, _SPAN_KEY), tolerance_degrees)
        )
    simplified_df = _simplify_spans_locally(
        reduce(DataFrame.unionByName, small_span_dfs, spans), tolerance_degrees
    )
    # Deduplicate the split points, each of which ends one span and starts the next.
    return simplified_df.distinct() if small_span_dfs else simplified_df


def _deduplicate_points(points: DataFrame) -> DataFrame:
    """Keep the first occurrence of each ping.

    This is safe because duplicates are consecutive, ties resolve to the first, and no trip ends on a duplicate.
    """
    return points.groupBy(*TRIP_ID_COLUMNS, "t_ms", "lon", "lat").agg(
        F.min("point_no").alias("point_no")
    )


def _compute_chords(spans: DataFrame) -> DataFrame:
    return spans.groupBy(*_SPAN_KEY).agg(
        count("*").alias("size"),
        F.min("point_no").alias("first_no"),
        F.max("point_no").alias("last_no"),
        *(expr(f"min_by({axis}, point_no) AS first_{axis}") for axis in ("lon", "lat")),
        *(expr(f"max_by({axis}, point_no) AS last_{axis}") for axis in ("lon", "lat")),
    )


def _split(spans_with_chords: DataFrame, tolerance: float) -> DataFrame:
    """Split each span at its farthest point, or keep only its endpoints if that point is within the tolerance."""
    distance_sql = segment_distance(
        "lon",
        "lat",
        "first_lon",
        "first_lat",
        "(last_lon - first_lon)",
        "(last_lat - first_lat)",
    )
    with_distance = spans_with_chords.selectExpr(
        *_SPAN_KEY,
        *_POINT_COLUMNS,
        f"IF(point_no IN (first_no, last_no), NULL, {distance_sql}) AS away",
    )
    max_distances = with_distance.groupBy(*_SPAN_KEY).agg(
        F.max("away").alias("farthest")
    )
    split_points = (
        lookup_join(with_distance, max_distances, _SPAN_KEY)
        .where(f"away >= farthest - {TIE_TOLERANCE_DEGREES}D")
        .groupBy(*_SPAN_KEY)
        .agg(
            expr(
                f"IF(min_by(away, point_no) > {tolerance}D, min(point_no), NULL) AS cut_no"
            )
        )
    )
    span_numbers_sql = """CASE
        WHEN cut_no IS NULL OR point_no < cut_no THEN array(span_no)
        WHEN point_no = cut_no THEN array(span_no, cut_no)
        ELSE array(cut_no) END"""
    return (
        lookup_join(with_distance, split_points, _SPAN_KEY)
        .where("cut_no IS NOT NULL OR away IS NULL")
        .selectExpr(
            *TRIP_ID_COLUMNS, f"explode({span_numbers_sql}) AS span_no", *_POINT_COLUMNS
        )
    )


def _simplify_spans_locally(spans: DataFrame, tolerance: float) -> DataFrame:
    ship_to_executors(__name__)

    @arrow_udf("array<struct<point_no: int, lon: double, lat: double, t_ms: bigint>>")
    def simplify_batch(paths: pa.Array) -> pa.Array:
        points = paths.flatten()
        offsets = paths.offsets.to_numpy() - paths.offsets[0].as_py()
        lon = points.field("lon").to_numpy()
        lat = points.field("lat").to_numpy()
        keep_mask = douglas_peucker_mask(
            lon, lat, offsets, tolerance, TIE_TOLERANCE_DEGREES
        )
        prefix_counts = np.concatenate([[0], np.cumsum(keep_mask)]).astype(np.int32)
        return pa.ListArray.from_arrays(
            prefix_counts[offsets], points.filter(keep_mask)
        )

    paths = spans.groupBy(*_SPAN_KEY).agg(
        sort_array(collect_list(struct(*_POINT_COLUMNS))).alias("path")
    )
    # Paths are never empty. With plain inline(), Spark would evaluate the UDF a second time just to check that.
    return paths.select(*TRIP_ID_COLUMNS, inline_outer(simplify_batch("path")))
