"""Infer the most likely progress of a trip along its line, for tracks too noisy for strict matching.

This is a left-to-right hidden Markov model: a bus is either at a stop or between it and the next, and never
moves backwards. A GPS fix supports nearby states, but any fix may also be an outlier, so one bad fix can't
reject a trip. Every distinct fix is a separate observation, even if others share its timestamp. Spark splits each
trip's track into blocks and joins them to each stop list of the line, Viterbi decoding runs on the executors,
and the highest-scoring list is selected. Decoding in blocks gives the same path as decoding the whole trip.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, expr, lit, size

from stopwise.functions.geodesy import METRES_PER_LAT_DEGREE, METRES_PER_LON_DEGREE
from stopwise.models.viterbi import best_paths, block_ends, block_matrix, chain_matrices
from stopwise.operators.joins import LookupTable, lookup_join
from stopwise.operators.lineage import materialize, materialize_with_metrics
from stopwise.operators.network import STOP_LIST_KEY, collect_stop_lists
from stopwise.operators.ordered import OrderedGroups, before, max_group_rows, row_number
from stopwise.operators.trips import TRIP_KEY, TRIP_ID_COLUMNS
from stopwise.session import ship_to_executors
from stopwise.sources.gps import PING_ORDER, filter_on_grid

# Emission parameters for [at a stop, between stops]: the standard deviation of positions, and the odds of an
# exact position match versus an outlier. Roads bend, so the deviation around a straight segment is large.
_SCATTER_M = np.array([35.0, 90.0])
_PEAK_ODDS = np.array([400.0, 60.0])
_SKIP_COST = 0.5
_MIN_SUPPORT = 1.0

_BLOCK_FIXES = 5000
_BLOCKS_PER_GROUP = 32
_MAX_GAINS_PER_BATCH = 100_000

_FIX = "struct(t_ms, lon, lat)"
_CANDIDATE_KEY = [*TRIP_KEY, "direction"]
_STAY_TYPE = pa.struct(
    {
        "state": pa.int32(),
        "first_ms": pa.int64(),
        "first_progress": pa.float64(),
        "last_ms": pa.int64(),
        "progress": pa.float64(),
        "fixes": pa.int64(),
    }
)
_PATH_TYPE = pa.struct({"score": pa.float64(), "stays": pa.list_(_STAY_TYPE)})
_PATH_DDL = """score double, stays array<struct<
    state: int, first_ms: bigint, first_progress: double, last_ms: bigint, progress: double, fixes: bigint>>"""


def infer_stop_sequence(points: DataFrame, stops: DataFrame) -> DataFrame:
    """Return the stops that each trip most likely passed, in order, with their departure times.

    ``seen`` is true if the time was observed at the stop and false if it was interpolated. ``support`` is the
    fraction of the trip's fixes that are consistent with the decoded path.
    """
    for module_name in (__name__, best_paths.__module__):
        ship_to_executors(module_name)
    block_size = min(_BLOCK_FIXES, max_group_rows(points))
    fixes = OrderedGroups.of(
        filter_on_grid(points).select(*TRIP_KEY, *PING_ORDER), TRIP_KEY, PING_ORDER
    )
    tracks, max_block_no = materialize_with_metrics(
        fixes.window(previous=before(_FIX))
        .where(f"previous IS DISTINCT FROM {_FIX}")
        .window(fix_no=row_number())
        .rows.groupBy(*TRIP_KEY, expr(f"(fix_no - 1) DIV {block_size} AS block_no"))
        .agg(expr(f"sort_array(collect_list({_FIX})) AS track")),
        "max(block_no)",
    )
    lists = LookupTable.of(collect_stop_lists(stops).drop("stop_count"))
    blocks = lookup_join(tracks, lists, ["line_no"])
    if max_block_no:
        multi_block_trips = tracks.where("block_no = 1").select(*TRIP_KEY)
        matrix = arrow_udf(_compute_block_matrices, "array<double>")(
            "track", "stops"
        ).alias("matrix")
        matrices = lookup_join(blocks, multi_block_trips, TRIP_KEY, "left_semi").select(
            *_CANDIDATE_KEY, "block_no", matrix
        )
        blocks = lookup_join(
            blocks,
            _resolve_block_endpoints(matrices, max_block_no),
            [*_CANDIDATE_KEY, "block_no"],
            "left",
        )
    else:
        blocks = blocks.withColumn("ends", lit(None).cast("array<int>"))
    path = arrow_udf(_decode_paths, _PATH_DDL)("track", "stops", "ends").alias("path")
    return _interpolate_stop_times(
        _select_best_stays(
            blocks.select(*_CANDIDATE_KEY, size("track").alias("track_fixes"), path)
        ),
        lists,
    )


def _resolve_block_endpoints(matrices: DataFrame, max_block_no: int) -> DataFrame:
    """Find the best path's boundary states (``ends``) per block, recursively treating groups of blocks as one block."""
    groups = materialize(
        matrices.groupBy(
            *_CANDIDATE_KEY, expr(f"block_no DIV {_BLOCKS_PER_GROUP} AS pack_no")
        )
        .agg(expr("sort_array(collect_list(struct(block_no, matrix))) AS members"))
        .withColumnRenamed("pack_no", "block_no")
    )
    if max_block_no < _BLOCKS_PER_GROUP:
        groups = groups.withColumn("ends", lit(None).cast("array<int>"))
    else:
        matrix = arrow_udf(_chain_group_matrices, "array<double>")(
            "members.matrix"
        ).alias("matrix")
        group_ends = _resolve_block_endpoints(
            groups.select(*_CANDIDATE_KEY, "block_no", matrix),
            max_block_no // _BLOCKS_PER_GROUP,
        )
        groups = groups.join(group_ends, [*_CANDIDATE_KEY, "block_no"])
    member_ends = arrow_udf(_resolve_member_endpoints, "array<array<int>>")(
        "members.matrix", "ends"
    ).alias("ends")
    return groups.select(*_CANDIDATE_KEY, "members.block_no", member_ends).selectExpr(
        *_CANDIDATE_KEY, "inline(arrays_zip(block_no, ends))"
    )


def _select_best_stays(paths: DataFrame) -> DataFrame:
    """Select each trip's best stop list and merge its block paths into one row per state with supporting fixes."""
    candidate_key_sql = ", ".join(_CANDIDATE_KEY)
    trip_key_sql = ", ".join(TRIP_KEY)
    return (
        paths.repartition(*TRIP_KEY)
        .selectExpr(
            "*",
            f"round(sum(path.score) OVER (PARTITION BY {candidate_key_sql}), 6) AS score",
            f"sum(track_fixes) OVER (PARTITION BY {candidate_key_sql}) AS all_fixes",
        )
        .selectExpr(
            "*",
            f"rank() OVER (PARTITION BY {trip_key_sql} ORDER BY score DESC, direction) AS rank",
        )
        .where("rank = 1")
        .selectExpr(*_CANDIDATE_KEY, "all_fixes", "inline(path.stays)")
        .groupBy(*_CANDIDATE_KEY, "all_fixes", "state")
        .agg(
            expr("min(struct(first_ms AS t_ms, first_progress AS progress)) AS first"),
            F.max("last_ms").alias("last_ms"),
            F.max("progress").alias("progress"),
            F.sum("fixes").alias("fixes"),
        )
    )


def _interpolate_stop_times(stays: DataFrame, lists: LookupTable) -> DataFrame:
    """Interpolate stop times linearly by progress between each state's last fix and the next state's first."""
    trip_partition = f"PARTITION BY {', '.join(TRIP_KEY)}"
    last_stop_sql = "coalesce(ceil(next.progress) - 1, floor(progress))"
    elapsed_ms_sql = (
        "rint((place - progress) / (next.progress - progress) * (next.t_ms - last_ms))"
    )
    passed_stops = (
        stays.selectExpr(
            "*",
            f"lead(first) OVER ({trip_partition} ORDER BY state) AS next",
            f"sum(fixes) OVER ({trip_partition}) / all_fixes AS support",
        )
        .where(f"ceil(progress) <= {last_stop_sql}")
        .selectExpr(
            "*",
            f"explode(sequence(int(ceil(progress)), int({last_stop_sql}))) AS place",
        )
        .selectExpr(
            "*", f"row_number() OVER ({trip_partition} ORDER BY place) AS hit_no"
        )
    )
    return lookup_join(passed_stops, lists, STOP_LIST_KEY).selectExpr(
        *TRIP_ID_COLUMNS,
        "hit_no",
        *STOP_LIST_KEY,
        "stops[place].stop_seq AS stop_seq",
        "stops[place].stop_name AS stop_name",
        f"last_ms + coalesce(bigint({elapsed_ms_sql}), 0) AS t_ms",
        "place = progress AS seen",
        "support",
    )


def _to_padded_array(lists: pa.ListArray, field: str) -> np.ndarray:
    """Extract a struct field into a 2D array with one row per list, padding shorter lists with their last value."""
    offsets = lists.offsets.to_numpy()
    indices = np.minimum(
        offsets[:-1, None] + np.arange(np.diff(offsets).max()), offsets[1:, None] - 1
    )
    return lists.values.field(field).to_numpy()[indices]


def _compute_emission_scores(
    tracks: pa.ListArray, lists: pa.ListArray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the emission scores and the fractional positions along each segment, indexed by [state, track, fix].

    All stop lists must have the same length.
    """
    metres_per_lon = METRES_PER_LON_DEGREE * np.cos(
        np.radians(_to_padded_array(lists, "lat")[:, :1])
    )
    # Represent positions as complex numbers in metres: east + north * i.
    fixes, stop_positions = (
        _to_padded_array(points, lon_field) * metres_per_lon
        + 1j * _to_padded_array(points, "lat") * METRES_PER_LAT_DEGREE
        for points, lon_field in ((tracks, "lon"), (lists, "lng"))
    )
    # Even states are stops; odd states are the segments between them.
    stop_positions = np.repeat(stop_positions.T, 2, axis=0)[..., None]
    starts = stop_positions[:-1]
    segments = np.diff(stop_positions, axis=0)
    state_type = np.arange(len(starts))[:, None, None] % 2
    offsets = fixes - starts
    fractions = np.clip(
        (offsets * segments.conj()).real / np.maximum(np.abs(segments) ** 2, 1e-9), 0, 1
    )
    z_scores = np.abs(offsets - fractions * segments) / _SCATTER_M[state_type]
    return np.log1p(_PEAK_ODDS[state_type] * np.exp(-0.5 * z_scores**2)), fractions


def _decode_path_batch(
    tracks: pa.ListArray, lists: pa.ListArray, ends: pa.ListArray
) -> pa.Array:
    """Decode each block's part of the best path, returning its score and a per-state summary of supporting fixes."""
    emissions, fractions = _compute_emission_scores(tracks, lists)
    lengths = tracks.value_lengths().to_numpy()
    scores, paths = best_paths(emissions, lengths, _SKIP_COST, ends.to_pylist())
    is_inlier = np.take_along_axis(emissions, paths[None], axis=0)[0] >= _MIN_SUPPORT
    track, step = np.nonzero(is_inlier & (np.arange(paths.shape[1]) < lengths[:, None]))
    state = paths[track, step]
    times = _to_padded_array(tracks, "t_ms")[track, step]
    # Progress is measured in stops: an integer at a stop, and strictly between two integers on a segment.
    progress = state // 2 + state % 2 * np.clip(
        fractions[state, track, step], 0.01, 0.99
    )
    _, first, counts = np.unique(
        track * len(emissions) + state, return_index=True, return_counts=True
    )
    max_progress = np.maximum.reduceat(progress, first)
    columns = (
        state[first].astype(np.int32),
        times[first],
        progress[first],
        times[first + counts - 1],
        max_progress,
        counts,
    )
    offsets = np.searchsorted(track[first], np.arange(len(tracks) + 1))
    stays = pa.ListArray.from_arrays(
        offsets, pa.StructArray.from_arrays(columns, fields=list(_STAY_TYPE))
    )
    return pa.StructArray.from_arrays([scores, stays], fields=list(_PATH_TYPE))


def _batch_by_size(
    stop_counts: np.ndarray, fix_counts: np.ndarray
) -> Iterator[list[int]]:
    """Yield size-limited batches of block indices with equal stop counts and similar fix counts."""
    batch: list[int] = []
    for i in np.lexsort((fix_counts, stop_counts)).tolist():
        num_emissions = 2 * int(stop_counts[i]) * int(fix_counts[i]) * (len(batch) + 1)
        if batch and (
            stop_counts[i] != stop_counts[batch[0]]
            or num_emissions > _MAX_GAINS_PER_BATCH
        ):
            yield batch
            batch = []
        batch.append(i)
    yield batch


def _decode_paths(tracks: pa.Array, lists: pa.Array, ends: pa.Array) -> pa.Array:
    """Decode the path of each block, batching blocks of similar size to amortise NumPy call overhead."""
    if not len(tracks):
        return pa.array([], _PATH_TYPE)
    batches = list(
        _batch_by_size(
            lists.value_lengths().to_numpy(), tracks.value_lengths().to_numpy()
        )
    )
    paths = [
        _decode_path_batch(tracks.take(batch), lists.take(batch), ends.take(batch))
        for batch in batches
    ]
    return pa.concat_arrays(paths).take(np.argsort(np.concatenate(batches)))


def _compute_block_matrices(tracks: pa.Array, lists: pa.Array) -> pa.Array:
    blocks = (
        _compute_emission_scores(tracks.slice(i, 1), lists.slice(i, 1))
        for i in range(len(tracks))
    )
    matrices = [
        block_matrix(emissions[:, 0], _SKIP_COST).ravel() for emissions, _ in blocks
    ]
    return pa.array(matrices, pa.list_(pa.float64()))


def _to_square_matrices(pack: pa.ListScalar) -> np.ndarray:
    num_states = round(len(pack[0]) ** 0.5)
    return pack.values.flatten().to_numpy().reshape(-1, num_states, num_states)


def _chain_group_matrices(packs: pa.Array) -> pa.Array:
    return pa.array(
        [chain_matrices(_to_square_matrices(pack)).ravel() for pack in packs],
        pa.list_(pa.float64()),
    )


def _resolve_member_endpoints(packs: pa.Array, ends: pa.Array) -> pa.Array:
    return pa.array(
        list(map(block_ends, map(_to_square_matrices, packs), ends.to_pylist())),
        pa.list_(pa.list_(pa.int32())),
    )
