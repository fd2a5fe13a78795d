"""Exact near-duplicate clustering of embeddings using dual-tree traversal of cover trees.

Identical vectors are deduplicated first. The remaining vectors in each group are sorted by a locality-sensitive hash
and split into cover trees of bounded size. Spark prunes tree pairs using their root radii, and each remaining pair is
traversed by one task. The task emits a link count and a local root per vector, so the pairs in a dense cluster are
never enumerated.

Pruning effectiveness depends on the data. Uniformly distributed high-dimensional vectors are roughly equidistant, so
no exact index can prune them. In that case the cost is quadratic in the group size, although the work runs as matrix
multiplications.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit, struct

from stopwise.llm.batches import (
    MEGABYTE,
    column,
    flatten_lists,
    list_array,
    map_column,
    lengths_to_offsets,
    run_starts,
    slice_batches,
)
from stopwise.llm.cover_tree import (
    MARGIN,
    CoverTree,
    find_close_node_pairs,
    cosine_to_distance,
)
from stopwise.llm.linkage import (
    LINK_SUMMARY_SCHEMA,
    assign_components,
    mark_exact_duplicates,
    deduplicate_by_id,
    summarise_tile_links,
)
from stopwise.operators.lineage import materialize, materialize_with_count

_TREE_SCHEMA = (
    "grp binary, tree long, centre array<double>, reach double, ids array<long>, copies array<long>,"
    " points array<double>, first array<long>, count array<long>, radius array<double>,"
    " first_child array<long>, child_count array<long>"
)
_TREE_FIELDS = ("ids", "copies", *CoverTree._fields)
_LOCALITY_BITS = 24
_ROOT_SALTS = 16
_TREE_PAIRS_PER_TASK = 16


def cluster_embeddings(
    embeddings: DataFrame,
    least_cosine: float = 0.93,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    group_column: str | None = "label",
    tree_vectors: int = 2048,
) -> DataFrame:
    """Cluster each group's vectors by linking pairs with a double-precision cosine of at least ``least_cosine``.

    Returns one row per id: the id, ``n_links`` (the number of other vectors directly linked to it), ``component_id``
    (the minimum id in its connected component) and ``kept`` (whether the id equals ``component_id``).
    Without a ``group_column``, all vectors form one group. A vector has no links if its group is null, if it is null,
    empty or zero, or if it contains a null or non-finite element. Vectors of different dimensions are never linked.
    Rows with a null id are dropped, and duplicate ids are resolved by keeping the vector that sorts first. Other
    columns are ignored, and empty input returns no rows.

    ``tree_vectors`` limits the size of the two trees a task holds at a time. It does not affect the result.
    """
    if not -1 <= least_cosine <= 1:
        raise ValueError("least_cosine must be between -1 and 1")
    vectors = embeddings.select(
        column(id_column).cast("long").alias("id"),
        column(vector_column).cast("array<double>").alias("vector"),
        (column(group_column) if group_column else lit(""))
        .cast("string")
        .alias("label"),
    )
    vectors = deduplicate_by_id(vectors, "id", struct("vector", "label"))
    members = mark_exact_duplicates(
        map_column(
            vectors,
            struct("vector", "label"),
            _compute_vector_keys,
            "grp binary, digest binary, locality long",
            ["id"],
        )
    )
    unique_vectors = vectors.select("id", "vector").join(
        members.where("id = original AND grp IS NOT NULL"), "id"
    )
    trees = materialize(
        unique_vectors.repartitionByRange("grp", "locality", "id")
        .sortWithinPartitions("grp", "locality", "id")
        .select("grp", "id", "copies", "vector")
        .mapInArrow(
            lambda batches: map(
                _build_tree_row, _rebatch_by_group(batches, tree_vectors)
            ),
            _TREE_SCHEMA,
        )
    )

    def compare_tree_pairs(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for left, right in zip(batch["left"], batch["right"]):
                yield from _compare_trees(left, right, least_cosine).to_batches()

    link_summaries = _find_candidate_tree_pairs(
        trees, float(cosine_to_distance(least_cosine))
    ).mapInArrow(compare_tree_pairs, LINK_SUMMARY_SCHEMA)
    return assign_components(members, link_summaries).select(
        col("id").alias(id_column),
        "n_links",
        "component_id",
        expr("id = component_id AS kept"),
    )


def _normalise(vectors: np.ndarray) -> np.ndarray:
    """L2-normalise the vectors, rescaling them first to avoid overflow or underflow when squaring."""
    vectors = vectors / np.abs(vectors).max(axis=-1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def _compute_vector_keys(rows: pa.StructArray) -> list[tuple]:
    """Compute a group key (label and dimension), a digest and a random-hyperplane hash for each valid vector."""
    vectors, labels = rows.flatten()
    values, offsets = flatten_lists(vectors)
    dimensions = set(np.diff(offsets).tolist())
    hyperplanes = {
        dim: np.random.default_rng(0).normal(size=(_LOCALITY_BITS, dim))
        for dim in dimensions
    }
    bit_values = 1 << np.arange(_LOCALITY_BITS)
    keys = []
    for vector, label in zip(np.split(values, offsets[1:-1]), labels.to_pylist()):
        if label is None or not vector.any() or not np.isfinite(vector).all():
            keys.append((None, None, None))
            continue
        group_key = xxhash.xxh3_128_digest(f"{len(vector)} {label}".encode())
        sign_bits = hyperplanes[len(vector)] @ (vector / np.abs(vector).max()) > 0
        keys.append(
            (
                group_key,
                xxhash.xxh3_128_digest(group_key + vector.tobytes()),
                int(bit_values @ sign_bits),
            )
        )
    return list(zip(*keys))


def _rebatch_by_group(
    batches: Iterator[pa.RecordBatch], max_rows: int
) -> Iterator[pa.RecordBatch]:
    """Rebatch sorted rows into single-group blocks of at most ``max_rows`` rows."""
    remainder = []
    for batch in slice_batches(batches, 8 * MEGABYTE):
        batch = pa.concat_batches([*remainder, batch])
        starts = run_starts(
            batch["grp"].dictionary_encode().indices.to_numpy()
        ).tolist()
        offsets = [
            i
            for start, end in zip(starts, [*starts[1:], batch.num_rows])
            for i in range(start, end, max_rows)
        ]
        yield from (batch[start:end] for start, end in zip(offsets, offsets[1:]))
        remainder = [batch[offsets[-1] :]]
    yield from remainder


def _build_tree_row(block: pa.RecordBatch) -> pa.RecordBatch:
    """Build a block's cover tree and serialise it as one row, keyed by the id of the root's centre."""
    tree, order = CoverTree.build(
        _normalise(flatten_lists(block["vector"])[0].reshape(block.num_rows, -1))
    )
    ids = block["id"].to_numpy()[order]
    copies = block["copies"].to_numpy()[order]

    def to_list_array(values: np.ndarray) -> pa.Array:
        return list_array(values.ravel(), np.array([0, values.size]))

    root = {
        "grp": block["grp"][:1],
        "tree": ids[:1],
        "centre": to_list_array(tree.points[0]),
        "reach": tree.radius[:1],
    }
    return pa.record_batch(
        root | dict(zip(_TREE_FIELDS, map(to_list_array, (ids, copies, *tree))))
    )


def _find_candidate_tree_pairs(trees: DataFrame, max_distance: float) -> DataFrame:
    """Return each group's (``left``, ``right``) tree pairs whose root balls are within ``max_distance``.

    Self-pairs are included. The self-join uses only the roots, and is salted to spread a large group across tasks.
    """
    left_roots = trees.selectExpr(
        "grp",
        f"int(pmod(xxhash64(tree), {_ROOT_SALTS})) AS salt",
        "struct(tree, centre, reach) AS one",
    )
    right_roots = trees.selectExpr(
        "grp",
        f"explode(sequence(0, {_ROOT_SALTS - 1})) AS salt",
        "struct(tree, centre, reach) AS other",
    )
    distance = expr(
        "sqrt(aggregate(zip_with(one.centre, other.centre, (a, b) -> a - b), 0D, (sum, d) -> sum + d * d))"
    )
    pairs, pair_count = materialize_with_count(
        left_roots.join(right_roots, ["grp", "salt"])
        .where(
            expr("one.tree <= other.tree")
            & (distance <= expr("one.reach + other.reach") + max_distance + MARGIN)
        )
        .selectExpr("one.tree AS one", "other.tree AS other")
    )
    tree_struct = struct(*_TREE_FIELDS)
    # Repartition explicitly: AQE would size partitions by the join input, which is much smaller than the output.
    num_partitions = pair_count // _TREE_PAIRS_PER_TASK + 1
    return (
        pairs.repartition(num_partitions, "one")
        .join(
            trees.select(col("tree").alias("one"), tree_struct.alias("left")).hint(
                "merge"
            ),
            "one",
        )
        .repartition(num_partitions, "other")
        .join(
            trees.select(col("tree").alias("other"), tree_struct.alias("right")).hint(
                "merge"
            ),
            "other",
        )
        .select("left", "right")
    )


def _read_tree(row: pa.StructScalar) -> tuple[np.ndarray, np.ndarray, CoverTree]:
    ids, copies, points, *node_arrays = (
        row[name].values.to_numpy() for name in _TREE_FIELDS
    )
    return ids, copies, CoverTree(points.reshape(len(ids), -1), *node_arrays)


def _compare_trees(
    left_row: pa.StructScalar, right_row: pa.StructScalar, least_cosine: float
) -> pa.Table:
    """Traverse two trees and aggregate their close node pairs into per-point link summaries."""
    (left_ids, left_copies, left), (right_ids, right_copies, right) = _read_tree(
        left_row
    ), _read_tree(right_row)
    left_nodes, right_nodes = map(
        np.concatenate, zip(*find_close_node_pairs(left, right, least_cosine))
    )
    left_link_counts, left_edges = _propagate_links(
        left, left_nodes, right, right_nodes, right_copies
    )
    if left_ids[0] == right_ids[0]:
        # Comparing a tree with itself visits each pair in both directions and includes self-matches.
        self_matches = left.covered(left_nodes[left_nodes == right_nodes])
        left_link_counts[self_matches] -= left_copies[self_matches]
        return summarise_tile_links(
            left_ids,
            left_link_counts,
            *np.hstack([left_edges, [left.first[left_nodes], left.first[right_nodes]]]),
        )
    right_link_counts, right_edges = _propagate_links(
        right, right_nodes, left, left_nodes, left_copies
    )
    offset = len(left_ids)
    edges = np.hstack(
        [
            left_edges,
            right_edges + offset,
            [left.first[left_nodes], right.first[right_nodes] + offset],
        ]
    )
    return summarise_tile_links(
        np.append(left_ids, right_ids),
        np.append(left_link_counts, right_link_counts),
        *edges,
    )


def _propagate_links(
    tree: CoverTree,
    nodes: np.ndarray,
    other_tree: CoverTree,
    other_nodes: np.ndarray,
    other_copies: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Expand matched node pairs into per-point link counts and edges from each point to its nodes' centres."""
    row_offsets = lengths_to_offsets(other_copies)
    starts = other_tree.first[other_nodes]
    node_link_counts = np.zeros(len(tree.first), np.int64)
    np.add.at(
        node_link_counts,
        nodes,
        row_offsets[starts + other_tree.count[other_nodes]] - row_offsets[starts],
    )
    nodes = np.flatnonzero(node_link_counts)
    point_indices = tree.covered(nodes)
    link_counts = np.zeros(len(tree.points), np.int64)
    np.add.at(
        link_counts,
        point_indices,
        np.repeat(node_link_counts[nodes], tree.count[nodes]),
    )
    return link_counts, np.array(
        [point_indices, np.repeat(tree.first[nodes], tree.count[nodes])]
    )
