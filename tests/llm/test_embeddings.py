"""Tests for cover trees and embedding clustering, using an all-pairs comparison as the reference."""

import numpy as np
import pyarrow.parquet as pq
import pytest

from stopwise.llm.cover_tree import (
    MARGIN,
    CoverTree,
    find_close_node_pairs,
    cosine_to_distance,
)
from stopwise.llm.embeddings import cluster_embeddings
from stopwise.llm.queries import embedding_duplicates
from tests.llm.bruteforce import compute_degrees_and_components
from tests.llm.corpus import collect_by_id

SCHEMA = "vec_id long, embedding array<double>, label int"


def generate_clustered_vectors(seed, count, dimensions):
    """Generate unit vectors in clusters of varying spread, from near-identical to almost unrelated."""
    rng = np.random.default_rng(seed)
    cluster_ids = rng.integers(0, 8, count)
    spread = np.array([1e-12, 0.02, 0.15, 0.25, 0.28, 0.33, 0.5, 3])[cluster_ids, None]
    points = rng.normal(size=(8, dimensions))[cluster_ids] + spread * rng.normal(
        size=(count, dimensions)
    )
    return points / np.linalg.norm(points, axis=1, keepdims=True)


def expected_rows(rows, min_cosine):
    groups, edges = {}, []
    for vec_id, vector, label in rows:
        vector = np.array(vector or [0], np.float64)
        if label is not None and vector.any() and np.isfinite(vector).all():
            groups.setdefault((label, len(vector)), {})[vec_id] = (
                vector / np.linalg.norm(vector)
            )
    for group in groups.values():
        ids, points = list(group), np.array(list(group.values()))
        edges += [
            (ids[a], ids[b])
            for a, b in zip(*np.nonzero(points @ points.T >= min_cosine))
            if a < b
        ]
    degrees, roots = compute_degrees_and_components([row[0] for row in rows], edges)
    return {
        vec_id: (vec_id, degrees[vec_id], root, root == vec_id)
        for vec_id, root in roots.items()
    }


def test_cover_tree_satisfies_covering_and_separation_invariants():
    tree, _ = CoverTree.build(generate_clustered_vectors(0, 800, 5))
    for node in np.flatnonzero(tree.radius >= MARGIN):
        children = tree.children(np.array([node]))
        assert (
            tree.covered(children).tolist() == tree.covered(np.array([node])).tolist()
        )
        scale = 2 ** np.floor(np.log2(0.99 * tree.radius[node]))
        centres = tree.points[tree.first[children]]
        assert tree.radius[children].max() <= scale + MARGIN
        assert (
            cosine_to_distance(centres @ centres.T)[
                np.triu_indices(len(centres), 1)
            ].min()
            >= scale - MARGIN
        )


@pytest.mark.parametrize("dimensions", [1, 2, 3, 64])
@pytest.mark.parametrize("least_cosine", [-0.5, 0.5, 0.93, 0.9999])
def test_traversal_yields_each_close_pair_exactly_once(dimensions, least_cosine):
    points = generate_clustered_vectors(dimensions, 500, dimensions)
    (left, _), (right, _) = CoverTree.build(points[:200]), CoverTree.build(points[200:])
    pair_counts = np.zeros((200, 300), int)
    for l_nodes, r_nodes in find_close_node_pairs(left, right, least_cosine):
        for a, m, b, n in zip(
            left.first[l_nodes],
            left.count[l_nodes],
            right.first[r_nodes],
            right.count[r_nodes],
        ):
            pair_counts[a : a + m, b : b + n] += 1
    assert np.array_equal(pair_counts, left.points @ right.points.T >= least_cosine)


def test_tight_cluster_yields_single_node_pair():
    points = np.ones(16) + 0.01 * np.random.default_rng(0).normal(size=(1000, 16))
    tree, _ = CoverTree.build(points / np.linalg.norm(points, axis=1, keepdims=True))
    assert (
        sum(len(l_nodes) for l_nodes, _ in find_close_node_pairs(tree, tree, 0.93)) == 1
    )


def test_clusters_match_brute_force_with_multiple_trees_and_invalid_vectors(
    spark, no_broadcasts
):
    points = generate_clustered_vectors(1, 900, 16).tolist()
    rows = [(3 * i, point, i % 5 // 2) for i, point in enumerate(points)]
    rows += [(3 * i + 1, points[0], 0) for i in range(400)]
    invalid = [
        None,
        [],
        [0.0] * 16,
        [float("nan")] * 16,
        [float("inf"), *points[0][1:]],
        [None, *points[0][1:]],
    ]
    rows += [(-1 - i, vector, 0) for i, vector in enumerate(invalid * 2)]
    rows += [
        (-20, points[0], None),
        (-21, points[0], None),
        (-22, [7 * x for x in points[1]], 0),
    ]
    rows += [(-23, points[0][:15], 0), (-24, [1.0, 2.0], 0), (-25, [1.0, 2.1], 0)]
    df = spark.createDataFrame(rows, SCHEMA).selectExpr(
        "*", "1 AS id", "2 AS kept", "3 AS vector"
    )
    assert collect_by_id(cluster_embeddings(df, tree_vectors=50)) == expected_rows(
        rows, 0.93
    )


def test_ungrouped_clustering_handles_null_ids_duplicate_ids_and_extreme_norms(spark):
    rows = [
        (None, [1.0, 0.0], 1),
        *[(4, [1e300, 0.0], 1)] * 2,
        (6, [1e-300, 0.0], None),
        (7, [0.0, 1.0], 1),
    ]
    clusters_df = cluster_embeddings(
        spark.createDataFrame(rows, SCHEMA), group_column=None
    )
    assert sorted(clusters_df.collect()) == [
        (4, 1, 4, True),
        (6, 1, 4, False),
        (7, 0, 7, True),
    ]


@pytest.mark.parametrize("folder", ["sample_dir", "empty_dir"])
def test_embedding_duplicates_query_matches_brute_force(spark, request, folder):
    folder = request.getfixturevalue(folder)
    rows = list(
        zip(*pq.read_table(f"{folder}/embeddings.parquet").to_pydict().values())
    )
    assert collect_by_id(embedding_duplicates(spark, folder)) == expected_rows(
        rows, 0.93
    )
