"""Cover trees over unit vectors, with a dual-tree traversal that finds all close pairs between two trees.

Each node is centred on one of its points. Its children cover those points with balls of half the radius, and the first
child shares its parent's centre. See Beygelzimer et al., "Cover Trees for Nearest Neighbor" (2006), and Curtin et al.,
"Tree-Independent Dual-Tree Algorithms" (2013).
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from stopwise.llm.batches import lengths_to_offsets, concat_ranges

# Cosine-derived distances are accurate to about 1e-7. Within this margin, compare point cosines rather than bounds.
MARGIN = 1e-6


def cosine_to_distance(cosines: np.ndarray | float) -> np.ndarray:
    """Convert cosine similarity to the Euclidean distance between unit vectors."""
    return np.sqrt(np.maximum(2 - 2 * cosines, 0))


class CoverTree(NamedTuple):
    """A cover tree stored as parallel arrays.

    Node ``i`` covers the ``count[i]`` points starting at ``first[i]``, all within ``radius[i]`` of the first point.
    Node 0 is the root, and a node's children are numbered consecutively. A leaf has itself as its only child.
    """

    points: np.ndarray
    first: np.ndarray
    count: np.ndarray
    radius: np.ndarray
    first_child: np.ndarray
    child_count: np.ndarray

    @classmethod
    def build(cls, points: np.ndarray) -> tuple[CoverTree, np.ndarray]:
        """Build a tree from one or more points, and return it with the original index of each reordered point."""
        order = np.arange(len(points))
        nodes, node_metadata = [(0, len(points))], []
        # Appending to the list during iteration numbers the nodes in breadth-first order.
        for node, (first, count) in enumerate(nodes):
            if count == 1:
                node_metadata.append((0.0, node, 1))
                continue
            point_indices = order[first : first + count]
            radius, balls = _greedy_cover(points[point_indices])
            point_indices[:] = point_indices[np.concatenate(balls)]
            sizes = [len(ball) for ball in balls]
            node_metadata.append((radius, len(nodes), len(balls)))
            nodes += zip((first + lengths_to_offsets(sizes)).tolist(), sizes)
        return (
            cls(
                points[order],
                *map(np.array, zip(*nodes)),
                *map(np.array, zip(*node_metadata)),
            ),
            order,
        )

    def children(self, nodes: np.ndarray) -> np.ndarray:
        """Return the concatenated child indices of the given nodes."""
        return concat_ranges(self.first_child[nodes], self.child_count[nodes])

    def covered(self, nodes: np.ndarray) -> np.ndarray:
        """Return the concatenated indices of the points covered by the given nodes."""
        return concat_ranges(self.first[nodes], self.count[nodes])


def _greedy_cover(points: np.ndarray) -> tuple[float, list[np.ndarray]]:
    """Return the radius around the first point and a greedy cover by balls of the next lower power-of-two radius.

    Each ball lists its centre first, and that centre lies outside all earlier balls. If the radius is below ``MARGIN``,
    each point gets its own ball.
    """
    radius = float(cosine_to_distance((points @ points[0]).min()))
    if radius < MARGIN:
        return radius, list(np.arange(len(points))[:, None])
    # The 0.99 factor stops a single ball from covering every point when the radius is a power of two up to rounding.
    min_cosine = 1 - 4.0 ** np.floor(np.log2(0.99 * radius)) / 2
    uncovered, balls = np.ones(len(points), bool), []
    for centre in range(len(points)):
        if uncovered[centre]:
            in_ball = uncovered[centre:] & (
                points[centre:] @ points[centre] >= min_cosine
            )
            in_ball[0] = True
            balls.append(centre + np.flatnonzero(in_ball))
            uncovered[balls[-1]] = False
    return radius, balls


def find_close_node_pairs(
    left: CoverTree, right: CoverTree, min_cosine: float
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of (left, right) node pairs whose point pairs all have a cosine of at least ``min_cosine``.

    Each matching point pair is covered by exactly one node pair. Based on centre distance and radii, a node pair is
    pruned if none of its points can match and accepted if all of them must. Otherwise both nodes are expanded.
    """
    max_distance = cosine_to_distance(min_cosine)
    root = np.zeros(1, np.int64)
    stack = [(root, root)]
    while stack:
        left_nodes, right_nodes = stack.pop()
        cosines = (
            left.points[left.first[left_nodes]]
            @ right.points[right.first[right_nodes]].T
        )
        # Prefilter using the largest right radius, which prunes most pairs with a single comparison.
        distance_bounds = (
            max_distance
            + MARGIN
            + left.radius[left_nodes]
            + right.radius[right_nodes].max()
        )
        rows, columns = np.nonzero(cosines >= (1 - distance_bounds**2 / 2)[:, None])
        left_nodes = left_nodes[rows]
        right_nodes = right_nodes[columns]
        cosines = cosines[rows, columns]

        excess = cosine_to_distance(cosines) - max_distance
        radii = left.radius[left_nodes] + right.radius[right_nodes] + MARGIN
        is_leaf_pair = (left.count[left_nodes] == 1) & (right.count[right_nodes] == 1)
        is_close = np.where(is_leaf_pair, cosines >= min_cosine, excess < -radii)
        yield left_nodes[is_close], right_nodes[is_close]

        should_expand = ~is_leaf_pair & ~is_close & (excess <= radii)
        left_parents, starts = np.unique(left_nodes[should_expand], return_index=True)
        for left_parent, right_parents in zip(
            left_parents[:, None], np.split(right_nodes[should_expand], starts[1:])
        ):
            stack.append((left.children(left_parent), right.children(right_parents)))
