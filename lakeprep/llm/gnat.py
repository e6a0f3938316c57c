"""A geometric near-neighbour access tree (GNAT; Brin, 1995) for inner product range queries.

Vectors are augmented with an extra coordinate so that they all lie on a sphere. A query's inner
product with a point then decreases with their distance, so a score range maps to an annulus around
the query.

Each node has several *split points*, and each point is assigned to the branch of the nearest one.
A split point stores its minimum and maximum distance to the points of every branch, including
sibling branches. Given a query's distance to one split point, the triangle inequality bounds its
distance to each branch. Branches that can't intersect the annulus are pruned, often before the
distance to their own split point is computed. The caller runs an exact search within the leaves.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from lakeprep.llm.vectors import (
    EPSILON,
    MAX_SCORE,
    pairwise_distances,
    sample_farthest_points,
    augment_vectors,
)


@dataclass(frozen=True)
class Node:
    """``least[s, b]`` and ``most[s, b]`` bound the distances from split point s to branch b.

    Each branch is either a node index or the bitwise complement ``~n`` of a leaf index.
    """

    splits: np.ndarray
    least: np.ndarray
    most: np.ndarray
    branches: list[int]


@dataclass(frozen=True)
class RangeQueries:
    """Query vectors, each with a lower and upper score bound.

    Callers may raise ``low`` during traversal to prune more branches. A bound at the score limit
    makes that side of the range unbounded.
    """

    vectors: np.ndarray
    low: np.ndarray
    high: np.ndarray


@dataclass(frozen=True)
class GnatTree:
    """A tree over augmented points on a sphere of the given ``radius``. Node 0 is the root."""

    radius: float
    nodes: list[Node]

    def lift(self, vectors: np.ndarray) -> np.ndarray:
        """Augment the vectors so that they lie on the tree's sphere."""
        return augment_vectors(vectors, self.radius)

    def descend(
        self, points: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Route augmented points down the tree, yielding (node, point indices, split distances)."""
        stack = [(0, np.arange(len(points)))]
        while stack:
            node_id, members = stack.pop()
            node = self.nodes[node_id]
            distances = pairwise_distances(points[members], node.splits)
            yield node_id, members, distances
            nearest = distances.argmin(axis=1)
            internal_branches = [i for i in np.unique(nearest) if node.branches[i] >= 0]
            stack += [
                (node.branches[i], members[nearest == i]) for i in internal_branches
            ]

    def leaves_of(self, points: np.ndarray) -> np.ndarray:
        """Return the leaf index of each augmented point."""
        leaves = np.zeros(len(points), np.int64)
        for node_id, members, distances in self.descend(points):
            leaves[members] = ~np.array(self.nodes[node_id].branches)[
                distances.argmin(axis=1)
            ]
        return leaves

    def walk(self, queries: RangeQueries) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each candidate leaf and the queries it may match, nearest branches first."""
        points = np.column_stack([np.zeros(len(queries.vectors)), queries.vectors])
        sq_norm_sums = np.square(points).sum(axis=1) + self.radius**2
        tolerances = EPSILON * (np.sqrt(sq_norm_sums) + 1)

        def score_to_distance(
            rows: np.ndarray, scores: np.ndarray, unbounded: float
        ) -> np.ndarray:
            distances = np.sqrt(np.maximum(sq_norm_sums[rows] - 2.0 * scores[rows], 0))
            return np.where(np.abs(scores[rows]) < MAX_SCORE, distances, unbounded)

        def intersects_annulus(
            rows: np.ndarray, lower: np.ndarray, upper: np.ndarray
        ) -> np.ndarray:
            inner_radius = score_to_distance(rows, queries.high, 0) - tolerances[rows]
            outer_radius = (
                score_to_distance(rows, queries.low, np.inf) + tolerances[rows]
            )
            return (lower <= outer_radius) & (upper >= inner_radius)

        all_rows = np.arange(len(points))
        stack = [(0, all_rows, np.zeros(len(points)), np.full(len(points), np.inf))]
        while stack:
            node_id, rows, lower, upper = stack.pop()
            rows = rows[intersects_annulus(rows, lower, upper)]
            if not len(rows):
                continue
            if node_id < 0:
                yield ~node_id, rows
                continue
            node = self.nodes[node_id]
            lower = np.zeros((len(node.splits), len(rows)))
            upper, is_active = np.full_like(lower, np.inf), np.ones(lower.shape, bool)
            for i, split in enumerate(node.splits):
                active = np.flatnonzero(is_active[i])
                dist = pairwise_distances(split[None], points[rows[active]])
                min_dist = node.least[i, :, None]
                max_dist = node.most[i, :, None]
                new_lower = np.maximum(
                    lower[:, active], np.maximum(dist - max_dist, min_dist - dist)
                )
                new_upper = np.minimum(upper[:, active], dist + max_dist)
                lower[:, active], upper[:, active] = new_lower, new_upper
                is_active[:, active] = intersects_annulus(
                    rows[active], new_lower, new_upper
                )
            for i in np.argsort(-lower.min(axis=1)):
                mask = is_active[i]
                stack.append(
                    (node.branches[i], rows[mask], lower[i, mask], upper[i, mask])
                )


def build(
    vectors: np.ndarray, degree: int, leaf_size: int, radius: float | None = None
) -> tuple[GnatTree, list[np.ndarray]]:
    """Build a tree over at least one vector and return it with the row indices of each leaf.

    A leaf exceeds ``leaf_size`` only if its points are indistinguishable. Pass ``radius`` if
    vectors with larger norms will later be routed through the tree.
    """
    tree = GnatTree(
        float(np.linalg.norm(vectors, axis=1).max()) if radius is None else radius, []
    )
    points = tree.lift(vectors)
    leaves = []
    groups = [np.arange(len(vectors))]
    for members in groups:
        subset = points[members]
        splits = sample_farthest_points(
            subset, min(degree, max(2, -(-2 * len(subset) // leaf_size)))
        )
        distances = pairwise_distances(subset, splits)
        nearest, branches = distances.argmin(axis=1), []
        for branch_members in (members[nearest == i] for i in range(len(splits))):
            is_leaf = len(branch_members) <= leaf_size or len(branch_members) == len(
                members
            )
            branches.append(~len(leaves) if is_leaf else len(groups))
            (leaves if is_leaf else groups).append(branch_members)
        tree.nodes.append(Node(splits, *compute_distance_ranges(distances), branches))
    return tree, leaves


def compute_distance_ranges(distances: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Compute ``least`` and ``most`` from split distances. Empty branches get an empty range."""
    degree = distances.shape[1]
    nearest = distances.argmin(axis=1)
    min_dist = np.full((degree, degree), np.inf)
    max_dist = np.full((degree, degree), -np.inf)
    for branch in np.unique(nearest):
        branch_dist = distances[nearest == branch]
        min_dist[:, branch], max_dist[:, branch] = branch_dist.min(
            axis=0
        ), branch_dist.max(axis=0)
    return min_dist, max_dist
