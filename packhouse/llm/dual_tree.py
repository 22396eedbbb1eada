"""Exact nearest-neighbour search for a block of integer points using dual k-d tree traversal.

The query tree holds the points and the reference tree holds the entries, following Curtin, "A Dual-Tree Algorithm for
Fast k-means Clustering With Large k" (2017). The traversal is vectorised over all node pairs at each depth. Distances
are integers, so bounds need no tolerance and all tasks break ties identically.
"""

from dataclasses import dataclass
from typing import Self

import numpy as np

LEAF_POINTS = 8


@dataclass(frozen=True)
class Level:
    """The nodes at one tree depth. Node ``i`` covers leaf-order positions ``[edges[i], edges[i + 1])``."""

    edges: np.ndarray
    low: np.ndarray
    high: np.ndarray
    sums: np.ndarray

    @property
    def sizes(self) -> np.ndarray:
        """The number of points in each node."""
        return np.diff(self.edges)


@dataclass(frozen=True)
class KDTree:
    """A balanced k-d tree storing the points, their row indices in leaf order, and the levels from the root down."""

    points: np.ndarray
    order: np.ndarray
    levels: list[Level]

    @classmethod
    def over(cls, points: np.ndarray, leaf_size: int) -> Self:
        """Build a tree by halving all nodes along their widest dimension until none exceeds ``leaf_size`` points."""
        order, edges, levels = np.arange(len(points)), np.array([0, len(points)]), []
        while True:
            sorted_points = points[order]
            level = Level(
                edges,
                *(
                    op.reduceat(sorted_points, edges[:-1])
                    for op in (np.minimum, np.maximum, np.add)
                )
            )
            levels.append(level)
            if level.sizes.max() <= leaf_size:
                return cls(points, order, levels)
            node_idx = np.repeat(np.arange(len(level.sizes)), level.sizes)
            widths = level.high - level.low
            split_dims = widths.argmax(axis=1)[node_idx]
            offsets = (
                sorted_points[np.arange(len(sorted_points)), split_dims]
                - level.low[node_idx, split_dims]
            )
            order = order[np.argsort(node_idx * (widths.max() + 1) + offsets)]
            edges = np.union1d(edges, edges[:-1] + level.sizes // 2)

    def level(self, depth: int) -> Level:
        """Return the level at ``depth``, clamped to the leaf level."""
        return self.levels[min(depth, len(self.levels) - 1)]

    def children(self, nodes: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
        """For each child of ``nodes`` at ``depth``, return its parent's position in ``nodes`` and its node index."""
        first_child = np.searchsorted(
            self.level(depth + 1).edges, self.level(depth).edges
        )
        return _expand_ranges(first_child, nodes)

    def rows(self, nodes: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
        """For each point in ``nodes`` at ``depth``, return its node's position in ``nodes`` and its row index."""
        node_idx, positions = _expand_ranges(self.level(depth).edges, nodes)
        return node_idx, self.order[positions]


@dataclass
class Assignment:
    """Each point's ``nearest`` entry, the count and sum of points per entry, and the number of distances computed."""

    nearest: np.ndarray
    counts: np.ndarray
    sums: np.ndarray
    n_distances: int = 0

    def credit(
        self, entries: np.ndarray, counts: np.ndarray | int, sums: np.ndarray
    ) -> None:
        """Accumulate the counts and sums of point groups into their nearest entries."""
        np.add.at(self.counts, entries, counts)
        np.add.at(self.sums, entries, sums)


def assign(
    points: np.ndarray, entries: np.ndarray, leaf_size: int = LEAF_POINTS
) -> Assignment:
    """Assign each point to its nearest entry, breaking ties by lowest index. Requires at least one point.

    A node pair is pruned if its minimum distance exceeds the maximum distance from the same query node to another
    reference node. A query node with one remaining entry is assigned in bulk using its cached sum. Point-to-entry
    distances are computed only for leaves that still have multiple candidates.
    """
    # Deduplicate entries: a duplicate is never selected, but would prevent bulk assignment to the first occurrence.
    unique_entries, entry_idx = np.unique(entries, axis=0, return_index=True)
    query_tree = KDTree.over(points, leaf_size)
    ref_tree = KDTree.over(unique_entries, 1)
    result = Assignment(
        np.empty(len(points), np.int64),
        np.zeros(len(entries), np.int64),
        np.zeros_like(entries),
    )

    query_nodes = np.zeros(1, np.int64)
    ref_nodes = np.zeros(1, np.int64)
    for depth in range(max(len(query_tree.levels), len(ref_tree.levels))):
        query_level = query_tree.level(depth)
        ref_level = ref_tree.level(depth)
        query_nodes, ref_nodes = _prune_node_pairs(
            query_level, query_nodes, ref_level, ref_nodes
        )
        is_resolved = (np.bincount(query_nodes)[query_nodes] == 1) & (
            ref_level.sizes[ref_nodes] == 1
        )
        resolved_nodes = query_nodes[is_resolved]
        nearest = entry_idx[ref_tree.rows(ref_nodes[is_resolved], depth)[1]]
        node_idx, rows = query_tree.rows(resolved_nodes, depth)
        result.nearest[rows] = nearest[node_idx]
        result.credit(
            nearest, query_level.sizes[resolved_nodes], query_level.sums[resolved_nodes]
        )

        pair_idx, query_nodes = query_tree.children(query_nodes[~is_resolved], depth)
        pair_idx, ref_nodes = ref_tree.children(
            ref_nodes[~is_resolved][pair_idx], depth
        )
        query_nodes = query_nodes[pair_idx]

    pair_idx, rows = query_tree.rows(query_nodes, depth)
    _assign_nearest(
        result, points, rows, entries, entry_idx[ref_tree.order[ref_nodes]][pair_idx]
    )
    return result


def squared_norms(vectors: np.ndarray) -> np.ndarray:
    """Return the sum of squares along the last axis."""
    return np.einsum("...i,...i->...", vectors, vectors)


def _prune_node_pairs(
    query: Level, query_nodes: np.ndarray, ref: Level, ref_nodes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Keep the pairs whose reference node may contain a nearest entry for some query point, including ties."""
    low = query.low[query_nodes]
    high = query.high[query_nodes]
    ref_low = ref.low[ref_nodes]
    ref_high = ref.high[ref_nodes]
    lower_bounds = squared_norms(
        np.maximum(np.maximum(low - ref_high, ref_low - high), 0)
    )
    upper_bounds = squared_norms(np.maximum(high - ref_low, ref_high - low))
    is_candidate = lower_bounds <= _minimum_by(query_nodes, upper_bounds)
    return query_nodes[is_candidate], ref_nodes[is_candidate]


def _assign_nearest(
    result: Assignment,
    points: np.ndarray,
    rows: np.ndarray,
    entries: np.ndarray,
    candidates: np.ndarray,
) -> None:
    """Assign the points of unresolved leaves in place, given pairs of row index and candidate entry index."""
    distances = squared_norms(points[rows] - entries[candidates])
    is_nearest = distances == _minimum_by(rows, distances)
    rows = rows[is_nearest]
    candidates = candidates[is_nearest]
    is_first = candidates == _minimum_by(rows, candidates)
    result.nearest[rows[is_first]] = candidates[is_first]
    result.credit(candidates[is_first], 1, points[rows[is_first]])
    result.n_distances += len(distances)


def _minimum_by(groups: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return the group minimum for each value."""
    group_min = np.full(groups.max(initial=0) + 1, np.iinfo(np.int64).max)
    np.minimum.at(group_min, groups, values)
    return group_min[groups]


def _expand_ranges(
    edges: np.ndarray, indices: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand ``[edges[i], edges[i + 1])`` for each ``i`` in ``indices`` into (position of ``i``, value) arrays."""
    starts = edges[indices]
    sizes = np.diff(edges)[indices]
    range_idx = np.repeat(np.arange(len(indices)), sizes)
    return range_idx, (starts - np.cumsum(sizes) + sizes)[range_idx] + np.arange(
        len(range_idx)
    )
