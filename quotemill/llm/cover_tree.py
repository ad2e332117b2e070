"""Cover trees of unit vectors, with dual-tree traversal to find all pairs above a cosine threshold.

The metric is angular distance, which satisfies the triangle inequality. Each node is centred on a
point and covers its descendants. Its children form a net at half the radius of its level: they
cover those points within that distance, are separated by more than it, and the first child shares
the parent's centre (Beygelzimer, Kakade and Langford, 2006). Single-child levels are skipped.
"""

from __future__ import annotations

import math
from collections import deque
from collections.abc import Iterator

import numpy as np

from quotemill.llm.batches import slice_by_size, sizes_to_offsets, expand_ranges

# Angles near 0 are accurate to about 1e-8. Bounds allow this margin; within it, compare cosines.
TOLERANCE = 1e-6

_NET_BATCH_ROWS = 128
_MAX_MATRIX_CELLS = 1 << 19

# Node pairs with up to this many child pairs are batched; larger ones use a matrix product.
_SMALL_PAIR_COUNT = 256
_GATHER_BATCH_SIZE = 1 << 12

NodePairs = tuple[np.ndarray, np.ndarray]


def cosine_to_angle(cosine: np.ndarray | float) -> np.ndarray:
    """Convert a cosine to an angle, clipping to [-1, 1] to absorb rounding error."""
    return np.arccos(np.clip(cosine, -1, 1))


class CoverTree:
    """A cover tree stored as arrays indexed by node, in breadth-first order.

    A node covers the points ``order[start:end]``, all within ``radius`` of ``points[centre]``. Its
    ``children`` are contiguous from ``first_child``. A leaf has one point and is its own only child.
    """

    def __init__(self, points: np.ndarray):
        self.points = points
        self.order = np.arange(len(points))
        centre, start, end = np.zeros((3, 2 * len(points)), np.int64)
        first_child = np.arange(len(start))
        children = np.ones(len(start), np.int64)
        radius = np.zeros(len(start))
        end[0], num_nodes = len(points), 1
        queue = deque([0] if len(points) > 1 else [])
        while queue:
            node = queue.popleft()
            members = self.order[start[node] : end[node]]
            radius[node] = cosine_to_angle(
                (points[members] @ points[centre[node]]).min()
            )
            centres, nearest = _select_child_centres(
                points, members, centre[node], radius[node]
            )
            members[:] = members[np.argsort(nearest, kind="stable")]
            sizes = np.bincount(nearest)
            new_nodes = slice(num_nodes, num_nodes + len(centres))
            offsets = start[node] + sizes_to_offsets(sizes)
            centre[new_nodes], start[new_nodes], end[new_nodes] = (
                centres,
                offsets[:-1],
                offsets[1:],
            )
            first_child[node], children[node] = num_nodes, len(centres)
            queue.extend(num_nodes + np.flatnonzero(sizes > 1))
            num_nodes += len(centres)
        self.centre = centre[:num_nodes]
        self.start = start[:num_nodes]
        self.end = end[:num_nodes]
        self.first_child = first_child[:num_nodes]
        self.children = children[:num_nodes]
        self.radius = radius[:num_nodes]

    def vectors(self, nodes: np.ndarray) -> np.ndarray:
        """Return the centre vectors of ``nodes``."""
        return self.points[self.centre[nodes]]

    def child_nodes(self, node: int) -> np.ndarray:
        """Return the indices of a node's children."""
        return self.first_child[node] + np.arange(self.children[node])


def find_similar_node_pairs(
    left: CoverTree, right: CoverTree, min_cosine: float
) -> Iterator[NodePairs]:
    """Yield node pairs whose point pairs all have a cosine similarity of at least ``min_cosine``.

    Each matching point pair belongs to exactly one node pair. A node pair is pruned if its covering
    radii rule out any match, and accepted without descending if they guarantee that all points
    match, so a tight cluster of any size yields a single pair.
    """
    max_angle = cosine_to_angle(min_cosine)
    root = np.zeros(1, np.int64)

    def traverse(
        left_nodes: np.ndarray, right_nodes: np.ndarray
    ) -> Iterator[NodePairs]:
        for left_idx, right_idx, cosine in _iter_child_pairs(
            left, right, left_nodes, right_nodes, max_angle
        ):
            angle = cosine_to_angle(cosine)
            radius_sum = left.radius[left_idx] + right.radius[right_idx] + TOLERANCE
            are_leaves = (left.children[left_idx] == 1) & (
                right.children[right_idx] == 1
            )
            all_match = np.where(
                are_leaves, cosine >= min_cosine, angle + radius_sum <= max_angle
            )
            should_descend = (
                ~are_leaves & ~all_match & (angle - radius_sum <= max_angle)
            )
            if all_match.any():
                yield left_idx[all_match], right_idx[all_match]
            if should_descend.any():
                yield from traverse(left_idx[should_descend], right_idx[should_descend])

    return traverse(root, root)


def _select_child_centres(
    points: np.ndarray, members: np.ndarray, centre: int, radius: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return a node's child centres and the index of the nearest one for each member."""
    if radius < TOLERANCE:
        return members.copy(), np.arange(len(members))
    level = math.floor(math.log2(math.pi / (radius - TOLERANCE / 2))) + 1
    cover_cosine = math.cos(math.pi / 2**level)
    centres = [centre]
    for offset in range(0, len(members), _NET_BATCH_ROWS):
        candidates = members[offset : offset + _NET_BATCH_ROWS]
        candidates = candidates[
            (points[candidates] @ points[centres].T).max(axis=1) < cover_cosine
        ]
        covers = np.triu(points[candidates] @ points[candidates].T >= cover_cosine, 1)
        is_centre = np.ones(len(candidates), bool)
        for row in np.flatnonzero(covers.any(axis=1)):
            if is_centre[row]:
                is_centre &= ~covers[row]
        centres += candidates[is_centre].tolist()
    centre_vectors = points[centres].T
    batch_size = _MAX_MATRIX_CELLS // len(centres) + 1
    batches = np.split(members, range(batch_size, len(members), batch_size))
    nearest = [(points[batch] @ centre_vectors).argmax(axis=1) for batch in batches]
    return np.array(centres), np.concatenate(nearest)


def _iter_child_pairs(
    left: CoverTree,
    right: CoverTree,
    left_nodes: np.ndarray,
    right_nodes: np.ndarray,
    max_angle: float,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield each node pair's child pairs with the cosine of their centres, in bounded batches."""
    sizes = left.children[left_nodes] * right.children[right_nodes]
    is_large = sizes > _SMALL_PAIR_COUNT
    for left_idx, right_idx in zip(
        left_nodes[is_large], right_nodes[is_large], strict=True
    ):
        rows = left.child_nodes(left_idx)
        columns = right.child_nodes(right_idx)
        max_centre_angle = (
            max_angle
            + left.radius[rows].max()
            + right.radius[columns].max()
            + TOLERANCE
        )
        min_cosine = (
            math.cos(max_centre_angle) if max_centre_angle < math.pi else -math.inf
        )
        centres = right.vectors(columns).T
        batch_size = _MAX_MATRIX_CELLS // len(columns) + 1
        for offset in range(0, len(rows), batch_size):
            cosines = (
                left.vectors(rows[offset : offset + batch_size]) @ centres
            ).ravel()
            candidates = np.flatnonzero(cosines >= min_cosine)
            yield rows[offset + candidates // len(columns)], columns[
                candidates % len(columns)
            ], cosines[candidates]
    left_nodes = left_nodes[~is_large]
    right_nodes = right_nodes[~is_large]
    sizes = sizes[~is_large]
    for batch in slice_by_size(sizes, _GATHER_BATCH_SIZE):
        left_idx = np.repeat(left_nodes[batch], sizes[batch])
        right_idx = np.repeat(right_nodes[batch], sizes[batch])
        flat_indices = expand_ranges(np.zeros_like(sizes[batch]), sizes[batch])
        row, column = np.divmod(flat_indices, right.children[right_idx])
        left_idx = left.first_child[left_idx] + row
        right_idx = right.first_child[right_idx] + column
        yield left_idx, right_idx, np.einsum(
            "ij,ij->i", left.vectors(left_idx), right.vectors(right_idx)
        )
