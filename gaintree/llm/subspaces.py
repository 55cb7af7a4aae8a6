"""Executor-side geometry for the subspace pigeonhole join.

Unit vectors have a cosine similarity of at least t if and only if their squared distance is at most 2 - 2t. When
split into equal subspaces, they must then be within an equal share of that distance budget in at least one. A random
rotation first spreads every vector over all subspaces, so unrelated vectors rarely pass this filter in any.

With the subspaces arranged in a ring, one of the passing subspaces also starts a chain whose first k subspaces are
within k shares, for every k (Qin and Xiao, "Pigeonring: A Principle for Faster Thresholded Similarity Search", 2018).
A subspace's *window* is such a chain, and a pair is *near* in a subspace if it passes both the subspace and the window
filter. This prunes nearly all unrelated pairs without needing the full vectors.

Rotated coordinates are quantized to integers, and the budget accounts for the rounding error. All tasks therefore
compute identical distances and agree on which task emits a pair.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from statistics import NormalDist

import numpy as np

from gaintree.llm.hashing import mix64

SUBSPACE_DIMS = 8
WINDOW_DIMS = 3 * SUBSPACE_DIMS

# Beyond two cuts per axis, vector replication grows faster than the cells shrink.
MAX_CUTS = 2 * SUBSPACE_DIMS

# Norm of a quantized unit vector. Dot products at this scale are exact in float32.
_CODE_LENGTH = 2000

# Leaf size: splitting a box of this many points costs more than the distance computations it saves.
_BOX_POINTS = 256

_DISTANCES_PER_BATCH = 1 << 16
_MIN_PAIRS_PER_BATCH = 1 << 12
_COORDINATES_PER_BATCH = 1 << 20


def rescale_vectors(vectors: np.ndarray) -> np.ndarray:
    """Cast to float64 and scale losslessly by a power of two, so squaring does not overflow or underflow."""
    vectors = vectors.astype(np.float64)
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


class SubspaceGrid:
    """A grid of cells over each subspace, for vectors with `n_dims` dimensions."""

    def __init__(self, n_dims: int, threshold: float, n_cuts: int) -> None:
        self.width = max(SUBSPACE_DIMS, 1 << (n_dims - 1).bit_length())
        self.n_subspaces = self.width // SUBSPACE_DIMS
        self.window_subspaces = min(self.width, WINDOW_DIMS) // SUBSPACE_DIMS
        radius = _CODE_LENGTH * math.sqrt((2 - 2 * threshold) / self.n_subspaces)
        self.budget = math.ceil((radius + math.sqrt(SUBSPACE_DIMS) + 1) ** 2)
        self.window_budget = self.window_subspaces * self.budget

        distribution = NormalDist(0, _CODE_LENGTH / math.sqrt(self.width))
        cuts_per_axis = (
            len(range(axis, n_cuts, SUBSPACE_DIMS)) for axis in range(SUBSPACE_DIMS)
        )
        self.cuts = [
            np.rint([distribution.inv_cdf((cut + 1) / (n + 1)) for cut in range(n)])
            for n in cuts_per_axis
            if n
        ]

    def codes(self, vectors: np.ndarray) -> np.ndarray:
        """Apply a randomised Walsh-Hadamard rotation and quantize to integers indexed by (vector, subspace, axis)."""
        n_vectors, n_dims = vectors.shape
        signs = np.where(
            mix64(np.arange(1, n_dims + 1, dtype=np.uint64)) & np.uint64(1), 1, -1
        )
        fixed_point = np.zeros((n_vectors, self.width), np.int64)
        fixed_point[:, :n_dims] = (
            np.rint(
                vectors
                / np.sqrt((vectors * vectors).sum(axis=1, keepdims=True))
                * 2**30
            )
            * signs
        )
        for _ in range(self.width.bit_length() - 1):
            fixed_point = np.hstack(
                [
                    fixed_point[:, ::2] + fixed_point[:, 1::2],
                    fixed_point[:, ::2] - fixed_point[:, 1::2],
                ]
            )
        quantized = np.rint(
            fixed_point * (_CODE_LENGTH / 2**30 / math.sqrt(self.width))
        )
        return quantized.astype(np.int32).reshape(
            n_vectors, self.n_subspaces, SUBSPACE_DIMS
        )

    def cells_near(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return (point index, cell) pairs for all cells within half the radius of each point.

        Two points within the distance budget are therefore both replicated to the cell containing their midpoint.
        """
        index = np.arange(len(points))
        cell = np.zeros(len(points), np.int64)
        distance = np.zeros(len(points))
        for axis, cuts in enumerate(self.cuts):
            coords = points[index, axis, None]
            gaps = coords - np.clip(
                coords, np.append(-np.inf, cuts), np.append(cuts, np.inf)
            )
            distances = distance[:, None] + gaps**2
            row, interval = np.nonzero(4 * distances <= self.budget)
            index = index[row]
            cell = cell[row] * (len(cuts) + 1) + interval
            distance = distances[row, interval]
        return index, cell

    def cell_of(self, points: np.ndarray) -> np.ndarray:
        cell = np.zeros(len(points), np.int64)
        for axis, cuts in enumerate(self.cuts):
            cell = cell * (len(cuts) + 1) + sum(points[:, axis] > cut for cut in cuts)
        return cell

    def near_pairs(
        self, windows: np.ndarray, cell: int, n_left: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Range-join the first `n_left` windows of a subspace with the rest, or self-join if there are no others.

        Yields the near pairs whose midpoint lies in the cell, as a (2, n) index array, along with those midpoints.
        """
        points = np.ascontiguousarray(windows[:, :SUBSPACE_DIMS])
        for pairs in _coalesce_pair_batches(self._within_budget(windows, n_left)):
            left, right = points.take(pairs, axis=0)
            midpoints = (left + right).astype(np.float32) / 2
            should_emit = (_squared_norms(left - right) <= self.budget) & (
                self.cell_of(midpoints) == cell
            )
            yield pairs.compress(should_emit, axis=1), midpoints.compress(
                should_emit, axis=0
            )

    def candidates(
        self, codes: np.ndarray, subspace: int, cell: int, n_left: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield a subspace's `near_pairs` from the full codes, as arrays of lower and higher indexes.

        A pair is emitted only in the first subspace where it is near, so there are no duplicate candidates across
        cells.
        """
        subvectors = np.ascontiguousarray(codes.swapaxes(0, 1), np.int16)
        batch_size = max(1, _COORDINATES_PER_BATCH // self.width)
        for pairs, _ in self.near_pairs(
            np.hstack(self._window(subvectors, subspace)), cell, n_left
        ):
            for prev_subspace in range(subspace):
                pairs = pairs.compress(
                    ~self._are_near(self._window(subvectors, prev_subspace), pairs),
                    axis=1,
                )
                if not pairs.size:
                    break
            for start in range(0, pairs.shape[1], batch_size):
                batch = pairs[:, start : start + batch_size]
                yield batch.min(axis=0), batch.max(axis=0)

    def _window(self, subvectors: np.ndarray, subspace: int) -> list[np.ndarray]:
        return [
            subvectors[(subspace + offset) % self.n_subspaces]
            for offset in range(self.window_subspaces)
        ]

    def _are_near(self, window: list[np.ndarray], pairs: np.ndarray) -> np.ndarray:
        distances = [
            _squared_norms(np.subtract(*points.take(pairs, axis=0)))
            for points in window
        ]
        return (distances[0] <= self.budget) & (sum(distances) <= self.window_budget)

    def _within_budget(self, windows: np.ndarray, n_left: int) -> Iterator[np.ndarray]:
        """Yield the pairs from `_boxes` that are within the window budget, as (2, n) index arrays.

        A single matrix product computes 2 * dot(a, b) - |b|^2, which is compared with |a|^2 - budget.
        """
        is_self_join = n_left == len(windows)
        sq_norms = _squared_norms(windows)
        for left_idx, neighbours in self._boxes(windows[:, :SUBSPACE_DIMS], n_left):
            right_idx = (
                np.concatenate([left_idx, neighbours]) if is_self_join else neighbours
            )
            left = np.hstack(
                [2 * windows[left_idx], np.full((len(left_idx), 1), -1)],
                dtype=np.float32,
            )
            lower_bounds = sq_norms[left_idx, None] - np.float32(self.window_budget)
            batch_size = _DISTANCES_PER_BATCH // len(left_idx)
            for start in range(0, len(right_idx), batch_size):
                batch_idx = right_idx[start : start + batch_size]
                right = np.hstack(
                    [windows.take(batch_idx, axis=0), sq_norms[batch_idx, None]],
                    dtype=np.float32,
                )
                row, column = np.divmod(
                    np.flatnonzero(left @ right.T >= lower_bounds), len(batch_idx)
                )
                pairs = np.array([left_idx[row], batch_idx[column]])
                yield (
                    pairs.compress(row < start + column, axis=1)
                    if is_self_join
                    else pairs
                )

    def _boxes(
        self, points: np.ndarray, n_left: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Split the first `n_left` points into k-d tree leaves, and yield each leaf with its right-side neighbours.

        Neighbours are within the budget of the leaf's bounding box. In a self-join, they come from later leaves.
        """
        coords = np.ascontiguousarray(points.T, np.int16)
        stack = [(np.arange(n_left), np.arange(n_left, len(points)))]
        while stack:
            left_idx, right_idx = stack.pop()
            box_coords = coords.take(left_idx, axis=1)
            gaps = coords.take(right_idx, axis=1)
            low = box_coords.min(axis=1, keepdims=True)
            high = box_coords.max(axis=1, keepdims=True)
            gaps -= gaps.clip(low, high)
            right_idx = right_idx.compress(_squared_norms(gaps.T) <= self.budget)
            if len(left_idx) <= _BOX_POINTS:
                yield left_idx, right_idx
                continue
            mid = len(left_idx) // 2
            lower, upper = np.split(
                left_idx[box_coords[np.argmax(high - low)].argpartition(mid)], [mid]
            )
            stack += [
                (upper, right_idx),
                (
                    lower,
                    (
                        np.concatenate([upper, right_idx])
                        if n_left == len(points)
                        else right_idx
                    ),
                ),
            ]


def _coalesce_pair_batches(batches: Iterator[np.ndarray]) -> Iterator[np.ndarray]:
    """Merge small batches of pairs, since most boxes produce only a few."""
    buffer, n_pairs = [], 0
    for pairs in filter(np.size, batches):
        buffer.append(pairs)
        n_pairs += pairs.shape[1]
        if n_pairs >= _MIN_PAIRS_PER_BATCH:
            yield np.hstack(buffer)
            buffer, n_pairs = [], 0
    if buffer:
        yield np.hstack(buffer)


def _squared_norms(vectors: np.ndarray) -> np.ndarray:
    """Return the squared L2 norm of each row."""
    vectors = vectors.astype(np.float32)
    return np.einsum("ij,ij->i", vectors, vectors)
