"""A k-d tree for points with missing values, used to partition the k-NN search and to search within a partition.

Missing values are NaN. The distance between two points is the root mean squared difference over the coordinates
present in both, rounded to nine decimals. Ties are broken by the lower row id.
"""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from itertools import count

import numpy as np

DECIMALS = 9
LEAF_SIZE = 128
# Fewer, larger leaves are cheaper to traverse. They suit exact searches, whose results don't depend on leaf size.
LARGE_LEAF_SIZE = 512
# Maximum number of differences between queries and a leaf's points to hold in memory at once.
MAX_PAIRWISE_DIFFERENCES = 1 << 21
MISSING_ROW_ID = np.iinfo(np.int64).max
# Distance estimates are scaled down by this factor so that rounding errors never prune a valid donor.
SHRINK_FACTOR = 1 - 1e-12


def _nan_euclidean_distances(
    squared_sums: np.ndarray, n_shared: np.ndarray
) -> np.ndarray:
    """Convert sums of squared differences to distances, returning NaN where no coordinate is shared."""
    return np.round(
        np.sqrt(squared_sums / np.where(n_shared > 0, n_shared, np.nan)), DECIMALS
    )


@dataclass(frozen=True)
class Searches:
    """A batch of k-NN queries: each point, the coordinate to impute, and its best donors so far, nearest first.

    Unfilled neighbour slots hold the bound that a donor must beat, with NaN as their value. A bounding box is
    visited only if it could beat the k-th neighbour by the factor ``slack``. Points are stored transposed, one row
    per coordinate, since NumPy is much faster on a few long rows than on many short ones.
    """

    coordinates: np.ndarray
    wanted: np.ndarray
    slack: float
    distances: np.ndarray
    donors: np.ndarray
    values: np.ndarray

    @classmethod
    def begin(
        cls,
        points: np.ndarray,
        target_axes: np.ndarray,
        k: int,
        slack: float,
        bounds: tuple = (np.inf, MISSING_ROW_ID),
    ) -> "Searches":
        slots = (
            np.broadcast_to(initial, len(points))[:, None].repeat(k, axis=1)
            for initial in (*bounds, np.nan)
        )
        return cls(np.ascontiguousarray(points.T), target_axes, slack, *slots)

    def beaten_by(
        self, query_idx: np.ndarray, distances: np.ndarray, donor_ids: np.ndarray | int
    ) -> np.ndarray:
        kth_distance = self.distances[:, -1][query_idx]
        kth_id = self.donors[:, -1][query_idx]
        return (distances < kth_distance) | (
            (distances == kth_distance) & (donor_ids < kth_id)
        )

    def offer(
        self,
        query_idx: np.ndarray,
        distances: np.ndarray,
        donor_ids: np.ndarray,
        values: np.ndarray,
    ) -> None:
        """Merge one candidate donor per entry of ``query_idx`` into the top k. Query indices may repeat."""
        is_better = self.beaten_by(query_idx, distances, donor_ids)
        k = self.donors.shape[1]
        improved = np.unique(query_idx[is_better])
        top_k = (self.distances, self.donors, self.values)
        merged_query_idx = np.append(improved.repeat(k), query_idx[is_better])
        merged = [
            np.append(old[improved], new[is_better])
            for old, new in zip(top_k, (distances, donor_ids, values))
        ]
        order = np.lexsort((merged[1], merged[0], merged_query_idx))
        best_idx = order[
            np.searchsorted(merged_query_idx[order], improved)[:, None] + np.arange(k)
        ]
        for old, candidates in zip(top_k, merged):
            old[improved] = candidates[best_idx]


@dataclass(frozen=True)
class Box:
    """A bounding box (NaN where all values are missing), a mask of fully observed coordinates, and the lowest id."""

    low: np.ndarray
    high: np.ndarray
    complete: np.ndarray
    first_id: int

    @classmethod
    def around(cls, ids: np.ndarray, points: np.ndarray) -> "Box":
        return cls(
            np.fmin.reduce(points),
            np.fmax.reduce(points),
            ~np.isnan(points).any(axis=0),
            ids.min(),
        )

    def __or__(self, other: "Box") -> "Box":
        low = np.fmin(self.low, other.low)
        high = np.fmax(self.high, other.high)
        return Box(
            low,
            high,
            self.complete & other.complete,
            min(self.first_id, other.first_id),
        )

    def may_improve(self, queries: Searches, query_idx: np.ndarray) -> np.ndarray:
        """Return whether the lower bound on the distance to this box beats each query's k-th neighbour."""
        coords = queries.coordinates.take(query_idx, axis=1)
        present = ~np.isnan(self.low)
        low, high = np.where(self.complete, [self.low, self.high], np.nan)[:, :, None]
        n_shared = (~np.isnan(coords))[present].sum(axis=0, dtype=np.int32)
        coords -= coords.clip(low, high)
        squared_sums = np.fmax(np.square(coords, out=coords), 0, out=coords).sum(axis=0)
        bounds = _nan_euclidean_distances(SHRINK_FACTOR * squared_sums, n_shared)
        return (
            queries.beaten_by(query_idx, bounds * queries.slack, self.first_id)
            & present[queries.wanted[query_idx]]
        )


class BoxTree:
    """A k-d tree that splits on missingness first, then at the median of the highest-variance coordinate."""

    def __init__(
        self, points: np.ndarray, leaf_size: int, leaf_ids: Iterator[int] | None = None
    ):
        leaf_ids = leaf_ids or count()
        self.box: Box | None = None
        self.cut = self._choose_cut(points) if len(points) > leaf_size else None
        if self.cut:
            left = self._goes_left(points, slice(None))
            self.children = BoxTree(points[left], leaf_size, leaf_ids), BoxTree(
                points[~left], leaf_size, leaf_ids
            )
        else:
            self.leaf = next(leaf_ids)

    @staticmethod
    def _choose_cut(points: np.ndarray) -> tuple[int, float] | None:
        nan_counts = np.isnan(points).sum(axis=0)
        minority_counts = np.minimum(nan_counts, len(points) - nan_counts)
        if minority_counts.any():
            return int(minority_counts.argmax()), np.inf
        has_variance = points.min(axis=0) < points.max(axis=0)
        if not has_variance.any():
            return None
        axis = int(
            np.where(has_variance, np.nan_to_num(points.std(axis=0)), -1).argmax()
        )
        values = np.sort(points[:, axis])
        return axis, min(
            values[(len(values) - 1) // 2], values[values < values[-1]][-1]
        )

    def _goes_left(self, points: np.ndarray, rows: np.ndarray | slice) -> np.ndarray:
        axis, threshold = self.cut
        return points[rows, axis] <= threshold

    def group(
        self, points: np.ndarray, rows: np.ndarray | None = None
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Group points by leaf, yielding each leaf id with the row indices of its points."""
        rows = np.arange(len(points)) if rows is None else rows
        if len(rows) and self.cut:
            left = self._goes_left(points, rows)
            yield from self.children[0].group(points, rows[left])
            yield from self.children[1].group(points, rows[~left])
        elif len(rows):
            yield self.leaf, rows

    def leaf_of(self, points: np.ndarray) -> np.ndarray:
        leaf_ids = np.zeros(len(points), dtype=np.int32)
        for leaf_id, rows in self.group(points):
            leaf_ids[rows] = leaf_id
        return leaf_ids

    def enclose(self, leaf_boxes: Mapping[int, Box]) -> Box | None:
        """Set each node's bounding box to the union of its leaves' boxes. Leaves without a box are empty."""
        if self.cut:
            left, right = (child.enclose(leaf_boxes) for child in self.children)
            self.box = left | right if left and right else left or right
        else:
            self.box = leaf_boxes.get(self.leaf)
        return self.box

    def reach(
        self, queries: Searches, query_idx: np.ndarray | None = None
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield the id of each leaf that may contain a better donor, with the indices of the queries it may improve."""
        if self.box is None:
            return
        query_idx = np.arange(len(queries.wanted)) if query_idx is None else query_idx
        query_idx = query_idx[self.box.may_improve(queries, query_idx)]
        if len(query_idx) and self.cut:
            for child in self.children:
                yield from child.reach(queries, query_idx)
        elif len(query_idx):
            yield self.leaf, query_idx


class _Leaf:
    def __init__(self, ids: np.ndarray, points: np.ndarray, values: np.ndarray):
        self.ids = ids
        self.points = points
        self.values = values
        self.box = Box.around(ids, points)

    def scan(self, queries: Searches, query_idx: np.ndarray) -> None:
        batch_size = max(1, MAX_PAIRWISE_DIFFERENCES // self.points.size)
        for start in range(0, len(query_idx), batch_size):
            self._compare(queries, query_idx[start : start + batch_size])

    def _compare(self, queries: Searches, query_idx: np.ndarray) -> None:
        query_idx, donor_idx = self._near_pairs(queries, query_idx)
        if len(query_idx):
            distances, values = self._measure(queries, query_idx, donor_idx)
            queries.offer(query_idx, distances, self.ids[donor_idx], values)

    def _measure(
        self, queries: Searches, query_idx: np.ndarray, donor_idx: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the distance and donor value for each query-donor pair. Both are NaN if that value is missing."""
        differences = self.points.take(donor_idx, axis=0)
        differences -= queries.coordinates.take(query_idx, axis=1).T
        values = self.values[donor_idx, queries.wanted[query_idx]]
        n_shared = np.where(np.isnan(values), 0, (~np.isnan(differences)).sum(axis=1))
        return (
            _nan_euclidean_distances(
                np.fmax(np.square(differences), 0).sum(axis=1), n_shared
            ),
            values,
        )

    def _near_pairs(
        self, queries: Searches, query_idx: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the candidate query-donor pairs that need an exact distance.

        If far more than k points fall within a query's bound, exact distances to the k most promising are computed
        first to tighten it. No point beyond the farthest of those can be in the top k.
        """
        coords = queries.coordinates.take(query_idx, axis=1)
        bounds = queries.distances[:, -1][query_idx]
        is_candidate = ~(self._excess(coords, bounds) > 0)
        k = queries.donors.shape[1]
        refine_idx = np.flatnonzero(is_candidate.sum(axis=1, dtype=np.int32) > 2 * k)
        if len(refine_idx):
            coords = coords.take(refine_idx, axis=1)
            approx_top_k = self._excess(coords, 0).argpartition(k, axis=1)[:, :k]
            distances, _ = self._measure(
                queries, query_idx[refine_idx].repeat(k), approx_top_k.ravel()
            )
            bounds = np.fmin(bounds[refine_idx], distances.reshape(-1, k).max(axis=1))
            is_candidate[refine_idx] = ~(self._excess(coords, bounds) > 0)
        rows, donor_idx = np.divmod(np.flatnonzero(is_candidate), len(self.points))
        return query_idx[rows], donor_idx

    def _excess(self, coords: np.ndarray, bounds: np.ndarray | float) -> np.ndarray:
        """Score all pairs in one matrix product. A positive score guarantees that the distance exceeds the bound.

        This is (a - b)^2 - bound^2, expanded and summed over a pair's shared coordinates, with a margin for rounding.
        """
        has_a = ~np.isnan(coords)
        has_b = ~np.isnan(self.points)
        a = np.where(has_a, coords, 0)
        b = np.where(has_b, self.points, 0)
        radius = np.minimum(bounds + 10.0**-DECIMALS, 1e150)
        query_terms = np.vstack(
            [SHRINK_FACTOR * a * a - has_a * (radius**2 / SHRINK_FACTOR), has_a, a]
        )
        return query_terms.T @ np.hstack([has_b, SHRINK_FACTOR * b * b, -2 * b]).T


class DonorIndex:
    """A k-NN index over one task's donor rows: their ids, scaled ``points`` and the ``values`` used for imputation."""

    def __init__(
        self,
        ids: np.ndarray,
        points: np.ndarray,
        values: np.ndarray,
        leaf_size: int = LEAF_SIZE,
    ):
        self.tree = BoxTree(points, leaf_size)
        self.leaves = {
            leaf: _Leaf(ids[rows], points[rows], values[rows])
            for leaf, rows in self.tree.group(points)
        }
        self.tree.enclose({leaf_id: leaf.box for leaf_id, leaf in self.leaves.items()})

    def improve(self, queries: Searches) -> None:
        """Update each query's nearest donors in place, scanning its own leaf first to prune most of the others."""
        initial_leaf_ids = np.full(len(queries.wanted), -1)
        for leaf_id, query_idx in self.tree.group(np.nan_to_num(queries.coordinates.T)):
            if leaf := self.leaves.get(leaf_id):
                initial_leaf_ids[query_idx] = leaf_id
                leaf.scan(queries, query_idx[leaf.box.may_improve(queries, query_idx)])
        for leaf_id, query_idx in self.tree.reach(queries):
            self.leaves[leaf_id].scan(
                queries, query_idx[initial_leaf_ids[query_idx] != leaf_id]
            )
