"""Level-wise, histogram-based node splitting for regression trees."""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

# A node's children are at indices ``left`` and ``left + 1``; ``left`` is 0 for a leaf. ``cut`` is the last bin that
# goes left or, for a categorical feature, a bitmask of the bins that go left.
NODE_DTYPE = np.dtype(
    [("left", "i4"), ("feature", "i4"), ("cut", "i8"), ("rows", "f8"), ("value", "f8")]
)

# Maps (nodes, frontier node ids, candidate features per frontier node) to the row count and label sum of every bin.
HistogramFn = Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray]


def leaves(row_counts: np.ndarray, label_sums: np.ndarray) -> np.ndarray:
    nodes = np.zeros(len(row_counts), NODE_DTYPE)
    nodes["rows"], nodes["value"] = row_counts, label_sums / np.maximum(row_counts, 1)
    return nodes


@dataclass(frozen=True)
class Splitter:
    """Finds splits among ``tries`` random features per node. ``edges`` holds each feature's upper bin edges."""

    edges: list[list[float]]
    is_set: list[bool]
    tries: int
    leaf_rows: int

    @property
    def bins(self) -> int:
        return 1 + max(map(len, self.edges))

    def pack(self, features: np.ndarray) -> list[bytes]:
        """Bin the features and serialise each row's bin indices to bytes."""
        bins = np.column_stack(
            [
                np.searchsorted(edges, values)
                for edges, values in zip(self.edges, features.T)
            ]
        )
        return [row.tobytes() for row in bins.astype(np.min_scalar_type(self.bins))]

    def unpack(self, packed: list[bytes]) -> np.ndarray:
        return np.frombuffer(b"".join(packed), np.min_scalar_type(self.bins)).reshape(
            -1, len(self.edges)
        )

    def descend(
        self, nodes: np.ndarray, bins: np.ndarray, start: np.ndarray | int = 0
    ) -> np.ndarray:
        """Return the index of the leaf that each row reaches from its ``start`` node."""
        node_ids, active, is_categorical = (
            np.full(len(bins), start),
            np.arange(len(bins)),
            np.array(self.is_set),
        )
        while len(active := active[nodes["left"][node_ids[active]] > 0]):
            left, feature, cut = (
                nodes[name][node_ids[active]] for name in ("left", "feature", "cut")
            )
            bin_ids = bins[active, feature]
            node_ids[active] = left + np.where(
                is_categorical[feature], (cut >> bin_ids) & 1 == 0, bin_ids > cut
            )
        return node_ids

    def histogram(
        self,
        bins: np.ndarray,
        node_ids: np.ndarray,
        stats: np.ndarray,
        frontier: np.ndarray,
        candidates: np.ndarray,
    ) -> np.ndarray:
        """Sum the rows' ``stats`` (weight and weighted label) by frontier node, candidate feature and bin."""
        row_idx = np.flatnonzero(np.isin(node_ids, frontier) & (stats[0] > 0))
        slot = np.searchsorted(frontier, node_ids[row_idx])
        cells = (
            np.arange(0, candidates.size * self.bins, self.bins)
            .reshape(candidates.shape)
            .take(slot, axis=0)
        )
        cells += bins.take(
            candidates.take(slot, axis=0) + row_idx[:, None] * len(self.edges)
        )
        weights = (stat[row_idx].repeat(self.tries) for stat in stats)
        return np.stack(
            [
                np.bincount(cells.ravel(), weight, candidates.size * self.bins)
                for weight in weights
            ]
        )

    def grow(
        self,
        roots: np.ndarray,
        histogram_fn: HistogramFn,
        max_depth: int,
        min_rows: int,
        rng: np.random.Generator,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Split nodes with at least ``min_rows`` rows. Return all nodes, their depths and each feature's gain."""
        nodes = roots.copy()
        depths = np.zeros(len(roots), int)
        gains = np.zeros(len(self.edges))
        for depth in range(max_depth):
            frontier = np.flatnonzero(
                (depths == depth) & (nodes["rows"] >= max(min_rows, 2 * self.leaf_rows))
            )
            if not len(frontier):
                break
            candidates = rng.random((len(frontier), len(self.edges))).argsort()[
                :, : self.tries
            ]
            slots, features, cuts, gain, children = self._best(
                histogram_fn(nodes, frontier, candidates), candidates
            )
            split_ids = frontier[slots]
            nodes["left"][split_ids] = len(nodes) + 2 * np.arange(len(split_ids))
            nodes["feature"][split_ids], nodes["cut"][split_ids] = features, cuts
            nodes = np.append(nodes, children)
            depths = np.append(depths, np.full(len(children), depth + 1))
            gains += np.bincount(features, gain, len(gains))
        return nodes, depths, gains

    def _best(
        self, histogram: np.ndarray, candidates: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Find the split with the largest reduction in squared error for each node that has a valid split."""
        cells = np.flatnonzero(histogram[0] > 0)
        segment = cells // self.bins
        feature = candidates.ravel()[cells // self.bins]
        is_categorical = np.array(self.is_set)[feature]
        # The optimal categorical split is a prefix of the categories sorted by mean label.
        cats = cells[is_categorical]
        cells[is_categorical] = cats[
            np.lexsort(
                (histogram[1, cats] / histogram[0, cats], segment[is_categorical])
            )
        ]
        bin_ids = cells % self.bins
        starts = np.flatnonzero(np.diff(segment, prepend=-1))

        def prefix_sum(values: np.ndarray) -> np.ndarray:
            sums = values.cumsum(axis=-1)
            return sums - (sums[..., starts] - values[..., starts]).take(
                segment, axis=-1
            )

        stats = histogram.take(cells, axis=1)
        left = prefix_sum(stats)
        right = np.add.reduceat(stats, starts, axis=1).take(segment, axis=1) - left
        gain = (left[1] * right[0] - right[1] * left[0]) ** 2 / np.maximum(
            left[0] * right[0] * (left[0] + right[0]), 1
        )
        gain[np.minimum(left[0], right[0]) < self.leaf_rows] = 0
        slot = segment // self.tries
        best = np.flatnonzero(
            (gain > 0)
            & (gain == np.maximum.reduceat(gain, starts[:: self.tries])[slot])
        )
        best = best[np.diff(slot[best], prepend=-1) > 0]
        cuts = np.where(
            is_categorical[best],
            prefix_sum(is_categorical.astype(np.int64) << bin_ids)[best],
            bin_ids[best],
        )
        children = leaves(
            *np.stack([left[:, best], right[:, best]], axis=2).reshape(2, -1)
        )
        return slot[best], feature[best], cuts, gain[best], children
