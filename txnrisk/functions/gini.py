"""Gini split search over binned rows, for a block or subtree within a single task.

A row has one code per feature: ``2 * bin_index + label``. The children of node ``n`` are
``2n + 1`` and ``2n + 2``, so tasks can assign node ids without coordination.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import compress, pairwise
from typing import NamedTuple

import numpy as np

BIN_BITS = 5
BINS = 1 << BIN_BITS
CODES = 2 * BINS
UNSPLIT = -1

# A split must reduce impurity by more than this fraction; smaller gains may be rounding error.
_ROUNDING_TOLERANCE = 1e-12

# Row counts at which it is faster to split a node individually, and to count features in pairs.
_LARGE_NODE_ROWS, _PAIRING_ROWS = 1_024, 8_192

# Number of rows that fit in the CPU cache while their histograms are built.
_CACHED_ROWS = 20_000


class Nodes(NamedTuple):
    """Nodes of one tree, with per-class sample counts and the last bin of each left child."""

    numbers: np.ndarray
    counts: np.ndarray
    feature: np.ndarray
    last_bin: np.ndarray

    @classmethod
    def unsplit(cls, node_ids: np.ndarray, counts: np.ndarray) -> "Nodes":
        """Create nodes that are leaves or have not been split yet."""
        return cls(
            node_ids,
            counts,
            np.full(len(node_ids), UNSPLIT),
            np.zeros(len(node_ids), int),
        )

    def where(self, kept: np.ndarray) -> "Nodes":
        """Return the nodes selected by ``kept``."""
        return Nodes(*[field[kept] for field in self])


@dataclass(frozen=True)
class SplitRule:
    """Splits nodes on ``tried`` of ``width`` features, using ``weights`` as class weights."""

    width: int
    tried: int
    weights: tuple[float, float]
    max_depth: int
    min_split: int
    seed: int

    def candidates(self, tree_id: int, node_ids: np.ndarray) -> np.ndarray:
        """Sample each node's candidate features by hashing its id, so that all tasks agree."""
        salts = np.random.default_rng([self.seed, tree_id]).bit_generator.random_raw(
            self.width
        )
        hashes = node_ids.astype(np.uint64)[:, None] + salts
        for factor in (0xBF58476D1CE4E5B9, 0x94D049BB133111EB):
            hashes = (hashes ^ (hashes >> 30)) * np.uint64(factor)
        return hashes.argsort(axis=1)[:, : self.tried]

    def may_split(self, nodes: Nodes) -> np.ndarray:
        """Return a mask of nodes that contain both classes and meet the size and depth limits."""
        legit, fraud = nodes.counts.T
        below_max_depth = nodes.numbers < 2**self.max_depth - 1
        return (
            (legit > 0)
            & (fraud > 0)
            & (legit + fraud >= self.min_split)
            & below_max_depth
        )

    def split(
        self, node_ids: np.ndarray, candidates: np.ndarray, hists: np.ndarray
    ) -> tuple[Nodes, Nodes]:
        """Return the nodes with their best splits, and their children.

        ``hists`` holds sample counts indexed by node, candidate feature and code.
        """
        # Make nodes the last axis so each step runs over long contiguous ranges of memory.
        by_node = hists.reshape(len(node_ids), -1, BINS, 2)
        node_idx = np.arange(len(node_ids))
        left = by_node.transpose(2, 3, 1, 0).astype(float, order="C")
        for previous, current in pairwise(left):
            current += previous
        left = left.transpose(1, 2, 0, 3).reshape(2, -1, len(node_ids))
        parents = Nodes.unsplit(node_ids, left[:, -1].T.copy())
        impurity = self._impurity(*left)
        impurity += self._impurity(*(left[:, -1:] - left))
        best = impurity.argmin(axis=0)
        # A feature's last bin sends every row left, so it has the impurity of the unsplit node.
        is_split = self.may_split(parents) & (
            impurity[best, node_idx] < impurity[-1] * (1 - _ROUNDING_TOLERANCE)
        )
        feature = np.where(is_split, candidates[node_idx, best // BINS], UNSPLIT)
        left_counts = left[:, best, node_idx].T
        counts = np.stack([left_counts, parents.counts - left_counts], axis=1)[is_split]
        children = Nodes.unsplit(
            (2 * node_ids[is_split, None] + [1, 2]).ravel(), counts.reshape(-1, 2)
        )
        return Nodes(node_ids, parents.counts, feature, best % BINS), children

    def grow(self, tree_id: int, root_id: int, rows: np.ndarray) -> Iterator[Nodes]:
        """Grow the subtree at ``root_id`` from rows of codes, each ending in its sample count.

        Most row processing happens in a few large nodes. Each of those keeps its rows contiguous
        for sequential reads, so ``rows`` is reordered in place. The many small nodes are deferred
        to the end.
        """
        large = {root_id: np.ascontiguousarray(rows)}
        small = {}
        while large:
            node_ids = np.array(list(large))
            groups = list(large.values())
            candidates = self.candidates(tree_id, node_ids)
            hists = np.array(
                list(map(_build_row_histogram, groups, candidates.tolist()))
            )
            nodes, children = self.split(node_ids, candidates, hists)
            splittable = self.may_split(children)
            yield nodes
            yield children.where(~splittable)

            partitions, large = [], {}
            splits = zip(
                groups, nodes.feature.tolist(), nodes.last_bin.tolist(), strict=True
            )
            for group, feature, last_bin in splits:
                if feature != UNSPLIT:
                    partitions += _partition_rows(
                        group, group[:, feature].copy() > 2 * last_bin + 1
                    )
            for node_id, group in compress(
                zip(children.numbers.tolist(), partitions), splittable
            ):
                (large if len(group) >= _LARGE_NODE_ROWS else small)[node_id] = group
        if small:
            yield from self._grow_together(tree_id, small)

    def _grow_together(
        self, tree_id: int, rows_by_node: dict[int, np.ndarray]
    ) -> Iterator[Nodes]:
        """Grow the subtree of each node in ``rows_by_node``, processing the nodes in batches.

        Pending nodes are added as others finish, so the working set stays in the CPU cache.
        """
        rows = np.concatenate(list(rows_by_node.values()))
        pending = np.array(list(rows_by_node))
        flat_rows = rows.ravel()
        sizes = [len(group) for group in rows_by_node.values()]
        bounds, cursor = np.cumsum([0, *sizes]), 0
        (node_ids, node_idx, starts), draws = np.empty((3, 0), int), np.empty(0)
        while cursor < len(pending) or len(node_ids):
            stop = bounds[:-1].searchsorted(
                bounds[cursor] + _CACHED_ROWS - len(node_idx)
            )
            if stop > cursor:
                new_node_idx = len(node_ids) + np.arange(stop - cursor)
                node_ids = np.append(node_ids, pending[cursor:stop])
                node_idx = np.append(node_idx, new_node_idx.repeat(sizes[cursor:stop]))
                starts = np.append(
                    starts, np.arange(bounds[cursor], bounds[stop]) * rows.shape[1]
                )
                draws = np.append(draws, rows[bounds[cursor] : bounds[stop], -1])
                cursor = stop

            candidates = self.candidates(tree_id, node_ids)
            offsets = node_idx * CODES
            hists = []
            for feature in candidates.T:
                slots = feature.take(node_idx)
                slots += starts
                np.add(offsets, flat_rows.take(slots), out=slots)
                hists.append(
                    np.bincount(slots, draws, len(node_ids) * CODES).reshape(-1, CODES)
                )
            nodes, children = self.split(node_ids, candidates, np.stack(hists, axis=1))
            splittable = self.may_split(children)
            yield nodes
            yield children.where(~splittable)

            routes = np.full((len(node_ids), 2), -1)
            child_idx = np.where(splittable, splittable.cumsum() - 1, -1)
            routes[nodes.feature != UNSPLIT] = child_idx.reshape(-1, 2)
            codes = flat_rows.take(starts + np.maximum(nodes.feature, 0).take(node_idx))
            node_idx = routes.take(
                2 * node_idx + (codes > (2 * nodes.last_bin + 1).take(node_idx))
            )
            node_ids = children.numbers[splittable]
            active = (node_idx >= 0).nonzero()[0]
            node_idx = node_idx.take(active)
            starts = starts.take(active)
            draws = draws.take(active)

    def _impurity(self, legit: np.ndarray, fraud: np.ndarray) -> np.ndarray:
        """Return the weighted Gini impurity up to a constant factor, or 0 for an empty node."""
        weight = self.weights[0] * legit
        weight += self.weights[1] * fraud
        # Avoid division by zero; this is too small to change any non-zero weight.
        weight += np.finfo(float).tiny
        return np.divide(legit * fraud, weight, out=weight)


def build_histogram(codes: Sequence[np.ndarray], draws: np.ndarray) -> np.ndarray:
    """Sum the sample counts in ``draws`` by feature and code, given one code array per feature."""
    draws, hists = draws.astype(float), []
    while len(codes) > 1 and len(draws) >= _PAIRING_ROWS:
        first, second, *codes = codes
        pairs = (first.astype(np.uint16) >> 1) * CODES + second
        joint = np.bincount(pairs, draws, BINS * CODES).reshape(BINS, BINS, 2)
        hists += [(np.ones(BINS) @ joint).ravel(), joint.sum(axis=0).ravel()]
    return np.array(
        hists + [np.bincount(feature_codes, draws, CODES) for feature_codes in codes]
    )


def _partition_rows(
    rows: np.ndarray, goes_right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Partition ``rows`` in place into two views. Most splits are skewed, so few rows swap."""
    boundary = len(rows) - np.count_nonzero(goes_right)
    left, right = rows[:boundary], rows[boundary:]
    left_view, right_view = (
        side.view(f"V{rows[0].nbytes}").ravel() for side in (left, right)
    )
    to_right = goes_right[:boundary].nonzero()[0]
    to_left = (~goes_right[boundary:]).nonzero()[0]
    swap_buffer = left_view.take(to_right)
    left_view.put(to_right, right_view.take(to_left))
    right_view.put(to_left, swap_buffer)
    return left, right


def _build_row_histogram(rows: np.ndarray, features: Sequence[int]) -> np.ndarray:
    parts = (
        rows[start : start + _CACHED_ROWS].T
        for start in range(0, len(rows), _CACHED_ROWS)
    )
    return sum(
        build_histogram([part[feature] for feature in features], part[-1])
        for part in parts
    )
