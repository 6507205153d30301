"""Decision trees as flat arrays, the form in which tasks apply them to batches of rows."""

from __future__ import annotations

import pickle
import zlib
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from txnrisk.errors import ModelNotFoundError

LEAF = -1

# From this many rows on, it pays to send the rows of one node on by themselves.
_MANY_ROWS = 2_048

# One row per node. A record goes left when its feature is at most the cut.
NODE_SCHEMA = (
    "tree_id bigint, node_no bigint, left_no bigint, right_no bigint, feature string, cut double, "
    "legit_weight double, fraud_weight double, row_count bigint"
)


class Trees(NamedTuple):
    """Whole trees. The first two arrays have an entry per tree and the others one per node."""

    tree_ids: np.ndarray
    roots: np.ndarray
    children: np.ndarray
    feature: np.ndarray
    cut: np.ndarray
    fraud_share: np.ndarray
    depth: np.ndarray
    row_count: np.ndarray | None

    @classmethod
    def from_nodes(cls, nodes: pa.Table, features: Sequence[str]) -> Trees:
        """Link the rows of a node table. A leaf becomes its own child on both sides."""
        nodes = nodes.sort_by([("tree_id", "ascending"), ("node_no", "ascending")])
        column = {
            name: nodes[name].to_numpy()
            for name in nodes.column_names
            if name != "feature"
        }
        tree_ids, tree_no = np.unique(column["tree_id"], return_inverse=True)
        stride = column["node_no"].max() + 1
        keys = tree_no * stride + column["node_no"]
        is_leaf = column["left_no"] == LEAF
        child_nos = np.column_stack([column["left_no"], column["right_no"]])
        child_nos[is_leaf] = column["node_no"][is_leaf, None]
        child_keys = tree_no[:, None] * stride + child_nos
        roots = np.flatnonzero(column["node_no"] == 0)
        feature = (
            pc.index_in(nodes["feature"], pa.array(features)).fill_null(-1).to_numpy()
        )
        linked = child_nos.max() < stride and np.isin(child_keys, keys).all()
        if not linked or len(roots) != len(tree_ids) or (feature[~is_leaf] < 0).any():
            raise ModelNotFoundError(
                "The stored model is incomplete: nodes or features are absent"
            )

        children = np.searchsorted(keys, child_keys)
        depth = np.zeros(len(keys), dtype=np.int32)
        level = roots
        while len(level := level[~is_leaf[level]]):
            depth[children[level]] = depth[level, None] + 1
            level = children[level].ravel()
        return cls(
            tree_ids,
            roots,
            children,
            np.maximum(feature, 0).astype(np.intp),
            column["cut"],
            column["fraud_weight"] / (column["legit_weight"] + column["fraud_weight"]),
            depth,
            column.get("row_count"),
        )

    @classmethod
    def unpack(cls, packed: bytes) -> Trees:
        """Packed trees, which know no row counts, and fraud shares only for their leaves."""
        tree_ids, roots, is_split, *coded = pickle.loads(zlib.decompress(packed))
        steps, tests, shares, depth = (values.take(places) for values, places in coded)
        splits = np.flatnonzero(is_split)
        size = len(is_split)
        children = np.arange(size).repeat(2).reshape(-1, 2)
        feature = np.zeros(size, np.intp)
        cut = np.zeros(size)
        fraud_share = np.zeros(size)
        children[splits] = steps.cumsum().reshape(-1, 2)
        feature[splits], cut[splits], fraud_share[~is_split] = (
            tests.real,
            tests.imag,
            shares,
        )
        return cls(tree_ids, roots, children, feature, cut, fraud_share, depth, None)

    def pack(self) -> bytes:
        """What scoring and explaining need, in a few bytes per node and without any rounding."""
        is_split = self.children[:, 0] != np.arange(len(self.cut))
        steps = np.diff(self.children[is_split].ravel(), prepend=0)
        # As one complex number, a feature and its cut share an entry among the distinct values.
        tests = (
            np.column_stack([self.feature, self.cut])[is_split].view(complex).ravel()
        )
        coded = []
        for column in (steps, tests, self.fraud_share[~is_split], self.depth):
            values, places = np.unique(column, return_inverse=True)
            coded.append((values, places.astype(np.min_scalar_type(len(values)))))
        return zlib.compress(
            pickle.dumps((self.tree_ids, self.roots, is_split, *coded))
        )

    def leaves(self, points: np.ndarray) -> Iterator[np.ndarray]:
        """For one tree after another, the leaf in which each row of ``points`` ends."""
        columns = np.ascontiguousarray(points.T)
        sizes = np.diff(self.roots, append=len(self.cut))
        for root, size in zip(self.roots, sizes, strict=True):
            if 1 < size <= 256:
                yield self._test_all_splits(columns, root, size)
            else:
                yield self._descend(columns, root)

    def score_sums(self, points: np.ndarray) -> np.ndarray:
        """Each row's fraud shares added up over the trees, as a matrix of one column."""
        return sum(self.fraud_share.take(leaf) for leaf in self.leaves(points))[:, None]

    def shares_when_stopped(self, max_depth: int, min_split: int) -> np.ndarray:
        """The fraud share that each node's rows would get had growing stopped at these limits."""
        shares = self.fraud_share.copy()
        stopped = (self.depth >= max_depth) | (self.row_count < min_split)
        for depth in range(self.depth.max()):
            parents = np.flatnonzero(stopped & (self.depth == depth))
            shares[self.children[parents]] = shares[parents, None]
        return shares

    def _descend(self, columns: np.ndarray, root: int) -> np.ndarray:
        """Move all rows down a tree together, now and then leaving behind those that arrived."""
        cells = columns.ravel()
        steps = self.children.ravel()
        count = columns.shape[1]
        leaf, (moving, node) = np.empty(count, np.intp), self._disperse(columns, root)
        while len(moving):
            leaf[moving] = node
            onward = np.flatnonzero(steps.take(2 * node) != node)
            moving = moving.take(onward)
            node = node.take(onward)
            for _ in range(3):
                slots = self.feature.take(node) * count + moving
                node = steps.take(2 * node + (cells.take(slots) > self.cut.take(node)))
        return leaf

    def _disperse(
        self, columns: np.ndarray, root: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """All row numbers, each with the first node on its way that is a leaf or has few rows.

        Until then the rows of a node are compared with its cut at once, and none has to look up
        its own feature, cut and child.
        """
        waiting = [(root, np.arange(columns.shape[1]))]
        ends = {}
        while waiting:
            node, rows = waiting.pop()
            if len(rows) < _MANY_ROWS or self.children[node, 0] == node:
                ends[node] = rows
                continue
            left, right = self.children[node].tolist()
            goes_right = columns[self.feature[node]].take(rows) > self.cut[node]
            waiting += [
                (left, rows.compress(~goes_right)),
                (right, rows.compress(goes_right)),
            ]
        lists = list(ends.values())
        return np.concatenate(lists), np.repeat(
            list(ends), [len(rows) for rows in lists]
        )

    def _test_all_splits(self, columns: np.ndarray, root: int, size: int) -> np.ndarray:
        """Settle a small tree from its leaves upwards, with one byte per row and node.

        Comparing whole columns at every split is several times quicker here than looking up a
        different split for each row.
        """
        own = slice(root, root + size)
        children = (self.children[own] - root).tolist()
        feature = self.feature[own].tolist()
        cut = self.cut[own].tolist()

        def leaf_under(node: int) -> np.ndarray | np.uint8:
            left, right = children[node]
            if left == node:
                return np.uint8(node)
            goes_right = (columns[feature[node]] > cut[node]).view(np.uint8)
            if_left = leaf_under(left)
            return if_left ^ (goes_right * (if_left ^ leaf_under(right)))

        return root + leaf_under(0)
