"""Train random forests too large for Spark ML, which keeps trees on the driver during training.

The algorithm is the same: Gini splits over 32 quantile bins, on a Poisson bootstrap of all rows.
The work is distributed as in PLANET (Panda, Herbach, Basu and Bayardo, 2009):

1. Nodes with too many rows for one task are split using histograms, which are computed per block
   of rows and then aggregated. Only these few top nodes (the trunk) are collected to the driver.
2. Rows are then grouped by the subtree (branch) they reach below the trunk. Each subtree is built
   by a single task, which writes its nodes to shared storage.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial
from threading import BoundedSemaphore

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from txnrisk.frames import materialized, write_and_release
from txnrisk.functions.arrays import rebatch, to_list_array, to_matrix
from txnrisk.functions.gini import (
    BIN_BITS,
    BINS,
    UNSPLIT,
    Nodes,
    SplitRule,
    build_histogram,
)
from txnrisk.models.forest import Forest
from txnrisk.models.trees import LEAF, NODE_SCHEMA
from txnrisk.operators.sampling import count_classes
from txnrisk.schema import LABEL
from txnrisk.session import run_concurrently
from txnrisk.sources import storage

# Bounds on the number of bootstrap draws in a subtree built by a single task.
_SMALLEST_BRANCH = 50_000
_LARGEST_BRANCH = 2_000_000
_SHALLOW_DEPTH, _SHALLOW_BRANCHES = 12, 48

_BLOCK_ROWS, _UNPACKED_ROWS = 131_072, 8_192
_BINNING_ROWS_PER_CLASS = 5_000
_TASK_DRAWS = 2_000_000
_BINS_PER_WORD = 16 // BIN_BITS

# Limit how many batches shuffle rows at once, across all forests being trained concurrently.
_BATCH_TREES = 50
_BATCH_DRAWS = 60_000_000
_BATCHES_AT_ONCE = 3
_batch_slots = BoundedSemaphore(_BATCHES_AT_ONCE)

# A row is drawn once per threshold that its random 32-bit value exceeds, rarely five times or more.
_POISSON_CDF_THRESHOLDS = (
    2**32 * np.cumsum([1 / (math.e * math.factorial(k)) for k in range(12)])
).astype(np.uint32)
_USUAL_DRAWS = 5

_KEYS = ("tree_id", "node_no")
_KEY_SCHEMA = "tree_id bigint, node_no bigint"


def grow_by_subtrees(
    rows: DataFrame,
    n_trees: int,
    rule: SplitRule,
    features: Sequence[str],
    branch_draws: int | None = None,
    counts: Mapping[int, int] | None = None,
) -> Forest:
    """Train a forest on ``is_fraud`` and ``features``; ``branch_draws`` does not affect the result.

    An optional ``draws`` map column (tree ID to the row's draw count) replaces the bootstrap.
    Passing the class ``counts``, if known, saves a pass over the data.
    """
    spark = rows.sparkSession
    counts = counts or count_classes(rows)
    branch_draws = branch_draws or _max_subtree_draws(
        sum(counts.values()), rule.max_depth
    )
    builder = _ForestBuilder(
        rule, _quantile_bin_edges(rows, rule, counts), tuple(features), n_trees
    )
    folder = storage.resolve_run_folder(spark, "forest")
    with materialized(builder.blocks(rows)) as materialized_df:
        # Every task traverses every tree, so coalesce to avoid that overhead on tiny partitions.
        n_tasks = max(
            sum(counts.values()) // _BLOCK_ROWS + 1,
            spark.sparkContext.defaultParallelism,
        )
        blocks_df = materialized_df.coalesce(n_tasks)
        trees, top_nodes = builder.trunks(blocks_df, branch_draws)
        writer = spark.createDataFrame(top_nodes, NODE_SCHEMA).coalesce(1).write
        writer.parquet(f"{folder}/trunks")

        def write_batch(batch: Mapping[int, _PartialTree]) -> None:
            with _batch_slots:
                builder.write_branches(blocks_df, batch, f"{folder}/{min(batch)}")

        jobs = [partial(write_batch, batch) for batch in _batch_trees(trees)]
        run_concurrently(spark, jobs, _BATCHES_AT_ONCE)
    return Forest(
        spark.read.schema(NODE_SCHEMA).parquet(f"{folder}/*"), tuple(features)
    )


@dataclass
class _PartialTree:
    """A tree's current splits as (feature, last left bin), and the draws per frontier node."""

    splits: dict[int, tuple[int, int]] = field(default_factory=dict)
    ends: dict[int, float] = field(default_factory=lambda: {0: math.inf})

    def deal(
        self, columns: np.ndarray, draws: np.ndarray, threshold: int = 0
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each frontier node above ``threshold`` draws with its sampled row indices."""
        nodes_to_visit = {
            (frontier_node + 1 >> levels_up) - 1
            for frontier_node, size in self.ends.items()
            if size > threshold
            for levels_up in range((frontier_node + 1).bit_length())
        }
        stack = [(0, slice(None), draws > 0)]
        while stack:
            node, indices, mask = stack.pop()
            if node not in nodes_to_visit or not (count := np.count_nonzero(mask)):
                continue
            # A boolean mask is faster for dense selections, and an index array for sparse ones.
            if node in self.ends or count * 100 < len(mask):
                indices = (
                    np.flatnonzero(mask)
                    if isinstance(indices, slice)
                    else indices[mask]
                )
                mask = np.ones(count, bool)
            if node in self.ends:
                yield node, indices
            else:
                feature, last_bin = self.splits[node]
                right = mask & (columns[feature][indices] > 2 * last_bin + 1)
                stack += [
                    (2 * node + 1, indices, mask ^ right),
                    (2 * node + 2, indices, right),
                ]


@dataclass(frozen=True)
class _ForestBuilder:
    rule: SplitRule
    cuts: np.ndarray
    features: tuple[str, ...]
    n_trees: int

    def blocks(self, rows: DataFrame) -> DataFrame:
        """Encode each block as one row: bin/label codes by feature, any supplied draws by tree."""

        def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for index, block in enumerate(rebatch(batches, _BLOCK_ROWS)):
                bins = map(np.searchsorted, self.cuts, to_matrix(block["features"]).T)
                codes = 2 * np.array(list(bins), np.uint8) + block[
                    LABEL
                ].to_numpy().astype(bool)
                draws = (
                    self._by_tree(block["draws"])
                    if "draws" in block.column_names
                    else b""
                )
                block_no = TaskContext.get().partitionId() << 32 | index
                row = {"block_no": block_no, "codes": codes.tobytes(), "draws": draws}
                yield pa.RecordBatch.from_pylist([row])

        input_cols = [
            name for name in (LABEL, "features", "draws") if name in rows.columns
        ]
        return rows.select(input_cols).mapInArrow(
            encode, "block_no bigint, codes binary, draws binary"
        )

    def trunks(
        self, blocks_df: DataFrame, branch_draws: int
    ) -> tuple[dict[int, _PartialTree], pa.Table]:
        """Grow all trees one level per pass until no frontier node exceeds ``branch_draws``."""
        trees = {i: _PartialTree() for i in range(self.n_trees)}
        final_nodes = defaultdict(list)
        while trees_to_split := {
            i: tree
            for i, tree in trees.items()
            if max(tree.ends.values(), default=0) > branch_draws
        }:
            best_splits = self._split_crowded(
                blocks_df, trees_to_split, branch_draws
            ).collect()
            for tree in trees_to_split.values():
                tree.ends = {
                    node: size
                    for node, size in tree.ends.items()
                    if size <= branch_draws
                }
            for tree_id, *fields in best_splits:
                nodes, children = (
                    _build_nodes(*part) for part in (fields[:4], fields[4:])
                )
                can_split, tree = self.rule.may_split(children), trees[tree_id]
                final_nodes[tree_id] += [nodes, children.where(~can_split)]
                splits = zip(
                    nodes.feature.tolist(), nodes.last_bin.tolist(), strict=True
                )
                tree.splits.update(zip(nodes.numbers.tolist(), splits, strict=True))
                frontier = children.where(can_split)
                tree.ends.update(
                    zip(frontier.numbers.tolist(), frontier.counts.sum(axis=1).tolist())
                )
        return trees, pa.concat_tables(
            self._table(*item) for item in sorted(final_nodes.items())
        )

    def write_branches(
        self, blocks_df: DataFrame, trees: Mapping[int, _PartialTree], path: str
    ) -> None:
        """Shuffle rows (three bins per word) by frontier node, then build and write subtrees."""
        sizes = {
            (i, node): n for i, tree in trees.items() for node, n in tree.ends.items()
        }
        if not sizes:
            return
        cores = blocks_df.sparkSession.sparkContext.defaultParallelism
        n_tasks = max(math.ceil(sum(sizes.values()) / _TASK_DRAWS), cores // 2)
        task_by_subtree = _assign_subtrees_to_tasks(sizes, n_tasks)

        def route_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for blocks, columns in self._opened(batches):
                words = _pack(columns)
                for tree_id, tree in trees.items():
                    draws = np.concatenate(
                        [self._draws(block, tree_id) for block in blocks]
                    )
                    if records := [
                        {
                            "task": task_by_subtree[tree_id, node],
                            "tree_id": tree_id,
                            "node_no": node,
                            "words": words.take(indices, axis=0).tobytes(),
                            "draws": draws.take(indices).tobytes(),
                        }
                        for node, indices in tree.deal(columns, draws)
                    ]:
                        yield pa.RecordBatch.from_pylist(records)

        def build_subtree(key: tuple, records: pa.Table) -> pa.Table:
            _, tree_id, root = (part.as_py() for part in key)
            draws = _concat_binary_column(records["draws"], np.uint8)
            rows = _unpack(
                _concat_binary_column(records["words"], np.uint16),
                draws,
                self.rule.width,
            )
            return self._table(tree_id, list(self.rule.grow(tree_id, root, rows)))

        routed_df = blocks_df.mapInArrow(
            route_rows, f"task bigint, {_KEY_SCHEMA}, words binary, draws binary"
        )
        partitioned_df = routed_df.withColumn(
            "task", routed_df.task.cast("int")
        ).repartitionById(n_tasks, "task")
        by_subtree = partitioned_df.groupBy("task", *_KEYS)
        write_and_release(by_subtree.applyInArrow(build_subtree, NODE_SCHEMA), path)

    def _split_crowded(
        self, blocks_df: DataFrame, trees: Mapping[int, _PartialTree], threshold: int
    ) -> DataFrame:
        """Return the best split and children of each frontier node above ``threshold`` draws."""
        candidates = {}
        for tree_id, tree in trees.items():
            large_nodes = [node for node, size in tree.ends.items() if size > threshold]
            candidates[tree_id] = dict(
                zip(
                    large_nodes,
                    self.rule.candidates(tree_id, np.array(large_nodes)).tolist(),
                )
            )

        def compute_histograms(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            totals = defaultdict(int)
            for blocks, columns in self._opened(batches):
                for tree_id, tree in trees.items():
                    draws = np.concatenate(
                        [self._draws(block, tree_id) for block in blocks]
                    )
                    for node, indices in tree.deal(columns, draws, threshold):
                        codes = [
                            columns[feature].take(indices)
                            for feature in candidates[tree_id][node]
                        ]
                        totals[tree_id, node] += build_histogram(
                            codes, draws.take(indices)
                        )
            if totals:
                histograms = [
                    total.astype(np.int64).tobytes() for total in totals.values()
                ]
                yield pa.record_batch(
                    [*zip(*totals, strict=True), histograms], [*_KEYS, "tallies"]
                )

        def find_best_split(key: tuple, partials: pa.Table) -> pa.Table:
            tree_id = key[0].as_py()
            node_ids = np.array([key[1].as_py()])
            histogram = (
                _concat_binary_column(partials["tallies"], np.int64)
                .reshape(len(partials), -1)
                .sum(axis=0)
            )
            best_split = self.rule.split(
                node_ids, self.rule.candidates(tree_id, node_ids), histogram
            )
            fields = [
                to_list_array(values.reshape(1, -1).astype(int))
                for nodes in best_split
                for values in nodes
            ]
            return pa.table([[tree_id], *fields], ["tree_id", *names])

        names = [
            f"{prefix}_{name}" for prefix in ("own", "child") for name in Nodes._fields
        ]
        schema = ", ".join(
            ["tree_id bigint", *[f"{name} array<bigint>" for name in names]]
        )
        cores = blocks_df.sparkSession.sparkContext.defaultParallelism
        partials_df = blocks_df.mapInArrow(
            compute_histograms, f"{_KEY_SCHEMA}, tallies binary"
        )
        return (
            partials_df.repartition(cores, *_KEYS)
            .groupBy(*_KEYS)
            .applyInArrow(find_best_split, schema)
        )

    def _opened(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[tuple[list, np.ndarray]]:
        """Yield groups of blocks of at most ``_BLOCK_ROWS`` rows, with their concatenated codes."""
        blocks, parts = [], []
        for batch in batches:
            for block in batch.to_pylist():
                codes = np.frombuffer(block["codes"], np.uint8).reshape(
                    self.rule.width, -1
                )
                if sum(part.shape[1] for part in (*parts, codes)) > _BLOCK_ROWS:
                    yield blocks, np.hstack(parts)
                    blocks, parts = [], []
                blocks.append(block)
                parts.append(codes)
        if blocks:
            yield blocks, np.hstack(parts)

    def _by_tree(self, draws: pa.ChunkedArray) -> bytes:
        """Serialize the ``draws`` map column as a matrix with one row of draw counts per tree."""
        entries_type = pa.list_(
            pa.struct([draws.type.key_field, draws.type.item_field])
        )
        entries = pa.concat_arrays([chunk.cast(entries_type) for chunk in draws.chunks])
        tree_ids, counts = (part.to_numpy() for part in entries.flatten().flatten())
        matrix = np.zeros((self.n_trees, len(entries)), np.uint8)
        matrix[tree_ids, entries.value_parent_indices().to_numpy()] = counts
        return matrix.tobytes()

    def _draws(self, block: dict, tree_id: int) -> np.ndarray:
        """Return a tree's draw count per row of a block. Bootstraps are recomputed, not stored."""
        n_rows = len(block["codes"]) // self.rule.width
        if block["draws"]:
            return np.frombuffer(block["draws"], np.uint8, n_rows, tree_id * n_rows)
        rng = np.random.default_rng([self.rule.seed, tree_id, 1, block["block_no"]])
        random_values = rng.bit_generator.random_raw(n_rows // 2 + 1).view(np.uint32)[
            :n_rows
        ]
        draws = sum(
            (random_values > threshold).view(np.uint8)
            for threshold in _POISSON_CDF_THRESHOLDS[:_USUAL_DRAWS]
        )
        tail_indices = np.flatnonzero(draws == _USUAL_DRAWS)
        draws[tail_indices] = np.searchsorted(
            _POISSON_CDF_THRESHOLDS, random_values[tail_indices]
        )
        return draws

    def _table(self, tree_id: int, node_batches: Sequence[Nodes]) -> pa.Table:
        node_ids, counts, feature, last_bin = map(
            np.concatenate, zip(*node_batches, strict=True)
        )
        is_split = feature != UNSPLIT
        return pa.table(
            {
                "tree_id": np.full(len(node_ids), tree_id),
                "node_no": node_ids,
                "left_no": np.where(is_split, 2 * node_ids + 1, LEAF),
                "right_no": np.where(is_split, 2 * node_ids + 2, LEAF),
                "feature": pa.array(["", *self.features]).take(feature + 1),
                "cut": np.where(is_split, self.cuts[feature, last_bin], 0.0),
                "legit_weight": counts[:, 0] * float(self.rule.weights[0]),
                "fraud_weight": counts[:, 1] * float(self.rule.weights[1]),
                "row_count": counts.sum(axis=1).astype(np.int64),
            }
        )


def _max_subtree_draws(rows: int, max_depth: int) -> int:
    """Return the maximum number of draws in a subtree.

    A deep tree eventually shuffles nearly all its rows, so shuffling early saves passes. A shallow
    tree needs few passes anyway, and those assign most rows to leaves without shuffling them.
    """
    if max_depth > _SHALLOW_DEPTH:
        return _LARGEST_BRANCH
    return min(max(rows // _SHALLOW_BRANCHES, _SMALLEST_BRANCH), _LARGEST_BRANCH)


def _batch_trees(trees: Mapping[int, _PartialTree]) -> list[dict[int, _PartialTree]]:
    """Batch trees to bound the draws shuffled per batch. An oversized tree gets its own batch."""
    batches, capacity = [], -1
    for tree_id, tree in trees.items():
        draws = sum(tree.ends.values())
        if draws > capacity or len(batches[-1]) == _BATCH_TREES:
            batches.append({})
            capacity = _BATCH_DRAWS
        batches[-1][tree_id] = tree
        capacity -= draws
    return batches


def _assign_subtrees_to_tasks(
    sizes: Mapping[tuple[int, int], float], n_tasks: int
) -> dict[tuple[int, int], int]:
    """Greedily assign each subtree, largest first, to the task with the fewest draws."""
    loads, task_by_subtree = np.zeros(n_tasks), {}
    for subtree in sorted(sizes, key=sizes.get, reverse=True):
        task_by_subtree[subtree] = int(loads.argmin())
        loads[task_by_subtree[subtree]] += sizes[subtree]
    return task_by_subtree


def _quantile_bin_edges(
    rows: DataFrame, rule: SplitRule, counts: Mapping[int, int]
) -> np.ndarray:
    """Estimate the upper edges of each feature's weighted quantile bins from a bounded sample."""
    fractions = {
        label: min(_BINNING_ROWS_PER_CLASS / max(n, 1), 1.0)
        for label, n in counts.items()
    }
    sample = (
        rows.select(LABEL, "features").sampleBy(LABEL, fractions, rule.seed).toArrow()
    )
    labels = sample[LABEL].to_numpy().astype(int)
    sizes = np.ones(2) if "draws" in rows.columns else np.array([counts[0], counts[1]])
    weights = (sizes * rule.weights)[labels] / np.bincount(labels)[labels]
    edges = np.full((rule.width, BINS), np.inf)
    for feature_edges, column in zip(
        edges, to_matrix(sample["features"]).T, strict=True
    ):
        values, inverse = np.unique(column, return_inverse=True)
        indices = np.arange(len(values) - 1)
        if len(values) > BINS:
            cum_weights = np.bincount(inverse, weights).cumsum()[:-2]
            indices = np.unique(
                np.searchsorted(cum_weights, np.arange(1, BINS) * weights.sum() / BINS)
            )
        feature_edges[: len(indices)] = values[indices] / 2 + values[indices + 1] / 2
    return edges


def _pack(columns: np.ndarray) -> np.ndarray:
    """Bit-pack per-feature codes into 16-bit words per row, with the label after the last bin."""
    n_features, n_rows = columns.shape
    bins = np.zeros(
        ((n_features // _BINS_PER_WORD + 1) * _BINS_PER_WORD, n_rows), np.uint16
    )
    bins[:n_features], bins[n_features] = columns >> 1, columns[0] & 1
    words = sum(bins[i::_BINS_PER_WORD] << i * BIN_BITS for i in range(_BINS_PER_WORD))
    return np.ascontiguousarray(words.T)


def _unpack(words: np.ndarray, draws: np.ndarray, n_features: int) -> np.ndarray:
    """Unpack words into rows of codes, with the draw count as the last column."""
    words = words.reshape(len(draws), -1)
    rows = np.empty((len(draws), n_features + 1), np.uint8)
    for start in range(0, len(rows), _UNPACKED_ROWS):
        row_slice = slice(start, start + _UNPACKED_ROWS)
        chunk = np.ascontiguousarray(words[row_slice].T)
        bins = np.empty((len(chunk) * _BINS_PER_WORD, chunk.shape[1]), np.uint8)
        for i in range(_BINS_PER_WORD):
            bins[i::_BINS_PER_WORD] = chunk >> i * BIN_BITS
        bins &= BINS - 1
        rows[row_slice, :n_features], rows[row_slice, n_features] = (
            2 * bins[:n_features] + bins[n_features]
        ).T, draws[row_slice]
    return rows


def _build_nodes(node_ids: list, counts: list, feature: list, last_bin: list) -> Nodes:
    node_ids, feature, last_bin = (
        np.array(part, int) for part in (node_ids, feature, last_bin)
    )
    return Nodes(node_ids, np.array(counts, float).reshape(-1, 2), feature, last_bin)


def _concat_binary_column(column: pa.ChunkedArray, dtype: type) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), dtype)
