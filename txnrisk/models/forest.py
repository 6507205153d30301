"""A forest represented as a node table, the format used to store, serve and explain models."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property, reduce
from typing import ClassVar

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession, Window
from pyspark.sql import functions as F

from txnrisk.errors import ModelNotFoundError
from txnrisk.frames import create_local_df, materialize
from txnrisk.functions.arrays import (
    map_feature_blocks,
    map_features,
    to_list_array,
    to_matrix,
)
from txnrisk.functions.metrics import safe_divide
from txnrisk.models.trees import LEAF, Trees
from txnrisk.schema import FEATURES
from txnrisk.sources.tables import read_model_table, write_table

# Maximum number of nodes collected and broadcast at a time. A packed node takes about two bytes.
SHARD_NODES = 40_000_000

# Above this node count, tasks pack the trees and unpack only one at a time.
PLAIN_NODES = 200_000
_ROWS_PER_UNPACKING = 200_000
_ROWS_AT_ONCE = 10_000
_SCORED_AT_ONCE = 100_000
_NODES_PER_TASK = 1_000_000
_ROWS_PER_TASK = 100_000

TreeKernel = Callable[[Trees, np.ndarray], np.ndarray]


@dataclass(frozen=True, eq=False)
class Forest:
    """A tree ensemble that scores a payment as the mean fraud fraction of the leaves it reaches."""

    TABLE: ClassVar[str] = "forest_nodes"

    nodes: DataFrame
    features: tuple[str, ...] = FEATURES
    shard_nodes: int = SHARD_NODES

    @classmethod
    def load(cls, spark: SparkSession, folder: str, features: Sequence[str]) -> Forest:
        """Load a forest from the node table in ``folder``."""
        return cls(read_model_table(spark, folder, cls.TABLE), tuple(features))

    def save(self, spark: SparkSession, folder: str) -> None:
        """Write one row per node."""
        write_table(self.nodes, folder, self.TABLE)

    @cached_property
    def tree_sizes(self) -> dict[int, int]:
        """The number of nodes in each tree, in ascending ``tree_id`` order."""
        sizes = dict(sorted(self.nodes.groupBy("tree_id").count().collect()))
        if not sizes:
            raise ModelNotFoundError("The stored model has no trees")
        return sizes

    def score(self, prepared_df: DataFrame) -> DataFrame:
        """Add ``score``, without a shuffle if the forest fits into one broadcast."""
        summed_df = self.sum_over_trees(
            prepared_df, Trees.score_sums, "score", _SCORED_AT_ONCE
        )
        return summed_df.withColumn("score", F.col("score")[0] / len(self.tree_sizes))

    def sum_over_trees(
        self,
        prepared_df: DataFrame,
        kernel: TreeKernel,
        output_col: str,
        batch_size: int = _ROWS_AT_ONCE,
    ) -> DataFrame:
        """Add the array column ``output_col``: each row's ``kernel`` output summed over all trees.

        A forest too large for one broadcast is applied one shard of whole trees at a time, and
        executors hold only that shard. The input is materialized once, and each shard materializes
        only row IDs and partial sums. A stream must therefore be scored per micro-batch. For packed
        trees, each ``kernel`` call processes up to ``batch_size`` rows.
        """
        shards = self._shards()
        if len(shards) == 1:
            return prepared_df.withColumn(
                output_col, self._apply(kernel, self._whole, batch_size)
            )

        # Materialize the generated row IDs so that they are stable across shards.
        indexed_df = materialize(
            prepared_df.withColumn("_row", F.monotonically_increasing_id())
        )
        partial_dfs = []
        for shard_id, tree_ids in enumerate(shards):
            trees = self._broadcast(
                self.nodes.where(F.col("tree_id").between(tree_ids[0], tree_ids[-1]))
            )
            partial_sum = F.struct(
                F.lit(shard_id), self._apply(kernel, trees, batch_size).alias("sums")
            )
            partial_dfs.append(
                materialize(indexed_df.select("_row", partial_sum.alias("part")))
            )
            trees.destroy()
        totals_df = _sum_partials(
            reduce(DataFrame.union, partial_dfs), len(shards), output_col
        )
        return indexed_df.drop(output_col).join(totals_df, "_row").drop("_row")

    def sums_of_few(
        self, prepared_df: DataFrame, kernel: TreeKernel, output_col: str
    ) -> DataFrame:
        """Return only the ``sum_over_trees`` column, for inputs small relative to the forest.

        Rows are replicated to each group of trees, so a large forest is never collected, and
        ``kernel`` also has access to the weights and counts of internal nodes.
        """
        if self._is_small:
            return self.sum_over_trees(prepared_df, kernel, output_col).select(
                output_col
            )
        indexed_df = materialize(
            prepared_df.selectExpr("features", "monotonically_increasing_id() AS _row")
        )
        n_tree_buckets = self._tree_tasks
        n_row_buckets = max(math.ceil(indexed_df.count() / _ROWS_PER_TASK), 1)
        features = self.features

        def apply_kernel(rows: pa.Table, nodes: pa.Table) -> pa.Table:
            sums = pa.array([], pa.list_(pa.float64()))
            if rows.num_rows and nodes.num_rows:
                points = to_matrix(rows["features"])
                sums = to_list_array(kernel(Trees.from_nodes(nodes, features), points))
            return rows.select(["_row", "group"])[: len(sums)].append_column(
                "sums", sums
            )

        def bucket_and_replicate(
            df: DataFrame, key: str, bucket_col: str, replica_col: str
        ) -> GroupedData:
            sizes = {"group": n_tree_buckets, "lane": n_row_buckets}
            replicated_df = df.selectExpr(
                "*",
                f"int(pmod({key}, {sizes[bucket_col]})) AS {bucket_col}",
                f"explode(sequence(0, {sizes[replica_col] - 1})) AS {replica_col}",
            )
            return replicated_df.repartition(
                2 * n_tree_buckets * n_row_buckets, *sizes
            ).groupBy(*sizes)

        partials_df = (
            bucket_and_replicate(indexed_df, "_row", "lane", "group")
            .cogroup(bucket_and_replicate(self.nodes, "tree_id", "group", "lane"))
            .applyInArrow(apply_kernel, "_row bigint, group int, sums array<double>")
            .selectExpr("_row", "struct(group, sums) AS part")
        )
        return _sum_partials(partials_df, n_tree_buckets, output_col).select(output_col)

    def importances(self) -> DataFrame:
        """Return ``feature, importance``: the mean per-tree share of weighted Gini decrease."""
        nodes_df = self.nodes.withColumn(
            "impurity",
            F.expr("2 * legit_weight * fraud_weight / (legit_weight + fraud_weight)"),
        )
        # Each child contributes half its parent's impurity, minus its own, to the split's gain.
        parent_impurity_df = nodes_df.where(F.col("left_no") != LEAF).selectExpr(
            "tree_id",
            "explode(array(left_no, right_no)) AS node_no",
            "feature",
            "impurity / 2 AS half",
        )
        gains_df = (
            parent_impurity_df.join(
                nodes_df.select("tree_id", "node_no", "impurity"),
                ["tree_id", "node_no"],
            )
            .groupBy("tree_id", "feature")
            .agg(F.expr("greatest(sum(half - impurity), 0) AS credit"))
        )
        tree_total = F.sum("credit").over(Window.partitionBy("tree_id"))
        shares_df = gains_df.select(
            "feature", safe_divide(F.col("credit"), tree_total).alias("share")
        )
        zeros = [(name, 0.0) for name in self.features]
        defaults_df = create_local_df(
            self.nodes.sparkSession, zeros, "feature string, share double"
        )
        summed_df = (
            shares_df.union(defaults_df)
            .groupBy("feature")
            .agg(F.sum("share").alias("share"))
        )
        # A tree's shares sum to 1, or to 0 if none of its splits reduces impurity.
        n_trees_with_gain = F.rint(F.sum("share").over(Window.partitionBy()))
        return summed_df.select(
            "feature",
            safe_divide(F.col("share"), n_trees_with_gain).alias("importance"),
        )

    def without_splits_below(self, min_split: int) -> Forest:
        """Return a pruned forest in which nodes with fewer than ``min_split`` rows are leaves."""
        is_split = (F.col("left_no") != LEAF) & (F.col("row_count") >= min_split)
        # Row counts decrease with depth, so a node is kept if and only if its parent still splits.
        retained_keys_df = self.nodes.select(
            "tree_id",
            F.explode(
                F.array(
                    F.when(F.col("node_no") == 0, 0),
                    F.when(is_split, F.col("left_no")),
                    F.when(is_split, F.col("right_no")),
                )
            ).alias("node_no"),
        )
        leaf_values = {"left_no": LEAF, "right_no": LEAF, "feature": "", "cut": 0.0}
        pruned_df = self.nodes.join(
            retained_keys_df, ["tree_id", "node_no"], "left_semi"
        ).withColumns(
            {
                name: F.when(is_split, F.col(name)).otherwise(value)
                for name, value in leaf_values.items()
            }
        )
        return Forest(materialize(pruned_df), self.features, self.shard_nodes)

    @cached_property
    def _whole(self) -> Broadcast:
        return self._broadcast(self.nodes)

    def _shards(self) -> list[list[int]]:
        """The ids of the trees, in runs that each fit into one broadcast."""
        shards, capacity = [], 0
        for tree_id, size in self.tree_sizes.items():
            if size > capacity:
                shards.append([])
                capacity = self.shard_nodes
            shards[-1].append(tree_id)
            capacity -= size
        return shards

    @property
    def _is_small(self) -> bool:
        return sum(self.tree_sizes.values()) <= PLAIN_NODES

    def _broadcast(self, nodes_df: DataFrame) -> Broadcast:
        spark = nodes_df.sparkSession
        features = self.features
        if self._is_small:
            # Use a plain tuple so the arrays can be unpickled where this package is not installed.
            return spark.sparkContext.broadcast(
                tuple(Trees.from_nodes(nodes_df.toArrow(), features))
            )

        def pack_tree(tree: pa.Table) -> pa.Table:
            packed, error_message = b"", ""
            try:
                packed = Trees.from_nodes(tree, features).pack()
            except ModelNotFoundError as error:
                error_message = str(error)
            tree_id = tree["tree_id"][0].as_py()
            return pa.table(
                {"tree_id": [tree_id], "packed": [packed], "fault": [error_message]}
            )

        by_tree = nodes_df.repartition(self._tree_tasks, "tree_id").groupBy("tree_id")
        packed_trees = by_tree.applyInArrow(
            pack_tree, "tree_id bigint, packed binary, fault string"
        ).toArrow()
        if error_message := max(packed_trees["fault"].to_pylist()):
            raise ModelNotFoundError(error_message)
        return spark.sparkContext.broadcast(
            packed_trees.sort_by("tree_id")["packed"].to_pylist()
        )

    @property
    def _tree_tasks(self) -> int:
        tasks_by_size = sum(self.tree_sizes.values()) // _NODES_PER_TASK
        cores = self.nodes.sparkSession.sparkContext.defaultParallelism
        return min(max(tasks_by_size, cores), len(self.tree_sizes))

    def _apply(self, kernel: TreeKernel, shard: Broadcast, batch_size: int) -> Column:
        if self._is_small:
            return map_features(
                lambda points: to_list_array(kernel(Trees(*shard.value), points)),
                "array<double>",
            )

        def apply_packed_trees(points: np.ndarray) -> pa.Array:
            batches = np.split(points, range(batch_size, len(points), batch_size))
            # Kernels read by column. Convert to column-major once to avoid a copy for every tree.
            batches = [np.asfortranarray(batch) for batch in batches]
            trees = map(Trees.unpack, shard.value)
            return to_list_array(
                sum(
                    np.vstack([kernel(tree, batch) for batch in batches])
                    for tree in trees
                )
            )

        return map_feature_blocks(
            apply_packed_trees, "array<double>", _ROWS_PER_UNPACKING
        )


def _sum_partials(
    partials_df: DataFrame, n_partials: int, output_col: str
) -> DataFrame:
    """Add each row's partial sums in a fixed order, so floating-point rounding is deterministic."""
    sorted_sums = F.sort_array(F.collect_list("part"))["sums"]
    total = F.reduce(
        F.slice(sorted_sums, 2, n_partials),
        sorted_sums[0],
        lambda acc, x: F.zip_with(acc, x, lambda left, right: left + right),
    )
    return partials_df.groupBy("_row").agg(total.alias(output_col))
