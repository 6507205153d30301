"""Tests for distributed forest training, which grows subtrees on the executors for large inputs."""

import tracemalloc
from pathlib import Path

import numpy as np
import pandas as pd
import pytest

from tests.support import brute_force
from tests.support.frames import create_prepared_df
from txnrisk.functions import gini
from txnrisk.functions.gini import SplitRule
from txnrisk.models import branches, weighted_trees
from txnrisk.models.branches import grow_by_subtrees
from txnrisk.models.weighted_trees import ForestSettings, fit_forest, fit_tree
from txnrisk.sources.storage import get_shared_folder

FEATURE_NAMES = ("a", "b", "c", "d")


def generate_training_data(n_rows: int, seed: int = 0) -> tuple[np.ndarray, np.ndarray]:
    rng = np.random.default_rng(seed)
    labels = (rng.random(n_rows) < 0.1).astype(int)
    return rng.normal(size=(n_rows, 4)) + np.outer(labels, [2, -2, 0, 0]), labels


def collect_nodes(forest) -> pd.DataFrame:
    return forest.nodes.toPandas().sort_values(
        ["tree_id", "node_no"], ignore_index=True
    )


@pytest.fixture
def many_rows(spark, monkeypatch):
    """Return a training set large enough that no tree may be grown on the driver."""
    monkeypatch.delattr(weighted_trees, "RandomForestClassifier")
    return create_prepared_df(spark, *generate_training_data(80_000)).coalesce(2)


def test_large_input_grows_unpruned_trees_on_full_size_bootstrap_samples(
    spark, many_rows
):
    forest = fit_forest(many_rows, ForestSettings(n_trees=26), features=FEATURE_NAMES)
    nodes = collect_nodes(forest)
    roots = nodes[nodes.node_no == 0]
    leaves = nodes[nodes.left_no == -1]
    assert roots.tree_id.tolist() == list(range(26)) and roots.row_count.nunique() > 20
    np.testing.assert_allclose(roots.row_count, 80_000, rtol=0.02)
    np.testing.assert_allclose(
        roots[["legit_weight", "fraud_weight"]], 40_000, rtol=0.05
    )
    assert (
        leaves.groupby("tree_id").row_count.sum().tolist() == roots.row_count.tolist()
    )
    assert leaves.row_count.min() == 1
    holdout_pdf = forest.score(
        create_prepared_df(spark, *generate_training_data(2_000, seed=1))
    ).toPandas()
    assert brute_force.roc_auc(holdout_pdf.is_fraud, holdout_pdf.score) > 0.93


def test_subtree_training_matches_spark_ml_splits(spark):
    points, labels = generate_training_data(3_000)
    train_df = create_prepared_df(spark, points.round(), labels).coalesce(2)
    rule = SplitRule(
        4, 4, tuple(1_500 / np.bincount(labels)), max_depth=4, min_split=2, seed=0
    )
    unit_weight_df = train_df.selectExpr("*", "map(0, 1) AS draws")
    actual_nodes = collect_nodes(
        grow_by_subtrees(unit_weight_df, 1, rule, FEATURE_NAMES, branch_draws=500)
    )
    spark_ml_nodes = collect_nodes(
        fit_tree(train_df, max_depth=4, features=FEATURE_NAMES)
    )

    def get_splits(nodes: pd.DataFrame) -> set:
        splits = nodes[nodes.left_no != -1].loc[:, "feature":].round(6)
        return set(splits.itertuples(index=False))

    # Spark ML prunes splits that do not change the prediction.
    assert len(get_splits(spark_ml_nodes)) > 5 and get_splits(
        spark_ml_nodes
    ) <= get_splits(actual_nodes)


def test_trees_are_independent_of_subtree_size_and_limits_only_prune(spark):
    train_df = create_prepared_df(spark, *generate_training_data(2_000)).coalesce(2)
    unpruned_forest = grow_by_subtrees(
        train_df, 3, SplitRule(4, 2, (1, 9), 30, 2, 7), FEATURE_NAMES
    )
    rule = SplitRule(4, 2, (1, 9), 6, 10, 7)
    coarse_nodes, fine_nodes = (
        collect_nodes(grow_by_subtrees(train_df, 3, rule, FEATURE_NAMES, n))
        for n in (5_000, 12)
    )
    pd.testing.assert_frame_equal(coarse_nodes, fine_nodes)
    points = generate_training_data(200, seed=1)[0]
    np.testing.assert_array_equal(
        brute_force.forest_scores(fine_nodes, points, FEATURE_NAMES),
        brute_force.forest_scores(
            collect_nodes(unpruned_forest), points, FEATURE_NAMES, 6, 10
        ),
    )


@pytest.mark.parametrize("labels", [[0, 0], [0, 1]], ids=["one class", "equal rows"])
def test_root_is_leaf_when_no_split_reduces_impurity(spark, labels):
    train_df = create_prepared_df(spark, np.ones((100, 4)), labels * 50).coalesce(1)
    forest = grow_by_subtrees(
        train_df, 2, SplitRule(4, 2, (1, 1), 30, 2, 0), FEATURE_NAMES
    )
    assert forest.tree_sizes == {0: 1, 1: 1}


def test_large_node_optimisation_builds_same_tree_with_fewer_histogram_updates(
    monkeypatch,
):
    points, labels = generate_training_data(60_000)
    bin_codes = 2 * np.clip(4 * points + 16, 0, 31).astype(int) + labels[:, None]
    sample_counts = np.random.default_rng(1).integers(1, 4, len(labels), np.uint8)
    rows = np.column_stack([bin_codes, sample_counts]).astype(np.uint8)
    original_bincount = np.bincount

    def grow_and_count_updates() -> tuple[np.ndarray, int]:
        input_sizes = []

        def spy_bincount(bin_indices, *args):
            input_sizes.append(len(bin_indices))
            return original_bincount(bin_indices, *args)

        monkeypatch.setattr(np, "bincount", spy_bincount)
        node_batches = SplitRule(4, 3, (1, 9), 30, 2, 7).grow(0, 0, rows)
        nodes = np.vstack([np.column_stack(batch) for batch in node_batches])
        return nodes[nodes[:, 0].argsort()], sum(input_sizes)

    nodes, updates = grow_and_count_updates()
    assert nodes[0, 1:3].tolist() == original_bincount(labels, sample_counts).tolist()
    monkeypatch.setattr(gini, "_LARGE_NODE_ROWS", np.inf)
    monkeypatch.setattr(gini, "_PAIRING_ROWS", np.inf)
    baseline_nodes, baseline_updates = grow_and_count_updates()
    np.testing.assert_array_equal(nodes, baseline_nodes)
    assert len(nodes) > 1_000 and updates < 0.95 * baseline_updates


def test_shallow_trees_respect_subtree_and_batch_size_limits(many_rows, monkeypatch):
    batches = []
    monkeypatch.setattr(branches, "_SMALLEST_BRANCH", 8_000)
    monkeypatch.setattr(branches, "_BATCH_DRAWS", 40_000)
    monkeypatch.setattr(
        branches._ForestBuilder, "write_branches", lambda *args: batches.append(args[2])
    )
    fit_forest(
        many_rows, ForestSettings(n_trees=8, max_depth=4), features=FEATURE_NAMES
    )
    assert len(batches) > 1 and sorted(
        tree_id for batch in batches for tree_id in batch
    ) == list(range(8))
    for batch in batches:
        subtree_sizes = [
            size
            for partial_tree in batch.values()
            for size in partial_tree.ends.values()
        ]
        assert max(subtree_sizes) <= 8_000 and sum(subtree_sizes) <= 40_000


def test_coalesces_small_partitions_and_cleans_up_checkpoints(spark, monkeypatch):
    parallelism = spark.sparkContext.defaultParallelism
    original_split = branches._ForestBuilder._split_crowded
    train_df = create_prepared_df(spark, *generate_training_data(2_000)).selectExpr(
        "*", "map(0, txn_id % 3) AS draws"
    )
    rule = SplitRule(4, 2, (1, 9), 30, 2, 7)
    expected = collect_nodes(
        grow_by_subtrees(train_df.coalesce(1), 1, rule, FEATURE_NAMES)
    )
    shared_dir = Path(get_shared_folder(spark).removeprefix("file:"))
    existing_checkpoints = set(shared_dir.rglob("rdd-*"))
    partition_counts = []

    def spy_split(builder, blocks_df, *args):
        partition_counts.append(blocks_df.rdd.getNumPartitions())
        return original_split(builder, blocks_df, *args)

    monkeypatch.setattr(branches._ForestBuilder, "_split_crowded", spy_split)
    forest = grow_by_subtrees(
        train_df.repartition(3 * parallelism), 1, rule, FEATURE_NAMES
    )
    assert (
        partition_counts == [parallelism]
        and set(shared_dir.rglob("rdd-*")) <= existing_checkpoints
    )
    pd.testing.assert_frame_equal(collect_nodes(forest), expected)


def test_subtree_training_has_bounded_peak_memory():
    rng = np.random.default_rng(2)
    labels = rng.integers(0, 2, (150_000, 1), np.uint8)
    rows = 2 * rng.integers(0, 32, (len(labels), 32), np.uint8) + labels
    rows[:, -1] = 1
    tracemalloc.start()
    try:
        node_batches = SplitRule(31, 5, (1, 1), 30, 2, 7).grow(0, 0, rows)
        leaf_class_counts = sum(
            batch.counts[batch.feature == gini.UNSPLIT].sum(axis=0)
            for batch in node_batches
        )
        peak_bytes = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert leaf_class_counts.tolist() == np.bincount(labels.ravel()).tolist()
    assert peak_bytes < 5 * rows.nbytes


def test_subtrees_are_balanced_across_tasks(spark, monkeypatch):
    monkeypatch.setattr(branches, "_TASK_DRAWS", 500)
    train_df = create_prepared_df(spark, *generate_training_data(500)).coalesce(1)
    train_df = train_df.selectExpr(
        "*", "map_from_arrays(sequence(0, 11), array_repeat(1, 12)) AS draws"
    )
    forest = grow_by_subtrees(
        train_df, 12, SplitRule(4, 4, (1, 1), 30, 2, 7), FEATURE_NAMES
    )
    subtree_roots_df = forest.nodes.where("node_no IN (1, 2)").selectExpr(
        "input_file_name() AS task", "*"
    )
    assert subtree_roots_df.toPandas().groupby("task").row_count.sum().max() <= 500
