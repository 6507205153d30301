"""Tests for forest scoring, pruning and training."""

import numpy as np
import pytest
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector

from tests.support import brute_force
from tests.support.frames import build_forest, create_prepared_df, random_tree
from txnrisk.errors import ModelNotFoundError
from txnrisk.models import forest as forests
from txnrisk.models import weighted_trees
from txnrisk.models.forest import Forest
from txnrisk.models.trees import Trees
from txnrisk.models.weighted_trees import ForestSettings, fit_forest, fit_tree

FEATURE_NAMES = ("a", "b", "c", "d")


@pytest.fixture(scope="module")
def examples():
    rng = np.random.default_rng(0)
    labels = (rng.random(600) < 0.1).astype(int)
    return rng.normal(size=(600, 4)) + np.outer(labels, [2, -2, 0, 0]), labels


@pytest.fixture(scope="module")
def training(spark, examples):
    return create_prepared_df(spark, *examples).coalesce(2)


@pytest.mark.parametrize(
    "shard_nodes", [10_000, 60], ids=["one broadcast", "in shards"]
)
def test_scores_match_brute_force_traversal(spark, shard_nodes):
    rng = np.random.default_rng(1)
    trees = [random_tree(rng, FEATURE_NAMES, depth) for depth in (0, 3, 5, 6, 10, 10)]
    forest = build_forest(spark, FEATURE_NAMES, *trees, shard_nodes=shard_nodes)
    assert max(forest.tree_sizes.values()) > 256
    points = rng.integers(-3, 4, size=(200, 4))
    scores = (
        forest.score(create_prepared_df(spark, points))
        .orderBy("txn_id")
        .toPandas()
        .score
    )
    expected = brute_force.forest_scores(forest.nodes.toPandas(), points, FEATURE_NAMES)
    np.testing.assert_allclose(scores, expected, rtol=1e-14)


@pytest.mark.parametrize(
    "kept", ["false", "node_no <> 0", "node_no <> 1", "node_no <> 2"]
)
def test_scoring_raises_on_missing_nodes(spark, training, kept):
    nodes_df = build_forest(spark, FEATURE_NAMES, ("a", 0.0, (1, 0), (0, 1))).nodes
    with pytest.raises(ModelNotFoundError):
        Forest(nodes_df.where(kept), FEATURE_NAMES).score(training)


def test_feature_importances_skip_zero_gain_trees(spark):
    zero_gain_trees = [(3, 1), ("c", 0.0, (2, 2), (1, 1))]
    informative_trees = [
        ("a", 0.0, (4, 0), (0, 4)),
        ("a", 0.0, (4, 0), ("b", 0.0, (2, 0), (0, 2))),
    ]
    importances = dict(
        build_forest(spark, FEATURE_NAMES, *zero_gain_trees, *informative_trees)
        .importances()
        .collect()
    )
    assert importances == pytest.approx({"a": 2 / 3, "b": 1 / 3, "c": 0, "d": 0})
    importances = dict(
        build_forest(spark, FEATURE_NAMES, *zero_gain_trees).importances().collect()
    )
    assert importances == dict.fromkeys(FEATURE_NAMES, 0)


def test_leaf_score_equals_weighted_fraud_rate_of_training_rows(training):
    scored_pdf = (
        fit_tree(training, max_depth=3, features=FEATURE_NAMES)
        .score(training)
        .toPandas()
    )
    weights = len(scored_pdf) / (
        2 * scored_pdf.groupby("is_fraud").score.transform("size")
    )
    assert 1 < scored_pdf.score.nunique() <= 8
    for score, leaf in scored_pdf.groupby("score"):
        assert score == pytest.approx(
            np.average(leaf.is_fraud, weights=weights[leaf.index])
        )


def test_node_table_scores_match_source_spark_ml_models(training, monkeypatch):
    models = []

    class RecordingClassifier(RandomForestClassifier):
        def _fit(self, dataset):
            model = super()._fit(dataset)
            models.append(model)
            return model

    monkeypatch.setattr(weighted_trees, "RandomForestClassifier", RecordingClassifier)
    forest = fit_forest(
        training, ForestSettings(n_trees=50, max_depth=6), features=FEATURE_NAMES
    )
    assert len(models) == 2 and list(forest.tree_sizes) == list(range(50))

    vectors_df = training.orderBy("txn_id").select(
        array_to_vector("features").alias("features")
    )
    model_scores = [
        [row.probability[1] for row in submodel.transform(vectors_df).collect()]
        for submodel in models
    ]
    assert model_scores[0] != model_scores[1]
    scores = forest.score(training).orderBy("txn_id").toPandas().score
    np.testing.assert_allclose(scores, np.mean(model_scores, axis=0), atol=1e-13)


def test_nodes_below_min_split_are_not_split(training, examples):
    unpruned_nodes = fit_forest(
        training, ForestSettings(n_trees=4), features=FEATURE_NAMES
    ).nodes.toPandas()
    pruned_forest = fit_forest(
        training, ForestSettings(n_trees=4, min_split=25), features=FEATURE_NAMES
    )
    nodes = pruned_forest.nodes.toPandas()
    splits = nodes[nodes.left_no != -1]
    assert (
        splits.row_count.min()
        >= 25
        > unpruned_nodes[unpruned_nodes.left_no != -1].row_count.min()
    )
    assert len(nodes) == 2 * len(splits) + 4
    expected = brute_force.forest_scores(
        unpruned_nodes, examples[0], FEATURE_NAMES, min_split=25
    )
    np.testing.assert_allclose(
        pruned_forest.score(training).orderBy("txn_id").toPandas().score, expected
    )


def test_grows_single_row_leaves_on_large_input(spark):
    train_df = spark.range(0, 600_000, numPartitions=8).selectExpr(
        "int(id = 0) AS is_fraud", "array(double(id % 2), double(id % 3)) AS features"
    )
    # Drop the legitimate rows with features (0, 0) to isolate the only fraud row.
    train_df = train_df.where("is_fraud = 1 OR features != array(0D, 0D)")
    nodes = fit_tree(train_df, features="ab").nodes.toPandas()
    assert nodes.row_count.max() > 500_000 and nodes.row_count.min() == 1


def test_sharded_scoring_materializes_features_only_once(spark, training, monkeypatch):
    materialized_dfs = []
    original_materialize = forests.materialize
    monkeypatch.setattr(
        forests,
        "materialize",
        lambda df: materialized_dfs.append(df) or original_materialize(df),
    )
    stumps = [("a", float(threshold), (1, 0), (0, 1)) for threshold in range(4)]
    sharded_df = build_forest(spark, FEATURE_NAMES, *stumps, shard_nodes=3).score(
        training
    )
    assert ["features" in df.columns for df in materialized_dfs] == [True] + [False] * 4
    unsharded_df = build_forest(spark, FEATURE_NAMES, *stumps).score(training)
    assert sorted(sharded_df.collect()) == sorted(unsharded_df.collect())


@pytest.mark.parametrize(
    "shard_nodes", [10_000, 600], ids=["one broadcast", "in shards"]
)
def test_large_forest_is_collected_packed_without_changing_scores(
    spark, shard_nodes, monkeypatch
):
    rng = np.random.default_rng(1)
    trees = [
        random_tree(rng, FEATURE_NAMES, depth) for depth in (0, 3, 5, 6, 10, 10, 13)
    ]
    df = create_prepared_df(spark, rng.integers(-3, 4, size=(200, 4))).coalesce(2)
    df = df.selectExpr("txn_id", "if(txn_id > 40, features, NULL) AS features")
    expected = (
        build_forest(spark, FEATURE_NAMES, *trees, shard_nodes=shard_nodes)
        .score(df)
        .collect()
    )

    monkeypatch.setattr(forests, "PLAIN_NODES", 100)
    monkeypatch.setattr(forests, "_ROWS_PER_UNPACKING", 30)
    forest = build_forest(spark, FEATURE_NAMES, *trees, shard_nodes=shard_nodes)
    assert sorted(forest.score(df).collect()) == sorted(expected)
    assert max(map(len, forest._whole.value)) < 4 * max(forest.tree_sizes.values())
    with pytest.raises(ModelNotFoundError):
        Forest(forest.nodes.where("node_no <> 2"), FEATURE_NAMES).score(df)


def test_large_batch_shares_split_lookups_and_scores_each_row_correctly(spark):
    rng, lookup_sizes = np.random.default_rng(3), []
    tree = (
        "a",
        0.0,
        *[
            ("b", 0.0, *[random_tree(rng, FEATURE_NAMES, 10) for _ in "lr"])
            for _ in "lr"
        ],
    )
    nodes = build_forest(spark, FEATURE_NAMES, tree).nodes.toArrow()

    class RecordingArray(np.ndarray):
        def take(self, indices):
            lookup_sizes.append(len(indices))
            return np.asarray(self).take(indices)

    trees = Trees.from_nodes(nodes, FEATURE_NAMES)
    points = rng.integers(-3, 4, (100, 4)).astype(float)
    scores = trees._replace(cut=trees.cut.view(RecordingArray)).score_sums(
        np.tile(points, (1_000, 1))
    )
    expected = brute_force.forest_scores(nodes.to_pandas(), points, FEATURE_NAMES)
    np.testing.assert_array_equal(scores.ravel(), np.tile(expected, 1_000))
    traversal_steps = 1_000 * trees.depth[next(trees.leaves(points))].sum()
    assert len(nodes) > 256 and 0 < sum(lookup_sizes) < traversal_steps / 2
