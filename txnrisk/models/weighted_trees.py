"""Class-weighted decision trees and random forests trained with Spark ML.

A forest is trained in batches of trees. Each batch is a distributed fit over all training rows and
is saved as soon as it completes. This bounds the memory used by unfinished trees and is faster
than one large fit because each task holds fewer histograms.

Spark ML passes every node through the driver, and the node count grows with the row count. Above
``MAX_SPARK_ML_ROWS`` rows, forests are therefore trained by subtree on the executors.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from threading import BoundedSemaphore

import numpy as np
from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.errors import TrainingDataError
from txnrisk.frames import materialize
from txnrisk.functions.draws import DEFAULT_SEED
from txnrisk.functions.gini import SplitRule
from txnrisk.models.branches import grow_by_subtrees
from txnrisk.models.forest import Forest
from txnrisk.operators.sampling import (
    BALANCED,
    class_weight,
    count_classes,
    weights_by_class,
)
from txnrisk.schema import FEATURES, LABEL
from txnrisk.session import run_concurrently
from txnrisk.sources import storage

# Spark ML's maximum tree depth, used when unlimited depth is requested.
DEPTH_LIMIT = 30

MAX_SPARK_ML_ROWS = 50_000

_TREES_PER_BATCH = 25

# This limit is shared by all forests that are being trained concurrently.
_MAX_CONCURRENT_BATCHES = 8
_batch_slots = BoundedSemaphore(_MAX_CONCURRENT_BATCHES)


@dataclass(frozen=True)
class ForestSettings:
    """Random forest hyperparameters. A ``max_depth`` of None means unlimited."""

    n_trees: int = 100
    max_depth: int | None = None
    min_split: int = 2
    class_weight: str = BALANCED

    @property
    def depth_limit(self) -> int:
        """The effective maximum depth, capped at ``DEPTH_LIMIT``."""
        return (
            DEPTH_LIMIT if self.max_depth is None else min(self.max_depth, DEPTH_LIMIT)
        )


DEFAULT_FOREST = ForestSettings()


def fit_forest(
    training: DataFrame,
    settings: ForestSettings = DEFAULT_FOREST,
    seed: int = DEFAULT_SEED,
    features: Sequence[str] = FEATURES,
    **options,
) -> Forest:
    """Fit a random forest using Gini impurity on rows with ``is_fraud`` and ``features``.

    Each tree uses its own bootstrap sample, unless overridden by the Spark ML ``options``.
    """
    counts = count_classes(training)
    if not sum(counts.values()):
        raise TrainingDataError("There are no training rows")
    if sum(counts.values()) > MAX_SPARK_ML_ROWS and not options:
        rule = build_split_rule(
            features, seed, weights_by_class(settings.class_weight, counts), settings
        )
        labelled_df = training.select(LABEL, "features")
        return grow_by_subtrees(
            labelled_df, settings.n_trees, rule, features, counts=counts
        )
    train_df = build_tree_examples(
        training, class_weight(settings.class_weight, counts), features
    )
    options = {"maxDepth": settings.depth_limit, "cacheNodeIds": True, **options}
    fits = {}
    for offset in range(0, settings.n_trees, _TREES_PER_BATCH):
        batch_size = min(settings.n_trees - offset, _TREES_PER_BATCH)
        estimator = build_forest_estimator(
            features, seed, offset, numTrees=batch_size, **options
        )
        fits[offset] = partial(estimator.fit, train_df)
    forest = fit_in_batches(training.sparkSession, fits, features)
    return (
        forest.without_splits_below(settings.min_split)
        if settings.min_split > 2
        else forest
    )


def fit_tree(
    training: DataFrame,
    max_depth: int = 10,
    seed: int = DEFAULT_SEED,
    features: Sequence[str] = FEATURES,
) -> Forest:
    """Fit one tree on all rows with balanced weights, considering all features at each split."""
    settings = ForestSettings(n_trees=1, max_depth=max_depth)
    return fit_forest(
        training, settings, seed, features, bootstrap=False, featureSubsetStrategy="all"
    )


def build_tree_examples(
    rows: DataFrame, weight: Column, features: Sequence[str]
) -> DataFrame:
    """Prepare input for ``build_forest_estimator``, with ML metadata to avoid an extra scan."""
    return rows.select(
        F.col(LABEL).alias(
            "label", metadata={"ml_attr": {"type": "nominal", "num_vals": 2}}
        ),
        array_to_vector(F.col("features")).alias(
            "features", metadata={"ml_attr": {"num_attrs": len(features)}}
        ),
        weight.alias("weight"),
    )


def build_forest_estimator(
    features: Sequence[str], seed: int, first_tree_id: int, **options
) -> RandomForestClassifier:
    """Build an estimator that considers sqrt(n_features) per split and allows single-row leaves."""
    return RandomForestClassifier(
        weightCol="weight",
        maxDepth=DEPTH_LIMIT,
        minInstancesPerNode=1,
        featureSubsetStrategy=str(math.isqrt(len(features))),
        # Spark ML adds the partition index to its seed, so consecutive seeds would overlap.
        seed=int(np.random.default_rng([abs(seed), first_tree_id]).integers(2**62)),
    ).setParams(**options)


def build_split_rule(
    features: Sequence[str],
    seed: int,
    weights: tuple[float, float] = (1.0, 1.0),
    settings: ForestSettings = DEFAULT_FOREST,
) -> SplitRule:
    """Build the split rule for training by subtree, mirroring ``build_forest_estimator``."""
    n_features = len(features)
    limits = (settings.depth_limit, settings.min_split)
    return SplitRule(n_features, math.isqrt(n_features), weights, *limits, abs(seed))


def fit_in_batches(
    spark: SparkSession,
    fits: Mapping[int, Callable[[], RandomForestClassificationModel]],
    features: Sequence[str],
) -> Forest:
    """Run ``fits``, keyed by first tree id, concurrently and merge their trees into one forest."""
    with storage.scratch_folder(spark, "forest") as folder:

        def fit_batch(offset: int) -> None:
            with _batch_slots:
                fits[offset]().save(f"{folder}/{offset}")

        run_concurrently(
            spark,
            [partial(fit_batch, offset) for offset in fits],
            _MAX_CONCURRENT_BATCHES,
        )
        return Forest(
            materialize(_read_nodes(spark, folder, features)), tuple(features)
        )


def _read_nodes(spark: SparkSession, folder: str, features: Sequence[str]) -> DataFrame:
    """Read nodes from saved Spark ML forests, since the Python API does not expose them."""
    nodes_df = spark.read.parquet(f"{folder}/*/data").withColumn(
        "names", F.lit(list(features))
    )
    return nodes_df.selectExpr(
        "bigint(split_part(_metadata.file_path, '/', -3)) + treeID AS tree_id",
        "bigint(nodeData.id) AS node_no",
        "bigint(nodeData.leftChild) AS left_no",
        "bigint(nodeData.rightChild) AS right_no",
        "coalesce(get(names, nodeData.split.featureIndex), '') AS feature",
        "zeroifnull(get(nodeData.split.leftCategoriesOrThreshold, 0)) AS cut",
        "nodeData.impurityStats[0] AS legit_weight",
        "nodeData.impurityStats[1] AS fraud_weight",
        "nodeData.rawCount AS row_count",
    )
