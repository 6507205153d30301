"""Builders for small synthetic DataFrames and forests."""

import contextlib
import io

import numpy as np
import pyarrow as pa

from txnrisk.frames import create_local_df
from txnrisk.functions.arrays import to_list_array
from txnrisk.models.forest import Forest
from txnrisk.models.trees import NODE_SCHEMA


def create_prepared_df(spark, points, labels=None, ids=None):
    """Create a ``txn_id, is_fraud, features`` DataFrame; ids default to a sequence from 0."""
    points = np.asarray(points, dtype=float)
    columns = {
        "txn_id": pa.array(range(len(points)) if ids is None else ids, pa.int64()),
        "is_fraud": pa.array(
            [0] * len(points) if labels is None else labels, pa.int32()
        ),
        "features": to_list_array(points),
    }
    return spark.createDataFrame(pa.table(columns))


def create_scored_df(spark, fraud_scores, legit_scores):
    """Create an ``is_fraud, score`` DataFrame from the scores of each class."""
    rows = [(1, score) for score in fraud_scores] + [
        (0, score) for score in legit_scores
    ]
    return create_local_df(spark, rows, "is_fraud int, score double")


def build_forest(spark, features, *trees, **options) -> Forest:
    """Build a forest from nested ``(feature, cut, left, right)`` splits and ``(legit, fraud)`` leaves."""
    rows = []

    def add_subtree(tree_id: int, node_no: int, tree) -> np.ndarray:
        split_fields = (-1, -1, "", 0.0)
        weights = np.array(tree[:2]) if len(tree) == 2 else None
        if weights is None:
            split_fields = (2 * node_no + 1, 2 * node_no + 2, *tree[:2])
            weights = add_subtree(tree_id, split_fields[0], tree[2]) + add_subtree(
                tree_id, split_fields[1], tree[3]
            )
        rows.append(
            (tree_id, node_no, *split_fields, *map(float, weights), int(weights.sum()))
        )
        return weights

    for tree_id, tree in enumerate(trees):
        add_subtree(tree_id, 0, tree)
    return Forest(create_local_df(spark, rows, NODE_SCHEMA), tuple(features), **options)


def random_tree(rng, features, depth: int):
    """Generate an unbalanced tree with integer split thresholds; features may repeat on a path."""
    if depth == 0 or rng.random() < 0.15:
        return int(rng.integers(1, 9)), int(rng.integers(0, 4))
    children = [random_tree(rng, features, depth - 1) for _ in range(2)]
    return str(rng.choice(list(features))), float(rng.integers(-2, 3)), *children


def get_query_plan(df) -> str:
    with contextlib.redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()
