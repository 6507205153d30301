"""Brute-force NumPy reference implementations of the operators, favouring clarity over speed."""

import math
from itertools import combinations

import numpy as np
import pandas as pd

from txnrisk.schema import FEATURES, SCALED_FEATURES


def raw_features(payments: pd.DataFrame) -> pd.DataFrame:
    cleaned = payments.replace([np.inf, -np.inf], np.nan)
    return cleaned.assign(hour_of_day=cleaned.time_s // 3600 % 24)[list(FEATURES)]


def prepare(payments: pd.DataFrame, training: pd.DataFrame) -> pd.DataFrame:
    medians = raw_features(training).median()
    features, train_features = (
        raw_features(pdf).fillna(medians) for pdf in (payments, training)
    )
    for name in SCALED_FEATURES:
        features[name] = (features[name] - train_features[name].mean()) / (
            train_features[name].std(ddof=0) or 1
        )
    return features


def pairwise_distances(points: np.ndarray, other_points: np.ndarray) -> np.ndarray:
    return np.sqrt(
        sum(
            (a[:, None] - b) ** 2 for a, b in zip(points.T, other_points.T, strict=True)
        )
    )


def roc_auc(labels, scores) -> float:
    labels = np.asarray(labels)
    scores = np.asarray(scores)
    return (np.sign(scores[labels == 1][:, None] - scores[labels == 0]).mean() + 1) / 2


def best_threshold(labels, scores) -> float:
    labels, scores = np.asarray(labels), np.asarray(scores)

    def f1(threshold: float) -> float:
        flagged = labels[scores >= threshold]
        precision = flagged.mean()
        recall = flagged.sum() / max(labels.sum(), 1)
        return 2 * precision * recall / (precision + recall + 1e-9)

    return max(np.unique(scores), key=f1)


def forest_scores(
    nodes: pd.DataFrame,
    points: np.ndarray,
    features=FEATURES,
    max_depth=math.inf,
    min_split=0,
) -> np.ndarray:
    """Average each point's score over all trees, stopping at ``max_depth`` or ``min_split``."""
    nodes_by_key = {(node.tree_id, node.node_no): node for node in nodes.itertuples()}

    def score_tree(tree_id: int, point: np.ndarray) -> float:
        node, depth = nodes_by_key[tree_id, 0], 0
        while node.left_no != -1 and depth < max_depth:
            if min_split and node.row_count < min_split:
                break
            goes_left = point[features.index(node.feature)] <= node.cut
            node = nodes_by_key[tree_id, node.left_no if goes_left else node.right_no]
            depth = depth + 1
        return node.fraud_weight / (node.legit_weight + node.fraud_weight)

    tree_ids = nodes.tree_id.unique()
    return np.array(
        [
            np.mean([score_tree(tree_id, point) for tree_id in tree_ids])
            for point in points
        ]
    )


def shapley_values(score_fn, point: np.ndarray, background: np.ndarray) -> np.ndarray:
    """Compute exact Shapley values by evaluating every feature coalition."""
    n_features = len(point)
    coalitions = [
        coalition
        for size in range(n_features + 1)
        for coalition in combinations(range(n_features), size)
    ]
    coalition_values = {
        frozenset(coalition): score_fn(
            np.where(np.isin(range(n_features), coalition), point, background)
        ).mean()
        for coalition in coalitions
    }
    return np.array(
        [
            sum(
                (coalition_values[coalition | {feature}] - value)
                / (n_features * math.comb(n_features - 1, len(coalition)))
                for coalition, value in coalition_values.items()
                if feature not in coalition
            )
            for feature in range(n_features)
        ]
    )
