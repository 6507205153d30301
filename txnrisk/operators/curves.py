"""Exact ranking metrics for rows with ``is_fraud`` and a finite ``score``.

Rows are first counted per distinct score to handle ties. Cumulative counts are then computed by
score range, which distributes even a single very large group across the cluster.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnrisk.errors import TrainingDataError
from txnrisk.functions.metrics import (
    CONFUSION_COLUMNS,
    EPSILON,
    class_counts,
    confusion_counts,
    classification_metrics,
    safe_divide,
)
from txnrisk.functions.verdicts import DEFAULT_THRESHOLD
from txnrisk.operators.ordering import running_totals

CURVE_COLUMNS = ("threshold", "tp", "fp", "precision", "recall", "f1")


def threshold_curve(df: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Return each group's precision-recall curve, using distinct scores as inclusive thresholds."""
    return _build_curve(df, keys).select(*keys, *CURVE_COLUMNS)


def best_thresholds(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each group's class counts and the curve point with the highest F1."""
    best_df = (
        _build_curve(df, keys)
        .groupBy(*keys)
        .agg(*_class_totals(), _best_point().alias("best"))
    )
    return best_df.select(*keys, "fraud", "legit", "best.*")


def best_threshold_from_curve(curve_df: DataFrame) -> float:
    """Return the threshold with the highest F1 on a single threshold curve."""
    threshold = curve_df.agg(_best_point()["threshold"]).first()[0]
    if threshold is None:
        raise TrainingDataError("There are no scored rows to choose a threshold on")
    return threshold


def roc_auc(df: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Return each group's class counts and ROC AUC, which is null if a class is missing."""
    return (
        _cumulative_class_counts(df, keys)
        .groupBy(*keys)
        .agg(*_class_totals(), roc_auc_agg())
    )


def evaluate(predictions_df: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Return each group's confusion counts and metrics based on ``prediction``, plus ROC AUC."""
    return (
        _cumulative_class_counts(predictions_df, keys, confusion_counts())
        .groupBy(*keys)
        .agg(*[F.sum(name).alias(name) for name in CONFUSION_COLUMNS], roc_auc_agg())
        .withColumns(classification_metrics())
    )


def compare_default_and_best(df: DataFrame) -> DataFrame:
    """Return metrics per ``rule_name`` for the default and best thresholds, from a single curve."""
    flagged = F.col("threshold") >= DEFAULT_THRESHOLD
    default_point = F.struct(
        F.lit(DEFAULT_THRESHOLD).alias("threshold"),
        *[
            F.max(F.when(flagged, F.col(name)).otherwise(0)).alias(name)
            for name in ("tp", "fp")
        ],
    )
    best_point = _best_point(("threshold", "tp", "fp"))
    rules = F.create_map(F.lit("default"), default_point, F.lit("best"), best_point)
    return (
        _build_curve(df, ())
        .agg(*_class_totals(), roc_auc_agg(), rules.alias("rules"))
        .where(F.col("fraud").isNotNull())
        .select("*", F.explode("rules").alias("rule_name", "rule"))
        .select("rule_name", "rule.*", "fraud", "legit", "roc_auc")
        .withColumns({"fn": F.expr("fraud - tp"), "tn": F.expr("legit - fp")})
        .withColumns(classification_metrics())
    )


def roc_auc_agg() -> Column:
    """Build the ROC AUC aggregate from per-score ``fraud``, ``legit`` and ``fraud_so_far``.

    ``fraud_so_far`` must be cumulative in descending score order. A fraud/legitimate pair counts
    as concordant if the fraud scores higher, and as half if the scores are tied.
    """
    concordant = F.sum(F.col("legit") * (F.col("fraud_so_far") - F.col("fraud") / 2))
    return F.try_divide(
        concordant, F.sum("fraud").cast("double") * F.sum("legit")
    ).alias("roc_auc")


def _cumulative_class_counts(
    df: DataFrame, keys: Sequence[str], extra_aggs: Sequence[Column] = ()
) -> DataFrame:
    counts_df = df.groupBy(*keys, "score").agg(*class_counts(), *extra_aggs)
    return running_totals(counts_df, keys, "score", ["fraud", "legit"], descending=True)


def _build_curve(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    tp = F.col("fraud_so_far")
    fp = F.col("legit_so_far")
    precision = tp / (tp + fp)
    recall = safe_divide(tp, F.col("fraud_total"))
    return _cumulative_class_counts(df, keys).withColumns(
        {
            "threshold": F.col("score"),
            "tp": tp,
            "fp": fp,
            "precision": precision,
            "recall": recall,
            "f1": 2 * precision * recall / (precision + recall + EPSILON),
        }
    )


def _class_totals() -> list[Column]:
    return [F.sum("fraud").alias("fraud"), F.sum("legit").alias("legit")]


def _best_point(columns: Sequence[str] = CURVE_COLUMNS) -> Column:
    """Build an aggregate that selects the highest-F1 point, breaking ties by lowest threshold."""
    return F.max_by(F.struct(*columns), F.struct("f1", -F.col("threshold")))
