"""Jobs that train one model on the training split and score all payments with it."""

import logging

import numpy as np
from pyspark.ml import Transformer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.frames import coalesce_small_partitions, materialize, spread
from txnrisk.functions.draws import DEFAULT_SEED
from txnrisk.functions.verdicts import predict_by_threshold
from txnrisk.models import Model
from txnrisk.models.balanced_forest import fit_balanced_forest
from txnrisk.models.bundle import ModelBundle
from txnrisk.models.comparison import oversampled_training
from txnrisk.models.forest import Forest
from txnrisk.models.kernel_svm import fit_kernel_svm
from txnrisk.models.spark_classifier import SparkClassifier, fit_linear_svm
from txnrisk.models.tree_shapley import collect_background
from txnrisk.models.tuning import cross_validate
from txnrisk.models.weighted_trees import (
    DEFAULT_FOREST,
    ForestSettings,
    fit_forest,
    fit_tree,
)
from txnrisk.operators.calibration import min_max_scale
from txnrisk.operators.curves import best_threshold_from_curve, threshold_curve
from txnrisk.operators.evaluation import decision_measures, with_own_prediction
from txnrisk.operators.lottery import sample_rows
from txnrisk.operators.preparation import Preprocessor
from txnrisk.operators.sampling import TEST, count_classes
from txnrisk.operators.splits import Splits, filter_split
from txnrisk.schema import FRAUD, ID, LABEL, LEGIT
from txnrisk.settings import DEFAULT_SETTINGS, TrainingSettings
from txnrisk.sources.storage import resolve_run_folder
from txnrisk.sources.tables import publish_tables, read_labelled, read_table

log = logging.getLogger(__name__)

ROW_COLUMNS = (ID, LABEL, "split_name")


def decision_tree(
    spark: SparkSession,
    data_dir: str,
    seed: int = DEFAULT_SEED,
    settings: TrainingSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Score with a class-weighted decision tree of depth 10."""
    splits = read_splits(spark, data_dir, seed, settings)
    return _score_all(
        fit_tree(splits.training, seed=seed, features=splits.features), splits
    )


def random_forest(
    spark: SparkSession,
    data_dir: str,
    seed: int = DEFAULT_SEED,
    settings: TrainingSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Score with a class-weighted random forest of 100 fully grown trees."""
    splits = read_splits(spark, data_dir, seed, settings)
    return _score_all(train_forest(splits), splits)


def rbf_svm(
    spark: SparkSession,
    data_dir: str,
    seed: int = DEFAULT_SEED,
    settings: TrainingSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Score with a class-weighted RBF-kernel SVM and sigmoid calibration."""
    splits = read_splits(spark, data_dir, seed, settings)
    svm = fit_kernel_svm(splits.training, seed=seed)
    return with_own_prediction(svm.score(splits.rows)).select(
        *ROW_COLUMNS,
        F.lit(svm.kernel.gamma).alias("gamma"),
        "margin",
        "score",
        "prediction",
    )


def balanced_random_forest(
    spark: SparkSession,
    data_dir: str,
    seed: int = DEFAULT_SEED,
    settings: TrainingSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Score with a forest of 100 trees, each trained on a class-balanced sample."""
    splits = read_splits(spark, data_dir, seed, settings)
    forest = fit_balanced_forest(splits.training, seed=seed, features=splits.features)
    return _log_test_metrics("Balanced forest", _score_all(forest, splits))


def smote_retrain(
    spark: SparkSession,
    data_dir: str,
    seed: int = DEFAULT_SEED,
    settings: TrainingSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Score the real payments with a forest trained on the SMOTE-oversampled training split."""
    splits = read_splits(spark, data_dir, seed, settings)
    oversampled = oversampled_training(splits)
    forest = train_forest(splits, rows=oversampled)
    class_counts = count_classes(oversampled)
    return _log_test_metrics("Oversampled forest", _score_all(forest, splits)).select(
        "*",
        F.lit(class_counts[LEGIT]).cast("bigint").alias("fit_legit"),
        F.lit(class_counts[FRAUD]).cast("bigint").alias("fit_frauds"),
    )


def cross_validated_scores(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return an out-of-fold score for every labelled payment, using a forest of depth 10."""
    labelled = read_labelled(spark, data_dir)
    preprocessed = (
        Preprocessor.fit(labelled).apply(labelled).select(ID, LABEL, "features")
    )
    scored = cross_validate(preprocessed, ForestSettings(max_depth=10), seed)
    predictions = materialize(with_own_prediction(scored.drop("features")))
    fold_recalls = decision_measures(predictions, ["fold_no"]).selectExpr(
        "fold_no", "recall AS fold_recall"
    )
    joined = predictions.join(F.broadcast(fold_recalls), "fold_no")
    return joined.select(*predictions.columns, "fold_recall")


def bundle_save_and_reload(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    seed: int = DEFAULT_SEED,
    settings: TrainingSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Train and save a bundle, then score all raw payments with it and with its reloaded copy."""
    output_dir = resolve_run_folder(spark, "bundle", output_dir)
    splits = read_splits(spark, data_dir, seed, settings)
    trained_bundle = build_bundle(train_forest(splits), splits)
    trained_bundle.save(spark, output_dir)
    loaded_bundle = ModelBundle.load(spark, output_dir)

    scored_before = trained_bundle.score(
        spread(read_table(spark, data_dir, "card_txns"))
    )
    scored_before = scored_before.withColumnRenamed("score", "score_before").drop(
        "features"
    )
    return predict_all(loaded_bundle, scored_before, splits).select(
        *ROW_COLUMNS, "score_before", "score", "threshold", "prediction"
    )


def serve_margin_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    seed: int = DEFAULT_SEED,
    settings: TrainingSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Publish a linear SVM bundle, then reload it and predict on all raw payments.

    ``score`` is the margin min-max scaled to the validation bounds stored in the bundle.
    ``batch_score`` uses this batch's min and max margins instead, so it is batch-dependent.
    """
    output_dir = resolve_run_folder(spark, "serve_margin_model", output_dir)
    splits = read_splits(spark, data_dir, seed, settings)
    build_bundle(fit_linear_svm(splits.training), splits).save(spark, output_dir)
    bundle = ModelBundle.load(spark, output_dir)

    predictions = predict_all(
        bundle, read_table(spark, data_dir, "card_txns"), splits
    ).select(
        *ROW_COLUMNS,
        "margin",
        F.lit(bundle.model.margin_low).alias("margin_low"),
        F.lit(bundle.model.margin_high).alias("margin_high"),
        *("score", "threshold", "prediction"),
    )
    predictions = materialize(predictions)
    margin_bounds = predictions.agg(F.min("margin"), F.max("margin")).first()
    return predictions.withColumn(
        "batch_score", min_max_scale(F.col("margin"), *map(F.lit, margin_bounds))
    ).withColumn(
        "batch_prediction", predict_by_threshold("batch_score", bundle.threshold)
    )


def read_splits(
    spark: SparkSession,
    data_dir: str,
    seed: int = DEFAULT_SEED,
    settings: TrainingSettings = DEFAULT_SETTINGS,
) -> Splits:
    """Read the labelled payments, then split, preprocess and materialize them for training."""
    return Splits.prepare(read_labelled(spark, data_dir), seed, settings).stored()


def train_forest(
    splits: Splits,
    forest_settings: ForestSettings = DEFAULT_FOREST,
    rows: DataFrame | None = None,
) -> Forest:
    """Fit a forest on ``rows`` (default: the training split) with the splits' seed and features."""
    rows = splits.training if rows is None else rows
    return fit_forest(rows, forest_settings, splits.seed, splits.features)


def build_bundle(
    model: Model | Transformer, splits: Splits, curve_dir: str | None = None
) -> ModelBundle:
    """Bundle a model with its preprocessor, SHAP background and best validation F1 threshold.

    Also accepts a fitted Spark ML classifier. The threshold curve is published to
    ``curve_dir``, if given.
    """
    if isinstance(model, Transformer):
        model = SparkClassifier(model)
    if isinstance(model, SparkClassifier):
        model = model.bounded_on(splits.validation)
    validation = (
        coalesce_small_partitions(splits.validation)
        if isinstance(model, Forest)
        else splits.validation
    )
    curve = threshold_curve(model.score(validation))
    if curve_dir:
        curve = publish_tables(curve_dir, threshold_curve=curve)["threshold_curve"]
    threshold = best_threshold_from_curve(curve)
    log.info("Best validation threshold: %.4f", threshold)
    return ModelBundle(splits.preparation, model, threshold, sample_background(splits))


def sample_background(splits: Splits) -> np.ndarray:
    """Sample training rows to use as the SHAP background dataset."""
    sample_size = splits.settings.background_rows
    return collect_background(
        sample_rows(splits.training, sample_size, splits.seed, "background")
    )


def predict_all(bundle: ModelBundle, payments: DataFrame, splits: Splits) -> DataFrame:
    """Predict on raw payments, adding ``threshold`` and, for labelled ones, ``split_name``."""
    predictions = bundle.decide(payments).withColumn(
        "threshold", F.lit(bundle.threshold)
    )
    return predictions.join(splits.rows.select(ID, "split_name"), ID, "left")


def _score_all(model: Model, splits: Splits) -> DataFrame:
    return with_own_prediction(model.score(splits.rows)).select(
        *ROW_COLUMNS, "score", "prediction"
    )


def _log_test_metrics(model_name: str, predictions: DataFrame) -> DataFrame:
    """Log test-split metrics and return all predictions, materialized to avoid rescoring."""
    predictions = materialize(predictions)
    metrics = (
        decision_measures(filter_split(predictions, TEST))
        .select("recall", "precision", "f1")
        .first()
    )
    log.info("%s: test recall %.4f, precision %.4f, F1 %.4f", model_name, *metrics)
    return predictions
