"""Jobs that evaluate models using their logged scores for labelled payments."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.frames import materialize
from txnrisk.functions.features import hour_of_day
from txnrisk.functions.metrics import CONFUSION_COLUMNS
from txnrisk.functions.verdicts import (
    DEFAULT_THRESHOLD,
    class_name,
    fixed_point,
    predict_by_majority,
    predict_by_threshold,
)
from txnrisk.operators import (
    calibration,
    curves,
    evaluation,
    score_log,
    sketched_curves,
)
from txnrisk.operators.joins import lookup_join
from txnrisk.schema import HOUR, ID, LABEL
from txnrisk.sources.csv_files import write_report
from txnrisk.sources.storage import resolve_run_folder
from txnrisk.sources.tables import read_table

MODEL = "model_name"


def attach_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each logged scoring attempt with its payment's merchant, amount and label."""
    payments = read_table(spark, data_dir, "card_txns")
    return score_log.join_payments(_read_attempts(spark, data_dir), payments).select(
        "score_id", MODEL, ID, "score", "matched", "merchant_id", "amount", LABEL
    )


def format_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert logged probabilities to predictions and display strings."""
    score = F.col("score")
    predictions = _read_attempts(spark, data_dir).withColumn(
        "prediction", predict_by_threshold("score")
    )
    return predictions.select(
        "score_id",
        "score",
        "prediction",
        class_name("prediction").alias("verdict"),
        fixed_point(score, 4).alias("score_text"),
        F.concat(fixed_point(score * 100, 1), F.lit("%")).alias("percent_text"),
    )


def margin_minmax_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Min-max scale each model's margins into scores, for models without probabilities."""
    scored = calibration.rescale_margins(_read_margins(spark, data_dir), MODEL)
    return scored.select(
        "score_id", MODEL, "score", predict_by_threshold("score").alias("prediction")
    )


def platt_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each model's margins to probabilities by Platt scaling, fitted on labelled rows."""
    margins = _read_margins(spark, data_dir)
    labelled = score_log.with_labels(margins, read_table(spark, data_dir, "card_txns"))
    sigmoid_params = calibration.fit_sigmoids(labelled, MODEL)
    probability = calibration.sigmoid(F.col("slope"), F.col("intercept"))
    return lookup_join(margins, sigmoid_params, MODEL, "left").select(
        "score_id", MODEL, "slope", "intercept", probability.alias("probability")
    )


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's confusion matrix at the default threshold."""
    predictions = _read_labelled_scores(spark, data_dir).withColumn(
        "prediction", predict_by_threshold("score")
    )
    return evaluation.confusion_matrix(predictions, [MODEL])


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each model's per-class metrics when predicting the most probable class."""
    predictions = _read_labelled_scores(spark, data_dir).withColumn(
        "prediction", predict_by_majority()
    )
    return evaluation.classification_report(predictions, [MODEL])


def best_model_by_recall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the models by the recall of their logged predictions."""
    predictions = score_log.with_labels(
        score_log.with_logged_prediction(_read_attempts(spark, data_dir)),
        read_table(spark, data_dir, "card_txns"),
    )
    recalls = evaluation.decision_measures(predictions, [MODEL]).selectExpr(
        MODEL, "tp + fn AS fraud", "tp AS caught", "recall"
    )
    return evaluation.rank_by_recall(recalls, MODEL)


def evaluate_at_threshold(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    threshold: float = DEFAULT_THRESHOLD,
) -> DataFrame:
    """Compare all models at one threshold, and write the comparison as ``model_comparison.csv``."""
    labelled = score_log.with_labels(
        _read_attempts(spark, data_dir), read_table(spark, data_dir, "card_txns")
    )
    scored = score_log.with_fallback_scores(
        labelled.select(MODEL, LABEL, "score", "margin")
    )
    metrics = curves.evaluate(
        scored.withColumn("prediction", predict_by_threshold("score", threshold)),
        [MODEL],
    )
    report = materialize(
        metrics.withColumn("threshold", F.lit(threshold)).select(
            MODEL,
            "threshold",
            "accuracy",
            "recall",
            "precision",
            "f1",
            "roc_auc",
            *CONFUSION_COLUMNS,
        )
    )
    output_dir = resolve_run_folder(spark, "evaluate_at_threshold", output_dir)
    write_report(report, f"{output_dir}/model_comparison.csv", MODEL)
    return report


def threshold_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's precision, recall and F1 using each distinct score as a threshold."""
    return curves.threshold_curve(_read_labelled_scores(spark, data_dir), [MODEL])


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's confusion counts and metrics at every user-selectable threshold."""
    return evaluation.threshold_sweep(_read_labelled_scores(spark, data_dir), [MODEL])


def best_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the threshold with the highest F1 for each model."""
    best_points = curves.best_thresholds(
        _read_labelled_scores(spark, data_dir), [MODEL]
    )
    return best_points.select(MODEL, "threshold", "precision", "recall", "f1")


def approx_best_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select a threshold per model with F1 within 0.005 of the best, without the full curve."""
    return sketched_curves.estimate_best_threshold(
        _read_labelled_scores(spark, data_dir), MODEL
    )


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's exact ROC AUC."""
    return curves.roc_auc(_read_labelled_scores(spark, data_dir), [MODEL])


def approx_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each model's ROC AUC to within 0.001 without sorting its scores."""
    return sketched_curves.estimate_roc_auc(
        _read_labelled_scores(spark, data_dir), MODEL
    )


def metrics_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute confusion counts and metrics by model and hour of day."""
    payments = read_table(spark, data_dir, "card_txns").withColumn(HOUR, hour_of_day())
    labelled = score_log.with_labels(
        _read_scores(spark, data_dir), payments.dropna(subset=HOUR), HOUR
    )
    metrics = curves.evaluate(
        labelled.withColumn("prediction", predict_by_threshold("score")), [MODEL, HOUR]
    )
    return metrics.select(
        MODEL, HOUR, *CONFUSION_COLUMNS, "precision", "recall", "f1", "roc_auc"
    )


def _read_attempts(spark: SparkSession, data_dir: str) -> DataFrame:
    return score_log.parse_attempts(read_table(spark, data_dir, "score_log"))


def _read_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return _read_attempts(spark, data_dir).where("score IS NOT NULL")


def _read_margins(spark: SparkSession, data_dir: str) -> DataFrame:
    return _read_attempts(spark, data_dir).where("margin IS NOT NULL")


def _read_labelled_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the attempts that produced a probability for a labelled payment, including retries."""
    return score_log.with_labels(
        _read_scores(spark, data_dir), read_table(spark, data_dir, "card_txns")
    )
