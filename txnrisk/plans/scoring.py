"""Jobs that score the payment table with a saved model and evaluate its performance."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.frames import spread
from txnrisk.functions.features import is_labelled, raw_features
from txnrisk.functions.metrics import CONFUSION_COLUMNS, percentage
from txnrisk.functions.verdicts import class_name, predict_by_threshold
from txnrisk.models.bundle import ModelBundle
from txnrisk.operators import curves
from txnrisk.schema import ID, MERCHANT, PAYMENT_COLUMNS
from txnrisk.sources.csv_files import publish_export, read_export
from txnrisk.sources.storage import resolve_run_folder
from txnrisk.sources.tables import read_table

# Round scores so that floating-point noise from tree summation order adds no extra thresholds.
_SCORE_DECIMALS = 9


def predict_fraud(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Return the fraud probability and prediction for every raw payment."""
    return _predict_payments(spark, data_dir, model_dir).select(
        ID, "fraud_probability", "prediction"
    )


def batch_summary(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Return the count and percentage of flagged payments, a measure of the review workload."""
    scored_count = F.count("*")
    flagged_count = F.count_if(F.col("prediction") == 1)
    return _predict_payments(spark, data_dir, model_dir).agg(
        scored_count.alias("scored_rows"),
        flagged_count.alias("flagged"),
        percentage(flagged_count, scored_count).alias("flagged_pct"),
    )


def scored_csv_export(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Export the scored payments as CSV files with headers, then read back and return them."""
    predictions = _predict_payments(spark, data_dir, model_dir)
    export_df = predictions.select(
        *[name for name in (ID, MERCHANT) if name in predictions.columns],
        *raw_features(PAYMENT_COLUMNS),
        "fraud_probability",
        "prediction",
        class_name("prediction").alias("verdict"),
    )
    path = publish_export(
        export_df, resolve_run_folder(spark, "scored_csv_export", output_dir)
    )
    return read_export(spark, path, export_df.schema)


def stored_forest_backtest(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Backtest the model on the current labelled payments at the default and best thresholds."""
    scored = _rounded_scores(spark, data_dir, model_dir, is_labelled())
    return curves.compare_default_and_best(scored).select(
        "rule_name",
        "threshold",
        "recall",
        "precision",
        "f1",
        "roc_auc",
        *CONFUSION_COLUMNS,
    )


def metrics_by_merchant(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Evaluate the model at the default threshold for every merchant, regardless of volume."""
    scored = _rounded_scores(spark, data_dir, model_dir, _has_label_and_merchant())
    return curves.evaluate(
        scored.withColumn("prediction", predict_by_threshold("score")), [MERCHANT]
    ).select(
        MERCHANT,
        *CONFUSION_COLUMNS,
        "flagged_pct",
        "precision",
        "recall",
        "f1",
        "roc_auc",
    )


def best_threshold_by_merchant(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Select the threshold with the highest F1 for every merchant with at least one fraud."""
    scored = _rounded_scores(spark, data_dir, model_dir, _has_label_and_merchant())
    best = curves.best_thresholds(scored, [MERCHANT]).where("fraud > 0")
    return best.select(
        MERCHANT, "fraud", "legit", "threshold", "precision", "recall", "f1"
    )


def _predict_payments(
    spark: SparkSession, data_dir: str, model_dir: str | None
) -> DataFrame:
    bundle = ModelBundle.load(spark, model_dir or data_dir)
    predictions = bundle.decide(spread(read_table(spark, data_dir, "card_txns")))
    return predictions.withColumnRenamed("score", "fraud_probability")


def _rounded_scores(
    spark: SparkSession, data_dir: str, model_dir: str | None, condition: Column
) -> DataFrame:
    bundle = ModelBundle.load(spark, model_dir or data_dir)
    scored = bundle.score(
        spread(read_table(spark, data_dir, "card_txns").where(condition))
    )
    return scored.withColumn("score", F.round("score", _SCORE_DECIMALS))


def _has_label_and_merchant() -> Column:
    return is_labelled() & F.col(MERCHANT).isNotNull()
