"""Clean logged model outputs and join them to their payments."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnrisk.frames import materialize
from txnrisk.functions.features import finite_or_default, is_labelled
from txnrisk.functions.verdicts import (
    logged_score,
    predict_by_majority,
    predict_by_margin,
)
from txnrisk.operators.calibration import min_max_scale
from txnrisk.operators.joins import lookup_join
from txnrisk.schema import ID, LABEL


def parse_attempts(score_log: DataFrame) -> DataFrame:
    """Parse each attempt's ``score`` and ``margin``, replacing non-finite values with null."""
    cleaned_cols = {"score": logged_score(), "margin": finite_or_default("margin")}
    return score_log.withColumns(cleaned_cols).drop("proba")


def join_payments(attempts: DataFrame, payments: DataFrame) -> DataFrame:
    """Left join attempts to payments, adding merchant, amount, label and a ``matched`` flag."""
    lookup_df = payments.select(
        ID,
        F.lit(True).alias("matched"),
        "merchant_id",
        finite_or_default("amount").alias("amount"),
        LABEL,
    )
    joined_df = lookup_join(attempts, lookup_df, ID, "left")
    return joined_df.withColumn("matched", F.col("matched").isNotNull())


def with_labels(
    attempts: DataFrame, payments: DataFrame, *extra_cols: str
) -> DataFrame:
    """Inner join attempts to labelled payments, adding the label and ``extra_cols``."""
    return lookup_join(
        attempts, payments.where(is_labelled()).select(ID, LABEL, *extra_cols), ID
    )


def get_batch_labels(batch: DataFrame, payments: DataFrame) -> DataFrame:
    """Return the ids and labels of the payments referenced by a materialized batch of attempts.

    The batch's id range is pushed down to the scan, and its ids filter the payments on the map
    side. Payments in that range are shuffled only if the batch is too large to broadcast.
    """
    min_id, max_id, row_count = batch.agg(F.min(ID), F.max(ID), F.count("*")).first()
    payments_in_range = payments.where(F.col(ID).between(min_id, max_id)).select(
        ID, LABEL
    )
    return lookup_join(
        payments_in_range, batch.select(ID).distinct(), ID, lookup_rows=row_count
    )


def with_logged_prediction(attempts: DataFrame) -> DataFrame:
    """Add the model's own ``prediction`` and drop failed attempts."""
    prediction = F.coalesce(predict_by_majority(), predict_by_margin())
    return attempts.withColumn("prediction", prediction).where(
        F.col("prediction").isNotNull()
    )


def with_fallback_scores(attempts: DataFrame) -> DataFrame:
    """Use min-max scaled margins as the ``score`` for models that never logged a probability."""
    attempts = materialize(attempts)
    model_stats = attempts.groupBy("model_name").agg(
        (F.count("score") > 0).alias("has_probabilities"),
        F.min("margin").alias("low"),
        F.max("margin").alias("high"),
    )
    scaled_margin = min_max_scale(F.col("margin"), F.col("low"), F.col("high"))
    score = F.when(F.col("has_probabilities"), F.col("score")).otherwise(scaled_margin)
    return (
        lookup_join(attempts, materialize(model_stats), "model_name")
        .withColumn("score", score)
        .where(F.col("score").isNotNull())
        .select(*attempts.columns)
    )
