"""Jobs that preprocess raw payments and requests into model inputs."""

from pyspark.sql import DataFrame, SparkSession

from txnrisk.functions.features import count_missing, raw_features
from txnrisk.operators import requests
from txnrisk.operators.medians import estimate_medians
from txnrisk.operators.preparation import Preprocessor
from txnrisk.operators.splits import Splits
from txnrisk.schema import (
    FEATURES,
    ID,
    LABEL,
    PAYMENT_COLUMNS,
    SCALED_FEATURES,
    require_columns,
)
from txnrisk.sources.storage import resolve_run_folder
from txnrisk.sources.tables import read_labelled, read_table


def feature_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each payment's 31 raw features in model input order, without the label."""
    payments = read_table(spark, data_dir, "card_txns")
    require_columns(payments, PAYMENT_COLUMNS)
    return payments.select(ID, *raw_features())


def fit_preprocessor(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit exact medians and scaling on the labelled payments, and save them for inference."""
    preprocessor = Preprocessor.fit(read_labelled(spark, data_dir))
    preprocessor.save(spark, resolve_run_folder(spark, "fit_preprocessor", output_dir))
    return preprocessor.to_table(spark)


def approx_feature_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the imputation medians with a rank error of at most 0.1%."""
    return estimate_medians(read_labelled(spark, data_dir), FEATURES)


def median_impute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing values with the labelled payments' medians, and count them per row."""
    preprocessor = Preprocessor.fit(read_labelled(spark, data_dir), scaled=())
    return read_table(spark, data_dir, "card_txns").select(
        ID, *preprocessor.columns(), count_missing(FEATURES).alias("filled_cells")
    )


def standard_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each payment's standardised amount and time alongside the raw values."""
    amount_rule, time_rule = Preprocessor.fit(
        read_labelled(spark, data_dir), SCALED_FEATURES
    ).rules
    return read_table(spark, data_dir, "card_txns").select(
        ID,
        *raw_features(SCALED_FEATURES),
        amount_rule.prepared().alias("amount_scaled"),
        time_rule.prepared().alias("time_scaled"),
    )


def split_and_preprocess(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Split and preprocess labelled payments, saving the statistics fitted on the training set."""
    splits = Splits.prepare(read_labelled(spark, data_dir))
    splits.preparation.save(
        spark, resolve_run_folder(spark, "split_and_preprocess", output_dir)
    )
    return splits.rows.select(ID, LABEL, "split_name", *splits.preparation.columns())


def preprocess_new(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preprocess unseen requests with statistics fitted on the labelled payments."""
    preprocessor = Preprocessor.fit(read_labelled(spark, data_dir))
    unique_requests = requests.once_each(read_table(spark, data_dir, "score_requests"))
    return unique_requests.select("request_id", *preprocessor.columns())


def complete_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill missing request fields with defaults and validate the input ranges."""
    unique_requests = requests.once_each(read_table(spark, data_dir, "score_requests"))
    return requests.complete(unique_requests).select(
        "request_id", "threshold", *PAYMENT_COLUMNS, "defaults_used", "accepted"
    )
