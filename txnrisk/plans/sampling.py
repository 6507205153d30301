"""Jobs that split, sample and weight the labelled payments."""

from pyspark.sql import DataFrame, SparkSession

from txnrisk.functions.draws import DEFAULT_SEED
from txnrisk.operators import sampling
from txnrisk.schema import ID, LABEL
from txnrisk.sources.tables import read_labelled


def stratified_split(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Assign 64% to training, 16% to validation and 20% to test, stratified by label."""
    return sampling.with_split(_read_labels(spark, data_dir), seed=seed)


def uniform_subsample(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Flag an unstratified sample of exactly half of the payments to reduce tuning cost."""
    return sampling.with_subsample(_read_labels(spark, data_dir), seed=seed)


def stratified_subsample(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Flag a sample of exactly half of the payments, stratified by label."""
    return sampling.with_subsample(
        _read_labels(spark, data_dir), stratify=True, seed=seed
    )


def stratified_folds(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Assign the payments to three stratified cross-validation folds."""
    return sampling.with_folds(_read_labels(spark, data_dir), seed=seed)


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add each payment's class weight under the three weighting schemes used in tuning."""
    labels = _read_labels(spark, data_dir)
    class_counts = sampling.count_classes(labels)
    schemes = {
        "balanced_weight": sampling.BALANCED,
        "weight_50": "1:50",
        "weight_100": "1:100",
    }
    return labels.withColumns(
        {
            name: sampling.class_weight(scheme, class_counts)
            for name, scheme in schemes.items()
        }
    )


def balanced_bootstrap(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Draw 100 class-balanced bootstrap samples, one per tree of a balanced random forest."""
    return sampling.balanced_bags(_read_labels(spark, data_dir), seed=seed)


def _read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_labelled(spark, data_dir).select(ID, LABEL)
