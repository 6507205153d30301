"""Splits, subsamples, folds, class weights and bootstrap bags of labelled payments."""

import math
from collections.abc import Mapping
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnrisk.functions.draws import DEFAULT_SEED, random_index
from txnrisk.functions.metrics import class_counts
from txnrisk.operators.lottery import deal, number_rows
from txnrisk.schema import FRAUD, ID, LABEL, LEGIT

TRAIN = "train"
VALIDATION = "validation"
TEST = "test"
BALANCED = "balanced"


def count_classes(labelled: DataFrame) -> dict[int, int]:
    """Return the row count for each of the two classes."""
    counts = labelled.agg(*class_counts()).first()
    return {LEGIT: counts.legit, FRAUD: counts.fraud}


def with_split(
    labelled: DataFrame,
    test_share: float = 0.2,
    validation_share: float = 0.2,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Add ``split_name``: a stratified test hold-out, then a validation hold-out of the rest."""

    def holdout_sizes(counts: Mapping[int, int]) -> dict[int, list[int]]:
        test = _allocate_by_class(
            math.ceil(_to_fraction(test_share) * sum(counts.values())), counts
        )
        remaining = {label: count - test[label] for label, count in counts.items()}
        validation = _allocate_by_class(
            math.ceil(_to_fraction(validation_share) * sum(remaining.values())),
            remaining,
        )
        return {label: [test[label], validation[label]] for label in counts}

    split_index = deal(labelled, F.col(LABEL), holdout_sizes, seed, "split")
    return labelled.withColumn(
        "split_name", F.lit([TEST, VALIDATION, TRAIN])[split_index]
    )


def with_subsample(
    labelled: DataFrame,
    fraction: float = 0.5,
    stratify: bool = False,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Add ``sampled``, true for exactly ``fraction`` of the rows (count rounded half to even)."""
    if fraction >= 1:
        return labelled.withColumn("sampled", F.lit(True))

    def sample_sizes(counts: Mapping[int, int]) -> dict[int, list[int]]:
        sizes = _allocate_by_class(
            round(_to_fraction(fraction) * sum(counts.values())), counts
        )
        return {label: [size] for label, size in sizes.items()}

    stratum = F.col(LABEL) if stratify else F.lit(LEGIT)
    split_index = deal(labelled, stratum, sample_sizes, seed, "subsample")
    return labelled.withColumn("sampled", split_index == 0)


def with_folds(
    labelled: DataFrame, folds: int = 3, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Add a stratified ``fold_no``; within each class, fold sizes differ by at most one."""

    def fold_sizes(counts: Mapping[int, int]) -> dict[int, list[int]]:
        return {
            label: [(count + fold) // folds for fold in range(folds - 1)]
            for label, count in counts.items()
        }

    return labelled.withColumn(
        "fold_no", deal(labelled, F.col(LABEL), fold_sizes, seed, "folds")
    )


def class_weight(scheme: str, counts: Mapping[int, int]) -> Column:
    """Return row weights for ``scheme``: ``balanced`` or a legit-to-fraud ratio like ``1:50``."""
    legit_weight, fraud_weight = weights_by_class(scheme, counts)
    return F.when(F.col(LABEL) == FRAUD, fraud_weight).otherwise(legit_weight)


def weights_by_class(scheme: str, counts: Mapping[int, int]) -> tuple[float, float]:
    """Return the legitimate and fraud class weights. See ``class_weight`` for the schemes."""
    if scheme == BALANCED:
        total = counts[LEGIT] + counts[FRAUD]
        legit_weight, fraud_weight = (
            total / (2 * max(counts[label], 1)) for label in (LEGIT, FRAUD)
        )
    else:
        legit_weight, fraud_weight = map(float, scheme.split(":"))
    return legit_weight, fraud_weight


def balanced_bags(
    labelled: DataFrame, bags: int = 100, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Draw class-balanced bootstrap samples as ``bag_no, is_fraud, draw_no, txn_id``.

    Each bag samples both classes with replacement to the size of the minority class. A draw picks
    a row number and looks up its payment with an equi-join whose keys are uniform by construction.
    """
    counts = count_classes(labelled)
    draws_per_class = min(counts.values())
    class_size = F.when(F.col(LABEL) == FRAUD, counts[FRAUD]).otherwise(counts[LEGIT])
    draws = (
        labelled.sparkSession.range(2 * bags * draws_per_class)
        .selectExpr(
            "id",
            f"int(id DIV 2 % {bags}) AS bag_no",
            f"int(id % 2) AS {LABEL}",
            f"id DIV {2 * bags} AS draw_no",
        )
        .withColumn("row_no", random_index(class_size, seed, "bags", "id"))
    )
    indexed_df = number_rows(labelled.select(ID, LABEL), LABEL, "row_no")
    return draws.join(indexed_df, ["row_no", LABEL]).select(
        "bag_no", LABEL, "draw_no", ID
    )


def _to_fraction(value: float) -> Fraction:
    """Convert via the decimal string to avoid float error, so 0.2 of 15 rows is exactly 3."""
    return Fraction(str(value))


def _allocate_by_class(size: int, counts: Mapping[int, int]) -> dict[int, int]:
    """Allocate ``size`` rows proportionally across classes, rounding the fraud count half up."""
    total = max(sum(counts.values()), 1)
    fraud_count = (2 * size * counts.get(FRAUD, 0) + total) // (2 * total)
    return {LEGIT: size - fraud_count, FRAUD: fraud_count}
