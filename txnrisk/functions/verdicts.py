"""Column expressions that convert scores to predictions and display text."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from txnrisk.functions.features import finite_or_default
from txnrisk.schema import FRAUD, LEGIT

# Clients may override the decision threshold within these limits.
DEFAULT_THRESHOLD = 0.5
LOWEST_THRESHOLD, HIGHEST_THRESHOLD = 0.1, 0.9


def logged_score() -> Column:
    """Return the fraud probability from ``proba``, or null if it is missing or not finite."""
    return finite_or_default("get(proba, 1)")


def predict_by_threshold(
    score_col: str, threshold: float | Column = DEFAULT_THRESHOLD
) -> Column:
    """Apply the serving rule: 1 if the score is at or above the threshold, else 0."""
    return (F.col(score_col) >= threshold).cast("int")


def predict_by_majority(score_col: str = "score") -> Column:
    """Apply a classifier's default rule: 1 if the fraud probability exceeds 0.5, else 0."""
    return (F.col(score_col) > 0.5).cast("int")


def predict_by_margin() -> Column:
    """Apply a margin classifier's default rule: 1 (fraud) if the margin is positive, else 0."""
    return (F.col("margin") > 0).cast("int")


def is_valid_threshold(threshold: Column) -> Column:
    """Return whether a client's threshold is within the allowed range; NaN is invalid."""
    return threshold.between(LOWEST_THRESHOLD, HIGHEST_THRESHOLD)


def class_name(label_col: str) -> Column:
    """Map 0 to ``Legit``, 1 to ``Fraud``, and anything else to null."""
    return F.when(F.col(label_col) == LEGIT, "Legit").when(
        F.col(label_col) == FRAUD, "Fraud"
    )


def fixed_point(value: Column, decimals: int) -> Column:
    """Format ``value`` with 1 to 7 decimal places, rounding from its exact binary value.

    Spark's formatters round the shortest decimal representation, so they treat 0.00015 as a tie
    although the double is slightly smaller. Dekker's product recovers the rounding error from
    scaling by a power of ten, and its sign resolves apparent ties. Exact ties round half to even.
    """
    scale = float(10**decimals)
    scaled = value * scale
    split_product = value * float(2**27 + 1)
    high = split_product - (split_product - value)
    error = (high * scale - scaled) + (value - high) * scale
    correction = F.when(F.abs(scaled - F.rint(scaled)) == 0.5, F.signum(error) / 4)
    rounded = F.rint(F.coalesce(scaled + correction, scaled)) / scale
    return F.call_function("format_number", rounded, F.lit("0." + "0" * decimals))
