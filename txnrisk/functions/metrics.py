"""Classification metrics based on the confusion counts ``tp``, ``fp``, ``fn`` and ``tn``."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from txnrisk.schema import FRAUD, LABEL, LEGIT

# Maps each confusion matrix cell to its (actual, predicted) classes.
CONFUSION_CELLS = {
    "tp": (FRAUD, FRAUD),
    "fp": (LEGIT, FRAUD),
    "fn": (FRAUD, LEGIT),
    "tn": (LEGIT, LEGIT),
}
CONFUSION_COLUMNS = tuple(CONFUSION_CELLS)

# Prevents division by zero in the threshold search and in margin rescaling.
EPSILON = 1e-9


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator / denominator``, or 0 where the result is undefined."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def percentage(part: Column, total: Column) -> Column:
    """Return ``100 * part / total``, or null where the total is 0."""
    return F.try_divide(100.0 * part, total)


def class_counts() -> list[Column]:
    """Return the aggregates ``fraud`` and ``legit``, which count the rows in each class."""
    return [
        F.count_if(F.col(LABEL) == FRAUD).alias("fraud"),
        F.count_if(F.col(LABEL) == LEGIT).alias("legit"),
    ]


def confusion_counts() -> list[Column]:
    """Return confusion matrix aggregates that compare ``prediction`` with the label."""
    return [
        F.expr(f"count_if({LABEL} = {actual} AND prediction = {predicted}) AS {name}")
        for name, (actual, predicted) in CONFUSION_CELLS.items()
    ]


def class_metrics(tp_col: str, fp_col: str, fn_col: str) -> dict[str, Column]:
    """Compute precision, recall and F1 for one class from the named count columns."""
    tp = F.col(tp_col)
    fp = F.col(fp_col)
    fn = F.col(fn_col)
    return {
        "precision": safe_divide(tp, tp + fp),
        "recall": safe_divide(tp, tp + fn),
        "f1": safe_divide(2 * tp, 2 * tp + fp + fn),
    }


def classification_metrics() -> dict[str, Column]:
    """Compute all metrics derived from the confusion counts, with fraud as the positive class."""
    total = F.expr("tp + fp + fn + tn")
    return {
        **class_metrics("tp", "fp", "fn"),
        "accuracy": safe_divide(F.expr("tp + tn"), total),
        "flagged_pct": percentage(F.expr("tp + fp"), total),
    }


def pearson(left: str, right: str, left_tolerance: float = 0.0) -> Column:
    """Return the Pearson correlation aggregate of two non-null columns, null if either is constant.

    ``left`` is treated as constant if its range does not exceed ``left_tolerance``.
    """
    varies = (F.max(left) - F.min(left) > left_tolerance) & (
        F.max(right) > F.min(right)
    )
    std_product = F.stddev_pop(left) * F.stddev_pop(right)
    return F.when(
        varies & (std_product > 0), clamp(F.covar_pop(left, right) / std_product, -1, 1)
    )


def clamp(value: Column, low: float | Column, high: float | Column) -> Column:
    """Clamp a non-null ``value`` to the range ``[low, high]``."""
    return F.greatest(F.lit(low), F.least(F.lit(high), value))
