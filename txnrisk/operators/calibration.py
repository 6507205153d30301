"""Calibration of a model's signed margins to scores between 0 and 1."""

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnrisk.errors import NotConvergedError
from txnrisk.frames import materialize
from txnrisk.functions.metrics import EPSILON, class_counts
from txnrisk.operators.joins import lookup_join
from txnrisk.schema import LABEL

# Histogram bins per standard deviation near the mean margin. Bins widen towards the tails.
_BINS_PER_STDDEV = 2_000

# Newton's method converges quadratically, so the error after a step this small is negligible.
_STEP_TOLERANCE = 1e-6
_MAX_ITERATIONS = 100


def rescale_margins(df: DataFrame, key: str) -> DataFrame:
    """Add ``score`` by min-max scaling each finite ``margin`` within its group."""
    bounds_df = df.groupBy(key).agg(
        F.min("margin").alias("low"), F.max("margin").alias("high")
    )
    joined_df = lookup_join(df, materialize(bounds_df), key)
    scaled_margin = min_max_scale(F.col("margin"), F.col("low"), F.col("high"))
    return joined_df.withColumn("score", scaled_margin).drop("low", "high")


def min_max_scale(margin: Column, low: Column, high: Column) -> Column:
    """Min-max scale ``margin`` using ``low`` and ``high``. Return 0 if all three are equal."""
    return (margin - low) / (high - low + EPSILON)


def sigmoid(slope: float | Column, intercept: float | Column) -> Column:
    """Convert ``margin`` to a fraud probability using a fitted sigmoid."""
    return 1 / (1 + F.exp(-(F.col("margin") * slope + intercept)))


def fit_sigmoids(labelled_df: DataFrame, key: str) -> DataFrame:
    """Fit Platt scaling to each group's margins and return ``key, slope, intercept``.

    Groups with only one class or a constant margin are skipped. The rest are fitted together using
    Newton's method, with one aggregation per iteration. Parameters are initialized from a fit to a
    fine-grained histogram of the margins, so they usually converge in one or two iterations.
    """
    margins_df = materialize(labelled_df.select(key, LABEL, "margin"))
    stats_df = materialize(
        margins_df.groupBy(key)
        .agg(
            *class_counts(),
            F.avg("margin").alias("center"),
            F.stddev_pop("margin").alias("spread"),
            (F.min("margin") < F.max("margin")).alias("varies"),
        )
        .where("fraud > 0 AND legit > 0 AND varies AND spread > 0")
    )
    train_df = lookup_join(margins_df, stats_df, key).selectExpr(
        key,
        "(margin - center) / spread AS x",
        f"IF({LABEL} = 1, (fraud + 1) / (fraud + 2), 1 / (legit + 2)) AS target",
    )
    params_df = materialize(_fit_histograms(train_df, key))
    for _ in range(_MAX_ITERATIONS):
        params_df = materialize(_newton_step(train_df, params_df, key))
        if params_df.where(F.col("step") > _STEP_TOLERANCE).isEmpty():
            break
    else:
        raise NotConvergedError(
            f"Some sigmoids were still moving after {_MAX_ITERATIONS} steps"
        )
    return params_df.join(stats_df, key).selectExpr(
        key, "a / spread AS slope", "b - a * center / spread AS intercept"
    )


def _newton_step(train_df: DataFrame, params_df: DataFrame, key: str) -> DataFrame:
    """Apply one Newton update to each group's ``a * x + b``, damped when far from the optimum."""
    derivatives_df = (
        lookup_join(train_df, params_df, key)
        .withColumn("p", F.expr("1 / (1 + exp(-(a * x + b)))"))
        .groupBy(key, "a", "b")
        .agg(
            F.expr("sum((target - p) * x) AS ga"),
            F.expr("sum(target - p) AS gb"),
            F.expr("sum(p * (1 - p) * x * x) AS haa"),
            F.expr("sum(p * (1 - p) * x) AS hab"),
            F.expr("sum(p * (1 - p)) AS hbb"),
        )
    )
    return (
        derivatives_df.withColumn("det", F.expr("haa * hbb - hab * hab"))
        .withColumn("da", F.expr("zeroifnull(try_divide(hbb * ga - hab * gb, det))"))
        .withColumn("db", F.expr("zeroifnull(try_divide(haa * gb - hab * ga, det))"))
        .withColumn("step", F.expr("hypot(da, db) / greatest(hypot(a, b), 1)"))
        .withColumn("damping", F.expr("greatest(4 * step, 1)"))
        .selectExpr(key, "a + da / damping AS a", "b + db / damping AS b", "step")
    )


def _fit_histograms(train_df: DataFrame, key: str) -> DataFrame:
    """Fit initial parameters per group. Bins widen in the tails, so a group has under 60,000."""
    histogram_df = train_df.groupBy(
        key, F.floor(F.asinh("x") * _BINS_PER_STDDEV).alias("bin")
    ).agg(
        F.avg("x").alias("x"),
        F.count("*").alias("rows"),
        F.sum("target").alias("targets"),
        F.sum(F.col("target") * F.col("x")).alias("moment"),
    )

    def fit_group(bins: pd.DataFrame) -> pd.DataFrame:
        a, b = _maximise_likelihood(bins)
        return bins[[key]].head(1).assign(a=a, b=b)

    key_type = train_df.schema[key].dataType.simpleString()
    return histogram_df.groupBy(key).applyInPandas(
        fit_group, f"{key} {key_type}, a double, b double"
    )


def _maximise_likelihood(bins: pd.DataFrame) -> np.ndarray:
    """Fit a sigmoid to one group's histogram using Newton's method with step halving."""
    design = np.column_stack([bins.x, np.ones(len(bins))])
    counts = bins.rows.to_numpy()
    observed = np.array([bins.moment.sum(), bins.targets.sum()])

    def loss(params: np.ndarray) -> float:
        return counts @ np.logaddexp(0, design @ params) - observed @ params

    params = np.zeros(2)
    for _ in range(_MAX_ITERATIONS):
        p = np.exp(-np.logaddexp(0, -design @ params))
        hessian = design.T @ (design * (counts * p * (1 - p))[:, None])
        step = np.linalg.lstsq(hessian, observed - design.T @ (counts * p))[0]
        while loss(params + step) > loss(params):
            step /= 2
        params += step
        if np.hypot(*step) < _STEP_TOLERANCE:
            break
    return params
