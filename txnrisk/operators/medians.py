"""Exact and approximate medians of many features at once, without sorting the table."""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnrisk.frames import create_local_df
from txnrisk.functions.features import feature_values, raw_features
from txnrisk.operators.ordering import running_totals

# Approximate maximum sample size for estimating median bounds, and their width in standard errors.
_MAX_BRACKET_ROWS = 100_000
_STANDARD_ERRORS = 4.0

# Up to this many rows, the values within a feature's bounds safely fit in one aggregation buffer.
SINGLE_BUFFER_ROWS = 20_000_000

# The quantile sketch has a relative rank error of at most 1 / accuracy.
_SKETCH_ACCURACY = 2_000


@dataclass(frozen=True)
class FeatureSummary:
    """Present and missing value counts, minimum, median and maximum of one feature."""

    present: int
    missing: int
    lowest: float
    median: float
    highest: float


def summarise_features(
    df: DataFrame,
    features: Sequence[str],
    single_buffer_rows: int = SINGLE_BUFFER_ROWS,
    standard_errors: float = _STANDARD_ERRORS,
) -> dict[str, FeatureSummary]:
    """Summarise each feature's finite values with an exact median, omitting features with none.

    Narrow bounds on each median are estimated from a small sample (Floyd and Rivest, 1975). One
    full pass then counts the values below and above the bounds, and each distinct value within
    them. Only these aggregates are shuffled. In the rare case that a median falls outside its
    bounds, the feature is retried with wider ones, so results never depend on the sample.
    """
    row_count = df.count()
    bounds = _estimate_median_bounds(df, features, row_count, standard_errors)
    low, high = map(_lookup_by_feature, zip(*bounds, strict=True))
    value = F.col("value")
    bucket = (
        F.when(value < low, -math.inf).when(value > high, math.inf).otherwise(value)
    )
    hist_df = (
        unpivot_finite_values(df, features)
        .groupBy("feature_no", bucket.alias("place"))
        .agg(
            F.count("*").alias("n"),
            F.min(value).alias("lowest"),
            F.max(value).alias("highest"),
        )
    )
    if row_count <= single_buffer_rows:
        median = F.percentile("place", 0.5, F.col("n"))
    else:
        hist_df = running_totals(hist_df, ["feature_no"], "place", ["n"])
        lower_median = F.expr("min(place) FILTER (WHERE 2 * n_so_far >= n_total)")
        upper_median = F.expr("min(place) FILTER (WHERE 2 * n_so_far > n_total)")
        median = lower_median / 2 + upper_median / 2
    stats_df = hist_df.groupBy("feature_no").agg(
        F.sum("n"), F.min("lowest"), median, F.max("highest")
    )
    summaries = {
        features[feature_no]: FeatureSummary(n_present, row_count - n_present, *stats)
        for feature_no, n_present, *stats in stats_df.collect()
    }
    to_retry = [
        name for name, summary in summaries.items() if not math.isfinite(summary.median)
    ]
    if to_retry:
        summaries |= summarise_features(
            df, to_retry, single_buffer_rows, 4 * standard_errors
        )
    return summaries


def estimate_medians(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Return exact counts and approximate medians as ``feature, value_rows, fill_value``.

    The rank error is within 0.1%. In a single pass, each task emits one bounded sketch per feature.
    """
    placeholders = [(feature_no, None) for feature_no in range(len(features))]
    placeholders_df = create_local_df(
        df.sparkSession, placeholders, "feature_no int, value double"
    )
    return (
        placeholders_df.union(unpivot_finite_values(df, features))
        .groupBy("feature_no")
        .agg(
            F.count("value").alias("value_rows"),
            F.percentile_approx("value", 0.5, _SKETCH_ACCURACY).alias("fill_value"),
        )
        .withColumn("feature_no", F.lit(list(features))[F.col("feature_no")])
        .withColumnRenamed("feature_no", "feature")
    )


def unpivot_finite_values(
    df: DataFrame, features: Sequence[str], *id_cols: str
) -> DataFrame:
    """Unpivot features to one ``feature_no, value`` row per finite value, keeping ``id_cols``."""
    long_df = df.select(
        *id_cols, F.posexplode(feature_values(features)).alias("feature_no", "value")
    )
    return long_df.where(F.abs("value") < math.inf)


def _estimate_median_bounds(
    df: DataFrame, features: Sequence[str], row_count: int, standard_errors: float
) -> Iterator[tuple[float, float]]:
    """Yield lower and upper bounds that contain each feature's median with high probability."""
    sample_size = min(2 * row_count ** (2 / 3), _MAX_BRACKET_ROWS)
    sample_df = df.sample(min(sample_size / max(row_count, 1), 1.0), seed=0)
    for column in sample_df.select(*raw_features(features)).toArrow().columns:
        values = np.concatenate([[-np.inf], np.sort(column.drop_null()), [np.inf]])
        radius = math.ceil(standard_errors * math.sqrt(len(values)) / 2)
        low, high = values.take(
            [len(values) // 2 - radius, len(values) // 2 + radius], mode="clip"
        )
        yield float(low), float(high)


def _lookup_by_feature(numbers: Sequence[float]) -> Column:
    literals = ", ".join(f"double('{number!r}')" for number in numbers)
    return F.expr(f"array({literals})[feature_no]")
