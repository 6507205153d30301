"""Edge-case tests for column expressions."""

import csv
import math

import numpy as np
from hypothesis import settings
from pyspark.sql import functions as F

from txnrisk.frames import create_local_df
from txnrisk.functions.draws import random_fraction
from txnrisk.functions.features import finite_or_default, hour_of_day
from txnrisk.functions.verdicts import (
    fixed_point,
    predict_by_majority,
    predict_by_threshold,
)


def evaluate(spark, expression, schema: str, values) -> list:
    df = create_local_df(spark, [(value,) for value in values], schema)
    return [row[0] for row in df.select(expression).collect()]


def test_hour_of_day_wraps_around_in_both_directions(spark):
    times = [
        0.0,
        3599.5,
        3600.0,
        86399.0,
        86400.0,
        -1.0,
        -1e-20,
        -86400.0,
        1e300,
        None,
        math.inf,
    ]
    expected = [0, 0, 1, 23, 0, 23, 23, 0, int(1e300 % 86400 // 3600), None, None]
    assert evaluate(spark, hour_of_day(), "time_s double", times) == expected


def test_finite_or_default_preserves_extreme_finite_doubles(spark):
    values = [1.7976931348623157e308, -5e-324, math.nan, math.inf, -math.inf, None]
    assert evaluate(spark, finite_or_default("x"), "x double", values) == [
        *values[:2],
        None,
        None,
        None,
        None,
    ]


def test_threshold_and_majority_predictions_differ_only_at_boundary(spark):
    scores = [0.49, 0.5, 0.51, None]
    assert evaluate(spark, predict_by_threshold("score"), "score double", scores) == [
        0,
        1,
        1,
        None,
    ]
    assert evaluate(spark, predict_by_majority(), "score double", scores) == [
        0,
        0,
        1,
        None,
    ]


def test_fixed_point_rounds_near_ties_by_exact_binary_value(spark):
    midpoints = np.arange(1, 20_000, 2) / 20_000
    values = [
        *midpoints,
        *np.nextafter(midpoints, 0),
        0.25,
        0.75,
        0.0,
        -0.00001,
        -0.125,
        1234567.5,
    ]
    for decimals in (1, 4):
        formatted = evaluate(
            spark, fixed_point(F.col("x"), decimals), "x double", values
        )
        assert formatted == [f"{value:.{decimals}f}" for value in values]


def test_random_fraction_is_uniform_and_independent_across_salts(spark):
    random_cols = [random_fraction(1, salt, "id").alias(salt) for salt in "ab"]
    a, b = spark.range(20_000).select(*random_cols).toPandas().to_numpy().T
    assert 0 <= a.min() and a.max() < 1
    assert np.abs(np.sort(a) - np.linspace(0, 1, len(a))).max() < 0.015
    assert abs(np.corrcoef(a, b)[0, 1]) < 0.03
