"""Imputation and scaling, fitted once on training rows and applied as a projection."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.errors import TrainingDataError
from txnrisk.frames import create_local_df
from txnrisk.functions.features import raw_feature
from txnrisk.operators.medians import FeatureSummary, summarise_features
from txnrisk.schema import FEATURES, HOUR, SCALED_FEATURES, require_numeric_columns
from txnrisk.sources.tables import publish_tables, read_published


@dataclass(frozen=True)
class FeatureRule:
    """Imputes missing values with ``fill_value``, then scales as ``(value - center) / spread``."""

    feature: str
    fill_value: float
    center: float = 0.0
    spread: float = 1.0
    missing_rows: int | None = None

    def prepared(self) -> Column:
        """Return the imputed and scaled feature column."""
        imputed = raw_feature(self.feature, self.fill_value)
        is_scaled = (self.center, self.spread) != (0.0, 1.0)
        return (imputed - self.center) / self.spread if is_scaled else imputed


@dataclass(frozen=True)
class Preprocessor:
    """Preprocessing rules for a model's features, in the order the model expects."""

    rules: tuple[FeatureRule, ...]

    @classmethod
    def fit(
        cls,
        train_df: DataFrame,
        features: Sequence[str] = FEATURES,
        scaled: Sequence[str] = SCALED_FEATURES,
    ) -> Preprocessor:
        """Fit exact medians for all features, and a mean and standard deviation for scaled ones."""
        require_numeric_columns(train_df, _source_columns(features))
        summaries = summarise_features(train_df, features)
        empty_features = [name for name in features if name not in summaries]
        if empty_features:
            raise TrainingDataError(
                f"No training row has a value for {', '.join(empty_features)}"
            )
        scaling = _fit_scaling(train_df, {name: summaries[name] for name in scaled})
        rules = []
        for name in features:
            summary, (center, spread) = summaries[name], scaling.get(name, (0.0, 1.0))
            rules.append(
                FeatureRule(name, summary.median, center, spread, summary.missing)
            )
        return cls(tuple(rules))

    @classmethod
    def from_table(cls, table: DataFrame) -> Preprocessor:
        """Restore a preprocessor from a table with one row per feature."""
        rows = sorted(
            (row.asDict() for row in table.collect()), key=lambda row: row["feature_no"]
        )
        fields = ("feature", "fill_value", "center", "spread", "missing_rows")
        return cls(tuple(FeatureRule(*map(row.get, fields)) for row in rows))

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Preprocessor:
        """Load the preprocessor most recently saved to ``folder``."""
        return cls.from_table(read_published(spark, folder, "preparation"))

    def save(self, spark: SparkSession, folder: str) -> None:
        """Publish the statistics and the feature order in ``folder``."""
        publish_tables(folder, preparation=self.to_table(spark).coalesce(1))

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Serialize the rules to a DataFrame with one row per feature."""
        return create_local_df(
            spark,
            [
                (
                    rule.feature,
                    index,
                    rule.missing_rows,
                    rule.fill_value,
                    rule.center,
                    rule.spread,
                )
                for index, rule in enumerate(self.rules)
            ],
            "feature string, feature_no int, missing_rows bigint, "
            "fill_value double, center double, spread double",
        )

    @property
    def features(self) -> tuple[str, ...]:
        """The feature names, in order."""
        return tuple(rule.feature for rule in self.rules)

    def columns(self) -> list[Column]:
        """Return the preprocessed columns, each aliased to its feature name."""
        return [rule.prepared().alias(rule.feature) for rule in self.rules]

    def apply(self, payments: DataFrame) -> DataFrame:
        """Add the ``features`` array to raw payments, resolving input columns by name."""
        require_numeric_columns(payments, _source_columns(self.features))
        return payments.withColumn(
            "features", F.array(*[rule.prepared() for rule in self.rules])
        )


def _source_columns(features: Sequence[str]) -> list[str]:
    return list(dict.fromkeys("time_s" if name == HOUR else name for name in features))


def _fit_scaling(
    train_df: DataFrame, summaries: Mapping[str, FeatureSummary]
) -> dict[str, tuple[float, float]]:
    """Return each imputed feature's mean and population standard deviation (1 if it is zero).

    Values are summed as offsets from their median, which preserves precision and makes imputed
    values contribute zero.
    """
    agg_exprs = []
    for name, summary in summaries.items():
        row_count = summary.present + summary.missing
        scale = _power_of_two_above(summary.highest - summary.lowest)
        offset = (raw_feature(name) - summary.median) / scale
        mean = _deterministic_sum(offset, row_count) / row_count
        stddev = F.sqrt(
            _deterministic_sum(offset * offset, row_count) / row_count - mean * mean
        )
        agg_exprs.append(
            F.array(summary.median + scale * mean, scale * stddev).alias(name)
        )
    stats = train_df.agg(*agg_exprs).first().asDict() if agg_exprs else {}
    return {name: (center, spread or 1.0) for name, (center, spread) in stats.items()}


def _deterministic_sum(value: Column, row_count: int) -> Column:
    """Return an aggregate that sums values in [-1, 1], bitwise reproducible in any row order.

    Each value is split into components on successively finer grids, and components on one grid sum
    without rounding error (Demmel and Nguyen, 2013). Otherwise the last digits of the scaling
    parameters would vary between runs, changing distance ties and the resulting models.
    """
    step = _power_of_two_above(row_count) * 2.0**-52
    total, grid = F.lit(0.0), 1.0
    while grid * row_count > 2.0**-52:
        grid *= step
        component = F.rint(value / grid) * grid
        total = total + F.sum(component)
        value = value - component
    return total


def _power_of_two_above(number: float) -> float:
    return math.ldexp(1.0, math.frexp(number)[1])
