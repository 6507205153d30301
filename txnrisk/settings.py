"""Configuration for a training run."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from txnrisk.schema import FEATURES, HOUR, ID, LABEL, MERCHANT, SCALED_FEATURES


@dataclass(frozen=True)
class TrainingSettings:
    """Training options. The defaults use every labelled row and exact nearest-neighbour search."""

    features: tuple[str, ...] = FEATURES
    """Numeric feature columns, in order. ``hour_of_day`` is derived from ``time_s``."""
    scaled: tuple[str, ...] = SCALED_FEATURES
    """Subset of the features to standardise."""
    test_share: float = 0.2
    validation_share: float = 0.2
    """Fraction of the non-test rows held out for validation."""
    max_fit_rows: int | None = None
    """Fit models on a stratified sample of this many training rows. All rows are still scored.

    Use this to limit the size of fully grown trees, which increases with the training set.
    """
    fraud_ratio: float = 0.1
    """Target ratio of fraudulent to legitimate payments after oversampling."""
    tuning_fraction: float = 0.5
    """Fraction of the training rows used to cross-validate hyperparameters."""
    neighbour_recall: float | None = None
    """Target neighbour recall for k-NN voting and oversampling; None for exact search."""
    background_rows: int = 100
    explained_rows: int = 200
    top_features: int = 15

    @classmethod
    def for_columns_of(cls, payments: DataFrame, **kwargs) -> TrainingSettings:
        """Use all non-ID, non-label columns as features, plus the hour if ``time_s`` is present."""
        columns = [
            name for name in payments.columns if name not in (ID, MERCHANT, LABEL, HOUR)
        ]
        return cls(
            features=(*columns, HOUR) if "time_s" in columns else tuple(columns),
            **kwargs,
        )


DEFAULT_SETTINGS = TrainingSettings()
