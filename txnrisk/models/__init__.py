"""Classifiers and utilities for tuning, explaining and persisting them."""

from __future__ import annotations

from collections.abc import Sequence
from typing import ClassVar, Protocol

from pyspark.sql import DataFrame, SparkSession


class Model(Protocol):
    """Interface for fraud scoring models that can be saved to and loaded from a folder."""

    TABLE: ClassVar[str]

    def score(self, prepared_df: DataFrame) -> DataFrame:
        """Add a ``score`` column between 0 and 1, or null where ``features`` is null."""

    def save(self, spark: SparkSession, folder: str) -> None:
        """Write all fitted state to ``folder``, including the table named by ``TABLE``."""

    @classmethod
    def load(cls, spark: SparkSession, folder: str, features: Sequence[str]) -> Model:
        """Load a model that was fitted on the given features."""
