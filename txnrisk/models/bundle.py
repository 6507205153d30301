"""Save and load the artifacts needed to score and explain raw payments.

A saved bundle is a folder of plain tables with the same layout as the production model, so a newly
trained model is a drop-in replacement in any job that has a ``model_dir``.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.errors import ModelNotFoundError
from txnrisk.frames import create_local_df
from txnrisk.functions.verdicts import DEFAULT_THRESHOLD, predict_by_threshold
from txnrisk.models import Model
from txnrisk.models.forest import Forest
from txnrisk.models.kernel_svm import KernelSvm
from txnrisk.models.neighbour_vote import KnnClassifier
from txnrisk.models.spark_classifier import SparkClassifier
from txnrisk.operators.preparation import Preprocessor
from txnrisk.session import run_concurrently
from txnrisk.sources import storage
from txnrisk.sources.tables import read_model_table, write_table

_PREPARATION_TABLE = "forest_features"
_DECISION_TABLE = "decision"
_MODELS_BY_TABLE = {
    model_cls.TABLE: model_cls
    for model_cls in (Forest, KernelSvm, KnnClassifier, SparkClassifier)
}


@dataclass(frozen=True, eq=False)
class ModelBundle:
    """A model with its fitted preprocessor and decision threshold.

    ``background`` holds the preprocessed rows used as the baseline for explanations.
    """

    preparation: Preprocessor
    model: Model
    threshold: float = DEFAULT_THRESHOLD
    background: np.ndarray | None = None

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> ModelBundle:
        """Load the latest bundle from ``folder``, falling back to unversioned forest tables."""
        metadata = {"model_table": Forest.TABLE, "threshold": DEFAULT_THRESHOLD}
        if version := storage.current_version(spark, folder):
            folder = version
            metadata = read_model_table(spark, folder, _DECISION_TABLE).first().asDict()
        preprocessor = Preprocessor.from_table(
            read_model_table(spark, folder, _PREPARATION_TABLE)
        )
        if not preprocessor.rules:
            raise ModelNotFoundError(
                f"The model in {folder} is incomplete: it has no features"
            )
        model = _MODELS_BY_TABLE[metadata["model_table"]].load(
            spark, folder, preprocessor.features
        )
        background = (
            np.array(metadata["background"]) if metadata.get("background") else None
        )
        return cls(preprocessor, model, metadata["threshold"], background)

    def save(self, spark: SparkSession, folder: str) -> None:
        """Publish this bundle as the current version in ``folder``.

        Earlier versions are retained, since a running scorer may still be reading one.
        """
        background = None if self.background is None else self.background.tolist()
        tables = {
            _PREPARATION_TABLE: self.preparation.to_table(spark).coalesce(1),
            _DECISION_TABLE: create_local_df(
                spark,
                [(self.model.TABLE, self.threshold, background)],
                "model_table string, threshold double, background array<array<double>>",
            ),
        }
        with storage.new_version(spark, folder, retire_earlier=False) as version:
            writes = [
                partial(write_table, df, version, name) for name, df in tables.items()
            ]
            run_concurrently(spark, [*writes, partial(self.model.save, spark, version)])

    def score(self, payments_df: DataFrame, wanted: Column | None = None) -> DataFrame:
        """Add ``features`` and ``score`` to all raw payments, or only those matching ``wanted``."""
        prepared_df = self.preparation.apply(payments_df)
        if wanted is not None:
            prepared_df = prepared_df.withColumn(
                "features", F.when(wanted, F.col("features"))
            )
        return self.model.score(prepared_df)

    def decide(self, payments_df: DataFrame) -> DataFrame:
        """Score raw payments and add their ``prediction`` at the bundle's threshold."""
        return self.score(payments_df).withColumn(
            "prediction", predict_by_threshold("score", self.threshold)
        )
