"""Wrapper for tuning, bundling and serving any fitted Spark ML classifier."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import ClassVar

from pyspark.ml import Estimator, PipelineModel, Transformer
from pyspark.ml.classification import LinearSVC, LinearSVCModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.errors import ModelNotFoundError, NotConvergedError, TrainingDataError
from txnrisk.frames import create_local_df
from txnrisk.functions.metrics import clamp
from txnrisk.operators.calibration import min_max_scale
from txnrisk.operators.sampling import BALANCED, class_weight, count_classes
from txnrisk.schema import LABEL
from txnrisk.sources import storage
from txnrisk.sources.tables import read_model_table, write_table

# The SVM converges when the relative change in its objective falls below this tolerance. Reaching
# the iteration limit first is an error.
SVM_TOLERANCE = 1e-6
SVM_ITERATION_LIMIT = 5_000

_STAGES = "classifier"


@dataclass(frozen=True)
class SparkClassifier:
    """A fitted classifier or pipeline that uses Spark ML's default column names.

    The score is the fraud probability, if available. Otherwise it is the ``margin`` min-max scaled
    with fixed bounds, so a payment's score does not depend on the rest of its batch.
    """

    TABLE: ClassVar[str] = "margin_bounds"

    classifier: Transformer
    margin_low: float = -1.0
    margin_high: float = 1.0

    @classmethod
    def fit(cls, estimator: Estimator, train_df: DataFrame) -> SparkClassifier:
        """Fit on ``label`` and ``features``. Balanced class weights are available in ``weight``."""
        return cls(
            estimator.fit(_to_training_examples(train_df, count_classes(train_df)))
        )

    @classmethod
    def load(
        cls, spark: SparkSession, folder: str, features: Sequence[str]
    ) -> SparkClassifier:
        """Load the classifier and its margin bounds."""
        bounds = read_model_table(spark, folder, cls.TABLE).first()
        if not storage.exists(spark, f"{folder}/{_STAGES}/stages/*/metadata"):
            raise ModelNotFoundError(
                f"The model in {folder} is incomplete: it has no classifier"
            )
        return cls(PipelineModel.load(f"{folder}/{_STAGES}").stages[0], *bounds)

    def save(self, spark: SparkSession, folder: str) -> None:
        """Write the classifier in Spark ML's native format and its margin bounds as a table."""
        PipelineModel([self.classifier]).save(f"{folder}/{_STAGES}")
        bounds = [(self.margin_low, self.margin_high)]
        write_table(
            create_local_df(spark, bounds, "low double, high double"),
            folder,
            self.TABLE,
        )

    def bounded_on(self, holdout_df: DataFrame) -> SparkClassifier:
        """Return a copy bounded by the holdout's margin range, or self for a probability model."""
        scored_df = self.score(holdout_df.select("features"))
        if "margin" not in scored_df.columns:
            return self
        low, high = scored_df.agg(F.min("margin"), F.max("margin")).first()
        if low is None:
            raise TrainingDataError(
                "There are no held-out rows to take margin bounds from"
            )
        return replace(self, margin_low=low, margin_high=high)

    def score(self, df: DataFrame) -> DataFrame:
        """Add ``score``, plus ``margin`` if the classifier does not output probabilities."""
        has_features = F.col("features").isNotNull()
        vectors_df = df.where(has_features).select(
            F.struct("*").alias("row"),
            array_to_vector(F.col("features")).alias("features"),
        )
        predictions_df = self.classifier.transform(vectors_df)
        if "probability" in predictions_df.columns:
            row = F.col("row").withField(
                "score", vector_to_array(F.col("probability"))[1]
            )
        else:
            margin = vector_to_array(F.col("rawPrediction"))[1]
            scaled_margin = min_max_scale(
                margin, F.lit(self.margin_low), F.lit(self.margin_high)
            )
            row = F.col("row").withField("margin", margin)
            row = row.withField("score", clamp(scaled_margin, 0.0, 1.0))
        scored_df = predictions_df.select(row.alias("row")).select("row.*")
        return scored_df.unionByName(df.where(~has_features), allowMissingColumns=True)


def fit_linear_svm(
    train_df: DataFrame, cost: float = 1.0, max_iterations: int = SVM_ITERATION_LIMIT
) -> LinearSVCModel:
    """Fit a linear SVM with hinge loss, an intercept, penalty ``cost`` and balanced weights."""
    counts = count_classes(train_df)
    # Spark ML divides the loss by the total weight, which equals the row count.
    model = LinearSVC(
        weightCol="weight",
        regParam=1 / (cost * max(sum(counts.values()), 1)),
        standardization=False,
        tol=SVM_TOLERANCE,
        maxIter=max_iterations,
    ).fit(_to_training_examples(train_df, counts))
    if model.summary().totalIterations >= max_iterations:
        raise NotConvergedError(
            f"The linear SVM was still moving after {max_iterations} steps"
        )
    return model


def _to_training_examples(train_df: DataFrame, counts: dict[int, int]) -> DataFrame:
    return train_df.select(
        F.col(LABEL).alias("label"),
        array_to_vector(F.col("features")).alias("features"),
        class_weight(BALANCED, counts).alias("weight"),
    )
