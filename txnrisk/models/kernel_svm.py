"""An RBF-kernel support vector machine, trained at the cost of a linear SVM.

Rows are embedded by their similarity to a fixed number of landmark rows (the Nystroem method;
Williams and Seeger, 2001). Dot products of the embeddings approximate the kernel, so Spark ML's
distributed linear SVM can replace a solver that needs the full pairwise kernel matrix.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import partial
from typing import ClassVar

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.errors import TrainingDataError
from txnrisk.frames import create_local_df, materialized
from txnrisk.functions.arrays import map_features, to_list_array, to_matrix
from txnrisk.functions.distances import squared_distances
from txnrisk.functions.draws import DEFAULT_SEED
from txnrisk.models.spark_classifier import SVM_ITERATION_LIMIT, fit_linear_svm
from txnrisk.operators.calibration import fit_sigmoids, sigmoid
from txnrisk.operators.lottery import sample_rows
from txnrisk.operators.sampling import count_classes, with_folds
from txnrisk.schema import FRAUD, ID, LABEL, LEGIT
from txnrisk.session import run_concurrently
from txnrisk.sources.tables import read_model_table, write_table

log = logging.getLogger(__name__)

_FOLDS = 3
_ROTATION_ROWS = 10_000

# Embeddings are four times as wide as the features, and the solver caches them for every fit.
# Above this many values in total, they are not also materialized, and the fits run sequentially.
_STORED_COORDINATES = 64_000_000

# Components below this fraction of the largest eigenvalue only add solver iterations.
_EIGENVALUE_CUTOFF = 1e-5

# Keeps the sigmoid increasing when out-of-fold margins carry no signal.
_MIN_SIGMOID_SLOPE = 1e-3


@dataclass(frozen=True)
class KernelMap:
    """Maps rows to embeddings whose dot products approximate ``exp(-gamma * distance**2)``."""

    gamma: float
    landmarks: np.ndarray
    projection: np.ndarray

    @classmethod
    def around(cls, landmarks: np.ndarray, gamma: float, dimensions: int) -> KernelMap:
        """Build the map from the top eigenvectors of the landmarks' kernel matrix."""
        eigenvalues, eigenvectors = np.linalg.eigh(
            _rbf_kernel(landmarks, landmarks, gamma)
        )
        top_indices = np.flatnonzero(
            eigenvalues > _EIGENVALUE_CUTOFF * eigenvalues[-1]
        )[-dimensions:]
        return cls(
            gamma,
            landmarks,
            eigenvectors[:, top_indices] / np.sqrt(eigenvalues[top_indices]),
        )

    def decorrelated_on(self, points: np.ndarray) -> KernelMap:
        """Rotate the embedding so that its dimensions are uncorrelated on ``points``.

        This preserves dot products, and so the fitted model, but halves the solver iterations.
        """
        covariance = np.atleast_2d(np.cov(self.coordinates(points).T))
        return replace(self, projection=self.projection @ np.linalg.eigh(covariance)[1])

    def coordinates(self, points: np.ndarray) -> np.ndarray:
        """Return the embeddings, one row per point."""
        return _rbf_kernel(points, self.landmarks, self.gamma) @ self.projection

    def margins(self, points: np.ndarray, hyperplanes: np.ndarray) -> np.ndarray:
        """Return decision values for one or more hyperplanes, each with its intercept last."""
        weights = self.projection @ hyperplanes[:-1]
        return (
            _rbf_kernel(points, self.landmarks, self.gamma) @ weights + hyperplanes[-1]
        )


@dataclass(frozen=True)
class KernelSvm:
    """A separating hyperplane in kernel space, with a sigmoid that calibrates its margins."""

    TABLE: ClassVar[str] = "kernel_machine"

    kernel: KernelMap
    plane: np.ndarray
    slope: float
    intercept: float

    @classmethod
    def load(
        cls, spark: SparkSession, folder: str, features: Sequence[str]
    ) -> KernelSvm:
        """Load the model from its single-row table."""
        row = read_model_table(spark, folder, cls.TABLE).first()
        kernel = KernelMap(row.gamma, np.array(row.landmarks), np.array(row.projection))
        return cls(kernel, np.array(row.plane), row.slope, row.intercept)

    def save(self, spark: SparkSession, folder: str) -> None:
        """Write the fitted parameters as one row whose size is independent of the training data."""
        arrays = map(
            np.ndarray.tolist,
            (self.kernel.landmarks, self.kernel.projection, self.plane),
        )
        params_df = create_local_df(
            spark,
            [(self.kernel.gamma, *arrays, self.slope, self.intercept)],
            "gamma double, landmarks array<array<double>>, projection array<array<double>>, "
            "plane array<double>, slope double, intercept double",
        )
        write_table(params_df, folder, self.TABLE)

    def score(self, prepared_df: DataFrame) -> DataFrame:
        """Add the signed ``margin`` (positive for fraud) and the probability ``score``."""
        margin = map_features(
            lambda points: pa.array(self.kernel.margins(points, self.plane)), "double"
        )
        return prepared_df.withColumn("margin", margin).withColumn(
            "score", sigmoid(self.slope, self.intercept)
        )


def fit_kernel_svm(
    train_df: DataFrame,
    cost: float = 1.0,
    n_landmarks: int = 256,
    dimensions: int = 128,
    iteration_limit: int = SVM_ITERATION_LIMIT,
    seed: int = DEFAULT_SEED,
    calibrate: bool = True,
) -> KernelSvm:
    """Fit an SVM on all training rows with hinge loss, penalty ``cost`` and balanced class weights.

    The calibration sigmoid is fitted, unweighted, to out-of-fold margins from three additional
    fits. If ``calibrate`` is false those fits are skipped, and only the margin and the ranking of
    the scores are meaningful.
    """
    class_counts = count_classes(train_df).values()
    if not all(class_counts):
        raise TrainingDataError(
            "A support vector machine needs training rows of both classes"
        )
    landmarks = _sample_landmarks(train_df, n_landmarks, seed)
    sample = to_matrix(
        sample_rows(train_df, _ROTATION_ROWS, seed, "rotation").toArrow()["features"]
    )
    kernel = KernelMap.around(
        landmarks, _compute_gamma(train_df), dimensions
    ).decorrelated_on(sample)
    folds_df = with_folds(train_df.select(ID, LABEL, "features"), _FOLDS, seed)
    n_folds = _FOLDS if calibrate else 0
    hyperplane, *fold_hyperplanes = _fit_hyperplanes(
        folds_df, sum(class_counts), kernel, n_folds, cost, iteration_limit
    )
    if not calibrate:
        return KernelSvm(kernel, hyperplane, slope=1.0, intercept=0.0)

    def compute_holdout_margins(points: np.ndarray, fold_ids: np.ndarray) -> pa.Array:
        margins = kernel.margins(points, np.column_stack(fold_hyperplanes))
        return pa.array(margins[np.arange(len(points)), fold_ids])

    holdout_df = folds_df.select(
        F.lit("svm").alias("model_name"),
        LABEL,
        map_features(compute_holdout_margins, "double", "fold_no").alias("margin"),
    )
    return KernelSvm(kernel, hyperplane, *_fit_increasing_sigmoid(holdout_df))


def _fit_hyperplanes(
    folds_df: DataFrame,
    n_rows: int,
    kernel: KernelMap,
    n_folds: int,
    cost: float,
    iteration_limit: int,
) -> list[np.ndarray]:
    """Fit one hyperplane on all rows, then one with each of the first ``n_folds`` held out."""
    embedding = map_features(
        lambda points: to_list_array(kernel.coordinates(points)), "array<double>"
    )
    columns = LABEL, "fold_no", embedding.alias("features")
    conditions = [
        F.lit(True),
        *[F.col("fold_no") != fold_id for fold_id in range(n_folds)],
    ]

    def fit(embedded_df: DataFrame) -> np.ndarray:
        model = fit_linear_svm(embedded_df, cost, iteration_limit)
        return np.append(model.coefficients.toArray(), model.intercept)

    if n_rows * kernel.projection.shape[1] > _STORED_COORDINATES:
        return [
            fit(folds_df.where(condition).select(*columns)) for condition in conditions
        ]
    with materialized(folds_df.select(*columns)) as embedded_df:
        jobs = [partial(fit, embedded_df.where(condition)) for condition in conditions]
        return run_concurrently(folds_df.sparkSession, jobs)


def _fit_increasing_sigmoid(holdout_df: DataFrame) -> tuple[float, float]:
    """Fit the slope and intercept, falling back to a nearly flat sigmoid at the fraud rate."""
    fitted = fit_sigmoids(holdout_df, "model_name").first()
    if fitted and fitted.slope > 0:
        return fitted.slope, fitted.intercept
    log.warning(
        "Held-out margins do not rise with fraud, so all scores stay near its share"
    )
    fraud_rate, mean_margin = holdout_df.agg(F.avg(LABEL), F.avg("margin")).first()
    return (
        _MIN_SIGMOID_SLOPE,
        math.log(fraud_rate / (1 - fraud_rate)) - _MIN_SIGMOID_SLOPE * mean_margin,
    )


def _rbf_kernel(points: np.ndarray, landmarks: np.ndarray, gamma: float) -> np.ndarray:
    return np.exp(-gamma * squared_distances(points, landmarks))


def _compute_gamma(train_df: DataFrame) -> float:
    """Return ``1 / (n_features * variance)``, with the variance taken over all feature values."""
    values_df = train_df.select(
        F.size("features").alias("width"), F.explode("features").alias("cell")
    )
    scale = values_df.agg(F.max("width") * F.var_pop("cell")).first()[0]
    return 1 / scale if scale else 1.0


def _sample_landmarks(train_df: DataFrame, n_landmarks: int, seed: int) -> np.ndarray:
    """Sample half from each class: frauds are rare, but the kernel must be accurate near them."""
    legit_df, fraud_df = (
        sample_rows(
            train_df.where(F.col(LABEL) == label), n_landmarks // 2, seed, "landmarks"
        )
        for label in (LEGIT, FRAUD)
    )
    return to_matrix(legit_df.union(fraud_df).toArrow()["features"])
