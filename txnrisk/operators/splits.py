"""Train/validation/test splits of labelled payments, preprocessed with training statistics only."""

from __future__ import annotations

import math
from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnrisk.frames import materialize_and_release
from txnrisk.functions.draws import DEFAULT_SEED
from txnrisk.operators.preparation import Preprocessor
from txnrisk.operators.sampling import (
    TEST,
    TRAIN,
    VALIDATION,
    with_split,
    with_subsample,
)
from txnrisk.schema import ID, LABEL
from txnrisk.settings import DEFAULT_SETTINGS, TrainingSettings

# Rows per partition for iterative fits: enough to amortize task overhead, few enough to cache.
_FEWEST_ROWS, _MOST_ROWS = 16_000, 400_000
_MAX_SMALL_PARTITIONS = 32


@dataclass(frozen=True)
class Splits:
    """Dataset splits. ``rows`` holds payments with ``split_name`` and preprocessed ``features``.

    ``seed`` and ``settings`` apply to every model trained on these splits.
    """

    rows: DataFrame
    preparation: Preprocessor
    seed: int
    settings: TrainingSettings

    @classmethod
    def prepare(
        cls,
        labelled: DataFrame,
        seed: int = DEFAULT_SEED,
        settings: TrainingSettings = DEFAULT_SETTINGS,
    ) -> Splits:
        """Split the data, fit the preprocessor on the training split and apply it to all rows."""
        split_df = with_split(
            labelled, settings.test_share, settings.validation_share, seed
        )
        scaled = [name for name in settings.scaled if name in settings.features]
        preprocessor = Preprocessor.fit(
            filter_split(split_df, TRAIN), settings.features, scaled
        )
        return cls(preprocessor.apply(split_df), preprocessor, seed, settings)

    def stored(self) -> Splits:
        """Return the splits without the raw columns, materialized for repeated training passes."""
        projected_df = self.rows.select(ID, LABEL, "split_name", "features")
        return replace(self, rows=materialize_for_training(projected_df))

    @property
    def features(self) -> tuple[str, ...]:
        """The feature names, in order."""
        return self.preparation.features

    @cached_property
    def training(self) -> DataFrame:
        """The training split, subsampled to at most ``settings.max_fit_rows`` if that is set."""
        train_df = filter_split(self.rows, TRAIN)
        max_rows = self.settings.max_fit_rows
        if max_rows is None:
            return train_df
        flagged_df = with_subsample(
            train_df, max_rows / train_df.count(), stratify=True, seed=self.seed
        )
        return materialize_for_training(flagged_df.where("sampled").drop("sampled"))

    @property
    def validation(self) -> DataFrame:
        """The validation split, used to select thresholds."""
        return filter_split(self.rows, VALIDATION)

    @property
    def test(self) -> DataFrame:
        """The test split, used to report results."""
        return filter_split(self.rows, TEST)


def filter_split(df: DataFrame, split_name: str) -> DataFrame:
    """Return the rows of the named split."""
    return df.where(F.col("split_name") == split_name)


def materialize_for_training(df: DataFrame, keys: tuple[str, ...] = (ID,)) -> DataFrame:
    """Repartition and sort within partitions by ``keys``, then materialize the result.

    Spark ML draws bootstrap samples by row position, so this makes a seeded fit reproducible
    regardless of input file layout or cluster size.
    """
    num_partitions = training_partition_count(df.count())
    return materialize_and_release(
        df.repartition(num_partitions, *keys).sortWithinPartitions(*keys)
    )


def training_partition_count(row_count: int) -> int:
    """Return the number of partitions for an iterative fit on ``row_count`` rows."""
    num_small_partitions = min(
        math.ceil(row_count / _FEWEST_ROWS), _MAX_SMALL_PARTITIONS
    )
    return max(num_small_partitions, math.ceil(row_count / _MOST_ROWS), 1)
