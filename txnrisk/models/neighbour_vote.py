"""k-nearest neighbours (k-NN) classifier over labelled payments."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.frames import materialize
from txnrisk.operators.joins import lookup_join
from txnrisk.operators.neighbours import NEIGHBOURS, nearest_neighbours
from txnrisk.schema import ID, LABEL
from txnrisk.sources.tables import read_model_table, write_table


@dataclass(frozen=True)
class KnnClassifier:
    """k-NN classifier backed by a labelled ``corpus``. No fitting is required."""

    TABLE: ClassVar[str] = "neighbour_corpus"

    corpus: DataFrame
    k: int = NEIGHBOURS
    recall: float | None = None

    @classmethod
    def load(
        cls, spark: SparkSession, folder: str, features: Sequence[str]
    ) -> KnnClassifier:
        """Load the corpus and its saved settings."""
        model_df = read_model_table(spark, folder, cls.TABLE)
        return cls(
            model_df.drop("k", "recall"), *model_df.select("k", "recall").first()
        )

    def save(self, spark: SparkSession, folder: str) -> None:
        """Write the corpus, with the settings as constant columns."""
        settings = F.lit(self.k).alias("k"), F.lit(self.recall).cast("double").alias(
            "recall"
        )
        write_table(
            self.corpus.select(ID, LABEL, "features", *settings), folder, self.TABLE
        )

    def neighbours(self, df: DataFrame, key: str) -> DataFrame:
        """Return each row's ``k`` nearest corpus rows, labelled in ``neighbour_is_fraud``."""
        neighbours_df = nearest_neighbours(df, self.corpus, key, self.k, self.recall)
        labels_df = self.corpus.select(
            F.col(ID).alias("neighbour_id"), F.col(LABEL).alias("neighbour_is_fraud")
        )
        return lookup_join(materialize(neighbours_df), labels_df, "neighbour_id")

    def votes(self, df: DataFrame, key: str) -> DataFrame:
        """Return ``key, fraud_votes, score``: the count and fraction of fraudulent neighbours."""
        return (
            self.neighbours(df, key)
            .groupBy(key)
            .agg(
                F.sum("neighbour_is_fraud").cast("int").alias("fraud_votes"),
                F.avg("neighbour_is_fraud").alias("score"),
            )
        )

    def score(self, df: DataFrame) -> DataFrame:
        """Add ``score`` to a batch DataFrame. The input does not need a key column."""
        # Materialize the generated ids so that both sides of the join see the same values.
        indexed_df = materialize(df.withColumn("_row", F.monotonically_increasing_id()))
        votes_df = self.votes(indexed_df.where("features IS NOT NULL"), "_row")
        return (
            indexed_df.drop("score")
            .join(votes_df, "_row", "left")
            .drop("_row", "fraud_votes")
        )
