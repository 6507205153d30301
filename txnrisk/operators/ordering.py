"""Running totals and rankings that avoid sorting a whole group in one task."""

import math
from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txnrisk.frames import materialize
from txnrisk.session import shuffle_parallelism

# Using several ranges per task reduces skew from hash partitioner collisions.
_RANGES_PER_TASK = 4
_MAX_RANGES = 20_000


def running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order_col: str,
    sum_cols: Sequence[str],
    descending: bool = False,
) -> DataFrame:
    """Add ``<col>_so_far`` and ``<col>_total`` for each of ``sum_cols``, grouped by ``keys``.

    ``order_col`` must be numeric and unique within a group. Its values are bucketed into ranges
    with similar row counts. Each range of a group is summed in its own window, then offset by the
    subtotals of the preceding ranges. The range boundaries affect only load balancing.
    """
    bucketed_df = _with_range_no(materialize(df), order_col).withColumn(
        "_group", F.struct(*keys) if keys else F.lit(0)
    )

    def sort_expr(column: str) -> Column:
        return F.desc(column) if descending else F.asc(column)

    group_window = Window.partitionBy("_group")
    offset_window = group_window.orderBy(sort_expr("_range_no")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = (
        bucketed_df.groupBy("_group", "_range_no")
        .agg(*[F.sum(name).alias(name) for name in sum_cols])
        .select(
            "_group",
            "_range_no",
            *[
                F.sum(name).over(offset_window).alias(f"_{name}_before")
                for name in sum_cols
            ],
            *[
                F.sum(name).over(group_window).alias(f"{name}_total")
                for name in sum_cols
            ],
        )
    )
    range_window = (
        Window.partitionBy("_range_no", "_group")
        .orderBy(sort_expr(order_col))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    running_sums = [
        (F.zeroifnull(f"_{name}_before") + F.sum(name).over(range_window)).alias(
            f"{name}_so_far"
        )
        for name in sum_cols
    ]
    total_cols = [f"{name}_total" for name in sum_cols]
    return bucketed_df.join(offsets, ["_range_no", "_group"]).select(
        *df.columns, *running_sums, *total_cols
    )


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[str | Column],
    order_by: Sequence[str | Column],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Keep each group's first ``n`` rows and number them from 1 in ``rank_col``.

    Spark also applies the limit on the map side, so skewed groups shrink before the shuffle.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).where(F.col(rank_col) <= n)


def rank_features(
    report: DataFrame, score: Column, rank_col: str = "feature_rank"
) -> DataFrame:
    """Rank a report with one row per ``feature`` by descending ``score``, then by name."""
    return report.withColumn(
        rank_col, F.row_number().over(Window.orderBy(score.desc(), "feature"))
    )


def _with_range_no(df: DataFrame, order_col: str) -> DataFrame:
    num_ranges = min(
        _RANGES_PER_TASK * shuffle_parallelism(df.sparkSession), _MAX_RANGES
    )
    probabilities = [i / num_ranges for i in range(1, num_ranges)]
    quantiles = df.approxQuantile(order_col, probabilities, 0.25 / num_ranges)
    boundaries = sorted(set(filter(math.isfinite, quantiles))) or [0.0]
    bucketizer = Bucketizer(
        splits=[-math.inf, *boundaries, math.inf],
        inputCol=order_col,
        outputCol="_range_no",
    )
    return bucketizer.transform(df)
