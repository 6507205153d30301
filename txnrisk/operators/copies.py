"""Deduplication of rows that were delivered more than once."""

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame

from txnrisk.operators.ordering import top_n_per_group


def deduplicate(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep one row per combination of ``keys``. Rows with equal keys must be exact duplicates.

    Duplicates are reduced before the shuffle so that a hot key cannot overload one task. Spark does
    this automatically for batch queries. For streams, each Arrow batch is deduplicated first.
    """
    if not df.isStreaming:
        return top_n_per_group(df, keys, keys, 1, "_copy").drop("_copy")

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(~batch.select(keys).to_pandas().duplicated().to_numpy())

    return df.mapInArrow(deduplicate_batches, df.schema).dropDuplicates(list(keys))
