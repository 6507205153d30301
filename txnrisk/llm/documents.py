"""Helpers for reading document tables, applying Arrow kernels to text and filtering rows by key."""

from collections.abc import Callable, Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.frames import materialize
from txnrisk.operators.joins import lookup_join

BATCH_BYTES = 2 << 20
_BATCH_BYTES_CONF_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"

Kernel = Callable[[pa.Array], pa.Array]
Batches = Iterator[pa.RecordBatch]


def clean_text(column: str = "text") -> Column:
    """Prepare text for kernels, replacing nulls with empty strings and invalid UTF-8 with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col(column).cast("string"), F.lit("")))


def document_id() -> Column:
    """Return ``doc_id`` cast to a 64-bit integer."""
    return F.col("doc_id").cast("long").alias("doc_id")


def row_key(*extra_columns: str) -> Column:
    """Build a non-null join key from ``doc_id`` and a hash of ``text`` and ``extra_columns``."""
    return F.concat_ws(":", "doc_id", F.xxhash64("text", *extra_columns)).alias("key")


def map_batches(
    make_kernel: Callable[[], Kernel], result_type: str, column: Column
) -> Column:
    """Apply a kernel, initialised once per task, to each Arrow batch of ``column``."""

    def apply_kernel(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from _with_memory_release(map(make_kernel(), batches))

    _limit_batch_size(SparkSession.active())
    # Marked non-deterministic only to stop a downstream filter from re-evaluating the UDF.
    return F.arrow_udf(apply_kernel, result_type).asNondeterministic()(column)


def flat_map_batches(
    df: DataFrame, kernel: Callable[[pa.RecordBatch], pa.RecordBatch], schema: str
) -> DataFrame:
    """Map each Arrow batch of ``df`` to zero or more output rows."""
    return map_tasks(df, partial(map, kernel), schema)


def map_tasks(
    df: DataFrame, partition_fn: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Apply ``partition_fn`` to each partition's iterator of Arrow batches."""
    _limit_batch_size(df.sparkSession)
    return df.mapInArrow(
        lambda batches: _with_memory_release(partition_fn(batches)), schema
    )


def to_keyed_rows(documents: DataFrame, key: Column) -> DataFrame:
    """Select ``key`` and nest all input columns in a ``row`` struct to avoid name collisions."""
    return documents.select(key, F.struct("*").alias("row"))


def anti_join_by_key(
    documents: DataFrame, key: Column, excluded: DataFrame
) -> DataFrame:
    """Return the documents whose ``key`` is not in ``excluded``, preserving all columns."""
    excluded_keys = materialize(
        excluded.select("key", F.lit(True).alias("unwanted")).distinct()
    )
    joined = lookup_join(to_keyed_rows(documents, key), excluded_keys, "key", "left")
    return joined.where(F.col("unwanted").isNull()).select("row.*")


def _limit_batch_size(spark: SparkSession) -> None:
    """Cap the size of Arrow batches sent to Python, unless the session already sets a limit.

    A kernel needs a few dozen bytes of working memory per input byte.
    """
    if spark.conf.get(_BATCH_BYTES_CONF_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF_KEY, str(BATCH_BYTES))


def _with_memory_release(results: Iterator) -> Iterator:
    """Yield ``results``, then release unused memory from the Arrow pool.

    Python workers are reused across tasks and would otherwise hold that memory while idle.
    """
    yield from results
    del results
    pa.default_memory_pool().release_unused()
