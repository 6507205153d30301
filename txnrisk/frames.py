"""Helpers for creating, checkpointing and partitioning DataFrames."""

from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from txnrisk.sources.storage import get_shared_folder

# Below _FEWEST_BYTES per task, a shuffle is not worth its cost. Above _AMPLE_BYTES per core,
# Spark's file splits already keep all cores busy.
_FEWEST_BYTES, _AMPLE_BYTES = 32 << 10, 32 << 20

# Enough rows to amortize the per-task cost of deserializing a large forest.
_MAX_ROWS_PER_TASK = 200_000


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared folder so the data survives executor loss."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def materialize_and_release(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` and delete the shuffle files without waiting for garbage collection."""
    # Use a separate plan so no exchange is shared with the caller's later queries on ``rows``.
    isolated_df = rows.select("*")
    checkpointed_df = materialize(isolated_df)
    isolated_df._jdf.queryExecution().toRdd().cleanShuffleDependencies(True)
    return checkpointed_df


@contextmanager
def materialized(rows: DataFrame) -> Iterator[DataFrame]:
    """Yield a checkpointed copy of ``rows`` and delete the checkpoint on exit."""
    checkpointed_df = materialize_and_release(rows)
    try:
        yield checkpointed_df
    finally:
        spark = rows.sparkSession
        checkpoint_dir = (
            checkpointed_df._jdf.queryExecution()
            .analyzed()
            .rdd()
            .getCheckpointFile()
            .get()
        )
        path = spark._jvm.org.apache.hadoop.fs.Path(checkpoint_dir)
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def write_and_release(rows: DataFrame, path: str) -> None:
    """Write ``rows`` as Parquet and delete shuffle files without waiting for garbage collection."""
    jvm_rdd = rows._jdf.rdd()
    jvm_session = rows.sparkSession._jsparkSession
    jvm_session.createDataFrame(jvm_rdd, rows._jdf.schema()).write().parquet(path)
    jvm_rdd.cleanShuffleDependencies(True)


def spread(rows: DataFrame) -> DataFrame:
    """Repartition a small input with few files across cores before expensive per-row work.

    Size is estimated from the plan's leaf nodes, because Spark assumes the same width for every
    string and would underestimate long text columns.
    """
    n_cores = rows.sparkSession.sparkContext.defaultParallelism
    leaf_nodes = rows._jdf.queryExecution().optimizedPlan().collectLeaves()
    n_bytes = sum(
        leaf_nodes.apply(i).stats().sizeInBytes() for i in range(leaf_nodes.size())
    )
    n_partitions = min(n_bytes // _FEWEST_BYTES, n_cores)
    if (
        n_partitions > 1
        and n_bytes < n_cores * _AMPLE_BYTES
        and len(rows.inputFiles()) < n_cores
    ):
        return rows.repartition(n_partitions)
    return rows


def target_partition_count(rows: DataFrame) -> int:
    """Return the smallest multiple of the core count that keeps rows per task below the limit."""
    n_cores = rows.sparkSession.sparkContext.defaultParallelism
    return n_cores * (rows.count() // (n_cores * _MAX_ROWS_PER_TASK) + 1)


def coalesce_small_partitions(rows: DataFrame) -> DataFrame:
    """Coalesce small partitions of materialized data before work with a high task startup cost."""
    return rows.coalesce(target_partition_count(rows))


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], ddl_schema: str
) -> DataFrame:
    """Create a small local DataFrame of fitted values or settings, readable without Spark tasks."""
    schema = StructType.fromDDL(ddl_schema)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
