"""Streaming table readers, and sinks with exactly-once semantics across restarts.

No stream has a watermark, because late data must never be dropped. By default a job processes all
available data and returns. If ``every`` is set to a trigger interval such as ``"5 seconds"``, the
job polls for new files at that interval until its query is stopped.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from txnrisk.frames import create_local_df, materialize
from txnrisk.schema import STREAM_SCHEMAS
from txnrisk.session import overridden
from txnrisk.sources import storage
from txnrisk.sources.keyed_table import KeyedTable
from txnrisk.sources.tables import require_path, table_path, write_table

# Cap the micro-batch size so that stopping partway through a backlog loses little progress.
_BATCH_BYTES_PER_CORE = 512 << 20

# By default Spark would skip files more than a week older than the newest one.
_MAX_FILE_AGE = "36500d"

# Deduplication state never expires, so keep it off-heap in RocksDB and checkpoint only each
# batch's changes.
_STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

BatchSink = Callable[[DataFrame, int], None]


def read_stream(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table as a file stream, using its declared schema."""
    require_path(spark, table_path(data_dir, name))
    # The file source requires a folder or a glob. Using a glob also supports single-file tables.
    pattern = table_path(data_dir, f"{{{name}}}")
    return file_stream_reader(spark).schema(STREAM_SCHEMAS[name]).parquet(pattern)


def file_stream_reader(spark: SparkSession) -> DataStreamReader:
    """Return a stream reader that accepts files of any age and limits the micro-batch size."""
    batch_bytes = _BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
    return spark.readStream.options(
        maxBytesPerTrigger=batch_bytes, maxFileAge=_MAX_FILE_AGE
    )


@dataclass(frozen=True)
class BatchLog:
    """Append-only result tables. Each batch commits to all of them atomically and exactly once."""

    spark: SparkSession
    output_dir: str

    def append(self, batch_id: int, **tables: DataFrame) -> None:
        """Append a batch's rows, unless the batch was already committed before a restart."""
        batch_dir = f"{results_path(self.output_dir)}/batch-{batch_id:012d}"
        if not storage.exists(self.spark, batch_dir):
            with storage.whole_or_absent(self.spark, batch_dir) as staging_path:
                for name, df in tables.items():
                    write_table(df, staging_path, name)

    def read(self, name: str, schema: str) -> DataFrame:
        """Read one table across all committed batches."""
        pattern = table_path(f"{results_path(self.output_dir)}/batch-*", name)
        if not storage.exists(self.spark, pattern):
            return create_local_df(self.spark, [], schema)
        return self.spark.read.schema(schema).parquet(pattern)


def upsert_results(
    aggregated: DataFrame,
    keys: tuple[str, ...],
    output_dir: str,
    every: str | None = None,
) -> DataFrame:
    """Upsert a streaming aggregation into a result table by key, and return the table."""
    spark = aggregated.sparkSession
    schema = f"{aggregated.schema.toDDL()}, batch_id bigint"
    table = KeyedTable(spark, results_path(output_dir), schema, keys, ("batch_id",))

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.upsert(batch_df.withColumn("batch_id", F.lit(batch_id).cast("bigint")))

    for_each_batch(aggregated, output_dir, upsert_batch, every)
    return table.read().drop("batch_id")


def for_each_batch(
    stream: DataFrame, output_dir: str, sink: BatchSink, every: str | None = None
) -> None:
    """Start the streaming query and block until it terminates or is stopped."""
    query = start_foreach_batch(stream, output_dir, sink, every)
    try:
        query.awaitTermination()
    finally:
        query.stop()


def start_foreach_batch(
    stream: DataFrame, output_dir: str, sink: BatchSink, every: str | None = None
) -> StreamingQuery:
    """Start an update-mode query that passes each batch to ``sink``, which must be idempotent."""
    spark = stream.sparkSession
    writer = stream.writeStream.outputMode("update").foreachBatch(sink)
    writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    missing_settings = {
        key: value
        for key, value in _STATE_DEFAULTS.items()
        if not spark.conf.get(key, None)
    }
    with overridden(spark, missing_settings):
        return writer.start(checkpointLocation=f"{output_dir}/progress")


def catch_up(query: StreamingQuery) -> None:
    """Block until a running query has committed the results of all available files."""
    # The first call can return after a file listing that started before the last file arrived.
    query.processAllAvailable()
    query.processAllAvailable()


def results_path(output_dir: str) -> str:
    """Return the path of a streaming job's result table."""
    return f"{output_dir}/results"


def add_to_totals(
    totals: KeyedTable,
    batch_totals: DataFrame,
    batch_id: int,
    agg_funcs: Mapping[str, Callable[[str], Column]],
) -> DataFrame:
    """Merge one batch's aggregates with the stored running totals for the same keys.

    Each total records the last batch applied to it. Keys that already include this batch are
    skipped, so a batch that is replayed after a failure is not double-counted.
    """
    keys = totals.keys
    batch_totals = materialize(batch_totals)
    existing = totals.read(batch_totals).select(
        *keys, *agg_funcs, F.col("batch_id").alias("last_batch")
    )
    return (
        batch_totals.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
        .unionByName(existing, allowMissingColumns=True)
        .groupBy(*keys)
        .agg(
            *[agg_func(name).alias(name) for name, agg_func in agg_funcs.items()],
            F.max("batch_id").alias("batch_id"),
            F.max("last_batch").alias("last_batch"),
        )
        .where("batch_id > coalesce(last_batch, -1)")
        .drop("last_batch")
    )
