"""Write a corpus as compact binary files of token ids, and read them back.

Each id is replaced by its frequency rank in the corpus, most frequent first, so that most take one
byte in the ``varbyte`` encoding. A published version of the folder contains:

- ``tokens-<number>.bin``: frames of encoded ranks. Read in file name order, documents are sorted
  by ascending ``doc_id``. Each frame contains whole documents and is decoded independently.
- ``index.parquet``: each frame's file, byte range, checksum and global token offset, and the ids
  and lengths of its documents.
- ``ranks.parquet``: each token id with its rank and count.

Executors access the binary files through PyArrow, which must support the folder's URI scheme.
"""

import math
import uuid
import zlib
from functools import partial
from itertools import groupby
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.errors import InputNotFoundError
from txnrisk.frames import materialize
from txnrisk.llm import ragged, varbyte
from txnrisk.llm.documents import Batches, document_id, map_tasks, clean_text
from txnrisk.llm.tokenising import make_tokenising_kernel
from txnrisk.operators.ordering import running_totals
from txnrisk.session import overridden, shuffle_parallelism
from txnrisk.sources import storage
from txnrisk.sources.tables import read_table, table_path

_MIN_SHARD_BYTES = 1 << 20
_FRAMES_PER_SHARD = 1 << 24
_TOKENISED_FRAMES_SCHEMA = (
    "frame_no long, n_ids long, doc_ids array<long>, lengths array<long>, ids binary,"
    " token_id array<int>, n_uses array<long>"
)
_WRITTEN_FRAMES_SCHEMA = (
    "frame_no long, file string, offset long, n_bytes long, checksum long"
)
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def write_token_files(
    documents: DataFrame,
    folder: str,
    tokenizer_file: str,
    end_id: int,
    shard_bytes: int = 64 << 20,
) -> None:
    """Tokenise each whole text, append ``end_id``, and publish the ids as a version of ``folder``.

    Null ids sort first, and rows with the same id are ordered by text hash. A null or empty text
    produces only ``end_id``, an empty table produces an empty index, and other columns are
    ignored.

    Each task tokenises about ``shard_bytes`` of text. Only the driver needs access to
    ``tokenizer_file``.
    """
    if not 0 <= end_id < 1 << 24:
        raise ValueError(f"The end id {end_id} is out of range")
    spark = documents.sparkSession
    with storage.scratch_folder(spark, "tokens") as scratch_path:
        # Tokenise only once, so the shuffle files can be deleted before the output is written.
        with overridden(spark, _SHUFFLE_CLEANUP_CONF):
            tokenised = _tokenised_frames(
                documents, tokenizer_file, end_id, shard_bytes
            )
            # Each row is a whole frame, so the writer must check its page size after every row.
            options = {"compression": "zstd", "parquet.page.size.row.check.min": "1"}
            tokenised.write.options(**options).parquet(scratch_path)
        frames = spark.read.schema(_TOKENISED_FRAMES_SCHEMA).parquet(scratch_path)
        ranks = _rank_by_frequency(frames)

        with storage.new_version(spark, folder) as version:
            spark.createDataFrame(ranks).coalesce(1).write.parquet(
                table_path(version, "ranks")
            )
            ids_by_rank = ranks["token_id"].to_numpy()
            write = partial(
                _write_frames, storage.qualify_uri(spark, version), ids_by_rank
            )
            manifest = materialize(
                map_tasks(
                    frames["frame_no", "n_ids", "ids"], write, _WRITTEN_FRAMES_SCHEMA
                )
            )
            totals = running_totals(
                frames.select("frame_no", "n_ids"), [], "frame_no", ["n_ids"]
            )
            starts = totals.selectExpr("frame_no", "n_ids_so_far - n_ids AS start")
            index = frames.select("frame_no", "doc_ids", "lengths").join(
                manifest, "frame_no"
            )
            index.join(starts, "frame_no").write.parquet(table_path(version, "index"))


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's ``doc_id``, global token offset (``start``) and token ``ids``.

    Reading fails if a frame does not match its checksum.
    """
    version = storage.current_version(spark, folder)
    if version is None:
        raise InputNotFoundError(f"No token files have been published in {folder}")
    ranks = read_table(spark, version, "ranks").toArrow().sort_by("rank")
    read = partial(
        _read_frames, storage.qualify_uri(spark, version), ranks["token_id"].to_numpy()
    )
    index = read_table(spark, version, "index").repartitionByRange(
        shuffle_parallelism(spark), "frame_no"
    )
    return map_tasks(index, read, "doc_id long, start long, ids array<int>")


def _tokenised_frames(
    documents: DataFrame, tokenizer_file: str, end_id: int, shard_bytes: int
) -> DataFrame:
    """Return one row per batch, numbered in document order, with its token ids and their counts."""
    spark = documents.sparkSession
    texts = documents.select(document_id(), clean_text().alias("text"))
    n_bytes = documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    min_shards = min(n_bytes // _MIN_SHARD_BYTES, spark.sparkContext.defaultParallelism)
    n_shards = max(math.ceil(n_bytes / shard_bytes), min_shards, 1)
    sort_keys = ["doc_id", F.xxhash64("text")]
    shards = texts.repartitionByRange(n_shards, *sort_keys).sortWithinPartitions(
        *sort_keys
    )
    tokenizer_json = spark.sparkContext.broadcast(
        Path(tokenizer_file).read_text("utf-8")
    )

    def tokenise(batches: Batches) -> Batches:
        kernel = make_tokenising_kernel(tokenizer_json.value)
        for batch_idx, batch in enumerate(batches):
            offsets, ids = ragged.flatten_lists(kernel(batch["text"]))
            ids = np.insert(ids, offsets[1:], end_id)
            counts = np.bincount(ids)
            unique_ids = np.flatnonzero(counts)
            yield pa.record_batch(
                {
                    "frame_no": [
                        batch["shard"][0].as_py() * _FRAMES_PER_SHARD + batch_idx
                    ],
                    "n_ids": [len(ids)],
                    "doc_ids": ragged.to_list_array([0, len(batch)], batch["doc_id"]),
                    "lengths": [np.diff(offsets) + 1],
                    "ids": [ids.astype(np.min_scalar_type(unique_ids[-1])).tobytes()],
                    "token_id": [unique_ids.astype(np.int32)],
                    "n_uses": [counts[unique_ids]],
                }
            )

    return map_tasks(
        shards.withColumn("shard", F.spark_partition_id()),
        tokenise,
        _TOKENISED_FRAMES_SCHEMA,
    )


def _rank_by_frequency(frames: DataFrame) -> pa.Table:
    """Rank observed ids by descending count, then id. The result is bounded by vocabulary size."""
    frame_counts = frames.select(F.inline(F.arrays_zip("token_id", "n_uses")))
    counts = (
        frame_counts.groupBy("token_id").agg(F.sum("n_uses").alias("n_uses")).toArrow()
    )
    ranked = counts.sort_by([("n_uses", "descending"), ("token_id", "ascending")])
    return ranked.append_column("rank", pa.array(np.arange(len(ranked))))


def _write_frames(folder: str, ids_by_rank: np.ndarray, batches: Batches) -> Batches:
    """Write each run of consecutive frames to a temporary file and rename it once complete.

    Task retries are idempotent: they write the same bytes under the same file names.
    """
    file_system, path = fs.FileSystem.from_uri(folder)
    ranks_by_id = np.zeros(ids_by_rank.max(initial=0) + 1, np.uint32)
    ranks_by_id[ids_by_rank] = np.arange(len(ids_by_rank))
    frames = enumerate(frame for batch in batches for frame in batch.to_pylist())
    for _, run in groupby(frames, key=lambda entry: entry[1]["frame_no"] - entry[0]):
        temp_path = f"{path}/_attempt-{uuid.uuid4().hex}"
        entries = []
        with file_system.open_output_stream(temp_path) as sink:
            for _, frame in run:
                ids = np.frombuffer(
                    frame["ids"], f"u{len(frame['ids']) // frame['n_ids']}"
                )
                encoded = varbyte.encode(ranks_by_id.take(ids))
                entries.append(
                    (frame["frame_no"], sink.tell(), len(encoded), zlib.crc32(encoded))
                )
                sink.write(encoded)
        frame_numbers, *metadata_columns = map(list, zip(*entries))
        file_name = f"tokens-{frame_numbers[0]:015d}.bin"
        file_system.move(temp_path, f"{path}/{file_name}")
        column_names = ["frame_no", "file", "offset", "n_bytes", "checksum"]
        yield pa.record_batch(
            [frame_numbers, [file_name] * len(frame_numbers), *metadata_columns],
            column_names,
        )


def _read_frames(folder: str, ids_by_rank: np.ndarray, batches: Batches) -> Batches:
    file_system, path = fs.FileSystem.from_uri(folder)
    for frame in (frame for batch in batches for frame in batch.to_pylist()):
        with file_system.open_input_file(f"{path}/{frame['file']}") as source:
            encoded = source.read_at(frame["n_bytes"], frame["offset"])
        if zlib.crc32(encoded) != frame["checksum"]:
            raise OSError(f"{frame['file']} is damaged after byte {frame['offset']}")
        offsets = ragged.lengths_to_offsets(frame["lengths"])
        ranks = varbyte.decode(encoded, offsets[-1])
        yield pa.record_batch(
            {
                "doc_id": pa.array(frame["doc_ids"], pa.int64()),
                "start": frame["start"] + offsets[:-1],
                "ids": ragged.to_list_array(offsets, ids_by_rank.take(ranks)),
            }
        )
