"""Queries that run each operator on a data directory and return a summary per document.

Tokenizer files are loaded from ``tokenizer_dir``, which defaults to the ``TOKENIZER_DIR``
environment variable.
"""

import os
import zlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.errors import ConfigurationError
from txnrisk.llm import (
    byte_pairs,
    decontamination,
    identifiers,
    language,
    licenses,
    personal_data,
    quality,
    repeats,
    simhash,
    token_files,
    toxicity,
)
from txnrisk.llm.documents import map_batches
from txnrisk.llm.ragged import flatten_lists
from txnrisk.sources.storage import resolve_run_folder
from txnrisk.sources.tables import read_table

RANK_FILE = "byte_bpe_multi_50k.tiktoken"
TOKENIZER_FILE = "byte_bpe_50k.json"
END_ID = 2


def simhash_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex fingerprint and the minimum id among its near duplicates."""
    groups = simhash.near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def byte_bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded bytes."""
    return encode_and_digest(
        read_table(spark, data_dir, "documents"), tokenizer_dir
    ).drop("ids")


def encode_and_digest(
    documents: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the ``byte_bpe_round_trip`` columns, followed by ``ids``, for the given documents."""
    vocabulary = byte_pairs.Vocabulary.load(_tokenizer_path(tokenizer_dir, RANK_FILE))
    return byte_pairs.encode(documents, vocabulary, round_trip=True).select(
        "doc_id",
        _array_size("ids").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
        "ids",
    )


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50+ byte repeats of earlier documents; return counts and a digest of what remains."""
    return repeats.deduplicate_substrings(
        read_table(spark, data_dir, "documents")
    ).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        _array_size("removed").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on ``labels.toxic`` and return each document's expected severity and ``toxic`` flag."""
    documents = read_table(spark, data_dir, "documents")
    model = toxicity.fit_toxicity(documents, read_table(spark, data_dir, "labels"))
    scores = toxicity.score_toxicity(documents, model)
    return scores.withColumn("toxic", F.col("toxic_probability") > 0.5)


def token_id_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write token files, then read back each document's start offset, token count and checksum."""
    run_dir = resolve_run_folder(spark, "token-files", output_dir)
    tokenizer_file = _tokenizer_path(tokenizer_dir, TOKENIZER_FILE)
    documents = read_table(spark, data_dir, "documents")
    token_files.write_token_files(documents, run_dir, tokenizer_file, END_ID)
    return token_files.read_token_files(spark, run_dir).select(
        "doc_id",
        "start",
        _array_size("ids").alias("n_tokens"),
        map_batches(lambda: _checksums, "long", F.col("ids")).alias("ids_crc32"),
    )


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, training on 80% and flagging the rest as ``held_out``.

    ``lang_pred`` is the closest language, and ``is_confident`` means it leads by a clear margin.
    """
    documents = read_table(spark, data_dir, "documents")
    is_holdout = (F.crc32(F.col("doc_id").cast("string")) % 5).eqNullSafe(0)
    dictionaries = language.fit_dictionaries(documents.where(~is_holdout))
    return language.identify_languages(documents, dictionaries).select(
        "doc_id",
        is_holdout.alias("held_out"),
        F.col("closest").alias("lang_pred"),
        "score",
        (F.col("language") != language.UNDETERMINED).alias("is_confident"),
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's top licence by coverage, or null, and notices as licence:start:end."""
    best_match = F.array_max(
        F.transform("notices", lambda notice: F.struct(notice.coverage, notice.license))
    )
    return licenses.scan_licenses(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        best_match.license.alias("license"),
        F.coalesce(best_match.coverage, F.lit(0.0)).alias("coverage"),
        _array_size("notices").alias("n_notices"),
        _format_spans(F.col("notices"), "license").alias("notices"),
    )


def pii_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's identifier counts by kind, identifier span digest and PII spans."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    return personal_data.find_personal_data(
        read_table(spark, data_dir, "documents")
    ).select(
        "doc_id",
        *(
            _array_size(filter_spans(kind)).alias(f"n_{kind}")
            for kind in identifiers.KINDS
        ),
        F.sha2(_format_spans(filter_spans(*identifiers.KINDS), "kind"), 256).alias(
            "base_sha256"
        ),
        _format_spans(F.col("spans"), "kind").alias("spans"),
    )


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's base counts and whether it passes the base and certified rules."""
    documents, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    assessments = quality.assess_quality(documents, labels)
    return assessments.select("doc_id", *quality.BASE_COUNTS, "base_failed", "kept")


def benchmark_decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document overlaps a benchmark item, which one, and by how many words."""
    documents = read_table(spark, data_dir, "documents")
    return decontamination.benchmark_overlaps(
        documents, read_table(spark, data_dir, "benchmark")
    )


def _tokenizer_path(tokenizer_dir: str | None, filename: str) -> str:
    tokenizer_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not tokenizer_dir:
        raise ConfigurationError(
            "Pass tokenizer_dir, or set the variable TOKENIZER_DIR"
        )
    return os.path.join(tokenizer_dir, filename)


def _array_size(array_col: str | Column) -> Column:
    return F.size(array_col).cast("long")


def _format_spans(spans: Column, label_field: str) -> Column:
    formatted = F.transform(
        spans, lambda span: F.concat_ws(":", span[label_field], span.start, span.end)
    )
    return F.concat_ws(",", formatted)


def _checksums(lists: pa.ListArray) -> pa.Array:
    offsets, ids = flatten_lists(lists)
    ids, offsets = ids.astype("<u4"), offsets.tolist()
    return pa.array(
        [zlib.crc32(ids[start:end]) for start, end in zip(offsets, offsets[1:])],
        pa.int64(),
    )
