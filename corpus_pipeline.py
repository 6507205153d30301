"""Corpus preprocessing pipeline: filter, deduplicate, decontaminate, sanitise and tokenise.

Each stage takes the Spark session, the previous stage's output, and the data directory containing
the labels and benchmark tables. All stages but the last preserve the ``documents`` schema.

The first four stages pass through extra columns regardless of name. Every stage handles texts of
any length without truncation and returns an empty DataFrame for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.llm import decontamination, personal_data, quality, queries, simhash
from txnrisk.sources.storage import resolve_run_folder
from txnrisk.sources.tables import read_table


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the base rules or the cutoffs certified on this corpus's labels.

    Null and empty texts are dropped. Duplicate rows are kept or dropped together, and a null
    ``lang`` is treated as its own stratum.
    """
    return quality.drop_low_quality(docs, read_table(spark, sf_dir, "labels"))


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the lowest id in each near-duplicate group.

    Exact duplicates collapse to one row, and null ids sort last. Texts with no words form one group.
    """
    return simhash.drop_near_duplicates(docs)


def drop_benchmark_overlaps(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a passage from a benchmark item.

    Null and empty texts are kept. Rows with null or duplicate ids are evaluated independently.
    """
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def sanitise_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Redact PII identifiers and the terms that disclose them, and recompute ``n_chars``.

    No rows are dropped. Null texts and texts without identifiers are unchanged.
    """
    sanitised_df = personal_data.sanitise(docs)
    if "n_chars" not in docs.columns:
        return sanitised_df
    return sanitised_df.withColumn("n_chars", F.length("text").cast("long"))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's token ids, token count, and digests of the ids and decoded text.

    Produces one row per input row. Null and empty texts have no token ids.
    """
    return queries.encode_and_digest(docs)


STAGES = [
    ("quality_rules", keep_good_quality),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("benchmark_decontamination", drop_benchmark_overlaps),
    ("pii_sanitisation", sanitise_personal_data),
    ("byte_bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on ``documents`` and return the final stage's output.

    Each stage is checkpointed as Parquet in a directory named after it and read back by the next,
    so losing an executor only recomputes work within one stage. ``output_dir`` must be new.
    """
    run_dir = resolve_run_folder(spark, "corpus-pipeline", output_dir)
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        result_df = stage(spark, docs, sf_dir)
        result_df.write.parquet(f"{run_dir}/{name}", compression="zstd")
        docs = spark.read.schema(result_df.schema).parquet(f"{run_dir}/{name}")
    return docs
