"""Validation and scoring of uploaded CSV files.

Lines are parsed and scored independently within their partitions, and only small aggregates are
computed per upload, so a single huge upload scales as well as many small ones.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnrisk.frames import materialize, spread
from txnrisk.functions.csv_text import is_blank
from txnrisk.functions.metrics import percentage
from txnrisk.functions.verdicts import (
    DEFAULT_THRESHOLD,
    class_name,
    is_valid_threshold,
    predict_by_threshold,
)
from txnrisk.models.bundle import ModelBundle
from txnrisk.operators.copies import deduplicate
from txnrisk.operators.csv_lines import unpack_numbers, with_layout, with_numbers
from txnrisk.operators.joins import lookup_join
from txnrisk.schema import CSV_NAMES, LABEL, PAYMENT_COLUMNS
from txnrisk.session import shuffle_parallelism

OK = "ok"
RESULT_COLUMNS = ("fraud_probability", "prediction", "verdict")

# Longer uploads are split into several output files, each with a header, to parallelize the write.
LINES_PER_FILE = 100_000

_BROADCAST_UPLOADS = 200_000


def describe_uploads(uploads: DataFrame, check_thresholds: bool = True) -> DataFrame:
    """Return each upload's metadata: CSV layout, ``threshold`` (or default) and result header."""
    threshold = F.coalesce("threshold", F.lit(DEFAULT_THRESHOLD))
    label_indices = F.expr(
        f"filter(sequence(0, width - 1), place -> header_cells[place] = '{CSV_NAMES[LABEL]}')"
    )
    result_names = [F.lit(CSV_NAMES[name]) for name in RESULT_COLUMNS]
    return materialize(
        with_layout(spread(uploads), "header_text", PAYMENT_COLUMNS)
        .withColumn("label_places", label_indices)
        .select(
            "upload_id",
            "file_name",
            threshold.alias("threshold"),
            (~is_valid_threshold(threshold) & check_thresholds).alias("bad_threshold"),
            "width",
            "positions",
            "label_places",
            F.concat_ws(
                ",", _fields_without_label("header_fields"), *result_names
            ).alias("result_header"),
        )
    )


def get_data_lines(upload_lines: DataFrame) -> DataFrame:
    """Drop blank lines and deduplicate redelivered ones by ``upload_id`` and ``line_no``."""
    non_blank_lines = upload_lines.where(~is_blank(F.col("line_text")))
    return deduplicate(non_blank_lines, ["upload_id", "line_no"])


def parse_lines(
    lines: DataFrame, upload_metadata: DataFrame, source_table: DataFrame | None = None
) -> DataFrame:
    """Parse the lines of known uploads into the payment columns and flag invalid ones as ``bad``.

    ``source_table`` is the stored table that ``lines`` was derived from, if any.
    """
    layouts = upload_metadata.drop("file_name", "result_header")
    joined = lookup_join(
        lines, layouts, "upload_id", "inner", _BROADCAST_UPLOADS, source_table
    )
    return with_numbers(joined).select(
        "upload_id",
        "line_no",
        "threshold",
        "bad_threshold",
        F.expr("bad_fields OR bad_number").alias("bad"),
        F.concat_ws(",", _fields_without_label("fields")).alias("own_text"),
        *unpack_numbers(PAYMENT_COLUMNS),
    )


def parse_files(
    files: DataFrame, lines: DataFrame, threshold: float
) -> tuple[DataFrame, DataFrame]:
    """Parse files and their numbered lines as uploads, returning the metadata and parsed lines."""
    files, lines = (
        df.withColumnRenamed("file_id", "upload_id") for df in (files, lines)
    )
    headers = lines.where("line_no = 0").selectExpr(
        "upload_id", "line_text AS header_text"
    )
    uploads = files.join(headers, "upload_id", "left").withColumn(
        "threshold", F.lit(threshold)
    )
    upload_metadata = describe_uploads(uploads, check_thresholds=False)
    data_lines = lines.where((F.col("line_no") > 0) & ~is_blank(F.col("line_text")))
    return upload_metadata, parse_lines(data_lines, upload_metadata)


def score_and_validate(
    upload_metadata: DataFrame, parsed_lines: DataFrame, bundle: ModelBundle
) -> tuple[DataFrame, DataFrame]:
    """Return the scored lines and the upload statuses, both materialized for reuse."""
    scored_lines = materialize(score_lines(parsed_lines, bundle))
    return scored_lines, materialize(
        with_status(upload_metadata, count_lines_by_upload(scored_lines))
    )


def score_lines(parsed_lines: DataFrame, bundle: ModelBundle) -> DataFrame:
    """Add each line's fraud probability, and its prediction and verdict at the upload's threshold.

    Inference is skipped for invalid lines and for uploads with an invalid header or threshold.
    """
    return (
        bundle.score(parsed_lines, wanted=F.expr("NOT (bad OR bad_threshold)"))
        .drop("features")
        .withColumnRenamed("score", "fraud_probability")
        .withColumn(
            "prediction", predict_by_threshold("fraud_probability", F.col("threshold"))
        )
        .withColumn("verdict", class_name("prediction"))
    )


def count_lines_by_upload(lines: DataFrame) -> DataFrame:
    """Aggregate ``data_lines``, ``first_bad_line`` and, if scored, ``flagged_lines`` per upload."""
    aggregations = [
        F.count("*").alias("data_lines"),
        F.min(F.when(F.col("bad"), F.col("line_no"))).alias("first_bad_line"),
    ]
    if "prediction" in lines.columns:
        aggregations.append(F.sum("prediction").alias("flagged_lines"))
    return lines.groupBy("upload_id").agg(*aggregations)


def with_status(upload_metadata: DataFrame, line_counts: DataFrame) -> DataFrame:
    """Add each upload's line counts and ``status``: the first failed validation, or ``ok``."""
    status = (
        F.when(F.col("data_lines").isNull(), "empty")
        .when(F.col("positions").isNull(), "missing_columns")
        .when(F.col("bad_threshold"), "bad_threshold")
        .when(F.col("first_bad_line").isNotNull(), "bad_line")
        .otherwise(OK)
    )
    return upload_metadata.join(line_counts, "upload_id", "left").withColumn(
        "status", status
    )


def validation_columns() -> list[Column]:
    """Return the report columns for an upload's validation result."""
    return [
        F.col("upload_id"),
        F.col("status"),
        F.zeroifnull("data_lines").alias("data_lines"),
        F.when(F.col("status") == "bad_line", F.col("first_bad_line")).alias(
            "first_bad_line"
        ),
    ]


def summary_columns() -> list[Column]:
    """Return the report columns for an upload's scores. Rejected uploads have zero scored rows."""
    is_ok = F.col("status") == OK
    scored_rows = F.when(is_ok, F.col("data_lines")).otherwise(0)
    flagged = F.when(is_ok, F.col("flagged_lines")).otherwise(0)
    return [
        scored_rows.alias("scored_rows"),
        flagged.alias("flagged"),
        percentage(flagged, scored_rows).alias("flagged_pct"),
    ]


def report(statuses: DataFrame) -> DataFrame:
    """Return the file name, validation result and scoring summary of each upload."""
    return statuses.select("file_name", *validation_columns(), *summary_columns())


def accepted_lines(
    lines: DataFrame, statuses: DataFrame, *extra_columns: str
) -> DataFrame:
    """Return the lines of valid uploads, with ``extra_columns`` joined from ``statuses``."""
    accepted_uploads = statuses.where(F.col("status") == OK).select(
        "upload_id", *extra_columns
    )
    return lookup_join(
        lines, accepted_uploads, "upload_id", "inner", _BROADCAST_UPLOADS
    )


def write_scored_files(
    scored_lines: DataFrame,
    statuses: DataFrame,
    path: str,
    lines_per_file: int = LINES_PER_FILE,
) -> None:
    """Write each accepted upload under ``path/upload_id=<id>/part=<n>`` as CSV with a header.

    Each file contains the upload's original columns except the label, then the result columns.
    Part ``n`` (zero-based) holds the ``n``-th range of ``lines_per_file`` line numbers.
    """
    data_lines = accepted_lines(scored_lines, statuses).select(
        "upload_id",
        F.expr(f"(line_no - 1) DIV {lines_per_file}").alias("part"),
        "line_no",
        F.concat_ws(",", "own_text", *RESULT_COLUMNS).alias("text"),
    )
    headers = (
        data_lines.select("upload_id", "part")
        .distinct()
        .join(
            statuses.select("upload_id", F.col("result_header").alias("text")),
            "upload_id",
        )
    )
    (
        data_lines.unionByName(headers, allowMissingColumns=True)
        .repartition(
            shuffle_parallelism(scored_lines.sparkSession), "upload_id", "part"
        )
        .sortWithinPartitions("upload_id", "part", F.asc_nulls_first("line_no"))
        .drop("line_no")
        .write.partitionBy("upload_id", "part")
        .text(path)
    )


def _fields_without_label(fields_col: str) -> Column:
    """Pad a line's fields to the header width with empty strings and drop the label."""
    padded = F.concat(
        fields_col, F.array_repeat(F.lit(""), F.col("width") - F.size(fields_col))
    )
    return F.filter(padded, lambda _, index: ~F.array_contains("label_places", index))
