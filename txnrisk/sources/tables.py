"""Parquet readers and writers for input tables and published outputs."""

from functools import partial

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from txnrisk.errors import InputNotFoundError, ModelNotFoundError
from txnrisk.functions.features import is_labelled
from txnrisk.session import run_concurrently
from txnrisk.sources import storage


def table_path(folder: str, name: str) -> str:
    """Return the path of table ``name``, which may be a single file or a folder of files."""
    return f"{folder}/{name}.parquet"


def require_path(spark: SparkSession, path: str) -> str:
    """Return ``path``, or raise ``InputNotFoundError`` if it does not exist."""
    if not storage.exists(spark, path):
        raise InputNotFoundError(f"No data at {path}")
    return path


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from a data folder."""
    return spark.read.parquet(require_path(spark, table_path(data_dir, name)))


def write_table(rows: DataFrame, folder: str, name: str) -> None:
    """Write ``rows`` as a new Parquet table in ``folder``."""
    rows.write.parquet(table_path(folder, name))


def read_model_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one table of a saved model."""
    path = table_path(folder, name)
    if not storage.exists(spark, path):
        raise ModelNotFoundError(
            f"The model in {folder} is absent or incomplete: no table {name}"
        )
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        raise ModelNotFoundError(
            f"The model in {folder} is incomplete: {name} is empty"
        ) from error


def read_labelled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the payments that have a valid label."""
    return read_table(spark, data_dir, "card_txns").where(is_labelled())


def publish_tables(folder: str, **tables: DataFrame) -> dict[str, DataFrame]:
    """Write the tables as one new version of ``folder``, then read back and return them."""
    spark = next(iter(tables.values())).sparkSession
    with storage.new_version(spark, folder) as version_dir:
        paths = {name: table_path(version_dir, name) for name in tables}
        run_concurrently(
            spark, [partial(tables[name].write.parquet, paths[name]) for name in tables]
        )
    return {
        name: spark.read.schema(tables[name].schema).parquet(paths[name])
        for name in tables
    }


def read_published(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a table from the latest published version of ``folder``."""
    version_dir = storage.current_version(spark, folder)
    if version_dir is None:
        raise InputNotFoundError(f"Nothing has been published in {folder}")
    return read_table(spark, version_dir, name)
