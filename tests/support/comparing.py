"""Comparing a job's result with what DuckDB makes of the same tables."""

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


def run_sql(sql: str, data_dir) -> pa.Table:
    """Run SQL over the tables of a data folder, each a file or a folder of files."""
    with duckdb.connect() as database:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            database.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{files}'")
        return pa.table(database.sql(sql))


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """The same columns, types and rows in any order, with doubles equal to nine digits."""
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    keys = [
        (field.name, "ascending")
        for field in actual.schema
        if field.type != pa.float64()
    ]
    actual, expected = actual.sort_by(keys), expected.sort_by(keys)
    for name in actual.column_names:
        ours, theirs = actual[name], expected[name]
        if pa.types.is_timestamp(ours.type):
            ours = ours.cast(pa.int64())
            theirs = theirs.cast(pa.int64())
        assert ours.type == theirs.type, name
        if ours.type == pa.float64():
            assert ours.is_null().to_pylist() == theirs.is_null().to_pylist(), name
            np.testing.assert_allclose(
                ours, theirs, rtol=1e-9, atol=1e-11, err_msg=name
            )
        else:
            assert ours.to_pylist() == theirs.to_pylist(), name


def assert_matches_sql(result: DataFrame, sql: str, data_dir) -> None:
    """A job's result equals that of the SQL over the same folder."""
    assert_same_rows(result.toArrow(), run_sql(sql, data_dir))
