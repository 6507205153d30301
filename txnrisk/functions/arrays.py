"""The bridge between array columns and NumPy kernels that work on whole Arrow batches."""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F


def to_matrix(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """A non-empty column of equally long lists as a matrix with one row per list."""
    if isinstance(lists, pa.ChunkedArray):
        lists = lists.combine_chunks()
    return lists.flatten().to_numpy(zero_copy_only=False).reshape(len(lists), -1)


def to_list_array(matrix: np.ndarray) -> pa.ListArray:
    """A matrix as a column with one list per row."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def true_indices(mask: np.ndarray) -> pa.ListArray:
    """For each row of a boolean matrix, the list of the places where it is true."""
    offsets = np.concatenate([[0], mask.sum(axis=1).cumsum()]).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, np.nonzero(mask)[1].astype(np.int32))


def rebatch(batches: Iterable[pa.RecordBatch], rows: int) -> Iterator[pa.Table]:
    """Batches of any size as tables of exactly so many rows, and one with the rest."""
    held = []
    for batch in batches:
        held.append(batch)
        while sum(map(len, held)) >= rows:
            table = pa.Table.from_batches(held)
            yield table.slice(0, rows)
            held = table.slice(rows).to_batches()
    if sum(map(len, held)):
        yield pa.Table.from_batches(held)


def map_features(
    kernel: Callable[..., pa.Array], result_type: str, *others: str
) -> Column:
    """Call ``kernel`` with each batch's ``features`` as a matrix and ``others`` as vectors.

    Rows whose ``features`` are null are kept from the kernel, and their result is null.
    """

    def apply(features: pa.Array, *columns: pa.Array) -> pa.Array:
        return _apply_to_non_null(kernel, features, *columns)

    # Declared non-deterministic only so that a later filter does not run the kernel again.
    return F.arrow_udf(apply, result_type).asNondeterministic()("features", *others)


def map_feature_blocks(
    kernel: Callable[..., pa.Array], result_type: str, rows: int
) -> Column:
    """Like ``map_features``, but with ``rows`` at a time, for a kernel that is costly to start."""

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for block in rebatch(
            (pa.record_batch({"features": each}) for each in batches), rows
        ):
            yield _apply_to_non_null(kernel, block["features"].combine_chunks())

    return F.arrow_udf(apply, result_type).asNondeterministic()("features")


def _apply_to_non_null(
    kernel: Callable, features: pa.Array, *others: pa.Array
) -> pa.Array:
    given = features.is_valid().to_numpy(zero_copy_only=False)
    if not given.any():
        return pa.nulls(len(given))
    vectors = [column.to_numpy(zero_copy_only=False)[given] for column in others]
    return kernel(to_matrix(features.drop_null()), *vectors).take(
        pa.array(given.cumsum() - 1, mask=~given)
    )
