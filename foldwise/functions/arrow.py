"""Conversions between Arrow columns and NumPy matrices, and Arrow UDFs built from matrix functions."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

VECTORS_PER_CALL = 1024
BATCH_BYTES = 4 << 20
ELEMENT_TYPES = {"float": pa.float32(), "double": pa.float64()}


def as_matrix(columns: Sequence[pa.Array]) -> np.ndarray:
    """Stack scalar columns into a matrix of doubles, converting nulls to NaN."""
    return np.column_stack(
        [column.to_numpy(zero_copy_only=False) for column in columns]
    ).astype(float, copy=False)


def from_lists(vectors: pa.Array, dtype: type = float) -> np.ndarray:
    """Convert a column of equal-length lists to a matrix with one row per list."""
    values = vectors.flatten().to_numpy(zero_copy_only=False).astype(dtype, copy=False)
    return values.reshape(len(vectors), len(values) // max(len(vectors), 1))


def to_list_array(matrix: np.ndarray, element_type: pa.DataType) -> pa.Array:
    """Convert a matrix to an Arrow list array with one list per row."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, pa.array(matrix.ravel(), element_type))


def batch_by_size(items: Iterable, size_fn: Callable[..., int]) -> Iterator[list]:
    """Group consecutive items into batches of about BATCH_BYTES, so that tasks emit large results incrementally."""
    batch, size = [], 0
    for item in items:
        batch.append(item)
        size += size_fn(item)
        if size >= BATCH_BYTES:
            yield batch
            batch, size = [], 0
    if batch:
        yield batch


def group_indices_by_label(labels: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each distinct label with the indices at which it occurs."""
    order = np.argsort(labels, kind="stable")
    for indices in np.split(order, np.flatnonzero(np.diff(labels[order])) + 1):
        if len(indices):
            yield int(labels[indices[0]]), indices


def map_vectors(
    func: Callable[..., np.ndarray], element_type: str, *vectors: Column | str
) -> Column:
    """Apply a NumPy matrix function to array columns as an Arrow UDF that returns 'float' or 'double' arrays.

    Spark interprets array lambdas element by element, which is ten times slower than this on wide vectors.
    A row's result is null if any of its vectors is null or their lengths differ. Null elements are passed as NaN.
    """
    dtype = ELEMENT_TYPES[element_type]

    def map_batch(*columns: pa.Array) -> pa.Array:
        lengths = np.stack(
            [column.value_lengths().fill_null(-1).to_numpy() for column in columns]
        )
        indices, results = [], []
        for length, group in group_indices_by_label(
            np.where((lengths == lengths[0]).all(axis=0), lengths[0], -1)
        ):
            for chunk in np.split(
                group, range(VECTORS_PER_CALL, len(group), VECTORS_PER_CALL)
            ):
                indices.append(chunk)
                if length < 0:
                    results.append(pa.nulls(len(chunk), pa.list_(dtype)))
                else:
                    results.append(
                        to_list_array(
                            func(
                                *(
                                    from_lists(_rows(column, chunk))
                                    for column in columns
                                )
                            ),
                            dtype,
                        )
                    )
        return _rows(pa.concat_arrays(results), np.argsort(np.concatenate(indices)))

    return arrow_udf(map_batch, f"array<{element_type}>")(*vectors)


def _rows(column: pa.Array, indices: np.ndarray) -> pa.Array:
    is_contiguous = (np.diff(indices) == 1).all()
    return (
        column.slice(indices[0], len(indices))
        if is_contiguous
        else column.take(indices)
    )
