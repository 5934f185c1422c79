"""Operators for DataFrames with a few large rows, such as matrix blocks.

Rows are streamed in and out one at a time as dicts, so task memory depends on row size rather than row count.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import chain, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from numpy.typing import DTypeLike
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Rows = Iterator[dict]

SIZE_BYTES = 4


def compress_records(records: np.ndarray) -> bytes:
    """Byte-shuffle a flat array, grouping bytes by their offset within a record, and compress it with zstd.

    Spark's default shuffle codec only compresses repeated sequences, so a value of a few bits would take a full byte.
    """
    byte_planes = (
        np.ascontiguousarray(records).view(np.uint8).reshape(-1, records.itemsize).T
    )
    return byte_planes.size.to_bytes(SIZE_BYTES) + pa.compress(
        byte_planes.tobytes(), "zstd", asbytes=True
    )


def decompress_records(data: bytes, dtype: DTypeLike) -> np.ndarray:
    """Decompress the output of `compress_records` into an array of `dtype`."""
    byte_planes = np.frombuffer(
        pa.decompress(data[SIZE_BYTES:], int.from_bytes(data[:SIZE_BYTES]), "zstd"),
        np.uint8,
    )
    return np.frombuffer(
        byte_planes.reshape(np.dtype(dtype).itemsize, -1).T.tobytes(), dtype
    )


def _map_row_stream(
    df: DataFrame, func: Callable[[Rows], Iterable[dict]], schema: str | StructType
) -> DataFrame:
    spark_schema = (
        StructType.fromDDL(schema) if isinstance(schema, str) else schema
    ).toNullable()
    arrow_schema = to_arrow_schema(spark_schema)

    def map_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in batches
            for i in range(len(batch))
            for row in batch.slice(i, 1).to_pylist()
        )
        return (pa.RecordBatch.from_pylist([row], arrow_schema) for row in func(rows))

    return df.mapInArrow(map_batches, spark_schema)


def flat_map_rows(
    df: DataFrame, func: Callable[[dict], Iterable[dict]], schema: str | StructType
) -> DataFrame:
    """Apply `func` to each row of `df` and flatten the results. Columns omitted by `func` are null."""
    return _map_row_stream(
        df, lambda rows: chain.from_iterable(map(func, rows)), schema
    )


def flat_map_groups(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str | Column],
    func: Callable[[Rows], Iterable[dict]],
    schema: str | StructType,
    n_partitions: int,
    group_index: Column | None = None,
) -> DataFrame:
    """Apply `func` to each group's rows, sorted by `order_by`, and flatten the results.

    Groups are streamed and never fully loaded into memory. They are hash-partitioned into `n_partitions`, or
    assigned round-robin for better balance if `group_index` numbers them consecutively.
    """

    def map_groups(rows: Rows) -> Rows:
        for _, group in groupby(rows, itemgetter(*keys)):
            yield from func(group)

    partition_id = pmod(
        xxhash64(*keys) if group_index is None else group_index, lit(n_partitions)
    ).cast("int")
    return _map_row_stream(
        df.repartitionById(n_partitions, partition_id).sortWithinPartitions(
            *keys, *order_by
        ),
        map_groups,
        schema,
    )
