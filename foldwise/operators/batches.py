"""Aggregation of a DataFrame's Arrow batches into a single fixed-size NumPy array."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from numpy.typing import DTypeLike
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from foldwise.runtime import parallelism

TASKS_PER_SLOT = 4
FAN_IN = 32
COLLECTED_BYTES = 256 << 20


def get_max_tasks(spark: SparkSession) -> int:
    """Return the maximum useful task count for a pass. Additional tasks only add partial results to merge."""
    return TASKS_PER_SLOT * parallelism(spark)


def aggregate_batches(
    df: DataFrame,
    shape: Sequence[int],
    summarize: Callable[[pa.RecordBatch], np.ndarray],
    merge: Callable[[np.ndarray, np.ndarray], np.ndarray] = np.add,
    dtype: DTypeLike = np.float64,
) -> np.ndarray:
    """Merge the summaries of all batches into one array of `shape`. Return zeros if `df` is empty.

    Each task merges its own batches. If the partial results are too large to collect at once, additional
    stages run a tree reduction, so the amount collected to the driver is bounded regardless of input size.
    """

    def merge_and_encode(summaries: Iterable[np.ndarray]) -> Iterator[pa.RecordBatch]:
        summaries = iter(summaries)
        first = next(summaries, None)
        if first is not None:
            state = np.asarray(reduce(merge, summaries, first), dtype).tobytes()
            yield pa.record_batch(
                {"task": [TaskContext.get().partitionId()], "state": [state]}
            )

    def decode_states(states: Iterable[pa.BinaryScalar]) -> Iterator[np.ndarray]:
        return (
            np.frombuffer(state.as_buffer(), dtype).reshape(shape) for state in states
        )

    schema = "task bigint, state binary"
    n_tasks = get_max_tasks(df.sparkSession)
    coalesced_df = df.coalesce(n_tasks)
    partials_df = coalesced_df.mapInArrow(
        lambda batches: merge_and_encode(map(summarize, filter(len, batches))), schema
    )
    max_partials = max(
        1, COLLECTED_BYTES // max(1, int(np.prod(shape)) * np.dtype(dtype).itemsize)
    )
    while n_tasks > max_partials:
        n_tasks = max(max_partials, n_tasks // FAN_IN)
        repartitioned_df = partials_df.repartitionById(
            n_tasks, col("task").cast("int")
        ).sortWithinPartitions("task")
        partials_df = repartitioned_df.mapInArrow(
            lambda batches: merge_and_encode(
                decode_states(s for b in batches for s in b["state"])
            ),
            schema,
        )
    states = list(decode_states(partials_df.toArrow()["state"]))
    return np.array(reduce(merge, states)) if states else np.zeros(shape, dtype)
