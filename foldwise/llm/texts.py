"""Utilities for processing text batches as NumPy arrays in operators that run on Python workers."""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

from foldwise.functions.hashing import splitmix64

N_CODE_POINTS = 0x110000
CHUNK_BYTES = 1 << 20
# Each task holds several off-heap copies of a batch, so use smaller Arrow batches than Spark's default.
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 6 << 20
# Fixed overhead added to each text's size, which also bounds the number of texts in a chunk.
TEXT_OVERHEAD_BYTES = 256
GOLDEN_RATIO = 0x9E3779B97F4A7C15


def chunk_indices(
    texts: pa.Array, chunk_bytes: int = CHUNK_BYTES, by_length: bool = False
) -> list[np.ndarray]:
    """Group text indices into chunks of about `chunk_bytes`, in input order or sorted by length. No text is split."""
    sizes = (
        pc.binary_length(texts).to_numpy(zero_copy_only=False).astype(np.int64)
        + TEXT_OVERHEAD_BYTES
    )
    order = np.argsort(sizes, kind="stable") if by_length else np.arange(len(sizes))
    return np.split(
        order, np.flatnonzero(np.diff(np.cumsum(sizes[order]) // chunk_bytes)) + 1
    )


def map_texts(
    text: Column,
    mapper_factory: Callable[[], Callable[[list[str]], pa.Array]],
    return_type: str,
    chunk_bytes: int = CHUNK_BYTES,
    by_length: bool = False,
) -> Column:
    """Apply a batch function to `text` as an Arrow UDF of type `return_type`. `text` must not be null.

    `mapper_factory` is called once per task and returns that function. It receives one chunk at a time, which bounds
    its working memory by `chunk_bytes` plus the longest text. Results are streamed per chunk, unless `by_length` groups
    texts of similar length, in which case they are buffered to restore input order. Sets BATCH_BYTES_SETTING to
    BATCH_BYTES unless the session already configures it.
    """
    conf = SparkSession.active().conf
    if conf.get(BATCH_BYTES_SETTING, None) is None:
        conf.set(BATCH_BYTES_SETTING, BATCH_BYTES)

    def map_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        mapper = None
        for texts in batches:
            mapper, chunks = mapper or mapper_factory(), chunk_indices(
                texts, chunk_bytes, by_length
            )
            results = (mapper(texts.take(chunk).to_pylist()) for chunk in chunks)
            if by_length:
                results = [
                    pa.concat_arrays(list(results)).take(
                        np.argsort(np.concatenate(chunks))
                    )
                ]
            yield from results
            pa.default_memory_pool().release_unused()

    return arrow_udf(map_batches, return_type)(text)


def all_characters() -> np.ndarray:
    """Return every code point as a single-character string, for building lookup tables."""
    return np.arange(N_CODE_POINTS, dtype=np.uint32).view("U1")


def hash_segments(
    values: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Compute a 64-bit hash of each `values[start:end]` that depends only on its content."""
    powers = np.full(len(values) + 1, GOLDEN_RATIO, np.uint64).cumprod()
    prefix_sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * powers[1:], out=prefix_sums[1:])
    inverse_power = np.uint64(pow(GOLDEN_RATIO, -len(values), 1 << 64))
    return splitmix64(
        (prefix_sums[ends] - prefix_sums[starts]) * powers[::-1][starts] * inverse_power
        + (ends - starts).astype(np.uint64)
    )


def lengths_to_offsets(lengths: np.ndarray | Sequence[int]) -> np.ndarray:
    """Return the start offsets of concatenated segments, followed by the end offset of the last one."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def segment_indices(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return all indices covered by the given segments, in order."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def time_major(lengths: np.ndarray) -> tuple[np.ndarray, list[slice]]:
    """Compute the time-major order of concatenated sequences, so that a recurrence can be vectorized across them.

    Returns the reordered positions and one slice into them per time step. The longest sequences come first in
    every slice, so a sequence keeps the same index until it ends.
    """
    order = np.argsort(-lengths, kind="stable")
    batch_sizes = np.searchsorted(-lengths[order], -np.arange(lengths.max(initial=0)))
    starts = lengths_to_offsets(lengths)[order]
    positions = starts[
        segment_indices(np.zeros_like(batch_sizes), batch_sizes)
    ] + np.repeat(np.arange(len(batch_sizes)), batch_sizes)
    bounds = lengths_to_offsets(batch_sizes).tolist()
    return positions, list(map(slice, bounds, bounds[1:]))


def group_into_lists(
    values: pa.Array, group_ids: np.ndarray, n_groups: int
) -> pa.Array:
    """Collect `values` into one list per group. `group_ids` must be sorted in ascending order."""
    return pa.ListArray.from_arrays(
        np.searchsorted(group_ids, np.arange(n_groups + 1)).astype(np.int32), values
    )


@dataclass(frozen=True)
class Joined:
    """The concatenated code points of a batch of texts, each terminated by a newline."""

    codes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: Sequence[str]) -> "Joined":
        """Concatenate a chunk of texts."""
        codes = np.frombuffer("\n".join([*texts, ""]).encode("utf-32-le"), np.uint32)
        return cls(codes, lengths_to_offsets([len(text) + 1 for text in texts]))

    def counts(self, positions: np.ndarray) -> np.ndarray:
        """Count how many of the sorted `positions` fall in each text."""
        return np.diff(np.searchsorted(positions, self.offsets))

    def owners(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the text that contains each of the sorted `positions`."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.counts(positions))

    def words(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and end offsets of words delimited by ASCII whitespace."""
        return find_true_runs(
            (self.codes != 0x20) & (self.codes - np.uint32(0x09) > 0x0D - 0x09)
        )


def find_true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end offsets of the runs of true values."""
    edges = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return edges[::2], edges[1::2]
