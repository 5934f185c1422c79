"""Find candidate duplicates with two Bloom filters, one for values seen once and one for values seen twice.

Each value maps to four bits in one 64-bit word (Putze, Sanders and Singler, 2007). A bit that is already set in the
first filter is set in the second, so the filters of two tasks merge as `once = a.once | b.once` and
`twice = a.twice | b.twice | a.once & b.once`. A duplicate always has all its bits set in the second filter.

The filters grow with the data, so no process holds them in full. Tasks shuffle their set bits, compressed, to the
owning shards, and the second filter is stored as a table of pages, which is broadcast only if it is small enough.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from foldwise.functions.arrow import batch_by_size, group_indices_by_label
from foldwise.operators.joins import Lookup
from foldwise.operators.parcels import Rows, flat_map_groups
from foldwise.runtime import parallelism

# Twelve bits per value gives a false positive rate of about 1 in 80 for unique values.
BITS_PER_VALUE = 12
# A word has four 16-bit lanes. The low 16 bits of a value's slot select one bit per lane; the rest select the word.
LANES = range(4)
PAGE_WORDS = 512
MAX_PAGES_PER_SHARD = 8192


def _slot(value: str, n_pages: int) -> str:
    return f"pmod(xxhash64({value}), {n_pages * PAGE_WORDS << 16}L)"


def _build_partial_filters(slots: np.ndarray, shard_bits: int) -> pa.RecordBatch:
    """Delta-encode and compress each shard's set bits. A bit's code is 2 * index, plus 1 if set in both filters."""
    bits = np.concatenate(
        [(slots >> 16 << 6) + 16 * lane + (slots >> 4 * lane & 15) for lane in LANES]
    )
    bits, counts = np.unique(bits, return_counts=True)
    codes = (2 * (bits % shard_bits) + (counts > 1)).astype(np.int32)
    deltas = {
        shard: np.diff(codes[idx], prepend=np.int32(0))
        for shard, idx in group_indices_by_label(bits // shard_bits)
    }
    return pa.record_batch(
        {
            "shard": list(deltas),
            "gaps": [zlib.compress(d.tobytes(), 1) for d in deltas.values()],
        }
    )


def _merged(partials: Iterable[bytes], n_words: int) -> np.ndarray:
    """Merge one shard's partial filters and return the words of its seen-twice filter."""
    once, twice = np.zeros((2, n_words), np.int64)
    for deltas in partials:
        codes = np.frombuffer(zlib.decompress(deltas), np.int32).cumsum(dtype=np.int64)
        word_indices = codes >> 7
        masks = 1 << (codes >> 1 & 63)
        np.bitwise_or.at(
            twice, word_indices, np.where(codes & 1, masks, once[word_indices] & masks)
        )
        np.bitwise_or.at(once, word_indices, masks)
    return twice


@dataclass(frozen=True)
class DuplicateBloomFilter:
    """A Bloom filter of values seen at least twice. Of its `n_pages` pages, only the non-zero ones are stored."""

    pages: Lookup
    n_pages: int

    @classmethod
    def of(
        cls,
        rows: DataFrame,
        value: str,
        n_rows: int,
        bits_per_value: float = BITS_PER_VALUE,
    ) -> DuplicateBloomFilter:
        """Build the filter from the `value` column, sized for about `n_rows` rows."""
        n_tasks = parallelism(rows.sparkSession)
        n_pages = int(n_rows * bits_per_value) // (64 * PAGE_WORDS) + 1
        pages_per_shard = min(n_pages // n_tasks + 1, MAX_PAGES_PER_SHARD)

        def build_partials(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for arrays in batch_by_size(
                (batch[0].to_numpy() for batch in batches if len(batch)),
                lambda a: a.nbytes,
            ):
                yield _build_partial_filters(
                    np.concatenate(arrays), pages_per_shard * PAGE_WORDS * 64
                )

        def merge_partials(partials: Rows) -> Rows:
            first = next(partials)
            deltas = (
                partial["gaps"] for chunk in ([first], partials) for partial in chunk
            )
            pages = _merged(deltas, pages_per_shard * PAGE_WORDS).reshape(
                pages_per_shard, PAGE_WORDS
            )
            yield {
                "shard": first["shard"],
                "pages": [page if page.any() else None for page in pages],
            }

        partials = rows.selectExpr(_slot(value, n_pages)).mapInArrow(
            build_partials, "shard bigint, gaps binary"
        )
        schema = "shard bigint, pages array<array<bigint>>"
        n_tasks = min(n_tasks, n_pages)
        shards = flat_map_groups(
            partials, ["shard"], [], merge_partials, schema, n_tasks, col("shard")
        )
        pages = shards.selectExpr("shard", "posexplode(pages) AS (at, words)").filter(
            "words IS NOT NULL"
        )
        page_table = pages.selectExpr(
            f"shard * {pages_per_shard} + at AS _page", "words AS _words"
        )
        return cls(Lookup.of(page_table, ["_page"], 8 * PAGE_WORDS, one_of=2), n_pages)

    def suspects(self, rows: DataFrame, value: str) -> DataFrame:
        """Return the rows whose `value` may be duplicated: all true duplicates and a few false positives."""
        hashed = rows.selectExpr(
            "*",
            f"{_slot(value, self.n_pages)} AS _slot",
            "spark_partition_id() AS _task",
        )
        joined = self.pages.attach(
            hashed.selectExpr("*", f"(_slot >> 16) DIV {PAGE_WORDS} AS _page"),
            ["_task"],
        )
        mask = " | ".join(
            f"(1L << int({16 * lane} + (_slot >> {4 * lane} & 15)))" for lane in LANES
        )
        return joined.filter(
            f"~_words[int((_slot >> 16) % {PAGE_WORDS})] & ({mask}) = 0"
        ).select(*rows.columns)
