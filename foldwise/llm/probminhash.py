"""Weighted word shingles, their probability Jaccard similarity, and ProbMinHash signatures (Ertl, 2020).

Each shingle generates arrivals from a Poisson process with its count as the rate. Each arrival is assigned to a random
register, which keeps the earliest shingle. Two texts then match in a register with probability equal to their similarity.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from foldwise.functions.hashing import splitmix64
from foldwise.llm import texts
from foldwise.llm.texts import GOLDEN_RATIO, Joined

WeightedSet = tuple[np.ndarray, np.ndarray]

# Unicode blocks of scripts written without spaces between words, as half-open ranges in ascending order.
UNSPACED_BLOCKS = {
    "Thai, Lao, Tibetan and Myanmar": (0x0E00, 0x10A0),
    "Khmer": (0x1780, 0x1800),
    "CJK punctuation and kana": (0x3000, 0x3100),
    "Han": (0x3400, 0xA000),
    "Han for compatibility": (0xF900, 0xFB00),
    "half-width kana": (0xFF61, 0xFFA0),
    "rare Han": (0x20000, 0x40000),
}


def _word_boundaries(joined: Joined) -> tuple[np.ndarray, np.ndarray]:
    """Return word start and end offsets, treating each character in UNSPACED_BLOCKS as a separate word."""
    (starts, ends), bounds = joined.words(), np.ravel(
        list(UNSPACED_BLOCKS.values())
    ).astype(np.uint32)
    candidate_idx = np.flatnonzero(joined.codes >= bounds[0])
    unspaced_idx = candidate_idx[
        np.searchsorted(bounds, joined.codes[candidate_idx], "right") % 2 == 1
    ]
    if not len(unspaced_idx):
        return starts, ends
    split_points = np.setdiff1d(
        np.append(unspaced_idx, unspaced_idx + 1), np.append(starts, ends)
    )
    return np.sort(np.append(starts, split_points)), np.sort(
        np.append(ends, split_points)
    )


@dataclass(frozen=True)
class Shingles:
    """Distinct shingle hashes and their counts for a chunk of texts, sorted by hash within each text."""

    hashes: np.ndarray
    counts: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, chunk: Sequence[str], width: int) -> Shingles:
        """Build shingles of `width` case-folded words. A shorter text, even an empty one, becomes a single shingle."""
        joined = Joined.of([text.casefold() for text in chunk])
        starts, ends = _word_boundaries(joined)
        word_hashes = texts.hash_segments(joined.codes, starts, ends)
        n_words = joined.counts(starts)
        n_shingles = np.maximum(n_words - width + 1, 1)
        shingle_starts = texts.segment_indices(
            texts.lengths_to_offsets(n_words)[:-1], n_shingles
        )
        hashes = texts.hash_segments(
            word_hashes,
            shingle_starts,
            shingle_starts + np.repeat(np.minimum(n_words, width), n_shingles),
        )
        offsets = texts.lengths_to_offsets(n_shingles)
        for text_hashes in np.split(hashes, offsets[1:-1]):
            text_hashes.sort()
        is_new = np.diff(hashes, prepend=np.uint64(0)) != 0
        is_new[offsets[:-1]] = True
        unique_idx = np.flatnonzero(is_new)
        return cls(
            hashes[unique_idx],
            np.diff(unique_idx, append=len(hashes)),
            np.searchsorted(unique_idx, offsets),
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def owners(self) -> np.ndarray:
        """Return the index of the text that each shingle belongs to."""
        return np.repeat(np.arange(len(self)), np.diff(self.offsets))

    def shares(self) -> np.ndarray:
        """Return each shingle's count as a fraction of its text's total."""
        return (
            self.counts / np.add.reduceat(self.counts, self.offsets[:-1])[self.owners()]
        )

    def bags(self) -> list[WeightedSet]:
        """Return a (hashes, counts) pair for each text."""
        return list(
            zip(
                *(
                    np.split(values, self.offsets[1:-1])
                    for values in (self.hashes, self.counts)
                ),
                strict=True,
            )
        )


def probability_jaccard(left: WeightedSet, right: WeightedSet) -> float:
    """Sum 1 / sum_j max(x_j / x_i, y_j / y_i) over shared shingles i. Equals standard Jaccard if all counts are 1."""
    (left_hashes, left_counts), (right_hashes, right_counts) = left, right
    right_idx = np.searchsorted(right_hashes, left_hashes).clip(
        max=len(right_hashes) - 1
    )
    is_shared = right_hashes[right_idx] == left_hashes
    x = left_counts[is_shared]
    y = right_counts[right_idx[is_shared]]
    # After sorting by x / y, the maximum is the x term for every later shingle and the y term for every earlier one.
    order = np.argsort(x / y, kind="stable")
    x, y = x[order], y[order]
    x_suffix_sum = left_counts.sum() - x.cumsum() + x
    y_prefix_sum = right_counts.sum() - y[::-1].cumsum()[::-1]
    return float((1 / (x_suffix_sum / x + y_prefix_sum / y)).sum())


def compute_signatures(
    shingles: Shingles, n_registers: int, seed: int = 0
) -> np.ndarray:
    """Compute ProbMinHash signatures: the hash of the earliest-arriving shingle for each text and register.

    Sampling stops for a shingle once its latest arrival is later than every register time for its text. A text with
    n shingles and m registers therefore needs about n + m ln m arrivals instead of n * m.
    """
    min_times = np.full((len(shingles), n_registers), np.inf)
    signatures = np.zeros(min_times.shape, np.uint64)
    hashes = shingles.hashes
    rates = shingles.counts.astype(float)
    text_idx = shingles.owners()
    elapsed = np.zeros(len(hashes))
    rng_offset = seed << 32
    while len(hashes):
        # Draw several arrivals per iteration when few shingles remain. Batching does not affect the result.
        batch_size = min(max(min_times.size // len(hashes), 1), n_registers)
        counters = (
            np.arange(rng_offset + 1, rng_offset + batch_size + 1, dtype=np.uint64)[
                :, None
            ]
            * GOLDEN_RATIO
        )
        bits = splitmix64(hashes + counters)
        wait_times = -np.log(((bits >> 32).view(np.int64) + 0.5) / (1 << 32))
        wait_times[0] += elapsed
        for i in range(1, batch_size):
            wait_times[i] += wait_times[i - 1]
        arrival_times = (wait_times / rates).ravel()
        register_idx = (
            text_idx * n_registers
            + ((bits & 0xFFFFFFFF) * n_registers >> 32).view(np.int64)
        ).ravel()
        np.minimum.at(min_times.ravel(), register_idx, arrival_times)
        earliest_idx = np.flatnonzero(min_times.take(register_idx) == arrival_times)
        signatures.put(register_idx[earliest_idx], hashes[earliest_idx % len(hashes)])
        active = np.flatnonzero(
            arrival_times[-len(hashes) :] < min_times.max(axis=1)[text_idx]
        )
        hashes = hashes[active]
        rates = rates[active]
        text_idx = text_idx[active]
        elapsed = wait_times[-1][active]
        rng_offset += batch_size
    return signatures


def band_keys(shingles: Shingles, bands: int, rows: int, seed: int = 0) -> np.ndarray:
    """Return an LSH key per text and band. Two texts share a key if all `rows` registers of that band match."""
    signatures = compute_signatures(shingles, bands * rows, seed).reshape(
        len(shingles), bands, rows
    )
    keys = np.arange(bands, dtype=np.uint64)
    for row in range(rows):
        keys = splitmix64(keys * GOLDEN_RATIO + signatures[:, :, row])
    return keys.view(np.int64)
