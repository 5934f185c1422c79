"""Deterministic tree reduction of per-shard results, ordered by shard index.

Floating-point sums depend on their order, and training amplifies rounding differences. A result's position in the merge
tree depends only on its shard, never on the task that computed it, so models are bitwise reproducible regardless of
core count or task retries.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from functools import partial, reduce
from itertools import groupby
from operator import itemgetter
from typing import Any

import numpy as np
from pyspark import RDD

FAN_IN = 8

MergeFn = Callable[[Any, Any], Any]


def merged(numbered: Iterable[tuple[int, Any]], merge: MergeFn) -> Any:
    """Merge a small collection of (index, result) pairs in index order."""
    return reduce(merge, (result for _, result in sorted(numbered, key=itemgetter(0))))


def tree_merge_partial(
    results: RDD, count: int, merge: MergeFn, fan_in: int = FAN_IN
) -> RDD:
    """Merge groups of `fan_in` consecutive indices on the executors until at most `fan_in` pairs remain."""
    while count > fan_in:
        count = math.ceil(count / fan_in)
        groups = results.groupBy(lambda pair: pair[0] // fan_in, count, int)
        results = groups.mapValues(partial(merged, merge=merge))
    return results


def merge_in_order(
    results: RDD, count: int, merge: MergeFn = np.add, fan_in: int = FAN_IN
) -> Any:
    """Merge a non-empty RDD of (index, result) pairs in index order. Indices must be unique and below `count`."""
    return merged(tree_merge_partial(results, count, merge, fan_in).collect(), merge)


def merge_subtrees(
    numbered: Iterable[tuple[int, Any]], size: int, merge: MergeFn
) -> Iterator[tuple[int, Any]]:
    """Merge the lowest tree levels within a task that holds complete subtrees of `size` indices in sorted order.

    `size` must be a power of FAN_IN. Only one result per level is held in memory at a time.
    """
    if size == 1:
        yield from numbered
        return
    for index, children in groupby(
        merge_subtrees(numbered, size // FAN_IN, merge), lambda pair: pair[0] // FAN_IN
    ):
        yield index, reduce(merge, map(itemgetter(1), children))
