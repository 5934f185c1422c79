"""Holdouts, folds, batches and class balancing, all of exact sizes.

Every random choice is a function of the seed and the row's unique key. It is therefore the same
however the rows are stored, on any cluster and on every retry.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, expr, lit, shiftright

from foldwise.functions import random_bits, sql
from foldwise.functions.hashing import splitmix64
from foldwise.operators.columns import to_long
from foldwise.operators.joins import Lookup, pivot_predictions
from foldwise.operators.ordering import key_as_json, with_key_interval, with_position
from foldwise.runtime import materialize

HISTOGRAM_BITS = 12
SORTED_DRAWS = 100_000
FEISTEL_ROUND_PAIRS = 3


def _find_holdout_threshold(draws: DataFrame, share: Fraction) -> int | None:
    """The ceil(n * share)-th smallest of n distinct 64-bit draws, found by narrowing histograms."""
    wanted, shift = None, 64
    while True:
        shift = max(shift - HISTOGRAM_BITS, 0)
        bins = sorted(draws.groupBy(shiftright("draw", shift)).count().collect())
        if wanted is None:
            wanted = math.ceil(share * sum(size for _, size in bins))
        if wanted == 0:
            return None
        for prefix, size in bins:
            if wanted <= size:
                draws = draws.filter(shiftright("draw", shift) == prefix)
                break
            wanted -= size
        if size <= SORTED_DRAWS:
            return draws.orderBy("draw").take(wanted)[-1].draw
        if shift == 0:
            raise ValueError("a holdout needs a unique key")


def holdout_split(df: DataFrame, key: str, share: float, seed: int) -> Column:
    """A condition that is true for a random ceil(n * share) of the n rows of `df`.

    It compares a hash of `key` with a threshold, so applying it moves no rows, and it selects the
    same keys in any table derived from `df`.
    """
    if not 0 <= share <= 1:
        raise ValueError(f"the holdout share must lie between 0 and 1, not {share}")
    draw = random_bits(seed, "holdout", key)
    threshold = _find_holdout_threshold(
        df.select(draw.alias("draw")), Fraction(str(share))
    )
    return lit(False) if threshold is None else draw <= threshold


def consecutive_fold(k: int) -> Column:
    """After `with_position`: k consecutive runs, the first n mod k of them one row longer."""
    short = f"(group_size div {k})"
    longer = f"(group_size % {k})"
    return expr(
        f"int(IF(place < {longer} * ({short} + 1), place div ({short} + 1), (place - {longer}) div {short}))"
    )


def block_fold(k: int) -> Column:
    """After `with_position`: k blocks of n div k rows; null for the rest, which always train."""
    return expr(
        f"IF(place < group_size - group_size % {k}, int(place div (group_size div {k})), NULL)"
    )


def strided_fold(k: int) -> Column:
    """After `with_position`: every k-th row shares a fold."""
    return expr(f"int(place % {k})")


def fold_size(k: int, n_rows: str = "group_size") -> str:
    """SQL for the size of `fold` when `n_rows` rows are dealt as evenly as possible."""
    return f"({n_rows} div {k} + int(fold < {n_rows} % {k}))"


def kfold(df: DataFrame, order: Sequence[str], k: int) -> DataFrame:
    """Add `fold`: k consecutive runs along `order`.

    Only the keys are ranked, to find where each fold starts. The rows themselves are never shuffled.
    """
    placed = with_position(materialize(df.select(*order)), order).withColumn(
        "fold", consecutive_fold(k)
    )
    starts = placed.filter(
        f"fold > 0 AND place = fold * (group_size div {k}) + least(fold, group_size % {k})"
    )
    bounds = [
        key
        for _, key in sorted(starts.selectExpr("fold", key_as_json(order)).collect())
    ]
    return with_key_interval(df, order, bounds, "fold")


def shuffled_kfold(df: DataFrame, key: str, k: int, seed: int) -> DataFrame:
    """Add `fold`: a random deal into k folds whose sizes differ by at most one."""
    return kfold(
        df.withColumn("_draw", random_bits(seed, "folds", key)), ["_draw", key], k
    ).drop("_draw")


def stratified_kfold(
    df: DataFrame, order: Sequence[str], label: str, k: int, by: Sequence[str] = ()
) -> DataFrame:
    """Add `fold`, cutting each class on its own so that all folds of a group have the same class shares."""
    return with_position(df, order, [*by, label]).select(
        *df.columns, consecutive_fold(k).alias("fold")
    )


def get_fold_training_rows(folded: DataFrame, fold: int) -> DataFrame:
    """The training rows of a fold: all others, including those that belong to no fold."""
    return folded.filter(~col("fold").eqNullSafe(fold))


def permute_positions(
    places: np.ndarray, n_rows: int, seed: int, shuffle_no: int | np.ndarray
) -> np.ndarray:
    """Where each of the places 0 to n_rows - 1 lands in a seeded random permutation.

    A Feistel network with cycle walking (Black and Rogaway, 2002) maps each place on its own, so
    one numbering of the rows serves any number of shuffles without moving a row again.
    """
    height = math.isqrt(n_rows) + 1
    width = -(-n_rows // height)
    result = places.astype(np.uint64)
    start = splitmix64(np.full(len(result), seed % 2**64, np.uint64))
    keys = splitmix64(start + np.asarray(shuffle_no).astype(np.uint64) + 1)
    pending = np.arange(len(result))
    while len(pending):
        row, column = np.divmod(result[pending], width)
        key = keys[pending]
        for pair in range(FEISTEL_ROUND_PAIRS):
            row = (row + (splitmix64(key + column + (2 * pair << 40)) >> 1)) % height
            column = (
                column + (splitmix64(key + row + (2 * pair + 1 << 40)) >> 1)
            ) % width
        result[pending] = row * width + column
        pending = pending[result[pending] >= n_rows]
    return result.astype(np.int64)


def _replicate_with_permutations(
    df: DataFrame, key: str, seed: int, number: str, numbers: range
) -> DataFrame:
    """One copy of every row per shuffle, with its `place` in that shuffle and `group_size`."""

    def shuffled(place: pa.Array, size: pa.Array, shuffle_no: pa.Array) -> pa.Array:
        return pa.array(
            permute_positions(
                place.to_numpy(), size[0].as_py(), seed, shuffle_no.to_numpy()
            )
        )

    if not numbers:
        raise ValueError("at least one shuffle is needed")
    copies = with_position(df, [key]).selectExpr(
        "*", f"explode(sequence({numbers[0]}, {numbers[-1]})) AS {number}"
    )
    return copies.withColumn(
        "place", arrow_udf(shuffled, "bigint")("place", "group_size", number)
    )


def repeated_kfold(
    df: DataFrame, key: str, k: int, repeats: int, seed: int
) -> DataFrame:
    """One copy of every row per `repeat_no`, with a freshly dealt `fold` and its `fold_size`."""
    dealt = _replicate_with_permutations(
        df, key, seed, "repeat_no", range(repeats)
    ).withColumn("fold", strided_fold(k))
    return dealt.select(
        *df.columns, "repeat_no", "fold", expr(fold_size(k)).alias("fold_size")
    )


def assign_batches(
    df: DataFrame, key: str, size: int, epochs: int = 0, seed: int = 0
) -> DataFrame:
    """Add `epoch`, `place`, `batch_no` and `n_batches`.

    With `epochs`, rows are repeated for epochs 1 and up, each in a new random order. Without, they
    stay in key order, as for inference, and the epoch is 0.
    """
    if epochs:
        placed = _replicate_with_permutations(
            df, key, seed, "epoch", range(1, epochs + 1)
        )
    else:
        placed = with_position(df, [key]).withColumn("epoch", lit(0))
    batches = (
        f"place div {size} AS batch_no",
        f"(group_size + {size - 1}) div {size} AS n_batches",
    )
    return placed.selectExpr(*map(sql.quoted, df.columns), "epoch", "place", *batches)


def class_balance(df: DataFrame, label: str, by: Sequence[str] = ()) -> DataFrame:
    """Per group of 0/1 labels: both counts, the share p of ones, and (1 - p) / p."""
    counts = df.groupBy(*by).agg(
        expr(f"count_if(`{label}` = 1) AS positives"),
        expr(f"count_if(`{label}` = 0) AS negatives"),
    )
    return counts.selectExpr(
        "*",
        "try_divide(positives, positives + negatives) AS positive_share",
        "try_divide(negatives, positives) AS positive_weight",
    )


def with_class_balance(
    df: DataFrame, key: str, label: str, by: Sequence[str] = ()
) -> DataFrame:
    """Add the columns of `class_balance` to every row of the group."""
    balance = class_balance(df, label, by)
    if by:
        return Lookup.of(balance, by, payload_bytes=32).attach(df, salt_by=[key])
    (figures,) = balance.collect()
    return df.withColumns(
        {name: lit(figures[name]).cast(kind) for name, kind in balance.dtypes}
    )


def with_balanced_weights(
    df: DataFrame, key: str, label: str, by: Sequence[str] = ()
) -> DataFrame:
    """Add `class_count` and the `weight` that gives both classes of a group the same total."""
    counted = with_class_balance(df, key, label, by).selectExpr(
        "*", f"IF(`{label}` = 1, positives, negatives) AS class_count"
    )
    classes = "(int(positives > 0) + int(negatives > 0))"
    return counted.selectExpr(
        "*", f"(positives + negatives) / ({classes} * class_count) AS weight"
    )


def undersample(
    df: DataFrame,
    key: str,
    label: str,
    seed: int,
    by: Sequence[str] = (),
    keep_lone_class: bool = False,
) -> DataFrame:
    """Add `kept`, true for a random m rows of each class, where m is the size of the smaller class."""
    drawn = with_class_balance(df, key, label, by).withColumn(
        "_draw", random_bits(seed, "undersample", *by, key)
    )
    placed = with_position(drawn, ["_draw", key], [*by, label])
    kept = f"place < least(positives, negatives) OR {keep_lone_class} AND least(positives, negatives) = 0 AS kept"
    return placed.selectExpr(*map(sql.quoted, df.columns), kept)


def undersample_targets(
    labelled: DataFrame, key: str, flags: Sequence[str], seed: int
) -> DataFrame:
    """`undersample` several 0/1 columns, each on its own. A label that is not kept becomes null.

    A column with only one class keeps all its labels, so that a model can still learn which class that is.
    """
    labels = to_long(labelled, [key], flags, "target", label="`{}`").filter(
        "label IS NOT NULL"
    )
    sampled = undersample(labels, key, "label", seed, ["target"], keep_lone_class=True)
    kept = sampled.filter("kept").withColumnRenamed("label", "score")
    return labelled.drop(*flags).join(pivot_predictions(kept, [key], flags), key)
