"""Column functions for numeric arrays. All computation is in double precision."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array_contains, array_max, lit, size, sqrt

from foldwise.functions.arrow import map_vectors

MIN_L2_NORM = 1e-12
VARIANCE_EPSILON = 1e-5


def _squared_norms(rows: np.ndarray) -> np.ndarray:
    return np.square(rows).sum(axis=1, keepdims=True)


def l2_divisors(rows: np.ndarray) -> np.ndarray:
    """Return the row-wise L2 norms used by `at_unit_length` as a column vector, clamped to avoid division by zero."""
    return np.sqrt(np.maximum(_squared_norms(rows), MIN_L2_NORM))


def at_unit_length(rows: np.ndarray) -> np.ndarray:
    """L2-normalize each row of a matrix. NumPy equivalent of `l2_normalize`."""
    return rows / l2_divisors(rows)


def is_sound(vector: Column, dim: int) -> Column:
    """Check that the vector has exactly `dim` elements, none of them null, NaN or infinite."""
    # array_contains returns null when there is no match and the array contains a null.
    no_null_or_neg_inf = ~array_contains(vector, lit(-math.inf).cast("float"))
    return (
        (size(vector) == dim) & (array_max(vector) < math.inf) & no_null_or_neg_inf
    ).eqNullSafe(True)


def vector_length(vector: Column | str) -> Column:
    """Compute the Euclidean (L2) norm."""
    return sqrt(map_vectors(_squared_norms, "double", vector)[0])


def vector_distance(
    left: Column | str, right: Column | str, squared: bool = False
) -> Column:
    """Compute the Euclidean distance, optionally squared."""
    squared_distance = map_vectors(
        lambda a, b: _squared_norms(a - b), "double", left, right
    )[0]
    return squared_distance if squared else sqrt(squared_distance)


def l2_normalize(vector: Column | str, element_type: str = "double") -> Column:
    """Scale the vector to unit L2 norm. A zero vector stays zero."""
    return map_vectors(at_unit_length, element_type, vector)


def layer_normalize(
    vector: Column | str,
    gain: float = 1.0,
    bias: float = 0.0,
    element_type: str = "double",
) -> Column:
    """Normalize the vector to zero mean and unit variance, then multiply by `gain` and add `bias`."""

    def normalize(rows: np.ndarray) -> np.ndarray:
        centred = rows - rows.mean(axis=1, keepdims=True)
        return (
            centred
            * (
                gain
                / np.sqrt(_squared_norms(centred) / rows.shape[1] + VARIANCE_EPSILON)
            )
            + bias
        )

    return map_vectors(normalize, element_type, vector)


def interleave(*vectors: Column | str, element_type: str = "float") -> Column:
    """Interleave the elements of the vectors: A1, B1, C1, A2, B2, C2 and so on."""
    return map_vectors(
        lambda *rows: np.stack(rows, axis=2).reshape(len(rows[0]), -1),
        element_type,
        *vectors,
    )


def triplet_verdict(
    dist_ab: Column, dist_ac: Column, decimals: int | None = None
) -> Column:
    """Return 1 if A is at least as close to B as to C, else 0. Distances are first rounded to `decimals`, if given."""
    if decimals is not None:
        dist_ab = F.round(dist_ab, decimals)
        dist_ac = F.round(dist_ac, decimals)
    return (dist_ac >= dist_ab).cast("int")
