"""Column functions for numeric scalars."""

from __future__ import annotations

import json
from collections.abc import Sequence
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import exp, expr, from_json, greatest, lit, log1p, xxhash64

from foldwise.functions import sql

# The blocks of the basis expansion, in output order. The constant term 1 is appended last.
BASIS_BLOCKS = ("{x}", "{x} * {x}", "exp({x})", "cos({x})")


def constant(value: Any, data_type: str) -> Column:
    """Convert a nested Python value of any size to a single literal of `data_type`."""
    return from_json(lit(json.dumps(value)), data_type)


def random_bits(seed: int, salt: str, *keys: str) -> Column:
    """Hash the row's key columns to 64 deterministic pseudorandom bits.

    Unlike `rand()`, the result is stable across repartitioning and task retries.
    Different salts give independent draws, even with the same seed.
    """
    return xxhash64(lit(f"{salt}:{seed}"), *keys)


def row_mean(columns: Sequence[str]) -> Column:
    """Return the row-wise mean of the columns, or null if any of them is null, NaN or infinite."""
    total = " + ".join(map(sql.quoted, columns))
    return expr(sql.finite(f"({total}) / {len(columns)}"))


def basis_terms(features: Sequence[str]) -> list[str]:
    """Build a SQL expression for each term of the basis expansion from the features' SQL expressions."""
    return [block.format(x=x) for block in BASIS_BLOCKS for x in features] + ["1D"]


def expand_basis(columns: Sequence[str]) -> Column:
    """Expand d features into an array of 4d + 1 terms: the features, their squares, exponentials and cosines, then 1.

    A term is null if it overflows or if its feature is null, NaN or infinite.
    """
    terms = basis_terms([sql.finite(sql.quoted(name)) for name in columns])
    return expr(f"array({', '.join(map(sql.finite, terms))})")


def sigmoid(logit: Column) -> Column:
    """Convert a logit to a probability."""
    return 1.0 / (1.0 + exp(-logit))


def softplus(value: Column) -> Column:
    """Compute ln(1 + exp(value)) without overflow for large values."""
    return greatest(value, lit(0.0)) + log1p(exp(-F.abs(value)))


def to_label(probability: Column) -> Column:
    """Return class 1 if the probability exceeds 0.5, else class 0."""
    return (probability > 0.5).cast("int")
