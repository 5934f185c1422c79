"""Spark SQL fragments for projections that repeat an expression over many columns.

One parsed string per column is an order of magnitude cheaper to build than a tree of Column calls.
"""

from __future__ import annotations

from collections.abc import Iterable


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def column_list(columns: Iterable[str]) -> str:
    """Format column names as a comma-separated list of quoted identifiers."""
    return ", ".join(map(quoted, columns))


def number(value: float | None) -> str:
    """Format `value` as a full-precision double literal."""
    return "double(NULL)" if value is None else f"double('{float(value)!r}')"


def is_finite(expression: str) -> str:
    """Build a predicate that is false for null, NaN and infinities. Spark sorts NaN above infinity."""
    return f"coalesce(abs({expression}) < double('inf'), false)"


def finite(expression: str) -> str:
    """Build an expression that replaces NaN and infinite values with null."""
    return f"IF(abs({expression}) < double('inf'), {expression}, NULL)"


def all_finite(columns: Iterable[str]) -> str:
    """Build a predicate that is true if none of the columns is null, NaN or infinite."""
    return " AND ".join(is_finite(quoted(name)) for name in columns) or "true"


def non_finite_count(columns: Iterable[str]) -> str:
    """Build an expression that counts how many of the columns are null, NaN or infinite."""
    return " + ".join(f"int(NOT {is_finite(quoted(name))})" for name in columns) or "0"
