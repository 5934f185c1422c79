"""Projections and reshaping between wide, long and vector layouts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, element_at, get

from foldwise.functions import constant, sql


def require_columns(df: DataFrame, names: Sequence[str], description: str) -> None:
    """Raise ValueError if `df` is missing any of the given columns (case-insensitive)."""
    present = {name.lower() for name in df.columns}
    missing = [name for name in names if name.lower() not in present]
    if missing:
        raise ValueError(f"{description} lacks the columns {', '.join(missing)}")


def replace_columns(df: DataFrame, expressions: dict[str, str]) -> DataFrame:
    """Replace or add columns from SQL expressions in a single projection."""
    return (
        df.withColumns({name: F.expr(expr) for name, expr in expressions.items()})
        if expressions
        else df
    )


def non_finite_to_null(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Replace NaN and infinities with null, since aggregate and window functions only skip nulls."""
    return replace_columns(df, {name: sql.finite(sql.quoted(name)) for name in names})


def split_complete(df: DataFrame, names: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """Split `df` into complete rows and rows with a null or non-finite value in `names`.

    Incomplete rows get a `reason` column that identifies the first invalid column.
    """
    is_complete = sql.all_finite(names)
    finite_flags = ", ".join(sql.is_finite(sql.quoted(name)) for name in names)
    reasons = constant(
        [f"{name} is missing or not finite" for name in names], "array<string>"
    )
    reason = element_at(
        reasons, F.expr(f"int(array_position(array({finite_flags}), false))")
    )
    return df.filter(is_complete), df.filter(f"NOT ({is_complete})").withColumn(
        "reason", reason
    )


def cast_labels(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Cast labels to bigint, truncating toward zero. Missing, non-finite and out-of-range values become null."""
    limit = sql.number(2.0**63)
    return replace_columns(
        df,
        {
            name: f"IF(`{name}` >= -{limit} AND `{name}` < {limit}, bigint(`{name}`), NULL)"
            for name in names
        },
    )


def numbered_names(prefix: str, count: int, start: int = 1) -> list[str]:
    """Generate numbered column names such as class1, class2, class3."""
    return [f"{prefix}{number}" for number in range(start, start + count)]


def select_features(
    df: DataFrame, key: str, label: str, names: Sequence[str] | None = None
) -> DataFrame:
    """Project `df` to (key, label, features). If `names` is None, use all other columns as features, in schema order."""
    names = (
        [name for name in df.columns if name not in (key, label)]
        if names is None
        else names
    )
    features_expr = (
        f"cast(array({sql.column_list(names)}) AS array<double>) AS features"
    )
    return df.selectExpr(
        sql.quoted(key), f"{sql.quoted(label)} AS label", features_expr
    )


def expand_array_column(
    df: DataFrame, array_col: str, names: Sequence[str]
) -> DataFrame:
    """Replace an array column with one named column per element."""
    other_cols = [sql.quoted(name) for name in df.columns if name != array_col]
    return df.selectExpr(
        *other_cols,
        *[
            f"get(`{array_col}`, {i}) AS {sql.quoted(name)}"
            for i, name in enumerate(names)
        ],
    )


def to_long(
    df: DataFrame,
    keys: Sequence[str],
    names: Sequence[str],
    variable_col: str,
    /,
    **values: str,
) -> DataFrame:
    """Unpivot to one row per input row and name, storing the name in `variable_col`.

    Each keyword argument defines an output column as a SQL template in which `{}` is replaced by the name:
    `to_long(df, ["pid"], ["a", "b"], "signal", value="`{}`", raw="`raw_{}`")`.
    """
    # If `names` is empty there are no types to infer, so use void columns, which Spark can cast to any type.
    entries = [
        ", ".join(
            f"{template.replace('{}', name)} AS `{column}`"
            for column, template in values.items()
        )
        for name in names
    ] or [", ".join(f"NULL AS `{column}`" for column in values)]
    structs = ", ".join(f"struct({entry})" for entry in entries)
    long_df = df.selectExpr(
        *map(sql.quoted, keys), f"posexplode(array({structs})) AS (_at, _entry)"
    )
    name = get(constant(list(names), "array<string>"), col("_at")).alias(variable_col)
    return (long_df if names else long_df.limit(0)).select(*keys, name, "_entry.*")
