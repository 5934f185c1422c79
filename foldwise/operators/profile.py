"""Column profiling and statistics-based feature selection.

Missing values must be null (see `columns.non_finite_to_null`). Every statistic uses partial aggregation, so
skewed groups are reduced map-side. Results have one row per input column, identified by `feature`.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, expr, get, percentile_approx

from foldwise.functions import constant, sql
from foldwise.operators.batches import get_max_tasks
from foldwise.operators.columns import non_finite_to_null
from foldwise.operators.ordering import with_running_sums
from foldwise.runtime import materialize, create_local_df

AVAILABILITY_AGGREGATES = (
    "count(*) AS n_units",
    "count(value) AS n_present",
    "count(value) / count(*) AS availability",
)


def _name_at(columns: Sequence[str], index_col: str) -> Column:
    return get(constant(list(columns), "array<string>"), col(index_col))


def aggregate_per_column(
    df: DataFrame, columns: Sequence[str], by: Sequence[str], *aggregates: str
) -> DataFrame:
    """Evaluate SQL aggregates over `value` for each column.

    Unpivoting first keeps the aggregation narrow, so code generation applies regardless of table width.
    """
    unpivot_expr = f"posexplode(cast(array({sql.column_list(columns)}) AS array<double>)) AS (_at, value)"
    values = non_finite_to_null(
        df.selectExpr(*map(sql.quoted, by), unpivot_expr), ["value"]
    )
    stats = values.groupBy(*by, "_at").agg(*map(expr, aggregates))
    return stats.withColumn("_at", _name_at(columns, "_at")).withColumnRenamed(
        "_at", "feature"
    )


def availability(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Compute each column's row count `n_units`, non-null count `n_present` and non-null fraction `availability`."""
    return aggregate_per_column(df, columns, by, *AVAILABILITY_AGGREGATES)


def column_stats(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Compute the `availability` statistics plus `mean`, sample `variance` and sample standard `deviation`."""
    moments = (
        "avg(value) AS mean",
        "var_samp(value) AS variance",
        "sqrt(var_samp(value)) AS deviation",
    )
    return aggregate_per_column(df, columns, by, *AVAILABILITY_AGGREGATES, *moments)


def correlation_matrix(
    df: DataFrame, columns: Sequence[str], min_range: float = 1e-9
) -> DataFrame:
    """Compute the Pearson `correlation` between each column `feature_a` and each later column `feature_b`.

    Each pair uses the `n_rows` rows where both are non-null. The result is null if either is constant on those rows.
    """
    value_pairs = (
        df.selectExpr(
            f"cast(array({sql.column_list(columns)}) AS array<double>) AS point"
        )
        .selectExpr("point", "posexplode(point) AS (i, x)")
        .filter("x IS NOT NULL")
        .selectExpr("i", "x", "posexplode(point) AS (j, y)")
        .filter("j > i AND y IS NOT NULL")
    )
    index_pairs = create_local_df(
        df.sparkSession, "i int, j int", combinations(range(len(columns)), 2)
    )
    is_non_constant = (
        f"least(max(x) - min(x), max(y) - min(y)) >= {sql.number(min_range)}"
    )
    pearson = "try_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y))"
    return (
        value_pairs.unionByName(index_pairs, allowMissingColumns=True)
        .groupBy("i", "j")
        .agg(
            expr("count(x) AS n_rows"),
            expr(f"IF({is_non_constant}, {pearson}, NULL) AS correlation"),
        )
        .select(_name_at(columns, "i"), _name_at(columns, "j"), "n_rows", "correlation")
        .toDF("feature_a", "feature_b", "n_rows", "correlation")
    )


def _get_non_null_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    values = df.selectExpr(
        f"posexplode(cast(array({sql.column_list(columns)}) AS array<double>)) AS (i, value)"
    )
    return values.filter("value IS NOT NULL")


def exact_medians(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the exact `median` of each column, omitting all-null columns.

    Spark's built-in `median` collects a column's distinct values in a single task. This instead counts
    the distinct values, ranks them in blocks and keeps only the middle one or two.
    """
    counts = materialize(
        _get_non_null_values(df, columns).groupBy("i", "value").count()
    )
    ranked = with_running_sums(counts, ["i"], ["value"], ["count"])
    middle_values = ranked.filter(
        "2 * count_running >= count_total AND 2 * (count_running - count) <= count_total"
    )
    medians = middle_values.groupBy("i").agg(
        expr("min(value) / 2 + max(value) / 2 AS median")
    )
    return medians.select(_name_at(columns, "i").alias("feature"), "median")


def approx_medians(
    df: DataFrame, columns: Sequence[str], relative_error: float
) -> DataFrame:
    """Compute `n_present` and an approximate `median` for each column, omitting all-null columns.

    The median's rank error is at most `relative_error` * `n_present`.
    """
    # Each task emits one sketch per column, so coalescing leaves fewer sketches to merge.
    values = _get_non_null_values(df, columns).coalesce(get_max_tasks(df.sparkSession))
    median = percentile_approx("value", 0.5, round(1 / relative_error)).alias("median")
    medians = values.groupBy("i").agg(count("*").alias("n_present"), median)
    return medians.select(
        _name_at(columns, "i").alias("feature"), "n_present", "median"
    )


def _filter_by_threshold(
    stats: DataFrame, columns: Sequence[str], statistic: str, threshold: float
) -> list[str]:
    selected = {
        row.feature for row in stats.filter(col(statistic) > threshold).collect()
    }
    return [name for name in columns if name in selected]


def filter_by_availability(
    train: DataFrame, columns: Sequence[str], threshold: float
) -> list[str]:
    """Return the columns whose non-null fraction is strictly above `threshold`."""
    return _filter_by_threshold(
        availability(train, columns), columns, "availability", threshold
    )


def filter_by_variance(
    train: DataFrame, columns: Sequence[str], threshold: float
) -> list[str]:
    """Return the columns whose sample variance is strictly above `threshold`."""
    return _filter_by_threshold(
        column_stats(train, columns), columns, "variance", threshold
    )


def find_redundant_columns(
    train: DataFrame, columns: Sequence[str], threshold: float
) -> dict[str, str]:
    """Map each redundant column to the first earlier column whose signed correlation with it exceeds `threshold`."""
    correlated_pairs = (
        correlation_matrix(train, columns)
        .filter(col("correlation") > threshold)
        .collect()
    )
    sorted_pairs = sorted(
        correlated_pairs, key=lambda pair: columns.index(pair.feature_a), reverse=True
    )
    return {pair.feature_b: pair.feature_a for pair in sorted_pairs}


def filter_by_correlation(
    train: DataFrame, columns: Sequence[str], threshold: float
) -> list[str]:
    """Return the columns not flagged by `find_redundant_columns`."""
    redundant = find_redundant_columns(train, columns, threshold)
    return [name for name in columns if name not in redundant]
