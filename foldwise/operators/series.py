"""Per-entity time series operations: step indexing, null filling, interpolation, differencing and aggregation.

An entity is identified by `keys`, and its rows are sorted by `order`, which must be unique within it. Missing
values must be null (see `columns.non_finite_to_null`). An entity may have any number of rows: long series are
split into blocks, and only the first and last measurement of each block are shared with other blocks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldwise.functions import sql
from foldwise.operators.columns import replace_columns
from foldwise.operators.ordering import (
    BLOCK,
    IS_SPLIT_GROUP,
    repartition_by_block,
    top_n_per_group,
    join_block_boundaries,
    with_blocks,
    with_position,
)

PRECEDING_ROWS_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
OFFSET_FUNCTIONS = {"before": "lag", "after": "lead"}


def _step_if_measured(name: str) -> str:
    return f"IF(`{name}` IS NULL, NULL, _step)"


def _nearest_in_window(
    indexed_df: DataFrame, window: str, value_cols: Sequence[str]
) -> DataFrame:
    nearest_exprs = [
        f"{function}({expr}) IGNORE NULLS OVER ({window}) AS `{name}_{side}{suffix}`"
        for name in value_cols
        for side, function in OFFSET_FUNCTIONS.items()
        for suffix, expr in (("", sql.quoted(name)), ("_step", _step_if_measured(name)))
    ]
    return indexed_df.selectExpr("*", *nearest_exprs)


def _compute_block_boundaries(
    indexed_df: DataFrame, keys: Sequence[str], value_cols: Sequence[str]
) -> DataFrame:
    """Return each block's row offset in its entity and the nearest measurements outside it, with block-relative steps."""
    block_window = f"PARTITION BY {sql.column_list(keys)} ORDER BY {BLOCK}"
    agg_exprs = []
    boundary_exprs = []
    for name in value_cols:
        for (side, function), agg_func in zip(
            OFFSET_FUNCTIONS.items(), ("max", "min"), strict=True
        ):
            value = f"`_{name}_{side}`"
            step = f"`_{name}_{side}_step`"
            agg_exprs.append(
                f"{agg_func}_by(`{name}`, {_step_if_measured(name)}) AS {value}"
            )
            agg_exprs.append(f"{agg_func}({_step_if_measured(name)}) AS {step}")
            boundary_exprs.append(
                f"{function}({value}) IGNORE NULLS OVER ({block_window}) AS {value}"
            )
            boundary_exprs.append(
                f"{function}({step} + _offset) IGNORE NULLS OVER ({block_window}) - _offset AS {step}"
            )
    return (
        indexed_df.groupBy(*keys, BLOCK)
        .agg(F.expr("count(*) AS _rows"), *map(F.expr, agg_exprs))
        .selectExpr(
            "*",
            f"coalesce(sum(_rows) OVER ({block_window} {PRECEDING_ROWS_FRAME}), 0) AS _offset",
        )
        .selectExpr(*map(sql.quoted, keys), BLOCK, "_offset", *boundary_exprs)
    )


def with_nearest_measurements(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], value_cols: Sequence[str]
) -> DataFrame:
    """Add a zero-based `step`, plus `<name>_before` and `<name>_after` for each value column.

    These are the entity's nearest measurements strictly before and after the row, or null. Each also has a
    `_step` column, indexed like the row's `_step`. The functions below use them to fill missing values.
    """
    blocked_df = with_blocks(df, keys, order)
    window = f"PARTITION BY {sql.column_list([*keys, BLOCK])} ORDER BY {sql.column_list(order)}"
    local_step = f"row_number() OVER ({window}) - 1D AS _step"
    local_df = _nearest_in_window(
        repartition_by_block(blocked_df).selectExpr("*", local_step), window, value_cols
    )
    boundaries_df = _compute_block_boundaries(
        blocked_df.filter(IS_SPLIT_GROUP).selectExpr("*", local_step), keys, value_cols
    )
    nearest_cols = [
        f"{name}_{side}{suffix}"
        for name in value_cols
        for side in OFFSET_FUNCTIONS
        for suffix in ("", "_step")
    ]
    return join_block_boundaries(local_df, boundaries_df, keys).selectExpr(
        *map(sql.quoted, df.columns),
        "_step",
        "bigint(_step) + coalesce(_offset, 0) AS step",
        *[f"coalesce(`{name}`, `_{name}`) AS `{name}`" for name in nearest_cols],
    )


def carried_value(name: str) -> str:
    """Return SQL for the forward-filled value."""
    return f"coalesce(`{name}`, `{name}_before`)"


def filled_value(name: str) -> str:
    """Return SQL for the value after a forward fill followed by a backward fill."""
    return f"coalesce(`{name}`, `{name}_before`, `{name}_after`)"


def filled_change(name: str) -> str:
    """Return SQL for the first difference of the filled series; null at step 0."""
    return f"IF(step = 0 OR {filled_value(name)} IS NULL, NULL, coalesce(`{name}` - `{name}_before`, 0))"


def interpolation_sql(name: str, limit: int) -> str:
    """Return SQL that linearly interpolates a null from the nearest measurements, if one is within `limit` steps."""
    before = f"`{name}_before`"
    after = f"`{name}_after`"
    steps_since = f"(_step - `{name}_before_step`)"
    steps_until = f"(`{name}_after_step` - _step)"
    interpolated = f"{before} + ({after} - {before}) * {steps_since} / ({steps_since} + {steps_until})"
    return f"coalesce(`{name}`, IF(least({steps_since}, {steps_until}) <= {limit}, coalesce({interpolated}, {before}, {after}), NULL))"


def _replace_from_nearest(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], exprs: dict[str, str]
) -> DataFrame:
    nearest_df = with_nearest_measurements(df, keys, order, list(exprs))
    return replace_columns(nearest_df, exprs).select(*df.columns, "step")


def with_step_index(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Add `step`, the row's zero-based position within its entity."""
    return (
        with_position(df, order, keys)
        .withColumnRenamed("place", "step")
        .drop("group_size")
    )


def forward_fill(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], value_cols: Sequence[str]
) -> DataFrame:
    """Fill nulls with the entity's previous non-null value."""
    return _replace_from_nearest(
        df, keys, order, {name: carried_value(name) for name in value_cols}
    ).drop("step")


def backward_fill(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], value_cols: Sequence[str]
) -> DataFrame:
    """Fill nulls with the entity's next non-null value."""
    exprs = {name: f"coalesce(`{name}`, `{name}_after`)" for name in value_cols}
    return _replace_from_nearest(df, keys, order, exprs).drop("step")


def difference(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], value_cols: Sequence[str]
) -> DataFrame:
    """Replace each value with its difference from the previous row; null if either value is null."""
    exprs = {
        name: f"IF(`{name}_before_step` = _step - 1, `{name}` - `{name}_before`, NULL)"
        for name in value_cols
    }
    return _replace_from_nearest(df, keys, order, exprs).drop("step")


def interpolate(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    value_cols: Sequence[str],
    limit: int,
) -> DataFrame:
    """Add `step` and linearly interpolate nulls by step, up to `limit` steps from a measurement.

    Leading and trailing nulls take the first and last measurement, respectively.
    """
    return _replace_from_nearest(
        df, keys, order, {name: interpolation_sql(name, limit) for name in value_cols}
    )


def unstack_steps(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    value_cols: Sequence[str],
    n_steps: int,
    fill: bool = False,
) -> DataFrame:
    """Return one row per entity, collecting the first `n_steps` values of each value column into an array.

    Shorter series are padded with nulls. With `fill`, nulls are interpolated from the measurements within
    these steps, so that an array is either complete or all null.
    """
    indexed_df = top_n_per_group(df, keys, order, n_steps, "_step")
    if fill:
        window = (
            f"PARTITION BY {sql.column_list(keys)} ORDER BY {sql.column_list(order)}"
        )
        exprs = {name: interpolation_sql(name, n_steps) for name in value_cols}
        indexed_df = replace_columns(
            _nearest_in_window(indexed_df, window, value_cols), exprs
        )
    sorted_rows = F.expr(
        f"sort_array(collect_list(struct({sql.column_list(['_step', *value_cols])}))) AS _rows"
    )
    padding = "element_at(_rows, -1)" if fill else "NULL"
    return (
        indexed_df.groupBy(*keys)
        .agg(sorted_rows)
        .withColumn(
            "_rows",
            F.expr(f"concat(_rows, array_repeat({padding}, {n_steps} - size(_rows)))"),
        )
        .selectExpr(
            *map(sql.quoted, keys),
            *[f"_rows.`{name}` AS `{name}`" for name in value_cols],
        )
    )


def entity_mean(
    df: DataFrame, keys: Sequence[str], value_cols: Sequence[str]
) -> DataFrame:
    """Return `n_rows` and the mean of each value column per entity, ignoring nulls."""
    return df.groupBy(*keys).agg(
        F.expr("count(*) AS n_rows"),
        *[F.expr(f"avg(`{c}`) AS `{c}`") for c in value_cols],
    )


def entity_gradient(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    value_cols: Sequence[str],
    fill: bool = True,
) -> DataFrame:
    """Return each value column's mean and its mean first difference, `gradient_<name>`, per entity.

    With `fill`, nulls are first forward-filled and then backward-filled. Otherwise, only differences between
    consecutive non-null rows count. Rows that tie in `order` must be equal in `value_cols`.
    """
    if fill:
        return _filled_gradient(df, keys, order, value_cols)
    gradient_cols = {f"gradient_{name}": sql.quoted(name) for name in value_cols}
    projected_df = df.selectExpr(
        *map(sql.quoted, dict.fromkeys([*keys, *order, *value_cols]))
    )
    diff_df = difference(
        replace_columns(projected_df, gradient_cols), keys, order, list(gradient_cols)
    )
    return entity_mean(diff_df, keys, [*value_cols, *gradient_cols]).drop("n_rows")


def summarize_entities(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    value_cols: Sequence[str],
    trend_cols: Sequence[str],
    fill: bool,
) -> DataFrame:
    """Return `n_rows`, the means of `value_cols` and the `entity_gradient` of `trend_cols` per entity.

    Only `trend_cols` require sorted rows. The other columns are partially aggregated before the shuffle.
    """
    means_df = entity_mean(
        df, keys, [name for name in value_cols if name not in trend_cols]
    )
    return (
        means_df.join(entity_gradient(df, keys, order, trend_cols, fill), list(keys))
        if trend_cols
        else means_df
    )


def _filled_gradient(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], value_cols: Sequence[str]
) -> DataFrame:
    """Compute the mean and gradient of each filled series; the gradient simplifies to (last - first) / (rows - 1).

    Each block is forward-filled and summed independently; its leading nulls are filled from the block aggregates.
    """
    row_window = f"PARTITION BY {sql.column_list([*keys, BLOCK])} ORDER BY {sql.column_list(order)}"
    forward_filled_df = repartition_by_block(
        with_blocks(df.select(*keys, *order, *value_cols), keys, order)
    ).selectExpr(
        *map(sql.quoted, [*keys, BLOCK]),
        f"row_number() OVER ({row_window}) AS _at",
        *[
            f"last(`{name}`, true) OVER ({row_window} ROWS UNBOUNDED PRECEDING) AS `{name}`"
            for name in value_cols
        ],
    )
    block_templates = (
        "coalesce(sum(`{0}`), 0) AS `{0}_sum`",
        "count(`{0}`) AS `{0}_count`",
        "min_by(`{0}`, IF(`{0}` IS NULL, NULL, _at)) AS `{0}_first`",
        "max_by(`{0}`, _at) AS `{0}_last`",
    )
    block_stats_df = forward_filled_df.groupBy(*keys, BLOCK).agg(
        F.expr("count(*) AS _rows"),
        *[
            F.expr(template.format(name))
            for name in value_cols
            for template in block_templates
        ],
    )

    block_window = f"PARTITION BY {sql.column_list(keys)} ORDER BY {BLOCK}"
    unbounded_frame = "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"
    filled_blocks_df = block_stats_df.selectExpr(
        "*",
        *[
            f"""coalesce(last(`{name}_last`, true) OVER ({block_window} {PRECEDING_ROWS_FRAME}),
                         first(`{name}_first`, true) OVER ({block_window} {unbounded_frame})) AS `{name}_lead_in`"""
            for name in value_cols
        ],
    )
    mean = (
        "sum(`{0}_sum` + (_rows - `{0}_count`) * `{0}_lead_in`) / sum(_rows) AS `{0}`"
    )
    gradient = """try_divide(max_by(coalesce(`{0}_last`, `{0}_lead_in`), {1}) - min_by(`{0}_lead_in`, {1}),
                             sum(_rows) - 1) AS `gradient_{0}`"""
    agg_exprs = [
        F.expr(template.format(name, BLOCK))
        for template in (mean, gradient)
        for name in value_cols
    ]
    return filled_blocks_df.groupBy(*keys).agg(*agg_exprs)
