"""Row positions and running sums within groups of any size.

A standard window function processes each group in a single task. This module first range-partitions
the rows into blocks using sampled boundaries. Windows run within each block, and the few groups that
span a boundary are combined using per-block totals. Results do not depend on the choice of boundaries.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    col,
    count,
    expr,
    from_json,
    get,
    lit,
)
from pyspark.sql.types import ArrayType, StructType

from foldwise.functions import constant, sql
from foldwise.runtime import choose_partition_count

BLOCK = "_block"
IS_SPLIT_GROUP = "_is_cut"

BLOCKS_PER_TASK = 4
MAX_BLOCKS = 16_384
SAMPLES_PER_BLOCK = 8


def hash_sample(
    df: DataFrame, keys: Sequence[str], sample_size: int, n_rows: int
) -> DataFrame:
    """Sample about `sample_size` of the `n_rows` rows by key hash, independently of partitioning."""
    return df.filter(
        f"pmod(xxhash64({sql.column_list(keys)}), {max(n_rows, 1)}L) < {sample_size}"
    )


def _get_search_strides(n_bounds: int) -> list[int]:
    return [1 << power for power in reversed(range(n_bounds.bit_length()))]


def _binary_search(
    df: DataFrame, value_expr: str, pivots: Sequence[str], output_col: str
) -> DataFrame:
    """Traverse a binary search tree. `pivots` has one SQL template per level, giving the bound at node `{}`.

    The search is unrolled into projections, which support code generation, whereas Spark would interpret a lambda.
    """
    search_df = df.selectExpr("*", f"{value_expr} AS _value", "0 AS _node0")
    for level, pivot in enumerate(pivots):
        node = f"_node{level}"
        search_df = search_df.selectExpr(
            "*",
            f"2 * {node} + IF({pivot.format(node)} <= _value, 1, 0) AS _node{level + 1}",
        )
    return search_df.selectExpr(
        *map(sql.quoted, df.columns), f"_node{len(pivots)} AS {output_col}"
    )


def with_interval(
    df: DataFrame, value_col: str, bounds_col: str, max_bounds: int, output_col: str
) -> DataFrame:
    """Add `output_col` with the number of entries in the ascending array `bounds_col` that are <= `value_col`."""
    pivots = [
        f"get(`{bounds_col}`, (2 * {{}} + 1) * {stride} - 1)"
        for stride in _get_search_strides(max_bounds)
    ]
    return _binary_search(df, sql.quoted(value_col), pivots, output_col)


def key_as_json(keys: Sequence[str]) -> str:
    """Return a SQL expression that serializes a row's key to the JSON expected by `with_key_interval`."""
    return f"to_json(struct({sql.column_list(keys)}))"


def with_key_interval(
    df: DataFrame, keys: Sequence[str], bounds: Sequence[str], output_col: str
) -> DataFrame:
    """Add `output_col` with the number of `bounds` that are <= the row's key.

    `bounds` must be in ascending order and serialized with `key_as_json`.
    """
    bounds_type = ArrayType(StructType([df.schema[key] for key in keys]))
    levels = {
        f"_level{stride}": from_json(
            lit(f"[{','.join(bounds[stride - 1 :: 2 * stride])}]"), bounds_type
        )
        for stride in _get_search_strides(len(bounds))
    }
    pivots = [f"get({level}, {{}})" for level in levels]
    return _binary_search(
        df.withColumns(levels), f"struct({sql.column_list(keys)})", pivots, output_col
    ).drop(*levels)


def with_blocks(df: DataFrame, by: Sequence[str], order_by: Sequence[str]) -> DataFrame:
    """Add BLOCK, a range ID ordered by (`by`, `order_by`), and IS_SPLIT_GROUP, true for groups containing a boundary.

    `order_by` must be unique within a group. There are fewer than 2 * MAX_BLOCKS boundaries, so a table
    with one row per block of each split group has a bounded size and can be broadcast.
    """
    keys = [*by, *order_by]
    group_hash = f"xxhash64({sql.column_list(by) or 0})"
    n_rows = df.count()
    n_partitions = choose_partition_count(df.sparkSession, n_rows)
    sample_size = SAMPLES_PER_BLOCK * min(BLOCKS_PER_TASK * n_partitions, MAX_BLOCKS)
    sample = (
        hash_sample(df.select(*keys), keys, sample_size, n_rows)
        .orderBy(*keys)
        .limit(2 * sample_size)
    )
    bounds = sample.selectExpr(key_as_json(keys), group_hash).collect()[
        SAMPLES_PER_BLOCK::SAMPLES_PER_BLOCK
    ]
    split_group_hashes = ", ".join(
        f"{digest}L" for digest in {digest for _, digest in bounds}
    )
    is_split = (
        f"{group_hash} IN ({split_group_hashes})" if by and bounds else str(not by)
    )
    blocks_df = with_key_interval(
        df.selectExpr("*", f"{is_split} AS {IS_SPLIT_GROUP}"),
        keys,
        [key for key, _ in bounds],
        BLOCK,
    )
    return blocks_df.withMetadata(BLOCK, {"tasks": n_partitions})


def repartition_by_block(blocks_df: DataFrame) -> DataFrame:
    """Assign blocks to partitions round-robin. Blocks are similar in size, so this balances better than hashing."""
    return blocks_df.repartitionById(blocks_df.schema[BLOCK].metadata["tasks"], BLOCK)


def join_block_boundaries(
    blocks_df: DataFrame, boundary_df: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Broadcast join the per-block values in `boundary_df` to the rows of split groups. Other rows get nulls."""
    keys = [*by, BLOCK]
    aliases = {name: f"_seam_{name}" for name in keys}
    join_condition = " AND ".join(
        f"{sql.quoted(name)} <=> {sql.quoted(alias)}" for name, alias in aliases.items()
    )
    joined = blocks_df.join(
        broadcast(boundary_df.withColumnsRenamed(aliases)), expr(join_condition), "left"
    )
    return joined.drop(*aliases.values())


def _with_cross_block_totals(
    local_sums: DataFrame, totals: DataFrame, by: Sequence[str], sum_cols: Sequence[str]
) -> DataFrame:
    """Add `_<col>_before` and `_<col>_all`, the sums over a split group's preceding blocks and over all its blocks."""
    if by:
        group_window = f"PARTITION BY {sql.column_list(by)}"
        preceding_window = f"{group_window} ORDER BY {BLOCK} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
        boundary_df = totals.selectExpr(
            *map(sql.quoted, by),
            BLOCK,
            *[
                f"sum(`{name}`) OVER ({preceding_window}) AS `_{name}_before`"
                for name in sum_cols
            ],
            *[
                f"sum(`{name}`) OVER ({group_window}) AS `_{name}_all`"
                for name in sum_cols
            ],
        )
        return join_block_boundaries(local_sums, boundary_df, by)

    totals_by_block = {row[BLOCK]: row for row in totals.collect()}
    columns = {}
    for name, dtype in totals.select(*sum_cols).dtypes:
        sums = [
            totals_by_block[block][name] if block in totals_by_block else 0
            for block in range(max(totals_by_block, default=0) + 1)
        ]
        *prefix_sums, total = accumulate(sums, initial=0)
        columns[f"_{name}_before"] = get(
            constant(prefix_sums, f"array<{dtype}>"), col(BLOCK)
        )
        columns[f"_{name}_all"] = lit(total).cast(dtype)
    return local_sums.withColumns(columns)


def with_running_sums(
    df: DataFrame, by: Sequence[str], order_by: Sequence[str], sum_cols: Sequence[str]
) -> DataFrame:
    """Add each group's inclusive running sum `<col>_running` and total `<col>_total` for every column in `sum_cols`.

    `sum_cols` must not contain nulls. `df` is scanned several times, so materialize it first if it is expensive
    to compute. Existing blocks from `with_blocks` are reused and preserved.
    """
    blocks_df = df if BLOCK in df.columns else with_blocks(df, by, order_by)
    window_prefix = f"PARTITION BY {sql.column_list([*by, BLOCK])} ORDER BY {sql.column_list(order_by)} ROWS BETWEEN UNBOUNDED PRECEDING"
    local_sums = repartition_by_block(blocks_df).selectExpr(
        "*",
        *[
            f"sum(`{name}`) OVER ({window_prefix} AND CURRENT ROW) AS `_{name}_so_far`"
            for name in sum_cols
        ],
        *[
            f"sum(`{name}`) OVER ({window_prefix} AND UNBOUNDED FOLLOWING) AS `_{name}_block`"
            for name in sum_cols
        ],
    )
    totals = (
        blocks_df.filter(IS_SPLIT_GROUP)
        .groupBy(*by, BLOCK)
        .agg(*[expr(f"sum(`{name}`) AS `{name}`") for name in sum_cols])
    )
    return _with_cross_block_totals(local_sums, totals, by, sum_cols).selectExpr(
        *map(sql.quoted, df.columns),
        *[
            f"`_{name}_so_far` + coalesce(`_{name}_before`, 0) AS `{name}_running`"
            for name in sum_cols
        ],
        *[
            f"coalesce(`_{name}_all`, `_{name}_block`) AS `{name}_total`"
            for name in sum_cols
        ],
    )


def with_position(
    df: DataFrame, order_by: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Add `place`, the row's zero-based position within its group, and `group_size`."""
    running_counts = with_running_sums(
        df.selectExpr("*", "1L AS _rows"), by, order_by, ["_rows"]
    )
    return running_counts.selectExpr(
        *map(sql.quoted, df.columns),
        "_rows_running - 1 AS place",
        "_rows_total AS group_size",
    )


def get_first_occurrences(
    df: DataFrame, keys: Sequence[str], position_col: str
) -> DataFrame:
    """Return each key's row count as `n_rows` and its minimum position as `first_<position_col>`."""
    return df.groupBy(*keys).agg(
        count("*").alias("n_rows"), F.min(position_col).alias(f"first_{position_col}")
    )


def restore_order(
    results: DataFrame, original: DataFrame, keys: Sequence[str], position_col: str
) -> DataFrame:
    """Sort `results` by each key's first occurrence in `original`. Unmatched keys sort last."""
    first_positions = get_first_occurrences(original, keys, position_col).select(
        *keys, col(f"first_{position_col}").alias("_first")
    )
    return (
        results.join(first_positions, list(keys), "left")
        .orderBy(asc_nulls_last("_first"), *keys)
        .drop("_first")
    )


def top_n_per_group(
    df: DataFrame, by: Sequence[str], order_by: Sequence[str], n: int, rank_col: str
) -> DataFrame:
    """Return the first `n` rows of each group, with a one-based row number in `rank_col`.

    Spark applies the limit map-side before the shuffle, so large groups do not cause skew.
    """
    rank_expr = f"row_number() OVER (PARTITION BY {sql.column_list(by)} ORDER BY {sql.column_list(order_by)}) AS `{rank_col}`"
    return df.selectExpr("*", rank_expr).filter(f"`{rank_col}` <= {n}")
