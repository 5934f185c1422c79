"""Detect and repair structural faults in conversations stored as one row per turn.

Each turn is assigned the first matching fault: 'blank' if its text is all whitespace, 'duplicate' if the same role
and text appear earlier in the conversation, or 'truncated' if its last non-whitespace character is not in `.!?`. Blank
and duplicate turns are deleted. The rest are kept, deleted or reassigned a role, and empty turns are inserted, to
produce an optional system turn followed by user/assistant pairs at minimum cost; see `turn_order`.

Text is shuffled once and stays in the JVM; Python receives one symbol per turn. A conversation too large for one
task is split into pieces, which are coordinated by a parallel prefix scan over one small matrix per piece.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    expr,
    min_by,
    sha2,
    spark_partition_id,
    struct,
)
from pyspark.sql.pandas.types import from_arrow_type

from foldwise.llm.expressions import WHITESPACE_CHARS
from foldwise.llm.frames import (
    with_computed_columns,
    text_digest,
    named,
    scratch_tables,
    normalize_text,
)
from foldwise.llm.turn_order import OTHER_ROLE, STATES, UNUSABLE, EditCosts, EditPlanner
from foldwise.operators.joins import Lookup
from foldwise.operators.ordering import with_running_sums
from foldwise.operators.parcels import Rows, flat_map_groups
from foldwise.runtime import materialize, parallelism

PIECE_BYTES = 4 << 20
# Fixed size added to each turn's role and text, which also bounds the number of turns in a piece.
TURN_OVERHEAD_BYTES = 256
PLAN_CACHE_SIZE = 1024

FAULTS = ("blank", "duplicate", "truncated")
COUNT_COLUMNS = ("gaps", *FAULTS, "illegal", "cost")
VALID_ROLE_TRANSITIONS = ("su", "ua", "au")
NEW_ROLES = {"u": "user", "a": "assistant"}

MATRIX_TYPE = pa.list_(pa.float64())
STEPS_TYPE = pa.list_(
    pa.struct({"edit": pa.string(), "new_role": pa.string(), "source": pa.int32()})
)

_FAULT_SQL = rf"""CASE
    WHEN NOT text RLIKE r'[^{WHITESPACE_CHARS}]' THEN 'blank'
    WHEN is_repeat THEN 'duplicate'
    WHEN NOT text RLIKE r'[.!?][{WHITESPACE_CHARS}]*+\z' THEN 'truncated'
END"""


def _apply_planner(
    costs: EditCosts, func: Callable[..., object], dtype: pa.DataType, *matrix_cols: str
) -> Column:
    """Run `func(planner, symbols, *matrices)` as an Arrow UDF, cached as most conversations share a few symbol strings."""

    def map_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        planner = EditPlanner(costs)

        @lru_cache(PLAN_CACHE_SIZE)
        def evaluate_piece(symbols: str, *matrices: tuple[float, ...]) -> object:
            return func(
                planner,
                symbols,
                *(np.reshape(m, (len(STATES), -1)) if m else None for m in matrices),
            )

        for batch in batches:
            rows = zip(*(column.to_pylist() for column in batch.flatten()), strict=True)
            yield pa.array(
                [
                    evaluate_piece(symbols, *(tuple(m or ()) for m in rest))
                    for symbols, *rest in rows
                ],
                dtype,
            )

    return arrow_udf(map_batches, from_arrow_type(dtype))(
        struct("symbols", *matrix_cols)
    )


def _steps(
    planner: EditPlanner,
    symbols: str,
    earlier: np.ndarray | None = None,
    later: np.ndarray | None = None,
) -> list:
    """Return the edit plan as STEPS_TYPE, where `source` is the index of the edited turn within its piece."""
    plan = planner.plan(symbols, earlier, later)
    edits, initials = plan[::2], plan[1::2]
    turns_consumed = accumulate(int(edit != "I") for edit in edits)
    return [
        (edit, NEW_ROLES.get(initial), None if edit == "I" else count - 1)
        for edit, initial, count in zip(edits, initials, turns_consumed, strict=True)
    ]


def _collect_turns(df: DataFrame) -> DataFrame:
    """Aggregate to one row per piece, with its sorted `turns` and their `symbols`."""
    initial = (
        f"IF(left(own.role, 1) IN ('s', 'u', 'a'), left(own.role, 1), '{OTHER_ROLE}')"
    )
    symbol = f"CASE WHEN own.fault IS NULL THEN {initial} WHEN own.fault = 'truncated' THEN upper({initial}) END"
    turns = expr(
        f"sort_array(collect_list(struct(turn, role, text, is_repeat, {_FAULT_SQL} AS fault))) AS turns"
    )
    symbols = (
        f"array_join(transform(turns, own -> {symbol}), '', '{UNUSABLE}') AS symbols"
    )
    return df.groupBy("conv_id", "piece").agg(turns).selectExpr("*", symbols)


def _cumulative_products(
    matrices: DataFrame, direction: int, output_col: str
) -> DataFrame:
    """For each (key, piece), compute the min-plus product of `matrix` over later pieces (earlier if `direction` is -1).

    Each pass doubles the number of pieces that a product covers (Hillis and Steele, 1986).
    """
    size, (left, right) = len(STATES), ("matrix", "other")[::direction]
    entries = (
        f"least({', '.join(f'{left}[{row * size + k}] + {right}[{k * size + column}]' for k in STATES)})"
        for row in STATES
        for column in STATES
    )
    product_expr = f"IF(other IS NULL, matrix, array({', '.join(entries)})) AS matrix"

    def shift_pieces(df: DataFrame, offset: int, alias: str) -> DataFrame:
        return df.selectExpr(
            "key", f"piece - {direction * offset} AS piece", f"matrix AS {alias}"
        )

    with scratch_tables(matrices.sparkSession) as store:
        products = store(matrices)
        for level in range(products.agg(F.max("piece")).first()[0].bit_length()):
            paired = products.join(
                shift_pieces(products, 1 << level, "other"), ["key", "piece"], "left"
            )
            products = store(paired.selectExpr("key", "piece", product_expr))
        return materialize(shift_pieces(products, 1, output_col))


def _plan_whole(df: DataFrame, costs: EditCosts) -> DataFrame:
    is_duplicate = "row_number() OVER (PARTITION BY conv_id, role, text ORDER BY turn) > 1 AS is_repeat"
    pieces = _collect_turns(
        df.repartition("conv_id").selectExpr("*", "0L AS piece", is_duplicate)
    )
    return pieces.select(
        "conv_id",
        "piece",
        "turns",
        _apply_planner(costs, _steps, STEPS_TYPE).alias("steps"),
    )


def _plan_in_pieces(df: DataFrame, costs: EditCosts, piece_bytes: int) -> DataFrame:
    # Wrap the id in a struct to get a null-safe join key.
    keyed = materialize(
        df.selectExpr(
            "*", "struct(conv_id) AS key", "monotonically_increasing_id() AS row_no"
        )
    )
    offsets = with_running_sums(
        keyed, ["conv_id"], ["turn", "role", "text", "row_no"], ["bytes"]
    )
    offsets = materialize(
        offsets.selectExpr("*", f"(bytes_running - bytes) DIV {piece_bytes} AS stretch")
    )
    deduped = offsets.groupBy("key", "role", text_digest("text")).agg(
        min_by("row_no", "bytes_running").alias("row_no")
    )
    flagged = offsets.join(
        deduped.selectExpr("row_no", "false AS is_repeat"), "row_no", "left"
    ).fillna(True, "is_repeat")
    # A very long turn leaves some byte ranges empty, but the scan requires consecutive piece numbers.
    byte_ranges = materialize(
        offsets.selectExpr("conv_id", "key", "stretch", "1L AS one").distinct()
    )
    piece_numbers = with_running_sums(byte_ranges, ["conv_id"], ["stretch"], ["one"])
    numbered = flagged.join(
        piece_numbers.selectExpr("key", "stretch", "one_running - 1 AS piece"),
        ["key", "stretch"],
    )
    pieces = materialize(
        _collect_turns(numbered).selectExpr("*", "struct(conv_id) AS key")
    )

    transition = _apply_planner(
        costs, lambda planner, symbols: planner.transition(symbols).ravel(), MATRIX_TYPE
    )
    later = _cumulative_products(
        pieces.select("key", "piece", transition.alias("matrix")), 1, "later"
    )
    pieces = pieces.join(later, ["key", "piece"], "left")
    passage = _apply_planner(
        costs,
        lambda planner, *args: planner.passage(*args).ravel(),
        MATRIX_TYPE,
        "later",
    )
    earlier = _cumulative_products(
        pieces.select("key", "piece", passage.alias("matrix")), -1, "earlier"
    )
    steps = _apply_planner(costs, _steps, STEPS_TYPE, "earlier", "later").alias("steps")
    return pieces.join(earlier, ["key", "piece"], "left").select(
        "conv_id", "piece", "turns", steps
    )


def _apply_edits(planned: DataFrame, costs: EditCosts) -> DataFrame:
    """Replace each piece's `steps` with `edits`, which include the turn data and cost of each step."""
    cost_cases = f"WHEN 'K' THEN 0L WHEN 'R' THEN {costs.rerole} WHEN 'D' THEN {costs.delete} ELSE {costs.insert}"
    fields = {
        "edit": "step.edit",
        "fault": "own.fault",
        "cost": f"CASE step.edit {cost_cases} END + IF(own.fault = 'truncated' AND step.edit != 'D', {costs.truncated}, 0)",
        "turn": "own.turn",
        "role": "coalesce(step.new_role, own.role)",
        "text": "coalesce(own.text, '')",
    }
    fields_sql = ", ".join(f"'{name}', {value}" for name, value in fields.items())
    sources = "transform(steps, step -> get(turns, step.source))"
    edited = with_computed_columns(
        planned,
        edits=f"zip_with(steps, {sources}, (step, own) -> named_struct({fields_sql}))",
    )
    return edited.drop("steps")


def _figures(pieces: DataFrame) -> DataFrame:
    """Compute each piece's COUNT_COLUMNS, `audit`, repaired `transcript`, and first and last turns."""

    def sum_over_adjacent_pairs(values: str, count_expr: str) -> str:
        counts = f"zip_with({values}, slice({values}, 2, size(turns)), (previous, next) -> {count_expr})"
        return (
            f"aggregate({counts}, 0L, (so_far, count) -> so_far + coalesce(count, 0))"
        )

    is_invalid_transition = (
        f"int(left(previous, 1) || left(next, 1) NOT IN {VALID_ROLE_TRANSITIONS})"
    )
    lines = "transform(edits, step -> IF(step.edit = 'D', NULL, step.role || ':' || step.text))"
    return pieces.selectExpr(
        "conv_id",
        "piece",
        f"{sum_over_adjacent_pairs('turns.turn', 'greatest(try_subtract(next, previous) - 1, 0)')} AS gaps",
        *[
            f"bigint(size(filter(turns.fault, fault -> fault = '{fault}'))) AS {fault}"
            for fault in FAULTS
        ],
        f"{sum_over_adjacent_pairs('turns.role', is_invalid_transition)} AS illegal",
        "aggregate(edits.cost, 0L, (so_far, cost) -> so_far + cost) AS cost",
        "array_join(edits.edit, '') AS audit",
        rf"array_join({lines}, '\n') AS transcript",
        "struct(turns[0].turn, turns[0].role) AS opening",
        "struct(element_at(turns, -1).turn, element_at(turns, -1).role) AS closing",
    )


def _merge_piece_stats(pieces: Rows) -> Rows:
    """Merge the per-piece statistics of one conversation. Pieces are streamed in order because SHA-256 is sequential."""
    totals, audit, digest, separator, previous = (
        dict.fromkeys(COUNT_COLUMNS, 0),
        [],
        hashlib.sha256(),
        "",
        None,
    )
    for piece in pieces:
        totals = {name: total + piece[name] for name, total in totals.items()}
        audit.append(piece["audit"])
        if piece["transcript"]:
            digest.update(f"{separator}{piece['transcript']}".encode())
            separator = "\n"
        if previous:
            (turn, role), (next_turn, next_role) = (
                previous.values(),
                piece["opening"].values(),
            )
            totals["illegal"] += role[:1] + next_role[:1] not in VALID_ROLE_TRANSITIONS
            totals["gaps"] += 0 if turn is None else max(next_turn - turn - 1, 0)
        previous = piece["closing"]
    yield {
        "conv_id": piece["conv_id"],
        **totals,
        "audit": "".join(audit),
        "repaired_sha256": digest.hexdigest(),
    }


@dataclass(frozen=True)
class RepairResult:
    """Edited pieces of unsplit conversations (`whole`) and of split conversations (`cut`, or None if none were split)."""

    whole: DataFrame
    cut: DataFrame | None

    def edits(self) -> DataFrame:
        """Return one row per edit: (conv_id, piece, step, edit, fault, cost, turn, role, text), in (piece, step) order.

        `edit` is K (keep), R (reassign role), D (delete) or I (insert). `role` is the role after repair. Inserted
        turns have a null `turn` and empty `text`.
        """
        pieces = self.whole if self.cut is None else self.whole.unionByName(self.cut)
        exploded = pieces.selectExpr(
            "conv_id", "piece", "posexplode(edits) AS (step, own)"
        )
        return exploded.select("conv_id", "piece", "step", "own.*")

    def turns(self) -> DataFrame:
        """Return the repaired conversations: (conv_id, piece, step, role, text), in (piece, step) order."""
        return (
            self.edits()
            .where("edit != 'D'")
            .select("conv_id", "piece", "step", "role", "text")
        )

    def report(self) -> DataFrame:
        """Summarize each conversation: (conv_id, gaps, blank, duplicate, truncated, illegal, cost, audit, repaired_sha256).

        `gaps` counts missing turn numbers. `illegal` counts adjacent turn pairs whose role initials are not in
        VALID_ROLE_TRANSITIONS. `audit` concatenates the edit codes, and `repaired_sha256` hashes the repaired turns
        formatted as 'role:text' lines.
        """
        digest = sha2("transcript", 256).alias("repaired_sha256")
        report = _figures(self.whole).select("conv_id", *COUNT_COLUMNS, "audit", digest)
        if self.cut is None:
            return report
        pieces = _figures(self.cut)
        n_tasks = parallelism(report.sparkSession)
        return report.union(
            flat_map_groups(
                pieces,
                ["conv_id"],
                ["piece"],
                _merge_piece_stats,
                report.schema,
                n_tasks,
            )
        )


def repair_conversations(
    turns: DataFrame,
    conv_id: str = "conv_id",
    turn: str = "turn",
    role: str = "role",
    text: str = "text",
    costs: EditCosts | None = None,
    piece_bytes: int = PIECE_BYTES,
) -> RepairResult:
    """Plan the minimum-cost repair of each conversation, breaking ties lexicographically by edit sequence.

    Turns are ordered by turn number (nulls first), then role, then text. Roles are identified by their first character.
    A null role or text is treated as empty, rows with a null id form one conversation, and duplicate rows count as
    duplicate turns. All other columns are ignored, and empty input gives empty results. Runtime is linear in text size.
    A task holds about `piece_bytes` of a conversation plus one turn, and results do not depend on that size.
    """
    costs = costs or EditCosts()
    columns = (
        named(conv_id),
        named(turn).cast("bigint"),
        normalize_text(role),
        normalize_text(text),
    )
    df = turns.select(*columns).toDF("conv_id", "turn", "role", "text")
    size_expr = (
        f"{TURN_OVERHEAD_BYTES}L + octet_length(role) + octet_length(text) AS bytes"
    )
    df = df.selectExpr("*", size_expr, "xxhash64(conv_id) AS id_hash")
    sizes = df.groupBy("id_hash").agg(F.sum("bytes").alias("long_bytes"))
    oversized = Lookup.of(sizes.where(col("long_bytes") > piece_bytes), ["id_hash"], 8)
    if oversized.table.isEmpty():
        return RepairResult(_apply_edits(_plan_whole(df, costs), costs), None)
    flagged = oversized.attach(
        df.withColumn("task", spark_partition_id()), ["turn", "task"], "left"
    )
    unsplit_plans = _plan_whole(flagged.where("long_bytes IS NULL"), costs)
    split_plans = _plan_in_pieces(
        flagged.where("long_bytes IS NOT NULL"), costs, piece_bytes
    )
    return RepairResult(
        _apply_edits(unsplit_plans, costs), _apply_edits(split_plans, costs)
    )
