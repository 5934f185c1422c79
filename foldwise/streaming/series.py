"""Per-entity means and gradients of gap-filled time series, maintained incrementally in Spark's state store.

A late-arriving row changes how earlier gaps are filled, so the rows of a trend signal must be kept in state. They are
grouped into segments: the rows of one entity and time whose sequence numbers fall within one span. Each segment has a
fixed-size summary, and an entity's ordered summaries determine its statistics. Two queries therefore run in sequence.
The first stores the rows of each segment and emits changed summaries. The second stores each entity's latest summaries.

A batch reads and writes only the segments and entities it affects. Even a heavily skewed entity sends only one summary
per segment to the task that processes it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, expr, flatten
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.types import StructType

from foldwise.functions import sql
from foldwise.functions.arrow import from_lists
from foldwise.plans.job import Job
from foldwise.sources import files
from foldwise.sources.model_store import load_model
from foldwise.streaming.tables import UNLIMITED_FILE_AGE, process_available_batches

# Maximum number of rows per segment. The optimal value is sqrt(table row count * number of distinct times).
SERIAL_SPAN = 1 << 22

# [sum, count, first, last] of a trend signal, forward-filled within one segment. The count excludes leading nulls.
_FORWARD_FILL_SQL = """aggregate(
    readings.`{0}`,
    array(0D, 0D, NULL, NULL),
    (so_far, value) -> IF(
        coalesce(value, so_far[3]) IS NULL,
        so_far,
        array(
            so_far[0] + coalesce(value, so_far[3]),
            so_far[1] + 1,
            coalesce(so_far[2], value),
            coalesce(value, so_far[3])
        )
    )
)"""


def _build_summary_dtype(n_plain: int, n_trend: int) -> np.dtype:
    """Build the segment summary dtype: key, row count, per-signal sum and count, plus first/last for trend signals."""
    header_fields = [("time", np.int64), ("span", np.int64), ("n_rows", np.int64)]
    return np.dtype(
        [
            *header_fields,
            ("plain", float, (n_plain, 2)),
            ("trended", float, (n_trend, 4)),
        ]
    )


def _aggregate_segments(
    df: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str],
    plain_cols: Sequence[str],
    trend_cols: Sequence[str],
    span: int,
) -> DataFrame:
    time_col, seq_col = order_cols
    totals_sql = ", ".join(
        f"coalesce(sum(`{name}`), 0), count(`{name}`)" for name in plain_cols
    )
    span_sql = f"(`{seq_col}` - pmod(`{seq_col}`, {span})) DIV {span} AS span"
    segments_df = df.groupBy(
        *keys, expr(f"bigint(`{time_col}`) AS time"), expr(span_sql)
    ).agg(
        expr("count(*) AS n_rows"),
        expr(f"cast(array({totals_sql}) AS array<double>) AS plain"),
        expr(
            f"sort_array(collect_list(struct({sql.column_list([seq_col, *trend_cols])}))) AS readings"
        ),
    )
    trend_stats_sql = f"cast(array({', '.join(map(_FORWARD_FILL_SQL.format, trend_cols))}) AS array<array<double>>)"
    return segments_df.withColumn("trended", flatten(expr(trend_stats_sql))).drop(
        "readings"
    )


def _deduplicate_segments(summaries: np.ndarray) -> np.ndarray:
    """Sort segments and keep the version of each with the most rows, so late or duplicate summaries are harmless."""
    ordered = summaries[
        np.lexsort([summaries[name] for name in ("n_rows", "span", "time")])
    ]
    times, spans = ordered["time"], ordered["span"]
    return ordered[
        np.append((times[1:] != times[:-1]) | (spans[1:] != spans[:-1]), True)
    ]


def _figures(segments: np.ndarray) -> np.ndarray:
    """Compute the means of the plain and trend signals, followed by the gradients. Undefined values are NaN."""
    sums, counts, first_values, last_values = segments["trended"].transpose(2, 0, 1)
    n_rows = segments["n_rows"].sum()
    signal_idx = np.arange(sums.shape[1])
    is_observed = counts > 0
    first_observed = first_values[is_observed.argmax(axis=0), signal_idx]
    # Fill value at the start of each segment and after the last: the latest prior value, or else the first observed.
    latest_idx = np.maximum.accumulate(
        is_observed * np.arange(1, len(segments) + 1)[:, None]
    )
    fill_values = np.vstack(
        [
            first_observed,
            np.vstack([first_observed, last_values])[latest_idx, signal_idx],
        ]
    )
    filled_sums = (
        sums + (segments["n_rows"][:, None] - counts) * fill_values[:-1]
    ).sum(axis=0)
    with np.errstate(invalid="ignore"):
        plain_means = np.divide(*segments["plain"].sum(axis=0).T)
        return np.concatenate(
            [
                plain_means,
                filled_sums / n_rows,
                (fill_values[-1] - first_observed) / (n_rows - 1),
            ]
        )


def _serialize_summary(dtype: np.dtype) -> Column:
    """Serialize a segment summary to bytes. Spark converts each column once per entity, which is slow for arrays."""

    def pack(*fields: pa.Array) -> pa.Array:
        summaries = np.zeros(len(fields[0]), dtype)
        for name, field in zip(dtype.names, fields, strict=True):
            values = from_lists(field) if dtype[name].shape else field.to_numpy()
            summaries[name] = values.reshape(summaries[name].shape)
        return pa.array(summaries.view(f"V{dtype.itemsize}").tolist(), pa.binary())

    return arrow_udf(pack, "binary")(*dtype.names)


def _update_entity_state(
    dtype: np.dtype,
    columns: pd.Index,
    key: tuple,
    parts: Iterable[pd.DataFrame],
    state: GroupState,
) -> Iterator[pd.DataFrame]:
    segments = np.frombuffer(state.get[0] if state.exists else b"", dtype)
    for pdf in filter(len, parts):
        segments = _deduplicate_segments(
            np.frombuffer(b"".join([segments.tobytes(), *pdf["summary"].array]), dtype)
        )
    state.update((segments.tobytes(),))
    row = np.fromiter([*key, segments["n_rows"].sum(), _figures(segments)], object)
    yield pd.DataFrame(row[None], columns=columns, dtype=object, copy=False)


def process_available_summaries(
    job: Job,
    stream_df: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str],
    signal_cols: Sequence[str],
    trend_cols: Sequence[str],
    batch_handler: Callable[[DataFrame, int], None],
    span: int = SERIAL_SPAN,
) -> None:
    """Process the stream's new rows and pass the updated summaries of the affected entities to `batch_handler`.

    The summaries match the output of `series.summarize_entities`. `order_cols` names two integer columns: a time, and
    a sequence number that is unique within that time. Missing values must be null. `span` is fixed by the first run
    on an output directory.
    """
    plain_cols = [name for name in signal_cols if name not in trend_cols]
    segments_dir = job.path("segments")
    if not files.exists(job.spark, job.path("segment_progress")):
        job.save_model("segment_span", span)
    span = load_model(job.spark, job.path("models", "segment_span"))
    segments_df = _aggregate_segments(
        stream_df, keys, order_cols, plain_cols, trend_cols, span
    )

    def append_segment_updates(batch_df: DataFrame, batch_id: int) -> None:
        batch_df.write.parquet(segments_dir, "append")

    process_available_batches(
        job,
        segments_df,
        "update",
        append_segment_updates,
        state_on_disk=True,
        name="segment_progress",
    )
    if not files.exists(job.spark, segments_dir):
        return

    updates_df = (
        job.spark.readStream.schema(segments_df.schema)
        .option("maxFileAge", UNLIMITED_FILE_AGE)
        .parquet(segments_dir)
    )
    schema = StructType(
        [
            *stream_df.select(*keys).schema,
            *StructType.fromDDL("n_rows bigint, _figures array<double>"),
        ]
    )
    dtype = _build_summary_dtype(len(plain_cols), len(trend_cols))
    update_state = partial(_update_entity_state, dtype, pd.Index(schema.names))
    summary_col = _serialize_summary(dtype).alias("summary")
    by_entity = updates_df.select(*keys, summary_col).groupBy(*keys)
    entities_df = by_entity.applyInPandasWithState(
        lambda *args: update_state(*args),
        schema,
        "segments binary",
        "update",
        GroupStateTimeout.NoTimeout,
    )
    stat_cols = [*plain_cols, *trend_cols, *[f"gradient_{name}" for name in trend_cols]]
    stat_exprs = [
        f"nanvl(_figures[{i}], NULL) AS `{name}`" for i, name in enumerate(stat_cols)
    ]
    summaries_df = entities_df.selectExpr("*", *stat_exprs).drop("_figures")
    process_available_batches(
        job,
        summaries_df,
        "update",
        batch_handler,
        state_on_disk=True,
        name="entity_progress",
    )
