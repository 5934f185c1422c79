"""DataFrame helpers for adding columns without name collisions and for materializing intermediate tables."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from itertools import count
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    make_valid_utf8,
    sha2,
    struct,
    to_json,
    unhex,
    xxhash64,
)

from foldwise.functions.sql import quoted
from foldwise.sources.files import scratch_folder, get_total_bytes

PASSTHROUGH_PREFIX = "given "
SMALL_SPLIT_BYTES = 8 << 20

Materializer = Callable[[DataFrame], DataFrame]


def named(name: str) -> Column:
    """Reference a column by its literal name, which may contain dots or backticks."""
    return col(quoted(name))


def normalize_text(name: str) -> Column:
    """Normalize a text column: nulls become empty strings and invalid UTF-8 becomes replacement characters."""
    return make_valid_utf8(coalesce(named(name).cast("string"), lit("")))


def text_digest(name: str) -> Column:
    """Return the first 16 bytes of a column's SHA-256 digest, computed after `normalize_text`."""
    return unhex(sha2(normalize_text(name), 256)).substr(1, 16)


def repartition_small_scan(df: DataFrame) -> DataFrame:
    """Repartition a scan across all cores if it is too small for Spark to split; otherwise return it unchanged."""
    spark, paths = df.sparkSession, df.inputFiles()
    cores = spark.sparkContext.defaultParallelism
    is_small = (
        0 < len(paths) < cores
        and get_total_bytes(spark, map(unquote, paths)) <= cores * SMALL_SPLIT_BYTES
    )
    return df.repartition(cores) if is_small else df


def set_aside(df: DataFrame, **inputs: Column) -> DataFrame:
    """Add `inputs` and prefix the existing columns as passthrough columns, so intermediate names cannot collide."""
    names = [
        f"{PASSTHROUGH_PREFIX}{index}:{name}" for index, name in enumerate(df.columns)
    ]
    return df.select("*", *inputs.values()).toDF(*names, *inputs)


def passthrough_columns(work: DataFrame) -> dict[str, str]:
    """Map each passthrough column's prefixed name to its original name."""
    return {
        name: name.split(":", 1)[1]
        for name in work.columns
        if name.startswith(PASSTHROUGH_PREFIX)
    }


def hash_passthrough_columns(work: DataFrame) -> Column:
    """Hash all passthrough columns, regardless of their data types."""
    return xxhash64(to_json(struct(*map(named, passthrough_columns(work)))))


def restore_columns(
    work: DataFrame, *outputs: str, replacing: dict[str, Column] | None = None
) -> DataFrame:
    """Restore the passthrough columns and append `outputs`. An output replaces a column of the same name in place."""
    pending = {name.lower(): (name, named(name)) for name in outputs}
    pending |= {
        name.lower(): (name, value) for name, value in (replacing or {}).items()
    }
    output_names, columns = set(pending), []
    for prefixed, original in passthrough_columns(work).items():
        if original.lower() in pending:
            columns.append(pending.pop(original.lower()))
        elif original.lower() not in output_names:
            columns.append((original, named(prefixed)))
    return work.select(
        *[value.alias(name) for name, value in [*columns, *pending.values()]]
    )


def with_computed_columns(work: DataFrame, **expressions: str) -> DataFrame:
    """Add SQL expressions as columns that are evaluated once per row.

    Spark may inline a plain projection into every filter and lambda that uses it, but never inlines a generator.
    """
    fields = ", ".join(
        f"'{name}', {expression}" for name, expression in expressions.items()
    )
    return work.selectExpr("*", f"inline(array(named_struct({fields})))")


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[Materializer]:
    """Yield a function that writes a DataFrame to a temporary folder in shared storage and reads it back.

    Unlike a checkpoint, a written table has accurate size statistics, which keeps query planning cheap in loops. The
    folder is removed on exit, so results that outlive the block must be materialized inside it.
    """
    with scratch_folder(spark) as folder:
        paths = (f"{folder}/{index}" for index in count())

        def store(df: DataFrame) -> DataFrame:
            path = next(paths)
            df.write.parquet(path)
            return spark.read.schema(df.schema).parquet(path)

        yield store
