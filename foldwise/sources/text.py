"""Readers and writers for text files keyed by line number."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    lit,
    monotonically_increasing_id,
    nullif,
    regexp_extract,
    replace,
    substring_index,
    url_decode,
    when,
)

from foldwise.operators.ordering import with_position
from foldwise.operators.triplets import parse_triplets
from foldwise.runtime import materialize
from foldwise.sources import files

FILE_COLUMN = "_file"


def percent_decode(component: Column) -> Column:
    """Decode a percent-encoded URI component. Unlike form decoding, this preserves plus signs."""
    return url_decode(replace(component, lit("+"), lit("%2B")))


def extract_partition_value(path: Column, name: str) -> Column:
    """Extract the value of a `name=value` partition directory from a file URI, or null if there is none."""
    # Decode twice: Spark escapes the value for the directory name, then escapes that name again for the URI.
    return percent_decode(
        percent_decode(nullif(regexp_extract(path, f".*/{name}=([^/]*)/", 1), lit("")))
    )


def extract_split(path: Column) -> Column:
    """Extract a file's train/test split from its `split=` partition directory or its file name prefix."""
    file_name = substring_index(path, "/", -1)
    partition_cases = [
        when(path.contains(f"/split={split}/"), split) for split in ("train", "test")
    ]
    return coalesce(
        *partition_cases,
        *[when(file_name.startswith(split), split) for split in ("train", "test")],
    )


def add_file_metadata(scan_df: DataFrame, numbered: bool) -> DataFrame:
    """Add FILE_COLUMN to a file scan and, if `numbered`, a 1-based `line_no` ordered by file path and offset."""
    with_path_df = scan_df.withColumn(FILE_COLUMN, col("_metadata.file_path"))
    if not numbered:
        return with_path_df
    sort_keys = {
        "_offset": col("_metadata.file_block_start"),
        "_serial": monotonically_increasing_id(),
    }
    indexed_df = with_position(
        materialize(with_path_df.withColumns(sort_keys)), [FILE_COLUMN, *sort_keys]
    )
    return indexed_df.select(*with_path_df.columns, (col("place") + 1).alias("line_no"))


def read_lines(spark: SparkSession, *paths: str) -> DataFrame:
    """Read text files as (line_no, split, line). No line is treated as a header."""
    lines_df = add_file_metadata(
        spark.read.text(list(paths), recursiveFileLookup=True), numbered=True
    )
    return lines_df.select(
        "line_no",
        extract_split(col(FILE_COLUMN)).alias("split"),
        col("value").alias("line"),
    )


def read_triplets(spark: SparkSession, *paths: str) -> DataFrame:
    """Read with `read_lines` and parse the IDs a, b and c, which are null unless the line has three IDs."""
    return parse_triplets(read_lines(spark, *paths))


def write_values(
    df: DataFrame, column: str, order_by: Sequence[str], path: str
) -> None:
    """Write one value per line, sorted by `order_by`, with nulls as empty lines. Part files are ordered by name."""
    lines_df = df.orderBy(*order_by).selectExpr(
        f"coalesce(string(`{column}`), '') AS value"
    )
    files.write_table(lines_df, path, "text")


def write_numbers(
    spark: SparkSession, numbers: Iterable[float | None], path: str
) -> None:
    """Write a short sequence of numbers, such as model weights, to a single file, one per line at full precision."""
    files.write_text(
        spark,
        path,
        "".join(
            "\n" if number is None else f"{float(number)!r}\n" for number in numbers
        ),
    )


def write_triplet_splits(
    triplets_df: DataFrame, splits: Sequence[str], path: str
) -> None:
    """Write one `side=` partition directory per split, with one triplet's IDs a, b and c per line."""
    for split in splits:
        lines_df = triplets_df.filter(col("side") == split).select(
            concat_ws(" ", "a", "b", "c")
        )
        files.write_table(lines_df, f"{path}/side={split}", "text")
