"""Readers and writers for CSV files with headers: typed tables and wide-format item vectors."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    array_prepend,
    col,
    expr,
    format_string,
    lit,
    raise_error,
    regexp_extract,
    regexp_replace,
    translate,
    when,
)

from foldwise.functions import sql
from foldwise.operators.columns import non_finite_to_null
from foldwise.runtime import materialize
from foldwise.sources.files import write_table
from foldwise.sources.schemas import TableSchema
from foldwise.sources.text import (
    FILE_COLUMN,
    extract_partition_value,
    extract_split,
    add_file_metadata,
)

RAW_LINE = "_raw_line"
WRITE_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Lowercase tokens treated as null. Infinities parse as numbers and are converted to null afterwards.
NULL_TOKENS = ("", "na", "n/a", "#n/a", "<na>", "nan", "-nan", "null", "none")
NON_FINITE_OPTIONS = {"nanValue": "nan", "positiveInf": "inf", "negativeInf": "-inf"}

# Maps alternative header names (lowercase) to schema column names.
HEADER_ALIASES = {"time": "hour_no", "sequence": "seq"}

# Line breaks in a vector's key are escaped as Unicode symbols so that files stay splittable at any line.
LINE_BREAKS = "\n\r"
LINE_BREAK_SYMBOLS = "\N{SYMBOL FOR LINE FEED}\N{SYMBOL FOR CARRIAGE RETURN}"


def check_header(
    header: Sequence[str], table: TableSchema, optional: Sequence[str], source_path: str
) -> list[str]:
    """Validate a header and return its schema column names. Order must match; `optional` columns may be omitted."""
    canonical_names = HEADER_ALIASES | {name.lower(): name for name in table.columns}
    actual = [
        canonical_names.get(name, name)
        for name in (raw_name.strip().lower() for raw_name in header)
    ]
    expected = [
        name for name in table.columns if name in actual or name not in optional
    ]
    if actual != expected:
        raise ValueError(
            f"the header of {source_path} is {','.join(header)}, but {table.name} needs {','.join(expected)}"
        )
    return expected


def parse_fields(
    raw_df: DataFrame, table: TableSchema, file_columns: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Cast the string columns of `raw_df` to the schema. Return valid rows and rejected lines with a `reason`.

    RAW_LINE holds lines with the wrong number of fields. All NULL_TOKENS become null. The result is materialized
    because jobs scan their input more than once and text parsing dominates their cost.
    """
    null_tokens_sql = ", ".join(f"'{token}'" for token in NULL_TOKENS)
    error_cases = [f"WHEN {RAW_LINE} IS NOT NULL THEN 'wrong number of fields'"]
    for name, dtype in table.columns.items():
        must_parse = (
            "true"
            if name in table.required
            else f"NOT array_contains(array({null_tokens_sql}), lower(trim(`{name}`)))"
        )
        error_cases.append(
            f"WHEN _typed.`{name}` IS NULL AND {must_parse} THEN '{name} is not a valid {dtype}'"
        )
    casts = ", ".join(
        f"try_cast(`{name}` AS {dtype}) AS `{name}`"
        for name, dtype in table.columns.items()
    )
    # Wrapping the casts in a generator parses each field once, however many predicates reference it.
    typed_df = raw_df.selectExpr("*", f"explode(array(struct({casts}))) AS _typed")
    validated_df = typed_df.selectExpr(
        "*", f"CASE {' '.join(error_cases)} END AS reason"
    )
    value_exprs = [
        f"{sql.finite(f'_typed.`{name}`') if dtype == 'double' else f'_typed.`{name}`'} AS `{name}`"
        for name, dtype in table.columns.items()
    ]
    line_expr = f"coalesce({RAW_LINE}, array_join(array({sql.column_list(file_columns)}), ',', ''))"
    error_expr = f"IF(reason IS NULL, NULL, struct({FILE_COLUMN} AS file, {line_expr} AS line, reason)) AS _fault"
    parsed_df = materialize(validated_df.selectExpr(*value_exprs, error_expr))
    return parsed_df.filter("_fault IS NULL").drop("_fault"), parsed_df.filter(
        "_fault IS NOT NULL"
    ).select("_fault.*")


def read_csv(
    spark: SparkSession, table: TableSchema, *paths: str
) -> tuple[DataFrame, DataFrame]:
    """Read CSV files against a declared schema. Return valid rows and rejected lines.

    Every file's header is validated. It may omit `line_no` (derived from line order), `split` (derived
    from the directory or file name) and training-only columns.
    Files with different headers must be passed as separate paths.
    """
    reader = spark.read.options(header=True, recursiveFileLookup=True, escape='"')
    headers = [reader.csv(path).columns for path in paths]
    reader = reader.options(enforceSchema=False, columnNameOfCorruptRecord=RAW_LINE)
    raw_df = None
    for path, header in zip(paths, headers, strict=True):
        file_columns = check_header(
            header, table, ("line_no", "split", *table.train_only), path
        )
        missing_columns = [name for name in table.columns if name not in file_columns]
        scan_df = reader.csv(
            path,
            schema=", ".join(
                f"{sql.quoted(name)} string" for name in (*header, RAW_LINE)
            ),
        )
        path_df = add_file_metadata(
            scan_df, numbered="line_no" in missing_columns
        ).withColumnsRenamed(dict(zip(header, file_columns, strict=True)))
        derived_columns = {"split": extract_split(col(FILE_COLUMN))}
        if "line_no" in missing_columns:
            derived_columns["line_no"] = col("line_no") + (
                raw_df.count() if raw_df is not None else 0
            )
        for name in missing_columns:
            path_df = path_df.withColumn(
                name, derived_columns.get(name, lit(None)).cast("string")
            )
        raw_df = path_df if raw_df is None else raw_df.unionByName(path_df)
    return parse_fields(raw_df, table, list(table.columns))


def read_csv_inferred(spark: SparkSession, path: str) -> DataFrame:
    """Read CSV with a header and inferred schema, for exploration. Empty fields, NaN and infinities become null."""
    df = spark.read.csv(
        path, header=True, inferSchema=True, escape='"', **NON_FINITE_OPTIONS
    )
    return non_finite_to_null(
        df, [name for name, dtype in df.dtypes if dtype == "double"]
    )


def format_csv_columns(df: DataFrame, decimals: int | None = None) -> list[Column]:
    """Return column expressions formatted for CSV output.

    By default, doubles keep full precision and non-finite values are written as nan, inf or -inf.
    With `decimals`, doubles are rounded and non-finite values are left empty.
    """

    def format_column(name: str, dtype: str) -> str:
        if dtype != "double":
            return name
        if decimals is not None:
            # The decimal cast is faster, so fall back to format_string only for values that overflow it.
            cast_expr = f"try_cast({name} AS decimal(18, {decimals}))"
            fallback_expr = f"format_string('%.{decimals}f', {name})"
            return f"IF({sql.is_finite(name)}, coalesce(string({cast_expr}), {fallback_expr}), NULL) AS {name}"
        non_finite_expr = f"CASE WHEN isnan({name}) THEN 'nan' WHEN {name} > 0 THEN 'inf' WHEN {name} < 0 THEN '-inf' END"
        return f"IF({sql.is_finite(name)}, string({name}), {non_finite_expr}) AS {name}"

    return [expr(format_column(sql.quoted(name), dtype)) for name, dtype in df.dtypes]


def write_csv(
    df: DataFrame,
    path: str,
    decimals: int | None = None,
    partition_by: Sequence[str] = (),
) -> None:
    """Write or overwrite a directory of CSV files with headers. Part files preserve the order of a sorted `df`."""
    write_table(
        df.select(*format_csv_columns(df, decimals)),
        path,
        "csv",
        partition_by,
        **WRITE_OPTIONS,
    )


def write_item_vectors(
    items: DataFrame,
    key: str,
    vector: str,
    names: Sequence[str],
    path: str,
    partition_by: Sequence[str] = (),
) -> None:
    """Write vectors as wide CSV: an unnamed key column followed by one column per entry of `names`.

    Each line is built as a single string, which is much faster than writing a row with a thousand columns.
    """
    escaped_key = translate(col(key).cast("string"), LINE_BREAKS, LINE_BREAK_SYMBOLS)
    key_field = when(
        escaped_key.rlike('[",]'),
        format_string('"%s"', regexp_replace(escaped_key, '"', '""')),
    ).otherwise(escaped_key)
    line = array_join(
        array_prepend(col(vector).cast("array<string>"), key_field), ",", ""
    )
    lines_df = items.select(*partition_by, line.alias(",".join(["", *names])))
    # Unlike the text writer, the CSV writer adds a header to each file. These options make it write lines verbatim.
    verbatim_options = {
        "sep": "\x1f",
        "quote": "\x1e",
        "comment": "\x1d",
        "escapeQuotes": False,
        "emptyValue": "",
    }
    write_table(
        lines_df, path, "csv", partition_by, **WRITE_OPTIONS, **verbatim_options
    )


def read_item_vectors(
    spark: SparkSession,
    path: str,
    key: str,
    vector: str,
    names: Sequence[str],
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Read wide CSV in the `write_item_vectors` format. The key stays a string, preserving leading zeros."""
    lines_df = spark.read.text(path, recursiveFileLookup=True).filter(
        ~col("value").isin("", ",".join(["", *names]))
    )
    key_field = regexp_extract("value", '^("(?:[^"]|"")*+"|[^,]*)', 1)
    partition_columns = [
        extract_partition_value(col("_metadata.file_path"), name).alias(name)
        for name in partition_by
    ]
    keyed_df = lines_df.select(*partition_columns, "value", key_field.alias("field"))

    unquoted_key = expr(
        """IF(startswith(field, '"'), replace(substr(field, 2, length(field) - 2), '""', '"'), field)"""
    )
    values = expr(
        "try_cast(split(substr(value, length(field) + 2), ',') AS array<float>)"
    )
    is_mismatched_header = expr(
        "substring_index(value, ',', -1) RLIKE '^[A-Za-z_].*[0-9]$'"
    )
    validated_values = when(
        is_mismatched_header,
        raise_error(f"a header in {path} does not match the vector"),
    ).otherwise(values)
    unescaped_key = translate(unquoted_key, LINE_BREAK_SYMBOLS, LINE_BREAKS)
    return keyed_df.select(
        *partition_by, unescaped_key.alias(key), validated_values.alias(vector)
    )
