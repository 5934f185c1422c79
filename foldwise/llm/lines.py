"""Remove lines repeated across documents, such as menus, cookie notices and licence lines.

The texts are scanned twice. The first pass stores a fingerprint per line, and two Bloom filters identify the lines that
may occur more than once. Only those candidates are shuffled, to get exact counts and first occurrences. The second
pass removes the lines using a lookup table with one row per affected document.
"""

from __future__ import annotations

import hashlib
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    expr,
    spark_partition_id,
    struct,
    when,
)

from foldwise.llm.bloom import BITS_PER_VALUE, DuplicateBloomFilter
from foldwise.llm.expressions import let
from foldwise.llm.frames import (
    text_digest,
    restore_columns,
    named,
    scratch_tables,
    set_aside,
    normalize_text,
)
from foldwise.llm.texts import map_texts
from foldwise.operators.joins import Lookup

DIGEST_BYTES = 32
KEYS_TYPE = pa.list_(pa.struct({"key": pa.binary(), "line_nos": pa.list_(pa.int32())}))
KEYS_SCHEMA = "array<struct<key: binary, line_nos: array<int>>>"


def _extract_line_keys(text: str, min_length: int) -> list[tuple[bytes, list[int]]]:
    """Return each distinct line key with its line numbers. Long keys are replaced by their SHA-256 digest."""
    line_nos_by_key: dict[bytes, list[int]] = {}
    # On bytes, lower() and strip() affect only ASCII letters and ASCII whitespace.
    for line_no, line in enumerate(text.encode().lower().split(b"\n")):
        line_nos_by_key.setdefault(line.strip(), []).append(line_no)
    return [
        (key if len(key) < DIGEST_BYTES else hashlib.sha256(key).digest(), line_nos)
        for key, line_nos in line_nos_by_key.items()
        if len(key) >= 4 * min_length or len(key.decode()) >= min_length
    ]


def _extract_line_keys_batch(min_length: int, texts: list[str]) -> pa.Array:
    return pa.array([_extract_line_keys(text, min_length) for text in texts], KEYS_TYPE)


def _find_lines_to_drop(
    work: DataFrame,
    min_documents: int,
    min_length: int,
    keep_first: bool,
    bits_per_line: float,
) -> Lookup:
    """Build a lookup from `doc` to the line numbers to drop from it, in the `doomed` column."""
    with scratch_tables(work.sparkSession) as store:
        line_keys_col = map_texts(
            col("body"),
            lambda: partial(_extract_line_keys_batch, min_length),
            KEYS_SCHEMA,
        )
        doc_keys = store(work.select("doc", line_keys_col.alias("keys")))
        keys = doc_keys.selectExpr("explode(keys.key) AS key")
        duplicate_filter = DuplicateBloomFilter.of(
            keys, "key", keys.count(), bits_per_line
        )
        candidates = store(
            duplicate_filter.suspects(doc_keys.selectExpr("doc", "inline(keys)"), "key")
        )

        key_counts = candidates.groupBy("key").agg(
            count("*").alias("n_docs"), F.min("doc").alias("keeper")
        )
        repeated_keys = key_counts.filter(col("n_docs") >= min_documents).select(
            "key", *["keeper"] * keep_first
        )
        repeated_lookup = Lookup.of(
            repeated_keys,
            ["key"],
            "length(string(keeper))" if keep_first else 0,
            one_of=4,
        )
        drop_lines_sql = (
            "IF(doc = keeper, slice(line_nos, 2, size(line_nos)), line_nos)"
            if keep_first
            else "line_nos"
        )
        matches = repeated_lookup.attach(
            candidates.withColumn("task", spark_partition_id()), ["doc", "task"]
        )
        per_line = matches.selectExpr("doc", f"explode({drop_lines_sql}) AS line_no")
        per_doc = per_line.groupBy("doc").agg(collect_set("line_no").alias("doomed"))
        return Lookup.of(per_doc, ["doc"], "4 * size(doomed)", one_of=4)


def drop_repeated_lines(
    docs: DataFrame,
    text: str = "text",
    doc_id: str = "doc_id",
    min_documents: int = 2,
    min_length: int = 1,
    keep_first: bool = True,
    bits_per_line: float = BITS_PER_VALUE,
) -> DataFrame:
    """Remove lines found in at least `min_documents` rows from `text`, and add `n_lines` and `n_dropped`.

    Lines are split on line feeds and compared by key: the line with ASCII whitespace trimmed and A to Z lowercased.
    Lines with keys shorter than `min_length` code points are always kept. With `keep_first`, so is the first occurrence
    of each key in the document with the smallest id. `bits_per_line` sizes the Bloom filters without affecting results.

    A null text counts as one empty line and stays null. Duplicate rows count as separate documents. Null ids sort
    first, ties are broken by text digest, and rows with the same id and digest get the same result. Empty input gives
    empty output. Other columns pass through unchanged, except that existing `n_lines` and `n_dropped` columns are
    replaced. Time and memory are linear in the length of a text.
    """
    if min_documents < 2:
        raise ValueError("a line is repeated only if at least two documents hold it")
    work = set_aside(
        docs,
        body=normalize_text(text),
        doc=struct(named(doc_id).alias("id"), text_digest(text).alias("digest")),
    )
    lines_to_drop = _find_lines_to_drop(
        work, min_documents, min_length, keep_first, bits_per_line
    )
    marked = lines_to_drop.attach(
        work.withColumn("task", spark_partition_id()), ["task"], "left"
    )

    retained_lines_sql = "transform(array_except(sequence(0, size(lines) - 1), doomed), line_no -> lines[line_no])"
    filtered_text = expr(
        let(rf"array_join({retained_lines_sql}, '\n')", lines=r"split(body, '\n')")
    )
    count_cols = {
        "n_lines": expr(r"1L + octet_length(body) - octet_length(replace(body, '\n'))"),
        "n_dropped": expr("bigint(coalesce(array_size(doomed), 0))"),
    }
    original_col = work.columns[
        [name.lower() for name in docs.columns].index(text.lower())
    ]
    output_text = when(
        col("doomed").isNull() | named(original_col).isNull(), named(original_col)
    ).otherwise(filtered_text)
    return restore_columns(
        marked.withColumns(count_cols), *count_cols, replacing={text: output_text}
    )
