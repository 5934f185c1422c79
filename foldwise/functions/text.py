"""Column functions for sequences, triplet lines and file names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    concat,
    left,
    length,
    lit,
    regexp_extract_all,
    repeat,
    size,
    substring,
    when,
)

PHOTO_SUFFIX = ".jpg"
PHOTO_ID_DIGITS = 5


def split_sites(sequence: Column, n_sites: int) -> Column:
    """Split a sequence into code points, or return null if its length is not `n_sites`."""
    chars = array(*[substring(sequence, site + 1, 1) for site in range(n_sites)])
    return when(length(sequence) == n_sites, chars)


def split_triplet(line: Column) -> Column:
    """Split a line on ASCII whitespace, or return null if it does not have exactly three tokens."""
    tokens = regexp_extract_all(line, lit(r"\S+"), 0)
    return when(size(tokens) == 3, tokens)


def item_path(item: Column, photo_dir: str) -> Column:
    """Build the path to an item's photo. Short ids are zero-padded and long ones are never truncated."""
    padding = repeat(lit("0"), PHOTO_ID_DIGITS - length(item))
    return concat(lit(f"{photo_dir}/"), padding, item, lit(PHOTO_SUFFIX))


def item_id(file_name: Column) -> Column:
    """Extract the item id from a photo's file name, or return null for other files."""
    stem = left(file_name, length(file_name) - len(PHOTO_SUFFIX))
    return when(file_name.endswith(PHOTO_SUFFIX), stem)
