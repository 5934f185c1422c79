"""Small test corpora and pure-Python reference implementations of the text operators."""

import random
import re
from collections import Counter
from collections.abc import Sequence

import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from foldwise.runtime import create_local_df
from tests.helpers import get_physical_plan

# Names of the operators' intermediate columns, plus some that require quoting.
CONFLICTING_COLUMNS = (
    "words",
    "marks",
    "found",
    "id",
    "digest",
    "size",
    "row_key",
    "shape",
    "rank",
    "count",
    "a.b",
    "given 0:x",
)
EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\n\x0b\x0c\r",
    "word",
    "12 345 !?",
    "a b c\x1cd\x00e",
    "😀 𝒳y é́ 漢字かな",
)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(n_words: int, seed: int) -> str:
    """Generate random words that are unlikely to overlap with those of other seeds."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("aeioubdgklmnprst", k=rng.randint(3, 8)))
        for _ in range(n_words)
    )


def make_documents_df(
    spark, texts: Sequence[str | None], n_partitions: int = 2
) -> DataFrame:
    """Build a documents DataFrame, using each text's index as its doc_id."""
    return create_local_df(
        spark, "doc_id long, text string", enumerate(texts)
    ).repartition(n_partitions)


def collect_sorted(df: DataFrame) -> list:
    return sorted(df.collect(), key=lambda row: row[0])


def add_conflicting_columns(df: DataFrame, *output_cols: str) -> DataFrame:
    """Add columns whose names collide with intermediate columns and `output_cols`, all set to 'mine'."""
    return df.select(
        "*", *[lit("mine").alias(name) for name in (*CONFLICTING_COLUMNS, *output_cols)]
    )


def assert_conflicting_columns_preserved(rows: Sequence, *output_cols: str) -> None:
    for row in rows:
        assert len(row.__fields__) == len(set(row.__fields__))
        assert [row[name] for name in CONFLICTING_COLUMNS] == ["mine"] * len(
            CONFLICTING_COLUMNS
        )
        assert "mine" not in [row[name] for name in output_cols]


def assert_native_plan(df: DataFrame) -> None:
    assert not re.search(
        "Python|Pandas|Arrow|Cartesian|NestedLoop", get_physical_plan(df)
    )


def shingles_of(text: str | None) -> Counter:
    words = split_words(
        regex.sub(
            r"[\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}。]", r" \g<0> ", text or ""
        ).casefold()
    )
    return Counter(tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1)))


def similarity_of(x: Counter, y: Counter) -> float:
    """Compute the probability Jaccard similarity from its definition, grouping shingles with equal counts."""
    count_pairs = Counter((x[shingle], y[shingle]) for shingle in x | y)
    return sum(
        ni / sum(nj * max(xj / xi, yj / yi) for (xj, yj), nj in count_pairs.items())
        for (xi, yi), ni in count_pairs.items()
        if xi and yi
    )
