import random
import re
from collections import Counter

import pytest

from foldwise.llm import bloom, jobs, jobs_sql
from foldwise.llm.lines import drop_repeated_lines
from foldwise.runtime import create_local_df
from tests.helpers import assert_same_table, run_sql
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    collect_sorted,
    generate_text,
    make_documents_df,
    add_conflicting_columns,
)


def key_of(line: str) -> str:
    return re.sub(
        "[A-Z]", lambda match: match[0].lower(), line.strip(" \t\n\x0b\x0c\r")
    )


def expected_rows(texts, min_documents, min_length, keep_first):
    lines_per_doc = [(text or "").split("\n") for text in texts]
    doc_counts = Counter(
        key for lines in lines_per_doc for key in set(map(key_of, lines))
    )
    seen = set()
    rows = []
    for doc_id, (text, lines) in enumerate(zip(texts, lines_per_doc, strict=True)):
        retained_lines = []
        for line in lines:
            key = key_of(line)
            if (
                len(key) < min_length
                or doc_counts[key] < min_documents
                or (keep_first and key not in seen)
            ):
                retained_lines.append(line)
            seen.add(key)
        rows.append(
            (
                doc_id,
                text and "\n".join(retained_lines),
                len(lines),
                len(lines) - len(retained_lines),
            )
        )
    return rows


@pytest.fixture(scope="module")
def texts():
    """Generate texts whose lines vary in frequency, case and whitespace.

    One line appears in most texts, and a third of the texts are identical.
    """
    rng = random.Random(0)
    line_pool = [
        *(generate_text(rng.randint(1, 9), seed) for seed in range(300)),
        "",
        "É",
        "é",
        "ab",
        "😀😀",
        " ab",
        "İ",
        "i",
    ]
    formatters = [
        str,
        str,
        str.upper,
        " \t{}\r".format,
        "{}\x0b\x0c".format,
        "{}\x1c".format,
    ]

    def make_text():
        lines = [
            rng.choice(formatters)(rng.choice(line_pool))
            for _ in range(rng.randrange(12))
        ]
        return "\n".join([*lines, *["Accept cookies"] * rng.randrange(3), *lines[:1]])

    return [
        *EDGE_CASE_TEXTS,
        *(make_text() for _ in range(200)),
        *["all\nthe same\n"] * 100,
        *EDGE_CASE_TEXTS,
    ]


@pytest.mark.parametrize("settings", [(2, 1, True), (4, 3, False), (3, 0, True)])
def test_line_deduplication_matches_reference(spark, texts, settings):
    actual = collect_sorted(
        drop_repeated_lines(
            make_documents_df(spark, texts, 3), "text", "doc_id", *settings
        )
    )
    assert list(map(tuple, actual)) == expected_rows(texts, *settings)


def test_saturated_bloom_filters_without_broadcast_do_not_affect_results(
    spark, texts, without_broadcast, monkeypatch
):
    monkeypatch.setattr(bloom, "PAGE_WORDS", 2)
    actual = collect_sorted(
        drop_repeated_lines(make_documents_df(spark, texts, 5), bits_per_line=1)
    )
    assert list(map(tuple, actual)) == expected_rows(texts, 2, 1, True)


def test_bloom_filter_flags_all_duplicates_with_few_false_positives(spark):
    duplicates_df = spark.range(0, 200_000, 100, 2).union(
        spark.range(0, 5, 1, 1).selectExpr("-1L")
    )
    values_df = spark.range(0, 200_000, 1, 3).union(duplicates_df)
    candidates_df = bloom.DuplicateBloomFilter.of(values_df, "id", 202_005).suspects(
        values_df, "id"
    )
    counts = dict(
        candidates_df.selectExpr("id % 100 = 0 OR id < 0 AS repeats")
        .groupBy("repeats")
        .count()
        .collect()
    )
    assert counts[True] == 4005 and counts[False] < 0.02 * 198_000


def test_handles_null_ids_duplicate_ids_and_duplicate_rows(spark):
    rows = [
        (3, "a\nb\nc"),
        (None, "a"),
        (2, "b\nb"),
        (2, "b\nb"),
        (5, "d\nx"),
        (5, "d\ny"),
    ]
    actual = drop_repeated_lines(
        create_local_df(spark, "doc_id long, text string", rows)
    ).collect()
    assert Counter(row[:2] for row in actual if row.doc_id != 5) == {
        (None, "a"): 1,
        (2, "b"): 2,
        (3, "c"): 1,
    }
    assert sorted(row.n_dropped for row in actual if row.doc_id == 5) == [0, 1]


def test_handles_conflicting_columns_empty_input_and_long_texts(spark):
    long_text = "\n".join(map(str, range(150_000)))
    long_line = "x" * 2_000_000
    docs = add_conflicting_columns(
        make_documents_df(spark, [long_text, f"{long_text}\n{long_line}"]),
        "n_lines",
        "doomed",
        "doc",
        "body",
    )
    rows = collect_sorted(drop_repeated_lines(docs))
    assert [(row.text, row.n_dropped, row.doomed) for row in rows] == [
        (long_text, 0, "mine"),
        (long_line, 150_000, "mine"),
    ]
    assert_conflicting_columns_preserved(rows, "n_lines")
    assert drop_repeated_lines(make_documents_df(spark, [])).collect() == []


def test_line_report_matches_sql(spark, small):
    actual = jobs.line_report(spark, str(small)).toArrow()
    assert_same_table(actual, run_sql(jobs_sql.LINE_REPORT, small))
    assert sum(actual["n_dropped"].to_pylist()) > 0
