"""All words in these tests, including the misspellings, are synthetic test data."""

import random
from collections import Counter

import pytest

from foldwise.llm import jobs, jobs_sql, variants
from foldwise.llm.variants import explode_words, group_variants
from foldwise.runtime import create_local_df
from tests.helpers import assert_same_table, run_sql
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    make_documents_df,
    add_conflicting_columns,
)


def are_one_edit_apart(left: str, right: str) -> bool:
    shorter, longer = sorted((left, right), key=len)
    if len(shorter) == len(longer):
        return sum(a != b for a, b in zip(shorter, longer, strict=True)) == 1
    return len(longer) == len(shorter) + 1 and any(
        longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer))
    )


def expected_rows(counts: dict[str, int], ratio: float) -> list[tuple]:
    neighbours = {
        word: [other for other in counts if are_one_edit_apart(word, other)]
        for word in counts
    }
    most_frequent = {
        word: min(others, key=lambda w: (-counts[w], w))
        for word, others in neighbours.items()
        if others
    }
    parents = {
        word: parent
        for word, parent in most_frequent.items()
        if counts[parent] >= ratio * counts[word]
    }

    def find_root(word):
        return find_root(parents[word]) if word in parents else word

    return [
        (
            w,
            parents.get(w),
            find_root(w),
            n,
            len(neighbours[w]),
            counts.get(parents.get(w)),
        )
        for w, n in sorted(counts.items())
    ]


def collect_variant_groups(
    spark, counts: dict[str | None, int], **options
) -> list[tuple]:
    df = create_local_df(spark, "word string, times int", counts.items()).repartition(3)
    occurrences_df = add_conflicting_columns(
        df.selectExpr("explode(array_repeat(word, times)) AS word"), "n", "node"
    )
    return sorted(map(tuple, group_variants(occurrences_df, **options).collect()))


def generate_similar_word_counts(alphabet: str, seed: int) -> dict[str, int]:
    """Generate counts for random words of 1-8 letters. A small alphabet yields many neighbours and tied counts."""
    rng = random.Random(seed)
    return {
        "".join(rng.choices(alphabet, k=rng.randint(1, 8))): 2 ** rng.randrange(7)
        for _ in range(900)
    }


def test_variants_match_brute_force(spark):
    counts = generate_similar_word_counts("aé😀", seed=0)
    expected = expected_rows(counts, ratio=2)
    assert (
        collect_variant_groups(spark, counts, min_length=1, min_count=1, ratio=2)
        == expected
    )
    assert any(root not in (word, parent) for word, parent, root, *_ in expected)


def test_groups_words_with_common_prefix_without_broadcast(spark, without_broadcast):
    counts = {
        f"international{word[:3]}": n
        for word, n in generate_similar_word_counts("abcdefgh", seed=1).items()
    }
    assert collect_variant_groups(spark, counts, min_count=1) == expected_rows(
        counts, ratio=5
    )


def test_short_rare_null_and_transposed_words_are_not_direct_variants(spark):
    counts = {
        "receive": 125,
        "recieve": 5,
        "receve": 25,
        "receeve": 5,
        "recive": 4,
        "recev": 99,
        None: 9,
        "": 9,
    }
    assert collect_variant_groups(spark, counts) == [
        ("receeve", "receive", "receive", 5, 3, 125),
        ("receive", None, "receive", 125, 2, None),
        ("receve", "receive", "receive", 25, 3, 125),
        ("recieve", "receve", "receive", 5, 2, 25),
    ]


def test_long_words_and_prefix_chains_need_few_iterations(spark, monkeypatch):
    calls = []
    original_advanced = variants._advanced
    long_word = "ab" * 50_000
    monkeypatch.setattr(
        variants,
        "_advanced",
        lambda frontier: calls.append(1) or original_advanced(frontier),
    )
    words = [
        long_word,
        long_word[1:],
        f"{long_word[:70_000]}x{long_word[70_001:]}",
        *("o" * n for n in range(6, 400)),
    ]
    n_neighbours = {
        row[0]: row[4]
        for row in collect_variant_groups(spark, dict.fromkeys(words, 1), min_count=1)
    }
    assert [n_neighbours[word] for word in words] == [
        2,
        1,
        1,
        1,
        *[2] * 392,
        1,
    ] and len(calls) <= 4


def test_explode_words_extracts_maximal_runs_and_lowercases_only_ascii(spark):
    texts = [*EDGE_CASE_TEXTS[:3], "ÉCOLE d'Été, naïve×2 ab1cd ĀBC", "Twice twice"]
    documents_df = add_conflicting_columns(
        make_documents_df(spark, texts), "word", "runs"
    )
    rows = explode_words(documents_df, min_length=2).collect()
    assert Counter(row.word for row in rows) == Counter(
        ["École", "Été", "naïve×", "ab", "cd", "bc", "twice", "twice"]
    )
    assert_conflicting_columns_preserved(rows, "word")
    assert "text" not in rows[0] and rows[0].runs == "mine"


def test_accepts_empty_input_and_rejects_ratio_that_allows_cycles(spark):
    assert collect_variant_groups(spark, {}) == []
    with pytest.raises(ValueError, match="more frequent"):
        collect_variant_groups(spark, {}, ratio=1)


def test_variant_report_matches_sql(spark, small):
    assert_same_table(
        jobs.variant_report(spark, str(small)).toArrow(),
        run_sql(jobs_sql.VARIANT_REPORT, small),
    )
