import random
import re
from collections import Counter

import numpy as np
import pytest

from foldwise.llm.jobs import quality_rule_report
from foldwise.llm.quality_rules import (
    find_common_words,
    fit_references,
    evaluate_profiles,
    evaluate_quality,
    keep_quality,
    profile_texts,
)
from foldwise.runtime import create_local_df
from tests.helpers import get_physical_plan, to_pandas
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    assert_native_plan,
    collect_sorted,
    generate_text,
    add_conflicting_columns,
    split_words,
)

COUNT_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def counts_of(text: str | None) -> list:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    n_repeat_words = len(
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(5)
        }
    )
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    base_failed = len(words) < 10 or 100 * n_repeat_words > 20 * len(words)
    return [
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    ]


def jensen_shannon_distance(counts, reference_probs) -> float:
    distributions = np.array([np.divide(counts, sum(counts)), reference_probs])
    kl_sum = sum(
        p * np.log2(p / m)
        for probs in distributions
        for p, m in zip(probs, distributions.mean(axis=0), strict=True)
        if p
    )
    return (kl_sum / 2) ** 0.5


def corpus(spark, rows):
    return create_local_df(
        spark,
        "doc_id long, text string, lang string",
        [(doc_id, *row) for doc_id, row in enumerate(rows)],
    )


def evaluate_documents(docs, references):
    common_words = {
        language: reference.common_words for language, reference in references.items()
    }
    return evaluate_profiles(profile_texts(docs, common_words), references)


@pytest.fixture(scope="module")
def references(spark, tiny):
    docs = spark.read.parquet(f"{tiny}/documents.parquet")
    common_words = find_common_words(docs)
    return fit_references(profile_texts(docs, common_words), common_words)


@pytest.fixture(scope="module")
def german(labelled):
    return labelled.query("quality == 1 and lang == 'de' and n_chars > 3000").text.iloc[
        0
    ]


def test_report_counts_are_exact_and_verdicts_match_labels(
    spark, small, documents, labelled
):
    report = quality_rule_report(spark, str(small))
    assert_native_plan(report)
    actual = to_pandas(report, "doc_id")
    assert actual[COUNT_COLUMNS].to_numpy().tolist() == list(
        map(counts_of, documents.text)
    )
    assert not (actual.kept & actual.base_failed).any()
    evaluated = actual[~actual.base_failed].merge(labelled)
    # Label noise marks some clean prose as 0, so identify junk by its symbols instead.
    clean_docs, junk_docs = (
        evaluated[evaluated.quality == 1],
        evaluated[evaluated.text.str.contains("[|#%&*$!]")],
    )
    assert (
        clean_docs.kept.all()
        and junk_docs.kept.mean() < 0.1
        and not junk_docs.kept[junk_docs.n_words >= 100].any()
    )


def test_distances_match_jensen_shannon_definition(spark, references, german):
    (row,) = evaluate_documents(corpus(spark, [(german, "de")]), references).collect()
    word_counts = Counter(split_words(german.lower()))
    reference = references["de"]
    common_counts = [word_counts[word] for word in reference.common_words]
    assert row.word_distance == pytest.approx(
        jensen_shannon_distance(
            [*common_counts, row.n_words - sum(common_counts)], reference.word_shares
        )
    )
    predicates = (
        str.isspace,
        str.islower,
        lambda _: False,
        str.isupper,
        str.isdigit,
        ".,;:?\"'()-".__contains__,
    )
    class_counts = [sum(map(predicate, german)) for predicate in predicates]
    assert row.class_distance == pytest.approx(
        jensen_shannon_distance(
            [*class_counts, len(german) - sum(class_counts)], reference.class_shares
        )
    )


def test_rejects_junk_but_keeps_mislabelled_language_and_short_texts(
    spark, references, german
):
    # All but the first three texts are corrupted on purpose.
    rows = [
        (german, "en"),
        (german, None),
        (german, "unheard of"),
        (" ".join(split_words(german.upper())[:11])[:95], "de"),
        (german.upper(), "de"),
        (german.replace(" ", "### "), "de"),
        (generate_text(400, 0), "de"),
    ]
    evaluated = collect_sorted(evaluate_documents(corpus(spark, rows), references))
    assert [row.kept for row in evaluated] == [True] * 4 + [False] * 3
    assert [row.reference_lang for row in evaluated[:3]] == ["de"] * 3
    assert (evaluated[3].class_distance, evaluated[3].word_distance) == (None, None)


def test_rejects_numeric_tables_but_keeps_prose_with_few_numbers(
    spark, references, german
):
    # All numbers are synthetic test data.
    rng = random.Random(0)

    def make_numeric_table(n_rows: int, n_columns: int, n_digits: int) -> str:
        rows = (
            ["".join(rng.choices("0123456789", k=n_digits)) for _ in range(n_columns)]
            for _ in range(n_rows)
        )
        return "\n".join(map(",".join, rows))

    texts = [
        f"{german[:3000]}\n{make_numeric_table(*shape)}"
        for shape in ((100, 12, 4), (40, 60, 3), (250, 1, 12), (1, 1, 3000))
    ]
    texts.append(
        f"{' '.join(split_words(german)[:40])} +1 (202) 555-0143 4000123412341234"
    )
    evaluated = collect_sorted(
        evaluate_documents(corpus(spark, [(text, "de") for text in texts]), references)
    )
    assert [(row.base_failed, row.kept) for row in evaluated] == [
        (False, False)
    ] * 4 + [(False, True)]


def test_rejects_short_keyword_lists(spark, small, german):
    sample_docs = spark.read.parquet(f"{small}/documents.parquet")
    words_by_language = find_common_words(sample_docs)
    references = fit_references(
        profile_texts(sample_docs, words_by_language), words_by_language
    )
    # Build synthetic keyword lists by removing every language's common words from prose.
    common_words = {
        word for reference in references.values() for word in reference.common_words
    }
    keywords = [
        word for word in split_words(german) if word.lower() not in common_words
    ]
    docs = corpus(
        spark, [(" ".join(keywords[:length]), "de") for length in (60, 80, 100)]
    )
    evaluated = collect_sorted(evaluate_documents(docs, references))
    assert [(row.n_words, row.base_failed, row.kept) for row in evaluated] == [
        (n, False, False) for n in (60, 80, 100)
    ]


def test_fits_reference_for_language_with_only_long_words(spark):
    # Synthetic language in which every word has at least six letters.
    texts = [
        " ".join(f"{word}nen" for word in split_words(generate_text(40 + seed, seed)))
        + " kuitenkin"
        for seed in range(8)
    ]
    docs = corpus(spark, [(text, "xx") for text in texts])
    common_words = find_common_words(docs, count=1)
    assert common_words == {"xx": ["kuitenkin"]}
    assert list(fit_references(profile_texts(docs, common_words), common_words)) == [
        "xx"
    ]


def test_junk_language_does_not_affect_other_verdicts_and_rare_language_is_kept(
    spark, documents
):
    rows = list(documents[["text", "lang"]].itertuples(index=False))
    before = collect_sorted(evaluate_quality(corpus(spark, rows)))
    rejected_texts = [
        rows[row.doc_id].text
        for row in before
        if not (row.kept or row.base_failed) and row.n_words > 100
    ]
    # Synthetic data: junk with its own language label, and three texts in a script that no other language uses.
    junk_rows = [(text, "xx") for text in rejected_texts if "###" in text][:5]
    rare_language_rows = [
        (
            "".join(
                chr(0x900 + ord(c) % 32 + 20) if c != " " else c
                for c in generate_text(200, seed)
            ),
            "yy",
        )
        for seed in range(3)
    ]
    after = collect_sorted(
        evaluate_quality(corpus(spark, rows + junk_rows + rare_language_rows))
    )
    assert [row.kept for row in after[: len(rows)]] == [row.kept for row in before]
    assert "xx" in {row.reference_lang for row in after[-8:-3]} and all(
        row.kept for row in after[-3:]
    )


def test_breaks_reference_ties_by_document_language_then_name(
    spark, references, german
):
    identical_references = dict.fromkeys(["gsw", "de"], references["de"])
    evaluated = collect_sorted(
        evaluate_documents(
            corpus(spark, [(german, None), (german, "gsw")]), identical_references
        )
    )
    assert [row.reference_lang for row in evaluated] == ["de", "gsw"]


def test_handles_edge_case_texts(spark, references):
    threshold_text = f"a b c d e {generate_text(40, 1)} a b c d e"
    # With this many n-grams, some hash collisions are expected.
    long_text = (
        f"{generate_text(30, 2)} {generate_text(250_000, 3)} {generate_text(30, 2)}"
    )
    texts = [
        *EDGE_CASE_TEXTS,
        "x " * 5,
        "x " * 6,
        "x " * 6,
        "a\n\na\n \n \na\r\nb",
        threshold_text,
        long_text,
        "y " * 40_000,
    ]
    docs = add_conflicting_columns(
        corpus(spark, [(text, "en") for text in texts]), "kept"
    )
    rows = collect_sorted(evaluate_documents(docs, references))
    assert [[row[name] for name in COUNT_COLUMNS] for row in rows] == list(
        map(counts_of, texts)
    )
    assert_conflicting_columns_preserved(rows, "kept")
    assert collect_sorted(keep_quality(docs)) == collect_sorted(docs)[-3:-1]


def test_handles_empty_input(spark, references):
    for rows in ([], [(None, "en"), ("a", None)]):
        assert keep_quality(corpus(spark, rows)).collect() == []
    assert evaluate_documents(corpus(spark, []), references).collect() == []


def test_duplicate_documents_do_not_skew_reference(spark, labelled):
    clean_texts = labelled.query(
        "quality == 1 and lang == 'de' and n_chars > 1500"
    ).text.tolist()
    docs = corpus(
        spark,
        [(text, "de") for text in clean_texts + [generate_text(300, 4).upper()] * 200],
    )
    assert [row.text for row in collect_sorted(keep_quality(docs))] == clean_texts


def test_verdict_filter_splits_each_text_once_without_shuffle(spark, tiny, references):
    plan = get_physical_plan(
        evaluate_documents(
            spark.read.parquet(f"{tiny}/documents.parquet"), references
        ).where("kept")
    )
    assert "Exchange" not in plan and plan.count("array_remove(split(") == 1
