from collections import Counter
from itertools import pairwise

import numpy as np
import pytest

from foldwise.llm.additive import fit_additive
from foldwise.llm.jobs import quality_score_report
from foldwise.llm.quality_classifier import (
    CHARACTER_CLASSES,
    FEATURES,
    build_char_class_table,
    fit_quality_model,
    extract_features,
    score_quality,
)
from foldwise.runtime import create_local_df
from tests import brute_force
from tests.helpers import to_pandas
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    collect_sorted,
    generate_text,
    make_documents_df,
    add_conflicting_columns,
    split_words,
)


def test_pairwise_term_learns_feature_interaction():
    features = np.random.default_rng(0).normal(size=(6000, 5))
    labels = (features[:, 1] * features[:, 3] > 0).astype(float)
    main_effects_model, interaction_model = (
        fit_additive(features[:4000], labels[:4000], pairs=n_pairs)
        for n_pairs in (0, 1)
    )
    assert [term for term in interaction_model.tables if len(term) == 2] == [(1, 3)]
    assert (
        main_effects_model.probabilities(features[4000:]).round() == labels[4000:]
    ).mean() < 0.6
    assert (
        interaction_model.probabilities(features[4000:]).round() == labels[4000:]
    ).mean() > 0.96


def test_features_match_expected_values_regardless_of_batching():
    text, char_class_table = (
        "Go go go go go.\n\nNow 12#\nNow 12#",
        build_char_class_table(),
    )
    (unbatched,), (empty, batched, _) = extract_features(
        [text], char_class_table
    ), extract_features(["", text, "12# 12#"], char_class_table)
    expected = {
        "symbol_share": 2 / 32,
        "digit_share": 4 / 32,
        "blank_share": 9 / 32,
        "n_words": 9,
        "capitalised_word_share": 3 / 9,
        "distinct_word_share": 5 / 9,
        "stutter_share": 2 / 9,
        "distinct_line_share": 2 / 3,
        "stopped_line_share": 1 / 3,
    }
    assert {
        name: unbatched[FEATURES.index(name)] for name in expected
    } == pytest.approx(expected)
    assert batched.tolist() == unbatched.tolist() and not empty.any()


def test_predicts_held_out_labels_without_leakage(
    spark, small, documents, labelled, tmp_path
):
    actual = to_pandas(quality_score_report(spark, str(small)), "doc_id")
    holdout = actual[actual.held_out].merge(labelled)
    assert (
        brute_force.auc(holdout.quality, holdout.score) > 0.95
        and (holdout.predicted == holdout.quality).mean() > 0.95
    )
    assert (actual.predicted == (actual.score >= 0.3)).all() and len(actual) == len(
        documents
    )

    flipped_labels = labelled.quality.where(
        ~labelled.doc_id.isin(holdout.doc_id), 1 - labelled.quality
    )
    labelled[["doc_id"]].assign(quality=flipped_labels).to_parquet(
        tmp_path / "labels.parquet"
    )
    documents.sample(frac=1, random_state=0).to_parquet(tmp_path / "documents.parquet")
    assert to_pandas(quality_score_report(spark, str(tmp_path)), "doc_id").equals(
        actual
    )


def compute_reference_features(text: str) -> list[float]:
    predicates = {
        "blank": str.isspace,
        "digit": str.isdigit,
        "capital": str.isupper,
        "letter": str.isalpha,
    }
    predicates |= {
        "stop": ".?。".__contains__,
        "pause": ",;:'\"()-、，".__contains__,
        "exclamation": "!".__eq__,
    }
    class_counts = Counter(
        next(
            (name for name, predicate in predicates.items() if predicate(char)),
            "symbol",
        )
        for char in text
    )
    words = split_words(text)
    lines = list(filter(None, text.split("\n")))
    word_stats = (
        sum(map(len, words)),
        sum(len(word) <= 3 for word in words),
        sum(word[0].isupper() for word in words),
        len(set(words)),
        len(set(zip(words, words[1:], words[2:], strict=False))) + min(len(words), 2),
        sum(word == next_word for word, next_word in pairwise(words)),
    )
    line_stats = len(words), len(set(lines)), sum(line[-1] in ".?。" for line in lines)
    class_shares = [class_counts[name] / len(text) for name in CHARACTER_CLASSES]
    return [
        *class_shares,
        len(words),
        *(n / len(words) for n in word_stats),
        *(n / len(lines) for n in line_stats),
    ]


def test_scores_match_reference_features_and_table_lookups(spark, small, documents):
    docs, labels = (
        spark.read.parquet(f"{small}/{name}.parquet")
        for name in ("documents", "labels")
    )
    model = fit_quality_model(docs, labels)
    for row in score_quality(
        make_documents_df(spark, documents.text[:200]), model
    ).collect():
        bins = [
            sum(edges < value)
            for edges, value in zip(
                model.edges, compute_reference_features(row.text), strict=True
            )
        ]
        logit = model.intercept + sum(
            table.flat[
                (
                    bins[first]
                    if not second
                    else bins[first] // 4 * 16 + bins[second[0]] // 4
                )
            ]
            for (first, *second), table in model.tables.items()
        )
        assert row.score == pytest.approx(1 / (1 + np.exp(-logit)))


def test_handles_edge_case_texts_and_labels(spark):
    docs = add_conflicting_columns(
        make_documents_df(spark, [*EDGE_CASE_TEXTS, generate_text(200_000, 0)]), "score"
    )
    label_rows = [
        (0, 1),
        (0, 1),
        (1, 1),
        (2, 0),
        (2, 1),
        (3, None),
        (4, -1),
        (None, 0),
        (99, 0),
        (7, 1),
    ]
    model = fit_quality_model(
        docs.union(docs), create_local_df(spark, "doc_id long, quality int", label_rows)
    )
    assert model.intercept == pytest.approx(np.log(4))
    scored = collect_sorted(score_quality(docs, model))
    assert scored[0].score == scored[1].score and all(
        0.5 < row.score <= 1 for row in scored
    )
    assert_conflicting_columns_preserved(scored, "score")


def test_handles_empty_input(spark):
    docs = make_documents_df(spark, ["some text"])
    model = fit_quality_model(
        docs, create_local_df(spark, "doc_id long, quality int", [])
    )
    assert score_quality(docs, model).first().score == 0.5
    assert score_quality(docs.where("doc_id < 0"), model).collect() == []
