import random
import zlib
from itertools import product

import numpy as np
import pytest

from foldwise.llm.jobs import language_report
from foldwise.llm.language import (
    _CodePointTable,
    _word_scores,
    _WordFeatures,
    viterbi_labels,
    fit_language_model,
    identify_language,
)
from foldwise.runtime import create_local_df
from tests.helpers import to_pandas
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    collect_sorted,
    generate_text,
    make_documents_df,
    add_conflicting_columns,
)

# Synthetic sentences written for these tests.
ENGLISH = (
    "the weather was warm and they walked through the old town with their children"
)
GERMAN = "das wetter war schön und sie gingen mit ihren kindern durch die alte stadt"
RUSSIAN = "погода была тёплой и они гуляли по старому городу с детьми"


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (ENGLISH, "en"),
        (GERMAN, "de"),
        (RUSSIAN, "ru"),
        (RUSSIAN, "uk"),
        (None, "xx"),
        (ENGLISH, None),
    ]
    return fit_language_model(create_local_df(spark, "text string, lang string", rows))


def test_viterbi_matches_brute_force():
    lengths = np.array([5, 0, 1, 7, 3])
    scores = np.random.default_rng(0).normal(size=(lengths.sum(), 3))
    offsets = lengths.cumsum()[:-1]
    for doc_scores, labels in zip(
        np.split(scores, offsets),
        np.split(viterbi_labels(scores, lengths, 0.8), offsets),
        strict=True,
    ):
        path_scores = {
            path: sum(doc_scores[i, label] for i, label in enumerate(path))
            - 0.8 * np.count_nonzero(np.diff(path))
            for path in product(range(3), repeat=len(doc_scores))
        }
        assert path_scores[tuple(labels)] == pytest.approx(max(path_scores.values()))


def test_identifies_language_of_held_out_documents(spark, small, documents):
    report = to_pandas(language_report(spark, str(small)), "doc_id")
    assert report.held_out.tolist() == [
        zlib.crc32(str(doc_id).encode()) % 4 == 2 for doc_id in documents.doc_id
    ]
    assert (report.lang_pred == documents.lang)[report.held_out].mean() > 0.98
    assert report.score.between(0, 1).all()


@pytest.mark.parametrize("limit", [20, 50])
def test_duplicates_do_not_shrink_training_sample(spark, limit):
    rows = [(GERMAN, "de"), *[(generate_text(20, seed), "xx") for seed in range(40)]]
    baseline_model, model_with_duplicates = (
        fit_language_model(
            create_local_df(spark, "text string, lang string", train_rows),
            documents_per_language=limit,
        )
        for train_rows in (rows, rows + rows[-1:] * 2_000)
    )
    assert baseline_model.languages == model_with_duplicates.languages == ("de", "xx")
    np.testing.assert_array_equal(model_with_duplicates.weights, baseline_model.weights)


def test_splits_mixed_language_texts_into_spans(spark, model):
    texts = [
        f"{ENGLISH}. {GERMAN.upper()}. {ENGLISH}",
        f"{ENGLISH} und {ENGLISH}",
        f"{ENGLISH} и {ENGLISH}",
    ]
    mixed, loanword, other_script = collect_sorted(
        identify_language(make_documents_df(spark, texts), model)
    )
    span_texts = [(lang, mixed.text[start:end]) for lang, start, end in mixed.spans]
    assert span_texts == [("en", ENGLISH), ("de", GERMAN.upper()), ("en", ENGLISH)]
    assert (mixed.lang_pred, mixed.score) == ("en", pytest.approx(2 / 3, abs=0.03))
    assert [span.lang for span in loanword.spans] == ["en"]
    assert [span.lang for span in other_script.spans] == ["en", "ru", "en"]


def test_predictions_and_scores_match_brute_force(spark, model):
    rng = random.Random(0)
    vocabulary = f"{ENGLISH} {GERMAN} {RUSSIAN}".split()
    features = _WordFeatures(vocabulary, _CodePointTable.build())
    scores = dict(
        zip(vocabulary, _word_scores(features, model, 3)[features.entries], strict=True)
    )
    texts = [" ".join(rng.choices(vocabulary, k=5)) for _ in range(30)]
    for row in identify_language(
        make_documents_df(spark, texts), model, switch_penalty=3
    ).collect():
        words = row.text.split()
        path_scores = {
            path: sum(
                float(scores[word][label])
                for word, label in zip(words, path, strict=True)
            )
            - 3 * np.count_nonzero(np.diff(path))
            for path in product(range(4), repeat=5)
        }
        best_path = max(path_scores, key=path_scores.get)
        letter_counts = np.bincount(best_path, list(map(len, words)), 4)
        odds = np.exp(
            sum(
                scores[word]
                for word, label in zip(words, best_path, strict=True)
                if label == letter_counts.argmax()
            )
        )
        assert row.lang_pred == model.languages[letter_counts.argmax()]
        assert row.score == pytest.approx(
            odds[letter_counts.argmax()]
            / odds.sum()
            * letter_counts.max()
            / letter_counts.sum(),
            rel=1e-5,
        )


def test_handles_edge_case_texts(spark, model):
    long_text = f"{ENGLISH} " * 2_000 + f"{GERMAN} " * 3_000
    texts = [*EDGE_CASE_TEXTS, RUSSIAN, RUSSIAN, long_text]
    rows = collect_sorted(
        identify_language(
            add_conflicting_columns(make_documents_df(spark, texts), "score"), model
        )
    )
    assert model.languages == ("de", "en", "ru", "uk")
    assert [row.lang_pred == "und" for row in rows] == [
        not any(map(str.isalpha, text or "")) for text in texts
    ]
    assert {row.score for row in rows if row.lang_pred == "und"} == {0}
    assert [(row.lang_pred, row.score) for row in rows[-3:-1]] == [("ru", 0.5)] * 2
    assert (rows[-1].lang_pred, rows[-1].spans[-1].end) == ("de", len(long_text) - 1)
    assert_conflicting_columns_preserved(rows, "score")


def test_handles_empty_tables_and_null_text(spark, model):
    empty_df = create_local_df(spark, "text string, lang string", [])
    assert identify_language(empty_df, model).collect() == []
    assert (
        identify_language(make_documents_df(spark, [None]), model).first().lang_pred
        == "und"
    )
    assert identify_language(
        make_documents_df(spark, [ENGLISH]), fit_language_model(empty_df)
    ).first()[2:] == ("und", 0, [])
