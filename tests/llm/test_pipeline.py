import re
from functools import partial

import pandas as pd
import pytest

import corpus_pipeline
from tests.llm.corpus import CONFLICTING_COLUMNS, EDGE_CASE_TEXTS, split_words

# Fake credential used only for testing.
PLANTED_SECRET = "password = hunter2hunter2"


@pytest.fixture(scope="module")
def raw(labelled) -> pd.DataFrame:
    """Return labelled documents plus edge-case texts, nulls, a duplicate row, a near-duplicate and a very long text."""
    clean_docs = labelled.query(
        "quality == 1 and lang == 'en' and n_chars > 2000"
    ).drop_duplicates("text")
    long_text = " ".join(
        pd.Series(split_words(" ".join(clean_docs.text))).sample(frac=1, random_state=0)
    )
    texts = [
        *EDGE_CASE_TEXTS,
        f"{clean_docs.text.iloc[0]} the end",
        f"{long_text} {PLANTED_SECRET}",
    ]
    extra_docs = pd.DataFrame({"doc_id": range(5000, 5000 + len(texts)), "text": texts})
    docs = pd.concat(
        [labelled, clean_docs.head(1), extra_docs], ignore_index=True
    ).astype({"n_chars": "Int64"})
    return docs.assign(
        **dict.fromkeys(
            [*CONFLICTING_COLUMNS, "kept", "spans", "class_id", "token_ids"], "mine"
        )
    )


@pytest.fixture(scope="module")
def stages(spark, raw, tmp_path_factory) -> dict[str, pd.DataFrame]:
    work_dir = tmp_path_factory.mktemp("pipeline")
    raw.to_parquet(work_dir / "documents.parquet")
    corpus_pipeline.run_resumably(spark, str(work_dir), str(work_dir))
    return {
        name: pd.read_parquet(work_dir / "stages" / name)
        for name, _ in corpus_pipeline.STAGES
    }


def test_all_stages_except_last_preserve_input_columns(raw, stages):
    for df in list(stages.values())[:-1]:
        assert list(df) == list(raw) and set(
            df[[*CONFLICTING_COLUMNS, "kept", "spans", "class_id"]].stack()
        ) == {"mine"}


def test_quality_stage_drops_junk_and_keeps_clean_documents(raw, stages):
    is_retained = raw.doc_id.isin(stages["quality_rules"].doc_id)
    assert (
        is_retained[raw.quality == 1].mean() > 0.95
        and is_retained[raw.quality == 0].mean() < 0.1
    )
    assert is_retained.tolist()[-len(EDGE_CASE_TEXTS) - 2 :] == [False] * len(
        EDGE_CASE_TEXTS
    ) + [True, True]


def test_deduplication_keeps_one_document_per_cluster(raw, stages):
    before = stages["quality_rules"]
    after = stages["near_duplicates"]
    assert (
        after.text.is_unique
        and after.doc_id.is_unique
        and len(after) > 0.85 * len(before)
    )
    assert raw.doc_id.tail(2).isin(after.doc_id).tolist() == [False, True]


def test_redacts_secrets_and_leaves_other_texts_unchanged(stages):
    before, after = (
        stages[name].set_index("doc_id").sort_index()
        for name in ("near_duplicates", "secret_scan")
    )
    secret_pattern = re.compile(f"{PLANTED_SECRET}|token = |[0-9a-f]{{24}}")
    assert (before.text != after.text).equals(before.text.str.contains(secret_pattern))
    assert not after.text.str.contains(secret_pattern).any() and after.text.iloc[
        -1
    ].endswith("[REDACTED]")
    assert (after.n_chars == after.text.str.len()).all()


def test_source_mix_meets_budget_and_is_tokenized(stages):
    before, mixed, tokenized = (
        stages[name] for name in ("secret_scan", "source_mix", "byte_pair_encoding")
    )
    n_words = [len(split_words(" ".join(df.text))) for df in (before, mixed)]
    assert n_words[1] == pytest.approx(1.5 * n_words[0], abs=11)
    assert (mixed.doc_id.diff() == 0).sum() < 0.05 * mixed.doc_id.duplicated().sum()
    assert (
        sorted(tokenized.doc_id) == sorted(mixed.doc_id) and tokenized.round_trips.all()
    )
    assert (tokenized.n_tokens == tokenized.token_ids.map(len)).all()


@pytest.fixture
def calls(tmp_path, monkeypatch) -> list[str]:
    """Write one document to `tmp_path` and record calls to three stub stages that append their names to its text."""
    stage_calls = []

    def stub_stage(name, spark, docs, sf_dir):
        stage_calls.append(name)
        return docs.selectExpr(f"text || '{name}' AS text")

    pd.DataFrame({"text": ["-"]}).to_parquet(tmp_path / "documents.parquet")
    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [(name, partial(stub_stage, name)) for name in "abc"]
    )
    return stage_calls


def test_run_cleans_up_intermediate_outputs(spark, calls, tmp_path, monkeypatch):
    monkeypatch.setattr(corpus_pipeline, "fresh_folder", lambda session: tmp_path)
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == [("-abc",)]
    assert sorted(path.name for path in tmp_path.iterdir()) == [
        "c",
        "documents.parquet",
    ]


def test_resume_skips_completed_stages_unless_input_changes(
    spark, calls, tmp_path, monkeypatch
):
    resume = partial(
        corpus_pipeline.run_resumably, spark, str(tmp_path), str(tmp_path / "work")
    )
    failing_stage = (
        "b",
        lambda spark, docs, sf_dir: docs.selectExpr(
            "string(raise_error('lost')) AS text"
        ),
    )
    with monkeypatch.context() as patch, pytest.raises(Exception, match="lost"):
        patch.setattr(
            corpus_pipeline, "STAGES", [corpus_pipeline.STAGES[0], failing_stage]
        )
        resume()
    assert resume().collect() == resume().collect() == [("-abc",)] and calls == list(
        "abc"
    )

    pd.DataFrame({"text": ["new "]}).to_parquet(tmp_path / "documents.parquet")
    assert resume().collect() == [("new abc",)] and calls == list("abcabc")


def test_handles_empty_input(spark, tmp_path):
    spark.createDataFrame(
        [], "doc_id long, text string, lang string, source string"
    ).write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
