from hashlib import sha256

import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as some

from foldwise.llm import bpe
from foldwise.llm.jobs import VOCABULARY_FILE, token_report
from foldwise.runtime import create_local_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    collect_sorted,
    generate_text,
    make_documents_df,
    add_conflicting_columns,
)


def make_reference_encoder(vocabulary: bpe.Vocabulary):
    ranks = {token.encode("latin-1"): rank for token, rank in vocabulary.ranks.items()}
    encoding = tiktoken.Encoding(
        "own", pat_str=vocabulary.pattern, mergeable_ranks=ranks, special_tokens={}
    )
    return encoding.encode_ordinary


@pytest.fixture(scope="module")
def vocabulary():
    return bpe.Vocabulary.read(VOCABULARY_FILE)


@pytest.fixture(scope="module")
def encoder(vocabulary):
    return bpe.Encoder(vocabulary)


@pytest.fixture(scope="module")
def merged(vocabulary):
    return make_reference_encoder(vocabulary)


@settings(max_examples=400, deadline=None, database=None, derandomize=True)
@given(
    text=some.text(some.characters(max_codepoint=0x7FF))
    | some.text("ab e'\n-=0\x1c\x85 漢😀", max_size=200)
)
def test_backtracking_encoder_matches_reference(encoder, merged, text):
    assert encoder([text]).to_pylist() == [merged(text)]


def test_encoder_matches_reference_for_every_token(vocabulary, encoder, merged):
    texts = [
        token.encode("latin-1").decode(errors="ignore") for token in vocabulary.ranks
    ]
    assert encoder(texts).to_pylist() == list(map(merged, texts))


@settings(max_examples=60, deadline=None, database=None, derandomize=True)
@given(
    some.lists(some.text("ab", min_size=2, max_size=4), unique=True),
    some.lists(some.text("ab", max_size=30)),
)
def test_handles_arbitrary_rank_order_and_unreachable_tokens(tokens, texts):
    vocabulary = bpe.Vocabulary(
        {token: rank for rank, token in enumerate([*map(chr, range(256)), *tokens])}
    )
    assert bpe.Encoder(vocabulary)(texts + tokens).to_pylist() == list(
        map(make_reference_encoder(vocabulary), texts + tokens)
    )


def test_token_report_digests_match_reference(spark, small, documents, merged):
    expected = [
        (
            doc_id,
            len(ids),
            sha256(",".join(map(str, ids)).encode()).hexdigest(),
            sha256(text.encode()).hexdigest(),
        )
        for doc_id, text, ids in zip(
            documents.doc_id, documents.text, map(merged, documents.text), strict=True
        )
    ]
    assert collect_sorted(token_report(spark, str(small))) == expected


def test_edge_case_texts_round_trip(spark, vocabulary, merged):
    texts = [
        *EDGE_CASE_TEXTS,
        "<|endoftext|>",
        "word",
        "=" * 5_000,
        generate_text(30_000, 0) + " " + "ab" * 4_000,
    ]
    docs_df = add_conflicting_columns(
        make_documents_df(spark, texts), "token_ids", "decoded"
    )
    rows = collect_sorted(bpe.decode(bpe.encode(docs_df, vocabulary), vocabulary))
    assert [(row.token_ids, row.decoded) for row in rows] == [
        (merged(t or ""), (t or "").encode()) for t in texts
    ]
    assert_conflicting_columns_preserved(rows, "token_ids", "decoded")
    assert collect_sorted(bpe.round_trip(docs_df, vocabulary)) == rows
    assert (
        bpe.decode(
            bpe.encode(docs_df.filter("doc_id < 0"), vocabulary), vocabulary
        ).collect()
        == []
    )


def test_handles_invalid_token_ids_and_bytes(spark, vocabulary):
    ids_df = create_local_df(
        spark, "token_ids array<int>", zip([None, [], [0, None], [-5], [10**6], [0, 1]])
    ).coalesce(1)
    assert [row.decoded for row in bpe.decode(ids_df, vocabulary).collect()] == [
        None,
        b"",
        None,
        None,
        None,
        b'!"',
    ]
    # Deliberately corrupted text: the middle byte is invalid UTF-8.
    corrupt_df = spark.range(1, numPartitions=1).selectExpr("string(X'61FF62') AS text")
    assert (
        bpe.decode(bpe.encode(corrupt_df, vocabulary), vocabulary)
        .select("decoded")
        .first()[0]
        == "a�b".encode()
    )
    with pytest.raises(ValueError, match="256 bytes"):
        bpe.Vocabulary({"a": 0})
