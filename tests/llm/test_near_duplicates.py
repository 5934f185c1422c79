import random
from itertools import combinations

import numpy as np
import pandas as pd
import pytest

from foldwise.llm import near_duplicates
from foldwise.llm.components import connected_components
from foldwise.llm.frames import scratch_tables
from foldwise.llm.jobs import duplicate_classes
from foldwise.llm.near_duplicates import drop_near_duplicates, label_near_duplicates
from foldwise.llm.probminhash import Shingles, probability_jaccard, compute_signatures
from foldwise.runtime import create_local_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    collect_sorted,
    generate_text,
    shingles_of,
    similarity_of,
    make_documents_df,
    add_conflicting_columns,
)

REPETITIVE_TEXTS = [
    " ".join(random.Random(seed).choices("ab", k=length))
    for seed, length in enumerate((60, 90, 400))
]


def compute_cluster_labels(texts: list[str | None]) -> list[int]:
    shingle_counts, labels = list(map(shingles_of, texts)), list(range(len(texts)))
    for i, j in combinations(range(len(texts)), 2):
        if (
            labels[i] != labels[j]
            and similarity_of(shingle_counts[i], shingle_counts[j]) >= 0.8 - 1e-9
        ):
            min_label, max_label = sorted((labels[i], labels[j]))
            labels = [min_label if label == max_label else label for label in labels]
    return labels


def test_probability_jaccard_matches_reference():
    texts = [*REPETITIVE_TEXTS, "a b a b a", "a b", "a\n b", "", " "]
    for (first, x), (second, y) in combinations(
        zip(texts, Shingles.of(texts, 5).bags(), strict=True), 2
    ):
        assert probability_jaccard(x, y) == pytest.approx(
            similarity_of(shingles_of(first), shingles_of(second))
        )


def test_mixed_script_tokenization_matches_reference():
    texts = [
        "".join(random.Random(seed).choices("aA 漢かก𠀀。😀", k=3000))
        for seed in range(4)
    ] + ["漢", "a漢", "漢a"]
    for (first, x), (second, y) in combinations(
        zip(texts, Shingles.of(texts, 5).bags(), strict=True), 2
    ):
        assert sorted(x[1]) == sorted(shingles_of(first).values())
        assert probability_jaccard(x, y) == pytest.approx(
            similarity_of(shingles_of(first), shingles_of(second))
        )


def test_detects_duplicates_ignoring_case_and_in_scripts_without_spaces(spark):
    # Random characters that simulate Chinese and Thai text.
    han, other_han, thai, other_thai = (
        "".join(
            map(
                chr,
                random.Random(seed).choices(range(code_point, code_point + 40), k=2000),
            )
        )
        for seed, code_point in enumerate((0x4E00, 0x4E00, 0x0E01, 0x0E01))
    )
    latin = f"Straße {generate_text(6, 0)}"
    edited_texts = [f"{text[:1000]}?{text[1001:]}" for text in (han, thai)]
    texts = [han, thai, latin, *edited_texts, latin.upper(), other_han, other_thai]
    rows = collect_sorted(label_near_duplicates(make_documents_df(spark, texts)))
    assert [row.class_id for row in rows] == [0, 1, 2, 0, 1, 2, 6, 7]


def test_signatures_estimate_weighted_similarity():
    signatures = compute_signatures(Shingles.of(REPETITIVE_TEXTS, 5), 4096)
    for (first, x), (second, y) in combinations(
        zip(REPETITIVE_TEXTS, signatures, strict=True), 2
    ):
        assert (x == y).mean() == pytest.approx(
            similarity_of(shingles_of(first), shingles_of(second)), abs=0.025
        )


def test_signatures_are_independent_of_batching():
    texts = ["", "one", generate_text(12, 0), generate_text(3000, 1), *REPETITIVE_TEXTS]
    unbatched = [compute_signatures(Shingles.of([text], 5), 192)[0] for text in texts]
    np.testing.assert_array_equal(
        compute_signatures(Shingles.of(texts, 5), 192), unbatched
    )


def test_connected_components_of_chain_and_star_graphs(spark):
    chain = random.Random(0).sample(range(12), 12)
    edges = [
        *zip(chain, chain[1:], strict=False),
        *[(leaf, 500) for leaf in range(100, 200)],
    ]
    with scratch_tables(spark) as store:
        stored_edges = store(
            create_local_df(
                spark,
                "node long, parent long",
                [(max(edge), min(edge)) for edge in edges],
            )
        )
        roots = dict(connected_components(stored_edges, store).table.collect())
    assert roots == dict.fromkeys(range(1, 12), 0) | dict.fromkeys(
        [*range(101, 200), 500], 100
    )


def test_clusters_match_brute_force(spark, monkeypatch):
    prefix = generate_text(74, 1)
    chain_words = generate_text(160, 2).split()
    prefixed_texts = [
        f"{prefix} {generate_text(6 + seed % 12, 100 + seed)}" for seed in range(150)
    ]
    near_duplicate_texts = [f"{text} more" for text in prefixed_texts[11::12]]
    chained_texts = [
        " ".join(chain_words[start : start + 104]) for start in range(0, 60, 10)
    ]
    threshold_texts = [generate_text(length, 3) for length in (44, 54)] + [
        generate_text(length, 4) for length in (43, 54)
    ]
    long_texts = [
        f"{generate_text(9_000, 5)} {generate_text(length, seed)}"
        for length, seed in ((10, 6), (20, 7), (9_000, 8))
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *prefixed_texts,
        *near_duplicate_texts,
        *chained_texts,
        *threshold_texts,
        *long_texts,
        *[generate_text(30, 9)] * 90,
    ]
    random.Random(0).shuffle(texts)

    builder_cls = near_duplicates._ClusterBuilder
    regroup_calls = []
    original_regroup = builder_cls.by_rare_shingles
    monkeypatch.setattr(
        builder_cls,
        "by_rare_shingles",
        lambda *args: regroup_calls.append(True) or original_regroup(*args),
    )
    rows = collect_sorted(
        label_near_duplicates(
            add_conflicting_columns(make_documents_df(spark, texts), "class_id")
        )
    )
    assert [row.class_id for row in rows] == compute_cluster_labels(
        texts
    ) and regroup_calls
    assert_conflicting_columns_preserved(rows, "class_id")


def test_keeps_one_row_per_cluster_with_null_and_duplicate_ids(
    spark, without_broadcast
):
    first, second, third = (generate_text(80, seed) for seed in range(3))
    rows = [
        (7, first),
        (7, first),
        (7, f"{first} x"),
        (None, first),
        (9, f"{first} y"),
        (7, second),
        (None, third),
    ]
    docs = create_local_df(
        spark, "doc_id long, text string", [*rows, (None, third), (2, None), (3, "")]
    )
    deduplicated = [
        (doc_id, text and text.removesuffix(" x"))
        for doc_id, text in drop_near_duplicates(docs.coalesce(1)).collect()
    ]
    assert sorted(deduplicated, key=str) == sorted(
        [(7, first), (7, second), (None, third), (2, None)], key=str
    )


def test_duplicate_report_matches_brute_force(spark, tiny):
    documents = pd.read_parquet(tiny / "documents.parquet").sort_values("doc_id")
    expected = documents.doc_id.to_numpy()[
        compute_cluster_labels(documents.text.tolist())
    ]
    assert [
        row.class_id for row in collect_sorted(duplicate_classes(spark, str(tiny)))
    ] == expected.tolist()


def test_handles_empty_input(spark):
    assert label_near_duplicates(make_documents_df(spark, [])).collect() == []
