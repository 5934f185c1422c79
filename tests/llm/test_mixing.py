from collections import Counter

import numpy as np
import pandas as pd
import pytest

from foldwise.llm.jobs import mix_report
from foldwise.llm.mixing import (
    mix_sources,
    permute_index,
    weights_by_name,
    round_robin_weights,
)
from foldwise.runtime import create_local_df
from tests.helpers import to_pandas
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    assert_native_plan,
    add_conflicting_columns,
    split_words,
)

SCHEMA = "doc_id long, text string, source string"
WEIGHTS = {"hot": 3.0, "": 1.0, None: 1.0, "short": 2.0}
SETTINGS = {"budget": 1.2, "block_words": 16, "shard_blocks": 50}


def compute_expected_targets(
    sizes: pd.Series, weights: np.ndarray, budget: float
) -> pd.Series:
    targets = budget * sizes.sum() * pd.Series(weights, sizes.index) / weights.sum()
    while (excess := (targets - 2 * sizes).clip(lower=0).sum()) > 1e-9:
        uncapped_weights = weights * (targets < 2 * sizes)
        targets = (
            np.minimum(targets, 2 * sizes)
            + excess * uncapped_weights / uncapped_weights.sum()
        )
    return targets


@pytest.fixture(scope="module")
def rows():
    """Generate rows in which each word encodes its document ID and position.

    The data is skewed: one source has most of the rows, and one document spans many blocks.
    """
    sources = (
        ["hot"] * 200 + [""] * 60 + [None] * 90 + ["short"] * 3 + ["unwanted"] * 10
    )
    sizes = [3_000, *np.random.default_rng(0).integers(1, 60, len(sources) - 1)]
    texts = [
        " " + " \n".join(f"{doc_id}/{position}" for position in range(size))
        for doc_id, size in enumerate(sizes)
    ]
    base_rows = list(zip(range(len(sources)), texts, sources, strict=True))
    return [
        *base_rows,
        (900, None, "hot"),
        (901, " ", "blank"),
        *[(None, "no key", "short")] * 3,
    ]


@pytest.fixture(scope="module")
def mix(spark, rows):
    return mix_sources(
        add_conflicting_columns(create_local_df(spark, SCHEMA, rows)),
        weights_by_name(WEIGHTS),
        **SETTINGS,
    )


def test_permute_index_is_bijective_for_every_size(spark):
    indices_df = spark.range(1, 70).selectExpr(
        "id", "explode(sequence(0, id - 1)) AS index"
    )
    permuted = to_pandas(
        indices_df.selectExpr("*", f"{permute_index('index', 'id', '7')} AS image"),
        "id",
        "index",
    )
    assert all(
        sorted(permutation) == list(range(size))
        for size, permutation in permuted.groupby("id").image
    )
    assert (permuted.image == permuted["index"]).mean() < 0.06


def test_each_source_meets_target_word_count(spark, small, documents):
    report = mix_report(spark, str(small))
    assert_native_plan(report)
    actual = to_pandas(report, "doc_id")
    assert actual["size"].tolist() == [
        len(split_words(text)) for text in documents.text
    ]
    sources = actual.groupby("source").agg(
        {"size": "sum", "source_size": "max", "target": "max", "taken": "sum"}
    )
    assert sources["size"].equals(sources.source_size)
    np.testing.assert_allclose(
        sources.target,
        compute_expected_targets(
            sources["size"], np.resize([5, 2, 1], len(sources)), 1.5
        ),
    )
    assert (sources.taken - sources.target).abs().max() <= 0.5 and (
        actual.taken <= 2 * actual["size"]
    ).all()


def test_shards_are_full_and_follow_source_weights(mix, rows):
    pieces = to_pandas(mix.pieces(), "shard", "slot", "offset")
    blocks = pieces.groupby(["shard", "slot"])
    assert (blocks.n_words.cumsum() - pieces.n_words).equals(pieces.offset)
    assert blocks.n_words.sum().max() == 16 and (
        blocks.n_words.sum() < 16
    ).sum() <= 2 * len(WEIGHTS)
    is_hot = (blocks.id.max() < 200).groupby("shard")
    assert set(is_hot.size()[:-1]) == {50}
    hot_share = is_hot.mean()[:-1]
    assert (
        0.4
        < hot_share.std() / (hot_share.mean() * (1 - hot_share.mean()) / 50) ** 0.5
        < 1.7
    )


def test_documents_contain_exactly_the_planned_words(mix, rows):
    mixed_docs = mix.documents().collect()
    planned_counts = Counter(
        f"{piece.id}/{position}"
        for piece in mix.pieces().where("id IS NOT NULL").collect()
        for position in range(piece.first_word, piece.first_word + piece.n_words)
    )
    assert Counter(
        word for row in mixed_docs for word in split_words(row.text)
    ) == planned_counts + Counter(no=6, key=6)
    assert max(planned_counts.values()) == 2 and {
        row.source for row in mixed_docs
    } == set(WEIGHTS)
    capped_source_rows = [row for row in rows if row[2] == "short"]
    assert Counter(row[:3] for row in mixed_docs if row.source == "short") == Counter(
        2 * capped_source_rows
    )
    assert_conflicting_columns_preserved(mixed_docs)


def test_documents_are_partitioned_by_shard_and_usage_matches_word_counts(mix):
    mixed_docs = (
        mix.documents()
        .selectExpr("doc_id", "text", "shard", "slot", "spark_partition_id() AS task")
        .toPandas()
    )
    shards = mixed_docs.groupby("shard")
    assert (
        shards.ngroups > 10
        and set(shards.task.nunique()) == {1}
        and shards.slot.is_monotonic_increasing.all()
    )
    assert (mixed_docs.shard.diff() != 0).sum() == shards.ngroups
    short_docs = mixed_docs[mixed_docs.doc_id > 0]
    assert (
        short_docs.doc_id.duplicated().sum()
        > 20
        > 4 * (short_docs.doc_id.diff() == 0).sum()
    )
    for row in mix.usage().where("id IS NOT NULL").collect():
        doc_rows = mixed_docs[mixed_docs.doc_id == row.id]
        assert row.taken == len(split_words(" ".join(doc_rows.text))) and set(
            doc_rows.shard
        ) <= set(row.shards)


def test_mix_is_independent_of_row_order_and_partitioning(
    spark, mix, rows, without_broadcast
):
    repartitioned_df = add_conflicting_columns(
        create_local_df(spark, SCHEMA, rows[::-1]).repartition(3)
    )
    actual = (
        mix_sources(repartitioned_df, weights_by_name(WEIGHTS), **SETTINGS)
        .usage()
        .collect()
    )
    assert Counter(map(str, actual)) == Counter(
        map(str, mix.usage().collect())
    ) and len(actual) == len(rows)
    assert [row.taken for row in actual if row.id in (900, 901)] == [0, 0]


def test_handles_empty_input(spark):
    mix = mix_sources(create_local_df(spark, SCHEMA, []), round_robin_weights([1]))
    assert mix.usage().collect() == mix.documents().collect() == []
