"""Group exact and near duplicates into classes using ProbMinHash banding and exact verification.

1. Identical texts are deduplicated into one node before any pairs are generated.
2. Nodes whose signatures match in a band share a bucket. A bucket is never expanded into all its pairs: its members
   are compared with a few pivots, the pivots are removed, and the bucket is resolved once the remaining members are
   all in one class. A single pass resolves most buckets, regardless of size.
3. Unresolved buckets contain texts that share a passage, or duplicates that have diverged too far. Their members are
   rebucketed by their rarest shingles, which two texts above the threshold are guaranteed to share, and those with
   too little possible overlap are pruned (prefix and positional filtering, Xiao et al., 2008). Passes then continue
   with an increasing number of pivots until every bucket is resolved.

The resulting classes are the same as if every pair in every bucket were verified; nothing is capped.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from functools import partial
from itertools import chain, count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, first, inline

from foldwise.functions.arrow import to_list_array
from foldwise.functions.sql import number
from foldwise.llm import texts
from foldwise.llm.components import connected_components
from foldwise.llm.frames import (
    Materializer,
    text_digest,
    restore_columns,
    hash_passthrough_columns,
    named,
    scratch_tables,
    set_aside,
    normalize_text,
)
from foldwise.llm.probminhash import Shingles, band_keys, probability_jaccard
from foldwise.operators.joins import Lookup
from foldwise.operators.ordering import top_n_per_group
from foldwise.runtime import parallelism

# If at most this many members are outside a bucket's largest class, all become pivots and it resolves in one pass.
OUTSIDER_THRESHOLD = 3
PIVOT_GROWTH = 16
TILE_SHINGLES = 1_000_000
MIN_TILE_PAIRS = 200
# A similarity exactly at the threshold must pass despite floating-point rounding.
ROUNDING_TOLERANCE = 1e-9
SKETCH_SCHEMA = "struct<size: long, peak: double, buckets: array<long>>"


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity settings. Texts match if the probability Jaccard of their count-weighted shingles reaches `threshold`.

    Words are split on ASCII whitespace and compared case-insensitively. In scripts without spaces, such as Chinese,
    Japanese and Thai, each character is a word. Banding misses a pair of similarity s with probability
    (1 - s ** rows) ** bands: by default 6 in 100,000 at 0.8, and 3 in 10 million at 0.85.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 32
    rows: int = 6
    seed: int = 0


def _compute_sketches(similarity: SimilarityConfig, chunk: list[str]) -> pa.Array:
    shingles = Shingles.of(chunk, similarity.shingle_words)
    keys = band_keys(shingles, similarity.bands, similarity.rows, similarity.seed)
    stats = [
        np.diff(shingles.offsets),
        np.maximum.reduceat(shingles.shares(), shingles.offsets[:-1]),
    ]
    return pa.StructArray.from_arrays(
        [*stats, to_list_array(keys, pa.int64())], ["size", "peak", "buckets"]
    )


def _weighted_shingles(similarity: SimilarityConfig, chunk: list[str]) -> pa.Array:
    shingles = Shingles.of(chunk, similarity.shingle_words)
    entries = pa.StructArray.from_arrays(
        [shingles.hashes.view(np.int64), shingles.shares()], ["bucket", "share"]
    )
    return pa.ListArray.from_arrays(shingles.offsets.astype(np.int32), entries)


def _verify_tile(
    similarity: SimilarityConfig, pairs: pa.Table, contents: pa.Table
) -> pa.Table:
    """Return (node, parent) edges between the classes of a tile's similar pairs, skipping already connected pairs."""
    nodes = contents["node"].to_numpy()
    all_texts = contents["text"].combine_chunks()
    bags = {}
    for chunk in texts.chunk_indices(all_texts):
        shingles = Shingles.of(
            all_texts.take(chunk).to_pylist(), similarity.shingle_words
        )
        bags.update(zip(nodes[chunk].tolist(), shingles.bags(), strict=True))
    parents: dict[int, int] = {}

    def find_root(member: int) -> int:
        while (parent := parents.get(member)) is not None:
            parents[member] = member = parents.get(parent, parent)
        return member

    columns = (
        pairs[name].to_pylist() for name in ("node", "pivot", "label", "pivot_label")
    )
    for node, pivot, *labels in zip(*columns, strict=True):
        low_root, high_root = sorted(map(find_root, labels))
        if (
            low_root != high_root
            and probability_jaccard(bags[node], bags[pivot])
            >= similarity.threshold - ROUNDING_TOLERANCE
        ):
            parents[high_root] = low_root
    children = list(parents)
    return pa.table(
        {
            "node": pa.array(children, pa.int64()),
            "parent": pa.array(map(find_root, children), pa.int64()),
        }
    )


class _ClusterBuilder:
    """Incrementally build duplicate classes from materialized `contents` (node, size, draw, text).

    A bucket member is a row (bucket, node, size, draw, n_rest, rest, peak). `draw` is a fixed random number below 1.
    The node can share at most `n_rest` shingles with another member. `rest` is their combined fraction of the node's
    weight, and `peak` is an upper bound on the fraction of any one of them.
    """

    def __init__(
        self, contents: DataFrame, similarity: SimilarityConfig, store: Materializer
    ):
        self._contents = contents
        self._similarity = similarity
        self._store = store
        self._least = number(similarity.threshold - ROUNDING_TOLERANCE)
        self.roots = contents.selectExpr("node", "node AS root").limit(0)

    def _may_link(self, left_overlap: str, right_overlap: str) -> str:
        """Return SQL testing whether two texts can reach the threshold, given their maximum shared weight fractions."""
        return f"1 / (1 / {left_overlap} + 1 / {right_overlap} - 1) >= {self._least}"

    def _unsettled(self, members: DataFrame, n_pivots: int) -> DataFrame:
        """Return the members of buckets with multiple classes, with their class as `label` and an `is_pivot` flag.

        Pivots are the member with the largest possible overlap and about `n_pivots` members outside the largest class.
        """
        labelled = members.join(self.roots, "node", "left").withColumn(
            "label", coalesce("root", "node")
        )
        labelled = labelled.withColumn(
            "priority", expr(f"rest + {number(ROUNDING_TOLERANCE)} * draw")
        )
        max_exprs = [F.max(name).alias(name) for name in ("draw", "priority", "peak")]
        class_stats = labelled.groupBy("bucket", "label").agg(
            F.count("*").alias("n"), *max_exprs
        )
        bucket_stats = class_stats.groupBy("bucket").agg(
            expr("max_by(label, n + draw) AS largest"),
            expr("sum(n) - max(n) AS outsiders"),
            expr("max(priority) AS top_priority"),
            expr("max(peak) AS top_peak"),
        )
        unresolved = Lookup.of(
            bucket_stats.filter("outsiders > 0"), ["bucket"], 32
        ).attach(labelled, ["node"], counted_in=members)
        is_sampled = (
            f"outsiders <= {OUTSIDER_THRESHOLD} OR (1 - draw) * outsiders <= {n_pivots}"
        )
        is_pivot = f"priority = top_priority OR label != largest AND ({is_sampled}) AS is_pivot"
        candidates = unresolved.filter(
            self._may_link("rest", "least(top_priority, n_rest * top_peak)")
        )
        return self._store(candidates.selectExpr(*members.columns, "label", is_pivot))

    def _pairs(self, members: DataFrame) -> DataFrame:
        pivot_exprs = [
            f"{name} AS pivot_{name}"
            for name in ("label", "size", "n_rest", "rest", "peak")
        ]
        pivots = members.filter("is_pivot").selectExpr(
            "bucket", "node AS pivot", *pivot_exprs
        )
        joined = Lookup.of(pivots, ["bucket"], 48).attach(members, ["node"])
        cross_class_pairs = joined.filter(
            "label != pivot_label AND NOT (is_pivot AND node < pivot)"
        )
        overlap_bounds = (
            "least(rest, pivot_n_rest * peak)",
            "least(pivot_rest, n_rest * pivot_peak)",
        )
        candidates = cross_class_pairs.filter(self._may_link(*overlap_bounds))
        pairs = candidates.selectExpr(
            "node", "pivot", "label", "pivot_label", "size + pivot_size AS shingles"
        )
        return self._store(pairs.distinct())

    def _verify(self, pairs: DataFrame) -> DataFrame:
        """Verify pairs in tiles hash-partitioned by `node`. Each text is shuffled once to each tile that needs it."""
        n_pairs, n_shingles = pairs.selectExpr(
            "count(*)", "coalesce(sum(shingles), 0)"
        ).first()
        n_tiles = (
            max(
                n_shingles // TILE_SHINGLES,
                min(parallelism(pairs.sparkSession), n_pairs // MIN_TILE_PAIRS),
            )
            + 1
        )
        tiled = pairs.withColumn("tile", expr(f"pmod(xxhash64(node), {n_tiles})")).drop(
            "shingles"
        )
        tile_nodes = tiled.selectExpr(
            "tile AS needed_in", "explode(array(node, pivot)) AS node"
        ).distinct()
        contents = Lookup.of(tile_nodes, ["node"], 8).attach(
            self._contents.select("node", "text"), ["node"]
        )
        similarity = self._similarity
        cogrouped = tiled.groupBy("tile").cogroup(contents.groupBy("needed_in"))
        edges = cogrouped.applyInArrow(
            lambda tile_pairs, tile_contents: _verify_tile(
                similarity, tile_pairs, tile_contents
            ),
            "node long, parent long",
        )
        return self._store(edges)

    def _merge(self, edges: DataFrame) -> None:
        components = connected_components(edges, self._store)
        remapped = components.renamed({"node": "label"}).attach(
            self.roots.toDF("node", "label"), ["node"], "left"
        )
        self.roots = self._store(
            remapped.selectExpr("node", "coalesce(root, label) AS root").unionByName(
                components.table
            )
        )

    def settle(self, members: DataFrame, schedule: Iterable[int]) -> DataFrame | None:
        """Run one pass per pivot count in `schedule`. Return the members of unresolved buckets, or None."""
        for n_pivots in chain(schedule, [None]):
            unresolved = self._unsettled(members, n_pivots or 0)
            if unresolved.isEmpty():
                break
            if n_pivots is None:
                return unresolved
            edges = self._verify(self._pairs(unresolved))
            if not edges.isEmpty():
                self._merge(edges)
            members = unresolved.filter("NOT is_pivot").select(*members.columns)
        return None

    def by_rare_shingles(self, members: DataFrame) -> DataFrame:
        """Rebucket the nodes of `members` by each shingle that could be the rarest one shared with a near duplicate.

        The combined weight of that shingle and all more frequent ones, `rest`, must reach the threshold.
        """
        member_contents = Lookup.of(
            members.select("node").distinct(), ["node"], 0
        ).attach(self._contents, ["node"])
        similarity = self._similarity
        shingles_schema = "array<struct<bucket: long, share: double>>"
        shingles_col = texts.map_texts(
            col("text"),
            lambda: partial(_weighted_shingles, similarity),
            shingles_schema,
        )
        shingles = member_contents.select("node", "size", "draw", inline(shingles_col))
        shared_shingles = Lookup.of(
            shingles.groupBy("bucket").count().filter("count > 1"), ["bucket"], 8
        )
        window_sql = "OVER (PARTITION BY node ORDER BY count DESC, bucket ROWS UNBOUNDED PRECEDING)"
        cumulative_exprs = [
            f"count(*) {window_sql} AS n_rest",
            f"sum(share) {window_sql} AS rest",
            f"max(share) {window_sql} AS peak",
        ]
        ranked = shared_shingles.attach(shingles, ["node"]).selectExpr(
            "bucket", "node", "size", "draw", *cumulative_exprs
        )
        return self._store(ranked.filter(f"rest >= {self._least}"))


def _find_duplicate_classes(work: DataFrame, similarity: SimilarityConfig) -> Lookup:
    """Map each exact or near duplicate's `digest` to its `class_id` and a `leads` flag marking the representative."""
    sketch = texts.map_texts(
        work.text, lambda: partial(_compute_sketches, similarity), SKETCH_SCHEMA
    )
    distinct_texts = work.select("digest", "id", sketch.alias("sketch")).groupBy(
        "digest"
    )
    distinct_texts = distinct_texts.agg(
        F.min("id").alias("id"),
        F.count("*").alias("copies"),
        first("sketch").alias("sketch"),
    )
    random_draw_sql = f"pmod(xxhash64(digest), {1 << 20}) / {1 << 20} AS draw"
    with scratch_tables(work.sparkSession) as store:
        numbered = distinct_texts.selectExpr(
            "monotonically_increasing_id() AS node", "*", random_draw_sql, "sketch.*"
        )
        nodes = store(numbered.drop("sketch"))
        initial_bounds = ("size AS n_rest", "1d AS rest", "peak")
        banded = nodes.selectExpr(
            "explode(buckets) AS bucket", "node", "size", "draw", *initial_bounds
        )
        shared_buckets = Lookup.of(
            banded.groupBy("bucket").count().filter("count > 1").select("bucket"),
            ["bucket"],
            0,
        )
        members = store(shared_buckets.attach(banded, ["node"]))

        candidates = nodes.select("digest", "node", "size", "draw").join(
            members.select("node").distinct(), "node"
        )
        candidate_texts = Lookup.of(candidates, ["digest"], 24).attach(
            work.select("digest", "id", "text"), ["id"]
        )
        builder = _ClusterBuilder(
            store(candidate_texts.select("node", "size", "draw", "text").distinct()),
            similarity,
            store,
        )
        if (unresolved := builder.settle(members, [0])) is not None:
            builder.settle(
                builder.by_rare_shingles(unresolved),
                (PIVOT_GROWTH**power - 1 for power in count()),
            )

        roots = builder.roots.unionByName(
            builder.roots.selectExpr("root AS node", "root").distinct()
        )
        duplicates = nodes.join(roots, "node", "left").filter(
            "root IS NOT NULL OR copies > 1"
        )
        duplicates = duplicates.selectExpr(
            "digest",
            "coalesce(root, node) AS root",
            "(id IS NULL, id, digest) AS seniority",
        )
        representatives = Lookup.of(
            duplicates.groupBy("root").agg(F.min("seniority").alias("leader")),
            ["root"],
            64,
        )
        output_exprs = (
            "digest",
            "leader.id AS class_id",
            "digest = leader.digest AS leads",
        )
        return Lookup.of(
            representatives.attach(duplicates, ["digest"]).selectExpr(*output_exprs),
            ["digest"],
            16,
        )


def _with_duplicate_classes(
    docs: DataFrame, key: str, text: str, similarity: SimilarityConfig
) -> DataFrame:
    work = set_aside(
        docs, id=named(key), text=normalize_text(text), digest=text_digest(text)
    )
    return _find_duplicate_classes(work, similarity).attach(
        work.drop("text"), ["id"], "left"
    )


def label_near_duplicates(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    *,
    similarity: SimilarityConfig = SimilarityConfig(),
) -> DataFrame:
    """Add `class_id`, the smallest key in each row's duplicate class, replacing any existing column with that name.

    A class is a connected component of matching texts, and an unmatched document is its own class. Null is treated as
    empty text, and all texts without words form one class. Rows are grouped by text alone, so keys may be duplicated or
    null; `class_id` is null only if every key in the class is null. Empty input gives empty output, and very long texts
    are hashed and compared without truncation.
    """
    labelled = _with_duplicate_classes(docs, key, text, similarity)
    return restore_columns(
        labelled.withColumn("class_id", coalesce("class_id", "id")), "class_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    *,
    similarity: SimilarityConfig = SimilarityConfig(),
) -> DataFrame:
    """Keep only the row with the smallest key in each `label_near_duplicates` class, breaking ties by content."""
    labelled = _with_duplicate_classes(docs, key, text, similarity)
    representatives = labelled.filter("leads AND id <=> class_id").withColumn(
        "content", hash_passthrough_columns(labelled)
    )
    deduplicated = top_n_per_group(representatives, ["digest"], ["content"], 1, "rank")
    return restore_columns(labelled.filter("leads IS NULL")).union(
        restore_columns(deduplicated)
    )
