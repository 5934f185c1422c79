"""Mix sources to target weights at block level, using only Spark SQL.

Each source's documents are randomly ordered and their words packed into fixed-length blocks. A source is sampled for
every slot of every output shard; the draws are multinomial, conditioned on each source's total so that the totals are
exact. The n-th draw of a source maps to one of its blocks through a per-epoch pseudorandom permutation, and blocks are
joined to slots on that index. Only numeric metadata is shuffled until the texts are requested, and large sources are
distributed across tasks by block.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    greatest,
    lit,
    md5,
    struct,
    to_json,
    xxhash64,
)

from foldwise.functions.sql import number
from foldwise.llm.expressions import (
    WHITESPACE_CHARS,
    WORD_PATTERN,
    let,
    numbers,
    split_words,
    strings,
)
from foldwise.llm.frames import (
    passthrough_columns,
    restore_columns,
    named,
    set_aside,
    normalize_text,
)
from foldwise.operators.batches import get_max_tasks
from foldwise.operators.joins import Lookup
from foldwise.operators.ordering import (
    top_n_per_group,
    with_running_sums,
    with_position,
)
from foldwise.runtime import materialize

SWAP_ROUNDS = 48
NUMBERS_PER_ROW = 4_096


def weights_by_name(weights: Mapping[str | None, float]) -> Column:
    """Look up each source's weight by name, using None for the null source. Unlisted sources are excluded."""
    named_weights = {
        source: weight for source, weight in weights.items() if source is not None
    }
    lookup_sql = f"try_element_at(map_from_arrays({strings(named_weights)}, {numbers(named_weights.values())}), source)"
    return expr(f"IF(source IS NULL, {number(weights.get(None))}, {lookup_sql})")


def round_robin_weights(weights: Sequence[float]) -> Column:
    """Assign `weights` round-robin to the sources, sorted by code point with null last."""
    return expr(f"{numbers(weights)}[int(source_no % {len(weights)})]")


def permute_index(index: str, size: str, key: str) -> str:
    """Return SQL that maps `index` through the permutation of 0 .. size - 1 selected by `key`.

    Uses the swap-or-not shuffle (Hoang, Morris and Rogaway, 2012), which is exact for every size.
    """
    swap_sql = let(
        f"IF(xxhash64({key}, turn, greatest(at, partner)) < 0, partner, at)",
        partner=f"pmod(pmod(xxhash64({key}, turn), {size}) - at, {size})",
    )
    return f"aggregate(sequence(1, {SWAP_ROUNDS}), bigint({index}), (at, turn) -> {swap_sql})"


def _replicate_rows(df: DataFrame, count_col: str, index_col: str) -> DataFrame:
    """Repeat each row `count_col` times, numbered from 0 in `index_col`. Large counts are split across tasks."""
    chunk_starts_sql = (
        f"explode(sequence(0L, {count_col} - 1, {NUMBERS_PER_ROW}L)) AS first_number"
    )
    chunks = df.filter(f"{count_col} > 0").selectExpr("*", chunk_starts_sql)
    chunk_end_sql = f"least(first_number + {NUMBERS_PER_ROW}, {count_col}) - 1"
    repartitioned = chunks.repartition(*chunks.columns)
    return repartitioned.selectExpr(
        "*", f"explode(sequence(first_number, {chunk_end_sql})) AS {index_col}"
    ).drop("first_number")


def _with_targets(sources: DataFrame, budget: float, max_epochs: int) -> DataFrame:
    """Allocate the word budget by weight, redistributing any excess until no source exceeds its `max_epochs` cap."""
    cap_sql = f"double({max_epochs} * source_size)"
    words_per_weight = 0.0
    while True:
        is_capped = f"{cap_sql} <= {number(words_per_weight)} * weight"
        total_words, capped_words, uncapped_weight = sources.selectExpr(
            "sum(source_size)",
            f"sum(IF({is_capped}, {cap_sql}, 0))",
            f"sum(IF({is_capped}, 0, weight))",
        ).first()
        if (
            not uncapped_weight
            or (
                next_words_per_weight := (budget * total_words - capped_words)
                / uncapped_weight
            )
            <= words_per_weight
        ):
            return sources.selectExpr(
                "*", f"least({cap_sql}, {number(words_per_weight)} * weight) AS target"
            )
        words_per_weight = next_words_per_weight


def _assign_slots(
    sources: Lookup, block_words: int, shard_blocks: int, seed: int
) -> DataFrame:
    """Assign each slot a source, epoch and block, and the number of words to take from that block."""
    quota_sql = f"wanted DIV source_size * n_blocks + (wanted % source_size + {block_words - 1}) DIV {block_words} AS quota"
    quotas = sources.table.filter("wanted > 0").selectExpr("source_key", quota_sql)
    expanded_quotas = _replicate_rows(
        with_running_sums(quotas, [], ["source_key"], ["quota"]), "quota", "ticket"
    )
    shard_sql = f"{permute_index('quota_running - quota + ticket', 'quota_total', str(seed))} DIV {shard_blocks} AS shard"
    draw_counts = materialize(
        expanded_quotas.groupBy("source_key", expr(shard_sql)).agg(
            count("*").alias("drawn")
        )
    )

    draws = with_running_sums(
        draw_counts, ["source_key"], ["shard"], ["drawn"]
    ).selectExpr(
        "source_key",
        "shard",
        "explode(sequence(drawn_running - drawn, drawn_running - 1)) AS draw",
    )
    indexed = sources.attach(draws, ["draw"]).selectExpr(
        "*",
        "draw DIV n_blocks AS epoch",
        "draw % n_blocks AS index",
        f"source_size DIV {block_words} AS n_full",
    )
    # A source's partial block stays last in every epoch, so a draw's word offset can be derived from its index.
    return indexed.selectExpr(
        "shard",
        f"row_number() OVER (PARTITION BY shard ORDER BY xxhash64(source_key, draw, {seed}), source_key) - 1 AS slot",
        "source_key",
        "int(epoch) AS epoch",
        f"IF(index < n_full, {permute_index('index', 'n_full', f'{seed}, source_key, epoch')}, index) AS block",
        f"least({block_words}, least(source_size, wanted - epoch * source_size) - index * {block_words}) AS length",
    )


@dataclass(frozen=True)
class MixPlan:
    """A plan for mixing sources. `slots` has one row per output block; the methods derive views from it."""

    rows: DataFrame
    text: str
    placed: DataFrame
    sources: Lookup
    slots: DataFrame
    block_words: int

    def pieces(self) -> DataFrame:
        """Return the word ranges that fill each slot, with one row per document in each block of each shard.

        `n_words` words of the document, starting at `first_word`, are placed at `offset` in the block. Blocks are
        full, except for a source's last block in each epoch and its final draw.
        """
        block_words = self.block_words
        blocks_sql = f"explode(sequence(start DIV {block_words}, (start + size - 1) DIV {block_words})) AS block"
        joined = (
            self.placed.filter("size > 0")
            .selectExpr("*", blocks_sql)
            .join(self.slots, ["source_key", "block"])
        )
        start_sql = f"greatest(start, block * {block_words})"
        end_sql = f"least(start + size, block * {block_words} + length)"
        range_exprs = [
            f"{start_sql} - block * {block_words} AS offset",
            f"{start_sql} - start AS first_word",
            f"{end_sql} - {start_sql} AS n_words",
        ]
        return joined.selectExpr(
            "shard", "slot", "id", "row_key", "copy", "size", "epoch", *range_exprs
        ).filter("n_words > 0")

    def usage(self) -> DataFrame:
        """Return (id, source, size, source_size, target, taken, shards) for every input row.

        Sizes are in words, including repeats. `shards` lists the output shards that contain any of the row's words.
        """
        aggregates = F.sum("n_words").alias("taken"), expr(
            "sort_array(collect_set(shard)) AS shards"
        )
        doc_usage = self.pieces().groupBy("row_key", "copy").agg(*aggregates)
        joined = self.sources.attach(self.placed, ["start", "row_key"]).join(
            doc_usage, ["row_key", "copy"], "left"
        )
        fill_null_exprs = (
            "coalesce(taken, 0L) AS taken",
            "coalesce(shards, array()) AS shards",
        )
        return joined.selectExpr(
            "id", "source", "size", "source_size", "target", *fill_null_exprs
        )

    def _excerpts(self) -> DataFrame:
        """Merge each sampled document's pieces into contiguous `excerpts`, each with its start position in the mix."""
        part_sql = "struct(epoch, first_word, first_word + n_words AS end_word, shard, slot, offset)"
        sorted_parts = expr(f"sort_array(collect_list({part_sql})) AS parts")
        parts = self.pieces().groupBy("row_key", "copy", "size").agg(sorted_parts)

        def filter_boundary_parts(
            boundary: str, neighbour: str, neighbour_boundary: str
        ) -> str:
            is_contiguous = f"part.epoch <=> {neighbour}.epoch AND part.{boundary} <=> {neighbour}.{neighbour_boundary}"
            return f"filter(parts, (part, place) -> NOT ({is_contiguous}))"

        starts_sql = filter_boundary_parts(
            "first_word", "get(parts, place - 1)", "end_word"
        )
        ends_sql = filter_boundary_parts(
            "end_word", "get(parts, place + 1)", "first_word"
        )
        excerpt_sql = "(head, tail) -> struct(head.shard, head.slot, head.offset, head.first_word, tail.end_word)"
        return parts.selectExpr(
            "row_key",
            "size",
            f"zip_with({starts_sql}, {ends_sql}, {excerpt_sql}) AS excerpts",
        )

    def documents(self, with_places: bool = True) -> DataFrame:
        """Return the mix in the input schema, with a row each time a document or contiguous excerpt is sampled.

        Whole documents keep their exact text, and excerpts keep the whitespace after each word. A row belongs to the
        `shard` and `slot` where it starts. Each shard is contained in a single partition, sorted by slot.
        `with_places` adds those two columns, replacing any existing columns with the same names.
        """
        rows, excerpts = self.rows, self._excerpts()
        # Each copy of a duplicate row has its own excerpts, so deduplicate the rows to avoid join fan-out.
        if self.placed.filter("copy > 0").isEmpty():
            lookup = Lookup.of(excerpts, ["row_key"], "56 * size(excerpts)")
            joined = lookup.attach(rows, ["row_key"], counted_in=self.placed)
        else:
            joined = materialize(
                top_n_per_group(rows, ["row_key"], ["row_key"], 1, "rank")
            ).join(excerpts, "row_key")
        is_whole = "own.end_word - own.first_word = size"
        words_sql = f"IF(forall(excerpts, own -> {is_whole}), NULL, regexp_extract_all(text, r'{WORD_PATTERN}[{WHITESPACE_CHARS}]*', 0))"
        partial_text_sql = "array_join(transform(sequence(own.first_word, own.end_word - 1), place -> words[place]), '')"
        excerpt_sql = f"struct(own.shard, own.slot, own.offset, IF({is_whole}, text, {partial_text_sql}) AS excerpt)"
        sampled = joined.selectExpr(
            "*",
            f"inline({let(f'transform(excerpts, own -> {excerpt_sql})', words=words_sql)})",
        )

        n_shards = self.slots.selectExpr("coalesce(max(shard), 0) + 1").first()[0]
        n_partitions = min(n_shards, get_max_tasks(rows.sparkSession))
        projected = sampled.drop("text", "excerpts", "row_key")
        ordered = projected.repartitionById(
            n_partitions, expr("int(shard)")
        ).sortWithinPartitions("shard", "slot", "offset")
        return restore_columns(
            ordered,
            *["shard", "slot"] * with_places,
            replacing={self.text: col("excerpt")},
        )


def mix_sources(
    docs: DataFrame,
    weight: Column,
    key: str = "doc_id",
    text: str = "text",
    source: str = "source",
    *,
    budget: float = 1.0,
    max_epochs: int = 2,
    block_words: int = 2_048,
    shard_blocks: int = 1_024,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix of `budget` times the total word count, allocated to sources by weight.

    `weight` is an expression over `source`, `source_no` and `source_size`, such as `weights_by_name`; null or negative
    weights count as 0. No word is sampled more than `max_epochs` times, and each source supplies its target rounded to
    a whole word. Null is a valid source, null and empty texts have no words, and duplicate rows are separate documents.
    The plan depends only on the rows and the seed, not on their physical layout. Other columns may have any name, empty
    input gives an empty mix, and a very long text is split into words once, however many excerpts are sampled from it.
    """
    work = set_aside(
        docs,
        id=named(key),
        text=normalize_text(text),
        source=named(source).cast("string"),
    )
    other_cols = [
        named(internal_name)
        for internal_name, name in passthrough_columns(work).items()
        if name.lower() != text.lower()
    ]
    work = work.withColumn(
        "row_key", md5(to_json(struct(lit(seed), xxhash64("text"), *other_cols)))
    )
    # This key is never null, and sorts the null source last.
    source_key_sql = "IF(source IS NULL, '1', '0' || source) AS source_key"
    doc_sizes = work.selectExpr(
        "row_key", "id", source_key_sql, f"bigint(size({split_words('text')})) AS size"
    )
    distinct_docs = materialize(
        doc_sizes.groupBy(*doc_sizes.columns).agg(
            count("*").alias("copies"), F.sum("size").alias("words")
        )
    )

    packed = _replicate_rows(
        with_running_sums(distinct_docs, ["source_key"], ["row_key"], ["words"]),
        "copies",
        "copy",
    )
    start_sql = "words_running - words + copy * size AS start"
    doc_offsets = materialize(
        packed.selectExpr("row_key", "copy", "id", "source_key", "size", start_sql)
    )

    totals = materialize(
        distinct_docs.groupBy("source_key").agg(F.sum("words").alias("source_size"))
    )
    source_name_sql = "IF(source_key = '1', NULL, substring(source_key, 2)) AS source"
    ranked = with_position(totals, ["source_key"]).selectExpr(
        "source_key", source_name_sql, "place AS source_no", "source_size"
    )
    weighted = materialize(
        ranked.withColumn("weight", greatest(weight.cast("double"), lit(0.0)))
    )
    targets = _with_targets(weighted, budget, max_epochs).selectExpr(
        "*",
        "bigint(round(target)) AS wanted",
        f"(source_size + {block_words - 1}) DIV {block_words} AS n_blocks",
    )
    sources = Lookup.of(targets, ["source_key"], "64 + octet_length(source_key)")
    slots = materialize(_assign_slots(sources, block_words, shard_blocks, seed))
    return MixPlan(
        work.drop("id", "source"), text, doc_offsets, sources, slots, block_words
    )
