"""Jobs that run each operator with production settings on a folder of Parquet tables and return auditable reports.

The folder contains `documents`, `labels`, `embeddings`, `pages` and `conversations`. Large outputs, such as token ids,
are summarized as counts and SHA-256 digests; call the operators directly for the full results.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from foldwise.llm import bpe, mixing, personal_data, secret_scan
from foldwise.llm.conversations import repair_conversations
from foldwise.llm.frames import repartition_small_scan
from foldwise.llm.language import fit_language_model, identify_language
from foldwise.llm.lines import drop_repeated_lines
from foldwise.llm.near_duplicates import label_near_duplicates
from foldwise.llm.nearest import top_k
from foldwise.llm.quality_classifier import fit_quality_model, score_quality
from foldwise.llm.quality_rules import evaluate_quality
from foldwise.llm.urls import Rule, classify_urls, looks_like_junk
from foldwise.llm.variants import explode_words, group_variants

VOCABULARY_FILE = "byte_bpe_multi_50k.tiktoken"
QUALITY_THRESHOLD = 0.3
QUANTISATION_STEPS = 64
QUERY_STRIDE = 20
NEIGHBOURS = 20
SOURCE_WEIGHTS = (5, 2, 1)
MIX_BUDGET = 1.5
MAX_EPOCHS = 2
BOILERPLATE_MIN_DOCUMENTS = 10
MIN_VARIANT_LENGTH = 6
URL_RULES = (
    Rule("block", "net"),
    Rule("allow", "example.net", "/en/"),
    Rule("block", "example.com", "/de/"),
    Rule("allow", "org", "/fr/"),
)


def read_table(
    spark: SparkSession, folder: str, table: str, *columns: str
) -> DataFrame:
    """Read the given columns of a Parquet table in `folder`, repartitioning small tables across all cores."""
    return repartition_small_scan(
        spark.read.parquet(f"{folder.rstrip('/')}/{table}.parquet").select(*columns)
    )


def _in_fold(fold: int, n_folds: int) -> Column:
    """Check whether a document hashes to `fold`. A null doc_id gives null, which excludes the row from training."""
    return crc32(col("doc_id").cast("string")) % n_folds == fold


def _span_report(detections: DataFrame, kinds: Iterable[str]) -> DataFrame:
    def format_spans(spans: str) -> str:
        return f"array_join(transform({spans}, span -> concat_ws(':', span.kind, span.start, span.end)), ',')"

    counts = [
        f"bigint(size(filter(base_spans, span -> span.kind = '{kind}'))) AS n_{kind}"
        for kind in kinds
    ]
    digest = f"sha2({format_spans('base_spans')}, 256) AS base_sha256"
    return detections.selectExpr(
        "doc_id", *counts, digest, f"{format_spans('spans')} AS spans"
    )


def language_report(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language, training on 75% of the documents and holding out the rest for evaluation."""
    docs = read_table(spark, folder, "documents", "doc_id", "text", "lang").withColumn(
        "held_out", _in_fold(2, 4)
    )
    model = fit_language_model(docs.filter("NOT held_out"))
    return identify_language(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score", "spans"
    )


def token_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's token count, with digests of its token ids and decoded bytes."""
    docs = read_table(spark, folder, "documents", "doc_id", "text")
    return bpe.round_trip(docs, bpe.Vocabulary.read(VOCABULARY_FILE)).selectExpr(
        "doc_id",
        "bigint(size(token_ids)) AS n_tokens",
        "sha2(concat_ws(',', cast(token_ids AS array<string>)), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def quality_rule_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's quality metrics and whether it passes the thresholds derived from the corpus."""
    return evaluate_quality(
        read_table(spark, folder, "documents", "doc_id", "text", "lang")
    ).drop("lang")


def quality_score_report(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document with a trained quality model, holding out 20% of the labels for evaluation."""
    docs = read_table(spark, folder, "documents", "doc_id", "text")
    held_out = _in_fold(0, 5)
    model = fit_quality_model(
        docs, read_table(spark, folder, "labels", "doc_id", "quality").filter(~held_out)
    )
    predicted = (col("score") >= QUALITY_THRESHOLD).cast("int").alias("predicted")
    return score_quality(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", predicted
    )


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Find the 20 nearest neighbours of every 20th embedding, by inner product after quantising to integers."""
    quantised = (
        f"IF(abs(x) < double('inf'), floor({QUANTISATION_STEPS} * double(x)), NULL)"
    )
    vectors = read_table(spark, folder, "embeddings", "vec_id", "embedding")
    vectors = vectors.selectExpr(
        "vec_id", f"transform(embedding, x -> {quantised}) AS embedding"
    )
    neighbours = top_k(
        vectors.filter(f"vec_id % {QUERY_STRIDE} = 0"), vectors, NEIGHBOURS
    )
    return neighbours.selectExpr(
        "query_id",
        "rank",
        "neighbour_id AS vec_id",
        "try_cast(score AS bigint) AS score",
    )


def personal_data_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report the PII spans in each document, detected by patterns and by a tagger trained on the same corpus."""
    docs = read_table(spark, folder, "documents", "doc_id", "text")
    tagger = personal_data.fit_tagger(personal_data.label_by_patterns(docs))
    return _span_report(
        personal_data.find_personal_data(docs, tagger), personal_data.KINDS
    )


def duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Label each document with the minimum doc_id in its cluster of exact and near duplicates."""
    return label_near_duplicates(
        read_table(spark, folder, "documents", "doc_id", "text")
    ).drop("text")


def secret_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report the spans in each document that contain credentials or other tokens that look randomly generated."""
    docs = read_table(spark, folder, "documents", "doc_id", "text")
    return _span_report(
        secret_scan.find_secrets(docs, secret_scan.fit_significance_levels(docs)),
        secret_scan.PATTERNS,
    )


def production_mix(docs: DataFrame) -> mixing.MixPlan:
    """Plan a mix 1.5x the corpus size, with round-robin source weights of 5, 2 and 1 and at most two epochs per source."""
    return mixing.mix_sources(
        docs,
        mixing.round_robin_weights(SOURCE_WEIGHTS),
        budget=MIX_BUDGET,
        max_epochs=MAX_EPOCHS,
    )


def mix_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's sampled word count, shards and source target in the production mix."""
    usage = production_mix(
        read_table(spark, folder, "documents", "doc_id", "text", "source")
    ).usage()
    return usage.selectExpr(
        "id AS doc_id", "size", "source_size", "target", "taken", "source", "shards"
    )


def url_report(spark: SparkSession, folder: str) -> DataFrame:
    """Classify each page's URL using URL_RULES, falling back to the verdict for its URL template."""
    classified = classify_urls(
        read_table(spark, folder, "pages", "page_id", "url", "html"),
        looks_like_junk(),
        URL_RULES,
    )
    return classified.select(
        "page_id", "host", "path", "rule", "verdict", "template", "purity"
    )


def line_report(spark: SparkSession, folder: str) -> DataFrame:
    """Drop lines found in ten or more documents; report each document's line counts and a digest of the remaining text."""
    docs = read_table(spark, folder, "documents", "doc_id", "text")
    cleaned = drop_repeated_lines(
        docs, min_documents=BOILERPLATE_MIN_DOCUMENTS, keep_first=False
    )
    return cleaned.selectExpr(
        "doc_id", "n_lines", "n_dropped", "sha2(coalesce(text, ''), 256) AS kept_sha256"
    )


def conversation_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report each conversation's faults and the minimum-cost edits that repair it."""
    return repair_conversations(
        spark.read.parquet(f"{folder.rstrip('/')}/conversations.parquet")
    ).report()


def variant_report(spark: SparkSession, folder: str) -> DataFrame:
    """Map each long, recurring word to the much more frequent word it may be a misspelling of."""
    words = explode_words(
        read_table(spark, folder, "documents", "text"), min_length=MIN_VARIANT_LENGTH
    )
    return group_variants(words, min_length=MIN_VARIANT_LENGTH)
