"""Text quality classifier: an additive model over text statistics, interpretable through its lookup tables."""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, broadcast, lit, xxhash64

from foldwise.functions.arrow import from_lists, to_list_array
from foldwise.llm import texts
from foldwise.llm.additive import AdditiveModel, fit_additive
from foldwise.llm.frames import restore_columns, named, set_aside, normalize_text
from foldwise.llm.texts import Joined
from foldwise.operators.ordering import hash_sample

CHARACTER_CLASSES = (
    "symbol",
    "letter",
    "capital",
    "digit",
    "blank",
    "stop",
    "pause",
    "exclamation",
)
FEATURES = (
    *[f"{name}_share" for name in CHARACTER_CLASSES],
    "n_words",
    "mean_word_length",
    "short_word_share",
    "capitalised_word_share",
    "distinct_word_share",
    "distinct_triple_share",
    "stutter_share",
    "words_per_line",
    "distinct_line_share",
    "stopped_line_share",
)
SHORT_WORD_LENGTH = 3


def build_char_class_table() -> np.ndarray:
    """Build a lookup table mapping each code point to its index in CHARACTER_CLASSES."""
    characters = texts.all_characters()
    class_selectors = {
        "letter": np.strings.isalpha(characters),
        "capital": np.strings.isupper(characters),
        "digit": np.strings.isdigit(characters),
        "blank": np.strings.isspace(characters),
        "stop": list(map(ord, ".?。")),
        "pause": list(map(ord, ",;:'\"()-、，")),
        "exclamation": [ord("!")],
    }
    class_table = np.zeros(len(characters), np.uint8)
    for name, selector in class_selectors.items():
        class_table[selector] = CHARACTER_CLASSES.index(name)
    return class_table


def _count_distinct_hashes(
    hashes: np.ndarray, text_idx: np.ndarray, n_texts: int
) -> np.ndarray:
    """Count distinct hashes per text. `text_idx` must be sorted in ascending order."""
    keys = np.sort(text_idx.astype(np.uint64) << 44 | hashes >> 20)
    return np.bincount(text_idx, np.diff(keys, prepend=~keys[:1]) != 0, n_texts)


def extract_features(chunk: Sequence[str], class_table: np.ndarray) -> np.ndarray:
    """Compute FEATURES over each full text. All features are 0 for an empty text."""
    joined, n_texts = Joined.of(chunk), len(chunk)
    classes = class_table.take(joined.codes)
    sizes = np.diff(joined.offsets)
    n_classes = len(CHARACTER_CLASSES)
    bin_idx = np.repeat(np.arange(n_texts) * n_classes, sizes) + classes
    class_counts = np.bincount(bin_idx, minlength=n_texts * n_classes).reshape(
        n_texts, n_classes
    )
    class_counts[:, CHARACTER_CLASSES.index("blank")] -= 1

    starts, ends = joined.words()
    text_idx = joined.owners(starts)
    word_hashes = texts.hash_segments(joined.codes, starts, ends)
    n_words = joined.counts(starts)
    trigram_starts = np.flatnonzero(text_idx[2:] == text_idx[:-2])
    adjacent_repeats = np.flatnonzero(
        (text_idx[1:] == text_idx[:-1]) & (word_hashes[1:] == word_hashes[:-1])
    )
    word_stats = [
        np.bincount(text_idx, ends - starts, n_texts),
        np.bincount(text_idx, ends - starts <= SHORT_WORD_LENGTH, n_texts),
        np.bincount(
            text_idx, classes[starts] == CHARACTER_CLASSES.index("capital"), n_texts
        ),
        _count_distinct_hashes(word_hashes, text_idx, n_texts),
        _count_distinct_hashes(
            texts.hash_segments(word_hashes, trigram_starts, trigram_starts + 3),
            text_idx[trigram_starts],
            n_texts,
        )
        + np.minimum(n_words, 2),
        np.bincount(text_idx[adjacent_repeats], minlength=n_texts),
    ]

    line_starts, line_ends = texts.find_true_runs(joined.codes != ord("\n"))
    line_text_idx = joined.owners(line_starts)
    line_stats = [
        n_words,
        _count_distinct_hashes(
            texts.hash_segments(joined.codes, line_starts, line_ends),
            line_text_idx,
            n_texts,
        ),
        np.bincount(
            line_text_idx,
            classes[line_ends - 1] == CHARACTER_CLASSES.index("stop"),
            n_texts,
        ),
    ]
    feature_groups = [
        class_counts.T / np.maximum(sizes - 1, 1),
        [n_words],
        word_stats / np.maximum(n_words, 1),
        line_stats / np.maximum(joined.counts(line_starts), 1),
    ]
    return np.concatenate(feature_groups).T


def _map_features(
    text: Column, convert: Callable[[np.ndarray], pa.Array], return_type: str
) -> Column:
    def make_mapper() -> Callable[[list[str]], pa.Array]:
        class_table = build_char_class_table()
        return lambda chunk: convert(extract_features(chunk, class_table))

    return texts.map_texts(text, make_mapper, return_type)


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    label: str = "quality",
    *,
    max_rows: int = 50_000,
    pairs: int = 8,
    seed: int = 0,
) -> AdditiveModel:
    """Train a model to predict `label` from text alone. `labels` holds the labels for a subset of the keys in `docs`.

    Up to `max_rows` labelled documents are sampled by key hash. This bounds both the label broadcast and the feature
    matrix; the texts themselves never leave the executors. Null keys, labels other than 0 and 1, and keys with
    conflicting labels are ignored. Duplicate rows count once.
    """
    labels_df = labels.select(
        named(key).alias("key"), named(label).cast("double").alias("label")
    )
    mean_labels_df = (
        labels_df.filter("key IS NOT NULL AND label IN (0, 1)")
        .groupBy("key")
        .agg(avg("label").alias("label"))
    )
    consistent_df = mean_labels_df.filter("label IN (0, 1)")
    key_hash = xxhash64("key", lit(seed))
    sample_df = (
        hash_sample(consistent_df, ["key"], 2 * max_rows, consistent_df.count())
        .orderBy(key_hash, "key")
        .limit(max_rows)
    )
    train_df = docs.select(named(key).alias("key"), named(text).alias("text")).join(
        broadcast(sample_df), "key"
    )
    features = _map_features(
        normalize_text("text"),
        lambda matrix: to_list_array(matrix, pa.float64()),
        "array<double>",
    )
    features_df = train_df.select("key", "label", features.alias("features")).distinct()
    table = features_df.orderBy(key_hash, "key", "features").limit(max_rows).toArrow()
    matrix = from_lists(table["features"].combine_chunks()).reshape(-1, len(FEATURES))
    return fit_additive(matrix, table["label"].to_numpy(), pairs=pairs)


def score_quality(
    docs: DataFrame, model: AdditiveModel, text: str = "text"
) -> DataFrame:
    """Add or overwrite the `score` column with the predicted probability of label 1.

    Null texts are scored as empty strings, identical texts get identical scores, and empty input gives empty output.
    Runs in O(n log n) time for a text of n words, without a shuffle.
    """
    score = _map_features(
        normalize_text(text),
        lambda matrix: pa.array(model.probabilities(matrix)),
        "double",
    )
    return restore_columns(set_aside(docs, score=score), "score")
