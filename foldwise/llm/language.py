"""Language identification with span-level labels for mixed-language text.

A word's script determines its candidate languages, which are scored by naive Bayes over hashed character
n-grams. Viterbi decoding then assigns a language to each word, with a penalty for every language switch.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct, expr, xxhash64

from foldwise.functions.arrow import group_indices_by_label
from foldwise.functions.hashing import splitmix64
from foldwise.llm import expressions, texts
from foldwise.llm.frames import restore_columns, named, set_aside, normalize_text
from foldwise.llm.texts import Joined
from foldwise.runtime import collect_at_most

UNDETERMINED = "und"
MAX_LANGUAGES = 512
N_BUCKETS = 1 << 17
# A language is a candidate for a script if at least this fraction of its words use that script.
MIN_SCRIPT_SHARE = 0.01
# Interpolation weight for smoothing a feature's probability towards the mean across languages.
SMOOTHING = 0.05
# Each letter produces three n-grams, so scale down to avoid triple-counting its evidence.
EVIDENCE_SCALE = 1 / 3
# Maximum log-likelihood penalty that a single word can give a language that uses its script.
MAX_WORD_EVIDENCE = 8.0
RESULT_SCHEMA = "struct<lang_pred: string, score: double, spans: array<struct<lang: string, start: int, end: int>>>"

# The main Unicode blocks of each script. Letters outside these ranges share one catch-all script.
SCRIPT_RANGES = {
    "Latin": ((0x0041, 0x036F), (0x1E00, 0x1EFF), (0xFF21, 0xFF5A)),
    "Greek": ((0x0370, 0x03FF), (0x1F00, 0x1FFF)),
    "Cyrillic": ((0x0400, 0x052F),),
    "Armenian": ((0x0530, 0x058F),),
    "Hebrew": ((0x0590, 0x05FF),),
    "Arabic": ((0x0600, 0x06FF), (0x0750, 0x077F), (0xFB50, 0xFDFF), (0xFE70, 0xFEFF)),
    "Devanagari": ((0x0900, 0x097F),),
    "Bengali": ((0x0980, 0x09FF),),
    "Gurmukhi": ((0x0A00, 0x0A7F),),
    "Gujarati": ((0x0A80, 0x0AFF),),
    "Tamil": ((0x0B80, 0x0BFF),),
    "Telugu": ((0x0C00, 0x0C7F),),
    "Kannada": ((0x0C80, 0x0CFF),),
    "Malayalam": ((0x0D00, 0x0D7F),),
    "Thai": ((0x0E00, 0x0E7F),),
    "Georgian": ((0x10A0, 0x10FF),),
    "Hangul": ((0x1100, 0x11FF), (0x3130, 0x318F), (0xAC00, 0xD7AF)),
    "Ethiopic": ((0x1200, 0x139F),),
    "Kana": ((0x3040, 0x30FF),),
    "Han": ((0x3400, 0x9FFF), (0xF900, 0xFAFF), (0x20000, 0x323AF)),
}
N_SCRIPTS = len(SCRIPT_RANGES) + 2
LAST_SCRIPT_MARK = 0x139F


@dataclass(frozen=True)
class _CodePointTable:
    """Lookup arrays indexed by code point: script id (0 for non-word characters), lowercase form and letter flag."""

    script: np.ndarray
    lower: np.ndarray
    is_letter: np.ndarray

    @classmethod
    def build(cls) -> _CodePointTable:
        characters = texts.all_characters()
        is_letter = np.strings.isalpha(characters)
        is_word_char = is_letter.copy()
        is_word_char[
            [
                code
                for code in range(LAST_SCRIPT_MARK)
                if unicodedata.category(chr(code))[0] == "M"
            ]
        ] = True
        script = np.full(len(characters), N_SCRIPTS - 1, np.uint8)
        for script_id, blocks in enumerate(SCRIPT_RANGES.values(), 1):
            for first, last in blocks:
                script[first : last + 1] = script_id
        lower = np.arange(len(characters), dtype=np.uint32)
        upper_codes = np.flatnonzero(np.strings.isupper(characters))
        lower[upper_codes] = [ord(chr(code).lower()[0]) for code in upper_codes]
        return cls(script * is_word_char, lower, is_letter)


class _WordFeatures:
    """Splits a chunk of texts into words (single-script runs) and extracts features for each distinct word."""

    def __init__(self, chunk: Sequence[str], alphabet: _CodePointTable):
        self.joined = Joined.of(chunk)
        codes = self.joined.codes.astype(np.intp)
        script = alphabet.script.take(codes)
        lower = alphabet.lower.take(codes)
        boundaries = np.flatnonzero(np.diff(script, prepend=np.uint8(0)) != 0)
        start_idx = np.flatnonzero(script[boundaries])
        self.starts = boundaries[start_idx]
        self.ends = boundaries[start_idx + 1]

        self.entries, hashes = pd.factorize(
            texts.hash_segments(lower, self.starts, self.ends)
        )
        unique_idx = np.empty(len(hashes), np.intp)
        unique_idx[self.entries] = np.arange(len(self.entries))
        self.scripts = script[self.starts[unique_idx]]
        self.lengths = (self.ends - self.starts)[unique_idx]
        self.firsts = texts.lengths_to_offsets(self.lengths)[:-1]

        letters = lower[
            texts.segment_indices(self.starts[unique_idx], self.lengths)
        ].astype(np.uint64)
        prev_letters = np.roll(letters, 1)
        next_letters = np.roll(letters, -1)
        prev_letters[self.firsts] = next_letters[self.firsts - 1] = ord(" ")
        bigrams = letters | prev_letters << 21
        self.letter_features = [
            _hash_to_bucket(ngrams)
            for ngrams in (letters, bigrams, bigrams | next_letters << 42)
        ]
        self.word_features = _hash_to_bucket(hashes)
        self.n_letters = np.add.reduceat(
            alphabet.is_letter[letters], self.firsts, dtype=np.int64
        )


def _hash_to_bucket(features: np.ndarray) -> np.ndarray:
    return (splitmix64(features) & (N_BUCKETS - 1)).astype(np.intp)


@dataclass(frozen=True)
class LanguageModel:
    """Log-probability weights by feature and language, with a mask of the languages that use each script."""

    languages: tuple[str, ...]
    weights: np.ndarray
    uses_script: np.ndarray


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count features per language within one partition. Script counts are stored after the last hash bucket."""
    alphabet, counts = _CodePointTable.build(), {}
    for batch in batches:
        for language, rows in group_indices_by_label(batch["language"].to_numpy()):
            docs = batch["text"].take(rows)
            lang_counts = counts.setdefault(language, np.zeros(N_BUCKETS + N_SCRIPTS))
            for chunk in texts.chunk_indices(docs):
                words = _WordFeatures(docs.take(chunk).to_pylist(), alphabet)
                word_counts = np.bincount(words.entries)
                lang_counts[N_BUCKETS:] += np.bincount(
                    words.scripts, word_counts, N_SCRIPTS
                )
                lang_counts[:N_BUCKETS] += np.bincount(
                    words.word_features, word_counts, N_BUCKETS
                )
                for features in words.letter_features:
                    lang_counts[:N_BUCKETS] += np.bincount(
                        features, np.repeat(word_counts, words.lengths), N_BUCKETS
                    )
    for language, lang_counts in counts.items():
        nonzero = np.flatnonzero(lang_counts)
        yield pa.record_batch(
            {
                "cell": language * len(lang_counts) + nonzero,
                "uses": lang_counts[nonzero],
            }
        )


def fit_language_model(
    docs: DataFrame,
    text: str = "text",
    lang: str = "lang",
    *,
    documents_per_language: int = 5_000,
    seed: int = 0,
) -> LanguageModel:
    """Fit a model for the languages in column `lang`. Rows with a null language or empty text are ignored.

    Texts are deduplicated, and a language with more than `documents_per_language` distinct texts is downsampled to
    about that many by text hash. Features are counted on the executors; the model has N_BUCKETS weights per language.
    Every task holds the model in memory, so more than MAX_LANGUAGES distinct values of `lang` raise an error.
    """
    labelled = docs.select(
        normalize_text(text).alias("text"), named(lang).cast("string").alias("lang")
    ).dropna()
    text_counts = labelled.groupBy("lang").agg(count_distinct(xxhash64("text")))
    sizes = dict(sorted(collect_at_most(text_counts, MAX_LANGUAGES, "languages")))
    rates = expressions.numbers(
        documents_per_language / size for size in sizes.values()
    )
    sample = labelled.selectExpr(
        "text",
        f"int(array_position({expressions.strings(sizes)}, lang)) - 1 AS language",
    )
    sample = sample.where(
        f"pmod(xxhash64(text, {seed}), {1 << 40}) < get({rates}, language) * {1 << 40}"
    ).distinct()
    cells = (
        sample.mapInArrow(_count_features, "cell long, uses double")
        .groupBy("cell")
        .agg(F.sum("uses"))
        .toArrow()
    )

    counts = np.zeros((len(sizes), N_BUCKETS + N_SCRIPTS))
    counts.flat[cells[0].to_numpy()] = cells[1].to_numpy()
    has_data = counts.any(axis=1)
    features, scripts = (
        part / part.sum(axis=1, keepdims=True)
        for part in np.hsplit(counts[has_data], [N_BUCKETS])
    )
    pooled = features.sum(axis=0) / max(len(features), 1)
    ratios = np.divide(features, pooled, out=np.ones_like(features), where=pooled > 0)
    weights = EVIDENCE_SCALE * np.log((1 - SMOOTHING) * ratios + SMOOTHING)
    languages = tuple(
        name for name, has_words in zip(sizes, has_data, strict=True) if has_words
    )
    return LanguageModel(
        languages,
        np.ascontiguousarray(weights.T, np.float32),
        scripts.T >= MIN_SCRIPT_SHARE,
    )


def viterbi_labels(
    scores: np.ndarray, lengths: np.ndarray, penalty: float
) -> np.ndarray:
    """Return the labels that maximize each sequence's sum of `scores` (items x labels) minus `penalty` per switch."""
    positions, steps = texts.time_major(lengths)
    path_scores = np.ascontiguousarray(scores.take(positions, axis=0).T)
    margins = np.zeros_like(path_scores)
    for prev_step, step in zip(steps, steps[1:], strict=False):
        prev_scores = path_scores[
            :, prev_step.start : prev_step.start + step.stop - step.start
        ]
        path_scores[:, step] += np.maximum(
            np.subtract(prev_scores, prev_scores.max(axis=0), out=margins[:, step]),
            -penalty,
        )

    best_labels = path_scores.argmax(axis=0)
    switched = margins < -penalty
    decoded = best_labels.copy()
    indices = np.arange(len(positions))
    for prev_step, step in zip(steps[-2::-1], steps[::-1], strict=False):
        active = slice(prev_step.start, prev_step.start + step.stop - step.start)
        decoded[active] = np.where(
            switched[decoded[step], indices[step]], best_labels[active], decoded[step]
        )
    labels = np.empty_like(decoded)
    labels[positions] = decoded
    return labels


def _word_scores(
    words: _WordFeatures, model: LanguageModel, penalty: float
) -> np.ndarray:
    """Score each distinct word against each language. A script mismatch costs more than two language switches."""
    letter_scores = sum(
        model.weights.take(features, axis=0) for features in words.letter_features
    )
    scores = (
        np.add.reduceat(letter_scores, words.firsts)
        + model.weights[words.word_features]
    )
    excluded = (~model.uses_script & model.uses_script.any(axis=1, keepdims=True))[
        words.scripts
    ]
    scores[excluded] = -np.inf
    scores = np.maximum(scores - scores.max(axis=1, keepdims=True), -MAX_WORD_EVIDENCE)
    scores[excluded] = -(2 * penalty + MAX_WORD_EVIDENCE)
    return scores


def _identify_chunk(
    model: LanguageModel, penalty: float, alphabet: _CodePointTable, chunk: list[str]
) -> pa.Array:
    words = _WordFeatures(chunk, alphabet)
    n_languages = len(model.languages)
    doc_idx = words.joined.owners(words.starts)
    scores = _word_scores(words, model, penalty).take(words.entries, axis=0)
    labels = viterbi_labels(scores, words.joined.counts(words.starts), penalty)

    cells = doc_idx * n_languages + labels
    letter_counts = np.bincount(
        cells, words.n_letters[words.entries], len(chunk) * n_languages
    ).reshape(-1, n_languages)
    main_lang = letter_counts.argmax(axis=1)
    n_letters = letter_counts.sum(axis=1)
    first_words = np.flatnonzero(np.diff(cells, prepend=-1))
    last_words = np.flatnonzero(np.diff(cells, append=-1))
    span_doc_idx = doc_idx[first_words]
    span_labels = labels[first_words]

    evidence = np.zeros(letter_counts.shape)
    is_main = span_labels == main_lang[span_doc_idx]
    np.add.at(
        evidence, span_doc_idx[is_main], np.add.reduceat(scores, first_words)[is_main]
    )
    odds = np.exp(evidence - evidence.max(axis=1, keepdims=True))
    confidence = odds[np.arange(len(chunk)), main_lang] / odds.sum(axis=1)

    names = pa.array([*model.languages, UNDETERMINED])
    doc_offsets = words.joined.offsets[span_doc_idx]
    bounds = [
        (bound - doc_offsets).astype(np.int32)
        for bound in (words.starts[first_words], words.ends[last_words])
    ]
    spans = pa.StructArray.from_arrays(
        [names.take(span_labels), *bounds], ["lang", "start", "end"]
    )
    columns = {
        "lang_pred": names.take(np.where(n_letters > 0, main_lang, n_languages)),
        "score": confidence * letter_counts.max(axis=1) / np.maximum(n_letters, 1),
        "spans": texts.group_into_lists(spans, span_doc_idx, len(chunk)),
    }
    return pa.StructArray.from_arrays(list(columns.values()), list(columns))


def identify_language(
    docs: DataFrame,
    model: LanguageModel,
    text: str = "text",
    *,
    switch_penalty: float = 12.0,
) -> DataFrame:
    """Add `lang_pred`, `score` and `spans` columns, replacing any with the same names. Does not shuffle.

    `spans` lists (lang, start, end) with code point offsets. `lang_pred` is the language assigned to the most letters,
    with ties broken by name. `score` is its fraction of the letters multiplied by its probability on those words.
    Null texts and texts without letters get 'und' and a score of 0, as do all texts if the model has no languages.
    Duplicate rows get identical results, empty input gives empty output, and time and memory are linear in text length.
    """

    def build_predictor() -> Callable[[list[str]], pa.Array]:
        return partial(_identify_chunk, model, switch_penalty, _CodePointTable.build())

    df = set_aside(docs, text=normalize_text(text))
    if model.languages:
        chunk_bytes = 8 * texts.CHUNK_BYTES // max(len(model.languages), 4)
        prediction = texts.map_texts(
            df.text, build_predictor, RESULT_SCHEMA, chunk_bytes, by_length=True
        )
    else:
        prediction = expr(f"cast(('{UNDETERMINED}', 0d, array()) AS {RESULT_SCHEMA})")
    return restore_columns(
        df.withColumn("found", prediction).select("*", "found.*"),
        "lang_pred",
        "score",
        "spans",
    )
