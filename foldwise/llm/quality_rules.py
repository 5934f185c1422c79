"""Quality rules that compare each document with reference distributions for its language, in pure Spark SQL.

Two histograms are checked by Jensen-Shannon distance: character classes and the language's most common words. The
first detects symbol-heavy text, menus and all-caps text; the second detects keyword lists and keyword stuffing.

Texts are scanned twice: once to find the common words, and once to reduce each text to a compact numeric profile.
References and filter decisions are both computed from the materialized profiles.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from string import ascii_lowercase

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from foldwise.functions.sql import number
from foldwise.llm.expressions import (
    WHITESPACE_CHARS,
    WORD_PATTERN,
    let,
    numbers,
    split_words,
    string,
    strings,
    total,
)
from foldwise.llm.frames import (
    with_computed_columns,
    text_digest,
    restore_columns,
    hash_passthrough_columns,
    named,
    set_aside,
    normalize_text,
)
from foldwise.operators.joins import Lookup
from foldwise.operators.ordering import top_n_per_group
from foldwise.runtime import collect_at_most, materialize

MAX_LANGUAGES = 1_000
WINDOW_WORDS = 5
SYMBOL_PATTERN = "[#*$%&|<>]"
DIGIT_PATTERN = r"\p{N}"
# Character classes other than whitespace, lowercase letters and the final catch-all class.
CHAR_CLASS_PATTERNS = (
    r"[\p{Lo}\p{Lm}\p{M}]",
    r"[\p{Lu}\p{Lt}]",
    DIGIT_PATTERN,
    r"[.,;:?\x22\x27()\p{Pd}\p{Pi}\p{Pf}、。，]",
)
COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
N_CLASSES = len(CHAR_CLASS_PATTERNS) + 3
# Allow for a few long numbers in ordinary prose, such as a phone number, an account number and a checksum.
MAX_IGNORED_DIGITS = 64
# Strip whitespace and lowercase letters so the remaining classes are counted on a much shorter string.
NON_LOWERCASE_SQL = rf"regexp_replace(regexp_replace(text, r'[{ascii_lowercase}{WHITESPACE_CHARS}]+', ''), r'\p{{Ll}}+', '')"


@dataclass(frozen=True)
class LanguageReference:
    """Reference distributions for a language. `word_shares` covers `common_words` plus one entry for all other words.

    `support` is this language's fraction of the documents used to fit all references.
    """

    class_shares: tuple[float, ...]
    common_words: tuple[str, ...]
    word_shares: tuple[float, ...]
    support: float = 1.0


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds for rejecting a document.

    The base rules reject texts with fewer than `min_words` words or more than `max_repeat_percent` of words in repeated
    windows. The histogram checks require at least `class_min_chars` characters or `word_min_words` words, respectively.
    Each distance limit is widened by `class_noise` or `word_noise` times the divergence expected from sampling noise
    at the text's word count. Another language is a valid fallback only if it meets `min_support` or has the most support.
    """

    min_words: int = 10
    max_repeat_percent: int = 20
    class_min_chars: int = 100
    max_class_distance: float = 0.12
    class_noise: float = 1.5
    word_min_words: int = 30
    max_word_distance: float = 0.22
    word_noise: float = 1.0
    min_support: float = 0.05


def jensen_shannon_distance(counts: str, distribution: str) -> str:
    """Build SQL for the distance (0 to 1) between a histogram and a distribution. An empty histogram gives null."""
    kl_term = "IF(p > 0, p * log2(2 * p / (p + q)), 0d) + IF(q > 0, q * log2(2 * q / (p + q)), 0d)"
    terms = f"zip_with(transform(histogram, tally -> tally / mass), {distribution}, (p, q) -> {kl_term})"
    distance = f"IF(mass > 0, sqrt(least(greatest({total(terms)} / 2, 0d), 1d)), NULL)"
    return let(distance, histogram=counts, mass=total("histogram"))


def _char_class_counts() -> str:
    """Build SQL for a text's character class histogram.

    Up to MAX_IGNORED_DIGITS digits are ignored so that a single phone number cannot dominate a short text. The first
    digit of each number is always counted.
    """
    class_counts = ", ".join(
        f"length(marks) - length(regexp_replace(marks, r'{pattern}+', ''))"
        for pattern in CHAR_CLASS_PATTERNS
    )
    digit_count = f"greatest(tally - {MAX_IGNORED_DIGITS}, regexp_count(text, r'{DIGIT_PATTERN}+'))"
    adjust_digits = f"(tally, place) -> IF(place = {CHAR_CLASS_PATTERNS.index(DIGIT_PATTERN)} AND tally > 0, {digit_count}, tally)"
    space_and_lowercase_counts = (
        "array(n_chars - word_chars, word_chars - length(marks))"
    )
    return let(
        f"concat({space_and_lowercase_counts}, transform(classed, {adjust_digits}), array(length(marks) - {total('classed')}))",
        classed=f"array({class_counts})",
    )


def _term_frequencies(vocabulary: Iterable[str]) -> str:
    """Build SQL mapping each vocabulary word in a text to its count, matching lower, title and upper case."""
    case_variants = sorted(
        {
            variant
            for word in vocabulary
            for variant in (word, word.capitalize(), word.upper())
        }
    )
    matched_words = f"filter(words, word -> word IN ({', '.join(map(string, case_variants)) or 'NULL'}))"
    return let(
        "map_from_arrays(present, transform(present, word -> size(hits) - size(array_remove(hits, word))))",
        hits=f"transform({matched_words}, word -> lower(word))",
        present="array_distinct(hits)",
    )


def _common_word_histogram(common_words: str) -> str:
    """Build SQL for the histogram of `common_words` in `profile`, with a final bin for all other words."""
    word_counts = f"transform({common_words}, word -> coalesce(try_element_at(profile.uses, word), 0L))"
    return let(
        f"concat(tallies, array(profile.n_words - bigint({total('tallies')})))",
        tallies=word_counts,
    )


def _window_keys() -> str:
    """Build SQL for one key per word, packing the hash of the window it starts (high bits) and its position (low bits).

    Three bigrams cover a window. The last four words start no full window, so their position is used as the hash.
    """
    window_hash = "pair ^ shiftright(get(pairs, start + 2), 11) ^ shiftright(get(pairs, start + 3), 23)"
    keys = f"transform(pairs, (pair, start) -> shiftleft(coalesce({window_hash}, start), 32) | start)"
    return let(
        keys,
        pairs="transform(words, (word, start) -> xxhash64(word, get(words, start + 1)))",
    )


def _count_repeated_words() -> str:
    """Build SQL to count the words covered by windows that occur more than once.

    Windows with equal hashes are adjacent in the sorted keys and are compared word by word. The candidate windows are
    converted to strings and re-sorted only if this reveals a hash collision.
    """
    low_mask = (1 << 32) - 1
    offsets = range(WINDOW_WORDS)
    packed_pair = (
        f"IF(shiftright(a ^ b, 32) = 0, shiftleft(a, 32) | b & {low_mask}, -1L)"
    )
    candidate_pairs = f"zip_with(sorted_keys, next_keys, (a, b) -> {packed_pair})"
    unpack_starts = f"twin -> array(int(shiftright(twin, 32)), int(twin & {low_mask}))"
    words_match = " AND ".join(
        f"get(words, start + {i}) = get(words, get(starts, place + 1) + {i})"
        for i in offsets
    )
    phrase = f"concat_ws(' ', {', '.join(f'get(words, start + {i})' for i in offsets)})"
    is_repeat = "entry.phrase IN (get(spelled, place - 1).phrase, get(spelled, place + 1).phrase)"
    verified_starts = let(
        f"filter(spelled, (entry, place) -> {is_repeat}).at",
        spelled=f"sort_array(transform(array_distinct(starts), start -> ({phrase} AS phrase, start AS at)))",
    )
    covered_counts = f"transform(repeats, (start, place) -> least({WINDOW_WORDS}, get(repeats, place + 1) - start))"
    return let(
        f"bigint({total(covered_counts)})",
        starts=f"flatten(transform(array_remove({candidate_pairs}, -1L), {unpack_starts}))",
        mistaken=f"filter(starts, (start, place) -> place & 1 = 0 AND ({words_match}) IS NOT TRUE)",
        repeats=f"sort_array(IF(size(mistaken) = 0, starts, {verified_starts}))",
    )


def find_common_words(
    docs: DataFrame, text: str = "text", lang: str = "lang", *, count: int = 16
) -> dict[str, list[str]]:
    """Return each language's top words by document frequency, so one keyword-stuffed text cannot skew the ranking."""
    labelled_df = docs.select(
        normalize_text(text).alias("text"), named(lang).cast("string").alias("lang")
    ).dropna(subset="lang")
    words_df = labelled_df.selectExpr(
        "lang", f"explode(array_distinct({split_words('lower(text)')})) AS word"
    )
    rarity_df = words_df.groupBy("lang", "word").agg((-F.count("*")).alias("rarity"))
    ranked_df = top_n_per_group(
        rarity_df, ["lang"], ["rarity", "word"], count, "rank"
    ).select("lang", "rank", "word")
    common_words: dict[str, list[str]] = {}
    for language, _, word in sorted(
        collect_at_most(ranked_df, count * MAX_LANGUAGES, "common words")
    ):
        common_words.setdefault(language, []).append(word)
    return common_words


def profile_texts(
    docs: DataFrame, common_words: Mapping[str, Sequence[str]], text: str = "text"
) -> DataFrame:
    """Add or overwrite the `profile` column, a struct of all the full-text metrics used by the quality rules."""
    # Spark skips codegen for projections that contain a lambda, so splitting and sorting get separate projections.
    df = with_computed_columns(
        set_aside(docs, text=normalize_text(text)),
        words=split_words("text"),
        marks=NON_LOWERCASE_SQL,
        n_chars="length(text)",
    )
    df = with_computed_columns(df, window_keys=_window_keys())
    df = with_computed_columns(
        df,
        sorted_keys="sort_array(window_keys)",
        word_chars="bigint(length(concat_ws('', words)))",
    )
    df = with_computed_columns(df, next_keys="slice(sorted_keys, 2, size(sorted_keys))")
    lines = f"filter(split(text, chr(10)), line -> line RLIKE r'{WORD_PATTERN}')"
    metrics = {
        "n_chars": "n_chars",
        "n_words": "bigint(size(words))",
        "word_chars": "word_chars",
        "n_symbols": f"bigint(length(marks) - length(regexp_replace(marks, r'{SYMBOL_PATTERN}+', '')))",
        "n_dup_lines": let(
            "bigint(size(lines) - size(array_distinct(lines)))", lines=lines
        ),
        "n_repeat_words": _count_repeated_words(),
        "classes": _char_class_counts(),
        "uses": _term_frequencies(
            word for words in common_words.values() for word in words
        ),
    }
    profile_fields = ", ".join(f"{expr} AS {name}" for name, expr in metrics.items())
    return restore_columns(
        with_computed_columns(df, profile=f"struct({profile_fields})"), "profile"
    )


def fit_references(
    profiles_df: DataFrame,
    common_words: Mapping[str, Sequence[str]],
    lang: str = "lang",
    *,
    min_words: int = 30,
    min_documents: int = 5,
) -> dict[str, LanguageReference]:
    """Fit reference distributions for each language from the document profiles.

    Class shares are medians and word shares are means over documents with at least `min_words` words. Identical
    histograms are deduplicated so that a large group of copies cannot bias the reference. Null languages and
    languages with fewer than `min_documents` eligible documents get no reference.
    """
    if not common_words:
        return {}
    lang_idx = f"int(array_position({strings(common_words)}, lang)) - 1"
    labelled_df = profiles_df.select(
        named(lang).cast("string").alias("lang"), "profile"
    )
    eligible_df = labelled_df.filter(
        f"{lang_idx} >= 0 AND profile.n_words >= {max(min_words, 1)}"
    )
    word_counts = _common_word_histogram(
        f"get(array({', '.join(map(strings, common_words.values()))}), {lang_idx})"
    )
    counts_df = eligible_df.selectExpr("lang", "profile.*", f"{word_counts} AS tallies")
    histograms_df = counts_df.select(
        "lang", "n_chars", "n_words", "classes", "tallies"
    ).distinct()
    # Quantize shares to integers so the exact median has bounded state and the sums are independent of row order.
    medians = ", ".join(
        f"median(round(1000 * classes[{i}] / n_chars))" for i in range(N_CLASSES)
    )
    word_bins = range(max(map(len, common_words.values())) + 1)
    sums = ", ".join(f"sum(1000000 * get(tallies, {i}) DIV n_words)" for i in word_bins)
    stats_df = histograms_df.groupBy("lang").agg(
        F.count("*"), *[F.expr(f"array({exprs})") for exprs in (medians, sums)]
    )
    lang_stats = sorted(row for row in stats_df.collect() if row[1] >= min_documents)
    return {
        language: LanguageReference(
            _normalize_counts(class_medians),
            tuple(common_words[language]),
            _normalize_counts(word_sums[: len(common_words[language]) + 1]),
            support,
        )
        for (language, _, class_medians, word_sums), support in zip(
            lang_stats, _normalize_counts([row[1] for row in lang_stats]), strict=True
        )
    }


def _normalize_counts(counts: list[float]) -> tuple[float, ...]:
    return tuple(count / (sum(counts) or 1) for count in counts)


def _compare_to_reference(limits: QualityThresholds) -> str:
    """Build SQL for (excess, reference_lang, class_distance, word_distance) against the reference bound to `usual`.

    `excess` is the largest ratio of a distance to its noise-adjusted threshold, so a value above 1 fails the check.
    """

    def excess_ratio(
        distance: str, threshold: float, noise_factor: float, distribution: str
    ) -> str:
        noise = f"{number(noise_factor / (8 * math.log(2)))} * (size({distribution}) - 1) / greatest(profile.n_words, 1)"
        return f"{distance} / sqrt({number(threshold**2)} + {noise})"

    class_excess = excess_ratio(
        "class_distance",
        limits.max_class_distance,
        limits.class_noise,
        "usual.class_shares",
    )
    word_excess = excess_ratio(
        "word_distance",
        limits.max_word_distance,
        limits.word_noise,
        "usual.word_shares",
    )
    class_distance = jensen_shannon_distance("profile.classes", "usual.class_shares")
    word_distance = jensen_shannon_distance(
        _common_word_histogram("usual.common_words"), "usual.word_shares"
    )
    return let(
        f"named_struct('excess', greatest({class_excess}, {word_excess}, 0d), 'reference_lang', usual.lang, "
        "'class_distance', class_distance, 'word_distance', word_distance)",
        class_distance=f"IF(profile.n_chars >= {limits.class_min_chars}, {class_distance}, NULL)",
        word_distance=f"IF(profile.n_words >= {limits.word_min_words}, {word_distance}, NULL)",
    )


def _best_comparison(
    references: Mapping[str, LanguageReference], limits: QualityThresholds
) -> str:
    """Build SQL to compare with the declared language and, if that fails, fall back to the best well-supported match."""
    entries = ", ".join(
        f"({string(language)}, {numbers(ref.class_shares)}, {strings(ref.common_words)}, {numbers(ref.word_shares)})"
        for language, ref in references.items()
    )
    fields = "lang: string, class_shares: array<double>, common_words: array<string>, word_shares: array<double>"
    reference_array = f"cast(array({entries}) AS array<struct<{fields}>>)"

    def best_match(condition: str) -> str:
        return f"array_min(transform(filter({reference_array}, usual -> {condition}), usual -> {_compare_to_reference(limits)}))"

    min_support = min(
        limits.min_support, max((ref.support for ref in references.values()), default=0)
    )
    supported_langs = strings(
        language for language, ref in references.items() if ref.support >= min_support
    )
    fallback = f"least(stated, {best_match(f'NOT usual.lang <=> lang AND array_contains({supported_langs}, usual.lang)')})"
    return let(
        f"IF(stated.excess <= 1, stated, {fallback})",
        stated=best_match("usual.lang = lang"),
    )


def evaluate_profiles(
    profiles_df: DataFrame,
    references: Mapping[str, LanguageReference],
    lang: str = "lang",
    *,
    limits: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Add quality metrics and the `kept` flag for each profile, overwriting any columns with the same names.

    - `n_words`, `word_chars`, `n_symbols`, `n_dup_lines` (non-blank lines that duplicate an earlier line) and
      `n_repeat_words` (words inside five-word windows that occur more than once).
    - `base_failed`: too few words or too many repeated words. Null and empty texts have no words and fail this check.
    - `class_distance` and `word_distance` from the `reference_lang` reference; null if the text is too short.

    A document is kept if it passes the base rules and is within the inclusive thresholds of its own language's
    reference or any well-supported one. Ties are broken by language name. A wrong or null `lang` therefore does not
    penalize a document, and a few junk documents with their own label cannot become a fallback for others. Only the
    base rules apply to languages too rare to have a reference, and to all documents if `references` is empty.
    """
    df = set_aside(profiles_df, profile=col("profile"), lang=named(lang).cast("string"))
    base_failed = f"n_words < {limits.min_words} OR 100 * n_repeat_words > {limits.max_repeat_percent} * n_words"
    compared_df = with_computed_columns(
        df, compared=_best_comparison(references, limits)
    ).select("*", "profile.*", "compared.*")
    is_rare_lang = (
        f"lang IS NOT NULL AND NOT array_contains({strings(references)}, lang)"
    )
    kept_expr = f"NOT ({base_failed}) AND (coalesce(excess <= 1, true) OR {is_rare_lang}) AS kept"
    evaluated_df = compared_df.selectExpr(
        "*", f"{base_failed} AS base_failed", kept_expr
    )
    return restore_columns(
        evaluated_df,
        *COUNT_COLUMNS,
        "base_failed",
        "kept",
        "reference_lang",
        "class_distance",
        "word_distance",
    )


def evaluate_quality(
    docs: DataFrame,
    text: str = "text",
    lang: str = "lang",
    *,
    limits: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Replace the text column with the columns from `evaluate_profiles`, using references fitted on `docs`.

    Duplicate rows get identical results, empty input gives empty output, and a text of n words takes O(n log n) time.
    Any existing `profile` column is dropped. References are inlined in the query plan, so more than about
    MAX_LANGUAGES distinct `lang` values raise an error; evaluate such a corpus in batches of languages.
    """
    common_words = find_common_words(docs, text, lang)
    profiles_df = materialize(profile_texts(docs, common_words, text).drop(text))
    return evaluate_profiles(
        profiles_df,
        fit_references(profiles_df, common_words, lang),
        lang,
        limits=limits,
    ).drop("profile")


def keep_quality(
    docs: DataFrame,
    text: str = "text",
    lang: str = "lang",
    *,
    limits: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Drop the rows rejected by `evaluate_quality` with an anti join on the text digest, leaving columns unchanged."""
    df = set_aside(docs, text=named(text), lang=named(lang), digest=text_digest(text))
    evaluated_df = evaluate_quality(df.select("text", "lang", "digest"), limits=limits)
    rejected_lookup = Lookup.of(
        evaluated_df.filter("NOT kept").select("digest").distinct(), ["digest"], 0
    )
    hashed_df = df.withColumn("row_hash", hash_passthrough_columns(df))
    return restore_columns(
        rejected_lookup.attach(
            hashed_df, ["row_hash"], "left_anti", counted_in=evaluated_df
        )
    )
