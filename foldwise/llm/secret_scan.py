"""Detect credentials with known patterns and randomness tests, using only Spark SQL.

A generated key looks like independent, uniform draws from its encoding's alphabet; words and identifiers do not.
Each long token gets three tests against that hypothesis, combined by Fisher's method into one p-value. Random tokens
have uniform p-values and all others small ones, so a p-value threshold that controls the false discovery rate can be
estimated from the corpus. Thresholds are fitted per encoding and length, as short tokens pass the tests more easily.
"""

from __future__ import annotations

import string as alphabets
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, regexp_extract_all, xxhash64

from foldwise.functions.sql import number
from foldwise.llm.expressions import (
    SPANS_SCHEMA,
    let,
    masked,
    regex_matches,
    numbers,
    prefix_scan,
    strings,
    total,
)
from foldwise.llm.frames import (
    with_computed_columns,
    restore_columns,
    named,
    set_aside,
    normalize_text,
)
from foldwise.runtime import parallelism

ASSIGNMENT_PATTERN = r"(?i)(password|passwd|secret|token|api_?key)[\x22\x27]?\x20*[:=]\x20*[\x22\x27]?([A-Za-z0-9+/_.=-]+)"
MIN_ASSIGNED_LENGTH = 6
PATTERNS = {
    "assign": ASSIGNMENT_PATTERN,
    "access": "AKIA[A-Z0-9]{16,}",
    "hex": "[0-9a-f]{24,}",
}
KINDS = (*PATTERNS, "random")
TOKEN_CHARSET = "[A-Za-z0-9+/_-]"
# A path or prefix can hide an attached key, so a token's path segments and their subtokens are tested too.
SUBTOKEN_CHARSETS = ("[A-Za-z0-9+_-]", "[A-Za-z0-9+]")
# Shorter tokens are mostly ordinary words, which are expensive to test and cause false positives.
MIN_TOKEN_LENGTH = 16
# The letters that make up about two thirds of text in western European languages.
FREQUENT_LETTERS = "aeinorst"

# Candidate p-value thresholds. All tokens above the last one are assumed to be random.
SIGNIFICANCE_LEVELS = (
    0.001,
    0.002,
    0.005,
    0.01,
    0.02,
    0.035,
    0.05,
    0.075,
    0.1,
    0.15,
    0.2,
    0.3,
)
DECOYS_PER_TOKEN = 2
# Pseudocount of random tokens added to each stratum to keep its threshold stable on small samples.
PRIOR_TOKENS = 20
# The normal tail is approximated by polynomial ** -16 / 2 (Abramowitz and Stegun, 26.2.19). Lowest degree first.
NORMAL_TAIL_COEFFICIENTS = (
    1.0,
    0.0498673470,
    0.0211410061,
    0.0032776263,
    0.0000380036,
    0.0000488906,
    0.0000053830,
)


@dataclass(frozen=True)
class Encoding:
    """An encoding's detection pattern, its alphabet by character class, and the SQL that normalizes a token to it."""

    name: str
    pattern: str
    classes: tuple[str, ...]
    normal_form: str = "upper(token)"

    @property
    def groups(self) -> list[str]:
        """The character classes, each split into FREQUENT_LETTERS and the remaining characters."""
        parts = (
            "".join(
                char
                for char in char_class
                if (char.lower() in FREQUENT_LETTERS) == is_frequent
            )
            for char_class in self.classes
            for is_frequent in (True, False)
        )
        return [part for part in parts if part]


LETTERS_AND_DIGITS = (
    alphabets.digits,
    alphabets.ascii_uppercase,
    alphabets.ascii_lowercase,
)
# The first matching encoding is used. A token of only letters or only digits is not evidence of a small alphabet.
ENCODINGS = (
    Encoding(
        "hex", r"(?=.*\d)(?=.*\D)([0-9a-f]+|[0-9A-F]+)", (alphabets.digits, "ABCDEF")
    ),
    Encoding(
        "base32",
        r"(?=.*\d)(?=.*\D)([2-7a-z]+|[2-7A-Z]+)",
        ("234567", alphabets.ascii_uppercase),
    ),
    Encoding(
        "base36",
        r"(?=.*\d)(?=.*\D)([0-9a-z]+|[0-9A-Z]+)",
        (alphabets.digits, alphabets.ascii_uppercase),
    ),
    Encoding("base62", "[0-9A-Za-z]+", LETTERS_AND_DIGITS, "token"),
    Encoding(
        "base64", ".+", (*LETTERS_AND_DIGITS, "+/"), "translate(token, '-_', '+/')"
    ),
)


def _normal_upper_tail(z: str) -> str:
    polynomial = " + ".join(
        f"{number(coef)} * pow(abs(z), {degree})"
        for degree, coef in enumerate(NORMAL_TAIL_COEFFICIENTS)
    )
    return let("IF(z > 0, tail, 1 - tail)", z=z, tail=f"pow({polynomial}, -16) / 2")


def _chi_squared_tail(statistic: str, dof: str) -> str:
    """Build SQL for the chi-squared tail using the cube-root normal approximation (Wilson and Hilferty, 1931)."""
    z = f"(cbrt(({statistic}) / freedom) - 1 + spread) / sqrt(spread)"
    return let(_normal_upper_tail(z), freedom=dof, spread="2 / (9 * freedom)")


def _infer_encoding() -> str:
    """Build SQL for the encoding of `token` and the probabilities that two or three draws share a character class."""
    cases = []
    for encoding in ENCODINGS:
        alphabet = "".join(encoding.classes)
        class_ids = "".join(
            str(class_id) * len(chars)
            for class_id, chars in enumerate(encoding.classes)
        )
        p_pair, p_triple = (
            sum((len(chars) / len(alphabet)) ** draws for chars in encoding.classes)
            for draws in (2, 3)
        )
        cases.append(
            f"WHEN token RLIKE r'^{encoding.pattern}$' THEN ('{encoding.name}' AS name, '{alphabet}' AS alphabet, "
            f"'{class_ids}' AS class_of, {strings(encoding.groups)} AS groups, "
            f"{encoding.normal_form} AS letters, {number(p_pair)} AS two, {number(p_triple)} AS three)"
        )
    return f"CASE {' '.join(cases)} END"


def randomness_p_values(token: str) -> str:
    """Build SQL for the (stratum, p_uniform, p_runs, p_serial, p_value) of a token of TOKEN_CHARSET characters.

    Applies a chi-squared uniformity test, a runs test over digits, uppercase letters, lowercase letters and symbols,
    and a serial correlation test. Chi-squared is split into between-group and within-group components, as only the
    former has much power on short tokens. `stratum` identifies the encoding and the length bucket.
    """
    sum_squares = total(
        "transform(array_distinct(codes), code -> pow(n - size(array_remove(codes, code)), 2))"
    )
    group_count = "size(filter(letters, letter -> contains(members, letter)))"
    group_sum_squares = total(
        f"transform(coding.groups, members -> pow({group_count}, 2) / length(members))"
    )
    class_changes = (
        "size(filter(classes, (class, place) -> class != get(classes, place - 1)))"
    )
    run_variance = "(n - 1) * coding.two * (1 - coding.two) + 2 * (n - 2) * (coding.three - pow(coding.two, 2))"
    lag_product_sum = total(
        "transform(codes, (code, place) -> code * coalesce(get(codes, place - 1), 0d))"
    )
    return let(
        "named_struct('stratum', coding.name || '/' || least(int(2 * log2(n) + 1e-9), 14), 'p_uniform', p_uniform, "
        "'p_runs', p_runs, 'p_serial', p_serial, 'p_value', exp(-surprise) * (1 + surprise + pow(surprise, 2) / 2))",
        token=token,
        coding=_infer_encoding(),
        n="double(length(token))",
        k="double(length(coding.alphabet))",
        letters="regexp_extract_all(coding.letters, '.', 0)",
        places="transform(letters, letter -> instr(coding.alphabet, letter))",
        codes="transform(places, place -> place - (k + 1) / 2)",
        classes="transform(places, place -> substring(coding.class_of, place, 1))",
        across=f"k / n * {group_sum_squares} - n",
        p_across=_chi_squared_tail("across", "size(coding.groups) - 1"),
        p_within=_chi_squared_tail(
            f"k / n * {sum_squares} - n - across", "k - size(coding.groups)"
        ),
        p_uniform=let(
            "both * (1 - ln(both))", both="greatest(p_across * p_within, 1e-300)"
        ),
        p_runs="2 * "
        + _normal_upper_tail(
            f"abs({class_changes} - (n - 1) * (1 - coding.two)) / sqrt({run_variance})"
        ),
        p_serial="2 * "
        + _normal_upper_tail(
            f"abs({lag_product_sum}) / ((k * k - 1) / 12 * sqrt(n - 1))"
        ),
        surprise="-ln(greatest(p_uniform * p_runs * p_serial, 1e-300))",
    )


def select_significance_level(
    token_counts: Sequence[int],
    decoy_counts: Sequence[int],
    false_discovery_rate: float,
) -> float:
    """Return the lowest of SIGNIFICANCE_LEVELS whose estimated false discovery rate is within the target.

    `token_counts` and `decoy_counts` count the real and generated tokens at or above each level. The last level
    estimates how many real tokens are random, and the decoys how many of those should reach a lower level. Any excess
    beyond sampling error is counted as false discoveries (after Storey, 2002).
    """
    for level, n_flagged, n_decoys in zip(
        SIGNIFICANCE_LEVELS[:-1], token_counts, decoy_counts, strict=False
    ):
        odds = (n_decoys - decoy_counts[-1]) / max(decoy_counts[-1], 1)
        n_false = (
            n_flagged
            - token_counts[-1] * (1 + odds)
            - 2 * (token_counts[-1] * odds * (1 + odds)) ** 0.5
        )
        if n_false <= false_discovery_rate * (n_flagged + PRIOR_TOKENS):
            return level
    return SIGNIFICANCE_LEVELS[-1]


def _token_patterns(min_length: int) -> list[str]:
    """Return the token regex followed by the subtoken regexes."""
    return [
        f"{charset}{{{min_length},}}" for charset in (TOKEN_CHARSET, *SUBTOKEN_CHARSETS)
    ]


def fit_significance_levels(
    docs: DataFrame,
    text: str = "text",
    *,
    false_discovery_rate: float = 0.05,
    min_length: int = MIN_TOKEN_LENGTH,
) -> dict[str, float]:
    """Fit a p-value threshold per stratum from all distinct tokens and subtokens in `docs`.

    The tests are only asymptotic, so DECOYS_PER_TOKEN random decoys with each token's length and alphabet provide an
    empirical null distribution. Tokens shorter than `min_length` are ignored; use the same value when scanning.
    """
    token_pattern, *subtoken_patterns = _token_patterns(min_length)
    full_tokens_df = docs.select(
        explode(regexp_extract_all(normalize_text(text), lit(token_pattern), 0)).alias(
            "whole"
        )
    )
    subtokens = ", ".join(
        f"regexp_extract_all(whole, r'{pattern}', 0)" for pattern in subtoken_patterns
    )
    tokens_df = full_tokens_df.selectExpr(
        f"explode(concat(array(whole), {subtokens})) AS token"
    ).distinct()
    random_char = (
        "substring(alphabet, pmod(hash(draw, place), length(alphabet)) + 1, 1)"
    )
    decoy_token = let(
        f"array_join(transform(sequence(1, length(token)), place -> {random_char}), '')",
        alphabet=f"({_infer_encoding()}).alphabet",
        draw="xxhash64(token, decoy)",
    )
    # Tokens are small but expensive to process, so Spark would use too few partitions. Repartition by a hash, because
    # the data was just shuffled by token and Spark would optimize away a repartition on the same key.
    repartitioned_df = tokens_df.repartition(
        parallelism(docs.sparkSession), xxhash64("token")
    )
    exploded_df = repartitioned_df.selectExpr(
        "token", f"explode(sequence(0, {DECOYS_PER_TOKEN})) AS decoy"
    )
    samples_df = exploded_df.selectExpr(
        "decoy > 0 AS is_decoy", f"IF(decoy > 0, {decoy_token}, token) AS value"
    )
    count_exprs = [
        F.expr(
            f"array({', '.join(f'count_if({condition} AND tests.p_value >= {level})' for level in SIGNIFICANCE_LEVELS)})"
        )
        for condition in ("NOT is_decoy", "is_decoy")
    ]
    counts_df = (
        with_computed_columns(samples_df, tests=randomness_p_values("value"))
        .groupBy("tests.stratum")
        .agg(*count_exprs)
    )
    return {
        stratum: select_significance_level(*counts, false_discovery_rate)
        for stratum, *counts in sorted(counts_df.collect())
    }


def _candidate_tokens(min_length: int) -> str:
    """Build SQL for the deduplicated (start, end, value) of every token and subtoken in `text`."""
    token_pattern, *subtoken_patterns = _token_patterns(min_length)
    subtokens = ", ".join(
        regex_matches("whole.value", pattern) for pattern in subtoken_patterns
    )
    shift_offsets = "part -> (whole.start + part.start AS start, whole.start + part.end AS end, part.value AS value)"
    with_subtokens = (
        f"array_union(array(whole), transform(concat({subtokens}), {shift_offsets}))"
    )
    candidates = f"IF(whole.value RLIKE '[/_-]', {with_subtokens}, array(whole))"
    return f"flatten(transform({regex_matches('text', token_pattern)}, whole -> {candidates}))"


def _with_kind_rank(kind: str, matches: str) -> str:
    return f"transform({matches}, hit -> (hit.start AS start, {KINDS.index(kind)} AS kind_no, hit.end AS end))"


def _as_spans(ranked_matches: str) -> str:
    return f"cast(transform({ranked_matches}, span -> ({strings(KINDS)}[span.kind_no], span.start, span.end)) AS {SPANS_SCHEMA})"


def find_secrets(
    docs: DataFrame,
    levels: Mapping[str, float],
    text: str = "text",
    *,
    min_length: int = MIN_TOKEN_LENGTH,
) -> DataFrame:
    """Add the columns `base_spans` (matches of PATTERNS) and `spans` (those matches plus random tokens).

    Both hold (kind, start, end) in code points, sorted by start and then by KINDS order, and overwrite existing columns
    of the same name. An assigned value needs at least six characters. A random token or subtoken is dropped if a match
    or a longer one covers it. Strata missing from `levels` use the lowest level. Null and empty texts have no spans.
    Tokens shorter than `min_length` are not tested. Rows are scanned independently in roughly linear time, so
    duplicate rows get identical spans, empty input gives empty output, and there is no shuffle.
    """
    matches = {
        kind: regex_matches("text", pattern) for kind, pattern in PATTERNS.items()
    }
    has_min_length = f"length(regexp_extract(hit.value, r'{ASSIGNMENT_PATTERN}', 2)) >= {MIN_ASSIGNED_LENGTH}"
    matches["assign"] = f"filter({matches['assign']}, hit -> {has_min_length})"
    level = f"try_element_at(map_from_arrays({strings(levels)}, {numbers(levels.values())}), tests.stratum)"
    is_random = let(
        f"tests.p_value >= coalesce({level}, {number(SIGNIFICANCE_LEVELS[0])})",
        tests=randomness_p_values("hit.value"),
    )
    scanned_df = with_computed_columns(
        set_aside(docs, text=normalize_text(text)),
        matched=f"sort_array(concat({', '.join(_with_kind_rank(kind, expr) for kind, expr in matches.items())}))",
        tested=_with_kind_rank(
            "random", f"filter({_candidate_tokens(min_length)}, hit -> {is_random})"
        ),
    )
    is_longest = "NOT span.start <=> get(ordered, span_no + 1).start"
    should_keep = f"span.kind_no < {len(PATTERNS)} OR ({is_longest} AND span.end > coalesce(get(reach, span_no - 1), 0))"
    merged = let(
        f"filter(ordered, (span, span_no) -> {should_keep})",
        ordered="sort_array(concat(matched, tested))",
        reach=prefix_scan("ordered.end", "greatest({}, {})"),
    )
    return restore_columns(
        with_computed_columns(
            scanned_df, base_spans=_as_spans("matched"), spans=_as_spans(merged)
        ),
        "base_spans",
        "spans",
    )


def mask_secrets(
    docs: DataFrame,
    levels: Mapping[str, float],
    text: str = "text",
    *,
    mask: str = "[REDACTED]",
    min_length: int = MIN_TOKEN_LENGTH,
) -> DataFrame:
    """Replace the spans detected by `find_secrets` with `mask`. Nulls and texts without secrets are unchanged."""
    scanned_df = find_secrets(
        set_aside(docs, text=named(text).cast("string")), levels, min_length=min_length
    )
    return restore_columns(
        with_computed_columns(scanned_df, masked=masked("text", "spans", mask)),
        replacing={text: col("masked")},
    )
