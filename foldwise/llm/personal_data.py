"""Detect and mask PII: email addresses, IP addresses, card numbers and phone numbers.

Strict regexes match the standard formats. A character-level tagger also runs on every text to detect other formats,
such as a phone number without its country code or an email address with its at sign spelled out.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit, xxhash64

from foldwise.llm import texts
from foldwise.llm.expressions import SPANS_SCHEMA, masked, strings
from foldwise.llm.frames import restore_columns, named, set_aside, normalize_text
from foldwise.llm.spellings import augment_windows
from foldwise.llm.tagger import WINDOW, Span, Tagger, train_tagger
from foldwise.operators.ordering import hash_sample

# A match only counts if its capture group matched. Where the group is optional, the prefix consumes runs that cannot
# start a valid match, so the regex engine does not retry from every character in the run.
PATTERNS = {
    "email": re.compile(r"[A-Za-z0-9._%+-]++(@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++)?"),
    "ip": re.compile(r"[0-9]++(\.[0-9]++\.[0-9]++\.[0-9]++)?"),
    "card": re.compile(r"[0-9]((?:[ -]?[0-9])++)"),
    "phone": re.compile(r"\+[0-9]([ ().0-9-]+[0-9])"),
}
KINDS = tuple(PATTERNS)
OBFUSCATED_EMAIL_PATTERN = re.compile(
    r"\w ?(?:@|[\[(]at[\])]) ?\w[\w-]*+ ?(?:\.|[\[(]dot[\])]) ?\w"
)
SPAN_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int32(), "end": pa.int32()})
)


def _extract_digits(value: str) -> str:
    return re.sub("[^0-9]+", "", value)


def _passes_luhn(digits: str) -> bool:
    return (
        sum(
            sum(divmod(int(digit) << i % 2, 10))
            for i, digit in enumerate(reversed(digits))
        )
        % 10
        == 0
    )


def _is_valid(kind: str, value: str, strict: bool) -> bool:
    """Validate a candidate, including the length, range and checksum checks that the regexes and tagger cannot do."""
    if kind == "email":
        return strict or bool(OBFUSCATED_EMAIL_PATTERN.search(value))
    if kind == "ip":
        octets = [octet.lstrip("0") for octet in re.findall("[0-9]+", value)]
        return (
            len(octets) == 4
            and value.count(".") == 3
            and all((len(octet), octet) <= (3, "255") for octet in octets)
        )
    digits = _extract_digits(value)
    if re.search(r"[^0-9 ()./+-]", value):
        return False
    if kind == "card":
        return (16 if strict else 13) <= len(digits) <= 19 and _passes_luhn(digits)
    return (8 if strict else 9) <= len(digits) <= 15


def pattern_spans(text: str) -> list[Span]:
    """Return each kind's leftmost non-overlapping regex matches that pass validation, ordered by kind and start."""
    has_digit = any(digit in text for digit in "0123456789")
    return [
        (kind, *match.span())
        for kind, pattern in PATTERNS.items()
        if ("@" in text if kind == "email" else has_digit)
        for match in pattern.finditer(text)
        if match[1] and _is_valid(kind, match[0], strict=True)
    ]


def _filter_tagged_spans(
    text: str, base_spans: Sequence[Span], tagged_spans: Sequence[Span]
) -> list[Span]:
    """Keep valid tagger spans that overlap no regex span and, except for emails, are not part of a longer word."""
    covered = np.zeros(len(text), bool)
    for _, start, end in base_spans:
        covered[start:end] = True
    return [
        (kind, start, end)
        for kind, start, end in tagged_spans
        if not covered[start:end].any()
        and (
            kind == "email"
            or not (text[start - 1 : start].isalnum() or text[end : end + 1].isalnum())
        )
        and _is_valid(kind, text[start:end], strict=False)
    ]


def _detect_spans(tagger: Tagger, chunk: list[str]) -> pa.Array:
    base_spans = [pattern_spans(text) for text in chunk]
    spans = [
        (
            sorted(
                base + _filter_tagged_spans(text, base, tagged),
                key=lambda span: (KINDS.index(span[0]), span[1]),
            )
            if tagged
            else base
        )
        for text, base, tagged in zip(
            chunk, base_spans, tagger.spans(chunk), strict=True
        )
    ]
    return pa.StructArray.from_arrays(
        [pa.array(base_spans, SPAN_TYPE), pa.array(spans, SPAN_TYPE)],
        ["base_spans", "spans"],
    )


def label_by_patterns(
    docs: DataFrame, text: str = "text", *, max_documents: int = 20_000
) -> DataFrame:
    """Build regex-labelled training rows (text, spans) from about `max_documents` distinct unlabelled texts."""
    text_df = docs.select(normalize_text(text).alias("text"))
    sample_df = hash_sample(
        text_df,
        ["text"],
        max_documents,
        text_df.select(xxhash64("text")).distinct().count(),
    ).distinct()
    spans = texts.map_texts(
        sample_df.text,
        lambda: lambda chunk: pa.array(map(pattern_spans, chunk), SPAN_TYPE),
        SPANS_SCHEMA,
    )
    return sample_df.withColumn("spans", spans)


def fit_tagger(
    labelled_df: DataFrame,
    text: str = "text",
    spans: str = "spans",
    *,
    max_windows: int = 4_000,
    updates: int = 500,
    seed: int = 0,
) -> Tagger:
    """Train a tagger on texts with (kind, start, end) spans, ignoring null spans and kinds not in KINDS.

    Executors extract one window per text, around one of its spans if it has any. Up to `max_windows` distinct
    windows are sampled by hash, collected to the driver and augmented with synthetic values (see `spellings`).
    """
    spans_df = labelled_df.select(
        normalize_text(text).alias("text"), named(spans).alias("spans")
    ).selectExpr(
        "text",
        f"filter(coalesce(spans, array()), span -> array_contains({strings(KINDS)}, span.kind) "
        "AND span.start < span.end) AS spans",
        f"hash(text, {seed}) AS draw",
    )
    start_near_span = f"get(spans, pmod(draw, greatest(size(spans), 1))).start - pmod(hash(draw), {WINDOW // 2})"
    random_start = f"pmod(draw, length(text) + 1) - {WINDOW // 2}"
    overlapping_spans = (
        f"filter(spans, span -> span.end > origin AND span.start < origin + {WINDOW})"
    )
    windows_df = spans_df.selectExpr(
        "*", f"greatest(coalesce({start_near_span}, {random_start}), 0) AS origin"
    ).selectExpr(
        f"substring(text, origin + 1, {WINDOW}) AS text",
        f"transform({overlapping_spans}, span -> (span.kind, span.start - origin, span.end - origin)) AS spans",
    )
    sample = (
        windows_df.distinct()
        .orderBy(xxhash64("text", lit(seed)), "text", "spans")
        .limit(max_windows)
        .collect()
    )
    return train_tagger(
        augment_windows(sample, seed), KINDS, updates=updates, seed=seed
    )


def find_personal_data(
    docs: DataFrame, tagger: Tagger, text: str = "text"
) -> DataFrame:
    """Add `base_spans` (regex matches) and `spans` (regex matches plus tagger detections) to every row.

    Both are arrays of (kind, start, end) with code point offsets, sorted in KINDS order and then by start. Existing
    columns with these names are overwritten. Null and empty texts have no spans, duplicate rows get identical spans,
    and empty input gives empty output. Runs in time linear in the text length, without a shuffle.
    """
    result_schema = f"struct<base_spans: {SPANS_SCHEMA}, spans: {SPANS_SCHEMA}>"
    detections = texts.map_texts(
        normalize_text(text), lambda: partial(_detect_spans, tagger), result_schema
    )
    return restore_columns(
        set_aside(docs, found=detections).select("*", "found.*"), "base_spans", "spans"
    )


def mask_personal_data(
    docs: DataFrame, tagger: Tagger, text: str = "text", *, mask: str = "[PERSONAL]"
) -> DataFrame:
    """Replace all PII detected by `find_personal_data` with `mask`. Null texts stay null."""
    spans_df = find_personal_data(
        set_aside(docs, text=named(text).cast("string")), tagger
    )
    return restore_columns(
        spans_df, replacing={text: expr(masked("text", "spans", mask))}
    )
