"""Builders for row-level Spark SQL expressions: literals, let bindings, prefix scans and regex match positions."""

from __future__ import annotations

from collections.abc import Iterable

from foldwise.functions.sql import number

# ASCII whitespace. Java regexes match a list of single characters faster than ranges.
WHITESPACE_CHARS = r"\x20\t\n\x0B\f\r"
WORD_PATTERN = f"[^{WHITESPACE_CHARS}]+"
SPANS_SCHEMA = "array<struct<kind: string, start: int, end: int>>"
CHUNK_SIZE = 256


def string(value: str) -> str:
    """Build a string literal, hex-encoded to avoid escaping."""
    return f"string(X'{value.encode().hex()}')"


def strings(values: Iterable[str]) -> str:
    """Build an array<string> literal."""
    return f"cast(array({', '.join(map(string, values))}) AS array<string>)"


def numbers(values: Iterable[float]) -> str:
    """Build an array<double> literal."""
    return f"cast(array({', '.join(map(number, values))}) AS array<double>)"


def let(body: str, **values: str) -> str:
    """Evaluate each of `values` once and bind it to its name in `body`. A value may reference earlier bindings."""
    for name, value in reversed(values.items()):
        # With transform(array(value), ...)[0], Spark derives types per row in time exponential in the nesting depth.
        body = (
            f"aggregate(array(), {value}, (bound, nothing) -> bound, {name} -> {body})"
        )
    return body


def split_words(text: str) -> str:
    """Split text into WORD_PATTERN matches. Splitting on one literal character is over twice as fast as extraction."""
    return (
        rf"array_remove(split(regexp_replace({text}, r'[\t\n\x0B\f\r]', ' '), ' '), '')"
    )


def total(array: str) -> str:
    """Sum an array as a double."""
    return f"aggregate({array}, 0d, (so_far, term) -> so_far + term)"


def prefix_scan(array: str, combine: str) -> str:
    """Build an inclusive prefix scan over an array of non-negative numbers; `combine` is a template such as '{} + {}'.

    The offset doubles at each step, which takes O(n log n) time, versus O(n^2) for appending to an array.
    """
    step = combine.format(
        "entry", "coalesce(get(partial, place - shiftleft(1, doubling)), 0)"
    )
    levels = "sequence(0, int(log2(greatest(size(unscanned), 1))))"
    scan = f"aggregate({levels}, unscanned, (partial, doubling) -> transform(partial, (entry, place) -> {step}))"
    return let(scan, unscanned=array)


def regex_matches(text: str, pattern: str) -> str:
    """Find the leftmost non-overlapping regex matches as an array of (start, end, value), with code point offsets.

    `pattern` must not match the empty string, and any single quote in it must be written as an escape sequence.
    """
    strides = "transform(found, (hit, hit_no) -> length(gaps[hit_no]) + length(hit))"
    to_span = "(hit, stop) -> named_struct('start', stop - length(hit), 'end', stop, 'value', hit)"
    return let(
        f"zip_with(found, {prefix_scan(strides, '{} + {}')}, {to_span})",
        found=f"regexp_extract_all({text}, r'{pattern}', 0)",
        gaps=f"IF(size(found) > 0, split({text}, r'{pattern}'), found)",
    )


def masked(text: str, spans: str, mask: str) -> str:
    """Replace each range of `text` covered by `spans` with `mask`. Spans may overlap and need not be sorted.

    The cost of substring grows linearly with its start offset, so each one is taken from only the chunks it overlaps.
    """

    def slice_text(start: str, end: str) -> str:
        chunks = f"transform(sequence({start} DIV {CHUNK_SIZE}, {end} DIV {CHUNK_SIZE}), chunk_no -> get(chunks, int(chunk_no)))"
        return f"substring(array_join({chunks}, ''), {start} % {CHUNK_SIZE} + 1, {end} - {start})"

    prev_end = "coalesce(get(reach, span_no - 1), 0)"
    segment = f"IF(span_no = 0 OR span.start > {prev_end}, {slice_text(prev_end, 'span.start')} || {string(mask)}, '')"
    suffix = slice_text("array_max(reach)", f"({CHUNK_SIZE} * size(chunks))")
    masked_text = let(
        f"array_join(transform(ordered, (span, span_no) -> {segment}), '') || {suffix}",
        chunks=f"regexp_extract_all({text}, '(?s).{{1,{CHUNK_SIZE}}}', 0)",
        ordered=f"sort_array(transform({spans}, span -> named_struct('start', span.start, 'end', span.end)))",
        reach=prefix_scan("ordered.end", "greatest({}, {})"),
    )
    return f"IF(size({spans}) > 0, {masked_text}, {text})"
