"""Data augmentation for the PII tagger: insert synthetic values in varied formats into real text.

Pattern-derived labels only cover what the patterns already match. These examples add the formats that they miss,
along with hard negatives that only look like PII. All values are randomly generated, not real personal data.
"""

from __future__ import annotations

import random
import re
import string
from collections.abc import Iterator, Sequence

from foldwise.llm.tagger import Span

# In a template, # is a digit, % a number up to 255, ^ a hexadecimal digit, ~ a word and & a top-level domain.
TEMPLATES = {
    "email": (
        "~@~.&",
        "~.~@~.&",
        "~##@~.~.&",
        "~_~@~-~.&",
        "~[at]~[dot]&",
        "~.~ [at] ~ [dot] &",
        "~(at)~.&",
        "~ @ ~.&",
    ),
    "ip": ("%.%.%.%", "%[.]%[.]%[.]%"),
    "card": (
        "################",
        "#### #### #### ####",
        "####-####-####-####",
        "#### ###### #####",
        "###############",
    ),
    "phone": (
        "+# (###) ###-####",
        "+## ## #### ####",
        "+###########",
        "(###) ###-####",
        "###-###-####",
        "###.###.####",
        "0## #### ####",
        "0# ## ## ## ##",
    ),
}
NEGATIVE_TEMPLATES = (
    "%",
    "19##",
    "20##-0#-1#",
    "##/##/20##",
    "##.##.19##",
    "#.#.",
    "v#.%.#",
    "$#,###.##",
    "##:##",
    "(19##)",
    "[%]",
    "19##-20##",
    "######",
    "@~",
    "~.&",
    "^" * 32,
    '~ = "' + "^" * 40 + '"',
)
TOP_LEVEL_DOMAINS = ("com", "org", "net", "edu", "de", "fr", "es", "io")
MAX_INSERTIONS = 5
NEGATIVE_PROBABILITY = 0.35
EXTRA_VALUE_PROBABILITY = 0.3
# Probability that an email address, card or phone number uses a randomly generated template.
RANDOM_TEMPLATE_PROBABILITY = 0.5
AT_SIGNS = ("@", " @ ", "[at]", " [at] ", "(at)", " (at) ")
DOTS = (".", "[dot]", " [dot] ", "(dot)", " (dot) ")


def _random_digit_groups(
    n_digits: int, sizes: Sequence[int], separators: Sequence[str], rng: random.Random
) -> str:
    """Generate a template of at least `n_digits` digits in groups. The first separator may differ from the others."""
    groups = ["#" * rng.choice(sizes)]
    while sum(map(len, groups)) < n_digits:
        groups.append(
            "#" * min(rng.choice(sizes), max(n_digits - sum(map(len, groups)), 2))
        )
    return groups[0] + rng.choice(separators) + rng.choice(separators).join(groups[1:])


def _random_template(kind: str | None, rng: random.Random) -> str:
    if kind in (None, "ip") or rng.random() >= RANDOM_TEMPLATE_PROBABILITY:
        return rng.choice(TEMPLATES[kind] if kind else NEGATIVE_TEMPLATES)
    if kind == "email":
        return f"{rng.choice(('~', '~.~', '~##'))}{rng.choice(AT_SIGNS)}~{rng.choice(DOTS)}&"
    if kind == "card":
        return _random_digit_groups(
            rng.randint(15, 18), (4, 4, 5, 6, 8), rng.choice(" -."), rng
        )
    return rng.choice(("", "", "0", "+")) + _random_digit_groups(
        rng.randint(9, 11), (2, 3, 3, 4, 4, 5, 7), "  -./", rng
    )


def _fill_template(template: str, words: Sequence[str], rng: random.Random) -> str:
    def sample_word() -> str:
        if words and rng.random() < 0.5:
            return rng.choice(words)
        return "".join(rng.choices(string.ascii_lowercase, k=rng.randint(3, 9)))

    generators = {
        "#": lambda: rng.choice(string.digits),
        "%": lambda: str(rng.randrange(rng.choice((10, 256, 256)))),
        "^": lambda: rng.choice("0123456789abcdef"),
        "~": sample_word,
        "&": lambda: rng.choice(TOP_LEVEL_DOMAINS),
    }
    return "".join(
        generators[char]() if char in generators else char for char in template
    )


def _insert_synthetic_values(
    text: str, spans: list[Span], words: Sequence[str], rng: random.Random
) -> tuple[str, list[Span]]:
    """Insert one synthetic value, or several as in a contact line, at a word boundary that touches no existing span."""
    offset = text.find(" ", rng.randrange(len(text) + 1)) + 1
    if any(start <= offset <= end + 1 for _, start, end in spans) or re.search(
        r"\d", text[max(offset - 2, 0) : offset + 1]
    ):
        return text, spans
    inserted, new_spans = "", []
    while not inserted or rng.random() < EXTRA_VALUE_PROBABILITY:
        kind = (
            None if rng.random() < NEGATIVE_PROBABILITY else rng.choice(list(TEMPLATES))
        )
        value = _fill_template(_random_template(kind, rng), words, rng)
        if kind:
            new_spans.append(
                (kind, offset + len(inserted), offset + len(inserted) + len(value))
            )
        inserted += value + rng.choice((" ", " ", " ", ", ", ". ", "\n"))
    shifted_spans = [
        (span_kind, *(pos + len(inserted) * (start > offset) for pos in (start, end)))
        for span_kind, start, end in spans
    ]
    return text[:offset] + inserted + text[offset:], shifted_spans + new_spans


def augment_windows(
    windows: Sequence[tuple[str, Sequence[Span]]], seed: int
) -> Iterator[tuple[str, list[Span]]]:
    """Yield random samples of the labelled `windows` indefinitely, inserting a few labelled synthetic values in each."""
    rng = random.Random(seed)
    while True:
        text, spans = rng.choice(windows) if windows else ("", [])
        spans = list(spans)
        words = re.findall("[a-z]{2,}", text)
        for _ in range(rng.randint(1, MAX_INSERTIONS)):
            text, spans = _insert_synthetic_values(text, spans, words, rng)
        yield text, spans
