import random
from collections import Counter, defaultdict

import pandas as pd
import pytest
from pyspark.sql.functions import col

from foldwise.llm.jobs import URL_RULES, url_report
from foldwise.llm.urls import Rule, classify_urls, looks_like_junk
from foldwise.runtime import create_local_df
from tests.helpers import to_pandas
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    assert_native_plan,
    collect_sorted,
    add_conflicting_columns,
)

# Synthetic URLs mapped to their expected (host, path, rule, verdict).
URL_PARSE_CASES = {
    None: ("", "", None, "allow"),
    "": ("", "", None, "allow"),
    "example.net/en/1": ("", "", None, "allow"),
    "HTTP://Blog.Example.NET/en/1?x=/de/#y": (
        "blog.example.net",
        "/en/1",
        "example.net/en/",
        "allow",
    ),
    "http://example.net/EN/1": ("example.net", "/EN/1", "net/", "block"),
    "http://myexample.net/en/1": ("myexample.net", "/en/1", "net/", "block"),
    "http://example.net": ("example.net", "", None, "allow"),
    "http://example.net:80/": ("example.net:80", "/", None, "allow"),
    "http://net/": ("net", "/", "net/", "block"),
    "http://planet/": ("planet", "/", None, "allow"),
    "://É.org/fr/a\nb": ("É.org", "/fr/a\nb", "org/fr/", "allow"),
    "x?u=ftp://example.com/de/http://b": (
        "example.com",
        "/de/http://b",
        "example.com/de/",
        "block",
    ),
    "http://tie.io/": ("tie.io", "/", "tie.io/", "block"),
    "http://long.io" + "/a" * 20_000: ("long.io", "/a" * 20_000, None, "allow"),
}


def make_pages_df(spark, rows):
    return create_local_df(
        spark,
        "page_id long, url string, bad boolean",
        [(page_id, *row) for page_id, row in enumerate(rows)],
    )


def test_longest_matching_rule_takes_precedence(spark):
    pages = add_conflicting_columns(
        make_pages_df(
            spark, [(url, None) for url in [*URL_PARSE_CASES, *URL_PARSE_CASES]]
        ),
        "host",
        "verdict",
    )
    rules = (*URL_RULES, Rule("allow", "tie.io"), Rule("block", "tie.io"))
    rows = collect_sorted(classify_urls(pages, col("bad"), rules))
    assert [(row.host, row.path, row.rule, row.verdict) for row in rows] == 2 * list(
        URL_PARSE_CASES.values()
    )
    assert rows[-1].template == "/**"
    assert_conflicting_columns_preserved(rows, "host", "verdict")


def test_labels_propagate_by_host_and_template(spark):
    tags = [first + second for first in "abcde" for second in "fghij"]
    rows = [
        *[
            (f"http://shop.io/{lang}/{n}.html", n == 0)
            for lang in ("en", "de", "fr")
            for n in range(30)
        ],
        *[(f"http://shop.io/tag/{tag}", True) for tag in tags],
        ("http://other.io/1", None),
        ("http://shop.io/de/777.html", None),
        ("http://shop.io/tag/unseen", None),
        ("http://other.io/tag/unseen", True),
        ("http://other.io/3f2a9c1e-77b0", None),
    ]
    classified = collect_sorted(classify_urls(make_pages_df(spark, rows), col("bad")))
    assert [(row.template, row.verdict, row.purity) for row in classified[-4:]] == [
        ("/*/<number>.html", "allow", pytest.approx(5 / 94)),
        ("/tag/<rare>", "block", pytest.approx(27 / 29)),
        ("/<rare>/**", "allow", pytest.approx(3 / 5)),
        ("/<id>", "allow", 0.5),
    ]


def test_urls_differing_only_in_deep_segments_are_classified_separately(spark):
    # Synthetic URLs mapped to their labels.
    prefix, long_prefix = "/a" * 8, "/a" * 2_000
    labels = {
        f"http://ninth.io{prefix}/tag": True,
        f"http://ninth.io{prefix}/news": False,
        f"http://far.io{long_prefix}/en/b/tag/c": True,
        f"http://far.io{long_prefix}/en/b/news/c": False,
        f"http://far.io{long_prefix}/de/b/tag/c": True,
        f"http://far.io{long_prefix}/de/b/news/c": False,
        f"http://longer.io{prefix}": True,
        f"http://longer.io{prefix}/b": False,
        f"http://longer.io{prefix}/b/b": True,
        "http://longer.io/": False,
    }
    classified = collect_sorted(
        classify_urls(make_pages_df(spark, [*labels.items()] * 20), col("bad"))
    )
    assert [row.verdict == "block" for row in classified] == [*labels.values()] * 20
    assert [row.template for row in classified[:3]] == [
        f"{prefix}/tag",
        f"{prefix}/news",
        f"{long_prefix}/*/b/tag/c",
    ]


def test_merges_and_blocks_small_junk_sibling_branches_at_any_depth(spark):
    names = [first + second for first in "abcdefgh" for second in "vwxyz"]
    labelled_segments = [
        *[("news", False)] * 200,
        *[(name, True) for name in names for _ in range(5)],
        *[("new", None)] * 5,
    ]
    rows = [
        (f"http://site{depth}.io{'/a' * depth}/{segment}/1", is_junk)
        for depth in (1, 10)
        for segment, is_junk in labelled_segments
    ]
    classified = collect_sorted(classify_urls(make_pages_df(spark, rows), col("bad")))
    assert [row.verdict == "block" for row in classified] == [
        bool(is_junk) for _, is_junk in rows
    ]
    assert {row.template for row in classified[: len(labelled_segments)]} == {
        "/a/news/<number>",
        "/a/*/<number>",
        "/a/new/<number>",
    }


def compute_reference_templates(pages, template=""):
    """Yield (page_id, template) for each (page_id, segments, label) under a node, recursing one level at a time."""
    descendants = [page for page in pages if page[1]]
    yield from (
        (page_id, template or "/") for page_id, segments, _ in pages if not segments
    )
    if len(descendants) < 3:
        yield from ((page_id, f"{template}/**") for page_id, _, _ in descendants)
        return
    segment_counts = Counter(page[1][0] for page in descendants)
    branches = defaultdict(list)
    rate_buckets = defaultdict(list)
    groups = []
    for page_id, (segment, *rest), label in descendants:
        branches[segment if segment_counts[segment] >= 3 else "<rare>"].append(
            (page_id, rest, label)
        )

    def get_labels(names):
        return [
            label
            for name in names
            for _, _, label in branches[name]
            if label is not None
        ]

    def have_similar_rates(left, right):
        pooled_rate = sum(left + right) / len(left + right)
        rate_diff = sum(left) / len(left) - sum(right) / len(right)
        return rate_diff**2 <= 1.96**2 * pooled_rate * (1 - pooled_rate) * (
            1 / len(left) + 1 / len(right)
        )

    for name in branches:
        if branch_labels := get_labels([name]):
            rate_buckets[100 * sum(branch_labels) // len(branch_labels)].append(name)
    for _, bucket in sorted(rate_buckets.items()):
        groups.append(
            groups.pop() + bucket
            if groups and have_similar_rates(get_labels(groups[-1]), get_labels(bucket))
            else bucket
        )
    for group_id, group in enumerate((group for group in groups if len(group) > 1), 1):
        branches[f"*{group_id}".removesuffix("1")] = [
            page for name in group for page in branches.pop(name)
        ]
    for name, branch_pages in branches.items():
        yield from compute_reference_templates(branch_pages, f"{template}/{name}")


def test_templates_match_reference_on_random_urls(spark):
    rng = random.Random(0)
    junk_rates = {"a": 0, "b": 0.05, "c": 0.5, "d": 0.95, "e": 1, "f": 0.5, "g": 1}
    pages = []
    for page_id in range(1500):
        segments = [
            "shop",
            *rng.choices(list(junk_rates), [9, 9, 9, 9, 9, 2, 1], k=rng.randrange(4)),
        ]
        pages.append(
            (
                page_id,
                segments,
                rng.choice(
                    [None, *[rng.random() < junk_rates.get(segments[-1], 0)] * 3]
                ),
            )
        )
    rows = [
        (f"http://random.io/{'/'.join(segments)}", label)
        for _, segments, label in pages
    ]
    actual = [
        (row.page_id, row.template)
        for row in collect_sorted(classify_urls(make_pages_df(spark, rows), col("bad")))
    ]
    assert actual == sorted(compute_reference_templates(pages)) and any(
        "*2" in template for _, template in actual
    )


def test_weak_labels(spark):
    rows = [
        ("http://free-casino.io/", None),
        (
            "http://alphabet.io/casino",
            '<script>x="</p>%%%%%%%%%%%%%%%%"</script><p>Some plain words &amp; more.</p>',
        ),
        ("http://a.io/", "<p>buy### now$$$ cheap%%%</p>"),
        (None, "<p> </p>"),
    ]
    labels = (
        create_local_df(spark, "url string, html string", rows)
        .select(looks_like_junk())
        .collect()
    )
    assert [label for (label,) in labels] == [None, False, True, None]


def test_url_report_classifies_every_page(spark, small, without_broadcast):
    report = url_report(spark, str(small))
    assert_native_plan(report)
    actual = to_pandas(report, "page_id")
    assert actual.page_id.tolist() == sorted(
        pd.read_parquet(small / "pages.parquet").page_id
    )
    matched_rules = set(actual.dropna()[["rule", "verdict"]].itertuples(index=False))
    assert matched_rules <= {
        (rule.host + rule.path, rule.verdict) for rule in URL_RULES
    }
    assert set(
        actual.verdict[actual.rule.isna() & actual.host.str.contains("thth|ther|tion")]
    ) == {"allow"}


def test_handles_empty_input(spark):
    assert (
        classify_urls(make_pages_df(spark, []), col("bad"), URL_RULES).collect() == []
    )
