"""Classify URLs with explicit rules and a learned tree of path templates, using only Spark SQL.

Sites generate their pages from a few templates, and low-quality pages tend to span entire templates: tag listings,
calendars, search results. Labels on some pages can therefore be generalised to their whole template. One tree is built
per host, level by level from the root:

- Segments that look auto-generated become `<number>` or `<id>`, and those with few pages are bucketed as `<rare>`.
- Sibling branches are sorted by bad-label rate, and adjacent ones with no significant difference are merged into
  `*`, `*2`, `*3` and so on, in ascending order of rate. Their subtrees are merged as well.
- A branch is truncated with `**` when too few of its pages go deeper. Otherwise the same rules apply at any depth.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, length, regexp_replace, when

from foldwise.functions.sql import number
from foldwise.llm.expressions import WHITESPACE_CHARS, let, string
from foldwise.llm.frames import (
    Materializer,
    with_computed_columns,
    restore_columns,
    scratch_tables,
    set_aside,
    normalize_text,
)
from foldwise.operators.joins import Lookup

VERDICTS = ("allow", "block")
HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"
GENERATED_ID_PATTERN = r"^(?=.*[0-9])(?=.*[A-Za-z])([0-9a-fA-F-]{8,}|[0-9A-Za-z]{16,})$"
PARENT_KEY_COLUMNS = ("host", "template")
SEGMENTS_SQL = "array_remove(split(shape, '/'), '')"


@dataclass(frozen=True)
class Rule:
    """An allow or block rule for URLs on `host` or any of its subdomains whose path starts with `path`."""

    verdict: str
    host: str
    path: str = "/"

    def __post_init__(self):
        if self.verdict not in VERDICTS:
            raise ValueError(f"a verdict must be one of {VERDICTS}")


@dataclass(frozen=True)
class TreeSettings:
    """Settings for building and classifying templates.

    A segment needs `min_pages` pages to avoid the `<rare>` bucket, and a branch needs as many to be expanded. Siblings
    with the same integer percentage of bad labels merge into the preceding group unless a two-proportion z-test
    exceeds `merge_z`. A template's purity is its bad-label rate, smoothed with `prior_labels` pseudo-counts at
    `prior_rate`. Templates with a purity of at least `reject_purity` are blocked.
    """

    min_pages: int = 3
    merge_z: float = 1.96
    prior_rate: float = 0.5
    prior_labels: float = 4.0
    reject_purity: float = 0.8


def looks_like_junk(html: str = "html") -> Column:
    """Return a weak label for unlabelled crawls: true if over 10% of the visible text is non-prose symbols.

    The result is null (unlabelled) for a page without visible text.
    """
    markup_pattern = r"(?is)<(script|style)\b.*?(</\1>|\z)|<[^<>]*>|&\w+;"
    visible_text = regexp_replace(normalize_text(html), markup_pattern, " ")
    remaining_chars = regexp_replace(
        visible_text, f"[{ascii_lowercase}{WHITESPACE_CHARS}]+", ""
    )
    symbol_count = length(regexp_replace(remaining_chars, r"[\p{L}\p{M}\p{N}.,]+", ""))
    return when(
        visible_text.rlike(f"[^{WHITESPACE_CHARS}]"),
        symbol_count * 10 > length(visible_text),
    )


def _normalize_path() -> str:
    """Build SQL that replaces auto-generated segments of `path` with placeholders and drops empty segments."""
    normalized = f"IF(segment RLIKE r'{GENERATED_ID_PATTERN}', '<id>', regexp_replace(segment, '[0-9]+', '<number>'))"
    # Percent-encode literal '<' and '*' so they cannot be mistaken for placeholders or wildcards.
    escaped = "replace(replace(path, '<', '%3C'), '*', '%2A')"
    return f"concat_ws('/', transform(array_remove(split({escaped}, '/'), ''), segment -> {normalized}))"


def _best_rule(rules: Sequence[Rule]) -> str:
    """Build SQL for the (name, verdict) of the longest matching rule. Block rules take precedence on ties."""
    cases = [
        f"WHEN endswith('.' || host, {string('.' + rule.host.lower())}) AND startswith(path, {string(rule.path)}) "
        f"THEN ({string(rule.host + rule.path)} AS name, '{rule.verdict}' AS verdict)"
        for rule in sorted(
            rules,
            key=lambda rule: (
                -len(rule.host + rule.path),
                rule.verdict != "block",
                rule.host,
            ),
        )
    ]
    return (
        f"CASE {' '.join(cases)} END"
        if cases
        else "cast(NULL AS struct<name: string, verdict: string>)"
    )


def _page_count_aggregates() -> list[Column]:
    return [F.sum(name).alias(name) for name in ("pages", "labelled", "bad")]


def _assign_wildcards(branches: DataFrame, settings: TreeSettings) -> Lookup:
    """Build a lookup from (host, template, percent) to `wildcard` for sibling branches that are merged.

    Siblings are first bucketed by percentage, so a parent has at most 101 entries regardless of its branch count.
    """
    buckets = (
        branches.dropna(subset="percent")
        .groupBy(*PARENT_KEY_COLUMNS, "percent")
        .agg(*_page_count_aggregates(), count("*").alias("size"))
    )
    sorted_buckets = expr(
        "sort_array(collect_list(struct(array(percent) AS percents, labelled, bad, size))) AS pools"
    )
    pooled_rate = "(last.bad + pool.bad) / (last.labelled + pool.labelled)"
    variance = (
        f"{pooled_rate} * (1 - {pooled_rate}) * (1 / last.labelled + 1 / pool.labelled)"
    )
    squared_diff = "pow(last.bad / last.labelled - pool.bad / pool.labelled, 2)"
    sums = ", ".join(
        f"last.{name} + pool.{name} AS {name}" for name in ("labelled", "bad", "size")
    )
    merged = f"slice(groups, 1, size(groups) - 1) || array(struct(last.percents || pool.percents AS percents, {sums}))"
    step = f"IF({squared_diff} <= {number(settings.merge_z**2)} * {variance}, {merged}, groups || array(pool))"
    groups = f"aggregate(pools, slice(pools, 1, 0), (groups, pool) -> {let(step, last='try_element_at(groups, -1)')})"
    indexed_groups = (
        f"posexplode(filter({groups}, merged -> merged.size > 1)) AS (group_no, merged)"
    )
    wildcard = "IF(group_no = 0, '*', '*' || string(group_no + 1)) AS wildcard"
    groups_df = (
        buckets.groupBy(*PARENT_KEY_COLUMNS)
        .agg(sorted_buckets)
        .selectExpr(*PARENT_KEY_COLUMNS, indexed_groups)
    )
    wildcards_df = groups_df.selectExpr(
        *PARENT_KEY_COLUMNS, "explode(merged.percents) AS percent", wildcard
    )
    return Lookup.of(wildcards_df, [*PARENT_KEY_COLUMNS, "percent"], 8)


def _expand_level(
    routes: DataFrame, settings: TreeSettings, materializer: Materializer
) -> DataFrame:
    """Append the branch name for the segment at each route's `level` to its `template`, then increment `level`."""
    routes = routes.withColumn("segment", expr(f"get({SEGMENTS_SQL}, level)"))
    segments = (
        routes.filter("segment IS NOT NULL")
        .groupBy(*PARENT_KEY_COLUMNS, "segment")
        .agg(*_page_count_aggregates())
    )
    is_rare = f"pages < {settings.min_pages} AND NOT segment RLIKE r'^<\\w+>$'"
    segments = materializer(
        segments.withColumn("branch", expr(f"IF({is_rare}, '<rare>', segment)"))
    )

    # An unlabelled branch cannot be compared with its siblings, so its percentage is null and it is never merged.
    percent = "100 * bad DIV nullif(labelled, 0) AS percent"
    branches = (
        segments.groupBy(*PARENT_KEY_COLUMNS, "branch")
        .agg(*_page_count_aggregates())
        .selectExpr("*", percent)
    )
    with_wildcards = _assign_wildcards(branches, settings).attach(
        branches, ["branch"], "left"
    )
    branch_names = with_wildcards.selectExpr(
        *PARENT_KEY_COLUMNS, "branch", "coalesce(wildcard, branch) AS name"
    )
    name_lookup = Lookup.of(
        branch_names, [*PARENT_KEY_COLUMNS, "branch"], "octet_length(name)"
    )

    # Segments with no matching branch fall back to the `<rare>` bucket.
    with_names = name_lookup.renamed({"branch": "segment"}).attach(
        routes, ["shape"], "left"
    )
    with_fallback = with_names.withColumn(
        "branch", expr("IF(segment IS NOT NULL AND name IS NULL, '<rare>', NULL)")
    )
    resolved = name_lookup.renamed({"name": "pool_name"}).attach(
        with_fallback, ["shape"], "left"
    )
    template = expr("concat_ws('/', template, coalesce(name, pool_name))")
    next_routes = resolved.withColumns(
        {"template": template, "level": col("level") + 1}
    )
    return materializer(next_routes.drop("segment", "branch", "name", "pool_name"))


def _find_branch_points(routes: DataFrame, settings: TreeSettings) -> Lookup:
    """Find the next level (`fork`) where each branch's paths diverge, all end, or drop below `min_pages` (`fades`)."""
    remaining = routes.selectExpr(
        "*", f"posexplode({SEGMENTS_SQL}) AS (place, segment)"
    ).filter("place >= level")
    is_sparse = expr(f"sum(pages) < {settings.min_pages} AS is_thin")
    level_stats = remaining.groupBy(*PARENT_KEY_COLUMNS, "place").agg(
        is_sparse, expr("min(segment) != max(segment) AS differs")
    )
    branch_level = "coalesce(min(IF(differs OR is_thin, place, NULL)), max(place) + 1)"
    aggregates = expr(f"{branch_level} AS fork"), expr(
        f"{branch_level} <=> min(IF(is_thin, place, NULL)) AS fades"
    )
    return Lookup.of(
        level_stats.groupBy(*PARENT_KEY_COLUMNS).agg(*aggregates), PARENT_KEY_COLUMNS, 8
    )


def _complete_templates(
    routes: DataFrame, settings: TreeSettings, materializer: Materializer
) -> DataFrame:
    """Expand every `template` until it is complete. A prefix shared by a whole branch is appended in one step."""
    prefix = f"slice({SEGMENTS_SQL}, level + 1, fork - level)"
    template = f"concat_ws('/', template, {prefix}, IF(fades AND size({SEGMENTS_SQL}) > fork, '**', NULL))"
    updates = {"template": expr(template), "level": expr("IF(fades, NULL, fork)")}
    has_more_segments = expr(f"coalesce(level < size({SEGMENTS_SQL}), false)")
    completed = []
    while True:
        with_branch_points = _find_branch_points(routes, settings).attach(
            routes, ["shape"], "left"
        )
        updated = materializer(
            with_branch_points.withColumns(updates).drop("fork", "fades")
        )
        completed.append(updated.filter(~has_more_segments))
        if updated.filter(has_more_segments).isEmpty():
            return reduce(DataFrame.unionByName, completed)
        routes = _expand_level(
            updated.filter(has_more_segments), settings, materializer
        )


def _build_template_lookup(work: DataFrame, settings: TreeSettings) -> Lookup:
    """Build a lookup from (host, shape) to the matching `template` and its `purity`."""
    counts = [
        expr("count(*) AS pages"),
        expr("count(is_bad) AS labelled"),
        expr("count_if(is_bad) AS bad"),
    ]
    with scratch_tables(work.sparkSession) as materializer:
        routes = materializer(
            work.groupBy("host", "shape")
            .agg(*counts)
            .selectExpr("*", "'' AS template", "0 AS level")
        )
        routes = _complete_templates(routes, settings, materializer)
        prior = settings.prior_labels
        purity = f"try_divide(bad + {number(prior * settings.prior_rate)}, labelled + {number(prior)}) AS purity"
        scores = (
            routes.groupBy("host", "template")
            .agg(*_page_count_aggregates())
            .selectExpr("host", "template", purity)
        )
        scored_routes = Lookup.of(scores, ["host", "template"], 8).attach(
            routes, ["shape"]
        )
        templates = scored_routes.selectExpr(
            "host", "shape", "IF(template = '', '/', template) AS template", "purity"
        )
        return Lookup.of(templates, ["host", "shape"], "8 + octet_length(template)")


def classify_urls(
    pages: DataFrame,
    is_bad: Column,
    rules: Sequence[Rule] = (),
    url: str = "url",
    *,
    settings: TreeSettings = TreeSettings(),
) -> DataFrame:
    """Add `host`, `path`, `rule`, `verdict`, `template` and `purity`, replacing existing columns with those names.

    `is_bad` labels the pages and is null for unlabelled ones. Rows are not deduplicated. The host is the part after
    the first '://', with ASCII letters lowercased. URLs that are null or lack '://' get an empty host and path and
    share one template. The verdict comes from the longest matching rule, falling back to the template's verdict.
    Pages are pre-aggregated by host and normalised path before any shuffle, so the cost of a large host is bounded by
    its distinct paths. The number of iterations depends on a path's branch points, not its length. Empty input
    produces empty output.
    """
    parsed = with_computed_columns(
        set_aside(pages, url=normalize_text(url), label=is_bad.cast("boolean")),
        host=f"translate(regexp_extract(url, r'{HOST_AND_PATH_PATTERN}', 1), '{ascii_uppercase}', '{ascii_lowercase}')",
        path=f"regexp_extract(url, r'{HOST_AND_PATH_PATTERN}', 2)",
    )
    normalized = with_computed_columns(
        parsed, shape=_normalize_path(), fit=_best_rule(rules)
    )
    template_lookup = _build_template_lookup(
        with_computed_columns(normalized, is_bad="label"), settings
    )
    classified = template_lookup.attach(normalized.drop("label"), ["url"]).selectExpr(
        "*",
        "fit.name AS rule",
        f"coalesce(fit.verdict, IF(purity >= {number(settings.reject_purity)}, 'block', 'allow')) AS verdict",
    )
    return restore_columns(
        classified, "host", "path", "rule", "verdict", "template", "purity"
    )
