"""Group spelling variants in a corpus: find words at edit distance 1 and map rare ones to their common form.

Neighbours are found by a trie traversal implemented with joins. The frontier is a table of states (word, position,
node, edits). At each level it is joined to the outgoing edges of its nodes; a state either follows the edge matching
its next letter or uses its single edit to take another. A state that reaches a leaf with one edit is a match.

Three optimisations limit the frontier size and the traversal depth:

- A single edit leaves one half of a word intact (Mihov and Schulz, 2004). Each first half therefore gets a small trie,
  and each second half a trie of reversed words, which avoids the high fan-out near the root of one large trie.
- A trie holds words of one length and those one letter shorter. Only the longer words are used as queries, deleting a
  letter or substituting a greater one, so each pair is visited once and insertions are unnecessary.
- Edges are path-compressed up to the next branch point (Morrison, 1968), so long words need no extra levels.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    explode,
    expr,
    length,
    lit,
    regexp_extract_all,
    translate,
)

from foldwise.llm.frames import (
    Materializer,
    restore_columns,
    named,
    scratch_tables,
    set_aside,
    normalize_text,
)
from foldwise.operators.joins import Lookup
from foldwise.runtime import materialize

# Body of a regex character class matching ASCII letters and the upper range of Latin-1.
LETTERS = r"A-Za-zÀ-ÿ"
# The broadcast size limit is shared by the lookups of all levels.
LOOKUPS = 8

STATE_COLUMNS = ("trie", "node", "word", "n", "position", "edits")
# Each transition is (characters skipped in the word, characters skipped in the edge label, SQL precondition).
_MAY_EDIT = "edits = 0 AND length(word) = abs(trie)"
TRANSITIONS = {
    "follow": (0, 0, "letter = own_letter"),
    "replace": (1, 1, f"{_MAY_EDIT} AND letter > own_letter"),
    "delete": (1, 0, f"{_MAY_EDIT} AND letter != own_letter"),
}


def explode_words(
    docs: DataFrame, text: str = "text", min_length: int = 1, letters: str = LETTERS
) -> DataFrame:
    """Tokenise `text` into one row per maximal run of at least `min_length` letters, lowercasing ASCII letters.

    The `word` column replaces `text` and any existing `word` column. Other columns are repeated for each token.
    Null and empty texts produce no rows.
    """
    tokens = regexp_extract_all(
        normalize_text(text), lit(f"[{letters}]{{{max(min_length, 1)},}}+"), 0
    )
    exploded = set_aside(docs, runs=tokens).withColumn("word", explode("runs"))
    lowercased = exploded.withColumn(
        "word", translate("word", ascii_uppercase, ascii_lowercase)
    )
    words = restore_columns(lowercased, "word")
    return words if text.lower() == "word" else words.drop(named(text))


def _initial_states(vocabulary: DataFrame) -> DataFrame:
    """Return each word's initial state in four tries. A trie's ID is its longer word length, negated if reversed."""
    trie_ids = "array(length(word), length(word) + 1, -length(word), -length(word) - 1)"
    states = vocabulary.selectExpr(
        "word", "n", f"explode({trie_ids}) AS trie"
    ).selectExpr(
        "trie",
        "IF(trie > 0, word, reverse(word)) AS word",
        "n",
        "int(IF(trie > 0, trie DIV 2, (1 - trie) DIV 2)) AS position",
    )
    return states.selectExpr("*", "left(word, position) AS node", "0 AS edits").select(
        *STATE_COLUMNS
    )


def _outgoing_edges(frontier: DataFrame) -> Lookup:
    """Build the outgoing edges (trie, node, letter, label, leaf_n) of each frontier node from the words below it.

    An edge leading to a single word ends in a leaf and carries that word's count. Its label is empty if the word ends
    at the node. Other edges are labelled with the longest common prefix of their first and last suffix in sort order.
    """
    suffixes = frontier.filter("edits = 0").selectExpr(
        "trie", "node", "n", "substr(word, position + 1) AS rest"
    )
    suffix_ranges = suffixes.groupBy(
        "trie", "node", expr("left(rest, 1) AS letter")
    ).agg(
        F.min("rest").alias("first"), F.max("rest").alias("last"), F.max("n").alias("n")
    )
    prefix_len = "array_position(zip_with(split(first, ''), split(last, ''), (one, other) -> one <=> other), false) - 1"
    label = f"IF(first = last, first, left(first, int({prefix_len}))) AS label"
    edges = suffix_ranges.selectExpr(
        "trie", "node", "letter", label, "IF(first = last, n, NULL) AS leaf_n"
    )
    return Lookup.of(edges, ["trie", "node"], "32 + octet_length(label)", LOOKUPS)


def _advanced(frontier: DataFrame) -> DataFrame:
    """Advance the frontier by one level. States with a non-null `leaf_n` have matched the neighbour in `node`."""
    joined = _outgoing_edges(frontier).attach(
        frontier.selectExpr("*", "substr(word, position + 1, 1) AS own_letter"),
        ["word"],
    )
    stack_args = ", ".join(
        f"{word_skip}, {label_skip}, {condition}"
        for word_skip, label_skip, condition in TRANSITIONS.values()
    )
    candidates = joined.selectExpr(
        "*",
        f"stack({len(TRANSITIONS)}, {stack_args}) AS (skipped, replaced, is_allowed)",
    ).filter("is_allowed")
    label_matches = "substr(word, position + skipped + 1, length(label) - replaced) = substr(label, replaced + 1)"
    states = candidates.filter(label_matches).withColumns(
        {
            "node": concat("node", "label"),
            "position": expr("position + skipped + length(label) - replaced"),
            "edits": expr("edits + skipped"),
        }
    )
    return states.filter(
        "leaf_n IS NULL OR (edits = 1 AND position = length(word))"
    ).select(*STATE_COLUMNS, "leaf_n")


def _terminal_states(
    vocabulary: DataFrame, materializer: Materializer
) -> Iterator[DataFrame]:
    frontier = _initial_states(vocabulary)
    while True:
        states = materializer(_advanced(frontier))
        yield states.filter("leaf_n IS NOT NULL")
        frontier = states.filter("leaf_n IS NULL").select(*STATE_COLUMNS)
        if frontier.isEmpty():
            return


def _find_single_edit_pairs(
    vocabulary: DataFrame, materializer: Materializer
) -> DataFrame:
    """Return each pair of words at edit distance 1 exactly once, as (word, n, other, other_n)."""
    terminal_states = reduce(
        DataFrame.union, _terminal_states(vocabulary, materializer)
    )
    word_sql, other_sql = (
        f"IF(trie > 0, {name}, reverse({name}))" for name in ("word", "node")
    )
    pairs = terminal_states.selectExpr(
        "trie", f"{word_sql} AS word", "n", f"{other_sql} AS other", "leaf_n AS other_n"
    )
    # Deduplicate pairs found in both directions: deleting a repeated letter at the midpoint leaves both halves intact.
    return pairs.filter(
        "trie > 0 OR NOT startswith(other, left(word, int(-trie DIV 2)))"
    ).drop("trie")


def _resolve_roots(links: DataFrame) -> Lookup:
    """Resolve (word, root) links by pointer jumping. Counts increase along each link, so there are no cycles."""
    while True:
        roots = Lookup.of(links, ["word"], "octet_length(root)", LOOKUPS)
        next_hops = (
            roots.renamed({"root": "further"})
            .renamed({"word": "root"})
            .attach(roots.table, ["word"], "left")
        )
        if next_hops.filter("further IS NOT NULL").isEmpty():
            return roots
        links = next_hops.selectExpr("word", "coalesce(further, root) AS root")


def group_variants(
    occurrences: DataFrame,
    word: str = "word",
    min_length: int = 6,
    min_count: int = 5,
    ratio: float = 5,
) -> DataFrame:
    """Map spelling variants to their common form, returning one row (word, form, root, n, n_near, form_n) per word.

    `occurrences` has one row per word occurrence; see `explode_words`. Only words with at least `min_length` code
    points and `min_count` occurrences are included. Two words are neighbours if they differ by one inserted, deleted
    or substituted code point. A word's `form` is its most frequent neighbour, with ties broken by ascending code-point
    order, provided it occurs at least `ratio` times as often. Its `root` is found by following `form` transitively.

    Null and empty words are skipped, duplicate rows count as separate occurrences, and other columns are ignored.
    Empty input produces empty output. Time and space are linear in word length.
    """
    if ratio <= 1:
        raise ValueError(
            "a form must be more frequent than its variants, or following forms would never end"
        )
    words = occurrences.select(named(word).alias("word")).filter(
        length("word") >= max(min_length, 1)
    )
    with scratch_tables(occurrences.sparkSession) as materializer:
        vocabulary = materializer(
            words.groupBy("word")
            .agg(count("*").alias("n"))
            .filter(col("n") >= min_count)
        )
        symmetric_pairs = "stack(2, word, n, other, other_n, other, other_n, word, n) AS (word, n, other, other_n)"
        candidates = (
            _find_single_edit_pairs(vocabulary, materializer)
            .selectExpr(symmetric_pairs)
            .unionByName(vocabulary, allowMissingColumns=True)
        )
        best_match = expr(
            f"min(IF(other_n >= {ratio} * n, struct(-other_n AS rarity, other), NULL)) AS best"
        )
        matches = candidates.groupBy("word", "n").agg(
            count("other").alias("n_near"), best_match
        )
        forms = materializer(
            matches.selectExpr(
                "word", "best.other AS form", "n", "n_near", "-best.rarity AS form_n"
            )
        )
        roots = _resolve_roots(
            forms.filter("form IS NOT NULL").selectExpr("word", "form AS root")
        )
        joined = forms.join(roots.table, "word", "left")
        return materialize(
            joined.selectExpr(
                "word", "form", "coalesce(root, word) AS root", "n", "n_near", "form_n"
            )
        )
