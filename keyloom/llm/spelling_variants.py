"""Group rare spelling variants under frequent words at edit distance 1.

Node ids are assigned in two tries, one over the words and one over the reversed words. Each split point in a word is
then a pair of integers: its prefix node and its suffix node. A split may skip one code point. Two words differ by a
substitution iff they share a skipping split, and by an insertion iff a skipping split of one is a plain split of
the other (based on Belazzougui, CPM 2009). Matching requires no hashing or string comparison.

Words that share a node pair differ in a single position, so a group has at most alphabet size + 1 words. They are
all neighbours of each other, so only their count and most frequent word are needed and no word pairs are generated.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keyloom.functions.text import normalize_ascii_text
from keyloom.llm.trie_nodes import compute_range_boundaries, with_trie_paths
from keyloom.workspace import write_aside

LATIN_LETTER = r"[A-Za-zÀ-ÿ]"

# Split kinds: skip nothing, skip a code point that differs from the previous one, or skip a repeated code point.
# Skipping either of two identical adjacent code points yields the same shorter word, which must be counted once.
_PLAIN, _SKIPS, _SKIPS_DOUBLE = range(3)


def extract_letter_runs(
    docs: DataFrame, min_length: int = 1, letter_pattern: str = LATIN_LETTER
) -> DataFrame:
    """Return ``doc_id`` and ``word`` for each maximal run of at least ``min_length`` letters, lowercasing A-Z.

    Texts are never truncated. Null text yields no rows, duplicate rows are not deduplicated, and extra columns
    are ignored.
    """
    runs = F.regexp_extract_all(
        "text", F.lit(f"{letter_pattern}{{{max(min_length, 1)},}}"), 0
    )
    # A plain explode would add a filter on the array, causing Spark to evaluate the regex twice per text.
    exploded = docs.select(
        F.col("doc_id").alias("doc_id"), F.explode_outer(runs).alias("run")
    ).filter("run IS NOT NULL")
    # Most runs are already lowercase, and checking for that is much cheaper than normalizing them.
    word = F.when(F.lower("run") == F.col("run"), F.col("run")).otherwise(
        normalize_ascii_text("run")
    )
    return exploded.select("doc_id", word.alias("word"))


def group_variants(
    occurrences: DataFrame, min_length: int = 7, min_count: int = 2, ratio: int = 10
) -> DataFrame:
    """Return one row per ``word`` with at least ``min_length`` code points and ``min_count`` occurrences.

    ``n`` is the word's frequency and ``n_near`` is its number of neighbours: qualifying words that differ by one
    inserted, deleted or substituted code point. ``form`` is the most frequent neighbour (the first in code-point
    order on ties) and ``form_n`` its frequency; both are null unless it occurs at least ``ratio`` times as often.
    ``root`` is the end of the chain of forms, so a word without a form is its own root.

    Null words and extra columns are ignored. Empty input yields empty output. Cost per word is linear in its
    length, and counts are aggregated before the shuffle, so even a word in a third of all rows causes no skew.
    """
    if ratio < 2:
        raise ValueError(
            f"ratio must be at least 2, so that chains of forms are short, not {ratio}"
        )
    counts = occurrences.groupBy(F.col("word").alias("word")).agg(
        F.count("*").alias("n")
    )
    words = _with_prefix_suffix_paths(
        write_aside(
            counts.filter((F.length("word") >= min_length) & (F.col("n") >= min_count))
        )
    )
    form_links = words.join(
        _aggregate_neighbours(_find_split_points(words)), "place", "left"
    ).select(
        "place",
        "word",
        "n",
        F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.expr(
            f"if(commonest.n >= {ratio} * n, -commonest.earliness, NULL) AS form_place"
        ),
    )
    form_links = write_aside(form_links)
    return form_links.join(
        _resolve_form_roots(form_links), "form_place", "left"
    ).select(
        "word",
        "form",
        F.coalesce("root", "word").alias("root"),
        "n",
        "n_near",
        "form_n",
    )


def _with_prefix_suffix_paths(counts: DataFrame) -> DataFrame:
    """Add each word's code-point rank (``place``) and the trie nodes of its ``prefixes`` and ``suffixes`` by length."""
    words = counts
    for direction, trie_key in (
        ("forward", F.col("word")),
        ("backward", F.reverse("word")),
    ):
        words = with_trie_paths(
            words, trie_key, compute_range_boundaries(counts, trie_key), direction
        )
    return write_aside(
        words.selectExpr(
            "word",
            "n",
            "forward.place",
            "forward.path AS prefixes",
            "backward.path AS suffixes",
        )
    )


def _find_split_points(words: DataFrame) -> DataFrame:
    """Return each word's (``prefix``, ``suffix``) node pairs where both nodes are shared with other words."""

    def build_splits(n_skipped: int, kind: str) -> Column:
        suffix = f"get(suffixes, size(letters) - {n_skipped} - cut)"
        return F.expr(
            f"transform(prefixes, (node, cut) -> struct(node AS prefix, {suffix} AS suffix, {kind} AS kind))"
        )

    skip_kind = (
        f"if(get(letters, cut) = get(letters, cut - 1), {_SKIPS_DOUBLE}, {_SKIPS})"
    )
    with_letters = words.withColumn("letters", F.array_remove(F.split("word", ""), ""))
    all_splits = F.inline_outer(
        F.concat(build_splits(0, str(_PLAIN)), build_splits(1, skip_kind))
    )
    return with_letters.select("place", "n", all_splits).filter("suffix IS NOT NULL")


def _aggregate_neighbours(splits: DataFrame) -> DataFrame:
    """Return the neighbour count ``n_near`` for each word that has neighbours.

    ``commonest`` identifies the most frequent among the word and its neighbours.
    """
    pair_window = Window.partitionBy("prefix", "suffix")
    n_plain, n_skips, n_doubles = (
        F.count_if(F.col("kind") == kind).over(pair_window)
        for kind in (_PLAIN, _SKIPS, _SKIPS_DOUBLE)
    )
    split_stats = splits.select(
        "place",
        "kind",
        n_plain.alias("shorter"),
        n_skips.alias("longer"),
        n_doubles.alias("doubled"),
        F.expr("max(struct(n, -place AS earliness))")
        .over(pair_window)
        .alias("commonest"),
    )
    neighbour_count_expr = f"if(kind = {_PLAIN}, longer, longer + doubled - 1) + if(kind = {_SKIPS}, shorter, 0)"
    return (
        split_stats.withColumn("n_near", F.expr(neighbour_count_expr))
        .filter("n_near > 0")
        .groupBy("place")
        .agg(F.sum("n_near").alias("n_near"), F.max("commonest").alias("commonest"))
    )


def _resolve_form_roots(form_links: DataFrame) -> DataFrame:
    """Return ``form_place``, ``form``, ``form_n`` and ``root`` for each word that is another word's form.

    Roots are propagated breadth-first, so each join key matches only one word's neighbours, however many descendants
    a root has. Frequencies at least halve at each level, which keeps the number of iterations small.
    """
    forms = write_aside(
        form_links.join(
            form_links.selectExpr("form_place AS place"), "place", "left_semi"
        )
    )
    form_exprs = ["place AS form_place", "word AS form", "n AS form_n"]
    levels = [
        forms.filter("form_place IS NULL").selectExpr(*form_exprs, "word AS root")
    ]
    while not levels[-1].isEmpty():
        children = forms.join(levels[-1].select("form_place", "root"), "form_place")
        levels.append(write_aside(children.selectExpr(*form_exprs, "root")))
    return reduce(DataFrame.unionByName, levels)
