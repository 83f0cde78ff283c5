"""Tests for spelling variant grouping against brute-force pairwise comparison, using synthetic misspellings."""

import random
from collections import Counter, defaultdict
from os.path import commonprefix

import pytest
from pyspark.sql import functions as F

from keyloom.llm.spelling_variants import group_variants, extract_letter_runs
from keyloom.llm.trie_nodes import compute_range_boundaries, with_trie_paths
from tests.helpers import collect_sorted_rows
from tests.llm.made_up import (
    DOCUMENTS_SCHEMA,
    get_max_partition_fraction,
    make_edge_case_documents,
    table,
)


def is_one_edit_apart(word, other):
    pos = len(commonprefix((word, other)))
    suffix_pairs = [
        (word[pos + 1 :], other[pos + 1 :]),
        (word[pos + 1 :], other[pos:]),
        (word[pos:], other[pos + 1 :]),
    ]
    return word != other and any(left == right for left, right in suffix_pairs)


def find_variants_brute_force(counts, min_length=7, min_count=2, ratio=10):
    counts = {
        word: n
        for word, n in counts.items()
        if word is not None and len(word) >= min_length and n >= min_count
    }
    neighbours = {
        word: [other for other in counts if is_one_edit_apart(word, other)]
        for word in counts
    }
    most_frequent = {
        word: min(others, key=lambda other: (-counts[other], other))
        for word, others in neighbours.items()
        if others
    }
    corrections = {
        word: other
        for word, other in most_frequent.items()
        if counts[other] >= ratio * counts[word]
    }

    def find_root(word):
        return find_root(corrections[word]) if word in corrections else word

    return sorted(
        (
            w,
            corrections.get(w),
            find_root(w),
            n,
            len(neighbours[w]),
            counts.get(corrections.get(w)),
        )
        for w, n in counts.items()
    )


def occurrences(spark, counts):
    counts_df = table(spark, counts.items(), "word string, n int")
    return counts_df.selectExpr(
        "word", "explode(sequence(1, n)) AS n", "'extra' AS place", "'extra' AS form"
    )


def test_dense_vocabulary_with_doubled_letters_and_ties(large_spark):
    rng = random.Random(8)
    words = ["".join(rng.choices("aab￮🙂", k=rng.randrange(7))) for _ in range(1200)]
    counts = {word: rng.choice([1, 2, 2, 4, 8, 8, 16, 32]) for word in [*words, None]}
    expected = find_variants_brute_force(counts, min_length=0, ratio=2)
    assert (
        collect_sorted_rows(
            group_variants(occurrences(large_spark, counts), min_length=0, ratio=2)
        )
        == expected
    )
    assert sum(form not in (None, root) for _, form, root, *_ in expected) > 20


def test_thresholds_chains_and_very_long_words(spark):
    counts = {
        "separate": 2000,
        "seperate": 200,
        "seperat": 20,
        "sepperat": 2,
        "seperats": 3,
    }
    counts |= {"sepera": 90, "seperatt": 1}
    counts |= {
        "x" * 30_000: 20,
        "x" * 29_999: 2,
        "x" * 15_000 + "y" + "x" * 14_999: 2,
        "x" * 29_997: 2,
    }
    grouped = collect_sorted_rows(group_variants(occurrences(spark, counts)))
    assert grouped == find_variants_brute_force(counts)
    assert ("sepperat", "seperat", "separate", 2, 1, 20) in grouped


def test_letter_runs_are_maximal_and_only_ascii_is_lowercased(spark):
    rows = [
        (1, "ÉCOLE's élèves×2, naïve-CAFÉ ŝtupo ab\ncde"),
        (None, "One"),
        (None, "One"),
        (3, None),
        (4, ""),
    ]
    runs = Counter(
        map(
            tuple,
            extract_letter_runs(
                table(spark, rows).selectExpr("*", "0 AS word", "0 AS run"), 3
            ).collect(),
        )
    )
    assert runs == {
        (1, word): 1 for word in ("École", "élèves×", "naïve", "cafÉ", "tupo", "cde")
    } | {(None, "one"): 2}


def test_handles_edge_case_and_empty_documents(large_spark):
    runs_df = extract_letter_runs(
        table(large_spark, make_edge_case_documents() * 2, DOCUMENTS_SCHEMA), 11
    )
    counts = Counter(row.word for row in runs_df.collect())
    assert counts["x" * 20_000] == 2
    assert collect_sorted_rows(
        group_variants(runs_df, 11, ratio=2)
    ) == find_variants_brute_force(counts, 11, ratio=2)
    empty_df = group_variants(
        extract_letter_runs(table(large_spark, [], DOCUMENTS_SCHEMA))
    )
    assert empty_df.isEmpty() and empty_df.columns == [
        "word",
        "form",
        "root",
        "n",
        "n_near",
        "form_n",
    ]


@pytest.mark.parametrize(
    "fences", [[], ["", "aab", "aaba", "aabab", "ab", "bbbbbbbbbb", "c"]]
)
def test_each_trie_node_has_one_unique_id_regardless_of_range_boundaries(
    large_spark, fences
):
    words = sorted(
        {"".join(random.Random(seed).choices("ab", k=seed % 9)) for seed in range(400)}
    )
    paths_df = with_trie_paths(
        table(large_spark, zip(words), "word string"), F.col("word"), fences, "node"
    )
    rows = paths_df.orderBy("node.place").collect()
    assert [row.word for row in rows] == words
    ids_by_prefix = defaultdict(set)
    for word, (_, path) in rows:
        assert len(path) > max(
            len(commonprefix((word, other))) for other in words if other != word
        )
        for length, node_id in enumerate(path):
            ids_by_prefix[word[:length]].add(node_id)
    assert (
        sum(map(len, ids_by_prefix.values()))
        == len(set.union(*ids_by_prefix.values()))
        == len(ids_by_prefix)
    )


def test_shared_prefix_does_not_cause_partition_skew(large_spark):
    words_df = large_spark.range(5000).selectExpr("concat('international', id) AS word")
    assert (
        get_max_partition_fraction(
            with_trie_paths(
                words_df,
                F.col("word"),
                compute_range_boundaries(words_df, F.col("word")),
                "node",
            )
        )
        < 0.35
    )


def test_rejects_frequency_ratio_below_two(spark):
    with pytest.raises(ValueError, match="at least 2"):
        group_variants(spark.range(0), ratio=1)
