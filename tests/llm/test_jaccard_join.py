"""Tests for the Jaccard self-join against a brute-force all-pairs comparison."""

import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from keyloom.llm import jaccard_join
from keyloom.llm.jaccard_join import drop_near_duplicates, find_jaccard_components
from tests.llm.made_up import (
    DOCUMENTS_SCHEMA,
    apply_random_edits,
    make_edge_case_documents,
    prose,
    get_shingles,
    table,
)


def jaccard_join_brute_force(rows, threshold):
    shingle_sets = [get_shingles(text) for _, text in rows]
    link_counts = Counter()
    components = [{index} for index in range(len(rows))]
    for a, b in combinations(range(len(rows)), 2):
        overlap = len(shingle_sets[a] & shingle_sets[b])
        if overlap and overlap >= Fraction(str(threshold)) * (
            len(shingle_sets[a]) + len(shingle_sets[b]) - overlap
        ):
            link_counts.update([a, b])
            merged = components[a] | components[b]
            for member in merged:
                components[member] = merged
    for index, (doc_id, _) in enumerate(rows):
        member_ids = [
            rows[member][0]
            for member in components[index]
            if rows[member][0] is not None
        ]
        yield doc_id, len(shingle_sets[index]), min(
            member_ids, default=None
        ), link_counts[index]


def make_edge_case_rows():
    """Return a large near-duplicate cluster, an edit chain, boilerplate-heavy texts and threshold boundary pairs."""
    rng = random.Random(5)
    base_text = prose(rng, 120)
    boilerplate = prose(rng, 40)
    chain = [prose(rng, 70)]
    for _ in range(15):
        chain.append(apply_random_edits(rng, chain[-1], 1))
    texts = (
        [apply_random_edits(rng, base_text, rng.randrange(5)) for _ in range(60)]
        + chain
        + [base_text.upper()]
    )
    texts += [f"{prose(rng, rng.randrange(12))} {boilerplate}" for _ in range(25)]
    for name, shorter_size in (("at", 84), ("below", 83)):
        texts += [
            " ".join(f"{name}{n}" for n in range(size)) for size in (104, shorter_size)
        ]
    # Texts that differ only in a unique suffix: linked directly, only transitively, or not at all.
    for n_suffix_words, include_prefix in ((10, False), (20, True), (20, False)):
        prefix = prose(rng, 104)
        texts += [
            f"{prefix} own{n} {prose(rng, n_suffix_words - 1)}" for n in range(3)
        ] + [prefix] * include_prefix
    rng.shuffle(texts)
    return [
        *enumerate(texts, 1000),
        (None, base_text),
        *(row[:2] for row in make_edge_case_documents()),
    ]


@pytest.mark.parametrize(
    ("threshold", "group_shingles"), [(0.8, 1 << 17), (0.8, 500), (0.5, 1000), (1, 300)]
)
def test_matches_brute_force_regardless_of_group_size(
    large_spark, threshold, group_shingles
):
    result_df = find_jaccard_components(
        table(large_spark, make_edge_case_rows()),
        threshold,
        group_shingles=group_shingles,
    )
    assert Counter(map(tuple, result_df.collect())) == Counter(
        jaccard_join_brute_force(make_edge_case_rows(), threshold)
    )


@pytest.mark.parametrize("group_shingles", [300, 900])
def test_components_are_unchanged_without_link_counts(spark, group_shingles):
    result_df = find_jaccard_components(
        table(spark, make_edge_case_rows()),
        group_shingles=group_shingles,
        count_links=False,
    )
    assert Counter(map(tuple, result_df.collect())) == Counter(
        row[:3] for row in jaccard_join_brute_force(make_edge_case_rows(), 0.8)
    )


@pytest.fixture
def meetings(monkeypatch):
    """Capture the DataFrames of candidate group pairs that the joins compare."""
    candidate_dfs = []
    original = jaccard_join._meeting_groups

    def record_candidates(*args):
        candidate_dfs.append(original(*args))
        return candidate_dfs[-1]

    monkeypatch.setattr(jaccard_join, "_meeting_groups", record_candidates)
    return candidate_dfs


def test_boilerplate_produces_no_candidate_group_pairs(spark, meetings):
    rng = random.Random(6)
    boilerplate = prose(rng, 50)
    texts = [f"{prose(rng, 80)} {boilerplate}" for _ in range(100)] * 2
    assert (
        find_jaccard_components(table(spark, enumerate(texts)))
        .select("component_id")
        .distinct()
        .count()
        == 100
    )
    assert meetings[0].isEmpty()


def test_large_cluster_links_are_counted_without_comparing_groups(spark, meetings):
    rng = random.Random(7)
    base_text = prose(rng, 300)
    cluster_df = table(
        spark, enumerate(apply_random_edits(rng, base_text, 2) for _ in range(5000))
    )
    result_df = (
        find_jaccard_components(cluster_df, group_shingles=10_000)
        .select("component_id", "n_links")
        .distinct()
    )
    assert result_df.collect() == [(0, 4999)] and meetings[0].isEmpty()


def find_components_by_matrix_product(texts):
    shingle_sets = [get_shingles(text) for text in texts]
    shared_shingles = [
        shingle
        for shingle, n in Counter(
            shingle for doc in shingle_sets for shingle in doc
        ).items()
        if n > 1
    ]
    matrix = np.array(
        [[shingle in doc for shingle in shared_shingles] for doc in shingle_sets],
        np.float32,
    )
    sizes = np.array([len(doc) for doc in shingle_sets])
    overlaps = matrix @ matrix.T
    adjacency = 5 * overlaps >= 4 * (sizes[:, None] + sizes - overlaps)
    labels = np.arange(len(texts))
    while (
        (
            new_labels := np.minimum(
                labels, np.where(adjacency, labels, len(texts)).min(axis=1)
            )
        )
        < labels
    ).any():
        labels = new_labels
    return labels.tolist()


def test_candidate_group_pairs_scale_linearly_for_sparse_cluster(spark, meetings):
    rng = random.Random(23)
    base_text = prose(rng, 200)
    texts = [
        apply_random_edits(rng, base_text, 4 if n % 100 == 99 else 3)
        for n in range(16_000)
    ]
    result_dfs = [
        find_jaccard_components(
            table(spark, enumerate(texts[:size])), count_links=False
        )
        for size in (4000, 16_000)
    ]
    assert [
        row.component_id for row in sorted(result_dfs[0].collect())
    ] == find_components_by_matrix_product(texts[:4000])
    # The inputs form 8 and 32 groups, so an all-pairs comparison would produce 28 and 496 pairs.
    assert meetings[0].count() <= 20 and meetings[1].count() <= 80


def test_drop_near_duplicates_keeps_one_full_row_per_component(large_spark):
    rows = make_edge_case_documents()
    duplicate_row = next(row for row in rows if row[0] == 300)
    expected_dropped = Counter(
        [duplicate_row, *(row for row in rows if row[0] == 301 or row[1] == "ONE")]
    )
    deduped_df = drop_near_duplicates(table(large_spark, rows, DOCUMENTS_SCHEMA))
    assert Counter(map(tuple, deduped_df.collect())) == Counter(rows) - expected_dropped
