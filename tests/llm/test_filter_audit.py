"""Tests for the filter order audit against a brute-force evaluation of every permutation on every document."""

import random
import re
from collections import Counter
from itertools import permutations

import pytest

from keyloom.llm.filter_audit import (
    IS_COPY,
    STANDARD_FILTERS,
    audit_filter_orders,
    compute_failure_masks,
    iter_removal_intervals,
)
from tests.helpers import collect_sorted_rows
from tests.llm.made_up import (
    DOCUMENTS_SCHEMA,
    make_skewed_documents,
    make_edge_case_documents,
    prose,
    table,
    words_of,
)

LABELS_SCHEMA = "doc_id long, quality int, toxic int"


def get_failed_filters(rows):
    for doc_id, text, lang, *_ in rows:
        text, words = text or "", words_of(text)
        earlier_texts = [
            other or ""
            for other_id, other, *_ in rows
            if None not in (doc_id, other_id) and other_id < doc_id
        ]
        failure_flags = {
            "A": len(words) < 200,
            "B": 100 * len(set(words)) < 50 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 3 * len(text),
            "D": bool(set(text) & set("#$%&*|")),
            "E": text in earlier_texts,
        }
        yield doc_id, lang or "", {
            filter_id for filter_id, failed in failure_flags.items() if failed
        }


def evaluate_filter_permutations(filter_results, filter_ids, labels):
    quality_ids, toxic_ids = (
        {row[0] for row in labels if row[column] == 1} - {None} for column in (1, 2)
    )
    steps, shapley = [], Counter()
    for group in {group for _, group, _ in filter_results}:
        group_docs = [
            (doc_id, failed)
            for doc_id, doc_group, failed in filter_results
            if doc_group == group
        ]
        for order in map("".join, permutations(filter_ids)):
            remaining, all_removed = group_docs, []
            for step, filter_id in enumerate(order, 1):
                removed = [
                    (doc_id, failed)
                    for doc_id, failed in remaining
                    if filter_id in failed
                ]
                remaining = [
                    (doc_id, failed)
                    for doc_id, failed in remaining
                    if filter_id not in failed
                ]
                n_redundant = sum(filter_id in failed for _, failed in all_removed)
                n_exclusive = sum(failed == {filter_id} for _, failed in group_docs)
                label_counts = [
                    sum(doc_id in ids for doc_id, _ in removed)
                    for ids in (quality_ids, toxic_ids)
                ]
                steps.append(
                    (
                        group,
                        order,
                        step,
                        len(remaining),
                        len(removed),
                        n_redundant,
                        n_exclusive,
                        *label_counts,
                    )
                )
                all_removed, shapley[group, filter_id] = all_removed + removed, shapley[
                    group, filter_id
                ] + len(removed)
    return sorted((*row, shapley[row[0], row[1][row[2] - 1]]) for row in steps)


def make_filter_test_documents():
    """Return synthetic documents covering every combination of filter failures and both sides of each threshold."""
    rng, texts = random.Random(3), []
    for n_words in (60, 400):
        for n_repeats in (1, 4):
            base_text = " ".join([prose(rng, n_words // n_repeats)] * n_repeats)
            texts += [
                apply_case(base_text) + symbol
                for apply_case in (str, str.upper)
                for symbol in ("", " |")
            ]
    texts += [" ".join(map(str, range(n_words))) for n_words in (199, 200)]
    texts += ["a a b b", "a a a b b", "ABC" + "🙂" * 97, "ABC" + "🙂" * 96, "ÄÖÜ"]
    all_texts = texts + rng.choices(texts, k=150)
    return [
        (1000 + n, text, rng.choice(["north", "", None]), None, None)
        for n, text in enumerate(all_texts)
    ]


def test_audit_matches_brute_force(large_spark):
    rng = random.Random(4)
    rows = make_edge_case_documents() + make_filter_test_documents()
    labels = [
        (rng.choice(rows)[0], *rng.choices([0, 1, None], k=2)) for _ in range(200)
    ] + [(None, 1, 1), (-99, 1, 1)]
    docs_df = table(large_spark, rows, DOCUMENTS_SCHEMA).selectExpr(
        "*", *(f"7 AS {name}" for name in ("part", "mask", "words"))
    )
    labels_df = table(large_spark, labels, LABELS_SCHEMA).selectExpr("*", "0 AS mask")
    audit_df = audit_filter_orders(
        compute_failure_masks(docs_df), STANDARD_FILTERS, labels_df
    )
    filter_results = list(get_failed_filters(rows))
    assert len({frozenset(failed) for *_, failed in filter_results}) == 32
    assert collect_sorted_rows(audit_df) == evaluate_filter_permutations(
        filter_results, "ABCDE", labels
    )


def test_custom_filters_and_grouping_column(spark):
    filters = {"z": IS_COPY, "a": "text LIKE 'x%'", "m": "nullif(size(words), 1) < 3"}
    rows = [
        (1, "x", 5),
        (2, "x", 5),
        (3, "x y", 5),
        (4, "y z", None),
        (5, "y y y", 5),
        (6, "y z", 5),
    ]
    masks_df = compute_failure_masks(
        table(spark, rows, "doc_id long, text string, crawl int"), filters, part="crawl"
    )
    failures = ["a", "az", "am", "m", "", "mz"]
    filter_results = [
        (doc_id, str(crawl or ""), set(failed))
        for (doc_id, _, crawl), failed in zip(rows, failures)
    ]
    assert collect_sorted_rows(
        audit_filter_orders(masks_df, filters)
    ) == evaluate_filter_permutations(filter_results, "amz", [])


@pytest.mark.parametrize("n_filters", [1, 2, 5, 6])
def test_removal_intervals_cover_each_order_once_with_first_failing_step(n_filters):
    orders = list(permutations(range(n_filters)))
    assert not list(iter_removal_intervals(0, n_filters))
    for mask in range(1, 1 << n_filters):
        covered = [
            (rank, step)
            for step, *bounds in iter_removal_intervals(mask, n_filters)
            for rank in range(*bounds)
        ]
        assert covered == [
            (rank, [mask >> bit & 1 for bit in order].index(1) + 1)
            for rank, order in enumerate(orders)
        ]


def test_skewed_duplicate_texts_and_rows_are_fully_counted(large_spark):
    duplicates_df = large_spark.range(10_000, 16_000, 1, 8).selectExpr(
        "id AS doc_id", "'web' AS source", "'a copy' AS text"
    )
    masks_df = compute_failure_masks(
        make_skewed_documents(large_spark, 8000).unionByName(duplicates_df),
        part="source",
    )
    assert collect_sorted_rows(masks_df.groupBy("mask").count()) == [
        (0b00001, 8001),
        (0b10001, 5999),
    ]


@pytest.mark.parametrize("letters", ["", "ABCDEFGHI", ["AB"]])
def test_rejects_invalid_filter_count_or_ids(spark, letters):
    with pytest.raises(ValueError, match="one character"):
        audit_filter_orders(spark.range(0), letters)
