"""Tests for line chunk deduplication against a brute-force reference implementation."""

import random
import re
from collections import Counter
from itertools import pairwise

import pytest
import xxhash

from keyloom.llm.line_dedup import remove_repeated_chunks
from tests.helpers import get_executed_plan
from tests.llm.made_up import (
    make_skewed_documents,
    get_max_partition_fraction,
    make_edge_case_documents,
    prose,
    table,
    words_of,
)


def to_signed_int64(value):
    return (value + 2**63) % 2**64 - 2**63


def spark_hash(text):
    return xxhash.xxh64_intdigest(text.encode(), seed=42)


def split_into_chunks(text):
    lines = text.split("\n")
    nonblank_indices = [i for i, line in enumerate(lines) if words_of(line)]
    hashes = [0, *(spark_hash(lines[i]) for i in nonblank_indices)]
    rolling = [
        to_signed_int64((previous << 1 | previous >> 63) ^ current)
        for previous, current in pairwise(hashes)
    ]
    ends = [
        nonblank_indices[i + 1]
        for i in range(1, len(nonblank_indices) - 2)
        if rolling[i - 1] > rolling[i] < rolling[i + 1]
    ]
    return [tuple(lines[start:end]) for start, end in pairwise([0, *ends, len(lines)])]


def deduplicate_lines_brute_force(rows, keep_first):
    documents = {row for row in rows if row[1] is not None}
    counts = Counter(
        chunk for _, text in documents for chunk in split_into_chunks(text)
    )
    seen = set()
    results = {}
    for doc_id, text in sorted(
        documents,
        key=lambda row: (row[0] is None, row[0], to_signed_int64(spark_hash(row[1]))),
    ):
        kept_lines = []
        for chunk in split_into_chunks(text):
            if sum(map(bool, map(words_of, chunk))) < 2 or (
                chunk not in seen if keep_first else counts[chunk] == 1
            ):
                kept_lines += chunk
            seen.add(chunk)
        results[doc_id, text] = (
            "\n".join(kept_lines),
            text.count("\n") + 1,
            text.count("\n") + 1 - len(kept_lines),
        )
    return [(row[0], *results.get(row, (None, 0, 0))) for row in rows]


def lines(rng, count):
    return [prose(rng, 6) for _ in range(count)]


@pytest.mark.parametrize("keep_first", [True, False])
def test_matches_brute_force(large_spark, keep_first):
    rng = random.Random(2)
    shared = lines(rng, 20)
    texts = [
        "\n".join(lines(rng, rng.randrange(6)) + shared + lines(rng, rng.randrange(3)))
        for _ in range(10)
    ]
    texts += [
        "\n".join(shared * 3),
        "\r\n".join(shared),
        "single line",
        "single line",
        "a\n\n",
        "a\n\n",
        "a\nb",
        "a\nb",
    ]
    rows = [
        *enumerate(texts, 1000),
        (None, "a\nb"),
        *(row[:2] for row in make_edge_case_documents()),
    ]
    actual = remove_repeated_chunks(table(large_spark, rows), keep_first).collect()
    assert Counter(map(tuple, actual)) == Counter(
        deduplicate_lines_brute_force(rows, keep_first)
    )


def test_removes_shifted_duplicates_and_preserves_unique_lines(spark):
    rng = random.Random(3)
    shared = lines(rng, 200)
    prefixes = [lines(rng, shift) for shift in range(8)]
    rows = [
        (shift, "\n".join(prefix + shared)) for shift, prefix in enumerate(prefixes)
    ]
    first, *rest = (
        remove_repeated_chunks(table(spark, rows)).orderBy("doc_id").collect()
    )
    assert first.text == rows[0][1]
    assert all(
        row.n_removed_lines > 185
        and row.text.startswith("\n".join(prefixes[row.doc_id]))
        for row in rest
    )


def test_removes_duplicate_paragraphs_along_with_blank_separators(spark):
    text = "\n" + "\n\n".join(lines(random.Random(4), 300)) + "\n \n"
    deduped_df = remove_repeated_chunks(table(spark, [(1, text), (2, text)]))
    assert sorted(row[:2] for row in deduped_df.collect()) == [(1, text), (2, "")]


def test_deduplicates_very_long_documents_without_python_udfs(spark):
    docs = spark.range(2).selectExpr(
        "id AS doc_id", "array_join(sequence(1, 300000 + 0 * id), chr(10)) AS text"
    )
    deduped_df = remove_repeated_chunks(docs).selectExpr(
        "doc_id", "n_removed_lines", "length(text) > 0"
    )
    assert not re.search("Python|Arrow|Pandas", get_executed_plan(deduped_df))
    assert sorted(deduped_df.collect()) == [(0, 0, True), (1, 300_000, False)]


def test_duplicate_rows_do_not_cause_partition_skew(large_spark):
    docs = make_skewed_documents(large_spark, 8000)
    deduped_df = remove_repeated_chunks(docs)
    assert get_max_partition_fraction(deduped_df) < 0.6
    assert Counter(deduped_df.select(docs.columns).collect()) == Counter(docs.collect())
