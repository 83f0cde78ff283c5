"""Tests for benchmark contamination detection against a brute-force containment check of all item-document pairs."""

import random
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from keyloom.llm.decontamination import ContainmentIndex, find_contamination
from keyloom.llm.words import Words
from tests.helpers import get_executed_plan
from tests.llm.made_up import (
    apply_random_edits,
    make_edge_case_documents,
    prose,
    get_shingles,
    table,
)

BENCHMARK_SCHEMA = "item_id long, text string"


def find_matches_brute_force(text, items):
    doc_shingles = set().union(*(get_shingles(text, width) for width in range(1, 6)))
    item_shingles = [(item_id, get_shingles(item)) for item_id, item in set(items)]
    scores = [
        (item_id, len(shingles & doc_shingles) / len(shingles))
        for item_id, shingles in item_shingles
        if shingles
    ]
    return frozenset(match for match in scores if match[1] >= 0.8)


@pytest.mark.parametrize(
    "index_bytes",
    [1 << 20, 1500, 1],
    ids=["sent", "joined", "joined with a full filter"],
)
def test_matches_brute_force(large_spark, index_bytes):
    rng = random.Random(7)
    items = list(
        enumerate(
            prose(rng, size) for size in (2, 3, 4, 5, 6, 9, 14, 14, 30, 60, 60, 200)
        )
    )
    passages = [
        apply_random_edits(rng, item, n_edits)
        for _, item in items
        for n_edits in (0, 1, 2)
    ]
    texts = [
        f"{prose(rng, rng.choice([0, 30, 20_000]))}\n{passage.title()} {prose(rng, 9)}"
        for passage in passages
    ]
    rows = [
        *enumerate([*texts, " ".join(passages)], 1000),
        *(row[:2] for row in make_edge_case_documents()),
    ]
    items += [items[3], (None, items[5][1]), (20, None), (21, " "), (22, "one")]
    result_rows = find_contamination(
        table(large_spark, rows),
        table(large_spark, items, BENCHMARK_SCHEMA),
        index_bytes=index_bytes,
    ).collect()
    assert all(len(row.matches) == len(set(row.matches)) for row in result_rows)
    assert Counter(
        (row.doc_id, frozenset(map(tuple, row.matches))) for row in result_rows
    ) == Counter(
        (doc_id, find_matches_brute_force(text, items)) for doc_id, text in rows
    )


def test_signatures_scale_with_document_length_and_match_long_items():
    rng = random.Random(8)
    items = [prose(rng, 200) for _ in range(50)]
    index = ContainmentIndex(
        pa.table({"item_id": range(50), "text": items}), 0.8, 5, 1e-6
    )
    for n_words, n_bins in ((1000, 128), (16_000, 2048)):
        shingles, offsets = Words.of(pa.array([prose(rng, n_words)])).shingle_sets(5)
        min_hash_by_bin = {
            value * n_bins >> 64: value for value in reversed(shingles.tolist())
        }
        assert shingles[index.signatures(shingles, offsets)].tolist() == sorted(
            min_hash_by_bin.values()
        )
    texts = pa.array(
        [f"{prose(rng, 3800)} {apply_random_edits(rng, item, 7)}" for item in items]
    )
    matches_per_doc = index.matches(texts).to_pylist()
    assert [[match["item_id"] for match in matches] for matches in matches_per_doc] == [
        [n] for n in range(50)
    ]


@pytest.mark.parametrize("items", [[], [(1, "")], [(1, "a b c d e")]])
def test_corpus_is_not_shuffled(spark, items):
    result_df = find_contamination(
        table(spark, [(1, "clean")]), table(spark, items, BENCHMARK_SCHEMA)
    )
    assert (
        "Exchange" not in get_executed_plan(result_df)
        and result_df.first().matches == []
    )


def test_large_benchmark_scans_corpus_twice(spark):
    rng = random.Random(21)
    read_count = spark.sparkContext.accumulator(0)
    items = [prose(rng, 30) for _ in range(100)]
    rows = [(n, f"{prose(rng, 50)} {items[n] if n % 2 else ''}") for n in range(40)]
    count_reads_udf = F.udf(lambda text: read_count.add(1) or text).asNondeterministic()
    docs_df = table(spark, rows).withColumn("text", count_reads_udf("text"))
    result_df = find_contamination(
        docs_df,
        table(spark, enumerate(items), BENCHMARK_SCHEMA),
        index_bytes=len("".join(items)) // 10,
    )
    assert {row.doc_id: row.matches for row in result_df.collect()} == {
        n: [(n, 1.0)] * (n % 2) for n in range(40)
    }
    assert read_count.value == 2 * len(rows)


@pytest.mark.parametrize(("rows", "item"), [([], "a b c d e"), ([(1, "text")], " ")])
def test_join_handles_empty_side(spark, rows, item):
    result_df = find_contamination(
        table(spark, rows), table(spark, [(1, item)], BENCHMARK_SCHEMA), index_bytes=1
    )
    assert result_df.collect() == [(*row, []) for row in rows]
