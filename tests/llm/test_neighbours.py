"""Tests for nearest neighbour search against brute-force pairwise distances."""

import math

import numpy as np
import pytest

from keyloom.llm import neighbours
from keyloom.llm.neighbours import (
    build_index,
    exact_neighbours,
    nearest_neighbours,
    compute_recall,
)
from keyloom.llm.pruned_graph import Graph
from tests.helpers import collect_sorted_rows
from tests.llm.made_up import table

VECTORS_SCHEMA = "vec_id long, embedding array<double>"


def find_nearest_brute_force(vectors, query_ids, k=10):
    for query_id in query_ids:
        distances = sorted(
            (math.dist(vectors[query_id], vector), vec_id)
            for vec_id, vector in vectors.items()
            if vec_id != query_id
        )
        yield from (
            (query_id, rank, vec_id, pytest.approx(score))
            for rank, (score, vec_id) in enumerate(distances[:k], 1)
        )


@pytest.mark.parametrize("spread", [100, 0.1], ids=["uniform", "clustered"])
def test_recall_against_brute_force(spark, spread):
    rng = np.random.default_rng(0)
    vectors = dict(
        enumerate(
            (
                rng.normal(size=(30, 32))[rng.integers(30, size=4000)]
                + rng.normal(0, spread, (4000, 32))
            ).tolist()
        )
    )
    vectors_df = table(spark, vectors.items(), VECTORS_SCHEMA)
    index = build_index(vectors_df, shard_size=2000)
    queries_df = vectors_df.filter("vec_id % 20 = 0")
    exact_df = exact_neighbours(index, queries_df)
    assert collect_sorted_rows(exact_df) == list(
        find_nearest_brute_force(vectors, range(0, 4000, 20))
    )
    assert compute_recall(nearest_neighbours(index, queries_df), exact_df) >= 0.95


def test_duplicate_vectors_break_ties_by_id_without_reducing_recall(large_spark):
    rng = np.random.default_rng(1)
    vectors = {
        n: [1.0, 2.0, 3.0] if n % 3 else rng.normal(size=3).tolist() for n in range(600)
    }
    vectors_df = table(large_spark, vectors.items(), VECTORS_SCHEMA)
    neighbours_df = nearest_neighbours(
        build_index(vectors_df, shard_size=200), vectors_df.filter("vec_id < 12")
    )
    assert collect_sorted_rows(neighbours_df) == list(
        find_nearest_brute_force(vectors, range(12))
    )


def test_ignores_invalid_vectors(large_spark):
    valid = {1: [1.0, 0.0], 2: [0.0, -1e30], 3: [1e-30, 0.0]}
    invalid = [None, [], [0.0, -0.0], [1.0, None], [1.0, math.nan], [-math.inf, 1.0]]
    rows = [
        *valid.items(),
        (1, [1.0, 0.0]),
        (None, [1.0, 1.0]),
        (4, [1.0, 2.0, 3.0]),
        *enumerate(invalid, 10),
    ]
    vectors_df = table(large_spark, rows, VECTORS_SCHEMA).selectExpr(
        "*", "7 AS shard", "'x' AS score"
    )
    assert collect_sorted_rows(
        nearest_neighbours(build_index(vectors_df), vectors_df)
    ) == list(find_nearest_brute_force(valid, valid))


def test_loads_each_shard_once_regardless_of_query_count(spark, monkeypatch):
    index = build_index(
        table(spark, [(-n, [float(n)]) for n in range(1, 9)], VECTORS_SCHEMA),
        shard_size=4,
    )
    load_count = spark.sparkContext.accumulator(0)
    monkeypatch.setattr(
        neighbours, "Graph", lambda *args: load_count.add(1) or Graph(*args)
    )
    queries_df = spark.range(1, 30_001).selectExpr(
        "id AS vec_id", "array_repeat(id / 1, 1 + int(id % 3 = 0)) embedding"
    )
    actual = (
        nearest_neighbours(index, queries_df, k=1)
        .select("query_id", "vec_id")
        .collect()
    )
    assert (
        dict(actual) == {n: -min(n, 8) for n in range(1, 30_001) if n % 3}
        and load_count.value == index.count()
    )


def test_pruning_keeps_edges_in_different_directions():
    points = np.arange(200.0)[:, None]
    strict, relaxed = (
        set(Graph.build(points, degree=8, beam=16, alpha=alpha).edges[100]) - {100}
        for alpha in (1, 1.5)
    )
    assert (
        {99, 101} <= strict
        and len(strict) < 8
        and {99, 101} < relaxed
        and not {98, 102} <= relaxed
    )
