"""Tests comparing fuzzy matching, clustering and shard splitting with brute-force results on edge-case inputs."""

import random
from itertools import combinations, pairwise, product

import pytest

from keyloom.operators.components import connected_components
from keyloom.operators.duplicates import find_similar_names
from keyloom.operators.edit_distance import find_near_pairs
from keyloom.operators.sharding import plan_shard_splits
from tests.brute_force import find_connected_components, group_by, near
from tests.helpers import collect_sorted_rows
from tests.plain_codecs import fnv1a


def make_text_variants(seed, count, stems):
    """Return sorted, distinct strings, each made by applying up to three random edits to a stem."""
    rng, texts = random.Random(seed), set()
    while len(texts) < count:
        text = rng.choice(stems)
        for _ in range(rng.randrange(4)):
            pos = rng.randint(0, len(text))
            text = (
                text[:pos]
                + rng.choice(["", *"abéè🌿🌾"])
                + text[pos + rng.randrange(2) :]
            )
        texts.add(text)
    return sorted(texts)


def make_texts_df(spark, texts):
    return spark.createDataFrame(
        [("same", text) for text in texts], "block string, text string"
    )


STEMS = ["", "ab", "aabab", "abcdefg", "north star holdings", "x" * 30]


@pytest.mark.parametrize("crowd", [2, 1000])
def test_near_pairs_within_one_table(spark, crowd):
    texts = make_text_variants(1, 300, STEMS)
    pairs = collect_sorted_rows(
        find_near_pairs(make_texts_df(spark, texts), crowd=crowd),
        "a.text",
        "b.text",
        "distance",
    )
    expected = [
        (a, b, distance)
        for a, b in combinations(texts, 2)
        if (distance := near(a, b)) is not None
    ]
    assert sorted((*sorted([a, b]), distance) for a, b, distance in pairs) == expected


@pytest.mark.parametrize("crowd", [2, 1000])
def test_near_pairs_between_two_tables(spark, crowd):
    left = make_text_variants(2, 200, STEMS)
    right = make_text_variants(3, 200, STEMS)
    pairs_df = find_near_pairs(
        make_texts_df(spark, left), make_texts_df(spark, right), crowd
    )
    expected = [
        (a, b, distance)
        for a, b in product(left, right)
        if (distance := near(a, b)) is not None
    ]
    assert collect_sorted_rows(pairs_df, "a.text", "b.text", "distance") == expected


def test_frequent_name_pairs_are_not_duplicated_across_tiles(spark):
    names = {f"key{i:02d}": ["Acme", "Acme", "Acne", "Other"][i % 4] for i in range(60)}
    store_df = spark.createDataFrame(
        [(*pair, "Benin") for pair in names.items()], ["org", "org_name", "country"]
    )
    distances = [(a, b, near(names[a], names[b])) for a, b in combinations(names, 2)]
    assert collect_sorted_rows(find_similar_names(store_df, keys_per_tile=4)) == [
        pair for pair in distances if pair[2] is not None
    ]


def test_connected_components_on_chain_star_and_random_graphs(large_spark):
    rng = random.Random(4)
    edges = list(pairwise(f"chain{i:04d}" for i in range(600)))
    edges += [("hub", f"spoke{i}") for i in range(300)]
    edges += [(f"n{rng.randrange(400)}", f"n{rng.randrange(400)}") for _ in range(250)]
    labels = collect_sorted_rows(
        connected_components(large_spark.createDataFrame(edges, "a string, b string"))
    )
    actual = [
        tuple(node for node, _ in members)
        for members in group_by(labels, lambda row: row[1]).values()
    ]
    expected = find_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    assert sorted(actual) == sorted(
        {tuple(sorted(component)) for component in expected.values()}
    )


def test_shard_splitting_continues_until_colliding_hot_keys_are_separated(spark):
    keys_by_bucket = group_by(
        (f"k{i}" for i in range(5000)), lambda key: fnv1a(key) % 2**18
    )
    first_hot_key, second_hot_key, *_ = next(
        keys for keys in keys_by_bucket.values() if len(keys) > 1
    )
    keys = (
        [first_hot_key] * 50 + [second_hot_key] * 50 + [f"light{i}" for i in range(100)]
    )
    plan = collect_sorted_rows(
        plan_shard_splits(spark.createDataFrame([(key,) for key in keys], "org string"))
    )
    assert sum(1 / modulus for modulus, *_ in plan) == 1 and plan[-1][0] > 2**18
    for modulus, remainder, record_count, distinct_key_count in plan:
        shard_keys = [key for key in keys if fnv1a(key) % modulus == remainder]
        assert (record_count, distinct_key_count) == (
            len(shard_keys),
            len(set(shard_keys)),
        )
        assert record_count <= 2 or distinct_key_count == 1
