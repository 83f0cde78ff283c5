"""Tests for key hashing and hash-based shard assignment."""

import random

import pytest

from keyloom.functions.hashing import (
    hash_sort_key,
    key_hash,
    shard_for_key,
    get_shards_for_keys,
)
from tests.helpers import get_executed_plan, collect_sorted_rows
from tests.odd_tables import KEYS
from tests.plain_codecs import fnv1a

# Published FNV-1a test vectors, plus one non-ASCII key.
EXPECTED_HASHES = {
    "": 0xCBF29CE484222325,
    "a": 0xAF63DC4C8601EC8C,
    "foobar": 0x85944171F73967E8,
    "é日本": 0x892BC27204D87A0D,
}


def make_keys_df(spark, keys):
    return spark.createDataFrame([(key,) for key in keys], "org string")


def test_key_hash_matches_known_values(spark):
    hashed_rows = collect_sorted_rows(
        make_keys_df(spark, EXPECTED_HASHES), "org", key_hash("org")
    )
    assert {key: value % 2**64 for key, value in hashed_rows} == EXPECTED_HASHES


@pytest.mark.parametrize("num_shards", [1, 7, 32, 48, 2**31 - 1])
def test_shard_assignment_uses_unsigned_hash(large_spark, num_shards):
    assignments = collect_sorted_rows(
        make_keys_df(large_spark, KEYS).coalesce(1),
        "org",
        shard_for_key("org", num_shards),
    )
    assert assignments == sorted((key, fnv1a(key) % num_shards) for key in KEYS)


def test_hash_order_is_unsigned(spark):
    sorted_df = (
        make_keys_df(spark, KEYS)
        .withColumn("place", hash_sort_key("org"))
        .orderBy("place")
    )
    assert [row.org for row in sorted_df.collect()] == sorted(KEYS, key=fnv1a)


def test_shard_count_must_be_positive():
    with pytest.raises(ValueError, match="positive"):
        shard_for_key("org", 0)


def test_key_hash_handles_arbitrary_bytes_and_lengths(spark):
    rng = random.Random(1)
    keys = [None, *map(rng.randbytes, [*range(70), 100_000])]
    keys_df = spark.createDataFrame(
        enumerate(keys), "number int, key binary"
    ).selectExpr("number", "string(key) AS org")
    hashed_rows = collect_sorted_rows(keys_df, "number", key_hash("org"))
    assert [value % 2**64 for _, value in hashed_rows] == [
        fnv1a(key or b"") for key in keys
    ]


def test_driver_side_shard_assignment_matches_reference():
    assert get_shards_for_keys(KEYS, 48) == [fnv1a(key) % 48 for key in KEYS]


def test_hashing_uses_whole_stage_codegen(spark):
    plan = get_executed_plan(
        spark.range(9).selectExpr("string(id) AS org").select(shard_for_key("org", 48))
    )
    assert plan.startswith("*(1) Project") and "Python" not in plan
