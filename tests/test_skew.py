"""Tests for the operators that mitigate data skew from hot keys, large groups and duplicate rows."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from keyloom.operators.history import _with_slice
from keyloom.operators.keyed import latest_by_key
from keyloom.operators.ordering import range_sorted, with_position
from keyloom.operators.skew import (
    lookup_join,
    prefilter_by_keys,
    salted_join,
    salt_count,
    split_by_changes,
)
from keyloom.operators.value_lists import validate
from tests import odd_tables
from tests.brute_force import ExpectedResults
from tests.helpers import get_executed_plan, collect_sorted_rows
from tests.result_checks import QUERIES, assert_matches_expected

ROWS = 12_000


def skewed_df(spark):
    """Return a DataFrame in which 75% of the rows are exact duplicates with the same key."""
    return spark.range(0, ROWS, 1, 24).selectExpr("if(id % 4 = 0, id, -1) AS key")


def get_max_partition_size(df):
    return max(
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(large_spark, how):
    facts_df = skewed_df(large_spark).selectExpr("nullif(key, 8) AS key")
    lookup_df = large_spark.range(-1, 100).selectExpr(
        "id AS key", "explode(array(1, 2)) AS value"
    )
    salted_df = salted_join(facts_df, lookup_df, ["key"], how)
    unsalted_df = facts_df.join(lookup_df, "key", how)
    assert Counter(salted_df.collect()) == Counter(unsalted_df.collect())


def test_lookup_join_spreads_hot_key_when_table_is_too_large_to_broadcast(large_spark):
    lookup_df = large_spark.range(-1, ROWS).selectExpr("id AS key")
    assert (
        get_max_partition_size(skewed_df(large_spark).join(lookup_df, "key"))
        > 0.75 * ROWS
    )
    assert (
        get_max_partition_size(
            lookup_join(skewed_df(large_spark), lookup_df, ["key"], "inner")
        )
        < 0.55 * ROWS
    )


def test_salt_count_scales_with_key_frequency(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "20000")
    unique_df = session.range(123_457).toDF("key")
    assert collect_sorted_rows(
        unique_df.select(salt_count(unique_df, ["key"])).distinct()
    ) == [(1,)]
    df = unique_df.selectExpr(
        "CASE WHEN key % 3 = 0 THEN -1 WHEN key % 300 = 1 THEN -2 ELSE key END AS key"
    )
    salts_df = df.select("key", salt_count(df, ["key"]).alias("salts")).filter(
        "salts > 1"
    )
    assert set(salts_df.collect()) == {(-1, 4096), (-2, 64)}


def test_value_lists_are_broadcast_only_within_threshold(
    spark, large_spark, sample_folder
):
    def get_validation_plan(session):
        feed_df = session.read.parquet(f"{sample_folder}/org_feed.parquet")
        value_lists_df = session.read.parquet(f"{sample_folder}/domain_values.parquet")
        return get_executed_plan(
            validate(feed_df, value_lists_df).select("country_found", "industry_found")
        )

    assert "Exchange hashpartitioning" not in get_validation_plan(spark)
    assert "ReadSchema: struct<country:string,industry:string>" in get_validation_plan(
        spark
    )
    assert "Broadcast" not in get_validation_plan(large_spark)


def test_prefilter_applies_only_when_keys_can_be_broadcast(spark, large_spark):
    assert prefilter_by_keys(spark.range(100), spark.range(3), "id").count() == 3
    assert (
        prefilter_by_keys(large_spark.range(100), large_spark.range(3), "id").count()
        == 100
    )


@pytest.mark.parametrize(
    "name", ["keyed_table_upsert", "store_change_set", "stream_keyed_upsert"]
)
def test_merges_small_feed_without_shuffling_large_store(spark, tmp_path, name):
    tables = odd_tables.build()
    rng = random.Random(3)
    tables["org_store"] += [
        odd_tables.random_record(rng, f"{rng.getrandbits(64):x}") for _ in range(3000)
    ]
    folder = odd_tables.write(tmp_path, tables)
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "40000")
    store_df, feed_df = (
        session.read.parquet(f"{folder}/{table}.parquet")
        for table in ("org_store", "org_feed")
    )
    assert split_by_changes(store_df, feed_df, "org")[1].count() > 3000
    result_df = QUERIES[name](session, folder)
    assert_matches_expected(
        name,
        ExpectedResults(folder),
        result_df.dtypes,
        [tuple(row) for row in result_df.collect()],
    )


def test_latest_by_key_partially_aggregates_before_shuffle(large_spark):
    plan = get_executed_plan(
        latest_by_key(
            skewed_df(large_spark).withColumn("seq", F.rand(1)), ["key"], ["seq"]
        )
    )
    assert (
        plan.count("Exchange") == 1
        and "partial_max_by" in plan.partition("Exchange")[2]
    )


def test_range_sort_spreads_duplicates_across_partitions(large_spark):
    assert (
        get_max_partition_size(range_sorted(skewed_df(large_spark), "key")) < 0.4 * ROWS
    )


def test_positions_are_consecutive_across_partitions(large_spark):
    df = (
        large_spark.range(900)
        .selectExpr("if(id % 3 = 0, id % 7, 3) AS part", "-id AS value")
        .repartition(5)
    )
    numbered_rows = collect_sorted_rows(
        with_position(df, ["value"], "pos", within=["part"])
    )
    assert numbered_rows == collect_sorted_rows(
        df.selectExpr("*", "row_number() OVER (PARTITION BY part ORDER BY value)")
    )


def test_hot_key_history_is_split_into_slices(large_spark):
    history_df = large_spark.range(ROWS).selectExpr(
        "if(id % 4 = 0, string(id), 'hot') AS org", "id * id AS seq"
    )
    slice_sizes_df = (
        _with_slice(history_df, F.col("seq")).groupBy("org", "slice").count()
    )
    assert slice_sizes_df.agg(F.max("count")).first()[0] < 0.3 * ROWS
