"""Tests for bucketed stores: what lookups scan and shuffle, and which buckets upserts rewrite."""

from pathlib import Path

import pytest

from keyloom.plans import lookup_jobs, table_jobs
from keyloom.record import FIELD_NAMES
from keyloom.sources.buckets import BucketedStore
from keyloom.sources.snapshots import Draft, require_latest_snapshot, unused_folders
from keyloom.sources.tables import read_keyed_table
from tests.brute_force import NULL_RECORD
from tests.helpers import (
    get_plan_nodes,
    collect_sorted_rows,
    count_scanned_rows,
    list_scratch_files,
)
from tests.odd_tables import write_feed, write_table
from tests.plain_codecs import Record

RECORDS = {f"key {i}": Record(i, f"key {i}", no_emp=1) for i in range(0, 6000, 2)}


@pytest.fixture(scope="module")
def plain(spark, tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("plain")
    table_jobs.refresh_store(
        spark,
        write_feed(base_dir / "feed.parquet", RECORDS.values()),
        base_dir / "store",
    )
    return base_dir / "store"


@pytest.fixture
def bucketed(spark, plain, tmp_path):
    def create_store(num_buckets):
        table_jobs.bucket_store(spark, plain, tmp_path / "it's a store", num_buckets)
        return tmp_path / "it's a store"

    return create_store


def get_bucket_dirs(spark, store):
    return set(BucketedStore.of(require_latest_snapshot(spark, store)).folders.values())


@pytest.mark.parametrize(
    ("job", "num_buckets"),
    [(lookup_jobs.fetch_records, 3), (lookup_jobs.probe_keys, 9)],
)
def test_join_with_large_key_list_does_not_shuffle_store(
    large_spark, plain, bucketed, tmp_path, job, num_buckets
):
    store = bucketed(num_buckets)
    keys_path = str(tmp_path / "keys.parquet")
    plan_nodes = []
    write_table(
        Path(keys_path),
        "key_probes",
        [(n, n % 7, None, f"key {n if n % 3 else 0}") for n in range(5000)],
    )
    with pytest.MonkeyPatch.context() as patch:
        original_write = Draft.write_table
        patch.setattr(
            Draft,
            "write_table",
            lambda *args: plan_nodes.extend(get_plan_nodes(args[2]))
            or original_write(*args),
        )
        actual = collect_sorted_rows(
            job(large_spark, keys_path, store, tmp_path / "out", "store")
        )
    (ancestors,) = [
        ancestors
        for node, ancestors in plan_nodes
        if node.nodeName().startswith("Scan parquet spark_catalog")
    ]
    assert "Exchange" not in (
        ancestors
        if job is lookup_jobs.fetch_records
        else ancestors[: ancestors.index("SortMergeJoin")]
    )
    assert actual == collect_sorted_rows(
        job(large_spark, keys_path, plain, tmp_path / "out", "store")
    )
    assert not large_spark.catalog.listTables()


def test_upsert_rewrites_only_changed_buckets(large_spark, bucketed, tmp_path):
    store = bucketed(16)
    expected = dict(RECORDS)
    scratch_files = list_scratch_files(large_spark)
    redelivered = list(RECORDS.values())[100:400]
    for updates in (
        [Record(1, "key 0"), Record(2, "key 0")],
        [Record(org="")],
        [Record(org="")],
    ):
        dirs_before = get_bucket_dirs(large_spark, store)
        has_changes = expected.get(updates[-1].org) != updates[-1]
        feed = write_feed(tmp_path / "feed.parquet", [*updates, *redelivered])
        merged_df = table_jobs.upsert_store(large_spark, store, feed, store)
        expected[updates[-1].org] = updates[-1]
        assert (
            collect_sorted_rows(merged_df, *FIELD_NAMES)
            == collect_sorted_rows(read_keyed_table(large_spark, store))
            == sorted(expected.values())
        )
        snapshot = require_latest_snapshot(large_spark, store)
        replaced_dirs = dirs_before - get_bucket_dirs(large_spark, store)
        assert (
            len(replaced_dirs)
            == snapshot.properties["report"]["rewritten_buckets"]
            == has_changes
        )
        assert replaced_dirs <= {
            f"{snapshot.location}/{folder}" for folder in unused_folders(snapshot)
        }
        assert snapshot.properties["report"]["unchanged"] == len(redelivered) + (
            not has_changes
        )
    assert (
        list_scratch_files(large_spark) == scratch_files
        and not large_spark.catalog.listTables()
    )


def test_upsert_to_new_location_preserves_bucketing_and_allows_rebucketing(
    spark, bucketed, tmp_path
):
    store = bucketed(5)
    feed = write_feed(tmp_path / "feed.parquet", [Record(org="new")])
    table_jobs.upsert_store(spark, store, feed, tmp_path / "copy")
    assert (
        len(get_bucket_dirs(spark, tmp_path / "copy") - get_bucket_dirs(spark, store))
        == 5
    )
    assert (
        table_jobs.bucket_store(spark, tmp_path / "copy", tmp_path / "copy", 2).count()
        == len(RECORDS) + 1
    )
    assert len(get_bucket_dirs(spark, tmp_path / "copy")) == 2


def test_point_lookup_reads_one_bucket_and_bloom_filter_skips_missing_key(
    spark, plain, bucketed
):
    store = bucketed(8)
    no_bloom_session = spark.newSession()
    no_bloom_session.conf.set("parquet.filter.bloom.enabled", "false")
    found_df = lookup_jobs.look_up(spark, store, ["key 3000"], "store")
    assert (
        collect_sorted_rows(found_df, *FIELD_NAMES) == [RECORDS["key 3000"]]
        and len(found_df.inputFiles()) == 1
    )
    for location in (plain, store):
        missing_df = lookup_jobs.look_up(spark, location, ["key 3001"], "store")
        assert collect_sorted_rows(missing_df, *FIELD_NAMES) == [NULL_RECORD]
        filtered_dfs = [
            read_keyed_table(session, location).filter("org = 'key 3001'")
            for session in (spark, no_bloom_session)
        ]
        assert (
            count_scanned_rows(filtered_dfs[0])
            == 0
            < count_scanned_rows(filtered_dfs[1])
        )
