"""Tests for snapshot publishing: reruns replace the output, failed runs publish nothing, and no data is deleted."""

import pytest

from keyloom.plans.check_jobs import describe_output
from keyloom.sources.snapshots import (
    find_latest_snapshot,
    publish,
    require_latest_snapshot,
    resolve_location,
    publish_revision,
    unused_folders,
)
from tests.helpers import collect_sorted_rows, count_tasks


def publish_tables(spark, location, **row_counts):
    with publish(spark, location) as draft:
        for name, row_count in row_counts.items():
            draft.write_table(name, spark.range(row_count))
    return require_latest_snapshot(spark, location)


def test_rerun_replaces_output_and_keeps_old_snapshot_readable(spark, tmp_path):
    first = publish_tables(spark, tmp_path, numbers=3, extra=1)
    second = publish_tables(spark, tmp_path, numbers=2)
    assert (first.table("numbers").count(), second.table("numbers").count()) == (3, 2)
    with pytest.raises(LookupError, match="extra"):
        second.table("extra")


def test_failed_run_publishes_nothing(spark, tmp_path):
    publish_tables(spark, tmp_path, numbers=3)
    with pytest.raises(Exception, match="halfway"), publish(spark, tmp_path) as draft:
        draft.write_table("numbers", spark.range(1))
        draft.write_table(
            "more", spark.range(9).filter("if(id < 8, true, raise_error('halfway'))")
        )
    assert require_latest_snapshot(spark, tmp_path).table("numbers").count() == 3


def test_partial_output_of_failed_first_run_is_rejected_as_input(spark, tmp_path):
    with pytest.raises(OSError, match="full"), publish(spark, tmp_path) as draft:
        draft.write_table("list", spark.range(1))
        raise OSError("disk full")
    with pytest.raises(FileNotFoundError, match="Nothing has been published"):
        resolve_location(spark, tmp_path, "list")


def test_concurrent_write_conflict_fails_later_commit(spark, tmp_path):
    with pytest.raises(RuntimeError, match="Another run"), publish(
        spark, tmp_path
    ) as draft:
        draft.write_table("numbers", spark.range(1))
        publish_tables(spark, tmp_path, numbers=5)
    assert require_latest_snapshot(spark, tmp_path).table("numbers").count() == 5


def test_in_place_revision_preserves_other_datasets(spark, tmp_path):
    before = publish_tables(spark, tmp_path, numbers=3, extra=1)
    with publish_revision(spark, tmp_path, f"file:{tmp_path}/") as draft:
        draft.write_table("numbers", before.table("numbers").filter("id > 0"))
    after = require_latest_snapshot(spark, tmp_path)
    assert (
        after.table("numbers").count(),
        after.table("extra").count(),
        unused_folders(after),
    ) == (2, 1, [])


def test_unused_folders_are_reported_but_not_deleted(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("not ours")
    superseded_dir = (
        publish_tables(spark, tmp_path, numbers=1)
        .datasets["numbers"][0]
        .partition("/")[0]
    )
    publish_tables(spark, tmp_path, numbers=1)
    with publish(spark, tmp_path) as draft:
        draft.write_table("numbers", spark.range(1))
        assert collect_sorted_rows(
            describe_output(spark, tmp_path).filter("kind = 'unused'"), "value"
        ) == [(superseded_dir,)]
    assert (tmp_path / superseded_dir).is_dir() and (tmp_path / "notes.txt").exists()


def test_location_is_not_treated_as_glob_pattern(spark, tmp_path):
    assert (
        publish_tables(spark, tmp_path / "run [1] {a,b} 100%", numbers=2)
        .table("numbers")
        .count()
        == 2
    )


def test_location_without_snapshots(spark, tmp_path):
    assert find_latest_snapshot(spark, tmp_path / "new") is None
    with pytest.raises(FileNotFoundError):
        require_latest_snapshot(spark, tmp_path)


@pytest.mark.parametrize("adaptive", [True, False])
@pytest.mark.parametrize("size", [0, 600])
def test_cache_is_fully_materialized_without_extra_scan(
    spark, tmp_path, adaptive, size
):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", adaptive)
    df = (
        session.range(0, size, 1, 2)
        .selectExpr("nullif(id % 3, 0) AS id")
        .repartition(6)
    )
    with publish(session, tmp_path) as draft:
        task_count = count_tasks(session, lambda: draft.cached(df))
        if size:
            (storage_info,) = session.sparkContext._jsc.sc().getRDDStorageInfo()
            assert storage_info.numCachedPartitions() == 6
        if adaptive:
            assert task_count <= 2 + 6 + 1
        assert (df.count(), df.filter("id IS NULL").count()) == (size, size // 3)
