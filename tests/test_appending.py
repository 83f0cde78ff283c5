"""Tests for incrementally updating shards by appending files. Corrupt inputs are synthetic."""

import pytest

from keyloom.plans import lookup_jobs, repair_jobs, shard_jobs
from keyloom.record import FIELD_NAMES
from keyloom.sources.shard_files import ADDED_SHARDS_DATASET
from keyloom.sources.snapshots import STRICT_SETTING, require_latest_snapshot
from keyloom.sources.stores import open_store
from tests.brute_force import ExpectedResults, shard
from tests.helpers import collect_sorted_rows, write_files
from tests.odd_tables import write_feed, write_table
from tests.plain_codecs import Record, encode, frame


def answers(spark, location):
    return collect_sorted_rows(
        open_store(spark, location, "shards").answers, *FIELD_NAMES
    )


def shard_files(shards_dir):
    return {
        file: file.read_bytes() for file in shards_dir.rglob("*.pro") if file.is_file()
    }


def test_appends_files_only_to_changed_raw_shards(spark, odd_folder, tmp_path):
    existing = [Record(1, "a"), Record(2, "b"), Record(3, "c")]
    changed = [Record(9, "a"), Record(4, "d")]
    shards_dir = tmp_path / "shards"
    shards = write_files(
        shards_dir,
        {f"Org{shard(record.org)}.pro": frame(encode(record)) for record in existing},
    )
    feed = write_feed(
        tmp_path / "feed.parquet", [Record(5, "a"), existing[1], *changed]
    )
    files_before = shard_files(shards_dir)

    outcomes_df = shard_jobs.append_changes(spark, feed, shards)
    assert collect_sorted_rows(outcomes_df, "org", "outcome") == [
        ("a", "updated"),
        ("b", "unchanged"),
        ("d", "inserted"),
    ]
    files_after = shard_files(shards_dir)
    assert files_after.items() > files_before.items()
    assert sorted(
        files_after[file] for file in files_after.keys() - files_before.keys()
    ) == sorted(frame(encode(r)) for r in changed)
    summary_df = (
        require_latest_snapshot(spark, shards)
        .table("shard_changes")
        .filter("inserted + updated + unchanged > 0")
    )
    assert collect_sorted_rows(summary_df) == sorted(
        [(shard("a"), 0, 1, 0, 7), (shard("b"), 0, 0, 1, 0), (shard("d"), 1, 0, 0, 7)]
    )

    assert set(
        collect_sorted_rows(
            shard_jobs.append_changes(spark, feed, shards), "outcome", "n_bytes"
        )
    ) == {("unchanged", 0)}
    assert shard_files(shards_dir) == files_after
    shard_jobs.append_changes(
        spark, write_feed(tmp_path / "later.parquet", [Record(7, "d")]), shards
    )
    latest_records = sorted([*existing[1:], changed[0], Record(7, "d")])
    assert answers(spark, shards) == latest_records

    other_layout_paths = [
        f"{odd_folder}/{name}.parquet"
        for name in ("kv_entries", "list_files", "map_files")
    ]
    repair_jobs.erase_keys(
        spark,
        write_files(tmp_path / "keys", {"k.csv": "a"}),
        *other_layout_paths,
        shards,
        tmp_path / "erased",
    )
    assert answers(spark, tmp_path / "erased") == [
        record for record in latest_records if record.org != "a"
    ]
    shard_jobs.compact_shards(spark, shards, shards)
    assert (
        answers(spark, shards) == latest_records
        and ADDED_SHARDS_DATASET not in require_latest_snapshot(spark, shards).datasets
    )


def test_failed_append_leaves_records_unchanged(spark, tmp_path):
    shards = write_files(
        tmp_path / "shards",
        {"Org12.pro/0": frame(encode(Record(1, "a"))), "Org12.pro/1": b"\0"},
    )
    feed = write_feed(tmp_path / "feed.parquet", [Record(2, "a")])
    strict_session = spark.newSession()
    strict_session.conf.set(STRICT_SETTING, "true")
    with pytest.raises(ValueError, match="1 corrupt files"):
        shard_jobs.append_changes(strict_session, feed, shards)
    with pytest.raises(ValueError, match="only be extended in place"):
        shard_jobs.append_changes(spark, feed, shards, tmp_path / "elsewhere")
    assert answers(spark, shards) == [Record(1, "a")]


def test_append_to_landed_dataset_preserves_other_keys(spark, odd_folder, tmp_path):
    feed = f"{odd_folder}/org_feed.parquet"
    expected = ExpectedResults(odd_folder)
    shard_jobs.append_changes(
        spark, feed, f"{odd_folder}/shard_files.parquet", tmp_path
    )
    shard_jobs.append_changes(spark, feed, tmp_path)
    latest_by_key = expected.shard_answers | {
        record.org: record for _, record in expected.feed
    }
    assert answers(spark, tmp_path) == sorted(latest_by_key.values())
    snapshot = require_latest_snapshot(spark, tmp_path)
    assert (
        len(snapshot.datasets[ADDED_SHARDS_DATASET]) == 1
        and snapshot.properties["report"]["bytes_added"] == 0
    )


def test_appends_files_after_max_file_id(spark, tmp_path):
    write_table(
        tmp_path / "shards.parquet",
        "shard_files",
        [(2**63 - 1, 12, frame(encode(Record(1, "a"))))],
    )
    feed = write_feed(tmp_path / "feed.parquet", [Record(2, "a")])
    shard_jobs.append_changes(
        spark, feed, str(tmp_path / "shards.parquet"), tmp_path / "out"
    )
    assert collect_sorted_rows(
        lookup_jobs.look_up(spark, tmp_path / "out", ["a"]), *FIELD_NAMES
    ) == [Record(2, "a")]
