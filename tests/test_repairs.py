"""Tests for the outputs and reports of the salvage, erasure and restore jobs. The corrupt files are synthetic."""

import random

import pytest

from keyloom.plans import binary_jobs, check_jobs, repair_jobs
from keyloom.record import FIELD_NAMES
from keyloom.sources.snapshots import require_latest_snapshot
from keyloom.sources.whole_files import SPLIT_BYTES_SETTING
from tests.brute_force import ExpectedResults, erased
from tests.helpers import (
    read_concatenated_files,
    get_dataset_dir,
    collect_sorted_rows,
    write_files,
)
from tests.odd_tables import HOT_KEY, random_record
from tests.plain_codecs import encode, entry, frame

LAYOUTS = ("kv_entries", "list_files", "map_files", "shard_files")
RECORDS = [random_record(random.Random(seed)) for seed in range(40)]
LIST_PAYLOAD = (
    frame(*map(encode, RECORDS[:20])) + b"\x10\x07" + frame(*map(encode, RECORDS[20:]))
)
MAP_PAYLOAD = frame(*(entry(record.org, encode(record)) for record in RECORDS))


@pytest.fixture
def raw(spark, tmp_path):
    """Return a session that reads files in small splits, and directories of list, map and shard files."""
    session = spark.newSession()
    session.conf.set(SPLIT_BYTES_SETTING, "701")
    files = {
        "list/a.pro": LIST_PAYLOAD,
        "list/cut.pro": LIST_PAYLOAD[:-1],
        "list/none.pro": b"",
        "map/a.pro": MAP_PAYLOAD,
        "map/z.pro": MAP_PAYLOAD + bytes(3),
    }
    write_files(
        tmp_path,
        files | {"shards/Org3.pro": LIST_PAYLOAD, "shards/Org4.pro/junk": b"\xff"},
    )
    return session, [tmp_path / name for name in ("list", "map", "shards")]


def test_salvage_writes_valid_files_and_reports_lost_bytes(raw, tmp_path):
    session, input_dirs = raw
    salvaged_df = repair_jobs.salvage_binary(session, *input_dirs, tmp_path / "out")
    assert [
        row[2:]
        for row in collect_sorted_rows(salvaged_df, "table_name", "pos", *FIELD_NAMES)
    ] == RECORDS[:-1] + RECORDS
    assert (
        read_concatenated_files(get_dataset_dir(session, tmp_path / "out", "map"))
        == MAP_PAYLOAD
    )
    reloaded_df = binary_jobs.read_list(session, tmp_path / "out", tmp_path / "bad")
    assert [row[2:] for row in collect_sorted_rows(reloaded_df)] == RECORDS[:-1]
    report_df = require_latest_snapshot(session, tmp_path / "out").table(
        "salvaged_files"
    )
    assert collect_sorted_rows(report_df, "table_name", "recovered", "lost_bytes") == [
        ("list_files", 39, len(frame(encode(RECORDS[-1]))) - 1),
        ("map_files", 40, 3),
        ("shard_files", 0, 1),
    ]


def test_erasure_preserves_other_bytes_in_raw_files(raw, odd_folder, tmp_path):
    (session, input_dirs), output_dir = raw, tmp_path / "out"
    keys_dir = write_files(tmp_path / "keys", {"keys.csv": f"{HOT_KEY}\nnowhere\n"})
    report_df = repair_jobs.erase_keys(
        session, keys_dir, f"{odd_folder}/kv_entries.parquet", *input_dirs, output_dir
    )
    expected_payload = erased(LIST_PAYLOAD, "list", {HOT_KEY})
    erased_count = sum(record.org == HOT_KEY for record in RECORDS)
    assert (
        read_concatenated_files(get_dataset_dir(session, output_dir, "list"))
        == expected_payload
    )
    assert (
        read_concatenated_files(
            get_dataset_dir(session, output_dir, "shards") / "Org3.pro"
        )
        == expected_payload
    )
    assert read_concatenated_files(
        get_dataset_dir(session, output_dir, "map")
    ) == erased(MAP_PAYLOAD, "map", {HOT_KEY})
    assert [
        row[2:]
        for row in collect_sorted_rows(
            report_df.filter("table_name IN ('list_files', 'shard_files')")
        )
    ] == [
        (False, erased_count, 40 - erased_count, len(expected_payload)),
        (True, None, None, None),
        (False, 0, 0, 0),
        (False, erased_count, 40 - erased_count, len(expected_payload)),
        (True, None, None, None),
    ]
    assert collect_sorted_rows(
        require_latest_snapshot(session, output_dir).table("unmatched_keys")
    ) == [("nowhere",)]
    assert require_latest_snapshot(session, output_dir).table(
        "corrupt_inputs"
    ).columns == ["table_name", "row_key", "fault"]


def test_erased_keys_are_removed_from_layouts(spark, odd_folder, tmp_path):
    keys_dir = write_files(tmp_path / "keys", {"keys.csv": f'{HOT_KEY}\n""\n'})
    table_paths = [f"{odd_folder}/{name}.parquet" for name in LAYOUTS]
    repair_jobs.erase_keys(spark, keys_dir, *table_paths, tmp_path / "out")
    keys_before, keys_after = (
        set(
            collect_sorted_rows(
                check_jobs.reconcile_layouts(spark, *layout_paths).filter(
                    "in_list OR in_shards"
                ),
                "lookup_key",
            )
        )
        for layout_paths in (table_paths, [tmp_path / "out"] * 4)
    )
    assert keys_before - keys_after == {(HOT_KEY,), ("",)}


def test_restore_is_idempotent(spark, odd_folder, tmp_path):
    restored_df = repair_jobs.restore_layouts(
        spark, *(f"{odd_folder}/{name}.parquet" for name in LAYOUTS), tmp_path
    )
    snapshot = require_latest_snapshot(spark, tmp_path)
    expected = ExpectedResults(odd_folder)
    assert snapshot.table("corrupt_inputs").count() == sum(
        row[0] in LAYOUTS for row in expected.corrupt_input_report()
    )
    assert snapshot.table("misrouted_records").count() == sum(
        row[7] for row in expected.shard_audit()
    )
    assert (
        snapshot.table("miskeyed_answers").count()
        == snapshot.properties["report"]["miskeyed_answers"]
        > 0
    )
    assert (
        snapshot.table("outvoted").count()
        > 0
        == snapshot.table("outvoted").join(restored_df, list(FIELD_NAMES)).count()
    )
    rerun_df = repair_jobs.restore_layouts(spark, *[tmp_path] * 5)
    assert collect_sorted_rows(rerun_df) == [
        (*row, 4, "") for row in collect_sorted_rows(restored_df, *FIELD_NAMES)
    ]
