"""Tests for streams with multiple micro-batches, out-of-order data, and failures before and after publishing."""

import os
import random
import time
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.streaming import DataStreamWriter

from keyloom.plans import json_jobs
from keyloom.sources.snapshots import (
    find_latest_snapshot,
    publish,
    require_latest_snapshot,
)
from keyloom.sources.tables import read_keyed_table
from keyloom.streaming import loads, monitors, runner
from keyloom.streaming.state import read_state_for_keys
from keyloom.workspace import get_checkpoint_dir
from tests import odd_tables
from tests.brute_force import ExpectedResults, group_by
from tests.helpers import get_executed_plan, collect_sorted_rows, write_files
from tests.plain_codecs import CSV_HEADER, Record, csv_line, encode_envelope
from tests.result_checks import assert_matches_expected

# Maps each query name to its streaming job and input tables. A leading "*" marks the streaming source.
STREAMS = {
    "stream_json_to_store": (loads.stream_json_to_store, "*json_docs", "val_lists"),
    "stream_json_to_shards": (loads.stream_json_to_shards, "*json_docs", "val_lists"),
    "stream_csv_ingest": (loads.stream_csv_to_store, "*csv_lines"),
    "stream_keyed_upsert": (loads.stream_feed_to_store, "org_store", "*org_feed"),
    "stream_drop_redeliveries": (loads.stream_feed_to_shards, "*org_feed"),
    "stream_validation_counts": (
        monitors.stream_hourly_validation,
        "*org_feed",
        "domain_values",
    ),
    "stream_live_domain_counts": (monitors.stream_live_value_lists, "*org_feed"),
    "stream_key_lookup": (monitors.stream_answers, "*key_probes", "org_store"),
}


def make_failing_publish(fail_after_publish):
    """Return a ``publish`` wrapper that fails the next micro-batch just before or just after it is published."""

    @contextmanager
    def failing_publish(*args):
        with publish(*args) as draft:
            yield draft
            if not fail_after_publish:
                raise RuntimeError("stopped")
        raise RuntimeError("stopped")

    return failing_publish


@pytest.mark.parametrize("name", STREAMS)
def test_results_are_independent_of_batching_order_and_restarts(
    spark, odd_folder, tmp_path, monkeypatch, name
):
    run_stream, *tables = STREAMS[name]
    (source_table,) = [table[1:] for table in tables if table.startswith("*")]
    landing_dir = tmp_path / "landing.parquet"
    output_dir = str(tmp_path / "out")
    input_paths = [
        str(landing_dir) if table.startswith("*") else f"{odd_folder}/{table}.parquet"
        for table in tables
    ]
    rng = random.Random(1)
    batches = group_by(
        odd_tables.build()[source_table],
        lambda row: row[1] % 3 if "csv" in name else rng.randrange(3),
    )

    odd_tables.write_table(landing_dir / "0.parquet", source_table, batches[0])
    run_stream(spark, *input_paths, output_dir, files_per_batch=1)
    for batch_id, fail_after_publish in ((1, False), (2, True)):
        odd_tables.write_table(
            landing_dir / f"{batch_id}.parquet", source_table, batches[batch_id]
        )
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="stopped"
        ):
            patch.setattr(runner, "publish", make_failing_publish(fail_after_publish))
            run_stream(spark, *input_paths, output_dir, files_per_batch=1)
    result_df = run_stream(spark, *input_paths, output_dir, files_per_batch=1)

    expected = ExpectedResults(odd_folder)
    assert_matches_expected(
        name, expected, result_df.dtypes, [tuple(row) for row in result_df.collect()]
    )
    report = require_latest_snapshot(spark, output_dir).properties.get("report")
    if source_table == "json_docs":
        metrics = (
            "corrupt_documents",
            "records",
            "country_found",
            "country_not_found",
            "industry_found",
        )
        assert (
            tuple(report[metric] for metric in metrics)
            == expected.load_and_validate()[0][:5]
        )
    if source_table == "key_probes":
        assert (report["probes"], report["found"]) == (
            len(expected.probes),
            result_df.filter("found").count(),
        )


def test_ingests_raw_files_incrementally(spark, tmp_path):
    lists_dir = write_files(tmp_path / "lists", {"lists.json": '{"Ctry":{"Benin":0}}'})
    older = Record(9, "a")
    newer = Record(1, "a", country="Benin", description="two\nlines")
    other = Record(2, "b")
    # File 2 arrives first, then file 1 with a very old modification time, then file 3, which is deliberately corrupt.
    for name, records, corrupt_suffix in (
        ("2 x", [newer], ""),
        ("1", [older, other], ""),
        ("3", [older], '"'),
    ):
        json_dir = write_files(
            tmp_path / "json",
            {f"{name}.json": encode_envelope(*records) + corrupt_suffix},
        )
        csv_dir = write_files(
            tmp_path / "csv",
            {
                f"{name}.csv": "\n".join([CSV_HEADER, *map(csv_line, records)])
                + corrupt_suffix
            },
        )
        if name == "1":
            os.utime(f"{csv_dir}/1.csv", (0, 0))
        loads.stream_json_to_store(spark, json_dir, lists_dir, tmp_path / "from json")
        loads.stream_csv_to_store(spark, csv_dir, tmp_path / "from csv")
    for output_dir, rejects_table in (
        ("from json", "corrupt_documents"),
        ("from csv", "refused_files"),
    ):
        assert collect_sorted_rows(read_keyed_table(spark, tmp_path / output_dir)) == [
            newer,
            other,
        ]
        assert (
            require_latest_snapshot(spark, tmp_path / output_dir)
            .table(rejects_table)
            .count()
            == 1
        )


def test_stream_reads_same_files_as_batch_job(spark, tmp_path):
    files = {
        "a.json": encode_envelope(Record(1, "a")),
        "day1/b.json": encode_envelope(Record(2, "b")),
        "e.json": "",
    }
    source_dir = write_files(tmp_path / "in", files)
    lists_dir = write_files(tmp_path / "lists", {"lists.json": "{}"})
    json_jobs.load_and_validate(spark, source_dir, lists_dir, tmp_path / "batch")
    for _ in range(2):
        loads.stream_json_to_store(spark, source_dir, lists_dir, tmp_path / "stream")
    batch_snapshot, stream_snapshot = (
        require_latest_snapshot(spark, tmp_path / name) for name in ("batch", "stream")
    )
    assert collect_sorted_rows(
        read_keyed_table(spark, stream_snapshot.location), "org"
    ) == [("a",), ("b",)]
    assert collect_sorted_rows(
        stream_snapshot.table("corrupt_documents")
    ) == collect_sorted_rows(batch_snapshot.table("corrupt_documents"))
    assert stream_snapshot.properties["report"]["corrupt_documents"] == 1


@pytest.mark.parametrize("files_per_batch", [0, 1])
def test_csv_file_split_across_parts_is_validated_as_a_whole(
    large_spark, odd_folder, tmp_path, files_per_batch
):
    landing_dir = tmp_path / "landing.parquet"
    lines = odd_tables.build()["csv_lines"]
    rng = random.Random(2)
    for part_id, part_rows in group_by(lines, lambda _: rng.randrange(3)).items():
        odd_tables.write_table(
            landing_dir / f"part {part_id}.parquet", "csv_lines", part_rows
        )
    result_df = loads.stream_csv_to_store(
        large_spark, landing_dir, tmp_path / "out", files_per_batch=files_per_batch
    )
    assert_matches_expected(
        "stream_csv_ingest",
        ExpectedResults(odd_folder),
        result_df.dtypes,
        [tuple(row) for row in result_df.collect()],
    )
    odd_tables.write_table(
        landing_dir / "late.parquet", "csv_lines", [(10**6, lines[0][1], "late")]
    )
    with pytest.raises(StreamingQueryException, match="after that file was judged"):
        loads.stream_csv_to_store(
            large_spark, landing_dir, tmp_path / "out", files_per_batch=files_per_batch
        )


def test_late_row_does_not_trigger_full_state_scan_or_shuffle(large_spark, tmp_path):
    with publish(large_spark, tmp_path) as state:
        state.write_table("sends", large_spark.range(0, 2_000_000, 2, 4).toDF("seq"))
    batch_df = (
        large_spark.range(1_999_000, 2_001_000)
        .union(large_spark.range(4, 5))
        .toDF("seq")
    )
    matched_df = read_state_for_keys(state, "sends", batch_df, "seq")
    assert collect_sorted_rows(matched_df) == [
        (seq,) for seq in (4, *range(1_999_000, 2_000_000, 2))
    ]
    above_scan, _, scan = get_executed_plan(matched_df).partition("FileScan parquet")
    assert (
        "Exchange" not in above_scan
        and "And(GreaterThanOrEqual(seq,4),LessThanOrEqual(seq,4))" in scan
    )


def test_single_broadcast_join_filters_all_state_parts(spark, tmp_path):
    state = None
    for part_id in range(3):
        with publish(spark, tmp_path, state) as state:
            runner.add_part(state, "sends", spark.range(part_id, 30, 3, 1).toDF("seq"))
    matched_df = read_state_for_keys(
        state,
        "sends",
        spark.range(27, 33).union(spark.range(29, 30)).toDF("seq"),
        "seq",
    )
    assert collect_sorted_rows(matched_df) == [(27,), (28,), (29,)]
    assert get_executed_plan(matched_df).count("BroadcastHashJoin") == 1


def test_subsequent_feed_batch_is_read_only_twice(large_spark, tmp_path, monkeypatch):
    queries = []
    original_start = DataStreamWriter.start
    monkeypatch.setattr(
        DataStreamWriter,
        "start",
        lambda writer: queries.append(original_start(writer)) or queries[-1],
    )
    for batch_id in range(2):
        rows = [
            (seq, None, *Record(seq)) for seq in range(5 * batch_id, 5 * batch_id + 10)
        ]
        odd_tables.write_table(
            tmp_path / "feed.parquet" / f"{batch_id}.parquet", "org_feed", rows
        )
        result_df = loads.stream_feed_to_shards(
            large_spark, tmp_path / "feed.parquet", tmp_path / "out"
        )
    assert collect_sorted_rows(result_df, "seq") == [(seq,) for seq in range(15)]
    assert [
        sum(progress.numInputRows for progress in query.recentProgress)
        for query in queries
    ] == [10, 20]


def test_deduplicates_null_repeated_and_conflicting_events(spark, tmp_path):
    null_seq_row = (None, None, *Record(org="unnumbered"))
    batches = [
        [
            (1, None, *[None] * 9),
            *[(2, None, *Record(org="a"))] * 50,
            (2, None, *Record(org="b")),
            *[null_seq_row] * 2,
        ],
        [],
        [(2, None, *Record(org="c")), (-3, None, *Record(org="a"))],
    ]
    for batch_id, rows in enumerate(batches):
        odd_tables.write_table(
            tmp_path / "feed.parquet" / f"{batch_id}.parquet", "org_feed", rows
        )
        result_df = loads.stream_feed_to_shards(
            spark, tmp_path / "feed.parquet", tmp_path / "out"
        )
    expected = {(1, ""): 1, (2, "a"): 1, (-3, "a"): 1, (None, "unnumbered"): 1}
    assert Counter(map(tuple, result_df.select("seq", "org").collect())) == expected


@pytest.mark.parametrize(
    "name",
    [
        "stream_json_to_store",
        "stream_csv_ingest",
        "stream_drop_redeliveries",
        "stream_live_domain_counts",
    ],
)
def test_batches_do_not_leak_scratch_files_or_cached_rdds(
    large_spark, odd_folder, tmp_path, name
):
    run_stream, source_table, *static_tables = STREAMS[name]
    landing_dir = tmp_path / "landing.parquet"
    rows = odd_tables.build()[source_table[1:]]
    checkpoint_listings = []
    for batch_id in range(2):
        odd_tables.write_table(
            landing_dir / f"{batch_id}.parquet", source_table[1:], rows * batch_id
        )
        run_stream(
            large_spark,
            str(landing_dir),
            *(f"{odd_folder}/{table}.parquet" for table in static_tables),
            tmp_path / "out",
        )
        checkpoint_listings.append(
            set(Path(get_checkpoint_dir(large_spark).removeprefix("file:")).iterdir())
        )
    assert (
        checkpoint_listings[0] == checkpoint_listings[1]
        and not large_spark.sparkContext._jsc.getPersistentRDDs()
    )


def test_new_run_resets_state_and_old_run_cannot_resume(spark, tmp_path):
    def load(key, run):
        source_dir = write_files(
            tmp_path / key, {"in.csv": f"{CSV_HEADER}\n{csv_line(Record(org=key))}"}
        )
        return collect_sorted_rows(
            loads.stream_csv_to_store(spark, source_dir, tmp_path / "out", run=run),
            "org",
        )

    assert (load("a", run="first"), load("b", run="second")) == ([("a",)], [("b",)])
    with pytest.raises(RuntimeError, match="cannot resume"):
        load("a", run="first")


def test_stream_with_trigger_interval_keeps_running(spark, tmp_path):
    session = spark.newSession()
    feed_dir = tmp_path / "feed.parquet"
    output_dir = tmp_path / "out"
    session.conf.set(runner.INTERVAL_SETTING, "200 milliseconds")

    def wait_for_batch(batch_id):
        deadline = time.monotonic() + 120
        while (
            not (snapshot := find_latest_snapshot(spark, output_dir))
            or snapshot.properties["stream"]["last_batch"] < batch_id
        ):
            assert time.monotonic() < deadline and not stream_future.done()
            time.sleep(0.2)

    feed_dir.mkdir()
    with ThreadPoolExecutor(1) as pool:
        stream_future = pool.submit(
            monitors.stream_live_value_lists, session, feed_dir, output_dir
        )
        try:
            for seq, country in enumerate(["Benin", "Chad"]):
                odd_tables.write_table(
                    tmp_path / "next",
                    "org_feed",
                    [(seq, None, *Record(country=country))],
                )
                (tmp_path / "next").rename(feed_dir / f"{seq}.parquet")
                wait_for_batch(seq)
        finally:
            for query in session.streams.active:
                query.stop()
    assert collect_sorted_rows(stream_future.result()) == [
        ("Ctry", "Chad", 1),
        ("Ind", "", 1),
    ]


def test_parts_are_compacted_as_they_accumulate(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(runner, "_PARTS_PER_MERGE", 2)
    snapshot, part_counts = None, []
    for part_id in range(8):
        with publish(spark, tmp_path, snapshot) as snapshot:
            runner.add_part(
                snapshot, "numbers", spark.range(part_id, part_id + 2, 1, 1)
            )
        part_counts.append(len(snapshot.datasets["numbers"]))
    assert part_counts == [1, 1, 2, 1, 2, 2, 3, 1]
    assert Counter(row.id for row in snapshot.table("numbers").collect()) == Counter(
        [*range(8), *range(1, 9)]
    )
