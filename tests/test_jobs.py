"""Integration tests for chained batch jobs and the CLI."""

from itertools import batched

import pytest

from keyloom import cli
from keyloom.plans import (
    csv_jobs,
    export_jobs,
    json_jobs,
    lookup_jobs,
    shard_jobs,
    table_jobs,
)
from keyloom.queries.csv_queries import CSV_BAD_RECORDS_SQL
from keyloom.record import FIELD_NAMES
from keyloom.sources.snapshots import (
    STRICT_SETTING,
    find_latest_snapshot,
    require_latest_snapshot,
)
from keyloom.sources.tables import read_keyed_table
from tests.brute_force import NULL_RECORD, ExpectedResults, compute_match_stats, shard
from tests.helpers import (
    get_dataset_dir,
    get_executed_plan,
    collect_sorted_rows,
    write_files,
)
from tests.odd_tables import HOT_KEY, KEYS, write_table
from tests.plain_codecs import (
    CSV_HEADER,
    Record,
    encode,
    frame,
    parse_envelope,
    parse_lists,
)


@pytest.fixture(scope="module")
def expected(odd_folder):
    return ExpectedResults(odd_folder)


@pytest.fixture
def table(odd_folder):
    return lambda name: f"{odd_folder}/{name}.parquet"


def test_cli_end_to_end_from_csv_to_lookups(spark, tmp_path, capsys):
    lines = [
        CSV_HEADER,
        "9,a,First,,Benin,,1990,Glass,5",
        "1,a,Second,,Benin,,1990,Glass,6",
        "2,A,Other,,Chad,,0,,7",
    ]
    source = write_files(tmp_path / "in", {"organizations.csv": "\n".join(lines)})
    keys_dir = write_files(tmp_path / "keys", {"keys.csv": "a\na\nz\n"})
    prepared_path, store_path, results_path, report_path = (
        str(tmp_path / name) for name in ("prepared", "store", "answers", "saved")
    )

    cli.main(
        ["prepare-dataset", source, prepared_path, "--num-shards", "3", "--show", "0"]
    )
    cli.main(
        [
            "load-and-validate",
            prepared_path,
            prepared_path,
            store_path,
            "--check-stored",
            "--save",
            report_path,
        ]
    )
    assert collect_sorted_rows(spark.read.parquet(report_path)) == [
        (0, 3, 3, 0, 3, 0, 2, 13, 4)
    ]
    for location, layout in (
        (prepared_path, "list"),
        (prepared_path, "map"),
        (prepared_path, "shards"),
        (store_path, "store"),
    ):
        cli.main(
            ["fetch-records", keys_dir, location, results_path, "--layout", layout]
        )
        assert "Second" in capsys.readouterr().out
        snapshot = require_latest_snapshot(spark, results_path)
        assert collect_sorted_rows(
            snapshot.table("answers"), "probe_key", "org_name"
        ) == [("a", "Second"), ("z", None)]
        assert (
            snapshot.properties["report"].items()
            >= {"probes": 3, "found": 2, "not_found": 1}.items()
        )


@pytest.mark.parametrize("job", cli.JOBS, ids=lambda job: job.__name__)
def test_every_command_prints_help(job, capsys):
    with pytest.raises(SystemExit) as exc_info:
        cli.main([job.__name__.replace("_", "-"), "--help"])
    assert exc_info.value.code == 0 and "--show" in capsys.readouterr().out


def test_dry_run_load_reports_without_publishing(spark, table, expected, tmp_path):
    report_df = json_jobs.load_and_validate(
        spark, table("json_docs"), table("val_lists"), tmp_path, write=False
    )
    assert collect_sorted_rows(report_df) == [
        (*expected.load_and_validate()[0][:6], None, None, None)
    ]
    assert find_latest_snapshot(spark, tmp_path) is None


def test_strict_mode_does_not_publish_when_files_are_rejected(spark, table, tmp_path):
    strict_session = spark.newSession()
    strict_session.conf.set(STRICT_SETTING, "true")
    with pytest.raises(ValueError, match="4 refused files"):
        csv_jobs.csv_to_store(
            strict_session, table("csv_lines"), tmp_path, layout="list"
        )
    assert find_latest_snapshot(spark, tmp_path) is None


def test_in_place_upsert_is_idempotent(spark, table, tmp_path):
    first_run_rows = collect_sorted_rows(
        table_jobs.upsert_store(spark, table("org_store"), table("org_feed"), tmp_path),
        *FIELD_NAMES,
    )
    rerun_df = table_jobs.upsert_store(spark, tmp_path, table("org_feed"), tmp_path)
    assert collect_sorted_rows(read_keyed_table(spark, tmp_path)) == first_run_rows
    assert set(collect_sorted_rows(rerun_df, "outcome")) == {("kept",), ("unchanged",)}


def test_refresh_deletes_keys_missing_from_feed(spark, table, expected, tmp_path):
    table_jobs.upsert_store(spark, table("org_store"), table("org_feed"), tmp_path)
    table_jobs.refresh_store(spark, table("org_feed"), tmp_path)
    assert collect_sorted_rows(read_keyed_table(spark, tmp_path)) == sorted(
        {r.org: r for _, r in expected.feed}.values()
    )


def test_add_value_counts_is_idempotent(spark, table, tmp_path):
    columns = ("list_name", "entry", "n")
    first_run_rows = collect_sorted_rows(
        table_jobs.add_value_counts(
            spark, table("domain_values"), table("org_feed"), tmp_path
        ),
        *columns,
    )
    assert (
        collect_sorted_rows(
            table_jobs.add_value_counts(spark, tmp_path, table("org_feed"), tmp_path),
            *columns,
        )
        == first_run_rows
    )


def test_value_counts_are_incremental_when_feed_is_appended_moved_or_replaced(
    spark, table, tmp_path
):
    def ingest_and_get_counts(new_files, feed="feed.parquet", lists=tmp_path / "out"):
        for name, (seq, country) in new_files.items():
            write_table(
                tmp_path / feed / name,
                "org_feed",
                [(seq, None, *Record(country=country))],
            )
        merged_df = table_jobs.add_value_counts(
            spark, lists, str(tmp_path / feed), tmp_path / "out"
        )
        return dict(
            collect_sorted_rows(
                merged_df.filter("entry IN ('X', 'Y', 'Z')"), "entry", "n"
            )
        )

    assert ingest_and_get_counts({"a": (1, "X")}, lists=table("domain_values")) == {
        "X": 1
    }
    assert ingest_and_get_counts({"b": (2, "Y"), "copy of b": (2, "Y")}) == {
        "X": 1,
        "Y": 2,
    }
    assert ingest_and_get_counts({"a": (1, "Z")}) == {"X": 1, "Y": 2, "Z": 1}
    assert ingest_and_get_counts({"c": (1, "X")}, feed="moved.parquet") == {
        "X": 1,
        "Y": 2,
        "Z": 1,
    }


def test_validation_publishes_totals(spark, table, expected, tmp_path):
    table_jobs.validate_feed(spark, table("org_feed"), table("domain_values"), tmp_path)
    totals = compute_match_stats(
        [record for _, record in expected.feed], expected.stored_lists
    )
    assert (
        tuple(require_latest_snapshot(spark, tmp_path).properties["report"].values())
        == totals
    )


def test_read_only_validation_logs_corrupt_document_count(
    spark, table, expected, caplog
):
    json_jobs.validate_against_store(spark, table("json_docs"), table("domain_values"))
    assert f"{expected.load_and_validate()[0][0]} corrupt documents" in caplog.text


def test_corrupt_documents_and_editions_are_quarantined_unchanged(
    spark, table, expected, tmp_path
):
    json_jobs.load_and_validate(spark, table("json_docs"), table("val_lists"), tmp_path)
    for dataset, source, parse in (
        ("documents", "json_docs", parse_envelope),
        ("editions", "val_lists", parse_lists),
    ):
        quarantined_df = require_latest_snapshot(spark, tmp_path).table(
            f"corrupt_{dataset}"
        )
        assert collect_sorted_rows(
            quarantined_df, quarantined_df.columns[0], "corrupt_input"
        ) == [row for row in expected.rows(source) if parse(row[1]) is None]


def test_salvage_and_migration_quarantine_rejected_records(
    spark, table, expected, tmp_path
):
    csv_jobs.salvage_csv(spark, table("csv_lines"), tmp_path / "csv")
    bad_lines = expected.sql(
        f"SELECT line_id, raw_line, reason FROM ({CSV_BAD_RECORDS_SQL}) ORDER BY 1"
    )[1]
    assert (
        collect_sorted_rows(
            require_latest_snapshot(spark, tmp_path / "csv").table("bad_lines"),
            "line_id",
            "raw_line",
            "reason",
        )
        == bad_lines
    )
    shard_jobs.migrate_to_shards(spark, table("kv_entries"), tmp_path / "dump")
    unmigrated_df = require_latest_snapshot(spark, tmp_path / "dump").table(
        "unmigrated_entries"
    )
    assert collect_sorted_rows(unmigrated_df, "entry_key", "payload", "problem") == [
        (key, payload, "mismatched" if expected.dump[key] else "corrupt")
        for key, payload in expected.rows("kv_entries")
        if not expected.dump[key] or expected.dump[key].org != key
    ]


def test_cleansing_reports_accepted_repaired_and_rejected_records(
    spark, table, tmp_path
):
    feed_records = [
        (1, "a", " CHAD", "glass "),
        *[(2, None, "benin", "Glas")] * 2,
        (3, "b", "Chad", "Glass"),
    ]
    rows = [
        (seq, None, *Record(org=key, country=country, industry=industry))
        for seq, key, country, industry in feed_records
    ]
    write_table(tmp_path / "feed.parquet", "org_feed", rows)
    table_jobs.cleanse_and_load(
        spark,
        str(tmp_path / "feed.parquet"),
        table("domain_values"),
        table("org_store"),
        tmp_path / "out",
    )
    snapshot = require_latest_snapshot(spark, tmp_path / "out")
    assert snapshot.properties["report"] == {
        "accepted_sends": 2,
        "repaired_sends": 1,
        "rejected_sends": 1,
    }
    assert collect_sorted_rows(snapshot.table("rejected_sends")) == [
        (*rows[1], "country,industry")
    ]
    assert collect_sorted_rows(snapshot.table("repairs")) == [
        (1, "a", "country", " CHAD", "Chad"),
        (1, "a", "industry", "glass ", "Glass"),
    ]
    assert (
        collect_sorted_rows(
            lookup_jobs.look_up(spark, tmp_path / "out", ["a", "b"], "store"), "country"
        )
        == [("Chad",)] * 2
    )


def test_in_place_compaction_and_resharding_preserve_lookup_results(
    spark, table, expected, tmp_path
):
    def get_lookup_results(location):
        return collect_sorted_rows(
            lookup_jobs.look_up(spark, location, [HOT_KEY, "", "a", "missing"]),
            "probe_key",
            *FIELD_NAMES,
        )

    original_results = get_lookup_results(table("shard_files"))
    compacted_rows = collect_sorted_rows(
        shard_jobs.compact_shards(spark, table("shard_files"), tmp_path)
    )
    audit_rows = list(expected.shard_audit())
    assert require_latest_snapshot(spark, tmp_path).properties["report"] == {
        "corrupt_files": sum(row[2] for row in audit_rows),
        "misrouted_records": sum(row[7] for row in audit_rows),
    }
    assert (
        collect_sorted_rows(shard_jobs.compact_shards(spark, tmp_path, tmp_path))
        == compacted_rows
    )
    shard_jobs.reshard(spark, tmp_path, tmp_path, 7)
    assert get_lookup_results(tmp_path) == original_results
    assert collect_sorted_rows(
        shard_jobs.audit_shards(spark, tmp_path), "shard", "misrouted"
    ) == [(n, 0) for n in range(7)]


def test_lookup_reads_only_shards_of_requested_keys(spark, tmp_path):
    # Each shard is a single file. The shard for "foobar" is missing, and unrelated shard 0 has synthetic corruption.
    store_path = write_files(
        tmp_path / "shards",
        {"Org12.pro": frame(encode(Record(1, "a"))), "Org0.pro": b"\x00"},
    )
    keys_dir = write_files(tmp_path / "keys", {"keys.csv": "a\nfoobar\n"})
    counts_df = lookup_jobs.probe_keys(
        spark, keys_dir, store_path, tmp_path / "out", layout="shards"
    )
    assert collect_sorted_rows(counts_df, "found", "not_found", "shards_touched") == [
        (1, 1, 2)
    ]
    assert require_latest_snapshot(spark, tmp_path / "out").properties["report"] == {
        "corrupt_files": 0,
        "missing_shards": [8],
    }


def test_point_lookup_prunes_sharded_table_partitions(spark, table, expected, tmp_path):
    table_jobs.shard_feed(spark, table("org_feed"), tmp_path, num_shards=5)
    result_df = lookup_jobs.look_up(spark, tmp_path, [HOT_KEY], layout="sharded_table")
    assert collect_sorted_rows(result_df, *FIELD_NAMES) == [
        [record for _, record in expected.feed if record.org == HOT_KEY][-1]
    ]
    partition_filters = (
        get_executed_plan(result_df)
        .partition("PartitionFilters: [")[2]
        .partition("]")[0]
    )
    assert f"= {shard(HOT_KEY, 5)})" in partition_filters
    assert f"EqualTo(org,{HOT_KEY})" in get_executed_plan(result_df)


@pytest.mark.parametrize("layout", ["list", "map"])
def test_point_lookup_file_skipping_has_no_false_negatives(
    spark, table, expected, layout
):
    records_by_key = {
        "list": {record.org: record for *_, record in expected.list_records},
        "map": {key: record for key, (_, record) in expected.map_entries.items()},
    }[layout]
    keys = [key for key in KEYS if not key.isascii() or "\0" in key]
    result_df = lookup_jobs.look_up(spark, table(f"{layout}_files"), keys, layout)
    assert records_by_key.keys() & keys
    assert collect_sorted_rows(result_df, "probe_key", *FIELD_NAMES) == sorted(
        (key, *records_by_key.get(key, NULL_RECORD)) for key in keys
    )


def test_point_lookup_pushes_down_key_filter(spark, table):
    result_df = lookup_jobs.look_up(
        spark, table("org_store"), ["missing"], layout="store"
    )
    assert collect_sorted_rows(result_df, *FIELD_NAMES) == [NULL_RECORD]
    assert (
        "EqualTo(org,missing)" in result_df._jdf.queryExecution().sparkPlan().toString()
    )


def test_exports_sorted_batches_with_manifest(large_spark, table, expected, tmp_path):
    export_jobs.export_sorted_batches(
        large_spark, table("org_feed"), tmp_path, batch_size=7
    )
    latest_by_key = {record.org: record for _, record in expected.feed}
    manifest_df = require_latest_snapshot(large_spark, tmp_path).table("batches")
    assert collect_sorted_rows(
        manifest_df, "batch_no", "first_key", "last_key", "records"
    ) == [
        (batch_no, keys[0], keys[-1], len(keys))
        for batch_no, keys in enumerate(batched(sorted(latest_by_key), 7), 1)
    ]
    assert collect_sorted_rows(
        lookup_jobs.look_up(large_spark, tmp_path, [HOT_KEY], "key_value"), *FIELD_NAMES
    ) == [latest_by_key[HOT_KEY]]


def test_rechunking_writes_one_file_per_chunk(large_spark, table, expected, tmp_path):
    chunks = collect_sorted_rows(
        json_jobs.rechunk_envelopes(
            large_spark, table("json_docs"), tmp_path, chunk_size=6
        )
    )
    assert chunks == list(expected.rechunk_json_envelopes(6))
    assert (
        len(list(get_dataset_dir(large_spark, tmp_path, "json").iterdir()))
        == len(chunks)
        > 10
    )


def test_lookup_rejects_unknown_layout(spark, table):
    with pytest.raises(ValueError, match="choose from"):
        lookup_jobs.look_up(spark, table("org_store"), ["a"], layout="tree")
