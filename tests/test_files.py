"""Tests for exact file output and for whole-file and split reads. The corrupt files are synthetic."""

import csv
import io
import json
import random
from functools import partial

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from keyloom.operators.ordering import range_sorted
from keyloom.operators.skew import fits_broadcast
from keyloom.plans import (
    binary_jobs,
    check_jobs,
    csv_jobs,
    export_jobs,
    json_jobs,
    lookup_jobs,
)
from keyloom.record import FIELD_NAMES
from keyloom.sources.binary_files import read_binary_files
from keyloom.sources.csv_files import read_lines, read_probes
from keyloom.sources.json_files import read_documents
from keyloom.sources.part_files import FileFormat, write_parts
from keyloom.sources.snapshots import require_latest_snapshot
from keyloom.sources.whole_files import SPLIT_BYTES_SETTING, RawFiles
from tests import plain_codecs as codecs
from tests.brute_force import NULL_RECORD, Tables
from tests.helpers import (
    read_concatenated_files,
    get_dataset_dir,
    collect_sorted_rows,
    count_tasks,
    write_files,
)
from tests.odd_tables import HOT_KEY, EDGE_CASE_DOCUMENTS, random_record, write_table
from tests.plain_codecs import (
    CSV_HEADER,
    Record,
    csv_line,
    encode,
    encode_envelope,
    fnv1a,
    frame,
)

RECORDS = [random_record(random.Random(seed)) for seed in range(40)]
FILE_NAME_EXPR = "substring_index({}, '/', -1)"


@pytest.fixture(params=["whole", "in pieces"])
def reader(request, spark):
    """Return a session that reads the test files whole, or one with a size threshold low enough to split them."""
    session = spark.newSession()
    if request.param == "in pieces":
        session.conf.set(SPLIT_BYTES_SETTING, "701")
    return session


def make_csv_content(records, line_ending="\n"):
    return line_ending.join([CSV_HEADER, *map(csv_line, records)])


def test_reads_valid_csv_files_and_rejects_malformed_files(reader, tmp_path):
    long_record = Record(org="long", description='a,"b"\n' * 500)
    files = {
        "a [1].csv": "\n"
        + make_csv_content([*RECORDS, long_record, *RECORDS[:5]])
        + "\n\n",
        "b/windows.csv": make_csv_content(RECORDS, "\r\n"),
        "c.csv": make_csv_content(RECORDS)
        + '\n1,12" pipe,,,,,1,,1\n'
        + csv_line(RECORDS[0]),
        "empty.csv": "",
        "_ignored.csv": make_csv_content(RECORDS),
    }
    records_df = csv_jobs.read_records(
        reader, write_files(tmp_path / "in {x}", files), tmp_path / "out"
    )
    assert [row[2:] for row in collect_sorted_rows(records_df)] == [
        *RECORDS,
        long_record,
        *RECORDS[:5],
        *RECORDS,
    ]
    assert records_df.filter("idx = 0 AND org = 'long' OR idx = 4").count() == 1
    ((_, line_id, reason, bad_lines),) = (
        require_latest_snapshot(reader, tmp_path / "out")
        .table("refused_files")
        .collect()
    )
    assert (line_id.rpartition("/")[2], reason, bad_lines) == (
        "c.csv 0000000000042",
        "quoting",
        1,
    )


@pytest.mark.parametrize(
    ("read", "content"),
    [
        pytest.param(read_lines, make_csv_content(RECORDS), id="csv"),
        pytest.param(read_documents, encode_envelope(*RECORDS), id="json"),
        pytest.param(
            partial(read_binary_files, layout="list"),
            frame(*map(encode, RECORDS)),
            id="list",
        ),
    ],
)
def test_large_file_is_split_across_partitions_and_not_broadcast(
    spark, tmp_path, read, content
):
    session = spark.newSession()
    session.conf.set(SPLIT_BYTES_SETTING, "1000")
    df = read(session, write_files(tmp_path, {"large": content}))
    assert not fits_broadcast(df)
    assert df.select(F.spark_partition_id()).distinct().count() >= 3


def test_size_check_runs_no_tasks_when_no_file_is_empty_or_large(spark, tmp_path):
    session = spark.newSession()
    content = encode_envelope(Record(1)).ljust(1000)
    session.conf.set(SPLIT_BYTES_SETTING, "500")
    input_dir = write_files(tmp_path, {f"{i}.json": content for i in range(3)})
    assert count_tasks(session, lambda: read_documents(session, input_dir)) == 0
    write_files(tmp_path, {"empty.json": "", "large.json": content + " "})
    documents_df = read_documents(session, input_dir)
    assert "records_before" in documents_df.columns
    assert [
        size
        for _, size in collect_sorted_rows(
            documents_df.select("doc_id", "file_bytes").distinct()
        )
    ] == [1000] * 3 + [0, 1001]
    assert not RawFiles(session, []).sizes().collect()


@pytest.mark.parametrize("copies", [0, 1, 30])
def test_export_envelopes_preserves_null_and_duplicate_rows(
    large_spark, tmp_path, copies
):
    rows = [
        (7, None, *Record(1, " a},{ ")),
        (-3, None, *[None] * 9),
        (None, None, *Record(no_emp=2)),
    ]
    write_table(tmp_path / "feed.parquet", "org_feed", rows * copies)
    exported_df = export_jobs.export_envelopes(
        large_spark, str(tmp_path / "feed.parquet"), tmp_path / "out"
    )
    elements = [
        ("noEmp", *Record(no_emp=2)),
        ("", *Record()),
        ("index,org", *Record(1, " a},{ ")),
    ]
    assert collect_sorted_rows(exported_df) == [
        (i + 1, *elements[i // copies]) for i in range(3 * copies)
    ]


def test_reads_valid_json_files_and_reports_corrupt_files(reader, tmp_path):
    plain = encode_envelope(*RECORDS, ensure_ascii=False)
    indented = encode_envelope(*RECORDS, indent=1)
    files = {
        "plain.json": plain,
        "indented.json": indented,
        "other members.json": f'{{"before":{plain[7:-1]},{plain[1:-1]},"after":{{"org":{plain[7:-1]}}}}}',
        "twice.json": f'{plain[:-1]},"org":[{{"org":"last"}}]}}',
        "escaped.json": f'{plain[:-1]},"\\u006frg":[{{"org":"last"}}]}}',
        "lines.json": f"{plain}\n{plain}",
        "empty +%20.json": "",
        "type and cut.json": plain.replace('"org": "', '"org": 5, "x": "', 1)[:-3]
        + "x}]}",
        "cut.json": plain[:-30],
        "comma.json": plain[:-2] + ",]}",
        "type.json": plain[:-2] + ',{"org":5}]}',
        **{f"odd{i}.json": body for i, body in enumerate(EDGE_CASE_DOCUMENTS)},
    }
    records_by_file = {
        name: codecs.parse_envelope(body) for name, body in sorted(files.items())
    }
    records_df = json_jobs.read_envelopes(
        reader, write_files(tmp_path / "in", files), tmp_path / "out"
    )
    file_name_col = F.expr(FILE_NAME_EXPR.format("doc_id"))
    assert collect_sorted_rows(records_df, file_name_col, "pos", *FIELD_NAMES) == [
        (file, pos, *record)
        for file, records in records_by_file.items()
        for pos, record in enumerate(records or [], 1)
    ]
    corrupt_df = require_latest_snapshot(reader, tmp_path / "out").table(
        "corrupt_documents"
    )
    assert collect_sorted_rows(
        corrupt_df, file_name_col, "input_bytes", "corrupt_input"
    ) == [
        (file, len(files[file].encode()), None)
        for file, records in records_by_file.items()
        if records is None
    ]
    faults = dict(collect_sorted_rows(corrupt_df, file_name_col, "fault"))
    assert (
        "wrong type" in faults["type.json"]
        and "not valid JSON" in faults["type and cut.json"]
    )
    assert collect_sorted_rows(
        json_jobs.salvage_json(reader, tmp_path / "in"),
        file_name_col,
        "pos",
        *FIELD_NAMES,
    ) == [
        (file, pos, *record)
        for file in records_by_file
        for pos, record in enumerate(codecs.salvage_envelope(files[file]), 1)
    ]


def test_reads_and_indexes_valid_binary_files_and_reports_corrupt_files(
    reader, tmp_path
):
    records = [*RECORDS, Record(org="long", description="x" * 5000), *RECORDS[:9]]
    valid_payload = frame(*map(encode, records))
    files = {
        "a.pro": valid_payload,
        "cut.pro": valid_payload[:-1],
        "text.pro": valid_payload + frame(b"\x12\x01\xff") + valid_payload,
        "none.pro": b"",
    }
    source = write_files(tmp_path / "in", files)
    scanned_df = binary_jobs.read_list(reader, source, tmp_path / "out")
    assert [row[1:] for row in collect_sorted_rows(scanned_df)] == [
        (pos, *record) for pos, record in enumerate(records, 1)
    ]
    corrupt_df = require_latest_snapshot(reader, tmp_path / "out").table(
        "corrupt_files"
    )
    assert collect_sorted_rows(
        corrupt_df,
        F.expr(FILE_NAME_EXPR.format("file_id")),
        "fault",
        "input_bytes",
        "corrupt_input",
    ) == [
        ("cut.pro", "a field is cut short or overlong", len(valid_payload) - 1, None),
        ("text.pro", "text is not UTF-8", 2 * len(valid_payload) + 5, None),
    ]
    assert collect_sorted_rows(
        lookup_jobs.look_up(reader, f"{source}/cut.pro", ["long"], "list"), "found"
    ) == [(False,)]
    index = collect_sorted_rows(
        binary_jobs.index_list(reader, source, tmp_path / "index")
    )
    records_by_key = {
        key: codecs.decode(valid_payload[offset : offset + size])
        for key, _, offset, size in index
    }
    assert records_by_key == {record.org: record for record in records}
    keys_dir = write_files(
        tmp_path / "keys", {"keys.csv": f"long\n{HOT_KEY}\nmissing\n"}
    )
    fetched_df = lookup_jobs.fetch_by_index(reader, keys_dir, tmp_path / "index")
    assert [row[3:] for row in collect_sorted_rows(fetched_df)] == [
        records_by_key[HOT_KEY],
        records_by_key["long"],
        NULL_RECORD,
    ]


def test_non_utf8_csv_is_rejected_with_raw_bytes_preserved(reader, tmp_path):
    latin1_content = (
        make_csv_content(RECORDS).encode()
        + b'\n1,k\xe9,,,,,1,,1\r\n2,"k\xe8",,,,,1,,1\n3,k,,,,,1,,1'
    )
    source = write_files(tmp_path / "in", {"latin.csv": latin1_content})
    assert csv_jobs.read_records(reader, source, tmp_path / "out").isEmpty()
    rejected_df = require_latest_snapshot(reader, tmp_path / "out").table(
        "refused_files"
    )
    assert collect_sorted_rows(rejected_df, "first_reason", "bad_lines") == [
        ("encoding", 2)
    ]
    assert [
        row[2:]
        for row in collect_sorted_rows(
            csv_jobs.salvage_csv(reader, source, tmp_path / "bad")
        )
    ][:-1] == RECORDS
    bad_lines_df = require_latest_snapshot(reader, tmp_path / "bad").table("bad_lines")
    assert collect_sorted_rows(bad_lines_df, F.col("raw_line").cast("binary")) == [
        (b"1,k\xe9,,,,,1,,1",),
        (b'2,"k\xe8",,,,,1,,1',),
    ]


def test_unterminated_quote_affects_only_its_line(reader, tmp_path):
    lines = [
        CSV_HEADER,
        *['1,"a\nb",,,,,1,,1'] * 100,
        '1,"open',
        *["1,b,,,,,1,,1"] * 1000,
    ]
    assert [
        row[2]
        for row in collect_sorted_rows(
            read_lines(reader, write_files(tmp_path, {"a.csv": "\n".join(lines)}))
        )
    ] == lines


def test_corrupt_raw_files_are_reported_with_actual_sizes(reader, tmp_path):
    contents = {
        "json_docs": encode_envelope(*RECORDS)[:-1],
        "val_lists": "",
        "list_files": frame(*map(encode, RECORDS))[:-1],
    }
    report_df = check_jobs.find_corrupt_inputs(
        reader,
        **{
            name: write_files(tmp_path / name, {"x": contents[name]})
            for name in contents
        },
    )
    assert dict(collect_sorted_rows(report_df, "table_name", "n_bytes")) == {
        name: len(content) for name, content in contents.items()
    }


@pytest.mark.parametrize(
    ("job", "content"),
    [
        pytest.param(csv_jobs.csv_to_store, make_csv_content(RECORDS), id="csv"),
        pytest.param(json_jobs.read_envelopes, encode_envelope(*RECORDS), id="json"),
        pytest.param(binary_jobs.read_list, frame(*map(encode, RECORDS)), id="list"),
    ],
)
def test_source_is_parsed_once(reader, tmp_path, monkeypatch, job, content):
    original_read = RawFiles.read
    bytes_read = reader.sparkContext.accumulator(0)

    @F.udf("binary")
    def count_bytes(file_id, payload):
        bytes_read.add(len(payload) * file_id.endswith("source"))
        return payload

    def instrumented_read(*args):
        return original_read(*args).withColumn(
            "payload", count_bytes.asNondeterministic()("file_id", "payload")
        )

    monkeypatch.setattr(RawFiles, "read", instrumented_read)
    reader.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    job(
        reader, write_files(tmp_path / "in", {"source": content}), tmp_path / "out"
    ).collect()
    assert bytes_read.value == pytest.approx(len(content), rel=0.1)


def test_multipart_key_export_is_read_as_one_request(large_spark, odd_folder, tmp_path):
    exported_count = export_jobs.export_keys(
        large_spark, f"{odd_folder}/org_feed.parquet", tmp_path / "keys"
    ).count()
    counts_df = lookup_jobs.probe_keys(
        large_spark,
        tmp_path / "keys",
        f"{odd_folder}/org_store.parquet",
        tmp_path / "out",
        "store",
    )
    assert (
        len(list(get_dataset_dir(large_spark, tmp_path / "keys", "key_list").iterdir()))
        > 1
    )
    assert collect_sorted_rows(counts_df, "probes") == [(exported_count,)]


def test_read_probes_parses_keys_and_rejects_invalid_quoting(spark, tmp_path):
    source = write_files(
        tmp_path, {"one.csv": 'a,more\n\n""\n"x,""y"\r\n 007 \na', "two.csv": "a\n"}
    )
    assert collect_sorted_rows(
        read_probes(spark, source),
        F.expr(FILE_NAME_EXPR.format("request_id")),
        "probe_key",
    ) == sorted(
        [
            *(("one.csv", key) for key in ("a", "", 'x,"y', " 007 ", "a")),
            ("two.csv", "a"),
        ]
    )
    with pytest.raises(Exception, match="Broken quoting"):
        read_probes(spark, write_files(tmp_path, {"three.csv": 'a"b'})).collect()


def test_part_files_roll_over_in_name_order(large_spark, tmp_path):
    df = range_sorted(large_spark.range(500).repartition(3), "id")
    json_array_format = FileFormat(".json", b"[", b",", b"]", part_bytes=50)
    write_parts(df, F.col("id").cast("string"), f"file:{tmp_path}", json_array_format)
    files = sorted(tmp_path.iterdir())
    assert [value for file in files for value in json.loads(file.read_text())] == list(
        range(500)
    )
    assert len(files) > 30 and max(file.stat().st_size for file in files) < 60


def test_write_parts_is_idempotent_on_task_retry(large_spark, tmp_path):
    def fail_first_attempt(batches):
        for i, batch in enumerate(batches):
            if i == 5 and TaskContext.get().attemptNumber() == 0:
                raise OSError("executor lost")
            yield batch

    df = range_sorted(large_spark.range(500), "id").mapInArrow(
        fail_first_attempt, "id bigint"
    )
    write_parts(
        df, F.expr("id || ','"), f"file:{tmp_path}", FileFormat(".txt", part_bytes=50)
    )
    part_contents = [file.read_text() for file in sorted(tmp_path.glob("part-*"))]
    assert "".join(part_contents) == "".join(f"{i}," for i in range(500))


def test_all_output_formats_match_expected_bytes(large_spark, tmp_path):
    source = write_files(tmp_path / "in", {"a.csv": make_csv_content(RECORDS)})
    output = tmp_path / "out"
    csv_jobs.write_all_outputs(large_spark, source, output, 32)
    dataset_dirs = {
        name: get_dataset_dir(large_spark, output, name)
        for name in require_latest_snapshot(large_spark, output).datasets
    }

    assert read_concatenated_files(dataset_dirs["list"]) == frame(*map(encode, RECORDS))
    assert {
        shard.name: read_concatenated_files(shard)
        for shard in dataset_dirs["shards"].iterdir()
    } == {
        f"Org{shard}.pro": frame(
            *(encode(record) for record in RECORDS if fnv1a(record.org) % 32 == shard)
        )
        for shard in range(32)
    }
    assert sorted(
        codecs.decode(read_concatenated_files(dataset_dirs["map"]), "map")
    ) == sorted({r.org: r for r in RECORDS}.items())
    documents = [
        json.loads(file.read_bytes()) for file in sorted(dataset_dirs["json"].iterdir())
    ]
    elements = [element for document in documents for element in document["org"]]
    assert json.dumps({"org": elements}) == encode_envelope(*RECORDS)
    keys = csv.reader(
        io.StringIO(
            read_concatenated_files(dataset_dirs["key_list"]).decode(), newline=""
        )
    )
    assert list(keys) == [[record.org] for record in RECORDS]
    value_lists = json.loads(
        (dataset_dirs["value_lists"] / "value_lists.json").read_bytes()
    )
    countries = [record.country for record in RECORDS]
    assert list(value_lists) == ["Ctry", "Ind"]
    assert list(value_lists["Ctry"].items()) == [
        (country, countries.count(country)) for country in sorted(set(countries))
    ]


def test_exported_csv_round_trips_through_strict_loader(spark, odd_folder, tmp_path):
    store_path = f"{odd_folder}/org_store.parquet"
    records = sorted(Tables(odd_folder).store, key=lambda record: fnv1a(record.org))
    export_jobs.export_csv(spark, store_path, tmp_path / "all")
    export_jobs.export_sample(spark, store_path, tmp_path / "sample", size=10)
    assert collect_sorted_rows(
        csv_jobs.read_records(spark, tmp_path / "all", tmp_path / "refused"),
        *FIELD_NAMES,
    ) == sorted(records)
    sample_df = csv_jobs.read_records(spark, tmp_path / "sample", tmp_path / "refused")
    assert [row[2:] for row in collect_sorted_rows(sample_df)] == records[:10]
