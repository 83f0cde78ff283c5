"""Tests that large binary files are decoded in bounded memory while still being validated at the file level."""

import tracemalloc

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.accumulators import AddingAccumulatorParam

from keyloom.operators.erasure import find_items, remove_items
from keyloom.operators.faults import sound
from keyloom.operators.messages import (
    SCANNERS_BY_LAYOUT,
    salvage_files,
    scan_lists,
    scan_maps,
)
from keyloom.plans.export_jobs import export_map
from keyloom.record import FIELD_NAMES
from keyloom.sources.binary_files import read_binary_files, rewrite_files
from keyloom.sources.snapshots import publish
from keyloom.sources.whole_files import SPLIT_BYTES_SETTING
from tests.helpers import collect_sorted_rows, write_files
from tests.plain_codecs import Record, encode, entry, frame

RECORDS = [Record(i, f"key {i}", description="é" * (i % 300)) for i in range(10_000)]
MESSAGES = [encode(record) for record in RECORDS]

# Number of files and copies of RECORDS per file, about 25 MB in total.
FILE_LAYOUTS = [
    pytest.param(1, 8, id="one file"),
    pytest.param(8, 1, id="several files"),
]
MAX_WORKING_BYTES = 8 << 20
MAX_BATCH_BYTES = 3 << 20


@pytest.fixture
def working_bytes(spark, monkeypatch):
    """Return an accumulator that sums each Python task's peak memory usage, excluding its input."""
    total_peak_bytes = spark.sparkContext.accumulator(0)
    dataframe_cls = type(spark.range(0))
    original_map_in_arrow = dataframe_cls.mapInArrow

    def instrumented_map_in_arrow(df, func, schema):
        def track_peak_memory(batches):
            batches = list(batches)
            # Arrow imports pandas when it builds its first array, so trigger that before measuring.
            pa.array([0])
            baseline_bytes = peak_bytes = pa.total_allocated_bytes()
            tracemalloc.start()
            try:
                for batch in func(iter(batches)):
                    peak_bytes = max(peak_bytes, pa.total_allocated_bytes())
                    yield batch
                total_peak_bytes.add(
                    peak_bytes - baseline_bytes + tracemalloc.get_traced_memory()[1]
                )
            finally:
                tracemalloc.stop()

        return original_map_in_arrow(df, track_peak_memory, schema)

    monkeypatch.setattr(dataframe_cls, "mapInArrow", instrumented_map_in_arrow)
    return total_peak_bytes


@pytest.fixture
def batch_bytes(spark, monkeypatch):
    """Return an accumulator that collects the size of every Arrow batch Spark passes to Python tasks."""
    sizes = spark.sparkContext.accumulator((), AddingAccumulatorParam(()))
    dataframe_cls = type(spark.range(0))
    original_map_in_arrow = dataframe_cls.mapInArrow

    def record_batch_size(batch):
        sizes.add((batch.nbytes,))
        return batch

    def instrumented_map_in_arrow(df, func, schema):
        return original_map_in_arrow(
            df, lambda batches: func(map(record_batch_size, batches)), schema
        )

    monkeypatch.setattr(dataframe_cls, "mapInArrow", instrumented_map_in_arrow)
    return sizes


def make_single_partition_df(spark, payloads):
    return spark.createDataFrame(
        pa.table({"file_id": range(len(payloads)), "payload": payloads})
    ).coalesce(1)


@pytest.mark.parametrize(("n_files", "repeats"), FILE_LAYOUTS)
def test_lists_are_decoded_in_bounded_memory(spark, working_bytes, n_files, repeats):
    scanned_df = scan_lists(
        make_single_partition_df(spark, [frame(*MESSAGES) * repeats] * n_files)
    )
    assert collect_sorted_rows(scanned_df, "file_id", "pos", *FIELD_NAMES) == [
        (file_id, pos, *record)
        for file_id in range(n_files)
        for pos, record in enumerate(RECORDS * repeats, 1)
    ]
    assert 0 < working_bytes.value < MAX_WORKING_BYTES


def test_many_small_lists_are_decoded_in_bounded_memory(spark, working_bytes):
    scanned_df = scan_lists(
        make_single_partition_df(spark, [frame(*MESSAGES[:300]), b""] * 250)
    )
    assert collect_sorted_rows(scanned_df, "file_id", "pos", "idx") == [
        (n, i + 1, i) for n in range(0, 500, 2) for i in range(300)
    ]
    assert 0 < working_bytes.value < MAX_WORKING_BYTES


def test_corruption_anywhere_in_large_list_reports_offset_and_rejects_file(spark):
    message = encode(Record(description="x" * 400_000))
    framed_message = frame(message)
    # The corruption is synthetic.
    corrupt_suffixes = {
        "text is not UTF-8": frame(b"\x12\x01\xff") + framed_message * 4 + b"\0",
        "invalid tag": b"\0" + framed_message * 4,
    }
    corrupt_suffixes["a field is cut short or overlong"] = framed_message[:-1]
    cases = [
        (fault, n, n * len(framed_message), framed_message * n + suffix)
        for fault, suffix in corrupt_suffixes.items()
        for n in (0, 2, 3, 4, 6)
    ]
    files_df = make_single_partition_df(
        spark, [*(payload for *_, payload in cases), framed_message * 7]
    )
    scanned_df = scan_lists(files_df, ["pos", "byte_offset"])
    fault_rows = collect_sorted_rows(
        scanned_df.where("fault IS NOT NULL"),
        "file_id",
        "fault",
        "pos",
        "byte_offset",
        "corrupt_input",
    )
    assert fault_rows == [(file_id, *case) for file_id, case in enumerate(cases)]
    assert collect_sorted_rows(sound(scanned_df)) == [
        (len(cases), pos, pos * len(framed_message) - len(message))
        for pos in range(1, 8)
    ]


@pytest.mark.parametrize(("n_files", "repeats"), FILE_LAYOUTS)
def test_maps_are_decoded_in_bounded_memory(spark, working_bytes, n_files, repeats):
    entries = {
        record.org: entry(record.org, message)
        for record, message in zip(RECORDS, MESSAGES)
    }
    scanned_df = scan_maps(
        make_single_partition_df(spark, [frame(*entries.values()) * repeats] * n_files),
        ["map_key", "stored"],
    )
    assert collect_sorted_rows(scanned_df, "map_key", "stored") == sorted(
        [*entries.items()] * repeats * n_files
    )
    assert 0 < working_bytes.value < MAX_WORKING_BYTES


def test_invalid_key_at_end_of_large_map_rejects_file(spark):
    valid_payload = frame(
        *(entry(record.org, message) for record, message in zip(RECORDS, MESSAGES))
    )
    # The non-UTF-8 key is synthetic.
    scanned_df = scan_maps(
        make_single_partition_df(spark, [valid_payload + frame(b"\x0a\x01\xff")]),
        ["pos", "byte_offset"],
    )
    assert collect_sorted_rows(scanned_df, "fault", "pos", "byte_offset") == [
        ("text is not UTF-8", len(RECORDS), len(valid_payload))
    ]


def test_exported_map_is_passed_to_python_in_bounded_batches(
    spark, tmp_path, batch_bytes
):
    records = [
        record._replace(org=f"key {i}") for i, record in enumerate(RECORDS[:100] * 600)
    ]
    feed = [
        {"seq": seq, "sent_at": None, **record._asdict()}
        for seq, record in enumerate(records)
    ]
    pq.write_table(pa.Table.from_pylist(feed), tmp_path / "feed.parquet")
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "1")
    exported_df = export_map(session, str(tmp_path / "feed.parquet"), tmp_path / "out")
    assert collect_sorted_rows(exported_df) == sorted(
        (record.org, frame(entry(record.org, encode(record)))) for record in records
    )
    assert 0 < max(batch_bytes.value) < MAX_BATCH_BYTES


@pytest.mark.parametrize("layout", SCANNERS_BY_LAYOUT)
def test_raw_files_are_read_in_bounded_memory(
    spark, tmp_path, working_bytes, batch_bytes, layout
):
    items = (
        MESSAGES
        if layout == "list"
        else [entry(record.org, encode(record)) for record in RECORDS]
    )
    items_by_file = {
        "a +%20 [é].pro": items * 4,
        "b.pro": items[:9],
        "c.pro": items,
        "d.pro": [],
    }
    source = write_files(
        tmp_path,
        {name: frame(*file_items) for name, file_items in items_by_file.items()},
    )
    scanned_df = SCANNERS_BY_LAYOUT[layout](
        read_binary_files(spark, source, layout, with_empty=True).coalesce(1),
        ["pos", "stored"],
    )
    assert collect_sorted_rows(
        scanned_df.selectExpr("substring_index(file_id, '/', -1)", "pos", "stored")
    ) == [
        (name, pos, item)
        for name, file_items in items_by_file.items()
        for pos, item in enumerate(file_items, 1)
    ]
    assert 0 < max(batch_bytes.value) < MAX_BATCH_BYTES
    assert 0 < working_bytes.value < MAX_WORKING_BYTES


def test_raw_list_corruption_is_located_after_long_records_and_unknown_fields(
    spark, tmp_path
):
    valid_payload = frame(*MESSAGES, encode(Record(description="x" * 2_500_000)))
    unknown_field = b"\x12" + frame(b"?" * 1_500_000)[1:]
    # The corruption is synthetic.
    corrupt_suffixes = {
        "text is not UTF-8": frame(b"\x12\x01\xff") + valid_payload,
        "invalid tag": b"\0" + valid_payload,
    }
    corrupt_suffixes["a field is cut short or overlong"] = (
        b"\x0a\xff\xff\xff\x7f" + valid_payload
    )
    contents = {
        name: valid_payload + unknown_field + suffix
        for name, suffix in (
            corrupt_suffixes | {"sound": valid_payload + unknown_field}
        ).items()
    }
    files_df = read_binary_files(spark, write_files(tmp_path, contents), "list")
    scanned_df = scan_lists(files_df, ["pos", "byte_offset"])
    record_count = len(MESSAGES) + 1
    fault_rows = collect_sorted_rows(
        scanned_df.where("fault IS NOT NULL"),
        "fault",
        "pos",
        "byte_offset",
        "input_bytes",
    )
    assert fault_rows == sorted(
        (fault, record_count, len(valid_payload), len(contents[fault]))
        for fault in corrupt_suffixes
    )
    assert collect_sorted_rows(sound(scanned_df), "pos") == [
        (pos,) for pos in range(1, 2 * record_count + 1)
    ]
    salvaged_df = scan_lists(salvage_files(files_df, "list").files, [])
    assert collect_sorted_rows(
        salvaged_df.groupBy("file_id", "fault").count(), "fault", "count"
    ) == [(None, record_count)] * len(corrupt_suffixes)


def test_scans_exclude_erased_records_from_raw_files_of_any_size(spark, tmp_path):
    session = spark.newSession()
    session.conf.set(SPLIT_BYTES_SETTING, str(2 << 20))
    records_by_file = {
        "cut.pro": RECORDS * 2,
        "small.pro": RECORDS[:9],
        "whole.pro": RECORDS,
    }
    source = f"file:{write_files(tmp_path / 'in', {name: frame(*map(encode, records)) for name, records in records_by_file.items()})}"
    files_df = read_binary_files(session, source, "list")
    keys_df = session.sql("SELECT 'key 7' AS probe_key")
    remaining_df = remove_items(files_df, "list", find_items(files_df, "list", keys_df))
    with publish(session, tmp_path / "out") as draft:
        rewritten_df = rewrite_files(draft, "list", remaining_df, source)
    expected_rows = sorted(
        (name, record.idx)
        for name, records in records_by_file.items()
        for record in records
        if record.org != "key 7"
    )
    for result_df in (remaining_df, rewritten_df):
        assert (
            collect_sorted_rows(
                scan_lists(result_df).selectExpr(
                    "substring_index(file_id, '/', -1)", "idx"
                )
            )
            == expected_rows
        )
