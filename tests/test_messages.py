"""Tests for the binary encoding, checked against known bytes and the ``protobuf`` package."""

import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from keyloom.functions import wire_encoding as wire
from keyloom.operators.faults import corrupt, sound, valid_records_or_fail
from keyloom.operators.messages import (
    decode_messages,
    scan_lists,
    scan_maps,
    with_message,
)
from keyloom.record import FIELD_NAMES, record_schema
from tests.helpers import get_executed_plan, collect_sorted_rows
from tests.odd_tables import random_record
from tests.plain_codecs import DEFAULT_RECORD, Record, decode, encode, entry, frame

RECORDS = st.builds(
    Record,
    *(
        st.text() if default == "" else st.integers(-(2**31), 2**31 - 1)
        for default in DEFAULT_RECORD
    ),
)


def test_encoding_matches_known_bytes(spark):
    records_df = spark.createDataFrame(
        [Record(1, "a"), Record(300, "b"), Record(-1), Record()], record_schema()
    )
    encoded_df = with_message(records_df).withColumn(
        "entry", wire.encode_map_entry("org", "payload")
    )
    actual = [
        [value.hex() for value in row]
        for row in encoded_df.select("payload", wire.encode_frame("entry")).collect()
    ]
    assert [message for message, _ in actual] == [
        "0801120161",
        "08ac02120162",
        "08ffffffffffffffffff01",
        "",
    ]
    assert (actual[0][1], actual[3][1]) == ("0a0a0a016112050801120161", "0a040a001200")


def test_encodes_lengths_at_varint_boundaries(spark):
    records = [
        Record(description="x" * (2**bits + offset))
        for bits in (7, 14, 21)
        for offset in (-4, -1, 0)
    ]
    encoded_df = with_message(spark.createDataFrame(records, record_schema()))
    expected = [(frame(encode(record)), len(encode(record))) for record in records]
    assert collect_sorted_rows(
        encoded_df, wire.encode_frame("payload"), wire.message_size()
    ) == sorted(expected)


@settings(max_examples=5, deadline=None, database=None)
@given(st.lists(RECORDS, min_size=10, max_size=30))
def test_encode_decode_round_trip(spark, records):
    decoded_df = decode_messages(
        with_message(spark.createDataFrame(records, record_schema())), ["payload"]
    )
    assert collect_sorted_rows(decoded_df, "payload", *FIELD_NAMES) == sorted(
        (encode(record), *record) for record in records
    )


def damaged(rng, payload):
    """Simulate corruption by replacing, deleting or inserting a random byte, or truncating the payload."""
    offset = rng.randrange(len(payload))
    random_byte = bytes([rng.randrange(256)])
    return payload[:offset] + rng.choice(
        [
            random_byte + payload[offset + 1 :],
            payload[offset + 1 :],
            random_byte + payload[offset:],
            b"",
        ]
    )


@pytest.mark.parametrize("layout", ["list", "map"])
def test_corrupt_file_handling_matches_protobuf(spark, layout):
    rng, files = random.Random(5), []
    for _ in range(3000):
        records = [
            random_record(rng)._replace(description="", website="") for _ in range(2)
        ]
        messages = [
            entry(record.org, encode(record)) if layout == "map" else encode(record)
            for record in records
        ]
        files.append(damaged(rng, frame(*messages)))
    files_df = spark.createDataFrame(
        list(enumerate(files)), "file_id bigint, payload binary"
    )
    scanned_df = scan_maps(files_df) if layout == "map" else scan_lists(files_df)
    decoded = [decode(file, layout) for file in files]
    assert collect_sorted_rows(corrupt(scanned_df, "file_id"), "file_id") == [
        (file_id,) for file_id, items in enumerate(decoded) if items is None
    ]
    assert collect_sorted_rows(sound(scanned_df), "file_id", "pos", *FIELD_NAMES) == [
        (file_id, pos, *(item[1] if layout == "map" else item))
        for file_id, items in enumerate(decoded)
        for pos, item in enumerate(items or [], 1)
    ]


def test_map_scan_validates_all_messages_in_entry_and_keeps_last(spark):
    payloads = map(
        bytes.fromhex, ["0a0c0a016112031201ff12020801", "0a0c0a0161120312016212020801"]
    )
    scanned_df = scan_maps(
        spark.createDataFrame(
            list(enumerate(payloads)), "file_id bigint, payload binary"
        )
    )
    assert collect_sorted_rows(corrupt(scanned_df, "file_id"), "file_id", "fault") == [
        (0, "text is not UTF-8")
    ]
    assert collect_sorted_rows(sound(scanned_df), "file_id", "idx", "org") == [
        (1, 1, "")
    ]


def test_strict_scan_error_identifies_corrupt_file(spark):
    files_df = spark.createDataFrame(
        [(7, b"\x0a\x05")], "file_id bigint, payload binary"
    )
    with pytest.raises(Exception, match="Corrupt input 7"):
        valid_records_or_fail(scan_lists(files_df)).count()


def test_encoding_uses_no_python_udf_or_shuffle(spark, sample_folder):
    plan = get_executed_plan(
        with_message(spark.read.parquet(f"{sample_folder}/org_store.parquet"))
    )
    assert "Python" not in plan and "Exchange" not in plan
