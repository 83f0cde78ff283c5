"""Tests for reading WARC files and resolving revisit records. All captures, including corrupt ones, are synthetic."""

import gzip
import random
from collections import Counter
from datetime import UTC, datetime

from pyspark.sql import functions as F

from keyloom.llm.revisits import canonicalize_url, resolve_revisits
from keyloom.llm.warc import parse_archives, read_warc
from tests.helpers import collect_sorted_rows, write_files
from tests.llm.made_up import table

NOT_MODIFIED = "http://netpreserve.org/warc/1.1/revisit/server-not-modified"


def record(
    record_id, url, timestamp, status=200, headers=(), payload=b"", **extra_fields
):
    block = (
        "\r\n".join([f"HTTP/1.1 {status} Reason", *headers, "", ""]).encode() + payload
    )
    fields = {
        "Type": "revisit" if status == 304 else "response",
        "Record-ID": record_id,
        "Target-URI": url,
        "Date": timestamp is not None
        and datetime.fromtimestamp(timestamp, UTC).strftime("%Y-%m-%dT%H:%M:%SZ"),
        "Profile": status == 304 and NOT_MODIFIED,
    }
    lines = [
        f"WARC-{field.replace('_', '-')}: {value}"
        for field, value in (fields | extra_fields).items()
        if value
    ]
    return (
        "\r\n".join(
            ["WARC/1.1", *lines, f"Content-Length: {len(block)}", "", ""]
        ).encode()
        + block
        + b"\r\n\r\n"
    )


def resolved(spark, records):
    parsed_df = parse_archives(
        table(spark, [(content,) for content in records], "content binary")
    )
    return resolve_revisits(
        parsed_df.selectExpr("*", "1 AS page", "2 AS version", "3 AS outcome")
    )


def test_uncompressed_and_gzipped_files_round_trip(spark, tmp_path):
    payloads = {"a": b"\xff\x00\r\n\r\nWARC/1.1\r\n", "b": b"", "c": b"x" * 5_000_000}
    records = [
        record(record_id, "<http://a/é>", 60, headers=["X: one", "\ttwo"], payload=body)
        for record_id, body in payloads.items()
    ]
    files = {
        "plain.warc": b"".join(records),
        "day/packed.warc.gz": b"".join(map(gzip.compress, records)),
    }
    records_df = read_warc(spark, write_files(tmp_path, files))
    assert collect_sorted_rows(records_df, "record_id", "payload") == sorted(
        [*payloads.items()] * 2
    )
    metadata_df = records_df.select(
        "url", F.unix_seconds("captured_at"), "status", "headers", "truncated"
    ).distinct()
    assert collect_sorted_rows(metadata_df) == [
        ("http://a/é", 60, 200, [("X", "one two")], False)
    ]


def test_flags_corrupt_records_and_parses_valid_ones(spark):
    valid_record = record("sound", "http://a/", 1)
    archives = [
        None,
        b"",
        b"junk\nWARC/1.0\nWARC-Record-ID: lengthless\n\n" + valid_record,
        record("cut", "http://a/", 1)[:-9],
    ]
    archives.append(gzip.compress(valid_record) + gzip.compress(valid_record)[:12])
    parsed_df = parse_archives(
        table(spark, [(content,) for content in archives], "content binary")
    )
    assert collect_sorted_rows(
        parsed_df, F.coalesce("record_id", "record_type"), "truncated"
    ) == [
        ("cut", True),
        ("damaged", True),
        ("lengthless", True),
        ("sound", False),
        ("sound", False),
    ]


def test_canonicalizes_urls(spark):
    canonical_urls = {
        " HTTP://user@Example.COM:80?b=2&utm_source=x&a=%c3%a9#top": "http://example.com/?a=%C3%A9&b=2",
        "https://example.com:443/a/./b/../C//d/..?": "https://example.com/a/C//",
        "https://example.com:80/../a/": "https://example.com:80/a/",
        "not a url": None,
        None: None,
    }
    urls_df = spark.createDataFrame([(url,) for url in canonical_urls], "url string")
    assert (
        dict(urls_df.select("url", canonicalize_url(F.col("url"))).collect())
        == canonical_urls
    )


def test_cache_validators_determine_outcome(spark):
    monday = "Last-Modified: Monday"
    friday = "last-modified: Friday"
    cases = [
        (['ETag: "1"', monday], ['etag: "1"', friday], "resolved"),
        (['ETag: "1"'], ['ETag: W/"1"'], "resolved"),
        (['ETag: W/"1"'], ['ETag: "1"'], "mismatch"),
        (['ETag: "1"', monday], ['ETag: "2"', monday], "mismatch"),
        (['ETag: "1"', monday], [monday], "resolved"),
        ([monday], [friday], "mismatch"),
        ([monday], ['ETag: "1"'], "unverified"),
        ([monday], [], "resolved"),
    ]
    records = [
        record("full", f"http://a/{n}", 1, 200, headers, b"body")
        for n, (headers, _, _) in enumerate(cases)
    ]
    records += [
        record(str(n), f"http://A/{n}#x", 2, 304, headers)
        for n, (_, headers, _) in enumerate(cases)
    ]
    records += [
        record("x", "http://b/", timestamp, status, Payload_Digest=f"sha1:{status}")
        for timestamp, status in ((1, 200), (2, 304))
    ]
    outcomes = [*(outcome for *_, outcome in cases), "mismatch"]
    assert [
        row[1:]
        for row in collect_sorted_rows(
            resolved(spark, records), "record_id", "outcome", "payload"
        )
    ] == [(outcome, b"body" if outcome == "resolved" else None) for outcome in outcomes]


def test_only_permitted_headers_are_updated(spark):
    stored_headers = [
        "Content-Length: 4",
        "Vary: a",
        "Vary: b",
        "Server: old",
        "X-Hop: old",
    ]
    revisit_headers = [
        "Content-Length: 0",
        "VARY: c",
        "Expires: soon",
        "Connection: close, X-Hop",
        "X-Hop: new",
    ]
    row = resolved(
        spark,
        [
            record("r", "http://a/", 1, 200, stored_headers, b"body"),
            record("v", "http://a/", 2, 304, revisit_headers),
        ],
    ).first()
    assert [": ".join(header) for header in row.headers] == [
        "Content-Length: 4",
        "Server: old",
        "X-Hop: old",
        "VARY: c",
        "Expires: soon",
    ]


def test_as_of_join_matches_brute_force_with_skewed_urls(large_spark):
    rng = random.Random(14)
    urls = ["http://hot/"] * 6 + ["http://a/", "http://z/", None]
    statuses = [304] * 30 + [200, 404]
    captures = [
        (
            f"id{n}",
            rng.choice(urls),
            rng.choice([*range(99), None]),
            rng.choice(statuses),
        )
        for n in range(900)
    ]
    captures += [
        *captures[:200],
        ("tie1", "http://hot/", 50, 200),
        ("tie2", "http://hot/", 50, 200),
    ]
    records = [
        record(*capture, payload=capture[0].encode() * (capture[3] == 200))
        for capture in captures
    ]
    records.append(record("partial", "http://hot/", 70, Truncated="length"))
    full_responses = [
        (url, timestamp, record_id)
        for record_id, url, timestamp, status in captures
        if status == 200 and url and timestamp is not None
    ]
    expected = Counter()
    for record_id, url, timestamp, status in captures:
        latest = max(
            (
                response
                for response in full_responses
                if response[0] == url and response[1] < (timestamp or 0)
            ),
            default=None,
        )
        expected[record_id, latest and latest[2], latest and latest[2].encode()] += (
            status == 304
        )
    assert (
        Counter(
            resolved(large_spark, records)
            .select("record_id", "refers_to", "payload")
            .collect()
        )
        == +expected
    )


def test_empty_input_returns_no_rows(spark):
    assert resolved(spark, []).isEmpty()
