"""Read plain or gzipped WARC files (ISO 28500) into one row per record."""

import gzip
import io
import zlib
from collections.abc import Iterable, Iterator
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from keyloom.operators.skew import shuffle_width
from keyloom.sources.filesystem import open_file, qualify_uri
from keyloom.sources.whole_files import RawFiles

_RECORD_SCHEMA = pa.schema(
    {
        "record_id": pa.string(),
        "record_type": pa.string(),
        "url": pa.string(),
        "captured_at": pa.string(),
        "profile": pa.string(),
        "payload_digest": pa.string(),
        "truncated": pa.bool_(),
        "status": pa.int32(),
        "headers": pa.list_(pa.struct({"name": pa.string(), "value": pa.string()})),
        "payload": pa.binary(),
    }
)
_GZIP_MAGIC = b"\x1f\x8b"
_BATCH_BYTES = 4 << 20
_BUFFER_BYTES = 64 << 10


def read_warc(spark: SparkSession, location: str) -> DataFrame:
    """Read the records of all files at or under ``location``, in the same format as :func:`parse_archives`.

    Files are distributed across tasks and streamed, so there is no limit on file size.
    """

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for uri in (uri for batch in batches for uri in batch["file_id"].to_pylist()):
            with open_file(uri) as file:
                yield from _to_record_batches(_iter_records(file))

    files = RawFiles(spark, [qualify_uri(spark, location)]).sizes()
    return _parse_capture_timestamp(
        files.repartition(shuffle_width(files)).mapInArrow(
            parse, from_arrow_schema(_RECORD_SCHEMA)
        )
    )


def parse_archives(archives: DataFrame) -> DataFrame:
    """Parse the binary ``content`` column of ``archives`` into one row per record.

    The columns are ``record_id``, ``record_type``, ``url``, ``captured_at``, ``profile``, ``payload_digest`` and
    ``truncated``; ``status`` and ``headers`` (``name``, ``value``) for blocks that contain an HTTP response; and
    the raw ``payload``. Missing or malformed fields are null. A record that is incomplete or has no length is
    flagged as ``truncated``, and parsing resumes at the next record. If decompression fails, a single row of type
    ``damaged`` represents the rest of the archive. Null and empty archives produce no rows.
    """

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        contents = (content.as_py() for batch in batches for content in batch.column(0))
        return _to_record_batches(
            record
            for content in contents
            if content
            for record in _iter_records(io.BytesIO(content))
        )

    return _parse_capture_timestamp(
        archives.select(F.col("content").cast("binary")).mapInArrow(
            parse, from_arrow_schema(_RECORD_SCHEMA)
        )
    )


def _parse_capture_timestamp(records: DataFrame) -> DataFrame:
    return records.withColumn("captured_at", F.try_to_timestamp("captured_at"))


def _to_record_batches(records: Iterable[dict]) -> Iterator[pa.RecordBatch]:
    rows, size = [], 0
    for record in records:
        rows.append(record)
        size += len(record.get("payload", b"")) + 1024
        if size > _BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)
            rows, size = [], 0
    yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)


def _iter_records(archive: BinaryIO) -> Iterator[dict]:
    buffered = io.BufferedReader(archive, _BUFFER_BYTES)
    stream = (
        gzip.open(buffered) if buffered.peek().startswith(_GZIP_MAGIC) else buffered
    )
    try:
        for line in stream:
            if line.startswith(b"WARC/"):
                yield _parse_record(stream)
    except (EOFError, gzip.BadGzipFile, zlib.error):
        yield {"record_type": "damaged", "truncated": True}


def _parse_record(stream: BinaryIO) -> dict:
    fields = {name.lower(): value for name, value in _fields(stream)}
    raw_length = fields.get("content-length", "")
    length = (
        int(raw_length)
        if raw_length.isascii() and raw_length.isdigit() and len(raw_length) < 19
        else None
    )
    block = _read_bytes(stream, length or 0)
    record = {
        "record_id": fields.get("warc-record-id"),
        "record_type": fields.get("warc-type", "").lower() or None,
        "url": fields.get("warc-target-uri", "").strip("<>") or None,
        "captured_at": fields.get("warc-date"),
        "profile": fields.get("warc-profile"),
        "payload_digest": fields.get("warc-payload-digest"),
        "truncated": "warc-truncated" in fields or len(block) != length,
        "payload": block,
    }
    if record["record_type"] in ("response", "revisit") and block.startswith(b"HTTP/"):
        message = io.BytesIO(block)
        code = b"".join(message.readline().split()[1:2])
        status = int(code) if code.isdigit() and len(code) == 3 else None
        record |= {
            "status": status,
            "headers": _fields(message),
            "payload": message.read(),
        }
    return record


def _read_bytes(stream: BinaryIO, length: int) -> bytes:
    """Read up to ``length`` bytes in chunks, so that an incorrect length cannot cause a huge allocation."""
    chunks = []
    while length and (chunk := stream.read(min(length, _BATCH_BYTES))):
        chunks.append(chunk)
        length -= len(chunk)
    return b"".join(chunks)


def _fields(stream: BinaryIO) -> list[tuple[str, str]]:
    """Parse header names and values up to the next empty line, joining continuation lines."""
    fields = []
    while line := stream.readline().rstrip(b"\r\n"):
        try:
            text = line.decode()
        except UnicodeDecodeError:
            text = line.decode("latin-1")
        if text[0] in " \t" and fields:
            fields[-1] = (fields[-1][0], f"{fields[-1][1]} {text.strip()}")
        else:
            name, _, value = text.partition(":")
            fields.append((name.strip(), value.strip()))
    return fields
