"""Convert typed records to and from binary messages, lists and maps."""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from keyloom.functions import wire_encoding as wire
from keyloom.functions.buffers import get_bytes_and_offsets, gather_spans
from keyloom.functions.wire_decoding import (
    FAULTS,
    SOUND,
    BatchDecoder,
    Run,
    Spans,
    frame_runs,
    framed_contents,
)
from keyloom.operators.faults import PersistFn, finalize_scan, has_split_files
from keyloom.operators.skew import lookup_join
from keyloom.record import FIELDS, FIELD_NAMES, record_schema
from keyloom.sources.filesystem import open_file
from keyloom.workspace import write_aside

# Metadata columns that a scan can return for a record: its 1-based position, the byte offset and length of its
# message or map entry, the entry's key, and the raw stored bytes. For a corrupt file, the first two hold the
# number of valid records before the corruption and the end offset of the last one.
_POSITION_SCHEMA = (
    "pos bigint, byte_offset bigint, n_bytes bigint, map_key string, stored binary"
)

_TAGS = {field.name: wire.field_tag(field) for field in FIELDS}
_TEXT_TAGS = [wire.field_tag(field) for field in FIELDS if field.is_text]

# Decoding needs several times the input size in memory, so it runs in chunks of about this size.
DECODE_CHUNK_BYTES = 1 << 20

# If a row has a ``payload_uri``, that file contains exactly its ``payload``, and scans read from the file instead.
_PAYLOAD_COLUMNS = ("payload", "payload_uri")

# Scan output: the source payload index of each row, and the row values by column.
_DecodedRows = tuple[np.ndarray, dict[str, pa.Array]]


def with_message(records: DataFrame) -> DataFrame:
    """Add a ``payload`` column with each record's encoded message."""
    return records.withColumn("payload", wire.message())


def decode_messages(
    entries: DataFrame,
    passthrough: Sequence[str],
    columns: Sequence[str] = FIELD_NAMES,
    keep: PersistFn | None = None,
) -> DataFrame:
    """Decode a ``payload`` column of single messages, returning exactly one row per input row."""
    return finalize_scan(_scan_payloads(entries, "message", passthrough, columns), keep)


def scan_lists(
    files: DataFrame,
    columns: Sequence[str] = ("pos", *FIELD_NAMES),
    keep: PersistFn | None = None,
) -> DataFrame:
    """Decode binary lists, one per ``payload``, into one row per record. A corrupt file yields no records."""
    return finalize_scan(_scan_files(files, "list", columns), keep)


def scan_maps(
    files: DataFrame,
    columns: Sequence[str] = ("pos", "map_key", *FIELD_NAMES),
    keep: PersistFn | None = None,
) -> DataFrame:
    """Decode binary maps, one per ``payload``, into one row per entry. A corrupt file yields no entries."""
    return finalize_scan(_scan_files(files, "map", columns), keep)


SCANNERS_BY_LAYOUT = {"list": scan_lists, "map": scan_maps}


class SalvageResult(NamedTuple):
    """The valid prefixes of corrupt ``files``, and a ``report`` with ``recovered`` and ``lost_bytes`` per file."""

    files: DataFrame
    report: DataFrame


def salvage_files(files: DataFrame, layout: str) -> SalvageResult:
    """Repair each corrupt ``list`` or ``map`` file by truncating it after the last record before the corruption."""
    corrupt_files = SCANNERS_BY_LAYOUT[layout](files, ["pos", "byte_offset"]).where(
        "fault IS NOT NULL"
    )
    metrics = [
        "pos AS recovered",
        "byte_offset AS intact_bytes",
        "input_bytes - byte_offset AS lost_bytes",
    ]
    report = write_aside(corrupt_files.selectExpr("file_id", "fault", *metrics))
    split_offset = "bytes_before" if has_split_files(files) else "0"
    recoverable = lookup_join(files, report, ["file_id"], "inner").where(
        f"{split_offset} < greatest(intact_bytes, 1)"
    )
    truncated_payload = F.expr(
        f"left(payload, int(least(intact_bytes - {split_offset}, length(payload))))"
    )
    return SalvageResult(
        replace_payload(recoverable, truncated_payload, files.columns), report
    )


def replace_payload(
    files: DataFrame, payload: Column, columns: Sequence[str]
) -> DataFrame:
    """Replace ``payload``, select ``columns`` and drop the now stale ``payload_uri``."""
    return files.withColumn("payload", payload).select(*columns).drop("payload_uri")


def _scan_files(files: DataFrame, layout: str, columns: Sequence[str]) -> DataFrame:
    """Scan files, keeping positions and offsets relative to the start of the file when a row holds only a split."""
    scanned = _scan_payloads(
        files,
        layout,
        [name for name in files.columns if name not in _PAYLOAD_COLUMNS],
        columns,
    )
    for column, offset_column in (
        ("pos", "records_before"),
        ("byte_offset", "bytes_before"),
    ):
        if column in columns and has_split_files(files):
            scanned = scanned.withColumn(column, F.expr(f"{column} + {offset_column}"))
    return scanned


def _scan_payloads(
    df: DataFrame, layout: str, passthrough: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Validate every payload in full but build only ``columns``, since Spark cannot prune columns inside Python."""
    full_schema = StructType.fromDDL(
        f"fault string, corrupt_input binary, {_POSITION_SCHEMA}, {record_schema()}"
    )
    schema = StructType(
        [df.schema[name] for name in passthrough]
        + [full_schema[name] for name in ("fault", "corrupt_input", *columns)]
    )
    arrow_schema, passthrough, columns = (
        to_arrow_schema(schema),
        list(passthrough),
        list(columns),
    )

    def build_batch(
        batch: pa.RecordBatch, payload_indices: np.ndarray, values: dict[str, pa.Array]
    ) -> pa.RecordBatch:
        values = values | {
            name: batch[name].take(payload_indices) for name in passthrough
        }
        arrays = [
            values.get(field.name, pa.nulls(len(payload_indices))).cast(field.type)
            for field in arrow_schema
        ]
        return pa.record_batch(arrays, schema=arrow_schema)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in (chunk for batch in batches for chunk in _split_batch(batch)):
            for payload_indices, values in _decode_chunk(chunk, layout, columns):
                yield build_batch(chunk, payload_indices, values)

    uri = (
        F.col("payload_uri")
        if "payload_uri" in df.columns
        else F.lit(None).cast("string")
    )
    decoder_input = df.withColumns(
        {"payload": F.when(uri.isNull(), F.col("payload")), "payload_uri": uri}
    )
    return decoder_input.select(
        *dict.fromkeys([*passthrough, *_PAYLOAD_COLUMNS])
    ).mapInArrow(decode, schema)


def _split_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Split ``batch`` into chunks of up to ``DECODE_CHUNK_BYTES``. A larger or file-backed payload gets its own."""
    (_, offsets), start = get_bytes_and_offsets(batch["payload"]), 0
    is_file_backed = batch["payload_uri"].is_valid().to_numpy(zero_copy_only=False)
    offsets = offsets + np.append(0, is_file_backed.cumsum()) * (DECODE_CHUNK_BYTES + 1)
    while start < len(batch):
        end = max(
            int(np.searchsorted(offsets, offsets[start] + DECODE_CHUNK_BYTES, "right"))
            - 1,
            start + 1,
        )
        yield batch.slice(start, end - start)
        start = end


def _decode_chunk(
    chunk: pa.RecordBatch, layout: str, columns: Sequence[str]
) -> Iterator[_DecodedRows]:
    """Yield records for valid payloads and fault rows for corrupt ones. Large files are read one run at a time."""
    payloads = chunk["payload"]
    uri = chunk["payload_uri"][0].as_py()
    _, offsets = get_bytes_and_offsets(payloads)
    if not uri and (
        layout == "message" or offsets[-1] - offsets[0] <= DECODE_CHUNK_BYTES
    ):
        decoded = _DecodedBatch(payloads, layout)
        yield decoded.records(columns)
        yield decoded.damage(payloads)
        return

    def decode_run(run: Run) -> _DecodedBatch:
        content = pa.array(
            [stream.read_at(run.end - run.start, run.start)], pa.large_binary()
        )
        return _DecodedBatch(content, layout, run.start, run.frames_before)

    with open_file(uri) if uri else pa.BufferReader(payloads[0].as_buffer()) as stream:
        runs = list(frame_runs(stream, DECODE_CHUNK_BYTES))
        # A corrupt file must yield no records. Validating all runs first avoids buffering the whole file's records.
        for run in runs:
            corrupt_indices, fault_details = decode_run(run).damage(payloads)
            if len(corrupt_indices):
                yield corrupt_indices, fault_details
                return
        for run in runs:
            yield decode_run(run).records(columns)


class _DecodedBatch:
    """Decoded items from a batch of payloads, or from one run of a file at offset ``bytes_before``/``items_before``.

    A payload reports the fault of its first invalid item, falling back to its framing fault.
    """

    def __init__(
        self,
        payloads: pa.Array,
        layout: str,
        bytes_before: int = 0,
        items_before: int = 0,
    ):
        self._data, offsets = get_bytes_and_offsets(payloads)
        self._bytes_before = bytes_before
        self._items_before = items_before
        spans = Spans(np.arange(len(payloads)), offsets[:-1], offsets[1:])
        self._faults = np.full(len(payloads), SOUND)
        if layout != "message":
            spans, self._faults = framed_contents(self._data, spans)
        self._owners = spans.owners
        self._firsts = np.searchsorted(spans.owners, np.arange(len(payloads) + 1))
        self._values = {
            "pos": np.arange(1, len(spans.owners) + 1)
            - self._firsts[spans.owners]
            + self._items_before,
            "byte_offset": spans.starts - offsets[spans.owners] + self._bytes_before,
            "n_bytes": spans.ends - spans.starts,
            "stored": spans,
        }
        item_faults = self._decode(
            spans._replace(owners=np.arange(len(spans.owners))), layout
        )
        bad_items = np.flatnonzero(item_faults != SOUND)
        corrupt, first = np.unique(spans.owners[bad_items], return_index=True)
        self._intact = np.diff(self._firsts)
        self._faults[corrupt], self._intact[corrupt] = (
            item_faults[bad_items[first]],
            bad_items[first] - self._firsts[corrupt],
        )

    def _decode(self, items: Spans, layout: str) -> np.ndarray:
        decoder = BatchDecoder(self._data, len(items.owners))

        def decode_fields(messages: Spans) -> dict[int, np.ndarray | Spans]:
            return decoder.fields(messages, list(_TAGS.values()), _TEXT_TAGS)

        if layout == "map":
            entries = decoder.fields(
                items,
                [wire.ENTRY_KEY_TAG, wire.ENTRY_MESSAGE_TAG],
                [wire.ENTRY_KEY_TAG],
                decode_fields,
            )
            self._values["map_key"], items = (
                entries[wire.ENTRY_KEY_TAG],
                entries[wire.ENTRY_MESSAGE_TAG],
            )
        fields = decode_fields(items)
        self._values |= {name: fields[tag] for name, tag in _TAGS.items()}
        return decoder.faults

    def records(self, columns: Sequence[str]) -> _DecodedRows:
        """Return the payload index and the values of ``columns`` for each record in the valid payloads."""
        valid_indices = np.flatnonzero(self._faults[self._owners] == SOUND)

        def to_arrow(values: np.ndarray | Spans) -> pa.Array:
            if isinstance(values, Spans):
                return gather_spans(
                    self._data, values.starts[valid_indices], values.ends[valid_indices]
                )
            return pa.array(values[valid_indices])

        return self._owners[valid_indices], {
            name: to_arrow(self._values[name]) for name in columns
        }

    def damage(self, payloads: pa.Array) -> _DecodedRows:
        """Return each corrupt payload with its fault and valid prefix size. Takes full ``payloads``, not a run."""
        corrupt = np.flatnonzero(self._faults != SOUND)
        ends = np.append(0, self._values["byte_offset"] + self._values["n_bytes"])
        n_valid = self._intact[corrupt]
        return corrupt, {
            "fault": pa.array(FAULTS).take(self._faults[corrupt]),
            "corrupt_input": payloads.take(corrupt),
            "pos": pa.array(n_valid + self._items_before),
            "byte_offset": pa.array(
                np.where(
                    n_valid, ends[self._firsts[corrupt] + n_valid], self._bytes_before
                )
            ),
        }
