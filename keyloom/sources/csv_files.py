"""Read and write CSV record files and headerless CSV key lists."""

import re

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyloom.functions import csv_text
from keyloom.operators.csv_lines import parse_typed_records
from keyloom.operators.faults import records_before
from keyloom.record import FIELD_NAMES
from keyloom.sources.filesystem import open_file
from keyloom.sources.part_files import (
    PART_NAME_PATTERN,
    FileFormat,
    OutputSpec,
    write_outputs,
)
from keyloom.sources.snapshots import resolve_location
from keyloom.sources.tables import is_table, read_landing_table
from keyloom.sources.whole_files import (
    SPLIT_SCHEMA,
    FileSplit,
    RawFiles,
    get_split_bytes,
)

RECORDS_FORMAT = FileFormat(
    ".csv", head=f"{','.join(csv_text.STANDARD_HEADER)}\n".encode()
)
KEY_LIST_FORMAT = FileFormat(".csv")

_TERMINATED_LINE = re.compile(f"{csv_text.LINE_PATTERN}\n".encode())
_CLOSING_QUOTE_PATTERN = re.compile(f'{csv_text.QUOTED_TEXT}"'.encode())

_BLOCK_SUMMARY_SCHEMA = (
    "closes boolean, outcomes array<struct<lines: bigint, end: bigint, open: boolean>>"
)


def read_lines(spark: SparkSession, location: str) -> DataFrame:
    """Read CSV lines (``line_id``, ``file_id``, ``raw_line``) from a landing table, folder or published output."""
    if is_table(location):
        return read_landing_table(spark, location, "line_id", "file_id", "raw_line")
    return load_lines(RawFiles(spark, [resolve_location(spark, location, "csv")]))


def load_lines(files: RawFiles) -> DataFrame:
    """Load lines from raw files. ``file_id`` is the file URI, and ``line_id`` is the URI plus the line number."""
    return _numbered_lines(files).select("line_id", "file_id", "raw_line")


def _numbered_lines(files: RawFiles) -> DataFrame:
    """Split files into numbered lines. Invalid UTF-8 is split as Latin-1 so the regex does not replace its bytes."""
    splits_df = files.read(_split_at_line_boundaries).withColumn(
        "is_utf8", F.expr("is_valid_utf8(string(payload))")
    )
    lines = csv_text.split_lines(
        "if(is_utf8, string(payload), decode(payload, 'ISO-8859-1'))"
    )
    line_expr = "if(is_utf8, binary(line), encode(line, 'ISO-8859-1'))"
    return (
        splits_df.select("*", F.posexplode(lines).alias("place", "line"))
        .selectExpr(
            "file_id",
            f"{records_before(splits_df)} + place + 1 AS pos",
            f"{line_expr} AS line",
        )
        .selectExpr(
            "concat(file_id, ' ', lpad(string(pos), 13, '0')) AS line_id",
            "file_id",
            "pos",
            "string(if(endswith(line, X'0D'), left(line, length(line) - 1), line)) AS raw_line",
        )
    )


def _split_at_line_boundaries(files: DataFrame) -> DataFrame:
    """Split large files at line boundaries by scanning blocks in parallel, allowing for newlines in quoted fields.

    A block alone does not show whether it starts inside quotes or whether an open quote is closed later, so it is
    scanned for each case. A sequential pass over the small block summaries then determines which case applies.
    """
    block_size = get_split_bytes(files.sparkSession)
    blocks = files.selectExpr(
        "*", f"explode(sequence(0L, size - 1, {block_size})) AS start"
    )
    summarize_udf = F.udf(
        lambda uri, start: _summarize_block(uri, start, block_size),
        _BLOCK_SUMMARY_SCHEMA,
    )
    summaries_df = blocks.repartition(blocks.count()).withColumn(
        "skimmed", summarize_udf("file_id", "start")
    )
    return summaries_df.groupBy("file_id").applyInArrow(_resolve_splits, SPLIT_SCHEMA)


def _summarize_block(
    uri: str, start: int, block_size: int
) -> tuple[bool, list[tuple[int, int, bool]]]:
    """Return whether the block would close a quote, and its (line count, last line end, quote still open) outcomes.

    There are four outcomes: starting outside or inside quotes, each with and without a later closing quote.
    """
    with open_file(uri) as stream:
        start, end = (
            _next_line_start(stream, offset) for offset in (start, start + block_size)
        )
        block = stream.read_at(end - start, start)
    outcomes = []
    for prefix in (b"", b'"'):
        pos = line_count = 0
        for text in (b"".join([prefix, block, b'"']), prefix + block):
            while line_match := _TERMINATED_LINE.match(text, pos):
                pos, line_count = line_match.end(), line_count + 1
            outcomes.append(
                (line_count, start + pos - len(prefix), pos < len(prefix) + len(block))
            )
    return bool(_CLOSING_QUOTE_PATTERN.match(block)), outcomes


def _next_line_start(stream: pa.NativeFile, offset: int) -> int:
    """Return the first position at or after ``offset`` that starts the file, follows a newline or is at EOF."""
    while 0 < offset < stream.size():
        buffer = stream.read_at(1 << 16, offset - 1)
        if b"\n" in buffer:
            return offset + buffer.index(b"\n")
        offset += len(buffer)
    return min(offset, stream.size())


def _resolve_splits(blocks: pa.Table) -> pa.Table:
    splits = []
    start = 0
    lines_before = 0
    in_quotes = False
    uri = blocks["file_id"][0].as_py()
    size = blocks["size"][0].as_py()
    summaries = blocks.sort_by("start")["skimmed"].to_pylist()
    last_closing_index = max(
        (index for index, summary in enumerate(summaries) if summary["closes"]),
        default=0,
    )
    for index, summary in enumerate(summaries):
        outcome = summary["outcomes"][2 * in_quotes + (index >= last_closing_index)]
        if outcome["lines"]:
            splits.append(FileSplit(uri, start, outcome["end"], lines_before))
            start = outcome["end"]
            lines_before = lines_before + outcome["lines"]
        in_quotes = outcome["open"]
    splits.append(FileSplit(uri, start, size, lines_before))
    return pa.Table.from_pylist([split._asdict() for split in splits])


def write_records(records: DataFrame, folder: str) -> None:
    """Write records in their current order to CSV files, each with the standard header."""
    write_outputs(
        records, OutputSpec(csv_text.csv_line(*FIELD_NAMES), folder, RECORDS_FORMAT)
    )


def read_written_records(spark: SparkSession, location: str) -> DataFrame:
    """Read the output of :func:`write_records`, assuming each file starts with a header and has no malformed lines."""
    lines = _numbered_lines(RawFiles(spark, [resolve_location(spark, location, "csv")]))
    return parse_typed_records(lines.filter("pos > 1")).select(*FIELD_NAMES)


def key_list_output_spec(folder: str) -> OutputSpec:
    """Return the output spec for a headerless list of record keys."""
    return OutputSpec(csv_text.csv_line("org"), folder, KEY_LIST_FORMAT)


def write_key_list(sorted_df: DataFrame, folder: str) -> None:
    """Write the keys of range-sorted records, including duplicates."""
    write_outputs(sorted_df, key_list_output_spec(folder))


def read_probes(spark: SparkSession, location: str) -> DataFrame:
    """Read lookup keys (``probe_id``, ``request_id``, ``asked_at``, ``probe_key``) from a table or key lists.

    Each key list is one request, whether it is a single file or a folder of exported part files. Keys come from the
    first column. A line with malformed quoting or invalid UTF-8 raises an error.
    """
    if is_table(location):
        return as_probes(spark.read.parquet(location))
    lines = _numbered_lines(
        RawFiles(spark, [resolve_location(spark, location, "key_list")])
    ).filter("raw_line <> ''")
    is_malformed = csv_text.field_count(
        "raw_line", "fields"
    ).isNull() | ~F.is_valid_utf8("raw_line")
    error = F.raise_error(
        F.concat(F.lit("Broken quoting or encoding in key list at "), "line_id")
    )
    return lines.withColumn("fields", csv_text.split_fields("raw_line")).select(
        F.col("line_id").alias("probe_id"),
        F.regexp_replace(
            "file_id", f"/{PART_NAME_PATTERN}{re.escape(KEY_LIST_FORMAT.suffix)}$", ""
        ).alias("request_id"),
        F.expr("CAST(NULL AS timestamp_ntz) AS asked_at"),
        F.when(is_malformed, error)
        .otherwise(csv_text.field_text("fields", 1))
        .alias("probe_key"),
        "file_id",
        "pos",
    )


def as_probes(df: DataFrame) -> DataFrame:
    """Select the lookup columns from a probe table, treating null keys as empty strings."""
    return df.selectExpr(
        "probe_id", "request_id", "asked_at", "coalesce(org, '') AS probe_key"
    )
