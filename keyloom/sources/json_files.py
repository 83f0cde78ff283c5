"""Read and write files that each contain one JSON envelope."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyloom.functions.json_text import record_to_json
from keyloom.operators.envelopes import ENVELOPE_CLOSE, ENVELOPE_OPEN, scan_envelopes
from keyloom.operators.faults import corrupt
from keyloom.sources.filesystem import make_folder
from keyloom.sources.json_cuts import INTO_ENVELOPES, INTO_LEADING_ELEMENTS
from keyloom.sources.part_files import (
    PART_BYTES,
    FileFormat,
    OutputSpec,
    write_outputs,
    write_parts,
)
from keyloom.sources.snapshots import resolve_location
from keyloom.sources.tables import is_table, read_landing_table
from keyloom.sources.whole_files import (
    RawFiles,
    split_in_parallel,
    get_split_bytes,
    read_splits,
)
from keyloom.workspace import write_aside

# Parsing a document takes several times its size in memory, so part files and splits are smaller by this factor.
_PARSED_SIZE_FACTOR = 4

ENVELOPE_FORMAT = FileFormat(
    ".json",
    ENVELOPE_OPEN.encode(),
    b",",
    ENVELOPE_CLOSE.encode(),
    PART_BYTES // _PARSED_SIZE_FACTOR,
)


def read_documents(spark: SparkSession, location: str) -> DataFrame:
    """Read envelopes (``doc_id``, ``body``) from a landing table, folder or output. A file's ID is its URI."""
    if is_table(location):
        return read_landing_table(spark, location, "doc_id", "body")
    return load_documents(
        RawFiles(spark, [resolve_location(spark, location, "json")]), with_empty=True
    )


def load_documents(files: RawFiles, with_empty: bool = False) -> DataFrame:
    """Load raw files as documents, splitting large files into several smaller envelopes."""
    split_bytes = get_split_bytes(files.spark) // _PARSED_SIZE_FACTOR
    return as_documents(
        files.read(
            lambda large_files: split_in_parallel(
                large_files, INTO_ENVELOPES, split_bytes
            ),
            with_empty,
        )
    )


def as_documents(files: DataFrame) -> DataFrame:
    """Cast and rename raw file columns to match the landing table schema."""
    return files.withColumn(
        "payload", F.col("payload").cast("string")
    ).withColumnsRenamed({"file_id": "doc_id", "payload": "body"})


def read_corrupt_documents(spark: SparkSession, location: str) -> DataFrame:
    """Read the corrupt envelopes at a location. For raw files, return the splits containing their leading elements."""
    corrupt_df = corrupt(scan_envelopes(read_documents(spark, location)), "doc_id")
    if is_table(location):
        return corrupt_df.selectExpr("doc_id", "corrupt_input AS body")
    files = write_aside(
        corrupt_df.selectExpr("doc_id AS file_id", "input_bytes AS size")
    )
    splits_df = split_in_parallel(
        files, INTO_LEADING_ELEMENTS, get_split_bytes(spark) // _PARSED_SIZE_FACTOR
    )
    return as_documents(read_splits(splits_df))


def envelope_output_spec(folder: str) -> OutputSpec:
    """Return the output spec for size-limited envelopes, omitting zero-valued fields."""
    return OutputSpec(record_to_json(), folder, ENVELOPE_FORMAT)


def write_envelopes(sorted_df: DataFrame, folder: str) -> None:
    """Write range-sorted records as envelopes."""
    write_outputs(sorted_df, envelope_output_spec(folder))


def write_chunks(records: DataFrame, sort_col: str, folder: str) -> None:
    """Write the records of each ``chunk_no``, sorted by ``sort_col``, to the envelope ``chunk-<chunk_no>.json``."""
    chunks = records.repartition("chunk_no").sortWithinPartitions(sort_col)
    stem = F.expr("concat('chunk-', lpad(string(chunk_no), 15, '0'))")
    write_parts(
        chunks,
        record_to_json(),
        folder,
        ENVELOPE_FORMAT._replace(part_bytes=None),
        stem,
    )
    make_folder(folder)


def chunk_number(path_col: str) -> Column:
    """Extract ``chunk_no`` from the name of a file written by :func:`write_chunks`."""
    return F.expr(f"bigint(left(substring_index({path_col}, 'chunk-', -1), 15))")
