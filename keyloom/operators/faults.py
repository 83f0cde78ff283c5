"""Shared handling of corrupt input in scans.

A scan returns one row per record, with a null ``fault``, and one row per corrupt document or file, with a
description in ``fault`` and its size in ``input_bytes``. A job can therefore parse once and route records and faults
separately. Corrupt table rows are included as ``corrupt_input``; the content of raw files is not copied.

Scans are persisted as Parquet. Each consumer then reads only the fields it needs, and the quarantine reads only the
fault columns, which are empty for valid records, and only from pages that contain a fault.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyloom.operators.skew import lookup_join
from keyloom.workspace import write_aside

# A function that materializes a DataFrame for reuse, such as ``workspace.write_aside``.
PersistFn = Callable[[DataFrame], DataFrame]

_FAULT_COLUMNS = ("fault", "input_bytes", "corrupt_input")


def has_split_files(inputs: DataFrame) -> bool:
    """Return whether some of ``inputs`` are file splits rather than whole files."""
    return "bytes_before" in inputs.columns


def records_before(inputs: DataFrame) -> str:
    """Return a SQL expression for the number of records that precede each input in its file."""
    return "records_before" if has_split_files(inputs) else "0L"


def finalize_scan(scanned: DataFrame, persist: PersistFn | None) -> DataFrame:
    """Finalize a scan so that its result does not depend on how files were split.

    This step never parses input twice. With ``persist``, the parsed result is also shared by all consumers.
    """
    scanned = with_input_sizes(scanned)
    if persist or has_split_files(scanned):
        scanned = (persist or write_aside)(scanned)
    return propagate_file_faults(scanned)


def with_input_sizes(scanned: DataFrame) -> DataFrame:
    """Add ``input_bytes`` and set ``corrupt_input`` to null for raw files."""
    if "file_bytes" in scanned.columns:
        new_columns = {
            "input_bytes": F.col("file_bytes"),
            "corrupt_input": F.when(F.lit(False), F.col("corrupt_input")),
        }
    else:
        new_columns = {"input_bytes": F.octet_length("corrupt_input").cast("bigint")}
    return scanned.withColumns(new_columns).drop("file_bytes", "records_before")


def propagate_file_faults(
    scanned: DataFrame, precedence: Column | None = None
) -> DataFrame:
    """Propagate split-level faults to whole files in a persisted scan whose first column identifies the file.

    If any split of a file is corrupt, the records of its other splits are dropped. Only the file's first fault,
    ordered by ``precedence`` and then byte offset, is reported.
    """
    if not has_split_files(scanned):
        return scanned
    id_column = scanned.columns[0]
    sort_key = F.struct(F.lit(0) if precedence is None else precedence, "bytes_before")
    first_faults = (
        scanned.filter("fault IS NOT NULL")
        .groupBy(id_column)
        .agg(F.min_by("bytes_before", sort_key).alias("damaged"))
    )
    flagged = lookup_join(scanned, write_aside(first_faults), [id_column])
    return flagged.filter("damaged IS NULL OR damaged = bytes_before").drop(
        "damaged", "bytes_before"
    )


def sound(scanned: DataFrame) -> DataFrame:
    """Return the valid records of a scan."""
    return scanned.filter("fault IS NULL").drop(*_FAULT_COLUMNS)


def corrupt(scanned: DataFrame, *id_columns: str) -> DataFrame:
    """Return the ``id_columns``, fault, size and content of each corrupt input in a scan."""
    return scanned.filter("fault IS NOT NULL").select(*id_columns, *_FAULT_COLUMNS)


def valid_records_or_fail(scanned: DataFrame) -> DataFrame:
    """Return the records of a scan and fail the job on any fault, e.g. when reading back newly written files."""
    id_column = scanned.columns[0]
    assertion_sql = f"if(fault IS NULL, true, raise_error(concat('Corrupt input ', string({id_column}), ': ', fault)))"
    return scanned.filter(assertion_sql).drop(*_FAULT_COLUMNS)
