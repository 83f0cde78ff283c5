"""Validate and parse CSV files, given as one row per line (``line_id``, ``file_id``, ``raw_line``).

Each line is split once, without a shuffle, into its record and a few small validation columns. These columns are
aggregated to accept or reject each file, and only files that need special handling are joined back to the lines.
A file that holds most of the input is therefore processed with the same parallelism as any other data.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyloom.functions import csv_text
from keyloom.operators.ordering import with_position
from keyloom.operators.skew import lookup_join, materialize_summary
from keyloom.record import FIELDS
from keyloom.workspace import write_aside

# Whether a line is valid, assuming its header has the same number of fields.
_IS_VALID_RECORD = (
    f"coalesce(width >= {len(FIELDS)} AND is_utf8 AND bad_field IS NULL, false)"
)


class LoadResult(NamedTuple):
    """The ``records`` of fully valid files, and the ``refused`` files with their first invalid line.

    Both are read from ``staged``, a single Parquet copy of all parsed lines.
    """

    records: DataFrame
    refused: DataFrame
    staged: DataFrame


def load_strictly(lines: DataFrame, wide: bool = False) -> LoadResult:
    """Parse and validate ``lines`` in a single pass. Set ``wide`` for plain 64-bit records."""
    non_empty = _with_fields(lines.filter("raw_line <> ''"))
    fields = [csv_text.cast_field("fields", field, wide) for field in FIELDS]
    parsed = write_aside(
        non_empty.select("line_id", "file_id", *fields, *_validation_columns())
    )
    # A standard header never parses as a valid record, so most files need no special handling.
    special_files = write_aside(
        _summarize_files(parsed).filter("NOT accepted OR header_is_record")
    )
    candidates = lookup_join(
        parsed.filter(_IS_VALID_RECORD), special_files, ["file_id"]
    )
    records = candidates.filter("accepted IS NULL OR accepted AND line_id > header_id")
    return LoadResult(
        records.select(parsed.columns[: 2 + len(FIELDS)]),
        _count_bad_lines(parsed, special_files),
        parsed,
    )


def validate_lines(lines: DataFrame) -> DataFrame:
    """Return the data lines with a rejection ``reason`` (null if valid) and, for invalid integers, ``bad_field``."""
    non_empty = lines.filter("raw_line <> ''")
    headers = non_empty.groupBy("file_id").agg(
        F.min("line_id").alias("header_id"),
        F.min_by("raw_line", "line_id").alias("raw_line"),
    )
    header_width = csv_text.field_count("raw_line", "fields").alias("header_width")
    widths = materialize_summary(
        _with_fields(headers).select("file_id", "header_id", header_width)
    )
    validated = _with_rejection_reasons(
        _with_fields(non_empty).select(*lines.columns, *_validation_columns()), widths
    )
    return validated.selectExpr(
        *lines.columns, "reason", "if(reason = 'integer', bad_field, NULL) AS bad_field"
    )


def validate_files(lines: DataFrame) -> DataFrame:
    """Return each file's header metadata, line counts, first invalid line and ``accepted`` flag."""
    is_standard_header = csv_text.is_standard_header("raw_line").alias("is_usual")
    is_non_empty = F.expr("raw_line <> '' AS is_filled")
    line_checks = write_aside(
        _with_fields(lines).select(
            "line_id",
            "file_id",
            *_validation_columns(),
            is_standard_header,
            is_non_empty,
        )
    )
    non_empty = line_checks.filter("is_filled")
    summaries = write_aside(
        _summarize_files(
            non_empty, F.min_by("is_usual", "line_id").alias("usual_header")
        )
    )
    files = line_checks.select("file_id").distinct().join(summaries, "file_id", "left")
    return (
        files.join(_count_bad_lines(non_empty, summaries), "file_id", "left")
        .select(
            "file_id",
            "header_width",
            "usual_header",
            "data_lines",
            "bad_lines",
            "first_bad_line_id",
            "accepted",
        )
        .fillna(
            {"usual_header": False, "data_lines": 0, "bad_lines": 0, "accepted": True}
        )
    )


def _with_fields(lines: DataFrame) -> DataFrame:
    return lines.withColumn("fields", csv_text.split_fields("raw_line"))


def _validation_columns() -> list[Column]:
    return [
        csv_text.field_count("raw_line", "fields").alias("width"),
        csv_text.first_invalid_integer_field("fields").alias("bad_field"),
        F.is_valid_utf8("raw_line").alias("is_utf8"),
    ]


def _summarize_files(line_checks: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Aggregate the checks of non-empty lines into each file's header, ``data_lines`` count and ``accepted`` flag."""
    files = line_checks.groupBy("file_id").agg(
        F.expr(
            f"min(struct(line_id AS header_id, width AS header_width, {_IS_VALID_RECORD} AS header_is_record)) AS header"
        ),
        F.expr("count(*) - 1 AS data_lines"),
        F.expr(f"count_if({_IS_VALID_RECORD}) AS records"),
        F.expr("min(coalesce(width, 0)) = max(coalesce(width, 0)) AS one_width"),
        *extra_aggs,
    )
    is_accepted = "data_lines = 0 OR one_width AND records - int(header.header_is_record) = data_lines"
    return files.selectExpr("*", "header.*", f"{is_accepted} AS accepted").drop(
        "header", "records", "one_width"
    )


def _with_rejection_reasons(line_checks: DataFrame, headers: DataFrame) -> DataFrame:
    """Return the data lines of the files in ``headers`` with their first rejection ``reason``, or null if valid."""
    reason = f"""CASE WHEN header_width IS NULL OR header_width < {len(FIELDS)} THEN 'header'
                      WHEN NOT is_utf8 THEN 'encoding'
                      WHEN width IS NULL THEN 'quoting'
                      WHEN width <> header_width THEN 'width'
                      WHEN bad_field IS NOT NULL THEN 'integer' END"""
    data_lines = lookup_join(line_checks, headers, ["file_id"], "inner").filter(
        "line_id > header_id"
    )
    return data_lines.withColumn("reason", F.expr(reason))


def _count_bad_lines(line_checks: DataFrame, summaries: DataFrame) -> DataFrame:
    bad_lines = _with_rejection_reasons(
        line_checks, summaries.filter("NOT accepted")
    ).filter("reason IS NOT NULL")
    return bad_lines.groupBy("file_id").agg(
        F.min("line_id").alias("first_bad_line_id"),
        F.min_by("reason", "line_id").alias("first_reason"),
        F.count("*").alias("bad_lines"),
    )


def parse_typed_records(valid_lines: DataFrame, wide: bool = False) -> DataFrame:
    """Return ``line_id``, ``file_id`` and the record of each valid line. Set ``wide`` for plain 64-bit records."""
    fields = [csv_text.cast_field("fields", field, wide) for field in FIELDS]
    return _with_fields(valid_lines).select("line_id", "file_id", *fields)


def extract_untyped_fields(lines: DataFrame) -> DataFrame:
    """Return ``line_id``, ``file_id`` and the first nine fields of each line as strings."""
    text_fields = [
        csv_text.field_text("fields", field.number).alias(field.name)
        for field in FIELDS
    ]
    return _with_fields(lines).select("line_id", "file_id", *text_fields)


def with_line_numbers(selected_lines: DataFrame, lines: DataFrame) -> DataFrame:
    """Add ``line_no`` to ``selected_lines``: their position among all ``lines`` of their file."""
    line_numbers = with_position(
        lines.select("file_id", "line_id"), ["line_id"], "line_no", within=["file_id"]
    )
    return selected_lines.join(line_numbers.drop("file_id"), "line_id")
