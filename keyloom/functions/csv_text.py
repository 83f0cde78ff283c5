"""Strict CSV parsing and formatting using built-in Spark expressions. Arguments are column names.

Spark's CSV parser accepts stray quotes and padded numbers, so it cannot reliably detect malformed lines.
All patterns are possessive: they run in linear time and constant stack space on fields of any length.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from keyloom.record import FIELDS, Field

STANDARD_HEADER = tuple(field.csv_name for field in FIELDS)

QUOTED_TEXT = r'(?:[^"]++|"")*+'

# Matches one logical line. A quote at the start of a field, if later closed, opens text that may contain newlines.
LINE_PATTERN = rf'(?:[^"\n]++|(?<![^,\n])"{QUOTED_TEXT}"|")*+'

_FIELD_PATTERN = rf'(?:"{QUOTED_TEXT}"|[^",]*+)'


def split_lines(text: str) -> Column:
    """Split file contents into lines, preserving any trailing carriage returns."""
    return F.expr(rf"regexp_extract_all({text}, r'(?!\z)({LINE_PATTERN})\n?')")


def split_fields(line: str) -> Column:
    """Split a line into fields, preserving quotes and stopping at the first field with malformed quoting."""
    return F.expr(
        rf"""if(contains({line}, '"'), regexp_extract_all(concat({line}, ','), r'\G({_FIELD_PATTERN}),'),
                split({line}, ','))"""
    )


def field_count(line: str, fields: str) -> Column:
    """Return the number of ``fields``, or null if malformed quoting means they don't reconstruct the line."""
    return F.expr(f"if(concat_ws(',', {fields}) = {line}, size({fields}), NULL)")


def _text(fields: str, position: int) -> str:
    field = f"get({fields}, {position - 1})"
    return f"""if(startswith({field}, '"'), replace(substring({field}, 2, length({field}) - 2), '""', '"'), {field})"""


def field_text(fields: str, position: int) -> Column:
    """Return the unquoted text of the field at the 1-based ``position``."""
    return F.expr(_text(fields, position))


def first_invalid_integer_field(fields: str) -> Column:
    """Return the name of the first integer field that isn't an optionally signed 64-bit integer, or null if none."""
    checks = []
    for field in FIELDS:
        if not field.is_text:
            raw = f"get({fields}, {field.number - 1})"
            checks.append(
                rf"""WHEN NOT {raw} RLIKE r'\A("?)[+-]?[0-9]++\1\z'
                     OR try_cast(btrim({raw}, '"') AS bigint) IS NULL THEN '{field.name}'"""
            )
    return F.expr(f"CASE {' '.join(checks)} END")


def cast_field(fields: str, field: Field, wide: bool = False) -> Column:
    """Extract and cast a record field from a valid line. Integers wrap to 32 bits, or keep all 64 if ``wide``."""
    value = _text(fields, field.number)
    if not field.is_text:
        # Spark may push a filter on this field down past validation, so the cast must not fail on a header row.
        value = f"try_cast({value} AS bigint)"
        if not wide:
            value = f"CAST(shiftright(shiftleft({value}, 32), 32) AS int)"
    return F.expr(f"{value} AS {field.wide_name if wide else field.name}")


def is_standard_header(line: str) -> Column:
    """Check whether a line's fields exactly match the standard column names, with or without quotes."""
    header_pattern = ",".join(f'(?:{name}|"{name}")' for name in STANDARD_HEADER)
    return F.expr(rf"coalesce({line} RLIKE r'\A{header_pattern}\z', false)")


def csv_line(*columns: str) -> Column:
    """Format the columns as a newline-terminated CSV line. Empty strings are also quoted to avoid blank lines."""
    fields = ", ".join(
        rf"""if({text} RLIKE r'[",\r\n]|\A\z', concat('"', replace({text}, '"', '""'), '"'), {text})"""
        for text in (f"CAST({column} AS string)" for column in columns)
    )
    return F.expr(f"concat(concat_ws(',', {fields}), chr(10))")
