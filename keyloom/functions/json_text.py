"""Strict JSON parsing and serialization using built-in Spark expressions.

``from_json`` is lenient in two ways that would let corrupt documents through. It coerces any value into a
string field, and it ignores content after the first value. :func:`parse_strictly` handles both cases:

* It inserts a space after every string delimiter. After a closing quote this is just whitespace. After an
  opening quote it acts as a *marker*: actual strings and member names start with a space, while numbers,
  objects and arrays coerced to strings do not.
* It nests the document in a wrapper object with unmarked member names. No document can produce those names,
  so the wrapper parses intact only if the document is exactly one value.

The JVM parser also rejects some valid documents: those exceeding its limits on length, digits or depth, and those
where an overridden duplicate member has a different type. Only documents it rejects fall back to the exact parser.
:func:`might_be_valid_json` filters out those that are definitely corrupt, which is nearly all of them.
"""

import re
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from keyloom.functions import exact_json
from keyloom.record import FIELDS

STRING_MARKER = " "

# Converts the exact parser's output to the target schema, or returns None if it doesn't match.
Conform = Callable[[object], object]

_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "broken",
}

# JSON object grammar, excluding bracket matching. All quantifiers are possessive, so matching takes linear time.
_SPACE = r"[ \t\r\n]*+"
_STRING = r'"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\[u][0-9a-fA-F]{4})*+"'
_NUMBER = r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?[0-9]++)?+"
_NAME = f"{_STRING}{_SPACE}:{_SPACE}"
_OPENINGS = rf"(?:\[{_SPACE}(?!\])|\{{{_SPACE}{_NAME})*+"
_LEAF = rf"(?:{_STRING}|{_NUMBER}|true|false|null|\[{_SPACE}\]|\{{{_SPACE}\}})"
_ITEM = rf"{_OPENINGS}{_LEAF}(?:{_SPACE}[\]}}])*+{_SPACE}"
_OBJECT_TOKENS = rf"\A{_SPACE}(?=\{{){_ITEM}(?:,{_SPACE}(?:{_NAME})?+{_ITEM})*+\z"


def _to_unicode_escape_sql(text: str, character: str) -> str:
    """Build SQL that replaces the short escape for ``character`` in JSON text with its Unicode escape."""
    return (
        f"replace({text}, r'\\{character}', concat(chr(92), 'u{ord(character):04x}'))"
    )


def parse_strictly(
    df: DataFrame, schema: str, conform: Conform, doubtful: str = "false"
) -> DataFrame:
    """Add a ``parsed`` column: ``body`` parsed as ``schema`` with marked strings, or null if it is invalid.

    Documents whose native parse result satisfies the ``doubtful`` condition also go to the exact parser. Nothing is
    materialized, so all rows wait on that parser. Jobs that already materialize their rows run the steps separately.
    """
    native_df = parse_natively(df, schema).withColumn(
        "parsed", F.expr(f"if({doubtful}, NULL, parsed)")
    )
    fallback = parsed_exactly(F.expr("if(parsed IS NULL, body, NULL)"), schema, conform)
    return native_df.select(
        *df.columns, F.explode(F.array(F.coalesce("parsed", fallback))).alias("parsed")
    )


def parse_natively(df: DataFrame, schema: str) -> DataFrame:
    """Run the JVM-only first step of :func:`parse_strictly`. A document with a null ``parsed`` may still be valid."""
    is_valid = "broken IS NULL AND map_keys(wrapper) = array('body', 'end') AND is_valid_utf8(body)"
    # Use a generator so the JSON is parsed only once, however many downstream filters reference the result.
    wrapped_df = df.select("*", F.inline(F.array(_parse_wrapped_json("body", schema))))
    return wrapped_df.select(
        *df.columns, F.expr(f"if({is_valid}, wrapper['body'], NULL) AS parsed")
    )


def _parse_wrapped_json(body: str, schema: str) -> Column:
    escaped = _to_unicode_escape_sql(_to_unicode_escape_sql(body, "\\"), '"')
    marked = f"""replace({escaped}, '"', '"{STRING_MARKER}')"""
    wrapped = F.expr(
        f"""concat('{{"wrapper":{{"body":', {marked}, ',"end":null}}}}')"""
    )
    return F.from_json(
        wrapped, f"wrapper map<string, {schema}>, broken string", _OPTIONS
    )


def might_be_valid_json(body: str, member: str) -> Column:
    """Check if the exact parser might accept a ``body`` that the JVM failed to parse as an object with one ``member``.

    Returns false if tokens are malformed or out of order, or brackets are unbalanced. Also returns false if the JVM
    parses the object with a permissive schema and finds ``member`` exactly once: the failure was then a schema
    mismatch rather than a parser limit. Neither check depends on the JVM's specific limits.
    """

    def count_brackets(brackets: str) -> str:
        return f"""length(regexp_replace({body}, r'{_STRING}|[^"{re.escape(brackets)}]++', ''))"""

    def is_schema_mismatch(parsed: Column) -> Column:
        names = F.map_keys(parsed["wrapper"]["body"])
        return parsed["broken"].isNull() & (
            F.size(names) - F.size(F.array_remove(names, add_string_marker(member)))
            == 1
        )

    well_formed = f"is_valid_utf8({body}) AND {body} RLIKE r'{_OBJECT_TOKENS}' AND {count_brackets('[{')} = {count_brackets(']}')}"
    schema_mismatch = F.exists(
        F.array(_parse_wrapped_json(body, "map<string, string>")), is_schema_mismatch
    )
    return F.expr(well_formed) & ~schema_mismatch.eqNullSafe(True)


def parsed_exactly(body: Column, schema: str, conform: Conform) -> Column:
    """Parse ``body`` with the exact Python parser, the second step of :func:`parse_strictly`."""
    parsed_type = DataType.fromDDL(schema)

    @F.arrow_udf(parsed_type)
    def parse_exactly(bodies: pa.Array) -> pa.Array:
        values = [
            conform(exact_json.document(body)) if body else None
            for body in bodies.to_pylist()
        ]
        return pa.array(values, to_arrow_type(parsed_type))

    return parse_exactly(body.cast("binary"))


def add_string_marker(text: str) -> str:
    """Mark ``text`` as :func:`parse_strictly` does. Unpaired surrogates become question marks, as in the JVM."""
    return STRING_MARKER + text.encode(errors="replace").decode()


def marked_name(name: str) -> str:
    """Return the quoted identifier for the member ``name`` in the output of :func:`parse_strictly`."""
    return f"`{STRING_MARKER}{name}`"


def unmarked(text: str) -> str:
    """Build SQL that strips the marker from a marked string."""
    return f"substring({text}, {len(STRING_MARKER) + 1})"


def record_to_json() -> Column:
    """Serialize the current row's record as a JSON object, omitting zero-valued fields."""
    members = ", ".join(
        f"nullif({field.name}, {field.zero!r}) AS `{field.json_name}`"
        for field in FIELDS
    )
    return F.to_json(F.expr(f"struct({members})"), {"ignoreNullFields": "true"})
