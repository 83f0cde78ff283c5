"""Parse records from JSON envelopes: documents of the form ``{"org": [{...}, ...]}``."""

import re

import pyarrow as pa
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from keyloom.functions import exact_json, json_text
from keyloom.functions.json_text import (
    STRING_MARKER,
    add_string_marker,
    marked_name,
    unmarked,
)
from keyloom.operators.faults import (
    PersistFn,
    has_split_files,
    records_before,
    sound,
    propagate_file_faults,
    with_input_sizes,
)
from keyloom.operators.skew import lookup_join
from keyloom.record import FIELDS, Field
from keyloom.workspace import materialize, write_aside

ENVELOPE_OPEN, ENVELOPE_CLOSE = '{"org":[', "]}"

_ELEMENTS = f"parsed.{marked_name('org')}"
_MEMBERS = ", ".join(f"{marked_name(field.json_name)}: string" for field in FIELDS)
_SCHEMA = f"struct<{marked_name('org')}: array<struct<{_MEMBERS}>>>"
_INVALID_ENVELOPE_MESSAGE = "not valid JSON in the shape of an envelope"

_SPACE = r"[ \t\r\n]*"
_OPENING = re.compile(_SPACE.join(["", r"\{", '"org"', ":", r"\[", ""]))
_SEPARATOR = re.compile(f"{_SPACE},{_SPACE}")


def _member(field: Field) -> str:
    return f"element.{marked_name(field.json_name)}"


def _type_mismatch_sql(field: Field) -> str:
    member = _member(field)
    is_string = f"startswith({member}, '{STRING_MARKER}')"
    is_mismatch = (
        f"NOT {is_string}"
        if field.is_text
        else f"{is_string} OR try_cast({member} AS int) IS NULL"
    )
    return f"({member} IS NOT NULL AND ({is_mismatch}))"


def _field_value_sql(field: Field) -> str:
    value = (
        unmarked(_member(field)) if field.is_text else f"CAST({_member(field)} AS int)"
    )
    return f"coalesce({value}, {field.zero!r}) AS {field.name}"


def _conform_to_schema(document: object) -> dict | None:
    """Convert a document to ``_SCHEMA``, replacing mistyped members with a placeholder that has no string marker."""

    def convert_member(field: Field, value: object) -> str | None:
        if not _matches_field_type(field, value):
            return "mistyped"
        return (
            None
            if value is None
            else add_string_marker(value) if field.is_text else str(value)
        )

    def convert_element(members: dict) -> dict:
        return {
            add_string_marker(field.json_name): convert_member(
                field, members.get(field.json_name)
            )
            for field in FIELDS
        }

    if not isinstance(document, dict):
        return None
    elements = [] if document.get("org") is None else document["org"]
    if not isinstance(elements, list) or not all(
        isinstance(members, dict | None) for members in elements
    ):
        return None
    return {
        add_string_marker("org"): [
            None if members is None else convert_element(members)
            for members in elements
        ]
    }


def scan_envelopes(documents: DataFrame, persist: PersistFn | None = None) -> DataFrame:
    """Parse ``documents`` (``doc_id``, ``body``) into one row per record: ``doc_id``, 1-based ``pos`` and the fields.

    A document with invalid JSON or any schema mismatch yields one fault row and no records. With ``persist``, the
    parsed result is shared by all consumers, and only documents the JVM cannot validate fall back to Python.
    """
    if not persist and not has_split_files(documents):
        return with_input_sizes(_scan_single_pass(documents))
    return propagate_file_faults(
        _scan_with_fallback(documents, persist or write_aside),
        precedence=F.col("fault") != _INVALID_ENVELOPE_MESSAGE,
    )


def _scan_single_pass(documents: DataFrame) -> DataFrame:
    return _explode_records(
        json_text.parse_strictly(documents, _SCHEMA, _conform_to_schema)
    )


def _scan_with_fallback(documents: DataFrame, persist: PersistFn) -> DataFrame:
    """Persist the JVM parse of all documents, then reparse in Python any rejected rows that might be valid."""
    needs_reparse = F.col("fault").eqNullSafe(
        _INVALID_ENVELOPE_MESSAGE
    ) & json_text.might_be_valid_json("corrupt_input", "org").eqNullSafe(True)
    native_rows = _explode_records(
        json_text.parse_natively(documents, _SCHEMA)
    ).withColumn("in_doubt", needs_reparse)
    observation = Observation()
    scanned = persist(
        native_rows.observe(observation, F.count_if("in_doubt").alias("in_doubt"))
    )
    if not observation.get["in_doubt"]:
        return with_input_sizes(scanned.drop("in_doubt"))
    rejected = (
        scanned.filter("in_doubt")
        .withColumnRenamed("corrupt_input", "body")
        .select(documents.columns)
    )
    parsed = json_text.parsed_exactly(F.col("body"), _SCHEMA, _conform_to_schema)
    fallback_rows = _explode_records(
        rejected.select("*", F.explode(F.array(parsed)).alias("parsed"))
    )
    return with_input_sizes(
        scanned.filter("NOT in_doubt").drop("in_doubt")
    ).unionByName(persist(with_input_sizes(fallback_rows)))


def _explode_records(documents: DataFrame) -> DataFrame:
    """Explode documents with a ``parsed`` column into record rows and fault rows."""
    is_invalid_element = " OR ".join(
        ["element IS NULL", *map(_type_mismatch_sql, FIELDS)]
    )
    fault = f"""CASE WHEN body = '' THEN 'the document is empty'
                     WHEN parsed IS NULL THEN '{_INVALID_ENVELOPE_MESSAGE}'
                     WHEN exists({_ELEMENTS}, element -> {is_invalid_element})
                     THEN 'an element is null or has a member of the wrong type' END"""
    passthrough_columns = [
        name for name in documents.columns if name not in ("body", "parsed")
    ]
    return (
        documents.selectExpr("*", f"explode(array({fault})) AS fault")
        .selectExpr(
            *passthrough_columns,
            "fault",
            "if(fault IS NULL, NULL, body) AS corrupt_input",
            f"{records_before(documents)} + 1 AS first_pos",
            f"if(fault IS NULL, {_ELEMENTS}, array(NULL)) AS elements",
        )
        .selectExpr("*", "posexplode_outer(elements) AS (place, element)")
        .filter("place IS NOT NULL")
        .selectExpr(
            *passthrough_columns,
            "fault",
            "corrupt_input",
            "first_pos + place AS pos",
            *map(_field_value_sql, FIELDS),
        )
    )


def scan_envelopes_with_members(documents: DataFrame) -> DataFrame:
    """Parse known-valid envelopes like :func:`scan_envelopes`, adding each element's JSON keys as ``members``."""
    envelope = F.from_json(
        "body", "org array<map<string, string>>", {"mode": "FAILFAST"}
    )
    field_exprs = [
        f"coalesce(CAST(element['{field.json_name}'] AS {field.type}), {field.zero!r}) AS {field.name}"
        for field in FIELDS
    ]
    return documents.select(
        "*", F.posexplode(envelope["org"]).alias("place", "element")
    ).selectExpr(
        "doc_id",
        f"{records_before(documents)} + place + 1 AS pos",
        "array_join(map_keys(element), ',') AS members",
        *field_exprs,
    )


def scan_element_doc_ids(documents: DataFrame) -> DataFrame:
    """Return one ``doc_id`` per element of valid envelopes, for counting. The parser skips all text fields."""
    envelope = F.from_json("body", f"org array<struct<{FIELDS[0].json_name}: int>>")
    return documents.select("doc_id", F.explode(envelope["org"])).select("doc_id")


def salvage_envelopes(corrupt_documents: DataFrame) -> DataFrame:
    """The records that precede the fault in each of these corrupt documents, or in their unclosed pieces.

    Each is cut after its last good element, closed again and scanned like any other. A piece that had to be cut
    is the last of its file to count.
    """

    @F.arrow_udf("struct<n_bytes: int, is_all: boolean>")
    def measure_valid_prefixes(bodies: pa.Array) -> pa.Array:
        prefixes = [_find_valid_prefix(body) for body in bodies.to_pylist()]
        return pa.array(
            prefixes, pa.struct({"n_bytes": pa.int32(), "is_all": pa.bool_()})
        )

    measured = corrupt_documents.withColumn(
        "run", measure_valid_prefixes(F.col("body").cast("binary"))
    )
    if has_split_files(corrupt_documents):
        measured = materialize(measured)
        cutoffs = (
            measured.filter("NOT run.is_all")
            .groupBy("doc_id")
            .agg(F.min("bytes_before").alias("stop"))
        )
        measured = lookup_join(measured, write_aside(cutoffs), ["doc_id"]).filter(
            "stop IS NULL OR bytes_before <= stop"
        )
    repaired = measured.withColumn(
        "body",
        F.expr(f"concat(string(left(binary(body), run.n_bytes)), '{ENVELOPE_CLOSE}')"),
    )
    return sound(_scan_single_pass(repaired.select(corrupt_documents.columns))).select(
        "doc_id", "pos", *(field.name for field in FIELDS)
    )


def _find_valid_prefix(body: bytes) -> tuple[int, bool]:
    """Return the byte offset where the leading valid elements end, and whether only whitespace follows them."""
    try:
        text = body.decode()
    except UnicodeDecodeError as error:
        text = body[: error.start].decode()
    prefix_length = 0
    delimiter_match = _OPENING.match(text)
    while delimiter_match:
        try:
            element, end = exact_json.parse_value_at(text, delimiter_match.end())
        except ValueError:
            break
        if not isinstance(element, dict) or not all(
            _matches_field_type(field, element.get(field.json_name)) for field in FIELDS
        ):
            break
        prefix_length = end
        delimiter_match = _SEPARATOR.match(text, end)
    n_bytes = len(text[:prefix_length].encode())
    return n_bytes, 0 < n_bytes == len(body.rstrip(b" \t\r\n"))


def _matches_field_type(field: Field, value: object) -> bool:
    if value is None:
        return True
    return (
        isinstance(value, str)
        if field.is_text
        else type(value) is int and -(2**31) <= value < 2**31
    )
