"""Protocol Buffers encoding of records using built-in Spark expressions.

A *message* holds the non-zero fields of a record in field order. A *binary list* frames each message as
field 1. A *binary map* frames entries in the same way, each with the key as field 1 and the message as
field 2. Arguments are column names, and record fields must not be null.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from keyloom.record import FIELDS, Field

# Protobuf wire types.
VARINT, FIXED64, DELIMITED, GROUP_START, GROUP_END, FIXED32 = range(6)

FRAME_TAG = 1 << 3 | DELIMITED
ENTRY_KEY_TAG = 1 << 3 | DELIMITED
ENTRY_MESSAGE_TAG = 2 << 3 | DELIMITED


def field_tag(field: Field) -> int:
    """Return the tag byte that precedes ``field`` in a message."""
    return field.number << 3 | (DELIMITED if field.is_text else VARINT)


def _varint_size_sql(value: str) -> str:
    when_clauses = " ".join(
        f"WHEN {value} < {1 << 7 * size} THEN {size}" for size in range(1, 5)
    )
    return f"CASE {when_clauses} ELSE 5 END"


def _tagged_varint_sql(tag: int, value: str) -> str:
    """Build SQL that encodes a tag and a 32-bit varint. Sign extension for negative values is not included.

    The tag and five 7-bit groups, each with its continuation bit set, are packed into a ``bigint``. Unused groups
    are then shifted out, and the continuation bit of the last remaining group is cleared.
    """
    terms = [f"{tag << 40 | 0x8080808080}L"]
    for group in range(5):
        bits = f"{value} & {127 << 7 * group}L"
        shift = 32 - 15 * group
        terms.append(
            f"shiftleft({bits}, {shift})"
            if shift > 0
            else f"shiftright({bits}, {-shift})"
        )
    unused_bits = f"if({value} < 0, 0, 40 - 8 * {_varint_size_sql(value)})"
    return f"unhex(hex(shiftright({' | '.join(terms)}, {unused_bits}) ^ if({value} < 0, 0L, 128L)))"


def _delimited_sql(tag: int, payload: str) -> str:
    return f"concat({_tagged_varint_sql(tag, f'octet_length({payload})')}, CAST({payload} AS binary))"


def _delimited_size_sql(length: str) -> str:
    return f"(1 + {_varint_size_sql(length)} + {length})"


def _encoded_field_sql(field: Field) -> str:
    varint_value = f"octet_length({field.name})" if field.is_text else field.name
    prefix = _tagged_varint_sql(field_tag(field), varint_value)
    suffix = (
        f"CAST({field.name} AS binary)"
        if field.is_text
        else f"if({varint_value} < 0, X'FFFFFFFF01', X'')"
    )
    # Truncate a zero value's prefix to empty instead of skipping it: an expression referenced twice gets its own
    # generated method. Inlining all nine prefixes makes a method too large to JIT-compile, and five times slower.
    return (
        f"substring({prefix}, 1, length({prefix}) * int({varint_value} <> 0)), {suffix}"
    )


def _encoded_field_size_sql(field: Field) -> str:
    name = field.name
    if field.is_text:
        return f"if({name} = '', 0, {_delimited_size_sql(f'octet_length({name})')})"
    return f"CASE WHEN {name} > 0 THEN 1 + {_varint_size_sql(name)} WHEN {name} < 0 THEN 11 ELSE 0 END"


def message() -> Column:
    """Encode the current row's record as a protobuf message."""
    return F.expr(f"concat({', '.join(map(_encoded_field_sql, FIELDS))})")


def message_size() -> Column:
    """Compute the size of :func:`message` in bytes without encoding it."""
    return F.expr(" + ".join(map(_encoded_field_size_sql, FIELDS)))


def encode_map_entry(key: str, payload: str) -> Column:
    """Build a map entry from a key and an encoded message. Both are written even when empty."""
    return F.expr(
        f"concat({_delimited_sql(ENTRY_KEY_TAG, key)}, {_delimited_sql(ENTRY_MESSAGE_TAG, payload)})"
    )


def encode_frame(payload: str) -> Column:
    """Prefix a message or map entry with its tag and length for writing to a file."""
    return F.expr(_delimited_sql(FRAME_TAG, payload))


def framed_size(length: str) -> Column:
    """Return the size in bytes of a payload of the given length, including its tag and length prefix."""
    return F.expr(_delimited_size_sql(length))
