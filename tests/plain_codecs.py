"""Single-value reference codecs built on the standard library and the ``protobuf`` package.

They share no code with the library under test, so they serve as an independent test oracle.
"""

import json
import re
from collections import namedtuple

from google.protobuf import descriptor_pb2, descriptor_pool, message_factory
from google.protobuf.internal.decoder import _DecodeVarint
from google.protobuf.message import DecodeError

Record = namedtuple(
    "Record",
    "idx org org_name website country description founded industry no_emp",
    defaults=(0, "", "", "", "", "", 0, "", 0),
)
DEFAULT_RECORD = Record()
JSON_NAMES = (
    "index",
    "org",
    "name",
    "website",
    "country",
    "description",
    "founded",
    "industry",
    "noEmp",
)
CSV_HEADER = "Index,Organization Id,Name,Website,Country,Description,Founded,Industry,Number of employees"


def fill_nulls_with_defaults(values):
    return Record(
        *(
            default if value is None else value
            for value, default in zip(values, DEFAULT_RECORD)
        )
    )


def fnv1a(key):
    hash_value = 0xCBF29CE484222325
    for byte in key.encode() if isinstance(key, str) else key:
        hash_value = (hash_value ^ byte) * 0x100000001B3 % 2**64
    return hash_value


def _build_message_classes():
    field_proto = descriptor_pb2.FieldDescriptorProto
    file_proto = descriptor_pb2.FileDescriptorProto(
        name="records.proto", syntax="proto3"
    )
    record_proto = file_proto.message_type.add(name="Message")
    for number, (name, default) in enumerate(DEFAULT_RECORD._asdict().items(), 1):
        record_proto.field.add(
            name=name,
            number=number,
            type=field_proto.TYPE_STRING if default == "" else field_proto.TYPE_INT32,
        )
    entry_proto = file_proto.message_type.add(name="Entry")
    entry_proto.field.add(name="key", number=1, type=field_proto.TYPE_STRING)
    entry_proto.field.add(
        name="messages",
        number=2,
        type=field_proto.TYPE_BYTES,
        label=field_proto.LABEL_REPEATED,
    )
    frames_proto = file_proto.message_type.add(name="Frames")
    frames_proto.field.add(
        name="contents",
        number=1,
        type=field_proto.TYPE_BYTES,
        label=field_proto.LABEL_REPEATED,
    )
    classes = message_factory.GetMessages(
        [file_proto], descriptor_pool.DescriptorPool()
    )
    return classes["Message"], classes["Entry"], classes["Frames"]


Message, Entry, Frames = _build_message_classes()


def encode(record):
    return Message(**record._asdict()).SerializeToString()


def frame(*contents):
    return Frames(contents=contents).SerializeToString()


def entry(key, message):
    return frame(key.encode()) + b"\x12" + frame(message)[1:]


def _parse_record(message):
    parsed = Message.FromString(message)
    return Record(*(getattr(parsed, name) for name in Record._fields))


def decode(payload, layout="message"):
    """Decode a record, a list of records or a list of (key, record) pairs. Return None if the payload is corrupt."""
    try:
        if layout == "message":
            return _parse_record(payload)
        contents = Frames.FromString(payload).contents
        if layout == "list":
            return [_parse_record(content) for content in contents]
        return [
            (pair.key, [DEFAULT_RECORD, *map(_parse_record, pair.messages)][-1])
            for pair in map(Entry.FromString, contents)
        ]
    except DecodeError:
        return None


def split_top_level_fields(payload):
    """Yield the bytes of each top-level field of a list or map, stopping at the first framing error."""
    while payload:
        try:
            _, tag_end = _DecodeVarint(payload, 0)
            # Length-delimited fields can be long, so compute their end. Otherwise, find the shortest parseable prefix.
            candidate_ends = (
                [sum(_DecodeVarint(payload, tag_end))]
                if payload[0] & 7 == 2
                else range(1, len(payload) + 1)
            )
        except (IndexError, DecodeError):
            return
        end = next(
            (
                end
                for end in candidate_ends
                if end <= len(payload) and _is_parseable(payload[:end])
            ),
            None,
        )
        if end is None:
            return
        yield payload[:end]
        payload = payload[end:]


def _is_parseable(payload):
    try:
        return Frames.FromString(payload) is not None
    except DecodeError:
        return False


def encode_envelope(*records, **options):
    elements = [
        {name: value for name, value in zip(JSON_NAMES, record) if value}
        for record in records
    ]
    return json.dumps({"org": elements}, **options)


def _load(body):
    try:
        return json.loads(body, parse_constant=int)
    except ValueError:
        return None


def parse_envelope(body):
    """Parse a JSON envelope into records. Return None if it is corrupt."""
    document = _load(body)
    if not isinstance(document, dict):
        return None
    elements = [] if document.get("org") is None else document["org"]
    if not isinstance(elements, list) or not all(
        isinstance(element, dict) for element in elements
    ):
        return None
    records = [
        fill_nulls_with_defaults(map(element.get, JSON_NAMES)) for element in elements
    ]
    pairs = [pair for record in records for pair in zip(record, DEFAULT_RECORD)]
    matches_schema = all(
        type(value) is type(default) and (default == "" or -(2**31) <= value < 2**31)
        for value, default in pairs
    )
    return records if matches_schema else None


def salvage_envelope(body):
    """Recover the longest valid prefix of records from a corrupt envelope by trying to end it at each closing brace."""
    array_start = re.match(r'\s*\{\s*"org"\s*:\s*\[', body)
    if not array_start or parse_envelope(body) is not None:
        return []
    arrays = (
        f"[{body[array_start.end() : brace.end()]}]" for brace in re.finditer("}", body)
    )
    candidates = (
        parse_envelope(f'{{"org":{array}}}') for array in arrays if _load(array)
    )
    return max(filter(None, candidates), key=len, default=[])


def parse_lists(body):
    """Parse one version of the reference lists. Return None if it is corrupt."""
    lists = _load(body)
    if not isinstance(lists, dict) or not all(
        isinstance(entries, dict) for entries in lists.values()
    ):
        return None
    counts = [count for entries in lists.values() for count in entries.values()]
    return (
        lists
        if all(type(count) is int and -(2**63) <= count < 2**63 for count in counts)
        else None
    )


def csv_line(values):
    fields = map(str, values)
    return ",".join(
        '"' + field.replace('"', '""') + '"' if re.search('[",\r\n]', field) else field
        for field in fields
    )
