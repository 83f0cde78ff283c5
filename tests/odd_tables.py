"""Small edge-case tables. All rows, including the corrupt ones, are synthetic test data."""

import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests.plain_codecs import (
    CSV_HEADER,
    DEFAULT_RECORD,
    Record,
    csv_line,
    encode,
    entry,
    encode_envelope,
    fnv1a,
    frame,
)

_LONG = pa.int64()
_TEXT = pa.string()
_BYTES = pa.binary()
_TIME = pa.timestamp("us")
_RECORD_FIELD_TYPES = {
    name: _TEXT if default == "" else pa.int32()
    for name, default in DEFAULT_RECORD._asdict().items()
}
SCHEMAS = {
    "csv_lines": {"line_id": _LONG, "file_id": _LONG, "raw_line": _TEXT},
    "json_docs": {"doc_id": _LONG, "body": _TEXT},
    "org_feed": {"seq": _LONG, "sent_at": _TIME, **_RECORD_FIELD_TYPES},
    "org_store": _RECORD_FIELD_TYPES,
    "org_submissions": {"submission_id": _LONG, **_RECORD_FIELD_TYPES},
    "kv_entries": {"entry_key": _TEXT, "payload": _BYTES},
    "list_files": {"file_id": _LONG, "payload": _BYTES},
    "map_files": {"file_id": _LONG, "payload": _BYTES},
    "shard_files": {"file_id": _LONG, "shard": pa.int32(), "payload": _BYTES},
    "key_probes": {
        "probe_id": _LONG,
        "request_id": _LONG,
        "asked_at": _TIME,
        "org": _TEXT,
    },
    "val_lists": {"list_id": _LONG, "body": _TEXT},
    "domain_values": {"list_name": _TEXT, "entry": _TEXT, "n": _LONG},
}

BOM = chr(0xFEFF)
NEXT_LINE = chr(0x85)
LINE_SEPARATOR = chr(0x2028)
HOT_KEY = "C70Eb51b00eecde"
KEYS = [
    *(
        HOT_KEY,
        HOT_KEY.lower(),
        "",
        " ",
        "a",
        "A",
        " a",
        "a ",
        "a\t",
        "007",
        "#1",
        "NULL",
        "a,b",
        'a"b',
        '"',
        "\\",
    ),
    *(
        "é日本",
        "É日本",
        "🏭",
        "～",
        "line\nfeed",
        "return\r",
        "nul\0",
        BOM + "k",
        "k" * 300,
    ),
    *(f"key{i}" for i in range(25)),
]
TEXTS = [
    "",
    " ",
    "NULL",
    'q "z" r, s',
    "back\\",
    '\\"',
    "a\r\nb",
    "\n",
    "},{",
    "<&>\0\1",
    NEXT_LINE,
    LINE_SEPARATOR,
]
NAMES = [
    "",
    "Acme",
    " ACME ",
    "Acne",
    "Acmes",
    "cm",
    "x",
    "Straße",
    "ΟΔΟΣ",
    "οδος",
    "🌿🌿 Ltd",
    "🌿 Ltd",
    "Other Name",
]
SITES = [
    "",
    "http://",
    "https://www.a.example/x",
    "HTTP://A.EXAMPLE",
    "www.www.a.example",
    "www.",
    "/a.example",
]
COUNTRIES = [
    "",
    "Benin",
    "benin",
    " Benin",
    "Bénin",
    "Bnn",
    "Chad",
    "Chat",
    "NULL",
    'a"b\\',
    "🌍",
    "Far Away",
]
INDUSTRIES = ["", "Plastics", "plastic", "Glass", "Chad", " "]
INTEGERS = [
    0,
    1,
    -1,
    127,
    128,
    1999,
    16383,
    16384,
    2**21 - 1,
    2**21,
    2**28 - 1,
    2**28,
    2**31 - 1,
    -(2**31),
]

_SAMPLE_MESSAGE = encode(Record(1, "a"))
EDGE_CASE_MESSAGES = [
    b"",
    b"\x48\x05" + _SAMPLE_MESSAGE,
    _SAMPLE_MESSAGE + b"\x12\x01A\x08\x00",
    _SAMPLE_MESSAGE
    + b"\x52\x02\xff\xff"
    + b"\x59"
    + bytes(8)
    + b"\x65"
    + bytes(4)
    + b"\xc2\x02\x00",
    _SAMPLE_MESSAGE + b"\x5b\x08\x07\x63\x64\x5c",
    _SAMPLE_MESSAGE + b"\x10\x05\x0a\x01x",
    b"\x08\x81\x80\x80\x80\x10\x12\x81\x00a",
    _SAMPLE_MESSAGE[:-1],
    _SAMPLE_MESSAGE + b"\x48",
    _SAMPLE_MESSAGE + b"\x48\x80",
    _SAMPLE_MESSAGE + b"\x48" + b"\xff" * 10 + b"\x01",
    _SAMPLE_MESSAGE + b"\x00\x00",
    _SAMPLE_MESSAGE + b"\x0e\x00",
    _SAMPLE_MESSAGE + b"\x5c",
    _SAMPLE_MESSAGE + b"\x5b\x64",
    _SAMPLE_MESSAGE + b"\x65\x00",
    _SAMPLE_MESSAGE + b"\x1a\xff\xff\xff\xff\xff\xff\xff\xff\xff\x01",
    _SAMPLE_MESSAGE + b"\x1a\x03\xed\xa0\x80",
    b"\x1a\x01\xff\x1a\x01x" + _SAMPLE_MESSAGE,
]

EDGE_CASE_DOCUMENTS = [
    *(
        "{}",
        ' { "org" : null } ',
        '{"org":[]}',
        '{"org":[{}]}',
        '{"Org":[{"org":"a"}]," org":5}',
    ),
    '{"org":[{"org":"x"}],"org":[{"org":"a","org":"A","index":-0,"NAME":1,"name":null}]}',
    '{"org":[{"founded":"many","founded":3,"name":4,"name":"n","extra":{"org":[1,{"a":"}"}]}}]}',
    '{"o\\u0072g":[{"name":"\\u0022 \\" \\\\\\" \\/ \\ud83c\\udf3f \\\\u0041"}]}',
    *("", " ", "null", "[]", "5", '"org"', "<html>", BOM + "{}", "{'org':[]}"),
    *("{} x", "{}{}", "{}}", '{},"end":null}}', '{"org":[{"x":NaN}]}'),
    *(
        '{"org":5}',
        '{"org":{}}',
        '{"org":""}',
        '{"org":[[]]}',
        '{"org":[{},null]}',
        '{"org":[{"org":"a"},]}',
    ),
    *(
        '{"org":[{"org":"a"},5,{}]}',
        '{"org":[{"org":"a"}{"org":"b"}]}',
        '{"org":[{"org":"a"}],}',
    ),
    *(
        f'{{"org":[{{"org":"a"}},{{"name":{bad}}}]}}'
        for bad in ("5", "true", "{}", '["x"]', '"\t"', '"\\x"')
    ),
    *(
        f'{{"org":[{{}},{{"noEmp":{bad}}}]}}'
        for bad in ('"5"', '""', "5.0", "1e3", "05", "+5", "true", "2147483648")
    ),
    ' {\n"org"\t: [ {"name":"🌿},{"} , {"org":"b","x":{"y":[{}]}}',
    '{"x":1,"org":[{"org":"a"},{"org":"b',
    *(
        '{"org":5,"org":[{"org":"a"}]}',
        '{"org":[{"org":"a"},5],"org":[{"org":"b"}]}',
        '{"org":5,"org":[{"org":5}]}',
    ),
]

REFERENCE_LIST_VERSIONS = [
    '{"Ctry":{"Benin":3,"Chad":0},"Ind":{"Glass":1}}',
    '{"Ctry":{"Benin":1.5}}',
    '{"Ctry":{"Benin":3,"":1},"ind":{"Glass":1}}',
    "{}",
    *(
        '{"Ctry":5,"Ctry":{"Chad":"many","Chad":2}}',
        '{"Ind":null,"Ind":{"Glass":null,"Glass":2}}',
    ),
    '{"Ind":{"x":1},"Ctry":{"Chad":1,"a\\"b\\\\":1,"Chad":9223372036854775807,"🌍":-1},"Ind":{"Plastics":0," ":2}}',
    *(
        '{"Ctry":null}',
        '{"Ctry":{"Benin":null}}',
        '{"Other":[]}',
        '{"Ctry":{"Benin":"3"}}',
        '{"Ctry":{}} x',
        "",
        "[]",
    ),
    '{"Ctry":{"Benin":9223372036854775808}}',
]


def random_record(rng, key=None):
    if key is None:
        key = HOT_KEY if rng.random() < 1 / 3 else rng.choice(KEYS)
    website = (
        rng.choice(SITES)
        if rng.random() < 0.3
        else f"https://h{rng.randrange(40)}.example/"
    )
    description = rng.choice(TEXTS) if rng.random() < 0.98 else 'word, "' * 3000
    idx, founded, no_emp = rng.choices(INTEGERS, k=3)
    return Record(
        idx,
        key,
        rng.choice(NAMES),
        website,
        rng.choice(COUNTRIES),
        description,
        founded,
        rng.choice(INDUSTRIES),
        no_emp,
    )


def _inject_nulls(rng, values):
    return [None if not value and rng.random() < 0.5 else value for value in values]


def _random_timestamp(rng):
    """Return a timestamp around a spring-forward DST transition, or occasionally None."""
    return (
        None
        if rng.random() < 0.05
        else datetime(2024, 3, 10) + timedelta(minutes=10 * rng.randrange(30))
    )


def _make_csv_lines(rng):
    def random_lines(count, extra_fields=()):
        return [csv_line([*random_record(rng), *extra_fields]) for _ in range(count)]

    def make_numeric_lines(*numbers):
        return [
            f"{number},n{i},,,,,{number},,{number}" for i, number in enumerate(numbers)
        ]

    invalid_integers = (
        "",
        " 5",
        "5 ",
        "5.0",
        "1e3",
        "+",
        "٥",
        '"5\n"',
        "9223372036854775808",
    )
    files = [
        ["", CSV_HEADER, *random_lines(60), "", *random_lines(5)],
        [CSV_HEADER + ",Extra", *random_lines(8, ["x,y"])],
        [
            '"Index"' + CSV_HEADER[5:],
            *make_numeric_lines(
                "+5", "-0", "007", '"12"', 2**31, 2**32 + 1, 2**63 - 1, -(2**63)
            ),
        ],
        [BOM + CSV_HEADER, *random_lines(3)],
        random_lines(4),
        ["", ""],
        ["too,short"],
        ["too,short", *random_lines(2)],
        ['"' + CSV_HEADER, *random_lines(1)],
        [
            CSV_HEADER,
            *random_lines(2),
            '1,a"b,,,,,1,,1',
            '1,"a"b,,,,,1,,1',
            '1,a,,,,,1,,"1',
            " ",
            "1,a,,,,,1,,1,",
            *random_lines(2),
        ],
        [
            CSV_HEADER,
            *(f"1,a,,,,,{text},,x" for text in invalid_integers),
            "x,a,,,,,x,,1",
            "1,a,,,,,1,,x",
        ],
    ]
    file_indices = [file_index for file_index, file in enumerate(files) for _ in file]
    rng.shuffle(file_indices)
    return [
        (3 * i - 50, -file_index, files[file_index].pop(0))
        for i, file_index in enumerate(file_indices)
    ]


def _make_feed_rows(rng):
    rows = []
    hot_key_records = [random_record(rng, HOT_KEY) for _ in range(2)]
    for i in range(300):
        record = (
            rng.choices(hot_key_records, [5, 1])[0]
            if rng.random() < 0.4
            else random_record(rng, rng.choice(KEYS[1:40]))
        )
        row = (
            2**60 + 7 * i if i % 50 else -i,
            _random_timestamp(rng),
            *_inject_nulls(rng, record),
        )
        rows += [row] * rng.choice([1, 1, 1, 3])
    return rows + [rows[17]] * 100


def build(seed=0):
    """Generate shuffled rows for every table, keyed by table name."""
    rng = random.Random(seed)

    def random_messages(count):
        return [encode(random_record(rng)) for _ in range(count)]

    def assign_ids(values):
        return [(10 * i - 20, value) for i, value in enumerate(values)]

    edge_case_files = [
        b"",
        b"\x0a",
        b"\x0a\x00",
        b"\x10\x01" + frame(_SAMPLE_MESSAGE) + b"\x12\x01\xff",
        frame(_SAMPLE_MESSAGE) + b"\x00",
    ]
    list_files = (
        [frame(*random_messages(count)) for count in (40, 1, 9)]
        + edge_case_files
        + [frame(_SAMPLE_MESSAGE, message) for message in EDGE_CASE_MESSAGES]
    )
    map_files = [
        frame(*(entry(rng.choice(KEYS), message) for message in random_messages(count)))
        for count in (40, 9)
    ]
    map_files += [
        frame(entry("a", _SAMPLE_MESSAGE), entry(f"odd{i}", message))
        for i, message in enumerate(EDGE_CASE_MESSAGES)
    ]
    map_files += [
        b"",
        b"\x0a\x05",
        frame(b"\x0a\x01\xff"),
        frame(b"\x12\x05" + _SAMPLE_MESSAGE + b"\x0a\x01z", b"\x0a\x01A", b""),
    ]
    map_files += [
        frame(entry("a", first_value) + b"\x12\x05" + _SAMPLE_MESSAGE)
        for first_value in (b"\x12\x01\xff", b"\x48\x07")
    ]
    shard_files = [
        (fnv1a(key) % 32, frame(encode(random_record(rng, key))))
        for key in rng.choices(KEYS, k=70) + KEYS[:3]
    ]
    shard_files += [
        (shard, frame(*random_messages(12))) for shard in (2, 5, 40, -1)
    ] + [(12, file) for file in list_files[3:]]
    entries = {
        key: encode(random_record(rng, rng.choice([key, key, None])))
        for key in KEYS[::2]
    }
    entries |= {f"key{i}": message for i, message in enumerate(EDGE_CASE_MESSAGES)} | {
        "": b"",
        "a": EDGE_CASE_MESSAGES[6],
    }
    documents = [
        encode_envelope(
            *(random_record(rng) for _ in range(count)),
            ensure_ascii=count % 2,
            indent=count % 3 or None,
        )
        for count in (50, 1, 2, 9)
    ]
    probe_keys = [*KEYS, *[HOT_KEY] * 25, None, "missing", "Missing"]
    tables = {
        "csv_lines": _make_csv_lines(rng),
        "json_docs": assign_ids(
            [*EDGE_CASE_DOCUMENTS, *documents, documents[1], documents[0][:-900]]
        ),
        "org_feed": _make_feed_rows(rng),
        "org_store": [
            Record(*_inject_nulls(rng, random_record(rng)))._replace(org=key)
            for key in KEYS[:30] + KEYS[35:]
        ],
        "kv_entries": list(entries.items()),
        "list_files": assign_ids(list_files),
        "map_files": assign_ids(map_files),
        "shard_files": [(file_id, *file) for file_id, file in assign_ids(shard_files)],
        "key_probes": [
            (
                probe_id,
                probe_id % 7 // 2,
                _random_timestamp(rng),
                rng.choice(probe_keys),
            )
            for probe_id in range(300)
        ],
        "val_lists": assign_ids(REFERENCE_LIST_VERSIONS),
        "domain_values": [
            *(
                ("Ctry", value, n)
                for value, n in (
                    ("Benin", 3),
                    ("BENIN ", 3),
                    ("Chad", 0),
                    ("Chap", 9),
                    ("", 1),
                )
            ),
            *(
                ("Ind", value, n)
                for value, n in (("Plastics", 4), ("Glass", 0), ("  ", 1))
            ),
            ("Other", "Chat", 7),
        ],
    }
    tables["org_submissions"] = [
        (submission_id, *record)
        for submission_id, record in enumerate(tables["org_store"] * 2)
    ]
    return {name: rng.sample(rows, len(rows)) for name, rows in tables.items()}


def write_table(path, name, rows):
    schema = pa.schema(SCHEMAS[name].items())
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema),
        path,
    )


def write(output_dir, tables):
    """Write each table as a directory of two Parquet files."""
    for name, rows in tables.items():
        for part in range(2):
            write_table(
                output_dir / f"{name}.parquet" / f"part-{part}.parquet",
                name,
                rows[part::2],
            )
    return str(output_dir)


def write_feed(path, records):
    """Write ``records`` as a feed with increasing sequence numbers and return its path."""
    write_table(
        path, "org_feed", [(seq, None, *record) for seq, record in enumerate(records)]
    )
    return str(path)
