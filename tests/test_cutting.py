"""Tests that splitting large files preserves their records and corruption status. Corrupt inputs are synthetic."""

import json
import random
from contextlib import contextmanager
from types import SimpleNamespace

import pytest
from keyloom.sources import frame_cuts, json_cuts
from keyloom.sources.filesystem import File, open_file
from keyloom.sources.frame_cuts import BETWEEN_FRAMES
from keyloom.sources.json_cuts import INTO_ENVELOPES, INTO_LEADING_ELEMENTS
from keyloom.sources.whole_files import Block
from tests.odd_tables import EDGE_CASE_DOCUMENTS, random_record
from tests.plain_codecs import encode, entry, encode_envelope, frame, parse_envelope


def skimmed(splitter, file, block_size):
    """Scan the file's blocks, round-tripping each summary through JSON to match the output of the scan tasks."""
    spans = [
        (start, min(start + block_size, file.size))
        for start in range(0, file.size or 1, block_size)
    ]
    return [
        Block(*span, json.loads(json.dumps(splitter.skim(file, *span))))
        for span in spans
    ]


def stored(tmp_path, content):
    (tmp_path / "file").write_bytes(content)
    return File(f"file:{tmp_path}/file", len(content))


def split_content(tmp_path, splitter, content, block_size):
    file = stored(tmp_path, content)
    splits = splitter.follow(file, skimmed(splitter, file, block_size))
    return [
        (
            split.records_before,
            split.head + content[split.start : split.end] + split.tail,
        )
        for split in splits
    ]


def random_document(rng):
    def random_array():
        records = (random_record(rng, "k") for _ in range(rng.randrange(4)))
        return encode_envelope(
            *(
                record._replace(description=record.description[:20])
                for record in records
            )
        )[8:-1]

    value_factories = [
        random_array,
        random_array,
        lambda: f'{{"a":{random_array()},"b":[[1,2],3,{{}}]}}',
        lambda: "[1,2,3,4]",
        lambda: "null",
    ]
    names = ['"org"', ' "org"\n', '"\\u006Frg"', '"other"', '"\\\\u006frg"']
    body = f"{{{','.join(f'{rng.choice(names)}:{rng.choice(value_factories)()}' for _ in range(rng.randrange(4)))}}}"
    delimiter_offsets = [
        offset for offset, character in enumerate(body) if character in '{}[],"'
    ]
    offset = rng.choice(delimiter_offsets)
    return rng.choice(
        [
            body,
            body[:offset]
            + rng.choice(["", *'{}[],"\\'])
            + body[offset + rng.randrange(2) :],
        ]
    )


def test_envelope_splits_parse_same_as_whole_document(tmp_path):
    rng = random.Random(0)
    for body in [*EDGE_CASE_DOCUMENTS, *(random_document(rng) for _ in range(1500))]:
        records = []
        for records_before, split in split_content(
            tmp_path, INTO_ENVELOPES, body.encode(), rng.randrange(8, 150)
        ):
            if (split_records := parse_envelope(split.decode())) is None:
                records = None
                break
            records += enumerate(split_records, records_before)
        expected = parse_envelope(body)
        assert records == (
            None if expected is None else list(enumerate(expected))
        ), body


@pytest.mark.parametrize("cut", [INTO_ENVELOPES, INTO_LEADING_ELEMENTS])
@pytest.mark.parametrize(
    "shape",
    [
        '{"org":@,"org":@}',
        '{"x":{"y":[@]},"org":[]}',
        '{"org":@}{"org":@}',
        '{"org":[{},{"a":[@',
        "@",
        '{"org":[{},"@',
    ],
)
def test_split_size_is_bounded_for_any_json_shape(tmp_path, cut, shape):
    content = shape.replace(
        "@", json.dumps([{"index": i} for i in range(3000)])
    ).encode()
    assert (
        max(len(split) for _, split in split_content(tmp_path, cut, content, 1000))
        < 2200
    )


def test_large_frame_stays_in_one_split_and_length_past_eof_is_ignored(tmp_path):
    small_frame = frame(b"\x08\x01")
    payload_length = 257 << 20
    with open(tmp_path / "sparse", "wb") as file:
        file.write(small_frame + b"\x0a\x80\x80\xc0\x80\x01")
        file.seek(payload_length, 1)
        file.write(small_frame * 1000)
    total_size = 1001 * len(small_frame) + 6 + payload_length

    def compute_splits(file_size):
        """Split using empty block summaries, forcing every length prefix to be read from the start of the file."""
        blocks = (
            Block(start, min(start + 1000, file_size), [])
            for start in range(0, file_size, 1000)
        )
        return list(
            BETWEEN_FRAMES.follow(File(f"file:{tmp_path}/sparse", file_size), blocks)
        )

    valid_splits = compute_splits(total_size)
    assert (valid_splits[0].end, valid_splits[1].records_before) == (
        payload_length + 10,
        2,
    ) and valid_splits[-1].end == total_size
    assert (
        valid_splits[-1].records_before
        + (total_size - valid_splits[-1].start) // len(small_frame)
        == 1002
    )
    with open(tmp_path / "sparse", "r+b") as file:
        file.truncate(payload_length)
    assert [split.end for split in compute_splits(payload_length)] == [1020]


def test_unknown_fields_between_frames_are_not_treated_as_corrupt(tmp_path):
    content = frame(b"") + b"\x10\x01" * 500 + frame(b"")
    assert (
        b"".join(
            split for _, split in split_content(tmp_path, BETWEEN_FRAMES, content, 101)
        )
        == content
    )


def random_list(rng):
    """Generate a possibly corrupt list mixing unknown fields, groups and frames of records, frames, newlines or noise."""
    field_factories = [
        lambda: frame(encode(random_record(rng))[:300]),
        lambda: frame(frame(*[b"\n\x01\n"] * rng.randrange(400))),
        lambda: frame(b"\n" * rng.randrange(3000)),
        lambda: frame(rng.randbytes(rng.randrange(200))),
        lambda: b"\x1b" + frame(*[b"in a group"] * rng.randrange(200)) + b"\x1c",
        lambda: rng.choice(
            [b"\x10\x0a", b"\x15\n\n\n\n", b"\x8a\x00\x01x", frame(b"")]
        ),
    ]
    content = b"".join(
        rng.choice(field_factories)() for _ in range(rng.randrange(1, 14))
    )
    offset = rng.randrange(len(content))
    return rng.choice(
        [
            content,
            content,
            content[:offset],
            content[:offset] + rng.randbytes(2) + content[offset:],
        ]
    )


@pytest.mark.parametrize(
    ("module", "cutting", "written"),
    [
        (
            json_cuts,
            INTO_ENVELOPES,
            lambda records: encode_envelope(*records, indent=1).encode(),
        ),
        (frame_cuts, BETWEEN_FRAMES, lambda records: frame(*map(encode, records))),
        (
            frame_cuts,
            BETWEEN_FRAMES,
            lambda records: frame(
                *(entry(record.org, encode(record)) for record in records)
            ),
        ),
    ],
    ids=["json", "list", "map"],
)
def test_no_task_reads_more_than_a_block(
    tmp_path, monkeypatch, module, cutting, written
):
    rng, bytes_read = random.Random(2), []

    @contextmanager
    def open_with_read_tracking(uri):
        def read_at(n_bytes, offset):
            bytes_read[-1] += n_bytes
            return stream.read_at(n_bytes, offset)

        bytes_read.append(0)
        with open_file(uri) as stream:
            yield SimpleNamespace(read_at=read_at, size=stream.size)

    file = stored(tmp_path, written([random_record(rng) for _ in range(6000)]))
    monkeypatch.setattr(module, "open_file", open_with_read_tracking)
    splits = list(cutting.follow(file, skimmed(cutting, file, file.size // 20 + 1)))
    assert (
        len(splits) >= 20
        and max(bytes_read) < file.size / 15
        and bytes_read[-1] < file.size / 100
    )
