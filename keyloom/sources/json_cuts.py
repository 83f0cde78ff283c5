"""Split a large JSON file by scanning only its quotes, brackets and commas.

Each split is wrapped to form a complete document. All splits are valid if and only if the file is, and together they
contain its records. Split points fall between elements of the ``org`` array, or at any depth within other members.

Blocks are scanned in parallel, without knowing their initial depth or whether they start inside a string or after a
backslash. Only the outermost nesting levels matter, so each block is summarized for the few distinct start states.
A sequential pass then selects the summary that matches each block's actual start state.
"""

import re
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from keyloom.operators.envelopes import ENVELOPE_OPEN
from keyloom.sources.filesystem import File, open_file
from keyloom.sources.whole_files import Block, SplitStrategy, FileSplit

_SPACE = b" \t\r\n"
_RECORDS_NAME = re.compile(rb'"(?:o|\\u006[fF])(?:r|\\u0072)(?:g|\\u0067)"')
_LONGEST_NAME = 20
_IN_RECORDS = b"{["
_CLOSERS = bytes.maketrans(b"{[", b"}]")

# Depths 0 to 2 hold the document, its members and their elements. For blocks that stay deeper, depth is irrelevant.
_INNER_DEPTH = 3

# Summaries with more unclosed brackets than this are dropped. If one is needed later, its block is rescanned.
_MOST_OPENED = 1024

# Per-byte lookup tables: whether the byte is a structural token, and how it changes the nesting depth.
_IS_PUNCTUATION = bytes(byte in b'"{}[],' for byte in range(256))
_NESTING = np.array([(byte in b"{[") - (byte in b"}]") for byte in range(256)], np.int8)


class _Comma(NamedTuple):
    """A comma, with the count of outer brackets ``closed`` and the brackets ``opened`` before it in its block."""

    offset: int
    closed: int
    opened: str
    elements: int
    between_objects: bool


class _BlockSummary(NamedTuple):
    """A block's structure for a given start state. Members are identified by offset, and -1 means not found.

    ``end`` is the document's end offset. ``member`` is the last member starting in the block, and ``records_member``
    is the last one named ``org``. ``elements`` counts the commas between the last member's elements. ``leading_end``
    is the end of the last object element before any member separator. ``parts_members`` flags such a separator.
    """

    closed: int
    opened: str
    end: int
    member: int
    records_member: int
    elements: int
    leading_end: int
    parts_members: bool
    last_comma: _Comma | None
    last_element_comma: _Comma | None


class _SplitPoint(NamedTuple):
    """A comma to split at, with its open ``brackets``, top-level ``member`` offset and preceding ``elements`` count."""

    offset: int
    brackets: bytes
    member: int
    elements: int
    between_objects: bool


def _peek_text(stream: pa.NativeFile, offset: int) -> bytes:
    """Read the first few bytes from ``offset``, skipping leading whitespace."""
    text = b""
    while len(text) < _LONGEST_NAME and (chunk := stream.read_at(4096, offset)):
        text = (text + chunk).lstrip(_SPACE)
        offset = offset + len(chunk)
    return text


class _MaskedBlock:
    """A block with escaped backslashes and quotes masked, and its structural tokens, including any inside strings."""

    def __init__(self, stream: pa.NativeFile, start: int, end: int, escaped: bool):
        self.stream, self.start = stream, start
        raw = b"\\" * escaped + stream.read_at(end - start, start)
        self.bytes = raw.replace(b"\\\\", b"__").replace(b'\\"', b"__")[escaped:]
        self.places = np.flatnonzero(
            np.frombuffer(self.bytes.translate(_IS_PUNCTUATION), bool)
        )
        self.marks = np.frombuffer(self.bytes, np.uint8)[self.places]
        self.is_quote = self.marks == ord('"')
        self.after_odd_quotes = np.logical_xor.accumulate(self.is_quote)

    def names_records(self, place: int) -> bool:
        """Return whether the member name after the token at block offset ``place`` is ``org``."""
        name = self.bytes[place + 1 : place + 100].lstrip(_SPACE)
        if len(name) < _LONGEST_NAME:
            name = _peek_text(self.stream, self.start + place + 1)
        return bool(_RECORDS_NAME.match(name))


class _BlockStructure:
    """A block's brackets and commas outside strings, with the depth after each relative to the block start."""

    def __init__(self, text: _MaskedBlock, in_string: bool):
        is_unquoted = ~text.is_quote & (text.after_odd_quotes == in_string)
        self._text = text
        self._places = text.places[is_unquoted]
        self._marks = text.marks[is_unquoted]
        self._may_name = np.append(text.is_quote, True)[1:][is_unquoted]
        self._rises = np.cumsum(_NESTING[self._marks], dtype=np.int32)
        self.lowest = int(self._rises.min(initial=0))
        self.exit_state = _state(
            text.bytes.endswith(b"\\"), in_string != text.is_quote.sum() % 2
        )

    def reading(self, start_depth: int) -> _BlockSummary:
        """Summarize the block, assuming ``start_depth`` brackets are open at its start."""
        document_ends = np.flatnonzero(self._rises == -start_depth)[:1]
        num_tokens = document_ends.min(initial=len(self._marks))
        tokens = self._marks[:num_tokens]
        depths = self._rises[:num_tokens] + start_depth
        is_comma = tokens == ord(",")
        is_top_level = depths == 1
        is_element = depths == 2
        member_commas = np.flatnonzero(is_top_level & is_comma)
        starts = np.flatnonzero(is_top_level & (is_comma | (tokens == ord("{"))))
        org_starts = (
            i
            for i in starts[self._may_name[starts]][::-1]
            if self._text.names_records(int(self._places[i]))
        )
        leading_ends = np.flatnonzero(
            (is_element & (tokens == ord("}")))[: member_commas.min(initial=num_tokens)]
        )
        is_comma[: starts.max(initial=0)] = False
        is_element_comma = is_comma & is_element
        return _BlockSummary(
            *self._brackets_after(num_tokens),
            end=self._last_offset(document_ends, 1),
            member=self._last_offset(starts),
            records_member=next((self._last_offset([i]) for i in org_starts), -1),
            elements=int(is_element_comma.sum()),
            leading_end=self._last_offset(leading_ends, 1),
            parts_members=bool(len(member_commas)),
            last_comma=self._last_comma(is_comma, is_element_comma),
            last_element_comma=self._last_comma(is_element_comma, is_element_comma),
        )

    def _last_offset(self, indices: np.ndarray | list[int], delta: int = 0) -> int:
        return (
            self._text.start + int(self._places[indices[-1]]) + delta
            if len(indices)
            else -1
        )

    def _brackets_after(self, num_tokens: int) -> tuple[int, str]:
        """Return how many outer brackets the first ``num_tokens`` tokens close, and which brackets they leave open."""
        bracket_indices = np.flatnonzero(self._marks[:num_tokens] != ord(","))
        tokens = self._marks[bracket_indices]
        depths = self._rises[bracket_indices]
        unmatched = (_NESTING[tokens] > 0) & (
            depths == np.minimum.accumulate(depths[::-1])[::-1]
        )
        return -int(depths.min(initial=0)), tokens[unmatched].tobytes().decode()

    def _last_comma(
        self, is_candidate: np.ndarray, is_element_comma: np.ndarray
    ) -> _Comma | None:
        """Find the last candidate comma with a token on each side, so that its neighbours are within the block."""
        block, positions = self._text.bytes, self._places
        for i in np.flatnonzero(is_candidate[1:-1])[-1:] + 1:
            before = block[positions[i - 1] : positions[i]].rstrip(_SPACE)[-1:]
            after = block[positions[i] + 1 : positions[i + 1] + 1].lstrip(_SPACE)[:1]
            if before not in b"{[":
                num_elements = int(is_element_comma[: i + 1].sum())
                return _Comma(
                    self._last_offset([i]),
                    *self._brackets_after(i),
                    num_elements,
                    before + after == b"}{",
                )
        return None


def _state(escaped: bool, in_string: bool) -> str:
    """Encode the scanner state at a block boundary: a pending backslash, an open quote, both or neither."""
    return "\\" * bool(escaped) + '"' * bool(in_string)


def _summarize_block(
    file: File, start: int, end: int
) -> dict[str, tuple[str, int, list[_BlockSummary | None]]]:
    """Map each start state to (exit state, minimum relative depth, summaries indexed by minimum absolute depth)."""

    def drop_if_too_deep(summary: _BlockSummary) -> _BlockSummary | None:
        parts = filter(None, (summary, summary.last_comma, summary.last_element_comma))
        return (
            summary if all(len(part.opened) <= _MOST_OPENED for part in parts) else None
        )

    results_by_state = {}
    with open_file(file.uri) as stream:
        for escaped in {False, start > 0 and stream.read_at(1, start - 1) == b"\\"}:
            text = _MaskedBlock(stream, start, end, escaped)
            for in_string in (False, True):
                structure = _BlockStructure(text, in_string)
                summaries = [
                    drop_if_too_deep(structure.reading(min_depth - structure.lowest))
                    for min_depth in range(_INNER_DEPTH + 1)
                ]
                results_by_state[_state(escaped, in_string)] = (
                    structure.exit_state,
                    structure.lowest,
                    summaries,
                )
    return results_by_state


class _FileStructure:
    """A file's JSON structure, built from the summary that matches each block's actual start state."""

    def __init__(self, file: File, blocks: Iterable[Block]):
        self.cuts: list[_SplitPoint] = []
        self.end = self.records_member = self._member = -1
        self.leading_elements_end = self._elements = 0
        self._brackets = b""
        self._state = _state(False, False)
        self._in_first_member = True
        with open_file(file.uri) as stream:
            if _peek_text(stream, 0).startswith(b"{"):
                for block in blocks:
                    self._advance(self._true_reading(stream, block))
                    if self.end > 0:
                        break
            self.is_one_object = self.end > 0 and not _peek_text(stream, self.end)

    def _true_reading(self, stream: pa.NativeFile, block: Block) -> _BlockSummary:
        state, depth = self._state, len(self._brackets)
        self._state, min_relative_depth, summaries = block.summary[state]
        if depth + min_relative_depth >= 0 and (
            summary := summaries[min(depth + min_relative_depth, _INNER_DEPTH)]
        ):
            return _BlockSummary(*summary)
        return _BlockStructure(
            _MaskedBlock(stream, block.start, block.end, "\\" in state), '"' in state
        ).reading(depth)

    def _advance(self, summary: _BlockSummary) -> None:
        if self._in_first_member:
            self.leading_elements_end = max(
                self.leading_elements_end, summary.leading_end
            )
            self._in_first_member = not summary.parts_members
        if summary.member >= 0:
            self._member, self._elements = summary.member, 0
        self.end, self.records_member = summary.end, max(
            self.records_member, summary.records_member
        )
        brackets = self._open_at(summary)
        in_records = self._member == self.records_member and not brackets.startswith(
            b"{{"
        )
        if comma_fields := (
            summary.last_element_comma if in_records else summary.last_comma
        ):
            comma = _Comma(*comma_fields)
            num_elements = self._elements + comma.elements
            self.cuts.append(
                _SplitPoint(
                    comma.offset,
                    self._open_at(comma),
                    self._member,
                    num_elements,
                    comma.between_objects,
                )
            )
        self._brackets, self._elements = brackets, self._elements + summary.elements

    def _open_at(self, place: _BlockSummary | _Comma) -> bytes:
        return (
            self._brackets[: len(self._brackets) - place.closed] + place.opened.encode()
        )


def _envelope_splits(file: File, blocks: Iterable[Block]) -> Iterator[FileSplit]:
    """Yield about one split per block, or one invalid zero-length split if the file is clearly not a single object."""
    structure = _FileStructure(file, blocks)
    if not structure.is_one_object:
        yield FileSplit(file.uri, 0, 0, 0, head=b"{")
        return
    split = FileSplit(file.uri, 0, structure.end, 0)
    for point in structure.cuts:
        # The last ``org`` member takes precedence, so earlier splits override theirs with null.
        null_override = (
            b',"org":null' if point.offset <= structure.records_member else b""
        )
        yield split._replace(
            end=point.offset,
            tail=point.brackets[:0:-1].translate(_CLOSERS) + null_override + b"}",
        )
        if point.member != structure.records_member or point.brackets != _IN_RECORDS:
            split = FileSplit(
                file.uri,
                point.offset,
                structure.end,
                0,
                point.brackets.replace(b"{", b'{"":') + b"0",
            )
        elif point.between_objects:
            split = FileSplit(
                file.uri,
                point.offset + 1,
                structure.end,
                point.elements,
                ENVELOPE_OPEN.encode(),
            )
        else:
            split = FileSplit(
                file.uri,
                point.offset,
                structure.end,
                point.elements,
                ENVELOPE_OPEN.encode() + b"{}",
            )
    yield split


def _leading_splits(file: File, blocks: Iterable[Block]) -> Iterator[FileSplit]:
    """Yield unterminated splits covering the first member's elements, up to the last one that may be complete."""
    structure = _FileStructure(file, blocks)
    split = FileSplit(file.uri, 0, structure.leading_elements_end, 0)
    for point in structure.cuts:
        if point.offset >= structure.leading_elements_end:
            break
        yield split._replace(end=point.offset)
        split = FileSplit(
            file.uri,
            point.offset + 1,
            split.end,
            point.elements,
            ENVELOPE_OPEN.encode(),
        )
    yield split


INTO_ENVELOPES = SplitStrategy(_summarize_block, _envelope_splits)
INTO_LEADING_ELEMENTS = SplitStrategy(_summarize_block, _leading_splits)
