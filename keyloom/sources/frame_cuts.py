"""Split a large binary list or map at frame boundaries, even though the format has no sync markers.

Blocks are scanned speculatively in parallel, following length prefixes from the first few candidate frame starts.
An incorrect chain of fields soon fails to parse or converges with the correct one. Each block reports only
(field offset, end offset, frame count) entries, so a wrong candidate affects performance but never correctness.
The correct chain is assembled from these entries, starting at offset 0. Where no entry applies, fields are scanned
sequentially up to the next checkpoint offset (waypoint).
"""

import re
from collections.abc import Iterable, Iterator
from itertools import chain, islice

import pyarrow as pa

from keyloom.functions.wire_decoding import WireFault, field_end, pass_fields
from keyloom.functions.wire_encoding import FRAME_TAG
from keyloom.sources.filesystem import File, open_file
from keyloom.sources.whole_files import Block, SplitStrategy, FileSplit

_FRAME_START = re.compile(re.escape(bytes([FRAME_TAG])))

# The tag and the length each take at most ten bytes.
_HEADER_BYTES = 20

# Maximum chains reported per block. A chain counts only if it reaches the block end or spans the shortest stride.
_CHAINS = 64

# Checkpoints are dense at the start of a block, where the correct chain enters it, and sparser later.
_SHORTEST_STRIDE = 1 << 10
_LONGEST_STRIDE = 1 << 16


def _next_waypoint(pos: int, block_size: int) -> int:
    """Return the next checkpoint. Converged chains share the first field after it, so only that field is cached."""
    stride = min(max(1 << pos.bit_length(), _SHORTEST_STRIDE), _LONGEST_STRIDE)
    return min(pos - pos % stride + stride, block_size)


def _summarize_block(file: File, start: int, end: int) -> list[tuple[int, int, int]]:
    """Return (field offset, chain end offset, frame count) for candidate field starts in the block."""
    with open_file(file.uri) as stream:
        block = stream.read_at(end - start + _HEADER_BYTES, start)
    view = memoryview(block)
    block_size = end - start
    chain_cache = {}

    def try_cache_chain(candidate: int) -> bool:
        pos, segments = candidate, []
        while pos < block_size and pos not in chain_cache:
            next_pos, count = pass_fields(
                view, pos, _next_waypoint(pos, block_size), file.size - start
            )
            if next_pos == pos:
                break
            segments.append((pos, count))
            pos = next_pos
        chain_end, total_frames = chain_cache.get(pos, (pos, 0))
        if chain_end < min(candidate + _SHORTEST_STRIDE, block_size):
            return False
        for offset, count in reversed(segments):
            total_frames += count
            chain_cache[offset] = chain_end, total_frames
        return True

    candidates = chain(
        [0], (match.start() for match in _FRAME_START.finditer(block, 1, block_size))
    )
    list(islice(filter(try_cache_chain, candidates), _CHAINS))
    return [
        (start + offset, start + chain_end, count)
        for offset, (chain_end, count) in chain_cache.items()
    ]


def _pieces(file: File, blocks: Iterable[Block]) -> Iterator[FileSplit]:
    """Yield a split for each block in which a field starts. The last split ends shortly after any framing error."""
    pos = record_count = 0
    with open_file(file.uri) as stream:
        for block in blocks:
            chain_cache = {
                offset: (chain_end, count) for offset, chain_end, count in block.summary
            }
            split = FileSplit(file.uri, pos, pos, record_count)
            while pos < block.end:
                stop_offset = block.start + _next_waypoint(
                    pos - block.start, block.end - block.start
                )
                try:
                    pos, count = chain_cache.get(pos) or _walk(stream, pos, stop_offset)
                except _CorruptField as error:
                    yield split._replace(end=error.shown_by)
                    return
                record_count += count
            if pos > split.start:
                yield split._replace(end=pos)


class _CorruptField(Exception):
    """Raised for a corrupt field. The bytes before offset ``shown_by`` are enough to detect the corruption."""

    def __init__(self, end_offset: int):
        super().__init__(end_offset)
        self.shown_by = end_offset


def _walk(stream: pa.NativeFile, pos: int, stop_offset: int) -> tuple[int, int]:
    """Skip at least one field and count the frames. Only groups, which have no length prefix, need a larger read."""
    read_size = stop_offset - pos + _HEADER_BYTES
    remaining_bytes = stream.size() - pos
    while True:
        buffer = memoryview(stream.read_at(read_size, pos))
        consumed_bytes, count = pass_fields(
            buffer, 0, stop_offset - pos, remaining_bytes
        )
        if consumed_bytes:
            return pos + consumed_bytes, count
        try:
            field_end(buffer, 0)
        except WireFault as error:
            if not error.needed or error.needed > remaining_bytes:
                raise _CorruptField(pos + len(buffer)) from error
            read_size = error.needed + len(buffer)


BETWEEN_FRAMES = SplitStrategy(_summarize_block, _pieces)
