"""Zero-copy access to the bytes of Arrow string and binary arrays."""

import numpy as np
import pyarrow as pa


def get_bytes_and_offsets(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the byte buffer and offsets of ``values``, where value ``i`` is ``bytes[offsets[i]:offsets[i + 1]]``."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(
        offsets, np.int64, count=len(values) + 1, offset=8 * values.offset
    )
    return np.frombuffer(data or b"", np.uint8), offsets


def gather_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """Gather the sorted, non-overlapping byte ranges ``data[starts[i]:ends[i]]`` into one binary array."""
    if not len(starts):
        return pa.array([], pa.large_binary())
    # View the buffer as alternating ranges and gaps, then take every other segment to get the ranges.
    offsets = np.column_stack([starts, ends]).ravel()
    segments = pa.Array.from_buffers(
        pa.large_binary(),
        len(offsets) - 1,
        [None, pa.py_buffer(offsets), pa.py_buffer(data)],
    )
    return segments.take(np.arange(0, len(offsets), 2))
