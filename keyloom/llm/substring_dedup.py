"""Substring deduplication: hash every sliding window of words, count hashes across the corpus and remove repeats."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from keyloom.llm.columns import restore_passthrough_columns, alias_passthrough_columns
from keyloom.llm.corpus_counts import CountLookup, map_with_counts
from keyloom.llm.words import Words, to_list_array, generate_hash_key, sum_runs

_ADDED_COLUMNS_SCHEMA = (
    "n_words long, n_removed long, removed array<struct<start: long, end: long>>"
)


def remove_repeated_passages(docs: DataFrame, window_words: int = 35) -> DataFrame:
    """Remove from ``text`` every word covered by a window of ``window_words`` words that occurs more than once.

    All occurrences are removed, including repeats within a document, and duplicates are detected on the original
    input. Words are compared without normalisation, ignoring the whitespace between them. Windows are compared by
    64-bit Rabin-Karp hash, so among n windows each has a false positive probability of about n / 10^19. Each run
    uses a new hash key. A very long text is loaded in full, as a single batch in one task.

    Returns one row per input row, with ``n_words`` (before removal), ``n_removed`` and ``removed``, the maximal
    intervals [``start``, ``end``) of zero-based word positions. These overwrite columns of the same names; other
    columns pass through, including nulls. Remaining text keeps its formatting. Null, empty and short texts are
    unchanged. Duplicate rows count as repeats like any others, and empty input produces empty output.
    """
    if window_words < 1:
        raise ValueError(f"window_words must be positive, not {window_words}")
    aliased_docs = alias_passthrough_columns(docs, "text")
    added_schema = StructType.fromDDL(_ADDED_COLUMNS_SCHEMA)
    key = generate_hash_key()

    def hash_windows(batch: pa.RecordBatch) -> np.ndarray:
        return Words.of(batch["text"], key=key).windows(window_words)[0]

    def deduplicate_batch(
        batch: pa.RecordBatch, lookup_counts: CountLookup
    ) -> pa.RecordBatch:
        words = Words.of(batch["text"], key=key)
        hashes, positions = words.windows(window_words)
        offsets, starts, ends = _merge_intervals(
            positions[lookup_counts(hashes) > 1], window_words, words.offsets
        )
        updated_columns = {
            "text": _remove_intervals(batch["text"], offsets, starts, ends),
            "n_words": words.counts,
            "n_removed": sum_runs(ends - starts, offsets),
            "removed": to_list_array(
                offsets, pa.StructArray.from_arrays([starts, ends], ["start", "end"])
            ),
        }
        return pa.record_batch(
            dict(zip(batch.column_names, batch.columns)) | updated_columns
        )

    result = map_with_counts(
        aliased_docs,
        hash_windows,
        deduplicate_batch,
        StructType(aliased_docs.schema.fields + added_schema.fields),
    )
    return restore_passthrough_columns(result, docs, *added_schema.names)


def _merge_intervals(
    positions: np.ndarray, width: int, text_offsets: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Merge overlapping or adjacent windows within each text. ``positions`` must be in ascending order.

    Returns the offsets of each text's intervals, and the interval starts and ends relative to that text.
    """
    text_ids = np.searchsorted(text_offsets, positions, "right") - 1
    is_boundary = np.ones(len(positions) + 1, bool)
    is_boundary[1:-1] = (np.diff(positions) > width) | (np.diff(text_ids) > 0)
    local_positions = positions - text_offsets[text_ids]
    offsets = np.searchsorted(text_ids[is_boundary[:-1]], np.arange(len(text_offsets)))
    return (
        offsets,
        local_positions[is_boundary[:-1]],
        local_positions[is_boundary[1:]] + width,
    )


def _remove_intervals(
    texts: pa.Array, offsets: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> pa.Array:
    has_intervals = np.diff(offsets) > 0
    intervals = {
        row: slice(offsets[row], offsets[row + 1])
        for row in np.flatnonzero(has_intervals)
    }
    cleaned = [
        _remove_words(texts[row].as_buffer(), starts[span], ends[span])
        for row, span in intervals.items()
    ]
    return pc.replace_with_mask(
        texts,
        has_intervals,
        pa.array(cleaned, pa.binary()).view(pa.string()).cast(texts.type),
    )


def _remove_words(text: pa.Buffer, starts: np.ndarray, ends: np.ndarray) -> bytes:
    """Remove the given word intervals along with their trailing whitespace."""
    data = np.frombuffer(text, np.uint8)
    is_whitespace = np.concatenate(
        [[True], (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))]
    )
    word_starts = np.append(
        np.flatnonzero(is_whitespace[:-1] & ~is_whitespace[1:]), len(data)
    )
    retained_ranges = zip([0, *word_starts[ends]], [*word_starts[starts], len(data)])
    return b"".join(data[start:end].tobytes() for start, end in retained_ranges)
