"""Vectorised extraction of words, sliding windows and shingles from batches of texts, as flat arrays.

A word is a run of characters other than ASCII whitespace. A null text has no words. Words and word sequences are
compared by 64-bit hash, with a collision probability of about one in 10^19 per pair. For adversarial input this
holds only if the attacker does not know the key, and the hash is not cryptographic.
"""

import secrets
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from keyloom.functions.buffers import get_bytes_and_offsets

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
WHITESPACE_PATTERN = r"[\x20\x09-\x0D]+"

# A task processes this many bytes of text at a time, or a single text if that is longer.
SLICE_BYTES = 4 << 20

_RABIN_KARP_BASE = 0x9E3779B97F4A7C13

# The published shifts and multipliers of the SplitMix64 mixing function.
_SPLITMIX = ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB), (31, 1))
_BYTE_PREFIX_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_HASH_STEPS = 8


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert the sizes of consecutive runs to their boundary offsets."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def offsets_to_run_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the run that each element belongs to."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges [start, start + size)."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def sum_runs(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each run of ``values``. Empty runs sum to 0."""
    non_empty = np.diff(offsets) > 0
    sums = np.zeros(
        len(non_empty), np.float64 if values.dtype.kind == "f" else np.int64
    )
    sums[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty], dtype=sums.dtype)
    return sums


def to_list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.Array:
    """Build an Arrow list array with one list per run of ``values``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def split_by_weight(weights: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Split items into consecutive ranges whose total weight, excluding the first item, is at most ``limit``."""
    split_points = (
        np.flatnonzero(np.diff(np.cumsum(weights, dtype=np.int64) // limit)) + 1
    )
    return pairwise([0, *split_points.tolist(), len(weights)])


def _text_slice_bounds(texts: pa.Array) -> Iterator[tuple[int, int]]:
    # Workers are reused across tasks, and Arrow would otherwise retain the memory of all earlier batches.
    pa.default_memory_pool().release_unused()
    return split_by_weight(pc.binary_length(texts).fill_null(0).to_numpy(), SLICE_BYTES)


def slice_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split ``batches`` into slices that each hold a bounded amount of ``text``."""
    for batch in filter(len, batches):
        yield from (
            batch[start:end] for start, end in _text_slice_bounds(batch["text"])
        )


def map_slices(texts: pa.Array, func: Callable[[pa.Array], pa.Array]) -> pa.Array:
    """Apply ``func`` to size-bounded slices of ``texts`` and return one value per text."""
    return pa.concat_arrays(
        [func(texts[start:end]) for start, end in _text_slice_bounds(texts)]
    )


def generate_hash_key() -> int:
    """Generate a random word hash key for one run. Call it once on the driver so all tasks and retries share it."""
    return secrets.randbits(63)


def _hash_words(words: pa.Array, key: int) -> np.ndarray:
    """Hash words in vectorised steps of eight bytes. The few long words are hashed individually."""
    data, offsets = get_bytes_and_offsets(words)
    uint64_view = np.ndarray(
        len(data) + 1, "<u8", np.append(data, np.zeros(8, np.uint8)), strides=1
    )
    starts = offsets[:-1]
    remaining = np.diff(offsets)
    rows = np.arange(len(words))
    hashes = state = remaining.astype(np.uint64) * np.uint64(
        _RABIN_KARP_BASE ^ key << 1
    )
    for _ in range(_HASH_STEPS):
        state ^= uint64_view[starts] & _BYTE_PREFIX_MASKS.take(remaining, mode="clip")
        for shift, multiplier in _SPLITMIX:
            state ^= state >> np.uint64(shift)
            state *= np.uint64(multiplier)
        hashes[rows] = state
        pending = np.flatnonzero(remaining > 8)
        starts = starts[pending] + 8
        remaining = remaining[pending] - 8
        rows = rows[pending]
        state = state[pending]
    long_words = words.take(rows).cast(pa.large_binary()).to_pylist()
    hashes[rows] = [xxhash.xxh3_64_intdigest(word, key) for word in long_words]
    return hashes


class DistinctWords(NamedTuple):
    """Dictionary-encoded words: the distinct words of a batch, with each occurrence's index in ``codes``."""

    spellings: pa.Array
    hashes: np.ndarray
    codes: np.ndarray


@dataclass(frozen=True)
class Words:
    """The word strings and hashes of a batch of texts. Text ``i`` spans ``offsets[i]`` to ``offsets[i + 1]``."""

    spellings: pa.Array
    hashes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, fold_case: bool = False, key: int = 0) -> "Words":
        """Tokenise ``texts``, lowercasing ASCII if ``fold_case``. Hashes are comparable only for the same ``key``."""
        texts = texts.fill_null("")
        word_lists = pc.ascii_split_whitespace(
            pc.ascii_lower(texts) if fold_case else texts
        )
        words = word_lists.flatten()
        offsets = word_lists.offsets.to_numpy().astype(np.int64)
        non_empty = pc.binary_length(words).to_numpy() > 0
        if not non_empty.all():
            words = words.filter(non_empty)
            offsets = sizes_to_offsets(non_empty)[offsets]
        return cls(words, _hash_words(words, key), offsets)

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def distinct(self) -> DistinctWords:
        """Deduplicate the words by hash and return their dictionary encoding."""
        codes, hashes = pd.factorize(self.hashes, size_hint=len(self.hashes) // 4)
        representative_indices = np.empty(len(hashes), np.int64)
        representative_indices[codes] = np.arange(len(codes))
        return DistinctWords(self.spellings.take(representative_indices), hashes, codes)

    def _span_hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Compute each span's Rabin-Karp hash (a polynomial in the word hashes modulo 2^64) from two prefix sums."""
        powers = np.cumprod(np.full(len(self.hashes), _RABIN_KARP_BASE, np.uint64))
        terms = self.hashes * np.cumprod(
            np.full(len(self.hashes), pow(_RABIN_KARP_BASE, -1, 1 << 64), np.uint64)
        )
        prefix_sums = np.zeros(len(terms) + 1, np.uint64)
        np.cumsum(terms, out=prefix_sums[1:])
        return (prefix_sums[ends] - prefix_sums[starts]) * powers[ends - 1]

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the hash of every window of ``width`` words within a text, and its start index in the flat arrays."""
        starts = concat_ranges(
            self.offsets[:-1], np.maximum(self.counts - width + 1, 0)
        )
        return self._span_hashes(starts, starts + width), starts

    def shingle_sets(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's distinct shingle hashes in ascending order, and the offsets of these sets.

        A text with fewer than ``width`` words has one shingle containing all of them. A text with no words has none.
        """
        sizes = np.maximum(self.counts - width + 1, self.counts > 0)
        starts = concat_ranges(self.offsets[:-1], sizes)
        offsets = sizes_to_offsets(sizes)
        hashes = self._span_hashes(
            starts, starts + np.repeat(np.minimum(self.counts, width), sizes)
        )
        for start, end in pairwise(offsets.tolist()):
            hashes[start:end].sort()
        is_new_value = mark_value_changes(hashes, offsets)
        return hashes[is_new_value], sizes_to_offsets(is_new_value)[offsets]


def mark_value_changes(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return a mask of the values that start a run or differ from the previous value."""
    is_new_value = np.ones(len(values), bool)
    is_new_value[1:] = values[1:] != values[:-1]
    is_new_value[offsets[offsets < len(values)]] = True
    return is_new_value
