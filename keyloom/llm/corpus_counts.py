"""Look up corpus-wide frequencies for each document's keys (words, shingles, windows).

One row per key would make the shuffle many times the size of the corpus. Instead, documents are packed into
blocks of a few megabytes. Each block pre-aggregates its keys, reducing a hot key to one entry per block, and
emits one compressed request row per key range. The task for a range sums the counts and responds to each block
in request order, so positions and document ids don't need to be shuffled with the keys.

When there are too many ranges for one block to fill a row for each, requests pass through relays. A relay merges
requests from many blocks and splits them into finer ranges, keeping rows large and groups bounded at any corpus size.
"""

from collections.abc import Callable, Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from keyloom.llm.words import sizes_to_offsets, slice_batches
from keyloom.workspace import materialize

CountLookup = Callable[[np.ndarray], np.ndarray]

# Each block or relay partitions its keys into at most 2**FAN_OUT_BITS ranges.
FAN_OUT_BITS = 12

_BLOCKS_PER_RANGE = 3
_REQUESTS = "asker long, key_range long, keys binary, counts binary"
_ANSWERS = "asker long, key_range long, totals binary"
_LENGTH_BYTES = 8


def map_with_counts(
    df: DataFrame,
    extract_keys: Callable[[pa.RecordBatch], np.ndarray],
    transform: Callable[[pa.RecordBatch, CountLookup], pa.RecordBatch],
    schema: StructType | str,
    known_counts: DataFrame | None = None,
) -> DataFrame:
    """Apply ``transform(block, count_lookup)`` to each block of ``df``, which must have a ``text`` column.

    ``extract_keys(block)`` must return uniformly distributed unsigned 64-bit hashes. Given those same keys,
    ``count_lookup`` returns each key's frequency across all blocks. If ``known_counts`` (``key``, ``n``) is provided,
    it returns the count from that table instead, or 0 for missing keys.
    """
    blocks_df = materialize(
        df.mapInArrow(_serialize_blocks, "block binary").withColumn(
            "asker", F.monotonically_increasing_id()
        )
    )
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    range_bits = (
        max(2 * num_partitions, blocks_df.count() // _BLOCKS_PER_RANGE) - 1
    ).bit_length()
    initial_bits = min(range_bits, FAN_OUT_BITS)

    def build_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block_id, block in zip(batch["asker"].to_pylist(), batch["block"]):
                keys, counts = np.unique(
                    extract_keys(_deserialize_block(block)), return_counts=True
                )
                yield from _requests(block_id, keys, counts, initial_bits).to_batches()

    def transform_block(block: pa.Table, answers: pa.Table) -> pa.Table:
        totals = _decode_totals(answers)
        result = transform(
            _deserialize_block(block["block"][0]),
            lambda keys: totals[np.unique(keys, return_inverse=True)[1]],
        )
        return pa.Table.from_batches([result])

    responses_df = _resolve_count_requests(
        blocks_df.mapInArrow(build_requests, _REQUESTS),
        initial_bits,
        range_bits,
        known_counts,
    )
    grouped_blocks = blocks_df.toDF("block", "number").groupBy("number")
    return grouped_blocks.cogroup(responses_df.groupBy("asker")).applyInArrow(
        transform_block, schema
    )


def _resolve_count_requests(
    requests: DataFrame,
    prefix_bits: int,
    range_bits: int,
    known_counts: DataFrame | None,
) -> DataFrame:
    """Return responses to ``requests``, whose key ranges are the leading ``prefix_bits`` bits of their keys."""
    if prefix_bits < range_bits:
        salt_bits = range_bits - prefix_bits
        next_bits = min(range_bits, prefix_bits + FAN_OUT_BITS)
        relay_id = F.shiftleft("key_range", salt_bits) + F.pmod(
            F.xxhash64("asker"), F.lit(1 << salt_bits)
        )
        forwarded_df = requests.groupBy(relay_id).applyInArrow(
            lambda key, group: _forward_requests(key, group, next_bits), _REQUESTS
        )
        responses_df = _resolve_count_requests(
            forwarded_df, next_bits, range_bits, known_counts
        )
        return (
            requests.groupBy(relay_id)
            .cogroup(responses_df.groupBy("asker"))
            .applyInArrow(_relay_responses, _ANSWERS)
        )
    if known_counts is None:
        return requests.groupBy("key_range").applyInArrow(_sum_counts, _ANSWERS)
    lookup_df = known_counts.select(
        F.shiftrightunsigned("key", 64 - prefix_bits).alias("key_range"), "key", "n"
    )
    return (
        requests.groupBy("key_range")
        .cogroup(lookup_df.groupBy("key_range"))
        .applyInArrow(_look_up_counts, _ANSWERS)
    )


class _MergedRequests:
    """Deduplicated keys from a group of requests, with an inverse index to map totals back to each request."""

    def __init__(self, requests: pa.Table):
        self._requests = requests
        keys, self._offsets = _decode(requests["keys"], np.uint64)
        self.keys, self._places = np.unique(keys, return_inverse=True)

    def counts(self) -> np.ndarray:
        sums = np.zeros(len(self.keys), np.int64)
        np.add.at(sums, self._places, _decode(self._requests["counts"], np.int64)[0])
        return sums

    def answers(self, totals: np.ndarray) -> pa.Table:
        encoded = _compress_runs(totals[self._places], self._offsets)
        return self._requests.select(["asker", "key_range"]).append_column(
            "totals", encoded
        )


def _sum_counts(requests: pa.Table) -> pa.Table:
    merged = _MergedRequests(requests)
    return merged.answers(merged.counts())


def _look_up_counts(requests: pa.Table, listed: pa.Table) -> pa.Table:
    merged = _MergedRequests(requests)
    lookup_keys = listed["key"].to_numpy().view(np.uint64)
    _, request_indices, lookup_indices = np.intersect1d(
        merged.keys, lookup_keys, assume_unique=True, return_indices=True
    )
    totals = np.zeros(len(merged.keys), np.int64)
    totals[request_indices] = listed["n"].to_numpy()[lookup_indices]
    return merged.answers(totals)


def _forward_requests(
    relay_key: tuple[pa.Scalar], requests: pa.Table, prefix_bits: int
) -> pa.Table:
    merged = _MergedRequests(requests)
    return _requests(relay_key[0].as_py(), merged.keys, merged.counts(), prefix_bits)


def _relay_responses(requests: pa.Table, answers: pa.Table) -> pa.Table:
    return _MergedRequests(requests).answers(_decode_totals(answers))


def _requests(
    asker: int, keys: np.ndarray, counts: np.ndarray, prefix_bits: int
) -> pa.Table:
    """Build one request row per non-empty key range. ``keys`` must be sorted in ascending order."""
    key_ranges, sizes = np.unique(
        (keys >> np.uint64(64 - prefix_bits)).astype(np.int64), return_counts=True
    )
    encode = partial(_compress_runs, offsets=sizes_to_offsets(sizes))
    requester_ids = np.full(len(key_ranges), asker, np.int64)
    return pa.table(
        {
            "asker": requester_ids,
            "key_range": key_ranges,
            "keys": encode(keys),
            "counts": encode(counts),
        }
    )


def _decode_totals(answers: pa.Table) -> np.ndarray:
    """Decode the totals for one requester, in ascending key order."""
    return _decode(answers.sort_by("key_range")["totals"], np.int64)[0]


def _compress_runs(numbers: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Compress runs of 64-bit numbers, splitting them into byte planes first so shared bytes compress well."""
    codec = pa.Codec("zstd", 1)
    planes = numbers.view(np.uint8).reshape(-1, 8).T
    runs = (planes[:, start:end].tobytes() for start, end in pairwise(offsets.tolist()))
    return pa.array(
        [
            len(run).to_bytes(_LENGTH_BYTES) + codec.compress(run, asbytes=True)
            for run in runs
        ],
        pa.binary(),
    )


def _decode(runs: pa.ChunkedArray, dtype: type) -> tuple[np.ndarray, np.ndarray]:
    codec = pa.Codec("zstd")
    planes = [np.empty((8, 0), np.uint8)]
    for run in runs.to_pylist():
        decompressed = codec.decompress(
            run[_LENGTH_BYTES:], int.from_bytes(run[:_LENGTH_BYTES])
        )
        planes.append(np.frombuffer(decompressed, np.uint8).reshape(8, -1))
    return np.hstack(planes).T.ravel().view(dtype), np.cumsum(
        [run.shape[1] for run in planes]
    )


def _serialize_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    options = pa.ipc.IpcWriteOptions(compression=pa.Codec("zstd", 1), use_threads=False)
    for block in slice_batches(batches):
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, block.schema, options=options) as writer:
            writer.write_batch(block)
        yield pa.record_batch({"block": [sink.getvalue().to_pybytes()]})


def _deserialize_block(block: pa.BinaryScalar) -> pa.RecordBatch:
    return pa.ipc.open_stream(
        block.as_py(), options=pa.ipc.IpcReadOptions(use_threads=False)
    ).read_next_batch()
