"""Assign trie node IDs for a vocabulary that is too large for one machine.

In sorted order, a word shares a path prefix with the previous word, so a task can assign node IDs while streaming
a sorted block of words. Blocks are separated by *range boundaries*. A prefix that occurs in two blocks is also
a prefix of the boundary between them, so only the boundaries' nodes need IDs assigned in advance.
"""

from collections.abc import Iterable, Iterator
from itertools import chain, count, groupby, islice, pairwise, tee
from operator import itemgetter
from os.path import commonprefix

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyloom.operators.ordering import range_number
from keyloom.operators.skew import shuffle_width

# Range boundaries are sent to every task. Their count and length affect only partition balance, never the results.
_MAX_FENCES = 1 << 15
_FENCE_LENGTH = 64
_BLOCKS_PER_TASK = 8

# Number of low bits reserved for word and node IDs within a block.
_BLOCK_BITS = 40

Boundary = tuple[str, list[int]]


def compute_range_boundaries(words: DataFrame, word_col: Column) -> list[str]:
    """Return sorted boundaries that range-partition the distinct ``words`` by ``word_col`` into similar-size blocks."""
    stride = max(
        words.count() // min(_BLOCKS_PER_TASK * shuffle_width(words), _MAX_FENCES // 2),
        1,
    )
    sampled = words.filter(F.xxhash64(word_col) % stride == 0).select(
        F.substring(word_col, 1, _FENCE_LENGTH)
    )
    return sorted({boundary for (boundary,) in sampled.limit(_MAX_FENCES).collect()})


def with_trie_paths(
    words: DataFrame, word_col: Column, boundaries: list[str], output_col: str
) -> DataFrame:
    """Add the struct column ``output_col`` with each word's trie ``path`` and sort key (``place``).

    Element ``i`` of a path is the node ID of the first ``i`` code points, so two words share an ID exactly when they
    share that prefix. A path may end early once no other word shares it. ``place`` increases in code-point order.
    Values of ``word_col`` must be distinct and non-null. IDs are deterministic across task retries.
    """
    boundary_paths = _number_boundary_nodes(["", *boundaries, ""])
    entry_type = pa.struct({"place": pa.int64(), "path": pa.list_(pa.int64())})

    def iter_entries(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[tuple[int, list[int]]]:
        rows = (
            row
            for batch in batches
            for row in zip(batch["block"].to_pylist(), batch["spelling"].to_pylist())
        )
        for block, block_rows in groupby(rows, itemgetter(0)):
            first_id = (block + 1) << _BLOCK_BITS
            paths = _iter_block_paths(
                map(itemgetter(1), block_rows),
                *boundary_paths[block : block + 2],
                count(first_id),
            )
            yield from enumerate(paths, first_id)

    def append_paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches, lookahead = tee(batches)
        entries = iter_entries(lookahead)
        for batch in batches:
            batch_entries = pa.array(list(islice(entries, len(batch))), entry_type)
            yield batch.drop_columns(["spelling", "block"]).append_column(
                output_col, batch_entries
            )

    keyed_words = words.withColumn("spelling", word_col)
    blocks = keyed_words.withColumn(
        "block", range_number(F.col("spelling"), boundaries, "string")
    )
    schema = (
        f"{words.schema.toDDL()}, {output_col} struct<place: long, path: array<long>>"
    )
    return (
        blocks.repartition("block")
        .sortWithinPartitions("spelling")
        .mapInArrow(append_paths, schema)
    )


def _number_boundary_nodes(boundaries: list[str]) -> list[Boundary]:
    node_ids: dict[str, int] = {}
    return [
        (
            text,
            [
                node_ids.setdefault(text[:end], len(node_ids))
                for end in range(len(text) + 1)
            ],
        )
        for text in boundaries
    ]


def _iter_block_paths(
    words: Iterable[str], lower: Boundary, upper: Boundary, unused_ids: Iterator[int]
) -> Iterator[list[int]]:
    """Yield the path of each of the sorted ``words``, up to the longest prefix shared with an adjacent word or boundary."""
    (prev_word, path), (upper_word, upper_path) = lower, upper
    for word, next_word in pairwise(chain(words, [upper_word])):
        path = max(
            path[: _count_shared_nodes(word, prev_word)],
            upper_path[: _count_shared_nodes(word, upper_word)],
            key=len,
        )
        path += islice(
            unused_ids, max(_count_shared_nodes(word, next_word) - len(path), 0)
        )
        yield path
        prev_word = word


def _count_shared_nodes(word: str, other: str) -> int:
    return len(commonprefix((word, other))) + 1
