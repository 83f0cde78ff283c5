"""Detect benchmark contamination in documents with size-partitioned MinHash (based on Zhu et al., VLDB 2016).

A short item inside a long document has a Jaccard similarity near zero, so a single MinHash signature length does
not work for all documents. Documents are therefore partitioned by shingle set size, in powers of two, and each
partition uses the signature length required by its upper bound. Signatures use one-permutation hashing: the hash
range is split into bins, and each bin keeps its minimum. Each bin is one LSH band.

A document and an item that match in enough bins form a candidate pair, which is verified by exact containment.
A small benchmark is sent to every task, so nothing is shuffled. For a large one, only a fixed-size bitmap filter is
sent, and the shingles that pass it are joined to the items on band values. The texts are scanned once for that join
and once to attach the matches. They are only shuffled, by a salted join, if the matches are too large to broadcast.
"""

import math
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyloom.llm.columns import restore_passthrough_columns, alias_passthrough_columns
from keyloom.llm.words import (
    Words,
    to_list_array,
    mark_value_changes,
    map_slices,
    sizes_to_offsets,
    offsets_to_run_ids,
    concat_ranges,
    sum_runs,
    slice_batches,
)
from keyloom.operators.skew import lookup_join
from keyloom.workspace import write_aside

_MATCHES_SCHEMA = "array<struct<item_id: long, containment: double>>"

# Upper bound on log2(bins per shingle). At this ratio, bin collisions are negligible.
_MAX_SPARE_BITS = 32


def find_contamination(
    docs: DataFrame,
    items: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    miss_rate: float = 1e-6,
    index_bytes: int = 8 << 20,
) -> DataFrame:
    """Add ``matches``: the ``items`` (``item_id``, ``text``) whose containment in ``text`` is at least ``threshold``.

    Each match has an ``item_id`` and its exact ``containment``, the fraction of the item's shingles found in the
    text. Matches are sorted by id. Shingles are n-grams of ``shingle_words`` words, with ASCII letters lowercased.
    There are no false positives, and the false negative probability is at most ``miss_rate``. A benchmark of up to
    ``index_bytes`` is sent to every task. A larger one is joined, and tasks receive a filter of at most four times
    ``index_bytes``.

    Returns one row per input row, including duplicates, and preserves other columns. An existing ``matches`` column
    is replaced. Texts that are null or have no words, on either side, match nothing. An item shorter than a shingle
    matches texts that contain all its words consecutively. Texts are never truncated. Items are deduplicated, and a
    null ``item_id`` is reported as null. Either DataFrame may be empty.
    """
    if (
        not (0 < threshold <= 1 and 0 < miss_rate < 1)
        or min(shingle_words, index_bytes) < 1
    ):
        raise ValueError(
            "threshold and miss_rate must lie between 0 and 1, and the sizes must be positive"
        )
    items = items.select(
        F.col("item_id").cast("long").alias("item_id"), F.col("text").alias("text")
    )
    items = items.filter("text IS NOT NULL").distinct()
    aliased_docs = alias_passthrough_columns(docs, "text")
    if (items.agg(F.sum(F.octet_length("text") + 8)).first()[0] or 0) <= index_bytes:
        items_by_width = _group_by_shingle_width(items.toArrow(), shingle_words)
        matches = F.concat(
            *(
                _search_index(ContainmentIndex(group, threshold, width, miss_rate))
                for width, group in items_by_width
            )
        )
        return restore_passthrough_columns(
            aliased_docs.withColumn("matches", F.sort_array(F.array_distinct(matches))),
            docs,
            "matches",
        )
    aliased_docs = aliased_docs.withColumn("digest", F.unhex(F.sha2("text", 256)))
    item_sets = write_aside(_build_item_shingle_sets(items, threshold, shingle_words))
    matches = _find_matches_by_join(
        aliased_docs.select("digest", "text"), item_sets, miss_rate, 4 * index_bytes
    )
    joined = lookup_join(aliased_docs, write_aside(matches), ["digest"])
    return restore_passthrough_columns(
        joined.withColumn(
            "matches", F.coalesce("matches", F.array().cast(_MATCHES_SCHEMA))
        ),
        docs,
        "matches",
    )


def _build_item_shingle_sets(
    items: DataFrame, threshold: float, shingle_words: int
) -> DataFrame:
    """Compute the ``item`` key, ``shingles``, ``width`` and minimum overlap (``needed``) of each item with words."""

    def shingle_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            words = Words.of(batch["text"], fold_case=True)
            shingles, offsets = words.shingle_sets(shingle_words)
            columns = {
                "item_id": batch["item_id"],
                "width": np.minimum(words.counts, shingle_words),
                "needed": _needed(np.diff(offsets), threshold),
                "shingles": to_list_array(offsets, shingles.view(np.int64)),
            }
            yield pa.record_batch(columns).filter(words.counts > 0)

    item_sets = items.mapInArrow(
        shingle_batches, "item_id long, width long, needed long, shingles array<long>"
    )
    return item_sets.withColumn(
        "item", F.unhex(F.sha2(F.to_json(F.struct("item_id", "shingles")), 256))
    ).distinct()


def _find_matches_by_join(
    texts: DataFrame, item_sets: DataFrame, miss_rate: float, filter_bytes: int
) -> DataFrame:
    """Join texts to ``item_sets`` of any size and return ``matches`` for each ``digest`` with at least one match."""
    min_overlaps = item_sets.groupBy("width").agg(F.min("needed")).collect()
    spare_bits = {
        width: _spare_bits(min_overlap, miss_rate)
        for width, min_overlap in min_overlaps
    }

    @F.arrow_udf("long")
    def min_matching_bins_udf(widths: pa.Array, overlaps: pa.Array) -> pa.Array:
        keys = list(zip(widths.to_pylist(), overlaps.to_pylist()))
        min_bins = {
            key: _min_matching_bins(key[1], spare_bits[key[0]], miss_rate)
            for key in set(keys)
        }
        return pa.array([min_bins[key] for key in keys], pa.int64())

    doc_profiles = write_aside(
        _prefilter_shingles(texts, ShingleFilter(item_sets, filter_bytes), spare_bits)
    )
    postings = item_sets.withColumn("sure", min_matching_bins_udf("width", "needed"))
    postings = write_aside(
        postings.select("item", "sure", F.explode("shingles").alias("band"))
    )
    band_matches = lookup_join(
        doc_profiles.select("digest", F.explode("minima").alias("band")),
        postings,
        ["band"],
        "inner",
    )
    candidates = write_aside(
        band_matches.groupBy("digest", "item", "sure").count().filter("count >= sure")
    )
    item_shingles = lookup_join(
        candidates.select("digest", "item"), item_sets, ["item"], "inner"
    ).select(
        "digest",
        "item",
        "item_id",
        "needed",
        F.size("shingles").alias("size"),
        F.explode("shingles").alias("shingle"),
    )
    doc_shingles = doc_profiles.join(candidates, "digest", "left_semi").select(
        "digest", F.explode("held").alias("shingle")
    )
    # Force a sort-merge join: Spark's row estimates ignore explode, so it would broadcast regardless of actual size.
    overlaps = (
        item_shingles.join(doc_shingles.hint("merge"), ["digest", "shingle"])
        .groupBy(item_shingles.drop("shingle").columns)
        .count()
    )
    match = F.struct("item_id", (F.col("count") / F.col("size")).alias("containment"))
    return (
        overlaps.filter("count >= needed")
        .groupBy("digest")
        .agg(F.sort_array(F.collect_set(match)).alias("matches"))
    )


def _prefilter_shingles(
    texts: DataFrame, shingle_filter: "ShingleFilter", spare_bits: dict[int, int]
) -> DataFrame:
    """Return the shingles that pass the filter (``held``) and the bin ``minima`` among them, per digest and width."""

    def filter_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            words = Words.of(batch["text"], fold_case=True)
            for width, bits in spare_bits.items():
                shingles, offsets = words.shingle_sets(width)
                passes_filter = shingle_filter.may_hold(shingles)
                is_bin_minimum = passes_filter & _bin_minima(shingles, offsets, bits)
                columns = {
                    "digest": batch["digest"],
                    "width": np.full(len(batch), width),
                }
                for name, mask in (("held", passes_filter), ("minima", is_bin_minimum)):
                    columns[name] = to_list_array(
                        sizes_to_offsets(mask)[offsets], shingles[mask].view(np.int64)
                    )
                yield pa.record_batch(columns).filter(
                    (sum_runs(is_bin_minimum, offsets) > 0) & (words.counts >= width)
                )

    doc_profiles = texts.mapInArrow(
        filter_batches,
        "digest binary, width long, held array<long>, minima array<long>",
    )
    return doc_profiles.dropDuplicates(["digest", "width"])


class ShingleFilter:
    """Bitmap filter with one bit per hash prefix, set if any shingle in ``item_sets`` has that prefix.

    Uses at most ``max(max_bytes, 8)`` bytes. The false positive rate grows with the number of shingles, but there
    are no false negatives.
    """

    def __init__(self, item_sets: DataFrame, max_bytes: int):
        prefix_bits = max(max_bytes.bit_length() + 2, 6)
        self._shift = np.uint64(64 - prefix_bits)
        self._words = np.zeros(1 << prefix_bits - 6, np.int64)
        slots = item_sets.select(F.explode("shingles")).select(
            F.shiftrightunsigned("col", 64 - prefix_bits).alias("slot")
        )
        bitmap_words = slots.groupBy(F.shiftright("slot", 6).alias("word"))
        bitmap_words = bitmap_words.agg(
            F.expr("bit_or(shiftleft(1L, int(slot & 63))) AS bits")
        ).toArrow()
        self._words[bitmap_words["word"].to_numpy()] = bitmap_words["bits"].to_numpy()

    def may_hold(self, shingles: np.ndarray) -> np.ndarray:
        """Return a mask of the ``shingles`` that may occur in an item. False means definitely absent."""
        slots = (shingles >> self._shift).view(np.int64)
        return (self._words[slots >> 6] >> (slots & 63) & 1).astype(bool)


def _group_by_shingle_width(
    items: pa.Table, shingle_words: int
) -> Iterator[tuple[int, pa.Table]]:
    """Yield (width, items) for the items long enough for full shingles, then for each shorter nonzero word count."""
    word_counts = Words.of(items["text"].combine_chunks()).counts
    yield shingle_words, items.filter(word_counts >= shingle_words)
    for width in np.unique(
        word_counts[(word_counts > 0) & (word_counts < shingle_words)]
    ).tolist():
        yield width, items.filter(word_counts == width)


def _search_index(index: "ContainmentIndex") -> Column:
    @F.arrow_udf(_MATCHES_SCHEMA)
    def find_contained_items(texts: pa.Array) -> pa.Array:
        return map_slices(texts, index.matches)

    # Mark the UDF nondeterministic so that a filter on its result does not evaluate it twice.
    return find_contained_items.asNondeterministic()("text")


def _needed(sizes: np.ndarray, threshold: float) -> np.ndarray:
    """Return the minimum shingle overlap required to reach ``threshold`` for items of the given ``sizes``."""
    return np.maximum(np.ceil(sizes * threshold - 1e-9), 1).astype(np.int64)


def _spare_bits(min_overlap: int, miss_rate: float) -> int:
    """Return the log2(bins per shingle) needed to meet ``miss_rate`` for the smallest required overlap."""
    candidates = range(-_MAX_SPARE_BITS, _MAX_SPARE_BITS)
    return next(
        (
            bits
            for bits in candidates
            if _min_matching_bins(min_overlap, bits, miss_rate)
        ),
        candidates.stop,
    )


def _bin_minima(
    shingles: np.ndarray, offsets: np.ndarray, spare_bits: int
) -> np.ndarray:
    sizes = np.diff(offsets)
    partitions = np.ceil(np.log2(np.maximum(sizes, 1))).astype(np.int64)
    shifts = 64 - np.clip(partitions + spare_bits, 1, 64)
    return mark_value_changes(
        shingles >> np.repeat(shifts.astype(np.uint64), sizes), offsets
    )


def _bin_minimum_probability(spare_bits: int) -> float:
    """Return a lower bound on P(a shingle is its bin's minimum), given 2^``spare_bits`` bins per shingle."""
    load_factor = 2.0**-spare_bits
    return -math.expm1(-load_factor) / load_factor


def _min_matching_bins(overlap: int, spare_bits: int, miss_rate: float) -> int:
    """Return a lower bound on matching bins for ``overlap`` shared shingles, with confidence ``1 - miss_rate``."""
    hit_prob = _bin_minimum_probability(spare_bits)
    log_odds = math.log(hit_prob) - math.log1p(-hit_prob)
    log_prob_zero = overlap * math.log1p(-hit_prob)
    log_pmf_ratios = (
        math.log((overlap - hits) / (hits + 1)) + log_odds for hits in range(overlap)
    )
    cdf = accumulate(map(math.exp, accumulate(log_pmf_ratios, initial=log_prob_zero)))
    return sum(1 for probability in cdf if probability <= miss_rate)


class ContainmentIndex:
    """Inverted index of item shingles, with the signature parameters and bin thresholds for containment search.

    Items are short, so all their shingles are indexed. An item therefore matches a document in a bin if and only if
    the document's minimum in that bin is one of the item's shingles, regardless of the number of bins.
    """

    def __init__(
        self, items: pa.Table, threshold: float, shingle_words: int, miss_rate: float
    ):
        self._ids = items["item_id"].combine_chunks()
        self._shingle_words = shingle_words
        self._sets, self._offsets = Words.of(
            items["text"].combine_chunks(), fold_case=True
        ).shingle_sets(shingle_words)
        self._needed = _needed(np.diff(self._offsets), threshold)
        overlaps = np.unique(self._needed[np.diff(self._offsets) > 0]).tolist()
        self._spare_bits = _spare_bits(min(overlaps, default=1), miss_rate)
        min_bins = {
            overlap: _min_matching_bins(overlap, self._spare_bits, miss_rate)
            for overlap in overlaps
        }
        self._agreements = np.array(
            [min_bins.get(overlap, 1) for overlap in self._needed.tolist()], np.int64
        )
        sort_order = np.argsort(self._sets)
        self._values, self._holders = self._sets[sort_order], offsets_to_run_ids(
            self._offsets
        )[sort_order].astype(np.int32)
        self._slot_shift = np.uint64(60 - len(self._values).bit_length())
        self._slot_taken = np.zeros(1 << (64 - int(self._slot_shift)), bool)
        self._slot_taken[self._values >> self._slot_shift] = True

    def signatures(self, shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return a mask of the bin minima in ``shingles``, which must be sorted ascending within each document."""
        return _bin_minima(shingles, offsets, self._spare_bits)

    def _candidates(
        self, shingles: np.ndarray, offsets: np.ndarray
    ) -> Iterator[tuple[int, int]]:
        """Return the (document, item) index pairs that match in enough bins, ordered by document."""
        probes = np.flatnonzero(
            self.signatures(shingles, offsets)
            & self._slot_taken[shingles >> self._slot_shift]
        )
        starts, ends = (
            np.searchsorted(self._values, shingles[probes], side)
            for side in ("left", "right")
        )
        doc_indices = np.repeat(
            np.searchsorted(offsets, probes, "right") - 1, ends - starts
        )
        item_indices = self._holders[concat_ranges(starts, ends - starts)]
        pairs, match_counts = np.unique(
            doc_indices << 32 | item_indices, return_counts=True
        )
        doc_indices, item_indices = np.divmod(pairs, 1 << 32)
        is_candidate = match_counts >= self._agreements[item_indices]
        return zip(
            doc_indices[is_candidate].tolist(), item_indices[is_candidate].tolist()
        )

    def matches(self, texts: pa.Array) -> pa.Array:
        """Return the matching items and their exact containment for each text."""
        shingles, offsets = Words.of(texts, fold_case=True).shingle_sets(
            self._shingle_words
        )
        doc_indices = []
        item_indices = []
        containments = []
        for doc_idx, item_idx in self._candidates(shingles, offsets):
            doc_shingles = shingles[offsets[doc_idx] : offsets[doc_idx + 1]]
            item_shingles = self._sets[
                self._offsets[item_idx] : self._offsets[item_idx + 1]
            ]
            overlap = np.count_nonzero(
                doc_shingles.take(
                    np.searchsorted(doc_shingles, item_shingles), mode="clip"
                )
                == item_shingles
            )
            if overlap >= self._needed[item_idx]:
                doc_indices.append(doc_idx)
                item_indices.append(item_idx)
                containments.append(overlap / len(item_shingles))
        match_arrays = [
            self._ids.take(np.array(item_indices, np.int64)),
            pa.array(containments, pa.float64()),
        ]
        offsets = np.searchsorted(doc_indices, np.arange(len(texts) + 1))
        return to_list_array(
            offsets,
            pa.StructArray.from_arrays(match_arrays, ["item_id", "containment"]),
        )
