"""Audit filter interactions by counting what each filter removes at each step of every possible ordering.

The counts depend only on a document's *mask*, the bitmask of filters it fails, so texts are scanned once and
aggregated to a count per mask. Orderings are ranked by Lehmer code, so those with a common prefix have consecutive
ranks. A mask is removed by any prefix made of filters it passes followed by one it fails, so its count applies to a
few rank intervals. The count is added at the start of each interval and subtracted at the end, and a cumulative sum
over the ranks gives the totals for all orderings. No ordering is ever run against the documents.
"""

from collections.abc import Iterable, Iterator, Mapping
from math import factorial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keyloom.llm.words import WORD_PATTERN
from keyloom.operators.skew import lookup_join
from keyloom.workspace import write_aside

# Eight filters produce 322,560 (ordering, step) pairs and about half a million interval endpoints to broadcast.
MAX_FILTERS = 8

# The only cross-document condition: the text duplicates that of a document with a smaller ``doc_id``.
IS_COPY = "is a copy"

# Maps each filter's letter to its failure condition, a SQL predicate over ``text`` and ``words``.
STANDARD_FILTERS = {
    "A": "size(words) < 200",
    "B": "100L * size(array_distinct(words)) < 50L * size(words)",
    "C": "100L * regexp_count(text, '[A-Z]') > 3L * length(text)",
    "D": "text RLIKE '[#$%&*|]'",
    "E": IS_COPY,
}

_LOSS_COLUMNS = ("removed", "good_lost", "toxic_lost")


def compute_failure_masks(
    docs: DataFrame, filters: Mapping[str, str] = STANDARD_FILTERS, part: str = "lang"
) -> DataFrame:
    """Return each row's ``doc_id``, ``part`` and failure ``mask``. Bit 0 is the first filter in sorted letter order.

    Texts are scanned once and never truncated. A null text or part is treated as an empty string, and a condition
    that evaluates to null counts as a pass. Duplicates are detected across all parts by the SHA-256 of the text.
    Rows with the same id are not duplicates of each other, and rows with a null id are excluded from duplicate
    detection. Repeated rows each get a mask, other columns are ignored, and empty input produces empty output.
    """
    conditions = [filters[letter] for letter in _sorted_letters(filters)]
    duplicate_bits = sum(
        1 << bit for bit, condition in enumerate(conditions) if condition == IS_COPY
    )
    bit_exprs = [
        f"if({condition}, {1 << bit}, 0)"
        for bit, condition in enumerate(conditions)
        if condition != IS_COPY
    ]
    texts = docs.select(
        F.col("doc_id").alias("doc_id"),
        F.coalesce(F.col(part).cast("string"), F.lit("")).alias("part"),
        F.coalesce("text", F.lit("")).alias("text"),
    ).withColumn("words", F.regexp_extract_all("text", F.lit(WORD_PATTERN), 0))
    row_mask = F.expr(" | ".join(["0", *bit_exprs]))
    digest = F.unhex(F.sha2("text", 256))
    masks = texts.select(
        "doc_id", "part", row_mask.alias("mask"), digest.alias("digest")
    )
    if duplicate_bits:
        masks = _flag_duplicates(write_aside(masks), duplicate_bits)
    return write_aside(masks.select("doc_id", "part", "mask"))


def audit_filter_orders(
    masks: DataFrame, letters: Iterable[str], labels: DataFrame | None = None
) -> DataFrame:
    """Return document counts, including zeros, for each ``part``, ``filter_order`` and 1-based ``step``.

    * ``kept`` and ``removed``: documents remaining after the step, and documents removed by it;
    * ``redundant``: documents that fail the step's filter but were removed by an earlier step;
    * ``unique_fails``: documents that fail only the step's filter;
    * ``good_lost`` and ``toxic_lost``: documents removed by the step whose ``quality`` or ``toxic`` label is 1;
    * ``shapley``: the filter's removals summed over all orderings. Divide by their number to get its Shapley value.

    ``masks`` is the output of :func:`compute_failure_masks` for the filters named by ``letters``. A label applies if
    any row for that id has it, and nulls in ``labels`` are ignored. Duplicate mask rows are all counted. Empty
    ``masks`` have no parts and so produce no rows.
    """
    letters = _sorted_letters(letters)
    mask_counts = write_aside(_aggregate_losses(masks, labels))
    steps = _enumerate_steps(mask_counts, letters).join(
        _compute_loss_deltas(mask_counts, len(letters)),
        ["part", "step", "rank"],
        "left",
    )
    rank_window = Window.partitionBy("part", "step").orderBy("rank")
    step_window = Window.partitionBy("part", "rank").orderBy("step")
    # Each part now has a fixed row count regardless of its document count, so all windows can share one shuffle.
    step_losses = steps.repartition("part").withColumns(
        {
            name: F.coalesce(F.sum(name).over(rank_window), F.lit(0))
            for name in _LOSS_COLUMNS
        }
    )
    return step_losses.select(
        "part",
        "filter_order",
        "step",
        (F.col("documents") - F.sum("removed").over(step_window)).alias("kept"),
        "removed",
        F.expr("failing[bit] - removed AS redundant"),
        F.expr("failing_alone[bit] AS unique_fails"),
        "good_lost",
        "toxic_lost",
        F.sum("removed").over(Window.partitionBy("part", "bit")).alias("shapley"),
    )


def iter_removal_intervals(mask: int, n_filters: int) -> Iterator[tuple[int, int, int]]:
    """Yield (step, start, end) for each half-open rank interval of orderings that remove ``mask`` at that step."""

    def expand_prefix(
        remaining: list[int], first_rank: int
    ) -> Iterator[tuple[int, int, int]]:
        for digit, bit in enumerate(remaining):
            width = factorial(len(remaining) - 1)
            start = first_rank + digit * width
            if mask >> bit & 1:
                yield n_filters - len(remaining) + 1, start, start + width
            else:
                yield from expand_prefix(
                    remaining[:digit] + remaining[digit + 1 :], start
                )

    return expand_prefix(list(range(n_filters)), 0)


def _sorted_letters(letters: Iterable[str]) -> str:
    ordered = sorted(set(letters))
    if not 1 <= len(ordered) <= MAX_FILTERS or any(
        len(letter) != 1 for letter in ordered
    ):
        raise ValueError(
            f"Name 1 to {MAX_FILTERS} filters by one character each, not {ordered}"
        )
    return "".join(ordered)


def _flag_duplicates(masks: DataFrame, duplicate_bits: int) -> DataFrame:
    """Set ``duplicate_bits`` on rows whose non-null ``doc_id`` is not the smallest for their digest.

    The join key includes ``doc_id`` so that a large group of duplicates does not become a hot key.
    """
    originals = masks.groupBy("digest").agg(
        F.min("doc_id").alias("doc_id"), F.lit(True).alias("original")
    )
    updated_mask = F.expr(
        f"if(doc_id IS NULL OR original, mask, mask | {duplicate_bits})"
    )
    return lookup_join(masks, originals, ["doc_id", "digest"]).withColumn(
        "mask", updated_mask
    )


def _aggregate_losses(masks: DataFrame, labels: DataFrame | None) -> DataFrame:
    """Count the total, good and toxic documents lost when a mask is removed, per part and mask."""
    if labels is None:
        labelled = masks.selectExpr(
            "part", "mask", "false AS is_good", "false AS is_toxic"
        )
    else:
        flags = F.expr("any(quality = 1) AS is_good"), F.expr(
            "any(toxic = 1) AS is_toxic"
        )
        labelled = lookup_join(
            masks.select("doc_id", "part", "mask"),
            labels.groupBy("doc_id").agg(*flags),
            ["doc_id"],
        )
    return labelled.groupBy("part", "mask").agg(
        F.count("*").alias("removed"),
        F.count_if("is_good").alias("good_lost"),
        F.count_if("is_toxic").alias("toxic_lost"),
    )


def _compute_loss_deltas(mask_counts: DataFrame, n_filters: int) -> DataFrame:
    """Compute the change in losses at each ``step`` between the ordering at each ``rank`` and the previous one."""
    endpoints = [
        {"mask": mask, "step": step, "rank": rank, "sign": sign}
        for mask in range(1, 1 << n_filters)
        for step, start, end in iter_removal_intervals(mask, n_filters)
        for rank, sign in ((start, 1), (end, -1))
    ]
    signed_counts = mask_counts.join(
        F.broadcast(
            mask_counts.sparkSession.createDataFrame(pa.Table.from_pylist(endpoints))
        ),
        "mask",
    )
    return signed_counts.groupBy("part", "step", "rank").agg(
        *(F.expr(f"sum(sign * {name}) AS {name}") for name in _LOSS_COLUMNS)
    )


def _enumerate_steps(mask_counts: DataFrame, letters: str) -> DataFrame:
    """Return one row per part, ordering and step, with the filter's ``bit`` and the order-independent totals."""

    def count_per_filter(condition: str) -> Column:
        return F.array(
            [
                F.expr(f"sum(if({condition.format(1 << bit)}, removed, 0))")
                for bit in range(len(letters))
            ]
        )

    part_totals = mask_counts.groupBy("part").agg(
        F.sum("removed").alias("documents"),
        count_per_filter("(mask & {}) > 0").alias("failing"),
        count_per_filter("mask = {}").alias("failing_alone"),
    )
    return (
        part_totals.selectExpr(
            "*", f"explode(sequence(0, {factorial(len(letters)) - 1})) AS rank"
        )
        .withColumn("filter_order", _decode_lehmer_rank(F.col("rank"), letters))
        .selectExpr("*", f"explode(sequence(1, {len(letters)})) AS step")
        .withColumn(
            "bit",
            F.position(F.expr("substring(filter_order, step, 1)"), F.lit(letters)) - 1,
        )
    )


def _decode_lehmer_rank(rank: Column, letters: str) -> Column:
    """Decode a Lehmer rank into a filter ordering. Each factorial-base digit selects one of the unused letters."""

    def append_next_letter(acc: Column, place_value: Column) -> Column:
        used, unused = acc["used"], acc["unused"]
        letter = F.substring(
            unused, F.floor(rank / place_value).cast("int") % F.length(unused) + 1, 1
        )
        return F.struct(
            F.concat(used, letter).alias("used"),
            F.replace(unused, letter).alias("unused"),
        )

    place_values = F.lit(
        [factorial(n_remaining) for n_remaining in reversed(range(len(letters)))]
    )
    return F.aggregate(
        place_values,
        F.struct(F.lit("").alias("used"), F.lit(letters).alias("unused")),
        append_next_letter,
    )["used"]
