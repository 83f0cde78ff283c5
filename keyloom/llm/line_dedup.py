"""Deduplicate runs of lines with content-defined chunking, using only Spark built-in functions.

A rolling hash is computed over the hashes of a text's non-blank lines (those containing a word), and a chunk ends at
each strict local minimum. A boundary depends on only four lines, so insertions or deletions elsewhere do not move it.
Chunks have at least two non-blank lines, and three on average. Blank lines belong to the preceding line's chunk.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyloom.llm.columns import restore_passthrough_columns, alias_passthrough_columns
from keyloom.llm.words import WORD_PATTERN
from keyloom.operators.skew import is_hot_key, salted_join


def remove_repeated_chunks(
    docs: DataFrame, keep_first: bool = True, min_lines: int = 2
) -> DataFrame:
    """Remove chunks of lines from ``text`` that have byte-identical duplicates anywhere in ``docs``.

    With ``keep_first``, the occurrence with the lowest ``doc_id`` and position is retained. Chunks with fewer than
    ``min_lines`` non-blank lines are always retained. Texts are split on line feeds, and retained lines are unchanged.
    Texts of any length are processed in full, at linear cost.

    Returns one row per input row, adding ``n_lines`` (before removal) and ``n_removed_lines``. These overwrite columns
    of the same names; other columns pass through. A null text stays null and has zero lines; a text with all lines
    removed becomes empty. Null IDs sort last, and different texts with the same ID are ordered by hash. Rows with the
    same ID and text count as one document and get the same result. Empty input yields empty output.
    """
    keyed_docs = alias_passthrough_columns(docs, "doc_id", "text").withColumn(
        "document", _document_key()
    )
    retained = _select_retained_chunks(
        split_into_line_chunks(keyed_docs.select("document", "text")),
        keep_first,
        min_lines,
    )
    spans = retained.groupBy("document").agg(
        F.sort_array(F.collect_list(F.struct("start", "n_lines"))).alias("spans")
    )
    joined = _join_spans(keyed_docs, spans).withColumns(
        {"lines": _split_lines(), "spans": F.coalesce("spans", F.array())}
    )
    retained_lines = F.flatten(
        F.transform(
            "spans", lambda span: F.slice("lines", span["start"] + 1, span["n_lines"])
        )
    )
    n_lines = F.coalesce(F.array_size("lines"), F.lit(0)).cast("long")
    result = joined.withColumns(
        {
            "text": F.when(
                F.col("lines").isNotNull(), F.array_join(retained_lines, "\n")
            ),
            "n_lines": n_lines,
            "n_removed_lines": F.aggregate(
                "spans", n_lines, lambda acc, span: acc - span["n_lines"]
            ),
        }
    )
    return restore_passthrough_columns(result, docs, "n_lines", "n_removed_lines")


def split_into_line_chunks(texts: DataFrame) -> DataFrame:
    """Split each (``document``, ``text``) into chunks with a zero-based ``start`` line, ``n_lines`` and ``lines``."""
    with_lines = texts.filter("text IS NOT NULL").select(
        "document", _split_lines().alias("lines")
    )
    nonblank_indices = F.transform(
        "lines", lambda line, i: F.when(line.rlike(WORD_PATTERN), i)
    )
    with_indices = with_lines.withColumn("filled", F.array_compact(nonblank_indices))
    with_hashes = with_indices.withColumn(
        "hashes", F.transform("filled", lambda i: F.xxhash64(F.get("lines", i)))
    )
    with_rolling_hashes = with_hashes.withColumn(
        "rolling", F.transform("hashes", _rolling_hash)
    )
    inner_boundaries = F.array_compact(F.transform("rolling", _end_at_local_minimum))
    with_boundaries = with_rolling_hashes.withColumn(
        "ends", F.array_append(inner_boundaries, F.size("lines"))
    )
    # Plain inline would add a filter on the array, making Spark re-evaluate all of the expressions above.
    return with_boundaries.select(
        "document", F.inline_outer(F.transform("ends", _chunk_ending_at))
    )


def _document_key() -> Column:
    """Build a sortable key that identifies a document even when IDs are null or duplicated."""
    return F.struct(
        F.isnull("doc_id").alias("unnamed"),
        "doc_id",
        F.xxhash64("text").alias("digest"),
    )


def _join_spans(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """Left join on ``document``. It can only be skewed if ``doc_id`` is, so scan texts for hot keys only then."""
    if docs.filter(is_hot_key(docs, ["doc_id"])).isEmpty():
        return docs.join(spans, "document", "left")
    return salted_join(docs, spans, ["document"])


def _split_lines() -> Column:
    return F.split("text", "\n")


def _rolling_hash(line_hash: Column, index: Column) -> Column:
    """Compute a two-line cyclic polynomial hash: the previous line's hash rotated one bit, XOR the current line's."""
    prev_hash = F.coalesce(F.get("hashes", index - 1), F.lit(0))
    return (
        F.shiftleft(prev_hash, 1)
        .bitwiseOR(F.shiftrightunsigned(prev_hash, 63))
        .bitwiseXOR(line_hash)
    )


def _end_at_local_minimum(value: Column, index: Column) -> Column:
    is_local_min = (value < F.get("rolling", index - 1)) & (
        value < F.get("rolling", index + 1)
    )
    return F.when(
        is_local_min & (index + 2 < F.size("rolling")), F.get("filled", index + 1)
    )


def _chunk_ending_at(end: Column, index: Column) -> Column:
    start = F.coalesce(F.get("ends", index - 1), F.lit(0))
    lines = F.slice("lines", start + 1, end - start)
    return F.struct(
        start.alias("start"), (end - start).alias("n_lines"), lines.alias("lines")
    )


def _select_retained_chunks(
    chunks: DataFrame, keep_first: bool, min_lines: int
) -> DataFrame:
    """Return the ``document``, ``start`` and ``n_lines`` of the chunks retained after deduplication.

    Chunks are grouped by hash and then by content, and each group yields only the occurrence to retain. Partial
    aggregation runs before the shuffle, so even a chunk found in a third of all documents costs one row per task
    and is never a join key. A chunk shorter than ``min_lines`` forms its own group, with null content.
    """
    meets_min_lines = (
        F.size(F.filter("lines", lambda line: line.rlike(WORD_PATTERN))) >= min_lines
    )
    keyed_chunks = chunks.select(
        F.when(meets_min_lines, F.array_join("lines", "\n").cast("binary")).alias(
            "content"
        ),
        F.struct("document", "start", "n_lines").alias("place"),
    )
    groups = keyed_chunks.groupBy(
        F.xxhash64("content"), "content", F.when(F.isnull("content"), F.col("place"))
    )
    occurrences = groups.agg(
        F.min("place").alias("first"), F.max("place").alias("last")
    )
    return (occurrences if keep_first else occurrences.filter("first = last")).select(
        "first.*"
    )
