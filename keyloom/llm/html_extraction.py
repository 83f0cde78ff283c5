"""Extract the main text of web pages using a wrapper (page template) inferred per host from all of its pages.

Each page is reduced to a wrapper of a few hundred bytes, and only these are shuffled. A host's distinct wrappers are
merged by a tree aggregation whose shape and order are determined by their hashes. This spreads a skewed host, such as
one with a third of all pages, across many tasks, and makes the result independent of row order, duplicates and
partitioning. Pages are only shuffled if the wrappers are too large to broadcast, in which case the pages of hot hosts
are distributed across all tasks.
"""

import zlib
from collections.abc import Iterable, Iterator
from functools import partial, reduce
from itertools import batched, chain, groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyloom.llm import wrappers
from keyloom.llm.columns import restore_passthrough_columns, alias_passthrough_columns
from keyloom.llm.main_text import ArticleExtractor
from keyloom.llm.page_tokens import Token, tokenize
from keyloom.operators.skew import lookup_join
from keyloom.workspace import write_aside

_WRAPPER_SCHEMA = "host string, branch long, wrapper binary"

# Number of branches per host at each level of the tree aggregation.
_BRANCHES_PER_LEVEL = (1024, 32, 1)


def infer_wrappers(pages: DataFrame) -> DataFrame:
    """Infer one ``wrapper`` per ``host`` from ``pages`` (``url``, ``html``). Use ``wrappers.loads`` to inspect it."""
    host_pages = pages.select(
        _extract_host().alias("host"), F.col("html").alias("html")
    ).filter("host <> '' AND html <> ''")
    level_wrappers = host_pages.mapInArrow(_infer_page_wrappers, _WRAPPER_SCHEMA)
    for n_branches in _BRANCHES_PER_LEVEL:
        partitioned = level_wrappers.withColumn(
            "branch", F.col("branch") % n_branches
        ).repartition("host", "branch")
        merge_partition = partial(_merge_wrappers, is_root=n_branches == 1)
        level_wrappers = partitioned.sortWithinPartitions(
            "host", "branch", "wrapper"
        ).mapInArrow(merge_partition, _WRAPPER_SCHEMA)
    return write_aside(level_wrappers.drop("branch"))


def extract_main_text(
    pages: DataFrame, host_wrappers: DataFrame | None = None
) -> DataFrame:
    """Add ``text``: the article in ``html`` without menus, headers, footers, adverts, forms and readers' comments.

    Character references are decoded, whitespace within a block is collapsed to one space, and blocks are separated
    by a blank line. ``host_wrappers`` is the output of :func:`infer_wrappers` and is inferred from ``pages`` by
    default. If ``url`` is null or its host is unknown, the page serves as its own wrapper, so extraction relies only
    on its markup and text lengths.

    Returns one row per input row, including duplicates. An existing ``text`` column is replaced. The text is empty
    if ``html`` is null or contains no article. Pages are parsed in full regardless of length or nesting depth, and
    if containers tie on score, the first is chosen as the article. Empty input produces empty output.
    """

    @F.arrow_udf("string")
    def extract_article(html_docs: pa.Array, serialized_wrappers: pa.Array) -> pa.Array:
        encoded_wrappers = serialized_wrappers.fill_null(b"").dictionary_encode()
        texts = [""] * len(html_docs)
        wrapper_ids = encoded_wrappers.indices.to_pylist()
        for wrapper_id, row_indices in groupby(
            sorted(range(len(wrapper_ids)), key=wrapper_ids.__getitem__),
            wrapper_ids.__getitem__,
        ):
            wrapper = encoded_wrappers.dictionary[wrapper_id].as_py()
            extractor = ArticleExtractor(wrappers.loads(wrapper) if wrapper else None)
            for row_idx in row_indices:
                texts[row_idx] = extractor.article(_tokenize_html(html_docs[row_idx]))
        return pa.array(texts, pa.string())

    wrapper_lookup = infer_wrappers(pages) if host_wrappers is None else host_wrappers
    joined = lookup_join(
        alias_passthrough_columns(pages, "url", "html").withColumn(
            "host", _extract_host()
        ),
        wrapper_lookup,
        ["host"],
    )
    return restore_passthrough_columns(
        joined.withColumn("text", extract_article("html", "wrapper")), pages, "text"
    )


def _extract_host() -> Column:
    return F.coalesce(
        F.lower(
            F.regexp_extract("url", r"^\s*(?:[^:/?#]+:)?//(?:[^/?#]*@)?([^/?#]*)", 1)
        ),
        F.lit(""),
    )


def _tokenize_html(html: pa.StringScalar) -> Token:
    return tokenize(
        html.as_buffer().to_pybytes().decode("utf-8-sig", "replace")
        if html.is_valid
        else ""
    )


def _infer_page_wrappers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Infer a wrapper per page and deduplicate within each batch, so duplicate pages shuffle one row per batch."""
    for batch in batches:
        page_wrappers = (
            wrappers.dumps(wrappers.from_page(_tokenize_html(html)))
            for html in batch["html"]
        )
        distinct_wrappers = dict.fromkeys(zip(batch["host"].to_pylist(), page_wrappers))
        yield from _to_record_batches(
            (host, zlib.crc32(wrapper), wrapper) for host, wrapper in distinct_wrappers
        )


def _merge_wrappers(
    batches: Iterator[pa.RecordBatch], is_root: bool
) -> Iterator[pa.RecordBatch]:
    """Merge the distinct wrappers of each (host, branch) in one streaming pass. The input must be sorted."""

    def merge_pair(acc: wrappers.Term, serialized: bytes) -> wrappers.Term:
        return wrappers.trim_wrapper(
            wrappers.generalise(acc, wrappers.loads(serialized))
        )

    def merge_group(rows: Iterable[tuple[str, int, bytes]]) -> bytes:
        distinct_wrappers = (
            serialized for serialized, _ in groupby(rows, itemgetter(2))
        )
        first, *second = islice(distinct_wrappers, 2)
        if not second and not is_root:
            return first
        wrapper = reduce(
            merge_pair, chain(second, distinct_wrappers), wrappers.loads(first)
        )
        return wrappers.dumps(
            wrappers.finalize_wrapper(wrapper) if is_root else wrapper
        )

    rows = (
        row
        for batch in batches
        for row in zip(*(column.to_pylist() for column in batch.columns))
    )
    return _to_record_batches(
        (*key, merge_group(group)) for key, group in groupby(rows, itemgetter(0, 1))
    )


def _to_record_batches(
    rows: Iterable[tuple[str, int, bytes]],
) -> Iterator[pa.RecordBatch]:
    return (
        pa.record_batch(list(zip(*chunk)), ["host", "branch", "wrapper"])
        for chunk in batched(rows, 1000)
    )
