"""Read file formats that Spark cannot split, as one row per file or, for large files, one row per split."""

import json
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import batched, groupby
from operator import itemgetter
from typing import Any, NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from keyloom.operators.skew import estimated_bytes, shuffle_width
from keyloom.sources.filesystem import File, escape_glob, open_file
from keyloom.sources.part_files import PART_BYTES
from keyloom.workspace import write_aside

SPLIT_BYTES_SETTING = "spark.keyloom.pieceBytes"

FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"


class FileSplit(NamedTuple):
    """A record-aligned byte range, with the ``head`` and ``tail`` needed to parse it as a standalone file."""

    file_id: str
    start: int
    end: int
    records_before: int
    head: bytes = b""
    tail: bytes = b""


SPLIT_SCHEMA = "file_id string, start bigint, end bigint, records_before bigint, head binary, tail binary"
_CONTENT_SCHEMA = "file_id string, payload binary, file_bytes bigint, records_before bigint, bytes_before bigint"

Splitter = Callable[[DataFrame], DataFrame]


class Block(NamedTuple):
    """A byte range of a file, with the ``summary`` produced by scanning it."""

    start: int
    end: int
    summary: Any


class SplitStrategy(NamedTuple):
    """Format-specific callbacks for splitting files.

    ``skim`` scans a byte range independently of the preceding data and returns a small, JSON-serializable summary.
    ``follow`` takes a file's blocks in order and yields its splits.
    """

    skim: Callable[[File, int, int], Any]
    follow: Callable[[File, Iterable[Block]], Iterator[FileSplit]]


class RawFiles:
    """The files at or under the given root paths. Spark lists them once, and the listing stays in the JVM.

    Following Spark's convention, names that start with ``.`` or ``_`` are ignored.
    """

    def __init__(self, spark: SparkSession, roots: Sequence[str]):
        self.spark = spark
        reader = spark.read.format("binaryFile").option("recursiveFileLookup", True)
        globs = [escape_glob(root) for root in roots]
        self._filled = (
            reader.load(globs)
            if globs
            else spark.createDataFrame([], FILE_SCHEMA).limit(0)
        )

    def sizes(self) -> DataFrame:
        """Return the ``file_id`` (URI) and ``size`` of every file."""
        return self._filled_sizes().unionByName(
            self.empty().selectExpr("file_id", "0L AS size")
        )

    def empty(self) -> DataFrame:
        """Return rows in the :meth:`read` schema for zero-byte files, which Spark lists but never scans."""
        input_files = self._filled._jdf.inputFiles()
        non_empty_files = self._filled_sizes().select("file_id")
        if not input_files or len(input_files) == _count_scanned_files(self._filled):
            empty_files = non_empty_files.limit(0)
        else:
            jvm = self.spark._jvm
            path_seq = jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(
                input_files
            )
            all_paths = self.spark._jsparkSession.createDataset(
                path_seq, jvm.org.apache.spark.sql.Encoders.STRING()
            )
            uri_expr = "regexp_replace(url_decode(replace(value, '+', '%2B')), '^([^/]*:)///', '$1/') AS file_id"
            empty_files = (
                DataFrame(all_paths.toDF(), self.spark)
                .selectExpr(uri_expr)
                .subtract(non_empty_files)
            )
        return empty_files.selectExpr("file_id", "X'' AS payload", "0L AS file_bytes")

    def read(
        self,
        cut: Splitter | None,
        with_empty: bool = False,
        uri_threshold: int | None = None,
    ) -> DataFrame:
        """Read the files as rows of ``file_id``, ``payload`` and ``file_bytes``.

        ``cut`` computes splits from the ``file_id`` and ``size`` of files too large for a single row. If any file is
        split, all rows also include their offsets within the file, ``records_before`` and ``bytes_before``.

        Unsplit files larger than ``uri_threshold`` bytes also get a ``payload_uri``. Spark skips loading their
        content for a step that selects this column instead of ``payload``.
        """
        files = self._filled
        max_bytes = 2 * get_split_bytes(self.spark)
        large_files = self._filled_sizes().filter(f"size > {max_bytes}")
        may_split = cut and estimated_bytes(files) > max_bytes
        num_large_files = (
            _count_scanned_files(files.filter(f"_metadata.file_size > {max_bytes}"))
            if may_split
            else 0
        )
        df = (
            files.filter(f"length <= {max_bytes}") if num_large_files else files
        ).selectExpr("path AS file_id", "content AS payload", "length AS file_bytes")
        if uri_threshold and estimated_bytes(files) > uri_threshold:
            # Spark prunes the content column only if these files have their own union branch and a non-nullable URI.
            uri_df = df.filter(f"file_bytes > {uri_threshold}").selectExpr(
                "*", "coalesce(file_id, '') AS payload_uri"
            )
            df = df.filter(f"file_bytes <= {uri_threshold}").unionByName(
                uri_df, allowMissingColumns=True
            )
        if with_empty:
            df = df.unionByName(self.empty(), allowMissingColumns=True)
        if num_large_files:
            splits = read_splits(cut(large_files.repartition(num_large_files)))
            df = df.selectExpr("*", "0L AS records_before", "0L AS bytes_before")
            df = df.unionByName(splits, allowMissingColumns=True)
        return df

    def _filled_sizes(self) -> DataFrame:
        return self._filled.selectExpr("path AS file_id", "length AS size")


def _count_scanned_files(files: DataFrame) -> int:
    """Count the files a scan would open. This uses Spark's file listing and does not run a job."""
    scan = files._jdf.queryExecution().sparkPlan().collectLeaves().head()
    return scan.selectedPartitions().totalNumberOfFiles()


def get_split_bytes(spark: SparkSession) -> int:
    """Return the target split size in bytes. Only files larger than twice this size are split."""
    return int(spark.conf.get(SPLIT_BYTES_SETTING, str(PART_BYTES)))


def split_in_parallel(
    files: DataFrame, strategy: SplitStrategy, block_bytes: int
) -> DataFrame:
    """Compute the splits of ``files``. Blocks are scanned in parallel; only their summaries go to one task per file."""

    def summarize_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in batch.to_pylist()):
            summary = strategy.skim(
                File(row["file_id"], row["size"]), row["start"], row["end"]
            )
            yield pa.RecordBatch.from_pylist([row | {"summary": json.dumps(summary)}])

    def plan_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        for file_key, file_rows in groupby(rows, itemgetter("file_id", "size")):
            blocks = (
                Block(row["start"], row["end"], json.loads(row["summary"]))
                for row in file_rows
            )
            splits = map(FileSplit._asdict, strategy.follow(File(*file_key), blocks))
            yield from map(pa.RecordBatch.from_pylist, batched(splits, 10_000))

    offsets = files.selectExpr(
        "file_id",
        "size",
        f"explode(sequence(0L, greatest(size - 1, 0), {block_bytes})) start",
    )
    blocks = offsets.selectExpr("*", f"least(start + {block_bytes}, size) AS end")
    partitioned_df = blocks.repartition(
        max(min(blocks.count(), shuffle_width(files)), 1)
    )
    summaries = partitioned_df.mapInArrow(
        summarize_blocks,
        "file_id string, size bigint, start bigint, end bigint, summary string",
    )
    return (
        summaries.repartition("file_id")
        .sortWithinPartitions("file_id", "start")
        .mapInArrow(plan_splits, SPLIT_SCHEMA)
    )


def read_splits(splits: DataFrame) -> DataFrame:
    """Read the bytes of each split, using one task per split."""

    def read_payloads(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for split in (
            FileSplit(**row) for batch in batches for row in batch.to_pylist()
        ):
            with open_file(split.file_id) as stream:
                content, file_bytes = (
                    stream.read_at(split.end - split.start, split.start),
                    stream.size(),
                )
            yield pa.record_batch(
                {
                    "file_id": [split.file_id],
                    "payload": [b"".join([split.head, content, split.tail])],
                    "file_bytes": [file_bytes],
                    "records_before": [split.records_before],
                    "bytes_before": [split.start],
                }
            )

    splits = write_aside(splits)
    partitioned_df = splits.repartition(max(splits.count(), 1))
    # Spark would estimate the payload size from the small split metadata and broadcast the result. Rebuilding the
    # DataFrame from an RDD discards the size statistics, so Spark assumes it is too large to broadcast.
    return splits.sparkSession.createDataFrame(
        partitioned_df.rdd, partitioned_df.schema
    ).mapInArrow(read_payloads, _CONTENT_SCHEMA)
