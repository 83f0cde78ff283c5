"""Read and write binary list and map files. Part files concatenated in name order form one valid file."""

from collections.abc import Sequence
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from keyloom.functions import wire_encoding as wire
from keyloom.operators.faults import has_split_files, valid_records_or_fail
from keyloom.operators.messages import DECODE_CHUNK_BYTES, scan_lists, with_message
from keyloom.operators.ordering import with_position_across_files, range_sorted
from keyloom.sources.filesystem import is_folder, make_folder, open_file
from keyloom.sources.frame_cuts import BETWEEN_FRAMES
from keyloom.sources.part_files import (
    FileFormat,
    OutputSpec,
    write_outputs,
    write_parts,
)
from keyloom.sources.snapshots import Draft, resolve_location
from keyloom.sources.tables import is_table, read_landing_table
from keyloom.sources.whole_files import RawFiles, split_in_parallel, get_split_bytes

BINARY_FORMAT = FileFormat(".pro")

# Matches the byte offset suffix appended to the file name of a rewritten split.
_PIECE_SUFFIX = " @[0-9]{15}$"


def read_binary_files(
    spark: SparkSession, location: str, layout: str, with_empty: bool = False
) -> DataFrame:
    """Read ``list`` or ``map`` files from a landing table, folder or job output as ``file_id`` and ``payload``."""
    path = resolve_location(spark, location, layout)
    if is_table(path):
        return read_landing_table(spark, path, "file_id", "payload")
    return load_binary_files(RawFiles(spark, [path]), with_empty)


def load_binary_files(raw_files: RawFiles, with_empty: bool = False) -> DataFrame:
    """Load raw files as rows. Large files are split for parallel decoding; scans read the rest in chunks."""

    def split_large_files(large_files_df: DataFrame) -> DataFrame:
        return split_in_parallel(
            large_files_df, BETWEEN_FRAMES, get_split_bytes(raw_files.spark)
        )

    return raw_files.read(split_large_files, with_empty, DECODE_CHUNK_BYTES)


def rewrite_files(
    draft: Draft, dataset: str, files_df: DataFrame, source_path: str
) -> DataFrame:
    """Write modified files in the format of ``source_path`` and read them back with their original file IDs.

    A landing table is rewritten as a landing table. Raw files keep their names, and each split after the first
    is written as an additional part file that sorts after it.
    """
    if is_table(source_path):
        table_path = draft.new_folder(dataset, suffix=".parquet")
        files_df.write.parquet(table_path)
        return draft.spark.read.schema(files_df.schema).parquet(table_path)
    source_root = (
        source_path if is_folder(source_path) else source_path.rpartition("/")[0]
    )
    folder = draft.new_folder(dataset)
    relative_path = F.expr(f"substring(file_id, {len(source_root) + 2})")
    # Convert a single-file shard to a folder so that its part files are recognized as belonging to the shard.
    relative_path = F.when(
        F.lit(dataset == "shards") & ~relative_path.contains("/"),
        F.concat(relative_path, F.lit("/@")),
    ).otherwise(relative_path)
    if has_split_files(files_df):
        relative_path = F.concat(
            relative_path,
            F.expr("if(bytes_before = 0, '', format_string(' @%015d', bytes_before))"),
        )
    write_parts(
        files_df,
        F.col("payload"),
        folder,
        FileFormat("", part_bytes=None),
        relative_path,
    )
    make_folder(folder)
    written_df = load_binary_files(RawFiles(draft.spark, [folder]), with_empty=True)
    original_name = F.regexp_replace(
        F.expr(f"substring(file_id, {len(folder) + 1})"),
        f"(/@)?({_PIECE_SUFFIX}|$)",
        "",
    )
    return written_df.withColumn("file_id", F.concat(F.lit(source_root), original_name))


def list_output_spec(folder: str) -> OutputSpec:
    """Return the output spec that writes the serialized messages in ``payload`` as a binary list."""
    return OutputSpec(wire.encode_frame("payload"), folder, BINARY_FORMAT)


def write_list(ordered: DataFrame, folder: str) -> None:
    """Write range-sorted records, including duplicates, as a binary list."""
    write_outputs(with_message(ordered), list_output_spec(folder))


def write_map(keyed: DataFrame, folder: str) -> None:
    """Write records with unique keys as a binary map. Entries need no global order, so there is no shuffle."""
    entries_df = with_message(keyed.sortWithinPartitions("org")).select(
        wire.encode_map_entry("org", "payload").alias("entry")
    )
    write_outputs(
        entries_df, OutputSpec(wire.encode_frame("entry"), folder, BINARY_FORMAT)
    )


def read_in_order(files_df: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Read list file records, numbering ``pos`` across the files in each ``within`` group. Fail on corrupt files."""
    return with_position_across_files(
        valid_records_or_fail(scan_lists(files_df)),
        scan_lists(files_df, []),
        "file_id",
        within,
    )


def read_byte_ranges(
    spark: SparkSession, location: str, ranges_df: DataFrame
) -> DataFrame:
    """Add ``payload`` to ``ranges_df`` by reading ``n_bytes`` at ``byte_offset`` from the list file ``file_id``."""
    if is_table(location):
        # Group ranges by file so each payload is joined only once. Each group is smaller than the file row it joins to.
        ranges_by_file_df = ranges_df.groupBy("file_id").agg(
            F.collect_list(F.struct(*ranges_df.columns)).alias("wanted")
        )
        slice_expr = (
            "substring(payload, int(range.byte_offset) + 1, int(range.n_bytes))"
        )
        return (
            read_binary_files(spark, location, "list")
            .join(ranges_by_file_df, "file_id")
            .selectExpr(
                f"inline(transform(wanted, range -> struct(range AS range, {slice_expr} AS payload)))"
            )
            .select("range.*", "payload")
        )
    # Range partition by file and offset so each task opens few files and large files are spread across tasks.
    read_payloads_udf = F.arrow_udf(_read_payloads_at_offsets, BinaryType())
    position_columns = ["file_id", "byte_offset"]
    return range_sorted(ranges_df, *position_columns).withColumn(
        "payload", read_payloads_udf(*position_columns, "n_bytes")
    )


def _read_payloads_at_offsets(
    uris: pa.Array, offsets: pa.Array, sizes: pa.Array
) -> pa.Array:
    payloads = []
    for uri, ranges in groupby(
        zip(uris.to_pylist(), offsets.to_pylist(), sizes.to_pylist()), itemgetter(0)
    ):
        with open_file(uri) as stream:
            payloads += [stream.read_at(size, offset) for _, offset, size in ranges]
    return pa.array(payloads, pa.binary())
