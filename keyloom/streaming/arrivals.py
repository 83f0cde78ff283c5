"""Streaming sources for append-only Parquet tables and raw file landing directories."""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from keyloom.operators.skew import spread_for_parsing
from keyloom.record import fill_zero_values
from keyloom.sources.filesystem import is_folder, escape_glob, qualify_uri
from keyloom.sources.snapshots import resolve_location
from keyloom.sources.tables import FEED_SCHEMA, is_table
from keyloom.sources.whole_files import FILE_SCHEMA, RawFiles

FILES_PER_BATCH = 1000


class StreamSource(NamedTuple):
    """A ``stream`` and an ``unpack`` function that converts each micro-batch into the job's input rows."""

    stream: DataFrame
    unpack: Callable[[DataFrame], DataFrame] = lambda batch_df: batch_df


def read_table_stream(
    spark: SparkSession, location: str, schema: str, files_per_batch: int
) -> DataFrame:
    """Read a Parquet table as a stream. If ``files_per_batch`` is 0, each micro-batch reads all available files."""
    return _read_file_stream(
        spark, "parquet", qualify_uri(spark, location), schema, files_per_batch
    )


def read_feed_stream(
    spark: SparkSession, location: str, files_per_batch: int
) -> DataFrame:
    """Read the feed as a stream, replacing nulls with zero values."""
    return fill_zero_values(
        read_table_stream(spark, location, FEED_SCHEMA, files_per_batch)
    )


def read_raw_arrivals(
    spark: SparkSession,
    location: str,
    dataset: str,
    table_schema: str,
    load_files: Callable[[RawFiles], DataFrame],
    files_per_batch: int,
) -> StreamSource:
    """Stream a landing table, or the paths of new raw files for ``load_files`` to read as in a batch job."""
    if is_table(location):
        return StreamSource(
            read_table_stream(spark, location, table_schema, files_per_batch),
            spread_for_parsing,
        )

    def load_batch(batch_df: DataFrame) -> DataFrame:
        return load_files(RawFiles(spark, [row.path for row in batch_df.collect()]))

    # Each micro-batch's paths are collected to the driver, so always cap the batch size.
    max_files = files_per_batch or FILES_PER_BATCH
    files = _read_file_stream(
        spark,
        "binaryFile",
        resolve_location(spark, location, dataset),
        FILE_SCHEMA,
        max_files,
    )
    return StreamSource(files.select("path"), load_batch)


def _read_file_stream(
    spark: SparkSession, file_format: str, uri: str, schema: str, files_per_batch: int
) -> DataFrame:
    # By default, Spark ignores new files whose modification time is more than a week older than the latest file's.
    reader = (
        spark.readStream.format(file_format)
        .schema(schema)
        .option("maxFileAge", "36500d")
    )
    reader = reader.option("recursiveFileLookup", file_format == "binaryFile")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if is_folder(uri):
        return reader.load(escape_glob(uri))
    # The file stream source rejects a path to a single file, but accepts a glob that matches it.
    folder, _, name = uri.rpartition("/")
    return reader.load(f"{escape_glob(folder)}/{{{escape_glob(name)}}}")
