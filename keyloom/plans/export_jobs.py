"""Jobs that export typed tables to the interchange formats. Each reads back and returns its output."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyloom.functions.wire_encoding import encode_frame
from keyloom.operators.envelopes import (
    scan_envelopes_with_members,
    scan_element_doc_ids,
)
from keyloom.operators.faults import valid_records_or_fail
from keyloom.operators.keyed import get_latest_records
from keyloom.operators.messages import scan_maps, with_message
from keyloom.operators.ordering import (
    with_position_across_files,
    range_sorted,
    with_position,
)
from keyloom.operators.profiling import hash_sample
from keyloom.operators.value_lists import count_values
from keyloom.sources import binary_files, csv_files, json_files, value_list_files
from keyloom.sources.snapshots import publish
from keyloom.sources.tables import read_feed, read_keyed_table
from keyloom.workspace import materialize


def _read_sorted_feed(spark: SparkSession, feed: str) -> DataFrame:
    return range_sorted(read_feed(spark, feed), "seq")


def export_envelopes(spark: SparkSession, feed: str, output: str) -> DataFrame:
    """Export the feed in order as JSON envelopes, omitting zero values."""
    with publish(spark, output) as draft:
        json_files.write_envelopes(
            _read_sorted_feed(spark, feed), draft.new_folder("json")
        )
    documents = json_files.read_documents(spark, output)
    return with_position_across_files(
        scan_envelopes_with_members(documents),
        scan_element_doc_ids(documents),
        "doc_id",
    )


def export_list(spark: SparkSession, feed: str, output: str) -> DataFrame:
    """Export the feed in order as a binary list."""
    with publish(spark, output) as draft:
        binary_files.write_list(
            _read_sorted_feed(spark, feed), draft.new_folder("list")
        )
    return binary_files.read_in_order(
        binary_files.read_binary_files(spark, output, "list")
    )


def export_map(spark: SparkSession, feed: str, output: str) -> DataFrame:
    """Export the latest record per key as a binary map. Returns each entry's key and framed bytes."""
    with publish(spark, output) as draft:
        binary_files.write_map(
            get_latest_records(read_feed(spark, feed)), draft.new_folder("map")
        )
    entries = scan_maps(
        binary_files.read_binary_files(spark, output, "map"), ["map_key", "stored"]
    )
    return valid_records_or_fail(entries).select(
        "map_key", encode_frame("stored").alias("entry")
    )


def export_keys(spark: SparkSession, feed: str, output: str) -> DataFrame:
    """Export the key of every row of the feed, in order, as a headerless CSV key list."""
    with publish(spark, output) as draft:
        csv_files.write_key_list(
            _read_sorted_feed(spark, feed), draft.new_folder("key_list")
        )
    keys = csv_files.read_probes(spark, output).selectExpr(
        "file_id", "pos", "probe_key AS org"
    )
    return with_position_across_files(keys, keys, "file_id")


def export_value_lists(spark: SparkSession, feed: str, output: str) -> DataFrame:
    """Count the feed's rows per country and per industry, and publish the counts as JSON and as lookup tables."""
    lists = materialize(count_values(read_feed(spark, feed)))
    with publish(spark, output) as draft:
        value_list_files.write_lookup_tables(draft, lists)
        value_list_files.write_edition(lists, draft.new_folder("value_lists"))
    return value_list_files.read_current_lists(spark, output)


def export_sorted_batches(
    spark: SparkSession, feed: str, output: str, batch_size: int = 10_000
) -> DataFrame:
    """Export the latest record per key as a key-value dump in sorted batches, for bulk loading an ordered store.

    Each file covers a range of batches. The ``batches`` manifest table lists each batch's first key, last key and size.
    """
    pairs = with_message(get_latest_records(read_feed(spark, feed))).selectExpr(
        "org AS entry_key", "payload"
    )
    batches = with_position(pairs, ["entry_key"], "place").selectExpr(
        f"(place - 1) DIV {batch_size} + 1 AS batch_no",
        f"int((place - 1) % {batch_size} + 1) AS pos",
        "entry_key",
        "payload",
    )
    with publish(spark, output) as draft:
        entries = draft.write_table(
            "entries", batches.sortWithinPartitions("batch_no", "pos")
        )
        manifest = entries.groupBy("batch_no").agg(
            F.min("entry_key").alias("first_key"),
            F.max("entry_key").alias("last_key"),
            F.count("*").alias("records"),
            F.sum(F.octet_length("payload")).alias("n_bytes"),
        )
        draft.write_table("batches", manifest)
    return entries


def export_csv(spark: SparkSession, store: str, output: str) -> DataFrame:
    """Export a keyed table as CSV files that round-trip losslessly through the strict loader."""
    with publish(spark, output) as draft:
        csv_files.write_records(read_keyed_table(spark, store), draft.new_folder("csv"))
    return csv_files.read_written_records(spark, output)


def export_sample(
    spark: SparkSession, store: str, output: str, size: int = 100
) -> DataFrame:
    """Write a deterministic sample of a keyed table as one small CSV file for test runs."""
    sample = materialize(hash_sample(read_keyed_table(spark, store), size))
    with publish(spark, output) as draft:
        csv_files.write_records(sample, draft.new_folder("csv"))
    return sample
