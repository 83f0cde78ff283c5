"""Jobs that read binary lists, binary maps and key-value dumps."""

from pyspark.sql import DataFrame, SparkSession

from keyloom.operators.faults import corrupt, sound
from keyloom.operators.keyed import latest_by_key
from keyloom.operators.messages import decode_messages, scan_lists, scan_maps
from keyloom.record import FIELD_NAMES
from keyloom.sources.binary_files import read_binary_files
from keyloom.sources.snapshots import publish, resolve_location
from keyloom.sources.tables import read_key_value_dump
from keyloom.workspace import scratch_run, write_aside

_SORT_COLUMNS = ["file_id", "pos"]


def read_list(spark: SparkSession, source: str, quarantine: str) -> DataFrame:
    """Read binary list files into one typed row per record, preserving order and duplicates."""
    scanned = scan_lists(read_binary_files(spark, source, "list"), keep=write_aside)
    with publish(spark, quarantine) as draft:
        draft.quarantine("corrupt_files", corrupt(scanned, "file_id"))
    return sound(scanned)


def read_map(spark: SparkSession, source: str, quarantine: str) -> DataFrame:
    """Read binary map files into a keyed table with the latest record per map key."""
    scanned = scan_maps(read_binary_files(spark, source, "map"), keep=write_aside)
    with publish(spark, quarantine) as draft:
        draft.quarantine("corrupt_files", corrupt(scanned, "file_id"))
    return latest_by_key(sound(scanned), ["map_key"], _SORT_COLUMNS).select(
        "map_key", "file_id", *FIELD_NAMES
    )


def decode_dump(spark: SparkSession, source: str) -> DataFrame:
    """Decode every payload of a key-value dump. Corrupt payloads are flagged and have null fields."""
    decoded = decode_messages(read_key_value_dump(spark, source), ["entry_key"])
    return decoded.selectExpr("entry_key", "fault IS NOT NULL AS corrupt", *FIELD_NAMES)


@scratch_run()
def index_list(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Index binary list files by key, recording the file, offset and length of each key's latest message."""
    files = read_binary_files(spark, source, "list")
    scanned = scan_lists(files, ["org", "pos", "byte_offset", "n_bytes"], write_aside)
    index = latest_by_key(sound(scanned), ["org"], _SORT_COLUMNS).select(
        "org", "file_id", "byte_offset", "n_bytes"
    )
    with publish(spark, output) as draft:
        draft.quarantine("corrupt_files", corrupt(scanned, "file_id"))
        draft.properties["indexed"] = resolve_location(spark, source, "list")
        return draft.write_table("index", index.sortWithinPartitions("org"))
