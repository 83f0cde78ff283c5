"""Queries that export ``org_feed`` and ``org_store`` to the interchange formats."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyloom.functions.text import lower_hex
from keyloom.operators.messages import with_message
from keyloom.plans import export_jobs
from keyloom.queries.sql_fragments import (
    FEED,
    LATEST_RECORDS,
    MESSAGE_SIZE,
    RECORD_COLUMNS,
    STORE,
    key_hash,
)
from keyloom.record import FIELDS
from keyloom.sources.tables import read_feed, table_location
from keyloom.workspace import allocate_scratch_path


def _feed_location(folder: str) -> str:
    return table_location(folder, "org_feed")


def encode_records(spark: SparkSession, folder: str) -> DataFrame:
    """Encode each feed row as a key and a serialized message."""
    encoded_df = with_message(read_feed(spark, _feed_location(folder)))
    return encoded_df.select(
        "seq",
        "org",
        lower_hex("payload").alias("payload_hex"),
        F.octet_length("payload").alias("n_bytes"),
    )


JSON_ENVELOPE_EXPORT_SQL = f"""
SELECT row_number() OVER (ORDER BY seq) AS pos,
       concat_ws(',', {", ".join(f"if({field.name} = {field.zero!r}, NULL, '{field.json_name}')" for field in FIELDS)}) AS members,
       {RECORD_COLUMNS}
FROM {FEED}
"""


def json_envelope_export(spark: SparkSession, folder: str) -> DataFrame:
    """Export the feed as JSON envelopes and read back one row per element."""
    return export_jobs.export_envelopes(
        spark, _feed_location(folder), allocate_scratch_path(spark)
    )


PROTO_LIST_WRITE_SQL = (
    f"SELECT row_number() OVER (ORDER BY seq) AS pos, {RECORD_COLUMNS} FROM {FEED}"
)


def proto_list_write(spark: SparkSession, folder: str) -> DataFrame:
    """Export the feed as a binary list and read it back in order."""
    return export_jobs.export_list(
        spark, _feed_location(folder), allocate_scratch_path(spark)
    )


def proto_map_export(spark: SparkSession, folder: str) -> DataFrame:
    """Export the latest record per key as a binary map and read back one row per entry."""
    entries_df = export_jobs.export_map(
        spark, _feed_location(folder), allocate_scratch_path(spark)
    )
    return entries_df.select("map_key", lower_hex("entry").alias("entry_hex"))


KEY_LIST_EXPORT_SQL = f"SELECT row_number() OVER (ORDER BY seq) AS pos, org FROM {FEED}"


def key_list_export(spark: SparkSession, folder: str) -> DataFrame:
    """Export the feed's keys as a CSV key list and read them back in order."""
    return export_jobs.export_keys(
        spark, _feed_location(folder), allocate_scratch_path(spark)
    )


SORTED_RANGE_EXPORT_SQL = f"""
SELECT place // 10000 + 1 AS batch_no, (place % 10000 + 1)::INT AS pos, org, ({MESSAGE_SIZE})::INT AS n_bytes
FROM (SELECT *, row_number() OVER (ORDER BY org) - 1 AS place FROM {LATEST_RECORDS})
"""


def sorted_range_export(spark: SparkSession, folder: str) -> DataFrame:
    """Export the latest record per key in sorted batches of 10,000 and read back one row per key-value pair."""
    entries_df = export_jobs.export_sorted_batches(
        spark, _feed_location(folder), allocate_scratch_path(spark)
    )
    return entries_df.selectExpr(
        "batch_no", "pos", "entry_key AS org", "octet_length(payload) AS n_bytes"
    )


STORE_TO_CSV_SQL = f"SELECT * FROM {STORE}"


def store_to_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Export the keyed table as CSV files and read them back."""
    return export_jobs.export_csv(
        spark, table_location(folder, "org_store"), allocate_scratch_path(spark)
    )


SAMPLE_RECORDS_SQL = f"""
SELECT row_number() OVER (ORDER BY {key_hash("org")}, org)::INT AS rank_no, * FROM {STORE} QUALIFY rank_no <= 100
"""


def sample_records(
    spark: SparkSession, folder: str, sample_size: int = 100
) -> DataFrame:
    """Write a deterministic sample of the keyed table to a CSV file and return the sample."""
    return export_jobs.export_sample(
        spark,
        table_location(folder, "org_store"),
        allocate_scratch_path(spark),
        sample_size,
    )
