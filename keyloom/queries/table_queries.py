"""Queries that build keyed and sharded tables from ``org_feed`` and ``org_store``."""

from pyspark.sql import DataFrame, SparkSession

from keyloom.operators.keyed import changed_fields
from keyloom.plans import table_jobs
from keyloom.queries.sql_fragments import (
    FEED,
    LATEST_RECORDS,
    RECORD_COLUMNS,
    STORE,
    shard,
)
from keyloom.record import FIELD_NAMES
from keyloom.sources.tables import read_feed, read_keyed_table, table_location
from keyloom.streaming import loads
from keyloom.workspace import allocate_scratch_path


def _feed_location(folder: str) -> str:
    return table_location(folder, "org_feed")


def _store_location(folder: str) -> str:
    return table_location(folder, "org_store")


KEYED_TABLE_REFRESH_SQL = f"SELECT * FROM {LATEST_RECORDS}"


def keyed_table_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild the keyed table from the feed and return it."""
    return table_jobs.refresh_store(
        spark, _feed_location(folder), allocate_scratch_path(spark)
    )


KEYED_TABLE_UPSERT_SQL = f"""
SELECT sent.*, CASE WHEN held.org IS NULL THEN 'inserted'
                    WHEN {" AND ".join(f"sent.{name} = held.{name}" for name in FIELD_NAMES)} THEN 'unchanged'
                    ELSE 'updated' END AS outcome
FROM {LATEST_RECORDS} AS sent LEFT JOIN {STORE} AS held ON sent.org = held.org
UNION ALL SELECT *, NULL, 'kept' FROM {STORE} ANTI JOIN {FEED} USING (org)
"""


def keyed_table_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the feed into the keyed table and return the result with each key's merge outcome."""
    return table_jobs.upsert_store(
        spark,
        _store_location(folder),
        _feed_location(folder),
        allocate_scratch_path(spark),
    )


BUCKETED_UPSERT_SQL = KEYED_TABLE_UPSERT_SQL


def bucketed_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Bucket the keyed table and upsert the feed in place, rewriting only the buckets that change."""
    store_path = allocate_scratch_path(spark)
    table_jobs.bucket_store(spark, _store_location(folder), store_path)
    return table_jobs.upsert_store(
        spark, store_path, _feed_location(folder), store_path
    )


STREAM_KEYED_UPSERT_SQL = f"SELECT * EXCLUDE (outcome) FROM ({KEYED_TABLE_UPSERT_SQL})"


def stream_keyed_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Run a streaming upsert of the entire feed into the keyed table and return the table."""
    return loads.stream_feed_to_store(
        spark,
        _store_location(folder),
        _feed_location(folder),
        allocate_scratch_path(spark),
    )


STORE_CHANGE_SET_SQL = " UNION ALL ".join(
    f"""SELECT org, '{name}' AS field_name, held.{name}::TEXT AS old_value, sent.{name}::TEXT AS new_value, seq
        FROM {LATEST_RECORDS} AS sent JOIN {STORE} AS held USING (org) WHERE old_value <> new_value"""
    for name in FIELD_NAMES
)


def store_change_set(spark: SparkSession, folder: str) -> DataFrame:
    """Return the old and new value of each stored field that the feed would change."""
    return changed_fields(
        read_keyed_table(spark, _store_location(folder)),
        read_feed(spark, _feed_location(folder)),
    )


def cleanse_and_load(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the valid and repaired feed records and return each key with its repaired and rejected counts."""
    lookup_tables_path = table_location(folder, "domain_values")
    return table_jobs.cleanse_and_load(
        spark,
        _feed_location(folder),
        lookup_tables_path,
        _store_location(folder),
        allocate_scratch_path(spark),
    )


def merge_all_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the store, CSV files, JSON envelopes and feed into one keyed table that tracks each record's source."""
    csv_path = table_location(folder, "csv_lines")
    json_path = table_location(folder, "json_docs")
    return table_jobs.consolidate_sources(
        spark,
        _store_location(folder),
        csv_path,
        json_path,
        _feed_location(folder),
        allocate_scratch_path(spark),
    )


KEY_HISTORY_SQL = f"""
SELECT {RECORD_COLUMNS}, row_number() OVER by_key AS version_no, seq AS from_seq, lead(seq) OVER by_key AS to_seq
FROM (FROM {FEED} QUALIFY lag(row({RECORD_COLUMNS})) OVER (PARTITION BY org ORDER BY seq) IS DISTINCT FROM row({RECORD_COLUMNS}))
WINDOW by_key AS (PARTITION BY org ORDER BY seq)
"""


def key_history(spark: SparkSession, folder: str) -> DataFrame:
    """Build the SCD Type 2 history of every key, with the ``seq`` range over which each version was valid."""
    return table_jobs.build_history(
        spark, _feed_location(folder), allocate_scratch_path(spark)
    )


SHARDED_TABLE_WRITE_SQL = (
    f"SELECT {shard('org')} AS shard, seq, {RECORD_COLUMNS} FROM {FEED}"
)


def sharded_table_write(spark: SparkSession, folder: str) -> DataFrame:
    """Write the feed as a typed table with 32 shards and return it."""
    return table_jobs.shard_feed(
        spark, _feed_location(folder), allocate_scratch_path(spark)
    )


STREAM_DROP_REDELIVERIES_SQL = (
    f"SELECT DISTINCT seq, {shard('org')} AS shard, {RECORD_COLUMNS} FROM {FEED}"
)


def stream_drop_redeliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the entire feed into the sharded table, deduplicating redelivered records, and return the table."""
    return loads.stream_feed_to_shards(
        spark, _feed_location(folder), allocate_scratch_path(spark)
    )
