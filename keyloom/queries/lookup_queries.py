"""Queries that look up the keys from ``key_probes`` in each storage format."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from keyloom.operators.history import answer_as_of
from keyloom.operators.profiling import most_missed_keys
from keyloom.plans import binary_jobs, lookup_jobs, table_jobs
from keyloom.queries.sql_fragments import (
    FEED,
    LATEST_RECORDS,
    PROBES,
    RECORD_COLUMNS,
    STORE,
    shard,
)
from keyloom.sources.csv_files import read_probes
from keyloom.sources.tables import read_feed, read_keyed_table, table_location
from keyloom.streaming.monitors import stream_answers
from keyloom.workspace import allocate_scratch_path

# A stored key, its lowercase variant, and the empty key.
EXAMPLE_KEYS = ("C70Eb51b00eecde", "c70eb51b00eecde", "")


def _keys(folder: str) -> str:
    return table_location(folder, "key_probes")


def _run_lookup_job(
    job: Callable[..., DataFrame],
    spark: SparkSession,
    folder: str,
    table_name: str,
    layout: str,
) -> DataFrame:
    return job(
        spark,
        _keys(folder),
        table_location(folder, table_name),
        allocate_scratch_path(spark),
        layout,
    )


BULK_FETCH_SQL = f"""
SELECT probe_key, probes, org IS NOT NULL AS found, {RECORD_COLUMNS}
FROM (SELECT probe_key, count(*) AS probes FROM {PROBES} GROUP BY ALL) LEFT JOIN {STORE} ON probe_key = org
"""


def bulk_fetch(spark: SparkSession, folder: str) -> DataFrame:
    """Fetch the record for each distinct key from the keyed table, including misses."""
    return _run_lookup_job(
        lookup_jobs.fetch_records, spark, folder, "org_store", "store"
    ).drop("corrupt")


def fetch_from_store(spark: SparkSession, folder: str) -> DataFrame:
    """Fetch and decode the record for each distinct key from the key-value dump, including misses."""
    return _run_lookup_job(
        lookup_jobs.fetch_records, spark, folder, "kv_entries", "key_value"
    )


def sharded_bulk_fetch(spark: SparkSession, folder: str) -> DataFrame:
    """Fetch the record for each distinct key from its assigned shard, including misses."""
    return _run_lookup_job(
        lookup_jobs.fetch_records, spark, folder, "shard_files", "shards"
    ).drop("probes", "corrupt")


SHARDED_TABLE_FETCH_SQL = f"""
SELECT probe_key, probes, {shard("probe_key")} AS shard, org IS NOT NULL AS found, {RECORD_COLUMNS}
FROM (SELECT probe_key, count(*) AS probes FROM {PROBES} GROUP BY ALL) LEFT JOIN {LATEST_RECORDS} ON probe_key = org
"""


def sharded_table_fetch(spark: SparkSession, folder: str) -> DataFrame:
    """Write the feed as a sharded table and fetch the latest record for each distinct key, including misses."""
    table_path = allocate_scratch_path(spark)
    table_jobs.shard_feed(spark, table_location(folder, "org_feed"), table_path)
    fetched_df = lookup_jobs.fetch_records(
        spark, _keys(folder), table_path, allocate_scratch_path(spark), "sharded_table"
    )
    return fetched_df.drop("corrupt")


def indexed_fetch(spark: SparkSession, folder: str) -> DataFrame:
    """Index the binary list and use the index to fetch the record for each distinct key, including misses."""
    index_path = allocate_scratch_path(spark)
    binary_jobs.index_list(spark, table_location(folder, "list_files"), index_path)
    return lookup_jobs.fetch_by_index(spark, _keys(folder), index_path)


KEY_PROBE_SQL = f"""
SELECT request_id, count(*) AS probes, count(org) AS found, count(*) - count(org) AS not_found
FROM {PROBES} LEFT JOIN org_store ON probe_key = org GROUP BY request_id
"""


def key_probe(spark: SparkSession, folder: str) -> DataFrame:
    """Count hits and misses per key list against the keyed table."""
    return _run_lookup_job(lookup_jobs.probe_keys, spark, folder, "org_store", "store")


def _build_bucketed_store(spark: SparkSession, folder: str) -> str:
    store_path = allocate_scratch_path(spark)
    table_jobs.bucket_store(spark, table_location(folder, "org_store"), store_path)
    return store_path


BUCKETED_FETCH_SQL = BULK_FETCH_SQL


def bucketed_fetch(spark: SparkSession, folder: str) -> DataFrame:
    """Bucket the keyed table and fetch each distinct key's record, including misses, without shuffling the table."""
    store_path = _build_bucketed_store(spark, folder)
    return lookup_jobs.fetch_records(
        spark, _keys(folder), store_path, allocate_scratch_path(spark), "store"
    ).drop("corrupt")


BUCKETED_PROBE_SQL = KEY_PROBE_SQL


def bucketed_probe(spark: SparkSession, folder: str) -> DataFrame:
    """Bucket the keyed table and count hits and misses per key list against it."""
    store_path = _build_bucketed_store(spark, folder)
    return lookup_jobs.probe_keys(
        spark, _keys(folder), store_path, allocate_scratch_path(spark), "store"
    )


BUCKETED_POINT_LOOKUP_SQL = f"""
SELECT probe_key, org IS NOT NULL AS found, {RECORD_COLUMNS}
FROM (SELECT unnest({list(EXAMPLE_KEYS)}) AS probe_key) LEFT JOIN {STORE} ON probe_key = org
"""


def bucketed_point_lookup(
    spark: SparkSession, folder: str, keys: Sequence[str] = EXAMPLE_KEYS
) -> DataFrame:
    """Bucket the keyed table and look up a few keys using bucket and row group pruning."""
    return lookup_jobs.look_up(
        spark, _build_bucketed_store(spark, folder), keys, "store"
    ).drop("corrupt")


def probe_list_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Count hits and misses per key list against the binary list."""
    return _run_lookup_job(lookup_jobs.probe_keys, spark, folder, "list_files", "list")


def probe_map_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Count hits and misses per key list against the binary map."""
    return _run_lookup_job(lookup_jobs.probe_keys, spark, folder, "map_files", "map")


def probe_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Count hits, misses and shards accessed per key list against the sharded dataset."""
    return _run_lookup_job(
        lookup_jobs.probe_keys, spark, folder, "shard_files", "shards"
    )


def point_lookup(
    spark: SparkSession, folder: str, keys: Sequence[str] = EXAMPLE_KEYS
) -> DataFrame:
    """Look up the records for a few keys, reading only each key's assigned shard."""
    return lookup_jobs.look_up(spark, table_location(folder, "shard_files"), keys).drop(
        "corrupt"
    )


STREAM_KEY_LOOKUP_SQL = f"""
SELECT probe_id, request_id, probe_key, org IS NOT NULL AS found, {RECORD_COLUMNS}
FROM {PROBES} LEFT JOIN {STORE} ON probe_key = org
"""


def stream_key_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Stream all probes against the keyed table and return one lookup result per probe."""
    return _run_lookup_job(stream_answers, spark, folder, "org_store", "store")


LOOKUP_AS_OF_SQL = f"""
WITH known AS (SELECT DISTINCT org, sent_at, max(seq) OVER (PARTITION BY org ORDER BY sent_at) AS seq
               FROM {FEED} WHERE sent_at IS NOT NULL),
hits AS (SELECT probe_id, seq FROM (FROM {PROBES} WHERE asked_at IS NOT NULL)
         ASOF JOIN known ON probe_key = org AND asked_at >= sent_at)
SELECT probe_id, seq IS NOT NULL AS found, seq, {RECORD_COLUMNS}
FROM {PROBES} LEFT JOIN hits USING (probe_id) LEFT JOIN (SELECT DISTINCT * FROM {FEED}) USING (seq)
"""


def lookup_as_of(spark: SparkSession, folder: str) -> DataFrame:
    """Look up each probe in the feed as of its request time."""
    return answer_as_of(
        read_probes(spark, _keys(folder)),
        read_feed(spark, table_location(folder, "org_feed")),
    )


TOP_MISSED_KEYS_SQL = f"""
SELECT row_number() OVER (ORDER BY count(*) DESC, probe_key)::INT AS rank_no, probe_key, count(*) AS probes,
       count(DISTINCT request_id) AS requests
FROM {PROBES} ANTI JOIN org_store ON probe_key = org GROUP BY probe_key QUALIFY rank_no <= 100
"""


def top_missed_keys(spark: SparkSession, folder: str, limit: int = 100) -> DataFrame:
    """Return the most frequently requested keys that are missing from the keyed table."""
    store_df = read_keyed_table(spark, table_location(folder, "org_store"))
    return most_missed_keys(read_probes(spark, _keys(folder)), store_df, limit)


def approx_key_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Save a Bloom filter of the keyed table's keys and test the distinct probe keys against it."""
    filter_path = allocate_scratch_path(spark)
    lookup_jobs.build_key_filter(
        spark, table_location(folder, "org_store"), filter_path
    )
    return lookup_jobs.screen_keys(spark, _keys(folder), filter_path)
