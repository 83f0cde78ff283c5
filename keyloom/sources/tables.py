"""Parquet sources: typed tables, and *landing* tables that store raw files or lines as rows."""

from pyspark.sql import DataFrame, SparkSession

from keyloom.operators.keyed import latest_by_key
from keyloom.operators.ordering import range_sorted
from keyloom.operators.skew import split_by_changes, spread_for_parsing
from keyloom.record import (
    FIELD_NAMES,
    NON_KEY_FIELD_NAMES,
    record_schema,
    fill_zero_values,
)
from keyloom.sources.buckets import KEY_INDEX_OPTIONS, BucketedStore, write_buckets
from keyloom.sources.snapshots import (
    Draft,
    Snapshot,
    find_latest_snapshot,
    resolve_location,
)

CSV_LINES_SCHEMA = "line_id bigint, file_id bigint, raw_line string"
JSON_DOCS_SCHEMA = "doc_id bigint, body string"
FEED_SCHEMA = f"seq bigint, sent_at timestamp_ntz, {record_schema()}"
PROBES_SCHEMA = "probe_id bigint, request_id bigint, asked_at timestamp_ntz, org string"


def is_table(location: str) -> bool:
    """Return whether ``location`` refers to a Parquet table rather than raw files."""
    return str(location).rstrip("/").endswith(".parquet")


def table_location(folder: str, name: str) -> str:
    """Return the path of table ``name`` under ``folder``."""
    return f"{str(folder).rstrip('/')}/{name}.parquet"


def read_landing_table(spark: SparkSession, location: str, *columns: str) -> DataFrame:
    """Read a landing table of raw lines or files. The first of ``columns`` must identify each row."""
    return spread_for_parsing(spark.read.parquet(location).select(*columns))


def read_feed(spark: SparkSession, location: str) -> DataFrame:
    """Read typed feed records (``seq``, ``sent_at`` and the record fields), replacing nulls with zero values."""
    return fill_zero_values(
        spark.read.parquet(location).select("seq", "sent_at", *FIELD_NAMES)
    )


def read_key_value_dump(spark: SparkSession, location: str) -> DataFrame:
    """Read ``entry_key`` and ``payload`` pairs, with one message per row."""
    return read_landing_table(
        spark, resolve_location(spark, location, "entries"), "entry_key", "payload"
    )


def read_keyed_table(spark: SparkSession, location: str) -> DataFrame:
    """Read one record per key from a plain table or a store published by a batch or streaming job."""
    snapshot = find_latest_snapshot(spark, location)
    records = (
        read_published_store(snapshot) if snapshot else spark.read.parquet(location)
    )
    # The key is never null in a keyed table. Leaving it unchanged preserves predicate pushdown to Parquet.
    return fill_zero_values(records.select(*FIELD_NAMES), NON_KEY_FIELD_NAMES)


def read_published_store(snapshot: Snapshot) -> DataFrame:
    """Read all columns of a published store. If a stream wrote several parts, keep the latest record per key."""
    if bucketed_store := BucketedStore.of(snapshot):
        return bucketed_store.records()
    base_df = snapshot.table("store", slice(1))
    if len(snapshot.datasets["store"]) < 2:
        return base_df
    updates_df = snapshot.table("store", slice(1, None))
    affected_df, unchanged_df = split_by_changes(base_df, updates_df, "org")
    merged_df = latest_by_key(
        updates_df.unionByName(affected_df), ["org"], snapshot.properties["store_order"]
    )
    return merged_df.unionByName(unchanged_df)


def write_keyed_table(draft: Draft, records: DataFrame) -> DataFrame:
    """Write the store sorted by key within each file, so that key filters can use Bloom filters and page indexes.

    A bucketed store stays bucketed when replaced in place. Buckets hold only the record fields, so input with extra
    columns is also written to the ``loaded`` dataset.
    """
    if bucketed_store := BucketedStore.of(draft):
        has_extra_columns = set(records.columns) != set(FIELD_NAMES)
        records = draft.write_table("loaded", records) if has_extra_columns else records
        new_store = write_buckets(draft, records, bucketed_store.num_buckets)
        return records if has_extra_columns else new_store.records()
    return draft.write_table(
        "store", records.sortWithinPartitions("org"), options=KEY_INDEX_OPTIONS
    )


def write_sharded_table(
    draft: Draft, sharded_df: DataFrame, num_shards: int
) -> DataFrame:
    """Write rows that have ``shard`` and ``seq`` columns, partitioned by shard. Each file covers a key range."""
    draft.properties["num_shards"] = num_shards
    return draft.write_table(
        "sharded_table",
        range_sorted(sharded_df, "shard", "org", "seq"),
        partition_by=["shard"],
    )
