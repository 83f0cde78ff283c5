"""Queries over the binary formats: ``kv_entries``, ``list_files``, ``map_files`` and ``shard_files``."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from keyloom.plans import binary_jobs, check_jobs, repair_jobs, shard_jobs
from keyloom.sources.tables import table_location
from keyloom.workspace import allocate_scratch_path

_BINARY_TABLES = ("kv_entries", "list_files", "map_files", "shard_files")


def proto_list_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Return every record in the valid list files with its position."""
    return binary_jobs.read_list(
        spark, table_location(folder, "list_files"), allocate_scratch_path(spark)
    )


def proto_map_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest record per key from the valid map files."""
    return binary_jobs.read_map(
        spark, table_location(folder, "map_files"), allocate_scratch_path(spark)
    )


def proto_offset_index(spark: SparkSession, folder: str) -> DataFrame:
    """Build an offset index of each key's latest record in the list files."""
    return binary_jobs.index_list(
        spark, table_location(folder, "list_files"), allocate_scratch_path(spark)
    )


def decode_records(spark: SparkSession, folder: str) -> DataFrame:
    """Decode each entry of the key-value dump into typed fields."""
    return binary_jobs.decode_dump(spark, table_location(folder, "kv_entries"))


def migrate_store_to_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Migrate the key-value dump to 32 shards and return reconciliation counts per shard."""
    return shard_jobs.migrate_to_shards(
        spark, table_location(folder, "kv_entries"), allocate_scratch_path(spark)
    )


def sharded_scan(
    spark: SparkSession, folder: str, shards: Sequence[int] = (2, 5, 12, 18)
) -> DataFrame:
    """Return the latest record per key in each selected shard."""
    return shard_jobs.read_shards(
        spark,
        table_location(folder, "shard_files"),
        allocate_scratch_path(spark),
        shards,
    )


def shard_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Return the integrity check results for each shard."""
    return shard_jobs.audit_shards(spark, table_location(folder, "shard_files"))


def append_shard_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Append the feed's new and changed records to the shards, and return the current record for each feed key."""
    feed = table_location(folder, "org_feed")
    shards = table_location(folder, "shard_files")
    return shard_jobs.append_changes(spark, feed, shards, allocate_scratch_path(spark))


def shard_compaction(spark: SparkSession, folder: str) -> DataFrame:
    """Compact the shards and read them back in order."""
    return shard_jobs.compact_shards(
        spark, table_location(folder, "shard_files"), allocate_scratch_path(spark)
    )


def reshard_dataset(
    spark: SparkSession, folder: str, num_shards: int = 48
) -> DataFrame:
    """Repartition the dataset into ``num_shards`` shards and read them back in order."""
    return shard_jobs.reshard(
        spark,
        table_location(folder, "shard_files"),
        allocate_scratch_path(spark),
        num_shards,
    )


def layout_agreement(spark: SparkSession, folder: str) -> DataFrame:
    """Report which of the four layouts contain each key and whether their records match."""
    return check_jobs.reconcile_layouts(
        spark, *(table_location(folder, name) for name in _BINARY_TABLES)
    )


def corrupt_input_report(spark: SparkSession, folder: str) -> DataFrame:
    """Return every corrupt row in the JSON and binary tables."""
    table_names = ("json_docs", "val_lists", *_BINARY_TABLES)
    return check_jobs.find_corrupt_inputs(
        spark, **{name: table_location(folder, name) for name in table_names}
    )


def proto_salvage_records(spark: SparkSession, folder: str) -> DataFrame:
    """Recover the records preceding the first error in each corrupt list, map and shard file."""
    locations = (table_location(folder, name) for name in _BINARY_TABLES[1:])
    return repair_jobs.salvage_binary(spark, *locations, allocate_scratch_path(spark))


def erase_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Erase the keys in ``key_probes`` from the four layouts, and return a summary per entry and file."""
    locations = (
        table_location(folder, name) for name in ("key_probes", *_BINARY_TABLES)
    )
    return repair_jobs.erase_keys(spark, *locations, allocate_scratch_path(spark))


def restore_from_layouts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each key's record, resolved by majority vote across the four layouts, and the layouts repaired."""
    locations = (table_location(folder, name) for name in _BINARY_TABLES)
    return repair_jobs.restore_layouts(spark, *locations, allocate_scratch_path(spark))
