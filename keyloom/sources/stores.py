"""A common key lookup interface for all record storage layouts."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyloom.functions.hashing import shard_for_key, get_shards_for_keys
from keyloom.operators.faults import PersistFn, corrupt, has_split_files, sound
from keyloom.operators.keyed import latest_by_key
from keyloom.operators.messages import SCANNERS_BY_LAYOUT, decode_messages, scan_lists
from keyloom.operators.sharding import with_misrouted
from keyloom.operators.skew import prefilter_by_keys
from keyloom.record import FIELD_NAMES
from keyloom.sources.binary_files import read_binary_files
from keyloom.sources.buckets import BucketedStore
from keyloom.sources.shard_files import ShardedDataset, distinct_shards
from keyloom.sources.snapshots import find_latest_snapshot, require_latest_snapshot
from keyloom.sources.tables import read_key_value_dump, read_keyed_table

_FILE_ORDER = ["file_id", "pos"]


class Store(NamedTuple):
    """A store opened for key lookups.

    ``answers`` has one row per ``probe_key``, with a ``corrupt`` flag and the requested fields. Only key-value dump
    entries can be flagged; other layouts drop corrupt files entirely. ``corrupt_inputs`` lists the corrupt entries
    or files. Sharded stores also exclude their ``misrouted`` records. ``aligned`` co-partitions distinct keys with
    ``answers``, so that a join does not need to shuffle the store.
    """

    answers: DataFrame
    corrupt_inputs: DataFrame | None = None
    num_shards: int | None = None
    find_missing_shards: Callable[[], set[int]] = set
    misrouted: DataFrame | None = None
    aligned: Callable[[DataFrame], DataFrame] = lambda keys: keys


class KeyFilter:
    """Prunes store reads to the keys being looked up. The base implementation matches all keys."""

    def shards(self, num_shards: int) -> set[int]:
        """Return the shards that must be read."""
        return set(range(num_shards))

    def files(self, files: DataFrame) -> DataFrame:
        """Return the binary files that must be decoded."""
        return files

    def rows(self, df: DataFrame) -> DataFrame:
        """Return the rows whose ``probe_key`` may match a lookup key."""
        return df

    def bucketed_rows(self, store: BucketedStore) -> DataFrame:
        """Return the records of a bucketed store that may match a lookup key."""
        return store.records()


@dataclass
class ProbeKeyFilter(KeyFilter):
    """Filters by the keys in a ``probes`` DataFrame of any size."""

    probes: DataFrame

    def shards(self, num_shards: int) -> set[int]:
        return distinct_shards(
            self.probes.select(shard_for_key("probe_key", num_shards).alias("shard"))
        )

    def rows(self, df: DataFrame) -> DataFrame:
        return prefilter_by_keys(df, self.probes, "probe_key")

    def bucketed_rows(self, store: BucketedStore) -> DataFrame:
        keys = self.probes.selectExpr("probe_key AS org")
        records = store.joinable(store.buckets_of(keys, "org"))
        return records.join(store.aligned(keys.distinct(), "org"), "org", "left_semi")


@dataclass
class LiteralKeyFilter(KeyFilter):
    """Filters by literal ``keys``, skipping Parquet pages and any binary files that lack the key bytes."""

    keys: Sequence[str]

    def shards(self, num_shards: int) -> set[int]:
        return set(get_shards_for_keys(self.keys, num_shards))

    def files(self, files: DataFrame) -> DataFrame:
        has_key = reduce(
            or_, (F.contains("payload", F.lit(key.encode())) for key in self.keys)
        )
        # Corruption in any split invalidates the whole file, so no split can be skipped.
        return files.filter(
            has_key | F.expr("length(payload) < file_bytes")
            if has_split_files(files)
            else has_key
        )

    def rows(self, df: DataFrame) -> DataFrame:
        return df.filter(F.col("probe_key").isin(*self.keys))

    def bucketed_rows(self, store: BucketedStore) -> DataFrame:
        return store.records(store.buckets_of_literals(self.keys)).filter(
            F.col("org").isin(*self.keys)
        )


def open_store(
    spark: SparkSession,
    location: str,
    layout: str,
    fields: Sequence[str] = FIELD_NAMES,
    wanted: KeyFilter | None = None,
    keep: PersistFn | None = None,
) -> Store:
    """Open a store, reading only the data needed to return ``fields`` for the keys matched by ``wanted``.

    If given, ``keep`` persists the decoded rows, so files are decoded once for both ``answers`` and ``corrupt_inputs``.
    """
    openers = {
        "store": _open_keyed_table,
        "key_value": partial(_open_key_value_dump, keep),
        "list": partial(_open_files, "list", keep),
        "map": partial(_open_files, "map", keep),
        "shards": partial(_open_shards, keep),
        "sharded_table": _open_sharded_table,
    }
    if layout not in openers:
        raise ValueError(f"Unknown layout {layout!r}; choose from {', '.join(openers)}")
    return openers[layout](spark, location, fields, wanted or KeyFilter())


def _open_keyed_table(
    spark: SparkSession, location: str, fields: Sequence[str], wanted: KeyFilter
) -> Store:
    exprs = ["org AS probe_key", "false AS corrupt", *fields]
    if store := BucketedStore.of(find_latest_snapshot(spark, location)):
        return Store(
            wanted.bucketed_rows(store).selectExpr(*exprs),
            aligned=partial(store.aligned, key="probe_key"),
        )
    return Store(wanted.rows(read_keyed_table(spark, location).selectExpr(*exprs)))


def _open_key_value_dump(
    keep: PersistFn | None,
    spark: SparkSession,
    location: str,
    fields: Sequence[str],
    wanted: KeyFilter,
) -> Store:
    entries = wanted.rows(
        read_key_value_dump(spark, location).withColumnRenamed("entry_key", "probe_key")
    )
    decoded_df = decode_messages(entries, ["probe_key"], fields, keep)
    return Store(
        decoded_df.selectExpr("probe_key", "fault IS NOT NULL AS corrupt", *fields),
        corrupt(decoded_df, "probe_key"),
    )


def _open_files(
    layout: str,
    keep: PersistFn | None,
    spark: SparkSession,
    location: str,
    fields: Sequence[str],
    wanted: KeyFilter,
) -> Store:
    key = "map_key" if layout == "map" else "org"
    files = wanted.files(read_binary_files(spark, location, layout))
    scanned_df = SCANNERS_BY_LAYOUT[layout](files, _scanned_columns(key, fields), keep)
    return Store(
        _deduplicate_by_key(sound(scanned_df), key, _FILE_ORDER, fields, wanted),
        corrupt(scanned_df, "file_id"),
    )


def _open_shards(
    keep: PersistFn | None,
    spark: SparkSession,
    location: str,
    fields: Sequence[str],
    wanted: KeyFilter,
) -> Store:
    return open_shards(ShardedDataset.open(spark, location), fields, wanted, keep)


def open_shards(
    dataset: ShardedDataset,
    fields: Sequence[str] = FIELD_NAMES,
    wanted: KeyFilter | None = None,
    keep: PersistFn | None = None,
) -> Store:
    """Like :func:`open_store`, for an existing :class:`ShardedDataset`, whether published or not.

    If ``wanted`` is omitted, every file is read, including files of shards that no key hashes to.
    """
    shards = (wanted or KeyFilter()).shards(dataset.num_shards)
    files = wanted.files(dataset.files(shards)) if wanted else dataset.files()
    scanned_df = scan_lists(files, _scanned_columns("org", fields), keep)
    records = with_misrouted(sound(scanned_df), dataset.num_shards)
    return Store(
        _deduplicate_by_key(
            records.filter("NOT misrouted"),
            "org",
            _FILE_ORDER,
            fields,
            wanted or KeyFilter(),
        ),
        corrupt(scanned_df, "file_id", "shard"),
        dataset.num_shards,
        lambda: shards - dataset.present_shards(),
        records.filter("misrouted").drop("misrouted"),
    )


def _open_sharded_table(
    spark: SparkSession, location: str, fields: Sequence[str], wanted: KeyFilter
) -> Store:
    snapshot = require_latest_snapshot(spark, location)
    num_shards = snapshot.properties["num_shards"]
    records = snapshot.table("sharded_table").filter(
        F.col("shard").isin(*wanted.shards(num_shards))
    )
    return Store(
        _deduplicate_by_key(records, "org", ["seq"], fields, wanted),
        num_shards=num_shards,
    )


def _scanned_columns(key: str, fields: Sequence[str]) -> list[str]:
    return list(dict.fromkeys([key, "pos", *fields])) if fields else [key]


def _deduplicate_by_key(
    df: DataFrame,
    key: str,
    order_by: Sequence[str],
    fields: Sequence[str],
    wanted: KeyFilter,
) -> DataFrame:
    """Return the latest row for each key. If ``fields`` is empty, order is irrelevant and distinct keys suffice."""
    df = wanted.rows(df.withColumn("probe_key", F.col(key)))
    if fields:
        df = latest_by_key(
            df.select("probe_key", *order_by, *fields), ["probe_key"], order_by
        )
    else:
        df = df.select("probe_key").distinct()
    return df.selectExpr("probe_key", "false AS corrupt", *fields)
