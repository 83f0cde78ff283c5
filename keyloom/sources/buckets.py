"""A key-bucketed table whose read and write costs scale with the keys accessed rather than the table size.

Each bucket is one Parquet file, sorted by key, in its own folder. Bucket IDs match Spark's hash partitioning, so a
key list of any size can be joined without shuffling the stored data. A new table version references unchanged
buckets at the paths where earlier versions wrote them.

Spark only gets bucketing metadata from its catalog, so each join or write registers its own external table for the
duration of the run. The manifest remains the source of truth, and dropping these tables does not affect any files.
"""

import re
import uuid
from collections.abc import Collection, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyloom.record import FIELD_NAMES, record_schema
from keyloom.sources.filesystem import child_names, escape_glob
from keyloom.sources.snapshots import Draft, Snapshot
from keyloom.workspace import register_cleanup, scratch_run

BUCKETS = "buckets"

# Write a Bloom filter on the key for each row group, using the smallest size between 2 kB and 4 MB that gives a false
# positive rate of about 1%. This lets readers skip row groups that min/max statistics alone cannot rule out.
KEY_INDEX_OPTIONS = {
    "parquet.bloom.filter.enabled#org": "true",
    "parquet.bloom.filter.adaptive.enabled": "true",
    "parquet.bloom.filter.max.bytes": str(4 << 20),
    "parquet.bloom.filter.candidates.number#org": "12",
}

_BUCKET_FOLDER_PATTERN = re.compile(r"bucket=(\d+)$")


def bucket_of(key: str, num_buckets: int) -> Column:
    """Return the bucket ID expression for a key column."""
    return F.pmod(F.hash(key), F.lit(num_buckets))


@dataclass(frozen=True)
class BucketedStore:
    """A store with ``num_buckets`` buckets. ``folders`` maps each non-empty bucket to its path."""

    spark: SparkSession
    location: str
    num_buckets: int
    folders: dict[int, str]

    @classmethod
    def of(cls, snapshot: Snapshot | None) -> "BucketedStore | None":
        """Return the bucketed store of a published snapshot or draft, or None if it has none."""
        if not snapshot or BUCKETS not in snapshot.datasets:
            return None
        folders = {_parse_bucket_id(path): path for path in snapshot.paths(BUCKETS)}
        return cls(
            snapshot.spark,
            snapshot.location,
            snapshot.properties["num_buckets"],
            folders,
        )

    def buckets_of(self, df: DataFrame, key: str) -> set[int]:
        """Return the distinct bucket IDs for the keys in ``df``."""
        return {
            bucket
            for (bucket,) in df.select(bucket_of(key, self.num_buckets))
            .distinct()
            .collect()
        }

    def buckets_of_literals(self, keys: Sequence[str]) -> set[int]:
        """Return the bucket IDs for a small list of keys without triggering a Spark job."""
        keys_df = self.spark.createDataFrame(pa.table({"org": list(keys)}))
        return {
            bucket
            for (bucket,) in keys_df.select(
                bucket_of("org", self.num_buckets)
            ).collect()
        }

    def records(self, buckets: Collection[int] | None = None) -> DataFrame:
        """Read records from the given buckets, or from all buckets by default."""
        paths = [
            escape_glob(path)
            for bucket, path in self.folders.items()
            if buckets is None or bucket in buckets
        ]
        if not paths:
            return self.spark.createDataFrame([], record_schema()).limit(0)
        return self.spark.read.schema(record_schema()).parquet(*paths)

    def joinable(self, buckets: Collection[int]) -> DataFrame:
        """Return :meth:`records` for a shuffle-free join with :meth:`aligned` rows. Valid until the run ends."""
        bucket_ids = sorted(self.folders.keys() & set(buckets))
        if not bucket_ids:
            return self.records(bucket_ids)
        table = _run_scoped_table_name(self.spark)
        self.spark.sql(
            f"""CREATE TABLE {table} ({record_schema()}, bucket int) USING parquet PARTITIONED BY (bucket)
                CLUSTERED BY (org) SORTED BY (org) INTO {self.num_buckets} BUCKETS
                LOCATION {_quote_sql_string(f"{self.location}/_{BUCKETS}")}"""
        )
        partitions = (
            f"PARTITION (bucket = {bucket}) LOCATION {_quote_sql_string(self.folders[bucket])}"
            for bucket in bucket_ids
        )
        self.spark.sql(f"ALTER TABLE {table} ADD {' '.join(partitions)}")
        return self.spark.table(table).select(*FIELD_NAMES)

    def aligned(self, df: DataFrame, key: str) -> DataFrame:
        """Repartition ``df`` to match the store's bucketing. It should have few rows per ``key``."""
        return df.repartition(self.num_buckets, key)


def write_buckets(
    draft: Draft, records: DataFrame, num_buckets: int, keep_others: bool = False
) -> BucketedStore:
    """Write records with unique keys as the draft's store. With ``keep_others``, overwrite only their buckets."""
    if num_buckets < 1:
        raise ValueError(f"num_buckets must be positive, not {num_buckets}")
    parts = (
        {_parse_bucket_id(part): part for part in draft.datasets[BUCKETS]}
        if keep_others
        else {}
    )
    folder = draft.new_folder(BUCKETS)
    bucketed_df = (
        records.select(*FIELD_NAMES)
        .repartition(num_buckets, "org")
        .withColumn("bucket", bucket_of("org", num_buckets))
    )
    writer = (
        bucketed_df.write.format("parquet")
        .options(path=folder, **KEY_INDEX_OPTIONS)
        .partitionBy("bucket")
    )
    with scratch_run():
        writer.bucketBy(num_buckets, "org").sortBy("org").saveAsTable(
            _run_scoped_table_name(draft.spark)
        )
    (new_part,) = draft.datasets[BUCKETS]
    parts |= {
        _parse_bucket_id(name): f"{new_part}/{name}"
        for name in filter(_BUCKET_FOLDER_PATTERN.match, child_names(folder))
    }
    draft.datasets[BUCKETS], draft.properties["num_buckets"] = [
        parts[bucket] for bucket in sorted(parts)
    ], num_buckets
    draft.datasets.pop("store", None)
    return BucketedStore.of(draft)


def _run_scoped_table_name(spark: SparkSession) -> str:
    name = f"keyloom_{uuid.uuid4().hex}"
    register_cleanup(spark.sql, f"DROP TABLE IF EXISTS {name}")
    return name


def _parse_bucket_id(path: str) -> int:
    return int(_BUCKET_FOLDER_PATTERN.search(path)[1])


def _quote_sql_string(text: str) -> str:
    return "'" + re.sub(r"['\\]", r"\\\g<0>", text) + "'"
