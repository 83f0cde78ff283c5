"""Sharded datasets: one binary list per hash shard, stored as files or directories ``Org0.pro``, ``Org1.pro``, ..."""

import re
from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyloom.functions.hashing import shard_for_key
from keyloom.functions.wire_encoding import encode_frame
from keyloom.operators.messages import with_message
from keyloom.operators.ordering import range_sorted
from keyloom.record import DEFAULT_SHARDS, FIELD_NAMES
from keyloom.sources.binary_files import BINARY_FORMAT, load_binary_files
from keyloom.sources.filesystem import child_names, is_folder
from keyloom.sources.part_files import write_empty_part, write_parts
from keyloom.sources.snapshots import (
    Draft,
    Snapshot,
    find_latest_snapshot,
    resolve_location,
)
from keyloom.sources.tables import is_table, read_landing_table
from keyloom.sources.whole_files import RawFiles

# Name of the output dataset that tracks data appended to the shards.
ADDED_SHARDS_DATASET = "added_shards"

_SHARD_NAME = "Org%d.pro"
_SHARD_PATTERN = r"Org([0-9]+)\.pro"


@dataclass(frozen=True)
class ShardedDataset:
    """A directory of shards, or a landing table of shard files (``file_id``, ``shard``, ``payload``).

    ``additions`` are appended paths in the same format. Their files are ordered after all earlier files.
    """

    spark: SparkSession
    path: str
    num_shards: int
    additions: Sequence[str] = ()

    @classmethod
    def open(cls, spark: SparkSession, location: str) -> "ShardedDataset":
        """Open the dataset at ``location``, using the default shard count if none is recorded."""
        if snapshot := find_latest_snapshot(spark, location):
            return cls.of(snapshot)
        path = resolve_location(spark, location, "shards")
        if not is_table(path) and not is_folder(path):
            raise FileNotFoundError(f"No sharded dataset at {path}")
        return cls(spark, path, DEFAULT_SHARDS)

    @classmethod
    def of(cls, snapshot: Snapshot) -> "ShardedDataset":
        """Return the sharded dataset of a published snapshot or a draft."""
        additions = (
            snapshot.paths(ADDED_SHARDS_DATASET)
            if ADDED_SHARDS_DATASET in snapshot.datasets
            else ()
        )
        return cls(
            snapshot.spark,
            snapshot.path("shards"),
            snapshot.properties["num_shards"],
            additions,
        )

    def present_shards(self) -> set[int]:
        """Return the shards that have at least one file, including empty files."""
        if is_table(self.path):
            return distinct_shards(
                self.spark.read.schema("shard int").parquet(*self._layers())
            )
        return {shard for shard, _ in self._shard_paths()}

    def files(
        self, shards: Collection[int] | None = None, with_empty: bool = False
    ) -> DataFrame:
        """Read the files of ``shards`` (default: all), each with the ``shard`` that its name indicates."""
        if is_table(self.path):
            tables = (
                read_landing_table(self.spark, path, "file_id", "shard", "payload")
                for path in self._layers()
            )
            files = reduce(DataFrame.unionByName, tables)
            return (
                files
                if shards is None
                else files.filter(f"shard IN ({', '.join(map(str, shards)) or 'NULL'})")
            )
        return self._with_shard(load_binary_files(self._raw_files(shards), with_empty))

    def files_as_one_folder(self) -> DataFrame:
        """Read all files, rewriting each appended raw file's ``file_id`` to sort last in its base shard directory."""
        files = self.files(with_empty=True)
        if is_table(self.path) or not self.additions:
            return files
        pattern = f".*/([^/]+)/{ADDED_SHARDS_DATASET}/([^/]+)/([^/]+)$"
        new_id = F.concat(
            F.lit(self.path), F.regexp_replace("file_id", pattern, "/$2/~$1-$3")
        )
        return files.withColumn(
            "file_id",
            F.when(F.col("file_id").rlike(pattern), new_id).otherwise(F.col("file_id")),
        )

    def file_sizes(self) -> DataFrame:
        """Return ``shard`` and ``n_bytes`` for every file."""
        if is_table(self.path):
            files = self.spark.read.schema("shard int, payload binary").parquet(
                *self._layers()
            )
            return files.selectExpr("shard", "octet_length(payload) AS n_bytes")
        return self._with_shard(self._raw_files().sizes()).selectExpr(
            "shard", "size AS n_bytes"
        )

    def _layers(self) -> list[str]:
        return [self.path, *self.additions]

    def _shard_paths(self) -> list[tuple[int, str]]:
        matches = (
            (root, re.fullmatch(_SHARD_PATTERN, name))
            for root in self._layers()
            for name in child_names(root)
        )
        return [
            (int(match[1]), f"{root}/{match[0]}") for root, match in matches if match
        ]

    def _raw_files(self, shards: Collection[int] | None = None) -> RawFiles:
        return RawFiles(
            self.spark,
            [
                path
                for shard, path in self._shard_paths()
                if shards is None or shard in shards
            ],
        )

    def _with_shard(self, files: DataFrame) -> DataFrame:
        relative_path = F.expr(f"substring(file_id, {len(self.path) + 1})")
        return files.withColumn(
            "shard", F.regexp_extract(relative_path, _SHARD_PATTERN, 1).cast("int")
        )


def distinct_shards(df: DataFrame) -> set[int]:
    """Collect the distinct ``shard`` values in ``df``. The result size is bounded by the shard count."""
    return {row.shard for row in df.select("shard").distinct().collect()}


def write_shards(
    draft: Draft,
    records: DataFrame,
    order: Sequence[str],
    num_shards: int,
    sort: Callable[..., DataFrame] = range_sorted,
) -> ShardedDataset:
    """Write typed or encoded (``org``, ``payload``) records to exactly ``num_shards`` shards, sorted by ``order``.

    ``sort`` range-partitions rows by shard and ``order``, so a large shard is written in parallel as many part files.
    """
    folder = draft.new_folder("shards")
    draft.properties["num_shards"] = num_shards
    draft.datasets.pop(ADDED_SHARDS_DATASET, None)
    is_encoded = "payload" in records.columns
    columns = dict.fromkeys([*order, *(["payload"] if is_encoded else FIELD_NAMES)])
    sorted_df = sort(
        records.select(shard_for_key("org", num_shards).alias("shard"), *columns),
        "shard",
        *order,
    )
    write_shard_parts(sorted_df if is_encoded else with_message(sorted_df), folder)
    for shard in range(num_shards):
        write_empty_part(f"{folder}/{_SHARD_NAME % shard}", BINARY_FORMAT)
    return ShardedDataset(draft.spark, folder, num_shards)


def write_shard_parts(sorted_df: DataFrame, folder: str) -> None:
    """Write messages (``payload``) to their shard directories. The input must be range-sorted by ``shard`` first."""
    stem = F.expr("concat('{}', shard, '{}/part')".format(*_SHARD_NAME.split("%d")))
    write_parts(sorted_df, encode_frame("payload"), folder, BINARY_FORMAT, stem)
