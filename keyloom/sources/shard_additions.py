"""Append records to a sharded dataset as new files ordered after the existing ones, which are never modified.

The manifest references the base dataset at its original location, followed by each append. Appended data uses the
same layout as the base dataset: shard folders or landing tables of files.
"""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyloom.functions.wire_encoding import encode_frame
from keyloom.operators.ordering import range_sorted
from keyloom.sources.shard_files import (
    ADDED_SHARDS_DATASET,
    ShardedDataset,
    write_shard_parts,
)
from keyloom.sources.snapshots import (
    ROOT_PATH,
    Draft,
    find_latest_snapshot,
    publish,
    publish_revision,
    is_same_location,
)
from keyloom.sources.tables import is_table

# Each file is a single row in a landing table, so limit it to roughly this size.
_LANDED_FILE_BYTES = 4 << 20


@contextmanager
def extending(spark: SparkSession, source: str, output: str) -> Iterator[Draft]:
    """Yield a draft that references the sharded dataset at ``source`` without copying it, and publish to ``output``."""
    dataset = ShardedDataset.open(spark, source)
    in_place = is_same_location(spark, source, output)
    if in_place and is_table(source):
        raise ValueError(
            f"The table {source} cannot hold a manifest; name an output for the extended dataset"
        )
    if not in_place and not is_table(dataset.path):
        raise ValueError(
            f"The files of {source} are ordered by name, so they can only be extended in place"
        )
    if in_place and not find_latest_snapshot(spark, source):
        # A folder with manifests is read through them, so publish the initial manifest before anything can fail.
        with publish(spark, source) as initial_draft:
            initial_draft.datasets["shards"], initial_draft.properties["num_shards"] = [
                ROOT_PATH
            ], dataset.num_shards
    with publish_revision(spark, source, output) as draft:
        if not in_place:
            draft.datasets |= {
                "shards": [dataset.path],
                ADDED_SHARDS_DATASET: list(dataset.additions),
            }
            draft.properties["num_shards"] = dataset.num_shards
        yield draft


def append_to_shards(draft: Draft, messages: DataFrame, max_shard_bytes: int) -> None:
    """Append ``messages`` (``shard``, unique ``org``, ``payload``), assuming at most ``max_shard_bytes`` per shard."""
    dataset = ShardedDataset.of(draft)
    existing_parts = draft.datasets.get(ADDED_SHARDS_DATASET, [])
    if is_table(dataset.path):
        files = _as_landed_files(
            messages, dataset, files_per_shard=max_shard_bytes // _LANDED_FILE_BYTES + 1
        )
        files.write.parquet(
            draft.new_folder(ADDED_SHARDS_DATASET, existing_parts, suffix=".parquet")
        )
    else:
        write_shard_parts(
            range_sorted(messages, "shard", "org"),
            draft.new_folder(ADDED_SHARDS_DATASET, existing_parts),
        )


def _as_landed_files(
    messages: DataFrame, dataset: ShardedDataset, files_per_shard: int
) -> DataFrame:
    """Group messages into landing table rows. File IDs follow the current maximum, widened to decimal if needed."""
    first_id = int(dataset.files().agg(F.max("file_id")).first()[0] or 0) + 1
    id_type = (
        "bigint"
        if first_id + dataset.num_shards * files_per_shard < 2**63
        else "decimal(20,0)"
    )
    id_offset_expr = (
        f"bigint(shard) * {files_per_shard} + pmod(xxhash64(org), {files_per_shard})"
    )
    file_id = F.expr(f"CAST({first_id} + {id_offset_expr} AS {id_type}) AS file_id")
    frames = messages.select(
        file_id, "shard", "org", encode_frame("payload").alias("frame")
    )
    return frames.groupBy("file_id", "shard").agg(
        F.expr("listagg(frame) WITHIN GROUP (ORDER BY org) AS payload")
    )
