"""Jobs that read, audit and rebuild sharded datasets. Messages are copied verbatim, preserving unknown fields."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from keyloom.functions.hashing import shard_for_key
from keyloom.functions.wire_encoding import framed_size
from keyloom.operators import sharding
from keyloom.operators.faults import corrupt, sound, valid_records_or_fail
from keyloom.operators.keyed import (
    OUTCOMES,
    latest_by_key,
    get_latest_records,
    outcome_counts,
    with_outcomes,
)
from keyloom.operators.messages import decode_messages, scan_lists, with_message
from keyloom.record import DEFAULT_SHARDS, FIELD_NAMES
from keyloom.sources.binary_files import read_in_order
from keyloom.sources.shard_additions import append_to_shards, extending
from keyloom.sources.shard_files import ShardedDataset, write_shards
from keyloom.sources.snapshots import Draft, publish, publish_revision
from keyloom.sources.stores import ProbeKeyFilter, open_shards
from keyloom.sources.tables import read_feed, read_key_value_dump
from keyloom.workspace import scratch_run, write_aside

_SORT_COLUMNS = ["file_id", "pos"]


def read_shards(
    spark: SparkSession, source: str, quarantine: str, shards: Sequence[int]
) -> DataFrame:
    """Read only the selected shards and return the latest record per shard and key."""
    scanned = scan_lists(
        ShardedDataset.open(spark, source).files(shards), keep=write_aside
    )
    with publish(spark, quarantine) as draft:
        draft.quarantine("corrupt_files", corrupt(scanned, "file_id", "shard"))
    return latest_by_key(sound(scanned), ["shard", "org"], _SORT_COLUMNS).select(
        "shard", "file_id", *FIELD_NAMES
    )


def audit_shards(spark: SparkSession, source: str) -> DataFrame:
    """Check a sharded dataset for missing shards, corrupt and empty files, duplicate keys and misrouted records."""
    dataset = ShardedDataset.open(spark, source)
    return sharding.audit_shards(
        dataset.files(), dataset.file_sizes(), dataset.num_shards
    )


def append_changes(
    spark: SparkSession, feed: str, shards: str, output: str = ""
) -> DataFrame:
    """Append the feed's new and changed records to the shards without modifying existing files.

    Works in place. ``output`` is only required for a landing table, which it then references. ``shard_changes`` holds
    the outcome counts and bytes added per shard. Returns each feed key with its current record in the shards.
    """
    with scratch_run(), extending(spark, shards, output or shards) as draft:
        dataset = ShardedDataset.of(draft)
        incoming = write_aside(get_latest_records(read_feed(spark, feed)))
        store = open_shards(
            dataset,
            wanted=ProbeKeyFilter(incoming.selectExpr("org AS probe_key")),
            keep=write_aside,
        )
        draft.quarantine("corrupt_files", store.corrupt_inputs)
        draft.quarantine("misrouted_records", store.misrouted)
        changes = draft.write_table(
            "changes", _compute_changes(incoming, store.answers, dataset.num_shards)
        )
        if max_bytes_added := _report_changes(draft, changes):
            append_to_shards(
                draft,
                changes.filter("n_bytes > 0").select("shard", "org", "payload"),
                max_bytes_added,
            )
    results = open_shards(
        ShardedDataset.of(draft),
        wanted=ProbeKeyFilter(changes.selectExpr("org AS probe_key")),
    ).answers
    return changes.join(results, "org", "left").select(
        "shard", "seq", "outcome", "n_bytes", *FIELD_NAMES
    )


def _compute_changes(
    incoming: DataFrame, existing: DataFrame, num_shards: int
) -> DataFrame:
    """Return each incoming key's ``outcome``, the ``payload`` to append, if any, and its framed size ``n_bytes``."""
    payload = F.expr("if(outcome = 'unchanged', NULL, payload) AS payload")
    classified = with_message(with_outcomes(incoming, existing)).select(
        shard_for_key("org", num_shards).alias("shard"),
        "org",
        "seq",
        "outcome",
        payload,
    )
    with_sizes = classified.withColumn(
        "n_bytes", F.octet_length("payload").cast("bigint")
    )
    return with_sizes.withColumn(
        "n_bytes", F.coalesce(framed_size("n_bytes"), F.lit(0)).cast("bigint")
    )


def _report_changes(draft: Draft, changes: DataFrame) -> int:
    """Write per-shard metrics and report their totals. Returns the maximum number of bytes added to any shard."""
    by_shard = changes.groupBy("shard").agg(
        *outcome_counts(), F.sum("n_bytes").alias("bytes_added")
    )
    agg_exprs = [
        F.expr(f"coalesce(sum({name}), 0) AS {name}")
        for name in (*OUTCOMES, "bytes_added")
    ]
    observation = Observation()
    draft.write_table(
        "shard_changes",
        by_shard.observe(observation, *agg_exprs, F.max("bytes_added").alias("most")),
    )
    metrics = observation.get
    max_bytes_added = metrics.pop("most") or 0
    draft.report(**metrics)
    return max_bytes_added


def compact_shards(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Rewrite each shard as one list sorted by key, without superseded or misrouted records. Works in place."""
    dataset = ShardedDataset.open(spark, source)
    with scratch_run(), publish_revision(spark, source, output) as draft:
        records = sharding.with_misrouted(
            _ingest_messages(draft, dataset), dataset.num_shards
        )
        draft.quarantine(
            "misrouted_records", records.filter("misrouted").drop("misrouted")
        )
        latest = latest_by_key(
            records.filter("NOT misrouted").select("org", *_SORT_COLUMNS, "payload"),
            ["org"],
            _SORT_COLUMNS,
        )
        compacted = write_shards(draft, latest, ["org"], dataset.num_shards)
    return _read_back(compacted)


def reshard(
    spark: SparkSession, source: str, output: str, num_shards: int
) -> DataFrame:
    """Repartition a dataset into ``num_shards`` shards, preserving record order and duplicates. Works in place."""
    dataset = ShardedDataset.open(spark, source)
    with scratch_run(), publish_revision(spark, source, output) as draft:
        resharded = write_shards(
            draft, _ingest_messages(draft, dataset), _SORT_COLUMNS, num_shards
        )
    return _read_back(resharded)


def _ingest_messages(draft: Draft, dataset: ShardedDataset) -> DataFrame:
    scanned = scan_lists(dataset.files(), ["pos", "org", "stored"], write_aside)
    draft.quarantine("corrupt_files", corrupt(scanned, "file_id", "shard"))
    return sound(scanned).withColumnRenamed("stored", "payload")


def _read_back(dataset: ShardedDataset) -> DataFrame:
    return read_in_order(dataset.files(), within=["shard"])


def migrate_to_shards(
    spark: SparkSession, source: str, output: str, num_shards: int = DEFAULT_SHARDS
) -> DataFrame:
    """Migrate a key-value dump to shards, quarantining entries that are corrupt or have a mismatched record key."""
    decoded = decode_messages(
        read_key_value_dump(spark, source), ["entry_key", "payload"], ["org"]
    )
    reject_reason = F.expr(
        "CASE WHEN fault IS NOT NULL THEN 'corrupt' WHEN org <> entry_key THEN 'mismatched' END"
    )
    entries = write_aside(
        decoded.select("entry_key", "payload", reject_reason.alias("problem"), "fault")
    )
    with publish(spark, output) as draft:
        draft.quarantine("unmigrated_entries", entries.filter("problem IS NOT NULL"))
        valid = entries.filter("problem IS NULL").withColumnRenamed("entry_key", "org")
        written = valid_records_or_fail(
            scan_lists(
                write_shards(draft, valid, ["org"], num_shards).files(), ["n_bytes"]
            )
        )
    source_metrics = entries.select(
        shard_for_key("entry_key", num_shards).alias("shard"), "problem"
    ).selectExpr(
        "shard",
        "1 AS entries",
        "int(problem = 'corrupt') AS corrupt",
        "int(problem = 'mismatched') AS mismatched",
    )
    target_metrics = written.select(
        "shard", F.lit(1).alias("migrated"), framed_size("n_bytes").alias("n_bytes")
    )
    metric_columns = ["entries", "corrupt", "mismatched", "migrated", "n_bytes"]
    return sharding.totals_by_shard(
        [source_metrics, target_metrics], metric_columns, num_shards
    )
