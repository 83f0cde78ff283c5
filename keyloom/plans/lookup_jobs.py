"""Key lookup jobs for every store layout: store, key_value, list, map, shards or sharded_table."""

import logging
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from keyloom.functions.hashing import shard_for_key
from keyloom.operators.faults import PersistFn, valid_records_or_fail
from keyloom.operators.lookup import lookup_probes, hit_counts, count_probes_by_key
from keyloom.operators.messages import decode_messages
from keyloom.operators.sketches import KeyFilter
from keyloom.operators.skew import prefilter_by_keys
from keyloom.record import FIELD_NAMES
from keyloom.sources.binary_files import read_byte_ranges
from keyloom.sources.csv_files import read_probes
from keyloom.sources.snapshots import Draft, publish, require_latest_snapshot
from keyloom.sources.stores import LiteralKeyFilter, ProbeKeyFilter, Store, open_store
from keyloom.sources.tables import read_keyed_table
from keyloom.workspace import materialize, scratch_run, write_aside

log = logging.getLogger(__name__)


@scratch_run()
def fetch_records(
    spark: SparkSession, keys: str, store: str, output: str, layout: str = "list"
) -> DataFrame:
    """Return the record and probe count for each distinct key in a key list, including misses."""
    probes = read_probes(spark, keys)
    opened_store = open_store(
        spark,
        store,
        layout,
        FIELD_NAMES,
        ProbeKeyFilter(probes),
        _persist_fn_for_layout(layout),
    )
    with publish(spark, output) as draft:
        _quarantine_corrupt_files(draft, opened_store)
        fetched = _fetch(
            opened_store.aligned(count_probes_by_key(probes)), opened_store
        )
        observation = Observation()
        results = draft.write_table(
            "answers", fetched.observe(observation, *hit_counts())
        )
        draft.report(**observation.get)
    return results


@scratch_run()
def probe_keys(
    spark: SparkSession, keys: str, store: str, output: str, layout: str = "list"
) -> DataFrame:
    """Count lookup hits and misses per key list, including duplicate keys. Only keys are decoded."""
    probes = read_probes(spark, keys)
    opened_store = open_store(
        spark, store, layout, [], ProbeKeyFilter(probes), _persist_fn_for_layout(layout)
    )
    agg_exprs = hit_counts(weight="1")
    if opened_store.num_shards:
        agg_exprs.append(F.expr("int(count(DISTINCT shard)) AS shards_touched"))
    results = lookup_probes(
        _route_to_shards(probes.select("request_id", "probe_key"), opened_store),
        opened_store.answers,
    )
    with publish(spark, output) as draft:
        _quarantine_corrupt_files(draft, opened_store)
        return draft.write_table(
            "counts", results.groupBy("request_id").agg(*agg_exprs)
        )


def look_up(
    spark: SparkSession, store: str, keys: Sequence[str], layout: str = "shards"
) -> DataFrame:
    """Run a point lookup for one or a few keys. Reads of a sharded store are pruned to those keys' shards."""
    if not keys or isinstance(keys, str):
        raise ValueError("keys must be a list of at least one key")
    probes = spark.createDataFrame(pa.table({"probe_key": sorted(set(keys))}))
    return _fetch(
        probes, open_store(spark, store, layout, FIELD_NAMES, LiteralKeyFilter(keys))
    )


def fetch_by_index(spark: SparkSession, keys: str, index: str) -> DataFrame:
    """Fetch records from binary list files using their offset index, decoding only the requested messages."""
    snapshot = require_latest_snapshot(spark, index)
    probes = read_probes(spark, keys)
    offsets = prefilter_by_keys(
        snapshot.table("index").withColumnRenamed("org", "probe_key"),
        probes,
        "probe_key",
    )
    index_results = materialize(
        lookup_probes(count_probes_by_key(probes), offsets, repeats=False)
    )
    messages = read_byte_ranges(
        spark, snapshot.properties["indexed"], index_results.filter("found")
    )
    probe_columns = ["probe_key", "probes", "found"]
    hits = valid_records_or_fail(decode_messages(messages, probe_columns))
    return hits.unionByName(
        index_results.filter("NOT found").select(probe_columns),
        allowMissingColumns=True,
    )


def build_key_filter(spark: SparkSession, store: str, output: str) -> DataFrame:
    """Save a Bloom filter of a keyed table's keys, at 2.5 bytes per key. Returns its blocks."""
    key_filter = KeyFilter.build(read_keyed_table(spark, store))
    with publish(spark, output) as draft:
        draft.properties["filter_blocks"] = key_filter.num_blocks
        return draft.write_table("key_filter", key_filter.blocks)


def screen_keys(spark: SparkSession, keys: str, key_filter: str) -> DataFrame:
    """Check which keys may exist using only a saved Bloom filter, so that most misses avoid a store lookup."""
    snapshot = require_latest_snapshot(spark, key_filter)
    check_membership = KeyFilter(
        snapshot.table("key_filter"), snapshot.properties["filter_blocks"]
    ).screen
    return check_membership(count_probes_by_key(read_probes(spark, keys)))


def _persist_fn_for_layout(layout: str) -> PersistFn | None:
    """Return the persist function for quarantining corrupt files, or None for dumps, which flag corruption inline."""
    return None if layout == "key_value" else write_aside


def _route_to_shards(probes: DataFrame, store: Store) -> DataFrame:
    return (
        probes.withColumn("shard", shard_for_key("probe_key", store.num_shards))
        if store.num_shards
        else probes
    )


def _fetch(distinct_probes: DataFrame, store: Store) -> DataFrame:
    return lookup_probes(
        _route_to_shards(distinct_probes, store), store.answers, repeats=False
    ).fillna({"corrupt": False})


def _quarantine_corrupt_files(draft: Draft, store: Store) -> None:
    def report_missing_shards() -> None:
        if missing := sorted(store.find_missing_shards()):
            draft.report(missing_shards=missing)
            log.warning(
                "Shards %s have no files, so their keys count as not found", missing
            )

    draft.alongside(report_missing_shards)
    if store.corrupt_inputs is not None and "file_id" in store.corrupt_inputs.columns:
        draft.quarantine("corrupt_files", store.corrupt_inputs)
