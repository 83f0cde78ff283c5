"""Jobs that validate and reconcile data across multiple storage formats."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyloom.operators.envelopes import scan_envelopes
from keyloom.operators.faults import corrupt
from keyloom.operators.lookup import lookup_probes, compare_lookup_results, hit_counts
from keyloom.operators.messages import decode_messages, scan_lists, scan_maps
from keyloom.operators.value_lists import parse_editions, validate
from keyloom.plans.csv_jobs import write_all_outputs
from keyloom.plans.intake import take_json
from keyloom.plans.json_jobs import load_lookup_tables, load_store
from keyloom.record import DEFAULT_SHARDS
from keyloom.sources.binary_files import read_binary_files
from keyloom.sources.csv_files import read_probes
from keyloom.sources.json_files import read_documents
from keyloom.sources.shard_files import ShardedDataset
from keyloom.sources.snapshots import (
    require_latest_snapshot,
    publish_revision,
    unused_folders,
)
from keyloom.sources.stores import open_store
from keyloom.sources.tables import read_key_value_dump
from keyloom.sources.value_list_files import read_current_lists, read_editions
from keyloom.workspace import materialize, scratch_run


def find_corrupt_inputs(
    spark: SparkSession,
    json_docs: str = "",
    val_lists: str = "",
    kv_entries: str = "",
    list_files: str = "",
    map_files: str = "",
    shard_files: str = "",
) -> DataFrame:
    """Find every corrupt document, file and payload in the given inputs, as a pre-check for loads and lookups."""
    corrupt_by_input = {}
    if json_docs:
        corrupt_by_input["json_docs"] = corrupt(
            scan_envelopes(read_documents(spark, json_docs)), "doc_id"
        )
    if val_lists:
        corrupt_by_input["val_lists"] = corrupt(
            parse_editions(read_editions(spark, val_lists)), "list_id"
        )
    if kv_entries:
        entries = read_key_value_dump(spark, kv_entries)
        corrupt_by_input["kv_entries"] = corrupt(
            decode_messages(entries, ["entry_key"], []), "entry_key"
        )
    if list_files:
        corrupt_by_input["list_files"] = corrupt(
            scan_lists(read_binary_files(spark, list_files, "list"), []), "file_id"
        )
    if map_files:
        corrupt_by_input["map_files"] = corrupt(
            scan_maps(read_binary_files(spark, map_files, "map"), []), "file_id"
        )
    if shard_files:
        corrupt_by_input["shard_files"] = corrupt(
            scan_lists(ShardedDataset.open(spark, shard_files).files(), []), "file_id"
        )
    if not corrupt_by_input:
        raise ValueError("Name at least one input to check")
    error_dfs = [
        df.selectExpr(
            f"'{name}' AS table_name",
            f"string({df.columns[0]}) AS row_key",
            "input_bytes AS n_bytes",
            "fault AS detail",
        )
        for name, df in corrupt_by_input.items()
    ]
    return reduce(DataFrame.unionByName, error_dfs)


def reconcile_layouts(
    spark: SparkSession, kv_entries: str, list_files: str, map_files: str, shards: str
) -> DataFrame:
    """Report which keys are found in a key-value dump, a list, a map and shards, and whether their records match."""
    stores = {
        "store": open_store(spark, kv_entries, "key_value"),
        "list": open_store(spark, list_files, "list"),
        "map": open_store(spark, map_files, "map"),
        "shards": open_store(spark, shards, "shards"),
    }
    return compare_lookup_results(
        {name: store.answers.filter("NOT corrupt") for name, store in stores.items()}
    )


def prepare_load_and_probe(
    spark: SparkSession,
    source: str,
    keys: str,
    output: str,
    num_shards: int = DEFAULT_SHARDS,
) -> DataFrame:
    """Export CSV files to every format, load the store from the envelopes, and look up two key lists in each layout.

    Uses the exported key list and ``keys``. All four layouts must produce the same metrics.
    """
    write_all_outputs(spark, source, output, num_shards)
    with scratch_run(), publish_revision(spark, output, output) as draft:
        records_future = draft.alongside(take_json, draft, output)
        lists = load_lookup_tables(draft, read_current_lists(spark, output))
        load_store(draft, validate(records_future.result(), lists))
    key_lists = {
        "exported": read_probes(spark, output),
        "probes": read_probes(spark, keys),
    }
    tagged = [
        probes.select("probe_key", F.lit(name).alias("key_list"))
        for name, probes in key_lists.items()
    ]
    count_exprs = [
        F.expr(f"count_if(key_list = '{name}') AS in_{name}") for name in key_lists
    ]
    probe_counts = materialize(
        reduce(DataFrame.unionByName, tagged).groupBy("probe_key").agg(*count_exprs)
    )
    metrics = [
        F.struct(
            F.lit(name).alias("key_list"),
            *hit_counts(weight=f"in_{name}"),
            F.expr(f"coalesce(sum(in_{name} * no_emp), 0) AS employees"),
        )
        for name in key_lists
    ]
    results = [
        lookup_probes(
            probe_counts,
            open_store(spark, output, layout, ["no_emp"]).answers,
            repeats=False,
        )
        .agg(F.array(metrics).alias("figures"))
        .select(F.lit(layout).alias("layout"), F.inline("figures"))
        for layout in ("list", "map", "shards", "store")
    ]
    return reduce(DataFrame.unionByName, results)


def describe_output(spark: SparkSession, location: str) -> DataFrame:
    """List a published output's current folders, reported metrics and unreferenced folders."""
    snapshot = require_latest_snapshot(spark, location)
    rows = [
        ("dataset", name, part)
        for name, parts in sorted(snapshot.datasets.items())
        for part in parts
    ]
    rows += [
        ("report", name, str(value))
        for name, value in snapshot.properties.get("report", {}).items()
    ]
    rows += [("unused", None, folder) for folder in unused_folders(snapshot)]
    return spark.createDataFrame(rows, "kind string, name string, value string")
