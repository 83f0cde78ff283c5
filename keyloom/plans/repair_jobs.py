"""Jobs that rewrite several storage layouts together: salvage, erasure and restoration.

Each job publishes all its layouts in one version, so the old ones stay readable until every new one is complete.
"""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyloom.operators import erasure
from keyloom.operators.faults import valid_records_or_fail
from keyloom.operators.lookup import compare_lookup_results, resolve_by_majority
from keyloom.operators.messages import SCANNERS_BY_LAYOUT, salvage_files, with_message
from keyloom.operators.ordering import range_sorted
from keyloom.record import FIELD_NAMES
from keyloom.sources.binary_files import (
    read_binary_files,
    rewrite_files,
    write_list,
    write_map,
)
from keyloom.sources.csv_files import read_probes
from keyloom.sources.shard_files import ShardedDataset, write_shards
from keyloom.sources.snapshots import Draft, publish, resolve_location
from keyloom.sources.stores import Store, open_shards, open_store
from keyloom.sources.tables import read_key_value_dump
from keyloom.workspace import write_aside

# Maps each dataset to its landing table and payload layout.
_DATASET_LAYOUTS = {
    "entries": ("kv_entries", "key_value"),
    "list": ("list_files", "list"),
    "map": ("map_files", "map"),
    "shards": ("shard_files", "list"),
}


def salvage_binary(
    spark: SparkSession, list_files: str, map_files: str, shards: str, output: str
) -> DataFrame:
    """Recover the records preceding the corruption in list, map and shard files, and publish them as valid files.

    The ``salvaged_files`` table reports the recovered records and lost bytes per file.
    """

    def salvage_dataset(dataset: str, location: str) -> tuple[DataFrame, DataFrame]:
        table_name, layout = _DATASET_LAYOUTS[dataset]
        files, report = salvage_files(_read_payloads(draft, dataset, location), layout)
        rewrite_files(draft, dataset, files, resolve_location(spark, location, dataset))
        records = valid_records_or_fail(SCANNERS_BY_LAYOUT[layout](files))
        key_expr = "map_key" if layout == "map" else "string(NULL) AS map_key"
        table_expr = f"'{table_name}' AS table_name"
        return records.selectExpr(
            table_expr, "file_id", "pos", key_expr, *FIELD_NAMES
        ), report.selectExpr(table_expr, "*")

    with publish(spark, output) as draft:
        futures = [
            draft.alongside(salvage_dataset, *args)
            for args in {"list": list_files, "map": map_files, "shards": shards}.items()
        ]
        records, reports = (
            _union_all(dfs) for dfs in zip(*(future.result() for future in futures))
        )
        agg_exprs = [
            "count(*) AS corrupt_files",
            *(
                f"coalesce(sum({name}), 0) AS {name}"
                for name in ("recovered", "lost_bytes")
            ),
        ]
        draft.report(
            **draft.write_table("salvaged_files", reports)
            .selectExpr(*agg_exprs)
            .first()
            .asDict()
        )
    return records


def erase_keys(
    spark: SparkSession,
    keys: str,
    kv_entries: str,
    list_files: str,
    map_files: str,
    shards: str,
    output: str,
) -> DataFrame:
    """Erase keys from all four layouts, including superseded and misrouted copies, and return a per-file summary.

    Corrupt payloads may contain a requested key, so they are dropped and listed in ``corrupt_inputs`` without their
    bytes. ``unmatched_keys`` lists the keys that matched no record. The inputs are not modified.
    """
    keys_to_erase = write_aside(read_probes(spark, keys).select("probe_key").distinct())

    def erase_from_dataset(dataset: str, location: str) -> tuple[DataFrame, DataFrame]:
        (table_name, layout), payloads = _DATASET_LAYOUTS[dataset], _read_payloads(
            draft, dataset, location
        )
        items = erasure.find_items(payloads, layout, keys_to_erase)
        purged = erasure.remove_items(payloads, layout, items)
        if layout == "key_value":
            written = draft.write_table(
                dataset, purged.toDF("entry_key", "payload")
            ).toDF("file_id", "payload")
        else:
            written = rewrite_files(
                draft, dataset, purged, resolve_location(spark, location, dataset)
            )
        remaining_items = erasure.find_items(written, layout, keys_to_erase)
        if violation := remaining_items.filter(
            "fault IS NOT NULL OR size(listed) > 0"
        ).first():
            raise RuntimeError(
                f"{violation.file_id} of {table_name} is not clean after erasure"
            )
        id_exprs = [f"'{table_name}' AS table_name", "string(file_id) AS row_key"]
        summary = erasure.summarize_erasure(payloads, items, written, remaining_items)
        return summary.selectExpr(*id_exprs, *summary.columns[1:]), items.selectExpr(
            *id_exprs, "fault", "listed"
        )

    with publish(spark, output) as draft:
        futures = [
            draft.alongside(erase_from_dataset, *args)
            for args in zip(
                _DATASET_LAYOUTS, (kv_entries, list_files, map_files, shards)
            )
        ]
        summary, items = (
            _union_all(dfs) for dfs in zip(*(future.result() for future in futures))
        )
        draft.quarantine(
            "corrupt_inputs", items.filter("fault IS NOT NULL").drop("listed")
        )
        matched = items.select(F.explode("listed").alias("probe_key")).distinct()
        unmatched = keys_to_erase.join(matched, "probe_key", "left_anti")
        draft.report(
            unmatched_keys=draft.write_table("unmatched_keys", unmatched).count()
        )
    return summary


def restore_layouts(
    spark: SparkSession,
    kv_entries: str,
    list_files: str,
    map_files: str,
    shards: str,
    output: str,
) -> DataFrame:
    """Resolve each key by majority vote across the four layouts, and rewrite them all with only the resolved records.

    Ties are broken in the order store, map, list, shards. Corrupt, misrouted and miskeyed inputs are quarantined, and
    losing records are saved in ``outvoted``. Nothing is published unless the new layouts agree on every key.
    """
    stores = {
        "store": open_store(spark, kv_entries, "key_value", keep=write_aside),
        "map": open_store(spark, map_files, "map", keep=write_aside),
        "list": open_store(spark, list_files, "list", keep=write_aside),
        "shards": open_shards(ShardedDataset.open(spark, shards), keep=write_aside),
    }
    candidates = _union_all(
        [
            store.answers.withColumn("layout", F.lit(name))
            for name, store in stores.items()
        ]
    )
    candidates = write_aside(candidates.filter("NOT corrupt").drop("corrupt"))
    num_shards = stores["shards"].num_shards
    vote_results = write_aside(
        resolve_by_majority(candidates.filter("probe_key = org"), list(stores))
    )
    resolved = vote_results.select(*FIELD_NAMES)
    with publish(spark, output) as draft:
        draft.quarantine(
            "corrupt_inputs",
            _union_all([_corrupt_inputs(*args) for args in stores.items()]),
        )
        draft.quarantine("misrouted_records", stores["shards"].misrouted)
        draft.quarantine("miskeyed_answers", candidates.filter("probe_key <> org"))
        draft.alongside(
            draft.write_table,
            "outvoted",
            vote_results.select(F.inline("outvoted")).select("layout", "record.*"),
        )
        futures = [
            draft.alongside(write_shards, draft, resolved, ["org"], num_shards),
            draft.alongside(
                draft.write_table,
                "entries",
                with_message(resolved).selectExpr("org AS entry_key", "payload"),
            ),
            draft.alongside(write_map, resolved, draft.new_folder("map")),
            draft.alongside(
                write_list, range_sorted(resolved, "org"), draft.new_folder("list")
            ),
        ]
        new_shards, *_ = [future.result() for future in futures]
        restored = open_store(spark, draft.path("entries"), "key_value").answers
        other_results = {
            layout: open_store(spark, draft.path(layout), layout).answers
            for layout in ("map", "list")
        }
        comparison = compare_lookup_results(
            {
                "store": restored,
                **other_results,
                "shards": open_shards(new_shards).answers,
            }
        )
        if mismatch := comparison.filter("NOT agree").first():
            raise RuntimeError(
                f"The restored layouts disagree on {mismatch.lookup_key!r}"
            )
    return restored.join(vote_results.select("org", "votes", "mended"), "org").select(
        *FIELD_NAMES, "votes", "mended"
    )


def _read_payloads(draft: Draft, dataset: str, location: str) -> DataFrame:
    """Read every ``file_id`` and ``payload`` in a dataset. For shards, also copy the shard count to the draft."""
    if dataset == "entries":
        return read_key_value_dump(draft.spark, location).toDF("file_id", "payload")
    if dataset != "shards":
        return read_binary_files(draft.spark, location, dataset, with_empty=True)
    sharded = ShardedDataset.open(draft.spark, location)
    draft.properties["num_shards"] = sharded.num_shards
    return sharded.files_as_one_folder()


def _corrupt_inputs(layout: str, store: Store) -> DataFrame:
    id_column, *detail_columns = store.corrupt_inputs.drop("shard").columns
    return store.corrupt_inputs.selectExpr(
        f"'{layout}' AS layout", f"string({id_column}) AS row_key", *detail_columns
    )


def _union_all(dfs: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)
