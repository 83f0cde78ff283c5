"""Command-line interface for organization record jobs."""

import inspect
import pkgutil
from collections.abc import Sequence
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

from keyloom import queries
from keyloom.commands import Job, build_parser, run_command
from keyloom.plans import (
    binary_jobs,
    check_jobs,
    csv_jobs,
    export_jobs,
    json_jobs,
    learning_jobs,
    lookup_jobs,
    repair_jobs,
    shard_jobs,
    table_jobs,
)
from keyloom.streaming import loads, monitors

# Keys and records are small, so larger Arrow batches speed up transfer to Python. Spark still caps bytes per batch.
DEFAULT_SETTINGS = {"spark.sql.execution.arrow.maxRecordsPerBatch": "65536"}

# Help text for parameters shared across jobs.
_ARGUMENT_HELP = {
    "source": "the input: a file, a folder, a landed .parquet table or another job's output",
    "output": "where the result is published, replacing what was published there",
    "quarantine": "where input that cannot be taken is published",
    "feed": "a Parquet table of records with seq and sent_at",
    "store": "the location of the stored records",
    "keys": "the keys to look up",
    "value_lists": "JSON editions of the value lists, of which the newest sound one counts",
    "lookup_tables": "a Parquet table of list entries, or an output that has them",
    "num_buckets": "how many buckets, or 0 to choose by size",
    "layout": "the form in which the records are stored",
    "run": "the same name resumes a stream, and a new one starts it afresh",
    "files_per_batch": "the most input files that one batch takes",
}


def get_builtin_queries() -> dict[str, Job]:
    """Return all queries in :mod:`keyloom.queries`, keyed by name."""
    module_names = [
        module.name
        for module in pkgutil.iter_modules(queries.__path__)
        if module.name.endswith("_queries")
    ]
    return {
        name: function
        for module in (
            import_module(f"{queries.__name__}.{name}") for name in module_names
        )
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def query(spark: SparkSession, name: str, folder: str) -> DataFrame:
    """Run a built-in query on a directory of tables."""
    builtin_queries = get_builtin_queries()
    if name not in builtin_queries:
        raise SystemExit(
            f"Unknown query {name!r}; choose from {', '.join(sorted(builtin_queries))}"
        )
    return builtin_queries[name](spark, folder)


JOBS: Sequence[Job] = (
    csv_jobs.prepare_dataset,
    csv_jobs.csv_to_store,
    csv_jobs.read_records,
    csv_jobs.salvage_csv,
    csv_jobs.list_bad_lines,
    csv_jobs.report_csv_files,
    json_jobs.load_and_validate,
    json_jobs.validate_against_store,
    json_jobs.read_envelopes,
    json_jobs.salvage_json,
    json_jobs.rechunk_envelopes,
    binary_jobs.read_list,
    binary_jobs.read_map,
    binary_jobs.decode_dump,
    binary_jobs.index_list,
    lookup_jobs.fetch_records,
    lookup_jobs.probe_keys,
    lookup_jobs.look_up,
    lookup_jobs.fetch_by_index,
    lookup_jobs.build_key_filter,
    lookup_jobs.screen_keys,
    shard_jobs.read_shards,
    shard_jobs.audit_shards,
    shard_jobs.append_changes,
    shard_jobs.compact_shards,
    shard_jobs.reshard,
    shard_jobs.migrate_to_shards,
    table_jobs.refresh_store,
    table_jobs.bucket_store,
    table_jobs.upsert_store,
    table_jobs.cleanse_and_load,
    table_jobs.consolidate_sources,
    table_jobs.shard_feed,
    table_jobs.build_history,
    table_jobs.validate_feed,
    table_jobs.add_value_counts,
    export_jobs.export_envelopes,
    export_jobs.export_list,
    export_jobs.export_map,
    export_jobs.export_keys,
    export_jobs.export_value_lists,
    export_jobs.export_sorted_batches,
    export_jobs.export_csv,
    export_jobs.export_sample,
    check_jobs.find_corrupt_inputs,
    check_jobs.reconcile_layouts,
    check_jobs.prepare_load_and_probe,
    check_jobs.describe_output,
    repair_jobs.salvage_binary,
    repair_jobs.erase_keys,
    repair_jobs.restore_layouts,
    learning_jobs.train_industry_model,
    learning_jobs.propose_industries,
    learning_jobs.flag_implausible,
    learning_jobs.review_submissions,
    loads.stream_json_to_store,
    loads.stream_json_to_shards,
    loads.stream_csv_to_store,
    loads.stream_feed_to_store,
    loads.stream_feed_to_shards,
    monitors.stream_hourly_validation,
    monitors.stream_live_value_lists,
    monitors.stream_answers,
    query,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected job."""
    parser = build_parser(
        "keyloom",
        "Load, validate and look up organization records.",
        JOBS,
        _ARGUMENT_HELP,
    )
    run_command(parser.parse_args(argv), DEFAULT_SETTINGS)
