"""Jobs that ingest CSV files of organizations."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyloom.functions.hashing import shard_for_key
from keyloom.operators import csv_lines
from keyloom.operators.envelopes import scan_envelopes
from keyloom.operators.faults import valid_records_or_fail
from keyloom.operators.keyed import latest_by_key
from keyloom.operators.messages import scan_lists, scan_maps, with_message
from keyloom.operators.ordering import StagedRangeSorter
from keyloom.operators.sharding import summarize_shards
from keyloom.operators.value_lists import count_values, edition_entries, parse_editions
from keyloom.plans.intake import ingest_csv
from keyloom.record import DEFAULT_SHARDS
from keyloom.sources import binary_files, csv_files, json_files, value_list_files
from keyloom.sources.part_files import write_outputs
from keyloom.sources.shard_files import ShardedDataset, write_shards
from keyloom.sources.snapshots import publish
from keyloom.workspace import scratch_run, write_aside

_SORT_COLUMNS = ["line_id"]


def prepare_dataset(
    spark: SparkSession, source: str, output: str, num_shards: int = DEFAULT_SHARDS
) -> DataFrame:
    """Convert CSV files to shards, value lists, JSON envelopes, a binary list, a binary map and a key list.

    Reads the outputs back and returns one row per format with its entry count, distinct key count and total.
    """
    write_all_outputs(spark, source, output, num_shards)
    return _summarize_outputs(spark, output)


def _summarize_outputs(spark: SparkSession, output: str) -> DataFrame:
    """Read each output as nullable key and amount columns, then union them and aggregate by format."""
    columns = ["org", "no_emp"]
    scans = {
        "shards": scan_lists(ShardedDataset.open(spark, output).files(), columns),
        "json": scan_envelopes(json_files.read_documents(spark, output)),
        "list": scan_lists(
            binary_files.read_binary_files(spark, output, "list"), columns
        ),
        "map": scan_maps(binary_files.read_binary_files(spark, output, "map"), columns),
    }
    output_dfs = {
        name: valid_records_or_fail(scanned).select(columns)
        for name, scanned in scans.items()
    }
    output_dfs["key_list"] = csv_files.read_probes(spark, output).selectExpr(
        "probe_key", "NULL"
    )
    editions = valid_records_or_fail(
        parse_editions(value_list_files.read_editions(spark, output))
    )
    output_dfs["value_lists"] = edition_entries(editions).selectExpr("NULL", "n")
    entries = [
        df.toDF("key", "amount").selectExpr(f"'{name}'", "1", "*")
        for name, df in output_dfs.items()
    ]
    placeholder_values = ", ".join(f"('{name}', 0, NULL, NULL)" for name in output_dfs)
    placeholders = spark.sql(
        f"VALUES {placeholder_values} AS forms(output_name, entry, key, amount)"
    )
    return (
        reduce(DataFrame.union, entries, placeholders)
        .groupBy("output_name")
        .agg(
            F.expr("sum(entry) AS entries"),
            F.expr(
                "if(output_name = 'value_lists', NULL, count(DISTINCT key)) AS distinct_keys"
            ),
            F.expr(
                "if(output_name = 'key_list', NULL, coalesce(sum(amount), 0)) AS total"
            ),
        )
    )


def write_all_outputs(
    spark: SparkSession, source: str, output: str, num_shards: int
) -> None:
    """Parse and stage the accepted files once, then publish all six output formats together.

    The three formats that preserve input order are written by the tasks of a single sort.
    """
    with scratch_run(), publish(spark, output) as draft:
        load_result = ingest_csv(draft, source)
        records = load_result.records.drop("file_id")
        draft.alongside(
            value_list_files.write_edition,
            count_values(records),
            draft.new_folder("value_lists"),
        )
        draft.alongside(
            binary_files.write_map,
            latest_by_key(records, ["org"], _SORT_COLUMNS),
            draft.new_folder("map"),
        )
        sorter = _build_range_sorter(load_result, num_shards)
        draft.alongside(
            write_shards, draft, records, _SORT_COLUMNS, num_shards, sorter.sorted
        )
        write_outputs(
            with_message(sorter.sorted(records, *_SORT_COLUMNS)),
            json_files.envelope_output_spec(draft.new_folder("json")),
            binary_files.list_output_spec(draft.new_folder("list")),
            csv_files.key_list_output_spec(draft.new_folder("key_list")),
        )


def _build_range_sorter(
    load_result: csv_lines.LoadResult, num_shards: int
) -> StagedRangeSorter:
    return StagedRangeSorter(
        load_result.staged,
        shard_for_key("org", num_shards).alias("shard"),
        *_SORT_COLUMNS,
    )


def csv_to_store(
    spark: SparkSession,
    source: str,
    output: str,
    layout: str = "shards",
    num_shards: int = DEFAULT_SHARDS,
) -> DataFrame:
    """Load CSV files into the ``shards`` or ``list`` layout, preserving input order and duplicates.

    Reads the output back and returns a summary of each shard, or the list's records with their positions.
    """
    if layout not in ("shards", "list"):
        raise ValueError(f"Unknown layout {layout!r}; choose from shards, list")
    with scratch_run(), publish(spark, output) as draft:
        load_result = ingest_csv(draft, source)
        records = load_result.records.drop("file_id")
        sorter = _build_range_sorter(load_result, num_shards)
        if layout == "list":
            binary_files.write_list(
                sorter.sorted(records, *_SORT_COLUMNS), draft.new_folder("list")
            )
        else:
            write_shards(draft, records, _SORT_COLUMNS, num_shards, sorter.sorted)
    if layout == "list":
        return binary_files.read_in_order(
            binary_files.read_binary_files(spark, output, "list")
        )
    files = ShardedDataset.open(spark, output).files()
    return summarize_shards(
        valid_records_or_fail(scan_lists(files, ["pos", "n_bytes", "org"])), num_shards
    )


def read_text_fields(spark: SparkSession, source: str) -> DataFrame:
    """Split every data line that matches its header's structure into nine string fields, without casting them."""
    validated = csv_lines.validate_lines(csv_files.read_lines(spark, source))
    return csv_lines.extract_untyped_fields(
        validated.filter("coalesce(reason, 'integer') = 'integer'")
    )


def read_records(
    spark: SparkSession, source: str, quarantine: str, wide: bool = False
) -> DataFrame:
    """Parse the accepted CSV files into typed records. With ``wide``, return plain records with 64-bit integers."""
    with publish(spark, quarantine) as draft:
        return ingest_csv(draft, source, wide).records


def salvage_csv(spark: SparkSession, source: str, quarantine: str) -> DataFrame:
    """Parse every valid CSV line, even in files that a strict load rejects, and quarantine the invalid lines."""
    validated = write_aside(
        csv_lines.validate_lines(csv_files.read_lines(spark, source))
    )
    with publish(spark, quarantine) as draft:
        draft.quarantine("bad_lines", validated.filter("reason IS NOT NULL"))
    return csv_lines.parse_typed_records(validated.filter("reason IS NULL"))


def list_bad_lines(spark: SparkSession, source: str, quarantine: str) -> DataFrame:
    """Quarantine and return every invalid CSV line, with its file, line number and rejection reason."""
    lines = csv_files.read_lines(spark, source)
    invalid = csv_lines.with_line_numbers(
        csv_lines.validate_lines(lines).filter("reason IS NOT NULL"), lines
    )
    with publish(spark, quarantine) as draft:
        draft.quarantine(
            "bad_lines",
            invalid.select(
                "line_id", "file_id", "line_no", "raw_line", "reason", "bad_field"
            ),
        )
    return draft.table("bad_lines")


def report_csv_files(spark: SparkSession, source: str) -> DataFrame:
    """Report whether each CSV file can be loaded, whether its header is unexpected, and where its first error is."""
    return csv_lines.validate_files(csv_files.read_lines(spark, source))
