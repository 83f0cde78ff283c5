"""Jobs that ingest JSON envelopes."""

import logging

import pyarrow as pa
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from keyloom.operators.envelopes import salvage_envelopes, scan_envelopes
from keyloom.operators.faults import valid_records_or_fail
from keyloom.operators.ordering import with_position
from keyloom.operators.value_lists import (
    deduplicate_with_metrics,
    match_counts,
    validate,
)
from keyloom.plans.intake import take_json, ingest_value_lists
from keyloom.record import CHECKED_FIELDS, FIELD_NAMES
from keyloom.sources.json_files import (
    chunk_number,
    read_corrupt_documents,
    read_documents,
    write_chunks,
)
from keyloom.sources.snapshots import Draft, publish
from keyloom.sources.tables import write_keyed_table
from keyloom.sources.value_list_files import (
    read_current_lists,
    read_lookup_tables,
    write_lookup_tables,
)
from keyloom.workspace import scratch_run

log = logging.getLogger(__name__)

_SORT_COLUMNS = ["doc_id", "pos"]
_REPORT_METRICS = (
    "corrupt_documents",
    "records",
    "country_found",
    "country_not_found",
    "industry_found",
    "industry_not_found",
    "stored_keys",
    "stored_employees",
    "stored_entries",
)


@scratch_run()
def load_and_validate(
    spark: SparkSession,
    source: str,
    value_lists: str,
    store: str,
    write: bool = True,
    check_stored: bool = False,
) -> DataFrame:
    """Load envelopes into a new keyed store with its lookup tables, and count country and industry matches.

    Records that fail validation are still stored. If ``write`` is false, the store is unchanged, its metrics are null,
    and records are validated against ``value_lists``, or against the store's lookup tables if ``check_stored`` is set.
    """
    if write:
        with publish(spark, store) as draft:
            records_future = draft.alongside(take_json, draft, source)
            lists = ingest_value_lists(draft, value_lists)
            draft.report(stored_entries=draft.row_count("lookup_tables"))
            load_store(draft, validate(records_future.result(), lists))
        metrics = draft.properties["report"]
    else:
        lists = (
            read_lookup_tables(spark, store)
            if check_stored
            else read_current_lists(spark, value_lists)
        )
        metrics = _validate_only(spark, source, lists)
    report = pa.table(
        {name: pa.array([metrics.get(name)], pa.int64()) for name in _REPORT_METRICS}
    )
    return spark.createDataFrame(report).withColumnRenamed(
        "corrupt_documents", "corrupt_docs"
    )


def load_lookup_tables(draft: Draft, lists: DataFrame) -> DataFrame:
    """Write the lookup tables, report their row count and return the stored entries."""
    stored_lists = write_lookup_tables(draft, lists)
    draft.report(stored_entries=draft.row_count("lookup_tables"))
    return stored_lists


def load_store(draft: Draft, validated: DataFrame) -> None:
    """Write the latest validated record per key, collecting all report metrics during the same write."""
    observation = Observation()
    store_metrics = [
        "count(*) AS stored_keys",
        "coalesce(sum(no_emp), 0) AS stored_employees",
    ]
    write_keyed_table(
        draft,
        deduplicate_with_metrics(
            validated, _SORT_COLUMNS, observation, *map(F.expr, store_metrics)
        ).select(*FIELD_NAMES),
    )
    draft.report(**observation.get)


@scratch_run()
def validate_against_store(spark: SparkSession, source: str, store: str) -> DataFrame:
    """Validate envelopes against the lookup tables of an earlier load, returning one row of counts per list."""
    metrics = _validate_only(spark, source, read_lookup_tables(spark, store))
    rows = [
        {
            "list_name": name,
            "records": metrics["records"],
            "found": metrics[f"{field}_found"],
            "not_found": metrics[f"{field}_not_found"],
        }
        for name, field in CHECKED_FIELDS.items()
    ]
    return spark.createDataFrame(pa.Table.from_pylist(rows))


def _validate_only(
    spark: SparkSession, source: str, lists: DataFrame
) -> dict[str, int]:
    """Compute ``corrupt_documents`` and the match counts in a single read-only pass, and log the first error."""
    totals = validate(scan_envelopes(read_documents(spark, source)), lists).agg(
        F.expr("count(fault) AS corrupt_documents"),
        F.expr(
            "min(struct(doc_id, fault)) FILTER (WHERE fault IS NOT NULL) AS first_fault"
        ),
        *match_counts(weight="int(fault IS NULL)"),
    )
    metrics = totals.first().asDict()
    if first_error := metrics.pop("first_fault"):
        log.warning(
            "%d corrupt documents in %s, first %s: %s",
            metrics["corrupt_documents"],
            source,
            *first_error,
        )
    return metrics


def read_envelopes(spark: SparkSession, source: str, quarantine: str) -> DataFrame:
    """Read envelopes into one typed row per record with its position, and quarantine corrupt envelopes."""
    with publish(spark, quarantine) as draft:
        return take_json(draft, source)


def salvage_json(spark: SparkSession, source: str) -> DataFrame:
    """Recover the records that precede the error in each corrupt envelope."""
    return salvage_envelopes(read_corrupt_documents(spark, source))


def rechunk_envelopes(
    spark: SparkSession, source: str, output: str, chunk_size: int = 1000
) -> DataFrame:
    """Rewrite envelopes into chunks of ``chunk_size`` records, preserving order. Returns a summary per chunk."""
    with publish(spark, output) as draft:
        numbered = with_position(take_json(draft, source), _SORT_COLUMNS, "place")
        chunked = numbered.withColumn(
            "chunk_no", F.expr(f"(place - 1) DIV {chunk_size} + 1")
        )
        write_chunks(chunked, "place", draft.new_folder("json"))
    source_doc_ranges = chunked.groupBy("chunk_no").agg(
        F.min("doc_id").alias("first_doc_id"), F.max("doc_id").alias("last_doc_id")
    )
    output_records = valid_records_or_fail(
        scan_envelopes(read_documents(spark, output))
    )
    chunk_stats = output_records.groupBy(chunk_number("doc_id").alias("chunk_no")).agg(
        F.count("*").alias("records"),
        F.min_by("org", "pos").alias("first_org"),
        F.max_by("org", "pos").alias("last_org"),
        F.sum("no_emp").alias("employees"),
    )
    return source_doc_ranges.join(chunk_stats, "chunk_no")
