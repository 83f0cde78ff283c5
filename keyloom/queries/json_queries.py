"""Queries over the JSON envelopes in ``json_docs``."""

from pyspark.sql import DataFrame, SparkSession

from keyloom.plans import json_jobs
from keyloom.sources.tables import table_location
from keyloom.streaming import loads
from keyloom.workspace import allocate_scratch_path


def _documents_location(folder: str) -> str:
    return table_location(folder, "json_docs")


def _editions_location(folder: str) -> str:
    return table_location(folder, "val_lists")


def json_envelope_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Read every record and its position from the well-formed envelopes."""
    return json_jobs.read_envelopes(
        spark, _documents_location(folder), allocate_scratch_path(spark)
    )


def json_salvage_records(spark: SparkSession, folder: str) -> DataFrame:
    """Recover the records that precede the parse error in each corrupt envelope."""
    return json_jobs.salvage_json(spark, _documents_location(folder))


def load_and_validate(spark: SparkSession, folder: str) -> DataFrame:
    """Load a new store and report validation results against the current value lists."""
    return json_jobs.load_and_validate(
        spark,
        _documents_location(folder),
        _editions_location(folder),
        allocate_scratch_path(spark),
    )


def validate_against_stored_lists(spark: SparkSession, folder: str) -> DataFrame:
    """Count matched and unmatched records against the lookup tables in ``domain_values``."""
    return json_jobs.validate_against_store(
        spark, _documents_location(folder), table_location(folder, "domain_values")
    )


def rechunk_json_envelopes(
    spark: SparkSession, folder: str, chunk_size: int = 1000
) -> DataFrame:
    """Rewrite the envelopes in evenly sized chunks and summarize each output envelope."""
    return json_jobs.rechunk_envelopes(
        spark, _documents_location(folder), allocate_scratch_path(spark), chunk_size
    )


def stream_json_to_store(spark: SparkSession, folder: str) -> DataFrame:
    """Stream all envelopes into the keyed store and return its records with validation flags."""
    return loads.stream_json_to_store(
        spark,
        _documents_location(folder),
        _editions_location(folder),
        allocate_scratch_path(spark),
    )


def stream_json_to_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Stream all envelopes into 32 shards and return a summary of each shard."""
    return loads.stream_json_to_shards(
        spark,
        _documents_location(folder),
        _editions_location(folder),
        allocate_scratch_path(spark),
    )
