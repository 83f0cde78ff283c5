"""Queries that manage the value lists in ``val_lists`` and ``domain_values`` and validate records against them."""

from pyspark.sql import DataFrame, SparkSession

from keyloom.operators import value_lists
from keyloom.plans import export_jobs, table_jobs
from keyloom.queries.sql_fragments import (
    FEED,
    LATEST_RECORDS,
    VALIDATED_FEED,
    value_counts,
)
from keyloom.sources.tables import read_feed, read_keyed_table, table_location
from keyloom.sources.value_list_files import (
    read_current_lists,
    read_editions,
    read_lookup_tables,
)
from keyloom.streaming import monitors
from keyloom.workspace import allocate_scratch_path


def _feed_location(folder: str) -> str:
    return table_location(folder, "org_feed")


def _editions_location(folder: str) -> str:
    return table_location(folder, "val_lists")


def _lookup_tables_location(folder: str) -> str:
    return table_location(folder, "domain_values")


def domain_list_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Read the entries and counts of the current value lists."""
    return read_current_lists(spark, _editions_location(folder))


def match_report(spark: SparkSession, folder: str) -> DataFrame:
    """Count matched and unmatched feed rows against the current value lists."""
    validated_df = value_lists.validate(
        read_feed(spark, _feed_location(folder)),
        read_current_lists(spark, _editions_location(folder)),
    )
    return validated_df.agg(*value_lists.match_counts())


DOMAIN_VALIDATE_SQL = f"SELECT seq, org, country, industry, country_found, industry_found FROM {VALIDATED_FEED}"


def domain_validate(spark: SparkSession, folder: str) -> DataFrame:
    """Flag whether each feed row's country and industry exist in the lookup tables."""
    validated_df = table_jobs.validate_feed(
        spark,
        _feed_location(folder),
        _lookup_tables_location(folder),
        allocate_scratch_path(spark),
    )
    return validated_df.select(
        "seq", "org", "country", "industry", "country_found", "industry_found"
    )


DOMAIN_LIST_EXPORT_SQL = f"SELECT * FROM {value_counts(FEED)}"


def domain_list_export(spark: SparkSession, folder: str) -> DataFrame:
    """Publish value lists derived from the feed and read them back."""
    return export_jobs.export_value_lists(
        spark, _feed_location(folder), allocate_scratch_path(spark)
    )


DOMAIN_COUNTS_MERGE_SQL = f"""
SELECT list_name, entry, held.n AS n_before, coalesce(sent.n, 0) AS n_added, coalesce(n_before, 0) + n_added AS n
FROM domain_values AS held FULL JOIN {value_counts(FEED)} AS sent USING (list_name, entry)
"""


def domain_counts_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Add the feed's value counts to the lookup tables and return the merged counts."""
    return table_jobs.add_value_counts(
        spark,
        _lookup_tables_location(folder),
        _feed_location(folder),
        allocate_scratch_path(spark),
    )


def unknown_value_suggestions(spark: SparkSession, folder: str) -> DataFrame:
    """Suggest the closest entry for each feed country or industry that is missing from the lookup tables."""
    lookup_df = read_lookup_tables(spark, _lookup_tables_location(folder))
    return value_lists.suggest_entries(
        read_feed(spark, _feed_location(folder)), lookup_df
    )


def domain_list_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Report the entries added or removed in each value list edition and the number of feed rows affected."""
    return value_lists.edition_changes(
        read_editions(spark, _editions_location(folder)),
        read_feed(spark, _feed_location(folder)),
    )


def revalidate_store(spark: SparkSession, folder: str) -> DataFrame:
    """Find stored records whose validation result changes when the current lists replace the lookup tables."""
    return value_lists.changed_validation_results(
        read_keyed_table(spark, table_location(folder, "org_store")),
        read_lookup_tables(spark, _lookup_tables_location(folder)),
        read_current_lists(spark, _editions_location(folder)),
    )


STREAM_VALIDATION_COUNTS_SQL = f"""
SELECT date_trunc('hour', sent_at) AS hour_start, count(*) AS records,
       count(*) FILTER (checked.country_found) AS country_found,
       count(*) FILTER (NOT checked.country_found) AS country_not_found,
       count(*) FILTER (checked.industry_found) AS industry_found,
       count(*) FILTER (NOT checked.industry_found) AS industry_not_found
FROM {VALIDATED_FEED} AS checked GROUP BY hour_start
"""


def stream_validation_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the entire feed and return hourly counts of matched and unmatched records."""
    return monitors.stream_hourly_validation(
        spark,
        _feed_location(folder),
        _lookup_tables_location(folder),
        allocate_scratch_path(spark),
    )


STREAM_LIVE_DOMAIN_COUNTS_SQL = f"SELECT * FROM {value_counts(LATEST_RECORDS)}"


def stream_live_domain_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the entire feed and return value lists computed from the latest record per key."""
    return monitors.stream_live_value_lists(
        spark, _feed_location(folder), allocate_scratch_path(spark)
    )
