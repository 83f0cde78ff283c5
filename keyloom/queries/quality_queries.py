"""Queries that find duplicate, incomplete and anomalous records in ``org_store``."""

import string

from pyspark.sql import DataFrame, SparkSession

from keyloom.operators import duplicates
from keyloom.plans import learning_jobs
from keyloom.sources.tables import read_keyed_table, table_location
from keyloom.workspace import allocate_scratch_path


def _read_store(spark: SparkSession, folder: str) -> DataFrame:
    return read_keyed_table(spark, table_location(folder, "org_store"))


LOOKALIKE_KEYS_SQL = f"""
SELECT org, translate(trim(org, ' '), '{string.ascii_uppercase}', '{string.ascii_lowercase}') AS folded_key,
       count(*) OVER (PARTITION BY folded_key) AS group_size
FROM org_store QUALIFY group_size > 1
"""


def lookalike_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Find stored keys that differ from another key only by case or leading and trailing spaces."""
    return duplicates.find_colliding_keys(_read_store(spark, folder))


def similar_name_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Find pairs of keys whose records have the same country and near-duplicate names."""
    return duplicates.find_similar_names(_read_store(spark, folder))


def link_duplicate_orgs(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each record to a cluster by transitively linking records that share a host or name."""
    return duplicates.cluster_linked_records(_read_store(spark, folder))


def predict_missing_industry(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the industry for held-out records and for records without a valid industry."""
    store_path, lookup_tables_path = (
        table_location(folder, name) for name in ("org_store", "domain_values")
    )
    return learning_jobs.train_industry_model(
        spark, store_path, lookup_tables_path, allocate_scratch_path(spark)
    )


def flag_implausible_records(spark: SparkSession, folder: str) -> DataFrame:
    """Flag store and feed records that pass validation but are outliers, with the reasons for each."""
    store_path, feed_path, lookup_tables_path = (
        table_location(folder, name)
        for name in ("org_store", "org_feed", "domain_values")
    )
    return learning_jobs.flag_implausible(
        spark, store_path, feed_path, lookup_tables_path
    )


def review_submissions(spark: SparkSession, folder: str) -> DataFrame:
    """Flag ``org_submissions`` rows that are outliers relative to the stored records, with the reasons for each."""
    table_paths = (
        table_location(folder, name)
        for name in ("org_submissions", "org_store", "domain_values")
    )
    return learning_jobs.review_submissions(spark, *table_paths)
