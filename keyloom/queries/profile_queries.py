"""Exact and sketch-based profiling queries for fields, keys, sizes and shard load."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from keyloom.functions.hashing import shard_for_key
from keyloom.operators import profiling, sharding, sketches
from keyloom.queries.sql_fragments import (
    FEED,
    LATEST_RECORDS,
    MESSAGE_SIZE,
    RECORD_COLUMNS,
    STORE,
    framed_size,
    key_hash,
    shard,
)
from keyloom.record import DEFAULT_SHARDS, FIELDS
from keyloom.sources.csv_files import read_probes
from keyloom.sources.tables import (
    read_feed,
    read_key_value_dump,
    read_keyed_table,
    table_location,
)


def _read_feed(spark: SparkSession, folder: str) -> DataFrame:
    return read_feed(spark, table_location(folder, "org_feed"))


def _read_store(spark: SparkSession, folder: str) -> DataFrame:
    return read_keyed_table(spark, table_location(folder, "org_store"))


COLUMN_PROFILE_SQL = " UNION ALL ".join(
    f"""SELECT '{field.name}' AS field_name, count(*) AS n_rows, count(*) - count(value) AS n_null,
               count(*) FILTER (value = {field.zero!r}) AS n_zero, count(DISTINCT value) AS n_distinct,
               count(*) FILTER (value::TEXT LIKE ' %' OR value::TEXT LIKE '% ') AS n_padded,
               min(measure)::BIGINT AS lowest, max(measure)::BIGINT AS highest
        FROM (SELECT {field.name} AS value, {"strlen(value)" if field.is_text else "value"} AS measure FROM org_feed)"""
    for field in FIELDS
)


def column_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the null, zero-value and distinct counts and the range of each field in the raw feed."""
    return profiling.profile_columns(
        spark.read.parquet(table_location(folder, "org_feed"))
    )


DATASET_STATS_SQL = f"""
WITH entries AS (SELECT {framed_size("strlen(org)")} + {framed_size("size")} AS entry_size
                 FROM (SELECT org, {MESSAGE_SIZE} AS size FROM {LATEST_RECORDS}))
SELECT count(*) AS records, count(DISTINCT org) AS distinct_keys,
       coalesce(sum({framed_size("size")}), 0)::BIGINT AS list_bytes,
       (SELECT coalesce(sum({framed_size("entry_size")}), 0)::BIGINT FROM entries) AS map_bytes,
       coalesce(max(size), 0) AS max_message_bytes
FROM (SELECT org, {MESSAGE_SIZE} AS size FROM {FEED})
"""


def dataset_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the feed's record count, distinct key count and encoded size as a list and as a map."""
    return profiling.encoded_sizes(_read_feed(spark, folder))


DUPLICATE_KEY_REPORT_SQL = f"""
SELECT org, count(*) AS n_rows, count(DISTINCT seq) AS sends, count(DISTINCT row({RECORD_COLUMNS})) AS versions,
       min(seq) AS first_seq, max(seq) AS last_seq
FROM {FEED} GROUP BY org HAVING n_rows > 1
"""


def duplicate_key_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report the duplicate keys in the feed and the number of distinct versions of each."""
    return profiling.find_duplicate_keys(_read_feed(spark, folder))


COUNTRY_INDUSTRY_SUMMARY_SQL = f"""
SELECT ['pair', 'country', 'industry', 'all'][grouping(country, industry) + 1] AS grain, country, industry,
       count(*) AS orgs, coalesce(sum(no_emp), 0)::BIGINT AS employees
FROM {STORE} GROUP BY CUBE (country, industry)
"""


def country_industry_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate stored organization and employee counts by country and industry, with subtotals."""
    return profiling.country_industry_cube(_read_store(spark, folder))


SHARD_ASSIGN_SQL = f"SELECT org, {shard('org')} AS shard FROM org_store"


def shard_assign(
    spark: SparkSession, folder: str, num_shards: int = DEFAULT_SHARDS
) -> DataFrame:
    """Build a routing table that maps each key in the keyed table to its shard."""
    return _read_store(spark, folder).select(
        "org", shard_for_key("org", num_shards).alias("shard")
    )


SHARD_DISTRIBUTION_SQL = f"""
WITH hashed AS (SELECT org, {key_hash("org")} AS hash, unnest([7, 32, 256]) AS num_shards FROM {FEED})
SELECT num_shards, shard, count(org) AS records, count(DISTINCT org) AS distinct_keys,
       records * num_shards / (SELECT greatest(count(*), 1) FROM org_feed) AS load_ratio
FROM (SELECT num_shards, unnest(range(num_shards))::INT AS shard FROM (SELECT unnest([7, 32, 256]) AS num_shards))
LEFT JOIN (SELECT *, (hash % num_shards)::INT AS shard FROM hashed) USING (num_shards, shard)
GROUP BY num_shards, shard
"""


def shard_distribution(
    spark: SparkSession, folder: str, shard_counts: Sequence[int] = (7, 32, 256)
) -> DataFrame:
    """Measure the feed's skew across shards for each shard count."""
    return sharding.shard_loads(_read_feed(spark, folder), shard_counts)


SPLIT_OVERSIZED_SHARDS_SQL = f"""
WITH RECURSIVE sizes AS (
    SELECT modulus, (hash % modulus)::BIGINT AS remainder, count(*) AS records, count(DISTINCT org) AS distinct_keys,
           100 * records > (SELECT count(*) FROM org_feed) AND distinct_keys > 1 AND modulus < 2 ** 40 AS oversized
    FROM (SELECT org, {key_hash("org")} AS hash, 1::BIGINT << unnest(range(5, 41)) AS modulus FROM {FEED})
    GROUP BY modulus, remainder),
shards AS (
    SELECT 32::BIGINT AS modulus, range AS remainder FROM range(32)
    UNION ALL
    SELECT 2 * modulus, unnest([remainder, remainder + modulus])
    FROM shards JOIN sizes USING (modulus, remainder) WHERE oversized)
SELECT modulus, remainder, coalesce(records, 0) AS records, coalesce(distinct_keys, 0) AS distinct_keys
FROM shards LEFT JOIN sizes USING (modulus, remainder) WHERE oversized IS NOT TRUE
"""


def split_oversized_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Plan shard splits so that no shard with multiple keys holds more than 1% of the feed's rows."""
    return sharding.plan_shard_splits(_read_feed(spark, folder))


def approx_distinct_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the number of distinct organizations in the feed, overall and by country and industry."""
    return sketches.distinct_key_estimates(_read_feed(spark, folder))


def approx_hot_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Find the hot keys that each account for at least 0.5% of the feed's rows."""
    return sketches.find_heavy_hitters(_read_feed(spark, folder))


def approx_record_size_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the median and tail quantiles of encoded record size per shard."""
    return sketches.message_size_quantiles(_read_feed(spark, folder))


def approx_key_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the pairwise key overlap between the feed, the stores and the probes."""
    return sketches.key_overlap_estimates(
        {
            "key_probes": read_probes(
                spark, table_location(folder, "key_probes")
            ).select("probe_key"),
            "kv_entries": read_key_value_dump(
                spark, table_location(folder, "kv_entries")
            ).select("entry_key"),
            "org_feed": _read_feed(spark, folder).select("org"),
            "org_store": _read_store(spark, folder).select("org"),
        }
    )
