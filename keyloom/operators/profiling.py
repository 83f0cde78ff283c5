"""Exact profiling statistics for a table of records."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keyloom.functions import wire_encoding as wire
from keyloom.functions.hashing import hash_sort_key
from keyloom.record import FIELDS, FIELD_NAMES, NON_KEY_FIELD_NAMES


def profile_columns(records: DataFrame) -> DataFrame:
    """Profile each field: row, null, zero, distinct and space-padded counts, and the min and max value or length."""
    stack_args = ", ".join(
        (
            f"{field.number}, {field.name}, int(NULL)"
            if field.is_text
            else f"{field.number}, string(NULL), {field.name}"
        )
        for field in FIELDS
    )
    value_counts = (
        records.selectExpr(
            f"stack({len(FIELDS)}, {stack_args}) AS (field, text, number)"
        )
        .groupBy("field", "text", "number")
        .count()
        .withColumn("measure", F.expr("bigint(coalesce(number, octet_length(text)))"))
    )
    profile = value_counts.groupBy("field").agg(
        F.expr("sum(count) AS n_rows"),
        F.expr("sum(if(measure IS NULL, count, 0)) AS n_null"),
        F.expr("sum(if(measure = 0, count, 0)) AS n_zero"),
        F.expr("count(measure) AS n_distinct"),
        F.expr(
            "sum(if(startswith(text, ' ') OR endswith(text, ' '), count, 0)) AS n_padded"
        ),
        F.expr("min(measure) AS lowest"),
        F.expr("max(measure) AS highest"),
    )
    fields_sql = ", ".join(f"({field.number}, '{field.name}')" for field in FIELDS)
    all_fields = records.sparkSession.sql(
        f"VALUES {fields_sql} AS fields(field, field_name)"
    )
    count_columns = [name for name in profile.columns if name.startswith("n_")]
    return (
        all_fields.join(profile, "field", "left").fillna(0, count_columns).drop("field")
    )


def encoded_sizes(feed: DataFrame) -> DataFrame:
    """Compute the feed's record and key counts and its size as a binary list and map, without encoding it."""
    sizes = feed.select("org", "seq", wire.message_size().cast("bigint").alias("size"))
    key_stats = sizes.groupBy("org").agg(
        F.count("*").alias("records"),
        F.sum(wire.framed_size("size")).alias("list_bytes"),
        F.max_by("size", "seq").alias("last_size"),
        F.max("size").alias("max_size"),
    )
    entries = key_stats.withColumn(
        "entry_size",
        wire.framed_size("octet_length(org)") + wire.framed_size("last_size"),
    )
    return entries.agg(
        F.sum("records").alias("records"),
        F.count("*").alias("distinct_keys"),
        F.sum("list_bytes").alias("list_bytes"),
        F.sum(wire.framed_size("entry_size")).alias("map_bytes"),
        F.max("max_size").alias("max_message_bytes"),
    ).fillna(0)


def find_duplicate_keys(feed: DataFrame) -> DataFrame:
    """Return duplicate keys with their row count, distinct ``seq`` and record counts, and ``seq`` range.

    Spark shuffles distinct counts by key and value first, so no task receives all the rows of a hot key.
    """
    key_stats = feed.groupBy("org").agg(
        F.count("*").alias("n_rows"),
        F.count_distinct("seq").alias("sends"),
        F.count_distinct(*NON_KEY_FIELD_NAMES).alias("versions"),
        F.min("seq").alias("first_seq"),
        F.max("seq").alias("last_seq"),
    )
    return key_stats.filter("n_rows > 1")


def country_industry_cube(records: DataFrame) -> DataFrame:
    """Build a cube of organization and employee counts by country and industry. Null marks a subtotal."""
    sums = [
        F.expr("coalesce(sum(orgs), 0) AS orgs"),
        F.expr("coalesce(sum(employees), 0) AS employees"),
    ]
    pairs = records.groupBy("country", "industry").agg(
        F.count("*").alias("orgs"), F.sum("no_emp").alias("employees")
    )
    grain = F.expr(
        "element_at(array('pair', 'country', 'industry'), int(grouping_id()) + 1) AS grain"
    )
    subtotals = pairs.groupingSets(
        [["country", "industry"], ["country"], ["industry"]], "country", "industry"
    )
    # Grouping sets return no rows for an empty table, so the grand total is aggregated separately.
    total = pairs.agg(F.lit("all").alias("grain"), *sums)
    cube = subtotals.agg(grain, *sums).unionByName(total, allowMissingColumns=True)
    return cube.select("grain", "country", "industry", "orgs", "employees")


def most_missed_keys(probes: DataFrame, store: DataFrame, limit: int) -> DataFrame:
    """Return the ``limit`` most frequently probed keys missing from the store, with probe and request counts."""
    key_stats = probes.groupBy("probe_key").agg(
        F.count("*").alias("probes"), F.count_distinct("request_id").alias("requests")
    )
    missing_keys = key_stats.join(
        store.selectExpr("org AS probe_key"), "probe_key", "left_anti"
    )
    return _rank_top_n(missing_keys, [F.desc("probes"), F.asc("probe_key")], limit)


def hash_sample(store: DataFrame, size: int) -> DataFrame:
    """Return the ``size`` records with the lowest key hashes, a deterministic sample that depends only on the keys."""
    hashed = store.withColumn("hash", hash_sort_key("org"))
    return _rank_top_n(hashed, [F.asc("hash"), F.asc("org")], size).select(
        "rank_no", *FIELD_NAMES
    )


def _rank_top_n(df: DataFrame, order_by: list[Column], limit: int) -> DataFrame:
    """Return the top ``limit`` rows with their ``rank_no``. The limit is applied before the unpartitioned window."""
    return (
        df.orderBy(*order_by)
        .limit(limit)
        .select(F.row_number().over(Window.orderBy(*order_by)).alias("rank_no"), "*")
    )
