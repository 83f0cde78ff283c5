"""Correct the case and whitespace of validated fields before records are stored."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyloom.functions.text import normalize_text
from keyloom.operators.skew import lookup_join, materialize_summary, split_by_changes
from keyloom.operators.value_lists import validate
from keyloom.record import CHECKED_FIELDS, FIELD_NAMES, NON_KEY_FIELD_NAMES

_CHECKED_COLUMNS = list(CHECKED_FIELDS.values())


def validate_submissions(submissions: DataFrame, value_lists: DataFrame) -> DataFrame:
    """Add ``clean_country``, ``clean_industry`` and a comma-separated ``failed_checks`` to each submission.

    Values found in their value list are left unchanged. Any other value is replaced by the entry that matches it
    after normalization, and fails validation unless there is exactly one such entry.
    """
    normalized_entries = value_lists.groupBy(
        "list_name", normalize_text("entry").alias("spelling")
    ).agg(F.min("entry").alias("entry"), F.max("entry").alias("rival"))
    repairs = materialize_summary(
        normalized_entries.filter("entry = rival").drop("rival")
    )
    validated = validate(submissions, value_lists)
    for list_name, field in CHECKED_FIELDS.items():
        field_repairs = repairs.filter(F.col("list_name") == list_name).drop(
            "list_name"
        )
        validated = (
            lookup_join(
                validated.withColumn("spelling", normalize_text(field)),
                field_repairs,
                ["spelling"],
            )
            .withColumn(f"clean_{field}", F.expr(f"if({field}_found, {field}, entry)"))
            .drop("spelling", "entry")
        )
    failures_sql = ", ".join(
        f"if(clean_{field} IS NULL, '{field}', NULL)" for field in _CHECKED_COLUMNS
    )
    clean_columns = [f"clean_{field}" for field in _CHECKED_COLUMNS]
    return validated.selectExpr(
        *submissions.columns,
        *clean_columns,
        f"concat_ws(',', {failures_sql}) AS failed_checks",
    )


def get_applied_repairs(validated: DataFrame) -> DataFrame:
    """Return one row for each value that was corrected in an accepted submission."""
    stack_args = ", ".join(
        f"'{field}', {field}, clean_{field}" for field in _CHECKED_COLUMNS
    )
    unpivot_sql = f"stack({len(_CHECKED_COLUMNS)}, {stack_args}) AS (field_name, old_value, new_value)"
    return (
        validated.filter("failed_checks = ''")
        .selectExpr("seq", "org", unpivot_sql)
        .filter("old_value <> new_value")
    )


def merge_accepted(store: DataFrame, validated: DataFrame) -> DataFrame:
    """Upsert accepted submissions into the store.

    Return one row per key in either input, with its record, a ``stored`` flag and its repaired and rejected counts.
    """
    clean_fields_sql = ", ".join(
        f"clean_{name} AS {name}" if name in _CHECKED_COLUMNS else name
        for name in NON_KEY_FIELD_NAMES
    )
    is_repaired = " OR ".join(f"{field} <> clean_{field}" for field in _CHECKED_COLUMNS)
    updates = validated.selectExpr(
        "org",
        f"if(failed_checks = '', struct(seq, {clean_fields_sql}), NULL) AS record",
        f"bigint(failed_checks = '' AND ({is_repaired})) AS repaired",
        "bigint(failed_checks <> '') AS rejected",
    )
    stored_record_sql = (
        f"struct(bigint(NULL) AS seq, {', '.join(NON_KEY_FIELD_NAMES)}) AS record"
    )
    affected, unaffected = (
        subset.selectExpr("org", stored_record_sql, "0L AS repaired", "0L AS rejected")
        for subset in split_by_changes(store, validated, "org")
    )
    # Records compare by ``seq`` first. It is null for stored records, so any accepted submission takes precedence.
    merged = (
        affected.union(updates)
        .groupBy("org")
        .agg(F.max("record"), F.sum("repaired"), F.sum("rejected"))
    )
    rows = unaffected.union(merged).selectExpr(
        "*", "record.*", "record IS NOT NULL AS stored"
    )
    return rows.select(*FIELD_NAMES, "stored", "seq", "repaired", "rejected")
