"""Value lists: the allowed countries and industries, as rows of ``list_name``, ``entry`` and count ``n``."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F

from keyloom.functions.json_text import add_string_marker, parse_strictly, unmarked
from keyloom.functions.text import normalize_text
from keyloom.operators.edit_distance import find_near_pairs
from keyloom.operators.faults import PersistFn, sound
from keyloom.operators.keyed import latest_by_key
from keyloom.operators.skew import lookup_join
from keyloom.record import CHECKED_FIELDS
from keyloom.workspace import materialize, write_aside

ENTRY_KEY = ["list_name", "entry"]

# Validation report metrics, each mapped to the predicate a validated row must satisfy to be counted.
_MATCH_CONDITIONS = {"records": "true"} | {
    f"{field}_{name}": f"{negation}{field}_found"
    for field in CHECKED_FIELDS.values()
    for name, negation in (("found", ""), ("not_found", "NOT "))
}


def parse_editions(editions: DataFrame) -> DataFrame:
    """Parse each edition (``list_id``, ``body``) into the nested map ``lists``, recording any error in ``fault``."""
    has_null = "exists(map_values(parsed), list -> list IS NULL OR exists(map_values(list), n -> n IS NULL))"
    error_expr = "if(parsed IS NULL, 'not valid JSON in the shape of value lists', NULL) AS fault"
    parsed = parse_strictly(
        editions,
        "map<string, map<string, bigint>>",
        _normalize_lists,
        doubtful=has_null,
    )
    size_expr = "bigint(octet_length(body)) AS input_bytes"
    return parsed.selectExpr(
        "list_id", error_expr, size_expr, "body AS corrupt_input", "parsed AS lists"
    )


def _normalize_lists(lists: object) -> list | None:
    if not isinstance(lists, dict) or not all(
        isinstance(entries, dict) for entries in lists.values()
    ):
        return None
    if not all(
        type(n) is int and -(2**63) <= n < 2**63
        for entries in lists.values()
        for n in entries.values()
    ):
        return None
    return [
        (
            add_string_marker(name),
            [(add_string_marker(entry), n) for entry, n in entries.items()],
        )
        for name, entries in lists.items()
    ]


def edition_entries(editions: DataFrame) -> DataFrame:
    """Explode the checked lists of valid, parsed editions into entries, keeping the last of any duplicate JSON key."""
    other_columns = [name for name in editions.columns if name != "lists"]
    return (
        editions.selectExpr(
            *other_columns,
            "map_keys(lists) AS names",
            "posexplode(lists) AS (list_place, name, list)",
        )
        .filter("list_place = size(names) - array_position(reverse(names), name)")
        .selectExpr(
            *other_columns,
            f"{unmarked('name')} AS list_name",
            "posexplode(list) AS (place, marked_entry, n)",
        )
        .filter(F.col("list_name").isin(*CHECKED_FIELDS))
        .groupBy(
            *other_columns, "list_name", F.expr(unmarked("marked_entry")).alias("entry")
        )
        .agg(F.max_by("n", "place").alias("n"))
    )


def current_lists(editions: DataFrame, persist: PersistFn = write_aside) -> DataFrame:
    """Return the entries of the latest valid edition, materialized by ``persist``. Empty if no edition is valid."""
    latest_edition = sound(parse_editions(editions)).orderBy(F.desc("list_id")).limit(1)
    return persist(edition_entries(latest_edition.select("lists")))


def unpivot_checked_fields(records: DataFrame, *id_columns: str) -> DataFrame:
    """Unpivot to one row per record and list, with the record's value as ``entry``."""
    pairs = ", ".join(
        f"'{list_name}', {field}" for list_name, field in CHECKED_FIELDS.items()
    )
    return records.selectExpr(
        *id_columns, f"stack({len(CHECKED_FIELDS)}, {pairs}) AS (list_name, entry)"
    )


def count_values(records: DataFrame, count_column: str = "n") -> DataFrame:
    """Derive value lists by counting the records for each country and industry."""
    return (
        unpivot_checked_fields(records)
        .groupBy(*ENTRY_KEY)
        .agg(F.count("*").alias(count_column))
    )


def validate(records: DataFrame, lists: DataFrame) -> DataFrame:
    """Add the ``country_found`` and ``industry_found`` flags. No record is dropped, and list counts are ignored."""
    columns = records.columns
    for list_name, field in CHECKED_FIELDS.items():
        allowed = lists.filter(F.col("list_name") == list_name).selectExpr(
            f"entry AS {field}", f"true AS {field}_found"
        )
        records = lookup_join(records, allowed, [field])
    flags = [
        f"{field}_found IS NOT NULL AS {field}_found"
        for field in CHECKED_FIELDS.values()
    ]
    return records.selectExpr(*columns, *flags)


def match_counts(weight: str = "1") -> list[Column]:
    """Build total and per-field found/not-found aggregates, counting each validated row as ``weight`` records."""
    return [
        F.expr(f"coalesce(sum(if({cond}, {weight}, 0)), 0) AS {name}")
        for name, cond in _MATCH_CONDITIONS.items()
    ]


def deduplicate_with_metrics(
    validated: DataFrame,
    order_by: Sequence[str],
    observation: Observation,
    *extra_metrics: Column,
) -> DataFrame:
    """Return the latest record per key. On write, ``observation`` collects :func:`match_counts` for all input records.

    Counts are aggregated per key and observed in the write stage, along with ``extra_metrics`` over the deduplicated
    records. Observing before the shuffle would double-count tasks that are rerun after an executor is lost.
    """
    per_key = {
        f"_{name}": F.expr(f"count_if({cond}) AS _{name}")
        for name, cond in _MATCH_CONDITIONS.items()
    }
    totals = [
        F.expr(f"coalesce(sum(_{name}), 0) AS {name}") for name in _MATCH_CONDITIONS
    ]
    return (
        latest_by_key(validated, ["org"], order_by, *per_key.values())
        .observe(observation, *totals, *extra_metrics)
        .drop(*per_key)
    )


def merge_counts(lists: DataFrame, records: DataFrame) -> DataFrame:
    """Upsert the records' value counts into the lists, returning ``n_before``, ``n_added`` and their sum ``n``."""
    merged = lists.join(count_values(records, "n_added"), ENTRY_KEY, "full")
    return merged.selectExpr(
        *ENTRY_KEY,
        "n AS n_before",
        "coalesce(n_added, 0) AS n_added",
        "coalesce(n, 0) + coalesce(n_added, 0) AS n",
    )


def _diff_entries(
    before: DataFrame, after: DataFrame, *group_columns: str
) -> DataFrame:
    """Return the symmetric difference of the entries, with ``now_found`` true for those only in ``after``."""
    keys = [*group_columns, *ENTRY_KEY]
    combined = before.selectExpr(*keys, "false AS is_after").unionByName(
        after.selectExpr(*keys, "true AS is_after")
    )
    presence = combined.groupBy(*keys).agg(
        F.expr("max(is_after) AS now_found"), F.expr("count(*) AS sides")
    )
    return presence.filter("sides = 1").drop("sides")


def edition_changes(editions: DataFrame, records: DataFrame) -> DataFrame:
    """Return the entries added or removed by each valid edition, with the number of records matching each entry."""
    parsed = materialize(sound(parse_editions(editions)))
    previous_id = F.lag("list_id").over(Window.orderBy("list_id"))
    edition_pairs = parsed.select(
        "list_id", previous_id.alias("previous_list_id")
    ).dropna()
    entries = edition_entries(parsed)
    before = entries.withColumnRenamed("list_id", "previous_list_id").join(
        edition_pairs, "previous_list_id"
    )
    changes = _diff_entries(
        before, entries.join(edition_pairs, "list_id"), "list_id", "previous_list_id"
    )
    return changes.join(count_values(records), ENTRY_KEY, "left").selectExpr(
        "list_id",
        "previous_list_id",
        *ENTRY_KEY,
        "if(now_found, 'added', 'removed') AS outcome",
        "coalesce(n, 0) AS records",
    )


def changed_validation_results(
    records: DataFrame, old_lists: DataFrame, new_lists: DataFrame
) -> DataFrame:
    """Return one row per record and list whose validation result changes under the new lists."""
    changed = lookup_join(
        unpivot_checked_fields(records, "org"),
        _diff_entries(old_lists, new_lists),
        ENTRY_KEY,
        "inner",
    )
    return changed.select("org", *ENTRY_KEY, "now_found")


def suggest_entries(records: DataFrame, lists: DataFrame) -> DataFrame:
    """Return each value that fails validation, with its record count and the nearest entry within edit distance 2.

    Values and entries are normalized before comparison. Ties are broken by highest frequency, then by sort order.
    """
    unmatched = materialize(
        count_values(records, "records").join(lists, ENTRY_KEY, "left_anti")
    )
    match_columns = {"block": F.col("list_name"), "text": normalize_text("entry")}
    pairs = find_near_pairs(
        unmatched.withColumns(match_columns),
        lists.filter("entry <> ''").withColumns(match_columns),
    )
    nearest = pairs.groupBy("a.list_name", "a.entry").agg(
        F.expr("min(struct(distance, ~b.n, b.entry)) AS best")
    )
    return unmatched.join(nearest, ENTRY_KEY, "left").selectExpr(
        "list_name",
        "entry AS unknown_value",
        "records",
        "best.entry AS suggestion",
        "best.distance",
    )
