"""Keyed tables with last-write-wins semantics: a later record fully replaces an earlier one with the same key."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyloom.operators.skew import split_by_changes
from keyloom.record import FIELD_NAMES, NON_KEY_FIELD_NAMES

# Possible outcomes of upserting a record into a store.
OUTCOMES = ("inserted", "updated", "unchanged")

_OUTCOME_SQL = """CASE WHEN new IS NULL THEN 'kept' WHEN old IS NULL THEN 'inserted'
                   WHEN old = new THEN 'unchanged' ELSE 'updated' END AS outcome"""


def latest_by_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Return the last row per key according to ``order_by``, plus any extra aggregates. Nulls sort first.

    Partial aggregation runs before the shuffle, so a hot key shuffles only one row per input partition.
    """
    value_columns_sql = ", ".join(name for name in df.columns if name not in keys)
    latest = F.expr(
        f"max_by(struct({value_columns_sql}), struct({', '.join(order_by)})) AS _last"
    )
    grouped = df.groupBy(*keys).agg(latest, *extra_aggs)
    output_columns = [name if name in keys else f"_last.{name}" for name in df.columns]
    return grouped.selectExpr(*output_columns, *grouped.columns[len(keys) + 1 :])


def get_latest_records(feed: DataFrame) -> DataFrame:
    """Return the record with the highest ``seq`` for each key in a feed, including that ``seq``."""
    return latest_by_key(feed.select(*FIELD_NAMES, "seq"), ["org"], ["seq"])


def _pack_fields(
    records: DataFrame, struct_name: str, *extra_columns: str
) -> DataFrame:
    return records.selectExpr(
        "org",
        f"struct({', '.join(NON_KEY_FIELD_NAMES)}) AS {struct_name}",
        *extra_columns,
    )


def _pair_old_and_new(store: DataFrame, feed: DataFrame) -> DataFrame:
    """Pair each key's stored fields (``old``) with its latest feed fields (``new``) and ``seq``, in one shuffle."""
    combined = _pack_fields(store, "old").unionByName(
        _pack_fields(feed, "new", "seq"), allowMissingColumns=True
    )
    return combined.groupBy("org").agg(
        F.first("old", ignorenulls=True).alias("old"),
        F.max_by("new", "seq").alias("new"),
        F.max("seq").alias("seq"),
    )


def upsert(store: DataFrame, feed: DataFrame) -> DataFrame:
    """Merge the feed's latest record per key into the store, adding its ``seq`` and the ``outcome``."""
    affected, unaffected = split_by_changes(store, feed, "org")
    pairs = _pair_old_and_new(affected, feed).unionByName(
        _pack_fields(unaffected, "old"), allowMissingColumns=True
    )
    merged = pairs.selectExpr(
        "org", "coalesce(new, old) AS winner", "seq", _OUTCOME_SQL
    )
    return merged.select("*", "winner.*").select(*FIELD_NAMES, "seq", "outcome")


def with_outcomes(latest_records: DataFrame, store: DataFrame) -> DataFrame:
    """Return the records from :func:`get_latest_records` with their ``seq`` and expected upsert ``outcome``."""
    pairs = _pack_fields(latest_records, "new", "seq").join(
        _pack_fields(store, "old"), "org", "left"
    )
    return pairs.selectExpr("org", "new.*", "seq", _OUTCOME_SQL).select(
        *FIELD_NAMES, "seq", "outcome"
    )


def outcome_counts() -> list[Column]:
    """Return aggregates that count the rows for each ``outcome``."""
    return [
        F.count_if(F.col("outcome") == outcome).alias(outcome) for outcome in OUTCOMES
    ]


def changed_fields(store: DataFrame, feed: DataFrame) -> DataFrame:
    """Return one row per stored field that :func:`upsert` would change, with the old and new values as strings."""
    stack_args = ", ".join(
        f"'{name}', string(old.{name}), string(new.{name})"
        for name in NON_KEY_FIELD_NAMES
    )
    affected, _ = split_by_changes(store, feed, "org")
    return (
        _pair_old_and_new(affected, feed)
        .filter("old <> new")
        .selectExpr(
            "org",
            f"stack({len(NON_KEY_FIELD_NAMES)}, {stack_args}) AS (field_name, old_value, new_value)",
            "seq",
        )
        .filter("old_value <> new_value")
    )


def merge_origins(origins: Mapping[str, tuple[DataFrame, Sequence[str]]]) -> DataFrame:
    """Merge origins and keep the latest record per key, ordered by origin and then by each origin's sort columns.

    ``origin`` is the source of that record and ``n_origins`` is the number of origins that contain the key.
    """
    order_by, tagged_dfs = ["origin_bit"], []
    for index, (name, (records, origin_order)) in enumerate(origins.items()):
        tagged_dfs.append(
            records.selectExpr(
                *FIELD_NAMES,
                *origin_order,
                f"'{name}' AS origin",
                f"{1 << index} AS origin_bit",
            )
        )
        order_by += [column for column in origin_order if column not in order_by]
    combined = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True),
        tagged_dfs,
    )
    n_origins = F.expr("bit_count(bit_or(origin_bit)) AS n_origins")
    return latest_by_key(combined, ["org"], order_by, n_origins).select(
        *FIELD_NAMES, "origin", "n_origins"
    )
