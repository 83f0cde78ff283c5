"""Key lookups. Probes and stored records share the join key ``probe_key``."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyloom.operators.skew import lookup_join
from keyloom.record import FIELD_NAMES


def count_probes_by_key(probes: DataFrame) -> DataFrame:
    """Return one row per key with its probe count in ``probes``."""
    return probes.groupBy("probe_key").agg(F.count("*").alias("probes"))


def lookup_probes(
    probes: DataFrame, store: DataFrame, repeats: bool = True
) -> DataFrame:
    """Left-join probes to ``store``, which has one row per key, and add a ``found`` flag. Misses get nulls.

    Pass ``repeats=False`` when probe keys are unique to skip the hot key detection pass.
    """
    flagged_store = store.withColumn("found", F.lit(True))
    joined = (
        lookup_join(probes, flagged_store, ["probe_key"])
        if repeats
        else probes.join(flagged_store, "probe_key", "left")
    )
    value_columns = [name for name in store.columns if name != "probe_key"]
    return joined.selectExpr(
        *probes.columns, "found IS NOT NULL AS found", *value_columns
    )


def hit_counts(weight: str = "probes") -> list[Column]:
    """Return the ``probes``, ``found`` and ``not_found`` aggregates, weighting each lookup result by ``weight``."""
    return [
        F.expr(f"coalesce(sum(if({condition}, {weight}, 0)), 0) AS {name}")
        for name, condition in (
            ("probes", "true"),
            ("found", "found"),
            ("not_found", "NOT found"),
        )
    ]


def compare_lookup_results(layouts: Mapping[str, DataFrame]) -> DataFrame:
    """Report which layouts contain each key (``in_<name>``), its number of ``versions`` and whether all ``agree``."""
    record = F.struct(*FIELD_NAMES).alias("record")
    tagged_dfs = [
        df.select("probe_key", record, F.lit(name).alias("layout"))
        for name, df in layouts.items()
    ]
    pivot_aggs = [
        F.expr(f"first(record) FILTER (WHERE layout = '{name}') AS {name}")
        for name in layouts
    ]
    flags = [f"in_{name}" for name in layouts]
    return (
        reduce(DataFrame.unionByName, tagged_dfs)
        .groupBy("probe_key")
        .agg(*pivot_aggs)
        .selectExpr(
            "probe_key AS lookup_key",
            *(f"{name} IS NOT NULL AS {flag}" for name, flag in zip(layouts, flags)),
            f"size(array_distinct(array_compact(array({', '.join(layouts)})))) AS versions",
        )
        .withColumn("agree", F.expr(" AND ".join([*flags, "versions = 1"])))
    )


def resolve_by_majority(lookup_results: DataFrame, layouts: Sequence[str]) -> DataFrame:
    """Select each key's record by majority vote across ``layouts``, breaking ties in favour of the earliest layout.

    Each input row names its ``layout``. The output has the selected record's fields, its ``votes``, a comma-separated
    list of the layouts that need repair (``mended``), and the conflicting records (``outvoted``).
    """
    pivot_aggs = [
        F.expr(
            f"first(struct({', '.join(FIELD_NAMES)})) FILTER (WHERE layout = '{name}') AS {name}"
        )
        for name in layouts
    ]
    candidates_sql = f"array({', '.join(f'struct({name!r} AS layout, {name} AS record)' for name in layouts)}) AS ballots"
    vote_count_sql = "size(filter(ballots, other -> other.record = own.record))"
    sort_key_sql = f"struct({vote_count_sql} AS votes, -turn, own.record AS record)"
    best_sql = f"array_max(transform(ballots, (own, turn) -> {sort_key_sql})) AS best"
    return (
        lookup_results.groupBy("probe_key")
        .agg(*pivot_aggs)
        .selectExpr(candidates_sql)
        .selectExpr("ballots", best_sql)
        .selectExpr(
            "best",
            "filter(ballots, own -> own.record IS DISTINCT FROM best.record) AS others",
        )
        .selectExpr(
            "best.record.*",
            "best.votes",
            "array_join(others.layout, ',') AS mended",
            "filter(others, own -> own.record IS NOT NULL) AS outvoted",
        )
    )
