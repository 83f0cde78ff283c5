"""Version history and as-of lookups for each key in the feed.

Both operators process a key's rows in order, which a plain window would do in a single task even for a key that
holds a third of the feed. To avoid this skew, hot keys are range-partitioned into *slices* at the quantiles of the
ordering column. Windows run within each slice, and one summary row per slice carries state across the boundaries.
"""

import math

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keyloom.operators.skew import is_hot_key, lookup_join, shuffle_width
from keyloom.record import FIELD_NAMES
from keyloom.workspace import materialize

_SLICE_KEYS = ["org", "slice"]
_MAX_SLICES = 10_000


def _with_slice(rows: DataFrame, sort_key: Column) -> DataFrame:
    """Add ``slice``: 0 for regular keys, and for hot keys a 1-based bucket that is non-decreasing in ``sort_key``."""
    is_hot = is_hot_key(rows, ["org"])
    num_slices = min(shuffle_width(rows), _MAX_SLICES)
    with_sort_key = rows.withColumn("_place", sort_key.cast("double"))
    quantiles = with_sort_key.approxQuantile(
        "_place", [i / num_slices for i in range(num_slices)], 0.25 / num_slices
    )
    splits = [-math.inf, *sorted(set(quantiles) or {0.0}), math.inf]
    bucketed = Bucketizer(
        splits=splits, inputCol="_place", outputCol="_bucket"
    ).transform(with_sort_key)
    return bucketed.select(
        *rows.columns,
        F.when(is_hot, F.expr("int(_bucket) + 1")).otherwise(0).alias("slice"),
    )


def build_key_history(feed: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history with one row per run of consecutive identical records for a key.

    Each row has a ``version_no`` and a validity range from ``from_seq`` to ``to_seq``.
    """
    sliced = _with_slice(feed.select("seq", *FIELD_NAMES), F.col("seq"))
    regular_runs = _collapse_runs(sliced.filter("slice = 0"))
    # Duplicates of a submission always land in the same slice, so deduplicate hot keys before the window shuffle.
    hot_runs = _collapse_runs(sliced.filter("slice > 0").distinct())
    merged_hot_runs = (
        hot_runs.join(_link_slices(hot_runs), _SLICE_KEYS)
        .filter("number > 1 OR NOT continues")
        .withColumns(
            {
                "number": F.expr("number + shift"),
                "next_seq": F.coalesce("next_seq", "seq_after_slice"),
            }
        )
    )
    versions = regular_runs.unionByName(merged_hot_runs.select(*regular_runs.columns))
    return versions.selectExpr(
        "record.*", "number AS version_no", "seq AS from_seq", "next_seq AS to_seq"
    )


def _collapse_runs(rows: DataFrame) -> DataFrame:
    """Return the first row of each run of identical records within a slice, with its ``number`` and ``next_seq``."""
    slice_window = Window.partitionBy(*_SLICE_KEYS).orderBy("seq")
    return (
        rows.select(*_SLICE_KEYS, "seq", F.struct(*FIELD_NAMES).alias("record"))
        .withColumn(
            "unchanged", F.lag("record").over(slice_window).eqNullSafe(F.col("record"))
        )
        .filter("NOT unchanged")
        .withColumns(
            {
                "number": F.row_number().over(slice_window),
                "next_seq": F.lead("seq").over(slice_window),
            }
        )
    )


def _link_slices(runs: DataFrame) -> DataFrame:
    """Compute the per-slice state needed to merge runs across slice boundaries.

    ``continues`` is true if the slice's first run extends the previous slice's last run, ``shift`` is the offset to
    add to its run numbers, and ``seq_after_slice`` is where the first version after the slice starts.
    """
    slice_summaries = runs.groupBy(*_SLICE_KEYS).agg(
        F.expr("min_by(struct(record, seq, next_seq), seq) AS head"),
        F.expr("max_by(record, seq) AS tail"),
        F.expr("count(*) AS runs"),
    )
    key_window = Window.partitionBy("org").orderBy("slice")
    later_slices_window = (
        Window.partitionBy("org")
        .orderBy(F.desc("slice"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    linked = slice_summaries.withColumn(
        "continues", F.lag("tail").over(key_window).eqNullSafe(F.col("head.record"))
    )
    return linked.select(
        *_SLICE_KEYS,
        "continues",
        (F.expr("sum(runs - int(continues))").over(key_window) - F.col("runs")).alias(
            "shift"
        ),
        F.expr("min(if(continues, head.next_seq, head.seq))")
        .over(later_slices_window)
        .alias("seq_after_slice"),
    )


def answer_as_of(probes: DataFrame, feed: DataFrame) -> DataFrame:
    """As-of join each probe to its key's record with the highest ``seq`` sent at or before ``asked_at``."""
    probe_events = probes.selectExpr(
        "probe_id", "probe_key AS org", "asked_at AS moment"
    )
    feed_events = feed.selectExpr(
        "org", "sent_at AS moment", "seq", "false AS is_asked"
    )
    events = feed_events.unionByName(
        probe_events.selectExpr("org", "moment", "NULL AS seq", "true AS is_asked")
    )
    epoch_seconds = F.expr(
        "CAST(moment - TIMESTAMP_NTZ'1970-01-01 00:00:00' AS decimal(20, 6))"
    )
    timeline = (
        _with_slice(events.filter("moment IS NOT NULL"), epoch_seconds)
        .groupBy(*_SLICE_KEYS, "moment")
        .agg(F.max("seq").alias("seq"), F.max("is_asked").alias("is_asked"))
    )
    earlier_slices_window = (
        Window.partitionBy("org")
        .orderBy("slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prior_max_seqs = (
        timeline.filter("slice > 0")
        .groupBy(*_SLICE_KEYS)
        .agg(F.max("seq").alias("seq"))
        .select(
            *_SLICE_KEYS, F.max("seq").over(earlier_slices_window).alias("carried_seq")
        )
    )
    latest_seqs = (
        timeline.withColumn(
            "seq", F.max("seq").over(Window.partitionBy(*_SLICE_KEYS).orderBy("moment"))
        )
        .filter("is_asked")
        .join(prior_max_seqs, _SLICE_KEYS, "left")
        .selectExpr("org", "moment", "greatest(seq, carried_seq) AS seq")
    )
    # Join the full records last so that the windows only process these narrow columns.
    matches = materialize(
        lookup_join(probe_events, latest_seqs, ["org", "moment"]).select(
            "probe_id", "seq"
        )
    )
    enriched = lookup_join(
        matches, feed.select("seq", *FIELD_NAMES).distinct(), ["seq"]
    )
    return enriched.selectExpr(
        "probe_id", "seq IS NOT NULL AS found", "seq", *FIELD_NAMES
    )
