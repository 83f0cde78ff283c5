"""Global sorting and row numbering without moving all rows, or any one group, to a single partition."""

import json
from collections.abc import Sequence
from operator import itemgetter

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keyloom.operators.skew import estimated_bytes, materialize_summary
from keyloom.workspace import materialize

_RANGE_BYTES = 64 << 20
_LEAST_RANGE_BYTES = 1 << 20
_SAMPLES_PER_RANGE, _MAX_SAMPLES = 100, 1_000_000


def range_sorted(rows: DataFrame, *order: str) -> DataFrame:
    """Range-partition and sort ``rows`` so that they are globally ordered by ``order``.

    The input partition ID breaks ties, so even a heavily skewed sort key is spread over many tasks.
    """
    return (
        rows.withColumn("_source", F.spark_partition_id())
        .repartitionByRange(*order, "_source")
        .drop("_source")
        .sortWithinPartitions(*order)
    )


def range_number(value: Column, bounds: Sequence[object], bound_type: str) -> Column:
    """Count the ascending ``bounds`` that are at most ``value``, using binary search. Pass struct bounds as dicts."""
    if not bounds:
        return F.lit(0)
    # A single JSON string sends any number of bounds to the JVM in one call and folds into one constant.
    bounds_array = F.from_json(F.lit(json.dumps(bounds)), f"array<{bound_type}>")

    def advance(index: Column, step: Column) -> Column:
        return F.when(
            F.get(bounds_array, index + step - 1) <= value, index + step
        ).otherwise(index)

    return F.aggregate(
        F.lit([1 << power for power in reversed(range(len(bounds).bit_length()))]),
        F.lit(0),
        advance,
    )


class StagedRangeSorter:
    """Range-sorts rows from a staged table in one or more sort orders, using bounds sampled from that table.

    :func:`range_sorted` evaluates its input twice per sort, because Spark first samples it for range bounds. This
    class reuses one sample of at most ``_MAX_SAMPLES`` rows for all sorts, and collects only the sort columns.
    """

    def __init__(self, staged: DataFrame, *columns: Column | str):
        self.count = _range_count(staged)
        self._sample = []
        if self.count > 1:
            fraction = min(_SAMPLES_PER_RANGE * self.count, _MAX_SAMPLES) / max(
                staged.count(), 1
            )
            self._sample = (
                staged.sample(min(fraction, 1.0), seed=0).select(*columns).collect()
            )

    def sorted(self, rows: DataFrame, *order: str) -> DataFrame:
        """Sort like :func:`range_sorted`. ``order`` must consist of sampled columns and form a unique key."""
        sample = sorted(self._sample, key=itemgetter(*order))
        boundary_rows = [
            sample[len(sample) * i // self.count]
            for i in range(1, self.count if sample else 0)
        ]
        bounds = [{name: row[name] for name in order} for row in boundary_rows]
        partition_id = range_number(
            F.struct(*order), bounds, rows.select(*order).schema.simpleString()
        )
        return rows.repartitionById(self.count, partition_id).sortWithinPartitions(
            *order
        )


def _range_count(staged: DataFrame) -> int:
    """Return the number of ranges: the shuffle partition count, reduced where AQE would coalesce small partitions."""
    spark = staged.sparkSession
    size_bytes = estimated_bytes(staged)
    max_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    if spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled") == "false":
        return max_partitions
    parallelism = min(
        spark.sparkContext.defaultParallelism, size_bytes // _LEAST_RANGE_BYTES
    )
    return min(max(parallelism, size_bytes // _RANGE_BYTES, 1), max_partitions)


def _exclusive_running_sum(
    column: str, order: str, within: Sequence[str] = ()
) -> Column:
    """Sum ``column`` over the preceding rows of a summary that has one row per partition or file."""
    return F.sum(column).over(Window.partitionBy(*within).orderBy(order)) - F.col(
        column
    )


def with_position(
    rows: DataFrame,
    order: Sequence[str],
    output_column: str,
    within: Sequence[str] = (),
) -> DataFrame:
    """Add a 1-based row number, ordered by ``order`` and partitioned by ``within``.

    Each task numbers its own range of the sorted rows. Only the per-range row counts go through a window.
    """
    numbered = materialize(
        range_sorted(rows, *within, *order).withColumns(
            {"_range": F.spark_partition_id(), "_row": F.monotonically_increasing_id()}
        )
    )
    range_stats = numbered.groupBy(*within, "_range").agg(
        F.count("*").alias("size"), F.min("_row").alias("first")
    )
    offset = _exclusive_running_sum("size", "_range", within) + 1 - F.col("first")
    offsets = materialize_summary(
        range_stats.select(*within, "_range", offset.alias("_shift"))
    )
    return numbered.join(offsets, [*within, "_range"]).selectExpr(
        *rows.columns, f"_row + _shift AS {output_column}"
    )


def with_position_across_files(
    rows: DataFrame,
    count_source: DataFrame,
    file_column: str,
    within: Sequence[str] = (),
) -> DataFrame:
    """Convert the per-file ``pos`` to a position across all files in the same ``within`` group, in file name order.

    ``count_source`` is a cheaper scan of the same rows. No rows are sorted; only per-file counts go through a window.
    """
    counts = count_source.groupBy(*within, file_column).count()
    offsets = materialize_summary(
        counts.select(
            file_column,
            _exclusive_running_sum("count", file_column, within).alias("offset"),
        )
    )
    return (
        rows.join(offsets, file_column)
        .withColumn("pos", F.expr("offset + pos"))
        .drop(file_column, "offset")
    )
