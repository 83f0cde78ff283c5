"""Data skew handling: joins that tolerate hot keys, and the size checks used to choose a join strategy."""

import math
from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyloom.workspace import write_aside

MAX_HOT_KEYS = 10_000

_MIN_SHUFFLE_WIDTH = 64
_SPLIT_MEGABYTES = 128

# Key counts are not known in advance for a stream, so every key gets this many salt buckets.
_STREAM_SALTS = 16


def shuffle_width(rows: DataFrame) -> int:
    """Return the number of buckets needed to distribute a hot key evenly across shuffle tasks."""
    spark = rows.sparkSession
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
        _MIN_SHUFFLE_WIDTH,
    )


def estimated_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate for ``rows``. For a plain scan, this is the total file size."""
    return rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def fits_broadcast(rows: DataFrame) -> bool:
    """Whether the size of ``rows`` is within ``spark.sql.autoBroadcastJoinThreshold``.

    Spark broadcasts such a side of a join by itself, so the other side is never shuffled.
    """
    sql_conf = rows.sparkSession._jsparkSession.sessionState().conf()
    return estimated_bytes(rows) <= sql_conf.autoBroadcastJoinThreshold()


def spread_for_parsing(rows: DataFrame) -> DataFrame:
    """Repartition by the first column if there are too few input files to use the available cores.

    A Parquet row group cannot be split, and parsing costs far more than shuffling. Large inputs are not repartitioned.
    """
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    size_mb = estimated_bytes(rows) >> 20
    num_partitions = min(num_cores, size_mb)
    if size_mb < _SPLIT_MEGABYTES * num_cores and num_partitions > max(
        len(rows.inputFiles()), 1
    ):
        return rows.repartition(num_partitions, rows.columns[0])
    return rows


def materialize_summary(summary: DataFrame) -> DataFrame:
    """Materialize an aggregate for joining back to its source table, unless it is already broadcastable.

    Spark estimates an aggregate to be about as large as its input, and would shuffle that input for the join.
    Once staged, the aggregate is broadcast if its actual size allows, and shuffled otherwise.
    """
    return summary if fits_broadcast(summary) else write_aside(summary)


def salt_count(rows: DataFrame, keys: Sequence[str]) -> Column:
    """Return the number of salt buckets each key needs to avoid overloading a task: 1 unless the key is hot.

    A sketch finds candidate hot keys and a second pass counts them. Both read only the key columns and neither
    shuffles the input rows. At most ``MAX_HOT_KEYS`` key hashes are collected to the driver.
    """
    key_hash = f"xxhash64({', '.join(keys)})"
    num_buckets = min(4 * shuffle_width(rows), MAX_HOT_KEYS)

    def build_in_predicate(hashes: Sequence[int]) -> str:
        return f"{key_hash} IN ({', '.join(f'{value}L' for value in hashes) or 'NULL'})"

    (candidates,) = (
        rows.selectExpr(f"{key_hash} AS key_hash")
        .freqItems(["key_hash"], 1 / num_buckets)
        .first()
    )
    counts = dict(
        rows.groupBy(F.expr(f"if({build_in_predicate(candidates)}, {key_hash}, NULL)"))
        .count()
        .collect()
    )
    rows_per_bucket = max(sum(counts.values()) / num_buckets, 1)
    hashes_by_salt_count = defaultdict(list)
    for value, count in counts.items():
        if value is not None and count > rows_per_bucket:
            hashes_by_salt_count[
                1 << math.ceil(math.log2(count / rows_per_bucket))
            ].append(value)
    cases = " ".join(
        f"WHEN {build_in_predicate(hashes)} THEN {n}"
        for n, hashes in hashes_by_salt_count.items()
    )
    return F.expr(f"CASE {cases} ELSE 1 END" if cases else "1")


def is_hot_key(rows: DataFrame, keys: Sequence[str]) -> Column:
    """Return a predicate matching the keys that are frequent enough in ``rows`` to overload a single task."""
    return salt_count(rows, keys) > 1


def salted_join(
    facts: DataFrame, lookup: DataFrame, on: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join with each hot key of ``facts`` salted in proportion to its share of the rows.

    Only the ``lookup`` rows for those keys are replicated, so ``lookup`` must have few rows per key. ``how``
    is ``inner``, ``left``, ``left_semi`` or ``left_anti``. The salt is derived from the row's content and input
    partition, which also distributes exact duplicates and is deterministic across task retries.
    """
    num_salts = F.lit(_STREAM_SALTS) if facts.isStreaming else salt_count(facts, on)
    # Map columns cannot be hashed, and the remaining columns distribute rows well enough.
    hashable_columns = [name for name, dtype in facts.dtypes if "map<" not in dtype]
    salt = F.pmod(F.hash(*hashable_columns, F.spark_partition_id()), num_salts)
    salted_facts = facts.withColumn("_salt", F.when(num_salts > 1, salt).otherwise(0))
    replicated_lookup = lookup.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return salted_facts.join(replicated_lookup, [*on, "_salt"], how).drop("_salt")


def lookup_join(
    facts: DataFrame, lookup: DataFrame, on: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join skewed ``facts`` to a ``lookup`` with few rows per key, by broadcast if it fits and by salting otherwise."""
    if fits_broadcast(lookup):
        return facts.join(lookup, list(on), how)
    return salted_join(facts, lookup, on, how)


def prefilter_by_keys(table: DataFrame, requested: DataFrame, key: str) -> DataFrame:
    """Filter ``table`` to the keys in ``requested``, if those keys can be broadcast.

    An outer join cannot broadcast its preserved side. With this semi-join, looking up a few keys scans a
    large table once without shuffling it. If there are too many keys, the table is returned unchanged.
    """
    keys = requested.select(key)
    return table.join(keys, key, "left_semi") if fits_broadcast(keys) else table


def split_by_changes(
    table: DataFrame, changes: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Split ``table`` into rows to merge with ``changes`` and unaffected rows that can skip the shuffle.

    The second DataFrame is empty unless the changed keys can be broadcast and the table cannot.
    """
    keys = changes.select(key)
    if fits_broadcast(table) or not fits_broadcast(keys):
        return table, table.limit(0)
    return table.join(keys, key, "left_semi"), table.join(keys, key, "left_anti")
