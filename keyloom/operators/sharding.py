"""Record distribution across hash shards: summaries, health checks and resharding plans."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyloom.functions.hashing import key_hash, shard_for_key, unsigned_remainder
from keyloom.functions.wire_encoding import framed_size
from keyloom.operators.messages import scan_lists
from keyloom.record import DEFAULT_SHARDS
from keyloom.workspace import materialize

_MAX_SPLIT_BITS = 40
_BITS_PER_PASS = 12


def _shard_numbers(spark: SparkSession, num_shards: int) -> DataFrame:
    return spark.range(0, num_shards, numPartitions=1).selectExpr("int(id) AS shard")


def totals_by_shard(
    dfs: Sequence[DataFrame],
    sum_columns: Sequence[str],
    num_shards: int,
    *extra_aggs: Column,
) -> DataFrame:
    """Union ``dfs`` and sum ``sum_columns`` per shard, with zeros for shards that have no rows."""
    combined = _shard_numbers(dfs[0].sparkSession, num_shards)
    for df in dfs:
        combined = combined.unionByName(df, allowMissingColumns=True)
    return combined.groupBy("shard").agg(
        *(F.expr(f"coalesce(sum({name}), 0) AS {name}") for name in sum_columns),
        *extra_aggs,
    )


def with_misrouted(records: DataFrame, num_shards: int) -> DataFrame:
    """Add a ``misrouted`` flag, true when a record's ``shard`` differs from the one its key hashes to."""
    return records.withColumn(
        "misrouted", shard_for_key("org", num_shards) != F.col("shard")
    )


def summarize_shards(
    records: DataFrame, num_shards: int, flags: Sequence[str] = ()
) -> DataFrame:
    """Return each shard's record, key and byte counts, first and last key, and record count for each of ``flags``."""
    position_sql = "struct(file_id, pos)"
    key_stats = records.groupBy("shard", "org").agg(
        F.expr("count(*) AS records"),
        F.expr("1 AS distinct_keys"),
        *(F.count_if(flag).alias(flag) for flag in flags),
        F.sum(framed_size("n_bytes")).alias("n_bytes"),
        F.expr(f"min({position_sql}) AS first_place"),
        F.expr(f"max({position_sql}) AS last_place"),
    )
    boundary_keys = F.expr("min_by(org, first_place) AS first_org"), F.expr(
        "max_by(org, last_place) AS last_org"
    )
    return totals_by_shard(
        [key_stats],
        ["records", "distinct_keys", *flags, "n_bytes"],
        num_shards,
        *boundary_keys,
    )


def audit_shards(
    files: DataFrame, file_sizes: DataFrame, num_shards: int = DEFAULT_SHARDS
) -> DataFrame:
    """Count the files, faults, records, keys and misrouted records of every expected or present shard."""
    # A null key occurs only in the row for a corrupt file.
    key_counts = scan_lists(files, ["org"]).groupBy("shard", "org").count()
    record_stats = with_misrouted(key_counts, num_shards).selectExpr(
        "shard",
        "if(org IS NULL, count, 0) AS corrupt_files",
        "if(org IS NULL, 0, count) AS records",
        "int(org IS NOT NULL) AS distinct_keys",
        "if(org IS NOT NULL AND misrouted, count, 0) AS misrouted",
    )
    file_stats = file_sizes.selectExpr(
        "shard", "1 AS files", "int(n_bytes = 0) AS empty_files", "n_bytes"
    )
    sum_columns = [
        "files",
        "corrupt_files",
        "empty_files",
        "n_bytes",
        "records",
        "distinct_keys",
        "misrouted",
    ]
    return totals_by_shard([file_stats, record_stats], sum_columns, num_shards)


def shard_loads(records: DataFrame, shard_counts: Sequence[int]) -> DataFrame:
    """For each shard count, return per-shard record and key counts and ``load_ratio`` (records over the mean)."""
    key_counts = (
        records.groupBy("org").count().select("count", key_hash("org").alias("hash"))
    )
    shard_counts_sql = f"explode(array({', '.join(map(str, sorted(set(shard_counts))))})) AS num_shards"
    shard = unsigned_remainder(F.col("hash"), F.col("num_shards")).alias("shard")
    assignments = key_counts.selectExpr("*", shard_counts_sql).select(
        "num_shards", shard, "count"
    )
    all_shards = records.sparkSession.sql(f"SELECT {shard_counts_sql}").selectExpr(
        "num_shards", "explode(sequence(0, num_shards - 1)) AS shard"
    )
    loads = (
        assignments.unionByName(all_shards, allowMissingColumns=True)
        .groupBy("num_shards", "shard")
        .agg(
            F.expr("coalesce(sum(count), 0) AS records"),
            F.expr("count(count) AS distinct_keys"),
        )
    )
    ratio_sql = "coalesce(try_divide(records * num_shards, sum(records) OVER (PARTITION BY num_shards)), 0)"
    return loads.withColumn("load_ratio", F.expr(ratio_sql))


def plan_shard_splits(
    records: DataFrame, num_shards: int = DEFAULT_SHARDS, max_percent: float = 1
) -> DataFrame:
    """Split shards in two until each holds at most ``max_percent`` of the records or a single key.

    Shard (``modulus``, ``remainder``) holds the keys where ``pmod(hash, modulus) = remainder``. Each pass over the
    key counts resolves 12 levels of splits, and considers only the keys of shards that are still oversized.
    """
    if num_shards.bit_count() != 1:
        raise ValueError(f"num_shards must be a power of two, not {num_shards}")
    key_counts = materialize(
        records.groupBy("org").count().select(key_hash("org").alias("hash"), "count")
    )
    (total,) = key_counts.selectExpr("coalesce(sum(count), 0)").first()
    is_oversized = f"100 * records > {max_percent} * {total} AND distinct_keys > 1 AND modulus < {1 << _MAX_SPLIT_BITS}"
    sizes_by_pass = []
    for min_bits in range(
        num_shards.bit_length() - 1, _MAX_SPLIT_BITS + 1, _BITS_PER_PASS
    ):
        moduli = [
            1 << bits
            for bits in range(
                min_bits, min(min_bits + _BITS_PER_PASS, _MAX_SPLIT_BITS + 1)
            )
        ]
        sizes_by_pass.append(materialize(_shard_sizes(key_counts, moduli)))
        oversized = (
            sizes_by_pass[-1]
            .filter(f"{is_oversized} AND modulus = {moduli[-1]}")
            .select("remainder")
        )
        if oversized.isEmpty():
            break
        # Safe to broadcast: fewer than 100 / max_percent shards per modulus can be oversized.
        key_counts = key_counts.join(
            F.broadcast(oversized),
            F.expr(f"pmod(hash, {moduli[-1]}) = remainder"),
            "left_semi",
        )
    sizes = reduce(DataFrame.unionByName, sizes_by_pass)
    child_shards = sizes.filter(is_oversized).selectExpr(
        "inline(array((2 * modulus, remainder + 0), (2 * modulus, remainder + modulus))) AS (modulus, remainder)"
    )
    initial_shards = _shard_numbers(records.sparkSession, num_shards).selectExpr(
        f"{num_shards}L AS modulus", "bigint(shard) AS remainder"
    )
    shards = (
        initial_shards.unionByName(child_shards)
        .join(sizes, ["modulus", "remainder"], "left")
        .fillna(0)
    )
    return shards.filter(f"NOT ({is_oversized})")


def _shard_sizes(key_counts: DataFrame, moduli: Sequence[int]) -> DataFrame:
    """Count records and keys per non-empty shard for each modulus, rolling up from the largest modulus."""
    finest_counts = key_counts.groupBy(F.expr(f"pmod(hash, {moduli[-1]}) AS cell")).agg(
        F.expr("sum(count) AS records"), F.expr("count(*) AS distinct_keys")
    )
    return (
        finest_counts.selectExpr(
            "*",
            f"explode(array({', '.join(f'{modulus}L' for modulus in moduli)})) AS modulus",
        )
        .groupBy("modulus", F.expr("cell % modulus AS remainder"))
        .agg(
            F.expr("sum(records) AS records"),
            F.expr("sum(distinct_keys) AS distinct_keys"),
        )
    )
