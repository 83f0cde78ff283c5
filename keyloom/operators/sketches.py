"""Approximate aggregations using small, mergeable sketches, where exact results would shuffle every key."""

from collections.abc import Mapping, Sequence
from functools import reduce
from itertools import combinations
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyloom.functions.hashing import shard_for_key
from keyloom.functions.wire_encoding import message_size
from keyloom.record import DEFAULT_SHARDS

# 2^14 slots give a standard error of 0.8%. Keys are hashed first because sketches ignore empty strings.
_SKETCH_BITS = 14

# A Bloom filter block is four 64-bit words plus its index: 2.5 bytes per key, with about 0.15% false positives.
_WORD_COLUMNS = [f"word{i}" for i in range(4)]
_KEYS_PER_BLOCK = 16


def distinct_key_estimates(records: DataFrame) -> DataFrame:
    """Return exact record counts and HyperLogLog distinct key estimates per country, per industry and overall."""
    groups_expr = "stack(3, 'country', country, 'industry', industry, 'all', '') AS (grain, entry)"
    total_placeholder = records.sparkSession.sql(
        "SELECT 'all' AS grain, '' AS entry, bigint(NULL) AS key"
    )
    return (
        records.selectExpr(groups_expr, "xxhash64(org) AS key")
        .unionByName(total_placeholder)
        .groupBy("grain", "entry")
        .agg(
            F.count("key").alias("records"),
            F.hll_sketch_estimate(F.hll_sketch_agg("key", _SKETCH_BITS)).alias(
                "approx_keys"
            ),
        )
    )


def key_overlap_estimates(key_sets: Mapping[str, DataFrame]) -> DataFrame:
    """Estimate the union and intersection sizes of each pair of single-column key tables using theta sketches."""
    names = sorted(key_sets)
    key_dfs = [
        key_sets[name].toDF("key").withColumn("source", F.lit(name)) for name in names
    ]
    sketches = reduce(DataFrame.unionByName, key_dfs).selectExpr(
        *(
            f"theta_sketch_agg(if(source = '{name}', xxhash64(key), NULL), {_SKETCH_BITS}) AS {name}"
            for name in names
        )
    )
    pairs = [
        f"'{left}', '{right}', {left}, {right}"
        for left, right in combinations(names, 2)
    ]
    return (
        sketches.selectExpr(
            f"stack({len(pairs)}, {', '.join(pairs)}) AS (left_table, right_table, a, b)"
        )
        .withColumn(
            "approx_union",
            F.expr(f"theta_sketch_estimate(theta_union(a, b, {_SKETCH_BITS}))"),
        )
        .withColumn(
            "approx_shared",
            F.expr(
                "least(theta_sketch_estimate(theta_intersection(a, b)), approx_union)"
            ),
        )
        .drop("a", "b")
    )


def find_heavy_hitters(
    records: DataFrame, min_share: float = 0.005, num_shards: int = DEFAULT_SHARDS
) -> DataFrame:
    """Return the keys that account for at least ``min_share`` of the records, with their shard and row count.

    A frequent-items sketch finds at most 2 / ``min_share`` candidates, and a second pass counts only those.
    """
    candidates = records.freqItems(["org"], min_share / 2).selectExpr(
        "explode(org_freqItems) AS candidate"
    )
    counts = (
        records.join(F.broadcast(candidates), F.expr("org = candidate"), "left")
        .groupBy("candidate")
        .count()
    )
    return (
        counts.selectExpr("*", "sum(count) OVER () AS total")
        .filter(f"candidate IS NOT NULL AND count >= {min_share} * total")
        .select(
            F.col("candidate").alias("org"),
            shard_for_key("candidate", num_shards).alias("shard"),
            "count",
        )
        .withColumnRenamed("count", "approx_rows")
    )


def message_size_quantiles(
    records: DataFrame,
    percentiles: Sequence[int] = (50, 90, 99),
    num_shards: int = DEFAULT_SHARDS,
) -> DataFrame:
    """Estimate message size percentiles per shard, with a rank error of at most 0.1%."""
    sizes = records.select(
        shard_for_key("org", num_shards).alias("shard"), message_size().alias("size")
    )
    shard_stats = sizes.groupBy("shard").agg(
        F.count("*").alias("records"),
        F.percentile_approx(
            "size", [pct / 100 for pct in percentiles], accuracy=1000
        ).alias("sizes"),
    )
    by_percentile = F.explode(
        F.map_from_arrays(F.lit(list(percentiles)), "sizes")
    ).alias("pct", "size")
    return shard_stats.select("*", by_percentile).selectExpr(
        "shard", "pct", "records", "bigint(size) AS approx_bytes"
    )


class KeyFilter(NamedTuple):
    """A split-block Bloom filter of stored keys, backed by a DataFrame so it can scale beyond one machine.

    Each key sets eight bits within a single block, so a membership test is an equi-join on the block index.
    """

    blocks: DataFrame
    num_blocks: int

    @classmethod
    def build(cls, store: DataFrame) -> "KeyFilter":
        """Build a Bloom filter from the ``org`` column of a keyed table."""
        num_blocks = store.count() // _KEYS_PER_BLOCK + 1
        bits = store.selectExpr(
            *_bloom_block_and_masks("org", num_blocks, _WORD_COLUMNS)
        )
        return cls(
            bits.groupBy("block").agg(
                *(F.bit_or(word).alias(word) for word in _WORD_COLUMNS)
            ),
            num_blocks,
        )

    def screen(self, keys: DataFrame) -> DataFrame:
        """Add a ``maybe_stored`` membership flag to distinct ``probe_key`` rows, with no false negatives."""
        masks = [f"{word}_mask" for word in _WORD_COLUMNS]
        all_bits_set = " AND ".join(
            f"({word} & {mask}) = {mask}" for word, mask in zip(_WORD_COLUMNS, masks)
        )
        return (
            keys.selectExpr(
                "*", *_bloom_block_and_masks("probe_key", self.num_blocks, masks)
            )
            .join(self.blocks, "block", "left")
            .selectExpr(
                *keys.columns, f"coalesce({all_bits_set}, false) AS maybe_stored"
            )
        )


def _bloom_block_and_masks(
    key: str, num_blocks: int, aliases: Sequence[str]
) -> list[str]:
    """Build SQL for a key's block index and two-bit mask per word. Each bit position uses six bits of a second hash."""
    bit_sql = f"shiftleft(1L, int(shiftright(xxhash64(1, {key}), {{}}) & 63))"
    mask_exprs = [
        f"{bit_sql.format(12 * i)} | {bit_sql.format(12 * i + 6)} AS {name}"
        for i, name in enumerate(aliases)
    ]
    return [f"pmod(xxhash64({key}), {num_blocks}) AS block", *mask_exprs]
