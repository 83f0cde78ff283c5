"""Mix sources to target weights with a splitting tree, using only built-in Spark functions.

1. Each source gets a target word count: its weighted share of the budget, capped at a maximum number of epochs.
2. A source's documents form a word stream, in a pseudo-random order that repeats every epoch. The stream is
   truncated at the target and split into blocks. The block count is the source's exact quota.
3. A binary tree recursively bisects the range of output shards. At each node, a multivariate hypergeometric sample
   determines how many blocks of each source go left. This is equivalent to shuffling all blocks but needs only counts.
4. Each shard takes its own range of each source's permuted blocks and shuffles the documents locally.

All randomness comes from seeded hashes, so reruns and task retries are deterministic. No single row or task holds all
sources, so the algorithm scales to one source per host in a web crawl.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keyloom.llm.columns import restore_passthrough_columns, alias_passthrough_columns
from keyloom.llm.splitting_tree import split_quotas
from keyloom.llm.words import WORD_PATTERN
from keyloom.operators.ordering import with_position
from keyloom.operators.skew import lookup_join, shuffle_width
from keyloom.workspace import write_aside

_SHARD_WORDS = 1 << 21
_MIN_SHARDS = 256

# A prime larger than any quota, so multiplying by it is a permutation modulo the quota.
_PERMUTING_PRIME = 2**61 - 1

# Use decimals because, unlike doubles, their sum does not depend on aggregation order.
_WEIGHT = "decimal(38,18)"

_ROW_KEY_COLUMNS = ["text_hash", "rest_hash"]
_COPIES_PER_RUN = 1024


@dataclass(frozen=True)
class MixPlan:
    """A sampling plan for a data mix. The plan stores no text; :meth:`rows` joins it back in.

    ``documents`` has one row per input row, with its ``doc_id``, ``size`` in words and ``offset`` in the source's
    stream, plus that source's ``source_number``, ``source_size`` and ``target``. ``draws`` has one row per sampled
    occurrence of a document, with its ``epoch``, ``shard`` and ``position`` within the shard, all zero-based.
    """

    docs: DataFrame
    documents: DataFrame
    draws: DataFrame

    def rows(self) -> DataFrame:
        """Return the mixed corpus: the input columns plus ``epoch``, ``shard`` and ``position``.

        These three overwrite input columns with the same names. Each partition is sorted by ``shard`` and
        ``position``, and no shard spans multiple partitions.
        """
        distinct_docs = _with_row_key(self.docs).dropDuplicates(_ROW_KEY_COLUMNS)
        draws = write_aside(
            self.draws.select(*_ROW_KEY_COLUMNS, "epoch", "shard", "position")
        )
        mixed = restore_passthrough_columns(
            lookup_join(draws, distinct_docs, _ROW_KEY_COLUMNS, "inner"),
            self.docs,
            "epoch",
            "shard",
            "position",
        )
        return mixed.repartition("shard").sortWithinPartitions("shard", "position")

    def usage(self) -> DataFrame:
        """Return ``doc_id``, ``size``, ``source_size``, ``target``, words ``taken`` and ``shards`` per input row."""
        join_keys = ["source_number", "offset", "size"]
        doc_shards = self.draws.groupBy(*join_keys).agg(
            F.sort_array(F.collect_list("shard")).alias("shards")
        )
        usage_df = self.documents.join(doc_shards, join_keys, "left").withColumn(
            "shards", F.coalesce("shards", F.array())
        )
        sampled_words = F.size("shards") * F.col("size")
        return usage_df.select(
            "doc_id",
            "size",
            "source_size",
            "target",
            sampled_words.alias("taken"),
            "shards",
        )


def named_weights(weights: Mapping[str | None, float]) -> Column:
    """Return an expression that looks up weights by source name. Unlisted sources get a weight of 0."""
    matches = (
        F.when(F.col("source").eqNullSafe(name), float(weight))
        for name, weight in weights.items()
    )
    return F.coalesce(*matches, F.lit(0.0))


def cycled_weights(weights: Sequence[float]) -> Column:
    """Assign ``weights`` round-robin to sources sorted by name (code point order, nulls last)."""
    return F.get(
        F.lit([float(weight) for weight in weights]),
        F.col("source_number") % len(weights),
    )


def plan_mix(
    docs: DataFrame,
    weight: Column,
    budget: float = 1.0,
    max_epochs: int = 2,
    num_shards: int | None = None,
    block_words: int = 2048,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix of ``docs`` (``doc_id``, ``text``, ``source``) containing ``budget`` times the input word count.

    ``weight`` is a per-source expression, such as :func:`named_weights`, rounded to 18 decimal places. Each source
    is capped at ``max_epochs`` times its size, and the excess is redistributed to the others by weight. Documents
    are never split, so a source's word count can deviate from its target by up to half a document. Shard sizes
    differ by at most one block. By default shards hold about two million words, with a minimum of 256 shards.

    A null source is treated as a separate source. Documents with no words (including null text) and sources without
    a positive weight are never sampled. IDs may be null or duplicated, and each duplicate row counts as a separate
    document. Other columns pass through unchanged, and empty input produces an empty mix.
    """
    if (
        budget < 0
        or min(max_epochs, block_words, 1 if num_shards is None else num_shards) < 1
    ):
        raise ValueError(
            "budget must not be negative, and max_epochs, num_shards and block_words must be positive"
        )
    word_count = F.coalesce(F.regexp_count("text", F.lit(WORD_PATTERN)), F.lit(0)).cast(
        "long"
    )
    doc_sizes = write_aside(
        _number_duplicates(
            _with_row_key(docs).select(
                *_ROW_KEY_COLUMNS, "doc_id", _source_key(), word_count.alias("size")
            )
        )
    )
    quota = F.ceil(F.col("target") / block_words)
    sources = write_aside(
        _allocate_budget(doc_sizes, weight, budget, max_epochs).withColumn(
            "quota", quota
        )
    )
    if num_shards is None:
        num_shards = max(
            _MIN_SHARDS,
            int(sources.agg(F.sum("target")).first()[0] or 0) // _SHARD_WORDS,
        )
    documents = write_aside(_assign_stream_offsets(doc_sizes, sources, seed))
    blocks = _assign_blocks_to_shards(
        split_quotas(sources.select("source_number", "quota"), num_shards, seed), seed
    )
    # Force a sort-merge join: Spark estimates the block count from the tree's leaves and would broadcast at any size.
    draws = _explode_epochs(documents, max_epochs, block_words).join(
        blocks.hint("merge"), ["source_number", "block"]
    )
    draw_keys = ["source_number", "offset", "epoch"]
    shard_window = Window.partitionBy("shard").orderBy(
        F.xxhash64(F.lit(seed), *draw_keys), *draw_keys
    )
    return MixPlan(
        docs,
        documents,
        draws.withColumn(
            "position", F.row_number().over(shard_window).cast("long") - 1
        ),
    )


def _with_row_key(docs: DataFrame) -> DataFrame:
    """Add a 128-bit row key to ``docs``, hashed from all columns."""
    aliased_docs = alias_passthrough_columns(docs, "doc_id", "text", "source")
    metadata_json = F.to_json(
        F.struct(*(name for name in aliased_docs.columns if name != "text"))
    )
    return aliased_docs.withColumns(
        {"text_hash": F.xxhash64("text"), "rest_hash": F.xxhash64(metadata_json)}
    )


def _number_duplicates(df: DataFrame) -> DataFrame:
    """Add a ``copy`` index that distinguishes duplicate rows, so each gets its own random sort key.

    To avoid skew, duplicates are counted before the shuffle and expanded again in small chunks.
    """
    row_counts = df.groupBy(df.columns).agg(F.count("*").alias("copies"))
    chunks = row_counts.withColumn(
        "first",
        F.explode(F.sequence(F.lit(0), F.col("copies") - 1, F.lit(_COPIES_PER_RUN))),
    )
    copy_indices = F.sequence(
        "first", F.least(F.col("first") + _COPIES_PER_RUN, "copies") - 1
    )
    return chunks.repartition(*_ROW_KEY_COLUMNS, "first").select(
        *df.columns, F.explode(copy_indices).alias("copy")
    )


def _source_key() -> Column:
    """Return a null-safe join key for the source that sorts nulls last."""
    return F.struct(
        F.isnull("source").alias("unnamed"), F.col("source").alias("name")
    ).alias("source_key")


def _allocate_budget(
    doc_sizes: DataFrame, weight: Column, budget: float, max_epochs: int
) -> DataFrame:
    """Allocate the budget by water-filling: each source gets ``min(cap, weight * level)`` for a common level."""
    source_sizes = doc_sizes.groupBy("source_key").agg(
        F.sum("size").alias("source_size")
    )
    sources = write_aside(
        with_position(source_sizes, ["source_key"], "place")
        .withColumns(
            {
                "source": F.col("source_key.name"),
                "source_number": (F.col("place") - 1).cast("int"),
            }
        )
        .withColumn("weight", F.when(weight > 0, weight.cast(_WEIGHT)))
        .withColumn(
            "cap",
            F.when(F.col("weight") > 0, F.col("source_size") * max_epochs).otherwise(0),
        )
    )
    target = F.least(
        F.col("cap").cast("double"),
        F.col("weight") * _water_filling_level(sources, budget),
    )
    return sources.select(
        "source_key", "source_number", "source_size", target.alias("target")
    )


def _water_filling_level(sources: DataFrame, budget: float) -> Column:
    """Return the words per unit of weight needed to fill the budget, or null if the caps sum to less than the budget.

    Each iteration collects three sums and distributes the remaining budget among the uncapped sources. This is
    Newton's method on a concave function: the level increases monotonically and converges in a few iterations.
    """
    level = 0.0
    while True:
        is_capped = F.col("weight") * level >= F.col("cap")
        agg_exprs = (
            F.sum("source_size"),
            F.sum(F.when(is_capped, F.col("cap"))),
            F.sum(F.when(~is_capped, F.col("weight"))),
        )
        total_words, capped_words, uncapped_weight = sources.agg(*agg_exprs).first()
        if not uncapped_weight:
            return F.lit(None).cast("double")
        if (
            next_level := (budget * total_words - (capped_words or 0))
            / float(uncapped_weight)
        ) <= level:
            return F.lit(level)
        level = next_level


def _assign_stream_offsets(
    doc_sizes: DataFrame, sources: DataFrame, seed: int
) -> DataFrame:
    """Compute each document's word offset in its source's pseudo-random order.

    Each source is split into hash buckets that are summed separately, so no task processes an entire source.
    """
    sort_key = F.xxhash64(F.lit(seed), *_ROW_KEY_COLUMNS, "copy")
    bucket_bits = shuffle_width(doc_sizes).bit_length() + 1
    bucketed_docs = doc_sizes.withColumns(
        {"lot": sort_key, "stretch": F.shiftright(sort_key, 64 - bucket_bits)}
    )
    bucket_keys = ["source_key", "stretch"]
    preceding_words = F.sum("words").over(
        Window.partitionBy("source_key").orderBy("stretch")
    ) - F.col("words")
    bucket_offsets = (
        bucketed_docs.groupBy(*bucket_keys)
        .agg(F.sum("size").alias("words"))
        .select(*bucket_keys, preceding_words.alias("start"))
    )
    cumulative_window = (
        Window.partitionBy(*bucket_keys)
        .orderBy("lot", *_ROW_KEY_COLUMNS, "copy")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    offset = F.col("start") + F.sum("size").over(cumulative_window) - F.col("size")
    return bucketed_docs.join(
        bucket_offsets.join(sources, "source_key"), bucket_keys
    ).select(
        *_ROW_KEY_COLUMNS,
        "doc_id",
        "size",
        "source_number",
        "source_size",
        "target",
        offset.alias("offset"),
    )


def _explode_epochs(
    documents: DataFrame, max_epochs: int, block_words: int
) -> DataFrame:
    """Emit one row per epoch in which a document's midpoint precedes the target, with the midpoint's block."""
    doc_epochs = documents.filter("size > 0").withColumn(
        "epoch", F.explode(F.sequence(F.lit(0), F.lit(max_epochs - 1)))
    )
    midpoint = (
        F.col("epoch") * F.col("source_size") + F.col("offset") + F.col("size") / 2
    )
    return doc_epochs.filter(midpoint < F.col("target")).select(
        *_ROW_KEY_COLUMNS,
        "doc_id",
        "size",
        "source_number",
        "offset",
        "epoch",
        F.floor(midpoint / block_words).alias("block"),
    )


def _assign_blocks_to_shards(shard_quotas: DataFrame, seed: int) -> DataFrame:
    """Assign each ``block`` to a ``shard`` by mapping shard slots through a permutation of the source's blocks."""
    slots = shard_quotas.withColumn(
        "slot", F.explode(F.sequence("first", F.col("first") + F.col("n") - 1))
    )
    permuted_slot = F.col("slot").cast("decimal(18,0)") * _PERMUTING_PRIME + F.xxhash64(
        F.lit(seed), "source_number"
    )
    return slots.select(
        "source_number",
        "shard",
        F.pmod(permuted_slot, F.col("quota")).cast("long").alias("block"),
    )
