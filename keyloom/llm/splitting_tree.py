"""Allocate exact quotas to shards as a uniform shuffle would, using recursive hypergeometric sampling in SQL.

Sources are grouped recursively into bundles until a single bundle remains. That bundle's splitting tree distributes
its members' slots evenly across the shards. Each member then gets its own tree, which fills only the slots allocated
to it. A multivariate hypergeometric distribution stays hypergeometric when categories are merged, so the result is
equivalent to one tree over all sources, while no row holds more than one bundle.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyloom.operators.skew import shuffle_width
from keyloom.workspace import write_aside

# Number of tree levels that a task expands below a node before the nodes are repartitioned.
_LEVELS_PER_STAGE = 8

# A bundle has at most 2 ** _BUNDLE_BITS members.
_BUNDLE_BITS = 6

_CAPACITY_SCHEMA = "array<struct<low: int, n: long>>"

# Outcomes more than _REACH * (standard deviation + 1) from the mean have a probability below 10^-14.
_REACH = 8


def split_quotas(quotas: DataFrame, num_shards: int, seed: int) -> DataFrame:
    """Split each ``source_number``'s ``quota`` of slots across shards whose totals differ by at most one.

    Returns ``shard``, ``source_number``, ``quota``, and the shard's ``n`` slots of that source, starting at ``first``.
    """
    quotas = quotas.filter("quota > 0")
    max_source_number = quotas.agg(F.max("source_number")).first()[0] or 1
    stages = []
    for shift in reversed(range(0, max_source_number.bit_length(), _BUNDLE_BITS)):
        grouped = quotas.groupBy(
            F.shiftright("source_number", shift).alias("source_number")
        )
        salt = F.xxhash64(F.lit(seed), F.lit(shift))
        stages = _build_trees(
            grouped.agg(F.sum("quota").alias("quota")), num_shards, salt, stages
        )
    return stages[-1].select(F.col("node.low").alias("shard"), F.inline("node.shares"))


def _build_trees(
    members: DataFrame, num_shards: int, salt: Column, parent_stages: list[DataFrame]
) -> list[DataFrame]:
    """Build a tree per bundle of ``members``. For each stage, return every leaf ``node`` and its subtree's ``stem``.

    ``parent_stages`` holds the corresponding stages of the parent bundles' trees. It is empty for the root bundle.
    """
    full_share = F.struct(
        "source_number",
        "quota",
        F.lit(0).cast("long").alias("first"),
        F.col("quota").alias("n"),
    )
    root = _make_node(
        F.lit(0),
        F.lit(num_shards),
        F.sort_array(F.collect_list(full_share)),
        F.lit(None).cast(_CAPACITY_SCHEMA),
    )
    nodes = members.groupBy(
        F.shiftright("source_number", _BUNDLE_BITS).alias("bundle")
    ).agg(root.alias("node"))
    depth = max((num_shards - 1).bit_length(), 1)
    stages = []
    for start_level in range(0, depth, _LEVELS_PER_STAGE):
        nodes = nodes.withColumn("stem", F.col("node.low"))
        if parent_stages:
            nodes = nodes.join(
                _get_node_capacities(parent_stages[len(stages)]).hint("merge"),
                ["bundle", "stem"],
            )
            nodes = nodes.withColumn(
                "node",
                F.col("node").withField("room", F.col("room").cast(_CAPACITY_SCHEMA)),
            )
        # There are few rows but each is expensive, so the small partitions must not be coalesced into one task.
        nodes = nodes.repartition(shuffle_width(nodes), F.xxhash64("bundle", "stem"))
        levels = F.sequence(
            F.lit(1), F.lit(min(_LEVELS_PER_STAGE, depth - start_level))
        )
        leaves = F.aggregate(
            levels,
            F.array("node"),
            lambda level, _: F.flatten(
                F.transform(level, lambda node: _children(node, salt))
            ),
        )
        nodes = write_aside(
            nodes.select("bundle", "stem", F.explode_outer(leaves).alias("node"))
        )
        stages.append(nodes)
    return stages


def _get_node_capacities(stage: DataFrame) -> DataFrame:
    """Return the per-node capacities (``room``) allocated to each member, keyed by ``bundle`` and ``stem``."""
    allocations = stage.select("stem", "node.low", F.inline("node.shares"))
    capacities = F.collect_list(F.struct("low", "n")).alias("room")
    return allocations.groupBy(F.col("source_number").alias("bundle"), "stem").agg(
        capacities
    )


def sample_hypergeometric(
    population: Column, successes: Column, draws: Column, salt: Column
) -> Column:
    """Sample how many of the ``successes`` in ``population`` appear in ``draws`` draws, seeded by ``salt``.

    Uses single-pass weighted reservoir sampling over the outcomes. Each weight is derived from the previous one,
    so no factorials are needed, and the number of steps is proportional to the standard deviation.
    """
    mean = successes / population * draws
    margin = _REACH * (
        F.sqrt(mean * (1 - successes / population) * (1 - draws / population)) + 1
    )
    lower_bound = F.greatest(
        F.lit(0), draws + successes - population, F.floor(mean - margin)
    )
    upper_bound = F.least(successes, draws, F.ceil(mean + margin))

    def make_state(weight: Column, total: Column, choice: Column) -> Column:
        return F.struct(
            weight.alias("weight"), total.alias("total"), choice.alias("choice")
        )

    def update_state(acc: Column, outcome: Column) -> Column:
        total = acc["total"] + acc["weight"]
        uniform = F.shiftrightunsigned(F.xxhash64(salt, outcome), 11) / 2.0**53
        ratio = (
            (successes - outcome)
            / (outcome + 1)
            * (draws - outcome)
            / (population - successes - draws + outcome + 1)
        )
        choice = F.when(uniform * total < acc["weight"], outcome).otherwise(
            acc["choice"]
        )
        return make_state(acc["weight"] * ratio, total, choice)

    return F.aggregate(
        F.sequence(lower_bound, upper_bound),
        make_state(F.lit(1.0), F.lit(0.0), lower_bound),
        update_state,
    )["choice"]


def _make_node(low: Column, high: Column, shares: Column, capacities: Column) -> Column:
    """Build a node for the shard range [``low``, ``high``) and its combined share of each source's slots.

    ``capacities`` gives the slot counts of descendant nodes. If it is null, slots are split evenly across shards.
    """
    return F.struct(
        low.alias("low"),
        high.alias("high"),
        shares.alias("shares"),
        capacities.alias("room"),
    )


def _sum_slots(entries: Column) -> Column:
    return F.aggregate(
        entries, F.lit(0).cast("long"), lambda acc, entry: acc + entry["n"]
    )


def _children(node: Column, tree_salt: Column) -> Column:
    """Split a node into two children, or return the node itself if it covers a single shard."""
    low = node["low"]
    high = node["high"]
    shares = node["shares"]
    middle = F.shiftright(low + high, 1)
    total = _sum_slots(shares)
    left_capacities = F.filter(node["room"], lambda entry: entry["low"] < middle)
    right_capacities = F.filter(node["room"], lambda entry: entry["low"] >= middle)
    even_share = F.floor(total / (high - low)) * (middle - low) + F.least(
        total % (high - low), middle - low
    )
    left_slots = F.coalesce(_sum_slots(left_capacities), even_share)

    def make_state(population: Column, draws: Column, drawn: Column) -> Column:
        return F.struct(
            population.alias("population"), draws.alias("draws"), drawn.alias("drawn")
        )

    def sample_source(acc: Column, share: Column) -> Column:
        """Sample one source's component of the multivariate draw from the slots of this and all later sources."""
        draws = acc["draws"] - F.coalesce(
            F.try_element_at(acc["drawn"], F.lit(-1)), F.lit(0)
        )
        salt = F.xxhash64(tree_salt, low, high, share["source_number"])
        n_drawn = sample_hypergeometric(acc["population"], share["n"], draws, salt)
        return make_state(
            acc["population"] - share["n"],
            draws,
            F.concat(acc["drawn"], F.array(n_drawn)),
        )

    def build_children(acc: Column) -> Column:
        left = F.zip_with(
            shares,
            acc["drawn"],
            lambda share, n_drawn: _make_share(share, share["first"], n_drawn),
        )
        right = F.zip_with(
            shares,
            acc["drawn"],
            lambda share, n_drawn: _make_share(
                share, share["first"] + n_drawn, share["n"] - n_drawn
            ),
        )
        return F.array(
            _make_node(low, middle, _filled(left), left_capacities),
            _make_node(middle, high, _filled(right), right_capacities),
        )

    children = F.aggregate(
        shares,
        make_state(total, left_slots, F.array().cast("array<long>")),
        sample_source,
        build_children,
    )
    return F.when(high - low > 1, children).otherwise(F.array(node))


def _make_share(parent: Column, first: Column, n: Column) -> Column:
    return F.struct(
        parent["source_number"].alias("source_number"),
        parent["quota"].alias("quota"),
        first.alias("first"),
        n.alias("n"),
    )


def _filled(shares: Column) -> Column:
    return F.filter(shares, lambda share: share["n"] > 0)
