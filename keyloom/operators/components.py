"""Connected components by randomized contraction (Bögeholz, Brand and Todor, ICDE 2020).

Each pass assigns every node a pseudo-random priority and merges it into its lowest-ranked neighbour. This removes
a constant fraction of the nodes regardless of topology, so even a long chain needs only a logarithmic number of
passes, each smaller than the last. Before merging, each task rewires its local edges into stars, similar to a
map-side combine, which lets small components collapse in a single pass.
"""

from collections.abc import Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyloom.operators.skew import lookup_join
from keyloom.workspace import materialize, write_aside

_BATCHES_PER_REWIRING = 50
_EDGES_PER_BATCH = 10_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of the edges (``a``, ``b``) with its ``component``, identified by one of its nodes."""
    # Write the state between passes to a table. A checkpoint would propagate Spark's size estimate, which every
    # join squares, so the shrinking tables would never fall below the broadcast threshold.
    edges = write_aside(edges.select("a", "b").distinct())
    merges_by_pass = []
    while not edges.isEmpty():
        ranked = edges.withColumns(
            {
                f"{endpoint}_rank": _node_priority(endpoint, len(merges_by_pass))
                for endpoint in ("a", "b")
            }
        )
        stars = materialize(
            ranked.mapInArrow(_rewire_into_stars, edges.toDF("node", "centre").schema)
        )
        best_centre = F.min_by("centre", _node_priority("centre", len(merges_by_pass)))
        merges = materialize(stars.groupBy("node").agg(best_centre.alias("component")))
        merges_by_pass.append(merges)
        edges = write_aside(_remaining_edges(stars.filter("node <> centre"), merges))
    labels = merges_by_pass.pop() if merges_by_pass else edges.toDF("node", "component")
    for merges in reversed(merges_by_pass):
        resolved = lookup_join(merges, labels.toDF("component", "later"), ["component"])
        labels = write_aside(
            resolved.selectExpr("node", "coalesce(later, component) AS component")
        )
    return labels


def _node_priority(node_column: str, pass_number: int) -> Column:
    return F.xxhash64(F.lit(pass_number), node_column)


def _remaining_edges(stars: DataFrame, merges: DataFrame) -> DataFrame:
    """Return the distinct edges of the contracted graph, excluding self-loops."""
    contracted = lookup_join(stars, merges.toDF("node", "a"), ["node"], "inner")
    contracted = lookup_join(
        contracted, merges.toDF("centre", "b"), ["centre"], "inner"
    )
    return (
        contracted.filter("a <> b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )


def _rewire_into_stars(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Process edges in bounded chunks, pairing each node with the lowest-ranked node reachable within its chunk."""
    bounded_batches = (
        batch.slice(offset, _EDGES_PER_BATCH)
        for batch in batches
        for offset in range(0, len(batch), _EDGES_PER_BATCH)
    )
    for chunk in batched(bounded_batches, _BATCHES_PER_REWIRING):
        endpoints = pa.concat_arrays(
            [batch[name] for name in ("a", "b") for batch in chunk]
        ).dictionary_encode()
        ranks = np.empty(len(endpoints.dictionary), np.int64)
        ranks[endpoints.indices] = pa.concat_arrays(
            [batch[name] for name in ("a_rank", "b_rank") for batch in chunk]
        )
        rank_order = np.argsort(ranks)
        centres = find_component_roots(
            len(ranks), *np.split(np.argsort(rank_order)[endpoints.indices], 2)
        )
        nodes = endpoints.dictionary.take(rank_order)
        yield pa.record_batch([nodes, nodes.take(centres)], names=["node", "centre"])


def find_component_roots(
    num_nodes: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Return the lowest node reachable from each of nodes 0 to ``num_nodes`` - 1, using hooking and pointer jumping."""
    parents = np.arange(num_nodes)
    while len(src):
        np.minimum.at(parents, np.maximum(src, dst), np.minimum(src, dst))
        while (parents != (grandparents := parents[parents])).any():
            parents = grandparents
        roots_differ = parents[src] != parents[dst]
        src = parents[src[roots_differ]]
        dst = parents[dst[roots_differ]]
    return parents
