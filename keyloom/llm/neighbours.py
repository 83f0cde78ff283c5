"""Approximate nearest neighbour search by Euclidean distance, using one robust-pruned graph per shard.

Vectors are hash-partitioned by ID, so shards are balanced regardless of the data, and are built in parallel. The
index is a table with one row per shard that can be persisted and searched repeatedly. A search loads each shard
once, streams all queries through it, and merges each query's top results across shards.

A vector is excluded if it is null or all zeros, has a null ID, or has a null or non-finite component. Rows are
deduplicated by ID, keeping the smallest vector. Only vectors of the same dimension are compared.
"""

import math
from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keyloom.llm.pruned_graph import Graph
from keyloom.llm.words import to_list_array, sizes_to_offsets, concat_ranges
from keyloom.operators.skew import shuffle_width
from keyloom.workspace import materialize

# ``ids`` is grouped by point, ascending within each group. ``copies`` holds the number of IDs for each point.
_SHARD = (
    "dimensions int, shard long, ids array<long>, copies array<long>, points array<double>, "
    "edges array<int>, entries array<int>"
)
_FINDS = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)
_QUERIES_PER_STEP = 256


def build_index(
    vectors: DataFrame,
    shard_size: int = 4096,
    degree: int = 32,
    beam: int = 40,
    alpha: float = 1.2,
) -> DataFrame:
    """Index every valid row of ``vectors`` (``vec_id``, ``embedding``) in shards of about ``shard_size`` rows.

    Duplicate vectors in a shard collapse into one point, so they cannot fill up adjacency lists or the search beam.
    """
    if min(shard_size, degree, beam, alpha) < 1:
        raise ValueError("shard_size, degree, beam and alpha must be at least 1")

    def build_shard(shard_vectors: pa.Table) -> pa.Table:
        shard_vectors = shard_vectors.sort_by("vec_id")
        points, point_indices, copy_counts = np.unique(
            _to_embedding_matrix(shard_vectors),
            axis=0,
            return_inverse=True,
            return_counts=True,
        )
        graph = Graph.build(points, degree, beam, alpha)
        ids = shard_vectors["vec_id"].to_numpy()[
            np.argsort(point_indices.ravel(), kind="stable")
        ]
        shard = shard_vectors.select(["dimensions", "shard"])[:1]
        for name, values in {"ids": ids, "copies": copy_counts, **vars(graph)}.items():
            shard = shard.append_column(
                name, to_list_array(np.array([0, values.size]), values.ravel())
            )
        return shard

    valid_vectors = _filter_valid_vectors(vectors)
    num_shards = math.ceil(valid_vectors.count() / shard_size)
    # Shards are small but compute-intensive, so Spark must not coalesce partitions based on their size.
    sharded_vectors = valid_vectors.withColumn(
        "shard", _hash_bucket(num_shards)
    ).repartition(shuffle_width(valid_vectors), "dimensions", "shard")
    return materialize(
        sharded_vectors.groupBy("dimensions", "shard").applyInArrow(build_shard, _SHARD)
    )


def nearest_neighbours(
    index: DataFrame, queries: DataFrame, k: int = 10, beam: int = 64
) -> DataFrame:
    """Find the approximate ``k`` nearest neighbours of each valid query by beam search, excluding its own ID.

    Returns ``query_id``, ``rank`` (one-based), ``vec_id`` and ``score``, the exact distance in double precision. Ties
    are broken by lowest ID. A query gets fewer than ``k`` rows only if the index has too few candidates. Either
    input may be empty.
    """
    return _search_shards(
        index,
        queries,
        k,
        lambda graph, query_vectors: graph.search(query_vectors, max(beam, k + 1)),
    )


def exact_neighbours(index: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """Compute the ground truth for :func:`nearest_neighbours` with a brute-force search of every shard."""

    def brute_force_search(graph: Graph, query_vectors: np.ndarray) -> np.ndarray:
        distances = np.stack(
            [np.square(graph.points - query).sum(axis=1) for query in query_vectors]
        )
        order = np.argsort(distances, axis=1)
        cutoffs = np.take_along_axis(distances, order[:, : k + 1], axis=1)[:, -1:]
        return order[:, : (distances <= cutoffs).sum(axis=1).max()]

    return _search_shards(index, queries, k, brute_force_search)


def compute_recall(found: DataFrame, exact: DataFrame) -> float:
    """Return the fraction of ``exact`` neighbours present in ``found``, or 1 if ``exact`` is empty."""
    hits = found.select("query_id", "vec_id", F.lit(1.0).alias("hit"))
    recall = F.avg(F.coalesce("hit", F.lit(0.0)))
    return (
        exact.join(hits, ["query_id", "vec_id"], "left")
        .agg(F.coalesce(recall, F.lit(1.0)))
        .first()[0]
    )


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    typed_vectors = vectors.select(
        F.col("vec_id").cast("long").alias("vec_id"),
        F.col("embedding").alias("embedding"),
    )
    is_finite = F.forall(
        "embedding", lambda component: F.abs(component.cast("double")) < math.inf
    )
    valid_vectors = typed_vectors.filter(
        F.col("vec_id").isNotNull()
        & is_finite
        & F.exists("embedding", lambda component: component != 0)
    )
    deduplicated = valid_vectors.groupBy("vec_id").agg(
        F.min("embedding").alias("embedding")
    )
    return deduplicated.withColumn("dimensions", F.size("embedding"))


def _hash_bucket(num_buckets: int) -> Column:
    return F.pmod(F.xxhash64("vec_id"), F.lit(max(num_buckets, 1)))


def _explode_buckets(num_buckets: int) -> Column:
    return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(max(num_buckets, 1) - 1)))


def _to_embedding_matrix(table: pa.Table) -> np.ndarray:
    return (
        table["embedding"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .astype(np.float64)
        .reshape(len(table), -1)
    )


def _search_shards(
    index: DataFrame,
    queries: DataFrame,
    k: int,
    find_candidates: Callable[[Graph, np.ndarray], np.ndarray],
) -> DataFrame:
    """Rank the results of ``find_candidates`` across shards. Each shard is shuffled once, regardless of query count."""
    if k < 1:
        raise ValueError(f"k must be positive, not {k}")

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        loaded_key = None
        for (*shard_key, is_query), run in _iter_key_runs(batches, sort_keys):
            if not is_query:
                ids, copy_counts, points, edges, entries = (
                    run[name][0].values.to_numpy()
                    for name in ("ids", "copies", "points", "edges", "entries")
                )
                loaded_key = shard_key
                graph = Graph(
                    points.reshape(len(copy_counts), -1),
                    edges.reshape(len(copy_counts), -1),
                    entries,
                )
            elif shard_key == loaded_key:
                for start in range(0, len(run), _QUERIES_PER_STEP):
                    query_batch = pa.table(run[start : start + _QUERIES_PER_STEP])
                    candidates = find_candidates(
                        graph, _to_embedding_matrix(query_batch)
                    )
                    distances = np.sqrt(
                        np.square(
                            graph.points[candidates]
                            - _to_embedding_matrix(query_batch)[:, None]
                        ).sum(axis=2)
                    )
                    yield from _select_top_k_ids(
                        query_batch["vec_id"].to_numpy(),
                        candidates,
                        distances,
                        ids,
                        copy_counts,
                        k,
                    ).to_batches()

    sort_keys = ["dimensions", "shard", "asks"]
    num_shards = (index.agg(F.max("shard")).first()[0] or 0) + 1
    replicated_queries = (
        _filter_valid_vectors(queries)
        .withColumn("shard", _explode_buckets(num_shards))
        .withColumn("asks", F.lit(1))
    )
    shards_and_queries = index.withColumn("asks", F.lit(0)).unionByName(
        replicated_queries, allowMissingColumns=True
    )
    shards_and_queries = shards_and_queries.repartition(
        shuffle_width(index), "dimensions", "shard"
    ).sortWithinPartitions(sort_keys)
    shard_results = shards_and_queries.mapInArrow(
        search_partition, "query_id long, vec_id long, score double"
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy("score", "vec_id")
    )
    return shard_results.select(
        "query_id", rank.alias("rank"), "vec_id", "score"
    ).filter(F.col("rank") <= k)


def _iter_key_runs(
    batches: Iterator[pa.RecordBatch], keys: list[str]
) -> Iterator[tuple[list[int], pa.RecordBatch]]:
    """Yield the key values and rows for each run of consecutive rows with equal ``keys`` within a batch."""
    for batch in filter(len, batches):
        key_values = np.column_stack([batch[key].to_numpy() for key in keys])
        boundaries = np.flatnonzero(np.diff(key_values, axis=0).any(axis=1)) + 1
        for start, end in pairwise([0, *boundaries.tolist(), len(batch)]):
            yield key_values[start].tolist(), batch[start:end]


def _select_top_k_ids(
    query_ids: np.ndarray,
    candidates: np.ndarray,
    distances: np.ndarray,
    ids: np.ndarray,
    copies: np.ndarray,
    k: int,
) -> pa.Table:
    """Return each query's top ``k`` IDs from its ``candidates``. Only the lowest IDs of duplicate vectors qualify."""
    id_counts = np.minimum(copies, k + 1)[candidates].ravel()
    candidate_ids = ids[
        concat_ranges(sizes_to_offsets(copies)[candidates].ravel(), id_counts)
    ]
    repeated_query_ids = np.repeat(np.repeat(query_ids, candidates.shape[1]), id_counts)
    scores = np.repeat(distances.ravel(), id_counts)
    order = np.lexsort((candidate_ids, scores, repeated_query_ids))
    order = order[candidate_ids[order] != repeated_query_ids[order]]
    order = order[
        np.arange(len(order))
        - np.searchsorted(repeated_query_ids[order], repeated_query_ids[order])
        < k
    ]
    return pa.table(
        [repeated_query_ids[order], candidate_ids[order], scores[order]], schema=_FINDS
    )
