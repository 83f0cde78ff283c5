"""Batched construction and search of a shard's robust-pruned graph (Vamana; Subramanya et al., NeurIPS 2019).

The graph is stored as a matrix with one row of out-neighbours per point. A self-loop marks an unused slot.
"""

import math
from dataclasses import dataclass

import numpy as np

_POINTS_PER_STEP = 256


@dataclass(frozen=True)
class Graph:
    """A graph of ``points`` and ``edges``. Every point is reachable from the entry points in ``entries``."""

    points: np.ndarray
    edges: np.ndarray
    entries: np.ndarray

    @classmethod
    def build(cls, points: np.ndarray, degree: int, beam: int, alpha: float) -> "Graph":
        """Build a graph over distinct ``points`` with a maximum out-degree of ``degree``.

        Initialize with a few random edges, then run a beam search for each point. Prune the expanded points to select
        its neighbours, and add reverse edges. The first pass prunes strictly; the second is relaxed by ``alpha``.
        """
        rng = np.random.default_rng(0)
        point_ids = np.arange(len(points))
        order = rng.permutation(point_ids)
        medoid = _squared_norms(points - points.mean(axis=0)).argmin()
        edges = np.repeat(point_ids[:, None], degree + degree // 2 + 1, axis=1)
        for slot in range(min(degree, len(points) - 1, 4)):
            edges[order, slot] = np.roll(order, slot + 1)
        graph = cls(
            points, edges, np.unique([medoid, *order[: math.isqrt(len(points))]])
        )
        for pass_alpha in (1.0, alpha):
            for batch_ids in _split_into_batches(
                rng.permutation(point_ids), min(_POINTS_PER_STEP, len(points) // 16 + 1)
            ):
                expanded = graph._walk(points[batch_ids], beam)[2]
                candidates = np.hstack(
                    [
                        np.where(expanded < 0, batch_ids[:, None], expanded),
                        edges[batch_ids],
                    ]
                )
                graph._prune(batch_ids, candidates, degree, pass_alpha)
                graph._link_back(batch_ids, degree, pass_alpha)
        for overflow_ids in _split_into_batches(
            np.flatnonzero(edges[:, degree] != point_ids)
        ):
            graph._prune(overflow_ids, edges[overflow_ids], degree, alpha)
        return cls(
            points,
            edges[:, :degree].astype(np.int32),
            _add_missing_entry_points(edges[:, :degree], graph.entries),
        )

    def search(self, queries: np.ndarray, beam: int) -> np.ndarray:
        """Return the ``beam`` nearest points found for each query, or all points if the graph has fewer."""
        return np.vstack(
            [
                self._walk(query_batch, beam)[0]
                for query_batch in _split_into_batches(queries)
            ]
        )

    def _walk(
        self, queries: np.ndarray, beam: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Run beam search, expanding the nearest unexpanded point in the beam until none remain.

        Returns the beams, their squared distances, and the point expanded at each step (-1 if none).
        """
        beam = min(beam, len(self.points))
        active_rows = np.arange(len(queries))
        nearest = np.zeros((len(active_rows), beam), np.int64)
        distances = np.full((len(active_rows), beam), np.inf)
        unexpanded = np.zeros((len(active_rows), beam), bool)
        seen = np.zeros((len(active_rows), len(self.points)), bool)
        candidates = np.tile(self.entries, (len(active_rows), 1))
        expanded = []
        while len(active_rows):
            is_new = ~seen[active_rows[:, None], candidates]
            query_rows = active_rows[np.nonzero(is_new)[0]]
            point_ids = candidates[is_new]
            seen[query_rows, point_ids] = True
            candidate_distances = np.full(candidates.shape, np.inf)
            candidate_distances[is_new] = _squared_norms(
                self.points.take(point_ids, axis=0) - queries.take(query_rows, axis=0)
            )
            top_indices = np.argsort(
                np.hstack([distances[active_rows], candidate_distances]),
                axis=1,
                kind="stable",
            )[:, :beam]
            for beam_values, new_values in (
                (nearest, candidates),
                (distances, candidate_distances),
                (unexpanded, is_new),
            ):
                beam_values[active_rows] = np.take_along_axis(
                    np.hstack([beam_values[active_rows], new_values]),
                    top_indices,
                    axis=1,
                )
            active_rows = active_rows[unexpanded[active_rows].any(axis=1)]
            slots = unexpanded[active_rows].argmax(axis=1)
            unexpanded[active_rows, slots] = False
            expanded.append(np.full(len(queries), -1))
            expanded[-1][active_rows] = nearest[active_rows, slots]
            candidates = self.edges[nearest[active_rows, slots]]
        return nearest, distances, np.column_stack(expanded)

    def _prune(
        self, point_ids: np.ndarray, candidates: np.ndarray, degree: int, alpha: float
    ) -> None:
        """Select each point's neighbours from its ``candidates`` with RobustPrune.

        Repeatedly keep the nearest candidate and drop those at least ``alpha`` times closer to it than to the point.
        """
        rows = np.arange(len(point_ids))
        deltas = self.points.take(candidates, axis=0) - self.points[point_ids, None]
        sq_distances = _squared_norms(deltas)
        remaining_sq_distances = np.where(
            candidates == point_ids[:, None], np.inf, sq_distances
        )
        self.edges[point_ids] = point_ids[:, None]
        for slot in range(degree):
            nearest = remaining_sq_distances.argmin(axis=1)
            selected = np.where(
                remaining_sq_distances[rows, nearest] < np.inf,
                candidates[rows, nearest],
                point_ids,
            )
            self.edges[point_ids, slot] = selected
            sq_distances_to_selected = (
                sq_distances
                + sq_distances[rows, nearest, None]
                - 2 * (deltas @ deltas[rows, nearest, :, None])[..., 0]
            )
            remaining_sq_distances[
                (alpha**2 * sq_distances_to_selected <= sq_distances)
                | (candidates == selected[:, None])
            ] = np.inf

    def _link_back(self, point_ids: np.ndarray, degree: int, alpha: float) -> None:
        """Add reverse edges for the out-edges of ``point_ids``, and prune any adjacency lists that overflow."""
        sources = np.repeat(point_ids, degree)
        targets = self.edges[point_ids, :degree].ravel()
        is_missing = (sources != targets) & (
            self.edges[targets] != sources[:, None]
        ).all(axis=1)
        target_order = np.argsort(targets[is_missing], kind="stable")
        sources = sources[is_missing][target_order]
        targets = targets[is_missing][target_order]
        unique_targets, first_indices, rows = np.unique(
            targets, return_index=True, return_inverse=True
        )
        capacity = self.edges.shape[1]
        slots = (
            (self.edges[unique_targets] != unique_targets[:, None]).sum(axis=1)[rows]
            + np.arange(len(targets))
            - first_indices[rows]
        )
        extended_edges = np.repeat(
            unique_targets[:, None], slots.max(initial=capacity) + 1, axis=1
        )
        extended_edges[:, :capacity] = self.edges[unique_targets]
        extended_edges[rows, slots] = sources
        self.edges[unique_targets] = extended_edges[:, :capacity]
        for overflow_rows in _split_into_batches(
            np.flatnonzero(extended_edges[:, capacity] != unique_targets)
        ):
            self._prune(
                unique_targets[overflow_rows],
                extended_edges[overflow_rows],
                degree,
                alpha,
            )


def _squared_norms(differences: np.ndarray) -> np.ndarray:
    """Return squared L2 norms along the last axis, clamped to finite values because infinity marks an unused slot."""
    return np.fmin(
        np.einsum("...d,...d->...", differences, differences), np.finfo(np.float64).max
    )


def _split_into_batches(
    items: np.ndarray, batch_size: int = _POINTS_PER_STEP
) -> list[np.ndarray]:
    return [
        items[start : start + batch_size] for start in range(0, len(items), batch_size)
    ]


def _add_missing_entry_points(edges: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Return ``entries`` plus an entry point for each part of the graph that pruning made unreachable."""
    visited = np.zeros(len(edges), bool)
    frontier = entries
    while len(frontier):
        visited[frontier] = True
        frontier = np.unique(edges[frontier][~visited[edges[frontier]]])
        if not len(frontier):
            frontier = np.flatnonzero(~visited)[:1]
            entries = np.append(entries, frontier)
    return entries.astype(np.int32)
