"""Task-local operations on groups of shingle sets: build groups, prune candidates and verify similar pairs."""

from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from keyloom.llm.words import (
    to_list_array,
    sizes_to_offsets,
    offsets_to_run_ids,
    sum_runs,
)
from keyloom.operators.components import find_component_roots

# Each member's shared shingles are stored as consecutive ``places`` (indices into the sorted ``union``), with their
# count in ``lengths``. ``sizes`` holds each member's total shingle count, including unshared shingles.
GROUP = (
    "clique long, union array<long>, members array<binary>, copies array<long>, sizes array<long>, "
    "lengths array<long>, places array<int>"
)
CENTRE_SCHEMA = "family long, parts long, centre array<long>"
LINKS_SCHEMA = "member binary, links long, reaches binary"

_COLUMNS_PER_PRODUCT = 4096


def min_required_overlap(
    size: int | np.ndarray, threshold: Fraction
) -> int | np.ndarray:
    """Return the minimum number of shingles that a set of this size must share with another to meet ``threshold``."""
    return -(-size * threshold.numerator // threshold.denominator)


def consensus(members: pa.Table) -> pa.Table:
    """Build a :data:`CENTRE_SCHEMA` row by majority vote on ``shingles``. Rows must share ``anchor`` and ``parts``."""
    shingles, counts = np.unique(
        pc.list_flatten(members["shingles"]).to_numpy(), return_counts=True
    )
    centre = _to_single_list_array(shingles[2 * counts > len(members)])
    return pa.table(
        {
            "family": members["anchor"][:1],
            "parts": members["parts"][:1],
            "centre": centre,
        }
    )


def gather(members: pa.Table) -> pa.Table:
    """Build a :data:`GROUP` row from rows with ``member``, ``clique``, ``copies``, ``n_shingles`` and ``shingles``."""
    union, union_indices = np.unique(
        pc.list_flatten(members["shingles"]).to_numpy(), return_inverse=True
    )
    columns = {
        "union": union,
        "members": members["member"].combine_chunks(),
        "copies": members["copies"].to_numpy(),
        "sizes": members["n_shingles"].to_numpy(),
        "lengths": pc.list_value_length(members["shingles"])
        .to_numpy()
        .astype(np.int64),
        "places": union_indices.astype(np.int32),
    }
    return pa.table(
        {"clique": members["clique"][:1]}
        | {name: _to_single_list_array(columns[name]) for name in columns}
    )


def _to_single_list_array(values: np.ndarray | pa.Array) -> pa.Array:
    return to_list_array(np.array([0, len(values)]), values)


class Group:
    """An in-memory view of one :data:`GROUP` row."""

    def __init__(self, row: pa.StructScalar):
        self.members = row["members"].values
        self.union, self.copies, self.sizes, lengths, self._places = (
            row[name].values.to_numpy()
            for name in ("union", "copies", "sizes", "lengths", "places")
        )
        self._offsets = sizes_to_offsets(lengths)
        self._owners = offsets_to_run_ids(self._offsets)

    def _positions_in(self, shingles: np.ndarray) -> np.ndarray:
        """Return the index of each member's shingles in ``shingles`` (a subset of the union), or -1 if absent."""
        positions = np.full(len(self.union), -1)
        positions[np.searchsorted(self.union, shingles)] = np.arange(len(shingles))
        return positions[self._places]

    def leading(self, shared: np.ndarray, threshold: Fraction) -> np.ndarray:
        """Return the prefix-filter shingles used to find candidate matches in other groups.

        ``shared`` lists the shingles that also occur in other unions, rarest first. A match must contain at least the
        required overlap k of a member's shared shingles, so dropping the last k - 1 still leaves one in common.
        """
        ranks = self._positions_in(shared)
        member_ids = self._owners[ranks >= 0]
        ranks = ranks[ranks >= 0]
        ranks = ranks[np.lexsort((ranks, member_ids))]
        suffix_lengths = np.searchsorted(member_ids, member_ids, "right") - np.arange(
            len(member_ids)
        )
        return shared[
            np.unique(
                ranks[
                    suffix_lengths
                    >= min_required_overlap(self.sizes, threshold)[member_ids]
                ]
            )
        ]

    def qualifying(
        self, common: np.ndarray, threshold: Fraction
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the indices of members with enough overlap with ``common``, the intersection of two groups' unions.

        Also returns the row and column indices of the nonzero entries in their incidence matrix with ``common``.
        """
        columns = self._positions_in(common)
        is_candidate = sum_runs(columns >= 0, self._offsets) >= min_required_overlap(
            self.sizes, threshold
        )
        nonzero = (columns >= 0) & is_candidate[self._owners]
        return (
            np.flatnonzero(is_candidate),
            (np.cumsum(is_candidate) - 1)[self._owners[nonzero]],
            columns[nonzero],
        )


def links(first: Group, second: Group, threshold: Fraction) -> pa.RecordBatch:
    """Return :data:`LINKS_SCHEMA` rows for the links between two groups, or within one group if it is passed twice."""
    left, right = _find_linked_pairs(first, second, threshold)
    if first is second:
        members, copies = first.members, first.copies
        left, right = left[left < right], right[left < right]
    else:
        members = pa.concat_arrays([first.members, second.members])
        copies = np.append(first.copies, second.copies)
        right = right + len(first.members)
    counts = np.zeros(len(members), np.int64)
    np.add.at(counts, np.append(left, right), copies[np.append(right, left)])
    roots = members.take(find_component_roots(len(members), left, right))
    return pa.record_batch(
        {"member": members, "links": counts, "reaches": roots}
    ).filter(counts > 0)


def _find_linked_pairs(
    first: Group, second: Group, threshold: Fraction
) -> tuple[np.ndarray, np.ndarray]:
    """Find pairs that meet the Jaccard threshold, computing the candidates' overlaps as a matrix product."""
    common = np.intersect1d(first.union, second.union, assume_unique=True)
    (left, *left_coords), (right, *right_coords) = first.qualifying(
        common, threshold
    ), second.qualifying(common, threshold)
    overlaps = np.zeros((len(left), len(right)), np.int64)
    if overlaps.size:
        for start in range(0, len(common), _COLUMNS_PER_PRODUCT):
            columns = range(start, min(start + _COLUMNS_PER_PRODUCT, len(common)))
            product = (
                _build_incidence_matrix(len(left), *left_coords, columns)
                @ _build_incidence_matrix(len(right), *right_coords, columns).T
            )
            overlaps += product.astype(np.int64)
    union_sizes = first.sizes[left, None] + second.sizes[right] - overlaps
    rows, columns = np.nonzero(overlaps >= min_required_overlap(union_sizes, threshold))
    return left[rows], right[columns]


def _build_incidence_matrix(
    num_rows: int, rows: np.ndarray, columns: np.ndarray, column_range: range
) -> np.ndarray:
    in_range = (columns >= column_range.start) & (columns < column_range.stop)
    matrix = np.zeros((num_rows, len(column_range)), np.float32)
    matrix[rows[in_range], columns[in_range] - column_range.start] = 1
    return matrix
