"""An exact similarity join for Levenshtein distance of at most two that avoids all-pairs comparison.

Each string is split into four segments. Two edits affect at most two of them, so for some pair of segments,
everything *outside* them appears unchanged, though possibly shifted, in any matching string (the pigeonhole filter
of Pass-Join, Li et al., VLDB 2012, with two intact segments instead of one). The unchanged half is hashed into a
signature, an equi-join on signatures generates candidate pairs, and only those candidates are compared.

A signature is *hot* when many strings share it, for example because of a long common suffix. Instead of being
paired exhaustively or dropped, its strings are joined again among themselves on the half that may still differ.
Once segments are single characters, a shared signature almost always implies a match.
"""

from functools import reduce
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyloom.operators.skew import lookup_join, salted_join
from keyloom.workspace import materialize, write_aside

MAX_DISTANCE = 2

_SEGMENTS = 4
_HOT_SIGNATURE_THRESHOLD = 64


def find_near_pairs(
    left: DataFrame,
    right: DataFrame | None = None,
    crowd: int = _HOT_SIGNATURE_THRESHOLD,
) -> DataFrame:
    """Return row pairs with the same ``block`` and ``text`` within two edits, as structs ``a``, ``b`` and ``distance``.

    Input rows must be distinct. If ``right`` is omitted, ``left`` is self-joined and each pair of different strings
    is returned once. ``crowd`` is the hot signature threshold; it affects performance only, not the result.
    """
    is_self_join = right is None
    row_id_sql = "xxhash64(block, text)"
    a_rows = left.selectExpr("struct(*) AS a", f"{row_id_sql} AS a_id")
    b_rows = (left if is_self_join else right).selectExpr(
        "struct(*) AS b", f"{row_id_sql} AS b_id"
    )
    growths = range(0 if is_self_join else -MAX_DISTANCE, MAX_DISTANCE + 1)
    candidates = _candidates(a_rows, b_rows, growths, crowd)
    candidates = write_aside(
        (candidates.filter("a_id <> b_id") if is_self_join else candidates).distinct()
    )
    pairs = (
        lookup_join(candidates, b_rows, ["b_id"], "inner")
        .join(a_rows, "a_id")
        .filter("a.block = b.block")
    )
    if is_self_join:
        pairs = pairs.filter("(length(a.text), a.text) > (length(b.text), b.text)")
    distance = f"levenshtein(a.text, b.text, {MAX_DISTANCE}) AS distance"
    return pairs.selectExpr("a", "b", distance).filter("distance >= 0")


def _candidates(
    a_rows: DataFrame, b_rows: DataFrame, growths: range, crowd: int
) -> DataFrame:
    """Return the ID pairs of strings that share a signature. Most share none, so the strings are not shuffled here."""
    probes = a_rows.selectExpr(
        "a_id AS id", "xxhash64(a.block) AS scope", "a.text AS rest"
    )
    targets = b_rows.selectExpr(
        "b_id AS id", "xxhash64(b.block) AS scope", "b.text AS rest"
    )
    candidate_dfs = []
    while True:
        probe_signatures = _generate_signatures(
            probes, _shapes(growths, shifts=range(-1, 2))
        )
        target_signatures = _generate_signatures(
            targets, _shapes(growths=range(1), shifts=range(1))
        )
        signature_counts = (
            target_signatures.filter(f"size > {_SEGMENTS}").groupBy("signature").count()
        )
        hot_signatures = write_aside(
            signature_counts.filter(f"count > {crowd}").select("signature")
        )
        if hot_signatures.isEmpty():
            return reduce(
                DataFrame.unionByName,
                candidate_dfs,
                _join_candidate_pairs(probe_signatures, target_signatures),
            )
        candidate_dfs.append(
            _join_candidate_pairs(
                probe_signatures,
                lookup_join(
                    target_signatures, hot_signatures, ["signature"], "left_anti"
                ),
            )
        )
        probes = _scope_to_hot_signatures(hot_signatures, probe_signatures)
        targets = _scope_to_hot_signatures(hot_signatures, target_signatures)


def _shapes(growths: range, shifts: range) -> list[tuple[int, int, int, int]]:
    """List the edit patterns: two edited segments, the total length change and the first segment's length change."""
    edit_patterns = []
    for first, second in combinations(range(_SEGMENTS), 2):
        for growth in growths:
            # Adjacent segments have nothing between them to shift, and also cover two edits within one segment.
            valid_shifts = (
                [0]
                if second == first + 1
                else [shift for shift in shifts if abs(growth - shift) <= 1]
            )
            edit_patterns += [(first, second, growth, shift) for shift in valid_shifts]
    return edit_patterns


def _generate_signatures(
    rows: DataFrame, edit_patterns: list[tuple[int, int, int, int]]
) -> DataFrame:
    """Generate a signature per edit pattern, treating ``rest`` as an edited string of original length ``size``.

    ``signature`` is a hash of the unchanged part, and ``rest`` is replaced by the edited part.
    """
    boundaries = {"i_start": "i", "i_end": "i + 1", "j_start": "j", "j_end": "j + 1"}
    prefix = "left(rest, i_start)"
    first_segment = "substring(rest, i_start + 1, i_end - i_start + shift)"
    middle = "substring(rest, i_end + shift + 1, j_start - i_end)"
    from_second_segment = "substring(rest, j_start + shift + 1)"
    suffix = "substring(rest, j_end + growth + 1)"
    return (
        rows.withColumn("own_size", F.length("rest"))
        .selectExpr(
            "*",
            f"inline(array({', '.join(map(str, edit_patterns))})) AS (i, j, growth, shift)",
        )
        .selectExpr("*", "own_size - growth AS size")
        .filter("size >= 0")
        .selectExpr(
            "*",
            *(
                f"int(({boundary}) * size DIV {_SEGMENTS}) AS {name}"
                for name, boundary in boundaries.items()
            ),
        )
        .selectExpr(
            "id",
            "size",
            f"xxhash64(scope, size, i, j, {prefix}, {middle}, {suffix}) AS signature",
            f"left(concat({first_segment}, {from_second_segment}), i_end - i_start + j_end - j_start + growth) AS rest",
        )
    )


def _scope_to_hot_signatures(
    hot_signatures: DataFrame, signatures: DataFrame
) -> DataFrame:
    """Return the rows with hot signatures, using the signature as the scope of their next join."""
    rows = lookup_join(signatures, hot_signatures, ["signature"], "left_semi")
    return materialize(rows.selectExpr("id", "signature AS scope", "rest").distinct())


def _join_candidate_pairs(
    probe_signatures: DataFrame, target_signatures: DataFrame
) -> DataFrame:
    # Force a sort-merge join: Spark's size estimate ignores exploded rows, so it could wrongly choose a broadcast.
    targets = target_signatures.selectExpr("id AS b_id", "signature").hint("merge")
    return salted_join(
        probe_signatures.selectExpr("id AS a_id", "signature"),
        targets,
        ["signature"],
        "inner",
    ).drop("signature")
