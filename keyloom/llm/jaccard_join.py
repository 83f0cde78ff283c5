"""An exact Jaccard self-join on word shingles using a token-group matrix (Li, Yu and Koudas, VLDB 2021).

1. Count every shingle across the corpus. A shingle that occurs once adds to its set's size but never to an overlap,
   so it is dropped, and documents with too many of them are pruned. Documents with the same remaining shingles and
   original set size are deduplicated into one *member*.
2. Group members by *anchor*, a blocking key equal to their lowest shingle hash of typical frequency. Members that
   share an anchor are likely to be similar. Hot anchors are split so that every group fits in a task.
3. Store the union of each group's shingles. These unions are the rows of the matrix.
4. Use a member's overlap with a union as an upper bound on its overlap with any member of that group. Prefix
   filtering prunes group pairs that share none of their rarest shingles. For the remaining pairs the bound is
   computed, and only members that pass it are compared with the group's members.

Hot anchors also get a lower bound. Jaccard distance is a metric, so all members within half the maximum distance of
the consensus set are linked to each other. The groups of such a *clique* are compared only with groups outside it,
which keeps the cost linear for a huge family of near duplicates. Comparisons emit link counts and a spanning forest,
never the full list of pairs.

When only components are needed, members already known to be connected need no comparison either. A family with many
members outside its clique is randomly partitioned a few times, and each large component found from links within the
partitions is treated as another clique. Grouping affects only the cost, never the result.
"""

from collections.abc import Iterator
from fractions import Fraction
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyloom.llm import token_groups
from keyloom.llm.columns import restore_passthrough_columns, alias_passthrough_columns
from keyloom.llm.corpus_counts import CountLookup, map_with_counts
from keyloom.llm.token_groups import Group
from keyloom.llm.words import Words, generate_hash_key
from keyloom.operators.components import connected_components
from keyloom.operators.skew import lookup_join
from keyloom.workspace import materialize, write_aside

# Counting ignores the low bits of a shingle's hash. Collisions only inflate counts, which adds work but loses no links.
_UNCOUNTED_BITS = np.uint64(16)

# Approximate maximum number of members per group, however small the members are.
_MEMBERS_PER_GROUP = 512

# Rounds of random partitioning. A family with at most this many non-clique groups is cheaper to compare exhaustively.
_DEALS = 3

_PROFILES = "doc_id long, text_hash long, n_shingles long, member binary, anchor long, shingles array<long>"


def find_jaccard_components(
    docs: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    group_shingles: int = 1 << 17,
    count_links: bool = True,
) -> DataFrame:
    """Link the ``docs`` (``doc_id``, ``text``) whose shingle sets have a Jaccard similarity of at least ``threshold``.

    Shingles are n-grams of ``shingle_words`` words with ASCII letters lowercased, compared by 64-bit hash. A shorter
    text is a single shingle, and long texts are not truncated. Each group holds about ``group_shingles`` shingles.
    With ``count_links``, each non-clique group of a huge, loosely similar family is compared with all the family's
    other groups. Without it, ``n_links`` is omitted and this is done only for members that are not yet connected.

    Returns one row per input row: ``doc_id``, ``n_shingles``, ``component_id`` (the lowest id in its connected
    component) and ``n_links`` (the number of other rows linked to it). A text that is null or has no words has no
    shingles and no links. Duplicate rows are linked like any other copies. Null ids are included, but identify a
    component only if it has no other ids. Other columns are ignored, and empty input produces empty output.
    """
    linked = _link_similar_texts(
        _select_hashed_texts(docs),
        threshold,
        shingle_words,
        group_shingles,
        count_links,
    )
    result = linked.select(
        "doc_id", "n_shingles", F.col("leader.doc_id").alias("component_id"), "n_links"
    )
    return result if count_links else result.drop("n_links")


def drop_near_duplicates(
    docs: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    group_shingles: int = 1 << 17,
    other_versions: DataFrame | None = None,
) -> DataFrame:
    """Keep the row with the lowest id (nulls last) in each component of :func:`find_jaccard_components`.

    Ties are broken by text hash, then by the other columns. Rows without words have no links and are always
    kept. The output has the same columns as ``docs``.

    ``other_versions`` supplies an alternative ``text`` for some documents, such as their text before cleaning.
    Its rows are keyed by ``doc_id`` and ``text_hash``, the ``xxhash64`` of the document's current text. Such a
    document is kept only if it ranks first in the components of all its versions.
    """
    versions = (
        _select_hashed_texts(docs).limit(0)
        if other_versions is None
        else other_versions
    )
    texts = _select_hashed_texts(docs).unionByName(versions)
    linked = _link_similar_texts(
        texts, threshold, shingle_words, group_shingles, count_links=False
    )
    # Alternative versions are not duplicate rows of their document, so subtract them from its row count.
    row_deltas = linked.withColumn("rows", F.lit(1)).unionByName(
        versions.selectExpr("doc_id", "text_hash", "-1 AS rows"),
        allowMissingColumns=True,
    )
    key_stats = row_deltas.groupBy(_place().alias("place")).agg(
        F.min("leader").alias("leader"),
        F.sum("rows").alias("rows"),
        F.max("n_links").alias("n_links"),
    )
    duplicate_keys = write_aside(
        key_stats.filter("n_links > 0 AND (place <> leader OR rows > 1)").select(
            "place", "leader"
        )
    )
    aliased = alias_passthrough_columns(docs, "doc_id", "text")
    keyed = aliased.withColumn("text_hash", F.xxhash64("text")).withColumn(
        "place", _place()
    )
    deduped = keyed.join(duplicate_keys, "place", "left_anti").select(aliased.columns)
    if not (duplicate_leaders := duplicate_keys.filter("place = leader")).isEmpty():
        first_row = F.min_by(
            F.struct(aliased.columns), F.to_json(F.struct(aliased.drop("text").columns))
        )
        tied_rows = keyed.join(duplicate_leaders, "place", "left_semi")
        deduped = deduped.union(
            tied_rows.groupBy("place").agg(first_row.alias("row")).select("row.*")
        )
    return restore_passthrough_columns(deduped, docs)


def _place() -> Column:
    """Build a sort key that orders documents by id, nulls last, and breaks ties by text hash."""
    return F.expr(
        "struct(doc_id IS NULL AS unnamed, bigint(doc_id) AS doc_id, text_hash)"
    )


def _select_hashed_texts(docs: DataFrame) -> DataFrame:
    return docs.selectExpr(
        "bigint(doc_id) AS doc_id", "xxhash64(text) AS text_hash", "text AS text"
    )


def _link_similar_texts(
    texts: DataFrame,
    threshold: float,
    shingle_words: int,
    group_shingles: int,
    count_links: bool,
) -> DataFrame:
    """Return each row's profile with ``n_links`` and ``leader``, the lowest sort key in its component.

    Without ``count_links``, ``n_links`` only indicates whether the row has any links.
    """
    if not 0 < threshold <= 1 or shingle_words < 1:
        raise ValueError(
            "threshold must be above 0 and at most 1, and shingle_words positive"
        )
    min_similarity = Fraction(threshold).limit_denominator(1_000_000)
    key = generate_hash_key()

    def extract_count_keys(block: pa.RecordBatch) -> np.ndarray:
        return _to_count_keys(
            Words.of(block["text"], fold_case=True, key=key).shingle_sets(
                shingle_words
            )[0]
        )

    profile_batch = partial(
        _profile_documents,
        threshold=min_similarity,
        shingle_words=shingle_words,
        key=key,
    )
    profiles = write_aside(
        map_with_counts(texts, extract_count_keys, profile_batch, _PROFILES)
    )
    members = profiles.filter("member IS NOT NULL").groupBy("member", "n_shingles")
    members = members.agg(
        F.count("*").alias("copies"),
        F.min(_place()).alias("leader"),
        F.min("anchor").alias("anchor"),
        F.first("shingles", ignorenulls=True).alias("shingles"),
    )
    members = write_aside(members)
    assignments = write_aside(
        _assign_groups(members, min_similarity, group_shingles, count_links)
    )
    assigned = members.select("member", "copies", "n_shingles", "shingles").join(
        assignments, "member"
    )
    groups = assigned.groupBy("family", "clique", "part").applyInArrow(
        token_groups.gather, token_groups.GROUP
    )
    groups = materialize(groups.withColumn("group", F.monotonically_increasing_id()))
    links = _compare_groups(
        groups, _meeting_groups(groups, min_similarity), min_similarity
    )
    member_stats = members.withColumn("n_shared", F.size("shingles")).drop("shingles")
    link_summary = write_aside(
        _summarize_links(
            member_stats.join(assignments, "member"), links, min_similarity
        )
    )
    return lookup_join(
        profiles.drop("anchor", "shingles"), link_summary, ["member"]
    ).withColumns(
        {
            "leader": F.coalesce("leader", _place()),
            "n_links": F.coalesce("n_links", F.lit(0)),
        }
    )


def _to_count_keys(shingles: np.ndarray) -> np.ndarray:
    return shingles >> _UNCOUNTED_BITS << _UNCOUNTED_BITS


def _profile_documents(
    block: pa.RecordBatch,
    count_of: CountLookup,
    threshold: Fraction,
    shingle_words: int,
    key: int,
) -> pa.RecordBatch:
    """Count each document's shingles, and compute the member id, anchor and shared shingles of match candidates."""
    shingles, offsets = Words.of(block["text"], fold_case=True, key=key).shingle_sets(
        shingle_words
    )
    counts = count_of(_to_count_keys(shingles))
    members = [None] * len(block)
    anchors = [None] * len(block)
    sets = [None] * len(block)
    seen = set()
    for row, (start, end) in enumerate(pairwise(offsets.tolist())):
        is_shared = counts[start:end] > 1
        if (
            0
            < token_groups.min_required_overlap(end - start, threshold)
            <= np.count_nonzero(is_shared)
        ):
            shared = shingles[start:end][is_shared].view(np.int64)
            members[row] = xxhash.xxh3_128_digest(np.append(shared, end - start))
            if members[row] not in seen:
                seen.add(members[row])
                anchors[row], sets[row] = (
                    _select_anchor_hash(shared, counts[start:end][is_shared]),
                    shared,
                )
    arrays = [
        pa.array(members, pa.binary()),
        pa.array(anchors, pa.int64()),
        pa.array(sets, pa.list_(pa.int64())),
    ]
    names = ["doc_id", "text_hash", "n_shingles", "member", "anchor", "shingles"]
    return pa.record_batch(
        [block["doc_id"], block["text_hash"], np.diff(offsets), *arrays], names
    )


def _select_anchor_hash(shingles: np.ndarray, frequencies: np.ndarray) -> int:
    """Return the min-hash of the shingles near the median frequency, ignoring rare edits and common boilerplate."""
    median = np.partition(frequencies, len(frequencies) // 2)[len(frequencies) // 2]
    return int(
        shingles[np.argmax((2 * frequencies > median) & (frequencies < 2 * median))]
    )


def _meets_similarity(overlap: Column, sizes: Column, similarity: Fraction) -> Column:
    """Check whether two sets reach a Jaccard ``similarity``, given their ``overlap`` and summed ``sizes``."""
    return (
        overlap.cast("long") * (similarity.numerator + similarity.denominator)
        >= sizes * similarity.numerator
    )


def _assign_groups(
    members: DataFrame, threshold: Fraction, group_shingles: int, count_links: bool
) -> DataFrame:
    """Assign each ``member`` a group key: its ``family``, a nullable ``clique`` and a hash partition ``part``."""
    load = F.greatest(
        F.col("n_shingles") / group_shingles, F.lit(1 / _MEMBERS_PER_GROUP)
    )
    part = F.coalesce(F.pmod(F.xxhash64("member"), F.col("parts")), F.lit(0))

    def find_hot_keys(df: DataFrame, *keys: str) -> DataFrame:
        return write_aside(
            df.groupBy(*keys)
            .agg(F.ceil(F.sum(load)).alias("parts"))
            .filter("parts > 1")
        )

    hot_anchors = find_hot_keys(members, "anchor")
    if hot_anchors.isEmpty():
        return members.selectExpr(
            "member", "anchor AS family", "bigint(NULL) AS clique", "0L AS part"
        )
    # Any set is a valid centre, so a sample of one group per hot anchor is enough to compute the consensus.
    sample = (
        lookup_join(members, hot_anchors, ["anchor"], "inner")
        .filter(part == 0)
        .select("anchor", "parts", "shingles")
    )
    centres = write_aside(
        sample.groupBy("anchor").applyInArrow(
            token_groups.consensus, token_groups.CENTRE_SCHEMA
        )
    )
    # Map every shingle of a centre to its family, so that members whose edits changed their anchor still join it.
    family_lookup = centres.select(
        "family", "parts", F.explode("centre").alias("anchor")
    ).groupBy("anchor")
    family_lookup = write_aside(
        family_lookup.agg(F.expr("max(struct(parts, family)).family AS family"))
    )
    with_family = lookup_join(members, family_lookup, ["anchor"]).withColumn(
        "family", F.coalesce("family", "anchor")
    )
    overlap = F.array_size(F.array_intersect("shingles", "centre"))
    is_near_centre = _meets_similarity(
        overlap, F.col("n_shingles") + F.array_size("centre"), (1 + threshold) / 2
    )
    assigned = lookup_join(with_family, centres.drop("parts"), ["family"])
    clique = F.when(is_near_centre, F.col("family")).alias("clique")
    clique_key = F.struct("family", "clique")
    assigned = write_aside(
        assigned.select("member", "n_shingles", "family", clique).withColumn(
            "circle", clique_key
        )
    )
    hot_keys = find_hot_keys(assigned, "circle")
    loose_families = hot_keys.filter(
        f"circle.clique IS NULL AND parts > {_DEALS}"
    ).select("circle.family")
    if not count_links and not loose_families.isEmpty():
        family_sizes = write_aside(
            find_hot_keys(assigned, "family").join(
                loose_families, "family", "left_semi"
            )
        )
        family_members = lookup_join(
            assigned, family_sizes, ["family"], "inner"
        ).select("member", "family", "parts")
        components = _connect_by_random_partitioning(
            members.join(family_members, "member"), threshold
        )
        assigned = write_aside(assigned.join(components, "member", "left"))
        large_components = find_hot_keys(
            assigned.filter("component IS NOT NULL"), "component"
        )
        clique = F.expr("if(parts IS NULL, clique, xxhash64(component)) AS clique")
        assigned = lookup_join(
            assigned.withColumn("component", F.coalesce("component", "member")),
            large_components,
            ["component"],
        )
        assigned = write_aside(
            assigned.select("member", "n_shingles", "family", clique).withColumn(
                "circle", clique_key
            )
        )
        hot_keys = find_hot_keys(assigned, "circle")
    return lookup_join(assigned, hot_keys, ["circle"]).select(
        "member", "family", "clique", part.alias("part")
    )


def _connect_by_random_partitioning(crowd: DataFrame, threshold: Fraction) -> DataFrame:
    """Find the ``component`` of each ``member`` linked within random partitions of its ``family``, at linear cost."""

    def find_partition_links(partition: pa.Table) -> pa.Table:
        group = Group(token_groups.gather(partition).to_struct_array()[0])
        return pa.table(token_groups.links(group, group, threshold))

    replicated = crowd.selectExpr(
        "*", "bigint(NULL) AS clique", f"explode(sequence(1, {_DEALS})) AS deal"
    )
    replicated = replicated.withColumn(
        "part", F.pmod(F.xxhash64("member", "deal"), F.col("parts"))
    )
    links = replicated.groupBy("family", "deal", "part").applyInArrow(
        find_partition_links, token_groups.LINKS_SCHEMA
    )
    edges = links.selectExpr("member AS a", "reaches AS b").filter("a <> b")
    return connected_components(edges).toDF("member", "component")


def _meeting_groups(groups: DataFrame, threshold: Fraction) -> DataFrame:
    """Return the candidate pairs (``group``, ``other``) that pass prefix filtering on the token-group matrix.

    With shingles sorted by the number of unions that contain them, two linked sets must share a shingle in their
    prefixes. Only prefix shingles are used as join keys, so boilerplate, which sorts last, generates no candidates.
    The groups of a clique share one ``party`` id in the join, so they are never paired with each other.
    """
    matrix = groups.select("group", F.explode("union").alias("shingle"))
    frequencies = write_aside(
        matrix.groupBy("shingle").agg(F.count("*").alias("unions")).filter("unions > 1")
    )
    rarest_first = F.sort_array(F.collect_list(F.struct("unions", "shingle")))[
        "shingle"
    ]
    shared = (
        lookup_join(matrix, frequencies, ["shingle"], "inner")
        .groupBy("group")
        .agg(rarest_first.alias("shared"))
    )

    @F.arrow_udf("array<long>")
    def extract_prefixes(rows: pa.Array) -> pa.Array:
        prefix_shingles = [
            Group(row).leading(row["shared"].values.to_numpy(), threshold)
            for row in rows
        ]
        return pa.array(prefix_shingles, pa.list_(pa.int64()))

    owner_id = F.expr(
        "struct(clique IS NULL AS alone, coalesce(clique, group) AS number) AS party"
    )
    prefixes = groups.join(shared, "group").select(
        owner_id, F.explode(extract_prefixes(F.struct("*"))).alias("shingle")
    )
    prefixes = write_aside(prefixes.distinct())
    prefix_matches = prefixes.join(prefixes.toDF("rival", "shingle"), "shingle").filter(
        "party < rival"
    )
    group_lookup = write_aside(groups.select(owner_id, "group"))
    candidates = (
        prefix_matches.select("party", "rival").distinct().join(group_lookup, "party")
    )
    return candidates.join(group_lookup.toDF("rival", "other"), "rival").select(
        "group", "other"
    )


def _compare_groups(
    groups: DataFrame, candidates: DataFrame, threshold: Fraction
) -> DataFrame:
    """Find links within groups and across candidate pairs.

    Each output row has a ``member``, its number of ``links`` and a member it is connected to (``reaches``).
    """
    structs = groups.select(
        "group", F.struct(groups.drop("group").columns).alias("first")
    )
    self_pairs = structs.filter(
        "first.clique IS NULL AND size(first.members) > 1"
    ).selectExpr("first", "NULL AS second")
    cross_pairs = (
        candidates.join(structs, "group")
        .join(structs.toDF("other", "second"), "other")
        .select("first", "second")
    )

    def compare_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, second in zip(map(Group, batch["first"]), batch["second"]):
                yield token_groups.links(
                    first, Group(second) if second.is_valid else first, threshold
                )

    return write_aside(
        cross_pairs.union(self_pairs).mapInArrow(
            compare_pairs, token_groups.LINKS_SCHEMA
        )
    )


def _summarize_links(
    members: DataFrame, links: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return ``n_links`` and the component's ``leader`` for each ``member`` with at least one link."""
    copies_match = _meets_similarity(
        F.col("n_shared"), 2 * F.col("n_shingles"), threshold
    ) | F.isnotnull("clique")
    # A member outside any clique forms one with its own copies, unless even those fall below the threshold.
    clique_key = F.coalesce(
        F.col("clique").cast("string").cast("binary"), F.col("member")
    )
    members = write_aside(
        members.select(
            "member",
            "leader",
            "copies",
            clique_key.alias("circle"),
            copies_match.alias("tight"),
        )
    )
    clique_stats = members.groupBy("circle").agg(
        F.min("member").alias("head"),
        F.expr("if(bool_and(tight), sum(copies) - 1, 0) AS inner_links"),
    )
    members = write_aside(lookup_join(members, write_aside(clique_stats), ["circle"]))
    edges = (
        links.select("member", "reaches")
        .union(members.select("member", "head"))
        .toDF("a", "b")
    )
    labelled = (
        members.join(
            links.groupBy("member").agg(F.sum("links").alias("links")), "member", "left"
        )
        .join(
            connected_components(edges.filter("a <> b")).toDF("member", "component"),
            "member",
            "left",
        )
        .withColumn("component", F.coalesce("component", "member"))
        .selectExpr(
            "member",
            "component",
            "leader",
            "coalesce(links, 0) + inner_links AS n_links",
        )
    )
    labelled = write_aside(labelled.filter("n_links > 0"))
    leaders = labelled.groupBy("component").agg(F.min("leader").alias("leader"))
    return lookup_join(labelled.drop("leader"), leaders, ["component"]).drop(
        "component"
    )
