"""Detect likely duplicate organizations stored under different keys."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyloom.functions.text import normalize_ascii_text, normalize_text, website_host
from keyloom.operators.components import connected_components
from keyloom.operators.edit_distance import find_near_pairs
from keyloom.operators.skew import lookup_join, materialize_summary, shuffle_width
from keyloom.workspace import materialize

_KEYS_PER_TILE = 1000


def find_colliding_keys(store: DataFrame) -> DataFrame:
    """Return the keys that match another key, ignoring surrounding spaces and ASCII case."""
    keys = store.select("org", normalize_ascii_text("org").alias("folded_key"))
    collisions = (
        keys.groupBy("folded_key")
        .agg(F.count("*").alias("group_size"))
        .filter("group_size > 1")
    )
    return lookup_join(
        keys, materialize_summary(collisions), ["folded_key"], "inner"
    ).select("org", "folded_key", "group_size")


def find_similar_names(
    store: DataFrame, keys_per_tile: int = _KEYS_PER_TILE
) -> DataFrame:
    """Return all same-country key pairs whose normalized names are within two edits, with their ``distance``.

    Distinct names are matched first, and only confirmed matches are expanded to keys. The keys of a very common
    name are hashed into tiles of about ``keys_per_tile`` to spread pair generation across tasks.
    """
    name_columns = ["block", "text"]
    keys = store.select(
        "org", F.col("country").alias("block"), normalize_text("org_name").alias("text")
    )
    keys = keys.filter("block <> '' AND text <> ''")
    name_counts = keys.groupBy(*name_columns).count()
    names = materialize(
        name_counts.selectExpr(
            *name_columns,
            "count > 1 AS shared",
            f"ceil(count / {keys_per_tile}) AS tiles",
        )
    )
    exact_matches = names.filter("shared").selectExpr(
        "struct(*) AS a", "struct(*) AS b", "0 AS distance"
    )
    tile_pairs = (
        find_near_pairs(names)
        .unionByName(exact_matches)
        .selectExpr("*", "explode(sequence(0, a.tiles - 1)) AS tile_a")
        .selectExpr(
            "*", "explode(sequence(if(distance = 0, tile_a, 0), b.tiles - 1)) AS tile_b"
        )
        .selectExpr(
            "a.block",
            "a.text AS text_a",
            "tile_a",
            "b.text AS text_b",
            "tile_b",
            "distance",
        )
    )
    keys_with_tile_counts = lookup_join(
        keys,
        materialize_summary(names.filter("tiles > 1").select(*name_columns, "tiles")),
        name_columns,
    )
    tiles = keys_with_tile_counts.groupBy(
        *name_columns, F.expr("pmod(xxhash64(org), coalesce(tiles, 1))")
    ).agg(F.collect_list("org"))
    return (
        tile_pairs.join(
            tiles.toDF("block", "text_a", "tile_a", "keys_a"),
            ["block", "text_a", "tile_a"],
        )
        .join(
            tiles.toDF("block", "text_b", "tile_b", "keys_b"),
            ["block", "text_b", "tile_b"],
        )
        .repartition(shuffle_width(store), "text_a", "tile_a", "text_b", "tile_b")
        .selectExpr(
            "distance = 0 AND tile_a = tile_b AS same_tile",
            "distance",
            "keys_b",
            "explode(keys_a) AS one",
        )
        .selectExpr("same_tile", "distance", "one", "explode(keys_b) AS other")
        .filter("NOT same_tile OR one < other")
        .selectExpr(
            "least(one, other) AS org_a", "greatest(one, other) AS org_b", "distance"
        )
    )


def cluster_linked_records(store: DataFrame) -> DataFrame:
    """Return each key with its cluster's smallest key and size.

    Records are linked by a shared website host, or by a shared normalized name within a country. Each record is
    connected only to the smallest key with that host or name, so the edge count is linear in the record count.
    """
    attributes = store.select(
        "org",
        "country",
        website_host("website").alias("host"),
        normalize_text("org_name").alias("name"),
    )
    # Hosts are scoped to the empty country. Names are excluded from that scope, so the two cannot collide.
    links = attributes.selectExpr(
        "org",
        "stack(2, '', host, country, if(country = '', '', name)) AS (scope, link)",
    )
    links = links.filter("link <> ''")
    anchors = links.groupBy("scope", "link").agg(
        F.min("org").alias("anchor"), F.count("*").alias("holders")
    )
    edges = lookup_join(
        links,
        materialize_summary(anchors.filter("holders > 1").drop("holders")),
        ["scope", "link"],
        "inner",
    )
    labels = connected_components(
        edges.filter("org <> anchor").selectExpr("org AS a", "anchor AS b")
    )
    clusters = labels.groupBy("component").agg(
        F.min("node").alias("first_org"), F.count("*").alias("size")
    )
    members = lookup_join(labels, clusters, ["component"], "inner").withColumnRenamed(
        "node", "org"
    )
    return (
        store.select("org")
        .join(members, "org", "left")
        .selectExpr(
            "org",
            "coalesce(first_org, org) AS cluster_org",
            "coalesce(size, 1) AS cluster_size",
        )
    )
