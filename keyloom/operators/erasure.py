"""Erase all data for the given keys from stored payloads, leaving all other bytes unchanged."""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyloom.functions.wire_decoding import without_frames
from keyloom.operators.faults import records_before
from keyloom.operators.messages import (
    SCANNERS_BY_LAYOUT,
    decode_messages,
    replace_payload,
)
from keyloom.operators.skew import lookup_join
from keyloom.workspace import write_aside


def find_items(payloads: DataFrame, layout: str, keys: DataFrame) -> DataFrame:
    """Return one row per item in ``payloads`` (``file_id``, ``payload``), or a ``fault`` row for a corrupt payload.

    ``layout`` is ``list``, ``map`` or ``key_value`` (where ``file_id`` is the entry key). ``listed`` contains
    whichever of the item's entry key and record key appear in ``keys``, which must be distinct. ``piece`` is the
    number of records in the file before the item's split, and ``place`` is its frame position within that split.
    """
    splits = payloads.withColumn("piece", F.expr(records_before(payloads)))
    if layout == "key_value":
        items = decode_messages(
            splits, ["file_id", "piece"], ["pos", "org"]
        ).withColumn("map_key", F.col("file_id"))
    else:
        items = SCANNERS_BY_LAYOUT[layout](
            splits, ["pos", "org", "map_key"] if layout == "map" else ["pos", "org"]
        )
    key_columns = [name for name in ("org", "map_key") if name in items.columns]
    items = write_aside(
        items.selectExpr(
            "file_id", "fault", "piece", "pos - piece AS place", *key_columns
        )
    )
    for name in key_columns:
        items = lookup_join(
            items,
            keys.selectExpr(f"probe_key AS {name}", f"probe_key AS listed_{name}"),
            [name],
        )
    matched_keys_sql = f"if(fault IS NULL, array_compact(array({', '.join(f'listed_{name}' for name in key_columns)})), array())"
    return write_aside(
        items.selectExpr(
            "file_id", "fault", "piece", "place", f"{matched_keys_sql} AS listed"
        )
    )


def remove_items(payloads: DataFrame, layout: str, items: DataFrame) -> DataFrame:
    """Return the valid ``payloads`` with the matched ``items`` removed.

    Matched key-value entries are dropped entirely. Files that become empty are retained.
    """
    if layout == "key_value":
        return payloads.join(
            items.filter("fault IS NOT NULL OR size(listed) > 0"),
            "file_id",
            "left_anti",
        )

    @F.arrow_udf("binary")
    def erase_frames(contents: pa.Array, frame_positions: pa.Array) -> pa.Array:
        pairs = zip(contents.to_pylist(), frame_positions.to_pylist())
        return pa.array(
            [
                without_frames(content, set(positions)) if positions else content
                for content, positions in pairs
            ],
            pa.binary(),
        )

    # collect_list is safe here: each list is smaller than the single payload row it refers to.
    deletions = (
        items.filter("size(listed) > 0")
        .groupBy("file_id", "piece")
        .agg(F.collect_list("place").alias("places"))
    )
    with_deletions = (
        payloads.join(items.filter("fault IS NOT NULL"), "file_id", "left_anti")
        .withColumn("piece", F.expr(records_before(payloads)))
        .join(deletions, ["file_id", "piece"], "left")
    )
    return replace_payload(
        with_deletions, erase_frames("payload", "places"), payloads.columns
    )


def summarize_erasure(
    payloads: DataFrame,
    items: DataFrame,
    written_payloads: DataFrame,
    written_items: DataFrame,
) -> DataFrame:
    """Return a ``corrupt`` flag per ``file_id`` and, for valid files, ``erased``, ``kept`` and ``n_bytes`` totals."""
    metrics = payloads.select("file_id")
    for metric_rows in (
        items.selectExpr("file_id", "fault", "int(size(listed) > 0) AS erased"),
        written_items.selectExpr("file_id", "1 AS kept"),
        written_payloads.selectExpr("file_id", "octet_length(payload) AS n_bytes"),
    ):
        metrics = metrics.unionByName(metric_rows, allowMissingColumns=True)
    sums = (
        F.expr(f"if(count(fault) = 0, coalesce(sum({name}), 0), NULL) AS {name}")
        for name in ("erased", "kept", "n_bytes")
    )
    return metrics.groupBy("file_id").agg(F.expr("count(fault) > 0 AS corrupt"), *sums)
