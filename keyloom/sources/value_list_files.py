"""Read and write value lists as nested JSON documents or Parquet lookup tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyloom.operators.value_lists import ENTRY_KEY, current_lists
from keyloom.record import CHECKED_FIELDS
from keyloom.sources.part_files import FileFormat, write_parts
from keyloom.sources.snapshots import Draft, find_latest_snapshot, resolve_location
from keyloom.sources.tables import is_table
from keyloom.sources.whole_files import RawFiles


def read_editions(spark: SparkSession, location: str) -> DataFrame:
    """Read value list editions (``list_id``, ``body``) from a landing table, a directory or a published output.

    Editions whose names sort later are newer.
    """
    if is_table(location):
        return spark.read.parquet(location).select("list_id", "body")
    files = RawFiles(spark, [resolve_location(spark, location, "value_lists")]).read(
        cut=None, with_empty=True
    )
    return files.selectExpr("file_id AS list_id", "string(payload) AS body")


def read_current_lists(spark: SparkSession, location: str) -> DataFrame:
    """Read the entries of the latest valid edition at ``location``."""
    return current_lists(read_editions(spark, location))


def write_edition(lists: DataFrame, folder: str) -> None:
    """Write the lists as ``{"Ctry": {entry: n}, "Ind": {entry: n}}`` with sorted keys.

    The document is a single file, so one task writes it. That task streams only aggregated counts, not raw records.
    """
    entry_json = F.expr("to_json(map(entry, n))")
    members = lists.select(
        *ENTRY_KEY, F.substring(entry_json, 2, F.length(entry_json) - 2).alias("text")
    )
    first_name, *other_names = sorted(CHECKED_FIELDS)
    headers = {first_name: f'"{first_name}":{{'} | {
        name: f'}},"{name}":{{' for name in other_names
    }
    header_rows = ", ".join(
        f"('{name}', NULL, '{text}')" for name, text in headers.items()
    )
    # Each list's header row sorts first, followed by its members. Every member after the first needs a leading comma.
    comma = "if(row_number() OVER (PARTITION BY list_name ORDER BY entry) > 2, ',', '')"
    sorted_df = (
        members.union(lists.sparkSession.sql(f"VALUES {header_rows}"))
        .repartition(1)
        .withColumn("text", F.expr(f"concat({comma}, text)"))
        .sortWithinPartitions(*ENTRY_KEY)
    )
    json_format = FileFormat(".json", head=b"{", tail=b"}}", part_bytes=None)
    write_parts(sorted_df, F.col("text"), folder, json_format, F.lit("value_lists"))


def read_lookup_tables(spark: SparkSession, location: str) -> DataFrame:
    """Read ``list_name``, ``entry`` and ``n`` from a plain table or a published output's lookup tables."""
    snapshot = find_latest_snapshot(spark, location)
    return (
        snapshot.table("lookup_tables") if snapshot else spark.read.parquet(location)
    ).select(*ENTRY_KEY, "n")


def write_lookup_tables(draft: Draft, lists: DataFrame) -> DataFrame:
    """Write the lookup tables as a single dataset partitioned by ``list_name``."""
    return draft.write_table("lookup_tables", lists, partition_by=["list_name"])
