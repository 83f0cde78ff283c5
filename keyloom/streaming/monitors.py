"""Streaming jobs that maintain counts or look up probe keys, publishing after every micro-batch."""

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from keyloom.operators.keyed import latest_by_key
from keyloom.operators.lookup import lookup_probes, hit_counts
from keyloom.operators.value_lists import (
    ENTRY_KEY,
    unpivot_checked_fields,
    match_counts,
    validate,
)
from keyloom.record import CHECKED_FIELDS, FIELD_NAMES, record_schema
from keyloom.sources import tables
from keyloom.sources.csv_files import as_probes
from keyloom.sources.snapshots import Draft
from keyloom.sources.stores import ProbeKeyFilter, open_store
from keyloom.sources.value_list_files import read_lookup_tables, write_lookup_tables
from keyloom.streaming.arrivals import (
    FILES_PER_BATCH,
    StreamSource,
    read_feed_stream,
    read_table_stream,
)
from keyloom.streaming.runner import DEFAULT_RUN, add_part, add_to_report, run_batches
from keyloom.streaming.state import read_state_for_keys


def stream_hourly_validation(
    spark: SparkSession,
    feed: str,
    lookup_tables: str,
    output: str,
    run: str = DEFAULT_RUN,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Maintain matched and unmatched counts for country and industry per clock hour of ``sent_at``.

    Late rows are always counted, so there is no watermark. The state is one row per hour.
    """
    # Avoid date_trunc: it uses the session time zone, where DST transitions can skip clock hours.
    hour_start = F.expr(
        "timestampadd(HOUR, hour(sent_at), CAST(date(sent_at) AS timestamp_ntz)) AS hour_start"
    )
    validated_df = validate(
        read_feed_stream(spark, feed, files_per_batch),
        read_lookup_tables(spark, lookup_tables),
    )
    hourly_df = validated_df.groupBy(hour_start).agg(*match_counts())

    def initialize(draft: Draft) -> None:
        draft.declare_table("hourly_counts", hourly_df.schema.toDDL())

    def process_batch(draft: Draft, counts_df: DataFrame) -> None:
        draft.write_table("hourly_counts", counts_df)

    return run_batches(
        StreamSource(hourly_df),
        output,
        run,
        initialize,
        process_batch,
        output_mode="complete",
    ).table("hourly_counts")


def stream_live_value_lists(
    spark: SparkSession,
    feed: str,
    output: str,
    run: str = DEFAULT_RUN,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Maintain the lookup tables, counting each organization once under its latest country and industry.

    Counts are updated incrementally: an updated key decrements the counts of its old values and increments those
    of its new ones. Current values are stored in files sorted by key hash, and each batch looks up only its own keys.
    """
    checked_cols = list(CHECKED_FIELDS.values())
    feed_df = read_feed_stream(spark, feed, files_per_batch).select(
        F.xxhash64("org").alias("key_hash"), "org", "seq", *checked_cols
    )

    def deduplicate(df: DataFrame) -> DataFrame:
        return latest_by_key(df, ["org"], ["seq"])

    def initialize(draft: Draft) -> None:
        draft.declare_table("live_values", feed_df.schema.toDDL())
        draft.declare_table("lookup_tables", "list_name string, entry string, n bigint")

    def process_batch(draft: Draft, batch_df: DataFrame) -> None:
        state_df = deduplicate(
            read_state_for_keys(draft, "live_values", batch_df, "key_hash")
        ).selectExpr("org", "struct(*) AS old")
        updates_df = draft.cached(
            deduplicate(batch_df)
            .join(state_df, "org", "left")
            .filter("old IS NULL OR seq > old.seq")
        )
        retractions_df = updates_df.filter("old IS NOT NULL").selectExpr(
            *(f"old.{field}" for field in checked_cols), "-1L AS n"
        )
        deltas_df = unpivot_checked_fields(
            updates_df.selectExpr(*checked_cols, "1L AS n").unionByName(retractions_df),
            "n",
        )
        counts_df = (
            deltas_df.unionByName(draft.table("lookup_tables"))
            .groupBy(*ENTRY_KEY)
            .agg(F.sum("n").alias("n"))
        )
        write_lookup_tables(draft, counts_df.filter("n > 0"))
        add_part(
            draft,
            "live_values",
            updates_df.drop("old"),
            lambda df: deduplicate(df).sortWithinPartitions("key_hash"),
        )

    return run_batches(
        StreamSource(feed_df), output, run, initialize, process_batch
    ).table("lookup_tables")


def stream_answers(
    spark: SparkSession,
    keys: str,
    store: str,
    output: str,
    layout: str = "store",
    run: str = DEFAULT_RUN,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Look up a stream of probes in a store, appending one result per probe and maintaining running hit counts."""

    def initialize(draft: Draft) -> None:
        probe_ddl = "probe_id bigint, request_id bigint, probe_key string"
        draft.declare_table("answers", f"{probe_ddl}, found boolean, {record_schema()}")

    def process_batch(draft: Draft, batch_df: DataFrame) -> None:
        store_df = open_store(
            spark, store, layout, FIELD_NAMES, ProbeKeyFilter(batch_df)
        ).answers.drop("corrupt")
        metrics = Observation()
        add_part(
            draft,
            "answers",
            lookup_probes(batch_df, store_df).observe(metrics, *hit_counts(weight="1")),
        )
        add_to_report(draft, **metrics.get)

    probes_df = as_probes(
        read_table_stream(spark, keys, tables.PROBES_SCHEMA, files_per_batch)
    ).drop("asked_at")
    return run_batches(
        StreamSource(probes_df), output, run, initialize, process_batch
    ).table("answers")
