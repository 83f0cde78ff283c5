"""Streaming jobs that load records into stores. Results are independent of batching, arrival order and restarts."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from keyloom.functions.hashing import shard_for_key
from keyloom.operators import csv_lines
from keyloom.operators.envelopes import scan_envelopes
from keyloom.operators.faults import corrupt, sound, valid_records_or_fail
from keyloom.operators.keyed import latest_by_key
from keyloom.operators.messages import scan_lists, with_message
from keyloom.operators.ordering import range_sorted
from keyloom.operators.sharding import summarize_shards
from keyloom.operators.skew import lookup_join, spread_for_parsing
from keyloom.operators.value_lists import (
    deduplicate_with_metrics,
    match_counts,
    validate,
)
from keyloom.plans.intake import ingest_value_lists
from keyloom.record import CHECKED_FIELDS, DEFAULT_SHARDS, FIELD_NAMES, record_schema
from keyloom.sources import tables
from keyloom.sources.buckets import KEY_INDEX_OPTIONS
from keyloom.sources.csv_files import load_lines
from keyloom.sources.json_files import as_documents, load_documents
from keyloom.sources.shard_files import write_shards
from keyloom.sources.snapshots import Draft, Snapshot, publish, resolve_location
from keyloom.sources.whole_files import RawFiles
from keyloom.streaming.arrivals import (
    FILES_PER_BATCH,
    StreamSource,
    read_feed_stream,
    read_raw_arrivals,
    read_table_stream,
)
from keyloom.streaming.runner import (
    DEFAULT_RUN,
    add_part,
    add_to_quarantine,
    add_to_report,
    run_batches,
)
from keyloom.streaming.state import read_state_for_keys
from keyloom.workspace import write_aside

_FLAG_COLUMNS = [f"{field}_found" for field in CHECKED_FIELDS.values()]


def stream_json_to_store(
    spark: SparkSession,
    source: str,
    value_lists: str,
    output: str,
    run: str = DEFAULT_RUN,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Validate a stream of JSON envelopes and upsert the latest record for each key into a keyed store."""

    def initialize(draft: Draft) -> None:
        ingest_value_lists(draft, value_lists)
        flags_ddl = ", ".join(f"{flag} boolean" for flag in _FLAG_COLUMNS)
        draft.declare_table(
            "store", f"doc_id bigint, pos bigint, {record_schema()}, {flags_ddl}"
        )

    def process_batch(draft: Draft, documents_df: DataFrame) -> None:
        order_by = ["doc_id", "pos"]
        metrics = Observation()
        _upsert(
            draft,
            deduplicate_with_metrics(
                _validate_records(draft, documents_df), order_by, metrics
            ),
            order_by,
        )
        add_to_report(draft, **metrics.get)

    snapshot = _run_envelope_stream(
        spark, source, files_per_batch, output, run, initialize, process_batch
    )
    store_df = tables.read_published_store(snapshot)
    with publish(spark, output, snapshot) as draft:
        draft.report(stored_keys=store_df.count())
    return store_df.select(*FIELD_NAMES, "doc_id", *_FLAG_COLUMNS)


def stream_json_to_shards(
    spark: SparkSession,
    source: str,
    value_lists: str,
    output: str,
    run: str = DEFAULT_RUN,
    files_per_batch: int = FILES_PER_BATCH,
    num_shards: int = DEFAULT_SHARDS,
) -> DataFrame:
    """Validate a stream of JSON envelopes and write hash shards, preserving input order and duplicates.

    Documents may arrive out of order, so batches are staged and the shards are overwritten at the end of input.
    """
    order_by = ["doc_id", "pos"]

    def initialize(draft: Draft) -> None:
        ingest_value_lists(draft, value_lists)
        draft.declare_table(
            "messages", "doc_id bigint, pos bigint, org string, payload binary"
        )

    def process_batch(draft: Draft, documents_df: DataFrame) -> None:
        metrics = Observation()
        observed_df = _validate_records(draft, documents_df).observe(
            metrics, *match_counts()
        )
        add_part(
            draft,
            "messages",
            with_message(observed_df).select(*order_by, "org", "payload"),
        )
        add_to_report(draft, **metrics.get)

    staged = _run_envelope_stream(
        spark,
        source,
        files_per_batch,
        f"{output}/gathered",
        run,
        initialize,
        process_batch,
    )
    with publish(spark, output) as draft:
        files = write_shards(
            draft, staged.table("messages"), order_by, num_shards
        ).files()
        draft.report(**staged.properties.get("report", {}))
    written_df = valid_records_or_fail(
        scan_lists(files, ["pos", "n_bytes", "org", *CHECKED_FIELDS.values()])
    )
    summary_df = summarize_shards(
        validate(written_df, staged.table("lookup_tables")), num_shards, _FLAG_COLUMNS
    )
    return summary_df.drop("first_org")


def stream_csv_to_store(
    spark: SparkSession,
    source: str,
    output: str,
    run: str = DEFAULT_RUN,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Load CSV files into a keyed store as they arrive, rejecting files with invalid lines.

    If the source is a landing table, each file is validated when its first line is streamed, using all of its lines
    available at that time across all Parquet part files. Lines that arrive for it later fail the stream.
    """

    def initialize(draft: Draft) -> None:
        draft.declare_table(
            "store", f"line_id bigint, file_id bigint, {record_schema()}"
        )
        draft.declare_table("judged_files", "file_id bigint, part string")

    def ingest_lines(draft: Draft, lines_df: DataFrame) -> None:
        result = csv_lines.load_strictly(lines_df)
        draft.alongside(add_to_quarantine, draft, "refused_files", result.refused)
        _upsert(draft, latest_by_key(result.records, ["org"], ["line_id"]), ["line_id"])

    def ingest_new_files(draft: Draft, file_parts_df: DataFrame) -> None:
        ingest_lines(
            draft,
            _register_and_read_new_files(
                draft, source, draft.cached(file_parts_df.distinct())
            ),
        )

    if tables.is_table(source):
        landing_df = read_table_stream(
            spark, source, tables.CSV_LINES_SCHEMA, files_per_batch
        )
        snapshot = run_batches(
            StreamSource(landing_df.select("file_id", _part())),
            output,
            run,
            initialize,
            ingest_new_files,
        )
    else:
        stream_source = read_raw_arrivals(
            spark, source, "csv", tables.CSV_LINES_SCHEMA, load_lines, files_per_batch
        )
        snapshot = run_batches(stream_source, output, run, initialize, ingest_lines)
    return tables.read_published_store(snapshot).select(*FIELD_NAMES, "file_id")


def _part() -> Column:
    return F.regexp_replace("_metadata.file_path", "^[^/]*:/+", "").alias("part")


def _register_and_read_new_files(
    draft: Draft, source: str, file_parts_df: DataFrame
) -> DataFrame:
    """Return all available lines of files first seen in this batch, marking the files and their parts as processed."""
    processed_df = read_state_for_keys(draft, "judged_files", file_parts_df, "file_id")
    unseen_df = file_parts_df.join(processed_df, ["file_id", "part"], "left_anti")
    if late_row := unseen_df.join(processed_df, "file_id", "left_semi").first():
        raise ValueError(
            f"Lines of file {late_row.file_id} landed in {late_row.part} after that file was judged"
        )
    new_files_df = draft.cached(unseen_df.select("file_id").distinct())
    min_id, max_id = new_files_df.agg(F.min("file_id"), F.max("file_id")).first()
    landing_df = (
        draft.spark.read.schema(tables.CSV_LINES_SCHEMA)
        .parquet(str(source))
        .select("*", _part())
    )
    lines_df = lookup_join(
        landing_df.filter(F.col("file_id").between(min_id, max_id)),
        new_files_df,
        ["file_id"],
        "left_semi",
    )
    new_file_parts_df = lines_df.select("file_id", "part").distinct()
    add_part(
        draft,
        "judged_files",
        new_file_parts_df,
        lambda df: df.sortWithinPartitions("file_id"),
    )
    return spread_for_parsing(lines_df.select("line_id", "file_id", "raw_line"))


def stream_feed_to_store(
    spark: SparkSession,
    store: str,
    feed: str,
    output: str,
    run: str = DEFAULT_RUN,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Upsert a streaming feed into a keyed table. A late or redelivered row never overwrites a newer one."""

    def initialize(draft: Draft) -> None:
        tables.write_keyed_table(
            draft,
            tables.read_keyed_table(spark, store).selectExpr(
                "*", "bigint(NULL) AS seq"
            ),
        )

    def process_batch(draft: Draft, batch_df: DataFrame) -> None:
        _upsert(draft, latest_by_key(batch_df, ["org"], ["seq"]), ["seq"])

    feed_df = read_feed_stream(spark, feed, files_per_batch).select(*FIELD_NAMES, "seq")
    return tables.read_published_store(
        run_batches(StreamSource(feed_df), output, run, initialize, process_batch)
    )


def stream_feed_to_shards(
    spark: SparkSession,
    feed: str,
    output: str,
    run: str = DEFAULT_RUN,
    files_per_batch: int = FILES_PER_BATCH,
    num_shards: int = DEFAULT_SHARDS,
) -> DataFrame:
    """Append each feed event to a sharded table exactly once, regardless of duplicate or late delivery.

    No watermark can bound the deduplication state, so seen ``seq`` values are stored in a state table of sorted
    files. Each batch reads only the ranges that cover its own events.
    """

    def initialize(draft: Draft) -> None:
        draft.properties["num_shards"] = num_shards
        draft.declare_table(
            "sharded_table", f"seq bigint, shard int, {record_schema()}"
        )
        draft.declare_table("sends", "seq bigint")

    def process_batch(draft: Draft, batch_df: DataFrame) -> None:
        # Cache seq: Spark does not prune a micro-batch's columns, so each use would rescan its files in full.
        seen_df = read_state_for_keys(
            draft, "sends", draft.cached(batch_df.select("seq"), eager=False), "seq"
        )
        new_df = draft.cached(
            batch_df.dropDuplicates(["seq"]).join(seen_df, "seq", "left_anti")
        )
        draft.alongside(
            add_part,
            draft,
            "sends",
            new_df.select("seq"),
            lambda df: range_sorted(df, "seq"),
        )
        sharded_df = new_df.select(
            "seq",
            shard_for_key("org", draft.properties["num_shards"]).alias("shard"),
            *FIELD_NAMES,
        )
        add_part(
            draft,
            "sharded_table",
            sharded_df,
            lambda df: range_sorted(df, "shard", "org", "seq"),
            ["shard"],
        )

    feed_df = read_feed_stream(spark, feed, files_per_batch).select("seq", *FIELD_NAMES)
    return run_batches(
        StreamSource(feed_df), output, run, initialize, process_batch
    ).table("sharded_table")


def _run_envelope_stream(
    spark: SparkSession,
    source: str,
    files_per_batch: int,
    output: str,
    run: str,
    initialize: Callable[[Draft], object],
    process_batch: Callable[[Draft, DataFrame], object],
) -> Snapshot:
    """Stream the envelopes at ``source``. Streaming skips empty files, so they are quarantined on each startup."""

    def quarantine_empty_files(snapshot: Snapshot) -> None:
        if tables.is_table(source):
            return
        empty_docs_df = as_documents(
            RawFiles(spark, [resolve_location(spark, source, "json")]).empty()
        )
        if "corrupt_documents" in snapshot.datasets:
            empty_docs_df = empty_docs_df.join(
                snapshot.table("corrupt_documents"), "doc_id", "left_anti"
            )
        if not empty_docs_df.isEmpty():
            with publish(spark, output, snapshot) as draft:
                add_to_quarantine(
                    draft,
                    "corrupt_documents",
                    corrupt(scan_envelopes(empty_docs_df, write_aside), "doc_id"),
                )

    stream_source = read_raw_arrivals(
        spark, source, "json", tables.JSON_DOCS_SCHEMA, load_documents, files_per_batch
    )
    return run_batches(
        stream_source,
        output,
        run,
        initialize,
        process_batch,
        catch_up=quarantine_empty_files,
    )


def _validate_records(draft: Draft, documents_df: DataFrame) -> DataFrame:
    """A batch's records with their flags. Its corrupt documents are set aside."""
    parsed_df = scan_envelopes(documents_df, write_aside)
    draft.alongside(
        add_to_quarantine, draft, "corrupt_documents", corrupt(parsed_df, "doc_id")
    )
    return validate(sound(parsed_df), draft.table("lookup_tables"))


def _upsert(draft: Draft, latest_df: DataFrame, order_by: Sequence[str]) -> None:
    """Upsert a batch's latest record per key. Readers deduplicate across parts by ``order_by``, not arrival order."""

    def deduplicate_and_sort(df: DataFrame) -> DataFrame:
        return latest_by_key(df, ["org"], order_by).sortWithinPartitions("org")

    draft.properties["store_order"] = list(order_by)
    add_part(
        draft,
        "store",
        latest_df.sortWithinPartitions("org"),
        deduplicate_and_sort,
        options=KEY_INDEX_OPTIONS,
        is_tidy=True,
    )
