"""Jobs that build and maintain Parquet tables from the feed. Jobs that modify a table can also run in place."""

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from keyloom.functions.hashing import shard_for_key
from keyloom.operators import cleansing, keyed
from keyloom.operators.history import build_key_history
from keyloom.operators.skew import estimated_bytes, lookup_join
from keyloom.operators.value_lists import match_counts, merge_counts, validate
from keyloom.plans.intake import ingest_csv, take_json
from keyloom.record import DEFAULT_SHARDS, FIELD_NAMES, fill_zero_values
from keyloom.sources.buckets import BucketedStore, write_buckets
from keyloom.sources.snapshots import (
    Draft,
    find_latest_snapshot,
    publish,
    publish_revision,
)
from keyloom.sources.tables import (
    read_feed,
    read_keyed_table,
    write_keyed_table,
    write_sharded_table,
)
from keyloom.sources.value_list_files import read_lookup_tables, write_lookup_tables
from keyloom.workspace import materialize, scratch_run, write_aside

_BUCKET_BYTES = 128 << 20


def refresh_store(spark: SparkSession, feed: str, output: str) -> DataFrame:
    """Run a full refresh of the keyed table from the feed, keeping the latest record per key."""
    with publish(spark, output) as draft:
        return write_keyed_table(
            draft, keyed.get_latest_records(read_feed(spark, feed))
        )


def bucket_store(
    spark: SparkSession, store: str, output: str, num_buckets: int = 0
) -> DataFrame:
    """Bucket a keyed table so that later lookups and upserts can prune by key and avoid a full table scan.

    Defaults to one bucket per 128 MB, with at least one per core. Rerun when the table has grown.
    """
    records = read_keyed_table(spark, store)
    default_buckets = max(
        estimated_bytes(records) // _BUCKET_BYTES, spark.sparkContext.defaultParallelism
    )
    max_buckets = int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets"))
    with publish_revision(spark, store, output) as draft:
        return write_buckets(
            draft, records, num_buckets or min(default_buckets, max_buckets)
        ).records()


def upsert_store(spark: SparkSession, store: str, feed: str, output: str) -> DataFrame:
    """Upsert the feed into a keyed table: insert new keys, update existing ones and keep the rest.

    For a bucketed table, only the buckets of the feed's keys are read, and an in-place run rewrites only those that
    change. The ``changes`` dataset then records the outcome for each feed key.
    """
    bucketed = BucketedStore.of(find_latest_snapshot(spark, store))
    with scratch_run(), publish_revision(spark, store, output) as draft:
        if not bucketed:
            return write_keyed_table(
                draft,
                keyed.upsert(read_keyed_table(spark, store), read_feed(spark, feed)),
            )
        changes = _merge_into_buckets(draft, bucketed, read_feed(spark, feed))
    merged = (
        BucketedStore.of(draft)
        .records()
        .join(changes.select("org", "seq", "outcome"), "org", "left")
    )
    return merged.selectExpr(
        *FIELD_NAMES, "seq", "coalesce(outcome, 'kept') AS outcome"
    )


def _merge_into_buckets(
    draft: Draft, store: BucketedStore, feed: DataFrame
) -> DataFrame:
    incoming = store.aligned(keyed.get_latest_records(feed), "org")
    observation = Observation()
    classified = keyed.with_outcomes(
        incoming, store.joinable(store.buckets_of(feed, "org"))
    )
    changes = draft.write_table(
        "changes", classified.observe(observation, *keyed.outcome_counts())
    )
    upserts = changes.filter("outcome <> 'unchanged'").select(*FIELD_NAMES)
    in_place = bool(BucketedStore.of(draft))
    buckets_to_rewrite = (
        store.buckets_of(upserts, "org") if in_place else range(store.num_buckets)
    )
    if buckets_to_rewrite:
        unchanged = store.joinable(buckets_to_rewrite).join(
            store.aligned(upserts.select("org"), "org"), "org", "left_anti"
        )
        write_buckets(
            draft,
            unchanged.unionByName(upserts),
            store.num_buckets,
            keep_others=in_place,
        )
    draft.report(**observation.get, rewritten_buckets=len(buckets_to_rewrite))
    return changes


def cleanse_and_load(
    spark: SparkSession, feed: str, lookup_tables: str, store: str, output: str
) -> DataFrame:
    """Normalize case and whitespace in the feed's countries and industries, and upsert valid records into a store.

    Invalid records are quarantined unchanged in ``rejected_sends``, and ``repairs`` lists every corrected value.
    """
    feed_records = materialize(
        spark.read.parquet(feed).select("seq", "sent_at", *FIELD_NAMES).distinct()
    )
    raw_record = F.struct(*feed_records.columns).alias("as_sent")
    validated = cleansing.validate_submissions(
        fill_zero_values(feed_records.select("*", raw_record)),
        read_lookup_tables(spark, lookup_tables),
    )
    validated = write_aside(
        validated.withColumn("as_sent", F.expr("if(failed_checks = '', NULL, as_sent)"))
    )
    with publish_revision(spark, store, output) as draft:
        draft.quarantine(
            "rejected_sends",
            validated.filter("failed_checks <> ''").select(
                "as_sent.*", "failed_checks"
            ),
        )
        draft.alongside(
            draft.write_table, "repairs", cleansing.get_applied_repairs(validated)
        )
        merged = materialize(
            cleansing.merge_accepted(read_keyed_table(spark, store), validated)
        )
        draft.alongside(
            write_keyed_table, draft, merged.filter("stored").select(*FIELD_NAMES)
        )
        num_repaired, num_rejected = merged.selectExpr(
            "coalesce(sum(repaired), 0)", "coalesce(sum(rejected), 0)"
        ).first()
        draft.report(
            accepted_sends=validated.count() - num_rejected, repaired_sends=num_repaired
        )
    return merged


@scratch_run()
def consolidate_sources(
    spark: SparkSession, store: str, csv: str, json: str, feed: str, output: str
) -> DataFrame:
    """Merge a keyed table, CSV files, JSON envelopes and the feed, in that order, into one keyed table."""
    with publish_revision(spark, store, output) as draft:
        sources = {
            "store": (read_keyed_table(spark, store), []),
            "csv": (ingest_csv(draft, csv).records, ["line_id"]),
            "json": (take_json(draft, json), ["doc_id", "pos"]),
            "feed": (read_feed(spark, feed), ["seq"]),
        }
        return write_keyed_table(draft, keyed.merge_origins(sources))


def shard_feed(
    spark: SparkSession, feed: str, output: str, num_shards: int = DEFAULT_SHARDS
) -> DataFrame:
    """Write every feed row to a typed, hash-partitioned table whose shards can be read independently."""
    sharded = read_feed(spark, feed).select(
        shard_for_key("org", num_shards).alias("shard"), "seq", *FIELD_NAMES
    )
    with publish(spark, output) as draft:
        return write_sharded_table(draft, sharded, num_shards)


def build_history(spark: SparkSession, feed: str, output: str) -> DataFrame:
    """Write every version of each key, including those an upsert would overwrite, with its validity range."""
    with publish(spark, output) as draft:
        return draft.write_table("history", build_key_history(read_feed(spark, feed)))


def validate_feed(
    spark: SparkSession, feed: str, lookup_tables: str, output: str
) -> DataFrame:
    """Flag whether each feed row's country and industry are in the lookup tables, and publish the match counts."""
    validated = validate(
        read_feed(spark, feed), read_lookup_tables(spark, lookup_tables)
    )
    with publish(spark, output) as draft:
        draft.report(**validated.agg(*match_counts()).first().asDict())
    return validated


def add_value_counts(
    spark: SparkSession, lookup_tables: str, feed: str, output: str
) -> DataFrame:
    """Add the feed's country and industry counts to the lookup tables, inserting new values.

    Processed files are tracked by a digest of their rows, so only new files are counted when a feed has grown,
    moved or been replaced.
    """
    snapshot = find_latest_snapshot(spark, lookup_tables)
    rows = spark.read.parquet(feed).select(
        "seq", "sent_at", *FIELD_NAMES, F.col("_metadata.file_path").alias("file")
    )
    files = write_aside(_fingerprint_files(rows))
    processed = (
        snapshot.table("counted_files")
        if snapshot and "counted_files" in snapshot.datasets
        else files.drop("file").limit(0)
    )
    new_files = write_aside(files.join(processed, processed.columns, "left_anti"))
    new_rows = lookup_join(
        fill_zero_values(rows), new_files.select("file"), ["file"], "left_semi"
    )
    with publish_revision(spark, lookup_tables, output) as draft:
        draft.alongside(
            draft.write_table,
            "counted_files",
            processed.unionByName(new_files.drop("file")),
        )
        return write_lookup_tables(
            draft, merge_counts(read_lookup_tables(spark, lookup_tables), new_rows)
        )


def _fingerprint_files(rows: DataFrame) -> DataFrame:
    """Return the row count and digest per ``file``. Identical files get distinct ``copy`` numbers so each is counted."""
    row_hash = F.xxhash64(F.to_json(F.struct(rows.drop("file").columns))).cast(
        "decimal(20,0)"
    )
    files = rows.groupBy("file").agg(
        F.count("*").alias("n_rows"), F.sum(row_hash).alias("digest")
    )
    return files.withColumn(
        "copy",
        F.row_number().over(Window.partitionBy("n_rows", "digest").orderBy("file")),
    )
