"""Write a stream to a published output in micro-batches, with exactly-once semantics.

Each batch publishes one version containing its data, the running totals and the batch ID. When Spark replays
a batch after a restart, the ID shows whether it was already published, so nothing is lost or counted twice.
Intermediate results are cleaned up after each batch, so a stream can run indefinitely.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from keyloom.sources.filesystem import is_folder, qualify_uri
from keyloom.sources.snapshots import (
    Draft,
    Snapshot,
    find_latest_snapshot,
    publish,
    require_latest_snapshot,
)
from keyloom.streaming.arrivals import StreamSource
from keyloom.workspace import scratch_run

DEFAULT_RUN = "default"

# Processing-time trigger interval, e.g. "1 minute". When set, the stream polls for input until it is stopped.
INTERVAL_SETTING = "spark.keyloom.streamInterval"

_PARTS_PER_MERGE = 8


def run_batches(
    source: StreamSource,
    output: str,
    run: str,
    start: Callable[[Draft], object],
    process_batch: Callable[[Draft, DataFrame], object],
    output_mode: str = "append",
    catch_up: Callable[[Snapshot], object] = lambda snapshot: None,
) -> Snapshot:
    """Process all available input and return the latest snapshot of the output.

    A ``run`` name that is new to the output is initialized with ``start``; reusing the name resumes the run. In both
    cases ``catch_up`` is called before streaming, to publish any input that the stream would skip.
    """
    spark = source.stream.sparkSession
    checkpoint = f"{qualify_uri(spark, output)}/_runs/{run}"
    with scratch_run():
        _start_or_resume_run(spark, output, run, checkpoint, start)
        catch_up(require_latest_snapshot(spark, output))

    def publish_batch(batch_df: DataFrame, batch_id: int) -> None:
        base_snapshot = require_latest_snapshot(spark, output)
        if batch_id <= base_snapshot.properties["stream"]["last_batch"]:
            # Spark rebuilds the state of a replayed batch only if the batch is fully consumed.
            batch_df.write.format("noop").mode("append").save()
            return
        with scratch_run(), publish(spark, output, base_snapshot) as draft:
            draft.properties["stream"]["last_batch"] = batch_id
            process_batch(draft, source.unpack(batch_df))

    writer = source.stream.writeStream.outputMode(output_mode).foreachBatch(
        publish_batch
    )
    interval = spark.conf.get(INTERVAL_SETTING, None)
    writer = (
        writer.trigger(processingTime=interval)
        if interval
        else writer.trigger(availableNow=True)
    )
    writer.option("checkpointLocation", checkpoint).start().awaitTermination()
    return require_latest_snapshot(spark, output)


def _start_or_resume_run(
    spark: SparkSession,
    output: str,
    run: str,
    checkpoint: str,
    start: Callable[[Draft], object],
) -> None:
    """Publish a new run's first version, or verify that the output and checkpoint are consistent before resuming."""
    latest_snapshot = find_latest_snapshot(spark, output)
    progress = latest_snapshot.properties.get("stream", {}) if latest_snapshot else {}
    if progress.get("run") != run:
        if is_folder(checkpoint):
            raise RuntimeError(
                f"Run {run!r} cannot resume, as {output} was replaced since; choose a new name"
            )
        with publish(spark, output) as draft:
            draft.properties["stream"] = {"run": run, "last_batch": -1}
            start(draft)
    elif progress["last_batch"] >= 0 and not is_folder(checkpoint):
        raise RuntimeError(
            f"Run {run!r} cannot resume without {checkpoint}; choose a new name"
        )


def add_part(
    draft: Draft,
    dataset: str,
    rows: DataFrame,
    tidy: Callable[[DataFrame], DataFrame] = lambda rows: rows,
    partition_by: Sequence[str] = (),
    options: Mapping[str, str] | None = None,
    is_tidy: bool = False,
) -> DataFrame:
    """Append ``rows`` to a table as a new part, applying ``tidy`` unless ``is_tidy``, and return them as read back.

    Whenever eight parts accumulate in the same tier, they are compacted with ``tidy``. The amortized cost of a batch
    therefore scales with its own size rather than the table's, and readers scan only a logarithmic number of parts.
    """
    part_df = rows if is_tidy else tidy(rows)
    written_df = draft.write_table(
        dataset, part_df, partition_by, draft.datasets.get(dataset, []), options
    )
    parts_added = draft.properties.setdefault("parts_added", {})
    count = parts_added[dataset] = parts_added.get(dataset, 0) + 1
    num_to_compact = 1
    while count % _PARTS_PER_MERGE == 0:
        count = count // _PARTS_PER_MERGE
        num_to_compact = num_to_compact + _PARTS_PER_MERGE - 1
    if num_to_compact > 1:
        compacted_df = tidy(draft.table(dataset, slice(-num_to_compact, None)))
        draft.write_table(
            dataset,
            compacted_df,
            partition_by,
            draft.datasets[dataset][:-num_to_compact],
            options,
        )
    return written_df


def add_to_report(draft: Draft, **counts: int) -> None:
    """Add a batch's counts to the running totals of the output."""
    totals = draft.properties.get("report", {})
    draft.report(
        **{name: totals.get(name, 0) + count for name, count in counts.items()}
    )


def add_to_quarantine(draft: Draft, name: str, rejected: DataFrame) -> None:
    """Append a batch's rejected input to the quarantine table ``name`` and update its running count."""
    if count := rejected.count():
        add_part(draft, name, rejected)
        draft.announce_rejects(name, count)
    add_to_report(draft, **{name: count})
