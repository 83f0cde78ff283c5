"""Helpers for building test inputs and inspecting results."""

import uuid
from pathlib import Path

from keyloom.sources.snapshots import require_latest_snapshot
from keyloom.workspace import get_checkpoint_dir


def collect_sorted_rows(df, *columns):
    """Collect the rows of a DataFrame as a sorted list of tuples."""
    return sorted(
        tuple(row) for row in (df.select(*columns) if columns else df).collect()
    )


def get_executed_plan(df):
    """Execute ``df`` and return its final physical plan as a string."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )


def get_plan_nodes(df):
    """Execute ``df`` and return each node of its final physical plan with the names of its ancestors."""

    def walk(node, ancestors):
        yield node, ancestors
        name = node.nodeName()
        if name == "AdaptiveSparkPlan" or name.endswith("QueryStage"):
            children = [
                node.executedPlan() if name == "AdaptiveSparkPlan" else node.plan()
            ]
        else:
            children = [node.children().apply(i) for i in range(node.children().size())]
        for child in children:
            yield from walk(child, [name, *ancestors])

    df.collect()
    return list(walk(df._jdf.queryExecution().executedPlan(), []))


def count_scanned_rows(df):
    """Execute ``df`` and return the number of rows output by its Parquet scans."""
    scans = [
        node
        for node, _ in get_plan_nodes(df.select("*"))
        if node.nodeName().startswith("Scan parquet")
    ]
    return sum(scan.metrics().apply("numOutputRows").value() for scan in scans)


def count_tasks(spark, action):
    """Run ``action`` and return the number of Spark tasks it completed."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    stage_ids = {
        stage
        for job in tracker.getJobIdsForGroup(job_group)
        for stage in tracker.getJobInfo(job).stageIds
    }
    return sum(
        info.numCompletedTasks for info in map(tracker.getStageInfo, stage_ids) if info
    )


def list_scratch_files(spark):
    """Return the paths of the part files in the session's checkpoint directory."""
    return {
        str(file)
        for file in Path(get_checkpoint_dir(spark).removeprefix("file:")).rglob(
            "part-*"
        )
    }


def write_files(directory, contents):
    """Write files from a mapping of relative paths to text or bytes, and return the directory."""
    for name, content in contents.items():
        (directory / name).parent.mkdir(parents=True, exist_ok=True)
        (directory / name).write_bytes(
            content.encode() if isinstance(content, str) else content
        )
    return str(directory)


def get_dataset_dir(spark, output_dir, dataset):
    return Path(
        require_latest_snapshot(spark, output_dir).path(dataset).removeprefix("file:")
    )


def read_concatenated_files(directory):
    """Return the concatenated bytes of a directory's files, ordered by file name."""
    return b"".join(file.read_bytes() for file in sorted(directory.iterdir()))
