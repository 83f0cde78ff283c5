"""Shared scratch storage for intermediate results, which survive executor loss and are deleted when the run ends."""

import logging
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

from py4j.protocol import Py4JError
from pyspark.sql import DataFrame, SparkSession

log = logging.getLogger(__name__)

CHECKPOINT_DIR_CONFIG_KEY = "spark.checkpoint.dir"

# Cleanup callbacks for the innermost active run.
_releases: ContextVar[ExitStack | None] = ContextVar("releases", default=None)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint directory. Only a local session falls back to a temporary directory."""
    sc = spark.sparkContext
    existing_dir = sc.getCheckpointDir()
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_CONFIG_KEY, None) or existing_dir
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR_CONFIG_KEY} to a folder that all executors can reach"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="keyloom-")
    if not existing_dir:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


@contextmanager
def scratch_run() -> Iterator[None]:
    """Delete the intermediate results created inside the block on exit, even if the block fails.

    DataFrames that depend on them must be written or collected first. Runs can be nested, and each deletes only its
    own results, so other threads and applications are unaffected. Results created outside a run are not deleted.
    """
    with ExitStack() as cleanup_stack:
        token = _releases.set(cleanup_stack)
        try:
            yield
        finally:
            _releases.reset(token)


def register_cleanup(callback: Callable[..., object], *args: object) -> None:
    """Register ``callback`` to be called when the current :func:`scratch_run`, if any, exits."""
    if cleanup_stack := _releases.get():
        cleanup_stack.callback(callback, *args)


def allocate_scratch_path(spark: SparkSession) -> str:
    """Return a unique path under the checkpoint directory, to be deleted when the current run ends."""
    path = f"{get_checkpoint_dir(spark)}/keyloom-{uuid.uuid4().hex}"
    register_cleanup(_remove_scratch_dir, spark, path)
    return path


def materialize(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` as a reliable checkpoint, truncating lineage and preserving partitions."""
    get_checkpoint_dir(rows.sparkSession)
    checkpointed_df = rows.checkpoint()
    checkpoint_file = (
        checkpointed_df._jdf.queryExecution().logical().rdd().getCheckpointFile()
    )
    if checkpoint_file.isDefined():
        register_cleanup(_remove_scratch_dir, rows.sparkSession, checkpoint_file.get())
    return checkpointed_df


def write_aside(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` as a temporary Parquet table and read it back.

    Unlike a checkpoint, Parquet is compressed, gives Spark accurate size statistics, and supports column pruning
    and page skipping.
    """
    path = allocate_scratch_path(rows.sparkSession)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _remove_scratch_dir(spark: SparkSession, own_folder: str) -> None:
    """Delete a scratch directory. Errors are only logged, to avoid failing a completed run or masking its error."""
    try:
        path = spark._jvm.org.apache.hadoop.fs.Path(own_folder)
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)
    except Py4JError as error:
        log.warning(
            "Could not remove the intermediate results in %s: %s", own_folder, error
        )
