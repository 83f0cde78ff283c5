"""Atomic publishing of outputs as versioned snapshots.

Each run writes its datasets to its own directory, then commits them by adding a small manifest::

    <location>/_versions/0000000002.json        the highest version is current
    <location>/v0000000002-1f3a9c0e/shards/...
    <location>/v0000000002-1f3a9c0e/refused_files/...

As a result, a rerun replaces the output, a failed run publishes nothing, and a job can read from its own output
location. No data is renamed or overwritten, so this also works on object stores. Nothing is deleted either:
:func:`unused_folders` lists what a retention policy may remove. A location supports only one writer at a time.
"""

import bisect
import json
import logging
import re
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import AbstractContextManager, ExitStack, contextmanager
from contextvars import copy_context
from copy import deepcopy
from dataclasses import dataclass, field
from functools import reduce
from typing import Any

import pyarrow.dataset as ds
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from keyloom.sources.filesystem import (
    child_names,
    is_file,
    is_folder,
    escape_glob,
    make_folder,
    open_file,
    open_filesystem,
    qualify_uri,
    write_file,
)

log = logging.getLogger(__name__)

# When true, a run fails instead of quarantining rejected input and publishing the rest.
STRICT_SETTING = "spark.keyloom.strict"

# Dataset path that refers to files stored in the location before it had a manifest.
ROOT_PATH = "."

_MANIFEST_FOLDER = "_versions"
_MANIFEST_NAME = re.compile(r"(\d{10})\.json")
_FOLDER_NAME = re.compile(r"v(\d{10})-[0-9a-f]{8}")
_INNER_FOLDER = re.compile(_FOLDER_NAME.pattern + r"/[^/]+/[^/._][^/]*")


@dataclass
class Snapshot:
    """One version of a location: the paths of its ``datasets``, their table ``schemas``, and its ``properties``."""

    spark: SparkSession
    location: str
    version: int
    datasets: dict[str, list[str]] = field(default_factory=dict)
    schemas: dict[str, dict] = field(default_factory=dict)
    properties: dict[str, Any] = field(default_factory=dict)

    def path(self, dataset: str) -> str:
        """Return the directory of a dataset that has exactly one part."""
        (path,) = self.paths(dataset)
        return path

    def paths(self, dataset: str) -> list[str]:
        """Return a dataset's directories. Manifest entries are relative to the location, or URIs if external."""
        roots = {ROOT_PATH: self.location}
        return [
            part if ":" in part else roots.get(part, f"{self.location}/{part}")
            for part in self._folders(dataset)
        ]

    def table(self, dataset: str, parts: slice = slice(None)) -> DataFrame:
        """Read a Parquet dataset, optionally limited to a slice of its ``parts``."""
        paths = self.paths(dataset)[parts]
        schema = StructType.fromJson(self.schemas[dataset])
        if not paths:
            return self.spark.createDataFrame([], schema).limit(0)
        tables = [
            self.spark.read.schema(schema).parquet(escape_glob(path)) for path in paths
        ]
        return reduce(DataFrame.unionByName, tables).select(
            [f"`{name.replace('`', '``')}`" for name in schema.names]
        )

    def row_count(self, dataset: str) -> int:
        """Count rows from Parquet footers without running a Spark job. Intended for datasets with few files."""
        filesystem, path = open_filesystem(self.path(dataset))
        return ds.dataset(path, filesystem=filesystem).count_rows()

    def _folders(self, dataset: str) -> list[str]:
        if dataset not in self.datasets:
            raise LookupError(
                f"{self.location} has no dataset {dataset!r}, only {sorted(self.datasets)}"
            )
        return self.datasets[dataset]


@dataclass
class Draft(Snapshot):
    """The next, uncommitted version of a location."""

    _token: str = field(default_factory=lambda: uuid.uuid4().hex[:8])
    _threads: ThreadPoolExecutor = field(default_factory=ThreadPoolExecutor)
    _steps: list[Future] = field(default_factory=list)
    _releases: ExitStack = field(default_factory=ExitStack)

    def alongside(self, step: Callable[..., Any], *args: Any) -> Future:
        """Run an independent step in a background thread, so that straggler tasks don't leave the cluster idle."""
        future = self._threads.submit(
            copy_context().run, inheritable_thread_target(self.spark)(step), *args
        )
        self._steps.append(future)
        return future

    def cached(self, df: DataFrame, eager: bool = True) -> DataFrame:
        """Persist ``df`` until this draft's steps finish. Lost partitions are recomputed.

        If ``eager`` is false, the first action populates the cache and must not run concurrently with other uses.
        """
        self._releases.callback(df.persist().unpersist)
        if eager:
            _materialize_cache(df)
        return df

    @contextmanager
    def all_steps_finished(self) -> Iterator[None]:
        """Wait for all submitted steps on exit, and raise if any of them failed."""
        with self._releases, self._threads:
            yield
            for future in self._steps:
                future.result()

    def new_folder(
        self, dataset: str, existing_parts: Sequence[str] = (), suffix: str = ""
    ) -> str:
        """Return a new output directory for ``dataset`` and register it as the part after ``existing_parts``."""
        folder = f"v{self.version:010d}-{self._token}/{dataset}{suffix}"
        while any(part.startswith(folder) for part in self.datasets.get(dataset, [])):
            folder += "-merged"
        self.datasets[dataset] = [*existing_parts, folder]
        return f"{self.location}/{folder}"

    def write_table(
        self,
        dataset: str,
        df: DataFrame,
        partition_by: Sequence[str] = (),
        existing_parts: Sequence[str] = (),
        options: Mapping[str, str] | None = None,
    ) -> DataFrame:
        """Write a Parquet dataset, or append a part to one, and return a DataFrame that reads the new files."""
        df.write.options(**options or {}).partitionBy(*partition_by).parquet(
            self.new_folder(dataset, existing_parts)
        )
        self.schemas[dataset] = df.schema.jsonValue()
        return self.table(dataset, slice(-1, None))

    def declare_table(self, dataset: str, schema: str) -> None:
        """Register an empty Parquet dataset with the given DDL schema."""
        self.datasets[dataset], self.schemas[dataset] = (
            [],
            StructType.fromDDL(schema).jsonValue(),
        )

    def report(self, **metrics: Any) -> None:
        """Log run metrics and record them in the manifest."""
        self.properties.setdefault("report", {}).update(metrics)
        log.info(
            "%s: %s",
            self.location,
            ", ".join(f"{name}={value}" for name, value in metrics.items()),
        )

    def quarantine(self, dataset: str, rejected_df: DataFrame) -> None:
        """Write rejected input to a quarantine dataset in the background and report its row count."""

        def write_rejects() -> None:
            self.write_table(dataset, rejected_df.hint("rebalance"))
            count = self.row_count(dataset)
            self.report(**{dataset: count})
            if count:
                self.announce_rejects(dataset, count)

        self.alongside(write_rejects)

    def announce_rejects(self, dataset: str, count: int) -> None:
        """Warn that input was quarantined in ``dataset``, or raise ``ValueError`` in strict mode."""
        message = f"{count} {dataset.replace('_', ' ')} set aside in {self.location}/{self.datasets[dataset][-1]}"
        if self.spark.conf.get(STRICT_SETTING, "false").lower() == "true":
            raise ValueError(message)
        log.warning(message)


def find_latest_snapshot(spark: SparkSession, location: str) -> Snapshot | None:
    """Return the latest snapshot at ``location``, or None if nothing has been published there."""
    location = qualify_uri(spark, location)
    version = _latest_version(location)
    if not version:
        return None
    with open_file(_manifest_path(location, version)) as manifest:
        return Snapshot(spark, location, version, **json.loads(manifest.read()))


def require_latest_snapshot(spark: SparkSession, location: str) -> Snapshot:
    """Return the latest snapshot at ``location``, or raise ``FileNotFoundError`` if there is none."""
    if snapshot := find_latest_snapshot(spark, location):
        return snapshot
    raise FileNotFoundError(f"Nothing has been published at {location}")


def resolve_location(spark: SparkSession, location: str, dataset: str) -> str:
    """Return the current path of ``dataset`` if ``location`` is a versioned output, otherwise the location's URI."""
    location = qualify_uri(spark, location)
    return (
        require_latest_snapshot(spark, location).path(dataset)
        if is_folder(f"{location}/{_MANIFEST_FOLDER}")
        else location
    )


@contextmanager
def publish(
    spark: SparkSession, location: str, base: Snapshot | None = None
) -> Iterator[Draft]:
    """Yield a draft of the next version, either empty or copied from ``base``, and commit it on success."""
    location = qualify_uri(spark, location)
    previous_version = base.version if base else _latest_version(location)
    # Mark the location as an output, so that files left by a failed first run are never mistaken for raw input.
    make_folder(f"{location}/{_MANIFEST_FOLDER}")
    draft = Draft(
        spark,
        location,
        previous_version + 1,
        **deepcopy(_manifest_contents(base) if base else {}),
    )
    with draft.all_steps_finished():
        yield draft
    if is_file(_manifest_path(location, draft.version)):
        raise RuntimeError(
            f"Another run published to {location} meanwhile; this one is left unpublished"
        )
    write_file(
        _manifest_path(location, draft.version),
        json.dumps(_manifest_contents(draft), indent=1).encode(),
    )


def is_same_location(spark: SparkSession, source: str, output: str) -> bool:
    """Return whether ``source`` and ``output`` resolve to the same URI, meaning the job runs in place."""
    return qualify_uri(spark, source) == qualify_uri(spark, output)


def publish_revision(
    spark: SparkSession, source: str, output: str
) -> AbstractContextManager[Draft]:
    """Like :func:`publish`, for a job that modifies ``source``. In-place updates preserve the other datasets."""
    base = (
        find_latest_snapshot(spark, output)
        if is_same_location(spark, source, output)
        else None
    )
    if base:
        # Drop the streaming state: a stream cannot resume from tables that another job wrote.
        base.properties.pop("stream", None)
    return publish(spark, output, base)


def unused_folders(snapshot: Snapshot) -> list[str]:
    """List the directories from superseded versions and failed runs that ``snapshot`` does not reference."""
    referenced = {
        part.partition("/")[0] for parts in snapshot.datasets.values() for part in parts
    }
    matches = filter(None, map(_FOLDER_NAME.fullmatch, child_names(snapshot.location)))
    candidates = [match[0] for match in matches if int(match[1]) <= snapshot.version]
    # Datasets tracked per subdirectory, such as buckets, may reference only some of a version's subdirectories.
    live_subdirs = {
        part
        for parts in snapshot.datasets.values()
        for part in parts
        if _INNER_FOLDER.fullmatch(part)
    }
    parents = {part.rpartition("/")[0] for part in live_subdirs}
    all_subdirs = {
        f"{parent}/{name}"
        for parent in parents
        for name in child_names(f"{snapshot.location}/{parent}")
    }
    stale_subdirs = sorted(filter(_INNER_FOLDER.fullmatch, all_subdirs - live_subdirs))
    return [name for name in candidates if name not in referenced] + stale_subdirs


def _materialize_cache(df: DataFrame) -> None:
    """Populate the cache. An adaptive plan fills it before returning any row, so a count would only rescan it."""
    if df._jdf.queryExecution().executedPlan().nodeName() == "AdaptiveSparkPlan":
        df.select().first()
    else:
        df.count()


def _manifest_contents(snapshot: Snapshot) -> dict[str, dict]:
    return {
        "properties": snapshot.properties,
        "datasets": snapshot.datasets,
        "schemas": snapshot.schemas,
    }


def _manifest_path(location: str, version: int) -> str:
    return f"{location}/{_MANIFEST_FOLDER}/{version:010d}.json"


def _latest_version(location: str) -> int:
    """Return the latest version number, or 0 if there is none.

    Versions are contiguous, which allows an exponential search. Manifests are listed only if old ones were removed.
    """

    def is_missing(version: int) -> bool:
        return not is_file(_manifest_path(location, version))

    if is_missing(1):
        matches = map(
            _MANIFEST_NAME.fullmatch, child_names(f"{location}/{_MANIFEST_FOLDER}")
        )
        return max((int(match[1]) for match in matches if match), default=0)
    upper_bound = 2
    while not is_missing(upper_bound):
        upper_bound *= 2
    return (
        bisect.bisect_left(range(upper_bound), True, upper_bound // 2, key=is_missing)
        - 1
    )
