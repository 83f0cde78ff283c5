"""Write rows as raw bytes to part files whose names sort in row order.

Spark has no sink for raw bytes, and its text sink cannot add custom bytes around or between rows. Each task
streams its sorted rows into files named after its partition. Retries are idempotent, writing the same bytes to
the same paths, and a file becomes visible only when complete, so executor loss does not affect the output.
"""

from collections.abc import Iterator, Sequence
from contextlib import ExitStack, contextmanager
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyloom.functions.buffers import get_bytes_and_offsets
from keyloom.sources.filesystem import create_file, is_folder, write_file

PART_BYTES = 32 << 20
PART_NAME_PATTERN = r"part-\d{7}-\d{5}"


class FileFormat(NamedTuple):
    """An output format's file ``suffix``, header, row separator, footer and target part file size."""

    suffix: str
    head: bytes = b""
    separator: bytes = b""
    tail: bytes = b""
    part_bytes: int | None = PART_BYTES


class OutputSpec(NamedTuple):
    """An output's serialized row expression (``content``), destination ``folder`` and ``file_format``."""

    content: Column
    folder: str
    file_format: FileFormat


def write_parts(
    df: DataFrame,
    content: Column,
    folder: str,
    file_format: FileFormat,
    stem: Column | None = None,
) -> None:
    """Write the ``content`` of sorted rows to files named ``<stem>-<partition>-<number><suffix>``.

    If the format has no ``part_bytes``, consecutive rows with the same stem go to a single ``<stem><suffix>`` file.
    """
    _write(
        df,
        [OutputSpec(content, folder, file_format)],
        F.lit("part") if stem is None else stem,
    )


def write_outputs(df: DataFrame, *specs: OutputSpec) -> None:
    """Write sorted rows to all outputs in one pass, so they are sorted only once and need no caching."""
    _write(df, specs, F.lit("part"))
    for spec in specs:
        write_empty_part(spec.folder, spec.file_format)


def write_empty_part(folder: str, file_format: FileFormat) -> None:
    """Write a valid zero-row file if the folder does not exist, to distinguish empty output from missing output."""
    if not is_folder(folder):
        write_file(
            f"{folder}/part-empty{file_format.suffix}",
            file_format.head + file_format.tail,
        )


def _write(df: DataFrame, specs: Sequence[OutputSpec], stem: Column) -> None:
    targets = [(spec.folder, spec.file_format) for spec in specs]

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with ExitStack() as stack:
            writers = [
                _PartWriter(*target, stack.enter_context(ExitStack()))
                for target in targets
            ]
            for batch in filter(len, batches):
                stems, *contents = batch.columns
                for writer, content in zip(writers, contents):
                    writer.add(stems, content)
        return iter(())

    def prepend_separator(spec: OutputSpec) -> Column:
        content = spec.content.cast("binary")
        separator = spec.file_format.separator
        return F.concat(F.lit(separator), content) if separator else content

    serialized_df = df.select(
        stem.alias("stem"),
        *(prepend_separator(spec).alias(f"form_{n}") for n, spec in enumerate(specs)),
    )
    serialized_df.mapInArrow(write_partition, "nothing int").write.format("noop").mode(
        "append"
    ).save()


class _PartWriter:
    """Streams one task's rows into part files for one output. ``file_stack`` manages the currently open file."""

    def __init__(self, folder: str, file_format: FileFormat, file_stack: ExitStack):
        self._folder = folder
        self._format = file_format
        self._open_part = file_stack
        self._stem = self._name = self._stream = None
        self._written = 0

    def add(self, stems: pa.Array, contents: pa.Array) -> None:
        for name, data in self._slices(stems, contents):
            if name != self._name:
                self._open_part.close()
                self._name, self._stream = name, self._open_part.enter_context(
                    self._part(name)
                )
                data = data[len(self._format.separator) :]
            self._stream.write(data)

    @contextmanager
    def _part(self, name: str) -> Iterator[pa.NativeFile]:
        with create_file(f"{self._folder}/{name}{self._format.suffix}") as stream:
            stream.write(self._format.head)
            yield stream
            stream.write(self._format.tail)

    def _slices(
        self, stems: pa.Array, contents: pa.Array
    ) -> Iterator[tuple[str, np.ndarray]]:
        """Yield (file name, bytes) for each run of consecutive rows that belong to the same file."""
        data, offsets = get_bytes_and_offsets(contents)
        runs, run_start = pc.run_end_encode(stems), 0
        part_bytes = self._format.part_bytes
        partition = TaskContext.get().partitionId()
        for stem, run_end in zip(runs.values.to_pylist(), runs.run_ends.to_pylist()):
            if stem != self._stem:
                self._stem, self._written = stem, 0
            starts = offsets[run_start:run_end]
            part_numbers = (
                (self._written + starts - starts[0]) // part_bytes
                if part_bytes
                else np.zeros_like(starts)
            )
            part_numbers, first_rows = np.unique(part_numbers, return_index=True)
            boundaries = [*starts[first_rows], offsets[run_end]]
            for part_number, start, stop in zip(
                part_numbers.tolist(), boundaries, boundaries[1:]
            ):
                yield (
                    f"{stem}-{partition:07d}-{part_number:05d}" if part_bytes else stem
                ), data[start:stop]
            self._written += offsets[run_end] - starts[0]
            run_start = run_end
