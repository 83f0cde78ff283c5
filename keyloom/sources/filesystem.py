"""Direct file access through Arrow for cases Spark has no reader or writer for. Also works on executors."""

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import SparkSession

_URI_PATTERN = re.compile(
    r"(?P<scheme>[\w+.-]+):(?://(?P<authority>[^/]*))?(?P<path>.*)", re.DOTALL
)

# Hadoop URI schemes mapped to their Arrow equivalents.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}


class File(NamedTuple):
    """A data file, identified by the URI that Spark reports for it."""

    uri: str
    size: int


def qualify_uri(spark: SparkSession, location: str) -> str:
    """Resolve ``location`` to a fully qualified URI so that Arrow and Spark use the same file system."""
    path = spark._jvm.org.apache.hadoop.fs.Path(str(location))
    return (
        path.getFileSystem(spark._jsc.hadoopConfiguration())
        .makeQualified(path)
        .toString()
    )


def escape_glob(uri: str) -> str:
    """Escape Hadoop glob metacharacters so that ``uri`` is matched literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", uri)


def open_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """Return the Arrow file system and path for a fully qualified URI."""
    scheme, authority, path = _URI_PATTERN.fullmatch(uri).groups("")
    if scheme == "file":
        return fs.LocalFileSystem(), path
    filesystem, root = fs.FileSystem.from_uri(
        f"{_ARROW_SCHEMES.get(scheme, scheme)}://{authority}/"
    )
    return filesystem, root.rstrip("/") + path


def open_file(uri: str) -> pa.NativeFile:
    """Open a file for random-access reads."""
    filesystem, path = open_filesystem(uri)
    return filesystem.open_input_file(path)


def is_folder(uri: str) -> bool:
    """Return whether a folder exists at ``uri``."""
    filesystem, path = open_filesystem(uri)
    return filesystem.get_file_info(path).type == fs.FileType.Directory


def is_file(uri: str) -> bool:
    """Return whether a file exists at ``uri``."""
    filesystem, path = open_filesystem(uri)
    return filesystem.get_file_info(path).is_file


def make_folder(uri: str) -> None:
    """Create a folder if it does not exist."""
    filesystem, path = open_filesystem(uri)
    filesystem.create_dir(path)


def child_names(uri: str) -> list[str]:
    """Return the sorted entry names in a folder, or an empty list if the folder does not exist."""
    filesystem, path = open_filesystem(uri)
    return (
        sorted(
            info.base_name for info in filesystem.get_file_info(fs.FileSelector(path))
        )
        if is_folder(uri)
        else []
    )


@contextmanager
def create_file(uri: str) -> Iterator[pa.NativeFile]:
    """Yield an output stream to a hidden temporary file, and move it to ``uri`` once the write succeeds."""
    filesystem, path = open_filesystem(uri)
    folder, _, name = path.rpartition("/")
    temp_path = f"{folder}/.{name}.{uuid.uuid4().hex}"
    filesystem.create_dir(folder)
    with filesystem.open_output_stream(temp_path, compression=None) as stream:
        yield stream
    filesystem.move(temp_path, path)


def write_file(uri: str, content: bytes) -> None:
    """Write a small file in one step."""
    with create_file(uri) as stream:
        stream.write(content)
