"""File operations on any storage Spark is configured for: local disk, HDFS or an object store."""

from __future__ import annotations

import re
from collections.abc import Sequence
from typing import NamedTuple

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import SparkSession

_COPY_BUFFER_BYTES = 1024 * 1024


class StoredFile(NamedTuple):
    """A file's fully qualified path and size in bytes."""

    path: str
    size: int


def list_files(spark: SparkSession, path: str) -> list[StoredFile]:
    """List the files Spark would read from a path or glob pattern.

    Collecting the listing is safe because Spark already keeps one on the driver for every scan.
    """
    files_df = spark.read.format("binaryFile").load(path).select("path", "length")
    return sorted(map(StoredFile._make, files_df.collect()))


def mounted_path(location: str) -> str | None:
    """Return the local path for ``location``, or None for remote storage such as HDFS or an object store."""
    local_match = re.fullmatch(r"(?:file:(?://)?)?(/.*)", location)
    return local_match and local_match[1]


def resolve_arrow_path(location: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Spark path to a PyArrow file system and path for use in a Python task."""
    if local_path := mounted_path(location):
        return fs.LocalFileSystem(), local_path
    return fs.FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", location))


def open_input_file(location: str) -> pa.NativeFile:
    """Open a file for random-access reads in a Python task."""
    filesystem, path = resolve_arrow_path(location)
    return filesystem.open_input_file(path)


def opens_directly(location: str) -> bool:
    """Return whether PyArrow has the connector and credentials to open a file with ``open_input_file``."""
    try:
        with open_input_file(location):
            return True
    except (OSError, pa.ArrowException):
        return False


def escape_glob(path: str) -> str:
    """Escape glob characters so that Spark's readers treat the path literally."""
    return re.sub(r"([*?\[\]{}\\])", r"\\\1", path)


class HadoopFileSystem:
    """A wrapper around the Hadoop file system for ``location``."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        sc = spark.sparkContext
        self._hadoop = sc._jvm.org.apache.hadoop
        self._path = self._hadoop.fs.Path
        self._system = self._path(str(location)).getFileSystem(
            sc._jsc.hadoopConfiguration()
        )

    def exists(self, path: str) -> bool:
        """Return whether a file or folder exists at ``path``."""
        return self._system.exists(self._path(path))

    def qualified(self, path: str) -> str:
        """Return the fully qualified URI of ``path``, which resolves the same way on every node."""
        return self._system.makeQualified(self._path(path)).toString()

    def names(self, folder: str) -> list[str]:
        """List the entry names in a folder, or return an empty list if it does not exist."""
        if not self.exists(folder):
            return []
        return [
            entry.getPath().getName()
            for entry in self._system.listStatus(self._path(folder))
        ]

    def size(self, path: str) -> int:
        """Return the file size in bytes."""
        return self._system.getFileStatus(self._path(path)).getLen()

    def read_text(self, path: str) -> str:
        """Read a small text file into a string."""
        stream = self._system.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, path: str, text: str) -> None:
        """Write a small text file. Fails if the file already exists."""
        self.write_bytes(path, text.encode())

    def write_bytes(self, path: str, content: bytes) -> None:
        """Write a small binary file. Fails if the file already exists."""
        stream = self._system.create(self._path(path), False)
        try:
            stream.write(bytearray(content))
        finally:
            stream.close()

    def concatenate(
        self, paths: Sequence[str], target_fs: HadoopFileSystem, target_path: str
    ) -> None:
        """Concatenate files by streaming them in order into a new file at ``target_path`` on ``target_fs``."""
        output_stream = target_fs._system.create(self._path(target_path), False)
        try:
            for path in paths:
                input_stream = self._system.open(self._path(path))
                try:
                    self._hadoop.io.IOUtils.copyBytes(
                        input_stream, output_stream, _COPY_BUFFER_BYTES
                    )
                finally:
                    input_stream.close()
        finally:
            output_stream.close()

    def make_temporary(self, folder: str) -> None:
        """Create a folder that is deleted on application exit. Fails if it already exists."""
        if self.exists(folder):
            raise FileExistsError(folder)
        self._system.mkdirs(self._path(folder))
        self._system.deleteOnExit(self._path(folder))

    def move(self, path: str, target: str) -> None:
        """Move a folder created by this run to ``target``, which must not exist."""
        self._system.mkdirs(self._path(target).getParent())
        if self.exists(target) or not self._system.rename(
            self._path(path), self._path(target)
        ):
            raise OSError(f"Cannot move {path} to {target}.")

    def remove(self, path: str) -> None:
        """Recursively delete a folder created by this run."""
        self._system.delete(self._path(path), True)
