"""Metadata operations on the file system that Spark resolves for a path. This module does not handle row data."""

from __future__ import annotations

import re
from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor
from posixpath import dirname, join, split

from pyspark.sql import SparkSession

_MAX_PARALLEL_MOVES = 16


class Folder:
    """A directory on a Hadoop-compatible file system. Its methods take and return paths relative to it."""

    def __init__(self, spark: SparkSession, location: str):
        self._path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        hadoop_path = self._path_class(str(location))
        self._file_system = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self.uri: str = (
            self._file_system.makeQualified(hadoop_path).toString().rstrip("/")
        )

    def __truediv__(self, relative_path: str) -> str:
        return f"{self.uri}/{relative_path}"

    def exists(self, relative_path: str = "") -> bool:
        return self._file_system.exists(self._path(relative_path))

    def create(self, relative_path: str = "") -> None:
        """Create a directory and its parents if they don't exist."""
        self._file_system.mkdirs(self._path(relative_path))

    def glob(self, pattern: str) -> list[str]:
        """Return the sorted paths that match a glob pattern."""
        escaped_root = re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", self.uri)
        statuses = (
            self._file_system.globStatus(self._path_class(f"{escaped_root}/{pattern}"))
            or []
        )
        return sorted(
            status.getPath().toString()[len(self.uri) + 1 :] for status in statuses
        )

    def touch(self, relative_path: str) -> None:
        """Write an empty marker file."""
        self._file_system.create(self._path(relative_path), True).close()

    def write_text(self, relative_path: str, text: str) -> None:
        """Atomically create a small text file. The file must not already exist."""
        directory, name = split(relative_path)
        temp_path = join(directory, f"_draft_{name}")
        stream = self._file_system.create(self._path(temp_path), True)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self._rename(temp_path, self, relative_path)

    def read_text(self, relative_path: str) -> str:
        """Read a small text file."""
        stream = self._file_system.open(self._path(relative_path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def move(self, path_mapping: Mapping[str, str], to: Folder | None = None) -> None:
        """Move files or directories within this directory or to another on the same file system."""
        to = to or self
        with ThreadPoolExecutor(_MAX_PARALLEL_MOVES) as pool:
            list(
                pool.map(
                    to.create, {dirname(target) for target in path_mapping.values()}
                )
            )
            list(
                pool.map(
                    lambda source: self._rename(source, to, path_mapping[source]),
                    path_mapping,
                )
            )

    def _rename(self, source: str, to: Folder, target: str) -> None:
        if to.exists(target) or not self._file_system.rename(
            self._path(source), to._path(target)
        ):
            raise OSError(f"can't move {self / source} to {to / target}")

    def _path(self, relative_path: str):
        return self._path_class(self / relative_path)
