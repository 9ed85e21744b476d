"""Path utilities for any file system Spark is configured for: HDFS, an object store or a shared mount."""

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import cached_property
from os import PathLike

from pyspark.sql import SparkSession

from hirelake.session import configure

_TEMP_PREFIX = "_tmp-"


@dataclass(frozen=True)
class Location:
    """A file or folder path. Used only for metadata operations and small control files, never table data."""

    spark: SparkSession
    path: str

    @classmethod
    def of(cls, spark: SparkSession, path: "PathArgument") -> "Location":
        """Create a location from a caller-supplied path and apply this library's settings to the session."""
        return cls(configure(spark), str(path).rstrip("/"))

    def __str__(self) -> str:
        return self.path

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.path}/{name}")

    def unique_child(self, prefix: str = "") -> "Location":
        """Return a new, unique path inside this folder."""
        return self / f"{prefix}{uuid.uuid4().hex}"

    def qualified(self) -> str:
        """Return the fully qualified path, including the scheme, as Spark reports it for input files."""
        return self._file_system.makeQualified(self._hadoop_path).toString()

    def exists(self) -> bool:
        """Return whether a file or folder exists at this path."""
        return self._file_system.exists(self._hadoop_path)

    def children(self) -> list[str]:
        """List child names in sorted order, excluding the hidden entries that Spark also skips."""
        return [name for name in self._names() if not name.startswith(("_", "."))]

    def last_child(self, pattern: str) -> str | None:
        """Return the lexicographically last child name matching a glob pattern, without fetching the others."""
        matches = self._file_system.globStatus((self / pattern)._hadoop_path)
        return matches[-1].getPath().getName() if matches else None

    def temporary_children(self) -> list["Location"]:
        """List temporary subfolders, whether in use by running jobs or orphaned by killed jobs."""
        return [self / name for name in self._names() if name.startswith(_TEMP_PREFIX)]

    def make_folder(self) -> "Location":
        """Create this folder and its parents if they are missing."""
        self._file_system.mkdirs(self._hadoop_path)
        return self

    def move_to(self, target: "Location") -> None:
        """Rename this file or folder. Fails if the target already exists."""
        if target.exists():
            raise FileExistsError(target.path)
        if not self._file_system.rename(self._hadoop_path, target._hadoop_path):
            raise OSError(f"could not move {self} to {target}")

    def write_text(self, text: str) -> None:
        """Write a small text file. Fails if the file already exists."""
        self.write_bytes(text.encode())

    def publish_text(self, text: str) -> None:
        """Like ``write_text``, but atomic: readers never see a partially written file."""
        temp_file = Location(self.spark, self.path.rpartition("/")[0]).unique_child(
            "_draft-"
        )
        temp_file.write_text(text)
        temp_file.move_to(self)

    def write_bytes(self, content: bytes) -> None:
        """Write a small binary file. Fails if the file already exists."""
        stream = self._file_system.create(self._hadoop_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def read_text(self) -> str:
        """Read a small file as text."""
        return self.read_bytes().decode()

    def read_bytes(self) -> bytes:
        """Read a small file as bytes."""
        stream = self._file_system.open(self._hadoop_path)
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    @contextmanager
    def temporary_child(self) -> Iterator["Location"]:
        """Yield a new hidden subfolder and delete it on exit. The library never deletes any other path."""
        folder = self.unique_child(_TEMP_PREFIX)
        try:
            yield folder
        finally:
            folder._file_system.delete(folder._hadoop_path, True)

    def _names(self) -> list[str]:
        statuses = (
            self._file_system.listStatus(self._hadoop_path) if self.exists() else []
        )
        return sorted(status.getPath().getName() for status in statuses)

    @cached_property
    def _hadoop_path(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _file_system(self):
        return self._hadoop_path.getFileSystem(self.spark._jsc.hadoopConfiguration())


PathArgument = str | PathLike | Location


def escape_glob(path: str) -> str:
    """Escape glob metacharacters, since Spark readers interpret paths as glob patterns."""
    return re.sub(r"[][{}*?\\]", r"\\\g<0>", path)
