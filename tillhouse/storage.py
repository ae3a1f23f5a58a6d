"""Manage folders and small marker files on any file system available to the Spark session."""

from __future__ import annotations

import json
import re
import string
import uuid
from functools import cached_property
from typing import Any
from urllib.parse import quote

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


def to_arrow_uri(uri: str) -> str:
    """Convert a Spark URI to the format that Arrow file systems expect."""
    return re.sub(r"^s3[an]:", "s3:", quote(uri, safe=string.punctuation))


class SharedPath:
    """A path accessed through the session's Hadoop client, so it resolves as it does in Spark."""

    def __init__(self, spark: SparkSession, location: str):
        self._spark = spark
        self.location = str(location).rstrip("/")

    def __truediv__(self, name: str) -> SharedPath:
        return SharedPath(self._spark, f"{self.location}/{name}")

    @cached_property
    def _path(self):
        return getattr(self._spark._jvm, "org.apache.hadoop.fs.Path")(self.location)

    @cached_property
    def _files(self):
        return self._path.getFileSystem(self._spark._jsc.hadoopConfiguration())

    def absolute(self) -> str:
        """Return the fully qualified location, including its scheme."""
        return self._files.makeQualified(self._path).toString()

    def uri(self) -> str:
        """Return the fully qualified, percent-encoded URI, as reported by file scans."""
        return self._files.makeQualified(self._path).toUri().toString()

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def names(self) -> list[str]:
        """Return sorted entry names, excluding dotfiles, or an empty list for a missing folder."""
        if not self.exists():
            return []
        entries = (
            status.getPath().getName() for status in self._files.listStatus(self._path)
        )
        return sorted(name for name in entries if not name.startswith("."))

    def size(self) -> int:
        """Return the total size in bytes of all files at or under this path."""
        return (
            self._files.getContentSummary(self._path).getLength()
            if self.exists()
            else 0
        )

    def modified_at(self) -> float | None:
        """Return the modification time in epoch seconds, or None if the path does not exist."""
        try:
            return self._files.getFileStatus(self._path).getModificationTime() / 1000
        except Py4JJavaError:
            if self.exists():
                raise
            return None

    def make_folder(self) -> SharedPath:
        if not self._files.mkdirs(self._path):
            raise OSError(f"cannot create the folder {self.location}")
        return self

    def create_if_absent(self) -> bool:
        """Create an empty file if none exists. Return True if this call created it."""
        try:
            return self._files.createNewFile(self._path)
        except Py4JJavaError:
            if not self.exists():
                raise
            return False

    def touch(self) -> None:
        """Write an empty file at this path, overwriting any existing file."""
        self._files.create(self._path, True).close()

    def move_to(self, target: SharedPath) -> None:
        if not self._files.rename(self._path, target._path):
            raise OSError(f"cannot move {self.location} to {target.location}")

    def write_json(self, value: Any) -> None:
        """Create this JSON file atomically by writing a temporary file and renaming it."""
        folder = self.location.rpartition("/")[0]
        temp_path = SharedPath(self._spark, f"{folder}/.draft-{uuid.uuid4().hex}")
        stream = self._files.create(temp_path._path, False)
        try:
            stream.write(json.dumps(value).encode())
        finally:
            stream.close()
        temp_path.move_to(self)

    def read_json(self) -> Any:
        stream = self._files.open(self._path)
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()


class OwnedPath(SharedPath):
    """A path created by this process. Only owned paths can be deleted."""

    @classmethod
    def new_folder(cls, parent: SharedPath, prefix: str) -> OwnedPath:
        """Create a uniquely named folder under ``parent``."""
        return cls(
            parent._spark, f"{parent.location}/{prefix}-{uuid.uuid4().hex}"
        ).make_folder()

    @classmethod
    def claim(cls, path: SharedPath) -> OwnedPath | None:
        """Create ``path`` as an empty file, or return None if it already exists."""
        return cls(path._spark, path.location) if path.create_if_absent() else None

    def __truediv__(self, name: str) -> OwnedPath:
        return OwnedPath(self._spark, f"{self.location}/{name}")

    def remove(self) -> None:
        self._files.delete(self._path, True)

    def remove_at_exit(self) -> None:
        self._files.deleteOnExit(self._path)
