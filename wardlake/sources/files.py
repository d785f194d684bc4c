"""Utilities for directories and small metadata files on any Hadoop-compatible file system."""

from __future__ import annotations

import json
import uuid
from dataclasses import dataclass
from functools import cached_property
from typing import Any

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Location:
    """A file system path accessed through the session's Hadoop configuration."""

    spark: SparkSession
    uri: str

    def __truediv__(self, child: str) -> Location:
        return Location(self.spark, f"{self.uri.rstrip('/')}/{child}")

    @cached_property
    def _path(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.uri)

    @cached_property
    def _fs(self):
        return self._path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    @property
    def name(self) -> str:
        return self.uri.rstrip("/").rpartition("/")[2]

    @property
    def parent(self) -> Location:
        return Location(self.spark, self.uri.rstrip("/").rpartition("/")[0])

    def absolute_uri(self) -> str:
        """Return the fully qualified URI, which resolves to the same path in any session."""
        return self._fs.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def make_folder(self) -> Location:
        self._fs.mkdirs(self._path)
        return self

    def children(self) -> list[str]:
        """Return sorted entry names, or ``[]`` if the directory is missing. Other errors propagate."""
        if not self.exists():
            return []
        # Concatenate in the JVM, since a Py4J round trip costs far more than listing an entry.
        jvm = self.spark._jvm
        statuses = self._fs.listStatus(self._path)
        paths = getattr(jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        joined_paths = (
            getattr(jvm, "scala.Predef").genericWrapArray(paths).mkString("\0")
        )
        return sorted(
            path.rpartition("/")[2] for path in joined_paths.split("\0") if path
        )

    def partition_values(self, column: str) -> list[str]:
        """Return the partition values from this directory's ``column=value`` subdirectories."""
        prefix = f"{column}="
        return [
            name.removeprefix(prefix)
            for name in self.children()
            if name.startswith(prefix)
        ]

    def unique_child(self, prefix: str) -> Location:
        """Return a unique child path with the given prefix."""
        return self / f"{prefix}-{uuid.uuid4().hex}"

    def move_to(self, target: Location) -> None:
        """Atomically rename this file or directory to ``target``, which must not exist."""
        if target.exists():
            raise FileExistsError(target.uri)
        self._fs.mkdirs(target._path.getParent())
        if not self._fs.rename(self._path, target._path):
            raise OSError(f"could not move {self.uri} to {target.uri}")

    def write_bytes(self, content: bytes) -> None:
        """Write a small file, failing if it already exists."""
        stream = self._fs.create(self._path, False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def write_json(self, document: dict[str, Any]) -> None:
        self.write_bytes(f"{json.dumps(document)}\n".encode())

    def publish_json(self, document: dict[str, Any]) -> None:
        """Write a JSON file atomically by staging and then renaming it."""
        staging_path = self.parent.unique_child("_staged")
        staging_path.write_json(document)
        staging_path.move_to(self)

    def read_json(self) -> dict[str, Any]:
        stream = self._fs.open(self._path)
        try:
            return json.loads(stream.readAllBytes())
        finally:
            stream.close()
