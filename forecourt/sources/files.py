"""Helpers for small control files on any file system that Spark can access."""

from __future__ import annotations

import json
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any
from uuid import uuid4

from pyspark.sql import SparkSession


class Folder:
    """A directory on a Hadoop-compatible file system. Names are resolved relative to it."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._fs = self._hadoop_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def full_path(self) -> str:
        """Return the fully qualified path, which includes the scheme and is independent of the working directory."""
        return self._fs.makeQualified(self._at("")).toString()

    def exists(self, name: str = "") -> bool:
        """Return whether ``name`` exists. Defaults to checking the directory itself."""
        return self._fs.exists(self._at(name))

    def glob(self, pattern: str) -> list[str]:
        """Return the sorted relative paths that match a glob pattern."""
        depth = pattern.count("/") + 1
        paths = (
            status.getPath().toString()
            for status in self._fs.globStatus(self._at(pattern)) or ()
        )
        return sorted("/".join(path.split("/")[-depth:]) for path in paths)

    def last(self, pattern: str) -> str | None:
        """Return the last matching name in sort order, or None, without fetching the other matches from the JVM."""
        sorted_statuses = self._fs.globStatus(self._at(pattern))
        return sorted_statuses[-1].getPath().getName() if sorted_statuses else None

    def rename(self, name: str, new_name: str) -> None:
        """Move a file or directory. Raise ``FileExistsError`` instead of overwriting an existing one."""
        if self.exists(new_name) or not self._fs.rename(
            self._at(name), self._at(new_name)
        ):
            raise FileExistsError(
                f"cannot create {self.path}/{new_name}; is another job writing there?"
            )

    @contextmanager
    def temporary_subfolder(self) -> Iterator[str]:
        """Create a randomly named subdirectory, yield its path, and delete it on exit."""
        name = f"scratch-{uuid4().hex}"
        self._fs.mkdirs(self._at(name))
        try:
            yield f"{self.path}/{name}"
        finally:
            self._fs.delete(self._at(name), True)

    def read_json(self, name: str) -> Any:
        """Read and deserialize a JSON file."""
        stream = self._fs.open(self._at(name))
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def create_json(self, name: str, value: Any) -> None:
        """Atomically create a single-line JSON file, so that readers never see a partial write."""
        temp_name = f"_draft-{uuid4().hex}"
        stream = self._fs.create(self._at(temp_name), False)
        try:
            stream.write(bytearray(json.dumps(value), "utf-8"))
        finally:
            stream.close()
        self.rename(temp_name, name)

    def _at(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")
