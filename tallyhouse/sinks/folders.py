"""Folder listing and small JSON metadata files on any file system that Spark can read."""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator
from typing import Any

from pyspark.sql import SparkSession


class Folder:
    """A folder on a Hadoop-compatible file system."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = path.rstrip("/")
        self._spark = spark
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._root = self._hadoop_path(self.path)
        self._files = self._root.getFileSystem(spark._jsc.hadoopConfiguration())

    @property
    def qualified(self) -> str:
        """The fully qualified path, including the file system scheme, as a catalog requires."""
        return self._files.makeQualified(self._root).toString()

    def names(self, subfolder: str = ".") -> list[str]:
        """Return the sorted entry names, excluding those that Spark treats as hidden."""
        return sorted(self.entries(subfolder))

    def entries(self, subfolder: str = ".") -> Iterator[str]:
        """Lazily yield the names of non-hidden entries, in arbitrary order."""
        folder = self._hadoop_path(self._root, subfolder)
        if self._files.exists(folder):
            for entry in self._files.listStatus(folder):
                if not (name := entry.getPath().getName()).startswith(("_", ".")):
                    yield name

    def has(self, name: str) -> bool:
        return self._files.exists(self._hadoop_path(self._root, name))

    def read_note(self, name: str) -> Any:
        """Read a JSON metadata file, or return None if it does not exist."""
        if not self.has(name):
            return None
        stream = self._files.open(self._hadoop_path(self._root, name))
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def write_note(self, name: str, content: Any) -> None:
        """Write or overwrite a JSON metadata file, renaming a temp file to avoid partial writes."""
        temp_path = self._hadoop_path(self._root, f"_draft-{uuid.uuid4().hex}")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(json.dumps(content).encode())
        finally:
            stream.close()
        hadoop = self._spark._jvm.org.apache.hadoop.fs
        options = self._spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
        options[0] = hadoop.Options.Rename.OVERWRITE
        context = hadoop.FileContext.getFileContext(
            self._files.getUri(), self._files.getConf()
        )
        context.rename(temp_path, self._hadoop_path(self._root, name), options)


class ScratchFolder(Folder):
    """A randomly named temporary folder under `parent`; the only kind this package ever deletes."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str) -> None:
        super().__init__(spark, f"{parent.rstrip('/')}/{prefix}-{uuid.uuid4().hex}")
        self._files.mkdirs(self._root)
        self._files.deleteOnExit(self._root)

    def remove(self) -> None:
        self._files.delete(self._root, True)
        self._files.cancelDeleteOnExit(self._root)
