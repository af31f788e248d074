"""Directory operations on any Hadoop-compatible file system."""

import json
import re
import time
from collections.abc import Iterator
from contextlib import closing, contextmanager
from functools import cached_property
from typing import Any
from uuid import uuid4

from py4j.java_gateway import JavaClass, JavaObject
from pyspark.sql import SparkSession

RETIRED = "_retired"


class ConcurrentWriteError(RuntimeError):
    """Raised when another writer has already published to the same path."""


class Folder:
    """A directory on storage shared by the whole cluster."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __truediv__(self, name: str) -> "Folder":
        child = Folder(self.spark, f"{self.path}/{name}")
        child._files = self._files
        return child

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def is_on_local_disk(self) -> bool:
        return self._files.getUri().getScheme() == "file"

    def create(self) -> None:
        self._files.mkdirs(self._path)

    def glob(self, pattern: str) -> list[str]:
        """Return the sorted paths that match ``pattern``, relative to this directory."""
        matches = self._java("org.apache.hadoop.fs.FileUtil").stat2Paths(
            self._files.globStatus((self / pattern)._path)
        )
        if not matches:
            return []
        # Fetch all paths from the JVM in a single Py4J call, formatted as "{path,path}".
        joined_paths = self._java("org.apache.commons.lang3.ArrayUtils").toString(
            matches
        )[1:-1]
        base_uri = matches[0].toString().rsplit("/", pattern.count("/") + 1)[0]
        return sorted(f",{joined_paths}".split(f",{base_uri}/")[1:])

    def partition_values(self, column: str) -> list[str]:
        """Return the values of the ``column=value`` subdirectories, in ascending order.

        Any other non-hidden entry raises ``ValueError``, so a table with another layout is never treated as empty.
        """
        entries = self.glob("[^_.]*")
        if unexpected := [
            entry for entry in entries if not entry.startswith(f"{column}=")
        ]:
            raise ValueError(
                f"{self.path} holds {unexpected[0]}, so it is no table of {column}=... folders"
            )
        return [entry.removeprefix(f"{column}=") for entry in entries]

    def size(self) -> int:
        """Return the total size in bytes of all files under this directory."""
        return self._files.getContentSummary(self._path).getLength()

    def row_group_sizes(self, file_name: str) -> list[int]:
        """Return the row count of each row group in a Parquet file, or an empty list if there is no such file."""
        path = (self / file_name)._path
        if not self._files.isFile(path):
            return []
        footer = self._java("org.apache.parquet.hadoop.ParquetFileReader").readFooter(
            self._files.getConf(), path
        )
        return [row_group.getRowCount() for row_group in footer.getBlocks()]

    def write_file(self, name: str, content: bytes) -> str:
        """Atomically write a small new file to this directory and return its fully qualified URI."""
        temp_file = self / f"_draft-{uuid4().hex}"
        target = self / name
        with closing(self._files.create(temp_file._path)) as stream:
            stream.write(content)
        temp_file._rename(target)
        return self._files.makeQualified(target._path).toString()

    def write_json(self, name: str, value: Any) -> None:
        self.write_file(name, json.dumps(value).encode())

    def read_json(self, name: str) -> Any:
        with closing(self._files.open((self / name)._path)) as stream:
            return json.loads(stream.readAllBytes())

    def stamp(self, pattern: str) -> None:
        """Give the matching files strictly increasing modification times, starting now, in natural sort order."""
        mtime_ms = 0
        for name in sorted(
            self.glob(pattern),
            key=lambda name: re.sub(r"\d+", lambda match: match[0].zfill(12), name),
        ):
            mtime_ms = max(mtime_ms + 1, time.time_ns() // 10**6)
            self._files.setTimes((self / name)._path, mtime_ms, -1)

    @contextmanager
    def staging(self) -> Iterator["Folder"]:
        """Yield a staging subdirectory that Spark readers ignore. Anything left unpublished is deleted on exit."""
        staged = self / f"_staging-{uuid4().hex}"
        try:
            yield staged
        finally:
            self._files.delete(staged._path, True)

    def temporary(self) -> "TemporaryFolder":
        """Create a temporary subdirectory that is deleted when it is released or the application exits."""
        return TemporaryFolder(self)

    def publish_as(self, target: "Folder") -> None:
        """Atomically rename this directory to ``target``, so that readers never see a partial write."""
        self._rename(target)

    def retire(self, name: str) -> None:
        """Archive an obsolete subdirectory under ``_retired``, which readers do not list."""
        (self / name)._rename(self / f"{RETIRED}/{name}")

    def _rename(self, target: "Folder") -> None:
        self._files.mkdirs(target._path.getParent())
        renamed = not target.exists() and self._files.rename(self._path, target._path)
        # If the target was created concurrently, Hadoop moves the source inside it and still reports success.
        if not renamed or (target / self.path.rpartition("/")[2]).exists():
            raise ConcurrentWriteError(f"could not publish {target.path}")

    def _java(self, name: str) -> JavaClass:
        return JavaClass(name, self.spark.sparkContext._gateway._gateway_client)

    @cached_property
    def _path(self) -> JavaObject:
        return self._java("org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _files(self) -> JavaObject:
        return self._path.getFileSystem(
            self.spark.sparkContext._jsc.hadoopConfiguration()
        )


class TemporaryFolder(Folder):
    """A temporary directory with a unique name, so that deleting it never removes unrelated files."""

    def __init__(self, parent: Folder):
        super().__init__(parent.spark, f"{parent.path}/tillwatch-{uuid4().hex}")
        self.create()
        self._files.deleteOnExit(self._path)

    def release(self) -> None:
        self._files.delete(self._path, True)
        self._files.cancelDeleteOnExit(self._path)
