"""Directory operations on any file system that Spark is configured to use."""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

_WRITER = "_writer"


def read_partitions(
    spark: SparkSession, schema: StructType, base_path: str, paths: Sequence[str]
) -> DataFrame:
    """Read zero or more partitions of a Parquet table, with columns in schema order."""
    options = {"basePath": base_path} if paths else {}
    return (
        spark.read.schema(schema)
        .options(**options)
        .parquet(*paths)
        .select(schema.names)
    )


class Folder:
    """Lightweight file operations relative to a base path. Spark writes the data itself."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        self._context = spark.sparkContext
        self._hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
        hadoop_conf = spark.sparkContext._jsc.hadoopConfiguration()
        self._files = self._hadoop_path(self.path).getFileSystem(hadoop_conf)

    def __truediv__(self, name: str) -> str:
        return f"{self.path}/{name}"

    def exists(self, name: str = "") -> bool:
        return self._files.exists(self._locate(name))

    def qualified_path(self) -> str:
        """Return the absolute path with its scheme, so it resolves the same way on every node."""
        return self._files.makeQualified(self._locate("")).toString()

    def is_local(self) -> bool:
        return self._files.getUri().getScheme() == "file"

    def file_size(self) -> int | None:
        """Return the size in bytes if the path is a file, otherwise None."""
        path = self._locate("")
        return (
            self._files.getFileStatus(path).getLen()
            if self._files.isFile(path)
            else None
        )

    def create(self, name: str = "") -> None:
        self._files.mkdirs(self._locate(name))

    def names(self, name: str = "") -> list[str]:
        """Return the sorted entry names in a subdirectory, excluding those hidden from Spark."""
        if not self.exists(name):
            return []
        entries = (
            status.getPath().getName()
            for status in self._files.listStatus(self._locate(name))
        )
        return sorted(entry for entry in entries if not entry.startswith(("_", ".")))

    def publish(self, staging_name: str, name: str) -> bool:
        """Rename staged output to ``name``. If the target exists, do nothing and return False."""
        target = self._locate(name)
        if self._files.exists(target):
            return False
        self._files.mkdirs(target.getParent())
        if not self._files.rename(self._locate(staging_name), target):
            raise OSError(f"could not rename {self / staging_name} to {self / name}")
        return True

    @contextmanager
    def draft(self) -> Iterator[str]:
        """Yield a unique hidden staging name, and delete anything left under it on exit."""
        name = f"_draft-{uuid.uuid4().hex}"
        try:
            yield name
        finally:
            self._files.delete(self._locate(name), True)

    def read_text(self, name: str) -> str:
        stream = self._files.open(self._locate(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> bool:
        """Create a small text file atomically. Return False if it already exists."""
        with self.draft() as staging_name:
            stream = self._files.create(self._locate(staging_name), False)
            try:
                stream.write(text.encode())
            finally:
                stream.close()
            return self.publish(staging_name, name)

    def claim(self) -> None:
        """Register the current stream as the directory's only writer, or raise if another owns it.

        A stream with a new checkpoint restarts its batch IDs at 0. In another stream's directory,
        its batches would be mistaken for retries and discarded.
        """
        query_id = self._context.getLocalProperty("sql.streaming.queryId")
        writer = f"stream {query_id}" if query_id else "a batch job"
        if not self.exists(_WRITER):
            self.publish_text(_WRITER, writer)
        if (owner := self.read_text(_WRITER)) != writer:
            raise RuntimeError(
                f"{self.path} holds the batches of {owner}, not of {writer};"
                " go on from the old workspace, or write to a new folder"
            )

    def _locate(self, name: str):
        return self._hadoop_path(self / name)
