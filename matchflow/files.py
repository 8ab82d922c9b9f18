"""Small-file I/O and listing operations on Spark's configured file system."""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Sequence
from contextlib import closing

from pyspark.sql import DataFrame, SparkSession


def input_files(df: DataFrame) -> Sequence[str]:
    """Return input paths, fetched from the JVM on access. ``df.inputFiles()`` eagerly fetches them one by one."""
    return df._jdf.inputFiles()


class Location:
    """A file or directory accessed using the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def qualified(self) -> str:
        """Return the absolute path with its scheme, so all readers resolve it to the same location."""
        return self._files.makeQualified(self._path).toString()

    def size(self) -> int:
        """Return the size in bytes, summed recursively for a directory."""
        return self._files.getContentSummary(self._path).getLength()

    def matches(self) -> list[str]:
        """Expand the path as a glob pattern and return the matches in sorted order."""
        return [
            status.getPath().toString()
            for status in self._files.globStatus(self._path) or ()
        ]

    def last_match(self) -> str | None:
        """Return the last glob match, if any, without fetching the others from the JVM."""
        statuses = self._files.globStatus(self._path)
        return statuses[len(statuses) - 1].getPath().toString() if statuses else None

    def read_text(self) -> str:
        with closing(self._files.open(self._path)) as stream:
            return bytes(stream.readAllBytes()).decode()

    def publish_text(self, text: str) -> None:
        """Write the file atomically. It must not already exist."""
        temp_file = Location(
            self._spark, f"{self._path.getParent().toString()}/_{uuid.uuid4().hex}"
        )
        with closing(self._files.create(temp_file._path, False)) as stream:
            stream.write(text.encode())
        if self.exists() or not self._files.rename(temp_file._path, self._path):
            temp_file.remove()
            raise FileExistsError(self._path.toString())

    def is_folder(self) -> bool:
        return self.exists() and self._files.getFileStatus(self._path).isDirectory()

    def write_chunks(self, chunks: Iterable[bytes]) -> None:
        """Write the file from a byte stream of any length. The file must not already exist."""
        with closing(self._files.create(self._path, False)) as stream:
            for chunk in chunks:
                stream.write(chunk)

    def move_to(self, path: str) -> None:
        """Rename within one file system. The target path must not already exist."""
        target = Location(self._spark, path)
        self._files.mkdirs(target._path.getParent())
        if target.exists() or not self._files.rename(self._path, target._path):
            raise OSError(f"Could not move {self._path.toString()} to {path}.")

    def remove(self) -> None:
        """Delete recursively. Only use this on paths that the caller named and created."""
        self._files.delete(self._path, True)
