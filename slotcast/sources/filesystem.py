"""Hadoop file system operations that Spark's readers and writers don't provide."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


class FileSystem:
    """Wrapper around the Hadoop file system for a given path. Used only for listings and small control files."""

    def __init__(self, spark: SparkSession, path: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._path(path).getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self, path: str) -> bool:
        return self._fs.exists(self._path(path))

    def qualify(self, path: str) -> str:
        """Return the fully qualified path, including its scheme."""
        return self._fs.makeQualified(self._path(path)).toString()

    def glob(self, pattern: str) -> list[str]:
        """Return the paths matching a glob pattern, in sorted order."""
        return [
            status.getPath().toString()
            for status in self._fs.globStatus(self._path(pattern)) or ()
        ]

    def last(self, pattern: str) -> str | None:
        """Return the last matching path in sort order, or None if nothing matches."""
        matches = self._fs.globStatus(self._path(pattern))
        return matches[len(matches) - 1].getPath().toString() if matches else None

    def read_text(self, path: str) -> str:
        stream = self._fs.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, path: str, text: str) -> None:
        """Create a text file atomically. An existing file is never overwritten."""
        temp_path = f"{path.rpartition('/')[0]}/_draft-{uuid.uuid4().hex}"
        stream = self._fs.create(self._path(temp_path), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.rename(temp_path, path)

    def rename(self, source: str, target: str) -> None:
        """Rename a file or folder. The target must not exist."""
        destination = self._path(target)
        if self._fs.exists(destination):
            raise FileExistsError(target)
        self._fs.mkdirs(destination.getParent())
        if not self._fs.rename(self._path(source), destination):
            raise OSError(f"Could not rename {source} to {target}")

    def make_folder(self, path: str) -> None:
        self._fs.mkdirs(self._path(path))

    @contextmanager
    def work_folder(self, parent: str) -> Iterator[str]:
        """Yield a new staging folder that is hidden from Spark's readers, and delete it on exit."""
        staging_dir = f"{parent}/_work-{uuid.uuid4().hex}"
        self.make_folder(staging_dir)
        try:
            yield staging_dir
        finally:
            self._fs.delete(self._path(staging_dir), True)

    def make_temporary_folder(self, path: str) -> None:
        """Create a folder that is removed when the application ends. It must not exist yet."""
        if self.exists(path):
            raise FileExistsError(path)
        self.make_folder(path)
        self._fs.deleteOnExit(self._path(path))
