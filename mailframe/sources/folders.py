"""File utilities for any file system that Spark can write to."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark import SparkContext


class Folder:
    """A directory accessed with the application's Hadoop configuration and credentials."""

    def __init__(self, context: SparkContext, path: str):
        self._new_path = context._jvm.org.apache.hadoop.fs.Path
        self._path = self._new_path(path)
        self._files = self._path.getFileSystem(context._jsc.hadoopConfiguration())

    def exists(self, name: str = ".") -> bool:
        return self._files.exists(self._new_path(self._path, name))

    def size(self) -> int:
        """Return the total size in bytes of all files in the directory."""
        return self._files.getContentSummary(self._path).getLength()

    def location(self) -> tuple[str, str, str]:
        """Return the scheme, authority and path after resolving any mount table."""
        uri = self._files.resolvePath(self._path).toUri()
        return uri.getScheme(), uri.getAuthority() or "", uri.getPath()

    def qualified_path(self) -> str:
        """Return the absolute path, including the file system scheme."""
        return self._files.makeQualified(self._path).toString()

    def mounted_path(self) -> str | None:
        """Return the local path for Python file I/O, or None on HDFS or an object store."""
        scheme, _, path = self.qualified_path().partition(":")
        return path if scheme == "file" else None

    def last_name(self, pattern: str) -> str | None:
        """Return the lexicographically last name matching a glob pattern, or None."""
        matches = self._files.globStatus(self._new_path(self._path, pattern))
        return matches[len(matches) - 1].getPath().getName() if matches else None

    def read_text(self, name: str) -> str:
        stream = self._files.open(self._new_path(self._path, name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Write a new file atomically. An existing file is never overwritten."""
        temp_path = self._new_path(self._path, f".draft-{uuid.uuid4().hex}")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        target = self._new_path(self._path, name)
        if self._files.exists(target) or not self._files.rename(temp_path, target):
            raise FileExistsError(target.toString())

    def child_until_exit(self, prefix: str) -> str:
        """Create a uniquely named subdirectory that is deleted when the application exits."""
        child = self._make_child(prefix)
        self._files.deleteOnExit(child)
        return child.toString()

    @contextmanager
    def temporary_child(self, prefix: str) -> Iterator[str]:
        """Create a uniquely named subdirectory that is deleted when the context exits."""
        child = self._make_child(prefix)
        try:
            yield child.toString()
        finally:
            self._files.delete(child, True)

    def _make_child(self, prefix: str):
        child = self._new_path(self._path, f"{prefix}-{uuid.uuid4().hex}")
        self._files.mkdirs(child)
        return child
