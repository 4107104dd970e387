"""Hadoop file system operations that DataFrame readers and writers do not expose."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


class Folder:
    """A path on any file system available to the session, accessed with the session's credentials."""

    def __init__(self, spark: SparkSession, path: str):
        self._path_type = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._path = self._path_type(path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def matches(self) -> bool:
        """Return whether this path, treated as a glob pattern, matches anything."""
        return bool(self._files.globStatus(self._path))

    def is_file(self) -> bool:
        return self._files.isFile(self._path)

    def holds(self, other: Folder) -> bool:
        """Return whether ``other`` is this path or one of its descendants."""
        return other._address().startswith(self._address())

    def size(self) -> int:
        """Return the total size in bytes of the file or directory tree."""
        return self._files.getContentSummary(self._path).getLength()

    def finished_children(self, pattern: str) -> list[str]:
        """List the names of matching subdirectories that have a ``_SUCCESS`` commit marker."""
        markers = (
            self._files.globStatus(self._path_type(self._path, f"{pattern}/_SUCCESS"))
            or []
        )
        return [marker.getPath().getParent().getName() for marker in markers]

    def _address(self) -> str:
        return f"{self._files.makeQualified(self._path).toString().rstrip('/')}/"


class TempFolder(Folder):
    """A directory with a unique random name. Only this class supports deletion, which protects pre-existing data."""

    def __init__(self, spark: SparkSession, parent_dir: str, prefix: str):
        self.name = f"{prefix}-{uuid.uuid4().hex}"
        self.path = f"{parent_dir.rstrip('/')}/{self.name}"
        super().__init__(spark, self.path)

    def remove(self) -> None:
        self._files.cancelDeleteOnExit(self._path)
        self._files.delete(self._path, True)

    def remove_at_exit(self) -> None:
        self._files.deleteOnExit(self._path)
