"""Helpers for directories and small state files on any Hadoop-compatible file system."""

from __future__ import annotations

import json
import uuid
from bisect import bisect_left
from typing import Any

from pyspark.sql import SparkSession


class ConcurrentWriteError(RuntimeError):
    """Another writer has committed since this one started."""


class Folder:
    """A directory on a Hadoop file system, which is resolved from the path's scheme."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._jvm = spark._jvm
        self._to_path = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        self._system = self._to_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def _child(self, name: str):
        return self._to_path(f"{self.path}/{name}")

    @property
    def qualified(self) -> str:
        """The absolute path with its scheme and authority."""
        return self._system.makeQualified(self._to_path(self.path)).toString()

    @property
    def uri(self) -> str:
        """The qualified path, percent-encoded for non-Hadoop readers."""
        return (
            self._system.makeQualified(self._to_path(self.path)).toUri().toASCIIString()
        )

    def exists(self, name: str) -> bool:
        return self._system.exists(self._child(name))

    def glob(self, pattern: str) -> set[str]:
        """Return the relative paths matching ``pattern``, fetched as one string to avoid a JVM call per path."""
        matches = self._system.globStatus(self._child(pattern))
        if not matches:
            return set()
        paths = getattr(self._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(matches)
        listing = (
            getattr(self._jvm, "scala.Predef").genericWrapArray(paths).mkString("\n")
        )
        return {
            "/".join(path.split("/")[-pattern.count("/") - 1 :])
            for path in listing.splitlines()
        }

    def read(self, name: str) -> bytes:
        stream = self._system.open(self._child(name))
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def publish(self, name: str, content: bytes) -> None:
        """Create a file atomically by renaming a temporary file. An existing file is never overwritten."""
        temp_path = self._child(f"_draft-{uuid.uuid4().hex}")
        target_path = self._child(name)
        stream = self._system.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if self._system.exists(target_path) or not self._system.rename(
            temp_path, target_path
        ):
            raise ConcurrentWriteError(
                f"{self.path}/{name} was written by someone else"
            )


class OwnedFolder(Folder):
    """A randomly named directory created by this run. The library never deletes any other kind."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        self.name = prefix + uuid.uuid4().hex
        super().__init__(spark, f"{parent.rstrip('/')}/{self.name}")

    def discard(self) -> None:
        self._system.delete(self._to_path(self.path), True)

    def discard_on_exit(self) -> None:
        self._system.mkdirs(self._to_path(self.path))
        self._system.deleteOnExit(self._to_path(self.path))


class VersionedDocument:
    """A small JSON document stored as one file per version. The highest version is current."""

    def __init__(self, spark: SparkSession, path: str):
        self._folder = Folder(spark, path)

    def latest(self) -> tuple[int, dict[str, Any]]:
        """Return the latest version number and its document, or ``(0, {})`` before the first write.

        Versions are contiguous, so exponential search finds the latest without listing the directory.
        """
        upper_bound = 1
        while self._has(upper_bound):
            upper_bound *= 2
        version = (
            bisect_left(
                range(upper_bound),
                True,
                lo=upper_bound // 2 + 1,
                key=lambda v: not self._has(v),
            )
            - 1
        )
        return version, self.read(version) if version else {}

    def read(self, version: int | None = None) -> dict[str, Any]:
        """Read the given version of the document, defaulting to the latest."""
        return (
            self.latest()[1]
            if version is None
            else json.loads(self._folder.read(f"{version:010d}.json"))
        )

    def write(self, document: dict[str, Any], after: int | None = None) -> None:
        """Write a new version. If ``after`` is given, fail if a later version already exists."""
        base_version = self.latest()[0] if after is None else after
        self._folder.publish(
            f"{base_version + 1:010d}.json",
            json.dumps(document, indent=1, default=str).encode(),
        )

    def _has(self, version: int) -> bool:
        return self._folder.exists(f"{version:010d}.json")
