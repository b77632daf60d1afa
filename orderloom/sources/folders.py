"""Directory access on any file system Spark supports: HDFS, an object store or a local disk."""

from __future__ import annotations

import logging
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass

from pyspark.sql import SparkSession

_log = logging.getLogger(__name__)

_FINISHED = "_FINISHED"
_VERSION_NAME_PATTERN = re.compile(r"v(\d+)-([a-z]+)(?:-([\w.-]+))?")


class Folder:
    """A thin wrapper around the Hadoop FileSystem API."""

    def __init__(self, spark: SparkSession, path: str):
        sc = spark.sparkContext
        self.path = path
        self._jvm = sc._jvm
        self._path = getattr(self._jvm, "org.apache.hadoop.fs.Path")(path)
        self._fs = self._path.getFileSystem(sc._jsc.hadoopConfiguration())

    def uri(self) -> str:
        """Return the fully qualified URI, which is interpreted the same way on every node."""
        return self._fs.makeQualified(self._path).toUri().toASCIIString()

    def names(self) -> list[str]:
        if not self._fs.exists(self._path):
            return []
        # Concatenate the paths in the JVM to avoid one Py4J call per entry.
        paths = getattr(self._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(
            self._fs.listStatus(self._path)
        )
        listing = (
            getattr(self._jvm, "scala.Predef").genericWrapArray(paths).mkString("\0")
        )
        return sorted(path.rpartition("/")[2] for path in listing.split("\0") if path)

    def holds(self, name: str) -> bool:
        return self._fs.exists(self._path.suffix(f"/{name}"))

    def size(self) -> int:
        """Return the total size in bytes of the file or directory tree at this path."""
        return self._fs.getContentSummary(self._path).getLength()

    def create(self) -> None:
        self._fs.mkdirs(self._path)

    def create_temporary(self) -> None:
        """Create the directory and mark it for deletion on application exit. It must not already exist."""
        if self._fs.exists(self._path):
            raise FileExistsError(self._path.toString())
        self.create()
        self._fs.deleteOnExit(self._path)

    def remove_temporary(self) -> None:
        """Delete the directory immediately if this application created it with ``create_temporary``."""
        if self._fs.cancelDeleteOnExit(self._path):
            self._fs.delete(self._path, True)

    def touch(self, name: str) -> None:
        self.write(name, b"")

    def read(self, name: str) -> bytes:
        stream = self._fs.open(self._path.suffix(f"/{name}"))
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def write(self, name: str, content: bytes) -> None:
        """Create a small file. It must not already exist."""
        stream = self._fs.create(self._path.suffix(f"/{name}"), False)
        try:
            stream.write(content)
        finally:
            stream.close()


@dataclass(frozen=True, order=True)
class Version:
    number: int
    action: str
    tag: str | None
    name: str

    @classmethod
    def named(cls, name: str) -> Version | None:
        match = _VERSION_NAME_PATTERN.fullmatch(name)
        return match and cls(int(match[1]), match[2], match[3], name)


class VersionedFolder:
    """Immutable, numbered version directories, each visible only once its commit marker is written.

    Nothing is overwritten, renamed or deleted, so committed versions survive a crash at any point,
    even on an object store. Concurrent writers are not supported.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self._folder = Folder(spark, path)

    def path_of(self, version: Version) -> str:
        return f"{self.path}/{version.name}"

    def finished(self) -> Iterator[Version]:
        """Iterate over the committed versions, newest first."""
        return filter(self._is_finished, reversed(self._started()))

    def newest(self) -> Version | None:
        return next(self.finished(), None)

    def tagged(self, tag: str | None) -> Version | None:
        """Return the first version committed with ``tag``, or None."""
        candidates = (
            []
            if tag is None
            else [version for version in self._started() if version.tag == tag]
        )
        return next(filter(self._is_finished, candidates), None)

    def publish(
        self, write: Callable[[str], object], action: str, tag: str | None = None
    ) -> Version:
        """Write and commit the next version, or return the version already committed with ``tag``."""
        if existing := self.tagged(tag):
            _log.info("kept %s", self.path_of(existing))
            return existing
        return self.add(write, action, tag)

    def add(
        self, write: Callable[[str], object], action: str, tag: str | None
    ) -> Version:
        """Call ``write`` with the next version's path and commit it, even if ``tag`` has been used before."""
        number = max((version.number for version in self._started()), default=0) + 1
        name = f"v{number:06d}-{action}" + ("" if tag is None else f"-{tag}")
        if not (version := Version.named(name)):
            raise ValueError(
                f"a tag may hold letters, digits, '_', '.' and '-' only, not {tag!r}"
            )
        write(self.path_of(version))
        self._folder.touch(f"{name}/{_FINISHED}")
        _log.info("wrote %s", self.path_of(version))
        return version

    def _started(self) -> list[Version]:
        return sorted(filter(None, map(Version.named, self._folder.names())))

    def _is_finished(self, version: Version) -> bool:
        return self._folder.holds(f"{version.name}/{_FINISHED}")
