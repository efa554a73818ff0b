"""Small-file access through the session's Hadoop file systems, so any path Spark can read works here."""

import re
from collections.abc import Iterator
from hashlib import blake2b
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import SparkSession


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that Spark's readers treat the path literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


class FileEntry(NamedTuple):
    """File metadata from a directory listing."""

    path: str
    modified_ms: int
    size: int

    @property
    def identity(self) -> int:
        """A 64-bit hash of the file's metadata that changes when the file is overwritten."""
        digest = blake2b(
            f"{self.modified_ms} {self.size} {self.path}".encode(), digest_size=8
        ).digest()
        return int.from_bytes(digest, signed=True)


class Location:
    """A file or folder on a local disk, HDFS or an object store."""

    def __init__(self, spark: SparkSession, path: str):
        self._jvm = spark._jvm
        self._as_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._path = self._as_path(path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def is_file(self) -> bool:
        return self._files.getFileStatus(self._path).isFile()

    def files(self) -> Iterator[FileEntry]:
        """Yield this file, or every file under this folder recursively, including hidden and empty files."""
        listing = self._files.listFiles(self._path, True)
        while listing.hasNext():
            status = listing.next()
            yield FileEntry(
                status.getPath().toString(),
                status.getModificationTime(),
                status.getLen(),
            )

    def fingerprint(self) -> str:
        """Return a string that changes when this file is replaced or files are added to or removed from this folder."""
        summary = self._files.getContentSummary(self._path)
        status = self._files.getFileStatus(self._path)
        return f"{self.qualified()} {status.getModificationTime()} {summary.getFileCount()} {summary.getLength()}"

    def copy_to(self, target: "Location") -> None:
        """Copy this file to ``target`` without overwriting an existing file."""
        file_util = getattr(self._jvm, "org.apache.hadoop.fs.FileUtil")
        file_util.copy(
            self._files,
            self._path,
            target._files,
            target._path,
            False,
            False,
            self._files.getConf(),
        )

    def uri(self) -> str:
        """Return the :meth:`qualified` path as an encoded URI, the form in which Spark reports a row's source file."""
        return (
            self._files.makeQualified(self._path)
            .toUri()
            .toString()
            .replace(":///", ":/")
        )

    def qualified(self) -> str:
        """Return the fully qualified path, including its scheme."""
        return self._files.makeQualified(self._path).toString()

    def names(self, pattern: str) -> list[str]:
        """Return the names of the folder's entries that match a glob pattern, in ascending order."""
        return [entry.getPath().getName() for entry in self._matches(pattern)]

    def last_name(self, pattern: str) -> str | None:
        """Return the last of :meth:`names` without fetching the others, or ``None`` if nothing matches."""
        entries = self._matches(pattern)
        return entries[-1].getPath().getName() if entries else None

    def read_text(self) -> str:
        stream = self._files.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        self.create(text.encode())

    def create(self, content: bytes) -> None:
        """Create the file atomically. An existing file is never overwritten."""
        temp_path = self._path.suffix(f".{uuid4().hex}.draft")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if self.exists() or not self._files.rename(temp_path, self._path):
            raise FileExistsError(self.qualified())

    def _matches(self, pattern: str):
        return (
            self._files.globStatus(
                self._as_path(f"{escape_glob(self._path.toString())}/{pattern}")
            )
            or []
        )


class TemporaryFolder(Location):
    """A new, uniquely named folder under ``parent`` that is deleted on application exit, if not earlier.

    These are the only folders that this library ever deletes.
    """

    def __init__(self, spark: SparkSession, parent: str):
        self.path = f"{parent}/step_{uuid4().hex}"
        super().__init__(spark, self.path)
        self._files.mkdirs(self._path)
        self._files.deleteOnExit(self._path)

    def remove(self) -> None:
        self._files.delete(self._path, True)
        self._files.cancelDeleteOnExit(self._path)
