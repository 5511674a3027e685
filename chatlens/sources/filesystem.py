"""File listing and marker file I/O on any file system Spark supports (local, HDFS, S3, ...)."""

import copy
from collections.abc import Iterator

from pyarrow import fs
from pyspark.sql import SparkSession


class Location:
    """A path on a Hadoop-compatible file system. `str()` returns a path that Spark can read."""

    def __init__(self, spark: SparkSession, path: str):
        self._path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
        self._files = self._path.getFileSystem(
            spark.sparkContext._jsc.hadoopConfiguration()
        )

    def __str__(self) -> str:
        return self._path.toString()

    def __truediv__(self, name: str) -> "Location":
        child = copy.copy(self)
        child._path = self._path.suffix(f"/{name}")
        return child

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def is_file(self) -> bool:
        return self._files.isFile(self._path)

    def files(self) -> Iterator[tuple[str, int, int]]:
        """Recursively yield (path, size, mtime) for each non-hidden file at or under this path."""
        for status in self._files.listStatus(self._path):
            name = status.getPath().getName()
            if name.startswith((".", "_")) and "=" not in name:
                continue
            if status.isFile():
                yield status.getPath().toString(), status.getLen(), status.getModificationTime()
            else:
                yield from (self / name).files()

    def qualified(self) -> str:
        """Return the absolute path with its scheme, which resolves the same way on every node."""
        return self._files.makeQualified(self._path).toString()

    def contains(self, other: "Location") -> bool:
        """Return whether `other` is this path or one of its descendants."""
        return f"{other.qualified()}/".startswith(f"{self.qualified()}/")

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this directory."""
        return self._files.getContentSummary(self._path).getLength()

    def glob(self, pattern: str) -> list[str]:
        """Return the sorted paths under this directory that match the glob pattern."""
        matches = self._files.globStatus((self / pattern)._path) or []
        return sorted(match.getPath().toString() for match in matches)

    def write_text(self, text: str) -> None:
        self.write_bytes(text.encode())

    def write_bytes(self, data: bytes) -> None:
        """Create or overwrite a small file, creating parent directories as needed."""
        stream = self._files.create(self._path, True)
        try:
            stream.write(data)
        finally:
            stream.close()

    def read_text(self) -> str | None:
        """Return the contents of a small file, or None if it does not exist."""
        return self.read_bytes().decode() if self.exists() else None

    def read_bytes(self) -> bytes:
        stream = self._files.open(self._path)
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()


class OwnedFolder:
    """A directory created by this run. A run may only delete directories that it created."""

    def __init__(self, parent: Location, name: str):
        self._made = parent / name
        if self._made.exists():
            raise FileExistsError(str(self._made))
        self._made._files.mkdirs(self._made._path)

    def __str__(self) -> str:
        return str(self._made)

    def remove(self) -> None:
        self._made._files.delete(self._made._path, True)

    def remove_at_exit(self) -> None:
        self._made._files.deleteOnExit(self._made._path)


def resolve_arrow_path(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a qualified URI (local mount, HDFS, S3, GCS, Azure) to an Arrow file system and path."""
    scheme, _, rest = uri.partition(":")
    if scheme == "file":
        return fs.LocalFileSystem(), "/" + rest.lstrip("/")
    return fs.FileSystem.from_uri(f"s3:{rest}" if scheme == "s3a" else uri)
