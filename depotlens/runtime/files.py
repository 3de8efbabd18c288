"""Folder operations for any Hadoop-compatible file system."""

from __future__ import annotations

from contextlib import closing

from pyspark.sql import SparkSession

# File systems where renaming a folder is a metadata-only operation.
CHEAP_RENAME_SCHEMES = ("file", "hdfs")


class Folder:
    """A folder that may not exist yet, addressed by path or URI."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path)
        self._path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._location = self._path_class(self.path)
        self._system = self._location.getFileSystem(spark._jsc.hadoopConfiguration())

    @property
    def name(self) -> str:
        return self._location.getName()

    @property
    def full_path(self) -> str:
        """The fully qualified path, regardless of how the folder was addressed."""
        return self._system.makeQualified(self._location).toString()

    @property
    def uri(self) -> str:
        return self._system.makeQualified(self._location).toUri().toString()

    def create(self) -> Folder:
        self._system.mkdirs(self._location)
        return self

    def entries(self) -> list[str]:
        """List the names of the files and folders directly under this folder."""
        if not self._system.exists(self._location):
            return []
        return [
            status.getPath().getName()
            for status in self._system.listStatus(self._location)
        ]

    def matching(self, pattern: str) -> list[str]:
        """List paths under this folder matching a glob pattern, which may span several levels."""
        depth = pattern.count("/") + 1
        statuses = (
            self._system.globStatus(self._path_class(self._location, pattern)) or []
        )
        relative_parts = (
            status.getPath().toString().split("/")[-depth:] for status in statuses
        )
        return sorted("/".join([self.path, *parts]) for parts in relative_parts)

    def contains(self, name: str) -> bool:
        return self._system.exists(self._path_class(self._location, name))

    def touch(self, name: str) -> None:
        """Create an empty file in this folder. Fails if the file already exists."""
        self.write(name, b"")

    def write(self, name: str, content: bytes) -> None:
        """Write a small file to this folder. Fails if the file already exists."""
        with closing(
            self._system.create(self._path_class(self._location, name), False)
        ) as stream:
            stream.write(content)

    def read(self, name: str) -> bytes | None:
        """Return the contents of a small file in this folder, or None if it does not exist."""
        if not self.contains(name):
            return None
        with closing(
            self._system.open(self._path_class(self._location, name))
        ) as stream:
            return bytes(stream.readAllBytes())

    def size_in_bytes(self) -> int:
        return self._system.getContentSummary(self._location).getLength()

    def moves_cheaply_to(self, target: Folder) -> bool:
        uri = self._system.getUri()
        return uri.getScheme() in CHEAP_RENAME_SCHEMES and uri.equals(
            target._system.getUri()
        )

    def move_to(self, target: Folder) -> None:
        self._system.mkdirs(target._location.getParent())
        if not self._system.rename(self._location, target._location):
            raise OSError(f"cannot move {self.path} to {target.path}")
