"""Hadoop FileSystem helpers for basic file operations on any storage accessible to the Spark session."""

from __future__ import annotations

from contextlib import closing
from uuid import uuid4

from pyspark.sql import SparkSession


class Folder:
    """A folder on shared storage. Entry names are resolved relative to it."""

    def __init__(self, spark: SparkSession, path: str):
        self._to_path = spark._jvm.org.apache.hadoop.fs.Path
        hadoop_path = self._to_path(str(path))
        self._files = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._root = self._files.makeQualified(hadoop_path)
        self.uri: str = self._root.toString()

    @property
    def local_path(self) -> str | None:
        """The local filesystem path, or None if the folder is on other storage."""
        uri = self._root.toUri()
        return uri.getPath() if uri.getScheme() == "file" else None

    def _path(self, name: str):
        return self._to_path(self._root, name)

    def locate(self, name: str) -> str:
        """Resolve an entry name to a fully qualified URI. Fully qualified URIs are returned unchanged."""
        return self._path(name).toString()

    def exists(self, name: str = ".") -> bool:
        return self._files.exists(self._path(name))

    def require(self) -> Folder:
        """Return this folder, or raise FileNotFoundError if it does not exist."""
        if not self.exists():
            raise FileNotFoundError(f"No such folder: {self.uri}")
        return self

    def create(self, name: str = ".") -> None:
        self._files.mkdirs(self._path(name))

    def names(self, pattern: str) -> list[str]:
        """List the names of the entries that match a glob pattern."""
        return [
            match.getPath().getName()
            for match in self._files.globStatus(self._path(pattern)) or []
        ]

    def count(self, pattern: str) -> int:
        """Count the entries that match a glob pattern."""
        return len(self._files.globStatus(self._path(pattern)) or [])

    def last_name(self, pattern: str) -> str | None:
        """Return the lexicographically last file name that matches a glob pattern, or None if nothing matches."""
        matches = self._files.globStatus(self._path(pattern))
        return matches[len(matches) - 1].getPath().getName() if matches else None

    def read_text(self, name: str) -> str:
        with closing(self._files.open(self._path(name))) as stream:
            return bytes(stream.readAllBytes()).decode()

    def publish_text(self, name: str, text: str) -> None:
        """Create a text file atomically. Raise FileExistsError if it already exists."""
        temp_name = f"{name}.{uuid4().hex}.draft"
        with closing(self._files.create(self._path(temp_name), False)) as stream:
            stream.write(text.encode())
        self.rename(temp_name, name)

    def rename(self, name: str, new_name: str) -> None:
        """Rename an entry without overwriting an existing one."""
        if self.exists(new_name) or not self._files.rename(
            self._path(name), self._path(new_name)
        ):
            raise FileExistsError(f"Cannot create {self.locate(new_name)}")

    def new_subfolder(self, prefix: str) -> ManagedFolder:
        """Create an empty subfolder with a unique name."""
        name = f"{prefix}-{uuid4().hex}"
        self.create(name)
        return ManagedFolder(self.locate(name), self._files, self._path(name))


class ManagedFolder:
    """A folder created by this process. The library never deletes any other path."""

    def __init__(self, uri: str, filesystem, path):
        self.uri = uri
        self._files = filesystem
        self._path = path

    def remove(self) -> None:
        self._files.delete(self._path, True)
