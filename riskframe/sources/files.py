"""Path helpers for any Hadoop-compatible file system (HDFS, an object store or local disk)."""

from __future__ import annotations

import re
from collections.abc import Iterator
from contextlib import closing, contextmanager

from pyspark.sql import SparkSession

COMMIT_MARKER = "_COMMITTED"
_VERSION_DIGITS = 9


class Location:
    """A fully qualified path, accessed through the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        unqualified_path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
        self._fs = unqualified_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._path = self._fs.makeQualified(unqualified_path)
        self._text = self._path.toString()

    def __str__(self) -> str:
        return self._text

    def __truediv__(self, name: str) -> Location:
        return Location(self._spark, f"{self}/{name}")

    @property
    def name(self) -> str:
        return self._text.rpartition("/")[2]

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def is_folder(self) -> bool:
        return self._fs.getFileStatus(self._path).isDirectory()

    def names(self) -> list[str]:
        """Return the sorted entry names in this directory, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return sorted(
            status.getPath().getName() for status in self._fs.listStatus(self._path)
        )

    def overlaps(self, other: Location) -> bool:
        """Return whether the two paths are equal or one is an ancestor of the other."""
        self_prefix = f"{str(self).rstrip('/')}/"
        other_prefix = f"{str(other).rstrip('/')}/"
        return self_prefix.startswith(other_prefix) or other_prefix.startswith(
            self_prefix
        )

    def names_like(self, glob: str) -> list[str]:
        """Return the sorted entry names in this directory that match ``glob``, including hidden entries."""
        escaped_path = re.sub(r"([\\*?\[\]{}])", r"\\\1", self._text)
        matches = self._fs.globStatus(
            self._spark._jvm.org.apache.hadoop.fs.Path(f"{escaped_path}/{glob}")
        )
        return sorted(status.getPath().getName() for status in matches or ())

    def n_bytes(self) -> int:
        return self._fs.getContentSummary(self._path).getLength()

    def write_text(self, text: str) -> None:
        """Write a small text file. Fails if the file already exists."""
        with closing(self._fs.create(self._path, False)) as stream:
            stream.write(text.encode())

    def read_text(self) -> str:
        with closing(self._fs.open(self._path)) as stream:
            return bytes(stream.readAllBytes()).decode()


class OwnedFolder(Location):
    """A directory that the current run creates and is therefore allowed to delete."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        if self.exists():
            raise FileExistsError(f"{self} already exists")
        self._fs.mkdirs(self._path)

    def remove(self) -> None:
        self._fs.delete(self._path, True)

    def remove_at_exit(self) -> None:
        self._fs.deleteOnExit(self._path)


class VersionedFolder(Location):
    """A directory where each write creates a new ``v<number>`` subdirectory instead of overwriting data.

    A version is visible only once it has a commit marker, so an interrupted write leaves the previous version current.
    """

    def versions(self) -> list[str]:
        """Return the names of all versions, committed or not, oldest first."""
        return self.names_like("v" + "[0-9]" * _VERSION_DIGITS)

    def newest(self) -> Location | None:
        """Return the latest committed version, or ``None`` if there is none."""
        version_dirs = (self / version for version in reversed(self.versions()))
        return next(
            (
                version_dir
                for version_dir in version_dirs
                if (version_dir / COMMIT_MARKER).exists()
            ),
            None,
        )

    @contextmanager
    def new_version(self) -> Iterator[OwnedFolder]:
        """Yield an empty directory that is committed as the latest version if the block exits without an error."""
        next_version = int(max(self.versions(), default="v0")[1:]) + 1
        version_dir = OwnedFolder(
            self._spark, f"{self}/v{next_version:0{_VERSION_DIGITS}d}"
        )
        yield version_dir
        (version_dir / COMMIT_MARKER).write_text("")
