"""Directory operations on any file system that Spark supports (local, HDFS, object stores)."""

from __future__ import annotations

from collections.abc import Sequence
from contextlib import closing
from dataclasses import dataclass

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession

SUCCESS_MARKER = "_SUCCESS"
# Spark treats these path characters as literals on write, but as glob metacharacters on read.
GLOB_CHARACTERS = "*?[]{}\\"


class UnusablePathError(ValueError):
    """Raised when Spark would be unable to read back data written to a path."""


@dataclass(frozen=True)
class Folder:
    """A directory identified by a path or URI, whose scheme determines the file system."""

    spark: SparkSession
    path: str

    def __post_init__(self) -> None:
        if set(self.path) & set(GLOB_CHARACTERS):
            raise UnusablePathError(
                f"A folder's path may hold none of {GLOB_CHARACTERS}: {self.path}"
            )

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path.rstrip('/')}/{name}")

    def exists(self) -> bool:
        filesystem, path = self._resolve()
        return filesystem.exists(path)

    def is_complete(self) -> bool:
        """Return whether this directory has the ``_SUCCESS`` marker of a completed write."""
        return (self / SUCCESS_MARKER).exists()

    def children(self, pattern: str) -> list[str]:
        """Return the sorted names of the entries that match a glob pattern."""
        return sorted(path.getName() for path in self._matches(pattern))

    def complete_children(self) -> list[str]:
        """Return the sorted names of the subdirectories that have a ``_SUCCESS`` marker."""
        return sorted(
            marker.getParent().getName()
            for marker in self._matches(f"*/{SUCCESS_MARKER}")
        )

    def require_absent(self) -> None:
        """Raise ``FileExistsError`` if this directory exists, so a job can fail before doing any work."""
        if self.exists():
            raise FileExistsError(f"Output folder {self.path} already exists")

    def move_to(self, target: Folder) -> None:
        """Rename this directory, creating the target's parents as needed. The target must not exist."""
        target.require_absent()
        filesystem, source = self._resolve()
        _, destination = target._resolve()
        filesystem.mkdirs(destination.getParent())
        if not filesystem.rename(source, destination):
            raise OSError(f"Could not move {self.path} to {target.path}")

    def touch(self) -> None:
        """Create an empty file at this path if none exists, along with any missing parent directories."""
        filesystem, path = self._resolve()
        filesystem.createNewFile(path)

    def write_text(self, text: str) -> None:
        """Write a small text file at this path, creating parent directories. The file must not already exist."""
        filesystem, path = self._resolve()
        with closing(filesystem.create(path, False)) as stream:
            stream.write(text.encode())

    def read_text(self) -> str:
        """Read the contents of the small text file at this path."""
        filesystem, path = self._resolve()
        with closing(filesystem.open(path)) as stream:
            return bytes(stream.readAllBytes()).decode()

    def _matches(self, pattern: str) -> list[JavaObject]:
        filesystem, path = self._resolve()
        return [
            status.getPath()
            for status in filesystem.globStatus(path.suffix(f"/{pattern}")) or []
        ]

    def _resolve(self) -> tuple[JavaObject, JavaObject]:
        """Return the Hadoop ``FileSystem`` and ``Path`` objects via Py4J, since PySpark has no API for them."""
        path = self.spark._jvm.org.apache.hadoop.fs.Path(self.path)
        hadoop_conf = self.spark._jsparkSession.sessionState().newHadoopConf()
        return path.getFileSystem(hadoop_conf), path


class ScratchFolder(Folder):
    """A uniquely named temporary directory created by this run. A run may delete only these directories."""

    def remove(self) -> None:
        filesystem, path = self._resolve()
        filesystem.delete(path, True)


def write_folder(
    rows: DataFrame,
    path: str,
    file_format: str,
    partition_by: Sequence[str] = (),
    **options: str,
) -> None:
    """Write to a new directory and add a ``_SUCCESS`` marker, even if the session's committer does not."""
    marker = Folder(rows.sparkSession, path) / SUCCESS_MARKER
    rows.write.save(path, file_format, "errorifexists", list(partition_by), **options)
    marker.touch()
