"""File system helpers for the warehouse, for any Hadoop-compatible file system.

Nothing here deletes or overwrites data. Results are written to new folders, and cleaning up old ones is left to
administrators.
"""

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import SparkSession

_COMMIT_MARKER = "_COMMITTED"


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def list_children(spark: SparkSession, folder: str, pattern: str = "*") -> list[str]:
    """Return the sorted relative paths under ``folder`` that match a glob, or an empty list if it does not exist."""
    file_system, glob_path = _resolve_hadoop_path(spark, f"{folder}/{pattern}")
    split_paths = (
        status.getPath().toString().split("/")
        for status in file_system.globStatus(glob_path) or []
    )
    return sorted(
        "/".join(segments[-1 - pattern.count("/") :]) for segments in split_paths
    )


def size_in_bytes(spark: SparkSession, folder: str) -> int:
    """Return the total size of all files under a folder."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
    return file_system.getContentSummary(hadoop_path).getLength()


def write_text_atomic(spark: SparkSession, path: str, text: str = "") -> None:
    """Atomically create a small text file by writing a temporary file and renaming it."""
    folder, _, name = path.rpartition("/")
    file_system, temp_path = _resolve_hadoop_path(
        spark, f"{folder}/.{name}.{uuid.uuid4().hex}"
    )
    stream = file_system.create(temp_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    if exists(spark, path) or not file_system.rename(
        temp_path, _resolve_hadoop_path(spark, path)[1]
    ):
        raise FileExistsError(f"{path} was created by another writer")


def read_text_file(spark: SparkSession, path: str) -> str:
    """Read a text file written by ``write_text_atomic``."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


@dataclass(frozen=True)
class VersionedFolder:
    """A folder of numbered versions. Only committed versions are visible, so readers never see a partial write."""

    spark: SparkSession
    path: str

    @contextmanager
    def publish(self, note: str = "") -> Iterator[str]:
        """Yield the path of a new version, and commit it with ``note`` if the block exits without an exception."""
        version_path = self.upcoming()
        yield version_path
        self.commit(version_path, note)

    def upcoming(self) -> str:
        """Return the path for the next version, skipping numbers used by any earlier attempt."""
        return f"{self.path}/v{max((int(name[1:]) for name in self._names()), default=0) + 1:08d}"

    def commit(self, version_path: str, note: str = "") -> None:
        """Commit a version by writing its commit marker."""
        write_text_atomic(self.spark, f"{version_path}/{_COMMIT_MARKER}", note)

    def is_committed(self, version_path: str) -> bool:
        """Return whether a version has a commit marker."""
        return exists(self.spark, f"{version_path}/{_COMMIT_MARKER}")

    def note(self, version_path: str) -> str:
        """Return the note stored in a version's commit marker."""
        return read_text_file(self.spark, f"{version_path}/{_COMMIT_MARKER}")

    def committed(self) -> Iterator[str]:
        """Iterate over the paths of the committed versions, newest first."""
        return filter(
            self.is_committed,
            (f"{self.path}/{name}" for name in reversed(self._names())),
        )

    def current(self) -> str | None:
        """Return the path of the latest committed version, or None if there is none."""
        return next(self.committed(), None)

    def _names(self) -> list[str]:
        return [
            name
            for name in list_children(self.spark, self.path, "v*")
            if re.fullmatch(r"v\d{8}", name)
        ]
