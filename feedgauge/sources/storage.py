"""Paths on any file system that Spark supports: local disk, HDFS or an object store."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


class StoragePath:
    """A Hadoop path wrapper for file operations that Spark's readers and writers do not offer."""

    def __init__(self, spark: SparkSession, location: str):
        self._spark = spark
        self._location = str(location).rstrip("/")
        self._path = spark._jvm.org.apache.hadoop.fs.Path(self._location)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __str__(self) -> str:
        return self._location

    def __truediv__(self, child: str) -> StoragePath:
        return StoragePath(self._spark, f"{self._location}/{child}")

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def is_file(self) -> bool:
        return self._files.isFile(self._path)

    def holds_plain_files(self) -> bool:
        """Return whether this is a single file or a directory with top-level Parquet files."""
        return self.is_file() or self.last_match("*.parquet") is not None

    def last_match(self, pattern: str) -> str | None:
        """Return the name of the last glob match in sort order, or ``None`` if nothing matches."""
        matches = self._files.globStatus((self / pattern)._path)
        return matches[-1].getPath().getName() if matches else None

    def make_folder(self) -> None:
        self._files.mkdirs(self._path)

    def touch(self) -> None:
        """Create an empty file, failing if it already exists."""
        self._files.create(self._path, False).close()

    def move_to(self, target: StoragePath) -> None:
        self._files.mkdirs(target._path.getParent())
        if not self._files.rename(self._path, target._path):
            raise OSError(f"Could not move {self} to {target}")

    def enclose_file(self) -> None:
        """If this path is a file, convert it to a directory containing that file.

        Readers see the same data. The conversion takes two renames; if it is interrupted between
        them, the next call completes it.
        """
        staging_dir = StoragePath(self._spark, f"{self._location}.becoming-a-folder")
        if self.is_file():
            self.move_to(staging_dir / "original.parquet")
        if staging_dir.exists() and not self.exists():
            staging_dir.move_to(self)

    @contextmanager
    def staging_folder(self) -> Iterator[str]:
        """Create a unique staging subdirectory, yield its name, and delete it on success.

        It is kept on failure, because the next run may need its contents to recover.
        """
        name = uuid.uuid4().hex
        staging_dir = self / name
        staging_dir.make_folder()
        yield name
        self._files.delete(staging_dir._path, True)
