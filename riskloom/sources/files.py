"""File utilities for Hadoop-compatible file systems (local, HDFS, cloud storage)."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


class SharedPath:
    """A file or directory accessible from every node in the cluster."""

    def __init__(self, spark: SparkSession, path: str | SharedPath):
        self._spark = spark
        self._text = str(path).rstrip("/")
        self._path = spark._jvm.org.apache.hadoop.fs.Path(self._text)
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __str__(self) -> str:
        return self._text

    def __truediv__(self, name: str) -> SharedPath:
        return SharedPath(self._spark, f"{self._text}/{name}")

    def uri(self) -> str:
        """Return the fully qualified URI."""
        return self._fs.makeQualified(self._path).toUri().toString()

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def make_folder(self) -> None:
        self._fs.mkdirs(self._path)

    def names(self) -> list[str]:
        """Return the sorted names of non-hidden entries, or an empty list if the directory is missing."""
        if not self.exists():
            return []
        names = (
            status.getPath().getName() for status in self._fs.listStatus(self._path)
        )
        return sorted(name for name in names if not name.startswith((".", "_")))

    def count(self, pattern: str) -> int:
        """Count entries named by ``pattern`` and numbered consecutively from 0, without a directory listing."""
        count, step = 0, 1
        while step:
            if (self / pattern.format(count + step - 1)).exists():
                count, step = count + step, step * 2
            else:
                step //= 2
        return count

    def modified_ms(self) -> int:
        return self._fs.getFileStatus(self._path).getModificationTime()

    def set_modified_ms(self, epoch_ms: int) -> None:
        self._fs.setTimes(self._path, epoch_ms, -1)

    def total_bytes(self) -> int:
        """Return the size in bytes of the file, or of all files under the directory."""
        return self._fs.getContentSummary(self._path).getLength()

    def file_sizes(self, suffix: str) -> list[int]:
        """Return the size in bytes of each file in the directory whose name ends with ``suffix``."""
        pattern = self / f"*{suffix}"
        return [status.getLen() for status in self._fs.globStatus(pattern._path)]

    def read_text(self) -> str:
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        self.write_bytes(text.encode())

    def write_bytes(self, content: bytes) -> None:
        """Write a new file, failing if it already exists."""
        stream = self._fs.create(self._path, False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def claim(self, name: str, filename: str, text: str) -> bool:
        """Atomically create subdirectory ``name`` with one file; return ``False`` if another writer did first.

        On a local file system, renaming a file would overwrite a concurrent writer's file. Renaming a
        directory is safe: the rename either fails or moves it inside the existing directory.
        """
        staging_name = f"_{uuid.uuid4().hex}"
        staging_dir = self / staging_name
        target = self / name
        (staging_dir / filename).write_text(text)
        self._fs.rename(staging_dir._path, target._path)
        if not target.exists():
            raise OSError(f"could not rename {staging_dir} to {target}")
        orphaned_dirs = [
            path for path in (staging_dir, target / staging_name) if path.exists()
        ]
        for path in orphaned_dirs:
            self._fs.delete(path._path, True)
        return not orphaned_dirs

    @contextmanager
    def appearing(self, name: str) -> Iterator[str]:
        """Yield a hidden staging path, then atomically rename that directory to ``name`` if it is non-empty."""
        staging_dir = TemporaryFolder(self._spark, self._text, "_drafts")
        try:
            yield str(staging_dir / name)
            if (staging_dir / name).names():
                (staging_dir / name).move_to(self / name)
        finally:
            staging_dir.remove()

    def move_to(self, target: SharedPath) -> None:
        """Rename to ``target``, which must not exist."""
        if target.exists() or not self._fs.rename(self._path, target._path):
            raise OSError(f"could not rename {self} to {target}")


class TemporaryFolder(SharedPath):
    """A new, uniquely named subdirectory of ``parent`` that is deleted when the application exits."""

    def __init__(self, spark: SparkSession, parent: str, label: str):
        super().__init__(spark, f"{parent.rstrip('/')}/{label}-{uuid.uuid4().hex}")
        self.make_folder()
        self._fs.deleteOnExit(self._path)

    def remove(self) -> None:
        """Delete the directory and its contents immediately."""
        self._fs.delete(self._path, True)
        self._fs.cancelDeleteOnExit(self._path)
