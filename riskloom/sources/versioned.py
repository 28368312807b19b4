"""An append-only Parquet table with a commit log that supports snapshot reads and compaction.

Spark writes each change to a new directory under ``data/``. The change becomes visible once a numbered
commit file under ``commits/`` references that directory. Files are never modified or deleted, so readers
are isolated from writes, earlier versions stay readable, and partial writes are never visible.

Like a streaming checkpoint, this requires a file system with atomic rename.
"""

from __future__ import annotations

import json
import math
import uuid
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from riskloom.sources.files import SharedPath
from riskloom.sources.loads import Batch
from riskloom.sources.tables import create_empty_df

TARGET_FILE_BYTES = 128 * 1024 * 1024

_COMMIT_FOLDER = "{:012d}"
_COMMIT_FILE = "commit.json"


class ConcurrentModificationError(RuntimeError):
    """Raised when a concurrent writer changed the data a commit was based on. The job is safe to retry."""


@dataclass(frozen=True)
class Commit:
    """Metadata for one table version. Version 0 is the newly created, empty table."""

    version: int
    operation: str
    schema: dict
    folders: list[str] = field(default_factory=list)
    last_batches: dict[str, int] = field(default_factory=dict)
    note: str | None = None

    def includes(self, batch: Batch | None) -> bool:
        return (
            batch is not None
            and self.last_batches.get(batch.stream_id, -math.inf) >= batch.number
        )


class VersionedTable:
    """A versioned Parquet table stored at ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = path.rstrip("/")
        self._commits = SharedPath(spark, f"{self._path}/commits")

    @classmethod
    def create_if_missing(
        cls, spark: SparkSession, path: str, schema: StructType
    ) -> VersionedTable:
        """Create the table at ``path``, or open the existing one and validate its schema."""
        table = cls(spark, path)
        initial_commit = Commit(0, "create", schema.toNullable().jsonValue())
        if not table._commit_file(0).exists() and table._record(initial_commit):
            return table
        existing_schema = StructType.fromJson(table.commit().schema).simpleString()
        if existing_schema != schema.simpleString():
            raise ValueError(f"{path} holds another table: {existing_schema}")
        return table

    def commit(self, version: int | None = None) -> Commit:
        """Return the commit for ``version``, or the latest commit by default."""
        commit_file = self._commit_file(
            self._commits.count(_COMMIT_FOLDER) - 1 if version is None else version
        )
        if not commit_file.exists():
            raise FileNotFoundError(f"{self._path} has no version {version or 0}")
        return Commit(**json.loads(commit_file.read_text()))

    def history(self) -> list[Commit]:
        """Return all commits, oldest first."""
        return [self.commit(version) for version in range(self.commit().version + 1)]

    def read(self, version: int | None = None) -> DataFrame:
        """Read a snapshot as of ``version`` (default: latest). Later commits do not affect it."""
        commit = self.commit(version)
        return self._scan(commit.folders, commit)

    def append(
        self, df: DataFrame, batch: Batch | None = None, note: str | None = None
    ) -> None:
        """Append rows. The write is idempotent for a given ``batch``."""
        base_commit = self.commit()
        if not base_commit.includes(batch):
            schema = StructType.fromJson(base_commit.schema)
            new_folder = self._write(df.select(*schema.names).to(schema))
            self._publish("append", lambda folders: [*folders, new_folder], batch, note)

    def compact(
        self, sort_by: Sequence[str] = (), file_bytes: int = TARGET_FILE_BYTES
    ) -> bool:
        """Compact small files to about ``file_bytes`` each, and return whether any were rewritten.

        Directories that already have large files are skipped, and concurrent commits are preserved.
        """
        base_commit = self.commit()
        sizes = self.file_sizes(base_commit.version)
        sizes = {
            name: s for name, s in sizes.items() if sum(s) < len(s) * file_bytes / 2
        }
        num_files = max(1, math.ceil(sum(map(sum, sizes.values())) / file_bytes))
        if sum(map(len, sizes.values())) <= num_files:
            return False
        df = self._scan(list(sizes), base_commit)
        if sort_by:
            new_folder = self._write(
                df.repartitionByRange(num_files, *sort_by).sortWithinPartitions(
                    *sort_by
                )
            )
        else:
            new_folder = self._write(df.repartition(num_files))

        def replace_compacted_folders(folders: list[str]) -> list[str]:
            if not set(sizes) <= set(folders):
                raise ConcurrentModificationError(
                    f"{self._path} was compacted by another job"
                )
            return [new_folder, *(name for name in folders if name not in sizes)]

        self._publish("compact", replace_compacted_folders)
        return True

    def file_sizes(self, version: int | None = None) -> dict[str, list[int]]:
        """Return a version's data file sizes in bytes, grouped by directory."""
        folders = self.commit(version).folders
        return {
            name: SharedPath(self._spark, self._folder(name)).file_sizes(".parquet")
            for name in folders
        }

    def superseded_folders(self, keep_versions: int) -> list[str]:
        """Return the data directories referenced only by versions before the last ``keep_versions``.

        A retention job may delete them once those versions have no active readers.
        """
        if keep_versions < 1:
            raise ValueError("the current version must be kept")
        folders_by_version = [set(commit.folders) for commit in self.history()]
        superseded = set().union(*folders_by_version) - set().union(
            *folders_by_version[-keep_versions:]
        )
        return [self._folder(name) for name in sorted(superseded)]

    def _scan(self, folders: list[str], commit: Commit) -> DataFrame:
        schema = StructType.fromJson(commit.schema)
        if not folders:
            return create_empty_df(self._spark, schema)
        return self._spark.read.schema(schema).parquet(*map(self._folder, folders))

    def _write(self, df: DataFrame) -> str:
        folder_name = uuid.uuid4().hex
        df.write.parquet(self._folder(folder_name), compression="snappy")
        return folder_name

    def _publish(
        self,
        operation: str,
        update_folders: Callable[[list[str]], list[str]],
        batch: Batch | None = None,
        note: str | None = None,
    ) -> None:
        """Apply ``update_folders`` to the latest version and commit, retrying on write conflicts."""
        while not (latest := self.commit()).includes(batch):
            last_batches = latest.last_batches | (
                {batch.stream_id: batch.number} if batch else {}
            )
            folders = update_folders(latest.folders)
            if self._record(
                Commit(
                    latest.version + 1,
                    operation,
                    latest.schema,
                    folders,
                    last_batches,
                    note,
                )
            ):
                return

    def _record(self, commit: Commit) -> bool:
        folder = _COMMIT_FOLDER.format(commit.version)
        return self._commits.claim(folder, _COMMIT_FILE, json.dumps(asdict(commit)))

    def _commit_file(self, version: int) -> SharedPath:
        return self._commits / f"{_COMMIT_FOLDER.format(version)}/{_COMMIT_FILE}"

    def _folder(self, name: str) -> str:
        return f"{self._path}/data/{name}"
