"""Compact the small files that micro-batches write to a Parquet catalog table.

Every task in the cluster writes its own file for each batch. One Spark job rewrites many such loads to
a new directory, then each load's location is updated in the catalog. The swap is atomic per load, so a
failed job leaves every load intact. No files are deleted, so running queries are unaffected.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from typing import NamedTuple
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import functions as F

from riskloom.jobs.score_tables import CompactionResult
from riskloom.sources.catalog import FOLDER_DATABASE, LOAD_ID, CatalogTable
from riskloom.sources.files import SharedPath
from riskloom.sources.versioned import TARGET_FILE_BYTES

LOADS_PER_JOB = 1000

# Spark's partition discovery skips directories whose names start with an underscore.
_COMPACTED_DIR = "_compacted"


class _LoadFiles(NamedTuple):
    """The data files of one load."""

    folder: str
    names: list[str]
    sizes: list[int]

    @classmethod
    def of(cls, table: CatalogTable, load_id: str) -> _LoadFiles:
        load_dir = table.folder(load_id)
        return cls(
            str(load_dir), load_dir.names(), sorted(load_dir.file_sizes(".parquet"))
        )

    def need_rewriting(self, file_bytes: int) -> bool:
        has_small_files = sum(self.sizes) < len(self.sizes) * file_bytes / 2
        return (
            len(self.sizes) > 1
            and has_small_files
            and f"/{_COMPACTED_DIR}/" not in self.folder
        )


def compact_loads(
    table: CatalogTable,
    sort_by: Sequence[str] = ("detection_ts", "seq"),
    file_bytes: int = TARGET_FILE_BYTES,
    loads_per_job: int = LOADS_PER_JOB,
) -> CompactionResult:
    """Compact each load's small files, at most once, into sorted files of up to about ``file_bytes``.

    Rows keep their ``LOAD_ID``, so a retried batch still overwrites its own partition. Loads added or
    replaced concurrently are deferred to the next run. File counts cover only the loads present at the start.
    """
    if table.provider != "parquet":
        raise ValueError(
            f"compact {table.name} with the procedures of {table.provider}"
        )
    if table.name.startswith(f"{FOLDER_DATABASE}."):
        raise ValueError(
            f"{table.name} finds its loads in its folder, and would forget their new places"
        )
    table.identity()
    files_by_load = {
        load_id: _LoadFiles.of(table, load_id) for load_id in table.loads()
    }
    files_before = sum(len(load.sizes) for load in files_by_load.values())
    loads_to_compact = [
        load_id
        for load_id, load in files_by_load.items()
        if load.need_rewriting(file_bytes)
    ]
    for start in range(0, len(loads_to_compact), loads_per_job):
        load_ids = loads_to_compact[start : start + loads_per_job]
        num_partitions = math.ceil(
            sum(sum(files_by_load[load_id].sizes) for load_id in load_ids) / file_bytes
        )
        for load_id, compacted_dir in _rewrite(
            table, load_ids, sort_by, num_partitions
        ).items():
            if _LoadFiles.of(table, load_id) == files_by_load[load_id]:
                table.relocate_load(load_id, compacted_dir)
            files_by_load[load_id] = _LoadFiles.of(table, load_id)
    return CompactionResult(
        files_before, sum(len(load.sizes) for load in files_by_load.values())
    )


def list_replaced_folders(table: CatalogTable) -> list[str]:
    """Return the original directories of compacted loads.

    A retention job may delete them once all queries started before the compaction have finished. Copies
    not referenced by the catalog are excluded, since a running compaction may still use them.
    """
    root = table.folder()
    load_ids = set(table.loads())
    original_dirs = _list_load_folders(root).items()
    return [
        str(path)
        for load, path in original_dirs
        if load in load_ids and table.folder(load).uri() != path.uri()
    ]


def _list_load_folders(parent: SharedPath) -> dict[str, SharedPath]:
    return {
        unquote(name.removeprefix(f"{LOAD_ID}=")): parent / name
        for name in parent.names()
    }


def _rewrite(
    table: CatalogTable,
    load_ids: list[str],
    sort_by: Sequence[str],
    num_partitions: int,
) -> dict[str, SharedPath]:
    """Rewrite each load to a new directory. Range partitioning avoids task skew from large loads."""
    output_dir = table.folder() / f"{_COMPACTED_DIR}/{uuid4().hex}"
    sort_cols = [LOAD_ID, *sort_by]
    df = table.read().where(F.col(LOAD_ID).isin(load_ids))
    sorted_df = df.repartitionByRange(num_partitions, *sort_cols).sortWithinPartitions(
        *sort_cols
    )
    sorted_df.write.partitionBy(LOAD_ID).parquet(str(output_dir), compression="snappy")
    return _list_load_folders(output_dir)
