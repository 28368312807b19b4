"""A merge-on-read table with one current row per key, backed by a bucketed catalog table.

Each commit appends a load containing only the changed rows, and a key's current row is the one from its
latest load. All loads share the same bucketing, so key lookups and deduplication never shuffle the
table. A regular Spark job periodically compacts the loads into one.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from riskloom.schemas import LONG, select_fields
from riskloom.sources.catalog import LOAD_ID, BucketSpec, CatalogTable
from riskloom.sources.files import SharedPath
from riskloom.sources.loads import Batch
from riskloom.sources.tables import create_empty_df
from riskloom.workspace import is_local

ChangeFn = Callable[[DataFrame], DataFrame]

# A commit that brings the current snapshot to this many loads also triggers compaction.
MAX_LOADS = 32

_LAYOUT, _LAYOUT_FILE = "layout", "table.json"


class _Load(NamedTuple):
    """A load's table version and source batch. A nonzero ``folded`` marks a compacted, full snapshot."""

    version: int
    folded: int
    batch: Batch

    @classmethod
    def named(cls, name: str) -> _Load:
        version, compaction_count, batch_id, stream_id = name.split("_", 3)
        return cls(int(version), int(compaction_count), Batch(stream_id, int(batch_id)))

    def __str__(self) -> str:
        return f"{self.version:012d}_{self.folded}_{self.batch.load_id}"


class KeyedTable:
    """A single-writer table stored as immutable files under ``path``.

    Without a shared metastore, reopen the table to see commits from other applications.
    """

    def __init__(self, spark: SparkSession, path: str):
        layout = json.loads(_get_layout_path(spark, path).read_text())
        self.schema = StructType.fromJson(layout["schema"])
        self.key = layout["key"]
        self.buckets = layout["buckets"]
        self._spark = spark
        self._folder = f"{path.rstrip('/')}/rows"
        bucket_spec = BucketSpec(self.key, self.buckets)
        self._table = CatalogTable.in_folder(
            spark, self._folder, self.schema, bucket_spec
        )

    @classmethod
    def create_if_missing(
        cls,
        spark: SparkSession,
        path: str,
        schema: StructType,
        key: Sequence[str],
        buckets: int = 0,
    ) -> KeyedTable:
        """Open or create the table at ``path``. An existing table must match ``schema`` and ``key``.

        As with streaming state, the bucket count is fixed at creation and defaults to the shuffle partition count.
        """
        if not cls.exists(spark, path):
            buckets = buckets or _get_default_bucket_count(spark)
            layout = {
                "schema": schema.toNullable().jsonValue(),
                "key": key,
                "buckets": buckets,
            }
            SharedPath(spark, path).claim(_LAYOUT, _LAYOUT_FILE, json.dumps(layout))
        table = cls(spark, path)
        if (table.schema.simpleString(), table.key) != (
            schema.simpleString(),
            list(key),
        ):
            raise ValueError(
                f"{path} holds another table: {table.schema.simpleString()}, key {table.key}"
            )
        return table

    @staticmethod
    def exists(spark: SparkSession, path: str) -> bool:
        return _get_layout_path(spark, path).exists()

    def version(self) -> int:
        """Return the current version, which is the number of non-empty commits."""
        return max((load.version for load in self._loads()), default=0)

    def includes(self, batch: Batch | None) -> bool:
        """Return whether this batch, or a later one from the same stream, has been committed."""
        return _is_batch_committed(self._loads(), batch)

    def read(self, version: int | None = None) -> DataFrame:
        """Read a snapshot as of ``version`` (the latest by default). Later commits do not affect it."""
        return self._rows(_get_loads_for_version(self._loads(), version))

    def read_matching(self, rows: DataFrame) -> DataFrame:
        """Read the current rows whose key appears in ``rows``. Only the distinct keys are shuffled."""
        return self._rows(_get_loads_for_version(self._loads()), rows)

    def changes(self) -> DataFrame:
        """Return the change log: every upserted row with its commit ``version``."""
        version, compaction_count = (
            F.split_part(LOAD_ID, F.lit("_"), F.lit(part)).cast(LONG) for part in (1, 2)
        )
        return (
            self._table.read()
            .where(compaction_count == 0)
            .withColumn("version", version)
            .drop(LOAD_ID)
        )

    def upsert(
        self,
        rows: DataFrame,
        batch: Batch | None = None,
        cleanup_fn: ChangeFn | None = None,
    ) -> None:
        """Insert rows, replacing those with the same key. Keys must be unique and not null."""
        self._add(lambda _: rows, batch, cleanup_fn)

    def insert_new(self, rows: DataFrame) -> None:
        """Insert only the rows whose key is not already in the table."""
        self.merge(lambda existing_df: rows.join(existing_df, self.key, "left_anti"))

    def merge(
        self,
        change_fn: ChangeFn,
        batch: Batch | None = None,
        matching: DataFrame | None = None,
    ) -> None:
        """Upsert the result of ``change_fn`` on the current rows, optionally filtered to keys in ``matching``."""
        self._add(lambda loads: change_fn(self._rows(loads, matching)), batch)

    def fold(self, cleanup_fn: ChangeFn | None = None) -> None:
        """Compact the current rows into one load, applying ``cleanup_fn``, which must preserve every key.

        Concurrent commits are ordered after the compacted load, so streams can keep running.
        """
        loads = _get_loads_for_version(self._loads())
        if len(loads) > 1 or loads and cleanup_fn:
            df = self._rows(loads)
            self._write(
                cleanup_fn(df) if cleanup_fn else df,
                loads[-1]._replace(folded=loads[-1].folded + 1),
            )
            self._table.find_loads()

    def superseded_folders(self, keep_versions: int) -> list[str]:
        """List directories that a retention job can delete while keeping the last ``keep_versions`` versions."""
        if keep_versions < 1:
            raise ValueError("the current version must be kept")
        loads = self._loads()
        oldest_retained = _get_loads_for_version(
            loads, self.version() - keep_versions + 1
        )
        return [
            self._folder_of(load)
            for load in loads
            if oldest_retained and load < oldest_retained[0]
        ]

    def _folder_of(self, load: _Load) -> str:
        return f"{self._folder}/{LOAD_ID}={load}"

    def _loads(self) -> list[_Load]:
        loads = sorted(map(_Load.named, self._table.loads()))
        if all(
            SharedPath(self._spark, self._folder_of(load)).exists()
            for load in _get_loads_for_version(loads)
        ):
            return loads
        # The catalog is stale: another application compacted these loads and a retention job deleted them.
        self._table.find_loads()
        return sorted(map(_Load.named, self._table.loads()))

    def _rows(self, loads: list[_Load], matching: DataFrame | None = None) -> DataFrame:
        # Prefer the input's session, since a streaming session has its own config for small batches.
        spark = matching.sparkSession if matching else self._spark
        if not loads:
            return create_empty_df(spark, self.schema)
        if loads[-1].version - (loads[0].version if loads[0].folded else 1) >= len(
            loads
        ):
            raise FileNotFoundError(
                f"{self._folder} no longer holds all of version {loads[-1].version}"
            )
        df = spark.table(self._table.name).where(F.col(LOAD_ID).isin(*map(str, loads)))
        if matching:
            keys_df = (
                matching.select(*self.key)
                .to(select_fields(self.schema, self.key))
                .distinct()
            )
            df = df.join(
                keys_df.repartition(self.buckets, *self.key), self.key, "left_semi"
            )
        if len(loads) > 1:
            row_number = F.row_number().over(
                Window.partitionBy(*self.key).orderBy(F.desc(LOAD_ID))
            )
            df = df.withColumn("_age", row_number).where(F.col("_age") == 1)
        return df.to(self.schema)

    def _add(
        self,
        get_changes: Callable[[list[_Load]], DataFrame],
        batch: Batch | None,
        cleanup_fn: ChangeFn | None = None,
    ) -> None:
        loads = self._loads()
        if _is_batch_committed(loads, batch):
            return
        current_loads = _get_loads_for_version(loads)
        next_version = loads[-1].version + 1 if loads else 1
        self._write(
            get_changes(current_loads),
            _Load(next_version, 0, batch or Batch("job", next_version)),
        )
        if len(current_loads) + 1 >= MAX_LOADS:
            self.fold(cleanup_fn)

    def _write(self, rows: DataFrame, load: _Load) -> None:
        conformed_df = self._table.own_columns(rows).to(self.schema)
        self._table.write_load(
            conformed_df.repartition(self.buckets, *self.key), str(load)
        )


def _get_loads_for_version(
    loads: list[_Load], version: int | None = None
) -> list[_Load]:
    """Return the loads that make up a version: its latest compacted load and the loads after it."""
    loads = [load for load in loads if version is None or load.version <= version]
    return loads[
        max((index for index, load in enumerate(loads) if load.folded), default=0) :
    ]


def _is_batch_committed(loads: list[_Load], batch: Batch | None) -> bool:
    stream_batches = (
        load.batch for load in loads if load.batch.stream_id == batch.stream_id
    )
    return bool(batch) and any(
        batch.number <= committed.number for committed in stream_batches
    )


def _get_layout_path(spark: SparkSession, path: str) -> SharedPath:
    return SharedPath(spark, f"{path.rstrip('/')}/{_LAYOUT}/{_LAYOUT_FILE}")


def _get_default_bucket_count(spark: SparkSession) -> int:
    """Return the shuffle partition count, capped at the default parallelism in local mode.

    Buckets are never coalesced, and Spark's default of 200 partitions is too many for a single machine.
    """
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return (
        min(num_partitions, spark.sparkContext.defaultParallelism)
        if is_local(spark)
        else num_partitions
    )
