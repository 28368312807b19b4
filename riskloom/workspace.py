"""Helpers for materializing and caching intermediate results that tolerate executor loss."""

from __future__ import annotations

import tempfile
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar
from weakref import WeakKeyDictionary

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession

from riskloom.sources.files import TemporaryFolder

CHECKPOINT_SETTING = "spark.checkpoint.dir"

Result = TypeVar("Result")
Store = Callable[[DataFrame], DataFrame]
Counters = Mapping[str, Column]

_step_folders: WeakKeyDictionary[DataFrame, TemporaryFolder] = WeakKeyDictionary()


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in single-process local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def shared_root(spark: SparkSession) -> str:
    """Return the shared checkpoint directory. Only local mode falls back to the system temp directory."""
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not is_local(spark):
        raise ValueError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    return tempfile.gettempdir()


def scratch_folder(spark: SparkSession, label: str) -> str:
    """Create an empty directory under the shared root that is deleted when the application exits."""
    return str(TemporaryFolder(spark, shared_root(spark), f"riskloom-{label}"))


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to shared storage once and read them back.

    This truncates the lineage like ``checkpoint()``. Unlike a checkpoint, Parquet is compressed,
    supports column pruning, and gives the planner accurate size statistics for choosing a join strategy.
    """
    spark = rows.sparkSession
    temp_dir = TemporaryFolder(spark, shared_root(spark), "riskloom-step")
    materialized_df = write_and_read(rows, str(temp_dir / "rows"))
    _step_folders[materialized_df] = temp_dir
    return materialized_df


def discard(*dfs: DataFrame) -> None:
    """Delete the files backing DataFrames from :func:`materialize`. They must not be read afterwards."""
    for df in dfs:
        _step_folders.pop(df).remove()


@contextmanager
def scratch_steps(materialize_fn: Store = materialize) -> Iterator[Store]:
    """Yield a function like :func:`materialize` whose results are deleted when the context exits."""
    materialized_dfs = []

    def materialize_step(rows: DataFrame) -> DataFrame:
        materialized_dfs.append(materialize_fn(rows))
        return materialized_dfs[-1]

    try:
        yield materialize_step
    finally:
        discard(*materialized_dfs)


def materialize_with_count(
    rows: DataFrame, condition: Column | None = None
) -> tuple[DataFrame, int]:
    """Materialize ``rows`` and return them with a count of all rows, or of those matching ``condition``."""
    materialized_df = materialize(rows)
    return (
        materialized_df,
        (
            materialized_df if condition is None else materialized_df.where(condition)
        ).count(),
    )


def write_and_read(rows: DataFrame, path: str) -> DataFrame:
    """Write ``rows`` to a new Parquet directory and read them back."""
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Eagerly cache ``rows`` until the context exits. Lost partitions are recomputed."""
    rows.persist()
    try:
        rows.count()
        yield rows
    finally:
        rows.unpersist()


@contextmanager
def cached_counting(rows: DataFrame, counters: Counters) -> Iterator[dict[str, int]]:
    """Like :func:`cached`, but yield the values of ``counters`` observed while populating the cache."""
    rows.persist()
    try:
        yield write_with_metrics(
            rows, counters, lambda df: df.write.format("noop").mode("append").save()
        )
    finally:
        rows.unpersist()


def write_with_metrics(
    rows: DataFrame, counters: Counters | None, write_fn: Callable[[DataFrame], None]
) -> dict[str, int]:
    """Write ``rows`` and return the aggregate metrics observed during the write.

    ``write_fn`` must not shuffle: retried tasks are counted exactly once only in a job's final stage.
    """
    if not counters:
        write_fn(rows)
        return {}
    observation = Observation()
    write_fn(
        rows.observe(
            observation, *(expr.alias(name) for name, expr in counters.items())
        )
    )
    return {name: value or 0 for name, value in observation.get.items()}


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], Result]
) -> list[Result]:
    """Run independent Spark actions concurrently, waiting for all to finish before raising the first error."""
    with ThreadPoolExecutor(max(1, len(actions))) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
