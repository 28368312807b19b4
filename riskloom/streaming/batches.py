"""Helpers for starting checkpointed streaming queries whose micro-batches are safe to retry."""

from __future__ import annotations

import threading
import uuid
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, field
from typing import NamedTuple, TypeVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from riskloom.config import ALLOWED_LATENESS_MS
from riskloom.functions.times import LAST_MS_OF_YEAR_9999
from riskloom.sources.files import SharedPath
from riskloom.sources.loads import Batch
from riskloom.workspace import is_local, scratch_steps

BatchHandler = Callable[[DataFrame, Batch], None]
Query = TypeVar("Query", StreamingQuery, "Streams")

# Keep state off-heap in RocksDB, and use changelog checkpointing to upload only the changes.
STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# For queries that emit nothing when only the watermark advances; the next non-empty batch evicts state.
EVICT_WITH_DATA = {
    **STATE_STORE_DEFAULTS,
    "spark.sql.streaming.noDataMicroBatches.enabled": "false",
}

_STREAM_START_LOCK = threading.Lock()
_FAILURE_POLL_SECONDS = 1


@dataclass
class Streams:
    """A job's ``main`` query, upstream ``feeders`` and downstream ``followers``, managed as one query."""

    main: StreamingQuery
    feeders: list[StreamingQuery] = field(default_factory=list)
    followers: list[StreamingQuery] = field(default_factory=list)
    at_stop: list[Callable[[], None]] = field(default_factory=list)

    def __iter__(self) -> Iterator[StreamingQuery]:
        return iter([*self.feeders, self.main, *self.followers])

    def processAllAvailable(self) -> None:
        for query in self:
            if query.isActive or query.exception():
                query.processAllAvailable()

    def awaitTermination(self) -> None:
        """Block until the main query terminates and downstream queries catch up. Stop all if any fails."""
        with running(self):
            while not self.main.awaitTermination(_FAILURE_POLL_SECONDS):
                for query in self:
                    if error := query.exception():
                        raise error
            for query in self.followers:
                query.processAllAvailable()

    def stop(self) -> None:
        for query in self:
            query.stop()
        for callback in self.at_stop:
            callback()


class LiveResult(NamedTuple):
    """A running streaming query and a function that reads its current result."""

    query: StreamingQuery
    read: Callable[[], DataFrame]

    def final(self) -> DataFrame:
        """Wait for the query to terminate, then read the result."""
        self.query.awaitTermination()
        return self.read()


@dataclass(frozen=True)
class StreamRun:
    """Checkpoint location and trigger settings for a streaming query.

    A query restarted with the same ``checkpoint`` resumes from its saved offsets and state. It triggers
    every ``interval`` (e.g. "30 seconds"), or as fast as possible if unset. With ``until_caught_up``,
    it processes all available input and terminates.
    """

    checkpoint: str
    interval: str | None = None
    until_caught_up: bool = False

    @property
    def follow_interval(self) -> str | None:
        """Trigger interval for downstream queries, kept short as the upstream trigger already adds latency."""
        return self.interval and "1 second"

    def has_started(self, spark: SparkSession) -> bool:
        """Return whether a query has ever been started with this checkpoint."""
        return SharedPath(spark, f"{self.checkpoint}/stream").exists()

    def start(
        self, stream_df: DataFrame, handler: BatchHandler, output_mode: str = "append"
    ) -> StreamingQuery:
        """Start a query that calls ``handler`` for each micro-batch. A failed batch is replayed on restart."""

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            session = batch_df.sparkSession
            # In the query's own session, let AQE coalesce small cached batches into fewer tasks and files.
            session.conf.set(
                "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning", "true"
            )
            # The query ID is tied to the checkpoint, so batch 0 of a new checkpoint is not treated as a retry.
            stream_id = session.sparkContext.getLocalProperty("sql.streaming.queryId")
            handler(
                batch_df,
                Batch(
                    stream_id or uuid.uuid5(uuid.NAMESPACE_URL, self.checkpoint).hex,
                    batch_id,
                ),
            )

        writer = stream_df.writeStream.outputMode(output_mode).foreachBatch(
            process_batch
        )
        if self.until_caught_up:
            writer = writer.trigger(availableNow=True)
        elif self.interval:
            writer = writer.trigger(processingTime=self.interval)
        return writer.start(checkpointLocation=f"{self.checkpoint}/stream")

    def start_stateful(
        self,
        stream_df: DataFrame,
        handler: BatchHandler,
        output_mode: str = "append",
        settings: Mapping[str, str] = STATE_STORE_DEFAULTS,
    ) -> StreamingQuery:
        """Like :meth:`start`, but for a query that uses Spark's state store.

        State advances only when a batch is fully computed, so each batch is materialized exactly once,
        even if ``handler`` skips it as already processed. ``settings`` apply to this query only and
        do not override values already set on the session.
        """

        def materialize_and_process(batch_df: DataFrame, batch: Batch) -> None:
            with scratch_steps() as materialize:
                handler(materialize(batch_df), batch)

        spark = stream_df.sparkSession
        if is_local(spark):
            # State partitions are never coalesced, and Spark's default of 200 would overload one machine.
            num_cores = spark.sparkContext.defaultParallelism
            settings = {"spark.sql.shuffle.partitions": str(num_cores), **settings}
        with _temporary_conf_defaults(spark, settings):
            return self.start(stream_df, materialize_and_process, output_mode)


@contextmanager
def running(query: Query) -> Iterator[Query]:
    """Yield the query and stop it when the context exits."""
    try:
        yield query
    finally:
        query.stop()


def with_event_time(
    stream_df: DataFrame,
    epoch_ms: str | Column = "timestamp_ms",
    lateness_ms: int = ALLOWED_LATENESS_MS,
    output_col: str = "event_at",
) -> DataFrame:
    """Add an event-time column with a watermark delay of ``lateness_ms``.

    Null or negative times are clamped to just after the Unix epoch, where watermarks start.
    """
    clamped_ms = F.least(F.greatest(epoch_ms, F.lit(1)), F.lit(LAST_MS_OF_YEAR_9999))
    timestamped_df = stream_df.withColumn(output_col, F.timestamp_millis(clamped_ms))
    return timestamped_df.withWatermark(output_col, f"{lateness_ms} milliseconds")


@contextmanager
def _temporary_conf_defaults(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply any ``settings`` unset in the session, so that a new query inherits them."""
    with _STREAM_START_LOCK:
        unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
        for key in unset_keys:
            spark.conf.set(key, settings[key])
        try:
            yield
        finally:
            for key in unset_keys:
                spark.conf.unset(key)
