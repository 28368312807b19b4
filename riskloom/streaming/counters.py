"""Cumulative counters for the main job, persisted across restarts.

Message counts come from metrics observed during decoding, and alert and fraud pattern counts from
the scored batch, so the topic is not read or decoded again. The updated totals are saved as a snapshot
after each batch. Writes are idempotent per batch, so retries do not double-count.
"""

from __future__ import annotations

import logging
import threading
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.listener import (
    QueryProgressEvent,
    QueryStartedEvent,
    QueryTerminatedEvent,
    StreamingQueryListener,
)

from riskloom.functions.values import large_literal, list_where
from riskloom.operators.monitoring import message_counters
from riskloom.schemas import LONG, TEXT, build_schema
from riskloom.sources.keyed import KeyedTable
from riskloom.sources.loads import Batch
from riskloom.streaming.batches import Streams

log = logging.getLogger(__name__)

COUNTER = build_schema(counter=TEXT, n=LONG)
ALERTS, PATTERN_PREFIX = "alerts", "pattern:"

# Pattern names are producer-defined, so only the most frequent are reported. All are persisted.
MAX_REPORTED_COUNTERS = 32

_LISTENER_WAIT_SECONDS = 30

ReportCallback = Callable[[str, dict[str, int]], None]


def log_counters(label: str, counters: dict[str, int]) -> None:
    log.info("%s: %s", label, counters)


class JobCounters:
    """Cumulative counters stored at ``path``, passed to ``on_report`` after each batch and on termination.

    Includes the :func:`message_counters`, ``alerts``, and ``pattern:<name>`` for labelled fraud.
    """

    def __init__(
        self, spark: SparkSession, path: str, on_report: ReportCallback = log_counters
    ):
        self._spark, self._announce = spark, on_report
        self._table = KeyedTable.create_if_missing(spark, path, COUNTER, ["counter"])
        self._latest: dict[str, int] = {}
        self._unannounced: dict[int, dict[str, int]] = {}

    def read(self) -> DataFrame:
        """Return an immutable snapshot of the latest totals, or zeros before the first batch."""
        if self._table.version():
            return self._table.read()
        return self._as_rows(dict.fromkeys(message_counters(), 0))

    def reports(self) -> DataFrame:
        """Return the counter values after each batch, identified by snapshot ``version``."""
        return self._table.changes()

    def add(
        self, message_counts: Mapping[str, int], scored: DataFrame, batch: Batch
    ) -> None:
        """Update the stored totals from a batch's observed :func:`message_counters` and scored rows."""
        pattern_counter = F.concat(
            F.lit(PATTERN_PREFIX), F.coalesce("fraud_pattern", F.lit(""))
        )
        counter_names = list_where(
            [
                (F.col("fraud_detected"), F.lit(ALERTS)),
                (F.col("is_fraud"), pattern_counter),
            ]
        )
        fraud_increments = scored.select(
            F.explode(counter_names).alias("counter"), F.lit(1).alias("n")
        )
        increments = fraud_increments.union(self._as_rows(message_counts))
        total = F.sum("n").alias("n")
        self._table.merge(
            lambda existing_df: increments.union(existing_df)
            .groupBy("counter")
            .agg(total),
            batch,
        )
        self._latest = self._unannounced[batch.number] = self._read_headline()

    def follow(self, start_job: Callable[[], Streams]) -> Streams:
        """Start the job that updates these counters, and register a listener to report them."""
        self._latest = self._read_headline()
        job = start_job()
        job.at_stop.append(_CounterListener(self._spark, job, self._report).wait)
        return job

    def _report(self, label: str, batch_id: int | None) -> None:
        self._announce(label, self._unannounced.pop(batch_id, self._latest))

    def _read_headline(self) -> dict[str, int]:
        sort_cols = F.col("counter").startswith(PATTERN_PREFIX), F.desc("n"), "counter"
        return dict(self.read().orderBy(*sort_cols).take(MAX_REPORTED_COUNTERS))

    def _as_rows(self, message_counts: Mapping[str, int]) -> DataFrame:
        counters = large_literal({**message_counts, ALERTS: 0}, "map<string, bigint>")
        return self._spark.range(0, 1, 1, 1).select(
            F.explode(counters).alias(*COUNTER.names)
        )


class _CounterListener(StreamingQueryListener):
    """Reports counters after each committed batch and on query termination, including failure."""

    def __init__(
        self,
        spark: SparkSession,
        job: Streams,
        on_report: Callable[[str, int | None], None],
    ):
        self._streams = spark.streams
        self._run_id = job.main.runId
        self._report = on_report
        self._is_ending = threading.Lock()
        self._has_ended = threading.Event()
        self._streams.addListener(self)
        if not job.main.isActive:
            self._end(job.main.exception())

    def onQueryStarted(self, event: QueryStartedEvent) -> None:
        """No-op: the query starts before this listener is registered."""

    def onQueryProgress(self, event: QueryProgressEvent) -> None:
        if (
            str(event.progress.runId) == self._run_id
            and "addBatch" in event.progress.durationMs
        ):
            self._report(
                f"after batch {event.progress.batchId}", event.progress.batchId
            )

    def onQueryTerminated(self, event: QueryTerminatedEvent) -> None:
        if str(event.runId) == self._run_id:
            self._end(event.exception)

    def wait(self) -> None:
        """Wait for the final report, as listeners are asynchronous and the application may exit first."""
        self._has_ended.wait(_LISTENER_WAIT_SECONDS)

    def _end(self, error: object) -> None:
        if self._is_ending.acquire(blocking=False):
            try:
                self._streams.removeListener(self)
                self._report("failed" if error else "stopped", None)
            finally:
                self._has_ended.set()
