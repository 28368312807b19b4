"""Deduplicate the at-least-once alert feed so that responders receive one alert per transaction.

Emitted IDs are tracked in Spark's state store and evicted as detection time advances. Payment time
is not used, so alerts for late payments need no special handling.

Spark drops deliveries that fall behind the detection-time watermark. These late deliveries are checked
against the output table instead, so neither out-of-order data nor clock skew causes a lost alert.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.config import DAY_MS
from riskloom.functions.numbers import LONG_MIN
from riskloom.functions.times import current_time_ms
from riskloom.functions.values import is_identifier
from riskloom.schemas import LONG, TEXT, build_schema
from riskloom.sources.catalog import LOAD_ID, CatalogTable
from riskloom.sources.keyed import KeyedTable
from riskloom.sources.loads import Batch
from riskloom.streaming.batches import (
    EVICT_WITH_DATA,
    LiveResult,
    StreamRun,
    with_event_time,
)

log = logging.getLogger(__name__)

# Message retention period of the alert feed.
FEED_RETENTION_MS = 30 * DAY_MS

_CLOCK, _IS_FIRST = "_clock_ms", "_is_first"


def start_alert_consumer(
    deliveries: DataFrame,
    output: str,
    run: StreamRun,
    horizon_ms: int = FEED_RETENTION_MS,
) -> LiveResult:
    """Deduplicate ``deliveries`` by ``transaction_id`` and immediately append them, unchanged, to a table.

    An ID is retained until the feed's ``detection_ts`` is ``horizon_ms`` past its own. Deliveries
    without an ID or a detection time bypass deduplication. A retried batch overwrites its own rows.
    """
    if horizon_ms < 1:
        raise ValueError("horizon_ms must be positive")
    consumer = _AlertDeduplicator(deliveries, output, run, horizon_ms)
    query = run.start_stateful(
        consumer.marked_deliveries(), consumer.pass_on, settings=EVICT_WITH_DATA
    )
    return LiveResult(query, lambda: consumer.passed.read().drop(LOAD_ID))


class _AlertDeduplicator:
    def __init__(
        self, deliveries: DataFrame, output: str, run: StreamRun, horizon_ms: int
    ):
        spark = deliveries.sparkSession
        clock_schema = build_schema(stream_id=TEXT, latest_ms=LONG)
        self.passed = CatalogTable.in_folder(spark, output, deliveries.schema)
        self._clock = KeyedTable.create_if_missing(
            spark, f"{run.checkpoint}/clock", clock_schema, ["stream_id"], 1
        )
        self._deliveries = deliveries
        self._horizon_ms = horizon_ms
        # Use half the horizon: an ID expires one delay after its event time, and the watermark lags by another.
        self._delay_ms = (horizon_ms + 1) // 2

    def marked_deliveries(self) -> DataFrame:
        """Union the first delivery per ID (``_IS_FIRST`` true) with all deliveries (``_IS_FIRST`` false)."""
        # Clamp the event time: a future timestamp must not evict every ID, and watermarks start at the epoch.
        event_time_ms = F.greatest(F.least("detection_ts", current_time_ms()), F.lit(1))
        timestamped_df = self._deliveries.withColumn(
            _CLOCK, F.when(_can_deduplicate(), event_time_ms)
        )
        eligible_df = _pre_deduplicate_deliveries(
            timestamped_df.where(_can_deduplicate())
        )
        eligible_df = with_event_time(eligible_df, _CLOCK, self._delay_ms, "_at")
        deduped_df = eligible_df.dropDuplicatesWithinWatermark(["transaction_id"]).drop(
            "_at"
        )
        return deduped_df.withColumn(_IS_FIRST, F.lit(True)).union(
            timestamped_df.withColumn(_IS_FIRST, F.lit(False))
        )

    def pass_on(self, batch_df: DataFrame, batch: Batch) -> None:
        if self._clock.includes(batch):
            return
        previous_clock = self._clock.read().first()
        latest_ms = previous_clock.latest_ms if previous_clock else 0
        is_late = ~F.col(_IS_FIRST) & (F.col(_CLOCK) <= latest_ms - self._delay_ms)
        output_df = batch_df.where(F.col(_IS_FIRST) | ~_can_deduplicate())
        oldest_ms = batch_df.where(is_late).agg(F.min("detection_ts")).first()[0]
        if oldest_ms is not None:
            log.warning(
                "alerts detected as early as %d have come after %d",
                oldest_ms,
                latest_ms,
            )
            output_df = output_df.unionByName(
                self._never_passed(batch_df, is_late, oldest_ms, batch)
            )
        self.passed.append(output_df, batch)
        new_latest_ms = F.greatest(F.max(_CLOCK), F.lit(latest_ms)).alias("latest_ms")
        self._clock.upsert(
            batch_df.agg(F.lit(batch.stream_id).alias("stream_id"), new_latest_ms),
            batch,
        )

    def _never_passed(
        self, batch_df: DataFrame, is_late: Column, oldest_ms: int, batch: Batch
    ) -> DataFrame:
        """Return one late delivery per ID not already emitted within the horizon or in this batch."""
        is_within_horizon = F.col("detection_ts") >= max(
            oldest_ms - self._horizon_ms, LONG_MIN
        )
        emitted_df = self.passed.read().where(
            is_within_horizon & (F.col(LOAD_ID) != batch.load_id)
        )
        seen_ids = emitted_df.select("transaction_id").union(
            batch_df.where(_IS_FIRST).select("transaction_id")
        )
        late_df = batch_df.where(is_late).dropDuplicates(["transaction_id"])
        return late_df.join(seen_ids.distinct(), "transaction_id", "left_anti")


def _can_deduplicate() -> Column:
    return is_identifier("transaction_id") & F.col("detection_ts").isNotNull()


def _pre_deduplicate_deliveries(deliveries: DataFrame) -> DataFrame:
    """Deduplicate each Arrow batch by ID to limit skew, as streaming deduplication shuffles every row."""

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            encoded_ids = batch["transaction_id"].dictionary_encode().indices.to_numpy()
            yield batch.take(np.unique(encoded_ids, return_index=True)[1])

    return deliveries.mapInArrow(deduplicate_batches, deliveries.schema)
