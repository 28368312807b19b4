"""Stream-stream join of payments with their subsequent reviews and chargebacks."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.config import DAY_MS
from riskloom.functions.values import is_identifier
from riskloom.operators.skew import SALT_COLUMN, explode_salts, with_hash_salt
from riskloom.sources.catalog import LOAD_ID, CatalogTable
from riskloom.streaming.batches import (
    EVICT_WITH_DATA,
    LiveResult,
    StreamRun,
    with_event_time,
)

FEEDBACK_WINDOW_MS = 30 * DAY_MS


def join_feedback(
    payments: DataFrame,
    feedback: DataFrame,
    window_ms: int = FEEDBACK_WINDOW_MS,
    disorder_ms: int | None = None,
    busy_ids: DataFrame | None = None,
) -> DataFrame:
    """Join each payment delivery to the feedback reported up to ``window_ms`` after its arrival.

    Set ``disorder_ms`` to the maximum lateness of either stream relative to its own latest event time.
    Rows are then evicted from state once they can no longer match. If unset, state is unbounded.

    ``busy_ids`` are hot keys, from :func:`riskloom.operators.skew.find_hot_keys` on stored payments,
    to salt across multiple tasks. They affect state partitioning and must not change across restarts.
    """
    has_id = is_identifier("transaction_id")
    deliveries = payments.where(has_id).select(
        "seq", "transaction_id", "account_id", "arrival_ms"
    )
    report_cols = ["feedback_id", "transaction_id", "confirmed_fraud", "channel"]
    reports = feedback.where(has_id).select(
        *report_cols, F.unix_millis("reported_at").alias("reported_ms")
    )
    reports = _pre_deduplicate_reports(reports)

    delay_ms = F.try_subtract("reported_ms", "arrival_ms")
    is_within_window = delay_ms.between(0, window_ms)
    if disorder_ms is None:
        reports = reports.dropDuplicates(["feedback_id"])
    else:
        deliveries = with_event_time(
            deliveries, "arrival_ms", disorder_ms + 1, "arrived_at"
        )
        reports = with_event_time(
            reports, "reported_ms", disorder_ms + 1, "reported_at"
        )
        reports = reports.dropDuplicates(["feedback_id", "reported_at"])
        # Spark uses this time range to evict state. The extra day allows for daylight saving changes.
        upper_bound = F.col("arrived_at") + F.expr(
            f"INTERVAL {window_ms + DAY_MS} MILLISECONDS"
        )
        is_within_window &= (F.col("reported_at") >= F.col("arrived_at")) & (
            F.col("reported_at") <= upper_bound
        )

    join_keys = ["transaction_id"]
    if busy_ids is not None:
        deliveries = with_hash_salt(deliveries, "transaction_id", "seq", busy_ids)
        reports = explode_salts(reports, "transaction_id", busy_ids)
        join_keys.append(SALT_COLUMN)
    joined_df = (
        deliveries.join(reports, join_keys)
        .where(is_within_window)
        .withColumn("delay_ms", delay_ms)
    )
    return joined_df.select(
        "seq",
        "feedback_id",
        "transaction_id",
        "account_id",
        "confirmed_fraud",
        "channel",
        "delay_ms",
    )


def start_feedback_sink(joined_df: DataFrame, path: str, run: StreamRun) -> LiveResult:
    """Append the output of :func:`join_feedback` to a table with exactly-once semantics."""
    table = CatalogTable.in_folder(joined_df.sparkSession, path, joined_df.schema)
    query = run.start_stateful(joined_df, table.append, settings=EVICT_WITH_DATA)
    return LiveResult(query, lambda: table.read().drop(LOAD_ID))


def _pre_deduplicate_reports(reports: DataFrame) -> DataFrame:
    """Deduplicate each Arrow batch to limit skew, as streaming ``dropDuplicates`` shuffles every row."""

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from pa.table(batch).group_by(batch.column_names).aggregate(
                []
            ).to_batches()

    return reports.mapInArrow(deduplicate_batches, reports.schema)
