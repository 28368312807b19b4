"""Streaming aggregations that upsert updated results into a table.

No watermark is set, so late rows are always counted in their window. Partial aggregation before
the shuffle limits a hot key to one row per task and micro-batch.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.config import DEFAULT_RULES, MINUTE_MS, RuleConfig
from riskloom.functions.numbers import saturating_subtract
from riskloom.functions.times import window_start
from riskloom.operators.decode import decode_messages
from riskloom.operators.monitoring import summarize_ingest, throughput
from riskloom.operators.validation import scorable
from riskloom.sources.catalog import LOAD_ID, CatalogTable
from riskloom.sources.keyed import KeyedTable
from riskloom.sources.loads import Batch
from riskloom.sources.tables import create_empty_df
from riskloom.streaming.batches import LiveResult, StreamRun

log = logging.getLogger(__name__)

PROBING_WINDOW_MS = 10 * MINUTE_MS
PROBING_SLIDE_MS = 5 * MINUTE_MS


def start_ingest_summary(messages: DataFrame, path: str, run: StreamRun) -> LiveResult:
    """Log the raw topic's running totals after each micro-batch and append them to a history table."""
    spark = messages.sparkSession
    totals = summarize_ingest(decode_messages(messages))
    history_table = CatalogTable.in_folder(spark, path, totals.schema)

    def read_latest_totals() -> DataFrame:
        initial_totals = summarize_ingest(
            decode_messages(create_empty_df(spark, messages.schema))
        )
        return (
            history_table.read()
            .drop(LOAD_ID)
            .union(initial_totals)
            .orderBy(F.desc("total"))
            .limit(1)
        )

    def record_totals(batch_df: DataFrame, batch: Batch) -> None:
        history_table.append(batch_df, batch)
        log.info("totals after batch %d: %s", batch.number, batch_df.first())

    return LiveResult(
        run.start_stateful(totals, record_totals, "complete"), read_latest_totals
    )


def start_throughput(
    topics: Mapping[str, DataFrame], path: str, run: StreamRun
) -> LiveResult:
    """Start a stream that tracks message and byte rates per topic and minute."""
    return _start_upsert_stream(
        throughput(topics), ["topic", "window_start_ms"], path, run
    )


def start_merchant_probing(
    payments: DataFrame, path: str, run: StreamRun, config: RuleConfig = DEFAULT_RULES
) -> LiveResult:
    """Track sliding windows in which a merchant received many micro-payments across all accounts.

    Probes are counted per account, so the distinct account count needs no per-window set in state.
    """
    latest_start = window_start(F.col("timestamp_ms"), PROBING_SLIDE_MS)
    offsets = range(0, PROBING_WINDOW_MS, PROBING_SLIDE_MS)
    window_starts = F.array(
        *(saturating_subtract(latest_start, F.lit(offset)) for offset in offsets)
    )
    key_cols = ["merchant_id", "window_start_ms", "account_id"]
    probes_per_account = (
        scorable(payments)
        .where(
            F.col("merchant_id").isNotNull() & (F.col("amount") < config.micro_amount)
        )
        .withColumn("window_start_ms", F.explode(window_starts))
        .groupBy(*key_cols)
        .agg(F.count("*").alias("probes"))
    )
    probe_counts = _start_upsert_stream(probes_per_account, key_cols, path, run)

    def read_flagged_windows() -> DataFrame:
        return (
            probe_counts.read()
            .groupBy("merchant_id", "window_start_ms")
            .agg(F.sum("probes").alias("probes"), F.count("*").alias("account_count"))
            .where(F.col("probes") >= config.micro_count)
        )

    return LiveResult(probe_counts.query, read_flagged_windows)


def _start_upsert_stream(
    agg_df: DataFrame, key_cols: list[str], path: str, run: StreamRun
) -> LiveResult:
    table = KeyedTable.create_if_missing(
        agg_df.sparkSession, path, agg_df.schema, key_cols
    )
    return LiveResult(run.start_stateful(agg_df, table.upsert, "update"), table.read)
