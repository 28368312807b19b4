"""Materialized views of the scored stream. Each ``update`` method is a ``LiveScorer`` consumer.

State lives in the stored table itself, so it survives restarts and late rows are never dropped.
Each batch is applied once, so retries are idempotent. ``INPUTS`` lists the payment columns that a
view requires in the scorer's input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.config import HOUR_MS
from riskloom.functions.numbers import sum_if, thousandths
from riskloom.functions.times import window_start
from riskloom.functions.values import is_identifier
from riskloom.operators.records import conform_to_schema, deduplicate_alerts
from riskloom.operators.scoring import ARRIVAL_INPUTS
from riskloom.operators.skew import look_up
from riskloom.schemas import ALERT, DOUBLE, LONG, TEXT, TRANSACTION, build_schema
from riskloom.sources.keyed import KeyedTable
from riskloom.sources.loads import Batch


class AlertLedger:
    """Deduplicated alerts for responders: the first per transaction ID, plus all alerts without an ID."""

    SCHEMA = build_schema(build_schema(seq=LONG), ALERT)
    INPUTS = tuple(
        name for name in TRANSACTION.names if name in (*ARRIVAL_INPUTS, *ALERT.names)
    )

    def __init__(self, spark: SparkSession, path: str):
        schema = build_schema(self.SCHEMA, alert_key=TEXT)
        self._table = KeyedTable.create_if_missing(spark, path, schema, ["alert_key"])

    def update(self, scored: DataFrame, batch: Batch) -> None:
        seq_key = F.concat(F.lit(f"{batch.stream_id}:"), "seq")
        id_key = F.when(
            is_identifier("transaction_id"), F.concat(F.lit("id:"), "transaction_id")
        )
        alerts_df = deduplicate_alerts(
            conform_to_schema(scored.where("fraud_detected"), self.SCHEMA)
        )
        alerts_df = alerts_df.withColumn("alert_key", F.coalesce(id_key, seq_key))
        self._table.merge(
            lambda existing_df: alerts_df.join(existing_df, "alert_key", "left_anti"),
            batch,
            matching=alerts_df,
        )

    def read(self) -> DataFrame:
        return self._table.read().drop("alert_key")


class CountryDashboard:
    """Payment, alert and risk aggregates per country and event-time hour."""

    INPUTS = ARRIVAL_INPUTS
    KEY = build_schema(hour_start_ms=LONG, country=TEXT)
    SUMS = build_schema(
        total=LONG, fraud_count=LONG, flagged_amount=DOUBLE, risk_thousandths=LONG
    )

    def __init__(self, spark: SparkSession, path: str):
        schema = build_schema(self.KEY, self.SUMS)
        self._table = KeyedTable.create_if_missing(spark, path, schema, self.KEY.names)

    def update(self, scored: DataFrame, batch: Batch) -> None:
        key_columns = self.KEY.names
        is_flagged = F.col("fraud_detected")
        hour_start = window_start(F.col("timestamp_ms"), HOUR_MS).alias("hour_start_ms")
        batch_totals_df = scored.groupBy(hour_start, "country").agg(
            F.count("*").alias("total"),
            F.count_if(is_flagged).alias("fraud_count"),
            sum_if(is_flagged, F.col("amount")).alias("flagged_amount"),
            F.sum(thousandths(F.col("risk_score"))).alias("risk_thousandths"),
        )

        def merge_totals(existing_df: DataFrame) -> DataFrame:
            combined_df = batch_totals_df.unionByName(existing_df)
            return combined_df.groupBy(*key_columns).agg(
                *(F.sum(name).alias(name) for name in self.SUMS.names)
            )

        self._table.merge(merge_totals, batch, matching=batch_totals_df)

    def read(self) -> DataFrame:
        avg_risk = F.col("risk_thousandths") / F.col("total") / 1000
        return (
            self._table.read().withColumn("avg_risk", avg_risk).drop("risk_thousandths")
        )


class CardBlockList:
    """Cards that triggered an alert, with totals of the later payments that a block would have stopped."""

    INPUTS = (*ARRIVAL_INPUTS, "card_id")
    BLOCK = build_schema(
        card_id=TEXT, blocked_seq=LONG, blocked_ms=LONG, account_id=TEXT
    )

    def __init__(self, spark: SparkSession, path: str):
        schema = build_schema(self.BLOCK, later_txns=LONG, later_amount=DOUBLE)
        self._table = KeyedTable.create_if_missing(spark, path, schema, ["card_id"])

    def update(self, scored: DataFrame, batch: Batch) -> None:
        payments_df = scored.where(is_identifier("card_id"))
        self._table.merge(
            lambda existing_df: self._changes(existing_df, payments_df),
            batch,
            matching=payments_df,
        )

    def read(self) -> DataFrame:
        return self._table.read()

    def _changes(self, existing_df: DataFrame, payments_df: DataFrame) -> DataFrame:
        """Return the rows to upsert, using each card's existing block or else its first alert in this batch."""
        candidates_df = payments_df.where("fraud_detected").select(
            "card_id",
            F.col("seq").alias("blocked_seq"),
            F.col("arrival_ms").alias("blocked_ms"),
            "account_id",
            F.lit(0).alias("later_txns"),
            F.lit(0.0).alias("later_amount"),
            F.lit(True).alias("is_new"),
        )
        blocks_df = (
            candidates_df.unionByName(existing_df.withColumn("is_new", F.lit(False)))
            .groupBy("card_id")
            .agg(F.min(F.struct("is_new", *existing_df.columns[1:])).alias("first"))
            .select("card_id", "first.*")
        )
        is_after_block = ~F.col("is_new") | (F.col("seq") > F.col("blocked_seq"))
        return (
            look_up(
                payments_df.select("card_id", "seq", "amount"),
                blocks_df,
                "card_id",
                "inner",
            )
            .groupBy(*self.BLOCK.names)
            .agg(
                (F.max("later_txns") + F.count_if(is_after_block)).alias("later_txns"),
                (F.max("later_amount") + sum_if(is_after_block, F.col("amount"))).alias(
                    "later_amount"
                ),
            )
        )
