"""End-to-end deployment smoke test using a known fraudulent payment that must trigger an alert."""

from __future__ import annotations

import time
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.functions.times import current_time_ms
from riskloom.operators.monitoring import (
    DEAD_LETTER_STAGE,
    FAIL,
    PASS,
    WARN,
    consumer_lag,
    count_messages_by_stage,
)
from riskloom.operators.records import conform_to_schema, from_feed, to_messages
from riskloom.schemas import ALERT, PAYMENT, select_fields
from riskloom.sources.offsets import GroupOffsets
from riskloom.sources.topics import Topic
from riskloom.workspace import materialize

PROBE_TIMEOUT_SECONDS = 35
_POLL_INTERVAL_SECONDS = 2

# A large amount in a high-risk country, which scores 0.55 on a new account.
PROBE_PAYMENT = {
    "amount": 4999.99,
    "currency": "USD",
    "country": "NG",
    "city": "Lagos",
    "latitude": 6.5244,
    "longitude": 3.3792,
    "is_fraud": True,
    "fraud_pattern": "validation_test",
}


@dataclass(frozen=True)
class Deployment:
    """A scoring job's topics and offsets. This class does no scoring, so it cannot mask a stopped job."""

    raw: Topic
    enriched: Topic
    alerts: Topic
    quarantine: Topic
    offsets: GroupOffsets

    def send_probe(self, wait_seconds: float = 0) -> str:
        """Publish a probe for a new account, wait up to ``wait_seconds`` for an alert, and return the probe ID."""
        probe_id = f"probe-{uuid.uuid4()}"
        values = {**PROBE_PAYMENT, "transaction_id": probe_id, "account_id": probe_id}
        columns = {name: F.lit(value) for name, value in values.items()}
        payment = self.offsets.spark.range(0, 1, 1, 1).withColumns(
            {**columns, "timestamp_ms": current_time_ms()}
        )
        self.raw.publish(to_messages(conform_to_schema(payment, PAYMENT)))
        deadline = time.monotonic() + wait_seconds
        while (remaining := deadline - time.monotonic()) > 0 and self._alerts_for(
            probe_id
        ).isEmpty():
            time.sleep(min(remaining, _POLL_INTERVAL_SECONDS))
        return probe_id

    def totals(self, probe_id: str) -> DataFrame:
        """Return one row with the current message count per stage and whether the probe triggered an alert."""
        stages = {
            **self._stages(),
            "quarantined": self.quarantine.read(),
            "unread": self.offsets.unread(self.raw.read()),
            "probe_alerts": self._alerts_for(probe_id),
        }
        counts = (
            count_messages_by_stage(stages)
            .groupBy()
            .pivot("stage", list(stages))
            .sum("n")
        )
        return materialize(
            counts.withColumn(
                "status", F.when(F.col("probe_alerts") > 0, PASS).otherwise(WARN)
            )
        )

    def checks(self, probe_id: str, dead_letters: DataFrame) -> DataFrame:
        """Return ``check_name``, ``observed`` and ``status`` for each stage, consumer lag, the probe, and overall.

        Consumer lag excludes the probe. The overall row has the worst status and the number of failed checks.
        """
        failed_messages = dead_letters.select("payload").union(
            self.quarantine.read().select("payload")
        )
        stages = {
            **self._stages(),
            DEAD_LETTER_STAGE: failed_messages,
            "probe": self._alerts_for(probe_id),
        }
        traffic = stages["raw"].where(~F.col("msg_key").eqNullSafe(probe_id))
        lag = consumer_lag(traffic, self.offsets.read()).agg(
            F.lit("consumer_lag"),
            F.max("total_lag"),
            F.coalesce(F.max("status"), F.lit(WARN)),
        )
        checks = materialize(
            count_messages_by_stage(stages)
            .union(lag)
            .toDF("check_name", "observed", "status")
        )
        failure_count, warning_count = (
            F.count_if(F.col("status") == status) for status in (FAIL, WARN)
        )
        overall_status = (
            F.when(failure_count > 0, FAIL)
            .when(warning_count > 0, WARN)
            .otherwise(PASS)
        )
        return checks.union(checks.agg(F.lit("overall"), failure_count, overall_status))

    def _stages(self) -> dict[str, DataFrame]:
        return {
            "raw": self.raw.read(),
            "enriched": self.enriched.read(),
            "alerts": self.alerts.read(),
        }

    def _alerts_for(self, probe_id: str) -> DataFrame:
        matches = self.alerts.read().where(F.col("payload").contains(probe_id))
        return from_feed(matches, select_fields(ALERT, ["transaction_id"])).where(
            F.col("transaction_id") == probe_id
        )
