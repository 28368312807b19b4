"""Reconcile the output feeds against the score table, since delivery is only at-least-once."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.operators.records import alerts, enriched, from_feed, to_feed
from riskloom.sources.topics import ALERT_TOPIC, ENRICHED_TOPIC, Topic


def reconcile_feeds(
    scores: DataFrame, enriched_feed: Topic, alert_feed: Topic
) -> DataFrame:
    """Return one row per feed with expected and delivered record counts and their discrepancies.

    ``missing`` records are only in the table and ``unexpected`` records are only in the feed. ``repeated``
    counts duplicate deliveries beyond the expected number, which are caused by batch retries.
    """
    return _reconcile_feed(ENRICHED_TOPIC, enriched(scores), enriched_feed).union(
        _reconcile_feed(ALERT_TOPIC, alerts(scores), alert_feed)
    )


def _reconcile_feed(
    feed_name: str, expected_records: DataFrame, feed: Topic
) -> DataFrame:
    def hash_payloads(df: DataFrame, is_delivery: bool) -> DataFrame:
        digest = F.unhex(F.sha2("payload", 256)).alias("digest")
        return to_feed(df).select(digest, F.lit(is_delivery).alias("is_delivery"))

    expected, delivered = F.col("due"), F.col("sent")
    metrics = {
        "expected": expected,
        "delivered": delivered,
        "missing": F.when(delivered < expected, expected - delivered),
        "repeated": F.when(
            (delivered > expected) & (expected > 0), delivered - expected
        ),
        "unexpected": F.when(expected == 0, delivered),
    }
    return (
        hash_payloads(expected_records, False)
        .union(hash_payloads(from_feed(feed.read(), expected_records.schema), True))
        .groupBy("digest")
        .agg(
            F.count_if(~F.col("is_delivery")).alias("due"),
            F.count_if("is_delivery").alias("sent"),
        )
        .agg(
            F.lit(feed_name).alias("feed"),
            *(
                F.coalesce(F.sum(value), F.lit(0)).alias(metric)
                for metric, value in metrics.items()
            ),
        )
    )
