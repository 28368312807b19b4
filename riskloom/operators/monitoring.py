"""Topic health metrics: consumer lag, late data, key skew, empty stages and schema drift.

``decoded`` always refers to the output of :func:`riskloom.operators.decode.decode_messages`.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskloom.config import (
    ALLOWED_LATENESS_MS,
    DEFAULT_RULES,
    MINUTE_MS,
    SECOND_MS,
    RuleConfig,
)
from riskloom.functions.numbers import saturating_subtract
from riskloom.functions.times import utc_date, window_start
from riskloom.functions.values import large_literal, header_value, payload_bytes
from riskloom.operators.decode import (
    accepted,
    decode_messages,
    is_accepted,
    payload_entries,
)
from riskloom.operators.records import from_feed
from riskloom.operators.scoring import ARRIVAL_INPUTS, score_by_arrival
from riskloom.operators.timeline import SLICE_COLUMN, Timeline, count, running_max
from riskloom.schemas import ALERT, PAYMENT, select_fields, build_schema
from riskloom.workspace import materialize

PASS, WARN, FAIL = "PASS", "WARN", "FAIL"

# Inclusive upper bounds on total lag, in messages, for PASS and WARN respectively.
HEALTHY_LAG, TOLERABLE_LAG = 1_000, 10_000

DEAD_LETTER_STAGE = "dead_letter"

_MIB = 1024 * 1024


def message_counters() -> dict[str, Column]:
    """Return aggregates for decoded messages: counts by outcome and fraud label, and payload bytes."""
    total_count = F.count("*")
    accepted_count = F.count_if(is_accepted())
    fraud_count = F.count_if(is_accepted() & F.col("is_fraud"))
    return {
        "total": total_count,
        "accepted": accepted_count,
        "rejected": total_count - accepted_count,
        "fraud": fraud_count,
        "normal": total_count - fraud_count,
        "payload_bytes": F.coalesce(F.sum(payload_bytes()), F.lit(0)),
    }


def summarize_ingest(decoded: DataFrame) -> DataFrame:
    """Return one row of :func:`message_counters`, with the fraud percentage and payload size in MiB.

    On a stream, these are running totals.
    """
    totals = decoded.agg(
        *(expr.alias(name) for name, expr in message_counters().items())
    )
    fraud_percent = F.coalesce(
        F.try_divide(100.0 * F.col("fraud"), "total"), F.lit(0.0)
    )
    derived_cols = {
        "fraud_percent": fraud_percent,
        "payload_mib": F.col("payload_bytes") / _MIB,
    }
    return totals.withColumns(derived_cols).drop("payload_bytes")


def with_key_positions(messages: DataFrame) -> DataFrame:
    """Add ``key_position``, a 1-based row number per key in offset order; null for unkeyed messages."""
    has_key = F.col("msg_key").isNotNull()
    timeline = Timeline(messages, "msg_key", ["msg_offset"])
    keyed = timeline.with_earlier(
        timeline.sliced(messages.where(has_key)), key_position=count()
    )
    numbered = keyed.withColumn("key_position", F.col("key_position") + 1).drop(
        SLICE_COLUMN
    )
    return numbered.unionByName(messages.where(~has_key), allowMissingColumns=True)


def throughput(
    topics: Mapping[str, DataFrame], window_ms: int = MINUTE_MS
) -> DataFrame:
    """Compute message and byte rates per topic and arrival-time window, for batch or streaming input."""
    start = window_start(F.col("arrival_ms"), window_ms).alias("window_start_ms")
    message_sizes = (
        messages.select(
            F.lit(name).alias("topic"), start, payload_bytes().alias("bytes")
        )
        for name, messages in topics.items()
    )
    window_seconds = window_ms / SECOND_MS
    return (
        reduce(DataFrame.union, message_sizes)
        .groupBy("topic", "window_start_ms")
        .agg(
            F.count("*").alias("messages"),
            (F.count("*") / window_seconds).alias("msgs_per_s"),
            (F.sum("bytes") / window_seconds).alias("bytes_per_s"),
        )
    )


def count_messages_by_stage(stages: Mapping[str, DataFrame]) -> DataFrame:
    """Count messages per stage. Empty stages get a WARN status, except for the dead-letter stage."""
    counts = (
        df.agg(F.lit(name).alias("stage"), F.count("*").alias("n"))
        for name, df in stages.items()
    )
    return reduce(DataFrame.union, counts).withColumn("status", _stage_status())


def daily_stage_counts(
    decoded: DataFrame, dead_letters: DataFrame, config: RuleConfig = DEFAULT_RULES
) -> DataFrame:
    """Like :func:`count_messages_by_stage`, but per arrival day, scoring messages as the live job does."""
    messages = materialize(decoded.select(*ARRIVAL_INPUTS, "reason"))
    flagged = score_by_arrival(accepted(messages), config).where("fraud_detected")
    output_stage = F.when(is_accepted(), "enriched").otherwise(DEAD_LETTER_STAGE)
    stage_events = (
        messages.select(
            "arrival_ms", F.explode(F.array(F.lit("raw"), output_stage)).alias("stage")
        )
        .union(flagged.select("arrival_ms", F.lit("alerts")))
        .union(dead_letters.select("arrival_ms", F.lit(DEAD_LETTER_STAGE)))
    )
    stages = ["raw", "enriched", "alerts", DEAD_LETTER_STAGE]
    return (
        stage_events.groupBy(utc_date(F.col("arrival_ms")).alias("arrival_day"))
        .agg(*(F.count_if(F.col("stage") == stage).alias(stage) for stage in stages))
        .unpivot("arrival_day", stages, "stage", "n")
        .withColumn("status", _stage_status())
    )


def consumer_lag(messages: DataFrame, commits: DataFrame) -> DataFrame:
    """Compute each consumer group's lag from its latest commits and the partition end offsets."""
    offset = F.col("committed_offset")
    end_offsets = messages.groupBy("partition_id").agg(
        (F.max("msg_offset") + 1).alias("end_offset")
    )
    latest_commit = F.max(F.when(offset.isNotNull(), F.struct("committed_ms", offset)))
    total_lag = F.col("total_lag")
    status = (
        F.when(total_lag <= HEALTHY_LAG, PASS)
        .when(total_lag > TOLERABLE_LAG, FAIL)
        .otherwise(WARN)
    )
    return (
        commits.groupBy("group_id", "partition_id")
        .agg(latest_commit["committed_offset"].alias("committed_offset"))
        .join(end_offsets, "partition_id", "left")
        .groupBy("group_id")
        .agg(
            F.count(_consumer_lag()).alias("partitions_counted"),
            F.sum(_consumer_lag()).alias("total_lag"),
            F.max(_consumer_lag()).alias("max_lag"),
        )
        .withColumn("status", status)
    )


def get_daily_last_seq(messages: DataFrame) -> DataFrame:
    """Return each ``arrival_day`` with ``last_seq``, the highest ``seq`` received on or before that day."""
    days = messages.groupBy(utc_date(F.col("arrival_ms")).alias("arrival_day")).agg(
        F.max("seq").alias("seq")
    )
    return days.select(
        "arrival_day",
        F.max("seq").over(Window.orderBy("arrival_day")).alias("last_seq"),
    )


def get_daily_consumer_positions(messages: DataFrame, commits: DataFrame) -> DataFrame:
    """Return the scorer's committed offset, counts and lag per partition after consuming each day.

    ``commits`` must come from a job that ends a batch at each :func:`get_daily_last_seq` boundary.
    """
    days = [
        {"arrival_day": str(day), "last_seq": last_seq}
        for day, last_seq in get_daily_last_seq(messages).collect()
    ]
    end_offsets = messages.groupBy("partition_id").agg(
        (F.max("msg_offset") + 1).alias("end_offset")
    )
    cutoffs = end_offsets.select(
        "*",
        F.inline(
            large_literal(days, "array<struct<arrival_day: date, last_seq: bigint>>")
        ),
    )
    # Deduplicate commits from retried batches. At the same seq, commits sort before end-of-day rows.
    events = (
        commits.drop("committed_ms")
        .distinct()
        .unionByName(cutoffs, allowMissingColumns=True)
    )
    running_window = Window.partitionBy("partition_id").orderBy(
        "last_seq", "arrival_day"
    )
    position = F.max("committed_offset").over(running_window)
    return events.select(
        "arrival_day",
        "partition_id",
        position.alias("committed_offset"),
        *(
            F.sum(outcome).over(running_window).alias(outcome)
            for outcome in ("scored", "quarantined")
        ),
        (F.col("end_offset") - position).alias("lag_messages"),
    ).where(F.col("arrival_day").isNotNull())


def consumer_lag_history(messages: DataFrame, commits: DataFrame) -> DataFrame:
    """Compute each consumer group's lag at each of its commits.

    The as-of join is implemented as a running maximum over the union of messages and commits.
    """
    committed_offsets = (
        commits.where(F.col("committed_offset").isNotNull())
        .groupBy("group_id", "partition_id", F.col("committed_ms").alias("at_ms"))
        .agg(F.max("committed_offset").alias("committed_offset"))
    )
    arrivals = messages.groupBy("partition_id", F.col("arrival_ms").alias("at_ms")).agg(
        (F.max("msg_offset") + 1).alias("reached")
    )
    events = materialize(
        committed_offsets.unionByName(arrivals, allowMissingColumns=True)
    )
    # Arrivals have a null group_id, so they sort before commits in the same millisecond.
    timeline = Timeline(events, "partition_id", ["at_ms", "group_id"])
    return (
        timeline.with_earlier(
            timeline.sliced(events), end_offset=running_max(F.col("reached"))
        )
        .where(F.col("committed_offset").isNotNull())
        .select(
            "group_id",
            "partition_id",
            F.col("at_ms").alias("committed_ms"),
            "committed_offset",
            "end_offset",
            _consumer_lag().alias("lag_messages"),
        )
    )


def late_arrivals(
    decoded: DataFrame, allowed_lateness_ms: int = ALLOWED_LATENESS_MS
) -> DataFrame:
    """Return accepted messages with event times before their partition's watermark, and their lateness."""
    columns = ("seq", "partition_id", "account_id", "timestamp_ms")
    messages = materialize(accepted(decoded).select(*columns))
    timeline = Timeline(messages, "partition_id", ["seq"])
    event_time = F.col("timestamp_ms")
    watermark = F.col("watermark_ms")
    return (
        timeline.with_earlier(timeline.sliced(messages), newest=running_max(event_time))
        .withColumn(
            "watermark_ms",
            saturating_subtract(F.col("newest"), F.lit(allowed_lateness_ms)),
        )
        .where(event_time < watermark)
        .select(
            *columns,
            watermark,
            saturating_subtract(watermark, event_time).alias("late_by_ms"),
        )
    )


def partition_health(messages: DataFrame) -> DataFrame:
    """Report offset gaps, missing and mismatched keys, and the top key's share per topic partition."""
    key, row_count = F.col("msg_key"), F.col("rows")
    top_key = F.min(
        F.when(key.isNotNull(), F.struct((-row_count).alias("negated"), key))
    )
    key_stats = (
        decode_messages(messages)
        .groupBy("partition_id", "msg_key")
        .agg(
            F.count("*").alias("rows"),
            F.count_if(is_accepted() & (key != F.col("account_id"))).alias("miskeyed"),
        )
        .groupBy("partition_id")
        .agg(
            F.sum(row_count).alias("messages"),
            F.sum(F.when(key.isNull(), row_count).otherwise(0)).alias("unkeyed"),
            F.sum("miskeyed").alias("miskeyed"),
            top_key["msg_key"].alias("top_key"),
            (F.coalesce(-top_key["negated"], F.lit(0)) / F.sum(row_count)).alias(
                "top_key_share"
            ),
        )
    )
    return key_stats.join(_count_offset_gaps(messages), "partition_id").select(
        "partition_id", "messages", "missing_offsets", *key_stats.columns[2:]
    )


def payload_field_drift(decoded: DataFrame) -> DataFrame:
    """Count occurrences and null values of each top-level JSON key per schema version."""
    entries = accepted(decoded).select(
        header_value("schema_version").alias("schema_version"),
        F.posexplode(payload_entries()).alias("place", "field_name", "value"),
    )
    field_counts = materialize(
        entries.groupBy("schema_version", "field_name").agg(
            F.count("*").alias("present"),
            F.count_if(F.col("value").isNull()).alias("null_values"),
            F.count_if(F.col("place") == 0).alias("comes_first"),
        )
    )
    # Every accepted message has exactly one first key, so counting first keys counts messages.
    version_counts = field_counts.groupBy(F.col("schema_version").alias("version")).agg(
        F.sum("comes_first").alias("messages")
    )
    return field_counts.join(
        version_counts, F.col("schema_version").eqNullSafe(F.col("version"))
    ).select(
        "schema_version",
        "field_name",
        "present",
        "null_values",
        (F.col("present") / F.col("messages")).alias("share"),
        F.col("field_name").isin(*PAYMENT.names).alias("known"),
    )


def get_oldest_alert(feed: DataFrame) -> DataFrame:
    """Return the earliest detected alert with the total alert count, or no rows if the feed is empty."""
    order_cols = ["detection_ts", "transaction_id", "risk_score"]
    alerts = from_feed(
        feed,
        build_schema(
            select_fields(ALERT, order_cols), select_fields(PAYMENT, ["fraud_pattern"])
        ),
    )
    pattern = F.coalesce("fraud_pattern", F.lit("?")).alias("pattern")
    return (
        alerts.agg(
            F.min(F.struct(*order_cols, pattern)).alias("oldest"),
            F.count("*").alias("alerts_total"),
        )
        .where(F.col("alerts_total") > 0)
        .select("oldest.*", "alerts_total")
        .select(
            "transaction_id", "detection_ts", "risk_score", "pattern", "alerts_total"
        )
    )


def _count_offset_gaps(messages: DataFrame) -> DataFrame:
    """Count missing offsets per partition, using 64-bit bitmaps so adjacent offsets shuffle as one row."""
    offset = F.col("msg_offset")
    bit = F.call_function(
        "shiftleft", F.lit(1).cast("long"), offset.bitwiseAND(63).cast("int")
    )
    expected_count = F.max("last") - F.min("first") + 1
    return (
        messages.groupBy("partition_id", F.shiftright(offset, 6))
        .agg(
            F.bit_or(bit).alias("seen"),
            F.min(offset).alias("first"),
            F.max(offset).alias("last"),
        )
        .groupBy("partition_id")
        .agg((expected_count - F.sum(F.bit_count("seen"))).alias("missing_offsets"))
    )


def _consumer_lag() -> Column:
    lag = F.col("end_offset") - F.col("committed_offset")
    return F.when(lag < 0, 0).otherwise(lag)


def _stage_status() -> Column:
    is_unexpectedly_empty = (F.col("n") == 0) & (F.col("stage") != DEAD_LETTER_STAGE)
    return F.when(is_unexpectedly_empty, WARN).otherwise(PASS)
