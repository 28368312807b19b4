"""Build and maintain score tables."""

from __future__ import annotations

import datetime
import logging
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from riskloom.config import DEFAULT_RULES, RuleConfig
from riskloom.functions.times import current_time_ms, utc_week_start
from riskloom.functions.values import is_identifier, to_json_object
from riskloom.jobs.handover import (
    BACKFILL_BATCH,
    mark_backfill_complete,
    mark_backfill_started,
)
from riskloom.operators.decode import accepted, decode_messages, is_accepted, rejected
from riskloom.operators.records import conform_to_schema, to_feed
from riskloom.operators.scoring import SCORE_COLUMNS, score_by_event_time
from riskloom.operators.validation import get_unscorable_payments
from riskloom.schemas import LONG, PAYMENT, SCORE_TABLE, TEXT, build_schema
from riskloom.sources.catalog import (
    CATALOG_SCORES,
    FROM_ARCHIVE,
    FROM_TOPIC,
    CatalogTable,
)
from riskloom.sources.keyed import KeyedTable
from riskloom.sources.loads import stage_by_load
from riskloom.sources.tables import ensure_parallelism
from riskloom.sources.topics import KafkaTopic, MessageLog, Topic
from riskloom.sources.versioned import TARGET_FILE_BYTES, VersionedTable
from riskloom.workspace import run_concurrently, discard, materialize

log = logging.getLogger(__name__)

CURRENT_SCORES_SCHEMA = build_schema(SCORE_TABLE, first_seq=LONG)

# Several topics may feed one table, so `seq` is only unique within a row's source load.
SOURCE_LOAD_ID = "source_load_id"

_EPOCH = datetime.date(1970, 1, 1)


class CompactionResult(NamedTuple):
    files_before: int
    files_after: int


def open_score_table(spark: SparkSession, path: str) -> VersionedTable:
    """Open or create an append-only table with ``seq`` and the 24 scored fields."""
    return VersionedTable.create_if_missing(spark, path, SCORE_TABLE)


def rebuild_score_table(
    archive: DataFrame,
    raw: KafkaTopic | MessageLog,
    table: CatalogTable,
    quarantine: Topic,
    warehouse: str | None = None,
    config: RuleConfig = DEFAULT_RULES,
    cutover: int | None = None,
) -> DataFrame:
    """Rebuild ``table`` by scoring the union of the archive and the topic in event-time order.

    Messages with ``seq`` greater than ``cutover`` are left to the streaming job, which can take over the table.
    If ``warehouse`` is set, each rebuild writes to a new directory under it and leaves old files untouched.
    Returns the contents of the rebuilt table.
    """
    messages = raw.read().select(
        "seq", "partition_id", "arrival_ms", "msg_key", "payload"
    )
    if cutover is not None:
        messages = messages.where(F.col("seq") <= cutover)
    # Decode once, and keep the payload only for rejected messages.
    decoded = decode_messages(ensure_parallelism(messages, "seq"))
    decoded = materialize(
        decoded.withColumn("payload", F.when(~is_accepted(), F.col("payload")))
    )
    archive_origin = F.lit(FROM_ARCHIVE).alias("origin")
    topic_origin = F.lit(FROM_TOPIC).alias("origin")
    history = archive.select(archive_origin, "seq", *PAYMENT.names).union(
        accepted(decoded).select(topic_origin, "seq", *PAYMENT.names)
    )
    scored = score_by_event_time(history, config, ties=("origin", "seq"))
    invalid_archive_rows = get_unscorable_payments(archive).select(
        archive_origin,
        "seq",
        F.col("account_id").alias("msg_key"),
        to_json_object(PAYMENT.names).alias("payload"),
        F.lit("bad_field").alias("reason"),
        "bad_fields",
    )
    quarantine_df = invalid_archive_rows.unionByName(
        rejected(decoded).select(topic_origin, "*")
    )

    mark_backfill_started(table.replace(CATALOG_SCORES, warehouse))
    output_df = conform_to_schema(
        scored.withColumn("detection_ts", current_time_ms()), CATALOG_SCORES
    )
    run_concurrently(
        archive.sparkSession,
        lambda: table.append(output_df, BACKFILL_BATCH),
        lambda: quarantine.publish(to_feed(quarantine_df)),
    )
    mark_backfill_complete(table, raw.address, decoded)
    discard(decoded)
    return table.read()


def open_current_score_table(spark: SparkSession, path: str) -> KeyedTable:
    """Open or create a table with the latest row for each transaction ID."""
    return KeyedTable.create_if_missing(
        spark, path, CURRENT_SCORES_SCHEMA, ["transaction_id"]
    )


def merge_scores(table: KeyedTable, scores: DataFrame, missing_id_topic: Topic) -> None:
    """Upsert ``SCORE_TABLE`` rows into a table from :func:`open_current_score_table`, keeping the highest ``seq``.

    The merge is idempotent and independent of load order. Rows without an ID go to ``missing_id_topic``.
    """
    has_id = is_identifier("transaction_id")
    incoming = scores.where(has_id).select(
        *SCORE_TABLE.names, F.col("seq").alias("first_seq")
    )

    def get_latest_scores(existing: DataFrame) -> DataFrame:
        return (
            incoming.unionByName(existing)
            .groupBy("transaction_id")
            .agg(
                F.max_by(F.struct(*SCORE_TABLE.names), "seq").alias("latest"),
                F.min("first_seq").alias("first_seq"),
            )
            .select("latest.*", "first_seq")
        )

    run_concurrently(
        scores.sparkSession,
        lambda: table.merge(get_latest_scores, matching=incoming),
        lambda: missing_id_topic.publish(to_feed(scores.where(~has_id))),
    )


def append_by_week(table: VersionedTable, scores: DataFrame) -> None:
    """Append ``SCORE_TABLE`` rows in one commit per detection week, with Monday's date as the commit note."""
    reader = scores.sparkSession.read.schema(scores.schema)
    week_start = F.unix_date(utc_week_start(F.col("detection_ts")))
    for epoch_day, staging_dir in stage_by_load(
        scores, week_start, spread=False
    ).items():
        table.append(
            reader.parquet(staging_dir),
            note=str(_EPOCH + datetime.timedelta(days=epoch_day)),
        )


def country_counts_by_version(table: VersionedTable) -> DataFrame:
    """Count payments and alerts per country in each version of a score table, including the commit note."""
    snapshots = (
        table.read(commit.version).select(
            F.lit(commit.version).alias("snapshot_no"),
            F.lit(commit.note).cast(TEXT).alias("note"),
            "country",
            "fraud_detected",
        )
        for commit in table.history()
    )
    return (
        reduce(DataFrame.union, snapshots)
        .groupBy("snapshot_no", "note", "country")
        .agg(
            F.count("*").alias("total"),
            F.count_if("fraud_detected").alias("fraud_count"),
        )
    )


def compact_score_table(
    table: VersionedTable, file_bytes: int = TARGET_FILE_BYTES
) -> CompactionResult:
    """Compact a score table's small files without blocking its readers or writer.

    Rows are sorted by detection time so that queries for recent rows can skip most files.
    """

    def count_files() -> int:
        return sum(map(len, table.file_sizes().values()))

    files_before = count_files()
    table.compact(sort_by=["detection_ts", "seq"], file_bytes=file_bytes)
    result = CompactionResult(files_before, count_files())
    log.info("compacted the score table: %s", result)
    return result


def open_correctable_score_table(
    spark: SparkSession, path: str, schema: StructType = SCORE_TABLE
) -> KeyedTable:
    """Open or create a keyed score table that supports row-level updates.

    ``schema`` may be a catalog table's schema with ``LOAD_ID`` renamed to ``SOURCE_LOAD_ID``.
    """
    key_cols = [
        name for name in ("origin", "seq", SOURCE_LOAD_ID) if name in schema.names
    ]
    return KeyedTable.create_if_missing(spark, path, schema, key_cols)


def correct_late_scores(
    table: KeyedTable, config: RuleConfig = DEFAULT_RULES
) -> DataFrame:
    """Rescore a table from :func:`open_correctable_score_table` by event time and upsert the changed rows.

    The table must hold each account's full history. Returns the changes with their ``change_kind``:
    raised or cleared if the fraud flag changed, otherwise rescored.
    """
    live_aliases = {"risk_score": "live_score", "fraud_detected": "was_flagged"}
    cols_to_drop = {*SCORE_COLUMNS, "fraud_reasons"} - set(live_aliases)
    payments = table.read().drop(*cols_to_drop).withColumnsRenamed(live_aliases)
    rescored = score_by_event_time(payments, config, ties=table.key)
    was_flagged = F.col("was_flagged")
    is_flagged = F.col("fraud_detected")
    has_changed = (F.col("risk_score") != F.col("live_score")) | (
        is_flagged != was_flagged
    )
    corrections = materialize(
        rescored.where(has_changed).select(
            *table.read().columns, *live_aliases.values()
        )
    )
    table.upsert(corrections)
    change_kind = (
        F.when(is_flagged == was_flagged, "rescored")
        .when(is_flagged, "raised")
        .otherwise("cleared")
    )
    return corrections.select(
        "seq",
        "account_id",
        "live_score",
        F.col("risk_score").alias("corrected_score"),
        change_kind.alias("change_kind"),
    )
