"""Plans for table backfills, upserts and time-travel reads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.jobs import account_state, master_data, recovery, score_tables
from riskloom.operators.commits import get_committed_rows
from riskloom.operators.records import conform_to_schema
from riskloom.operators.reports import register_scores
from riskloom.operators.scoring import SCORE_COLUMNS, score_by_arrival
from riskloom.plans.inputs import (
    midpoint,
    model_feedback,
    raw_topic,
    load_scored_transactions,
    read_scores_and_commit_log,
    transactions,
)
from riskloom.schemas import SCORE_TABLE
from riskloom.sources.catalog import CatalogTable
from riskloom.sources.loads import stage_in_order
from riskloom.sources.tables import read_table
from riskloom.sources.topics import JsonLines
from riskloom.workspace import scratch_folder

# Plan output files last only until the application ends, so register these tables in a scratch database.
SCRATCH_SCORE_TABLE = "riskloom_scratch.fraud_scores"
SCRATCH_RECOVERY_TABLES = (
    "riskloom_scratch.repaired_scores",
    "riskloom_scratch.messages_to_rescore",
)


def rebuild_score_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop the catalog score table and backfill it from the archive and the raw topic."""
    scratch_dir = scratch_folder(spark, "warehouse")
    rebuilt_scores = score_tables.rebuild_score_table(
        transactions(spark, data_dir),
        raw_topic(spark, data_dir),
        CatalogTable(spark, SCRATCH_SCORE_TABLE),
        JsonLines(spark, f"{scratch_dir}/quarantine"),
        warehouse=scratch_dir,
    )
    return rebuilt_scores.select(
        "origin", "seq", "transaction_id", "account_id", *SCORE_COLUMNS
    )


def upsert_score_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert score batches in order and return the latest score for each transaction ID."""
    scratch_dir = scratch_folder(spark, "current-scores")
    table = score_tables.open_current_score_table(spark, f"{scratch_dir}/table")
    missing_id_sink = JsonLines(spark, f"{scratch_dir}/without-id")
    scores = conform_to_schema(load_scored_transactions(spark, data_dir), SCORE_TABLE)
    for batch_path in stage_in_order(scores, "seq", spread=False):
        score_tables.merge_scores(
            table, spark.read.schema(SCORE_TABLE).parquet(batch_path), missing_id_sink
        )
    return table.read().select(
        "transaction_id",
        "seq",
        "first_seq",
        "account_id",
        "amount",
        "risk_score",
        "fraud_detected",
    )


def score_table_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-country counts from the score table as of each weekly commit."""
    table = score_tables.open_score_table(spark, scratch_folder(spark, "weekly-scores"))
    score_tables.append_by_week(
        table, conform_to_schema(load_scored_transactions(spark, data_dir), SCORE_TABLE)
    )
    week_start = F.to_date("note").alias("week_start")
    counts = score_tables.country_counts_by_version(table)
    return counts.select("snapshot_no", week_start, "country", "total", "fraud_count")


def read_committed_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read another job's committed scores as of the latest commit and the midpoint of its commit log.

    The two snapshots are registered as the SQL views ``scores_current`` and ``scores_as_of``.
    """
    stored_scores, commit_log = read_scores_and_commit_log(spark, data_dir)

    def read_snapshot(name: str, as_of_ms: int | None) -> DataFrame:
        committed_rows = get_committed_rows(stored_scores, commit_log, as_of_ms)
        snapshot = committed_rows.select(
            "row_id", "commit_id", "committed_ms", *SCORE_TABLE.names
        )
        return spark.table(register_scores(snapshot, f"scores_{name}")).select(
            F.lit(name).alias("reading"), "*"
        )

    return read_snapshot("current", None).union(
        read_snapshot("as_of", midpoint(commit_log, "committed_ms"))
    )


def recover_score_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a repaired copy of a crashed job's score table and return each message's recovery status."""
    tables = (CatalogTable(spark, name) for name in SCRATCH_RECOVERY_TABLES)
    scratch_dir = scratch_folder(spark, "recovery")
    return recovery.recover_score_table(
        *read_scores_and_commit_log(spark, data_dir), *tables, warehouse=scratch_dir
    )


def correct_late_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert and return corrections for streaming scores affected by out-of-order events."""
    table = score_tables.open_correctable_score_table(
        spark, scratch_folder(spark, "live-scores")
    )
    live_scores = score_by_arrival(transactions(spark, data_dir))
    table.upsert(
        conform_to_schema(
            live_scores.withColumn("detection_ts", F.col("arrival_ms")), SCORE_TABLE
        )
    )
    return score_tables.correct_late_scores(table)


def expire_idle_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the saved account state after expiring all but the totals of accounts idle for a day."""
    state = account_state.export_account_state(
        transactions(spark, data_dir), scratch_folder(spark, "state")
    )
    account_state.expire_idle_accounts(state)
    return state.read().drop("exact_total")


def refresh_account_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert profiles derived from payments into a stored copy of the account registry."""
    registry = master_data.open_registry_table(spark, scratch_folder(spark, "registry"))
    registry.upsert(read_table(spark, data_dir, "accounts"))
    return master_data.refresh_registry(registry, transactions(spark, data_dir))


def merge_feedback_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge feedback into the stored payments and return each payment's latest confirmed label."""
    table = master_data.open_labelled_payments_table(
        spark, scratch_folder(spark, "labelled")
    )
    master_data.insert_new_payments(table, transactions(spark, data_dir))
    master_data.merge_labels(table, model_feedback(spark, data_dir))
    return table.read().select("seq", "transaction_id", *master_data.LABEL_SCHEMA.names)
