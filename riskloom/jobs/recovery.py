"""Recover a score table after a writer crash."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.operators.commits import count_message_copies
from riskloom.sources.catalog import CatalogTable
from riskloom.workspace import run_concurrently, materialize, scratch_steps


def recover_score_table(
    stored_scores: DataFrame,
    commit_log: DataFrame,
    repaired_table: CatalogTable,
    rescore_table: CatalogTable,
    warehouse: str | None = None,
) -> DataFrame:
    """Deduplicate committed messages into ``repaired_table`` and write the remaining ``seq`` to ``rescore_table``.

    Both tables are recreated, so recovery is idempotent; see ``CatalogTable.replace`` for ``warehouse``.
    Returns each message read back from the two tables, with its copy counts and its ``status``:
    clean, repeated (committed more than once) or uncommitted.
    """
    count_cols = ("stored_copies", "committed_copies")
    with scratch_steps() as store:
        copy_counts = store(count_message_copies(stored_scores, commit_log))
        deduplicated = copy_counts.where("committed_copies > 0").select("kept.*")
        uncommitted = copy_counts.where("committed_copies = 0").select("seq")
        for table, df in ((repaired_table, deduplicated), (rescore_table, uncommitted)):
            table.replace(df.schema, warehouse)
        # Most messages were stored once and committed, so only materialize counts for the exceptions.
        anomalies, *_ = run_concurrently(
            stored_scores.sparkSession,
            lambda: materialize(
                copy_counts.where("stored_copies > 1 OR committed_copies = 0").drop(
                    "kept"
                )
            ),
            lambda: repaired_table.append(deduplicated),
            lambda: rescore_table.append(uncommitted),
        )
    messages = repaired_table.read().unionByName(
        rescore_table.read(), allowMissingColumns=True
    )
    commit_count = F.col("committed_copies")
    status = (
        F.when(commit_count == 0, "uncommitted")
        .when(commit_count == 1, "clean")
        .otherwise("repeated")
    )
    retained_cols = (
        F.col("row_id").alias("kept_row_id"),
        "transaction_id",
        "fraud_detected",
        "detection_ts",
    )
    messages_with_counts = messages.join(anomalies, "seq", "left").fillna(1, count_cols)
    return messages_with_counts.select(
        "seq", status.alias("status"), *count_cols, *retained_cols
    )
