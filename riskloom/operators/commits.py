"""Read a table written by another job, using its data file rows and its commit log.

A writer stores a file before recording it in the log. Data files may therefore contain uncommitted
rows, and after a crash the same message may have been stored, or even committed, twice.
Row visibility is determined by joining the two tables; neither is modified.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.operators.skew import look_up
from riskloom.workspace import materialize_with_count

# Broadcast threshold in files (three numbers each). Above it, use a shuffle join and salt large files.
MAX_BROADCAST_FILES = 1_000_000


def get_committed_files(log: DataFrame, as_of_ms: int | None = None) -> DataFrame:
    """Return each ``file_id`` committed by ``as_of_ms``, with its first ``committed_ms`` and ``commit_id``.

    Entries with a null timestamp are incomplete commits and are ignored. Duplicates have no effect.
    """
    committed_ms = F.col("committed_ms")
    is_committed = (
        committed_ms.isNotNull() if as_of_ms is None else committed_ms <= as_of_ms
    )
    first_commit = F.min(F.struct(committed_ms, "commit_id")).alias("first")
    entries = log.where(is_committed & F.col("file_id").isNotNull())
    return (
        entries.groupBy("file_id")
        .agg(first_commit)
        .select("file_id", "first.commit_id", "first.committed_ms")
    )


def get_committed_rows(
    stored: DataFrame, log: DataFrame, as_of_ms: int | None = None
) -> DataFrame:
    """Return each row of the files from :func:`get_committed_files` once, with its commit metadata.

    Visibility is atomic per file.
    """
    return _join_commits(stored, get_committed_files(log, as_of_ms), "inner")


def count_message_copies(stored: DataFrame, log: DataFrame) -> DataFrame:
    """Count ``stored_copies`` and ``committed_copies`` per ``seq``, and select the row to keep.

    ``kept`` is the earliest committed copy, with ties broken by the smallest ``row_id``, or null
    if no copy was committed.
    """
    copies = _join_commits(stored, get_committed_files(log), "left")
    precedence = F.when(
        F.col("committed_ms").isNotNull(), F.struct("committed_ms", "row_id")
    )
    return copies.groupBy("seq").agg(
        F.count("*").alias("stored_copies"),
        F.count("committed_ms").alias("committed_copies"),
        F.min_by(F.struct(*stored.drop("file_id").columns), precedence).alias("kept"),
    )


def _join_commits(stored: DataFrame, files: DataFrame, how: str) -> DataFrame:
    files, file_count = materialize_with_count(files)
    if file_count <= MAX_BROADCAST_FILES:
        return stored.join(F.broadcast(files), "file_id", how)
    return look_up(stored, files, "file_id", how, spread_by="row_id")
