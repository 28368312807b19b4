"""Readers for corpus tables stored at ``<data_dir>/<name>.parquet``, as a single file or a directory."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.sources.files import SharedPath
from riskloom.sources.tables import ROW_GROUP_BYTES

TOKENIZER_FILE = "byte_bpe_50k.json"
NUM_FOLDS = 5


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_text_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table for expensive per-row work, repartitioning a single small file so all cores are used."""
    df = read_table(spark, data_dir, name)
    is_small = (
        SharedPath(spark, f"{data_dir}/{name}.parquet").total_bytes() < ROW_GROUP_BYTES
    )
    if is_small and len(df.inputFiles()) == 1:
        return df.repartition(spark.sparkContext.defaultParallelism)
    return df


def tokenizer_path(directory: str | None = None) -> Path:
    """Return the path of the vocabulary file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return Path(directory or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def is_held_out() -> Column:
    """Return whether a document is in the 20% holdout excluded from training, or null if ``doc_id`` is null."""
    return F.crc32(F.col("doc_id").cast("string")) % NUM_FOLDS == 0
