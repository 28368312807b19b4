"""Readers for the input tables, each a file or directory at ``<data_dir>/<name>.parquet``."""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from riskloom import schemas
from riskloom.sources.files import SharedPath

SCHEMAS = {
    "transactions": schemas.TRANSACTION,
    "raw_messages": schemas.MESSAGE,
    "outbox": schemas.NESTED_PAYMENT,
    "outbox_queue": schemas.QUEUED_PAYMENT,
    "dead_letters": schemas.DEAD_LETTER,
    "consumer_offsets": schemas.CONSUMER_OFFSET,
    "model_feedback": schemas.FEEDBACK,
    "stored_scores": schemas.STORED_SCORE,
    "score_commits": schemas.SCORE_COMMIT,
    "accounts": schemas.ACCOUNT,
    "merchants": schemas.MERCHANT,
    "cities": schemas.CITY,
}

ROW_GROUP_BYTES = 128 * 1024 * 1024


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def ensure_parallelism(rows: DataFrame, spread_by: str) -> DataFrame:
    """Repartition a small Parquet input to parallelize expensive per-row processing.

    Each row group is read by a single task, so the input is repartitioned if its estimated row group count
    is less than half the number of cores. Larger inputs are not shuffled.
    """
    spark = rows.sparkSession
    files = rows.inputFiles()
    num_cores = spark.sparkContext.defaultParallelism
    file_sizes = (
        SharedPath(spark, unquote(file)).total_bytes() for file in files[:num_cores]
    )
    num_row_groups = sum(math.ceil(size / ROW_GROUP_BYTES) for size in file_sizes)
    return (
        rows.repartition(num_cores, spread_by)
        if 0 < num_row_groups < num_cores / 2
        else rows
    )


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table as a file stream, with no row ordering guarantee.

    Use :class:`riskloom.streaming.ordered.OrderedFiles` where order matters.
    """
    path = f"{data_dir}/{name}.parquet"
    return stream_files(
        spark, [path], SCHEMAS[name], maxBytesPerTrigger=get_batch_bytes(spark)
    )


def get_batch_bytes(spark: SparkSession) -> int:
    """Return the micro-batch size in bytes that gives each core one row group."""
    return ROW_GROUP_BYTES * spark.sparkContext.defaultParallelism


def stream_files(
    spark: SparkSession,
    paths: Sequence[str],
    schema: StructType,
    *metadata_cols: str,
    **options: int,
) -> DataFrame:
    """Stream the Parquet files at or under ``paths``, including any requested ``metadata_cols``."""
    reader = spark.readStream.schema(schema).options(
        recursiveFileLookup=True, **options
    )
    # The file stream source requires a directory or glob; the braces turn a single file name into a glob.
    patterns = (
        "{}{}{{{}}}".format(*path.rstrip("/").rpartition("/")) for path in paths
    )
    return reduce(
        DataFrame.union,
        (reader.parquet(pattern).select("*", *metadata_cols) for pattern in patterns),
    )


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer knows is empty, so joins with it are optimized away."""
    return (
        spark.range(1)
        .select(F.lit(None).cast(schema).alias("row"))
        .select("row.*")
        .limit(0)
    )
