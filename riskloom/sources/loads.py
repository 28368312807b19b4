"""Split a table into sequential loads sized for the cluster."""

from __future__ import annotations

import math
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.functions.numbers import LONG_MAX
from riskloom.operators.skew import with_range_bucket
from riskloom.schemas import LONG
from riskloom.sources.files import SharedPath
from riskloom.workspace import scratch_folder

LOAD_ROWS_SETTING = "spark.riskloom.loadRows"
LOAD_ROWS_PER_CORE = 500_000

# Caps the number of load boundaries; larger inputs produce larger loads instead.
MAX_LOADS = 1000

_FILES_PER_CORE = 4
_MAX_FILES_PER_TASK = 32
_LOAD_COLUMN = "load"


class Batch(NamedTuple):
    """A micro-batch identifier that makes retried writes idempotent. Batch numbers increase within a stream.

    ``started_ms`` is the start time of the first attempt, if known.
    """

    stream_id: str
    number: int
    started_ms: int | None = None

    @property
    def load_id(self) -> str:
        return f"{self.number}_{self.stream_id}"


def get_rows_per_load(spark: SparkSession) -> int:
    """Return the configured rows per load, or a default that uses all cores and fits in memory."""
    default = LOAD_ROWS_PER_CORE * spark.sparkContext.defaultParallelism
    return int(spark.conf.get(LOAD_ROWS_SETTING, str(default)))


def compute_load_boundaries(
    df: DataFrame, order_col: Column, rows_per_load: int, min_loads: int = 1
) -> list[int]:
    """Return the sorted lower bounds on the integer ``order_col`` for every load after the first."""
    fractions = ", ".join(f"{i / MAX_LOADS}D" for i in range(MAX_LOADS))
    quantiles_col = F.percentile_approx(order_col, F.expr(f"array({fractions})"))
    row_count, quantiles = df.agg(F.count("*"), quantiles_col).first()
    num_loads = (
        min(MAX_LOADS, max(min_loads, math.ceil(row_count / rows_per_load)))
        if row_count
        else 0
    )
    upper_bounds = {quantiles[MAX_LOADS * i // num_loads] for i in range(1, num_loads)}
    return sorted(bound + 1 for bound in upper_bounds if bound < LONG_MAX)


def stage_by_load(
    df: DataFrame, load_number: Column, spread: bool = True, loads: int | None = None
) -> dict[int, str]:
    """Stage ``df`` in one Parquet write partitioned by ``load_number``; return paths by ascending load number.

    ``spread`` rebalances each load across the cluster. Data already partitioned by another key, such as
    scores by account, can skip this shuffle. Each task then writes one file per load, unless there are enough
    loads to cause a small-files problem. That check uses ``loads`` if given and otherwise counts the loads.
    """
    spark = df.sparkSession
    staging_dir = f"{scratch_folder(spark, 'loads')}/staged"
    staged_df = df.withColumn(_LOAD_COLUMN, load_number)
    if (
        spread
        or (loads or staged_df.select(_LOAD_COLUMN).distinct().count())
        > _MAX_FILES_PER_TASK
    ):
        # Salt each load into a few files per core so the whole cluster can write and later read it in parallel.
        salt = F.pmod(
            F.hash(*df.columns),
            F.lit(_FILES_PER_CORE * spark.sparkContext.defaultParallelism),
        )
        staged_df = (
            staged_df.withColumn("_share", salt)
            .hint("rebalance", _LOAD_COLUMN, "_share")
            .drop("_share")
        )
    staged_df.write.partitionBy(_LOAD_COLUMN).parquet(staging_dir)
    load_numbers = sorted(
        int(name.partition("=")[2]) for name in SharedPath(spark, staging_dir).names()
    )
    return {number: f"{staging_dir}/{_LOAD_COLUMN}={number}" for number in load_numbers}


def stage_in_order(
    df: DataFrame, order_by: str | Column, min_loads: int = 2, spread: bool = True
) -> list[str]:
    """Stage ``df`` as similarly sized loads, range-partitioned by integer ``order_by``; return paths in order.

    Produces ``min_loads`` loads, or more if they would be too large for the cluster, and fewer only
    if there are too few distinct values. See :func:`stage_by_load` for ``spread``.
    """
    order_col = F.col(order_by) if isinstance(order_by, str) else order_by
    boundaries = compute_load_boundaries(
        df, order_col, get_rows_per_load(df.sparkSession), min_loads
    )
    bucketed_df = with_range_bucket(df, _LOAD_COLUMN, order_col, boundaries, LONG)
    return list(
        stage_by_load(
            bucketed_df, F.col(_LOAD_COLUMN), spread, loads=len(boundaries) + 1
        ).values()
    )
