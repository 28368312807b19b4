"""Ordered, gap-free row numbering for data with heavily skewed groups.

``row_number`` over a window sorts each group in a single task. This module range-partitions the
rows instead. Each task numbers its own partition, and a window over the row counts (one per
partition and group) gives each partition's starting offset.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskloom.workspace import scratch_steps

_RANGE = "_range"
_GROUP = "_group"
_SHIFT = "_shift"

# Low bits of `monotonically_increasing_id` that hold the row index. The high bits hold the partition ID.
_ROW_BITS = 33


@contextmanager
def numbered(
    df: DataFrame,
    order_cols: Sequence[str],
    few_groups: bool = False,
    **numberings: Sequence[str],
) -> Iterator[DataFrame]:
    """Add 0-based row numbers per group. ``numberings`` maps each output column to its grouping columns.

    Null keys compare equal. ``order_cols`` should have no ties. If it is empty, rows are numbered in
    their existing order without a shuffle. Rows are materialized once, so the numbers are stable after
    executor loss. The result is readable until the context exits.

    Set ``few_groups`` to broadcast the partition offsets when the group count does not grow with the
    data. Otherwise the offsets are materialized and Spark picks the join strategy based on their size.
    """
    if order_cols:
        df = df.repartitionByRange(*order_cols).sortWithinPartitions(*order_cols)
    indexed = df.withColumn("_place", F.monotonically_increasing_id())
    for name, group_cols in numberings.items():
        if group_cols:
            indexed = indexed.sortWithinPartitions(*group_cols, "_place")
        indexed = indexed.withColumn(
            name, F.monotonically_increasing_id() if group_cols else F.col("_place")
        )

    with scratch_steps() as materialize:
        result = indexed = materialize(indexed.drop("_place"))
        for name, group_cols in numberings.items():
            join_keys = {
                _RANGE: F.shiftright(name, _ROW_BITS),
                _GROUP: F.struct(F.lit(0).alias("_all"), *group_cols),
            }
            range_stats = (
                indexed.withColumns(join_keys)
                .groupBy(*join_keys)
                .agg(F.count("*").alias("size"), (F.max(name) + 1).alias("end"))
            )
            running_count = F.sum("size").over(
                Window.partitionBy(_GROUP).orderBy(_RANGE)
            )
            offsets = range_stats.select(
                _RANGE, _GROUP, (running_count - F.col("end")).alias(_SHIFT)
            )
            offsets = (
                F.broadcast(offsets)
                if few_groups or not group_cols
                else materialize(offsets)
            )
            result = result.withColumns(join_keys).join(
                offsets, list(join_keys), "left"
            )
            result = result.withColumn(name, F.col(name) + F.col(_SHIFT)).drop(
                *join_keys, _SHIFT
            )
        yield result
