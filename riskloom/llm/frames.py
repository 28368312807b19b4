"""Shared Spark helpers for the corpus operators.

Operators work on a narrow projection with internal column names, then add their results to the input
DataFrame. Extra input columns pass through unless an output column of the same name replaces them.
"""

from __future__ import annotations

import ctypes
import platform
from collections.abc import Callable, Iterable, Iterator
from typing import Any

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from riskloom.llm.ragged import slice_by_size
from riskloom.workspace import materialize

# Approximate amount of text a task processes at a time. A single larger text is never split.
CHUNK_BYTES = 1 << 20

# Per-row overhead added to the text size. This also bounds the number of rows in a chunk.
ROW_BYTES = 128

MAX_BROADCAST_ROWS = 500_000

KEY = ["doc", "digest"]
NULL_ID = 2**63 - 1

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def sanitize_text(text_col: str) -> Column:
    """Cast a column to valid UTF-8, replacing nulls with empty strings and invalid bytes with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col(text_col).cast("string"), F.lit("")))


def document_key(id_col: str, *content: Column) -> list[Column]:
    """Build the ``KEY`` columns, which identify documents even when integer ids are null or duplicated.

    Keys sort by id, with nulls last. Rows share a key only if they have the same id and content.
    """
    doc_id = F.col(id_col).cast("long")
    return [
        F.coalesce(doc_id, F.lit(NULL_ID)).alias("doc"),
        F.xxhash64(doc_id.isNull(), *content).alias("digest"),
    ]


def unique_column_name(rows: DataFrame, name: str = "_result") -> str:
    existing_names = {column.lower() for column in rows.columns}
    while name in existing_names:
        name += "_"
    return name


def with_struct_fields(rows: DataFrame, struct_expr: Column) -> DataFrame:
    """Evaluate a struct expression once and add its fields as top-level columns."""
    struct_col = unique_column_name(rows)
    rows = rows.withColumn(struct_col, struct_expr)
    fields = rows.schema[struct_col].dataType.names
    return rows.withColumns({field: F.col(struct_col)[field] for field in fields}).drop(
        struct_col
    )


def join_results(
    docs: DataFrame, key: list[Column], results: DataFrame, once_each: bool = False
) -> tuple[DataFrame, str]:
    """Left-join ``results`` to ``docs`` as a struct column, and return the DataFrame and the column name.

    The struct is null for unmatched documents. With ``once_each``, ``docs`` is deduplicated on the join key.
    """
    key_cols = [unique_column_name(docs, f"_{field}") for field in KEY]
    result_col = unique_column_name(docs, "_found")
    keyed_df = docs.withColumns(dict(zip(key_cols, key)))
    if once_each:
        keyed_df = keyed_df.dropDuplicates(key_cols)
    condition = [
        F.col(key_col) == F.col(result_col)[field]
        for key_col, field in zip(key_cols, KEY)
    ]
    return (
        keyed_df.join(
            results.select(F.struct("*").alias(result_col)), condition, "left"
        ).drop(*key_cols),
        result_col,
    )


def stored(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` to shared storage and clean up the resulting shuffle files.

    Besides surviving executor loss, a materialized aggregate can be joined back to rows with a hot key:
    adaptive query execution splits a skewed join only if neither side is aggregated in the join's stage.
    """
    conf = rows.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return materialize(rows)
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Add a broadcast hint to a narrow, materialized DataFrame if it has at most ``MAX_BROADCAST_ROWS`` rows."""
    return F.broadcast(rows) if rows.count() <= MAX_BROADCAST_ROWS else rows


def iter_chunks(batches: Iterable, chunk_bytes: int = CHUNK_BYTES) -> Iterator:
    """Split Arrow data into chunks by byte size. Structs and record batches are sized by their first column."""
    for batch in batches:
        values = batch.column(0) if isinstance(batch, pa.RecordBatch) else batch
        if pa.types.is_struct(values.type):
            values = values.field(0)
        if pa.types.is_list(values.type):
            sizes = pc.multiply(
                pc.list_value_length(values), values.type.value_type.byte_width
            )
        else:
            sizes = pc.binary_length(values)
        for chunk in slice_by_size(
            sizes.fill_null(0).to_numpy() + ROW_BYTES, chunk_bytes
        ):
            yield batch[chunk]
        release_unused_memory()


def release_unused_memory() -> None:
    """Return unused memory to the OS, so workers reused across tasks do not stay at their peak usage."""
    pa.default_memory_pool().release_unused()
    if platform.libc_ver()[0] == "glibc":
        ctypes.CDLL(None).malloc_trim(0)


def map_column_chunks(
    func: Callable[[pa.Array], Any],
    values: Column,
    result_ddl: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> Column:
    """Apply ``func`` to each chunk of ``values`` and return a column of type ``result_ddl``.

    ``func`` must return an Arrow array or a list.
    """
    result_type = DataType.fromDDL(result_ddl)
    arrow_type = to_arrow_type(result_type)

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for result in map(func, iter_chunks(batches, chunk_bytes)):
            yield (
                result.cast(arrow_type)
                if isinstance(result, pa.Array)
                else pa.array(result, arrow_type)
            )

    # Marked nondeterministic only to stop the optimizer re-evaluating the UDF for a filter on its result.
    return F.arrow_udf(apply, result_type).asNondeterministic()(values)


def map_row_chunks(
    func: Callable[[pa.RecordBatch], dict],
    rows: DataFrame,
    schema: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Apply ``func`` to each chunk of ``rows`` and return a DataFrame with the given ``schema``.

    ``func`` must return a dict of columns keyed by name, and may change the number of rows.
    """
    arrow_schema = pa.schema(to_arrow_type(DataType.fromDDL(schema)))

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for result in map(func, iter_chunks(batches, chunk_bytes)):
            yield pa.record_batch(result).select(arrow_schema.names).cast(arrow_schema)

    return rows.mapInArrow(apply, schema)
