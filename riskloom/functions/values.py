"""Column helpers for identifiers, arrays, message headers and JSON."""

from __future__ import annotations

import json
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType


def is_identifier(col_name: str) -> Column:
    """Check that the column is neither null nor empty. Null and empty identifiers never match each other."""
    return F.col(col_name).isNotNull() & (F.col(col_name) != "")


def identifier_or_null(col_name: str) -> Column:
    return F.nullif(F.col(col_name), F.lit(""))


def list_where(pairs: Iterable[tuple[Column, Column]]) -> Column:
    """Return an array of the values of ``(condition, value)`` pairs whose condition is true, in order; never null.

    Unlike ``array_compact``, this supports whole-stage code generation. Use it only for short lists:
    with dozens of pairs the generated method grows too large for the JVM to compile.
    """
    return F.concat(
        *(
            F.when(condition, F.array(value)).otherwise(F.array())
            for condition, value in pairs
        )
    )


def large_literal(value: list | dict, data_type: DataType | str) -> Column:
    """Build a large literal, sent to Spark as a single JSON string instead of element by element."""
    return F.from_json(F.lit(json.dumps(value)), data_type)


def expand_struct(struct: Column) -> Column:
    """Expand a struct's fields into columns, evaluating the struct exactly once per row.

    With ``struct.*``, the optimizer inlines an expensive expression into every filter on its fields. It
    cannot do so with the output of a generator.
    """
    return F.inline(F.array(struct))


def header_value(name: str) -> Column:
    """Return the value of a message's first header called ``name``, or null if there is none."""
    return F.get(F.filter("headers", lambda header: header["key"] == name), 0)["value"]


def payload_bytes() -> Column:
    """Return the size of a message's payload in UTF-8 bytes, or 0 for null."""
    return F.coalesce(F.octet_length("payload"), F.lit(0)).cast("long")


def to_json_object(col_names: Iterable[str]) -> Column:
    """Serialize the given columns, in order, as a single-line JSON object that includes null fields."""
    return F.to_json(F.struct(*col_names), {"ignoreNullFields": "false"})
