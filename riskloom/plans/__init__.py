"""Predefined queries over a directory of input tables, each a function of ``(spark, data_dir)``.

A plan only connects tables to operators, jobs or streams. Any data it writes goes to a new scratch
directory. Each module has a companion ``<module>_sql`` with equivalent DuckDB SQL, which the tests
use as a reference implementation.
"""

from __future__ import annotations

import importlib
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

Plan = Callable[[SparkSession, str], DataFrame]

TOPICS = (
    "streams",
    "scoring",
    "reports",
    "ingest",
    "tables",
    "monitoring",
    "behaviour",
    "backtests",
    "evaluation",
    "investigation",
    "models",
)


def all_plans() -> dict[str, Plan]:
    """Return the public functions of the ``TOPICS`` modules, keyed by name."""
    modules = (importlib.import_module(f"{__name__}.{topic}") for topic in TOPICS)
    return {
        name: plan
        for module in modules
        for name, plan in inspect.getmembers(module, inspect.isfunction)
        if plan.__module__ == module.__name__ and not name.startswith("_")
    }
