"""Memoization of large column expressions."""

from __future__ import annotations

from collections.abc import Callable, Hashable
from functools import lru_cache, wraps
from typing import TypeVar

from pyspark import SparkContext

Columns = TypeVar("Columns")


def reusable(func: Callable[..., Columns]) -> Callable[..., Columns]:
    """Memoize the columns returned by ``func`` per SparkContext. Callers must not mutate the result.

    Each operator in an expression costs a round trip to the JVM, and a stream would otherwise repeat
    hundreds of them in every micro-batch.
    """
    cached_func = lru_cache(maxsize=128)(lambda _context, *args: func(*args))

    @wraps(func)
    def wrapper(*args: Hashable) -> Columns:
        return cached_func(SparkContext.getOrCreate(), *args)

    return wrapper
