"""Deterministic random values.

Each value is a hash of a seed, a salt and the row's identity columns. Unlike ``rand()``, it does not
depend on partitioning, so a retried task produces the same values.
"""

from __future__ import annotations

from collections.abc import Mapping
from itertools import accumulate

from pyspark.sql import Column
from pyspark.sql import functions as F

_DOUBLE_BITS = 53


class DeterministicRandom:
    """Generate an independent random value for each distinct ``identity`` and ``salt``."""

    def __init__(self, seed: int, *identity: str | Column):
        self._seed = seed
        self._identity = identity

    def bits(self, salt: str) -> Column:
        """Return 64 random bits."""
        return F.xxhash64(F.lit(f"{self._seed}/{salt}"), *self._identity)

    def uniform(self, salt: str) -> Column:
        """Return a uniformly distributed double in [0, 1)."""
        return (
            F.shiftrightunsigned(self.bits(salt), 64 - _DOUBLE_BITS) / 2.0**_DOUBLE_BITS
        )

    def index(self, salt: str, size: int | Column) -> Column:
        """Return an integer from 0 to ``size - 1``, or null if ``size`` is 0."""
        return F.try_mod(F.shiftrightunsigned(self.bits(salt), 1), F.lit(size))

    def amount(self, salt: str, low: float | Column, high: float | Column) -> Column:
        """Return an amount with cent precision between ``low`` and ``high``, inclusive."""
        low_cents, high_cents = (
            F.rint(F.lit(bound) * 100).cast("long") for bound in (low, high)
        )
        return (low_cents + self.index(salt, high_cents - low_cents + 1)) / 100

    def choice(self, salt: str, weights: Mapping[str, float]) -> Column:
        """Sample a key from ``weights`` with probability proportional to its weight."""
        sample = self.uniform(salt) * sum(weights.values())
        *keys, last_key = weights
        cumulative_weights = accumulate(weights.values())
        return F.coalesce(
            *(
                F.when(sample < bound, key)
                for key, bound in zip(keys, cumulative_weights)
            ),
            F.lit(last_key),
        )
