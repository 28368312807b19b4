"""Rounding and summation of doubles, and overflow-safe integer arithmetic."""

from __future__ import annotations

import sys

from pyspark.sql import Column
from pyspark.sql import functions as F

from riskloom.schemas import EXACT_TOTAL

LONG_MIN, LONG_MAX = -(2**63), 2**63 - 1

# Values within this tolerance below a midpoint round up, so summation order cannot change the rounded result.
HALF_TOLERANCE = 1e-9

# At or above this magnitude, doubles have no fractional part to round.
_INTEGRAL_DOUBLE_THRESHOLD = 2.0**52

_COARSE_UNIT, _HUGE_UNIT = 2.0**27, 2.0**56

# At or above this magnitude, 17 decimal places preserve a double's full precision.
_WITHIN_17_DECIMALS = 0.1


def is_finite(value: Column) -> Column:
    """Return false for NaN and infinities, and null for null. Supports Parquet predicate pushdown."""
    return value.between(-sys.float_info.max, sys.float_info.max)


def finite_or_null(value: Column) -> Column:
    return F.when(is_finite(value), value)


def round_half_up(value: Column, digits: int) -> Column:
    """Round to ``digits`` decimal places, with ties rounded towards positive infinity."""
    scale = 10.0**digits
    rounded = F.floor(value * scale + (0.5 + HALF_TOLERANCE * scale)) / scale
    return F.when(F.abs(value) < _INTEGRAL_DOUBLE_THRESHOLD / scale, rounded).otherwise(
        value
    )


def thousandths(score: Column) -> Column:
    """Convert a three-decimal score to integer thousandths, so sums are exact and order-independent."""
    return F.rint(score * 1000).cast("long")


def to_exact_parts(value: Column) -> Column:
    """Split a double into an ``EXACT_TOTAL`` struct whose components sum exactly, in any order.

    The ``huge`` and ``minute`` components handle extreme magnitudes. Only sums above 1e32 and digits
    beyond the 17th decimal place are subject to floating-point rounding.
    """
    fine = value % _COARSE_UNIT
    coarse_and_fine = value % _HUGE_UNIT
    rounding_error = fine - fine.cast(EXACT_TOTAL["fine"].dataType).cast("double")
    residual = F.when(F.abs(fine) >= _WITHIN_17_DECIMALS, 0.0).otherwise(rounding_error)
    return F.struct(
        value - coarse_and_fine, coarse_and_fine - fine, fine, residual
    ).cast(EXACT_TOTAL)


def add_exact(left: Column, right: Column) -> Column:
    return F.struct(*(left[field] + right[field] for field in EXACT_TOTAL.names)).cast(
        EXACT_TOTAL
    )


def exact_to_double(total: Column) -> Column:
    return (
        total["huge"] + total["coarse"] + total["fine"].cast("double") + total["minute"]
    )


def sum_if(condition: Column, value: Column) -> Column:
    """Sum ``value`` over the rows that match ``condition``, returning 0 if none match."""
    return F.coalesce(F.sum(F.when(condition, value)), F.lit(0.0))


def floor_div(value: Column, divisor: int) -> Column:
    """Divide integers, rounding towards negative infinity. Exact for every 64-bit value."""
    return F.call_function("div", value, F.lit(divisor)) - (value % divisor < 0).cast(
        "long"
    )


def saturating_subtract(left: Column, right: Column) -> Column:
    """Return ``left - right``, clamped to the 64-bit integer range instead of failing on overflow."""
    saturated = F.when(left > right, LONG_MAX).when(left < right, LONG_MIN)
    return F.coalesce(F.try_subtract(left, right), saturated)
