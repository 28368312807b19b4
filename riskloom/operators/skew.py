"""Hot key detection and salted joins for skewed data.

One account, merchant or device can hold a large share of all rows. These hot keys are detected from
a bounded sample. The sample only affects partitioning: every row is processed, and results do not
depend on it.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType

from riskloom.functions.draws import DeterministicRandom
from riskloom.functions.values import large_literal

# Row count above which a key is hot. Splitting costs extra passes, so by default small inputs are
# never split, and the threshold is the number of rows per core, clamped to the two bounds below.
HOT_KEY_ROWS_SETTING = "spark.riskloom.busyRows"
NEVER_BUSY_ROWS = 25_000
ALWAYS_BUSY_ROWS = 2_000_000
SMALL_INPUT_ROWS = 100_000

# Approximate cap on slices across all hot keys. Slices grow with the input, which bounds the sample.
MAX_SLICES = 16_384

# Hard limit on split points and hot keys, which bounds the data collected or broadcast for them.
# Using fewer only makes tasks larger; it cannot change a result.
MAX_SPLITS = 2 * MAX_SLICES

_MIN_SLICES_PER_HOT_KEY = 8
_SAMPLES_PER_SLICE = 32

SALT_COLUMN = "_salt"
_BUSY_KEY, _SALTS = "_busy_key", "_salts"


class KeySample(NamedTuple):
    """Sampled rows, with the slice size and the hot key threshold expressed in sampled rows."""

    rows: DataFrame
    per_slice: int
    per_task: float


def sample_keys(
    rows: DataFrame, columns: Sequence[str], total: int | None = None
) -> KeySample | None:
    """Sample ``columns``, which should uniquely identify rows. Return None if no key can be hot.

    Triggers a count unless ``total`` provides the row count or an upper bound on it.
    """
    total = rows.count() if total is None else total
    threshold = _hot_key_threshold(rows.sparkSession, total)
    if total <= threshold:
        return None
    rows_per_slice = math.ceil(
        max(threshold / _MIN_SLICES_PER_HOT_KEY, total / MAX_SLICES)
    )
    per_slice = min(_SAMPLES_PER_SLICE, rows_per_slice)
    fraction = per_slice / rows_per_slice
    is_sampled = DeterministicRandom(0, *columns).uniform("key sample") < fraction
    return KeySample(
        rows.select(*columns).where(is_sampled),
        per_slice,
        max(per_slice, threshold * fraction),
    )


def with_range_bucket(
    rows: DataFrame, name: str, value: Column, boundaries: Sequence, data_type: DataType
) -> DataFrame:
    """Add a bucket index by binary search: the number of ascending ``boundaries`` <= ``value``; 0 for null."""
    bounds_array = large_literal(list(boundaries), ArrayType(data_type))
    target = F.col("_sought")
    step_sizes = [
        2**bit for bit in reversed(range(max(1, len(boundaries).bit_length())))
    ]
    insertion_point = F.aggregate(
        F.lit(step_sizes),
        F.lit(0),
        lambda acc, step: F.when(
            F.get(bounds_array, acc + step - 1) <= target, acc + step
        ).otherwise(acc),
    )
    bucket = F.when(target.isNull(), 0).otherwise(insertion_point)
    return rows.withColumn("_sought", value).withColumn(name, bucket).drop("_sought")


def find_hot_keys(
    rows: DataFrame, key: str, spread_by: str, total: int | None = None
) -> DataFrame | None:
    """Return a local DataFrame of up to ``MAX_SPLITS`` hot keys and salt counts; None if no key is hot."""
    sample = sample_keys(rows, [key, spread_by], total)
    if sample is None:
        return None
    hot_keys = (
        sample.rows.groupBy(F.col(key).alias(_BUSY_KEY))
        .count()
        .where(F.col("count") > sample.per_task)
        .select(_BUSY_KEY, F.ceil(F.col("count") / sample.per_slice).alias(_SALTS))
        .orderBy(F.desc(_SALTS))
        .limit(MAX_SPLITS)
        .toArrow()
    )
    return rows.sparkSession.createDataFrame(hot_keys) if hot_keys.num_rows else None


def with_hash_salt(
    rows: DataFrame, key: str, spread_by: str, hot_keys: DataFrame
) -> DataFrame:
    """Salt the large side of a join, choosing one of each key's salts by hashing ``spread_by``."""
    salt = F.pmod(F.xxhash64(spread_by), F.col(_SALTS))
    return (
        _with_salt_count(rows, key, hot_keys).withColumn(SALT_COLUMN, salt).drop(_SALTS)
    )


def explode_salts(rows: DataFrame, key: str, hot_keys: DataFrame) -> DataFrame:
    """Replicate each row on the lookup side of a join once for each of its key's salts."""
    salts = F.explode(F.sequence(F.lit(0).cast("long"), F.col(_SALTS) - 1))
    return (
        _with_salt_count(rows, key, hot_keys)
        .withColumn(SALT_COLUMN, salts)
        .drop(_SALTS)
    )


class SaltedJoin:
    """A DataFrame prepared for joins on ``key``, with hot keys salted across several tasks.

    AQE skew join optimization is not enough here: it skips a join whose other side is aggregated
    on the join key, as most lookups are.
    """

    def __init__(
        self, rows: DataFrame, key: str, spread_by: str, total: int | None = None
    ):
        self._key = key
        self._busy = find_hot_keys(rows, key, spread_by, total)
        self._rows = (
            rows
            if self._busy is None
            else with_hash_salt(rows, key, spread_by, self._busy)
        )

    def join(self, lookup_df: DataFrame, how: str = "inner") -> DataFrame:
        """Perform an inner, left, semi or anti join to ``lookup_df``, which has few rows per key."""
        if self._busy is None:
            return self._rows.join(lookup_df, self._key, how)
        replicated_df = explode_salts(lookup_df, self._key, self._busy)
        return self._rows.join(replicated_df, [self._key, SALT_COLUMN], how).drop(
            SALT_COLUMN
        )


def look_up(
    rows: DataFrame,
    lookup_df: DataFrame,
    key: str,
    how: str = "left",
    spread_by: str = "seq",
) -> DataFrame:
    """Join ``rows``, which may be skewed on ``key``, to ``lookup_df``, which has few rows per key."""
    return SaltedJoin(rows, key, spread_by).join(lookup_df, how)


def _hot_key_threshold(spark: SparkSession, total: int) -> int:
    if configured := spark.conf.get(HOT_KEY_ROWS_SETTING, None):
        return int(configured)
    if total <= SMALL_INPUT_ROWS:
        return total
    rows_per_core = total // spark.sparkContext.defaultParallelism
    return min(max(rows_per_core, NEVER_BUSY_ROWS), ALWAYS_BUSY_ROWS)


def _with_salt_count(rows: DataFrame, key: str, hot_keys: DataFrame) -> DataFrame:
    """Add each key's salt count. :func:`find_hot_keys` caps the broadcast at ``MAX_SPLITS`` rows."""
    return (
        rows.join(
            F.broadcast(hot_keys), F.col(key).eqNullSafe(F.col(_BUSY_KEY)), "left"
        )
        .withColumn(_SALTS, F.coalesce(_SALTS, F.lit(1)))
        .drop(_BUSY_KEY)
    )
