"""Skew-tolerant running aggregates over each key's ordered rows.

``Window.partitionBy(key)`` sorts all rows of a key in one task. A :class:`Timeline` range-partitions
the rows of a hot key into consecutive slices and runs the window per slice. Each slice is also reduced
to one row of partial aggregates, which are accumulated and carried into later slices. Split points
use all ordering columns, so even a large number of rows with the same timestamp can be split.

Without hot keys, the plan is a plain window: one shuffle and one sort.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from riskloom.operators.skew import MAX_SPLITS, sample_keys, with_range_bucket
from riskloom.schemas import EXACT_TOTAL, select_fields
from riskloom.workspace import materialize

SLICE_COLUMN = "_slice"


class RunningAggregate(NamedTuple):
    """An aggregate of ``value`` whose partial results can be merged across consecutive slices."""

    value: Column
    over_window: Callable[[Column], Column]
    of_slice: Callable[[Column, Column], Column]
    combine: Callable[[Column, Column], Column]
    if_empty: int | None = None


class ExactSum(NamedTuple):
    """The sum of ``parts``, an ``EXACT_TOTAL``. Summing plain doubles would depend on the split points."""

    parts: Column

    def by_part(self, name: str) -> dict[str, RunningAggregate]:
        def build_running_sum(field: StructField) -> RunningAggregate:
            def add(carried: Column, own: Column) -> Column:
                return _null_safe_add(
                    carried.cast(field.dataType), own.cast(field.dataType)
                )

            return running_count(self.parts[field.name])._replace(combine=add)

        return {
            f"_{name}_{field.name}": build_running_sum(field) for field in EXACT_TOTAL
        }


def count(condition: Column | None = None) -> RunningAggregate:
    """Build a running count of all rows, or of those matching ``condition``."""
    return running_count(F.lit(1) if condition is None else condition.cast("int"))


def running_count(value: Column) -> RunningAggregate:
    """Build a running sum of an integer column, defaulting to 0 when there are no rows."""
    return RunningAggregate(value, F.sum, lambda col, _: F.sum(col), _null_safe_add, 0)


def running_max(value: Column) -> RunningAggregate:
    """Build a running maximum."""
    return RunningAggregate(value, F.max, lambda col, _: F.max(col), F.greatest)


def earliest(value: Column) -> RunningAggregate:
    """Build a running aggregate that returns the first non-null value."""
    return RunningAggregate(
        value,
        lambda col: F.first(col, ignorenulls=True),
        lambda col, sort_key: F.min_by(col, F.when(col.isNotNull(), sort_key)),
        F.coalesce,
    )


def latest(value: Column) -> RunningAggregate:
    """Build a running aggregate that returns the last non-null value."""
    return RunningAggregate(
        value,
        lambda col: F.last(col, ignorenulls=True),
        lambda col, sort_key: F.max_by(col, F.when(col.isNotNull(), sort_key)),
        lambda carried, own: F.coalesce(own, carried),
    )


def _null_safe_add(carried: Column, own: Column) -> Column:
    return F.coalesce(carried + own, carried, own)


class Timeline:
    """The row ordering within each ``key``, and the split points for hot keys.

    The constructor counts ``rows`` and, for large inputs, samples the key and order columns. The split
    points are valid for any DataFrame with those columns, so a timeline can be planned on a cheap
    superset of the rows it is applied to. ``order`` should have no ties within a key.
    """

    def __init__(
        self, rows: DataFrame, key: str, order: Sequence[str], total: int | None = None
    ):
        self.key = key
        self.order = list(order)
        self._place_type = select_fields(rows.schema, [key, *order])
        self._cuts = self._find_cuts(rows, total)

    @property
    def is_cut(self) -> bool:
        """Whether any hot key is split into slices."""
        return bool(self._cuts)

    @property
    def partition(self) -> list[str]:
        """The window's partition columns."""
        return [self.key, SLICE_COLUMN] if self.is_cut else [self.key]

    @property
    def window(self) -> WindowSpec:
        """The ordered window over a single slice."""
        return Window.partitionBy(*self.partition).orderBy(*self.order)

    def sliced(self, rows: DataFrame) -> DataFrame:
        """Assign each row to a slice. The other methods expect rows prepared this way."""
        if not self.is_cut:
            return rows
        sort_key = F.when(self._is_busy, F.struct(self.key, *self.order))
        return with_range_bucket(
            rows, SLICE_COLUMN, sort_key, self._cuts, self._place_type
        )

    def busy(self, rows: DataFrame) -> DataFrame:
        """Filter to the rows of the hot keys that are split."""
        return rows.where(self._is_busy)

    def stored_busy(self, rows: DataFrame, *columns: str) -> DataFrame | None:
        """Materialize the :meth:`busy` rows with the given ``columns``; return None if no key is split.

        Pass the result as ``hot_rows`` to the methods below to save each of them a full scan.
        """
        required_columns = dict.fromkeys([*self.partition, *self.order, *columns])
        return (
            materialize(self.busy(rows).select(*required_columns))
            if self.is_cut
            else None
        )

    def join_per_slice(
        self, rows: DataFrame, per_slice_df: DataFrame, *extra_keys: str
    ) -> DataFrame:
        """Left-join a DataFrame with one row per hot key slice, without shuffling ``rows``.

        The broadcast is bounded: at most ``MAX_SPLITS`` split points give at most twice as many slices.
        """
        return rows.join(
            F.broadcast(per_slice_df), [*self.partition, *extra_keys], "left"
        )

    def with_earlier(
        self,
        rows: DataFrame,
        hot_rows: DataFrame | None = None,
        /,
        **wanted: RunningAggregate | ExactSum,
    ) -> DataFrame:
        """Add each aggregate, computed over all preceding rows with the same key."""
        exact_sums = {
            name: agg.by_part(name)
            for name, agg in wanted.items()
            if isinstance(agg, ExactSum)
        }
        parts = {
            part: agg
            for sum_parts in exact_sums.values()
            for part, agg in sum_parts.items()
        }
        aggregates = {
            name: agg for name, agg in wanted.items() if name not in exact_sums
        } | parts
        prior_window = self.window.rowsBetween(Window.unboundedPreceding, -1)
        results = {name: F.col(name) for name in aggregates}
        windowed_df = rows.withColumns(
            {
                name: agg.over_window(agg.value).over(prior_window)
                for name, agg in aggregates.items()
            }
        )
        if self.is_cut:
            windowed_df = self.join_per_slice(
                windowed_df, self._carried(hot_rows or rows, aggregates)
            )
            for name, agg in aggregates.items():
                results[name] = agg.combine(F.col("_carried")[name], results[name])
        for name, agg in aggregates.items():
            if agg.if_empty is not None:
                results[name] = F.coalesce(results[name], F.lit(agg.if_empty))
        for name, sum_parts in exact_sums.items():
            results[name] = F.struct(*map(results.pop, sum_parts)).cast(EXACT_TOTAL)
        return windowed_df.withColumns(results).drop("_carried", *parts)

    def with_next(self, rows: DataFrame, name: str, value: Column) -> DataFrame:
        """Add the first non-null ``value`` from the following rows with the same key."""
        # Unbounded-following frames take quadratic time, so use a preceding frame in reverse order.
        frame = (Window.unboundedPreceding, -1)
        next_value = F.last(value, ignorenulls=True).over(
            self._backwards.rowsBetween(*frame)
        )
        windowed_df = rows.withColumn(name, next_value)
        if not self.is_cut:
            return windowed_df
        first_value = earliest(value).of_slice(value, F.struct(*self.order))
        later_slices = (
            Window.partitionBy(self.key)
            .orderBy(F.desc(SLICE_COLUMN))
            .rowsBetween(*frame)
        )
        carryover_df = (
            self.busy(rows)
            .groupBy(*self.partition)
            .agg(first_value.alias("_carried"))
            .withColumn(
                "_carried", F.last("_carried", ignorenulls=True).over(later_slices)
            )
        )
        return (
            self.join_per_slice(windowed_df, carryover_df)
            .withColumn(name, F.coalesce(name, "_carried"))
            .drop("_carried")
        )

    def with_spillover(
        self,
        rows: DataFrame,
        name: str,
        value: Column,
        lookback: int,
        hot_rows: DataFrame | None = None,
    ) -> DataFrame:
        """Add an array of ``value`` from any of the ``lookback`` preceding rows that are in earlier slices.

        The array is newest first. It is null or empty once a row has ``lookback`` predecessors in its slice.
        """
        tail_values = F.sort_array(F.collect_list(F.struct("_age", "_value")))["_value"]
        slice_tails = (
            self.busy(hot_rows or rows)
            .withColumns(
                {"_value": value, "_age": F.row_number().over(self._backwards)}
            )
            .where(F.col("_age") <= lookback)
            .groupBy(*self.partition)
            .agg(tail_values.alias("_tail"))
        )
        earlier_slices = (
            Window.partitionBy(self.key)
            .orderBy(F.desc(SLICE_COLUMN))
            .rowsBetween(1, lookback)
        )
        prior_values = F.flatten(F.collect_list("_tail").over(earlier_slices))
        carryover_df = slice_tails.select(
            *self.partition,
            F.lit(True).alias("_in_reach"),
            F.slice(prior_values, 1, lookback).alias(name),
        )
        rows = rows.withColumn("_room", lookback + 1 - F.row_number().over(self.window))
        return (
            self.join_per_slice(
                rows.withColumn("_in_reach", F.col("_room") > 0),
                carryover_df,
                "_in_reach",
            )
            .withColumn(name, F.slice(name, 1, F.col("_room")))
            .drop("_room", "_in_reach")
        )

    def with_earlier_uses(
        self, rows: DataFrame, name: str, column: str, hot_rows: DataFrame | None = None
    ) -> DataFrame:
        """Add the count of preceding rows with the same key and ``column`` value; null for a null value."""
        # Sort by the column instead of partitioning by it, to reuse the timeline's shuffle.
        slice_window = Window.partitionBy(*self.partition)
        row_number = F.row_number().over(slice_window.orderBy(column, *self.order))
        count_in_slice = (
            row_number - F.rank().over(slice_window.orderBy(column))
        ).cast("long")
        windowed_df = rows.withColumn(
            name, F.when(F.col(column).isNotNull(), count_in_slice)
        )
        if not self.is_cut:
            return windowed_df
        cross_slice_window = Window.partitionBy(self.key, column).orderBy(SLICE_COLUMN)
        # This result is unbounded. Materialize it so Spark knows its size and broadcasts it if small.
        carryover_df = materialize(
            self.busy(hot_rows or rows)
            .groupBy(*self.partition, column)
            .agg(F.count("*").alias("_carried"))
            .withColumn(
                "_carried",
                F.sum("_carried").over(cross_slice_window) - F.col("_carried"),
            )
            .where(F.col("_carried") > 0)
        )
        return (
            windowed_df.join(carryover_df, [*self.partition, column], "left")
            .withColumn(name, F.col(name) + F.coalesce("_carried", F.lit(0)))
            .drop("_carried")
        )

    @property
    def _backwards(self) -> WindowSpec:
        return Window.partitionBy(*self.partition).orderBy(*map(F.desc, self.order))

    @cached_property
    def _is_busy(self) -> Column:
        return F.col(self.key).isin(
            sorted({split_point[self.key] for split_point in self._cuts})
        )

    def _find_cuts(self, rows: DataFrame, total: int | None) -> list[dict]:
        """Return up to ``MAX_SPLITS`` split points (rows that start a new slice) in ascending order."""
        columns = [self.key, *self.order]
        sample = sample_keys(rows, columns, total)
        if sample is None:
            return []
        key_window = Window.partitionBy(self.key)
        row_index = F.row_number().over(key_window.orderBy(*self.order)) - 1
        split_points = (
            sample.rows.where(F.col(self.key).isNotNull())
            .withColumns(
                {"_earlier": row_index, "_sampled": F.count("*").over(key_window)}
            )
            .where(F.col("_sampled") > sample.per_task)
            .where(
                (F.col("_earlier") > 0) & (F.col("_earlier") % sample.per_slice == 0)
            )
            .select(*columns)
            .orderBy(*columns)
        )
        return [row.asDict() for row in split_points.take(MAX_SPLITS)]

    def _carried(
        self, rows: DataFrame, aggregates: dict[str, RunningAggregate]
    ) -> DataFrame:
        """Return one row per hot key slice, with the aggregates over that key's preceding slices."""
        sort_key = F.struct(*self.order)
        partials_df = (
            self.busy(rows)
            .groupBy(*self.partition)
            .agg(
                *(
                    agg.of_slice(agg.value, sort_key).alias(n)
                    for n, agg in aggregates.items()
                )
            )
        )
        cross_slice_window = Window.partitionBy(self.key).orderBy(SLICE_COLUMN)
        prior_window = cross_slice_window.rowsBetween(Window.unboundedPreceding, -1)
        running_aggs = (
            agg.over_window(F.col(n)).over(prior_window).alias(n)
            for n, agg in aggregates.items()
        )
        return partials_df.select(
            *self.partition, F.struct(*running_aggs).alias("_carried")
        )


def with_global_row_index(
    rows: DataFrame, name: str, order: Sequence[str], total: int | None = None
) -> DataFrame:
    """Add a zero-based row index by ``order``, avoiding a single-task sort. ``total`` is the row count, if known."""
    keyed_df = rows.withColumn("_all", F.lit(0))
    timeline = Timeline(keyed_df, "_all", order, total)
    return timeline.with_earlier(timeline.sliced(keyed_df), **{name: count()}).drop(
        "_all", SLICE_COLUMN
    )
