"""Test that hot keys are split across tasks without changing the results."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from riskloom.functions.numbers import exact_to_double, to_exact_parts
from riskloom.operators import skew, timeline
from riskloom.operators.skew import HOT_KEY_ROWS_SETTING, look_up, with_range_bucket
from riskloom.operators.timeline import Timeline, with_global_row_index
from riskloom.schemas import LONG
from tests.compare import assert_same_rows


def make_skewed_df(spark, num_rows):
    """Build a DataFrame with a third of its rows on one hot key, mostly tied on time, and some null keys."""
    row_id = F.col("id")
    key = F.when(row_id % 3 == 0, "busy").when(
        row_id % 10 != 1, (row_id % 500).cast("string")
    )
    return spark.range(num_rows).select(
        row_id.alias("seq"),
        key.alias("key"),
        F.when(row_id % 5 == 0, F.hash(row_id) % 50).otherwise(0).alias("time"),
        F.when(F.hash(row_id, F.lit(1)) % 40 == 0, F.hash(row_id) % 4 + 0.5).alias(
            "value"
        ),
    )


def test_running_aggregates_match_unsliced_window(spark, small_slices):
    df = make_skewed_df(spark, 900).dropna(subset="key")
    value = F.col("value")
    key_timeline = Timeline(df, "key", ["time", "seq"])
    sliced_df = key_timeline.with_earlier(
        key_timeline.sliced(df),
        rows=timeline.count(),
        positives=timeline.count(value > 0),
        total=timeline.ExactSum(to_exact_parts(value)),
        top=timeline.running_max(value),
        first=timeline.earliest(value),
        last=timeline.latest(value),
    ).withColumn("total", exact_to_double(F.col("total")))
    sliced_df = key_timeline.with_earlier_uses(
        key_timeline.with_next(sliced_df, "next", value), "uses", "value"
    )
    key_window = Window.partitionBy("key").orderBy("time", "seq")
    preceding_window = key_window.rowsBetween(Window.unboundedPreceding, -1)
    reference_df = df.select(
        "*",
        F.count("*").over(preceding_window),
        F.count_if(value > 0).over(preceding_window),
        F.coalesce(F.sum(value).over(preceding_window), F.lit(0.0)),
        F.max(value).over(preceding_window),
        F.first(value, True).over(preceding_window),
        F.last(value, True).over(preceding_window),
        F.first(value, True).over(key_window.rowsBetween(1, Window.unboundedFollowing)),
        F.collect_list(value).over(preceding_window),
    )
    expected = [
        (*r[:-1], None if r.value is None else r[-1].count(r.value))
        for r in reference_df.collect()
    ]
    added_cols = ("rows", "positives", "total", "top", "first", "last", "next", "uses")
    assert key_timeline.is_cut
    assert_same_rows(sliced_df.select(*df.columns, *added_cols).collect(), expected)


def test_slice_size_is_bounded_with_tied_timestamps(spark, configure):
    configure(HOT_KEY_ROWS_SETTING, 16_000)
    df = make_skewed_df(spark, 150_000).dropna(subset="key")
    key_timeline = Timeline(df, "key", ["time", "seq"])
    slice_sizes_df = key_timeline.sliced(df).groupBy(*key_timeline.partition).count()
    assert slice_sizes_df.agg(F.max("count")).first()[0] < 4000
    assert key_timeline.busy(df).select("key").distinct().collect() == [("busy",)]


def test_slice_count_is_bounded(spark, configure, monkeypatch):
    configure(HOT_KEY_ROWS_SETTING, 1)
    monkeypatch.setattr(skew, "MAX_SLICES", 30)
    df = spark.range(50_000).withColumn("key", F.lit("only"))
    key_timeline = Timeline(df, "key", ["id"])
    assert (
        25
        <= key_timeline.sliced(df).select(*key_timeline.partition).distinct().count()
        <= 35
    )


def test_only_hot_keys_are_sliced_by_default(spark):
    uniform_df = spark.range(300_000).withColumn("key", F.col("id") % 1000)
    assert not Timeline(uniform_df, "key", ["id"]).is_cut
    skewed_df = spark.range(3_000_000).withColumn("key", F.lit(0))
    assert Timeline(skewed_df, "key", ["id"]).is_cut


def test_global_row_index_is_contiguous_across_slices(spark, either_slicing):
    indexed_df = with_global_row_index(
        spark.range(0, 900, 3).repartition(5), "position", ["id"]
    )
    assert sorted(indexed_df.select("id", "position").collect()) == [
        (3 * n, n) for n in range(300)
    ]


@pytest.mark.parametrize(
    "starts", [[], [5], [2, 3, 9], [0, 2, 4, 6], list(range(1, 12))]
)
def test_range_buckets_are_assigned_by_lower_bound(spark, starts):
    bucketed_df = with_range_bucket(
        spark.range(-1, 13), "range", F.col("id"), starts, LONG
    )
    assert bucketed_df.collect() == [
        (n, sum(start <= n for start in starts)) for n in range(-1, 13)
    ]


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, small_slices, how):
    df = make_skewed_df(spark, 600)
    lookup_df = spark.createDataFrame(
        [("busy", 1), ("busy", 2), ("2", 3), (None, 4)], "key string, n int"
    )
    assert_same_rows(
        look_up(df, lookup_df, "key", how).collect(),
        df.join(lookup_df, "key", how).collect(),
    )


def test_salted_join_distributes_hot_key_across_tasks(spark, configure):
    configure(HOT_KEY_ROWS_SETTING, 4000)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.adaptive.enabled", "false")
    df = make_skewed_df(spark, 90_000)
    joined_df = look_up(df, df.groupBy("key").agg(F.count("*").alias("n")), "key")
    partition_stats = (
        joined_df.groupBy(F.spark_partition_id())
        .agg(F.count("*"), F.max("n"))
        .collect()
    )
    assert max(row[1] for row in partition_stats) < 90_000 / 5
