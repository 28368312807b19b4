import random
from collections import Counter

import pytest

from riskloom.operators.numbering import numbered
from tests.test_lost_executors import lose_executor_data


@pytest.mark.parametrize("size", [0, 1, 3000])
def test_row_numbers_follow_sort_order_across_range_partitions(spark, configure, size):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rng = random.Random(1)
    key_counts = Counter()
    expected = []
    for index in range(size):
        key = rng.choice(["busy"] * 5 + [None, "", f"k{rng.randrange(200)}"])
        expected.append((7 * index - 100, key, index, key_counts[key]))
        key_counts[key] += 1
    df = spark.createDataFrame(
        [row[:2] for row in rng.sample(expected, size)], "seq long, key string"
    )
    with numbered(df, ["seq"], of_key=["key"], of_all=[]) as result:
        lose_executor_data(spark)
        assert (
            sorted(result.select("seq", "key", "of_all", "of_key").collect())
            == expected
        )


def test_row_numbers_follow_input_order_without_sort_columns(spark):
    df = spark.range(99, -1, -1, 5).selectExpr("id", "id % 2 AS parity")
    with numbered(df, [], of_all=[], of_parity=["parity"]) as result:
        actual = sorted(result.select("of_all", "id", "of_parity").collect())
    assert actual == [(index, 99 - index, index // 2) for index in range(100)]
