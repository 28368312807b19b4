from collections import Counter

import pytest
from pyspark.errors import StreamingQueryException

from riskloom.config import DAY_MS
from riskloom.functions.numbers import LONG_MAX, LONG_MIN
from riskloom.operators.records import from_feed, to_feed
from riskloom.schemas import ALERT
from riskloom.sources.topics import JsonLines
from riskloom.streaming.alert_consumer import start_alert_consumer
from riskloom.streaming.batches import StreamRun
from tests.made_up import START_MS, make_df
from tests.test_streaming import crash_once


def make_alert(transaction_id, day=0.0, **fields):
    return {
        "transaction_id": transaction_id,
        "detection_ts": START_MS + int(day * DAY_MS),
        **fields,
    }


@pytest.fixture
def deliver(spark, tmp_path, configure):
    """Return a function that publishes alerts and runs the consumer from its checkpoint.

    The function returns the cumulative output count per transaction ID and the number of state rows.
    """
    configure("spark.sql.shuffle.partitions", 2)
    feed = JsonLines(spark, f"{tmp_path}/feed")
    run = StreamRun(f"{tmp_path}/cp", until_caught_up=True)

    def run_consumer(*alerts):
        if alerts:
            feed.publish(to_feed(make_df(spark, list(alerts), ALERT)))
        alert_stream = from_feed(feed.read_stream(10**6), ALERT)
        consumer = start_alert_consumer(
            alert_stream, f"{tmp_path}/out", run, horizon_ms=10 * DAY_MS
        )
        output_counts = Counter(
            row.transaction_id for row in consumer.final().collect()
        )
        return output_counts, consumer.query.lastProgress.stateOperators[0].numRowsTotal

    return run_consumer


def test_deduplicates_redelivered_and_retried_batches(deliver, monkeypatch):
    batch = [make_alert("a"), make_alert("A"), *[make_alert("flood", 1)] * 500]
    incomplete_alerts = [
        make_alert(None),
        make_alert(""),
        make_alert("late", detection_ts=None),
    ]
    assert deliver(*batch, *incomplete_alerts) == (
        {"a": 1, "A": 1, "flood": 1, None: 1, "": 1, "late": 1},
        3,
    )
    crash_once(monkeypatch, "append", after_commit=True)
    with pytest.raises(StreamingQueryException, match="made-up crash"):
        deliver(*batch, *incomplete_alerts, make_alert("late", 2, timestamp_ms=0))
    assert deliver() == ({"a": 1, "A": 1, "flood": 1, None: 2, "": 2, "late": 3}, 4)


def test_deduplication_state_expires_after_horizon(deliver):
    deliver(*(make_alert(f"old {number}") for number in range(50)))
    deliver(make_alert("b", 9.9))
    output_counts, num_state_rows = deliver(
        make_alert("old 0", 9.95), make_alert("c", 10.1)
    )
    assert (output_counts["old 0"], num_state_rows) == (1, 52)
    assert deliver(make_alert("d", 10.2))[1] == 3


def test_emits_each_alert_once_despite_out_of_order_or_extreme_timestamps(deliver):
    deliver(make_alert("a"), make_alert("future", detection_ts=LONG_MAX))
    deliver(make_alert("a", 1), make_alert("b", 1))
    output_counts, _ = deliver(
        *(make_alert(name, 2) for name in "abcc"),
        make_alert("past", detection_ts=LONG_MIN),
    )
    assert output_counts == dict.fromkeys(["a", "b", "c", "future", "past"], 1)
