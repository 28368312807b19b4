"""Test the scoring job on the ordered file source: multi-file backlogs, offsets, and per-batch cost."""

from dataclasses import replace

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from riskloom.config import DAY_MS
from riskloom.operators.monitoring import consumer_lag, partition_health
from riskloom.operators.reports import register_scores
from riskloom.schemas import LONG, MESSAGE, TRANSACTION, build_schema
from riskloom.sources import keyed
from riskloom.sources.files import SharedPath
from riskloom.sources.tables import read_table
from riskloom.sources.topics import MessageLog
from riskloom.streaming import scorer as live_scorer
from riskloom.streaming.batches import StreamRun
from riskloom.streaming.ordered import OrderedFiles, open_ordered_source, start_in_order
from riskloom.streaming.scorer import LiveScorer
from riskloom.streaming.scoring_job import Outputs, start_scoring_job
from tests.compare import assert_same_rows
from tests.made_up import START_MS, delivered, make_df, make_message, payment
from tests.test_streaming import expected_scores, stored_scores


def make_catch_up_run(base_dir):
    return StreamRun(f"{base_dir}/checkpoint", until_caught_up=True)


def run_job(spark, source, base_dir):
    outputs = Outputs.in_folder(spark, str(base_dir))
    start_scoring_job(
        source, outputs, LiveScorer(spark, make_catch_up_run(base_dir))
    ).awaitTermination()
    return outputs


@pytest.mark.parametrize("batch_messages, batches", [(200, 3), (300, 2), (10_000, 1)])
def test_multi_file_backlog_is_scored_in_order(
    spark, tmp_path, unruly_dir, batch_messages, batches
):
    raw_topic = MessageLog(spark, f"{tmp_path}/raw topic")
    raw_topic.publish(
        read_table(spark, unruly_dir, "raw_messages").repartitionByRange(4, "seq")
    )
    scores = run_job(
        spark, open_ordered_source(raw_topic, batch_messages), tmp_path
    ).scores
    assert len(scores.loads()) == batches
    assert_same_rows(stored_scores(scores), expected_scores(raw_topic.read()))


def test_retry_reuses_seq_ranges_regardless_of_batch_size(spark, tmp_path):
    spark.range(-50, 50).toDF("seq").repartition(3).write.parquet(f"{tmp_path}/rows")
    source = OrderedFiles(
        spark, [f"{tmp_path}/rows"], build_schema(seq=LONG), batch_rows=10
    )
    processed = []

    def process_batch(batch_df, batch):
        processed.append((batch, sorted(row.seq for row in batch_df.collect())))
        if len(processed) == 3:
            raise RuntimeError("made-up crash")

    with pytest.raises(StreamingQueryException, match="made-up crash"):
        start_in_order(
            source, make_catch_up_run(tmp_path), process_batch
        ).awaitTermination()
    start_in_order(
        replace(source, batch_rows=70), make_catch_up_run(tmp_path), process_batch
    ).awaitTermination()
    assert processed.pop(2) == processed[2]
    assert [batch.number for batch, _ in processed] == list(range(10))
    assert [seq for _, seqs in processed for seq in seqs] == list(range(-50, 50))
    assert len(list(tmp_path.glob("checkpoint/stream/commits/[0-9]*"))) == 10

    spark.range(49, 60).toDF("seq").write.mode("append").parquet(f"{tmp_path}/rows")
    with pytest.raises(StreamingQueryException, match="seq 49 has appeared after 49"):
        start_in_order(
            source, make_catch_up_run(tmp_path), process_batch
        ).awaitTermination()


def test_rows_are_processed_exactly_once_after_crash_between_markers(
    spark, tmp_path, monkeypatch
):
    spark.range(0, 40, 1, 4).toDF("seq").write.parquet(f"{tmp_path}/rows")
    source = OrderedFiles(
        spark, [f"{tmp_path}/rows"], build_schema(seq=LONG), batch_rows=10
    )
    processed = []
    original_move_to = SharedPath.move_to

    def fail_on_third_marker(staging_path, marker_path):
        if str(marker_path).endswith("2.parquet"):
            raise RuntimeError("made-up crash")
        original_move_to(staging_path, marker_path)

    def run_stream():
        def process_batch(batch_df, _):
            processed.extend(sorted(row.seq for row in batch_df.collect()))

        start_in_order(
            source, make_catch_up_run(tmp_path), process_batch
        ).awaitTermination()

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="made-up crash"
    ):
        patch.setattr(SharedPath, "move_to", fail_on_third_marker)
        run_stream()
    run_stream()
    assert processed == list(range(40))


def test_out_of_order_file_fails_job_and_stops_all_queries(spark, tmp_path):
    def add_file(name):
        with SharedPath(spark, f"{tmp_path}/rows").appearing(name) as staging_path:
            spark.range(5).toDF("seq").write.parquet(staging_path)

    add_file("first")
    source = OrderedFiles(spark, [f"{tmp_path}/rows"], build_schema(seq=LONG))
    job = start_in_order(
        source, StreamRun(f"{tmp_path}/checkpoint"), lambda batch_df, batch: None
    )
    job.processAllAvailable()
    add_file("second")
    with pytest.raises(StreamingQueryException, match="seq 0 has appeared after 4"):
        job.awaitTermination()
    assert not any(query.isActive for query in job)


def test_restart_does_not_rescan_topic(spark, tmp_path):
    raw_topic = MessageLog(spark, f"{tmp_path}/raw", partitions=1)
    for load_index in range(2):
        raw_topic.publish(
            make_df(spark, [make_message(1, payment(load_index))], MESSAGE)
        )
        for file in tmp_path.glob(f"raw/load-*{load_index - 1}/*/*.parquet"):
            file.write_text("made-up damage that any read would trip over")
        scores = run_job(spark, open_ordered_source(raw_topic), tmp_path).scores
    assert sorted(scores.read().select("seq", "txn_count_lifetime").collect()) == [
        (1, 1),
        (2, 2),
    ]


def test_consumer_lag_equals_unscored_message_count(spark, tmp_path):
    raw_topic = MessageLog(spark, f"{tmp_path}/raw")
    messages = [
        make_message(n, payment(n, account_id=f"a{n}"), msg_key=f"a{n}")
        for n in range(60)
    ]
    raw_topic.publish(make_df(spark, messages, MESSAGE).repartition(4))
    offsets = run_job(
        spark, replace(open_ordered_source(raw_topic), last_seq=2), tmp_path
    ).offsets
    assert consumer_lag(raw_topic.read(), offsets.read()).first().total_lag == 58
    assert offsets.unread(raw_topic.read()).count() == 58
    assert (
        partition_health(raw_topic.read()).agg(F.sum("missing_offsets")).first()[0] == 0
    )


def test_running_job_expires_idle_account_state(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(keyed, "MAX_LOADS", 3)
    days = {"gone": 0, "quiet": 1.5, "active": 2}
    rows = [
        payment(account_id=name, arrival_ms=START_MS + int(day * DAY_MS))
        for name, day in days.items()
    ]
    make_df(spark, delivered(rows)).write.parquet(f"{tmp_path}/payments")
    scorer = LiveScorer(spark, make_catch_up_run(tmp_path), idle_ms=DAY_MS)
    batch_counts = []

    def count_in_sql(scored_df, _):
        batch_counts.extend(
            scored_df.sparkSession.sql(
                f"SELECT count(*) FROM {register_scores(scored_df)}"
            ).first()
        )

    source = OrderedFiles(spark, [f"{tmp_path}/payments"], TRANSACTION, batch_rows=1)
    scorer.start(source, count_in_sql).awaitTermination()
    columns = "account_id", "total_amount_lifetime", "last_country", "recent_amounts"
    assert batch_counts == [1, 1, 1]
    assert sorted(scorer.state.read().select(*columns).collect()) == [
        ("active", 100, "US", [100]),
        ("gone", 100, None, []),
        ("quiet", 100, "US", [100]),
    ]


def test_state_expiry_error_fails_job_and_recovers_on_restart(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(keyed, "MAX_LOADS", 2)
    rows = [
        payment(account_id=name, arrival_ms=day * DAY_MS)
        for day, name in enumerate("abbb")
    ]
    make_df(spark, delivered(rows)).write.parquet(f"{tmp_path}/payments")
    source = OrderedFiles(spark, [f"{tmp_path}/payments"], TRANSACTION, batch_rows=1)
    scorer = LiveScorer(spark, make_catch_up_run(tmp_path), idle_ms=DAY_MS)

    def fail_state_expiry(state_df, _):
        return state_df.withColumn(
            "last_country", F.raise_error("made-up failure").cast("string")
        )

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="made-up failure"
    ):
        patch.setattr(live_scorer, "clear_idle", fail_state_expiry)
        scorer.start(source).awaitTermination()
    scorer.start(source).awaitTermination()
    state_df = scorer.state.read().select(
        "account_id", "txn_count_lifetime", "last_country"
    )
    assert sorted(state_df.collect()) == [("a", 1, None), ("b", 3, "US")]
