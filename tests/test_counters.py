from dataclasses import replace

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from riskloom.plans import streams_sql
from riskloom.schemas import MESSAGE
from riskloom.sources.tables import read_table
from riskloom.streaming import scoring_job
from riskloom.streaming.batches import StreamRun
from riskloom.streaming.counters import MAX_REPORTED_COUNTERS, JobCounters
from riskloom.streaming.scorer import LiveScorer
from riskloom.streaming.scoring_job import Outputs, start_scoring_job
from tests.compare import run_sql
from tests.made_up import make_df, make_message, payment
from tests.replay import Replay, run_replays
from tests.test_streaming import crash_once


def run_job(spark, replay, folder, reports):
    counters = JobCounters(
        spark, f"{folder}/counters", lambda *report: reports.append(report)
    )
    outputs = replace(Outputs.in_folder(spark, str(folder)), counters=counters)
    run_replays(
        start_scoring_job(
            replay.stream(), outputs, LiveScorer(spark, StreamRun(f"{folder}/cp"))
        ),
        replay,
    )
    return counters


def test_retried_batch_is_not_double_counted(spark, tmp_path, unruly_dir, monkeypatch):
    replay = Replay(read_table(spark, unruly_dir, "raw_messages"), min_loads=3)
    reports = []
    crash_once(monkeypatch, "upsert", after_commit=False)
    with pytest.raises(StreamingQueryException, match="made-up crash"):
        run_job(spark, replay, tmp_path, reports)
    counters = run_job(spark, replay, tmp_path, reports)

    final_counts = dict(counters.read().collect())
    expected = run_sql(unruly_dir, streams_sql.JOB_COUNTERS)
    assert final_counts == {name: n for phase, name, n in expected if phase == "final"}
    [summary] = run_sql(unruly_dir, streams_sql.INGEST_SUMMARY)
    assert summary[:5] == tuple(
        final_counts[name]
        for name in ("total", "accepted", "rejected", "fraud", "normal")
    )
    totals = [
        row.n
        for row in counters.reports()
        .where("counter = 'total'")
        .orderBy("version")
        .collect()
    ]
    assert len(set(totals)) == 3
    assert [(event, counts["total"]) for event, counts in reports] == [
        ("after batch 0", totals[0]),
        ("failed", totals[1]),
        ("after batch 1", totals[1]),
        ("after batch 2", totals[2]),
        ("stopped", totals[2]),
    ]
    assert not spark.streams._jsqm.listListeners()


def test_decodes_each_message_once_and_stores_all_pattern_counters(
    spark, tmp_path, monkeypatch
):
    decode_count = spark.sparkContext.accumulator(0)
    original_decode = scoring_job.decode_messages
    reports = []
    spy_cols = {
        "payload": F.udf(
            lambda payload: decode_count.add(1) or payload
        ).asNondeterministic()("payload")
    }
    monkeypatch.setattr(
        scoring_job,
        "decode_messages",
        lambda df: original_decode(df.withColumns(spy_cols)),
    )
    rows = [
        make_message(n, payment(n, is_fraud=True, fraud_pattern=f"drill {n}"))
        for n in range(50)
    ]
    replay = Replay(
        make_df(spark, [*rows, make_message(50, None)], MESSAGE), min_loads=1
    )
    counters = dict(run_job(spark, replay, tmp_path, reports).read().collect())
    assert decode_count.value == counters["total"] == 51
    assert len(counters) == 7 + 50 and len(reports[-1][1]) == MAX_REPORTED_COUNTERS
