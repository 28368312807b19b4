"""Streams give the results of one unbroken run, through restarts, crashes and any batch sizes."""

import json
import time
from collections import Counter

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from riskloom.config import DAY_MS
from riskloom.functions.times import LAST_MS_OF_YEAR_9999
from riskloom.operators.decode import accepted, decode_messages
from riskloom.operators.records import alerts, conform_to_schema, enriched, from_feed
from riskloom.operators.scoring import score_by_arrival
from riskloom.plans import scoring_sql, streams, streams_sql
from riskloom.schemas import (
    ALERT,
    ENRICHED,
    FEEDBACK,
    MESSAGE,
    SCORE_TABLE,
    TRANSACTION,
)
from riskloom.sources.catalog import CatalogTable
from riskloom.sources.keyed import KeyedTable
from riskloom.sources.tables import read_table, stream_table
from riskloom.sources.versioned import VersionedTable
from riskloom.streaming import aggregates
from riskloom.streaming.batches import StreamRun, with_event_time
from riskloom.streaming.feedback_join import join_feedback, start_feedback_sink
from riskloom.streaming.scorer import LiveScorer
from riskloom.streaming.scoring_job import Outputs, start_scoring_job
from riskloom.streaming.views import AlertLedger, CardBlockList, CountryDashboard
from tests.compare import assert_matches_sql, assert_same_rows
from tests.made_up import (
    LAGOS,
    START_MS,
    delivered,
    make_df,
    make_message,
    payment,
    report,
)
from tests.replay import Replay, run_replays


def start_job(spark, replay, folder):
    outputs = Outputs.in_folder(spark, str(folder))
    run = StreamRun(f"{folder}/checkpoint")
    return start_scoring_job(replay.stream(), outputs, LiveScorer(spark, run))


def expected_scores(messages):
    scored = score_by_arrival(
        accepted(decode_messages(messages)).select(*TRANSACTION.names)
    )
    return conform_to_schema(scored, SCORE_TABLE).drop("detection_ts").collect()


def stored_scores(table):
    return table.read().select(*SCORE_TABLE.names).drop("detection_ts").collect()


def crash_once(monkeypatch, method, after_commit):
    """Make a table's ``method`` fail in the second micro-batch, before or after it commits."""
    owner = KeyedTable if method == "upsert" else CatalogTable
    original = getattr(owner, method)
    crashes = [RuntimeError("made-up crash")]

    def crashing(table, rows, batch=None, *more):
        is_due = bool(crashes) and batch is not None and batch.number == 1
        if after_commit or not is_due:
            original(table, rows, batch, *more)
        if is_due:
            raise crashes.pop()

    monkeypatch.setattr(owner, method, crashing)


def test_all_outputs_agree_across_a_restart(spark, tmp_path, unruly_dir):
    messages = read_table(spark, unruly_dir, "raw_messages")
    replay = Replay(messages, min_loads=4)
    started_ms = time.time() * 1000
    run_replays(start_job(spark, replay, tmp_path), replay, loads=1)
    run_replays(start_job(spark, replay, tmp_path), replay)

    outputs = Outputs.in_folder(spark, str(tmp_path))
    scores = outputs.scores.read()
    assert len(outputs.scores.loads()) == 4
    assert_same_rows(stored_scores(outputs.scores), expected_scores(messages))
    assert_same_rows(
        from_feed(outputs.enriched.read(), ENRICHED).collect(),
        enriched(scores).collect(),
    )
    assert_same_rows(
        from_feed(outputs.alerts.read(), ALERT).collect(), alerts(scores).collect()
    )
    assert scores.count() + outputs.quarantine.read().count() == messages.count()
    assert scores.where(
        ~F.col("detection_ts").between(started_ms, time.time() * 1000)
    ).isEmpty()


@pytest.mark.parametrize(
    "after_commit", [False, True], ids=["before state", "after state"]
)
def test_a_retried_batch_is_stored_once_and_delivered_at_least_once(
    spark, tmp_path, monkeypatch, after_commit
):
    rows = [
        make_message(n, payment(n, 9000.0 + n, LAGOS, transaction_id=f"t{n}"))
        for n in range(9)
    ]
    messages = make_df(spark, rows, MESSAGE)
    replay = Replay(messages, min_loads=3)
    crash_once(monkeypatch, "upsert", after_commit)
    with pytest.raises(StreamingQueryException, match="made-up crash"):
        run_replays(start_job(spark, replay, tmp_path), replay)
    run_replays(start_job(spark, replay, tmp_path), replay)

    outputs = Outputs.in_folder(spark, str(tmp_path))
    assert_same_rows(stored_scores(outputs.scores), expected_scores(messages))
    for feed in (outputs.alerts, outputs.enriched):
        deliveries = Counter(
            json.loads(row.payload)["transaction_id"] for row in feed.read().collect()
        )
        assert len(deliveries) == 9
        assert max(deliveries.values()) == (1 if after_commit else 2)


def test_a_batch_that_loses_its_cache_is_recomputed_identically(
    spark, tmp_path, unruly_dir
):
    def lose_cache(scored, batch):
        before = conform_to_schema(scored, SCORE_TABLE).collect()
        scored.unpersist(blocking=True)
        assert_same_rows(conform_to_schema(scored, SCORE_TABLE).collect(), before)

    replay = Replay(read_table(spark, unruly_dir, "transactions"))
    scorer = LiveScorer(spark, StreamRun(str(tmp_path)))
    run_replays(scorer.start(replay.stream(), lose_cache), replay)
    state = scorer.state.read().drop("last_arrival_ms", "exact_total")
    assert_matches_sql(state, unruly_dir, scoring_sql.ACCOUNT_STATE)


def test_the_second_run_stores_only_later_messages(spark, unruly_dir):
    runs = [
        row.run_no
        for row in streams.score_stream_restart(spark, unruly_dir).sort("seq").collect()
    ]
    assert runs == sorted(runs) and set(runs) == {1, 2}


def test_views_count_a_retried_batch_once(spark, tmp_path, unruly_dir, monkeypatch):
    replay = Replay(read_table(spark, unruly_dir, "transactions"), min_loads=3)
    kinds = (AlertLedger, CountryDashboard, CardBlockList)
    views = [kind(spark, f"{tmp_path}/{kind.__name__}") for kind in kinds]

    def run():
        scorer = LiveScorer(spark, StreamRun(f"{tmp_path}/checkpoint"))
        run_replays(
            scorer.start(replay.stream(), *(view.update for view in views)), replay
        )

    crash_once(monkeypatch, "upsert", after_commit=False)
    with pytest.raises(StreamingQueryException, match="made-up crash"):
        run()
    run()
    ledger, dashboard, block_list = (view.read() for view in views)
    passed_on = ledger.select(
        "seq", "transaction_id", "account_id", "amount", "risk_score"
    )
    assert_matches_sql(passed_on, unruly_dir, streams_sql.FIRST_ALERTS)
    assert_matches_sql(dashboard, unruly_dir, streams_sql.COUNTRY_DASHBOARD)
    assert_matches_sql(block_list, unruly_dir, streams_sql.CARD_BLOCK_LIST)


@pytest.mark.parametrize(
    "start, table, method, statement",
    [
        (
            aggregates.start_ingest_summary,
            "raw_messages",
            "append",
            streams_sql.INGEST_SUMMARY,
        ),
        (
            aggregates.start_merchant_probing,
            "transactions",
            "upsert",
            streams_sql.PROBED_MERCHANTS,
        ),
    ],
    ids=["ingest summary", "merchant probing"],
)
def test_aggregates_survive_shuffled_input_and_a_crash(
    spark, tmp_path, unruly_dir, monkeypatch, start, table, method, statement
):
    replay = Replay(
        read_table(spark, unruly_dir, table), F.hash("seq").cast("long"), min_loads=3
    )

    def run():
        result = start(
            replay.stream(), f"{tmp_path}/table", StreamRun(f"{tmp_path}/checkpoint")
        )
        run_replays(result.query, replay)
        return result.read()

    crash_once(monkeypatch, method, after_commit=True)
    with pytest.raises(StreamingQueryException, match="made-up crash"):
        run()
    assert_matches_sql(run(), unruly_dir, statement)


@pytest.mark.parametrize("disorder_ms, step", [(None, 1), (DAY_MS, 1), (DAY_MS, -1)])
def test_either_side_of_the_feedback_join_can_be_read_first(
    spark, tmp_path, unruly_dir, disorder_ms, step
):
    payments = Replay(read_table(spark, unruly_dir, "transactions"), min_loads=1)
    reports = Replay(
        read_table(spark, unruly_dir, "model_feedback"), "feedback_id", min_loads=1
    )
    for side in (reports, payments)[::step]:
        joined = join_feedback(
            payments.stream(), reports.stream(), disorder_ms=disorder_ms
        )
        pairs = start_feedback_sink(
            joined, f"{tmp_path}/pairs", StreamRun(f"{tmp_path}/checkpoint")
        )
        run_replays(pairs.query, side)
    assert_matches_sql(pairs.read(), unruly_dir, streams_sql.PAYMENTS_WITH_FEEDBACK)


def test_ordered_streams_let_the_join_forget_old_rows(spark, tmp_path):
    days = range(0, 400, 20)
    paid = [
        payment(transaction_id=f"t{day}", arrival_ms=START_MS + day * DAY_MS)
        for day in days
    ]
    reported = [
        report(day, f"t{day}", True, START_MS + (day + 30) * DAY_MS) for day in days
    ]
    payments = Replay(make_df(spark, delivered(paid)), "arrival_ms")
    reports = Replay(make_df(spark, reported, FEEDBACK), F.unix_millis("reported_at"))
    joined = join_feedback(payments.stream(), reports.stream(), disorder_ms=0)
    pairs = start_feedback_sink(
        joined, f"{tmp_path}/pairs", StreamRun(f"{tmp_path}/checkpoint")
    )
    run_replays(pairs.query, payments, reports)

    assert pairs.read().count() == len(days)
    joins = [
        operator
        for progress in pairs.query.recentProgress
        for operator in progress.stateOperators
        if operator.operatorName == "symmetricHashJoin"
    ]
    assert sum(operator.numRowsRemoved for operator in joins) > 0


def test_a_new_checkpoint_does_not_look_like_a_retry(spark, tmp_path):
    table = VersionedTable.create_if_missing(spark, f"{tmp_path}/table", TRANSACTION)
    make_df(spark, delivered([payment()] * 3)).repartition(3).write.parquet(
        f"{tmp_path}/transactions.parquet"
    )
    for checkpoint, rows in (("first", 3), ("first", 3), ("second", 6)):
        run = StreamRun(f"{tmp_path}/{checkpoint}", until_caught_up=True)
        run.start(
            stream_table(spark, str(tmp_path), "transactions"), table.append
        ).awaitTermination()
        assert table.read().count() == rows


def test_event_times_of_broken_clocks_stay_valid_and_ahead_of_the_first_watermark(
    spark,
):
    times = [START_MS, None, -5, 2**63 - 1]
    timed = with_event_time(make_df(spark, [payment(timestamp_ms=ms) for ms in times]))
    in_ms = [row[0] for row in timed.select(F.unix_millis("event_at")).collect()]
    assert in_ms == [START_MS, 1, 1, LAST_MS_OF_YEAR_9999]
