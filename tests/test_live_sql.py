import threading
import time
from dataclasses import replace
from functools import partial

import pytest
from pyspark.errors import AnalysisException, StreamingQueryException
from pyspark.sql import functions as F

from riskloom.operators.reports import register_scores
from riskloom.schemas import MESSAGE, SCORE_TABLE
from riskloom.sources.keyed import KeyedTable
from riskloom.sources.loads import Batch
from riskloom.sources.tables import read_table
from riskloom.streaming import live_sql
from riskloom.streaming.batches import StreamRun, running
from riskloom.streaming.live_sql import LIVE_VIEW, LiveSql, Statement, read_result
from riskloom.streaming.scorer import LiveScorer
from riskloom.streaming.scoring_job import Outputs, start_scoring_job
from riskloom.workspace import run_concurrently
from tests.compare import assert_same_rows
from tests.made_up import make_df, make_message, payment
from tests.replay import Replay, run_replays

STATEMENTS = {
    "rows": ("SELECT * FROM live_scores WHERE amount > 2000", []),
    "top": (
        "SELECT city, count(*), max(amount * 0.5) FROM live_scores GROUP BY 1 ORDER BY 2, 1 LIMIT 4",
        [],
    ),
    "vanishing": ("SELECT count(*) AS n FROM live_scores HAVING n < 250", []),
    "keyed": (
        "SELECT account_id, count(*) AS n FROM live_scores GROUP BY 1 HAVING n > 2",
        ["account_id"],
    ),
    "added_later": ("SELECT DISTINCT country FROM live_scores", []),
}


def start_job(spark, replay, folder, specs, *views):
    run = StreamRun(f"{folder}/checkpoint")
    statements = {
        name: Statement(sql, f"{folder}/{name}", *args)
        for name, (sql, *args) in specs.items()
    }
    outputs = replace(
        Outputs.in_folder(spark, str(folder)),
        sql=LiveSql(spark, statements, run),
        views=views,
    )
    return start_scoring_job(replay.stream(), outputs, LiveScorer(spark, run)), outputs


def assert_results_match_batch_sql(spark, outputs, specs):
    register_scores(outputs.scores.read().select(*SCORE_TABLE.names), LIVE_VIEW)
    for name, (sql, _) in specs.items():
        assert outputs.sql.read(name).columns == spark.sql(sql).columns
        assert_same_rows(outputs.sql.read(name).collect(), spark.sql(sql).collect())


def test_results_match_batch_sql_after_restarts_and_crashes(
    spark, tmp_path, unruly_dir
):
    def crash(*_):
        raise RuntimeError("made-up crash")

    replay = Replay(read_table(spark, unruly_dir, "raw_messages"), min_loads=3)
    initial_specs = {
        name: spec for name, spec in STATEMENTS.items() if name != "added_later"
    }
    job, outputs = start_job(spark, replay, tmp_path, initial_specs)
    assert spark.table(LIVE_VIEW).isStreaming
    run_replays(job, replay, loads=1)
    assert_results_match_batch_sql(spark, outputs, initial_specs)
    assert not outputs.sql.read("vanishing").isEmpty()

    # Simulate each statement crashing after writing its result, then crash the job after it passes them a batch.
    for commit in list(tmp_path.glob("checkpoint/statements/*/stream/commits/*0*")):
        commit.unlink()
    with pytest.raises(StreamingQueryException, match="made-up crash"):
        run_replays(start_job(spark, replay, tmp_path, initial_specs, crash)[0], replay)
    job, outputs = start_job(spark, replay, tmp_path, STATEMENTS)
    run_replays(job, replay)
    assert_results_match_batch_sql(spark, outputs, STATEMENTS)
    assert outputs.sql.read("vanishing").isEmpty()


def test_keyed_results_drop_stale_groups_and_then_query_runs_batch_only_sql(
    spark, tmp_path
):
    counts_sql = "SELECT account_id, count(*) AS n FROM live_scores GROUP BY 1"
    ranking_sql = "SELECT account_id, rank() OVER (ORDER BY n DESC) FROM result WHERE account_id RLIKE '^.{1}$'"
    specs = {
        "lone": (f"{counts_sql} HAVING n = 1", ["account_id"]),
        "ranked": (counts_sql, ["account_id"], ranking_sql),
        "latest": (
            "SELECT seq FROM live_scores",
            [],
            "SELECT * FROM result ORDER BY 1 DESC LIMIT 2 -- top",
        ),
    }
    messages = [
        make_message(seq, payment(account_id=account))
        for seq, account in enumerate("abbcdaab")
    ]
    replay = Replay(make_df(spark, messages, MESSAGE), min_loads=2)
    job, outputs = start_job(spark, replay, tmp_path, specs)
    run_replays(job, replay, loads=1)
    assert ("a", 1) in outputs.sql.read("lone").collect()

    job, outputs = start_job(spark, replay, tmp_path, specs)
    run_replays(job, replay)
    expected = {
        "lone": [("c", 1), ("d", 1)],
        "ranked": [("a", 1), ("b", 1), ("c", 3), ("d", 3)],
        "latest": [(7,), (6,)],
    }
    for name, (sql, *args) in specs.items():
        new_session_result = read_result(
            spark.newSession(), Statement(sql, f"{tmp_path}/{name}", *args)
        )
        assert_same_rows(outputs.sql.read(name).collect(), expected[name])
        assert_same_rows(new_session_result.collect(), expected[name])
    changes = KeyedTable(spark, f"{tmp_path}/ranked").changes()
    assert changes.where("account_id = 'c'").count() == 1


def test_invalid_then_query_is_rejected_before_output_is_created(spark, tmp_path):
    statement = Statement(
        "SELECT seq FROM live_scores", f"{tmp_path}/out", then="SELECT city FROM result"
    )
    with pytest.raises(AnalysisException, match="city"):
        LiveSql(spark, {"faulty": statement}, StreamRun(f"{tmp_path}/checkpoint"))
    with pytest.raises(FileNotFoundError):
        read_result(spark, statement)


def test_concurrent_jobs_in_same_session_read_their_own_streams(
    spark, tmp_path, monkeypatch
):
    def register_with_delay(scored, view):
        register_scores(scored.withColumn("job", F.lit(threading.get_ident())), view)
        time.sleep(1)

    def run_and_check_job(folder):
        statement = Statement("SELECT job FROM live_scores", f"{folder}/out")
        sql = LiveSql(spark, {"own": statement}, StreamRun(f"{folder}/checkpoint"))
        sql.append(make_df(spark, [{"seq": 1}], SCORE_TABLE), Batch("stream", 0))
        with running(sql._start("own")) as query:
            query.processAllAvailable()
        return sql.read("own").collect() == [(threading.get_ident(),)]

    monkeypatch.setattr(live_sql, "register_scores", register_with_delay)
    assert all(
        run_concurrently(
            spark, *(partial(run_and_check_job, tmp_path / name) for name in "ab")
        )
    )


def test_statement_failure_propagates_to_job(spark, tmp_path):
    replay = Replay(make_df(spark, [make_message(1, payment())], MESSAGE), min_loads=1)
    replay.release()
    job, _ = start_job(
        spark,
        replay,
        tmp_path,
        {"bad": ("SELECT 1 / risk_score AS x FROM live_scores", [])},
    )
    with pytest.raises(StreamingQueryException, match="DIVIDE_BY_ZERO"):
        job.awaitTermination()
    assert not spark.streams.active


def test_unsupported_or_modified_statements_are_rejected(spark, tmp_path):
    replay = Replay(make_df(spark, [], MESSAGE))
    ranking_sql = "SELECT rank() OVER (ORDER BY seq) AS place FROM live_scores"
    with pytest.raises(AnalysisException):
        start_job(
            spark,
            replay,
            tmp_path,
            {"rows": STATEMENTS["rows"], "ranked": (ranking_sql, [])},
        )
    assert not spark.streams.active
    with pytest.raises(ValueError, match="another statement"):
        start_job(spark, replay, tmp_path, {"rows": ("SELECT * FROM live_scores", [])})
