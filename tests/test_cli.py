"""End-to-end tests that chain CLI commands into typical operational workflows."""

import json
import shutil

import pytest

from riskloom.cli import main
from riskloom.sources.keyed import KeyedTable
from riskloom.sources.topics import ALERT_TOPIC, ENRICHED_TOPIC, JsonLines, MessageLog
from riskloom.sources.versioned import VersionedTable
from riskloom.streaming.batches import StreamRun, running
from riskloom.streaming.ordered import open_ordered_source
from riskloom.streaming.scorer import LiveScorer
from riskloom.streaming.scoring_job import Outputs, start_scoring_job
from tests.made_up import (
    LAGOS,
    LONDON,
    delivered,
    make_message,
    nested,
    payment,
    report,
    write_tables,
)


@pytest.fixture
def riskloom(spark, tmp_path):
    """Return a CLI runner that replaces ``@`` in the command with ``tmp_path``."""
    return lambda command, *extra_args: main(
        [*command.replace("@", str(tmp_path)).split(), *extra_args]
    )


STREAM_COMMAND = """score-stream --source @/topics/raw-transactions --checkpoint @/checkpoint
    --enriched @/enriched --alerts @/alerts --quarantine @/quarantine --until-caught-up"""


def test_publish_score_compact_and_query(spark, tmp_path, riskloom, capsys):
    write_tables(
        tmp_path,
        transactions=delivered([payment(0)]),
        outbox=[nested(payment(60, place=LAGOS))],
    )
    assert (
        riskloom("export-state --archive @/transactions.parquet --state @/state") == 0
    )
    for _ in range(2):
        assert riskloom("publish --outbox @/outbox.parquet --destination @/topics") == 0
        assert (
            riskloom(f"{STREAM_COMMAND} --scores @/scores --initial-state @/state") == 0
        )
    assert "delivered=1, failed=0" in capsys.readouterr().out
    assert JsonLines(spark, f"{tmp_path}/alerts").read().count() == 1

    assert riskloom("compact --scores @/scores") == 0
    assert VersionedTable(spark, f"{tmp_path}/scores").commit().operation == "compact"
    statement = "SELECT txn_count_lifetime, risk_score FROM fraud_scores"
    assert riskloom("sql --scores @/scores --output @/now", statement) == 0
    assert riskloom("sql --scores @/scores --output @/then --version 1", statement) == 0
    assert sorted(spark.read.parquet(f"{tmp_path}/now").collect()) == [
        (2, 0.85),
        (3, 0.25),
    ]
    assert spark.read.parquet(f"{tmp_path}/then").collect() == [(2, 0.85)]

    capsys.readouterr()
    for keep_versions, num_superseded in ((1, 2), (2, 0)):
        assert (
            riskloom(
                f"list-superseded --table @/scores --keep-versions {keep_versions}"
            )
            == 0
        )
        assert len(capsys.readouterr().out.splitlines()) == num_superseded


def test_score_stream_with_custom_rules_and_catalog_table(spark, tmp_path, riskloom):
    write_tables(tmp_path, outbox=[nested(payment())])
    (tmp_path / "rules.json").write_text(json.dumps({"risky_countries": ["US"]}))
    assert riskloom("publish --outbox @/outbox.parquet --destination @/topics") == 0
    assert riskloom(f"{STREAM_COMMAND} --rules @/rules.json --table cli_test.live") == 0
    scores = spark.sql("SELECT fraud_reasons FROM cli_test.live").collect()
    assert scores == [(["HIGH_RISK_COUNTRY:US"],)]


@pytest.mark.parametrize("order, flagged", [("", 1), ("--by-arrival", 3)])
def test_batch_scoring_flags_fraud_and_rejects_invalid_rows(
    spark, tmp_path, riskloom, order, flagged
):
    rows = [
        payment(100),
        payment(50, place=LONDON),
        payment(110),
        payment(country=None),
    ]
    write_tables(tmp_path, transactions=delivered(rows))
    assert (
        riskloom(
            f"score --archive @/transactions.parquet --output @/out --rejected @/aside {order}"
        )
        == 0
    )
    scored_df, rejected_df = (
        spark.read.parquet(f"{tmp_path}/{name}") for name in ("out", "aside")
    )
    assert scored_df.where("fraud_detected").select("seq").collect() == [(flagged,)]
    assert rejected_df.select("seq", "bad_fields").collect() == [(4, ["country"])]


@pytest.mark.parametrize(
    "lag, status, exit_code",
    [(1000, "PASS", 0), (10_000, "WARN", 0), (10_001, "FAIL", 1)],
)
def test_validate_exits_nonzero_only_on_failed_check(
    spark, tmp_path, riskloom, capsys, lag, status, exit_code
):
    commit = {
        "group_id": "risk-scorer",
        "partition_id": 0,
        "committed_offset": 1,
        "committed_ms": 0,
    }
    write_tables(
        tmp_path, raw_messages=[make_message(lag, payment())], consumer_offsets=[commit]
    )
    (tmp_path / "raw").mkdir()
    shutil.copy(tmp_path / "raw_messages.parquet", tmp_path / "raw")
    command = f"""validate --raw @/raw --dead-letters @/dead_letters.parquet --offsets @/consumer_offsets.parquet
        --enriched @/{ENRICHED_TOPIC} --alerts @/{ALERT_TOPIC} --quarantine @/quarantine --wait-seconds 120"""
    scorer = LiveScorer(spark, StreamRun(f"{tmp_path}/cp"))
    outputs = Outputs.in_folder(spark, str(tmp_path))
    with running(
        start_scoring_job(
            open_ordered_source(MessageLog(spark, f"{tmp_path}/raw")), outputs, scorer
        )
    ) as job:
        job.processAllAvailable()
        assert riskloom(command) == exit_code
        job.processAllAvailable()
    [overall] = [
        row for row in capsys.readouterr().out.splitlines() if "overall" in row
    ]
    assert status in overall


def test_probe_times_out_when_job_is_stopped(tmp_path, riskloom, capsys):
    write_tables(tmp_path, outbox=[nested(payment(0, 9000.0, LAGOS))])
    assert riskloom("publish --outbox @/outbox.parquet --destination @/topics") == 0
    assert riskloom(f"{STREAM_COMMAND} --scores @/scores --group night-shift") == 0
    deployment_args = """--raw @/topics/raw-transactions --enriched @/enriched --alerts @/alerts
        --quarantine @/quarantine --offsets @/checkpoint/offsets --group night-shift --wait-seconds 0.1"""
    assert (
        riskloom(f"validate {deployment_args} --dead-letters @/topics/dead-letter") == 0
    )
    assert riskloom(f"probe {deployment_args}") == 1
    stdout = capsys.readouterr().out.replace(" ", "")
    for row in (
        "|consumer_lag|0|PASS|",
        "|probe|0|WARN|",
        "|overall|0|WARN|",
        "|3|1|1|0|2|0|WARN|",
    ):
        assert row in stdout


def test_backfill_stream_query_and_reconcile_on_same_table(
    spark, tmp_path, riskloom, capsys
):
    write_tables(
        tmp_path, transactions=delivered([payment(0)]), outbox=[nested(payment(60))]
    )
    publish_command = "publish --outbox @/outbox.parquet --destination @/topics"
    table_arg = "--table cli_test.one"
    source_args = "--archive @/transactions.parquet --raw @/topics/raw-transactions"
    for command in (
        publish_command,
        f"rebuild {source_args} {table_arg} --quarantine @/quarantine",
        publish_command,
        f"{STREAM_COMMAND} {table_arg}",
        f"compact {table_arg}",
        # Publish to a second topic, where seq restarts at 1.
        publish_command.replace("topics", "other"),
        f"{STREAM_COMMAND} {table_arg}".replace("topics", "other").replace(
            "@/checkpoint", "@/other-checkpoint"
        ),
        f"reconcile {table_arg} --enriched @/enriched --alerts @/alerts",
        f"correct-scores {table_arg} --into @/corrected",
    ):
        assert riskloom(command) == 0
    statement = "SELECT origin, seq, txn_count_lifetime FROM fraud_scores"
    assert riskloom(f"sql {table_arg} --output @/out", statement) == 0
    rows = sorted(spark.read.parquet(f"{tmp_path}/out").collect())
    assert rows == [
        ("archive", 1, 1),
        ("topic", 1, 2),
        ("topic", 1, 3),
        ("topic", 2, 3),
    ]
    assert "|enriched-transactions|2|2|0|0|0|" in capsys.readouterr().out.replace(
        " ", ""
    )
    assert KeyedTable(spark, f"{tmp_path}/corrected").read().count() == 4


def test_replay_rebuild_retrain_and_run(spark, tmp_path, riskloom):
    write_tables(
        tmp_path,
        transactions=delivered([payment(is_fraud=True)]),
        outbox=[nested(payment(transaction_id="sent"))],
        dead_letters=[make_message(1, payment(transaction_id="lost"), letter_id=1)],
    )
    archive_arg = "--archive @/transactions.parquet"
    raw_arg = "--raw @/topics/raw-transactions"
    for command in (
        "publish --outbox @/outbox.parquet --destination @/topics",
        f"replay-dead-letters --dead-letters @/dead_letters.parquet {raw_arg} --investigation @/aside",
        f"rebuild {archive_arg} {raw_arg} --table cli_test.rebuilt --quarantine @/quarantine",
        f"retrain {archive_arg} --feedback @/model_feedback.parquet --models @/models",
        "run pattern_counts --data @ --output @/patterns",
    ):
        assert riskloom(command) == 0
    stored_ids = {
        row.transaction_id for row in spark.table("cli_test.rebuilt").collect()
    }
    assert stored_ids == {"t", "sent", "lost"}
    assert (tmp_path / "models" / "v1" / "report.json").exists()
    assert spark.read.parquet(f"{tmp_path}/patterns").collect() == [("none", 1)]


def test_views_and_maintenance_commands_on_live_table(
    spark, tmp_path, riskloom, capsys
):
    payments = [payment(100), payment(50, place=LONDON), payment(110)]
    write_tables(
        tmp_path,
        outbox=list(map(nested, payments)),
        transactions=delivered(payments),
        accounts=[{"account_id": "quiet"}],
        model_feedback=[report(1, "t", True, 0)],
    )
    archive_arg = "--archive @/transactions.parquet"
    for command in (
        "publish --outbox @/outbox.parquet --destination @/topics",
        f"{STREAM_COMMAND} --scores @/live --alert-ledger @/ledger --dashboard @/hours --block-list @/cards",
        "reconcile --scores @/live --enriched @/enriched --alerts @/alerts",
        "expire-state --state @/checkpoint/accounts --idle-hours 0",
        "correct-scores --scores @/live --into @/corrected",
        f"score {archive_arg} --output @/load --rejected @/rejected",
        "merge-scores --load @/load --into @/current --without-id @/without-id",
        f"refresh-registry {archive_arg} --accounts @/accounts.parquet --into @/registry",
        f"merge-labels {archive_arg} --feedback @/model_feedback.parquet --into @/labelled",
    ):
        assert riskloom(command) == 0

    def read_column(table, column):
        df = KeyedTable(spark, f"{tmp_path}/{table}").read()
        return [row[column] for row in df.sort(*df.columns[:2]).collect()]

    assert "|fraud-alerts|1|1|0|0|0|" in capsys.readouterr().out.replace(" ", "")
    assert read_column("ledger", "risk_score") == [0.6]
    assert (read_column("hours", "total"), read_column("cards", "card_id")) == (
        [1, 2],
        ["c"],
    )
    assert read_column("checkpoint/accounts", "recent_ts") == [[]]
    assert read_column("corrected", "risk_score") == [0.6, 0.0, 0.0]
    assert (read_column("current", "seq"), read_column("registry", "account_id")) == (
        [3],
        ["a", "quiet"],
    )
    assert read_column("labelled", "confirmed_fraud") == [True] * 3


@pytest.mark.parametrize(
    "subject, column",
    [("totals", "total"), ("rates", "messages"), ("probing", "probes")],
)
def test_watch_aggregates_raw_topic(spark, tmp_path, riskloom, subject, column):
    write_tables(tmp_path, outbox=[nested(payment(amount=1.0))] * 5)
    assert riskloom("publish --outbox @/outbox.parquet --destination @") == 0
    command = f"watch {subject} --source @/raw-transactions --checkpoint @/cp --into @/out --until-caught-up"
    assert riskloom(command) == 0
    path = f"{tmp_path}/out"
    result_df = (
        spark.read.parquet(path)
        if subject == "totals"
        else KeyedTable(spark, path).read()
    )
    assert result_df.first()[column] == 5


def test_queue_is_delivered_in_order_to_live_sql_counters_and_alert_consumer(
    spark, tmp_path, riskloom
):
    payments = [
        payment(0),
        payment(60, place=LONDON),
        payment(120),
        payment(180, place=LAGOS),
    ]
    queue = [
        {**nested(row), "failed_attempts": row["seq"]} for row in delivered(payments)
    ]
    write_tables(tmp_path, outbox_queue=queue[::-1])
    output_path = f"{tmp_path}/sql"
    query_config = {
        "sql": "SELECT seq, country FROM live_scores WHERE fraud_detected",
        "output": output_path,
    }
    (tmp_path / "statements.json").write_text(json.dumps({"flagged": query_config}))
    for command in (
        "publish-queue --queue @/outbox_queue.parquet --destination @/topics",
        f"{STREAM_COMMAND} --scores @/scores --statements @/statements.json --counters @/counters",
        "consume-alerts --source @/alerts --into @/responders --checkpoint @/consumer --until-caught-up",
    ):
        assert riskloom(command) == 0
    assert sorted(row[:2] for row in spark.read.parquet(output_path).collect()) == [
        (2, "UK"),
        (3, "US"),
    ]
    assert (
        riskloom("live-result flagged --statements @/statements.json --output @/shown")
        == 0
    )
    assert sorted(spark.read.parquet(f"{tmp_path}/shown").collect()) == [
        (2, "UK"),
        (3, "US"),
    ]
    counters = dict(KeyedTable(spark, f"{tmp_path}/counters").read().collect())
    assert (counters["total"], counters["alerts"]) == (3, 2)
    assert spark.read.parquet(f"{tmp_path}/responders").select(
        "transaction_id"
    ).collect() == [("t",)]
    with pytest.raises(ValueError, match="totals of an earlier job"):
        riskloom(
            f"{STREAM_COMMAND} --scores @/scores --counters @/counters".replace(
                "@/checkpoint", "@/new"
            )
        )


def test_query_and_recover_score_table_after_crash(spark, tmp_path, riskloom, capsys):
    rows = [
        {"row_id": file_id, "file_id": file_id, "seq": seq}
        for file_id, seq in enumerate([7, 7, 8])
    ]
    commit_log = [
        {"commit_id": file_id, "committed_ms": 20 - file_id, "file_id": file_id}
        for file_id in range(2)
    ]
    write_tables(tmp_path, stored_scores=rows, score_commits=commit_log)
    source_args = "--stored @/stored_scores.parquet --log @/score_commits.parquet"
    statement = "SELECT row_id FROM fraud_scores"
    assert (
        riskloom(
            f"sql-committed {source_args} --as-of-ms 19 --output @/then", statement
        )
        == 0
    )
    assert spark.read.parquet(f"{tmp_path}/then").collect() == [(1,)]
    for _ in range(2):
        assert (
            riskloom(
                f"recover {source_args} --table cli_test.repaired --to-rescore cli_test.lost"
            )
            == 0
        )
        assert spark.sql("SELECT row_id, seq FROM cli_test.repaired").collect() == [
            (1, 7)
        ]
        assert spark.sql("SELECT seq FROM cli_test.lost").collect() == [(8,)]
    assert "|repeated|1|" in capsys.readouterr().out.replace(" ", "")
