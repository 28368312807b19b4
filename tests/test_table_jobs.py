"""Test the outputs and idempotency of the table jobs."""

import json

from pyspark.sql import functions as F

from riskloom.config import DAY_MS
from riskloom.jobs import account_state, master_data, score_tables
from riskloom.jobs.reconciliation import reconcile_feeds
from riskloom.operators import reports
from riskloom.operators.records import conform_to_schema, enriched, to_feed
from riskloom.operators.scoring import score_by_arrival, score_by_event_time
from riskloom.schemas import FEEDBACK, MESSAGE, SCORE_TABLE
from riskloom.sources.catalog import CatalogTable
from riskloom.sources.tables import read_table
from riskloom.sources.topics import JsonLines, MessageLog
from tests.compare import assert_same_rows
from tests.made_up import LONDON, NAN, delivered, make_df, make_message, payment, report


def test_rebuild_replaces_table_and_quarantines_invalid_rows_from_both_sources(
    spark, tmp_path
):
    archive_df = make_df(
        spark, delivered([payment(0), payment(600), payment(amount=NAN)])
    )
    messages_df = make_df(
        spark,
        [make_message(1, payment(60, place=LONDON)), make_message(2, "")],
        MESSAGE,
    )
    table = CatalogTable(spark, "rebuild_test.scores")
    table.create(MESSAGE).append(messages_df)
    messages_df.write.parquet(f"{tmp_path}/raw")
    raw_log = MessageLog(spark, f"{tmp_path}/raw")

    for attempt in range(2):
        quarantine = JsonLines(spark, f"{tmp_path}/quarantine-{attempt}")
        rebuilt_df = score_tables.rebuild_score_table(
            archive_df, raw_log, table, quarantine, str(tmp_path)
        )
        scores_df = rebuilt_df.orderBy("txn_count_lifetime").select(
            "origin", "seq", "risk_score"
        )
        assert scores_df.collect() == [
            ("archive", 1, 0.0),
            ("topic", 1, 0.6),
            ("archive", 2, 0.6),
        ]

    assert rebuilt_df.columns == ["origin", *SCORE_TABLE.names, "load_id"]
    quarantined_rows = [json.loads(row.payload) for row in quarantine.read().collect()]
    assert sorted(
        (row["origin"], row["seq"], row["reason"]) for row in quarantined_rows
    ) == [
        ("archive", 3, "bad_field"),
        ("topic", 2, "empty"),
    ]
    assert reports.account_risk_profile(spark, table.name).collect() == [
        ("a", 3, 2, 0.6)
    ]


def test_merge_scores_is_order_independent_and_idempotent(spark, tmp_path):
    txn_ids = ["x", "y", None, "x", "x"]
    rows = delivered(
        payment(n, float(n), transaction_id=txn_id)
        for n, txn_id in enumerate(txn_ids, 1)
    )
    scores_df = conform_to_schema(
        score_by_event_time(make_df(spark, rows)), SCORE_TABLE
    )
    table = score_tables.open_current_score_table(spark, f"{tmp_path}/table")
    missing_id_sink = JsonLines(spark, f"{tmp_path}/without-id")

    for load_filter in ("seq > 3", "seq <= 3", "seq > 3"):
        score_tables.merge_scores(table, scores_df.where(load_filter), missing_id_sink)

    current_df = table.read().select("transaction_id", "seq", "first_seq", "amount")
    assert sorted(current_df.collect()) == [("x", 5, 1, 5.0), ("y", 2, 2, 2.0)]
    assert [
        json.loads(row.payload)["seq"] for row in missing_id_sink.read().collect()
    ] == [3]


def test_corrections_update_only_rows_affected_by_late_events(spark, tmp_path):
    payments_df = make_df(
        spark, delivered([payment(100), payment(50, place=LONDON), payment(110)])
    )
    table = score_tables.open_correctable_score_table(spark, str(tmp_path))
    table.upsert(conform_to_schema(score_by_arrival(payments_df), SCORE_TABLE))
    unaffected_row = table.read().where("seq = 2").first()

    changes_df = score_tables.correct_late_scores(table).select("seq", "change_kind")

    assert sorted(changes_df.collect()) == [(1, "raised"), (3, "cleared")]
    stored_rows = table.read().orderBy("seq").collect()
    assert [(row.risk_score, len(row.fraud_reasons)) for row in stored_rows] == [
        (0.6, 1),
        (0, 0),
        (0, 0),
    ]
    assert stored_rows[1] == unaffected_row
    assert score_tables.correct_late_scores(table).isEmpty()


def test_compaction_sorts_scores_by_detection_time(spark, tmp_path):
    table = score_tables.open_score_table(spark, str(tmp_path))
    for start in (20, 0, 10):
        scores_df = spark.range(start, start + 10, 1, 2).select(
            F.col("id").alias("detection_ts")
        )
        table.append(conform_to_schema(scores_df, SCORE_TABLE))
    assert score_tables.compact_score_table(table) == (6, 1)
    assert [row.detection_ts for row in table.read().collect()] == list(range(30))


def test_registry_refresh_is_idempotent(spark, tmp_path, unruly_dir):
    registry = master_data.open_registry_table(spark, str(tmp_path))
    registry.upsert(read_table(spark, unruly_dir, "accounts"))
    transactions_df = read_table(spark, unruly_dir, "transactions")
    first, second = (
        master_data.refresh_registry(registry, transactions_df).collect()
        for _ in range(2)
    )
    assert {row.merge_action for row in first} == {"inserted", "updated", "kept"}
    assert {row.merge_action for row in second} == {"updated", "kept"}
    assert_same_rows([row[:-1] for row in second], [row[:-1] for row in first])


def test_labels_update_with_new_feedback_and_are_preserved_on_payment_reload(
    spark, tmp_path
):
    payments_df = make_df(
        spark, delivered([payment(transaction_id="x"), payment(transaction_id="y")])
    )
    table = master_data.open_labelled_payments_table(spark, str(tmp_path))
    initial_feedback = [report(1, "x", True, 1000)]
    for new_feedback in (
        [],
        [report(2, "x", False, 2000), report(3, "x", None, 3000)] * 2,
    ):
        master_data.insert_new_payments(table, payments_df)
        master_data.merge_labels(
            table, make_df(spark, initial_feedback + new_feedback, FEEDBACK)
        )
    master_data.insert_new_payments(table, payments_df)

    labels_df = (
        table.read()
        .orderBy("seq")
        .select("reports", "feedback_id", "confirmed_fraud", "disputed")
    )
    assert labels_df.collect() == [(3, 2, False, True), (0, None, None, False)]


def test_expired_account_retains_only_lifetime_totals(spark, tmp_path):
    history = [
        payment(account_id="idle", arrival_ms=0),
        payment(account_id="active", arrival_ms=DAY_MS),
    ]
    state_table = account_state.export_account_state(
        make_df(spark, delivered(history)), str(tmp_path)
    )
    account_state.expire_idle_accounts(state_table)

    new_df = make_df(
        spark,
        delivered(
            payment(60, 50.0, LONDON, account_id=name) for name in ("idle", "active")
        ),
    )
    scored_df = score_by_arrival(new_df, state=state_table.read()).orderBy("seq")
    columns = (
        "txn_count_lifetime",
        "avg_amount_lifetime",
        "recent_count",
        "risk_score",
    )
    assert scored_df.select(*columns).collect() == [
        (2, 100.0, 0, 0.0),
        (2, 100.0, 1, 0.6),
    ]


def test_reconciliation_distinguishes_missing_duplicate_and_unexpected_records(
    spark, tmp_path
):
    def make_scores(*txn_ids):
        rows = [(txn_id, txn_id != "c") for txn_id in txn_ids]
        return conform_to_schema(
            spark.createDataFrame(rows, ["transaction_id", "fraud_detected"]),
            SCORE_TABLE,
        )

    enriched_feed, alert_feed = (
        JsonLines(spark, f"{tmp_path}/{name}") for name in ("enriched", "alerts")
    )
    enriched_feed.publish(to_feed(enriched(make_scores(*"aaaaabz"))))
    report_rows = reconcile_feeds(
        make_scores(*"aabbc"), enriched_feed, alert_feed
    ).collect()
    assert report_rows == [
        ("enriched-transactions", 5, 7, 2, 3, 1),
        ("fraud-alerts", 4, 0, 4, 0, 0),
    ]
