"""Plans that run each streaming job to completion over the stored tables and return its final result."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.config import DAY_MS
from riskloom.jobs import reconciliation
from riskloom.jobs.handover import prepare_handover
from riskloom.jobs.load_compaction import compact_loads
from riskloom.jobs.publishing import publish_payments, publish_queue
from riskloom.jobs.score_tables import rebuild_score_table
from riskloom.operators.monitoring import (
    DEAD_LETTER_STAGE,
    get_daily_consumer_positions,
    count_messages_by_stage,
)
from riskloom.operators.scoring import ARRIVAL_INPUTS, SCORE_COLUMNS
from riskloom.operators.skew import find_hot_keys
from riskloom.plans.inputs import (
    midpoint,
    create_topics,
    raw_topic,
    materialize_account_state,
    transactions,
)
from riskloom.schemas import (
    BOOLEAN,
    FEEDBACK,
    INT,
    SCORE,
    SCORE_TABLE,
    TRANSACTION,
    select_fields,
    build_schema,
)
from riskloom.sources.catalog import LOAD_ID, CatalogTable
from riskloom.sources.tables import read_table, stream_files, stream_table
from riskloom.sources.topics import (
    DEAD_LETTER_TOPIC,
    QUEUE_SEQ,
    RAW_TOPIC,
    SENT_MESSAGE,
    MessageLog,
)
from riskloom.streaming import aggregates
from riskloom.streaming.batches import BatchHandler, StreamRun
from riskloom.streaming.counters import JobCounters
from riskloom.streaming.feedback_join import join_feedback, start_feedback_sink
from riskloom.streaming.live_sql import LIVE_VIEW, RESULT_VIEW, LiveSql, Statement
from riskloom.streaming.ordered import OrderedFiles, open_ordered_source
from riskloom.streaming.scorer import LiveScorer
from riskloom.streaming.scoring_job import Outputs, start_scoring_job
from riskloom.streaming.views import AlertLedger, CardBlockList, CountryDashboard
from riskloom.workspace import scratch_folder

# Plan output files last only until the application ends, so register these tables in a scratch database.
SCRATCH_LIVE_TABLE = "riskloom_scratch.live_scores"
SCRATCH_REFILLED_TABLE = "riskloom_scratch.refilled_scores"
SCRATCH_COMPACTED_TABLE = "riskloom_scratch.compacted_scores"

_EXPIRY_SCORES_SCHEMA = build_schema(
    select_fields(TRANSACTION, ["seq", "account_id"]),
    build_schema(after_expiry=BOOLEAN, recent_count=INT),
    select_fields(SCORE, SCORE_COLUMNS),
)

# Analyst queries as (SQL, key columns, optional `then` query). With a key, only changed groups are written.
_LIVE_REPORTS = {
    "alerts": (
        f"""SELECT CAST(seq AS STRING) AS subject, 1L AS total, 1L AS fraud_count, risk_score AS risk
            FROM {LIVE_VIEW} WHERE fraud_detected""",
        [],
    ),
    "by_country": (
        f"""SELECT country AS subject, count(*) AS total, count_if(fraud_detected) AS fraud_count,
                   ((2 * sum(BIGINT(rint(risk_score * 1000))) + count(*)) DIV (2 * count(*))) / 1000D AS risk
            FROM {LIVE_VIEW} GROUP BY country""",
        [],
    ),
    "by_account": (
        f"""SELECT account_id AS subject, count(*) AS total, count_if(fraud_detected) AS fraud_count,
                   max(risk_score) AS risk
            FROM {LIVE_VIEW} GROUP BY account_id""",
        ["subject"],
        f"SELECT * FROM {RESULT_VIEW} WHERE fraud_count > 0",
    ),
}

_COUNTRY_RANKING = (
    f"SELECT country, account_id, count_if(fraud_detected) AS alerts FROM {LIVE_VIEW} GROUP BY 1, 2",
    ["country", "account_id"],
    f"""SELECT country, count(*) AS accounts, count_if(alerts > 0) AS alerted_accounts, sum(alerts) AS alerts,
               rank() OVER (ORDER BY count_if(alerts > 0) DESC) AS place
        FROM {RESULT_VIEW} GROUP BY country""",
)


def score_stream_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the scoring job on the raw topic and return its score table."""
    outputs = _run_scoring_job(
        open_ordered_source(raw_topic(spark, data_dir)),
        *_prepare_catch_up_run(spark, "scoring-job"),
    )
    return outputs.scores.read().select(*SCORE_TABLE.names)


def score_stream_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop the scoring job midway, resume it from its checkpoint and return the score table."""
    (partial_source, full_source), run_args = _prepare_restart_inputs(
        spark, data_dir
    ), _prepare_catch_up_run(spark, "restarted-job")
    first_run_load_ids = _run_scoring_job(partial_source, *run_args).scores.loads()
    run_no = (
        F.when(F.col(LOAD_ID).isin(first_run_load_ids), 1).otherwise(2).alias("run_no")
    )
    return (
        _run_scoring_job(full_source, *run_args)
        .scores.read()
        .select("seq", "account_id", *SCORE_COLUMNS, run_no)
    )


def score_stream_warm_start(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the raw topic with account state initialized from the archive."""
    state = materialize_account_state(spark, data_dir)
    outputs = _run_scoring_job(
        open_ordered_source(raw_topic(spark, data_dir)),
        *_prepare_catch_up_run(spark, "warm-job"),
        state,
    )
    return outputs.scores.read().select("seq", "account_id", *SCORE_COLUMNS)


def backfill_then_go_live(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill a score table from the archive and half the raw topic, then cut over to streaming."""
    return _backfill_and_go_live(
        data_dir, CatalogTable(spark, SCRATCH_LIVE_TABLE), times=1
    )


def backfill_again_after_going_live(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the live score table with a second backfill, then resume the job from its existing checkpoint."""
    return _backfill_and_go_live(
        data_dir, CatalogTable(spark, SCRATCH_REFILLED_TABLE), times=2
    )


def compact_live_score_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill a score table and compact its small files before and after the streaming job writes to it."""
    table = CatalogTable(spark, SCRATCH_COMPACTED_TABLE)
    return _backfill_and_go_live(data_dir, table, times=1, maintain=compact_loads)


def commit_scorer_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the scoring job's committed offsets after each day's messages."""
    topic = raw_topic(spark, data_dir)
    outputs = _run_scoring_job(
        replace(open_ordered_source(topic), daily=True),
        *_prepare_catch_up_run(spark, "committing-job"),
    )
    return get_daily_consumer_positions(topic.read(), outputs.offsets.read())


def scoring_job_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the counters reported by the scoring job when stopped midway and on completion."""
    (output_dir, run), reports = _prepare_catch_up_run(spark, "counting-job"), []
    for name, source in zip(
        ("stopped", "final"), _prepare_restart_inputs(spark, data_dir)
    ):
        counters = JobCounters(spark, f"{output_dir}/counters")
        _run_scoring_job(source, output_dir, run, counters=counters)
        reports.append(counters.read().select(F.lit(name).alias("report"), "*"))
    return reduce(DataFrame.union, reports)


def live_score_sql_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run three SQL queries on the scored stream, restarting midway, and union their results."""
    live_sql = _run_live_reports(spark, data_dir, _LIVE_REPORTS)
    results = (
        live_sql.read(name).select(F.lit(name).alias("statement"), "*")
        for name in _LIVE_REPORTS
    )
    return reduce(DataFrame.union, results)


def live_country_ranking_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank countries by distinct accounts with an alert using streaming SQL, restarting midway."""
    return _run_live_reports(spark, data_dir, {"ranking": _COUNTRY_RANKING}).read(
        "ranking"
    )


def trace_outbox(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the outbox, run the scoring job on the same topic and count payments by outcome.

    Each payment is counted once: as scored, as quarantined, or as a dead letter.
    """
    topic, dead_letters = create_topics(spark).values()
    publish_payments(read_table(spark, data_dir, "outbox"), topic, dead_letters)
    outputs = _run_scoring_job(
        open_ordered_source(topic), *_prepare_catch_up_run(spark, "outbox-run")
    )
    records_by_stage = {
        "scored": outputs.scores.read(),
        "quarantined": outputs.quarantine.read(),
        DEAD_LETTER_STAGE: dead_letters.read(),
    }
    return count_messages_by_stage(records_by_stage).drop("status")


def score_outbox_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return streaming scores for the queue's delivered payments, keyed by the queue's ``seq``.

    The scoring job consumes the topic the queue is published to, so scores depend on publish order.
    """
    topic, dead_letters = create_topics(spark).values()
    publish_queue(read_table(spark, data_dir, "outbox_queue"), topic, dead_letters)
    scores = _run_scoring_job(
        open_ordered_source(topic), *_prepare_catch_up_run(spark, "queue-run")
    ).scores.read()
    joined = scores.join(topic.read(SENT_MESSAGE), "seq")
    return joined.select(F.col(QUEUE_SEQ).alias("seq"), "account_id", *SCORE_COLUMNS)


def reconcile_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the scoring job's feeds with its table, counting missing, duplicate and unexpected records."""
    outputs = _run_scoring_job(
        open_ordered_source(raw_topic(spark, data_dir)),
        *_prepare_catch_up_run(spark, "reconciled-job"),
    )
    return reconciliation.reconcile_feeds(
        outputs.scores.read(), outputs.enriched, outputs.alerts
    )


def score_stream_idle_expiry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the stream, expiring an account's last location and recent payments after one idle day."""
    table = CatalogTable.in_folder(
        spark, scratch_folder(spark, "expiry"), _EXPIRY_SCORES_SCHEMA
    )
    _score_transactions(spark, data_dir, table.append, ARRIVAL_INPUTS, idle_ms=DAY_MS)
    return table.read().drop(LOAD_ID)


def dedupe_alerts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate alerts so responders receive one per transaction, even if it is redelivered."""
    ledger = AlertLedger(spark, scratch_folder(spark, "alert-ledger"))
    _score_transactions(spark, data_dir, ledger.update, ledger.INPUTS)
    return ledger.read().select(
        "seq", "transaction_id", "account_id", "amount", "risk_score"
    )


def country_dashboard_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate payments, alerts and risk by country and hour for the live dashboard."""
    dashboard = CountryDashboard(spark, scratch_folder(spark, "dashboard"))
    _score_transactions(spark, data_dir, dashboard.update, dashboard.INPUTS)
    return dashboard.read()


def card_block_list_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cards to block and the spend each block would have prevented."""
    block_list = CardBlockList(spark, scratch_folder(spark, "block-list"))
    _score_transactions(spark, data_dir, block_list.update, block_list.INPUTS)
    return block_list.read()


def ingest_summary_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute running ingestion totals for the raw topic."""
    messages = stream_table(spark, data_dir, "raw_messages")
    return aggregates.start_ingest_summary(
        messages, *_prepare_catch_up_run(spark, "ingest")
    ).final()


def throughput_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute message and byte rates in one-minute windows for the raw and dead-letter topics."""
    topics = {
        RAW_TOPIC: stream_table(spark, data_dir, "raw_messages"),
        DEAD_LETTER_TOPIC: stream_table(spark, data_dir, "dead_letters"),
    }
    return aggregates.start_throughput(
        topics, *_prepare_catch_up_run(spark, "throughput")
    ).final()


def merchant_probing_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect card testing per merchant in ten-minute sliding windows."""
    payments = stream_table(spark, data_dir, "transactions")
    return aggregates.start_merchant_probing(
        payments, *_prepare_catch_up_run(spark, "probing")
    ).final()


def feedback_join_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each payment to the reviews and chargebacks reported in the following 30 days.

    A micro-batch reads all available files, so stored rows may be in any order.
    """
    payments = stream_files(spark, [f"{data_dir}/transactions.parquet"], TRANSACTION)
    feedback = stream_files(spark, [f"{data_dir}/model_feedback.parquet"], FEEDBACK)
    hot_keys = find_hot_keys(transactions(spark, data_dir), "transaction_id", "seq")
    joined = join_feedback(payments, feedback, disorder_ms=DAY_MS, busy_ids=hot_keys)
    return start_feedback_sink(
        joined, *_prepare_catch_up_run(spark, "feedback-join")
    ).final()


def _run_scoring_job(
    source: OrderedFiles,
    output_dir: str,
    run: StreamRun,
    initial_state: DataFrame | None = None,
    **extra_outputs: JobCounters | LiveSql,
) -> Outputs:
    """Run the scoring job once. State from earlier runs is recovered only from their files."""
    outputs = replace(Outputs.in_folder(source.spark, output_dir), **extra_outputs)
    scorer = LiveScorer(source.spark, run, initial_state=initial_state)
    start_scoring_job(source, outputs, scorer).awaitTermination()
    return outputs


def _backfill_and_go_live(
    data_dir: str,
    table: CatalogTable,
    times: int,
    maintain: Callable[[CatalogTable], object] = lambda _: None,
) -> DataFrame:
    spark = table.spark
    topic, (output_dir, run) = raw_topic(spark, data_dir), _prepare_catch_up_run(
        spark, "go-live"
    )
    outputs = replace(Outputs.in_folder(spark, output_dir), scores=table)
    archive = transactions(spark, data_dir)
    for cutover in [_middle_seq(topic)] * times:
        rebuild_score_table(
            archive, topic, table, outputs.quarantine, output_dir, cutover=cutover
        )
        maintain(table)
        scorer, unscored_filter = prepare_handover(table, topic.address, run)
        start_scoring_job(
            open_ordered_source(topic).where(unscored_filter), outputs, scorer
        ).awaitTermination()
        maintain(table)
    return table.read().select(
        "origin", "seq", "transaction_id", "account_id", *SCORE_COLUMNS
    )


def _score_transactions(
    spark: SparkSession,
    data_dir: str,
    batch_handler: BatchHandler,
    columns: Sequence[str],
    idle_ms: int | None = None,
) -> None:
    payments = OrderedFiles(
        spark, [f"{data_dir}/transactions.parquet"], select_fields(TRANSACTION, columns)
    )
    _, run = _prepare_catch_up_run(spark, "scored-payments")
    LiveScorer(spark, run, idle_ms=idle_ms).start(
        payments, batch_handler
    ).awaitTermination()


def _middle_seq(topic: MessageLog) -> int:
    return midpoint(topic.read(), "seq")


def _prepare_restart_inputs(
    spark: SparkSession, data_dir: str
) -> tuple[OrderedFiles, OrderedFiles]:
    """Return two raw topic sources: one that stops at the midpoint and one that reads to the end."""
    topic = raw_topic(spark, data_dir)
    return replace(
        open_ordered_source(topic), last_seq=_middle_seq(topic)
    ), open_ordered_source(topic)


def _prepare_catch_up_run(spark: SparkSession, label: str) -> tuple[str, StreamRun]:
    scratch_dir = scratch_folder(spark, label)
    return f"{scratch_dir}/output", StreamRun(
        f"{scratch_dir}/checkpoint", until_caught_up=True
    )


def _run_live_reports(
    spark: SparkSession, data_dir: str, reports: dict[str, tuple]
) -> LiveSql:
    output_dir, run = _prepare_catch_up_run(spark, "live-sql")
    statements = {
        name: Statement(sql, f"{output_dir}/{name}", *args)
        for name, (sql, *args) in reports.items()
    }
    for source in _prepare_restart_inputs(spark, data_dir):
        live_sql = _run_scoring_job(
            source, output_dir, run, sql=LiveSql(spark, statements, run)
        ).sql
    return live_sql
