"""CLI command handlers. Each opens its inputs and outputs and runs one job.

Handler docstrings are used as the commands' help text. Options are declared in :mod:`riskloom.cli`.
"""

from __future__ import annotations

from argparse import Namespace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from riskloom import schemas
from riskloom.functions.times import current_time_ms
from riskloom.jobs import account_state, master_data, publishing, score_tables
from riskloom.jobs.deployment_check import Deployment
from riskloom.jobs.handover import BACKFILL_BATCH, prepare_handover
from riskloom.jobs.load_compaction import compact_loads, list_replaced_folders
from riskloom.jobs.reconciliation import reconcile_feeds
from riskloom.jobs.recovery import recover_score_table
from riskloom.models import fraud_model
from riskloom.operators.commits import get_committed_rows
from riskloom.operators.decode import accepted, decode_messages
from riskloom.operators.monitoring import FAIL
from riskloom.operators.records import conform_to_schema, from_feed
from riskloom.operators.reports import register_scores
from riskloom.operators.scoring import score_by_arrival, score_by_event_time
from riskloom.operators.validation import get_unscorable_payments
from riskloom.plans import all_plans
from riskloom.sources.catalog import LOAD_ID, CatalogTable
from riskloom.sources.keyed import KeyedTable
from riskloom.sources.offsets import GroupOffsets
from riskloom.sources.topics import (
    DEAD_LETTER_TOPIC,
    RAW_TOPIC,
    Topic,
    open_json_topic,
    open_keyed_topic,
    read_dead_letters,
)
from riskloom.sources.versioned import VersionedTable
from riskloom.streaming import aggregates
from riskloom.streaming.alert_consumer import start_alert_consumer
from riskloom.streaming.batches import BatchHandler, StreamRun
from riskloom.streaming.counters import JobCounters
from riskloom.streaming.live_sql import LiveSql, read_result
from riskloom.streaming.ordered import open_ordered_source
from riskloom.streaming.scorer import LiveScorer
from riskloom.streaming.scoring_job import Outputs, start_scoring_job
from riskloom.streaming.views import AlertLedger, CardBlockList, CountryDashboard

MAX_DISPLAY_ROWS = 50


def score_stream(spark: SparkSession, args: Namespace) -> None:
    """Run the main job: score the raw topic and write to the score table and the enriched and alert feeds."""
    raw_topic = open_keyed_topic(spark, args.source)
    messages_df = open_ordered_source(raw_topic, args.batch_messages)
    initial_state_df = (
        KeyedTable(spark, args.initial_state).read() if args.initial_state else None
    )
    scorer_args = _build_stream_run(args), args.rules, args.idle_ms, initial_state_df
    if args.table:
        score_table = CatalogTable(spark, args.table, args.provider).create()
        scorer, is_unscored = prepare_handover(
            score_table, raw_topic.address, *scorer_args
        )
        messages_df = messages_df.where(is_unscored)
    else:
        score_table = score_tables.open_score_table(spark, args.scores)
        scorer = LiveScorer(spark, *scorer_args)
    outputs = Outputs(
        score_table,
        *(
            open_json_topic(spark, address)
            for address in (args.enriched, args.alerts, args.quarantine)
        ),
        views=_build_view_handlers(spark, args, scorer.run),
        offsets=GroupOffsets(
            spark, args.offsets or f"{args.checkpoint}/offsets", args.group
        ),
        counters=JobCounters(
            spark, args.counters or f"{scorer.run.checkpoint}/counters"
        ),
        sql=LiveSql(spark, args.statements, scorer.run) if args.statements else None,
    )
    start_scoring_job(messages_df, outputs, scorer).awaitTermination()


def consume_alerts(spark: SparkSession, args: Namespace) -> None:
    """Consume the alert feed and forward alerts to responders, deduplicated by transaction."""
    alerts_df = from_feed(
        open_json_topic(spark, args.source).read_stream(args.batch_messages),
        schemas.ALERT,
    )
    start_alert_consumer(
        alerts_df, args.into, _build_stream_run(args), args.horizon_ms
    ).query.awaitTermination()


def watch(spark: SparkSession, args: Namespace) -> None:
    """Monitor the raw topic for ingest totals, per-minute throughput, or merchant probing."""
    messages_df = open_keyed_topic(spark, args.source).read_stream(args.batch_messages)
    stream_run = _build_stream_run(args)
    if args.subject == "totals":
        result = aggregates.start_ingest_summary(messages_df, args.into, stream_run)
    elif args.subject == "rates":
        result = aggregates.start_throughput(
            {RAW_TOPIC: messages_df}, args.into, stream_run
        )
    else:
        payments_df = accepted(decode_messages(messages_df))
        result = aggregates.start_merchant_probing(
            payments_df, args.into, stream_run, args.rules
        )
    _write_or_show(result.final())


def score(spark: SparkSession, args: Namespace) -> None:
    """Score a table of payments, and write unscorable rows to the rejected path."""
    archive_df = _read_archive(spark, args)
    get_unscorable_payments(archive_df).write.parquet(args.rejected)
    scored_df = (score_by_arrival if args.by_arrival else score_by_event_time)(
        archive_df, args.rules
    )
    conform_to_schema(
        scored_df.withColumn("detection_ts", current_time_ms()), schemas.SCORE_TABLE
    ).write.parquet(args.output)


def publish(spark: SparkSession, args: Namespace) -> None:
    """Publish nested payments to the raw topic, and oversized ones to the dead-letter topic."""
    outbox_df = _read_parquet(spark, args.outbox, schemas.NESTED_PAYMENT)
    print(
        publishing.publish_payments(outbox_df, *_open_destination_topics(spark, args))
    )


def publish_queue(spark: SparkSession, args: Namespace) -> None:
    """Publish queued payments in send order; dead-letter those that are oversized or exhaust their retries."""
    queue_df = _read_parquet(spark, args.queue, schemas.QUEUED_PAYMENT)
    print(
        publishing.publish_queue(
            queue_df, *_open_destination_topics(spark, args), args.retries
        )
    )


def replay_dead_letters(spark: SparkSession, args: Namespace) -> None:
    """Replay failed deliveries that never reached the raw topic."""
    raw_topic = open_keyed_topic(spark, args.raw)
    dead_letters_df = read_dead_letters(spark, args.dead_letters)
    triage_df = publishing.replay_dead_letters(
        dead_letters_df,
        raw_topic.read(),
        raw_topic,
        open_json_topic(spark, args.investigation),
    )
    _write_or_show(triage_df.groupBy("outcome").count())


def rebuild(spark: SparkSession, args: Namespace) -> None:
    """Drop the catalog's score table and backfill it from the archive and the raw topic."""
    rebuilt_df = score_tables.rebuild_score_table(
        _read_archive(spark, args),
        open_keyed_topic(spark, args.raw),
        CatalogTable(spark, args.table, args.provider),
        open_json_topic(spark, args.quarantine),
        args.warehouse,
        args.rules,
        args.cutover,
    )
    print(f"{args.table} holds {rebuilt_df.count()} rows")


def recover(spark: SparkSession, args: Namespace) -> None:
    """Repair a crashed job's score table, and list the messages that must be rescored."""
    tables = (
        CatalogTable(spark, name, args.provider)
        for name in (args.table, args.to_rescore)
    )
    status_df = recover_score_table(
        *_read_stored_scores_and_log(spark, args), *tables, args.warehouse
    )
    _write_or_show(status_df.groupBy("status").count())


def merge_scores(spark: SparkSession, args: Namespace) -> None:
    """Upsert a batch of scores into a table with one current row per transaction id."""
    table = score_tables.open_current_score_table(spark, args.into)
    scores_df = _read_parquet(spark, args.load, schemas.SCORE_TABLE)
    score_tables.merge_scores(table, scores_df, open_json_topic(spark, args.without_id))


def correct_scores(spark: SparkSession, args: Namespace) -> None:
    """Maintain a copy of the live score table with scores corrected for late-arriving payments."""
    live_scores_df = _read_scores(spark, args).withColumnRenamed(
        LOAD_ID, score_tables.SOURCE_LOAD_ID
    )
    table = score_tables.open_correctable_score_table(
        spark, args.into, live_scores_df.schema
    )
    table.insert_new(live_scores_df)
    _write_or_show(score_tables.correct_late_scores(table, args.rules), args.output)


def refresh_registry(spark: SparkSession, args: Namespace) -> None:
    """Add newly declared accounts to the stored registry, and merge in the observed profiles."""
    accounts_df = _read_parquet(spark, args.accounts, schemas.ACCOUNT)
    registry = master_data.open_registry_table(spark, args.into)
    registry.insert_new(accounts_df)
    _write_or_show(
        master_data.refresh_registry(registry, _read_archive(spark, args))
        .groupBy("merge_action")
        .count()
    )


def merge_labels(spark: SparkSession, args: Namespace) -> None:
    """Maintain a table of payments with their latest labels from reviews and chargebacks."""
    table = master_data.open_labelled_payments_table(spark, args.into)
    master_data.insert_new_payments(table, _read_archive(spark, args))
    master_data.merge_labels(
        table, _read_parquet(spark, args.feedback, schemas.FEEDBACK)
    )


def export_state(spark: SparkSession, args: Namespace) -> None:
    """Export the account state computed from an archive, for score-stream --initial-state."""
    account_state.export_account_state(
        _read_archive(spark, args), args.state, args.rules
    )


def expire_state(spark: SparkSession, args: Namespace) -> None:
    """Expire the saved state of idle accounts, preserving their totals."""
    account_state.expire_idle_accounts(KeyedTable(spark, args.state), args.idle_ms)


def compact(spark: SparkSession, args: Namespace) -> None:
    """Compact a keyed table or a score table's small files; the stream can keep running."""
    if args.table:
        print(compact_loads(CatalogTable(spark, args.table, args.provider)))
    elif isinstance(table := _open_table(spark, args.scores), KeyedTable):
        table.fold()
    else:
        print(score_tables.compact_score_table(table))


def list_superseded(spark: SparkSession, args: Namespace) -> None:
    """Print the data folders of a stored table that its latest versions no longer reference."""
    for folder in _open_table(spark, args.table).superseded_folders(args.keep_versions):
        print(folder)


def list_replaced(spark: SparkSession, args: Namespace) -> None:
    """Print the folders of a catalog table that compaction has replaced, for a retention job."""
    for folder in list_replaced_folders(CatalogTable(spark, args.table)):
        print(folder)


def reconcile(spark: SparkSession, args: Namespace) -> None:
    """Count missing, duplicate and unexpected records in the enriched and alert feeds."""
    feeds = (
        open_json_topic(spark, address) for address in (args.enriched, args.alerts)
    )
    scores_df = _read_scores(spark, args)
    # Backfilled rows were never published to the feeds.
    live_scores_df = (
        scores_df.where(scores_df[LOAD_ID] != BACKFILL_BATCH.load_id)
        if args.table
        else scores_df
    )
    _write_or_show(reconcile_feeds(live_scores_df, *feeds))


def validate(spark: SparkSession, args: Namespace) -> int:
    """Send a synthetic fraud probe to a deployment, and check its stages and lag. Exits with 1 if a check fails."""
    deployment = _build_deployment(spark, args)
    dead_letters_df = read_dead_letters(spark, args.dead_letters)
    checks_df = deployment.checks(
        deployment.send_probe(args.wait_seconds), dead_letters_df
    )
    _write_or_show(checks_df)
    return 0 if checks_df.where(checks_df["status"] == FAIL).isEmpty() else 1


def probe(spark: SparkSession, args: Namespace) -> int:
    """Send a synthetic fraud probe to a deployment, and show its totals. Exits with 1 if no alert is received."""
    deployment = _build_deployment(spark, args)
    totals_df = deployment.totals(deployment.send_probe(args.wait_seconds))
    _write_or_show(totals_df)
    return 0 if totals_df.first().probe_alerts else 1


def retrain(spark: SparkSession, args: Namespace) -> None:
    """Train and save the next version of the fraud model, and score the latest week with it."""
    feedback_df = _read_parquet(spark, args.feedback, schemas.FEEDBACK)
    result = fraud_model.retrain(
        _read_archive(spark, args), feedback_df, args.models, config=args.rules
    )
    _write_or_show(result.scores, args.output)
    print(result.report)


def sql(spark: SparkSession, args: Namespace) -> None:
    """Query the current or an earlier version of a stored table as fraud_scores."""
    register_scores(_read_scores(spark, args, args.version))
    _write_or_show(spark.sql(args.statement), args.output)


def sql_committed(spark: SparkSession, args: Namespace) -> None:
    """Query the committed rows of another job's score table as fraud_scores, optionally as of a timestamp."""
    register_scores(
        get_committed_rows(*_read_stored_scores_and_log(spark, args), args.as_of_ms)
    )
    _write_or_show(spark.sql(args.statement), args.output)


def live_result(spark: SparkSession, args: Namespace) -> None:
    """Show the current result of one of the statements that score-stream runs."""
    if args.name not in args.statements:
        raise ValueError(
            f"there is no statement {args.name}; choose from {', '.join(args.statements)}"
        )
    _write_or_show(read_result(spark, args.statements[args.name]), args.output)


def run(spark: SparkSession, args: Namespace) -> None:
    """Run a predefined query over a folder of input tables."""
    _write_or_show(all_plans()[args.query](spark, args.data), args.output)


def _build_stream_run(args: Namespace) -> StreamRun:
    return StreamRun(args.checkpoint, args.interval, args.until_caught_up)


def _read_scores(
    spark: SparkSession, args: Namespace, version: int | None = None
) -> DataFrame:
    if args.table:
        return CatalogTable(spark, args.table).read(
            **({} if version is None else {"versionAsOf": version})
        )
    return _open_table(spark, args.scores).read(version)


def _open_table(spark: SparkSession, path: str) -> KeyedTable | VersionedTable:
    return (KeyedTable if KeyedTable.exists(spark, path) else VersionedTable)(
        spark, path
    )


def _read_stored_scores_and_log(
    spark: SparkSession, args: Namespace
) -> tuple[DataFrame, DataFrame]:
    return _read_parquet(spark, args.stored, schemas.STORED_SCORE), _read_parquet(
        spark, args.log, schemas.SCORE_COMMIT
    )


def _open_destination_topics(
    spark: SparkSession, args: Namespace
) -> tuple[Topic, Topic]:
    raw_topic = open_keyed_topic(spark, f"{args.destination}/{RAW_TOPIC}")
    return raw_topic, open_keyed_topic(
        spark, f"{args.destination}/{DEAD_LETTER_TOPIC}", partitions=1
    )


def _build_view_handlers(
    spark: SparkSession, args: Namespace, stream_run: StreamRun
) -> list[BatchHandler]:
    """Build the view update handlers. A new job, e.g. after a backfill, must not add to an earlier job's totals."""
    if not stream_run.has_started(spark):
        for path in filter(None, (args.dashboard, args.block_list, args.counters)):
            if KeyedTable.exists(spark, path) and KeyedTable(spark, path).version():
                raise ValueError(
                    f"{path} holds the totals of an earlier job; give this one a new folder"
                )
    view_paths = {
        AlertLedger: args.alert_ledger,
        CountryDashboard: args.dashboard,
        CardBlockList: args.block_list,
    }
    return [
        view_cls(spark, path).update for view_cls, path in view_paths.items() if path
    ]


def _build_deployment(spark: SparkSession, args: Namespace) -> Deployment:
    feeds = (
        open_json_topic(spark, address)
        for address in (args.enriched, args.alerts, args.quarantine)
    )
    return Deployment(
        open_keyed_topic(spark, args.raw),
        *feeds,
        GroupOffsets(spark, args.offsets, args.group),
    )


def _read_archive(spark: SparkSession, args: Namespace) -> DataFrame:
    return _read_parquet(spark, args.archive, schemas.TRANSACTION)


def _read_parquet(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    return spark.read.schema(schema).parquet(path)


def _write_or_show(df: DataFrame, output_path: str | None = None) -> None:
    if output_path:
        df.write.parquet(output_path)
    else:
        df.show(MAX_DISPLAY_ROWS, truncate=False)
