"""Score card payments for fraud and maintain the results.

A TOPIC is kafka://host:port/name or a folder. A PATH is Parquet on any Hadoop file system.
"""

from __future__ import annotations

import json
import logging
from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable, Sequence
from functools import partial
from pathlib import Path

from pyspark.sql import SparkSession

from riskloom import commands
from riskloom.config import DAY_MS, DEFAULT_RULES, HOUR_MS, RuleConfig
from riskloom.jobs.deployment_check import PROBE_TIMEOUT_SECONDS
from riskloom.jobs.publishing import MAX_RETRIES
from riskloom.plans import all_plans
from riskloom.sources.catalog import TABLE_OPTIONS, build_iceberg_rest_config
from riskloom.sources.offsets import SCORER_GROUP
from riskloom.streaming.alert_consumer import FEED_RETENTION_MS
from riskloom.streaming.live_sql import LIVE_VIEW, Statement

Command = Callable[[SparkSession, Namespace], int | None]
OptionGroup = Callable[[ArgumentParser], None]

PATH, FOLDER, TOPIC = "PATH", "FOLDER", "TOPIC"


def main(argv: Sequence[str] | None = None) -> int:
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("riskloom").setLevel(logging.INFO)
    settings = (
        build_iceberg_rest_config(*args.iceberg, args.s3_endpoint)
        if args.iceberg
        else {}
    )
    spark = SparkSession.builder.appName("riskloom").config(map=settings).getOrCreate()
    return args.command(spark, args) or 0


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="riskloom", description=__doc__)
    parser.set_defaults(iceberg=None)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add(command: Command, *groups: OptionGroup, **required: str) -> ArgumentParser:
        name = command.__name__.replace("_", "-")
        purpose = command.__doc__
        options = subparsers.add_parser(name, help=purpose, description=purpose)
        options.set_defaults(command=command)
        for option, kind in required.items():
            options.add_argument(
                f"--{option.replace('_', '-')}", required=True, metavar=kind
            )
        for add_group in groups:
            add_group(options)
        return options

    feeds = {"enriched": TOPIC, "alerts": TOPIC}
    outputs = {**feeds, "quarantine": TOPIC}
    add(
        commands.score_stream,
        _stream,
        _score_table,
        _live_scoring,
        _group,
        _rules,
        **outputs,
    )

    add(commands.consume_alerts, _stream, _horizon, into=FOLDER)

    watch = add(commands.watch, _stream, _rules, into=FOLDER)
    watch.add_argument("subject", choices=("totals", "rates", "probing"))

    score = add(commands.score, _rules, archive=PATH, output=PATH, rejected=PATH)
    score.add_argument(
        "--by-arrival",
        action="store_true",
        help="as the stream does, not by event time",
    )

    add(commands.publish, outbox=PATH, destination="FOLDER_OR_BROKERS")
    queue = add(commands.publish_queue, queue=PATH, destination="FOLDER_OR_BROKERS")
    queue.add_argument(
        "--retries",
        type=int,
        default=MAX_RETRIES,
        metavar="N",
        help="default: %(default)s",
    )
    add(
        commands.replay_dead_letters, dead_letters=TOPIC, raw=TOPIC, investigation=TOPIC
    )

    rebuild = add(
        commands.rebuild,
        _rules,
        _catalog,
        archive=PATH,
        raw=TOPIC,
        table="NAME",
        quarantine=TOPIC,
    )
    rebuild.add_argument(
        "--warehouse", metavar=FOLDER, help="default: the catalog's own"
    )
    rebuild.add_argument(
        "--cutover",
        type=int,
        metavar="SEQ",
        help="leave later messages to score-stream",
    )

    recover = add(
        commands.recover,
        _catalog,
        stored=PATH,
        log=PATH,
        table="NAME",
        to_rescore="NAME",
    )
    recover.add_argument(
        "--warehouse", metavar=FOLDER, help="default: the catalog's own"
    )

    add(commands.merge_scores, load=PATH, into=FOLDER, without_id=TOPIC)
    add(commands.correct_scores, _score_table, _rules, _output, into=FOLDER)
    add(commands.refresh_registry, archive=PATH, accounts=PATH, into=FOLDER)
    add(commands.merge_labels, archive=PATH, feedback=PATH, into=FOLDER)
    add(commands.export_state, _rules, archive=PATH, state=FOLDER)
    add(commands.expire_state, _idle_time, state=FOLDER).set_defaults(idle_ms=DAY_MS)
    add(commands.compact, _score_table)

    superseded = add(commands.list_superseded, table=FOLDER)
    superseded.add_argument("--keep-versions", type=int, default=100, metavar="N")
    add(commands.list_replaced, table="NAME")

    add(commands.reconcile, _score_table, **feeds)

    deployment = {"raw": TOPIC, **outputs, "offsets": PATH}
    add(commands.validate, _group, _waiting, **deployment, dead_letters=TOPIC)
    add(commands.probe, _group, _waiting, **deployment)

    add(commands.retrain, _rules, _output, archive=PATH, feedback=PATH, models=FOLDER)

    sql = add(commands.sql, _score_table, _output)
    sql.add_argument("statement")
    sql.add_argument("--version", type=int, help="default: the latest commit")

    committed = add(commands.sql_committed, _output, stored=PATH, log=PATH)
    committed.add_argument("statement")
    committed.add_argument(
        "--as-of-ms", type=int, metavar="EPOCH_MS", help="default: all finished commits"
    )

    add(
        commands.live_result, partial(_statements, required=True), _output
    ).add_argument("name")

    run = add(commands.run, _output, data=FOLDER)
    run.add_argument(
        "query", choices=sorted(all_plans()), metavar="QUERY", help="%(choices)s"
    )
    return parser


def _rules(options: ArgumentParser) -> None:
    def rule_file(path: str) -> RuleConfig:
        try:
            return RuleConfig.from_json(Path(path).read_text())
        except (OSError, TypeError, ValueError) as error:
            raise ArgumentTypeError(str(error)) from error

    options.add_argument(
        "--rules",
        type=rule_file,
        default=DEFAULT_RULES,
        metavar="FILE",
        help="JSON object of rule settings",
    )


def _catalog(options: ArgumentParser) -> None:
    options.add_argument(
        "--provider",
        choices=TABLE_OPTIONS,
        default="parquet",
        help="default: %(default)s",
    )
    options.add_argument(
        "--iceberg",
        nargs=3,
        metavar=("CATALOG", "URI", "WAREHOUSE"),
        help="add an Iceberg REST catalog",
    )
    options.add_argument(
        "--s3-endpoint", metavar="URL", help="object store of that catalog"
    )


def _output(options: ArgumentParser) -> None:
    options.add_argument(
        "--output",
        metavar=PATH,
        help="write all rows instead of showing the first ones",
    )


def _idle_time(options: ArgumentParser) -> None:
    def hours(text: str) -> int:
        return round(float(text) * HOUR_MS)

    options.add_argument(
        "--idle-hours",
        type=hours,
        dest="idle_ms",
        metavar="H",
        help="expire accounts after such a silence",
    )


def _horizon(options: ArgumentParser) -> None:
    def days(text: str) -> int:
        return round(float(text) * DAY_MS)

    purpose = f"for which ids are remembered; default: {FEED_RETENTION_MS // DAY_MS}"
    options.add_argument(
        "--horizon-days",
        type=days,
        dest="horizon_ms",
        default=FEED_RETENTION_MS,
        metavar="D",
        help=purpose,
    )


def _statements(options: ArgumentParser, required: bool = False) -> None:
    def statement_file(path: str) -> dict[str, Statement]:
        try:
            return {
                name: Statement(**parts)
                for name, parts in json.loads(Path(path).read_text()).items()
            }
        except (AttributeError, OSError, TypeError, ValueError) as error:
            raise ArgumentTypeError(str(error)) from error

    purpose = f"SQL on the view {LIVE_VIEW}: a JSON object of names, each with sql, output, any key and then"
    options.add_argument(
        "--statements",
        type=statement_file,
        required=required,
        metavar="FILE",
        help=purpose,
    )


def _stream(options: ArgumentParser) -> None:
    options.add_argument("--source", required=True, metavar=TOPIC)
    options.add_argument("--checkpoint", required=True, metavar=FOLDER)
    options.add_argument(
        "--interval", default="30 seconds", help="between batches; default: %(default)s"
    )
    options.add_argument("--batch-messages", type=int, default=5_000_000, metavar="N")
    options.add_argument(
        "--until-caught-up", action="store_true", help="end when the input runs out"
    )


def _group(options: ArgumentParser) -> None:
    options.add_argument(
        "--group", default=SCORER_GROUP, help="the scorer's consumer group"
    )


def _waiting(options: ArgumentParser) -> None:
    options.add_argument(
        "--wait-seconds",
        type=float,
        default=PROBE_TIMEOUT_SECONDS,
        metavar="S",
        help="for the probe's alert",
    )


def _score_table(options: ArgumentParser) -> None:
    table = options.add_mutually_exclusive_group(required=True)
    table.add_argument("--scores", metavar=FOLDER, help="a score table in a folder")
    table.add_argument("--table", metavar="NAME", help="a score table in the catalog")
    _catalog(options)


def _live_scoring(options: ArgumentParser) -> None:
    options.add_argument("--initial-state", metavar=FOLDER, help="from export-state")
    options.add_argument(
        "--offsets",
        metavar=FOLDER,
        help="for read positions; default: CHECKPOINT/offsets",
    )
    options.add_argument(
        "--counters",
        metavar=FOLDER,
        help="for the job's totals; default: in CHECKPOINT",
    )
    _statements(options)
    _idle_time(options)
    options.add_argument(
        "--alert-ledger", metavar=FOLDER, help="also keep one alert per transaction"
    )
    options.add_argument(
        "--dashboard", metavar=FOLDER, help="also keep totals per country and hour"
    )
    options.add_argument(
        "--block-list", metavar=FOLDER, help="also keep the cards to block"
    )
