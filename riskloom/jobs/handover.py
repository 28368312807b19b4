"""Hand over a backfilled score table to the streaming job.

The backfill records its source topic and end offsets in the table metadata. The streaming job skips
those messages and bootstraps each account's state from the backfilled rows.

Offsets and state are only valid for the table that holds the corresponding rows, and every backfill
creates a new table. Each table therefore has its own checkpoint subdirectory: after another backfill,
the job resumes from that backfill's cutover, regardless of its previous offsets.
"""

from __future__ import annotations

import json
from dataclasses import replace
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.config import DEFAULT_RULES, RuleConfig
from riskloom.functions.values import large_literal
from riskloom.operators.arrival import get_final_account_state, with_arrival_history
from riskloom.schemas import REQUIRED_FIELDS
from riskloom.sources.catalog import LOAD_ID, CatalogTable
from riskloom.sources.loads import Batch
from riskloom.streaming.batches import StreamRun
from riskloom.streaming.scorer import LiveScorer

BACKFILL_BATCH = Batch("backfill", 0)

_NOTE = "riskloom.backfill"
_UNFINISHED = "unfinished"


class Handover(NamedTuple):
    """A scorer that resumes from a table's state, and a predicate for messages not yet in that table."""

    scorer: LiveScorer
    unscored: Column


def mark_backfill_started(table: CatalogTable) -> None:
    """Block streaming jobs from starting on ``table`` until :func:`mark_backfill_complete` is called."""
    table.set_note(_NOTE, _UNFINISHED)


def mark_backfill_complete(
    table: CatalogTable, topic_address: str, messages: DataFrame
) -> None:
    """Record that ``table`` covers ``messages``, a prefix of the topic at ``topic_address``."""
    end_offsets = messages.groupBy("partition_id").max("seq", "arrival_ms").collect()
    table.set_note(
        _NOTE,
        json.dumps(
            {
                "topic": topic_address,
                "ends": {partition: end for partition, *end in end_offsets},
            }
        ),
    )


def prepare_handover(
    table: CatalogTable,
    topic_address: str,
    run: StreamRun,
    config: RuleConfig = DEFAULT_RULES,
    idle_ms: int | None = None,
    initial_state: DataFrame | None = None,
) -> Handover:
    """Prepare the streaming job for ``table``. See :class:`LiveScorer` for the last four arguments.

    All messages are unscored if the table was never backfilled, or was backfilled from another topic.
    Messages that a new backfill removed from the table are rescored and redelivered to the feeds.
    """
    metadata = table.note(_NOTE)
    if metadata == _UNFINISHED:
        raise RuntimeError(f"the backfill of {table.name} has not finished")
    table_run = replace(run, checkpoint=f"{run.checkpoint}/table-{table.identity()}")
    scorer = LiveScorer(table.spark, table_run, config, idle_ms, initial_state)
    backfill = json.loads(metadata or "{}")
    if (
        backfill
        and not table_run.has_started(table.spark)
        and not scorer.has_finished(BACKFILL_BATCH)
    ):
        # The lifetime count gives the order in which the backfill scored each account's rows.
        order_cols = F.col("txn_count_lifetime").alias("seq"), F.col(
            "detection_ts"
        ).alias("arrival_ms")
        payments = (
            table.read()
            .where(F.col(LOAD_ID) == BACKFILL_BATCH.load_id)
            .select(*order_cols, *REQUIRED_FIELDS)
        )
        scorer.state.upsert(
            get_final_account_state(with_arrival_history(payments, config)),
            BACKFILL_BATCH,
        )
    if backfill.get("topic") != topic_address:
        return Handover(scorer, F.lit(True))
    end_position = large_literal(backfill["ends"], "map<string, array<bigint>>")[
        F.col("partition_id").cast("string")
    ]
    # A topic recreated at the same address reuses sequence numbers, so also compare arrival times.
    is_after_cutover = (F.col("seq") > end_position[0]) | (
        F.col("arrival_ms") > end_position[1]
    )
    return Handover(scorer, F.coalesce(is_after_cutover, F.lit(True)))
