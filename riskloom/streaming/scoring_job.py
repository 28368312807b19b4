"""The main job: score raw messages and write the score table, enriched feed, alert feed and quarantine.

Table writes are exactly-once. Feed delivery is at-least-once: if the job crashes between publishing
and checkpointing, the batch is published again.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.operators.decode import accepted, decode_messages, is_accepted, rejected
from riskloom.operators.monitoring import message_counters
from riskloom.operators.records import alerts, conform_to_schema, enriched, to_feed
from riskloom.schemas import SCORE_TABLE, TRANSACTION
from riskloom.sources.catalog import FROM_TOPIC, CatalogTable
from riskloom.sources.loads import Batch
from riskloom.sources.offsets import SCORER_GROUP, GroupOffsets
from riskloom.sources.topics import ALERT_TOPIC, ENRICHED_TOPIC, JsonLines, Topic
from riskloom.sources.versioned import VersionedTable
from riskloom.streaming.batches import BatchHandler, Streams
from riskloom.streaming.counters import JobCounters
from riskloom.streaming.live_sql import LiveSql
from riskloom.streaming.ordered import OrderedFiles, OrderedSource, start_in_order
from riskloom.streaming.scorer import LiveScorer
from riskloom.workspace import cached_counting


@dataclass(frozen=True)
class Outputs:
    """The sinks of the scoring job.

    ``views`` and ``sql`` also receive the scored batches, ``offsets`` tracks the consumed offsets and
    ``counters`` tracks running totals.
    """

    scores: VersionedTable | CatalogTable
    enriched: Topic
    alerts: Topic
    quarantine: Topic
    views: Sequence[BatchHandler] = ()
    offsets: GroupOffsets | None = None
    counters: JobCounters | None = None
    sql: LiveSql | None = None

    @classmethod
    def in_folder(
        cls, spark: SparkSession, folder: str, group: str = SCORER_GROUP
    ) -> Outputs:
        """Create outputs that write to subdirectories of ``folder``."""
        feed_names = (ENRICHED_TOPIC, ALERT_TOPIC, "quarantine")
        return cls(
            CatalogTable.in_folder(spark, f"{folder}/scores"),
            *(JsonLines(spark, f"{folder}/{name}") for name in feed_names),
            offsets=GroupOffsets(spark, f"{folder}/offsets", group),
        )

    @property
    def consumers(self) -> list[BatchHandler]:
        """One batch handler for each sink that receives scored rows."""
        origin = F.lit(FROM_TOPIC).alias("origin")
        return [
            lambda scored, batch: self.scores.append(
                conform_to_schema(scored, SCORE_TABLE).select("*", origin), batch
            ),
            lambda scored, _: self.enriched.publish(to_feed(enriched(scored))),
            lambda scored, _: self.alerts.publish(to_feed(alerts(scored))),
            *self.views,
            *([self.sql.append] if self.sql else []),
        ]


def start_scoring_job(
    source: OrderedSource, outputs: Outputs, scorer: LiveScorer
) -> Streams:
    """Start a job that decodes and scores each message once and quarantines those that cannot be scored.

    Counters are updated and offsets committed only after all outputs for the batch have been written.
    """

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        if scorer.has_finished(batch):
            return
        decoded_df = decode_messages(batch_df.drop("headers"))
        with cached_counting(decoded_df, message_counters()) as counts:

            def quarantine_rejected(*_: object) -> None:
                if counts["rejected"]:
                    outputs.quarantine.publish(to_feed(rejected(decoded_df)))

            def commit_progress(scored: DataFrame, _: Batch) -> None:
                if outputs.counters:
                    outputs.counters.add(counts, scored, batch)
                if outputs.offsets:
                    outputs.offsets.commit(decoded_df, is_accepted())

            payments_df = accepted(decoded_df).select(*TRANSACTION.names)
            scorer.score(
                payments_df,
                batch,
                *outputs.consumers,
                quarantine_rejected,
                then=commit_progress,
            )

    # Register partitions up front: a Kafka batch covers every partition, but a file range may not.
    if (
        outputs.offsets
        and isinstance(source, OrderedFiles)
        and not scorer.run.has_started(source.spark)
    ):
        outputs.offsets.register(source.read(), source.wanted)
    start = partial(start_in_order, source, scorer.run, process_batch)
    for downstream in filter(None, (outputs.counters, outputs.sql)):
        start = partial(downstream.follow, start)
    return start()
