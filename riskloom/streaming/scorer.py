"""Score a stream using account state stored in a bucketed table alongside the checkpoint.

Each micro-batch runs through the batch arrival-order scorer, seeded with the state of its accounts.
This spreads a hot account across many tasks, which keyed streaming state cannot do, and lets batch
size scale with the cluster. The state table is never shuffled, and only accounts with new payments
are upserted.
"""

from __future__ import annotations

import time
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.config import DEFAULT_RULES, HOUR_MS, RuleConfig
from riskloom.jobs.account_state import open_account_state_table, clear_idle
from riskloom.operators.arrival import (
    arrival_timeline,
    get_final_account_state,
    with_sliced_arrival_history,
)
from riskloom.operators.scoring import with_scores
from riskloom.operators.validation import scorable
from riskloom.sources.loads import Batch
from riskloom.streaming.batches import BatchHandler, StreamRun, Streams
from riskloom.streaming.ordered import OrderedSource, start_in_order
from riskloom.workspace import cached, run_concurrently, scratch_steps

# Maximum backward skew in arrival time. Idle state eviction is delayed by this much so it cannot affect scores.
CLOCK_SKEW_TOLERANCE_MS = HOUR_MS


class LiveScorer:
    """Scores the micro-batches of one stream and maintains per-account state.

    ``initial_state`` is used only if the checkpoint is new. If ``idle_ms`` is set, an account that is
    inactive for that long, measured by ``arrival_ms``, loses its last location and recent payments but
    keeps its totals. If the account stays inactive, the space is reclaimed at the next state compaction.
    Compaction runs as a Spark job within a batch, so a failure there fails the stream.
    """

    def __init__(
        self,
        spark: SparkSession,
        run: StreamRun,
        config: RuleConfig = DEFAULT_RULES,
        idle_ms: int | None = None,
        initial_state: DataFrame | None = None,
    ):
        self.run = run
        self.state = open_account_state_table(spark, f"{run.checkpoint}/accounts")
        self.config = config
        self._idle_ms = idle_ms
        if initial_state is not None and not self.state.version():
            self.state.upsert(initial_state)

    def has_finished(self, batch: Batch) -> bool:
        return self.state.includes(batch)

    def start(self, source: OrderedSource, *consumers: BatchHandler) -> Streams:
        """Score a stream of typed payments and pass each scored batch to all ``consumers``."""
        return start_in_order(
            source,
            self.run,
            lambda batch_df, batch: self.score(batch_df, batch, *consumers),
        )

    def score(
        self,
        payments_df: DataFrame,
        batch: Batch,
        *consumers: BatchHandler,
        then: BatchHandler | None = None,
    ) -> None:
        """Score a batch once, pass it to all ``consumers`` followed by ``then``, and commit its state.

        State is written last, so a retry either skips the already committed batch or rescores it
        from the same state.
        """
        if self.has_finished(batch):
            return
        # Use a literal so that retries and rows recomputed after executor loss get the same timestamp.
        now_ms = F.lit(batch.started_ms or time.time_ns() // 1_000_000)
        with scratch_steps() as materialize_step:
            prior_state = (
                materialize_step(self.state.read_matching(payments_df))
                if self.state.version()
                else None
            )
            with cached(
                self._scored(payments_df, prior_state).withColumn(
                    "detection_ts", now_ms
                )
            ) as scored:
                run_concurrently(
                    payments_df.sparkSession,
                    *(partial(consumer, scored, batch) for consumer in consumers),
                )
                if then:
                    then(scored, batch)
                evict_idle = (
                    None if self._idle_ms is None else partial(self._free_idle, scored)
                )
                self.state.upsert(get_final_account_state(scored), batch, evict_idle)

    def _scored(self, payments_df: DataFrame, state: DataFrame | None) -> DataFrame:
        """Score payments against the given account state.

        Unlike in batch scoring, hot-key rows are not materialized, as that would leak a directory per batch.
        """
        timeline = arrival_timeline(payments_df)
        sliced = timeline.sliced(scorable(payments_df))
        return with_scores(
            with_sliced_arrival_history(
                timeline, sliced, self.config, state, self._idle_ms
            ),
            self.config,
        )

    def _free_idle(self, scored: DataFrame, state: DataFrame) -> DataFrame:
        """Evict idle state as of the batch's earliest arrival, so a far-future outlier cannot move the cutoff."""
        now_ms = scored.agg(F.min("arrival_ms")).first()[0]
        return (
            state
            if now_ms is None
            else clear_idle(state, now_ms - self._idle_ms - CLOCK_SKEW_TOLERANCE_MS)
        )
