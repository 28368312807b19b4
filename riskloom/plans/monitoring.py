"""Health checks for the topics and the scoring job."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.jobs.deployment_check import Deployment
from riskloom.operators import monitoring, sketches
from riskloom.plans.inputs import (
    load_decoded_messages,
    read_messages_for_decoding,
    raw_messages,
    raw_topic,
)
from riskloom.sources.offsets import GroupOffsets
from riskloom.sources.tables import read_table
from riskloom.streaming.batches import StreamRun, running
from riskloom.streaming.ordered import open_ordered_source
from riskloom.streaming.scorer import LiveScorer
from riskloom.streaming.scoring_job import Outputs, start_scoring_job
from riskloom.workspace import scratch_folder


def end_to_end_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check stage counts, the scorer's consumer lag, and whether a known-fraud probe raises an alert."""
    topic = raw_topic(spark, data_dir)
    work_dir = scratch_folder(spark, "deployment")
    outputs = Outputs.in_folder(spark, work_dir)
    run = StreamRun(f"{work_dir}/checkpoint", until_caught_up=True)
    committed_offsets = GroupOffsets(spark, f"{data_dir}/consumer_offsets.parquet")
    deployment = Deployment(
        topic, outputs.enriched, outputs.alerts, outputs.quarantine, committed_offsets
    )
    probe = deployment.send_probe()
    start_scoring_job(
        open_ordered_source(topic), outputs, LiveScorer(spark, run)
    ).awaitTermination()
    return deployment.checks(probe, read_table(spark, data_dir, "dead_letters"))


def detect_scorer_outage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect external health check totals while the scoring job is running, stopped and resumed."""
    topic = raw_topic(spark, data_dir)
    work_dir = scratch_folder(spark, "deployment")
    outputs = Outputs.in_folder(spark, work_dir)
    run = StreamRun(f"{work_dir}/checkpoint")
    deployment = Deployment(
        topic, outputs.enriched, outputs.alerts, outputs.quarantine, outputs.offsets
    )
    totals_by_phase = {}
    with running(
        start_scoring_job(open_ordered_source(topic), outputs, LiveScorer(spark, run))
    ) as query:
        query.processAllAvailable()
        probe = deployment.send_probe()
        query.processAllAvailable()
        totals_by_phase["running"] = deployment.totals(probe)
    probe = deployment.send_probe()
    totals_by_phase["stopped"] = deployment.totals(probe)
    with running(
        start_scoring_job(open_ordered_source(topic), outputs, LiveScorer(spark, run))
    ) as query:
        query.processAllAvailable()
        totals_by_phase["resumed"] = deployment.totals(probe)
    phase_dfs = (
        totals.select(F.lit(phase).alias("phase"), "*")
        for phase, totals in totals_by_phase.items()
    )
    return reduce(DataFrame.union, phase_dfs)


def daily_stage_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count messages per stage and day, warning when any stage other than dead-letter has none."""
    dead_letters = read_table(spark, data_dir, "dead_letters")
    return monitoring.daily_stage_counts(
        load_decoded_messages(spark, data_dir), dead_letters
    )


def consumer_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each consumer group's current lag on the raw topic."""
    commits = read_table(spark, data_dir, "consumer_offsets")
    return monitoring.consumer_lag(raw_messages(spark, data_dir), commits)


def consumer_lag_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each consumer group's lag at every offset commit."""
    commits = read_table(spark, data_dir, "consumer_offsets")
    return monitoring.consumer_lag_history(raw_messages(spark, data_dir), commits)


def partition_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report skew, offset gaps and missing or mismatched keys for each partition of the raw topic."""
    return monitoring.partition_health(read_messages_for_decoding(spark, data_dir))


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return messages that arrive behind their partition's ten-second watermark."""
    return monitoring.late_arrivals(load_decoded_messages(spark, data_dir))


def approx_arrival_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate arrival delay percentiles per producer, to help tune the allowed lateness."""
    return sketches.estimate_arrival_delay(load_decoded_messages(spark, data_dir))
