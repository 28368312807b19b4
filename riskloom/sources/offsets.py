"""Consumer group offsets, published for monitoring. Jobs resume from their checkpoints."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.functions.times import current_time_ms
from riskloom.schemas import CONSUMER_OFFSET, LONG, build_schema
from riskloom.sources.files import SharedPath
from riskloom.sources.tables import create_empty_df

SCORER_GROUP = "risk-scorer"

# Each commit also records per-partition batch statistics: the maximum seq and the scored and quarantined counts.
OFFSET_COMMIT = build_schema(
    CONSUMER_OFFSET, last_seq=LONG, scored=LONG, quarantined=LONG
)


class GroupOffsets:
    """A consumer group's offset commits, stored in a ``CONSUMER_OFFSET`` Parquet table that groups may share."""

    def __init__(self, spark: SparkSession, path: str, group: str = SCORER_GROUP):
        self.spark = spark
        self._path = path
        self._group = group

    def read(self) -> DataFrame:
        if not SharedPath(self.spark, self._path).exists():
            return create_empty_df(self.spark, OFFSET_COMMIT)
        return (
            self.spark.read.schema(OFFSET_COMMIT)
            .parquet(self._path)
            .where(F.col("group_id") == self._group)
        )

    def register(self, messages_df: DataFrame, is_pending: Column) -> None:
        """Commit starting offsets for a new job: each partition's first pending message, or else its end offset."""
        offset = F.col("msg_offset")
        start_offset = F.coalesce(F.min(F.when(is_pending, offset)), F.max(offset) + 1)
        self._append(
            messages_df.groupBy("partition_id").agg(
                start_offset, F.lit(None), F.lit(0), F.lit(0)
            )
        )

    def commit(self, messages_df: DataFrame, is_scored: Column) -> None:
        """Commit the next offset for each partition in a processed batch."""
        counts = F.count_if(is_scored), F.count_if(~is_scored)
        self._append(
            messages_df.groupBy("partition_id").agg(
                F.max("msg_offset") + 1, F.max("seq"), *counts
            )
        )

    def unread(self, messages_df: DataFrame) -> DataFrame:
        """Return messages at or after the committed offsets. Unlike consumer lag, this excludes offset gaps."""
        latest_offset = F.max(F.struct("committed_ms", "committed_offset"))[
            "committed_offset"
        ].alias("position")
        offsets_df = (
            self.read()
            .where("committed_offset IS NOT NULL")
            .groupBy("partition_id")
            .agg(latest_offset)
        )
        is_consumed = F.coalesce(F.col("msg_offset") < F.col("position"), F.lit(False))
        # With one row per topic partition, this is small enough to broadcast, which avoids shuffling the messages.
        local_offsets_df = self.spark.createDataFrame(offsets_df.toArrow())
        return (
            messages_df.join(local_offsets_df, "partition_id", "left")
            .where(~is_consumed)
            .drop("position")
        )

    def _append(self, offsets_df: DataFrame) -> None:
        df = offsets_df.toDF(
            "partition_id", "committed_offset", "last_seq", "scored", "quarantined"
        )
        commits_df = df.withColumns(
            {"group_id": F.lit(self._group), "committed_ms": current_time_ms()}
        )
        commits_df.select(*OFFSET_COMMIT.names).to(OFFSET_COMMIT).coalesce(
            1
        ).write.mode("append").parquet(self._path)
