"""Streams whose micro-batches preserve ``seq`` order, as required for scoring.

Kafka guarantees order within each partition, but the file source orders files by modification time
regardless of their contents. File input therefore uses two streaming queries. The first reads only
``seq`` from new files, splits it into ascending ranges and writes a small marker file per range. The
second consumes one marker per micro-batch and reads that range in place. Offset tracking, batch
numbering and replay of failed batches are thus handled by Spark's own checkpoints.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Sequence
from dataclasses import dataclass, field, replace
from functools import partial
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from riskloom.config import SECOND_MS
from riskloom.functions.times import current_time_ms
from riskloom.operators.monitoring import get_daily_last_seq
from riskloom.operators.skew import with_range_bucket
from riskloom.schemas import LONG, MESSAGE, TEXT, build_schema
from riskloom.sources.files import SharedPath, TemporaryFolder
from riskloom.sources.loads import Batch, compute_load_boundaries, get_rows_per_load
from riskloom.sources.tables import ensure_parallelism, stream_files
from riskloom.sources.topics import KafkaTopic, MessageLog
from riskloom.streaming.batches import BatchHandler, StreamRun, Streams

# If a backlog's read amplification exceeds this limit, sort it once instead of reading it in place.
_MAX_READS_IN_PLACE = 8

# A marker has one row per file in its range, tagged with the micro-batch that discovered the file.
_MARKER = build_schema(
    file_path=TEXT, first=LONG, last=LONG, stream_id=TEXT, number=LONG
)
_MARKER_NAME = "{:012d}.parquet"

_STARTED = "_started_ms"


class OutOfOrderError(RuntimeError):
    """Raised when new files contain a ``seq`` at or below the stream's high-water mark."""


@dataclass(frozen=True, eq=False)
class OrderedFiles:
    """A Parquet source filtered by ``wanted`` and read in batches of about ``batch_rows`` by ascending ``seq``.

    Rows may be unordered within files that arrive together, but later files must have higher ``seq``
    values. If ``last_seq`` is set, the run stops there and a later run resumes from that point. If
    ``daily`` is set, batches are also split after the last row of each arrival day.
    """

    spark: SparkSession
    paths: Sequence[str]
    schema: StructType
    batch_rows: int | None = None
    last_seq: int | None = None
    daily: bool = False
    wanted: Column = field(default_factory=lambda: F.lit(True))

    def where(self, condition: Column) -> OrderedFiles:
        return replace(self, wanted=self.wanted & condition)

    def read(self, paths: Sequence[str] = ()) -> DataFrame:
        """Batch-read all current files, or only ``paths``, without applying the ``wanted`` filter."""
        return self.spark.read.schema(self.schema).parquet(
            *(paths or self.paths), recursiveFileLookup=True
        )


OrderedSource = DataFrame | OrderedFiles


def open_ordered_source(
    topic: KafkaTopic | MessageLog, batch_size: int | None = None
) -> OrderedSource:
    """Open a topic as an ordered source, starting from the earliest message."""
    if isinstance(topic, MessageLog):
        return OrderedFiles(topic.spark, topic.paths, MESSAGE, batch_size)
    return topic.read_stream(batch_size or get_rows_per_load(topic.spark))


def start_in_order(
    source: OrderedSource, run: StreamRun, handler: BatchHandler
) -> Streams:
    """Start the stream and call ``handler`` for each batch. A failed batch is replayed unchanged.

    The replay also has the same batch timestamp, which Spark checkpoints with the offsets.
    """

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        [started_ms] = batch_df.select(_STARTED).first() or [None]
        handler(batch_df.drop(_STARTED), batch._replace(started_ms=started_ms))

    if isinstance(source, DataFrame):
        return Streams(
            run.start(source.withColumn(_STARTED, current_time_ms()), process_batch)
        )

    def process_range(marker_df: DataFrame, batch: Batch) -> None:
        files, first_seqs, last_seqs, start_times = zip(
            *marker_df.select("file_path", "first", "last", _STARTED).collect()
        )
        escaped_paths = sorted(
            {re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", unquote(file)) for file in files}
        )
        # Use the streaming query's session, which is tuned for small batches.
        batch_df = (
            replace(source, spark=marker_df.sparkSession)
            .read(escaped_paths)
            .where(source.wanted)
        )
        batch_df = batch_df.where(F.col("seq").between(min(first_seqs), max(last_seqs)))
        handler(
            ensure_parallelism(batch_df, "seq"),
            batch._replace(started_ms=start_times[0]),
        )

    marker_dir = SharedPath(source.spark, f"{run.checkpoint}/ranges")
    marker_dir.make_folder()
    marker_query = _start_marker_stream(source, run, marker_dir)
    try:
        if run.until_caught_up:
            marker_query.awaitTermination()
        ranges_df = (
            source.spark.readStream.schema(_MARKER)
            .option("maxFilesPerTrigger", 1)
            .parquet(str(marker_dir))
        )
        ranges_df = ranges_df.withColumn(_STARTED, current_time_ms())
        return Streams(
            replace(run, interval=run.follow_interval).start(ranges_df, process_range),
            [marker_query],
        )
    except BaseException:
        marker_query.stop()
        raise


def _start_marker_stream(
    source: OrderedFiles, run: StreamRun, marker_dir: SharedPath
) -> StreamingQuery:
    df = stream_files(
        source.spark, source.paths, source.schema, "_metadata.file_path"
    ).where(source.wanted)
    checkpoint = f"{run.checkpoint}/marking"
    if source.last_seq is not None:
        # Use a separate checkpoint so that later runs rediscover partially processed files.
        checkpoint += f"-until-{source.last_seq}"
        df = df.where(F.col("seq") <= source.last_seq)
    seq_df = df.select("file_path", "seq", *["arrival_ms"] * source.daily)
    return replace(run, checkpoint=checkpoint).start(
        seq_df, partial(_write_markers, source, checkpoint, marker_dir)
    )


def _write_markers(
    source: OrderedFiles,
    folder: str,
    marker_dir: SharedPath,
    found: DataFrame,
    batch: Batch,
) -> None:
    """Write range markers for the rows in newly discovered files."""
    spark = found.sparkSession
    marker_count = marker_dir.count(_MARKER_NAME)
    latest_marker = (
        marker_dir / _MARKER_NAME.format(marker_count - 1) if marker_count else None
    )
    if latest_marker:
        found = _get_rows_after_marker(latest_marker, found, batch)
    boundaries = set(
        compute_load_boundaries(
            found, F.col("seq"), source.batch_rows or get_rows_per_load(spark)
        )
    )
    if source.daily:
        boundaries.update(
            day.last_seq + 1 for day in get_daily_last_seq(found).collect()
        )
    extents_df = _compute_file_extents(found, boundaries)
    if (
        len(boundaries) >= _MAX_READS_IN_PLACE
        and _compute_read_amplification(extents_df) > _MAX_READS_IN_PLACE
    ):
        extents_df = _compute_file_extents(
            _write_sorted_copy(source, found, f"{folder}/sorted-{uuid.uuid4().hex}"),
            boundaries,
        )
    markers_df = extents_df.withColumns(
        {"stream_id": F.lit(batch.stream_id), "number": F.lit(batch.number)}
    )

    staging_dir = TemporaryFolder(spark, folder, "drafts")
    modified_ms = latest_marker.modified_ms() if latest_marker else 0
    for index, marker_path in enumerate(
        _write_by_range(markers_df, staging_dir / "ranges"), marker_count
    ):
        # Spark reads the oldest file first, and some file systems have only one-second mtime resolution.
        modified_ms = max(marker_path.modified_ms(), modified_ms + SECOND_MS)
        marker_path.set_modified_ms(modified_ms)
        marker_path.move_to(marker_dir / _MARKER_NAME.format(index))
    staging_dir.remove()


def _write_by_range(extents_df: DataFrame, folder: SharedPath) -> list[SharedPath]:
    """Write one file per range and return the paths in ascending range order."""
    df = extents_df.to(build_schema(_MARKER, range=LONG))
    df.repartition("range").write.option("maxRecordsPerFile", 0).parquet(
        str(folder), partitionBy="range"
    )
    partition_names = sorted(
        folder.names(), key=lambda name: int(name.partition("=")[2])
    )
    return [
        folder / f"{name}/{file}"
        for name in partition_names
        for file in (folder / name).names()
    ]


def _get_rows_after_marker(
    marker_path: SharedPath, found: DataFrame, batch: Batch
) -> DataFrame:
    """Return the rows after a marker's range.

    Earlier rows are tolerated only on a retry or in a run with a different ``last_seq``.
    """
    last_extent = (
        found.sparkSession.read.schema(_MARKER)
        .parquet(str(marker_path))
        .orderBy(F.desc("last"))
        .first()
    )
    if last_extent.stream_id == batch.stream_id and last_extent.number < batch.number:
        if (
            late_seq := found.where(F.col("seq") <= last_extent.last)
            .agg(F.min("seq"))
            .first()[0]
        ) is not None:
            raise OutOfOrderError(
                f"seq {late_seq} has appeared after {last_extent.last}"
            )
    return found.where(F.col("seq") > last_extent.last)


def _compute_file_extents(found: DataFrame, boundaries: set[int]) -> DataFrame:
    """Compute the row count (``rows``) and the ``first`` and ``last`` ``seq`` per ``range`` and file."""
    bucketed_df = with_range_bucket(
        found, "range", F.col("seq"), sorted(boundaries), LONG
    )
    return bucketed_df.groupBy("range", "file_path").agg(
        F.count("*").alias("rows"),
        F.min("seq").alias("first"),
        F.max("seq").alias("last"),
    )


def _compute_read_amplification(extents_df: DataFrame) -> float:
    file_stats_df = extents_df.groupBy("file_path").agg(
        F.sum("rows").alias("rows"), F.count("*").alias("ranges")
    )
    return file_stats_df.agg(
        F.sum(F.col("rows") * F.col("ranges")) / F.sum("rows")
    ).first()[0]


def _write_sorted_copy(source: OrderedFiles, found: DataFrame, path: str) -> DataFrame:
    """Write a sorted copy of the ``seq`` range covered by ``found`` and return its file paths and ``seq``.

    Markers reference the copy, so it is retained with the checkpoint.
    """
    in_range = F.col("seq").between(*found.agg(F.min("seq"), F.max("seq")).first())
    source.read().where(source.wanted & in_range).orderBy("seq").write.parquet(path)
    return source.read([path]).select("_metadata.file_path", "seq")
