"""Message topics backed by Kafka or a shared directory.

Every message has a ``payload``; keyed messages also have ``msg_key`` and ``headers``. Messages are
sent in ``queue_seq`` order if that column is present. Delivery is at-least-once, and write errors
propagate to the caller. An address is ``kafka://host:port[,host:port]/topic`` or a directory path.
"""

from __future__ import annotations

from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from riskloom.functions.times import current_time_ms
from riskloom.operators.numbering import numbered
from riskloom.schemas import DEAD_LETTER, HEADERS, LONG, MESSAGE, TEXT, build_schema
from riskloom.sources.files import SharedPath
from riskloom.sources.loads import stage_in_order
from riskloom.sources.tables import stream_files
from riskloom.workspace import Counters, write_with_metrics

RAW_TOPIC = "raw-transactions"
ENRICHED_TOPIC = "enriched-transactions"
ALERT_TOPIC = "fraud-alerts"
DEAD_LETTER_TOPIC = "dead-letter"

RAW_TOPIC_PARTITIONS = 6
MAX_PAYLOAD_BYTES = 1_000_000

KAFKA_SCHEME = "kafka://"

# Wait for all replicas, make retries idempotent, and send small compressed batches.
KAFKA_PRODUCER_OPTIONS = {
    "kafka.acks": "all",
    "kafka.enable.idempotence": "true",
    "kafka.compression.type": "lz4",
    "kafka.batch.size": "65536",
    "kafka.linger.ms": "5",
}

# Position in the producer's queue. File-based topics persist it along with the dead-letter reason.
QUEUE_SEQ = "queue_seq"
SENT_MESSAGE = build_schema(MESSAGE, queue_seq=LONG, reason=TEXT)

# Approximate size of one payment message in Parquet and as a JSON line.
_STORED_MESSAGE_BYTES, _JSON_LINE_BYTES = 128, 512

_PARTITION_BITS = 16
_LOAD_PREFIX = "load-"


class Topic(Protocol):
    """Interface for publishing and reading messages."""

    def publish(
        self, messages: DataFrame, counters: Counters | None = None
    ) -> dict[str, int]:
        """Publish the messages and return the ``counters`` aggregates computed over them."""

    def read(self) -> DataFrame: ...


def open_keyed_topic(
    spark: SparkSession, address: str, partitions: int = RAW_TOPIC_PARTITIONS
) -> KafkaTopic | MessageLog:
    """Open a topic of keyed messages that supports batch and streaming reads."""
    if address.startswith(KAFKA_SCHEME):
        return KafkaTopic(spark, address)
    return MessageLog(spark, address, partitions)


def open_json_topic(spark: SparkSession, address: str) -> KafkaTopic | JsonLines:
    """Open a topic of unkeyed JSON messages."""
    if address.startswith(KAFKA_SCHEME):
        return KafkaTopic(spark, address)
    return JsonLines(spark, address)


def read_dead_letters(spark: SparkSession, address: str) -> DataFrame:
    """Read ``DEAD_LETTER`` rows from a table or a topic. For a topic, ``seq`` becomes ``letter_id``."""
    if address.startswith(KAFKA_SCHEME):
        dead_letters = (
            KafkaTopic(spark, address).read().withColumnRenamed("seq", "letter_id")
        )
    else:
        raw_df = spark.read.schema(build_schema(DEAD_LETTER, seq=LONG)).parquet(
            address, recursiveFileLookup=True
        )
        dead_letters = raw_df.withColumn("letter_id", F.coalesce("letter_id", "seq"))
    return dead_letters.select(*DEAD_LETTER.names)


class JsonLines:
    """A topic backed by a directory of text files with one payload per line."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = path
        SharedPath(spark, path).make_folder()

    def publish(
        self, messages: DataFrame, counters: Counters | None = None
    ) -> dict[str, int]:
        def append(df: DataFrame) -> None:
            df.select("payload").write.mode("append").text(self._path)

        return write_with_metrics(messages, counters, append)

    def read(self) -> DataFrame:
        return self._spark.read.text(self._path).toDF("payload")

    def read_stream(self, batch_size: int) -> DataFrame:
        """Stream all files, oldest first, in micro-batches of roughly ``batch_size`` messages."""
        reader = self._spark.readStream.option(
            "maxBytesPerTrigger", batch_size * _JSON_LINE_BYTES
        )
        return reader.text(self._path).toDF("payload")


class MessageLog:
    """A single-writer topic backed by a Parquet table of ``MESSAGE`` rows, with one directory per load.

    The optional ``history`` table supplies the topic's initial messages and is read in place.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partitions: int = RAW_TOPIC_PARTITIONS,
        history: str | None = None,
    ):
        self.spark = spark
        self.paths = [history, path] if history else [path]
        self.address = SharedPath(spark, self.paths[0]).uri()
        self._path = SharedPath(spark, path)
        self._partitions = partitions

    def create(self) -> MessageLog:
        self._path.make_folder()
        return self

    def publish(
        self, messages: DataFrame, counters: Counters | None = None
    ) -> dict[str, int]:
        """Atomically append messages to the log, hash-partitioned by key into subdirectories.

        ``seq`` and offsets are contiguous. They follow ``QUEUE_SEQ`` if present, using range
        partitioning, and the input order otherwise. A hot key is never shuffled to a single task.
        """
        order_cols = [QUEUE_SEQ] if QUEUE_SEQ in messages.columns else []
        with_partition_df = messages.withColumn(
            "partition_id", self._partition_of_key()
        )
        entries = self.create()._path.names()
        load_dirs = [name for name in entries if name.startswith(_LOAD_PREFIX)]
        load_number = (
            int(load_dirs[-1].removeprefix(_LOAD_PREFIX)) + 1 if load_dirs else 0
        )
        with (
            self._path.appearing(f"{_LOAD_PREFIX}{load_number:012d}") as staging_path,
            numbered(
                with_partition_df,
                order_cols,
                few_groups=True,
                seq=[],
                msg_offset=["partition_id"],
            ) as rows,
        ):

            def write(df: DataFrame) -> None:
                output_cols = (
                    name for name in SENT_MESSAGE.names if name in df.columns
                )
                output_df = df.select(
                    *output_cols, F.col("partition_id").alias("partition")
                )
                output_df.write.partitionBy("partition").parquet(staging_path)

            existing_df = self._latest_messages(entries)
            return write_with_metrics(self._after(rows, existing_df), counters, write)

    def read(self, schema: StructType = MESSAGE) -> DataFrame:
        return self.spark.read.schema(schema).parquet(
            *self.paths, recursiveFileLookup=True
        )

    def read_stream(self, batch_size: int) -> DataFrame:
        """Stream all files in micro-batches of roughly ``batch_size`` messages, not ordered by ``seq``."""
        batch_bytes = batch_size * _STORED_MESSAGE_BYTES
        return stream_files(
            self.spark, self.paths, MESSAGE, maxBytesPerTrigger=batch_bytes
        )

    def _latest_messages(self, entries: list[str]) -> DataFrame | None:
        """Read each partition's latest load, plus the historical data if any partition has no load."""
        latest_dirs, history_paths = {}, self.paths[:-1]
        for entry in reversed(entries):
            if not entry.startswith(_LOAD_PREFIX):
                history_paths.append(f"{self._path}/{entry}")
            elif len(latest_dirs) < self._partitions:
                partition_dirs = (self._path / entry).names()
                latest_dirs = {
                    name: f"{self._path}/{entry}/{name}" for name in partition_dirs
                } | latest_dirs
        paths = [
            *latest_dirs.values(),
            *(history_paths if len(latest_dirs) < self._partitions else []),
        ]
        return (
            self.spark.read.schema(MESSAGE).parquet(*paths, recursiveFileLookup=True)
            if paths
            else None
        )

    def _after(self, df: DataFrame, existing_df: DataFrame | None) -> DataFrame:
        """Shift zero-based ``seq`` and offsets to continue from ``existing_df``, and set ``arrival_ms``."""
        df = df.withColumns({"seq": F.col("seq") + 1, "arrival_ms": current_time_ms()})
        if existing_df is None:
            return df
        # Limit the broadcast to one row per target partition.
        in_range_df = existing_df.where(
            F.col("partition_id").between(0, self._partitions - 1)
        )
        end_offsets = in_range_df.groupBy("partition_id").agg(
            (F.max("msg_offset") + 1).alias("_end")
        )
        base_values = {
            "seq": existing_df.agg(F.max("seq")).scalar(),
            "msg_offset": F.col("_end"),
        }
        shifted_cols = {
            name: F.col(name) + F.coalesce(base, F.lit(0))
            for name, base in base_values.items()
        }
        return df.join(F.broadcast(end_offsets), "partition_id", "left").withColumns(
            shifted_cols
        )

    def _partition_of_key(self) -> Column:
        """Compute the partition ID from the CRC-32 of the key, or of the payload if the key is null."""
        return F.crc32(F.coalesce("msg_key", "payload", F.lit(""))) % self._partitions


class KafkaTopic:
    """A Kafka topic. Requires Spark's Kafka connector on the classpath."""

    def __init__(self, spark: SparkSession, address: str):
        brokers, _, topic = address.removeprefix(KAFKA_SCHEME).partition("/")
        if not brokers or not topic:
            raise ValueError(f"expected {KAFKA_SCHEME}host:port/topic, got {address}")
        self.spark = spark
        self.address = address
        connection_options = {"kafka.bootstrap.servers": brokers}
        self.write_options = {
            **connection_options,
            "topic": topic,
            **KAFKA_PRODUCER_OPTIONS,
        }
        self.read_options = {
            **connection_options,
            "subscribe": topic,
            "startingOffsets": "earliest",
            "includeHeaders": "true",
            # Split skewed Kafka partitions across multiple tasks.
            "minPartitions": str(spark.sparkContext.defaultParallelism),
        }

    def publish(
        self, messages: DataFrame, counters: Counters | None = None
    ) -> dict[str, int]:
        """Publish messages. With ``QUEUE_SEQ``, send sequential loads, each key in order from one task."""
        if QUEUE_SEQ in messages.columns:
            for load_dir in stage_in_order(messages, QUEUE_SEQ, min_loads=1):
                load_df = self.spark.read.schema(messages.schema).parquet(load_dir)
                self.send(
                    load_df.repartition(
                        F.coalesce("msg_key", "payload")
                    ).sortWithinPartitions(QUEUE_SEQ)
                )
        else:
            self.send(messages)
        if not counters:
            return {}
        # The connector writes outside any observable query, so aggregate the counters separately.
        return {
            name: value or 0
            for name, value in zip(counters, messages.agg(*counters.values()).first())
        }

    def send(self, messages: DataFrame) -> None:
        """Write messages to Kafka without repartitioning or sorting."""
        to_kafka_records(messages).write.format("kafka").options(
            **self.write_options
        ).save()

    def read(self) -> DataFrame:
        reader = self.spark.read.format("kafka")
        return from_kafka_records(reader.options(**self.read_options).load())

    def read_stream(self, batch_size: int) -> DataFrame:
        """Stream from the earliest offsets. Offsets are tracked in the checkpoint, not in Kafka."""
        reader = self.spark.readStream.format("kafka").option(
            "maxOffsetsPerTrigger", batch_size
        )
        return from_kafka_records(reader.options(**self.read_options).load())


def to_kafka_records(messages: DataFrame) -> DataFrame:
    """Convert messages to the schema expected by the Kafka writer."""
    kafka_cols = {
        "msg_key": F.col("msg_key").alias("key"),
        "payload": F.col("payload").alias("value"),
        "headers": F.col("headers").cast("array<struct<key:string,value:binary>>"),
    }
    return messages.select(
        *(kafka_cols[name] for name in kafka_cols if name in messages.columns)
    )


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Convert Kafka records to ``MESSAGE`` rows. ``seq`` is unique and preserves per-partition order."""
    return records.select(
        (F.shiftleft("offset", _PARTITION_BITS) + F.col("partition")).alias("seq"),
        F.col("partition").cast("long").alias("partition_id"),
        F.col("offset").alias("msg_offset"),
        F.unix_millis("timestamp").alias("arrival_ms"),
        F.col("key").cast("string").alias("msg_key"),
        F.col("value").cast("string").alias("payload"),
        F.col("headers").cast(HEADERS),
    )
