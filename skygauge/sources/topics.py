"""Message topics for producers and consumers, backed by Kafka or a shared directory.

Every implementation returns rows matching ``schemas.TOPIC_RECORD_SCHEMA``, so jobs are independent
of the backend.
"""

import re
from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Literal, Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
)

from skygauge.functions.times import MINUTE, utc_now, to_wall_clock
from skygauge.schemas import TOPIC_RECORD_SCHEMA
from skygauge.sources.files import OwnPath, SharedPath
from skygauge.sources.tables import read_table, table_path

DEFAULT_TOPIC = "weather_data"

# A recorded topic is replayed in batches (deliveries), each covering this much append time.
DELIVERY_INTERVAL_S = 10 * MINUTE

StartingOffsets = Literal["earliest", "latest"]

# Kafka connector options: skip expired offsets, retry offset lookups, and time out slow produce
# requests early so that they are retried.
KAFKA_READ_OPTIONS = {
    "failOnDataLoss": "false",
    "fetchOffset.numRetries": "3",
    "fetchOffset.retryIntervalMs": "1000",
    "kafkaConsumer.pollTimeoutMs": "10000",
}
KAFKA_WRITE_OPTIONS = {"kafka.request.timeout.ms": "1000"}

# Split the backlog of a hot Kafka partition across tasks of at most this many messages.
KAFKA_MESSAGES_PER_TASK = 1_000_000

_SEGMENT_RECORD_SCHEMA = f"{TOPIC_RECORD_SCHEMA}, segment bigint"
_OFFSETS_PER_SEGMENT = 2**33
_MARKER_PREFIX = "_last-segment-"

_RECORDED_TOPIC_TABLE = "weather_messages"
_BATCH_BYTES_PER_CORE = 2**30

# By default, a file stream ignores files more than a week older than its newest file.
_MAX_FILE_AGE = "36500d"


class Topic(Protocol):
    """A log of keyless messages."""

    def check(self, spark: SparkSession) -> None:
        """Raise an error if the backend is unreachable. The topic need not exist yet."""

    def publish(self, messages: DataFrame) -> None:
        """Publish the ``msg_value`` column, blocking until the messages are stored."""

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all retained messages as a batch."""

    def stream(
        self, spark: SparkSession, checkpoint: str, start: StartingOffsets = "latest"
    ) -> DataFrame:
        """Read the topic as a stream. ``start`` applies only when ``checkpoint`` is new."""


def to_topic_records(kafka_df: DataFrame) -> DataFrame:
    """Map the Kafka connector's columns to the topic record schema."""
    return kafka_df.select(
        col("offset").alias("msg_offset"),
        col("partition").cast("bigint").alias("partition_id"),
        "topic",
        col("key").alias("msg_key"),
        col("value").alias("msg_value"),
        to_wall_clock(col("timestamp"), "UTC").alias("appended_at"),
    )


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. ``options`` are passed to Spark's Kafka connector and override defaults."""

    servers: str
    name: str = DEFAULT_TOPIC
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    connector: str = "kafka"

    def read_options(self, start: StartingOffsets) -> dict[str, str]:
        return {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.name,
            "startingOffsets": start,
            "maxRecordsPerPartition": str(KAFKA_MESSAGES_PER_TASK),
            **KAFKA_READ_OPTIONS,
            **self.options,
        }

    def write_options(self) -> dict[str, str]:
        connection_options = {
            "kafka.bootstrap.servers": self.servers,
            "topic": self.name,
        }
        return {**connection_options, **KAFKA_WRITE_OPTIONS, **self.options}

    def check(self, spark: SparkSession) -> None:
        options = self.read_options("earliest")
        options["subscribePattern"] = re.escape(options.pop("subscribe"))
        spark.read.format(self.connector).load(**options).isEmpty()

    def publish(self, messages: DataFrame) -> None:
        values = messages.select(col("msg_value").alias("value"))
        values.write.save(format=self.connector, mode="append", **self.write_options())

    def read(self, spark: SparkSession) -> DataFrame:
        reader = spark.read.format(self.connector)
        return to_topic_records(reader.load(**self.read_options("earliest")))

    def stream(
        self, spark: SparkSession, checkpoint: str, start: StartingOffsets = "latest"
    ) -> DataFrame:
        reader = spark.readStream.format(self.connector)
        return to_topic_records(reader.load(**self.read_options(start)))


@dataclass(frozen=True)
class FolderTopic:
    """A topic for deployments without a broker: numbered Parquet segments in a shared directory.

    Segments are published atomically. Old segments may be deleted at any time, and consumers
    continue with the remaining ones. Concurrent publishers are not supported.
    """

    path: str
    name: str = DEFAULT_TOPIC

    def segments(self, spark: SparkSession) -> list[int]:
        """List the retained segment numbers, oldest first."""
        return sorted(map(int, SharedPath(spark, self.path).suffixes("segment=")))

    def draft_path(self, spark: SparkSession) -> OwnPath:
        """Return a unique staging path for segments, hidden from readers."""
        return SharedPath(spark, f"{self.path}/_drafts").fresh()

    def add_segment(
        self, spark: SparkSession, staging_path: OwnPath, segment: int
    ) -> OwnPath:
        """Commit a staged directory of records as the latest segment.

        A marker preserves the segment number after the segment is deleted, so it is never reused.
        """
        root = SharedPath(spark, self.path)
        last_segment = self._last_number(spark)
        marker = root / f"{_MARKER_PREFIX}{segment}"
        if last_segment is None:
            marker.make_folder()
        elif last_segment < segment:
            (root / f"{_MARKER_PREFIX}{last_segment}").move_to(marker)
        return staging_path.move_to(root / f"segment={segment}")

    def check(self, spark: SparkSession) -> None:
        self.draft_path(spark).write_text("").remove()

    def publish(self, messages: DataFrame) -> None:
        base_offset = self._next_number(messages.sparkSession) * _OFFSETS_PER_SEGMENT
        relative_offset = monotonically_increasing_id() % _OFFSETS_PER_SEGMENT
        records = messages.select(
            (relative_offset + base_offset).alias("msg_offset"),
            spark_partition_id().cast("bigint").alias("partition_id"),
            lit(self.name).alias("topic"),
            lit(None).cast("binary").alias("msg_key"),
            "msg_value",
            utc_now().alias("appended_at"),
        )
        self.restore(records)

    def restore(self, records: DataFrame) -> OwnPath:
        """Append topic records as one segment, preserving partitions, offsets and timestamps."""
        spark = records.sparkSession
        staging_path = self.draft_path(spark)
        records.write.parquet(str(staging_path))
        return self.add_segment(spark, staging_path, self._next_number(spark))

    def read(self, spark: SparkSession) -> DataFrame:
        SharedPath(spark, self.path).make_folder()
        return (
            spark.read.schema(_SEGMENT_RECORD_SCHEMA).parquet(self.path).drop("segment")
        )

    def stream(
        self, spark: SparkSession, checkpoint: str, start: StartingOffsets = "latest"
    ) -> DataFrame:
        SharedPath(spark, self.path).make_folder()
        reader = spark.readStream.schema(_SEGMENT_RECORD_SCHEMA).option(
            "ignoreMissingFiles", "true"
        )
        records = reader.option("maxFileAge", _MAX_FILE_AGE).parquet(self.path)
        first_segment = self._first_segment(spark, checkpoint, start)
        filtered_df = (
            records
            if first_segment is None
            else records.filter(col("segment") >= first_segment)
        )
        return filtered_df.drop("segment")

    def _last_number(self, spark: SparkSession) -> int | None:
        return max(
            map(int, SharedPath(spark, self.path).suffixes(_MARKER_PREFIX)),
            default=None,
        )

    def _next_number(self, spark: SparkSession) -> int:
        last_segment = self._last_number(spark)
        return 0 if last_segment is None else last_segment + 1

    def _first_segment(
        self, spark: SparkSession, checkpoint: str, start: StartingOffsets
    ) -> int | None:
        """Return the starting segment (None for earliest), saved in the checkpoint on first run."""
        marker = SharedPath(spark, f"{checkpoint}/first-segment")
        if not marker.exists():
            marker.write_text(
                str(self._next_number(spark)) if start == "latest" else ""
            )
        text = marker.read_text()
        return int(text) if text else None


def read_recorded_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw topic records from the ``weather_messages`` table in ``data_dir``."""
    return read_table(spark, data_dir, _RECORDED_TOPIC_TABLE)


def stream_recorded_topic(
    spark: SparkSession,
    data_dir: str,
    bytes_per_core: int | None = _BATCH_BYTES_PER_CORE,
) -> DataFrame:
    """Stream the ``weather_messages`` table in ``data_dir`` from the beginning.

    A large table is read in micro-batches of whole files, ``bytes_per_core`` per core, so a crash
    reprocesses one batch rather than the whole backlog. Files are not ordered by time, so jobs
    with a watermark should pass None to get a single batch.
    """
    path = table_path(data_dir, _RECORDED_TOPIC_TABLE)
    if not SharedPath(spark, path).exists():
        raise FileNotFoundError(path)
    reader = spark.readStream.schema(TOPIC_RECORD_SCHEMA).option(
        "maxFileAge", _MAX_FILE_AGE
    )
    if bytes_per_core:
        reader.option(
            "maxBytesPerTrigger", bytes_per_core * spark.sparkContext.defaultParallelism
        )
    folder, _, name = path.rpartition("/")
    # A file stream requires a directory or glob pattern, and the table may be a single file.
    return reader.parquet(f"{folder}/{{{name}}}", recursiveFileLookup=True)
