"""Streaming consumer that aggregates topic messages into a table of window averages."""

from datetime import datetime
from functools import partial
from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit
from pyspark.sql.streaming import StreamingQuery

from skygauge.functions.times import LOCAL_ZONE, MINUTE, floor_ntz, ntz_literal
from skygauge.operators.messages import decode_valid_messages
from skygauge.operators.windows import (
    Windowing,
    compute_window_averages,
    get_latest_revisions,
)
from skygauge.schemas import PLACE_KEY, STATS_COLUMNS, WINDOW_KEY, WINDOW_STATS_SCHEMA
from skygauge.sources.database import Database, DatabaseTable
from skygauge.sources.files import SharedPath
from skygauge.sources.snapshots import SnapshotTable
from skygauge.sources.tables import Appendable, ParquetTable, Partitioning, Upsertable
from skygauge.sources.topics import (
    DELIVERY_INTERVAL_S,
    FolderTopic,
    StartingOffsets,
    Topic,
    read_recorded_topic,
    stream_recorded_topic,
)
from skygauge.streaming.replay import replay
from skygauge.streaming.runtime import (
    AVAILABLE_NOW_TRIGGER,
    LIVE_TRIGGER,
    Sink,
    Trigger,
    checkpoint_path,
    await_termination,
    start_foreach_batch,
    skip_empty_batches,
)
from skygauge.streaming.view import AppendedView
from skygauge.workspace import new_scratch_path

REVISION_SCHEMA = f"{WINDOW_STATS_SCHEMA}, n_messages bigint, last_appended_at timestamp_ntz, batch_id bigint"


def revision_table(spark: SparkSession, path: str) -> ParquetTable:
    """Return an append-only table for every revision that a consumer emits."""
    return ParquetTable(
        spark, path, REVISION_SCHEMA, Partitioning.by_day("window_start")
    )


def keyed_table(spark: SparkSession, path: str) -> SnapshotTable:
    """Return a table keyed by window and place. Each batch writes only its own revisions."""
    partitioning = Partitioning.by_period("window_start", 10 * MINUTE)
    return SnapshotTable(spark, path, WINDOW_STATS_SCHEMA, partitioning)


def append_to(table: Appendable) -> Sink:
    """Return a sink that appends revisions, tagged with ``batch_id`` if the table has that column.

    A batch replayed after a crash is written again; ``get_latest_revisions`` deduplicates it.
    """
    return skip_empty_batches(
        lambda batch_df, batch_id: table.append(
            batch_df.withColumn("batch_id", lit(batch_id))
        )
    )


def upsert_into(table: Upsertable) -> Sink:
    """Return a sink that upserts revisions by window and place. Batch replays are idempotent."""
    return skip_empty_batches(lambda batch_df, _: table.upsert(batch_df, WINDOW_KEY))


def _prepare_window_input(records: DataFrame, windowing: Windowing) -> DataFrame:
    return decode_valid_messages(
        records, (*PLACE_KEY, "temperature", "wind_speed"), windowing.max_ahead_s
    )


def start_consumer(
    records: DataFrame,
    checkpoint: str,
    sink: Sink,
    windowing: Windowing = Windowing(),
    trigger: Trigger = LIVE_TRIGGER,
) -> StreamingQuery:
    """Start a query that writes a revision to ``sink`` for each window and place a batch updates."""
    revisions = compute_window_averages(
        _prepare_window_input(records, windowing),
        windowing,
        n_messages=count("*"),
        last_appended_at=F.max("appended_at"),
    )
    return start_foreach_batch(revisions, sink, checkpoint, trigger)


class ClosedWindows(AppendedView):
    """Final window averages, emitted once when the watermark closes a window and never revised."""

    TABLE = "closed_windows"
    SCHEMA = WINDOW_STATS_SCHEMA

    def __init__(
        self,
        spark: SparkSession,
        out_dir: str | None = None,
        windowing: Windowing = Windowing(),
    ):
        super().__init__(spark, out_dir)
        self.windowing = windowing

    def rows(self, records: DataFrame) -> DataFrame:
        return compute_window_averages(
            _prepare_window_input(records, self.windowing), self.windowing
        )


def consume_backlog(
    spark: SparkSession, topic: Topic, out_dir: str, start: StartingOffsets = "earliest"
) -> DataFrame:
    """Consume all available messages from ``topic``, with the checkpoint and output in ``out_dir``.

    Returns the latest revision per window and place, including those stored by earlier runs.
    """
    table = revision_table(spark, f"{out_dir}/weather_stats")
    checkpoint = checkpoint_path(out_dir)
    records = topic.stream(spark, checkpoint, start)
    await_termination(
        start_consumer(
            records, checkpoint, append_to(table), trigger=AVAILABLE_NOW_TRIGGER
        )
    )
    return get_latest_revisions(table.read())


def window_averages_stream(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    zone: str = LOCAL_ZONE,
    table: str | None = None,
) -> DataFrame:
    """Stream 15-second window averages of temperature and wind speed per place into a table.

    The table is in the database configured by ``spark.skygauge.jdbc.*`` or, if that is unset, next
    to the checkpoint in ``out_dir``. All messages are available when the job starts, so none are
    late. Window bounds are wall-clock times in ``zone``.

    Batch IDs are only meaningful within one checkpoint, so the default database table name is
    derived from ``out_dir``, and using a new checkpoint with a non-empty table raises an error.
    """
    out_dir = out_dir or new_scratch_path(spark, "consumer")
    checkpoint = checkpoint_path(out_dir.rstrip("/"))
    if database := Database.from_settings(spark):
        table = (
            table or f"weather_revisions_{sha256(checkpoint.encode()).hexdigest()[:12]}"
        )
        target_table = DatabaseTable(spark, database, table, REVISION_SCHEMA)
    else:
        table = f"{out_dir}/{table or 'weather_revisions'}"
        target_table = revision_table(spark, table)
    if not SharedPath(spark, checkpoint).exists() and not target_table.read().isEmpty():
        raise ValueError(
            f"{table} holds the rows of another checkpoint than {checkpoint}"
        )
    records = stream_recorded_topic(spark, data_dir, bytes_per_core=None)
    await_termination(
        start_consumer(
            records,
            checkpoint,
            append_to(target_table),
            Windowing(zone=zone),
            AVAILABLE_NOW_TRIGGER,
        )
    )
    return get_latest_revisions(target_table.read()).select(*STATS_COLUMNS)


def window_revisions_stream(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    delivery_s: int = DELIVERY_INTERVAL_S,
) -> DataFrame:
    """Replay the topic through the consumer in batches and return every revision it appends."""
    out_dir = out_dir or new_scratch_path(spark, "consumer")
    table = revision_table(spark, f"{out_dir}/weather_stats")
    records = read_recorded_topic(spark, data_dir)
    replay(records, partial(start_consumer, sink=append_to(table)), out_dir, delivery_s)
    delivery_start = floor_ntz(col("last_appended_at"), delivery_s)
    return table.read().select(delivery_start.alias("delivery_start"), *STATS_COLUMNS)


def window_averages_restart(
    spark: SparkSession, data_dir: str, stop_at: datetime = datetime(2024, 3, 3, 17)
) -> DataFrame:
    """Compute the recorded topic's window averages with a consumer restart at ``stop_at`` (UTC).

    The consumer processes the earlier messages and stops, then resumes from its checkpoint with
    its window state and watermark intact to process the rest. A final restart writes nothing.
    """
    out_dir = new_scratch_path(spark, "consumer")
    topic = FolderTopic(f"{out_dir}/topic")
    records = read_recorded_topic(spark, data_dir)
    is_before_stop = col("appended_at") < ntz_literal(stop_at)
    for backlog in (records.filter(is_before_stop), records.filter(~is_before_stop)):
        topic.restore(backlog)
        consume_backlog(spark, topic, out_dir)
    return consume_backlog(spark, topic, out_dir).select(*STATS_COLUMNS, "n_messages")


def closed_windows_stream(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    delivery_s: int = DELIVERY_INTERVAL_S,
) -> DataFrame:
    """Replay the topic and write each window once, when it closes, so no revisions are needed.

    The latest windows stay open in checkpointed state until later messages advance the watermark.
    """
    view = ClosedWindows(spark, out_dir)
    records = read_recorded_topic(spark, data_dir)
    replay(
        records, lambda stream_df, _: view.start(stream_df), view.out_dir, delivery_s
    )
    return view.read()
